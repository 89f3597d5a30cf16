import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from roadledger.llm import bin_plan, packing
from roadledger.llm.queries import packed_pieces, build_token_chunks
from tests.llm.support import EDGE_CASE_ROWS, documents, table_rows
from tests.support.compare import assert_rows, to_tuples


def reference_chunks(rows):
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    encodings = tokenizer.encode_batch(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    for (doc_id, _), encoding in zip(rows, encodings):
        ids = np.array([*encoding.ids, 0], "<u4")
        for chunk_index, end in enumerate(reversed(range(len(ids), 0, -2048))):
            start = max(end - 2048, 0)
            yield doc_id, chunk_index, start, end - start, ids[start:end].tobytes()


def count_gapless_sequences(packed):
    next_offset = defaultdict(int)
    spans = to_tuples(packed.select("sequence_id", "offset", "length"))
    for sequence_id, offset, length in sorted(spans):
        assert offset == next_offset[sequence_id] and offset + length <= 2048
        next_offset[sequence_id] += length
    return len(next_offset)


def count_bins(lengths, capacity, num_groups):
    plan = bin_plan.plan_bins(
        np.bincount(np.array(lengths, int), minlength=capacity + 1), num_groups
    )
    packed_counts = Counter()
    for bins in plan:
        assert 0 < sum(length * copies for length, copies in bins.contents) <= capacity
        for length, copies in bins.contents:
            packed_counts[length] += copies * bins.count
    assert packed_counts == Counter(lengths)
    return sum(bins.count for bins in plan)


def test_packed_pieces_cover_all_chunks_with_low_padding(spark, sample_dir):
    expected = [
        (*row, zlib.crc32(ids))
        for *row, ids in reference_chunks(table_rows(sample_dir))
    ]
    packed = packed_pieces(spark, sample_dir)
    assert_rows(packed.drop("sequence_id", "offset"), expected)
    assert (
        count_gapless_sequences(packed) <= 1.01 * sum(row[3] for row in expected) / 2048
    )


def test_edge_case_rows_round_trip_through_sequences(spark, as_if_large):
    rows = EDGE_CASE_ROWS + [
        (20, " a" * 2047),
        (21, " a" * 2048),
        (22, "x  <|endoftext|> y"),
    ]
    expected = list(reference_chunks(rows))
    packed = packing.assign_chunks_to_sequences(
        build_token_chunks(documents(spark, rows))
    )
    assert_rows(packed.select("doc_id", "piece", "start", "length", "ids"), expected)
    count_gapless_sequences(packed)

    unpacked_chunks = Counter()
    for _, ids, length, doc_ids, offsets in to_tuples(
        packing.assemble_sequences(packed)
    ):
        for doc_id, start, end in zip(doc_ids, offsets, [*offsets[1:], length]):
            unpacked_chunks[doc_id, ids[4 * start : 4 * end]] += 1
    assert unpacked_chunks == Counter((row[0], row[4]) for row in expected)


def test_empty_input_returns_no_sequences(spark):
    assert (
        packing.assign_chunks_to_sequences(
            build_token_chunks(documents(spark, []))
        ).count()
        == 0
    )


def test_rejects_chunk_exceeding_capacity(spark):
    chunks = spark.createDataFrame([(1, 0, 9)], "doc_id long, piece int, length long")
    with pytest.raises(ValueError, match="between 1 and 8"):
        packing.assign_chunks_to_sequences(chunks, capacity=8)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 64), max_size=200), st.integers(1, 40))
def test_plan_assigns_each_item_exactly_once(lengths, num_groups):
    assert count_bins(lengths, 64, num_groups) <= len(lengths)


def test_plan_finds_optimum_missed_by_best_fit_decreasing():
    lengths = [51] * 600 + [27] * 600 + [26] * 600 + [23] * 1200
    greedy_plan = bin_plan.best_fit_decreasing(
        [], np.bincount(lengths, minlength=101), 100
    )
    assert (count_bins(lengths, 100, 5), sum(bins.count for bins in greedy_plan)) == (
        900,
        1100,
    )


def test_rounding_overhead_is_negligible_with_many_small_items():
    lengths = np.random.default_rng(0).lognormal(6.2, 1, 20_000).astype(int) % 2048 + 1
    assert (
        count_bins(lengths.tolist(), 2048, bin_plan.NUM_LENGTH_GROUPS)
        < 1.0005 * lengths.sum() / 2048
    )


def test_linear_groups_have_equal_cardinality_and_round_up():
    groups = bin_plan.build_linear_groups(np.bincount([3, 4, 4, 4, 5, 7, 8, 9, 9]), 3)
    members = {
        size: np.repeat(np.arange(10), counts).tolist()
        for size, counts in groups.items()
    }
    assert members == {4: [3, 4, 4], 7: [4, 5, 7], 9: [8, 9, 9]}


def test_plan_is_compact_and_near_optimal_for_billions_of_items():
    counts = (1e8 * np.exp(-np.arange(2049) / 700)).astype(np.int64) * (
        np.arange(2049) > 0
    )
    plan = bin_plan.plan_bins(counts)
    slots = list(bin_plan.iter_slot_ranges(plan))
    assert len(slots) < 50_000 and sum(slot.count for slot in slots) == counts.sum()
    assert sum(bins.count for bins in plan) < 1.003 * (counts @ np.arange(2049)) / 2048
