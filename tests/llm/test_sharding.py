from collections import Counter, defaultdict

import pytest

from roadledger.llm.queries import document_shards
from roadledger.llm.sharding import assign_shards, write_shards
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text, table_rows
from tests.support.compare import assert_rows, to_tuples

LIMIT = 2_000
ROWS = [(100 + n, generate_text(n, 1 + n % 60)) for n in range(400)]


def sizes_by_shard(sharded):
    sizes = defaultdict(list)
    for shard, text in to_tuples(sharded.select("shard", "text")):
        sizes[shard].append(len((text or "").encode()))
    return sizes


def assert_minimal_splits(sizes):
    ancestor_sizes = defaultdict(list)
    for shard, doc_sizes in sizes.items():
        assert sum(doc_sizes) <= LIMIT or len(doc_sizes) == 1
        for shift in range(1, shard.bit_length()):
            ancestor_sizes[shard >> shift] += doc_sizes
    assert not ancestor_sizes.keys() & sizes.keys()
    assert all(
        sum(doc_sizes) > LIMIT and len(doc_sizes) > 1
        for doc_sizes in ancestor_sizes.values()
    )


def test_only_oversized_shards_split_as_corpus_grows(spark):
    before = assign_shards(documents(spark, ROWS[:300]), LIMIT)
    after = assign_shards(documents(spark, ROWS, partitions=5), LIMIT)
    assert_minimal_splits(sizes_by_shard(after))
    new_shard_by_id = dict(to_tuples(after.select("doc_id", "shard")))
    for doc_id, shard in to_tuples(before.select("doc_id", "shard")):
        assert bin(new_shard_by_id[doc_id]).startswith(bin(shard))


def test_writes_edge_case_rows_and_hot_key_within_size_limit(
    spark, as_if_large, tmp_path
):
    docs = documents(spark, EDGE_CASE_ROWS + ROWS[:40] + [(77, "copy " * 20)] * 90)
    written_df = write_shards(docs, str(tmp_path / "shards"), LIMIT)
    sizes = sizes_by_shard(written_df)
    assert_minimal_splits(sizes)
    assert_rows(written_df.drop("shard"), to_tuples(docs.drop("shard")))
    file_counts = Counter(
        path.parent.name for path in tmp_path.glob("shards/*/*.parquet")
    )
    assert file_counts == {f"shard={shard}": 1 for shard in sizes}


def test_empty_input_writes_no_shards(spark, tmp_path):
    assert write_shards(documents(spark, []), str(tmp_path / "shards")).count() == 0


def test_rejects_size_limit_below_one_byte(spark):
    with pytest.raises(ValueError, match="at least one byte"):
        assign_shards(documents(spark, []), 0)


def test_document_shards_include_every_document(spark, sample_dir):
    expected = [
        (doc_id, 1, "", len(text.encode())) for doc_id, text in table_rows(sample_dir)
    ]
    assert_rows(document_shards(spark, sample_dir), expected)
