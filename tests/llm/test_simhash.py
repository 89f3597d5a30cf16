import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from roadledger.llm import simhash
from roadledger.llm.pigeonring import Ring, find_hamming_edges
from roadledger.llm.queries import near_copy_groups
from tests.llm.support import (
    EDGE_CASE_ROWS,
    ascii_words,
    documents,
    min_doc_id,
    generate_text,
    table_rows,
)
from tests.support.compare import assert_rows, to_tuples

ROWS = EDGE_CASE_ROWS + [
    (100 + n, generate_text(n % 5, 900) + f" variant{n}") for n in range(30)
]


def reference_fingerprint(text):
    words = ascii_words(text)
    shingles = [words[n : n + 3] for n in range(len(words) - 2)] or [words] * bool(
        words
    )
    hashes = [f"{xxh64_intdigest(' '.join(shingle), 42):064b}" for shingle in shingles]
    return int(
        "0" + "".join(str(int(2 * c.count("1") > len(hashes))) for c in zip(*hashes)), 2
    )


def connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components |= dict.fromkeys(merged, merged)
    return {node: min(members) for node, members in components.items()}


def brute_force_components(fingerprints, max_distance=3):
    pairs = combinations(fingerprints, 2)
    edges = [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]
    return connected_components(fingerprints, edges)


def reference_groups(rows):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    components = brute_force_components(set(fingerprints))
    ids = defaultdict(list)
    for (doc_id, _), fp in zip(rows, fingerprints):
        ids[components[fp]].append(doc_id)
    labelled = [
        (row[0], fp, min_doc_id(ids[components[fp]]))
        for row, fp in zip(rows, fingerprints)
    ]
    return labelled, [min_doc_id(members) for members in ids.values()]


def test_near_copy_groups_match_brute_force(spark, sample_dir):
    labelled, _ = reference_groups(table_rows(sample_dir))
    expected = [
        (doc_id, f"{fp:016x}", min_id, doc_id == min_id)
        for doc_id, fp, min_id in labelled
    ]
    assert_rows(near_copy_groups(spark, sample_dir), expected)


def test_edge_case_rows_match_brute_force(spark, as_if_large):
    actual = to_tuples(simhash.find_near_duplicates(documents(spark, ROWS)))
    expected, _ = reference_groups(ROWS)
    assert sorted(map(repr, expected)) == sorted(
        repr((a, b % 2**64, c)) for a, b, c, *_ in actual
    )


def test_dedup_keeps_one_row_per_component(spark):
    docs = documents(spark, ROWS)
    deduped = simhash.drop_near_duplicates(docs)
    assert deduped.dtypes == docs.dtypes
    assert_rows(
        deduped.select("doc_id"), [(doc_id,) for doc_id in reference_groups(ROWS)[1]]
    )


def test_empty_input_returns_no_rows(spark):
    assert simhash.drop_near_duplicates(documents(spark, [])).count() == 0


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 4])
def test_pigeonring_filter_has_no_false_negatives(distance):
    ring = Ring(distance)
    bits = [1 << bit for bit in range(64)]
    xor_diffs = np.array(
        [sum(flipped) for flipped in combinations(bits, distance)], np.uint64
    )
    matched = np.zeros(len(xor_diffs), bool)
    for start, mask in ring.probes():
        is_candidate = xor_diffs & np.uint64(mask) == 0
        for length in range(1, ring.segments):
            chain_diffs = xor_diffs & np.uint64(ring.chain(start, length))
            is_candidate &= np.bitwise_count(chain_diffs) <= ring.budget(length)
        matched |= is_candidate
    assert matched.all()


def test_splitting_oversized_buckets_preserves_components(spark):
    rng = random.Random(1)
    bit_flips = (rng.sample(range(0, 64, 2), rng.randint(0, 7)) for _ in range(700))
    fingerprints = {
        (0x5DEECE66D1234567 ^ sum(1 << bit for bit in bits)) - 2**63
        for bits in bit_flips
    }
    df = spark.createDataFrame([(fp,) for fp in fingerprints], "fingerprint long")
    edges = to_tuples(find_hamming_edges(df, 3, bucket_limit=40))
    assert connected_components(fingerprints, edges) == brute_force_components(
        fingerprints
    )
