"""Cluster near-duplicates by the Hamming distance of their SimHash fingerprints (Charikar, 2002)."""

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, struct
from xxhash import xxh64_intdigest

from roadledger.functions.measures import row_count
from roadledger.llm.blocks import HASH_SEED, map_blocks
from roadledger.llm.corpus import filter_kept_rows, row_key_columns, text_or_empty
from roadledger.llm.pigeonring import MAX_BUCKET_SIZE, find_hamming_edges
from roadledger.operators.checkpoints import checkpoint
from roadledger.operators.graphs import connected_components
from roadledger.operators.joins import lookup_join, merge_join

SHINGLE_WORDS = 3
MAX_DISTANCE = 3


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    fingerprint_bits = np.zeros((len(texts), 64), bool)
    for row_bits, text in zip(fingerprint_bits, texts.to_pylist()):
        # On bytes, `lower` and `split` only handle ASCII letters and whitespace.
        words = text.lower().split()
        shifted = [
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        ]
        shingles = map(b" ".join, zip(*shifted))
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
        hash_bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(
            -1, 64
        )
        row_bits[:] = hash_bits.sum(axis=0, dtype=np.uint32) > len(hashes) // 2
    return pa.array(np.packbits(fingerprint_bits, bitorder="little").view("<i8"))


def simhash(text: Column | str = "text", shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash as a bigint: the bits set in more than half of the shingle hashes.

    Words are split on ASCII whitespace and A-Z are lowercased. Every shingle occurrence is counted.
    A text with too few words forms one shingle, and a null or blank text has fingerprint zero.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    fingerprint_fn = partial(_compute_fingerprints, shingle_words=shingle_words)
    return map_blocks(fingerprint_fn, text_or_empty(text).cast("binary"), "long")


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_limit: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint`, `component_id`, `kept` and `text_hash` for each input row.

    Fingerprints within `max_distance` bits are linked, and `component_id` is the lowest ID in the
    row's connected component. The row with that ID and its exact duplicates are marked `kept`.
    Null IDs sort last, so `component_id` is null only if every ID in the component is null.
    Null and blank texts are matched like any other, and long texts are fingerprinted in full.
    Other columns are not read, and empty input gives empty output.

    Texts are never shuffled, and fingerprints are deduplicated before the search.
    """
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    row_key = struct(isnull("doc_id").alias("no_id"), *row_key_columns()).alias("row")
    fingerprinted = checkpoint(docs.select(row_key, fingerprint)).frame
    deduplicated = checkpoint(
        fingerprinted.groupBy("fingerprint").agg(
            F.min("row").alias("least"), row_count("rows")
        )
    ).frame

    edges = find_hamming_edges(
        deduplicated.select("fingerprint"), max_distance, bucket_limit
    )
    components = connected_components(edges).select(
        col("node").alias("fingerprint"), "component"
    )
    # Most rows form singleton components and need no lookup entry.
    duplicates = checkpoint(
        merge_join(deduplicated, components, ["fingerprint"], "left")
        .filter(col("component").isNotNull() | (col("rows") > 1))
        .select(
            "fingerprint",
            "least",
            coalesce("component", "fingerprint").alias("component"),
        )
    ).frame
    canonical_keys = checkpoint(
        duplicates.groupBy("component").agg(F.min("least").alias("keeper"))
    )
    resolved = lookup_join(
        duplicates, canonical_keys, ["component"], spread_by=["fingerprint"]
    )
    lookup = checkpoint(resolved.select("fingerprint", "keeper"))

    canonical_key = coalesce("keeper", "row")
    return lookup_join(fingerprinted, lookup, ["fingerprint"], "left").select(
        "row.doc_id",
        "fingerprint",
        canonical_key["doc_id"].alias("component_id"),
        (canonical_key == col("row")).alias("kept"),
        "row.text_hash",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per `find_near_duplicates` component, with all columns unchanged."""
    return filter_kept_rows(
        docs, find_near_duplicates(docs, shingle_words, max_distance)
    )
