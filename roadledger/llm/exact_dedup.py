"""Exact deduplication by sorting texts and comparing the full content of adjacent rows."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    isnull,
    lower,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    spark_partition_id,
    struct,
    substring,
    unhex,
)

from roadledger.llm.corpus import filter_kept_rows, row_key_columns, text_or_empty
from roadledger.operators.checkpoints import checkpoint
from roadledger.operators.joins import lookup_join

# Range partitioning collects sampled keys on the driver, so keys hold only a prefix of the text.
# The digest spreads texts with the same prefix, and the id spreads very large duplicate groups.
RANGE_KEY_LENGTH = 16

# Structs compare field by field, and the minimum row of each group is kept.
_ROW_SCHEMA = "struct<no_id: boolean, doc_id: long, text_hash: long, serial: long>"
_RUNS_SCHEMA = f"row {_ROW_SCHEMA}, digest binary, keeper {_ROW_SCHEMA}, size long, at_edge boolean, content string"


def normalise_whitespace(text: Column | str = "text") -> Column:
    """Collapse each run of ASCII whitespace into a single space."""
    # Single spaces need no change, and not matching them saves most of the work.
    return regexp_replace(text_or_empty(text), r"\s(?:\s++|(?<! ))", " ")


def _sort_by_content(docs: DataFrame) -> DataFrame:
    rows = docs.select(
        *row_key_columns(),
        normalise_whitespace().alias("content"),
        spark_partition_id().alias("origin"),
        monotonically_increasing_id().alias("serial"),
    ).withColumn("digest", unhex(sha2("content", 256)))
    range_keys = [substring("content", 1, RANGE_KEY_LENGTH), col("digest")]
    tie_breakers = [asc_nulls_last("doc_id"), col("text_hash")]
    row = struct(isnull("doc_id").alias("no_id"), "doc_id", "text_hash", "serial")
    return (
        rows.repartitionByRange(*range_keys, *tie_breakers, "origin")
        .sortWithinPartitions(*range_keys, "content", *tie_breakers, "serial")
        .select(row.alias("row"), "digest", "content")
    )


def _find_duplicate_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Annotate each sorted row with the first row and size of its run of duplicates in the batch.

    A run at a batch boundary may continue in another batch, so its first row retains its text.
    """
    for batch in filter(len, batches):
        content = batch["content"]
        differs = pc.not_equal(content[1:], content[:-1]).to_numpy(zero_copy_only=False)
        is_run_start = np.concatenate([[True], differs])
        starts = np.flatnonzero(is_run_start)
        run_ids = np.cumsum(is_run_start) - 1
        at_edge = (run_ids == 0) | (run_ids == run_ids[-1])
        yield pa.record_batch(
            {
                "row": batch["row"],
                "digest": batch["digest"],
                "keeper": batch["row"].take(starts[run_ids]),
                "size": np.diff(starts, append=len(batch))[run_ids],
                "at_edge": at_edge,
                "content": content.take(
                    pa.array(starts[run_ids], mask=~(at_edge & is_run_start))
                ),
            }
        )


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return a deduplication decision for each row, comparing whitespace-normalised texts.

    The output columns are `doc_id`, `keep_id`, `group_size`, `kept`, `text_sha256` (normalised
    text) and `text_hash` (original text). Exactly one row per group is kept: the one with the
    lowest id, nulls last, with ties between identical rows broken arbitrarily. Null texts are
    treated as empty, and texts are compared in full regardless of length. Other columns are not
    read, and empty input gives empty output.

    The texts are shuffled once. A large group spans several tasks and is merged from one row per
    run.
    """
    runs = checkpoint(
        _sort_by_content(docs).mapInArrow(_find_duplicate_runs, _RUNS_SCHEMA)
    ).frame
    merged_runs = (
        runs.dropna(subset="content")
        .groupBy("digest", "content")
        .agg(F.min("keeper").alias("keeper"), F.sum("size").alias("size"))
        .drop("content")
    )
    edge_rows = runs.filter("at_edge").select("row", "digest")
    interior_rows = runs.filter(~col("at_edge")).drop("at_edge", "content")
    resolved_rows = lookup_join(
        edge_rows, checkpoint(merged_runs), ["digest"], spread_by=["row"]
    )
    return interior_rows.unionByName(resolved_rows).select(
        "row.doc_id",
        col("keeper.doc_id").alias("keep_id"),
        col("size").alias("group_size"),
        (col("row") == col("keeper")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
        "row.text_hash",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that `find_exact_duplicates` keeps, with all columns unchanged."""
    return filter_kept_rows(docs, find_exact_duplicates(docs))
