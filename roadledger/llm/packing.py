"""Pack tokenised documents into as few fixed-length training sequences as possible."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    concat,
    inline_outer,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from roadledger.llm.bin_plan import NUM_LENGTH_GROUPS, plan_bins, iter_slot_ranges
from roadledger.llm.blocks import (
    sizes_to_offsets,
    split_bytes,
    split_list,
    sanitise_utf8,
)
from roadledger.llm.byte_bpe import ByteBpe, TokenizerCodec
from roadledger.llm.corpus import materialise_table
from roadledger.operators.aggregates import group_count
from roadledger.operators.sequences import global_row_number

SEQUENCE_TOKENS = 2048
SEPARATOR_ID = 0

_CHUNKS_SCHEMA = "array<struct<piece: int, start: long, length: long, ids: binary>>"


def _tokenize_and_chunk(
    codec: TokenizerCodec, texts: pa.Array, capacity: int, separator: int
) -> pa.Array:
    ids, offsets = codec.encode(texts)
    ids = np.insert(ids, offsets[1:], separator)
    sizes = np.diff(offsets) + 1
    counts = -(-sizes // capacity)
    chunk_idx = np.arange(counts.sum()) - np.repeat(
        sizes_to_offsets(counts)[:-1], counts
    )
    end = np.repeat(sizes - (counts - 1) * capacity, counts) + chunk_idx * capacity
    start = np.maximum(end - capacity, 0)
    fields = {
        "piece": chunk_idx.astype(np.int32),
        "start": start,
        "length": end - start,
        "ids": split_bytes(ids.astype("<u4"), sizes_to_offsets(end - start)),
    }
    chunks = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return split_list(chunks, sizes_to_offsets(counts))


def chunk_documents(
    docs: DataFrame,
    tokenizer: ByteBpe,
    capacity: int = SEQUENCE_TOKENS,
    separator: int = SEPARATOR_ID,
) -> DataFrame:
    """Tokenise each text, append a separator, and split it into chunks of up to `capacity` tokens.

    The output columns are `doc_id`, `piece`, `start`, `length` and `ids` (little-endian unsigned
    32-bit integers). Only documents longer than `capacity` are split, and only their first chunk
    may be partial. Null or empty texts produce just the separator. Rows with null or duplicate ids
    are chunked as usual, other columns are not read, and empty input gives empty output.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    chunker = partial(_tokenize_and_chunk, capacity=capacity, separator=separator)
    # Every text has a chunk. `inline_outer` keeps Spark from tokenising twice to check that.
    return docs.select(
        "doc_id",
        inline_outer(tokenizer.apply(chunker, sanitise_utf8(), _CHUNKS_SCHEMA)),
    )


def _planned_position(counts: np.ndarray, num_groups: int, rank: Column) -> Column:
    """Map a chunk's zero-based `rank` in length order to its planned sequence id and offset."""
    slots = np.array(
        sorted(iter_slot_ranges(plan_bins(counts, num_groups))), np.int64
    ).reshape(-1, 5)
    length, first_sequence, offset, copies, count = slots.T
    first_rank = sizes_to_offsets(count)

    def lookup_positions(ranks: pa.Array) -> pa.Array:
        slot = np.searchsorted(first_rank, ranks.to_numpy(), "right") - 1
        sequence_idx, copy_idx = np.divmod(
            ranks.to_numpy() - first_rank[slot], copies[slot]
        )
        fields = [
            first_sequence[slot] + sequence_idx,
            offset[slot] + copy_idx * length[slot],
        ]
        return pa.StructArray.from_arrays(fields, ["sequence_id", "offset"])

    return arrow_udf(lookup_positions, "struct<sequence_id: long, offset: long>")(rank)


def assign_chunks_to_sequences(
    chunks: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    num_groups: int = NUM_LENGTH_GROUPS,
) -> DataFrame:
    """Assign each row from `chunk_documents` a `sequence_id` and an `offset`, leaving no gaps.

    A single bin-packing plan covers the whole corpus. It is built from a histogram of chunk lengths
    (at most `capacity` rows), and each chunk's position is looked up by rank. Chunks of equal length
    are ranked by id, and duplicate rows each get their own position. Other columns pass through;
    existing `sequence_id` and `offset` columns are replaced.
    """
    row = struct("*").alias("row")
    rows = chunks.drop("sequence_id", "offset").select(row)
    table = materialise_table(
        rows.withColumn("serial", monotonically_increasing_id()), "pieces"
    )
    keys = table.select("row.length", "row.doc_id", "row.piece", "serial")

    counts = np.zeros(capacity + 1, np.int64)
    length_or_zero = when(col("length").between(1, capacity), col("length")).otherwise(
        0
    )
    for length, count in group_count(keys, length_or_zero).collect():
        counts[length] = count
    if counts[0]:
        raise ValueError(
            f"{counts[0]} pieces do not have between 1 and {capacity} tokens"
        )

    ranked = global_row_number(keys, keys.columns)
    positions = ranked.select(
        "serial", _planned_position(counts, num_groups, col("place") - 1).alias("at")
    )
    return table.join(positions.hint("shuffle_hash"), "serial").select("row.*", "at.*")


def assemble_sequences(chunks: DataFrame) -> DataFrame:
    """Combine assigned chunks into one row per sequence: `ids`, `length`, `doc_ids`, `offsets`."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = chunks.groupBy("sequence_id").agg(
        parts.alias("parts"), F.sum("length").alias("n")
    )
    ids = aggregate(
        "parts.ids", lit(b""), lambda acc, chunk_ids: concat(acc, chunk_ids)
    )
    return sequences.select(
        "sequence_id",
        ids.alias("ids"),
        col("n").alias("length"),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    )
