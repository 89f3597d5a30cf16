"""Partition a corpus into size-bounded shards using extendible hashing (Fagin et al., 1979).

Each row has a hash address, and a shard holds the addresses that start with its prefix. Only
oversized buckets are split on the next bit, so shards within the limit keep their documents as the
corpus grows. A shard ID is a leading 1 bit followed by the prefix: shard 1 splits into 2 and 3.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count_if,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    substr,
    xxhash64,
)

from roadledger.functions.measures import row_count, total
from roadledger.llm.corpus import materialise_table, text_or_empty
from roadledger.operators.checkpoints import Checkpoint, checkpoint
from roadledger.operators.joins import lookup_join

SHARD_BYTES = 64 << 20
# The high bits of an address hash the ID. The rest are reserved for salting rows that share an ID.
ID_BITS, ADDRESS_BITS = 40, 62
# Number of extra prefix bits that each subsequent pass examines in buckets that remain oversized.
BITS_PER_PASS = 12


def _hash_bits(value: Column, num_bits: int) -> Column:
    return shiftrightunsigned(xxhash64(value), 64 - num_bits)


def _hash_address() -> Column:
    id_prefix = _hash_bits(col("doc_id").cast("long"), ID_BITS) + (1 << ID_BITS)
    return shiftleft(id_prefix, ADDRESS_BITS - ID_BITS).alias("address")


def _bucket_at_depth(depth: int) -> Column:
    return shiftright("address", ADDRESS_BITS - depth)


def text_bytes(text: Column | str = "text") -> Column:
    """Return the text's size in bytes, as counted towards the shard size limit."""
    return octet_length(text_or_empty(text)).cast("long")


def _checkpoint_buckets(buckets: DataFrame) -> Checkpoint:
    return checkpoint(buckets, still_open=count_if("open"), depths=collect_set("depth"))


def _split_buckets(
    entries: DataFrame, min_depth: int, max_depth: int, max_bytes: int
) -> Checkpoint:
    """Split buckets from `min_depth` as needed; those still oversized at `max_depth` are `open`."""

    def needs_split(size: Column, num_rows: Column) -> Column:
        return (size > max_bytes) & (num_rows > 1)

    leaf_buckets = entries.groupBy(_bucket_at_depth(max_depth).alias("cell")).agg(
        total("size").alias("size"), row_count("rows")
    )
    ancestors = [
        struct(
            shiftright("cell", max_depth - depth).alias("shard"),
            lit(depth).alias("depth"),
        )
        for depth in range(min_depth, max_depth + 1)
    ]
    buckets = (
        leaf_buckets.select(inline(array(*ancestors)), "size", "rows")
        .groupBy("shard", "depth")
        .agg(total("size").alias("size"), total("rows").alias("rows"))
    )
    depth = col("depth")
    siblings = Window.partitionBy(shiftright("shard", 1))
    is_parent_split = needs_split(
        F.sum("size").over(siblings), F.sum("rows").over(siblings)
    )
    flagged = buckets.withColumns(
        {
            "exists": (depth == min_depth) | is_parent_split,
            "open": needs_split(col("size"), col("rows")),
        }
    )
    return _checkpoint_buckets(
        flagged.filter(col("exists") & (~col("open") | (depth == max_depth))).drop(
            "exists"
        )
    )


def _build_bucket_directory(
    rows: DataFrame, max_bytes: int, max_depth: int
) -> Checkpoint:
    """Return one row per non-empty bucket, marked `open` if still oversized at `max_depth`."""
    sizes = rows.select("address", text_bytes("row.text").alias("size"))
    entries = checkpoint(sizes, bytes=total("size"))
    end_depth = min((entries.metrics["bytes"] // max_bytes).bit_length() + 2, max_depth)
    buckets = _split_buckets(entries.frame, 0, end_depth, max_bytes)
    finalized = []
    while buckets.metrics["still_open"] and end_depth < max_depth:
        finalized.append(buckets.frame.filter(~col("open")))
        pending = _join_open_buckets(entries.frame, buckets, end_depth, "left_semi")
        start_depth = end_depth + 1
        end_depth = min(end_depth + BITS_PER_PASS, max_depth)
        buckets = _split_buckets(pending, start_depth, end_depth, max_bytes)
    return (
        _checkpoint_buckets(reduce(DataFrame.unionByName, finalized, buckets.frame))
        if finalized
        else buckets
    )


def _join_open_buckets(
    rows: DataFrame, buckets: Checkpoint, depth: int, how: str
) -> DataFrame:
    open_buckets = checkpoint(buckets.frame.filter("open").select("shard"))
    bucketed_rows = rows.withColumn("shard", _bucket_at_depth(depth))
    return lookup_join(bucketed_rows, open_buckets, ["shard"], how).drop("shard")


def _salt_oversized_ids(rows: DataFrame, directory: Checkpoint) -> DataFrame:
    """Salt the low address bits of rows that share an ID and together exceed the size limit."""
    salt = _hash_bits(monotonically_increasing_id(), ADDRESS_BITS - ID_BITS)
    skewed = _join_open_buckets(rows, directory, ID_BITS, "left_semi")
    # The salt depends on row order, so materialise it before it is read twice.
    salted = materialise_table(
        skewed.withColumn("address", col("address") + salt), "shared-ids"
    )
    return _join_open_buckets(rows, directory, ID_BITS, "left_anti").unionByName(salted)


def assign_shards(docs: DataFrame, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Add a `shard` column such that each shard holds at most `max_bytes` of UTF-8 text.

    Null or empty texts count as zero bytes, and a single text over the limit gets its own shard.
    Rows with the same ID, including null, stay together unless they exceed the limit. Duplicate
    rows are preserved, and empty input produces no shards. An existing `shard` column is replaced
    and all other columns pass through.
    """
    if max_bytes < 1:
        raise ValueError("a shard must be allowed at least one byte")
    rows = docs.drop("shard").select(struct("*").alias("row"), _hash_address())
    directory = _build_bucket_directory(rows, max_bytes, ID_BITS)
    if directory.metrics["still_open"]:
        rows = _salt_oversized_ids(rows, directory)
        directory = _build_bucket_directory(rows, max_bytes, ADDRESS_BITS)
    prefixes = array(*map(_bucket_at_depth, directory.metrics["depths"] or [0]))

    def look_up_shards(rows: DataFrame) -> DataFrame:
        candidates = rows.withColumn("shard", explode(prefixes))
        return lookup_join(
            candidates, directory, ["shard"], "left_semi", spread_by=["address"]
        )

    if directory.fits_broadcast:
        return look_up_shards(rows).select("row.*", "shard")
    # Look up only the addresses to avoid shuffling the texts once per depth.
    addresses = checkpoint(rows.select("address").distinct()).frame
    return rows.join(look_up_shards(addresses).hint("shuffle_hash"), "address").select(
        "row.*", "shard"
    )


def write_shards(docs: DataFrame, path: str, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Write one Parquet file per shard to the new directory `path` and return the written rows."""
    sharded = assign_shards(docs, max_bytes)
    sharded.repartition("shard").write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(sharded.schema).parquet(path)


def shard_prefix(shard: Column | str = "shard") -> Column:
    """Return the shard's hash prefix as a bit string, which is empty if there is only one shard."""
    return substr(F.bin(shard), lit(2))
