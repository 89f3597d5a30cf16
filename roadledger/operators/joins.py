"""Equi-joins for duplicated and heavily skewed join keys. Null keys never match."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    try_multiply,
    xxhash64,
)

from roadledger.functions.measures import checked_sum, fail_on_overflow
from roadledger.operators.aggregates import group_count, union_by_name
from roadledger.operators.checkpoints import Checkpoint
from roadledger.schemas import UNIT_KEY
from roadledger.session import broadcast_limit, estimated_size, shuffle_partitions

# Keys with more rows than this are salted, into buckets of roughly this many rows.
ROWS_PER_SALT_BUCKET = 10_000
# Caps the size of the hot-key broadcast. Keys beyond the cap are still joined, unsalted, and each
# holds at most 1/10,000 of the rows.
MAX_SALTED_KEYS = 10_000
# Each key sets its bits in one 64-bit Bloom filter word. The false positive rate is about 0.5%.
_KEYS_PER_WORD, _BITS_PER_KEY = 4, 5
# Caps the size of the Bloom filter broadcast. Overfilling only raises the false positive rate.
MAX_FILTER_WORDS = 1 << 20


def merge_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Sort-merge join two DataFrames that each have about one row per vehicle or crash.

    Spark estimates sizes from compressed files, so it would otherwise broadcast millions of
    narrow rows.
    """
    return left.join(right.hint("merge"), list(keys), how)


def counted_join(keys: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Inner join the DataFrames, returning distinct rows with their multiplicity as `matches`.

    Each side is pre-aggregated and the counts are multiplied, so a key with a million rows on each
    side yields a few rows instead of a trillion. Pass only the join keys and required columns.
    This is eager aggregation (Yan and Larson, VLDB 1995).
    """
    count_cols = [f"_rows_{i}" for i in range(len(dfs))]
    counted_dfs = [
        group_count(df, *df.columns, name=name) for df, name in zip(dfs, count_cols)
    ]
    joined = reduce(lambda left, right: merge_join(left, right, keys), counted_dfs)
    matches = fail_on_overflow(reduce(try_multiply, map(col, count_cols)))
    return joined.withColumn("matches", matches).drop(*count_cols)


def weighted_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join `left` to the distinct rows of `right`, adding their multiplicity as `matches`.

    Pre-aggregating one side is enough to prevent a join explosion. `left` is shuffled at most once:
    adaptive execution broadcasts the counts if they are small, and otherwise splits hot keys.
    """
    if set(right.columns) != set(keys):
        return left.join(group_count(right, *right.columns, name="matches"), list(keys))
    # Skew join optimization applies only if both sides come directly from a shuffle. Group by a
    # struct, since counts grouped by the plain join keys would not be shuffled again.
    key_counts = group_count(right, struct(*keys).alias("key"), name="matches")
    return left.join(key_counts.select("key.*", "matches"), list(keys))


def join_on_unit(*dfs: DataFrame) -> DataFrame:
    """Apply `counted_join` on the unit key, which identifies a vehicle within a crash."""
    return counted_join(UNIT_KEY, *dfs)


def join_on_crash(*dfs: DataFrame) -> DataFrame:
    """Apply `counted_join` on `crash_id` to two or more DataFrames."""
    return counted_join(["crash_id"], *dfs)


def _spark_will_broadcast(df: DataFrame) -> bool:
    """Apply Spark's broadcast size check, which overestimates size after a selective filter."""
    return estimated_size(df) <= broadcast_limit(df.sparkSession)


def prefilter_for_join(
    df: DataFrame, small_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Semi-join `df` to the keys of `small_df` if they can be broadcast; otherwise return `df`.

    This is only an optimization ahead of a join with `small_df`, and never changes its result.
    """
    keys_df = small_df.select(*keys)
    return (
        df.join(keys_df, list(keys), "left_semi")
        if _spark_will_broadcast(keys_df)
        else df
    )


def count_matches(
    df: DataFrame, small_df: DataFrame, keys: Sequence[str], label: str
) -> DataFrame:
    """Count the matching row pairs of `df` and `small_df`, grouped by `df`'s `label` column."""
    pairs = weighted_join(df.select(*keys, label), small_df.select(*keys), keys)
    return pairs.groupBy(label).agg(checked_sum("matches").alias("count"))


def semi_join_domain(frame: DataFrame, domain: DataFrame, column: str) -> DataFrame:
    """Keep the rows whose `column` value appears in the same column of `domain`.

    `domain` is a top-k result, so `k` bounds the broadcast. Shuffling by `column` instead would
    send the most frequent value, often half of the rows, to one task.
    """
    return frame.join(broadcast(domain.select(column)), column, "left_semi")


def _digest(facts: DataFrame, keys: Sequence[str]) -> Column:
    # Equal keys must have the same hash even if one side uses a wider type.
    return xxhash64(*[col(key).try_cast(facts.schema[key].dataType) for key in keys])


def split_by_bloom_filter(
    facts: DataFrame, lookup: Checkpoint, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `facts` into rows that may match `lookup` and rows that definitely do not.

    Uses a broadcast Bloom filter of the join keys, so `facts` is not shuffled.
    """
    key_hash = _digest(facts, keys)
    one = lit(1).cast("long")
    num_words = min(lookup.rows // _KEYS_PER_WORD + 1, MAX_FILTER_WORDS)
    word_index = pmod(shiftright(key_hash, 32), lit(num_words)).alias("_word")
    offsets = [
        shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BITS_PER_KEY)
    ]
    bit_masks = [call_function("shiftleft", one, offset) for offset in offsets]
    key_mask = reduce(lambda acc, mask: acc.bitwiseOR(mask), bit_masks)
    bloom_filter = lookup.frame.groupBy(word_index).agg(bit_or(key_mask).alias("_bits"))
    probed = facts.select("*", word_index).join(
        broadcast(bloom_filter), "_word", "left"
    )
    may_match = col("_bits").bitwiseAND(key_mask).eqNullSafe(key_mask)
    return probed.filter(may_match).select(facts.columns), probed.filter(
        ~may_match
    ).select(facts.columns)


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    spread_by: Sequence[str] = (),
    rows_per_lane: int = ROWS_PER_SALT_BUCKET,
    hashed: bool = False,
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting the hot keys of `facts` to reduce skew.

    Only the lookup rows of hot keys are replicated. A fact row's salt is a hash of `spread_by`, the
    columns that distinguish rows with the same key. By default it is a hash of the whole row and
    its partition ID, which also distributes exact duplicates but blocks predicate pushdown through
    the join. Either way, a retried task assigns the same salts. `facts` is read twice, so it should
    be a scan or a checkpoint.

    `hashed` requests a shuffle hash join: each task holds its partition of `lookup` in memory,
    which avoids sorting wide fact rows. It also stops Spark from broadcasting `lookup` based on
    a size estimate.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join cannot be salted")
    max_buckets = 4 * shuffle_partitions(facts.sparkSession)
    key_hash = _digest(facts, keys).alias("_digest")
    buckets_needed = least(ceil(col("count") / rows_per_lane), lit(max_buckets))
    hot_keys = (
        group_count(facts, key_hash)
        .filter(col("count") > rows_per_lane)
        .orderBy(desc("count"), "_digest")
        .limit(MAX_SALTED_KEYS)
        .select("_digest", buckets_needed.alias("_lanes"))
    )

    def with_bucket_count(frame: DataFrame) -> DataFrame:
        return frame.select("*", key_hash).join(broadcast(hot_keys), "_digest", "left")

    num_buckets = coalesce("_lanes", lit(1))
    salt = pmod(
        xxhash64(*(spread_by or [spark_partition_id(), *facts.columns])), num_buckets
    )
    all_salts = explode(sequence(lit(0), num_buckets - 1))
    salted_facts = with_bucket_count(facts).select(*facts.columns, salt.alias("_lane"))
    replicated_lookup = with_bucket_count(lookup).select(
        *lookup.columns, all_salts.alias("_lane")
    )
    if hashed:
        replicated_lookup = replicated_lookup.hint("shuffle_hash")
    return salted_facts.join(replicated_lookup, [*keys, "_lane"], how).drop("_lane")


def lookup_join(
    facts: DataFrame,
    lookup: Checkpoint,
    keys: Sequence[str],
    how: str = "inner",
    spread_by: Sequence[str] = (),
    sparse: bool = False,
    hashed: bool = False,
) -> DataFrame:
    """Broadcast `lookup` if its measured size allows; otherwise fall back to `salted_join`.

    Set `sparse` when most fact rows have no match, so a Bloom filter keeps them out of the shuffle.
    The result is the same either way.
    """
    if lookup.fits_broadcast:
        return facts.join(broadcast(lookup.frame), list(keys), how)
    if not sparse:
        return salted_join(facts, lookup.frame, keys, how, spread_by, hashed=hashed)
    candidates, unmatched = split_by_bloom_filter(facts, lookup, keys)
    joined = salted_join(candidates, lookup.frame, keys, how, spread_by, hashed=hashed)
    return union_by_name(joined, unmatched) if how in ("left", "left_anti") else joined
