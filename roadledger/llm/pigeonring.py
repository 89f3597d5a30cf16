"""Link all 64-bit fingerprints within a given Hamming distance using the pigeonring principle.

Arrange the bits as a ring of m segments. If two fingerprints differ in at most d bits, there is a
segment from which every chain of l consecutive segments differs in at most l * d / m bits (Qin and
Xiao, VLDB 2018). The bucket keys enforce this bound for short chains, longer chains are checked
within each bucket, and the full Hamming distance is computed only for the remaining candidates.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_and,
    bit_count,
    bit_or,
    bitwise_not,
    col,
    collect_set,
    explode,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)

from roadledger.functions.measures import row_count
from roadledger.operators.checkpoints import Checkpoint, checkpoint
from roadledger.operators.graphs import merge_components
from roadledger.operators.joins import lookup_join

# Buckets with more fingerprints than this are split further. Splitting does not lose any matches.
MAX_BUCKET_SIZE = 1_000

_BUCKET_KEYS = ["start", "mask", "key"]


@dataclass(frozen=True)
class Ring:
    """Pigeonring segments, chain masks and error budgets for a maximum Hamming distance."""

    max_distance: int

    @property
    def segments(self) -> int:
        return 2 * (self.max_distance + 1)

    def budget(self, length: int) -> int:
        """Return the maximum number of differing bits in a chain of `length` segments."""
        return length * self.max_distance // self.segments

    def chain(self, start: int, length: int) -> int:
        """Return the bitmask covering `length` consecutive segments from `start`."""
        return sum(
            1 << bit
            for bit in range(64)
            if (bit * self.segments // 64 - start) % self.segments < length
        )

    def probes(self) -> list[tuple[int, int]]:
        """Return (start, mask) probes such that any pair within `max_distance` matches on a mask.

        The longest chain with a budget of one has at most one differing segment, which cannot be
        in its zero-budget prefix. A distance of three yields 24 masks of 32 bits, which keeps
        random collisions rare even among billions of fingerprints.
        """
        lengths = [n for n in range(1, self.segments + 1) if self.budget(n) <= 1]
        wildcard_offsets = [n - 1 for n in lengths if self.budget(n) == 1]
        return [
            (start, self.chain(start, lengths[-1]) & ~excluded)
            for start in range(self.segments)
            for excluded in [
                self.chain(start + offset, 1) for offset in wildcard_offsets
            ]
            or [0]
        ]


def _link_buckets(
    batches: Iterator[pa.RecordBatch], ring: Ring
) -> Iterator[pa.RecordBatch]:
    """Yield the edges of a spanning forest over each bucket's pairs within the maximum distance."""
    starts = range(ring.segments)
    chain_filters = [
        (
            np.array([ring.chain(start, length) for start in starts], np.uint64),
            ring.budget(length),
        )
        for length in range(1, ring.segments)
        if ring.budget(length) < ring.budget(length + 1)
    ]
    for batch in batches:
        sizes = batch["members"].value_lengths().to_numpy()
        members = batch["members"].flatten().to_numpy()
        start = np.repeat(batch["start"].to_numpy(), sizes)
        bucket_end = np.repeat(np.cumsum(sizes), sizes)
        roots = np.arange(len(members))
        active = np.arange(len(members))
        for offset in range(1, sizes.max(initial=0)):
            active = active[active + offset < bucket_end[active]]
            left = active[roots[active] != roots[active + offset]]
            diff_bits = (members[left] ^ members[left + offset]).view(np.uint64)
            for masks, budget in chain_filters:
                within_budget = (
                    np.bitwise_count(diff_bits & masks[start[left]]) <= budget
                )
                left = left[within_budget]
                diff_bits = diff_bits[within_budget]
            left = left[np.bitwise_count(diff_bits) <= ring.max_distance]
            roots = merge_components(roots, left, left + offset)
        non_roots = np.flatnonzero(roots != np.arange(len(members)))
        yield pa.record_batch(
            {"left": members[roots[non_roots]], "right": members[non_roots]}
        )


def _keyed(entries: DataFrame) -> DataFrame:
    return entries.withColumn("key", col("fingerprint").bitwiseAND(col("mask")))


def _find_oversized_buckets(
    entries: DataFrame, ring: Ring, bucket_limit: int
) -> Checkpoint:
    """Return buckets over the limit, with a `varying` mask of the bits their members differ in."""
    varying_mask = (
        bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint")).alias("varying")
    )
    sizes = entries.groupBy(*_BUCKET_KEYS).agg(row_count("size"), varying_mask)
    # If at most `max_distance` bits vary, all members already match and splitting cannot help.
    is_splittable = bit_count("varying") > ring.max_distance
    return checkpoint(
        sizes.filter((col("size") > bucket_limit) & is_splittable).drop("size")
    )


def _refine_masks(varying_mask: Column, num_parts: int) -> Column:
    """Distribute the varying bits round-robin across `num_parts` masks.

    With more masks than the maximum distance, any pair within it must match on at least one.
    """
    single_bits = lit([_to_signed_int64(1 << bit) for bit in range(64)])
    varying_bits = F.filter(single_bits, lambda bit: varying_mask.bitwiseAND(bit) != 0)

    def build_mask(part: Column) -> Column:
        bits = F.filter(varying_bits, lambda _, index: index % num_parts == part)
        return aggregate(
            bits, bitwise_not(varying_mask), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return transform(sequence(lit(0), lit(num_parts - 1)), build_mask)


def _to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, bucket_limit: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return (`left`, `right`) edges that connect fingerprints within `max_distance` bits.

    The edges form the same connected components as the full set of matching pairs.
    `fingerprints` must have one bigint column, `fingerprint`, with no nulls or duplicates.
    """
    if not 0 <= max_distance < 32:
        raise ValueError("the distance must be between 0 and 31 bits")
    ring = Ring(max_distance)
    probes = [
        struct(
            lit(start).alias("start"),
            lit(_to_signed_int64(mask)).cast("long").alias("mask"),
        )
        for start, mask in ring.probes()
    ]
    entries = _keyed(fingerprints.select("fingerprint", inline(array(*probes))))
    finalized = []
    while (oversized := _find_oversized_buckets(entries, ring, bucket_limit)).rows:
        finalized.append(
            lookup_join(entries, oversized, _BUCKET_KEYS, "left_anti", ["fingerprint"])
        )
        to_split = lookup_join(
            entries, oversized, _BUCKET_KEYS, spread_by=["fingerprint"]
        )
        new_mask = explode(_refine_masks(col("varying"), max_distance + 1)).alias(
            "mask"
        )
        entries = _keyed(
            checkpoint(
                to_split.select("fingerprint", "start", new_mask).distinct()
            ).frame
        )

    buckets = (
        reduce(DataFrame.unionByName, finalized, entries)
        .groupBy(*_BUCKET_KEYS)
        .agg(sort_array(collect_set("fingerprint")).alias("members"))
        .filter(size("members") > 1)
        .select("start", "members")
    )
    return buckets.mapInArrow(
        partial(_link_buckets, ring=ring), "left long, right long"
    ).distinct()
