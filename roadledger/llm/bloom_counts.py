"""A sharded log-frequency Bloom filter (Talbot and Osborne, 2007).

A count is quantised to its bit length, called its level. The key is inserted once for every level
up to that one, and a lookup probes successive levels until the first miss. Levels are therefore
never underestimated, and each level of overestimation requires another false positive.

Keys are 64-bit hashes. The upper 32 bits select the shard, and only the lower 32 are shuffled to it.
Keys with the lowest bit set are stored only at `least_level` and above.
"""

from collections.abc import Iterable
from itertools import pairwise

import numpy as np
import pyarrow as pa

from roadledger.llm.blocks import (
    sizes_to_offsets,
    flatten_bytes,
    splitmix64,
    split_bytes,
)

# An entry sets its bits within one machine word, so a probe is a single memory access. These
# values give a false positive rate of about 1% (Putze, Sanders and Singler, 2007).
BITS_PER_ENTRY, BITS_SET = 12, 5

_HALF = np.uint64(32)
_LOWER = np.uint64(2**32 - 1)
_NUM_BIT_PATTERNS = 1 << 16


def expected_counts(levels: np.ndarray) -> np.ndarray:
    """Return the midpoint of the count range for each level."""
    return np.concatenate([[0], 1.5 * 2.0 ** np.arange(255) - 0.5])[levels]


def get_shard_ids(keys: np.ndarray, shards: int | np.ndarray) -> np.ndarray:
    """Return each key's shard id, partitioning the key space into `shards` equal ranges."""
    return (((keys >> _HALF) * np.uint64(shards)) >> _HALF).view(np.int64)


def count_keys_by_shard(keys: np.ndarray, shards: int) -> pa.RecordBatch:
    """Count keys, returning one row per `shard` with packed `keys` (lower 32 bits) and `counts`."""
    unique_keys, counts = np.unique(keys, return_counts=True)
    shard_ids, sizes = np.unique(get_shard_ids(unique_keys, shards), return_counts=True)
    offsets = sizes_to_offsets(sizes)
    return pa.record_batch(
        {
            "shard": shard_ids.astype(np.int32),
            "keys": split_bytes(unique_keys.astype("<u4"), offsets),
            "counts": split_bytes(counts.astype("<u4"), offsets),
        }
    )


def unpack_column(column: pa.ChunkedArray) -> np.ndarray:
    """Unpack a binary column from `count_keys_by_shard` into a flat integer array."""
    return flatten_bytes(column.combine_chunks())[0].view("<u4").astype(np.uint64)


def _compress(values: np.ndarray) -> bytes:
    # Use one zstd frame per byte plane, since the high bytes of small values compress best.
    planes = values.view(np.uint8).reshape(len(values), -1).T
    frames = [pa.compress(plane.tobytes(), "zstd", asbytes=True) for plane in planes]
    return b"".join([values.nbytes.to_bytes(4, "little"), *frames])


def _decompress(payload: bytes, dtype: str) -> np.ndarray:
    data = pa.decompress(payload[4:], int.from_bytes(payload[:4], "little"), "zstd")
    planes = np.frombuffer(data, np.uint8).reshape(np.dtype(dtype).itemsize, -1)
    return np.stack(planes, axis=1).view(dtype).ravel()


def get_key_addresses(keys: np.ndarray, shards: int) -> np.ndarray:
    """Replace each key's upper 32 bits with its shard id. This address fully determines its level."""
    return (get_shard_ids(keys, shards).view(np.uint64) << _HALF) | (keys & _LOWER)


def encode_lookup_requests(addresses: np.ndarray) -> pa.Table:
    """Delta-encode sorted `addresses` as one row per `shard`, with compressed deltas in `gaps`."""
    shard_ids, sizes = np.unique(addresses >> _HALF, return_counts=True)
    shard_keys = (
        addresses[start:stop].astype("<u4")
        for start, stop in pairwise(sizes_to_offsets(sizes))
    )
    gaps = [_compress(np.diff(keys, prepend=np.uint32(0))) for keys in shard_keys]
    return pa.table(
        {"shard": shard_ids.astype(np.int32), "gaps": pa.array(gaps, pa.binary())}
    )


def decode_lookup_responses(responses: pa.Table) -> np.ndarray:
    """Decode each shard's `levels` into one level per address passed to `encode_lookup_requests`."""
    levels = (
        _decompress(blob, "u1")
        for blob in responses.sort_by("shard")["levels"].to_pylist()
    )
    return np.concatenate([np.zeros(0, np.uint8), *levels])


def _bit_patterns() -> np.ndarray:
    hashes = splitmix64(np.arange(1, _NUM_BIT_PATTERNS + 1, dtype=np.uint64))
    bit_positions = [
        (hashes >> np.uint64(6 * n)) & np.uint64(63) for n in range(BITS_SET)
    ]
    return np.bitwise_or.reduce(np.uint64(1) << np.array(bit_positions))


def _hash_entries(keys: np.ndarray, levels: np.ndarray) -> np.ndarray:
    return splitmix64((keys & _LOWER) | (levels.astype(np.uint64) << _HALF))


def _select_bit_patterns(entries: np.ndarray, patterns: np.ndarray) -> np.ndarray:
    return patterns.take(entries.view(np.int64) & (_NUM_BIT_PATTERNS - 1))


def _initial_levels(keys: np.ndarray, least_level: int) -> np.ndarray:
    return np.where(keys & np.uint64(1), np.uint8(least_level), np.uint8(1))


def build_shard(tallies: pa.Table, least_level: int) -> pa.Table:
    """Merge a shard's rows from `count_keys_by_shard` into filter `bits` sized to its entry count."""
    pairs = np.sort(
        (unpack_column(tallies["keys"]) << _HALF) | unpack_column(tallies["counts"])
    )
    keys = pairs >> _HALF
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    keys, (_, max_level) = keys[starts], np.frexp(
        np.add.reduceat(pairs & _LOWER, starts)
    )
    level = _initial_levels(keys, least_level)
    patterns = _bit_patterns()
    words = np.zeros(
        np.maximum(max_level - level + 1, 0).sum() * BITS_PER_ENTRY // 64 + 1, "<u8"
    )
    while len(keys):
        is_active = level <= max_level
        keys = keys[is_active]
        max_level = max_level[is_active]
        level = level[is_active]
        entries = _hash_entries(keys, level)
        np.bitwise_or.at(
            words,
            get_shard_ids(entries, len(words)),
            _select_bit_patterns(entries, patterns),
        )
        level += 1
    return pa.table({"shard": tallies["shard"][:1], "bits": [words.tobytes()]})


def concat_shards(bitsets: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate consecutive shards, returning their 64-bit words and the shard offsets."""
    buffer, sizes = bytearray(), []
    for bitset in bitsets:
        buffer += bitset
        sizes.append(len(bitset) // 8)
    return np.frombuffer(buffer, "<u8"), sizes_to_offsets(sizes)


class LogFrequencyFilter:
    """Looks up levels in `concat_shards` output, built from all shards or just the keys' shard."""

    def __init__(self, words: np.ndarray, offsets: np.ndarray, least_level: int):
        self._words = words
        self._least_level = least_level
        self._patterns = _bit_patterns()
        self._starts = offsets[:-1]
        self._sizes = np.diff(offsets).astype(np.uint64)

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's last level before the first miss, or 0 if the key is absent."""
        result = np.zeros(len(keys), np.uint8)
        active_idx = np.arange(len(keys))
        level = _initial_levels(keys, self._least_level)
        while len(keys):
            entries = _hash_entries(keys, level)
            shard_ids = get_shard_ids(keys, len(self._sizes))
            word_idx = self._starts.take(shard_ids) + get_shard_ids(
                entries, self._sizes.take(shard_ids)
            )
            pattern = _select_bit_patterns(entries, self._patterns)
            hits = np.flatnonzero(self._words.take(word_idx) & pattern == pattern)
            keys = keys.take(hits)
            active_idx = active_idx.take(hits)
            level = level.take(hits)
            result[active_idx] = level
            level += 1
        return result

    def answer(self, gaps: bytes) -> bytes:
        """Return compressed levels for an `encode_lookup_requests` row. Call on its shard's filter."""
        return _compress(
            self.levels(np.cumsum(_decompress(gaps, "<u4"), dtype=np.uint64))
        )
