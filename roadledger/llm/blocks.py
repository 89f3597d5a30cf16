"""Helpers for processing text in size-bounded Arrow blocks and tokenising it into NumPy arrays."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from xxhash import xxh64_intdigest

from roadledger.llm.corpus import text_or_empty

# Intermediate arrays are tens of times larger than the text, so batches are split to this size.
BLOCK_BYTES = 2 << 20
# Matches the seed of Spark's `xxhash64`, so word hashes are identical in SQL and Python.
HASH_SEED = 42


def sanitise_utf8(column: Column | str = "text") -> Column:
    """Make text safe to decode in Python: null becomes empty and invalid UTF-8 becomes U+FFFD."""
    return make_valid_utf8(text_or_empty(column))


def release_memory() -> None:
    """Release unused memory to the OS. Spark keeps idle workers alive, so they would retain it."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def bind_group_function(
    func: Callable[..., pa.Table], *args
) -> Callable[[pa.Table], pa.Table]:
    """Bind the trailing arguments of `func` for use with `applyInArrow`."""

    def apply(table: pa.Table) -> pa.Table:
        result = func(table, *args)
        release_memory()
        return result

    return apply


def _lengths(values: pa.Array) -> pa.Array:
    if pa.types.is_struct(values.type):
        return _lengths(values.field(0))
    return (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )(values)


def split_into_blocks(
    arrays: Iterable[pa.Array], limit: int = BLOCK_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive slices of about `limit` bytes or list items, never splitting a value."""
    for values in arrays:
        ends = np.cumsum(_lengths(values).fill_null(0).to_numpy(), dtype=np.int64)
        starts = np.flatnonzero(np.diff(ends // limit, prepend=-1))
        for start, stop in zip(starts, [*starts[1:], len(values)]):
            yield values[start:stop]
        release_memory()


def map_blocks(
    func: Callable[[pa.Array], pa.Array], values: Column, return_type: str
) -> Column:
    """Apply `func` to `values` as an Arrow UDF, one block at a time.

    Multiple such columns on a DataFrame share a Python worker and a single transfer of their input.
    """

    def process_batch(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(block) for block in split_into_blocks([batch])])

    return arrow_udf(process_batch, return_type)(values)


def stream_blocks(
    func: Callable[[pa.Array], pa.Array], values: Column, return_type: str
) -> Column:
    """Like `map_blocks`, but yield results block by block, for output much larger than the input."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(func, split_into_blocks(batches))

    return arrow_udf(process_batches, return_type)(values)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and the offsets that delimit them."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Invert `flatten_bytes` for elements of any width, without copying the data."""
    offsets_buffer = pa.py_buffer(offsets.astype(np.int64) * data.itemsize)
    buffers = [None, offsets_buffer, pa.py_buffer(data.view(np.uint8))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def split_list(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list array by splitting `values` at `offsets`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert the sizes of consecutive segments to offsets."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mix of unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def extend_hashes(ngram_hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """Extend each n-gram hash by one word. The result depends on word order."""
    return splitmix64(ngram_hashes * np.uint64(0x9E3779B97F4A7C15) + word_hashes)


@dataclass(frozen=True)
class Words:
    """A block's dictionary-encoded words: text `i` is `distinct[index[bounds[i]:bounds[i + 1]]]`."""

    distinct: pa.Array
    index: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Tokenise texts on ASCII whitespace."""
        tokens = pc.ascii_split_whitespace(texts)
        is_word = pc.binary_length(tokens.values).to_numpy() > 0
        encoded = tokens.values.filter(is_word).cast(pa.string()).dictionary_encode()
        offsets = sizes_to_offsets(is_word)[tokens.offsets.to_numpy()]
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    def ending_with(self, end_token: str) -> "Words":
        """Return a copy with `end_token` appended to each text. It must not already be a word."""
        return Words(
            pa.concat_arrays([self.distinct, pa.array([end_token])]),
            np.insert(self.index, self.bounds[1:], len(self.distinct)),
            self.bounds + np.arange(len(self.bounds)),
        )

    def distinct_hashes(self) -> np.ndarray:
        words = self.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxh64_intdigest, words, repeat(HASH_SEED)), np.uint64, len(words)
        )

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def positions(self) -> np.ndarray:
        """Return the zero-based position of each word within its text."""
        return np.arange(len(self.index)) - np.repeat(
            self.bounds[:-1], np.diff(self.bounds)
        )

    def sum_per_text(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.owners(), values, len(self.bounds) - 1)
