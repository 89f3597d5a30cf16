"""Byte-level BPE encoding, character offsets and decoding, built on the tokenizers library."""

import base64
import json
import os
from collections.abc import Callable
from itertools import count, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import make_valid_utf8
from tokenizers import Tokenizer, models, pre_tokenizers

from roadledger.llm.blocks import (
    sizes_to_offsets,
    flatten_bytes,
    split_bytes,
    split_list,
    stream_blocks,
    sanitise_utf8,
)

# Bytes that map to their own code point in a vocabulary. The rest are mapped from U+0100 upwards.
_PRINTABLE_BYTES = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
# Limits of the per-worker token id cache: maximum entries and maximum word length in bytes.
CACHED_WORDS, CACHED_WORD_BYTES = 500_000, 32
# The tokenizers library is fastest on inputs of about this many words.
_WORDS_PER_INPUT = 200


def build_byte_to_char_table() -> list[str]:
    """Return the character that represents each byte in a byte-level vocabulary."""
    code_points = count(0x100)
    return [
        chr(byte if byte in _PRINTABLE_BYTES else next(code_points))
        for byte in range(256)
    ]


def build_tokenizer_json(path: str | os.PathLike) -> str:
    """Convert a rank file to tokenizer JSON, ranking each merge by the token it produces."""
    byte_to_char = build_byte_to_char_table()
    ranks = {}
    for token, rank in map(bytes.split, Path(path).read_bytes().splitlines()):
        ranks["".join(byte_to_char[byte] for byte in base64.b64decode(token))] = int(
            rank
        )
    merges = [
        (token[:split], token[split:])
        for token in sorted(ranks, key=ranks.get)
        for split in range(1, len(token))
        if token[:split] in ranks and token[split:] in ranks
    ]
    tokenizer = Tokenizer(models.BPE(ranks, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    return tokenizer.to_str()


def _is_word_start(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Flag spaces that follow a visible character. No token crosses such a boundary."""
    current, prev1, prev2, prev3 = (
        data.take(positions - n, mode="clip") for n in range(4)
    )
    # Non-ASCII whitespace has the UTF-8 lead byte C2, E1, E2 or E3.
    follows_visible = (
        (prev1 > 0x20) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
    )
    return (current == 0x20) & follows_visible


def _flatten_ids(id_lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened non-null ids and the offsets of each list."""
    ids = id_lists.flatten()
    valid_offsets = sizes_to_offsets(ids.is_valid().to_numpy(zero_copy_only=False))
    offsets = valid_offsets[
        sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
    ]
    return ids.drop_null().to_numpy(), offsets


class TokenizerCodec:
    """Per-worker tokenizer that caches token ids by word to avoid re-encoding repeated words."""

    def __init__(self, tokenizer_json: str, match_special_tokens: bool):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = not match_special_tokens
        self._known: dict[bytes, bytes] = {}

        char_to_byte = {
            char: byte for byte, char in enumerate(build_byte_to_char_table())
        }
        tokens = [b""] * (max(self._tokenizer.get_vocab().values()) + 1)
        for token, token_id in self._tokenizer.get_vocab(
            with_added_tokens=False
        ).items():
            tokens[token_id] = bytes(char_to_byte.get(char, 0) for char in token)
        for token_id, added_token in self._tokenizer.get_added_tokens_decoder().items():
            tokens[token_id] = added_token.content.encode()
        self._tokens = pa.array(tokens)
        data, offsets = flatten_bytes(self._tokens)
        is_char_start = data >> 6 != 0b10
        self._byte_counts = np.diff(offsets)
        self._character_counts = np.diff(
            sizes_to_offsets(is_char_start)[offsets]
        ).astype(np.int32)
        starts_mid_char = ~is_char_start.take(offsets[:-1], mode="clip")
        self._characters_touched = self._character_counts + starts_mid_char

    def _encode_words(self, words: pa.Array) -> list[bytes]:
        data, offsets = flatten_bytes(words)
        is_split = ~_is_word_start(data, offsets)
        is_split[::_WORDS_PER_INPUT] = is_split[-1] = True
        inputs = split_bytes(data, offsets[is_split]).cast(pa.string()).to_pylist()
        encodings = self._tokenizer.encode_batch_fast(inputs, add_special_tokens=False)
        ids = np.concatenate(
            [np.array(encoding.ids, np.int32) for encoding in encodings]
        )
        id_offsets = np.searchsorted(sizes_to_offsets(self._byte_counts[ids]), offsets)
        return split_bytes(ids, id_offsets).to_numpy(zero_copy_only=False).tolist()

    def _ids_of_words(self, distinct_words: pa.Array) -> pa.Array:
        words = distinct_words.to_numpy(zero_copy_only=False).tolist()
        encoded = list(map(self._known.get, words))
        if misses := [i for i, ids in enumerate(encoded) if ids is None]:
            for i, ids in zip(misses, self._encode_words(distinct_words.take(misses))):
                encoded[i] = ids
            entries = (
                (words[i], encoded[i])
                for i in misses
                if len(words[i]) <= CACHED_WORD_BYTES
            )
            self._known.update(islice(entries, CACHED_WORDS - len(self._known)))
        return pa.array(encoded, pa.large_binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and the offsets of each text."""
        data, offsets = flatten_bytes(texts)
        spaces = np.flatnonzero(data == 0x20)
        is_split = np.zeros(len(data) + 1, bool)
        is_split[spaces[_is_word_start(data, spaces)]] = is_split[offsets] = True
        splits = np.flatnonzero(is_split)
        words = split_bytes(data, splits).dictionary_encode()
        ids, word_offsets = flatten_bytes(
            self._ids_of_words(words.dictionary).take(words.indices)
        )
        return ids.view(np.int32), word_offsets[np.searchsorted(splits, offsets)] // 4

    def encode_with_offsets(self, texts: pa.Array) -> pa.Array:
        ids, offsets = self.encode(texts)
        char_pos = sizes_to_offsets(self._character_counts[ids])
        ends = (
            char_pos[1:] - np.repeat(char_pos[offsets[:-1]], np.diff(offsets))
        ).astype(np.int32)
        fields = {
            "ids": ids,
            "starts": ends - self._characters_touched[ids],
            "ends": ends,
        }
        arrays = [split_list(values, offsets) for values in fields.values()]
        return pa.StructArray.from_arrays(arrays, list(fields))

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids, offsets = _flatten_ids(id_lists)
        if len(ids) and not 0 <= ids.min() <= ids.max() < len(self._tokens):
            raise ValueError(
                f"token ids must lie between 0 and {len(self._tokens) - 1}"
            )
        data, token_offsets = flatten_bytes(self._tokens.take(ids))
        return split_bytes(data, token_offsets[offsets])


class ByteBpe:
    """Byte-level BPE tokenizer, broadcast so that workers need no access to the vocabulary file."""

    def __init__(
        self,
        spark: SparkSession,
        tokenizer_json: str,
        match_special_tokens: bool = False,
    ):
        config = json.loads(tokenizer_json)
        pre_tokenizer = config["pre_tokenizer"] or {}
        supported = pre_tokenizer.get("use_regex", True) and not pre_tokenizer.get(
            "add_prefix_space"
        )
        alters_text = any(
            config.get(step) for step in ("normalizer", "truncation", "padding")
        )
        if pre_tokenizer.get("type") != "ByteLevel" or not supported or alters_text:
            raise ValueError(
                "the tokenizer must be byte-level and must leave texts unchanged"
            )
        self._shared = spark.sparkContext.broadcast(
            {"setup": (tokenizer_json, match_special_tokens)}
        )

    @classmethod
    def from_json(
        cls,
        spark: SparkSession,
        path: str | os.PathLike,
        match_special_tokens: bool = False,
    ) -> "ByteBpe":
        """Load a tokenizers JSON file. By default, special tokens are encoded as ordinary text."""
        return cls(spark, Path(path).read_text(encoding="utf-8"), match_special_tokens)

    @classmethod
    def from_ranks(cls, spark: SparkSession, path: str | os.PathLike) -> "ByteBpe":
        """Load a tiktoken rank file, which has no special tokens."""
        return cls(spark, build_tokenizer_json(path))

    def apply(
        self,
        function: Callable[[TokenizerCodec, pa.Array], pa.Array],
        values: Column,
        return_type: str,
    ) -> Column:
        """Apply `function` to blocks of `values`, passing it the worker's codec."""
        broadcast = self._shared

        def apply_with_codec(block: pa.Array) -> pa.Array:
            # Cache the codec on the broadcast value, which a worker reuses across tasks.
            if "codec" not in broadcast.value:
                broadcast.value["codec"] = TokenizerCodec(*broadcast.value["setup"])
            return function(broadcast.value["codec"], block)

        return stream_blocks(apply_with_codec, values, return_type)

    def tokens(self, text: Column | str = "text") -> Column:
        """Tokenise a text into `ids`, with their `starts` and `ends` as code point offsets.

        If a character is split across tokens, each of their spans includes it.
        """
        return_type = "struct<ids: array<int>, starts: array<int>, ends: array<int>>"
        return self.apply(
            TokenizerCodec.encode_with_offsets, sanitise_utf8(text), return_type
        )

    def encode(self, docs: DataFrame) -> DataFrame:
        """Add a `tokens` column with the tokenised text of each row.

        Null or empty texts produce no tokens, and long texts are not truncated. Rows are processed
        independently, so ids, ties and duplicates have no effect, and empty input gives empty
        output. An existing `tokens` column is replaced.
        """
        return docs.withColumn("tokens", self.tokens())

    def decode_bytes(self, ids: Column) -> Column:
        """Decode a list of token ids to bytes. Nulls are skipped; unknown ids raise an error."""
        return self.apply(TokenizerCodec.decode, ids, "binary")

    def decode(self, ids: Column) -> Column:
        """Decode a list of token ids to text.

        Bytes are concatenated before UTF-8 decoding, so a character may span several tokens.
        Incomplete characters are replaced with U+FFFD.
        """
        return make_valid_utf8(self.decode_bytes(ids).cast("string"))
