"""Score texts with an n-gram model whose counts are stored in a log-frequency Bloom filter.

Each order is interpolated with the next lower one, down to add-one smoothed unigrams, and more
frequent contexts get more weight. By default every n-gram is stored, including singletons.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    shiftleft,
    spark_partition_id,
    struct,
)

from roadledger.functions.measures import row_count, total
from roadledger.llm import bloom_counts
from roadledger.llm.blocks import (
    Words,
    sizes_to_offsets,
    split_into_blocks,
    extend_hashes,
    map_blocks,
    bind_group_function,
    release_memory,
    sanitise_utf8,
)
from roadledger.llm.bloom_counts import (
    LogFrequencyFilter,
    expected_counts,
    concat_shards,
)
from roadledger.llm.corpus import materialise_bucketed_table, text_or_empty
from roadledger.llm.vocabulary import COUNT_BLOCK_BYTES, Vocabulary, tokens_of
from roadledger.operators.checkpoints import Checkpoint, checkpoint
from roadledger.session import short_lived_shuffles, shuffle_partitions

ORDER = 3
# Minimum count for storing an n-gram of two or more words. Must be a power of two.
# Above 1 the model is deficient: pruned probability mass is not redistributed to the lower orders.
MIN_COUNT = 1
# A context seen c times has the interpolation weight MAX_TRUST * c / (c + PRIOR_COUNT).
MAX_TRUST, PRIOR_COUNT = 0.4, 200.0
# Approximate maximum number of n-grams aggregated by one task.
NGRAMS_PER_SHARD = 4_000_000
# Approximate broadcast size limit. Shards beyond it are queried remotely, with identical scores.
BROADCAST_BYTES = 128 << 20
# The shards to broadcast are collected in chunks, since collecting copies them several times.
_CHUNK_BYTES = 16 << 20
# Minimum size counted per text when batching texts into lookup requests of `COUNT_BLOCK_BYTES`.
_MIN_TEXT_BYTES = 256

_HIGHER_ORDER_FLAG = np.uint64(1)


def _unigram_keys(tokens: Words) -> np.ndarray:
    return tokens.distinct_hashes() & ~_HIGHER_ORDER_FLAG


def _higher_order_keys(
    tokens: Words, word_keys: np.ndarray, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the keys of the n-grams ending at each token and a validity mask, from bigrams up.

    A valid n-gram lies within one text. The previous text's end token serves as the start token.
    """
    keys = unigrams = word_keys[tokens.index]
    positions = tokens.positions()
    for length in range(2, order + 1):
        keys = extend_hashes(np.roll(keys, 1), unigrams) | _HIGHER_ORDER_FLAG
        yield keys, positions >= length - 2


def _all_ngram_keys(tokens: Words, order: int) -> np.ndarray:
    word_keys = _unigram_keys(tokens)
    ngram_keys = [
        keys[is_valid]
        for keys, is_valid in _higher_order_keys(tokens, word_keys, order)
    ]
    return np.concatenate([word_keys[tokens.index], *ngram_keys])


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int, shards: int
) -> Iterator[pa.RecordBatch]:
    for block in split_into_blocks((batch[0] for batch in batches), COUNT_BLOCK_BYTES):
        yield bloom_counts.count_keys_by_shard(
            _all_ngram_keys(tokens_of(block), order), shards
        )


def _log_probabilities(
    tokens: Words,
    levels_of: Callable[[np.ndarray], np.ndarray],
    order: int,
    smoothed_total: int,
) -> pa.Array:
    word_keys = _unigram_keys(tokens)
    levels = levels_of(word_keys)[tokens.index]
    probs = (expected_counts(levels) + 1) / smoothed_total
    for keys, is_valid in _higher_order_keys(tokens, word_keys, order):
        ctx_levels = np.roll(levels, 1) * is_valid
        # An n-gram is at most as frequent as its prefix or suffix; this cuts probes and false hits.
        max_levels = np.minimum(levels, ctx_levels)
        candidates = np.flatnonzero(max_levels)
        levels = np.zeros_like(levels)
        levels[candidates] = np.minimum(
            levels_of(keys[candidates]), max_levels[candidates]
        )
        ctx_counts = expected_counts(ctx_levels)
        probs += (
            MAX_TRUST
            * (expected_counts(levels) - ctx_counts * probs)
            / (ctx_counts + PRIOR_COUNT)
        )
    return pa.array(tokens.sum_per_text(np.log10(probs)))


def _assign_request_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    total_bytes = 0
    for sizes in batches:
        offsets = total_bytes + sizes_to_offsets(
            np.maximum(sizes.to_numpy(), _MIN_TEXT_BYTES)
        )
        total_bytes = offsets[-1]
        yield pa.array(offsets[:-1] // COUNT_BLOCK_BYTES)


def _materialise_requests(docs: DataFrame) -> DataFrame:
    """Save each `row` with its text `size`, `request` id and `serial` (consecutive per request)."""
    rows = docs.select(
        struct("*").alias("row"), octet_length(text_or_empty()).alias("size")
    )
    local_id = arrow_udf(_assign_request_ids, "long").asNondeterministic()("size")
    request_id = shiftleft(spark_partition_id().cast("long"), 32) + local_id
    numbered = rows.withColumns(
        {"request": request_id, "serial": monotonically_increasing_id()}
    )
    return materialise_bucketed_table(numbered, "request", "texts-to-score")


@dataclass(frozen=True)
class BloomLanguageModel:
    """N-gram model with filter `shards` (`shard`, `bits`) and the corpus's exact `vocabulary`."""

    shards: Checkpoint
    shard_count: int
    vocabulary: Vocabulary
    order: int
    least_level: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        order: int = ORDER,
        min_count: int = MIN_COUNT,
        ngrams_per_shard: int = NGRAMS_PER_SHARD,
    ) -> "BloomLanguageModel":
        """Fit the model on all n-grams of the full texts, including duplicates. Input may be empty.

        Counts are pre-aggregated per block before the shuffle and sharded by hash, so frequent
        words or passages do not cause skew.
        """
        if order < 1 or min_count < 1 or min_count.bit_count() != 1:
            raise ValueError(
                "the order must be positive, and the least count a power of two"
            )
        vocabulary = Vocabulary.count(docs)
        min_level = min_count.bit_length()
        shard_count = order * vocabulary.tokens // ngrams_per_shard + 1
        counts = docs.select(sanitise_utf8()).mapInArrow(
            partial(_count_ngrams, order=order, shards=shard_count),
            "shard int, keys binary, counts binary",
        )
        # Assign the equally sized shards round-robin; hash partitioning would load tasks unevenly.
        partitioned = counts.repartitionById(
            min(shard_count, shuffle_partitions(docs.sparkSession)), "shard"
        )
        shards = partitioned.groupBy("shard").applyInArrow(
            bind_group_function(bloom_counts.build_shard, min_level),
            "shard int, bits binary",
        )
        table = materialise_bucketed_table(shards, "shard", "filter")
        num_rows, size = table.agg(row_count(), total(octet_length("bits"))).first()
        return cls(
            Checkpoint(table, num_rows, size, {}),
            shard_count,
            vocabulary,
            order,
            min_level,
        )

    def score(
        self, docs: DataFrame, broadcast_bytes: int = BROADCAST_BYTES
    ) -> DataFrame:
        """Add a `score` column with the log10 probability of each full text and its end token.

        Null or empty texts are scored as the end token alone. Ids are not read, so they may be null
        or duplicated. Identical texts get the same score, and empty input gives empty output. An
        existing `score` column is replaced.
        """
        scores = partial(
            _log_probabilities,
            order=self.order,
            smoothed_total=self.vocabulary.smoothed_total,
        )
        broadcast_limit = max(broadcast_bytes, 0)
        if self.shards.size > broadcast_limit:
            # Hashing makes the shards roughly equal in size.
            num_local_shards = int(
                self.shard_count * broadcast_limit // self.shards.size
            )
            return self._score_at_shards(docs.drop("score"), scores, num_local_shards)

        broadcast = self._broadcast(self.shard_count)
        min_level = self.least_level

        def score_block(texts: pa.Array) -> pa.Array:
            return scores(
                tokens_of(texts), LogFrequencyFilter(*broadcast.value, min_level).levels
            )

        return docs.withColumn(
            "score", map_blocks(score_block, sanitise_utf8(), "double")
        )

    def _broadcast(self, num_local_shards: int) -> Broadcast:
        """Broadcast the first `num_local_shards` shards, with empty placeholders for the rest."""
        shards = self.shards.frame
        shards_per_chunk = (
            self.shard_count * _CHUNK_BYTES // max(self.shards.size, 1) + 1
        )

        def iter_shards() -> Iterator[bytes]:
            for start in range(0, num_local_shards, shards_per_chunk):
                shard_ids = range(
                    start, min(start + shards_per_chunk, num_local_shards)
                )
                bits = dict(
                    shards.filter(col("shard").between(start, shard_ids[-1])).collect()
                )
                yield from (bits.pop(shard_id, bytes(8)) for shard_id in shard_ids)
            yield from [bytes(8)] * (self.shard_count - num_local_shards)

        return shards.sparkSession.sparkContext.broadcast(concat_shards(iter_shards()))

    def _score_at_shards(
        self, docs: DataFrame, scores: Callable[..., pa.Array], num_local_shards: int
    ) -> DataFrame:
        """Score texts by broadcasting `num_local_shards` shards and querying the rest remotely.

        Each request sends its distinct keys to the remote shards and receives their levels. Texts
        and shards stay in their buckets, so only keys, levels and scores are shuffled.
        """
        order = self.order
        shard_count = self.shard_count
        min_level = self.least_level
        rows = _materialise_requests(docs)
        broadcast = self._broadcast(num_local_shards)

        def iter_blocks(texts: pa.Table) -> Iterator[Words]:
            return map(tokens_of, split_into_blocks([texts["text"].combine_chunks()]))

        def locate_remote_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            is_remote = (
                bloom_counts.get_shard_ids(keys, shard_count) >= num_local_shards
            )
            return (
                bloom_counts.get_key_addresses(keys.compress(is_remote), shard_count),
                is_remote,
            )

        def get_lookup_addresses(blocks: Iterable[Words]) -> np.ndarray:
            addresses = np.concatenate(
                [locate_remote_keys(_all_ngram_keys(b, order))[0] for b in blocks]
            )
            addresses.sort()
            return np.append(
                addresses[:1], addresses[1:][addresses[1:] != addresses[:-1]]
            )

        def build_lookups(texts: pa.Table) -> pa.Table:
            lookups = bloom_counts.encode_lookup_requests(
                get_lookup_addresses(iter_blocks(texts))
            )
            return lookups.append_column(
                "request", pa.repeat(texts["request"][0], len(lookups))
            )

        def query_shard(lookups: pa.Table, shard: pa.Table) -> pa.Table:
            bits = shard["bits"].to_pylist() or [bytes(8)]
            bloom = LogFrequencyFilter(*concat_shards(bits), min_level)
            levels = pa.array(
                [bloom.answer(gaps.as_py()) for gaps in lookups["gaps"]], pa.binary()
            )
            return lookups.select(["request", "shard"]).append_column("levels", levels)

        def score_request(texts: pa.Table, responses: pa.Table) -> pa.Table:
            texts = texts.sort_by("serial")
            blocks = list(iter_blocks(texts))
            bloom = LogFrequencyFilter(*broadcast.value, min_level)
            requested = get_lookup_addresses(blocks)
            results = bloom_counts.decode_lookup_responses(responses)

            def lookup_levels(keys: np.ndarray) -> np.ndarray:
                levels, (addresses, is_remote) = np.zeros(
                    len(keys), np.uint8
                ), locate_remote_keys(keys)
                local_idx = np.flatnonzero(~is_remote)
                remote_idx = np.flatnonzero(is_remote)
                levels[local_idx] = bloom.levels(keys[local_idx])
                # Search in ascending order for CPU cache locality.
                sort_idx = np.argsort(addresses)
                levels[remote_idx[sort_idx]] = results[
                    np.searchsorted(requested, addresses[sort_idx])
                ]
                return levels

            log_probs = pa.concat_arrays(
                [scores(tokens, lookup_levels) for tokens in blocks]
            )
            release_memory()
            request = texts["request"][:1]
            first = texts["serial"][:1]
            return pa.table(
                {"request": request, "first": first, "scores": [log_probs.to_numpy()]}
            )

        def group_by_request() -> GroupedData:
            texts = rows.select(
                "request", "serial", sanitise_utf8("row.text").alias("text")
            )
            return texts.groupBy("request")

        # Replicate the shards when scoring a corpus much larger than the training corpus.
        max_ngrams = order * rows.agg(total(col("size") / 2 + 1)).first()[0]
        num_replicas = max(
            math.ceil(max_ngrams / shard_count / (4 * NGRAMS_PER_SHARD)), 1
        )
        remote_shards = self.shards.frame.filter(col("shard") >= num_local_shards)
        replicas = remote_shards.withColumn(
            "lane", explode(lit(list(range(num_replicas))))
        )
        cogroup_keys = ["shard", "lane"] if num_replicas > 1 else ["shard"]
        responses = (
            group_by_request()
            .applyInArrow(
                bind_group_function(build_lookups),
                "shard int, gaps binary, request long",
            )
            .withColumn("lane", pmod(F.hash("request"), lit(num_replicas)))
            .groupBy(cogroup_keys)
            .cogroup(replicas.groupBy(cogroup_keys))
            .applyInArrow(query_shard, "request long, shard int, levels binary")
        )
        cogrouped = group_by_request().cogroup(responses.groupBy("request"))
        scored = cogrouped.applyInArrow(
            score_request, "request long, first long, scores array<double>"
        )
        with short_lived_shuffles(docs.sparkSession):
            scored = checkpoint(scored).frame
        score = col("scores")[(col("serial") - col("first")).cast("int")].alias("score")
        return rows.join(scored.hint("shuffle_hash"), "request").select("row.*", score)
