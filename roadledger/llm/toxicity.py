"""Score toxicity with a sparse logistic regression trained by FTRL-Proximal.

The optimiser follows McMahan et al. (KDD 2013). It is sequential, so the examples are split into
partitions that are trained in parallel, and the weights are averaged (Mann et al., 2009).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from roadledger.llm.blocks import (
    Words,
    split_into_blocks,
    extend_hashes,
    map_blocks,
    bind_group_function,
    sanitise_utf8,
)
from roadledger.operators.checkpoints import checkpoint

# N-gram feature types, as offsets back from a word to the other words in the n-gram: unigrams,
# bigrams, and skip-grams that skip one or two words.
PHRASE_OFFSETS = [(), (1,), (2,), (3,)]
# Word prefixes of these lengths are features too. This is language-independent stemming, so rare
# inflections of an insult share weights.
STEM_LENGTHS = [4, 6]
# Each feature type has its own hash range, so the many rare n-grams do not collide with unigrams.
HASH_BITS = 20
BIAS_INDEX = (len(PHRASE_OFFSETS) + len(STEM_LENGTHS)) << HASH_BITS
# Features record presence, not frequency, so text length alone does not affect the score.
# One value per feature type, then the bias. Smaller values need more examples to have an effect.
FEATURE_VALUES = np.array([1, 0.25, 0.25, 0.25, 0.5, 0.5, 2], np.float32)
# Maximum number of labelled training documents. Larger sets are sampled by a hash of the id.
MAX_EXAMPLES = 50_000
THRESHOLD = 0.5


@dataclass(frozen=True)
class FtrlParams:
    """Hyperparameters. A feature's learning rate is `alpha / (beta + sqrt(sum(gradient**2)))`."""

    alpha: float = 5.0
    beta: float = 1.0
    l1: float = 5.0
    l2: float = 0.0
    epochs: int = 4
    # Weight of a toxic example relative to a clean one, to offset class imbalance.
    toxic_weight: float = 2.0
    # Bytes of training text per partition, which bounds each task's memory use.
    part_bytes: int = 16 << 20

    def weights(self, z: np.ndarray, grad_sq: np.ndarray) -> np.ndarray:
        """Apply the proximal step. A weight is exactly zero wherever `abs(z) <= l1`."""
        thresholded_z = z - z.clip(-self.l1, self.l1)
        return -thresholded_z / ((self.beta + np.sqrt(grad_sq)) / self.alpha + self.l2)


def _split_words(texts: pa.Array) -> Words:
    return Words.split(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pN\pM ]+", " ")
    )


def _to_feature_indices(hashes: np.ndarray, feature_type: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - HASH_BITS)).astype(np.int32) + (
        feature_type << HASH_BITS
    )


def _extract_features(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the feature index at each word and a validity mask, for each feature type."""
    hashes = words.distinct_hashes()[words.index]
    positions = words.positions()
    for feature_type, offsets in enumerate(PHRASE_OFFSETS):
        ngram_hashes = hashes
        for offset in offsets:
            ngram_hashes = extend_hashes(ngram_hashes, np.roll(hashes, offset))
        yield _to_feature_indices(ngram_hashes, feature_type), positions >= max(
            offsets, default=0
        )
    lengths = pc.utf8_length(words.distinct).to_numpy()
    for feature_type, stem_length in enumerate(STEM_LENGTHS, len(PHRASE_OFFSETS)):
        stems = pc.utf8_slice_codeunits(
            words.distinct, 0, stem_length
        ).dictionary_encode()
        features = _to_feature_indices(
            replace(words, distinct=stems.dictionary).distinct_hashes(), feature_type
        )
        yield features[stems.indices.to_numpy()][words.index], (lengths >= stem_length)[
            words.index
        ]


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margin / 2)) / 2


def _extract_feature_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield the distinct feature indices of each text, including the bias."""
    words = _split_words(texts)
    features, is_valid = map(np.column_stack, zip(*_extract_features(words)))
    for start, stop in pairwise(words.bounds):
        yield _distinct(
            np.append(features[start:stop][is_valid[start:stop]], np.int32(BIAS_INDEX))
        )


def _distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[np.diff(sorted_values, prepend=-1) > 0]


def _predict_probabilities(
    texts: pa.Array, features: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    scaled_weights = np.zeros(BIAS_INDEX + 1, np.float32)
    scaled_weights[features] = weights * FEATURE_VALUES[features >> HASH_BITS]
    words = _split_words(texts)
    is_active = scaled_weights != 0
    word_text_ids, pair_keys = words.owners(), []
    for feature_ids, is_valid in _extract_features(words):
        positions = np.flatnonzero(is_active.take(feature_ids) & is_valid)
        pair_keys.append(word_text_ids[positions] * BIAS_INDEX + feature_ids[positions])
    text_ids, feature_ids = np.divmod(_distinct(np.concatenate(pair_keys)), BIAS_INDEX)
    return _sigmoid(
        np.bincount(text_ids, scaled_weights[feature_ids], len(texts))
        + float(scaled_weights[BIAS_INDEX])
    )


def learn_weights(examples: pa.Table, settings: FtrlParams) -> pa.Table:
    """Train on one partition's `text` and `toxic`; return non-zero (`feature`, `weight`) pairs."""
    examples = examples.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    blocks = split_into_blocks(examples["text"].chunks)
    feature_sets = [
        features for block in blocks for features in _extract_feature_sets(block)
    ]
    labels = examples["toxic"].to_pylist()
    rng = np.random.default_rng(0)
    z = np.zeros(BIAS_INDEX + 1, np.float32)
    grad_sq = np.zeros(BIAS_INDEX + 1, np.float32)
    for _ in range(settings.epochs):
        for example_idx in rng.permutation(len(labels)):
            features, is_toxic = feature_sets[example_idx], labels[example_idx]
            values = FEATURE_VALUES.take(features >> HASH_BITS)
            prev_z = z.take(features)
            prev_grad_sq = grad_sq.take(features)
            weights = settings.weights(prev_z, prev_grad_sq)
            error = _sigmoid(weights @ values) - is_toxic
            gradient = error * (settings.toxic_weight if is_toxic else 1) * values
            new_grad_sq = prev_grad_sq + gradient * gradient
            sigma = (np.sqrt(new_grad_sq) - np.sqrt(prev_grad_sq)) / settings.alpha
            z[features], grad_sq[features] = (
                prev_z + gradient - sigma * weights,
                new_grad_sq,
            )
    active = np.flatnonzero(np.abs(z) > settings.l1)
    weights = settings.weights(z[active], grad_sq[active])
    return pa.table(
        {"feature": active.astype(np.int32), "weight": weights.astype(np.float64)}
    )


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse model with at most `BIAS_INDEX + 1` non-zero weights, regardless of training data."""

    features: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        settings: FtrlParams = FtrlParams(),
        max_examples: int = MAX_EXAMPLES,
    ) -> "ToxicityModel":
        """Train on the full texts of up to `max_examples` ids that have a `toxic` label.

        Labels with a null id or value are ignored, and an id with conflicting labels is toxic.
        Duplicate rows count as one example. With no examples, the model never predicts toxic.
        """
        valid_labels = labels.select(
            "doc_id", (col("toxic").cast("int") > 0).alias("toxic")
        ).dropna()
        sampled_labels = (
            valid_labels.groupBy("doc_id")
            .agg(F.max("toxic").alias("toxic"))
            .orderBy(xxhash64("doc_id"), "doc_id")
            .limit(max_examples)
        )
        texts = docs.select("doc_id", sanitise_utf8().alias("text"))
        examples = checkpoint(
            texts.join(broadcast(sampled_labels), "doc_id").distinct()
        )
        if not examples.rows:
            return cls(np.array([BIAS_INDEX]), np.array([-np.inf]))

        num_partitions = math.ceil(examples.size / settings.part_bytes)
        partitioned = examples.frame.withColumn(
            "part", pmod(F.hash("doc_id", "text"), lit(num_partitions))
        )
        partition_weights = partitioned.groupBy("part").applyInArrow(
            bind_group_function(learn_weights, settings), "feature int, weight double"
        )
        mean_weights = (
            partition_weights.groupBy("feature")
            .agg((F.sum("weight") / num_partitions).alias("weight"))
            .toArrow()
        )
        return cls(
            mean_weights["feature"].to_numpy(), mean_weights["weight"].to_numpy()
        )

    def probability(self, spark: SparkSession, text: Column | str = "text") -> Column:
        """Return a column with the probability that `text` is toxic."""
        broadcast_model = spark.sparkContext.broadcast((self.features, self.weights))

        def score_block(texts: pa.Array) -> pa.Array:
            return pa.array(_predict_probabilities(texts, *broadcast_model.value))

        return map_blocks(score_block, sanitise_utf8(text), "double")

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a toxicity `score` for the full text and a 0/1 `predicted` label to each row.

        Null or empty text is scored on the bias alone. Only the text is read, so identical texts
        score the same. Empty input gives empty output. Existing result columns are overwritten.
        """
        scored = docs.withColumn("score", self.probability(docs.sparkSession))
        return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))

    def drop_toxic(self, docs: DataFrame) -> DataFrame:
        """Filter out rows predicted to be toxic, leaving the rest unchanged."""
        return docs.filter(self.probability(docs.sparkSession) < THRESHOLD)
