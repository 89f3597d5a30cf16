"""Exact corpus word counts and unigram scoring with add-one smoothing."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    struct,
    xxhash64,
    zeroifnull,
)

from roadledger.functions.measures import row_count, total
from roadledger.llm.blocks import (
    BLOCK_BYTES,
    Words,
    sizes_to_offsets,
    split_into_blocks,
    map_blocks,
    split_list,
    sanitise_utf8,
)
from roadledger.llm.corpus import materialise_table
from roadledger.operators.aggregates import group_sum
from roadledger.session import short_lived_shuffles

# End-of-text token. Words are never empty, so it cannot collide with one.
END_TOKEN = ""
# Counting uses larger blocks than scoring, to pre-aggregate more words before the shuffle.
COUNT_BLOCK_BYTES = 4 * BLOCK_BYTES
# A word is common if its relative frequency exceeds 1 / MAX_COMMON_WORDS. There are therefore fewer
# common words than this, which caps their broadcast at 64 MB. Rare words use a shuffle join.
MAX_COMMON_WORDS = 1 << 22

_PARTIAL_SCORE_SCHEMA = "struct<n_tokens: long, n_common: long, common_logs: double, rare_words: array<string>>"


def tokens_of(texts: pa.Array) -> Words:
    """Tokenise each text: lower-case A-Z, split on ASCII whitespace and append `END_TOKEN`."""
    return Words.split(pc.ascii_lower(texts)).ending_with(END_TOKEN)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in split_into_blocks((batch[0] for batch in batches), COUNT_BLOCK_BYTES):
        tokens = tokens_of(block)
        yield pa.record_batch(
            {"word": tokens.distinct, "count": np.bincount(tokens.index)}
        )


def _score_common_words(
    texts: pa.Array, hashes: np.ndarray, counts: np.ndarray
) -> pa.Array:
    tokens = tokens_of(texts)
    token_hashes = tokens.distinct_hashes()
    positions = np.searchsorted(hashes, token_hashes, "right") - 1
    token_counts = np.where(hashes[positions] == token_hashes, counts[positions], 0)
    is_rare = (token_counts == 0)[tokens.index]
    rare_words = tokens.distinct.take(tokens.index[is_rare])
    fields = {
        "n_tokens": np.diff(tokens.bounds),
        "n_common": np.diff(sizes_to_offsets(~is_rare)[tokens.bounds]),
        "common_logs": tokens.sum_per_text(np.log10(token_counts + 1)[tokens.index]),
        "rare_words": split_list(rare_words, sizes_to_offsets(is_rare)[tokens.bounds]),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


@dataclass(frozen=True)
class Vocabulary:
    """A (`word`, `count`) table with the total (`tokens`) and `distinct` token counts."""

    counts: DataFrame
    tokens: int
    distinct: int

    @classmethod
    def count(cls, docs: DataFrame) -> "Vocabulary":
        """Count tokens across the full texts. Null or empty text yields only the end token."""
        partial_counts = docs.select(sanitise_utf8()).mapInArrow(
            _count_words, "word string, count long"
        )
        with short_lived_shuffles(docs.sparkSession):
            counts = materialise_table(
                group_sum(partial_counts, "word", of="count"), "vocabulary"
            )
        return cls(counts, *counts.agg(total("count"), row_count()).first())

    @property
    def smoothed_total(self) -> int:
        """Total count after add-one smoothing, including one for out-of-vocabulary words."""
        return self.tokens + self.distinct + 1

    def _common_part(self, common_words: int) -> Column:
        common_counts = self.counts.filter(col("count") > self.tokens // common_words)
        table = common_counts.select(xxhash64("word"), "count").toArrow()
        # Prepend a zero sentinel so that the binary search always gives a valid index.
        hashes = np.append(0, table[0].to_numpy()).view(np.uint64)
        order = np.argsort(hashes, kind="stable")
        sorted_counts = hashes[order], np.append(0, table[1].to_numpy())[order]
        broadcast_counts = self.counts.sparkSession.sparkContext.broadcast(
            sorted_counts
        )
        return map_blocks(
            lambda texts: _score_common_words(texts, *broadcast_counts.value),
            sanitise_utf8(),
            _PARTIAL_SCORE_SCHEMA,
        )

    def score(self, docs: DataFrame, common_words: int = MAX_COMMON_WORDS) -> DataFrame:
        """Add `n_tokens`, `n_known` and `base_score` to each row of `docs`, and drop `text`.

        `n_known` counts in-vocabulary tokens, and `base_score` is the log10 probability under
        add-one smoothing. Both are exact over the full text; null or empty text yields only the
        end token. Ids are not read, so they may be missing or duplicated. Empty input gives empty
        output. Existing result columns are overwritten.
        """
        row = struct("*").dropFields("text").alias("row")
        partial_scores = (
            docs.drop("n_tokens", "n_known", "base_score")
            .select(row, self._common_part(common_words).alias("part"))
            .select("row", "part.*", monotonically_increasing_id().alias("serial"))
        )
        partial_scores = materialise_table(partial_scores, "word-scores")

        rare_counts = self.counts.filter(col("count") <= self.tokens // common_words)
        rare_scores = (
            partial_scores.select("serial", explode("rare_words").alias("word"))
            .join(rare_counts.hint("shuffle_hash"), "word")
            .groupBy("serial")
            .agg(row_count("found"), F.sum(log10(col("count") + 1)).alias("rare_logs"))
        )
        log_sum = col("common_logs") + zeroifnull("rare_logs")
        return partial_scores.join(
            rare_scores.hint("shuffle_hash"), "serial", "left"
        ).select(
            "row.*",
            "n_tokens",
            (col("n_common") + zeroifnull("found")).alias("n_known"),
            (log_sum - col("n_tokens") * log10(lit(self.smoothed_total))).alias(
                "base_score"
            ),
        )
