"""Fuzzy-match free text to canonical wordings, allowing for typos and extra words.

There are few common wordings, so every text is matched against all of them. Unmatched texts are
clustered into typo variants, then matched in the same way against those clusters' wordings.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    overlay,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from roadledger.functions.measures import min_count_for_share, row_count, total
from roadledger.functions.text import extract_trigrams
from roadledger.operators.aggregates import group_count
from roadledger.operators.checkpoints import Checkpoint, checkpoint
from roadledger.operators.graphs import connected_components
from roadledger.operators.joins import lookup_join, merge_join
from roadledger.operators.ranking import top_per_group
from roadledger.session import shuffle_partitions

# Minimum count for a canonical wording, and minimum share for a common one (at most 2,000 qualify).
MIN_OCCURRENCES = 3
COMMON_SHARE = 0.0005
# A text contains a wording if it has this fraction of the wording's trigrams, in order. For short
# wordings, up to half may be missing, provided a single transposition could explain it.
MIN_CONTAINMENT = 0.6
TRIGRAMS_PER_SWAP = 4
# Trigrams are in order if their offsets agree to within this many inserted or deleted characters.
SHIFT_TOLERANCE = 4
# Minimum length for typo clustering. In shorter texts, a single character changes the meaning.
MIN_TYPO_TEXT_LENGTH = 8


def _find_contained_wordings(texts: DataFrame, wordings: DataFrame) -> DataFrame:
    """Find every `wording` in each text (`node`), with `shared` and `missing` trigram counts."""
    # Keep only a trigram's first position in a wording to avoid join fan-out on repetitive text.
    wording_trigrams = (
        wordings.withColumn("pieces", size(array_distinct(extract_trigrams("wording"))))
        .select("*", posexplode(extract_trigrams("wording")).alias("place", "piece"))
        .groupBy("wording", "uses", "pieces", "piece")
        .agg(F.min("place").alias("own_place"))
    )
    # Repartition explicitly: AQE would size partitions by the texts, not the exploded trigrams.
    repartitioned = texts.repartition(shuffle_partitions(texts.sparkSession), "node")
    text_trigrams = repartitioned.select(
        "node", posexplode(extract_trigrams("text")).alias("place", "piece")
    )
    # Assign each offset to two overlapping bands so that nearby offsets always share one.
    band = floor((col("place") - col("own_place")) / SHIFT_TOLERANCE)
    matches = lookup_join(text_trigrams, checkpoint(wording_trigrams), ["piece"])
    matches = matches.withColumn("band", explode(array(band, band + 1)))

    shared = least("count", "pieces")
    missing = col("pieces") - shared
    within_one_swap = missing <= least(shared, lit(TRIGRAMS_PER_SWAP))
    candidates = group_count(
        matches, "node", "wording", "uses", "pieces", "band"
    ).filter((shared >= MIN_CONTAINMENT * col("pieces")) | within_one_swap)
    return candidates.withColumns({"shared": shared, "missing": missing})


def _match_best_wordings(texts: DataFrame, wordings: DataFrame) -> DataFrame:
    """Return the highest-scoring `wording` for each text (`node`) that contains one."""
    shared = col("shared")
    missing = col("missing")
    # Prefer the longest complete match; frequency ranks a wording above its common misspellings.
    # Penalise matches later in the text, where more positions could have matched by chance.
    score = shared - 2 * missing + 2 * log("uses") - 3 * log(greatest("band", lit(1)))
    candidates = _find_contained_wordings(texts, wordings)
    best_matches = top_per_group(
        candidates, ["node"], [score.desc(), asc("band"), asc("wording")]
    )
    return best_matches.select("node", "wording")


def _match_common_wordings(texts: Checkpoint) -> DataFrame:
    """Return the highest-scoring common `wording` for each text (`node`) that contains one."""
    min_count = max(
        MIN_OCCURRENCES, min_count_for_share(COMMON_SHARE, texts.metrics["uses"])
    )
    common = texts.frame.filter(col("uses") >= min_count).withColumnRenamed(
        "text", "wording"
    )
    return _match_best_wordings(texts.frame, common)


def most_frequent_text(text_col: str, count_col: str = "uses") -> Column:
    """Aggregate to the text with the highest count, breaking ties in ascending text order."""
    return F.min(struct(-col(count_col), text_col))[text_col]


def _cluster_typos(texts: DataFrame) -> DataFrame:
    """Cluster typo variants and add each cluster's most frequent `wording` and total `group_uses`.

    Two texts are linked if deleting at most one character from each makes them equal.
    """
    text, length = col("text"), F.length("text")
    deletion_hashes = transform(
        sequence(lit(1), length + 1),
        lambda pos: xxhash64(overlay(text, lit(""), pos, 1)),
    )
    variants = texts.filter(length >= MIN_TYPO_TEXT_LENGTH).select(
        "node", explode(array_distinct(deletion_hashes)).alias("variant")
    )
    variant_counts = variants.groupBy("variant").agg(
        F.min("node").alias("hub"), row_count()
    )
    edges = lookup_join(
        variants, checkpoint(variant_counts.filter(col("count") > 1)), ["variant"]
    )
    components = connected_components(edges.select("node", "hub").distinct())
    cluster_id = coalesce("component", "node").alias("group")
    members = merge_join(texts, components, ["node"], "left").select(
        *texts.columns, cluster_id
    )
    members = checkpoint(members).frame
    clusters = members.groupBy("group").agg(
        most_frequent_text("text").alias("wording"), total("uses").alias("group_uses")
    )
    return lookup_join(members, checkpoint(clusters), ["group"])


def _drop_extended_wordings(wordings: DataFrame) -> DataFrame:
    """Drop wordings that only add words to a more frequent one, returning `wording` and `uses`.

    Matches allow at most one transposition, to avoid merging distinct offences with similar names.
    """

    def count_words(text_col: str) -> Column:
        return size(split(text_col, " "))

    texts = wordings.select("node", "wording", "uses").toDF("node", "text", "own_uses")
    max_missing = when(
        F.length("wording") >= MIN_TYPO_TEXT_LENGTH, TRIGRAMS_PER_SWAP
    ).otherwise(0)
    extended = merge_join(
        _find_contained_wordings(texts, wordings), texts, ["node"]
    ).filter(
        (col("uses") > col("own_uses"))
        & (count_words("text") > count_words("wording"))
        & (col("missing") <= max_missing)
        & (col("shared") >= MIN_CONTAINMENT * col("pieces"))
    )
    return merge_join(wordings, extended.select("node"), ["node"], "left_anti").drop(
        "node"
    )


def _match_rare_wordings(texts: DataFrame) -> DataFrame:
    """Map each `text` to a rare `wording` it contains, falling back to that of its typo cluster."""
    clustered = checkpoint(_cluster_typos(texts)).frame
    candidates = clustered.filter(
        (col("text") == col("wording")) & (col("group_uses") >= MIN_OCCURRENCES)
    )
    candidates = candidates.select("node", "wording", col("group_uses").alias("uses"))
    wordings = checkpoint(_drop_extended_wordings(candidates))
    unmatched = lookup_join(
        clustered, wordings, ["wording"], "left_anti", spread_by=["node"]
    )
    best_matches = _match_best_wordings(unmatched, wordings.frame).toDF(
        "node", "contained"
    )
    with_matches = merge_join(clustered, best_matches, ["node"], "left")
    return with_matches.select(
        "text", coalesce("contained", "wording").alias("wording")
    )


def canonicalise_wordings(text_counts: DataFrame) -> DataFrame:
    """Map each distinct `text`, given its `uses`, to a canonical `wording` (possibly itself)."""
    texts = checkpoint(
        text_counts.withColumn("node", xxhash64("text")), uses=total("uses")
    )
    with_matches = checkpoint(
        merge_join(texts.frame, _match_common_wordings(texts), ["node"], "left")
    ).frame
    rare_matches = _match_rare_wordings(
        with_matches.filter(col("wording").isNull()).drop("wording")
    )
    return with_matches.select("text", "wording").dropna().unionByName(rare_matches)
