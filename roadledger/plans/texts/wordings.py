"""Free-text analyses: top charges, charge spelling normalisation and damaged property terms."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    levenshtein,
    lit,
    sequence,
    struct,
    when,
)

from roadledger.functions import predicates as P
from roadledger.functions.measures import min_count_for_share, total
from roadledger.functions.text import clean_text, extract_words
from roadledger.operators.aggregates import distinct_keys, group_count, group_sum
from roadledger.operators.checkpoints import checkpoint
from roadledger.operators.joins import lookup_join, merge_join
from roadledger.operators.ranking import descending_order, top_per_group
from roadledger.schemas import PERSON_KEY
from roadledger.sources.tables import TableSource, read_table


def top_charges_by_state(
    spark: SparkSession, source: TableSource, n: int = 3
) -> DataFrame:
    """Return the `n` most frequent charges for each driver licence state."""
    state_column = "drvr_lic_state_id"
    charges = read_table(spark, source, "charges").filter(col("charge").isNotNull())
    people = read_table(spark, source, "primary_person").filter(
        col(state_column).isNotNull()
    )
    person_states = distinct_keys(people, [*PERSON_KEY, state_column])
    person_charges = merge_join(
        group_count(charges, *PERSON_KEY, "charge"), person_states, PERSON_KEY
    )
    counts = group_sum(
        person_charges, state_column, "charge", of="count", name="charge_rows"
    )
    top_charges = top_per_group(
        counts, [state_column], descending_order("charge_rows", "charge"), n
    )
    return top_charges.select(state_column, "place", "charge", "charge_rows")


def charge_spelling_map(
    spark: SparkSession,
    source: TableSource,
    common_share: float = 0.002,
    max_edits: int = 2,
) -> DataFrame:
    """Fuzzy-match each cleaned charge text to the closest common text within `max_edits`, if any.

    At most 1 / `common_share` texts can be common. Blocking on length limits the Levenshtein
    comparisons to texts whose lengths differ by at most `max_edits`, which loses no matches.
    """
    raw_counts = group_count(read_table(spark, source, "charges"), "charge")
    cleaned = raw_counts.withColumn("charge_text", clean_text("charge"))
    counts = group_sum(cleaned, "charge_text", of="count", name="charge_rows")
    is_non_empty = col("charge_text") != ""
    texts = checkpoint(
        counts, charge_rows=total(when(is_non_empty, col("charge_rows")))
    )

    min_rows = min_count_for_share(common_share, texts.metrics["charge_rows"])
    length = F.length("charge_text")
    common_texts = texts.frame.filter(
        is_non_empty & (col("charge_rows") >= min_rows)
    ).select(
        col("charge_text").alias("common_text"),
        col("charge_rows").alias("common_rows"),
        explode(sequence(length - max_edits, length + max_edits)).alias("length"),
    )
    with_length = texts.frame.filter(is_non_empty).withColumn("length", length)
    candidates = lookup_join(
        with_length, checkpoint(common_texts), ["length"], "left"
    ).withColumn("edit_distance", levenshtein("charge_text", "common_text", max_edits))
    sort_key = struct("edit_distance", -col("common_rows"), "common_text")
    return (
        candidates.groupBy("charge_text", "charge_rows")
        .agg(F.min(when(col("edit_distance") >= 0, sort_key)).alias("best"))
        .select("charge_text", "charge_rows", "best.common_text", "best.edit_distance")
    )


def damaged_property_terms(spark: SparkSession, source: TableSource) -> DataFrame:
    """Count rows, crashes and fatal crashes for each term in the damaged property text."""
    damages = read_table(spark, source, "damages").filter(~P.reports_no_property())
    fatal_crashes = distinct_keys(
        read_table(spark, source, "units").filter(P.has_deaths()), ["crash_id"]
    )
    fatal_crashes = checkpoint(fatal_crashes.withColumn("fatal", lit(True)))
    terms = lookup_join(damages, fatal_crashes, ["crash_id"], "left").withColumn(
        "term", explode(extract_words("damaged_property"))
    )
    return (
        group_count(terms, "term", "crash_id", "fatal")
        .groupBy("term")
        .agg(
            F.sum("count").alias("damage_rows"),
            count("crash_id").alias("crashes"),
            count("fatal").alias("fatal_crashes"),
        )
    )
