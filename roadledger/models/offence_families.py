"""Group differently worded charges into families of the same offence.

String similarity cannot match `EXCESS VELOCITY` to `SPEEDING`, but both are charged against
vehicles with the same contributing factor. Grouping therefore has two steps. Each text is first
fuzzy-matched to a canonical wording it contains, allowing for typos and extra words. Wordings
associated with the same circumstance of the charged vehicle are then grouped into a family.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    regexp_replace,
    sqrt,
    struct,
    to_json,
    trim,
    upper,
    when,
)

from roadledger import labels
from roadledger.functions import predicates as P
from roadledger.functions.measures import row_count, total
from roadledger.functions.scalars import contributing_factors
from roadledger.functions.text import extract_words
from roadledger.models.wordings import (
    MIN_OCCURRENCES,
    most_frequent_text,
    canonicalise_wordings,
)
from roadledger.operators.aggregates import (
    distinct_keys,
    group_count,
    group_sum,
    union_by_name,
)
from roadledger.operators.checkpoints import checkpoint
from roadledger.operators.joins import lookup_join, merge_join
from roadledger.operators.ranking import descending_order, top_per_group
from roadledger.schemas import UNIT_KEY
from roadledger.sources.tables import TableSource, read_table

# A circumstance is associated with a wording if its rate exceeds the base rate across all charged
# vehicles by at least this absolute difference and this many standard errors.
MIN_EXCESS = 0.35
MIN_STANDARD_ERRORS = 3


def _normalise_charges(charges: DataFrame) -> DataFrame:
    """Return each distinct raw charge with its row count and upper-case canonical `wording`."""
    normalised_text = trim(regexp_replace(upper("charge"), r"\P{L}+", " "))
    texts = checkpoint(
        group_count(charges, "charge", name="charge_rows").withColumn(
            "text", normalised_text
        )
    )
    wordings = canonicalise_wordings(
        group_sum(texts.frame, "text", of="charge_rows", name="uses")
    )
    return checkpoint(
        lookup_join(texts.frame, checkpoint(wordings), ["text"]).drop("text")
    ).frame


def _extract_circumstances(units: DataFrame) -> DataFrame:
    """Return one row per distinct vehicle and circumstance."""
    factors = [
        when(factor.isin(*labels.ALCOHOL_FACTORS), "ALCOHOL").otherwise(factor)
        for factor in contributing_factors()
    ]
    is_uninsured = (
        coalesce("fin_resp_type_id", lit(labels.NOT_AVAILABLE)) == labels.NOT_AVAILABLE
    )
    derived_factors = [
        when(P.is_hit_and_run(), "HIT AND RUN"),
        when(is_uninsured, "NO COVER"),
    ]
    circumstance = explode(array(*factors, *derived_factors)).alias("circumstance")
    return units.select(*UNIT_KEY, circumstance).dropna().distinct()


def _find_associated_circumstances(
    charges: DataFrame, normalised: DataFrame, units: DataFrame
) -> DataFrame:
    """Return the most strongly associated circumstance for each wording that has one."""
    wordings = checkpoint(normalised.select("charge", "wording"))
    charged_units = lookup_join(
        charges.select(*UNIT_KEY, "charge"), wordings, ["charge"]
    )
    charged_units = distinct_keys(charged_units, [*UNIT_KEY, "wording"])
    cooccurrences = merge_join(charged_units, _extract_circumstances(units), UNIT_KEY)

    # After the union, each wording's total vehicle count appears under a null circumstance.
    count = col("count")
    vehicle_count = F.sum(when(col("circumstance").isNull(), count))
    pair_counts = group_count(
        union_by_name(cooccurrences, charged_units), "wording", "circumstance"
    )
    checkpointed = checkpoint(pair_counts, vehicles=vehicle_count)
    with_totals = checkpointed.frame.withColumn(
        "size", vehicle_count.over(Window.partitionBy("wording"))
    )
    circumstance_totals = checkpoint(
        group_sum(checkpointed.frame, "circumstance", of=count, name="overall")
    )
    counts = lookup_join(
        with_totals, circumstance_totals, ["circumstance"], spread_by=["wording"]
    )
    size = col("size")
    base_rate = col("overall") / lit(checkpointed.metrics["vehicles"])
    scores = counts.withColumns(
        {
            "excess": count / size - base_rate,
            "error": sqrt(base_rate * (1 - base_rate) / size),
        }
    )
    is_significant = col("excess") >= greatest(
        lit(MIN_EXCESS), MIN_STANDARD_ERRORS * col("error")
    )
    order = descending_order("excess", "circumstance")
    return top_per_group(scores.filter(is_significant), ["wording"], order).select(
        "wording", "circumstance"
    )


def _extract_keywords(wordings: DataFrame) -> DataFrame:
    """Pick a grouping keyword for wordings with no circumstance, such as administrative offences.

    A keyword must appear in several wordings, none of which has an associated circumstance.
    """
    tokens = wordings.select(
        "*", explode(extract_words("wording", 5)).alias("key_word")
    )
    circumstance_count = F.count("circumstance").alias("marked")
    counts = tokens.groupBy("key_word").agg(row_count("sharers"), circumstance_count)
    keywords = checkpoint(counts.filter((col("sharers") > 1) & (col("marked") == 0)))
    candidates = lookup_join(tokens, keywords, ["key_word"], spread_by=["wording"])
    top_keywords = top_per_group(
        candidates, ["wording"], descending_order("sharers", "key_word")
    )
    return top_keywords.select("wording", "key_word")


def charge_offence_families(spark: SparkSession, source: TableSource) -> DataFrame:
    """Return each raw charge text with its row count, canonical `wording` and offence `family`.

    A family is named after its most frequent wording, and `circumstance` is the one its wordings
    share. If most of a family's charges mention speed, all of them are flagged as `speeding`. A
    wording that occurs only once or twice forms its own family. Join the result to `charges` on
    `charge`.
    """
    charges = read_table(spark, source, "charges").filter(col("charge").isNotNull())
    normalised = _normalise_charges(charges)
    associations = _find_associated_circumstances(
        charges, normalised, read_table(spark, source, "units")
    )
    wording_counts = group_sum(normalised, "wording", of="charge_rows", name="uses")
    frequent = wording_counts.filter(col("uses") >= MIN_OCCURRENCES)
    wordings = checkpoint(merge_join(frequent, associations, ["wording"], "left")).frame

    fallback_key = when(coalesce("circumstance", "key_word").isNull(), col("wording"))
    family_key = to_json(struct("circumstance", "key_word", fallback_key))
    members = merge_join(wordings, _extract_keywords(wordings), ["wording"], "left")
    members = checkpoint(members.withColumn("bond", family_key)).frame
    speeding_count = total(when(col("wording").contains(labels.SPEED), col("uses")))
    families = members.groupBy("bond").agg(
        most_frequent_text("wording").alias("family"),
        (2 * speeding_count > F.sum("uses")).alias("speeding"),
    )
    family_lookup = checkpoint(
        lookup_join(members, checkpoint(families), ["bond"], spread_by=["wording"])
    )
    return lookup_join(normalised, family_lookup, ["wording"], "left").select(
        "charge",
        "charge_rows",
        "wording",
        coalesce("family", "wording").alias("family"),
        "circumstance",
        coalesce("speeding", col("wording").contains(labels.SPEED)).alias("speeding"),
    )
