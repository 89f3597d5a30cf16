"""Shared model utilities: the holdout split and logistic regression."""

from collections.abc import Sequence

from pyspark.ml import Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count_if, lit, posexplode

from roadledger.operators.checkpoints import checkpoint
from roadledger.operators.joins import lookup_join

HOLD_OUT_ONE_IN = 5


def is_held_out() -> Column:
    """Flag holdout rows, splitting by crash to avoid leakage between vehicles in the same crash."""
    return col("crash_id") % HOLD_OUT_ONE_IN == 0


def with_predicted_probability(
    units: DataFrame,
    label_col: str,
    input_cols: Sequence[str],
    encoder: Transformer,
    output_col: str,
) -> DataFrame:
    """Add `held_out` and `output_col`, the probability of `label_col` fitted on the training split.

    `encoder` converts `input_cols` to a `features` vector. Units with identical inputs are grouped
    for training and scoring. The L2 penalty is a standard normal prior on each coefficient, so its
    effect shrinks as the data grows. If the training split lacks either class, every unit gets the
    smoothed base rate.
    """
    is_training = ~col("held_out")
    units = checkpoint(
        units.withColumn("held_out", is_held_out()),
        examples=count_if(is_training),
        positives=count_if(is_training & col(label_col)),
    )
    num_examples = units.metrics["examples"]
    num_positives = units.metrics["positives"]
    if num_positives in (0, num_examples):
        return units.frame.withColumn(
            output_col, lit((num_positives + 0.5) / (num_examples + 1))
        )

    class_counts = array(
        count_if(is_training & ~col(label_col)), count_if(is_training & col(label_col))
    )
    distinct_inputs = checkpoint(
        units.frame.groupBy(*input_cols).agg(class_counts.alias("counts"))
    )
    encoded = encoder.transform(distinct_inputs.frame)
    weighted = encoded.select("features", posexplode("counts").alias("label", "count"))
    model = LogisticRegression(
        weightCol="count",
        regParam=1 / num_examples,
        standardization=False,
        maxIter=40,
        tol=1e-4,
    ).fit(weighted.filter(col("count") > 0))
    scores = model.transform(encoded).select(
        *input_cols, vector_to_array("probability")[1].alias(output_col)
    )
    return lookup_join(units.frame, checkpoint(scores), input_cols)
