"""Find vehicles involved in multiple crashes. Only this small subset can link crashes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from roadledger.functions import predicates as P
from roadledger.operators.checkpoints import checkpoint
from roadledger.operators.joins import lookup_join


def get_repeat_vehicle_rows(units: DataFrame, *columns: Column | str) -> DataFrame:
    """Return `vin`, `crash_id` and `columns` for the rows of vehicles in multiple crashes.

    Each row also gets its vehicle's minimum crash ID as `first_crash`.
    """
    valid_units = units.filter(P.has_crash_id() & P.has_full_vin()).select(
        "vin", "crash_id", *columns
    )
    repeat_vins = (
        valid_units.groupBy("vin")
        .agg(
            F.min("crash_id").alias("first_crash"),
            F.max("crash_id").alias("last_crash"),
        )
        .filter(col("first_crash") < col("last_crash"))
    )
    return lookup_join(
        valid_units, checkpoint(repeat_vins.drop("last_crash")), ["vin"], sparse=True
    )
