"""Distributed `row_number` and `lag` for groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lag,
    lead,
    lit,
    row_number,
    spark_partition_id,
    struct,
)

from roadledger.operators.checkpoints import checkpoint


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    name: str = "place",
) -> DataFrame:
    """Number each group's rows from 1, and add the preceding row as the struct `previous`.

    A plain window would send a whole group to one task. Instead, rows are range-partitioned evenly,
    regardless of group boundaries, and numbered within each partition. A group that spans
    partitions carries over its row count and last row, which costs one small row per partition.
    """
    row_struct = struct(*df.columns)
    group_key = struct(*keys) if keys else lit(0)
    partition_window = Window.partitionBy("_slice", *keys).orderBy(*order)
    # Range boundaries are sampled, so checkpoint to keep them stable across the two reads below.
    partitioned = checkpoint(
        df.repartitionByRange(*keys, *order)
        .withColumn("_slice", spark_partition_id())
        .withColumn("_number", row_number().over(partition_window).cast("long"))
        .withColumn("_previous", lag(row_struct).over(partition_window))
    ).frame

    last_row = F.max(
        struct(group_key.alias("_group"), "_number", row_struct.alias("_last_row"))
    )
    last_rows = (
        partitioned.groupBy("_slice")
        .agg(last_row.alias("tail"))
        .select("_slice", "tail.*")
    )
    offsets = last_rows.select(
        "_group",
        "_last_row",
        lead("_slice").over(Window.orderBy("_slice")).alias("_next_slice"),
        F.sum("_number")
        .over(Window.partitionBy("_group").orderBy("_slice"))
        .alias("_before"),
    )
    continues_group = (col("_slice") == col("_next_slice")) & (
        group_key == col("_group")
    )
    return partitioned.join(broadcast(offsets), continues_group, "left").select(
        *df.columns,
        (col("_number") + coalesce("_before", lit(0))).alias(name),
        coalesce("_previous", "_last_row").alias("previous"),
    )


def global_row_number(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Number all rows from 1 as `place`, without moving them into one partition."""
    return number_rows(df, [], order).drop("previous")
