"""Read text files as numbered lines, using multiple tasks per file."""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id
from pyspark.sql.streaming import DataStreamReader

from roadledger.functions.measures import row_count
from roadledger.operators.checkpoints import checkpoint
from roadledger.operators.joins import lookup_join


def read_blocks(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read the lines of the files at `path`, each with its file path and block offset."""
    return reader.text(path, lineSep="\n", recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("file_id"),
        col("_metadata.file_block_start").alias("block"),
        col("value").alias("line_text"),
    )


def number_lines(blocks: DataFrame) -> DataFrame:
    """Assign a per-file `line_nbr` to each line from `read_blocks`.

    Lines are counted within each block, so the per-file running sum only processes block counts.
    """
    # The IDs depend on how blocks are packed into tasks, so checkpoint them to keep them stable.
    lines = checkpoint(blocks.withColumn("row_id", monotonically_increasing_id())).frame
    sizes = lines.groupBy("file_id", "block").agg(
        row_count("size"), F.max("row_id").alias("last")
    )
    last_line_nbr = F.sum("size").over(Window.partitionBy("file_id").orderBy("block"))
    offsets = sizes.select(
        "file_id", "block", (last_line_nbr - col("last")).alias("shift")
    )
    joined_df = lookup_join(
        lines, checkpoint(offsets), ["file_id", "block"], spread_by=["row_id"]
    )
    line_nbr = col("row_id") + col("shift")
    return joined_df.select("file_id", line_nbr.alias("line_nbr"), "line_text")


def as_delivery(blocks: DataFrame, table: str) -> DataFrame:
    """Convert `read_blocks` output to the `csv_lines` layout, tagged with the target `table`."""
    return number_lines(blocks).withColumn("table_name", lit(table))


def read_delivered_files(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read the files at `path` in the `csv_lines` layout, using each file's path as `file_id`."""
    return as_delivery(read_blocks(spark.read, path), table)
