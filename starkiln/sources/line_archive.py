"""Restore CSV feeds from an archive that stores one row per line: (feed, file_name, line_no, raw_line)."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starkiln import schemas
from starkiln.functions.measures import integer_divide
from starkiln.sources.csv_feed import FILE_NAME_PART, file_partition_value
from starkiln.sources.extracts import read_extract
from starkiln.sources.files import Location
from starkiln.sources.scratch import scratch_path

LINES_PER_PART = 250_000


def restore_files(
    archive_df: DataFrame,
    output_path: str,
    feeds: Collection[str],
    lines_per_part: int = LINES_PER_PART,
) -> None:
    """Write the files of ``feeds`` to the new folder ``output_path``, with one subfolder per feed.

    Files are split into parts of ``lines_per_part`` lines, each repeating the header, so no task writes a huge file.
    """
    part_id = integer_divide(F.col("line_no"), lines_per_part).cast("string")
    lines_df = archive_df.filter(F.col("feed").isin(*feeds)).withColumn("part", part_id)
    header = F.max(F.when(F.col("line_no") == 1, F.col("raw_line")))
    first_line = F.when(
        F.col("part") == FILE_NAME_PART, F.url_encode("file_name")
    ).otherwise(F.col("header"))
    headers_df = (
        lines_df.groupBy("feed", "file_name")
        .agg(
            F.coalesce(header, F.lit("")).alias("header"),
            F.collect_set("part").alias("parts"),
        )
        .withColumn("part", F.explode(F.array_append("parts", FILE_NAME_PART)))
        .select("feed", "file_name", "part", first_line.alias("raw_line"))
    )
    partition_columns = ["feed", "file", "part"]
    (
        headers_df.unionByName(
            lines_df.filter(F.col("line_no") != 1), allowMissingColumns=True
        )
        .repartition("feed", "file_name", "part")
        .withColumn("file", file_partition_value(F.col("file_name")))
        .sortWithinPartitions(*partition_columns, F.asc_nulls_first("line_no"))
        .select(*partition_columns, "raw_line")
        .write.partitionBy(*partition_columns)
        .text(output_path)
    )
    root = Location(archive_df.sparkSession, output_path)
    for feed in feeds:
        partition_folder = root / f"feed={feed}"
        partition_folder.make_folder()
        partition_folder.move_to(root / feed)


def restore_feeds_to_scratch(
    spark: SparkSession, folder: str, feeds: Collection[str] = tuple(schemas.BRONZE)
) -> str:
    """Restore an extract folder's ``feed_lines`` archive to scratch space and return the output path."""
    output_path = scratch_path(spark, "feeds")
    restore_files(read_extract(spark, folder, "feed_lines"), output_path, feeds)
    return output_path
