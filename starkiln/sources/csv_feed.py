"""Strict parser for the source systems' CSV dialect, with line-level validation.

A file has one header line. Fields are comma-separated and mapped by position; nothing is quoted or trimmed, and
an empty field is null. Spark's CSV reader is too permissive for this (what it rejects even depends on the columns a
query reads), so files are read as splittable text and validated with column expressions.

A large file may be split into parts, each with its own header, under a ``file=<anything>.parts`` folder. File names
can be too long for a path, so the name is stored URL-encoded in an extra single-line part under ``part=name``.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructType

from starkiln.functions.text import first_matching_label
from starkiln.operators.joins import lookup_join
from starkiln.operators.shaping import first_oversized_column, union_all
from starkiln.schemas import REJECTS
from starkiln.sources.scratch import stage

# A file with more invalid lines than this is rejected entirely.
MAX_ERRORS = 10

FILE_NAME_PART = "name"

# These patterns only check the format. The cast catches out-of-range values and invalid dates.
_INTEGER_PATTERN = r"[+-]?[0-9]+"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_PATTERNS_BY_TYPE = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "date": _DATE_PATTERN,
    "timestamp_ntz": f"{_DATE_PATTERN}( {_TIME_PATTERN})?",
}

_LINE_COLUMNS = (
    "value AS raw_line",
    "_metadata.file_path AS _path",
    "_metadata.file_block_start = 0 AS _first_block",
    f"endswith(_metadata.file_path, '.parts/part={FILE_NAME_PART}/' || _metadata.file_name) AS _is_name",
)


@dataclass(frozen=True)
class FeedValidationResult:
    """A feed's parsed lines and the validation status of each physical file."""

    schema: StructType
    lines: DataFrame
    parts: DataFrame

    def accepted(self, *extra_columns: str) -> DataFrame:
        """Return the valid, typed rows of accepted files, with ``extra_columns`` such as ``file_name`` first."""
        valid_df = self._with_verdict(F.col("reason").isNull())
        return valid_df.filter(~F.col("file_refused")).select(
            *extra_columns, *self.schema.names
        )

    def rejects(self) -> DataFrame:
        """Return each invalid line with its first error: ``field_count``, ``bad_value`` or ``too_long``."""
        return self._with_verdict(F.col("reason").isNotNull()).select(*REJECTS.names)

    def files(self) -> DataFrame:
        """Return the validation status, data line count and invalid line count of each file."""
        counts = F.sum("n_lines").alias("n_lines"), F.sum("n_bad").alias("n_bad")
        return (
            self.parts.groupBy("_file", "file_name", "file_refused")
            .agg(*counts)
            .drop("_file")
        )

    def first_refused_file(self) -> str | None:
        return self.parts.filter("file_refused").agg(F.min("file_name")).first()[0]

    def _with_verdict(self, condition: Column) -> DataFrame:
        file_status_df = self.parts.select(
            "_path", "_header", "file_name", "file_refused"
        )
        joined_df = lookup_join(
            self.lines.filter(condition & ~F.col("_blank")),
            file_status_df,
            "_path",
            "inner",
        )
        return joined_df.filter(F.col("_line") != F.col("_header"))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of a file, or of all files in a folder or glob."""
    return spark.read.text(path, recursiveFileLookup=True).selectExpr(*_LINE_COLUMNS)


def stream_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the lines of files as they arrive in a folder."""
    return spark.readStream.text(folder, recursiveFileLookup=True).selectExpr(
        *_LINE_COLUMNS
    )


def validate_lines(
    lines_df: DataFrame, schema: StructType, max_errors: int = MAX_ERRORS
) -> FeedValidationResult:
    """Parse and validate ``read_lines`` output or a ``stream_lines`` micro-batch, reading each file exactly once."""
    parsed_df = stage(
        _parse_lines(
            lines_df.withColumn("_line", F.monotonically_increasing_id()), schema
        )
    )
    return FeedValidationResult(
        schema, parsed_df, stage(_validate_file_parts(parsed_df, max_errors))
    )


def file_partition_value(file_name: Column) -> Column:
    """Return the ``file`` partition value for a file's parts. The name is hashed to keep the length fixed."""
    return F.concat(F.sha2(file_name, 256), F.lit(".parts"))


def _parse_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    raw_values = {
        field.name: F.nullif(F.get("_fields", index), F.lit(""))
        for index, field in enumerate(schema)
    }
    typed_df = lines_df.withColumn("_fields", F.split("raw_line", ",")).withColumns(
        {
            field.name: _try_cast_strict(raw_values[field.name], field.dataType)
            for field in schema
        }
    )
    cast_columns = [field.name for field in schema if field.dataType != StringType()]
    checked_df = typed_df.withColumns(
        {
            "_blank": F.trim("raw_line") == "",
            "_miscounted": F.size("_fields") != len(schema),
            "_unfit": first_matching_label(
                {
                    name: F.col(name).isNull() & raw_values[name].isNotNull()
                    for name in cast_columns
                }
            ),
            "_too_wide": first_oversized_column(schema),
        }
    )
    first_error = first_matching_label(
        {
            "field_count": F.col("_miscounted"),
            "bad_value": F.col("_unfit").isNotNull(),
            "too_long": F.col("_too_wide").isNotNull(),
        }
    )
    return checked_df.withColumn(
        "reason", F.when(~F.col("_blank"), first_error)
    ).select(
        *(
            "_path",
            "_first_block",
            "_is_name",
            "_line",
            "_blank",
            "reason",
            *schema.names,
        ),
        F.when(~F.col("_miscounted"), F.coalesce("_unfit", "_too_wide")).alias(
            "column_name"
        ),
        F.when(
            F.col("reason").isNotNull() | F.col("_is_name"), F.col("raw_line")
        ).alias("raw_line"),
    )


def _try_cast_strict(raw_value: Column, data_type: DataType) -> Column:
    if data_type == StringType():
        return raw_value
    return F.when(
        raw_value.rlike(rf"\A{_PATTERNS_BY_TYPE[data_type.simpleString()]}\z"),
        raw_value.try_cast(data_type),
    )


def _validate_file_parts(parsed_df: DataFrame, max_errors: int) -> DataFrame:
    """Find each part's header, count its data lines, and reject it if its logical file exceeds ``max_errors``."""
    header_line_id = F.min(F.when(F.col("_first_block"), F.col("_line")))

    def count_excluding_header(condition: Column) -> Column:
        first_match_id = F.min(
            F.when(F.col("_first_block") & condition, F.col("_line"))
        )
        return F.count_if(condition) - first_match_id.eqNullSafe(header_line_id).cast(
            "int"
        )

    part_stats_df = parsed_df.groupBy("_path").agg(
        header_line_id.alias("_header"),
        count_excluding_header(~F.col("_blank")).alias("n_lines"),
        count_excluding_header(F.col("reason").isNotNull()).alias("n_bad"),
    )
    names_df = parsed_df.filter("_is_name").select(
        "_path", F.url_decode("raw_line").alias("_name")
    )
    logical_path = F.regexp_replace("_path", r"(/file=[^/]*\.parts)/.*", "$1")
    parts_df = union_all([part_stats_df, names_df]).withColumn("_file", logical_path)
    file_window = Window.partitionBy("_file")
    name_from_path = F.url_decode(
        F.replace(F.substring_index("_file", "/", -1), F.lit("+"), F.lit("%2B"))
    )
    status_columns = {
        "file_name": F.coalesce(F.max("_name").over(file_window), name_from_path),
        "file_refused": F.sum("n_bad").over(file_window) > max_errors,
    }
    return (
        parts_df.withColumns(status_columns)
        .filter(F.col("_name").isNull())
        .drop("_name")
    )
