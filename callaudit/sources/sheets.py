"""Read uploaded rubric sheets, and read and write CSV report exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from callaudit.operators.ordering import number_rows_per_key
from callaudit.schemas import RUBRIC_SHEET_SCHEMA, SCENARIO_COLUMNS
from callaudit.session import checkpoint

# Spreadsheet-style CSV: a header row, quotes escaped by doubling, and whitespace preserved.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_rubric_sheets(
    spark: SparkSession, folder: str, file_format: str = "csv"
) -> DataFrame:
    """Read all CSV, JSON Lines or Parquet sheets under `folder` as strings, in the `rubric_uploads` schema.

    A CSV header that does not match the schema fails the read instead of loading misaligned columns.
    """
    reader = spark.read.option("recursiveFileLookup", True)
    if file_format == "csv":
        sheets = reader.schema(RUBRIC_SHEET_SCHEMA).csv(
            folder, multiLine=True, enforceSchema=False, **CSV_OPTIONS
        )
    elif file_format == "json":
        sheets = reader.schema(RUBRIC_SHEET_SCHEMA).json(folder)
    elif file_format == "parquet":
        sheets = reader.parquet(folder)
    else:
        raise ValueError(f"Unknown sheet format: {file_format}")
    sheet_rows = checkpoint(
        sheets.select(
            F.col("_metadata.file_path").alias("upload_file"),
            F.struct(
                "_metadata.file_block_start", F.monotonically_increasing_id()
            ).alias("place"),
            *[F.col(name).cast("string") for name in SCENARIO_COLUMNS],
        )
    )
    return number_rows_per_key(sheet_rows, ["upload_file"], ["place"], "row_no").select(
        "upload_file", "row_no", *SCENARIO_COLUMNS
    )


def write_csv(df: DataFrame, folder: str) -> None:
    """Write one CSV file per partition to a new folder, preserving sort order across file names.

    Nulls are written as empty cells and empty strings as `""`.
    """
    df.write.csv(folder, lineSep="\n", **CSV_OPTIONS)


def read_csv(spark: SparkSession, folder: str, schema: StructType | str) -> DataFrame:
    """Read CSV files written by `write_csv`."""
    # Spark's default `nullValue` is the empty string, which would also read `""` as null.
    null_sentinel = "\x00null\x00"
    return spark.read.schema(schema).csv(
        folder, multiLine=True, lineSep="\n", nullValue=null_sentinel, **CSV_OPTIONS
    )
