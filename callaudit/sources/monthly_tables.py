"""Reader for the legacy scripts layout: one table of string columns per month, named `scripts_MMYYYY`."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampType

from callaudit.schemas import TABLES
from callaudit.sources.folders import Folders

NULL_MARKER = "NA"


def read_monthly_scripts(spark: SparkSession, directory: str) -> DataFrame:
    """Read all monthly tables in one scan, cast them to the `scripts` schema and derive `period` from the table name."""
    schema = StructType.fromDDL(TABLES["scripts"].columns)
    table_names = [
        name
        for name in Folders(spark).names(directory)
        if re.fullmatch(r"scripts_(0[1-9]|1[0-2])[0-9]{4}", name)
    ]
    if not table_names:
        return spark.createDataFrame([], schema)
    string_schema = ", ".join(
        f"{name} string" for name in schema.names if name != "period"
    )
    return (
        spark.read.schema(string_schema)
        .parquet(*[f"{directory}/{name}" for name in table_names])
        .select(*map(_restore_column_type, schema))
    )


def _restore_column_type(column: StructField) -> Column:
    if column.name == "script_id":
        return F.col(column.name)
    if column.name == "period":
        return F.regexp_replace(
            "_metadata.file_path", ".*/scripts_([0-9]{2})([0-9]{4}).*", "$2$1"
        ).alias(column.name)
    string_value = F.nullif(column.name, F.lit(NULL_MARKER))
    if column.dataType == TimestampType():
        string_value = F.concat(string_value, F.lit("Z"))
    return string_value.try_cast(column.dataType).alias(column.name)
