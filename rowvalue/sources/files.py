"""Writers for selections, summaries and tables, and helpers for saved selection names.

A saved selection file is named ``<method>_R<n>k_T<t>_<run>.csv``; some are
also stored as a Spark output file inside a folder named after the file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write a header CSV folder, replacing any earlier output.  One part file only on request."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").option("header", "true").csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a header CSV folder written by :func:`write_csv` with a declared schema."""
    return spark.read.schema(schema).option("header", "true").csv(path)


def user_csv(spark: SparkSession, path: str) -> DataFrame:
    """A header CSV file or folder as another program wrote it: all cells as text, quotes inside quotes doubled."""
    return spark.read.option("header", "true").option("escape", '"').csv(path)


# A decimal number with an optional sign, point and exponent between blanks and tabs.
NUMBER = r"^[ \t]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t]*$"


def number_of(text: Column) -> Column:
    """The finite number that a cell spells; null for any other text, such as 'NaN' or '7d'."""
    value = F.when(text.rlike(NUMBER), F.regexp_replace(text, r"[ \t]", "")).try_cast("double")
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def write_table(df: DataFrame, path: str) -> None:
    """Write a Parquet table, replacing any earlier one."""
    df.write.mode("overwrite").parquet(path)


def taking_part(file_name: Column) -> Column:
    """Files an evaluation reads: top-level, lower-case '.csv', no 'timing' in any case."""
    return (
        ~file_name.contains("/")
        & file_name.endswith(".csv")
        & ~F.lower(file_name).contains("timing")
    )


def method_of(file_name: Column) -> Column:
    """The method label: the base name (after any last '/') up to its first '_'."""
    base = F.substring_index(file_name, "/", -1)
    return F.substring_index(base, "_", 1)


def budget_of(file_name: Column) -> Column:
    """The budget T: the digits after the first '_T' in the name, null when absent."""
    at = F.instr(file_name, "_T")
    after = F.substring(file_name, at + 2, 1 << 30)
    digits = F.regexp_extract(after, r"^([0-9]+)", 1)
    return F.when((at > 0) & (digits != ""), digits.try_cast("int"))
