"""Declared schemas and readers for the relation, the query log, saved selections and the run log.

Readers take a folder (or a full path) and always apply a declared schema, so a
file with an unexpected layout fails loudly instead of being re-inferred.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FEATURES = [f"col_{i}" for i in range(1, 7)]
ID = "row_id"

TUPLES_SCHEMA = T.StructType(
    [T.StructField(ID, T.LongType())] + [T.StructField(c, T.DoubleType()) for c in FEATURES]
)

QUERY_LOG_SCHEMA = T.StructType(
    [
        T.StructField("q_id", T.LongType()),
        T.StructField("conds", T.StringType()),
        T.StructField("issued_at", T.TimestampType()),
        T.StructField("logged_at", T.TimestampType()),
        T.StructField("source", T.StringType()),
    ]
)

PICKED_ROWS_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField(ID, T.LongType())]
    + [T.StructField(c, T.DoubleType()) for c in FEATURES]
    + [T.StructField("pop", T.LongType()), T.StructField("importance", T.DoubleType())]
)

RUN_LOG_SCHEMA = T.StructType(
    [
        T.StructField("method", T.StringType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("threshold", T.IntegerType()),
        T.StructField("t_read", T.DoubleType()),
        T.StructField("t_popularity", T.DoubleType()),
        T.StructField("t_compute", T.DoubleType()),
        T.StructField("t_write", T.DoubleType()),
        T.StructField("t_total", T.DoubleType()),
    ]
)

TUPLE_CHANGES_SCHEMA = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField(ID, T.LongType()),
        T.StructField("changed_at", T.TimestampType()),
        T.StructField("deleted", T.BooleanType()),
    ]
    + [T.StructField(c, T.DoubleType()) for c in FEATURES]
)

SCHEMAS = {
    "tuple_changes": TUPLE_CHANGES_SCHEMA,
    "tuples": TUPLES_SCHEMA,
    "query_log": QUERY_LOG_SCHEMA,
    "picked_rows": PICKED_ROWS_SCHEMA,
    "run_log": RUN_LOG_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer partitions than the cluster's default parallelism.

    A small file with one row group is read by a single task, and everything
    pipelined after the scan (parsing, exploding, kernels) would run on one
    core.  Large inputs arrive in many splits and are left as they are.
    Projections and filters are still pushed below the repartition into the scan.
    """
    want = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < want:
        return df.repartition(want)
    return df


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, with the declared schema when the table has one."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return spread(reader.parquet(table_path(folder, name)))


def read_tuples(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "tuples")


def read_query_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "query_log")


def read_picked_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "picked_rows")


def read_tuple_changes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "tuple_changes")


def read_run_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "run_log")


def read_run_log_csv(spark: SparkSession, path: str) -> DataFrame:
    """The run log as the timing scripts append it: eight columns, no header."""
    return spark.read.schema(RUN_LOG_SCHEMA).option("header", "false").csv(path)
