"""The run log: timing lines of earlier selection runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rows_of(dataset) -> F.Column:
    """1000 × the digits of the first 'R_<digits>k' in a path (case-sensitive); null without a match."""
    digits = F.regexp_extract(dataset, r"R_([0-9]+)k", 1)
    return F.when(digits != "", digits.try_cast("long") * F.lit(1000))


def runtime_by_size(log: DataFrame) -> DataFrame:
    """One row per line: ``method, dataset, threshold, rows, t_total``."""
    return log.select("method", "dataset", "threshold", rows_of(F.col("dataset")).alias("rows"), "t_total")


def phase_time_summary(log: DataFrame) -> DataFrame:
    """Per method over distinct lines: runs, mean phase times and the popularity share of the total."""
    distinct = log.distinct()
    return distinct.groupBy("method").agg(
        F.count("*").alias("runs"),
        F.avg("t_read").alias("mean_read"),
        F.avg("t_popularity").alias("mean_popularity"),
        F.avg("t_compute").alias("mean_compute"),
        F.avg("t_write").alias("mean_write"),
        F.avg("t_total").alias("mean_total"),
        F.when(F.sum("t_total") != 0, F.sum("t_popularity") / F.sum("t_total")).alias("popularity_share"),
    )
