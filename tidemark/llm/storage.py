"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidemark.sources.sinks import work_folder, write_table


def saved(df: DataFrame) -> DataFrame:
    """``df`` written as Parquet and read back.

    Survives lost executors, and Spark plans on with the true size. A
    checkpoint would keep the estimate of the plan it replaces, which loops
    of joins inflate without bound.
    """
    return write_table(df, work_folder(df.sparkSession, "step"))
