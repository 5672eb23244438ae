"""Relational sources and targets over JDBC.

Snapshot reads split a table into key ranges so that every executor reads a
bounded slice, sized like the copy budget of the slice plan: rows per slice
= budget / average row length. Delivery writes rows (or net changes) in
batches to a target table; merging staged net changes into the target is
left to one statement on the target side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Snapshot copy memory budget (300 MiB) and the slice size used when a
# table has no row-length estimate.
SLICE_BUDGET_BYTES = 314_572_800
SLICE_ROWS_WITHOUT_ESTIMATE = 1_000_000
FETCH_SIZE = 10_000
WRITE_BATCH = 10_000


def slice_count(table_rows: int, avg_row_length: int | None, budget: int = SLICE_BUDGET_BYTES) -> int:
    """Number of bounded slices a snapshot read takes."""
    per_slice = SLICE_ROWS_WITHOUT_ESTIMATE if not avg_row_length else int(budget / avg_row_length + 0.5)
    return table_rows // max(per_slice, 1) + 1


def snapshot_scan(
    spark: SparkSession,
    url: str,
    table: str,
    key_column: str,
    lower: int,
    upper: int,
    table_rows: int,
    avg_row_length: int | None,
    properties: dict | None = None,
) -> DataFrame:
    """Read a whole table in key-range slices (one partition per slice)."""
    props = {"fetchsize": str(FETCH_SIZE), **(properties or {})}
    return spark.read.jdbc(
        url,
        table,
        column=key_column,
        lowerBound=lower,
        upperBound=upper + 1,
        numPartitions=slice_count(table_rows, avg_row_length),
        properties=props,
    )


def database_sink(df: DataFrame, url: str, table: str, *, mode: str = "append", properties: dict | None = None) -> None:
    """Deliver rows to a relational table in batches."""
    props = {"batchsize": str(WRITE_BATCH), **(properties or {})}
    df.write.jdbc(url, table, mode=mode, properties=props)
