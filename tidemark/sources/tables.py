"""Declared schemas of the replicator's tables and a reader for them.

Catalog, dump and log tables are read with an explicit schema so a job never
depends on inference, and Parquet scans prune to the columns a job uses.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "repl_sources": (
        "source string, dest_schema string, source_db string, status string, "
        "batch_size int, batch_retention string, hexify array<string>, "
        "charset string, registered_at timestamp_ntz"
    ),
    "table_catalog": (
        "table_id bigint, source string, db string, tbl string, "
        "key_cols array<string>, snapshot_file string, snapshot_seq bigint, "
        "snapshot_pos bigint, avg_row_length bigint"
    ),
    "column_catalog": (
        "source string, db string, tbl string, ordinal int, column_name string, "
        "data_type string, column_type string, char_max_length bigint, "
        "num_precision int, num_scale int, is_nullable boolean, "
        "column_default string, is_auto_increment boolean, "
        "enum_labels array<string>, key_kind string"
    ),
    "fk_catalog": (
        "fk_name string, source string, db string, child_tbl string, "
        "child_cols array<string>, parent_tbl string, parent_cols array<string>"
    ),
    "members": (
        "member_id bigint, source string, email string, full_name string, "
        "status string, credit string, birth_date string, created_at string, "
        "last_login string, flags binary, avatar binary, prefs string, "
        "points bigint, login_count int"
    ),
    "rentals": (
        "store_id int, rental_no bigint, source string, member_id bigint, "
        "title string, rented_at string, returned_at string, amount string, "
        "state string, notes string"
    ),
    "audit_trail": (
        "member_id bigint, source string, store_id int, rental_no bigint, "
        "action string, detail string, logged_at string"
    ),
    "row_changes": (
        "source string, db string, tbl string, op string, log_file string, "
        "log_seq bigint, log_pos bigint, row_idx int, event_time bigint, "
        "before string, after string, statement string, batch_id bigint"
    ),
    "batch_ledger": (
        "batch_id bigint, source string, log_file string, log_seq bigint, "
        "log_pos bigint, started boolean, processed boolean, replayed boolean, "
        "created_at timestamp_ntz, processed_at timestamp_ntz, "
        "replayed_at timestamp_ntz"
    ),
    "binlog_raw": (
        "source string, log_file string, log_pos bigint, event_type string, "
        "db string, tbl string, event_time bigint, before_images array<string>, "
        "after_images array<string>, statement string, next_file string"
    ),
}


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


class Tables:
    """Lazy accessor for the tables of one folder: ``Tables(spark, d).row_changes``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)
