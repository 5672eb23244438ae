"""Output shapes of the replicated tables.

Replicas keep values as text exactly as the dump or the row image gives
them, with integer columns typed; this lets a replica be compared with its
source without re-rendering decimals or times.
"""

from pyspark.sql import functions as F

from tidemark.functions.convert import INT_TYPES, column_order, specs_by_table
from tidemark.operators.replay import TableShape
from tidemark.sources.tables import Tables

MEMBERS = TableShape(
    key=("member_id",),
    columns=(
        ("member_id", "bigint"),
        ("email", "string"),
        ("full_name", "string"),
        ("status", "string"),
        ("credit", "string"),
        ("last_login", "string"),
        ("points", "bigint"),
        ("login_count", "int"),
    ),
)

RENTALS = TableShape(
    key=("store_id", "rental_no"),
    columns=(
        ("store_id", "int"),
        ("rental_no", "bigint"),
        ("member_id", "bigint"),
        ("title", "string"),
        ("returned_at", "string"),
        ("amount", "string"),
        ("state", "string"),
        ("notes", "string"),
    ),
)

SHAPES = {"members": MEMBERS, "rentals": RENTALS}


def table_shape(tables: Tables, tbl: str) -> TableShape:
    """The shape of a registered table: its own if listed above, else by the catalogs."""
    if tbl in SHAPES:
        return SHAPES[tbl]
    keys = {tuple(r["key_cols"]) for r in tables.table_catalog.where((F.col("tbl") == tbl) & (F.size("key_cols") > 0)).collect()}
    if len(keys) != 1:
        raise ValueError(f"table {tbl!r} needs one key that all its sources declare, not {sorted(keys)}")
    specs = column_order(specs_by_table(tables.column_catalog, tbl))
    columns = [(c.name, c.spark_type if c.data_type in INT_TYPES else "string") for c in specs]
    return TableShape(key=keys.pop(), columns=tuple(columns))
