"""Source column types to replica types, and the per-column checks.

Table specs come from the column catalog: one row per source column with
its type name, full declaration, length, precision, scale, nullability and
enum labels. Specs are small and are collected to the driver to build one
``select`` of conversions and checks; the data never leaves the executors.

Type map (source type -> replica type):

* tinyint, smallint: int; int/integer: int, unsigned int: bigint;
  mediumint, bigint: bigint, unsigned bigint: decimal(20,0)
* decimal(p,s): decimal(p,s) (text above 38 digits)
* float, double, real: double
* date: date; datetime, timestamp: timestamp_ntz (all-zero dates are null)
* bit: bigint (unsigned value of its bytes); year: int
* blob family, binary, varbinary, geometry: binary
* char, varchar, text family, enum, set, json: string
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.images import bytes_to_unsigned

INT_TYPES = ("tinyint", "smallint", "mediumint", "int", "integer", "bigint")
BINARY_TYPES = ("tinyblob", "blob", "mediumblob", "longblob", "binary", "varbinary", "geometry")
TEXT_TYPES = ("char", "varchar", "tinytext", "text", "mediumtext", "longtext", "enum", "set", "json")
DATETIME_TYPES = ("datetime", "timestamp")

# Value range of each integer type: (signed min, signed max, unsigned max).
INT_RANGES = {
    "tinyint": (-128, 127, 255),
    "smallint": (-32768, 32767, 65535),
    "mediumint": (-8388608, 8388607, 16777215),
    "int": (-2147483648, 2147483647, 4294967295),
    "integer": (-2147483648, 2147483647, 4294967295),
    "bigint": (-9223372036854775808, 9223372036854775807, 18446744073709551615),
}

CHECKS = ("type", "length", "enum", "not_null")


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    ordinal: int
    data_type: str
    column_type: str
    char_max_length: int | None
    num_precision: int | None
    num_scale: int | None
    is_nullable: bool
    enum_labels: tuple[str, ...] | None
    key_kind: str | None
    is_auto_increment: bool
    column_default: str | None

    @property
    def unsigned(self) -> bool:
        return "unsigned" in (self.column_type or "").lower()

    @property
    def spark_type(self) -> str:
        t = self.data_type.lower()
        if t in ("tinyint", "smallint"):
            return "int"
        if t in ("int", "integer"):
            return "bigint" if self.unsigned else "int"
        if t == "mediumint":
            return "bigint"
        if t == "bigint":
            return "decimal(20,0)" if self.unsigned else "bigint"
        if t in ("decimal", "numeric"):
            p, s = self.num_precision or 10, self.num_scale or 0
            return f"decimal({p},{s})" if p <= 38 else "string"
        if t in ("float", "double", "real"):
            return "double"
        if t == "date":
            return "date"
        if t in DATETIME_TYPES:
            return "timestamp_ntz"
        if t in ("bit",):
            return "bigint"
        if t == "year":
            return "int"
        if t in BINARY_TYPES:
            return "binary"
        return "string"


def spark_type(data_type: str, dims: str | None, is_unsigned: bool) -> str:
    """The replica type of a source type given as its name and the text in its parentheses."""
    sizes = [int(x) for x in re.findall(r"[0-9]+", dims or "")]
    precision, scale = [*sizes, None, None][:2]
    return ColumnSpec("", 0, data_type, "unsigned" if is_unsigned else "", precision, precision, scale, True, None, None, False, None).spark_type


def specs_by_table(column_catalog: DataFrame, tbl: str) -> dict[str, list[ColumnSpec]]:
    """Column specs of table ``tbl`` per source, in ordinal order (collected:
    the catalog holds one row per source column)."""
    rows = (
        column_catalog.where(F.col("tbl") == tbl)
        .dropDuplicates(["source", "tbl", "column_name"])
        .collect()
    )
    out: dict[str, list[ColumnSpec]] = {}
    for r in rows:
        data_type = (r["data_type"] or "").lower()
        decl = _declared(data_type, r["column_type"] or "")
        length = r["char_max_length"]
        if length is None and data_type in ("char", "varchar"):
            length = decl.get("length")
        precision = r["num_precision"] if r["num_precision"] is not None else decl.get("precision")
        scale = r["num_scale"] if r["num_scale"] is not None else decl.get("scale")
        labels = r["enum_labels"] if r["enum_labels"] is not None else decl.get("labels")
        out.setdefault(r["source"], []).append(
            ColumnSpec(
                name=r["column_name"],
                ordinal=r["ordinal"],
                data_type=data_type,
                column_type=r["column_type"] or "",
                char_max_length=length,
                num_precision=precision,
                num_scale=scale,
                is_nullable=bool(r["is_nullable"]),
                enum_labels=tuple(labels) if labels is not None else None,
                key_kind=r["key_kind"],
                is_auto_increment=bool(r["is_auto_increment"]),
                column_default=r["column_default"],
            )
        )
    for v in out.values():
        v.sort(key=lambda s: s.ordinal)
    return out


def _declared(data_type: str, column_type: str) -> dict:
    """Length, precision, scale or enum labels read from a full column
    declaration such as ``decimal(12,2)`` or ``enum('a','b')``; used where the
    catalog's own fields are missing."""
    m = re.match(r"^\s*\w+\s*\((.*)\)", column_type)
    if not m:
        return {}
    inner = m.group(1)
    if data_type in ("enum", "set"):
        return {"labels": [x.replace("''", "'") for x in re.findall(r"'((?:[^']|'')*)'", inner)]}
    nums = [int(x) for x in re.findall(r"\d+", inner)]
    if data_type in ("char", "varchar") and nums:
        return {"length": nums[0]}
    if data_type in ("decimal", "numeric") and nums:
        return {"precision": nums[0], "scale": nums[1] if len(nums) > 1 else 0}
    if data_type == "bit" and nums:
        return {"precision": nums[0]}
    return {}


def _zero_date(text: Column) -> Column:
    return text.rlike(r"^0000-00-00( 00:00:00(\.0+)?)?$")


def convert(raw: Column, spec: ColumnSpec, *, binary_as_hex: bool = False) -> tuple[Column, Column]:
    """(converted value, conversion failed) for one column.

    ``raw`` is the dump value (bytes for binary and bit columns) or, with
    ``binary_as_hex``, the text of a row image (hex for binary, a number for
    bit). Failure is only reported for non-null input.
    """
    t = spec.data_type
    target = spec.spark_type
    if t == "bit":
        if binary_as_hex:
            text = raw.cast("string")
            val = text.try_cast("decimal(20,0)")
            ok = text.rlike(r"^[0-9]+$") & val.isNotNull()
        else:
            val = bytes_to_unsigned(raw)
            ok = F.lit(True)
        n = spec.num_precision or 64
        ok = ok & (val < F.lit(str(2**n)).cast("decimal(38,0)"))
        return F.when(ok, val.cast("bigint")), raw.isNotNull() & ~ok
    if target == "binary":
        if binary_as_hex:
            text = raw.cast("string")
            ok = text.rlike(r"^([0-9a-fA-F]{2})*$")
            return F.when(ok, F.unhex(text)), raw.isNotNull() & ~ok
        return raw.cast("binary"), F.lit(False)
    text = raw.cast("string")
    if t in INT_TYPES:
        lo, hi, uhi = INT_RANGES[t]
        lo, hi = (0, uhi) if spec.unsigned else (lo, hi)
        num = text.try_cast("decimal(38,0)")
        ok = (
            F.trim(text).rlike(r"^[+-]?[0-9]+$")
            & num.isNotNull()
            & (num >= F.lit(str(lo)).cast("decimal(38,0)"))
            & (num <= F.lit(str(hi)).cast("decimal(38,0)"))
        )
        return F.when(ok, num.cast(target)), text.isNotNull() & ~ok
    if t in ("decimal", "numeric") and target != "string":
        val = F.trim(text).try_cast(target)
        ok = F.trim(text).rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$") & val.isNotNull()
        return F.when(ok, val), text.isNotNull() & ~ok
    if t in ("float", "double", "real"):
        val = text.try_cast("double")
        return val, text.isNotNull() & val.isNull()
    if t == "date":
        zero = _zero_date(text)
        val = F.when(~zero, text.try_cast("date"))
        ok = zero | (text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & val.isNotNull())
        return F.when(ok, val), text.isNotNull() & ~ok
    if t in DATETIME_TYPES:
        zero = _zero_date(text)
        val = F.when(~zero, text.try_cast("timestamp_ntz"))
        ok = zero | (text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$") & val.isNotNull())
        return F.when(ok, val), text.isNotNull() & ~ok
    if t == "year":
        val = text.try_cast("int")
        return val, text.isNotNull() & val.isNull()
    return text, F.lit(False)


def check_failures(raw: Column, value: Column, conv_failed: Column, spec: ColumnSpec) -> list[tuple[str, Column]]:
    """Named failed-check conditions of one column, in check order."""
    out = [("type", conv_failed)]
    if spec.data_type in ("varchar", "char") and spec.char_max_length is not None:
        out.append(("length", raw.isNotNull() & (F.char_length(raw.cast("string")) > spec.char_max_length)))
    if spec.data_type == "enum" and spec.enum_labels is not None:
        out.append(("enum", raw.isNotNull() & ~raw.cast("string").isin(*spec.enum_labels)))
    if not spec.is_nullable:
        # Null after conversion: an all-zero date, or a value that failed to
        # convert (which is reported under "type" as well).
        out.append(("not_null", value.isNull()))
    return out


def per_source(specs: dict[str, list[ColumnSpec]], build) -> dict[str, Column]:
    """Combine per-source column expressions into one expression per column,
    choosing by ``source`` where sources declare a column differently."""
    names: list[str] = []
    for cols in specs.values():
        for s in cols:
            if s.name not in names:
                names.append(s.name)
    out = {}
    for n in names:
        variants = {}
        for src, cols in specs.items():
            for s in cols:
                if s.name == n:
                    variants.setdefault(s, []).append(src)
        if len(variants) == 1:
            out[n] = build(next(iter(variants)))
        else:
            expr = None
            for s, srcs in variants.items():
                cond = F.col("source").isin(*srcs)
                expr = F.when(cond, build(s)) if expr is None else expr.when(cond, build(s))
            out[n] = expr
    return out


def column_order(specs: dict[str, list[ColumnSpec]]) -> list[ColumnSpec]:
    """One spec per column name in declared order (first source's declaration)."""
    seen: dict[str, ColumnSpec] = {}
    for cols in specs.values():
        for s in cols:
            seen.setdefault(s.name, s)
    return sorted(seen.values(), key=lambda s: s.ordinal)


def conform(dump: DataFrame, specs: dict[str, list[ColumnSpec]], keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed columns in declared order plus ``source`` and ``_failures``:
    array of ``struct(column_name, failed_check)`` (empty when the row passes),
    and ``_rejected``: the unconverted row as JSON if it fails, else null.
    ``keep`` names extra columns passed through unchanged.

    One projection over the distinct dump rows; no shuffle beyond the
    distinct.
    """
    order = column_order(specs)
    values, failures = [], []
    for spec0 in order:
        name = spec0.name
        raw = F.col(name)

        def val_of(s, raw=raw):
            return convert(raw, s)[0].cast(s.spark_type)

        def fails_of(s, raw=raw):
            v, bad = convert(raw, s)
            conds = check_failures(raw, v, bad, s)
            return F.array(
                *[F.when(c, F.struct(F.lit(s.name).alias("column_name"), F.lit(k).alias("failed_check"))) for k, c in conds]
            )

        v = per_source({k: [s for s in c if s.name == name] for k, c in specs.items()}, val_of)[name]
        f = per_source({k: [s for s in c if s.name == name] for k, c in specs.items()}, fails_of)[name]
        values.append(v.alias(name))
        failures.append(f)
    fails = F.array_compact(F.flatten(F.array(*failures)))
    names = [s.name for s in order]
    ordered = [
        values[names.index(c)] if c in names else F.col(c)
        for c in dump.columns
        if c in names or c == "source"
    ]
    given = F.to_json(F.struct(*[c for c in dump.columns if c not in keep]), {"ignoreNullFields": "false"})
    return dump.select(*ordered, *keep, fails.alias("_failures"), given.alias("_rejected")).withColumn(
        "_rejected", F.when(F.size("_failures") > 0, F.col("_rejected"))
    )


# Source character sets: the encoding Spark writes, and what it cannot hold.
# utf8 takes at most three bytes a character, utf8mb4 four.
CHARSETS = {
    "utf8": ("UTF-8", r"[^\x{0}-\x{FFFF}]"),
    "utf8mb3": ("UTF-8", r"[^\x{0}-\x{FFFF}]"),
    "utf8mb4": ("UTF-8", None),
    "latin1": ("ISO-8859-1", r"[^\x{0}-\x{FF}]"),
    "ascii": ("US-ASCII", r"[^\x{0}-\x{7F}]"),
    "ucs2": ("UTF-16BE", r"[^\x{0}-\x{FFFF}]"),
    "utf16": ("UTF-16BE", None),
    "utf16le": ("UTF-16LE", None),
}


def encoded(text: Column, charset: Column) -> Column:
    """The bytes of a text in a source character set; each character it lacks becomes one ``?``."""
    out = F.raise_error(F.concat(F.lit("unknown character set "), charset)).cast("binary")
    for name, (encoding, outside) in CHARSETS.items():
        fitted = F.regexp_replace(text, outside, "?") if outside else text
        out = F.when(F.lower(charset) == name, F.encode(fitted, encoding)).otherwise(out)
    return F.when(text.isNotNull(), out)


def text_columns(df: DataFrame, specs: list[ColumnSpec], charset: str, skip_types: tuple[str, ...] = ()) -> DataFrame:
    """Render every column as bytes in ``charset``, except bit columns and those of ``skip_types``."""
    if charset.lower() not in CHARSETS:
        raise ValueError(f"charset {charset!r} is not supported")
    text = [s.name for s in specs if s.data_type not in (*skip_types, "bit") and s.spark_type != "binary"]
    return df.withColumns({n: encoded(F.col(n).cast("string"), F.lit(charset)) for n in text})
