"""JSON row images.

The staged log stores each row image as a JSON object: numbers as JSON
numbers, decimals and times as strings, binary as lower-case hex, SQL null
as JSON null. Images are read through Spark's variant type, which keeps
decimal numbers digit for digit, and then as a ``map<string,string>`` so a
field's text is available without knowing the table's schema.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_image(image: Column | str) -> Column:
    """The image parsed once into Spark's variant type (null if not JSON).

    Reading fields from the variant is much cheaper than turning it into a
    map; parse into a column once and read fields with ``vfield``.
    """
    col = F.col(image) if isinstance(image, str) else image
    return F.try_parse_json(col)


def is_object(v: Column) -> Column:
    """A parsed image is a JSON object (a struct read of no fields succeeds
    only for objects)."""
    return F.try_variant_get(v, "$", "struct<>").isNotNull()


def _path(name: str) -> str:
    return f'$["{name}"]' if '"' not in name else f"$['{name}']"


def vfield(v: Column, name: str) -> Column:
    """Text of one field of a parsed image, as ``image_map`` renders it;
    null when absent or JSON null."""
    return F.try_variant_get(v, _path(name), "string")


def image_map(image: Column | str) -> Column:
    """``map<string,string>`` of a JSON object image; null unless a JSON object.

    Strings come back unquoted, numbers in plain decimal, booleans as
    ``true``/``false``, nested values as JSON text and JSON null as null.
    """
    col = F.col(image) if isinstance(image, str) else image
    return F.try_variant_get(F.try_parse_json(col), "$", "map<string,string>")


def field(m: Column, name: str) -> Column:
    """Text of one field of an image map; null when absent or JSON null."""
    return F.try_element_at(m, F.lit(name))


def key_text(parts: Sequence[Column]) -> Column:
    """Key values as text joined by '|' in key order; null if any part is null."""
    joined = F.concat_ws("|", *parts)
    any_null = F.lit(False)
    for p in parts:
        any_null = any_null | p.isNull()
    return F.when(~any_null, joined)


def hex_lower(b: Column) -> Column:
    return F.lower(F.hex(b))


def bytes_to_unsigned(b: Column) -> Column:
    """Unsigned integer spelt by a big-endian byte string (bit columns)."""
    digits = F.conv(F.hex(b), 16, 10)
    return F.when(b.isNotNull(), F.coalesce(digits, F.lit("0")).cast("decimal(20,0)"))
