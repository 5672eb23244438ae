"""Conversion of text values to column types that are data themselves.

Tables created and altered in the log have types that no plan knows in
advance, so one expression serves them all. A type is a struct, made by ``kind``,
of ``data_type`` (lower-case name), ``dims`` (the text in its parentheses),
``is_unsigned``, ``enum_labels`` and what a plain value looks like. Values stay
text in the form the source would show: decimals with all their places, times as
given, bytes in lower-case hex. Most values are plain: they have that form already
and surely fit, so they skip the conversion.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.convert import BINARY_TYPES, DATETIME_TYPES, INT_RANGES, INT_TYPES

NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
WIDE = "decimal(38,0)"
KIND = "struct<data_type:string,dims:string,is_unsigned:boolean,enum_labels:array<string>,form:string,most:bigint,places:int>"
ANY_LENGTH = 2**31 - 1
HIGHEST = 2**63 - 1
DAY = r"[1-9][0-9]{3}-((0[13578]|1[02])-(0[1-9]|[12][0-9]|3[01])|(0[469]|11)-(0[1-9]|[12][0-9]|30)|02-(0[1-9]|1[0-9]|2[0-8]))"
FORMS = {
    "whole": r"\A(0|[1-9][0-9]{0,17})\z",
    "signed": r"\A(0|-?[1-9][0-9]{0,17})\z",
    "decimal": r"\A(0|-?[1-9][0-9]*)\.[0-9]+\z",
    "time": rf"\A{DAY} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{{1,6}})?\z",
    "date": rf"\A{DAY}\z",
    "hex": r"\A([0-9a-f]{2})*\z",
}
"""What plain values of a form look like; ``text`` and ``enum`` have no pattern."""


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def rounded(text: Column, places: Column) -> Column:
    """A number's text with so many decimal places, rounded half away from zero; null beyond 38 digits."""
    body = F.regexp_replace(text, r"^[+-]", "")
    whole = F.regexp_extract(body, r"^[0-9]*", 0)
    fraction = F.regexp_extract(body, r"\.([0-9]*)$", 1)
    kept = F.substring(F.concat(fraction, F.repeat(F.lit("0"), places)), F.lit(1), places)
    up = (F.substring(fraction, places + 1, F.lit(1)) >= "5").cast("int")
    number = F.concat(F.lit("0"), whole, kept).try_cast(WIDE) + up

    def show(n: Column) -> Column:
        digits = F.lpad(n.cast("string"), F.greatest(places + 1, F.length(n.cast("string"))), F.lit("0"))
        cut = F.length(digits) - places
        point = F.when(places > 0, F.concat(F.lit("."), F.substring(digits, cut + 1, places))).otherwise("")
        sign = F.when(text.startswith("-") & (n != 0), "-").otherwise("")
        return F.concat(sign, F.substring(digits, F.lit(1), cut), point)

    return let(number, show)


def sizes(dims: Column) -> tuple[Column, Column]:
    """The two numbers in a type's parentheses; null where missing."""
    parts = F.split(dims, ",")
    return F.get(parts, F.lit(0)).try_cast("int"), F.get(parts, F.lit(1)).try_cast("int")


def in_range(number: Column, kind: Column) -> Column:
    """Whether an integer's text fits its type."""
    bound = lambda n: F.lit(str(n)).cast(WIDE)
    limits = F.create_map(*[x for name, ends in INT_RANGES.items() for x in (F.lit(name), F.array(*map(bound, ends)))])
    fits = lambda p: F.when(kind["is_unsigned"], (p["n"] >= 0) & (p["n"] <= F.get(p["ends"], F.lit(2)))).otherwise(
        (p["n"] >= F.get(p["ends"], F.lit(0))) & (p["n"] <= F.get(p["ends"], F.lit(1)))
    )
    return let(F.struct(number.try_cast(WIDE).alias("n"), F.try_element_at(limits, kind["data_type"]).alias("ends")), fits)


def kind(data_type: Column, dims: Column, is_unsigned: Column, enum_labels: Column) -> Column:
    """A type, with the ``form`` of its plain values, the ``most`` they may be (a whole number) or how many characters
    they may have (others), and their decimal ``places``."""
    first, second = sizes(dims)
    unsigned = F.coalesce(is_unsigned, F.lit(False))
    decimal, precision, places = data_type.isin("decimal", "numeric"), F.coalesce(first, F.lit(10)), F.coalesce(second, F.lit(0))
    highest = F.lit(None).cast("bigint")
    for name, (_, signed_max, unsigned_max) in INT_RANGES.items():
        highest = F.when(data_type == name, F.when(unsigned, min(unsigned_max, HIGHEST)).otherwise(signed_max)).otherwise(highest)
    bits = F.coalesce(first, F.lit(1))
    power = lambda base, n: F.pow(F.lit(base), n).cast("bigint") - 1
    form = (
        F.when(data_type.isin(*INT_TYPES), F.when(unsigned, "whole").otherwise("signed"))
        .when(data_type == "bit", "whole")
        .when(decimal, F.when(places > 0, "decimal").otherwise("signed"))
        .when(data_type.isin("float", "double", "real", "year"), None)
        .when(data_type == "date", "date")
        .when(data_type.isin(*DATETIME_TYPES), "time")
        .when(data_type.isin(*BINARY_TYPES), "hex")
        .when(data_type == "enum", "enum")
        .otherwise("text")
    )
    most = (
        F.when(data_type.isin(*INT_TYPES), highest)
        .when(data_type == "bit", F.when(bits >= 63, HIGHEST).otherwise(power(2.0, F.least(bits, F.lit(62)))))
        .when(decimal & (places > 0), F.least(precision, F.lit(36)) + 1)
        .when(decimal, power(10.0, F.least(precision, F.lit(15))))
        .when(data_type.isin("char", "varchar"), F.coalesce(first, F.lit(ANY_LENGTH)))
        .otherwise(ANY_LENGTH)
    )
    return F.struct(data_type, dims, unsigned, enum_labels, form, most, places).cast(KIND)


def is_plain(text: Column, kind: Column) -> Column:
    """Whether a text surely fits its type and is shown as it is; nulls are plain."""
    form, short = kind["form"], F.char_length(text) <= kind["most"]
    found = F.when(form == "text", short)
    for name, pattern in FORMS.items():
        fits = text.rlike(pattern)
        if name in ("whole", "signed"):
            fits = fits & F.abs(text.try_cast("bigint")).between(0, kind["most"])
        elif name == "decimal":
            fits = short & (F.char_length(text) - F.instr(text, ".") == kind["places"]) & fits
        found = found.when(form == name, fits)
    found = found.when(form == "enum", F.array_contains(kind["enum_labels"], text))
    return F.coalesce(found, text.isNull())


def typed(text: Column, kind: Column) -> Column:
    """``value`` of a text in a type, and the check it fails: ``type``, ``length`` or ``enum``, else null."""
    as_given = lambda text: F.struct(text.alias("value"), F.lit(None).cast("string").alias("failed"))
    return let(text, lambda text: F.when(is_plain(text, kind), as_given(text)).otherwise(converted(text, kind)))


def converted(text: Column, kind: Column) -> Column:
    """What ``typed`` says of any text, plain or not.

    Shared parts are computed once, which also keeps the plan small.
    """
    name, (first, second) = kind["data_type"], sizes(kind["dims"])
    decimal = name.isin("decimal", "numeric")
    trimmed = F.trim(text)
    numeric = F.when(decimal, trimmed.rlike(NUMBER)).otherwise(trimmed.rlike(r"^[+-]?[0-9]+$"))
    number = F.when(decimal | name.isin(*INT_TYPES, "bit", "year"), F.when(numeric, rounded(trimmed, F.when(decimal, F.coalesce(second, F.lit(0))).otherwise(0))))

    def judge(p: Column) -> Column:
        text, number = p["text"], p["number"]
        zero = text.rlike(r"^0000-00-00( 00:00:00(\.0+)?)?$")
        time = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$") & text.try_cast("timestamp_ntz").isNotNull()
        day = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & text.try_cast("date").isNotNull()
        digits = F.length(F.regexp_replace(number, r"^-?0*|\.", ""))
        bits = F.coalesce(first, F.lit(1))
        narrow = (bits >= 63) | (number.try_cast("bigint") < F.pow(F.lit(2.0), bits).cast("bigint"))
        value = (
            F.when(decimal | name.isin(*INT_TYPES, "bit", "year"), number)
            .when(name.isin("float", "double", "real"), text.try_cast("double").cast("string"))
            .when(name.isin("date", *DATETIME_TYPES), F.when(~zero, F.replace(text, F.lit("T"), F.lit(" "))))
            .when(name.isin(*BINARY_TYPES), F.lower(text))
            .otherwise(text)
        )
        fits = (
            F.when(name.isin(*INT_TYPES), in_range(number, kind))
            .when(decimal, digits <= F.coalesce(first, F.lit(10)))
            .when(name.isin("float", "double", "real"), text.try_cast("double").isNotNull())
            .when(name == "date", zero | day)
            .when(name.isin(*DATETIME_TYPES), zero | time)
            .when(name == "bit", ~number.startswith("-") & narrow)
            .when(name == "year", number.try_cast("int").isNotNull())
            .when(name.isin(*BINARY_TYPES), text.rlike("^([0-9a-fA-F]{2})*$"))
            .when(name.isin("char", "varchar"), first.isNull() | (F.char_length(text) <= first))
            .when(name == "enum", F.array_contains(kind["enum_labels"], text))
            .otherwise(True)
        )
        return F.struct(value.alias("value"), (text.isNotNull() & ~F.coalesce(fits, F.lit(False))).alias("failed"))

    check = F.when(name.isin("char", "varchar"), "length").when(name == "enum", "enum").otherwise("type")
    judged = let(F.struct(text.alias("text"), number.alias("number")), judge)
    return let(judged, lambda r: F.struct(F.when(~r["failed"], r["value"]).alias("value"), F.when(r["failed"], check).alias("failed")))


def recast(text: Column, old: Column, kind: Column) -> Column:
    """A stored value after its column was given another type.

    Numbers are rounded half away from zero, text is cut to its length, and
    what the new type cannot hold becomes null.
    """
    name, (first, _) = kind["data_type"], sizes(kind["dims"])
    binary = lambda k: k["data_type"].isin(*BINARY_TYPES)
    shown = F.when(binary(old) & ~binary(kind), F.unhex(text).cast("string")).when(
        ~binary(old) & binary(kind), F.lower(F.hex(F.encode(text, "UTF-8")))
    ).otherwise(text)
    number = F.trim(shown)

    def fitted(value: Column) -> Column:
        return (
            F.when(name.isin(*INT_TYPES, "bit", "year") & number.rlike(NUMBER), rounded(number, F.lit(0)))
            .when(name.isin("char", "varchar") & first.isNotNull(), F.substring(value, F.lit(1), first))
            .when(name == "date", F.substring(value, F.lit(1), F.lit(10)))
            .when(name.isin(*DATETIME_TYPES) & (F.length(value) == 10), F.concat(value, F.lit(" 00:00:00")))
            .otherwise(value)
        )

    return let(fitted(shown), lambda value: typed(value, kind)["value"])
