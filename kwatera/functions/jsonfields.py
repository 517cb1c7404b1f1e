"""Typed access to fields of a parsed JSON document held as a Spark VARIANT.

Portal documents put numbers and strings in the same field ('3' versus 3),
and the parsing rules depend on which one arrived.  Reading the field as a
string would erase that difference, so documents are parsed once into a
VARIANT and each field's JSON kind is read with ``schema_of_variant``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def parse_whole(text: Column) -> Column:
    """VARIANT of a text that is exactly one JSON value, else NULL.

    ``try_parse_json`` ignores what follows the first value.  The text is
    therefore parsed as the first of two array elements, the second being the
    text's own hash: trailing text breaks the array or moves the hash.
    """
    mark = F.xxhash64(text)
    both = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]")))

    def first_of_two(v: Column) -> Column:
        whole = (F.try_variant_get(v, "$[1]", "bigint") == mark) & F.try_variant_get(v, "$[2]", "variant").isNull()
        return F.when(whole, F.try_variant_get(v, "$[0]", "variant"))

    return bound(both, first_of_two)


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def parse_document(doc: Column) -> Column:
    """VARIANT of a text that is exactly one JSON object, else NULL."""
    return F.when(doc.rlike(r"^[ \t\n\r]*\{"), parse_whole(doc))


def field(v: Column, path: str) -> Column:
    """The VARIANT at a JSON path; SQL NULL when the path is absent."""
    return F.try_variant_get(v, path, "variant")


def kind(v: Column, path: str) -> Column:
    """JSON kind at a path: BIGINT, DECIMAL(p,s), DOUBLE, STRING, BOOLEAN, VOID (JSON null), OBJECT<..>, ARRAY<..>.

    NULL when the path is absent.
    """
    return F.schema_of_variant(field(v, path))


def is_number(k: Column) -> Column:
    return k.isin(*_INT_KINDS) | k.startswith("DECIMAL") | k.isin("DOUBLE", "FLOAT")


def is_integer(v: Column, path: str, k: Column | None = None) -> Column:
    """True when the value is a JSON number with an integral value (3, -1, 3.0, 1e3)."""
    k = kind(v, path) if k is None else k
    as_double = F.try_variant_get(v, path, "double")
    return (
        k.isin(*_INT_KINDS)
        | (k.rlike(r"^DECIMAL\(\d+,0\)$"))
        | ((k.startswith("DECIMAL") | k.isin("DOUBLE", "FLOAT")) & (as_double == F.floor(as_double)))
    )


def string_at(v: Column, path: str, k: Column | None = None) -> Column:
    """The value when it is a JSON string, else NULL."""
    k = kind(v, path) if k is None else k
    return F.when(k == "STRING", F.try_variant_get(v, path, "string"))


def text_at(v: Column, path: str) -> Column:
    """The value rendered as text whatever its scalar kind; NULL when absent or JSON null."""
    return F.try_variant_get(v, path, "string")


def double_at(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "double")


def long_at(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "bigint")
