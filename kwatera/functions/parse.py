"""Parsers for the portal's mixed encodings of rooms, floor and money."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kwatera.functions import jsonfields as J
from kwatera.functions.text import WS

# Room counts spelled as English words by the portal, in numeric order.
ROOM_WORDS = {
    "one": 1, "two": 2, "three": 3, "four": 4, "five": 5,
    "six": 6, "seven": 7, "eight": 8, "nine": 9, "ten": 10,
}

# Floor names used by the portal and their floor numbers (cellar below ground).
FLOOR_NAMES = {
    "ground": 0,
    "first": 1, "second": 2, "third": 3, "fourth": 4, "fifth": 5,
    "sixth": 6, "seventh": 7, "eighth": 8, "ninth": 9, "tenth": 10,
    "above_tenth": 11,
    "cellar": -1,
}


def _lookup(mapping: dict[str, int], key: Column) -> Column:
    m = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(m, key)


def half_up(x: Column) -> Column:
    """Round half up to a whole number (floor(x + 0.5)), as a bigint."""
    return F.floor(x + F.lit(0.5)).cast("bigint")


def rooms_from_text(s: Column) -> Column:
    """Room count from a text value: a number word, else the leading integer.

    '10+' gives 10, '3 pokoje' gives 3, '0+' gives NULL while '0' gives 0;
    empty text or text without leading digits gives NULL.
    """
    word = _lookup(ROOM_WORDS, F.lower(s))
    lead = F.regexp_extract(s, rf"^{WS}*([+-]?[0-9]+)", 1)
    lead_int = F.when(lead != "", lead).try_cast("bigint")
    plus_zero = s.contains("+") & (lead_int == 0)
    return (
        F.when(s.isNull() | (s == ""), F.lit(None))
        .when(word.isNotNull(), word)
        .when(plus_zero, F.lit(None))
        .otherwise(lead_int)
        .try_cast("int")
    )


def floor_from_text(s: Column) -> Column:
    """Floor number from a floor name in any case; numeric text is not a floor."""
    return _lookup(FLOOR_NAMES, F.lower(s)).cast("int")


def money_from_text(s: Column) -> Column:
    """Keep only the digits of a display amount ('951 000 zł' -> 951000); NULL without digits."""
    digits = F.regexp_replace(s, "[^0-9]", "")
    return F.when(digits != "", digits).try_cast("bigint")


def rooms_at(v: Column, path: str, k: Column | None = None) -> Column:
    """Rooms from a document field: a JSON integer passes through, text is parsed."""
    k = J.kind(v, path) if k is None else k
    return (
        F.when(J.is_integer(v, path, k), J.long_at(v, path).try_cast("int"))
        .when(k == "STRING", rooms_from_text(J.text_at(v, path)))
    )


def floor_at(v: Column, path: str, k: Column | None = None) -> Column:
    """Floor from a document field: a JSON integer passes through, names are looked up."""
    k = J.kind(v, path) if k is None else k
    return (
        F.when(J.is_integer(v, path, k), J.long_at(v, path).try_cast("int"))
        .when(k == "STRING", floor_from_text(J.text_at(v, path)))
    )


def money_at(v: Column, path: str, k: Column | None = None) -> Column:
    """Money from a document field: numbers round half up, text keeps its digits."""
    k = J.kind(v, path) if k is None else k
    return (
        F.when(J.is_number(k), half_up(J.double_at(v, path)))
        .when(k == "STRING", money_from_text(J.text_at(v, path)))
    )
