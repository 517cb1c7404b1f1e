"""Export-ready Polish display texts: money, areas, locations, labels and fact lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DASH = "—"
NBSP = "\u00a0"


def pln(n: Column) -> Column:
    """Amount in złoty: digits grouped by three with a no-break space from five digits on, then ' zł'."""
    grouped = F.translate(F.format_number(n.cast("bigint"), 0), ",", NBSP)
    digits = F.when(F.abs(n) >= 10000, grouped).otherwise(n.cast("bigint").cast("string"))
    return F.concat(digits, F.lit(" zł"))


def shortest_decimal(x: Column) -> Column:
    """A decimal as its shortest text with '.' (52.50 -> '52.5', 40.00 -> '40')."""
    s = x.cast("string")
    trimmed = F.regexp_replace(F.regexp_replace(s, r"(\.[0-9]*?)0+$", "$1"), r"\.$", "")
    return F.when(s.contains("."), trimmed).otherwise(s)


def _nonempty(c: Column) -> Column:
    return F.when(c != "", c)


def joined(parts: list[Column], sep: str) -> Column:
    """Non-NULL, non-empty parts joined by ``sep``; NULL when none is left."""
    return _nonempty(F.concat_ws(sep, *[_nonempty(p) for p in parts]))


def card_texts() -> list[Column]:
    """Card view texts of a listings row."""
    rent = F.col("offer_type") == "rent"
    price = F.when(F.col("price").isNull(), F.lit(DASH)).otherwise(
        F.concat(pln(F.col("price")), F.when(rent, F.lit("/mies.")).otherwise(F.lit("")))
    )
    fee = F.when(F.col("monthly_fee").isNotNull() & (F.col("monthly_fee") != 0), F.concat(F.lit("+ czynsz "), pln(F.col("monthly_fee"))))
    area = F.when(F.col("area_m2").isNull(), F.lit(DASH)).otherwise(F.concat(shortest_decimal(F.col("area_m2")), F.lit(" m²")))
    rooms = F.when(F.col("rooms").isNull(), F.lit(DASH)).otherwise(F.concat(F.col("rooms").cast("string"), F.lit(" pok.")))
    unit = F.when(F.col("price_per_m2").isNull(), F.lit(DASH)).otherwise(F.concat(pln(F.col("price_per_m2")), F.lit("/m²")))
    location = F.coalesce(joined([F.col("city"), F.col("district")], ", "), F.lit(DASH))
    return [
        price.alias("price_text"), fee.alias("fee_text"), area.alias("area_text"), rooms.alias("rooms_text"),
        unit.alias("unit_text"), location.alias("location_text"),
    ]


def detail_texts() -> list[Column]:
    """Detail view texts of a listings row."""
    rent = F.col("offer_type") == "rent"
    price = F.concat(
        F.when(F.col("price").isNull(), F.lit(DASH)).otherwise(pln(F.col("price"))),
        F.when(rent, F.lit("/mies.")).otherwise(F.lit("")),
    )
    fee = F.when(F.col("monthly_fee").isNotNull() & (F.col("monthly_fee") != 0), F.concat(F.lit("+ czynsz "), pln(F.col("monthly_fee"))))
    location = F.coalesce(joined([F.col("street"), F.col("district"), F.col("city")], ", "), F.lit("Lokalizacja nieznana"))
    area = F.when(F.col("area_m2").isNull(), F.lit(DASH)).otherwise(F.concat(shortest_decimal(F.col("area_m2")), F.lit(" m²")))
    rooms = F.coalesce(F.col("rooms").cast("string"), F.lit(DASH))
    floor = F.when(F.col("floor") == 0, F.lit("parter")).otherwise(F.coalesce(F.col("floor").cast("string"), F.lit(DASH)))
    unit = F.when(F.col("price_per_m2").isNull(), F.lit(DASH)).otherwise(pln(F.col("price_per_m2")))
    label = F.when(rent, F.lit("Wynajem")).otherwise(F.lit("Sprzedaż"))
    badge = F.when(F.col("is_incomplete"), F.lit("niepełne dane"))
    return [
        price.alias("price_text"), fee.alias("fee_text"), location.alias("location_text"), area.alias("area_text"),
        rooms.alias("rooms_text"), floor.alias("floor_text"), unit.alias("unit_text"), label.alias("type_label"),
        badge.alias("incomplete_badge"),
    ]


def fact_line() -> Column:
    """Known facts of a listings row on one line, parts joined by ' · ', as fed to a summariser."""
    rent = F.col("offer_type") == "rent"
    p = F.coalesce(F.col("price").cast("string"), F.lit("?"))
    price = F.when(rent, F.concat(F.lit("najem "), p, F.lit(" PLN/mies."))).otherwise(F.concat(F.lit("cena "), p, F.lit(" PLN")))
    fee = F.when(F.col("monthly_fee") != 0, F.concat(F.lit("czynsz "), F.col("monthly_fee").cast("string"), F.lit(" PLN")))
    area = F.when(F.col("area_m2") != 0, F.concat(shortest_decimal(F.col("area_m2")), F.lit(" m²")))
    rooms = F.when(F.col("rooms") != 0, F.concat(F.col("rooms").cast("string"), F.lit(" pok.")))
    floor = F.when(F.col("floor").isNotNull(), F.concat(F.lit("piętro "), F.col("floor").cast("string")))
    place = joined([F.col("city"), F.col("district")], ", ")
    return F.coalesce(joined([F.col("title"), price, fee, area, rooms, floor, place], " · "), F.lit(""))


def result_label(total: Column) -> Column:
    """'<n> ogłoszenie/ogłoszenia/ogłoszeń' by Polish plural rules."""
    m10, m100 = total % 10, total % 100
    word = (
        F.when(total == 1, F.lit("ogłoszenie"))
        .when(m10.between(2, 4) & ~m100.between(12, 14), F.lit("ogłoszenia"))
        .otherwise(F.lit("ogłoszeń"))
    )
    return F.concat(total.cast("string"), F.lit(" "), word)


def page_count(total: Column, size: int) -> Column:
    """Number of result pages, at least one."""
    return F.greatest(F.lit(1), F.ceil(total / F.lit(size))).cast("int")


FEATURES_PL = ["balkon", "taras", "ogród", "garaż", "winda", "piwnica", "klimatyzacja"]


def _offers(text: Column, feature: str) -> Column:
    """Whether a lower-case description names a feature as a word (any ending) that it does not deny each time."""
    denied = F.regexp_replace(text, rf"(?U)\b(bez|brak|brakuje|nie ma|nie posiada)\s+(\w+\s+)?{feature}\w*", " ")
    return denied.rlike(rf"(?U)\b{feature}")


def summary_sentences() -> Column:
    """One or two factual Polish sentences from a listing's known facts and the features its text names.

    First sentence: rooms, city and district; second: area, floor, price and
    the features mentioned in the description.  Unknown facts are left out.
    """
    rooms = F.when(F.col("rooms") > 0, F.concat(F.col("rooms").cast("string"), F.lit("-pokojowe mieszkanie"))).otherwise(
        F.lit("Mieszkanie")
    )
    where = F.when((F.col("city").isNotNull()) & (F.col("city") != ""), F.concat(F.lit(" w mieście "), F.col("city"))).otherwise(F.lit(""))
    district = F.when((F.col("district").isNotNull()) & (F.col("district") != ""), F.concat(F.lit(", dzielnica "), F.col("district"))).otherwise(F.lit(""))
    first = F.concat(rooms, where, district, F.lit("."))
    floor = F.when(F.col("floor") == 0, F.lit("parter")).when(F.col("floor") == -1, F.lit("suterena")).when(
        F.col("floor").isNotNull(), F.concat(F.col("floor").cast("string"), F.lit(". piętro"))
    )
    price = F.when(F.col("price").isNotNull(), F.concat(
        F.lit("cena "), pln(F.col("price")), F.when(F.col("offer_type") == "rent", F.lit("/mies.")).otherwise(F.lit(""))
    ))
    area = F.when(F.col("area_m2") > 0, F.concat(F.lit("powierzchnia "), shortest_decimal(F.col("area_m2")), F.lit(" m²")))
    text = F.lower(F.coalesce(F.col("description"), F.lit("")))
    feats = F.array_compact(F.array(*[F.when(_offers(text, f), F.lit(f)) for f in FEATURES_PL]))
    feat = F.when(F.size(feats) > 0, F.concat(F.lit("atuty: "), F.array_join(feats, ", ")))
    second = joined([area, floor, price, feat], ", ")
    second = F.when(second.isNotNull(), F.concat(F.upper(F.substring(second, 1, 1)), F.substr(second, F.lit(2)), F.lit(".")))
    return F.concat_ws(" ", first, second)
