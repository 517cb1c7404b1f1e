"""Filling gaps (rooms, area, floor) without ever overriding a known value.

Facts come either from stored model answers (one note per offer wins: the
newest) or from fixed text rules over the description.  Only rows that miss
one of the three facts and have a description are candidates; once a fact
is filled, the fields that depend on it (unit price, completeness, fuzzy
hash) are recomputed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kwatera.functions.listing import dedupe_key, derive_unit_price, flag_incomplete, names_where
from kwatera.functions.text import strip_html
from kwatera.sources.offers import latest_per_key

FACTS = ["rooms", "area_m2", "floor"]
_FILLS = ["_f_rooms", "_f_area", "_f_floor"]


def latest_notes(notes: DataFrame) -> DataFrame:
    """Per source_id the newest model answer (greatest made_at, then greatest note_id)."""
    return latest_per_key(notes, ["source_id"], [F.col("made_at").desc(), F.col("note_id").desc()])


def missing_facts(rooms: Column, area: Column, floor: Column) -> Column:
    return rooms.isNull() | area.isNull() | floor.isNull()


def gap_candidates(records: DataFrame) -> DataFrame:
    """Records worth a fact extraction, with the names of the missing facts in fixed order."""
    cand = records.where(
        missing_facts(F.col("rooms"), F.col("area_m2"), F.col("floor")) & F.col("description").isNotNull()
    )
    missing = names_where([(F.col(c).isNull(), c) for c in FACTS])
    return cand.select("source_id", missing.alias("missing"))


def apply_fill(records: DataFrame, fills: DataFrame | None, key: str, filled_flag: str | None = None) -> DataFrame:
    """Fill NULL facts of ``records`` from ``fills`` (key, rooms, area_m2, floor) and recompute dependents.

    Without ``fills`` the records hold them already, as ``extract_facts`` adds them.

    A row is filled when it misses a fact, has a description and its fill
    holds at least one fact; other rows come out unchanged.  ``area_m2`` of
    the result is a double (fill values unrounded).
    """
    j = records
    if fills is not None:
        typed = [F.col(c).cast(t).alias(f) for c, t, f in zip(FACTS, ["int", "double", "int"], _FILLS)]
        j = records.join(fills.select(key, *typed), key, "left")
    applies = (
        missing_facts(F.col("rooms"), F.col("area_m2"), F.col("floor"))
        & F.col("description").isNotNull()
        & (F.col("_f_rooms").isNotNull() | F.col("_f_area").isNotNull() | F.col("_f_floor").isNotNull())
    )
    j = j.withColumn("_apply", F.coalesce(applies, F.lit(False)))
    rooms = F.when(F.col("_apply"), F.coalesce(F.col("rooms"), F.col("_f_rooms"))).otherwise(F.col("rooms"))
    area = F.when(F.col("_apply"), F.coalesce(F.col("area_m2").cast("double"), F.col("_f_area"))).otherwise(
        F.col("area_m2").cast("double")
    )
    floor = F.when(F.col("_apply"), F.coalesce(F.col("floor"), F.col("_f_floor"))).otherwise(F.col("floor"))
    out = j.withColumn("rooms", rooms).withColumn("area_m2", area).withColumn("floor", floor)
    out = (
        out.withColumn(
            "price_per_m2",
            F.when(
                F.col("_apply"),
                derive_unit_price(F.col("price_per_m2"), F.col("price"), F.col("area_m2")),
            ).otherwise(F.col("price_per_m2")),
        )
        .withColumn(
            "is_incomplete",
            F.when(F.col("_apply"), flag_incomplete(F.col("price"), F.col("area_m2"), F.col("city"))).otherwise(
                F.col("is_incomplete")
            ),
        )
        .withColumn(
            "dedupe_hash",
            F.when(
                F.col("_apply"),
                dedupe_key(F.col("offer_type"), F.col("city"), F.col("district"), F.col("price"), F.col("area_m2")),
            ).otherwise(F.col("dedupe_hash")),
        )
    )
    if filled_flag:
        out = out.withColumn(filled_flag, F.col("_apply"))
    return out.drop(*_FILLS, "_apply")


def apply_gap_fill(listings: DataFrame, notes: DataFrame) -> DataFrame:
    """Fill listings' missing facts from the newest model answer per offer."""
    return apply_fill(listings, latest_notes(notes).select("source_id", *FACTS), "source_id")


def fill_conflicts(listings: DataFrame, notes: DataFrame) -> DataFrame:
    """Per listing and fact, where the known value and the newest note disagree (areas within 0.005 agree)."""
    n = latest_notes(notes).select(
        "source_id",
        F.col("rooms").alias("n_rooms"),
        F.col("area_m2").alias("n_area"),
        F.col("floor").alias("n_floor"),
    )
    j = listings.select("id", "source_id", "rooms", "area_m2", "floor").join(n, "source_id")
    pairs = [
        ("rooms", F.col("rooms").cast("double"), F.col("n_rooms").cast("double"), lambda a, b: a != b),
        ("area_m2", F.col("area_m2").cast("double"), F.col("n_area").cast("double"), lambda a, b: F.abs(a - b) >= 0.005),
        ("floor", F.col("floor").cast("double"), F.col("n_floor").cast("double"), lambda a, b: a != b),
    ]
    rows = F.array(*[
        F.when(known.isNotNull() & sugg.isNotNull() & differ(known, sugg),
               F.struct(F.lit(name).alias("field"), known.alias("known"), sugg.alias("suggested")))
        for name, known, sugg, differ in pairs
    ])
    return j.select("id", F.explode(F.array_compact(rows)).alias("c")).select("id", "c.field", "c.known", "c.suggested")


# Polish number words for room counts one to ten, as they appear before 'pok...'.
ROOM_NUMERALS = ["jeden", "dwa", "trzy", "cztery", "pięć", "sześć", "siedem", "osiem", "dziewięć", "dziesięć"]

_ROOMS_DIGITS = r"(?<![0-9])(10|[1-9])(?![0-9])(?:-|\s*)pok"
_ROOMS_WORDS = r"(?<![0-9])(" + "|".join(ROOM_NUMERALS) + r")\s+pok"
_AREA = r"(?<![0-9])([0-9]+(?:[.,][0-9]+)?)\s*(?:m²|m2|m&sup2;|metr)"
_FLOOR = r"(?<![0-9])([0-9]|[12][0-9]|30)(?![0-9])\.?\s*piętr"


def _first_match_pos(text: Column, pattern: str) -> Column:
    """1-based position of the first match of ``pattern`` in ``text``; 0 when none."""
    found = F.regexp_extract(text, f"^([\\s\\S]*?){pattern}", 1)
    return F.when(text.rlike(pattern), F.char_length(found) + 1).otherwise(F.lit(0))


def extract_facts_from_text(description: Column, max_chars: int = 6000) -> list[Column]:
    """Rooms, area and floor stated explicitly in a plain-text description; NULL when not stated.

    Rules run on the lower-cased first ``max_chars`` characters:
    rooms: an integer 1-10 followed by '-' or blanks and 'pok', or a Polish
    numeral one..ten followed by blanks and 'pok' (first occurrence wins);
    else 1 for 'kawalerka'.  area: a number (comma or point as decimal mark)
    followed by 'm²', 'm2', 'm&sup2;' or 'metr'.  floor: 0 when 'parter'
    comes before any 'N piętr...' (N in 0..30), else N.
    """
    t = F.lower(F.substring(description, 1, max_chars))
    digit_pos = _first_match_pos(t, _ROOMS_DIGITS)
    word_pos = _first_match_pos(t, _ROOMS_WORDS)
    numeral = F.create_map(*[x for i, w in enumerate(ROOM_NUMERALS) for x in (F.lit(w), F.lit(i + 1))])
    digit_rooms = F.regexp_extract(t, _ROOMS_DIGITS, 1).try_cast("int")
    word_rooms = F.try_element_at(numeral, F.regexp_extract(t, _ROOMS_WORDS, 1))
    rooms = (
        F.when((digit_pos > 0) & ((word_pos == 0) | (digit_pos <= word_pos)), digit_rooms)
        .when(word_pos > 0, word_rooms)
        .when(t.contains("kawalerka"), F.lit(1))
    )
    area_txt = F.regexp_extract(t, _AREA, 1)
    area = F.when(t.rlike(_AREA), F.regexp_replace(area_txt, ",", ".").try_cast("double"))
    floor_pos = _first_match_pos(t, _FLOOR)
    parter_pos = F.locate("parter", t)
    floor = (
        F.when((parter_pos > 0) & ((floor_pos == 0) | (parter_pos < floor_pos)), F.lit(0))
        .when(floor_pos > 0, F.regexp_extract(t, _FLOOR, 1).try_cast("int"))
    )
    null_int = F.lit(None).cast("int")
    return [
        F.when(description.isNull(), null_int).otherwise(rooms.cast("int")).alias("rooms"),
        F.when(description.isNull(), F.lit(None).cast("double")).otherwise(area).alias("area_m2"),
        F.when(description.isNull(), null_int).otherwise(floor.cast("int")).alias("floor"),
    ]


def extract_facts(records: DataFrame, as_fills: bool = False) -> DataFrame:
    """Per record (source_id, description already plain text): facts stated in the description.

    With ``as_fills`` they are added to the whole records for ``apply_fill``,
    and only read from descriptions of records that miss a fact.
    """
    if not as_fills:
        return records.select("source_id", *extract_facts_from_text(F.col("description")))
    text = F.when(missing_facts(*map(F.col, FACTS)), F.col("description"))
    return records.select("*", *[c.alias(f) for c, f in zip(extract_facts_from_text(text), _FILLS)])


def fill_gaps_from_text(records: DataFrame) -> DataFrame:
    """Fill missing facts of normalised records from their own descriptions, then recompute dependents."""
    return apply_fill(extract_facts(records, as_fills=True), None, "source_id")


def html_description_facts(html: Column) -> list[Column]:
    """Facts from an HTML description (stripped first)."""
    return extract_facts_from_text(strip_html(html))
