"""Derived listing fields: unit price, completeness and the fuzzy identity hash."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kwatera.functions.parse import half_up

# Price bucket widths of the fuzzy identity hash, in PLN: rent prices are monthly.
RENT_PRICE_BUCKET = 250
SALE_PRICE_BUCKET = 5000


def derive_unit_price(given: Column, price: Column, area: Column) -> Column:
    """The given unit price, else price / area rounded half up; never from a zero or missing area."""
    derived = F.when(
        price.isNotNull() & area.isNotNull() & (area != 0),
        half_up(price.cast("double") / area.cast("double")),
    )
    return F.coalesce(given.cast("bigint"), derived)


def flag_incomplete(price: Column, area: Column, city: Column) -> Column:
    """TRUE when any of price, area or city is missing (area 0 and empty city count as present)."""
    return price.isNull() | area.isNull() | city.isNull()


def dedupe_key(offer_type: Column, city: Column, district: Column, price: Column, area: Column) -> Column:
    """Fuzzy identity of a flat: md5 of 'type|city|district|price bucket|rounded area'.

    City and district are lower-cased (nothing else); missing parts become
    'no-city', 'no-district', 'no-price', 'no-area'; the price bucket is
    price/250 for rent and price/5000 otherwise, rounded half up.  NULL when
    both price and area are missing: there is nothing to match on.
    """
    bucket = F.when(offer_type == "rent", F.lit(RENT_PRICE_BUCKET)).otherwise(F.lit(SALE_PRICE_BUCKET))
    price_part = F.coalesce(half_up(price.cast("double") / bucket).cast("string"), F.lit("no-price"))
    area_part = F.coalesce(half_up(area.cast("double")).cast("string"), F.lit("no-area"))
    text = F.concat_ws(
        "|",
        offer_type,
        F.coalesce(F.lower(city), F.lit("no-city")),
        F.coalesce(F.lower(district), F.lit("no-district")),
        price_part,
        area_part,
    )
    return F.when(price.isNull() & area.isNull(), F.lit(None).cast("string")).otherwise(F.md5(text))


def first_where(arr: Column, match_field: str, value: str, out_field: str) -> Column:
    """``out_field`` of the first array element whose ``match_field`` equals ``value``, in array order.

    Written with array_position instead of a lambda filter: higher-order
    functions take a whole projection out of whole-stage code generation.
    """
    pos = F.array_position(arr[match_field], F.lit(value))
    return F.when(pos > 0, F.element_at(arr[out_field], pos.cast("int")))


def resolve_offer_type(transaction: Column, tag: Column) -> Column:
    """'rent'/'sale' from the payload's transaction (RENT/SELL, exact), else from the harvest tag."""
    return (
        F.when(transaction == "RENT", F.lit("rent"))
        .when(transaction == "SELL", F.lit("sale"))
        .when(tag == "rent", F.lit("rent"))
        .otherwise(F.lit("sale"))
    )


def store_area(area: Column) -> Column:
    """Area as stored: rounded half away from zero to two decimals, DECIMAL(7,2)."""
    return F.round(area.cast("double"), 2).try_cast("decimal(7,2)")


def names_where(conds: list[tuple[Column, str]]) -> Column:
    """The names whose condition holds, in the given order, as array<string> (empty when none).

    Built with concat_ws/split rather than a lambda filter so the projection
    keeps whole-stage code generation; names must not contain commas.
    """
    s = F.concat_ws(",", *[F.when(F.coalesce(c, F.lit(False)), F.lit(n)) for c, n in conds])
    return F.when(s == "", F.array().cast("array<string>")).otherwise(F.split(s, ","))
