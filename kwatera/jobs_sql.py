"""DuckDB SQL for the jobs in ``kwatera.jobs``, with the same fixed parameters.

Each constant is a complete query over the input tables registered under
their own names.  The tests run it next to the Spark job and compare the
rows; it states what a job returns in plain relational terms.
"""

from kwatera.operators.normalize_sql import (
    CHECKED_FILES_SQL,
    LATEST_NORMALIZED_SQL,
    NORMALIZED_COLS,
    NORMALIZED_OFFERS_SQL,
    WS_CLASS,
    dedupe_sql,
    fold_sql,
)

# ---- dedupe and quality over the stored listings ---------------------------------------------

FLAG_DUPLICATES_SQL = """
SELECT id, coalesce(dedupe_hash IS NOT NULL AND id <> min(id) OVER (PARTITION BY dedupe_hash), false) AS is_duplicate
FROM listings
"""

DUPLICATE_GROUPS_SQL = """
SELECT dedupe_hash, min(id) AS keeper, count(*) AS members
FROM listings WHERE dedupe_hash IS NOT NULL GROUP BY dedupe_hash HAVING count(*) > 1
"""

DEDUPE_REPORT_SQL = f"""
SELECT d.id, g.keeper, d.city, d.price, k.price AS keeper_price, d.area_m2, k.area_m2 AS keeper_area_m2
FROM listings d JOIN ({DUPLICATE_GROUPS_SQL}) g USING (dedupe_hash) JOIN listings k ON k.id = g.keeper
WHERE d.id <> g.keeper
"""

STALE_DEDUPE_HASHES_SQL = f"""
SELECT id, stored, recomputed FROM (
  SELECT id, dedupe_hash AS stored, {dedupe_sql('offer_type', 'city', 'district', 'price', 'area_m2')} AS recomputed
  FROM listings) WHERE stored IS DISTINCT FROM recomputed
"""

STALE_DUPLICATE_FLAGS_SQL = f"""
SELECT l.id, l.is_duplicate AS stored, f.is_duplicate AS recomputed
FROM listings l JOIN ({FLAG_DUPLICATES_SQL}) f USING (id)
WHERE l.is_duplicate IS DISTINCT FROM f.is_duplicate
"""

LOAD_SUMMARY_SQL = """
SELECT count(*) AS total, count(*) FILTER (WHERE source = 'portal') AS portal,
       count(*) FILTER (WHERE offer_type = 'sale') AS sale, count(*) FILTER (WHERE offer_type = 'rent') AS rent,
       count(*) FILTER (WHERE is_incomplete) AS incomplete, count(*) FILTER (WHERE is_duplicate) AS duplicates
FROM listings
"""

_PROFILED = ["price", "monthly_fee", "price_per_m2", "area_m2", "rooms", "floor", "city", "district", "street",
             "image_url", "description", "summary_ai"]
POPULATE_RATES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, coalesce(count({c}) / NULLIF(count(*), 0), 0.0)::DOUBLE AS rate FROM listings"
    for c in _PROFILED
)

CITY_COVERAGE_SQL = """
SELECT city, count(*) AS rows, count(*) FILTER (WHERE offer_type = 'sale') AS sale,
       count(*) FILTER (WHERE offer_type = 'rent') AS rent,
       (SELECT count(DISTINCT city) FROM listings) AS cities
FROM listings GROUP BY city
"""

CITY_PRICE_STATS_SQL = f"""
SELECT {fold_sql('city')} AS city_key, offer_type, count(*) AS listings, count(price_per_m2) AS priced,
       avg(price_per_m2)::DOUBLE AS avg_ppm, min(price_per_m2) AS min_ppm, max(price_per_m2) AS max_ppm
FROM listings WHERE NOT is_duplicate AND city IS NOT NULL GROUP BY 1, 2
"""

_AUDIT_RULES = (
    [(f"not_null:{c}", f"{c} IS NULL") for c in
     ["source", "source_id", "offer_type", "source_url", "title", "is_incomplete", "is_duplicate", "created_at"]]
    + [("enum:offer_type", "offer_type NOT IN ('sale', 'rent')"), ("enum:source", "source <> 'portal'")]
    + [(f"max_len:{c}", f"length({c}) > {n}") for c, n in
       [("source_id", 64), ("source_url", 768), ("title", 512), ("summary_ai", 600), ("city", 128),
        ("district", 128), ("street", 256), ("image_url", 768), ("dedupe_hash", 32)]]
    + [(f"range:{c}", f"({c} < {lo} OR {c} > {hi})") for c, lo, hi in
       [("price", 0, 4294967295), ("monthly_fee", 0, 4294967295), ("price_per_m2", 0, 4294967295),
        ("rooms", 0, 255), ("floor", -128, 127)]]
)
AUDIT_CONSTRAINTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS rule, count(*) FILTER (WHERE coalesce({cond}, false)) AS violations FROM listings"
    for name, cond in _AUDIT_RULES
) + """ UNION ALL SELECT 'unique:source_id' AS rule, coalesce(sum(n - 1), 0)::BIGINT AS violations
FROM (SELECT count(*) AS n FROM listings GROUP BY source, source_id)"""

# ---- one search, with the fixed parameters of the jobs ---------------------------------------


def _text(q: str) -> str:
    fq = fold_sql(f"'{q}'")
    return (f"(coalesce({fold_sql('title')} LIKE '%' || {fq} || '%', false) "
            f"OR coalesce({fold_sql('description')} LIKE '%' || {fq} || '%', false))")


def _city(c: str) -> str:
    return f"coalesce({fold_sql('city')} = {fold_sql(repr(c))}, false)"


VISIBLE_ROWS_SQL = "SELECT id FROM listings WHERE NOT is_duplicate AND offer_type = 'sale'"
TEXT_MATCH_SQL = f"SELECT id FROM listings WHERE {_text('Garaż')}"
CITY_MATCH_SQL = f"SELECT id FROM listings WHERE {_city('krakow')}"
RANGE_BOUNDS_SQL = """SELECT id FROM listings
WHERE coalesce(price >= 300000 AND price <= 900000 AND area_m2 >= 40 AND rooms >= 2, false)"""
FILTER_LISTINGS_SQL = f"""SELECT id FROM listings
WHERE NOT is_duplicate AND offer_type = 'sale' AND {_city('Warszawa')}
  AND coalesce(price >= 200000 AND price <= 1500000 AND area_m2 >= 30 AND rooms >= 2, false)"""

_CARD = ("id, source, source_id, offer_type, source_url, title, summary_ai, price, monthly_fee, price_per_m2, "
         "area_m2, rooms, floor, city, district, street, image_url, is_incomplete, created_at")

SEARCH_LISTINGS_SQL = f"""
SELECT {_CARD}, CAST(pos - 20 AS INTEGER) AS position, total FROM (
  SELECT *, row_number() OVER (ORDER BY created_at DESC, id DESC) AS pos, count(*) OVER () AS total
  FROM listings WHERE NOT is_duplicate AND offer_type = 'rent' AND coalesce(area_m2 >= 30, false))
WHERE pos > 20 AND pos <= 40
"""

PAGE_LISTINGS_SQL = """
SELECT id, created_at, CAST(row_number() OVER (ORDER BY created_at DESC, id DESC) AS INTEGER) AS position FROM (
  SELECT id, created_at FROM listings
  WHERE NOT is_duplicate AND offer_type = 'sale'
    AND (created_at < TIMESTAMPTZ '2026-05-01 00:00:00+00'
         OR (created_at = TIMESTAMPTZ '2026-05-01 00:00:00+00' AND id < 1000000000000000))
  ORDER BY created_at DESC, id DESC LIMIT 10)
"""

FIND_BY_ID_SQL = f"""
SELECT {_CARD}, description FROM listings WHERE id = (SELECT min(id) FROM listings WHERE is_duplicate)
"""

CARD_PROJECTION_SQL = f"SELECT {_CARD} FROM listings"

FACET_CITY_COUNTS_SQL = f"""
SELECT {fold_sql('city')} AS city_key, count(*) AS hits FROM listings
WHERE NOT is_duplicate AND offer_type = 'sale' AND coalesce(area_m2 >= 30, false) AND city IS NOT NULL GROUP BY 1
"""

DISTINCT_CITIES_SQL = f"""
SELECT city_key, city, CAST(row_number() OVER (ORDER BY city COLLATE pl, encode(city), city_key) AS INTEGER) AS rank
FROM (SELECT {fold_sql('city')} AS city_key, min(city) AS city FROM listings
      WHERE NOT is_duplicate AND city IS NOT NULL GROUP BY 1)
"""

SORT_CITIES_POLISH_SQL = """
SELECT city, CAST(row_number() OVER (ORDER BY city COLLATE pl, encode(city)) AS INTEGER) AS rank
FROM (SELECT DISTINCT city FROM listings WHERE city IS NOT NULL)
"""


def _pln(n: str) -> str:
    return (f"(CASE WHEN abs({n}) >= 10000 THEN replace(format('{{:,}}', {n}), ',', chr(160)) "
            f"ELSE CAST({n} AS VARCHAR) END || ' zł')")


def _short(x: str) -> str:
    return f"regexp_replace(regexp_replace(CAST({x} AS VARCHAR), '(\\.[0-9]*?)0+$', '\\1'), '\\.$', '')"


def _joined(parts: list[str], sep: str) -> str:
    return f"NULLIF(concat_ws('{sep}', {', '.join(f'NULLIF({p}, {chr(39)}{chr(39)})' for p in parts)}), '')"


DISPLAY_COLUMNS_SQL = f"""
SELECT id,
  CASE WHEN price IS NULL THEN '—' ELSE {_pln('price')} || CASE WHEN offer_type = 'rent' THEN '/mies.' ELSE '' END END AS price_text,
  CASE WHEN monthly_fee IS NOT NULL AND monthly_fee <> 0 THEN '+ czynsz ' || {_pln('monthly_fee')} END AS fee_text,
  CASE WHEN area_m2 IS NULL THEN '—' ELSE {_short('area_m2')} || ' m²' END AS area_text,
  CASE WHEN rooms IS NULL THEN '—' ELSE CAST(rooms AS VARCHAR) || ' pok.' END AS rooms_text,
  CASE WHEN price_per_m2 IS NULL THEN '—' ELSE {_pln('price_per_m2')} || '/m²' END AS unit_text,
  coalesce({_joined(['city', 'district'], ', ')}, '—') AS location_text
FROM listings
"""

DETAIL_DISPLAY_COLUMNS_SQL = f"""
SELECT id,
  CASE WHEN price IS NULL THEN '—' ELSE {_pln('price')} END || CASE WHEN offer_type = 'rent' THEN '/mies.' ELSE '' END AS price_text,
  CASE WHEN monthly_fee IS NOT NULL AND monthly_fee <> 0 THEN '+ czynsz ' || {_pln('monthly_fee')} END AS fee_text,
  coalesce({_joined(['street', 'district', 'city'], ', ')}, 'Lokalizacja nieznana') AS location_text,
  CASE WHEN area_m2 IS NULL THEN '—' ELSE {_short('area_m2')} || ' m²' END AS area_text,
  coalesce(CAST(rooms AS VARCHAR), '—') AS rooms_text,
  CASE WHEN floor = 0 THEN 'parter' ELSE coalesce(CAST(floor AS VARCHAR), '—') END AS floor_text,
  CASE WHEN price_per_m2 IS NULL THEN '—' ELSE {_pln('price_per_m2')} END AS unit_text,
  CASE WHEN offer_type = 'rent' THEN 'Wynajem' ELSE 'Sprzedaż' END AS type_label,
  CASE WHEN is_incomplete THEN 'niepełne dane' END AS incomplete_badge
FROM listings
"""

FACT_LINE_SQL = f"""
SELECT id, coalesce({_joined([
    'title',
    "CASE WHEN offer_type = 'rent' THEN 'najem ' || coalesce(CAST(price AS VARCHAR), '?') || ' PLN/mies.' "
    "ELSE 'cena ' || coalesce(CAST(price AS VARCHAR), '?') || ' PLN' END",
    "CASE WHEN monthly_fee <> 0 THEN 'czynsz ' || CAST(monthly_fee AS VARCHAR) || ' PLN' END",
    f"CASE WHEN area_m2 <> 0 THEN {_short('area_m2')} || ' m²' END",
    "CASE WHEN rooms <> 0 THEN CAST(rooms AS VARCHAR) || ' pok.' END",
    "CASE WHEN floor IS NOT NULL THEN 'piętro ' || CAST(floor AS VARCHAR) END",
    _joined(['city', 'district'], ', '),
], ' · ')}, '') AS facts FROM listings
"""

# ---- batch matching of stored filter records ------------------------------------------------


def _matches(records: str, key: str) -> str:
    """(key, id, created_at) pairs of filter records against visible listings."""
    return f"""
SELECT r.{key} AS {key}, l.id, l.created_at FROM ({records}) r JOIN listings l
  ON NOT l.is_duplicate AND l.offer_type = r.offer_type
 AND (r.city IS NULL OR coalesce({fold_sql('l.city')} = {fold_sql('r.city')}, false))
 AND (r.min_price IS NULL OR l.price >= r.min_price) AND (r.max_price IS NULL OR l.price <= r.max_price)
 AND (r.min_area IS NULL OR l.area_m2 >= r.min_area) AND (r.max_area IS NULL OR l.area_m2 <= r.max_area)
 AND (r.rooms IS NULL OR l.rooms >= r.rooms)
 AND (r.q IS NULL OR r.q = ''
      OR coalesce({fold_sql('l.title')} LIKE '%' || {fold_sql('r.q')} || '%', false)
      OR coalesce({fold_sql('l.description')} LIKE '%' || {fold_sql('r.q')} || '%', false))
"""


MATCH_SEARCHES_SQL = f"SELECT search_id, id FROM ({_matches('SELECT * FROM saved_searches', 'search_id')})"

_HITS = f"""
SELECT s.search_id, count(m.id) AS hits FROM saved_searches s
LEFT JOIN ({_matches('SELECT * FROM saved_searches', 'search_id')}) m USING (search_id) GROUP BY s.search_id
"""

SEARCH_SUCCESS_SQL = f"SELECT search_id, hits, hits >= 2 AS success FROM ({_HITS})"

PAGE_COUNT_LABEL_SQL = f"""
SELECT search_id, hits AS total, CAST(greatest(1, ceil(hits / 20)) AS INTEGER) AS pages,
  CAST(hits AS VARCHAR) || ' ' || CASE WHEN hits = 1 THEN 'ogłoszenie'
    WHEN hits % 10 BETWEEN 2 AND 4 AND hits % 100 NOT BETWEEN 12 AND 14 THEN 'ogłoszenia' ELSE 'ogłoszeń' END AS label
FROM ({_HITS})
"""

SAVED_SEARCH_DIGEST_SQL = f"""
SELECT search_id, CAST(position AS INTEGER) AS position, id, total FROM (
  SELECT search_id, id, row_number() OVER (PARTITION BY search_id ORDER BY created_at DESC, id DESC) AS position,
         count(*) OVER (PARTITION BY search_id) AS total
  FROM ({_matches('SELECT * FROM saved_searches', 'search_id')})) WHERE position <= 20
"""

_METROS = ", ".join(fold_sql(f"'{c}'") for c in ["Warszawa", "Kraków", "Wrocław", "Gdańsk", "Poznań"])


def _ceiling(city: str, offer_type: str) -> str:
    metro = f"coalesce({fold_sql(city)} IN ({_METROS}), false)"
    return (f"CAST(CASE WHEN {metro} AND {offer_type} = 'rent' THEN 3000 WHEN {metro} THEN 650000 "
            f"WHEN {offer_type} = 'rent' THEN 2000 ELSE 450000 END AS BIGINT)")


PRICE_CEILING_SQL = f"SELECT search_id, {_ceiling('city', 'offer_type')} AS ceiling FROM saved_searches"

# ---- raw requests ----------------------------------------------------------------------------

_NUM_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _trim(x: str) -> str:
    return f"regexp_replace({x}, '^{WS_CLASS}+|{WS_CLASS}+$', '', 'g')"


def _set(x: str) -> str:
    return f"({x} IS NOT NULL AND {x} <> '')"


def _num_ok(x: str, whole: bool, lo, hi) -> str:
    v = f"TRY_CAST({_trim(x)} AS DOUBLE)"
    cond = f"regexp_matches({_trim(x)}, '{_NUM_RE}') AND {v} IS NOT NULL"
    if whole:
        cond += f" AND {v} = floor({v})"
    if lo is not None:
        cond += f" AND {v} >= {lo}"
    if hi is not None:
        cond += f" AND {v} <= {hi}"
    return f"coalesce({cond}, false)"


def _txt_ok(x: str, n: int) -> str:
    return f"coalesce(length({_trim(x)}) BETWEEN 1 AND {n}, false)"


_REQ_CHECKS = [
    ("offer_type", "offer_type IN ('sale', 'rent')"),
    ("q", _txt_ok("q", 200)), ("city", _txt_ok("city", 128)),
    ("min_price", _num_ok("min_price", True, 0, None)), ("max_price", _num_ok("max_price", True, 0, None)),
    ("min_area", _num_ok("min_area", False, 0, None)), ("max_area", _num_ok("max_area", False, 0, None)),
    ("rooms", _num_ok("rooms", True, 1, 10)), ("page", _num_ok("page", True, 1, None)),
    ("page_size", _num_ok("page_size", True, 1, 50)),
]
_BROKEN = {f: f"({_set(f)} AND NOT {ok})" for f, ok in _REQ_CHECKS}


def _val(f: str, expr: str) -> str:
    return f"CASE WHEN {_set(f)} AND NOT {_BROKEN[f]} THEN {expr} END"


VALIDATE_REQUESTS_SQL = f"""
SELECT request_id, len(bad) = 0 AS valid, bad AS bad_fields,
  CASE WHEN NOT {_set('offer_type')} THEN 'sale' WHEN NOT {_BROKEN['offer_type']} THEN offer_type END AS offer_type,
  {_val('q', _trim('q'))} AS q, {_val('city', _trim('city'))} AS city,
  {_val('min_price', f"CAST(TRY_CAST({_trim('min_price')} AS DOUBLE) AS BIGINT)")} AS min_price,
  {_val('max_price', f"CAST(TRY_CAST({_trim('max_price')} AS DOUBLE) AS BIGINT)")} AS max_price,
  {_val('min_area', f"TRY_CAST({_trim('min_area')} AS DOUBLE)")} AS min_area,
  {_val('max_area', f"TRY_CAST({_trim('max_area')} AS DOUBLE)")} AS max_area,
  {_val('rooms', f"CAST(TRY_CAST({_trim('rooms')} AS DOUBLE) AS INTEGER)")} AS rooms,
  CASE WHEN NOT {_set('page')} THEN 1 ELSE {_val('page', f"CAST(TRY_CAST({_trim('page')} AS DOUBLE) AS INTEGER)")} END AS page,
  CASE WHEN NOT {_set('page_size')} THEN 20 ELSE {_val('page_size', f"CAST(TRY_CAST({_trim('page_size')} AS DOUBLE) AS INTEGER)")} END AS page_size
FROM (SELECT *, list_filter([{', '.join(f"CASE WHEN {_BROKEN[f]} THEN '{f}' END" for f, _ in _REQ_CHECKS)}],
                            lambda x: x IS NOT NULL) AS bad
      FROM (SELECT DISTINCT * FROM search_requests))
"""

INVALID_REQUESTS_SQL = f"SELECT request_id, bad_fields FROM ({VALIDATE_REQUESTS_SQL}) WHERE NOT valid"

REQUEST_ISSUE_COUNTS_SQL = f"""
SELECT field, count(DISTINCT request_id) AS requests FROM (
  SELECT request_id, unnest(bad_fields) AS field FROM ({VALIDATE_REQUESTS_SQL})) GROUP BY field
"""

_VALID = f"SELECT * FROM ({VALIDATE_REQUESTS_SQL}) WHERE valid"

ANSWER_REQUESTS_SQL = f"""
WITH m AS (SELECT request_id, id, created_at FROM ({_matches(_VALID, 'request_id')})),
ranked AS (SELECT request_id, id, row_number() OVER (PARTITION BY request_id ORDER BY created_at DESC, id DESC) AS k
           FROM m),
totals AS (SELECT v.request_id, v.page, v.page_size, count(m.id) AS total
           FROM ({_VALID}) v LEFT JOIN m USING (request_id) GROUP BY ALL),
paged AS (SELECT t.request_id, CAST(r.k - (t.page - 1) * t.page_size AS INTEGER) AS position, r.id, t.total
          FROM totals t JOIN ranked r USING (request_id)
          WHERE r.k > (t.page - 1) * t.page_size AND r.k <= t.page * t.page_size)
SELECT * FROM paged
UNION ALL
SELECT request_id, CAST(NULL AS INTEGER), CAST(NULL AS BIGINT), total FROM totals
WHERE request_id NOT IN (SELECT request_id FROM paged)
"""

UNBACKED_RESULTS_SQL = f"""
SELECT a.request_id, a.id FROM ({ANSWER_REQUESTS_SQL}) a LEFT JOIN listings l ON l.id = a.id
WHERE a.id IS NOT NULL AND (l.id IS NULL OR l.source_url IS NULL OR l.source_url = '')
"""

# ---- free-text queries -------------------------------------------------------------------------

_WORD = r"\p{L}\p{N}"
_Q = f"""
SELECT query_id, {_trim('text')} AS trimmed, {fold_sql(_trim('text'))} AS t FROM query_texts
WHERE length({_trim('text')}) BETWEEN 1 AND 300
"""
_CITIES = f"""
SELECT DISTINCT {fold_sql(_trim('city'))} AS city_key FROM listings
WHERE city IS NOT NULL AND {fold_sql(_trim('city'))} <> ''
"""
_ESC = r"regexp_replace(c.city_key, '([.^$|()\[\]{}*+?\\])', '\\\1', 'g')"
_CITY_HITS = f"""
SELECT q.query_id, c.city_key,
  length(regexp_extract(q.t, '^(.*?(?:^|[^{_WORD}]))' || {_ESC} || '(?:$|[^{_WORD}])', 1)) AS pos
FROM ({_Q}) q JOIN ({_CITIES}) c
  ON regexp_matches(q.t, '(?:^|[^{_WORD}])' || {_ESC} || '(?:$|[^{_WORD}])')
"""
_CITY = f"SELECT query_id, arg_min(city_key, (pos, -length(city_key))) AS city FROM ({_CITY_HITS}) GROUP BY query_id"
_AREA_RE = rf"(?:^|[^0-9])([0-9]+)\s*(?:m2|m²|m)(?:$|[^{_WORD}])"
_PRICE_RE = r"(?:do|under) ([0-9]+)(\s+tys)?"
_FEATURES = ["balkon", "garaz", "ogrod", "taras", "winda", "piwnica", "komorka", "klimatyzacja"]
_CHEAP = "tanie|tanio|tania|tani|niedrogie|cheap"

TAG_INTENTS_SQL = f"""
WITH base AS (
  SELECT q.query_id, q.trimmed, q.t, c.city,
    CASE WHEN regexp_matches(q.t, '(?:^|[^{_WORD}])wynaj') OR regexp_matches(q.t, '(?:^|[^{_WORD}])rent(?:$|[^{_WORD}])')
         THEN 'rent' END AS offer_type,
    CASE WHEN regexp_matches(q.t, '{_AREA_RE}') THEN TRY_CAST(regexp_extract(q.t, '{_AREA_RE}', 1) AS DOUBLE) END AS min_area,
    CASE WHEN regexp_matches(q.t, '{_PRICE_RE}') THEN
      TRY_CAST(regexp_extract(q.t, '{_PRICE_RE}', 1) AS BIGINT)
      * CASE WHEN regexp_extract(q.t, '{_PRICE_RE}', 2) <> '' THEN 1000 ELSE 1 END END AS explicit_price,
    regexp_matches(q.t, '(?:^|[^{_WORD}])(?:{_CHEAP})(?:$|[^{_WORD}])') AS cheap,
    list_sort(list_filter([{', '.join(f"CASE WHEN instr(q.t, '{w}') > 0 THEN {{'p': instr(q.t, '{w}'), 'w': '{w}'}} END" for w in _FEATURES)}],
                          lambda x: x IS NOT NULL))[1].w AS feature
  FROM ({_Q}) q LEFT JOIN ({_CITY}) c USING (query_id)),
tagged AS (
  SELECT *, coalesce(explicit_price, CASE WHEN cheap THEN {_ceiling('city', 'offer_type')} END) AS max_price FROM base)
SELECT query_id, offer_type,
  CASE WHEN offer_type IS NULL AND feature IS NULL AND city IS NULL AND min_area IS NULL AND max_price IS NULL
       THEN trimmed ELSE feature END AS q,
  city, min_area, max_price,
  (offer_type IS NULL AND feature IS NULL AND city IS NULL AND min_area IS NULL AND max_price IS NULL) AS degraded
FROM tagged
"""

_INTENT_RECORDS = f"""
SELECT query_id, coalesce(offer_type, 'sale') AS offer_type, q, city, CAST(NULL AS BIGINT) AS min_price, max_price,
       min_area, CAST(NULL AS DOUBLE) AS max_area, CAST(NULL AS INTEGER) AS rooms FROM ({TAG_INTENTS_SQL})
"""

INTENT_SEARCH_SQL = f"""
SELECT i.query_id, i.offer_type, i.q, i.city, i.min_area, i.max_price, i.degraded, count(m.id) AS hits,
       count(m.id) >= 2 AS success
FROM ({TAG_INTENTS_SQL}) i LEFT JOIN ({_matches(_INTENT_RECORDS, 'query_id')}) m USING (query_id)
GROUP BY ALL
"""

# ---- stored pages ------------------------------------------------------------------------------

_SCRIPT = '<script id="__NEXT_DATA__"[^>]*>(.*?)</script>'


def _page_state(table: str, id_col: str) -> str:
    return f"""
SELECT *, CASE WHEN html IS NULL THEN 'no_html'
               WHEN NOT contains(html, '<script id="__NEXT_DATA__"') THEN 'no_script'
               WHEN NOT ok THEN 'bad_json' END AS reason
FROM (SELECT *, coalesce(body IS NOT NULL AND json_valid(body), false) AS ok FROM (
  SELECT *, {id_col} AS pid,
    CASE WHEN regexp_matches(html, '(?s){_SCRIPT}') THEN regexp_extract(html, '(?s){_SCRIPT}', 1) END AS body
  FROM {table}))
"""


EXTRACT_PAGE_STATE_SQL = f"""
SELECT 'search' AS page_kind, pid AS page_id, ok, reason, CAST(length(body) AS INTEGER) AS body_chars
FROM ({_page_state('search_pages', 'page_id')})
UNION ALL
SELECT 'detail', pid, ok, reason, CAST(length(body) AS INTEGER) FROM ({_page_state('detail_pages', 'fetch_id')})
"""

_ITEMS = f"""
SELECT page_id, offer_type, fetched_at, harvest_run, page_no, CAST(i - 1 AS INTEGER) AS item_index,
       json_extract(body::JSON, '$.props.pageProps.data.searchAds.items[' || (i - 1) || ']') AS it
FROM ({_page_state('search_pages', 'page_id')}) s,
     range(1, CAST(coalesce(json_array_length(body::JSON, '$.props.pageProps.data.searchAds.items'), 0) AS BIGINT) + 1) r(i)
WHERE ok
"""
_ID_INT = ("(json_type(it, '$.id') IN ('UBIGINT', 'BIGINT') OR (json_type(it, '$.id') = 'DOUBLE' "
           "AND CAST(json_extract(it, '$.id') AS DOUBLE) = floor(CAST(json_extract(it, '$.id') AS DOUBLE))))")
_KEPT_ITEMS = f"""
SELECT page_id, item_index, CAST(CAST(json_extract(it, '$.id') AS DOUBLE) AS BIGINT) AS offer_id,
       json_extract_string(it, '$.slug') AS slug, offer_type, fetched_at, harvest_run, page_no, it
FROM ({_ITEMS})
WHERE json_type(it) = 'OBJECT' AND {_ID_INT} AND CAST(json_extract(it, '$.id') AS DOUBLE) <> 0
  AND json_type(it, '$.slug') = 'VARCHAR' AND json_extract_string(it, '$.slug') <> ''
"""

EXPLODE_ITEMS_SQL = f"SELECT page_id, item_index, offer_id, slug, offer_type FROM ({_KEPT_ITEMS})"

_LANDED = "SELECT DISTINCT regexp_extract(path, 'offer-(-?[0-9]+)\\.json$', 1) AS landed_key FROM offer_files"
_CANDIDATES = f"""
SELECT offer_id, CASE WHEN bool_or(offer_type = 'sale') THEN 'sale' ELSE 'rent' END AS offer_type
FROM ({_KEPT_ITEMS}) GROUP BY offer_id
"""

LAND_NEW_SQL = f"""
SELECT c.offer_id, c.offer_type, CASE WHEN l.landed_key IS NOT NULL THEN 'skipped' ELSE 'new' END AS status
FROM ({_CANDIDATES}) c LEFT JOIN ({_LANDED}) l ON CAST(c.offer_id AS VARCHAR) = l.landed_key
"""

_DETAIL = f"""
SELECT f.offer_id, f.fetches, d.description FROM
  (SELECT offer_id, count(*) AS fetches FROM detail_pages GROUP BY offer_id) f
LEFT JOIN (
  SELECT offer_id, arg_max(description, (fetched_at, fetch_id)) AS description FROM (
    SELECT offer_id, fetched_at, fetch_id, json_extract_string(body::JSON, '$.props.pageProps.ad.description') AS description
    FROM ({_page_state('detail_pages', 'fetch_id')})
    WHERE http_status = 200 AND ok AND json_type(body::JSON, '$.props.pageProps.ad.description') = 'VARCHAR')
  GROUP BY offer_id) d USING (offer_id)
"""

ATTACH_DETAIL_SQL = f"""
SELECT c.offer_id, d.description, coalesce(d.fetches, 0) AS fetches
FROM (SELECT DISTINCT offer_id FROM ({_KEPT_ITEMS})) c LEFT JOIN ({_DETAIL}) d USING (offer_id)
"""

HARVEST_SUMMARY_SQL = f"""
SELECT count(*) FILTER (WHERE status = 'new' AND offer_type = 'sale') AS new_sale,
       count(*) FILTER (WHERE status = 'new' AND offer_type = 'rent') AS new_rent,
       count(*) FILTER (WHERE status = 'new') AS total_new,
       count(*) FILTER (WHERE status = 'skipped') AS skipped,
       count(*) FILTER (WHERE status = 'new' AND description IS NULL) AS missing_description
FROM ({LAND_NEW_SQL}) n LEFT JOIN ({ATTACH_DETAIL_SQL}) a USING (offer_id)
"""

_KEPT = f"""
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY offer_type, offer_id ORDER BY fetched_at DESC, page_id DESC, item_index) AS rn
  FROM ({_KEPT_ITEMS})) k
WHERE rn = 1 AND NOT (offer_type = 'rent' AND offer_id IN (SELECT offer_id FROM ({_KEPT_ITEMS}) WHERE offer_type = 'sale'))
"""

HARVEST_OFFERS_SQL = f"""
SELECT k.offer_id, k.offer_type, k.slug, k.page_id, d.description
FROM ({_KEPT}) k LEFT JOIN ({_DETAIL}) d USING (offer_id)
WHERE CAST(k.offer_id AS VARCHAR) NOT IN (SELECT landed_key FROM ({_LANDED}))
"""

QUARANTINE_REPORT_SQL = f"""
SELECT source_table, reason, count(*) AS rows FROM (
  SELECT 'offer_files' AS source_table, reason FROM ({{checked}}) WHERE NOT ok
  UNION ALL SELECT 'search_pages', reason FROM ({_page_state('search_pages', 'page_id')}) WHERE NOT ok
  UNION ALL SELECT 'detail_pages', reason FROM ({_page_state('detail_pages', 'fetch_id')}) WHERE NOT ok)
GROUP BY ALL
""".replace("{checked}", CHECKED_FILES_SQL)

CAP_COLLECTED_SQL = f"""
WITH first_seen AS (
  SELECT harvest_run, offer_id, arg_min(page_id, (fetched_at, page_id)) AS page_id FROM ({_KEPT_ITEMS}) GROUP BY ALL),
per_page AS (SELECT harvest_run, page_id, count(*) AS n FROM first_seen GROUP BY ALL)
SELECT harvest_run, page_id, unique_before, unique_before < 108 AS included FROM (
  SELECT p.harvest_run, p.page_id,
    CAST(coalesce(sum(coalesce(pp.n, 0)) OVER (PARTITION BY p.harvest_run ORDER BY p.fetched_at, p.page_id
         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS unique_before
  FROM search_pages p LEFT JOIN per_page pp USING (harvest_run, page_id))
"""

# ---- ingest, gap fill and load ----------------------------------------------------------------

_NOTE = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY source_id ORDER BY made_at DESC, note_id DESC) AS rn
  FROM (SELECT DISTINCT * FROM model_notes)) WHERE rn = 1
"""


def _fill(records: str, key: str, extra_cols: str) -> str:
    """Gap fill of ``records`` from the newest note per source_id (same rule as the Spark operator)."""
    apply = ("((r.rooms IS NULL OR r.area_m2 IS NULL OR r.floor IS NULL) AND r.description IS NOT NULL "
             "AND n.source_id IS NOT NULL AND (n.rooms IS NOT NULL OR n.area_m2 IS NOT NULL OR n.floor IS NOT NULL))")
    return f"""
SELECT *, CASE WHEN applied THEN coalesce(price_per_m2_0, CASE WHEN price IS NOT NULL AND area_m2 IS NOT NULL AND area_m2 <> 0
                  THEN CAST(floor(price / area_m2 + 0.5) AS BIGINT) END) ELSE price_per_m2_0 END AS price_per_m2,
  CASE WHEN applied THEN (price IS NULL OR area_m2 IS NULL OR city IS NULL) ELSE is_incomplete_0 END AS is_incomplete,
  CASE WHEN applied THEN {dedupe_sql('offer_type', 'city', 'district', 'price', 'area_m2')} ELSE dedupe_hash_0 END AS dedupe_hash
FROM (
  SELECT r.{key} AS {key}, {extra_cols}, r.offer_type, r.city, r.district, r.price, r.description,
    {apply} AS applied,
    CASE WHEN {apply} THEN coalesce(r.rooms, n.rooms) ELSE r.rooms END AS rooms,
    CASE WHEN {apply} THEN coalesce(CAST(r.area_m2 AS DOUBLE), n.area_m2) ELSE CAST(r.area_m2 AS DOUBLE) END AS area_m2,
    CASE WHEN {apply} THEN coalesce(r.floor, n.floor) ELSE r.floor END AS floor,
    r.price_per_m2 AS price_per_m2_0, r.is_incomplete AS is_incomplete_0, r.dedupe_hash AS dedupe_hash_0,
    n.summary AS note_summary
  FROM ({records}) r LEFT JOIN ({_NOTE}) n ON n.source_id = r.source_id)
"""


APPLY_GAP_FILL_SQL = f"""
SELECT id, rooms, area_m2, floor, price_per_m2, is_incomplete, dedupe_hash FROM ({_fill('SELECT * FROM listings', 'id', 'r.source_id')})
"""

FILL_CONFLICTS_SQL = f"""
SELECT id, field, known, suggested FROM (
  SELECT l.id, 'rooms' AS field, CAST(l.rooms AS DOUBLE) AS known, CAST(n.rooms AS DOUBLE) AS suggested
  FROM listings l JOIN ({_NOTE}) n USING (source_id) WHERE l.rooms <> n.rooms
  UNION ALL
  SELECT l.id, 'area_m2', CAST(l.area_m2 AS DOUBLE), n.area_m2 FROM listings l JOIN ({_NOTE}) n USING (source_id)
  WHERE abs(CAST(l.area_m2 AS DOUBLE) - n.area_m2) >= 0.005
  UNION ALL
  SELECT l.id, 'floor', CAST(l.floor AS DOUBLE), CAST(n.floor AS DOUBLE) FROM listings l JOIN ({_NOTE}) n USING (source_id)
  WHERE l.floor <> n.floor)
"""

_INGEST = f"""
SELECT f.source, f.source_id, f.offer_type, f.source_url, f.title, f.description, f.note_summary AS summary_ai,
  f.price, f.monthly_fee, f.price_per_m2, f.area_m2, f.rooms, f.floor, f.city, f.district, f.street, f.image_url,
  f.is_incomplete, f.dedupe_hash, f.landed_at, f.applied,
  ((f.rooms_0 IS NULL OR f.area_0 IS NULL OR f.floor_0 IS NULL) AND f.description IS NOT NULL) AS tried
FROM (
  SELECT g.*, r.source, r.source_url, r.title, r.monthly_fee, r.street, r.image_url, r.landed_at,
         r.rooms AS rooms_0, r.area_m2 AS area_0, r.floor AS floor_0
  FROM ({_fill(LATEST_NORMALIZED_SQL, 'source_id', 'r.path')}) g JOIN ({LATEST_NORMALIZED_SQL}) r USING (source_id)) f
"""

INGEST_OFFERS_SQL = f"SELECT {NORMALIZED_COLS} FROM ({_INGEST})"

ENRICH_SUMMARY_SQL = f"""
SELECT count(*) AS total, count(*) FILTER (WHERE tried) AS tried, count(*) FILTER (WHERE applied) AS gained,
       count(*) FILTER (WHERE summary_ai IS NOT NULL) AS summarized, count(*) FILTER (WHERE is_incomplete) AS still_incomplete
FROM ({_INGEST})
"""

GAP_CANDIDATES_SQL = f"""
SELECT source_id, list_filter([CASE WHEN rooms IS NULL THEN 'rooms' END, CASE WHEN area_m2 IS NULL THEN 'area_m2' END,
                               CASE WHEN floor IS NULL THEN 'floor' END], lambda x: x IS NOT NULL) AS missing
FROM ({LATEST_NORMALIZED_SQL})
WHERE (rooms IS NULL OR area_m2 IS NULL OR floor IS NULL) AND description IS NOT NULL
"""

_UPSERT_COLS = ("source, source_id, offer_type, source_url, title, description, summary_ai, price, monthly_fee, "
                "price_per_m2, area_m2, rooms, floor, city, district, street, image_url, is_incomplete, dedupe_hash")


def _upsert(updates: str, order: str, flags: str) -> str:
    """Keyed upsert of ``updates`` into listings; new ids in ``order``; created_at of new keys fixed."""
    data = [c for c in _UPSERT_COLS.split(", ") if c not in ("source", "source_id")]
    picks = ", ".join(
        f"CASE WHEN u.source_id IS NOT NULL THEN u.{c} ELSE t.{c} END AS {c}" if c != "area_m2"
        else "CASE WHEN u.source_id IS NOT NULL THEN u.area_m2 ELSE t.area_m2 END AS area_m2"
        for c in data
    )
    return f"""
WITH u AS (SELECT * EXCLUDE (area_m2), CAST(round(area_m2, 2) AS DECIMAL(7,2)) AS area_m2 FROM ({updates})),
kept AS (
  SELECT t.id, t.source, t.source_id, {picks}, t.is_duplicate, t.created_at
  FROM listings t LEFT JOIN u ON u.source = t.source AND u.source_id = t.source_id),
fresh AS (
  SELECT (SELECT coalesce(max(id), 0) FROM listings) + row_number() OVER (ORDER BY {order}) AS id,
         u.source, u.source_id, {', '.join('u.' + c for c in data)}, false AS is_duplicate,
         TIMESTAMPTZ '2026-07-21 00:00:00+00' AS created_at
  FROM u WHERE NOT EXISTS (SELECT 1 FROM listings t WHERE t.source = u.source AND t.source_id = u.source_id)),
tbl AS (SELECT * FROM kept UNION ALL SELECT * FROM fresh)
SELECT id, source, source_id, offer_type, source_url, title, description, summary_ai, price, monthly_fee, price_per_m2,
       area_m2, rooms, floor, city, district, street, image_url, is_incomplete, dedupe_hash,
       {flags} AS is_duplicate, created_at
FROM tbl
"""


UPSERT_LISTINGS_SQL = _upsert(
    f"""SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY source, source_id
        ORDER BY landed_at DESC, path DESC) AS rn FROM ({NORMALIZED_OFFERS_SQL})) WHERE rn = 1""",
    "u.landed_at, u.source_id",
    "is_duplicate",
)

BUILD_LISTINGS_SQL = _upsert(
    _INGEST,
    "u.landed_at, u.source_id",
    "coalesce(dedupe_hash IS NOT NULL AND id <> min(id) OVER (PARTITION BY dedupe_hash), false)",
)

UPSERT_CHANGES_SQL = f"""
WITH u AS (SELECT * EXCLUDE (area_m2), CAST(round(area_m2, 2) AS DECIMAL(7,2)) AS area_m2 FROM ({_INGEST}))
SELECT coalesce(t.source, u.source) AS source, coalesce(t.source_id, u.source_id) AS source_id,
  CASE WHEN t.source_id IS NULL THEN 'new' WHEN u.source_id IS NULL THEN 'absent'
       WHEN {' AND '.join(f'(t.{c} IS NOT DISTINCT FROM u.{c})' for c in _UPSERT_COLS.split(', ')[2:])} THEN 'unchanged'
       ELSE 'changed' END AS status
FROM listings t FULL OUTER JOIN u ON t.source = u.source AND t.source_id = u.source_id
"""

PRICE_CHANGES_SQL = f"""
SELECT offer_id, path, landed_at, old_price, new_price FROM (
  SELECT offer_id, path, landed_at, price AS new_price,
    lag(price) OVER w AS old_price, row_number() OVER w AS k
  FROM (SELECT offer_id, path, landed_at, price FROM ({NORMALIZED_OFFERS_SQL}))
  WINDOW w AS (PARTITION BY offer_id ORDER BY landed_at, path))
WHERE k > 1 AND old_price IS DISTINCT FROM new_price
"""

_ROOM_WORDS = ["jeden", "dwa", "trzy", "cztery", "pięć", "sześć", "siedem", "osiem", "dziewięć", "dziesięć"]
_ROOMS_D = r"(?:^|[^0-9])(10|[1-9])(?:-|\s*)pok"
_ROOMS_W = r"(?:^|[^0-9])(" + "|".join(_ROOM_WORDS) + r")\s+pok"
_AREA = r"(?:^|[^0-9])([0-9]+(?:[.,][0-9]+)?)\s*(?:m²|m2|m&sup2;|metr)"
_FLOOR = r"(?:^|[^0-9])([0-9]|[12][0-9]|30)\.?\s*piętr"


def _pos(t: str, pat: str) -> str:
    return (f"CASE WHEN regexp_matches({t}, '{pat}') THEN length(regexp_extract({t}, '^((?s).*?){pat}', 1)) + 1 "
            f"ELSE 0 END")


_FACTS = f"""
SELECT source_id, description,
  CASE WHEN description IS NULL THEN NULL
       WHEN dpos > 0 AND (wpos = 0 OR dpos <= wpos) THEN CAST(regexp_extract(t, '{_ROOMS_D}', 1) AS INTEGER)
       WHEN wpos > 0 THEN list_position({_ROOM_WORDS!r}, regexp_extract(t, '{_ROOMS_W}', 1))
       WHEN contains(t, 'kawalerka') THEN 1 END AS rooms,
  CASE WHEN description IS NOT NULL AND regexp_matches(t, '{_AREA}')
       THEN TRY_CAST(replace(regexp_extract(t, '{_AREA}', 1), ',', '.') AS DOUBLE) END AS area_m2,
  CASE WHEN description IS NULL THEN NULL
       WHEN ppos > 0 AND (fpos = 0 OR ppos < fpos) THEN 0
       WHEN fpos > 0 THEN CAST(regexp_extract(t, '{_FLOOR}', 1) AS INTEGER) END AS floor
FROM (SELECT *, {_pos('t', _ROOMS_D)} AS dpos, {_pos('t', _ROOMS_W)} AS wpos, {_pos('t', _FLOOR)} AS fpos,
             instr(t, 'parter') AS ppos
      FROM (SELECT source_id, description, lower(left(description, 6000)) AS t FROM ({LATEST_NORMALIZED_SQL})))
"""

EXTRACT_FACTS_SQL = f"SELECT source_id, rooms, area_m2, floor FROM ({_FACTS})"


FILL_GAPS_FROM_TEXT_SQL = f"""
SELECT source_id, rooms, area_m2, floor,
  CASE WHEN applied THEN coalesce(price_per_m2, CASE WHEN price IS NOT NULL AND area_m2 IS NOT NULL AND area_m2 <> 0
       THEN CAST(floor(price / area_m2 + 0.5) AS BIGINT) END) ELSE price_per_m2 END AS price_per_m2,
  CASE WHEN applied THEN (price IS NULL OR area_m2 IS NULL OR city IS NULL) ELSE is_incomplete END AS is_incomplete,
  CASE WHEN applied THEN {dedupe_sql('offer_type', 'city', 'district', 'price', 'area_m2')} ELSE dedupe_hash END AS dedupe_hash
FROM (
  SELECT r.source_id, r.offer_type, r.city, r.district, r.price, r.price_per_m2, r.is_incomplete, r.dedupe_hash, a.applied,
    CASE WHEN a.applied THEN coalesce(r.rooms, x.rooms) ELSE r.rooms END AS rooms,
    CASE WHEN a.applied THEN coalesce(r.area_m2, x.area_m2) ELSE r.area_m2 END AS area_m2,
    CASE WHEN a.applied THEN coalesce(r.floor, x.floor) ELSE r.floor END AS floor
  FROM ({LATEST_NORMALIZED_SQL}) r JOIN ({_FACTS}) x USING (source_id),
  LATERAL (SELECT ((r.rooms IS NULL OR r.area_m2 IS NULL OR r.floor IS NULL) AND r.description IS NOT NULL
           AND (x.rooms IS NOT NULL OR x.area_m2 IS NOT NULL OR x.floor IS NOT NULL)) AS applied) a)
"""

PRICE_DROPS_SQL = f"""
SELECT * FROM ({PRICE_CHANGES_SQL}) WHERE old_price IS NOT NULL AND new_price IS NOT NULL AND new_price < old_price
"""

# Harvested items as landed documents (item JSON plus description, offerType and scrapedAt),
# normalised with the same SQL as landed files, then upserted and flagged like a load.
_HARVESTED_DOCS = f"""
SELECT 'page-' || k.page_id || '-' || k.item_index AS path, k.fetched_at AS landed_at,
       json_merge_patch(k.it, json_object('description', d.description, 'offerType', k.offer_type))::VARCHAR AS doc
FROM ({_KEPT}) k LEFT JOIN ({_DETAIL}) d USING (offer_id)
"""
_HARVESTED_RECORDS = NORMALIZED_OFFERS_SQL.replace("FROM offer_files", f"FROM ({_HARVESTED_DOCS})")

HARVEST_TO_LISTINGS_SQL = _upsert(
    _HARVESTED_RECORDS,
    "u.landed_at, u.source_id",
    "coalesce(dedupe_hash IS NOT NULL AND id <> min(id) OVER (PARTITION BY dedupe_hash), false)",
)

# ---- history of landed offers ------------------------------------------------------------------

_VERSIONED = ", ".join(f"n.{c.strip()}" for c in NORMALIZED_COLS.split(",") if c.strip() != "source_id")
OFFER_VERSIONS_SQL = f"""
WITH landed AS (
  SELECT *, ({NORMALIZED_COLS.replace('source_id, ', '')}) AS record FROM ({NORMALIZED_OFFERS_SQL})),
marked AS (
  SELECT *, row_number() OVER w AS nth, record IS DISTINCT FROM lag(record) OVER w OR row_number() OVER w = 1 AS is_new
  FROM landed WINDOW w AS (PARTITION BY offer_id ORDER BY landed_at, path)),
numbered AS (SELECT *, sum(is_new::INT) OVER (PARTITION BY offer_id ORDER BY nth) AS version FROM marked),
runs AS (SELECT offer_id, version, min(nth) AS nth, min(landed_at) AS valid_from, count(*) AS files FROM numbered GROUP BY ALL)
SELECT n.source_id, CAST(r.version AS INTEGER) AS version, r.valid_from,
  lead(r.valid_from) OVER (PARTITION BY r.offer_id ORDER BY r.version) AS valid_to, r.files, {_VERSIONED}
FROM runs r JOIN numbered n ON n.offer_id = r.offer_id AND n.nth = r.nth
"""

REPOST_GROUPS_SQL = f"""
WITH RECURSIVE held AS (
  SELECT DISTINCT offer_id, dedupe_hash FROM ({NORMALIZED_OFFERS_SQL}) WHERE NOT is_incomplete AND dedupe_hash IS NOT NULL),
links AS (SELECT DISTINCT a.offer_id AS a, b.offer_id AS b FROM held a JOIN held b USING (dedupe_hash)),
reached(a, b) AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reached r JOIN links l ON l.a = r.b)
SELECT a AS offer_id, min(b) AS group_id, count(*) AS members FROM reached GROUP BY a HAVING count(*) > 1
"""

_NUMBER_FIELDS = {
    "rooms": "$.roomsNumber", "floor": "$.floorNumber", "price": "$.totalPrice.value", "monthly_fee": "$.rentPrice.value",
    "area_m2": "$.areaInSquareMeters",
}
UNPARSED_VALUES_SQL = f"""
WITH files AS (SELECT f.j, n.* FROM ({CHECKED_FILES_SQL}) f JOIN ({NORMALIZED_OFFERS_SQL}) n USING (path))
SELECT field, raw_value, count(*) AS files, max(landed_at) AS last_landed_at FROM ({" UNION ALL ".join(
    f"SELECT '{name}' AS field, json_extract_string(j, '{path}') AS raw_value, landed_at FROM files "
    f"WHERE json_type(j, '{path}') = 'VARCHAR' AND {name} IS NULL" for name, path in _NUMBER_FIELDS.items())})
GROUP BY ALL
"""

# ---- ranked answers of many searches -----------------------------------------------------------


def _words(x: str) -> str:
    return f"list_filter(regexp_extract_all({fold_sql(x)}, '[{_WORD}]+'), lambda w: length(w) >= 3)"


_LISTING_TEXT = "coalesce(title, '') || ' ' || coalesce(description, '')"
RELEVANCE_SEARCH_SQL = f"""
WITH docs AS (SELECT id, {_words(_LISTING_TEXT)} AS words FROM listings WHERE NOT is_duplicate),
size AS (SELECT count(*) AS n, avg(len(words)) AS mean FROM docs),
entries AS (SELECT id, word, len(any_value(words)) AS l, count(*) AS f
            FROM (SELECT id, words, unnest(words) AS word FROM docs) GROUP BY id, word),
spread AS (SELECT word, count(*) AS held FROM entries GROUP BY word),
asked AS (SELECT DISTINCT query_id, unnest({_words('text')}) AS word FROM query_texts),
scored AS (
  SELECT query_id, id, round(sum(ln(1 + (n - held + 0.5) / (held + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * l / mean))), 6) AS score
  FROM asked JOIN entries USING (word) JOIN spread USING (word), size GROUP BY query_id, id)
SELECT query_id, CAST(position AS INTEGER) AS position, id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, id DESC) AS position FROM scored)
WHERE position <= 20
"""

_PASSES = " AND ".join(
    f"({bound} IS NULL OR {column} IS NULL OR {column} {sign} {bound})"
    for bound, column, sign in [
        ("s.min_price", "l.price", ">="), ("s.max_price", "l.price", "<="), ("s.min_area", "l.area_m2", ">="),
        ("s.max_area", "l.area_m2", "<="), ("s.rooms", "l.rooms", ">="),
    ]
)
RANK_UNKNOWNS_LAST_SQL = f"""
WITH found AS (
  SELECT s.search_id, l.id, l.created_at,
    (l.price IS NULL AND coalesce(s.min_price, s.max_price) IS NOT NULL)::INT + (l.rooms IS NULL AND s.rooms IS NOT NULL)::INT
    + (l.area_m2 IS NULL AND coalesce(s.min_area, s.max_area) IS NOT NULL)::INT + (l.city IS NULL AND s.city IS NOT NULL)::INT AS unknowns
  FROM saved_searches s JOIN listings l ON NOT l.is_duplicate AND l.offer_type = s.offer_type AND {_PASSES}
   AND (s.city IS NULL OR l.city IS NULL OR {fold_sql('l.city')} = {fold_sql('s.city')})
   AND (s.q IS NULL OR s.q = '' OR coalesce({fold_sql('l.title')} LIKE '%' || {fold_sql('s.q')} || '%', false)
        OR coalesce({fold_sql('l.description')} LIKE '%' || {fold_sql('s.q')} || '%', false))
  WHERE NOT coalesce(s.min_price > s.max_price, false) AND NOT coalesce(s.min_area > s.max_area, false))
SELECT search_id, CAST(position AS INTEGER) AS position, id, unknowns, sure, total FROM (
  SELECT *, row_number() OVER (PARTITION BY search_id ORDER BY unknowns, created_at DESC, id DESC) AS position,
         count(*) FILTER (WHERE unknowns = 0) OVER (PARTITION BY search_id) AS sure, count(*) OVER (PARTITION BY search_id) AS total
  FROM found) WHERE position <= 20
"""

_CURSOR_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6}Z\|[0-9]{1,18}$"
_CURSOR_TIME = "TRY_CAST(split_part(after, '|', 1) AS TIMESTAMPTZ)"
_CURSOR_REQUESTS = f"""
SELECT v.*, CASE WHEN {_set('c.after')} THEN {_CURSOR_TIME.replace('after', 'c.after')} END AS seen_at,
       CASE WHEN {_set('c.after')} THEN CAST(split_part(c.after, '|', 2) AS BIGINT) END AS seen_id
FROM ({VALIDATE_REQUESTS_SQL.replace('FROM search_requests', "FROM (SELECT *, '1' AS page FROM cursor_requests)")}) v
JOIN (SELECT DISTINCT request_id, after FROM cursor_requests) c USING (request_id)
WHERE v.valid AND (NOT {_set('c.after')} OR (regexp_matches(c.after, '{_CURSOR_RE}') AND {_CURSOR_TIME.replace('after', 'c.after')} IS NOT NULL))
"""
DEEP_PAGE_REQUESTS_SQL = f"""
WITH valid AS MATERIALIZED ({_CURSOR_REQUESTS}),
hits AS (SELECT request_id, id, created_at FROM ({_matches('SELECT * FROM valid', 'request_id')})),
totals AS (SELECT v.request_id, count(h.id) AS total FROM valid v LEFT JOIN hits h USING (request_id) GROUP BY ALL),
ahead AS (
  SELECT h.*, v.page_size, row_number() OVER w AS k, count(*) OVER (PARTITION BY request_id) AS n
  FROM hits h JOIN valid v USING (request_id)
  WHERE v.seen_at IS NULL OR h.created_at < v.seen_at OR (h.created_at = v.seen_at AND h.id < v.seen_id)
  WINDOW w AS (PARTITION BY request_id ORDER BY h.created_at DESC, h.id DESC)),
page AS (
  SELECT *, CASE WHEN n > page_size THEN first_value(strftime(created_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ') || '|' || id)
    OVER (PARTITION BY request_id ORDER BY k DESC) END AS next_after
  FROM ahead WHERE k <= page_size)
SELECT t.request_id, CAST(p.k AS INTEGER) AS position, p.id, t.total, p.next_after FROM totals t LEFT JOIN page p USING (request_id)
"""
