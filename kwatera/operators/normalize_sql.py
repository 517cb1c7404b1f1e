"""DuckDB SQL for document validation and normalisation.

Used by the tests as an independent statement of the same rules: it works on
the raw ``offer_files`` table with DuckDB's JSON functions instead of Spark
VARIANTs.  Each constant is a complete query over tables registered under
their own names.
"""

WS_CLASS = r"[\t\n\x0B\f\r \x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]"


def fold_sql(x: str) -> str:
    """Lower case without diacritics, as the Spark ``fold``."""
    return f"translate(strip_accents(lower({x})), 'łđøħŧıŀ', 'ldohtil')"


def _int_kind(j: str, path: str) -> str:
    t = f"json_type({j}, '{path}')"
    v = f"TRY_CAST(json_extract({j}, '{path}') AS DOUBLE)"
    return f"({t} IN ('UBIGINT', 'BIGINT') OR ({t} = 'DOUBLE' AND {v} = floor({v})))"


def _num_kind(j: str, path: str) -> str:
    return f"(json_type({j}, '{path}') IN ('UBIGINT', 'BIGINT', 'DOUBLE'))"


def _str(j: str, path: str) -> str:
    return f"CASE WHEN json_type({j}, '{path}') = 'VARCHAR' THEN json_extract_string({j}, '{path}') END"


def _money(j: str, path: str) -> str:
    digits = f"regexp_replace(json_extract_string({j}, '{path}'), '[^0-9]', '', 'g')"
    return (
        f"CASE WHEN {_num_kind(j, path)} THEN CAST(floor(CAST(json_extract({j}, '{path}') AS DOUBLE) + 0.5) AS BIGINT) "
        f"WHEN json_type({j}, '{path}') = 'VARCHAR' AND {digits} <> '' THEN TRY_CAST({digits} AS BIGINT) END"
    )


def _rooms(j: str, path: str) -> str:
    s = f"json_extract_string({j}, '{path}')"
    lead = f"TRY_CAST(NULLIF(regexp_extract({s}, '^{WS_CLASS}*([+-]?[0-9]+)', 1), '') AS BIGINT)"
    words = (
        f"CASE lower({s}) WHEN 'one' THEN 1 WHEN 'two' THEN 2 WHEN 'three' THEN 3 WHEN 'four' THEN 4 WHEN 'five' THEN 5 "
        "WHEN 'six' THEN 6 WHEN 'seven' THEN 7 WHEN 'eight' THEN 8 WHEN 'nine' THEN 9 WHEN 'ten' THEN 10 END"
    )
    return (
        f"CASE WHEN {_int_kind(j, path)} THEN CAST(CAST(json_extract({j}, '{path}') AS DOUBLE) AS INTEGER) "
        f"WHEN json_type({j}, '{path}') = 'VARCHAR' THEN CASE "
        f"WHEN {s} = '' THEN NULL "
        f"WHEN lower({s}) IN ('one','two','three','four','five','six','seven','eight','nine','ten') THEN {words} "
        f"WHEN contains({s}, '+') AND {lead} = 0 THEN NULL "
        f"ELSE TRY_CAST({lead} AS INTEGER) END END"
    )


def _floor(j: str, path: str) -> str:
    s = f"lower(json_extract_string({j}, '{path}'))"
    return (
        f"CASE WHEN {_int_kind(j, path)} THEN CAST(CAST(json_extract({j}, '{path}') AS DOUBLE) AS INTEGER) "
        f"WHEN json_type({j}, '{path}') = 'VARCHAR' THEN CASE {s} "
        "WHEN 'ground' THEN 0 WHEN 'first' THEN 1 WHEN 'second' THEN 2 WHEN 'third' THEN 3 WHEN 'fourth' THEN 4 "
        "WHEN 'fifth' THEN 5 WHEN 'sixth' THEN 6 WHEN 'seventh' THEN 7 WHEN 'eighth' THEN 8 WHEN 'ninth' THEN 9 "
        "WHEN 'tenth' THEN 10 WHEN 'above_tenth' THEN 11 WHEN 'cellar' THEN -1 END END"
    )


def strip_html_sql(x: str) -> str:
    """The HTML-to-text rules in DuckDB: tags, decimal entities, one pass of named entities, blanks."""
    tags = f"regexp_replace({x}, '<[^>]*>', ' ', 'g')"
    parts = f"string_split_regex({tags}, '&#[0-9]+;')"
    codes = f"regexp_extract_all({tags}, '&#([0-9]+);', 1)"
    ch = (
        "lambda c: CASE WHEN length(ltrim(c, '0')) <= 7 AND TRY_CAST(c AS BIGINT) <= 1114111 "
        "THEN chr(CAST(c AS INTEGER)) ELSE ' ' END"
    )
    decoded = (
        f"CASE WHEN contains({tags}, '&#') THEN array_to_string(list_transform(range(1, len({parts}) + 1), "
        f"lambda i: {parts}[i] || coalesce(list_transform({codes}, {ch})[i], '')), '') ELSE {tags} END"
    )
    s = decoded
    s = f"regexp_replace({s}, '&amp;', chr(57344), 'gi')"
    s = f"regexp_replace({s}, '&lt;', chr(57345), 'gi')"
    s = f"regexp_replace({s}, '&gt;', chr(57346), 'gi')"
    s = f"regexp_replace({s}, '&quot;', chr(57347), 'gi')"
    s = f"regexp_replace({s}, '&[a-zA-Z]+;', ' ', 'g')"
    s = f"translate({s}, chr(57344) || chr(57345) || chr(57346) || chr(57347), '&<>\"')"
    s = f"trim(regexp_replace({s}, '{WS_CLASS}+', ' ', 'g'))"
    return f"CASE WHEN {x} IS NULL OR {x} = '' THEN NULL ELSE NULLIF({s}, '') END"


def dedupe_sql(t: str, city: str, district: str, price: str, area: str) -> str:
    bucket = f"CASE WHEN {t} = 'rent' THEN 250 ELSE 5000 END"
    txt = (
        f"concat_ws('|', {t}, coalesce(lower({city}), 'no-city'), coalesce(lower({district}), 'no-district'), "
        f"coalesce(CAST(CAST(floor({price} / {bucket} + 0.5) AS BIGINT) AS VARCHAR), 'no-price'), "
        f"coalesce(CAST(CAST(floor(CAST({area} AS DOUBLE) + 0.5) AS BIGINT) AS VARCHAR), 'no-area'))"
    )
    return f"CASE WHEN {price} IS NULL AND {area} IS NULL THEN NULL ELSE md5({txt}) END"


_J = "j"

# Every landed file with its validity (ok, reason) and parsed JSON ``j``.
VALIDATED_FILES_SQL = f"""
SELECT path, doc, landed_at,
       CASE WHEN doc IS NOT NULL AND json_valid(doc) AND json_type(doc::JSON) = 'OBJECT' THEN doc::JSON END AS j
FROM offer_files
"""

CHECKED_FILES_SQL = f"""
SELECT path, doc, landed_at, j,
       (j IS NOT NULL AND {_int_kind(_J, '$.id')} AND CAST(json_extract(j, '$.id') AS DOUBLE) <> 0) AS ok,
       CASE WHEN j IS NULL THEN 'not_json'
            WHEN {_int_kind(_J, '$.id')} AND CAST(json_extract(j, '$.id') AS DOUBLE) <> 0 THEN NULL
            ELSE 'no_id' END AS reason
FROM ({VALIDATED_FILES_SQL})
"""

# One row per valid file: the parsed fields before the derived ones.
PARSED_OFFERS_SQL = f"""
SELECT path, landed_at, CAST(CAST(json_extract(j, '$.id') AS DOUBLE) AS BIGINT) AS offer_id,
  'portal' AS source,
  CAST(CAST(CAST(json_extract(j, '$.id') AS DOUBLE) AS BIGINT) AS VARCHAR) AS source_id,
  CASE WHEN {_str(_J, '$.transaction')} = 'RENT' THEN 'rent'
       WHEN {_str(_J, '$.transaction')} = 'SELL' THEN 'sale'
       WHEN {_str(_J, '$.offerType')} = 'rent' THEN 'rent' ELSE 'sale' END AS offer_type,
  'https://portal.example/pl/oferta/' || CASE WHEN json_type(j, '$.slug') IS NULL THEN 'undefined'
       WHEN json_type(j, '$.slug') = 'NULL' THEN 'null' ELSE json_extract_string(j, '$.slug') END AS source_url,
  coalesce(regexp_replace(json_extract_string(j, '$.title'), '^{WS_CLASS}+|{WS_CLASS}+$', '', 'g'), '') AS title,
  {strip_html_sql(_str(_J, '$.description'))} AS description,
  CAST(NULL AS VARCHAR) AS summary_ai,
  {_money(_J, '$.totalPrice.value')} AS price,
  {_money(_J, '$.rentPrice.value')} AS monthly_fee,
  {_money(_J, '$.pricePerSquareMeter.value')} AS given_unit_price,
  CASE WHEN {_num_kind(_J, '$.areaInSquareMeters')} THEN CAST(json_extract(j, '$.areaInSquareMeters') AS DOUBLE) END AS area_m2,
  {_rooms(_J, '$.roomsNumber')} AS rooms,
  {_floor(_J, '$.floorNumber')} AS floor,
  {_str(_J, '$.location.address.city.name')} AS city,
  list_filter(from_json(json_extract(j, '$.location.reverseGeocoding.locations'),
              '[{{"locationLevel":"VARCHAR","name":"VARCHAR"}}]'),
              lambda x: x.locationLevel = 'district')[1].name AS district,
  NULLIF({_str(_J, '$.location.address.street.name')}, '') AS street,
  coalesce(json_extract_string(j, '$.images[0].medium'), json_extract_string(j, '$.images[0].large')) AS image_url
FROM ({CHECKED_FILES_SQL}) WHERE ok
"""

NORMALIZED_OFFERS_SQL = f"""
SELECT path, landed_at, offer_id, source, source_id, offer_type, source_url, title, description, summary_ai,
  price, monthly_fee,
  coalesce(given_unit_price, CASE WHEN price IS NOT NULL AND area_m2 IS NOT NULL AND area_m2 <> 0
                                  THEN CAST(floor(price / area_m2 + 0.5) AS BIGINT) END) AS price_per_m2,
  area_m2, rooms, floor, city, district, street, image_url,
  (price IS NULL OR area_m2 IS NULL OR city IS NULL) AS is_incomplete,
  {dedupe_sql('offer_type', 'city', 'district', 'price', 'area_m2')} AS dedupe_hash
FROM ({PARSED_OFFERS_SQL})
"""

LATEST_NORMALIZED_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY offer_id ORDER BY landed_at DESC, path DESC) AS rn
  FROM ({NORMALIZED_OFFERS_SQL})) WHERE rn = 1
"""

NORMALIZED_COLS = (
    "source, source_id, offer_type, source_url, title, description, summary_ai, price, monthly_fee, price_per_m2, "
    "area_m2, rooms, floor, city, district, street, image_url, is_incomplete, dedupe_hash"
)

READ_RAW_OFFERS_SQL = f"""
SELECT path, ok, reason,
  CASE WHEN ok THEN CAST(CAST(json_extract(j, '$.id') AS DOUBLE) AS BIGINT) END AS offer_id,
  CASE WHEN ok THEN {_str(_J, '$.offerType')} END AS offer_tag,
  CASE WHEN ok THEN {_str(_J, '$.transaction')} END AS transaction
FROM ({CHECKED_FILES_SQL})
"""

LATEST_OFFER_DOCS_SQL = f"""
SELECT offer_id, arg_max(path, (landed_at, path)) AS path, max(landed_at) AS landed_at, count(*) AS versions
FROM ({READ_RAW_OFFERS_SQL}) r JOIN offer_files USING (path) WHERE ok GROUP BY offer_id
"""

PARSE_ROOMS_SQL = f"SELECT path, rooms FROM ({PARSED_OFFERS_SQL})"
PARSE_FLOOR_SQL = f"SELECT path, floor FROM ({PARSED_OFFERS_SQL})"
PARSE_PRICE_SQL = f"SELECT path, price, monthly_fee, given_unit_price FROM ({PARSED_OFFERS_SQL})"
STRIP_HTML_SQL = f"SELECT path, description FROM ({PARSED_OFFERS_SQL})"
FIRST_DISTRICT_SQL = f"SELECT path, district FROM ({PARSED_OFFERS_SQL})"
RESOLVE_OFFER_TYPE_SQL = f"SELECT path, offer_type FROM ({PARSED_OFFERS_SQL})"
DERIVE_UNIT_PRICE_SQL = f"SELECT path, price_per_m2 FROM ({NORMALIZED_OFFERS_SQL})"
FLAG_INCOMPLETE_SQL = f"SELECT path, is_incomplete FROM ({NORMALIZED_OFFERS_SQL})"
DEDUPE_KEY_SQL = f"SELECT path, dedupe_hash FROM ({NORMALIZED_OFFERS_SQL})"
NORMALIZE_OFFERS_SQL = f"SELECT path, {NORMALIZED_COLS} FROM ({NORMALIZED_OFFERS_SQL})"
