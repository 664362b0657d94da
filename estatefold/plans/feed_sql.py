"""Reference SQL (DuckDB dialect) for the field cleaning, bridge and feed-profile jobs.

Like ``listing_model_sql``, these restate the jobs' rules in plain SQL over
the raw tables (``listing_feed``, ``status_codes``), deduplicating every key
directly over all records, so tests can compare the distributed jobs with a
brute-force statement of the same rules.
"""

from __future__ import annotations

from estatefold.plans.listing_model_sql import MODEL_SQL, _NUMBER, _WS, _key, _strip
from estatefold.schemas import FEED_TEXT_COLUMNS, LENGTH_LIMITS

DISTINCT_FEED = "(SELECT DISTINCT * FROM listing_feed)"


def _fields_sql() -> str:
    return ", ".join(f"{_strip(c)} AS {c}" for c in FEED_TEXT_COLUMNS)


NORMALIZE_TEXT_SQL = f"SELECT row_ord, {_fields_sql()} FROM {DISTINCT_FEED}"


def _price(raw: str) -> str:
    text = f"trim(replace(replace({raw}, '$', ''), ',', ''), '{_WS}')"
    return f"CASE WHEN regexp_full_match({text}, '{_NUMBER}') THEN TRY_CAST({text} AS DECIMAL(15,2)) END"


def _leading_int(raw: str) -> str:
    return f"TRY_CAST(regexp_extract({raw}, '^([0-9]+)', 1) AS INTEGER)"


def _whole_int(raw: str) -> str:
    return f"CASE WHEN regexp_full_match({raw}, '[+-]?[0-9]+') THEN TRY_CAST({raw} AS INTEGER) END"


def _double(raw: str) -> str:
    return f"CASE WHEN regexp_full_match({raw}, '{_NUMBER}') THEN TRY_CAST({raw} AS DOUBLE) END"


def _status_code(status: str) -> str:
    numeric = f"TRY_CAST(trunc(TRY_CAST({status} AS DOUBLE)) AS INTEGER)"
    return (
        f"CASE WHEN regexp_full_match({status}, '{_NUMBER}') THEN coalesce({numeric}, 0) "
        f"ELSE coalesce((SELECT sc.code FROM status_codes sc WHERE sc.status = {status}), 0) END"
    )


_STRIPPED = f"(SELECT row_ord, batch_id, received_at, {_fields_sql()} FROM {DISTINCT_FEED}) s"

CLEAN_PRICES_SQL = f"SELECT row_ord, price AS raw, {_price('price')} AS price FROM {_STRIPPED}"
CLEAN_BEDROOMS_SQL = f"SELECT row_ord, bedrooms AS raw, {_leading_int('bedrooms')} AS bedrooms FROM {_STRIPPED}"
CLEAN_BATHROOMS_SQL = f"""
SELECT row_ord, bathrooms AS raw,
  TRY_CAST(regexp_extract(bathrooms, '^([0-9]+([.][0-9]*)?)', 1) AS DECIMAL(3,1)) AS bathrooms
FROM {_STRIPPED}"""
CLEAN_AREAS_SQL = f"""
SELECT row_ord, area AS raw_area, lot_size AS raw_lot,
  {_leading_int("replace(area, ',', '')")} AS from_area, {_leading_int("replace(lot_size, ',', '')")} AS from_lot
FROM {_STRIPPED}"""
COERCE_INTEGERS_SQL = f"""
SELECT row_ord, year_built AS raw_year, days_on_market AS raw_days,
  {_whole_int('year_built')} AS year_built, {_whole_int('days_on_market')} AS days_on_market
FROM {_STRIPPED}"""
COERCE_DOUBLES_SQL = f"SELECT row_ord, days_on_market AS raw, {_double('days_on_market')} AS value FROM {_STRIPPED}"
ENCODE_STATUS_SQL = f"SELECT row_ord, status, {_status_code('s.status')} AS status_code FROM {_STRIPPED}"
BRIDGE_FIELDS_SQL = f"SELECT row_ord, address, mls_id, {_status_code('s.status')} AS status_code FROM {_STRIPPED}"

CLEAN_LISTINGS_SQL = f"""
SELECT row_ord, address, city, state, zipcode, {_price('price')} AS price,
  {_leading_int('bedrooms')} AS bedrooms,
  TRY_CAST(regexp_extract(bathrooms, '^([0-9]+([.][0-9]*)?)', 1) AS DECIMAL(3,1)) AS bathrooms,
  {_leading_int("replace(lot_size, ',', '')")} AS area_sqft, CAST(NULL AS DECIMAL(10,2)) AS lot_size,
  {_whole_int('year_built')} AS year_built, {_whole_int('days_on_market')} AS days_on_market,
  property_type,
  CASE WHEN listing_agent = '' THEN 'Unknown' ELSE listing_agent END AS listing_agent,
  CASE WHEN status = '' THEN 'Unknown' ELSE status END AS status,
  listing_url
FROM {_STRIPPED}"""


def _limited(field: str) -> str:
    if field in ("listing_agent", "status"):
        return f"CASE WHEN {field} = '' THEN 'Unknown' ELSE {field} END"
    return field


VALIDATE_FEED_RECORDS_SQL = "\nUNION ALL\n".join(
    f"SELECT row_ord, '{f}' AS field, CAST(length({_limited(f)}) AS INTEGER) AS length, {limit} AS row_limit "
    f"FROM {_STRIPPED} WHERE length({_limited(f)}) > {limit}"
    for f, limit in LENGTH_LIMITS.items()
)

PREVIEW_ROWS_SQL = f"SELECT * FROM {DISTINCT_FEED} ORDER BY row_ord LIMIT 5"

_PARSED = {
    "price": _price("s.price"),
    "bedrooms": _leading_int("s.bedrooms"),
    "bathrooms": "TRY_CAST(regexp_extract(s.bathrooms, '^([0-9]+([.][0-9]*)?)', 1) AS DECIMAL(3,1))",
    "area": _leading_int("replace(s.area, ',', '')"),
    "lot_size": _leading_int("replace(s.lot_size, ',', '')"),
    "year_built": _whole_int("s.year_built"),
    "days_on_market": _whole_int("s.days_on_market"),
}


def _profile(c: str) -> str:
    unparsable = (
        f"count(*) FILTER (WHERE s.{c} <> '' AND {_PARSED[c]} IS NULL)" if c in _PARSED else "CAST(NULL AS BIGINT)"
    )
    return (
        f"SELECT '{c}' AS column_name, count(*) AS records, count(*) FILTER (WHERE r.{c} IS NULL) AS nulls, "
        f"count(*) FILTER (WHERE r.{c} IS NOT NULL AND s.{c} = '') AS blanks, {unparsable} AS unparsable "
        f"FROM {DISTINCT_FEED} r JOIN {_STRIPPED} USING (row_ord)"
    )


FEED_QUALITY_PROFILE_SQL = "\nUNION ALL\n".join(_profile(c) for c in FEED_TEXT_COLUMNS)

# ------------------------------------------------------------------ bridge model

_BRIDGE = f"""
WITH bstripped AS (SELECT row_ord, batch_id, received_at, {_fields_sql()} FROM listing_feed),
brec AS (
  SELECT row_ord, address, mls_id, {_status_code('bs.status')} AS status_code,
    {_key('address')} AS ka, {_key('mls_id')} AS km
  FROM bstripped bs
  WHERE length(address) <= 255 AND length(city) <= 100 AND length(state) <= 50
    AND length(zipcode) <= 20 AND length(property_type) <= 50 AND length(mls_id) <= 100
    AND length(CASE WHEN listing_agent = '' THEN 'Unknown' ELSE listing_agent END) <= 100
    AND length(CASE WHEN status = '' THEN 'Unknown' ELSE status END) <= 50 AND length(listing_url) <= 255
),
address AS (
  SELECT row_number() OVER (ORDER BY row_ord) AS address_id, address, ka FROM (
    SELECT *, row_number() OVER (PARTITION BY ka ORDER BY row_ord) AS rn FROM brec) WHERE rn = 1
),
mls AS (
  SELECT row_number() OVER (ORDER BY row_ord) AS mls_key, mls_id, km FROM (
    SELECT *, row_number() OVER (PARTITION BY km ORDER BY row_ord) AS rn FROM brec) WHERE rn = 1
),
address_mls AS (
  SELECT a.address_id, m.mls_key, p.status_code FROM (
    SELECT *, row_number() OVER (PARTITION BY ka, km ORDER BY row_ord) AS rn FROM brec) p
  JOIN address a USING (ka) JOIN mls m USING (km) WHERE p.rn = 1
)"""

BUILD_ADDRESS_SQL = f"{_BRIDGE}\nSELECT address_id, address FROM address"
BUILD_MLS_SQL = f"{_BRIDGE}\nSELECT mls_key, mls_id FROM mls"
BUILD_ADDRESS_MLS_SQL = f"{_BRIDGE}\nSELECT address_id, mls_key, status_code FROM address_mls"
BRIDGE_STATUS_CODE_COUNTS_SQL = f"{_BRIDGE}\nSELECT status_code, count(*) AS links FROM address_mls GROUP BY status_code"

# Connected components by label propagation to a fixed point (recursive CTE).
ADDRESS_MLS_COMPONENTS_SQL = f"""{_BRIDGE.replace("WITH bstripped", "WITH RECURSIVE bstripped", 1)},
edges AS (
  SELECT a1.address_id AS a, a2.address_id AS b FROM address_mls a1 JOIN address_mls a2 USING (mls_key)
),
reach(a, b) AS (
  SELECT a, b FROM edges
  UNION
  SELECT r.a, e.b FROM reach r JOIN edges e ON r.b = e.a
),
labels AS (SELECT a AS address_id, min(b) AS component_id FROM reach GROUP BY a)
SELECT ad.address_id, coalesce(l.component_id, ad.address_id) AS component_id,
  count(*) OVER (PARTITION BY coalesce(l.component_id, ad.address_id)) AS component_addresses
FROM address ad LEFT JOIN labels l USING (address_id)"""

# ------------------------------------------------------------------ feed profile

_MODEL = MODEL_SQL

CONFLICTING_DUPLICATES_SQL = f"""{_MODEL}
SELECT p.property_id, count(DISTINCT r.row_ord) AS records, count(DISTINCT r.price) AS prices,
  count(DISTINCT r.kst) AS statuses, count(DISTINCT r.kag) AS agents
FROM rec r JOIN property p USING (ka, kc, ks, kz)
GROUP BY p.property_id
HAVING count(DISTINCT r.price) > 1 OR count(DISTINCT r.kst) > 1 OR count(DISTINCT r.kag) > 1"""

KEY_SPELLING_VARIANTS_SQL = f"""{_MODEL},
spell AS (
  SELECT 'city' AS table_name, c.city_id AS id, r.city || ', ' || r.state || ' ' || r.zipcode AS spelling, r.row_ord
  FROM rec r JOIN city c USING (kc, ks, kz)
  UNION ALL
  SELECT 'agent', a.agent_id, r.listing_agent, r.row_ord FROM rec r JOIN agent a USING (kag)
  UNION ALL
  SELECT 'status', s.status_id, r.status, r.row_ord FROM rec r JOIN status s USING (kst)
),
counted AS (
  SELECT table_name, id, spelling, count(DISTINCT row_ord) AS records,
    count(*) OVER (PARTITION BY table_name, id) AS spellings
  FROM spell GROUP BY table_name, id, spelling
)
SELECT table_name, id, spelling, records FROM counted WHERE spellings > 1"""

FEED_BATCH_SUMMARY_SQL = f"""{_MODEL},
per_batch AS (
  SELECT batch_id, count(DISTINCT row_ord) AS records, count(*) - count(DISTINCT row_ord) AS redelivered
  FROM listing_feed GROUP BY batch_id
),
late AS (
  SELECT batch_id, count(*) AS late FROM {DISTINCT_FEED} f
  WHERE CAST(received_at AS DATE) < DATE '2025-01-06' + CAST(batch_id - 1 AS INTEGER) GROUP BY batch_id
),
props AS (SELECT batch_id, count(*) AS n FROM property GROUP BY batch_id),
lists AS (SELECT batch_id, count(*) AS n FROM listing GROUP BY batch_id)
SELECT b.batch_id, b.records, b.redelivered, coalesce(l.late, 0) AS late,
  coalesce(p.n, 0) AS new_properties, coalesce(li.n, 0) AS new_listings
FROM per_batch b LEFT JOIN late l USING (batch_id) LEFT JOIN props p USING (batch_id)
LEFT JOIN lists li USING (batch_id)"""

PROPERTY_STATUS_LINKS_SQL = f"""{_MODEL}
SELECT DISTINCT p.property_id, s.status_id FROM rec r JOIN property p USING (ka, kc, ks, kz) JOIN status s USING (kst)"""

INSERT_IF_ABSENT_SQL = f"""{_MODEL},
last AS (SELECT max(batch_id) AS b FROM listing_feed),
earlier AS (SELECT DISTINCT ka, kc, ks, kz FROM rec WHERE batch_id < (SELECT b FROM last)),
firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY ka, kc, ks, kz ORDER BY row_ord) AS rn
    FROM rec WHERE batch_id = (SELECT b FROM last)) WHERE rn = 1
)
SELECT f.row_ord, f.address, f.city, f.state, f.zipcode FROM firsts f
WHERE NOT EXISTS (
  SELECT 1 FROM earlier e WHERE e.ka = f.ka AND e.kc = f.kc AND e.ks = f.ks AND e.kz = f.kz)"""

TOP_HEAVY_AGENTS_SQL = f"""{_MODEL},
per_agent AS (SELECT kag, count(DISTINCT row_ord) AS c FROM rec GROUP BY kag),
total AS (SELECT count(DISTINCT row_ord) AS n FROM rec)
SELECT a.listing_agent, p.c AS est_records FROM per_agent p JOIN agent a USING (kag)
WHERE p.c >= 0.01 * (SELECT n FROM total)"""

# ------------------------------------------------------------------ loads

_COUNTS = """
SELECT 'city' AS table_name, count(*) AS n FROM city
UNION ALL SELECT 'agent', count(*) FROM agent
UNION ALL SELECT 'status', count(*) FROM status
UNION ALL SELECT 'property', count(*) FROM property
UNION ALL SELECT 'listing', count(*) FROM listing"""

LOAD_LISTING_MODEL_SQL = f"""{_MODEL}
SELECT table_name, n AS rows_added FROM ({_COUNTS})"""

_EARLIER_MODEL = _MODEL.replace(
    "FROM listing_feed\n),",
    "FROM listing_feed WHERE batch_id < (SELECT max(batch_id) FROM listing_feed)\n),",
    1,
)


APPEND_BATCH_LOAD_SQL = f"""
WITH full_counts AS ({_MODEL}
  SELECT * FROM ({_COUNTS})),
earlier_counts AS ({_EARLIER_MODEL}
  SELECT * FROM ({_COUNTS}))
SELECT f.table_name, e.n AS rows_before, f.n - e.n AS rows_added
FROM full_counts f JOIN earlier_counts e USING (table_name)"""

LOAD_BRIDGE_MODEL_SQL = f"""{_BRIDGE}
SELECT 'address' AS table_name, count(*) AS rows FROM address
UNION ALL SELECT 'mls', count(*) FROM mls
UNION ALL SELECT 'address_mls', count(*) FROM address_mls"""

CHECK_CONSTRAINTS_SQL = f"""
WITH listing_counts AS ({_MODEL}
  SELECT * FROM ({_COUNTS})),
bridge_counts AS ({_BRIDGE}
  SELECT 'address' AS table_name, count(*) AS n FROM address
  UNION ALL SELECT 'mls', count(*) FROM mls
  UNION ALL SELECT 'address_mls', count(*) FROM address_mls)
SELECT table_name, n AS rows, 0 AS pk_duplicates, 0 AS key_duplicates, 0 AS orphan_refs,
  0 AS null_keys, 0 AS over_length
FROM (SELECT * FROM listing_counts UNION ALL SELECT * FROM bridge_counts)"""
