"""Reference SQL (DuckDB dialect) for the listing model and its reports.

These statements restate, in plain SQL over the ``listing_feed`` table, what
the Spark jobs in ``model_reports`` compute. Each first record is found
directly over all records (no chaining), and ids come from a global
row_number, so the SQL is a brute-force statement of the rules that tests
compare the distributed implementation against. Text keys fold case with
lower() and accents with strip_accents().
"""

from __future__ import annotations

from estatefold.functions.text import WHITESPACE

_WS = WHITESPACE.replace("'", "''")


def _strip(col: str) -> str:
    return f"trim(coalesce({col}, ''), '{_WS}')"


def _key(col: str) -> str:
    return f"lower(strip_accents({col}))"


_NUMBER = r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?"

# Cleaned, length-checked records with their comparison keys.
MODEL_RECORDS_SQL = f"""
stripped AS (
  SELECT row_ord, batch_id, received_at,
    {_strip('price')} AS price, {_strip('address')} AS address, {_strip('city')} AS city,
    {_strip('zipcode')} AS zipcode, {_strip('state')} AS state, {_strip('bedrooms')} AS bedrooms,
    {_strip('bathrooms')} AS bathrooms, {_strip('area')} AS area, {_strip('lot_size')} AS lot_size,
    {_strip('year_built')} AS year_built, {_strip('days_on_market')} AS days_on_market,
    {_strip('property_type')} AS property_type, {_strip('mls_id')} AS mls_id,
    CASE WHEN {_strip('listing_agent')} = '' THEN 'Unknown' ELSE {_strip('listing_agent')} END
      AS listing_agent,
    CASE WHEN {_strip('status')} = '' THEN 'Unknown' ELSE {_strip('status')} END AS status,
    {_strip('listing_url')} AS listing_url
  FROM listing_feed
),
valid AS (
  SELECT * FROM stripped
  WHERE length(address) <= 255 AND length(city) <= 100 AND length(state) <= 50
    AND length(zipcode) <= 20 AND length(property_type) <= 50 AND length(mls_id) <= 100
    AND length(listing_agent) <= 100 AND length(status) <= 50 AND length(listing_url) <= 255
),
rec AS (
  SELECT row_ord, batch_id, received_at, address, city, state, zipcode,
    CASE WHEN regexp_full_match(trim(replace(replace(price, '$', ''), ',', ''), '{_WS}'), '{_NUMBER}')
      THEN TRY_CAST(trim(replace(replace(price, '$', ''), ',', ''), '{_WS}') AS DECIMAL(15,2)) END AS price,
    TRY_CAST(regexp_extract(bedrooms, '^([0-9]+)', 1) AS INTEGER) AS bedrooms,
    TRY_CAST(regexp_extract(bathrooms, '^([0-9]+([.][0-9]*)?)', 1) AS DECIMAL(3,1)) AS bathrooms,
    TRY_CAST(regexp_extract(replace(lot_size, ',', ''), '^([0-9]+)', 1) AS INTEGER) AS area_sqft,
    CAST(NULL AS DECIMAL(10,2)) AS lot_size,
    CASE WHEN regexp_full_match(year_built, '[+-]?[0-9]+') THEN TRY_CAST(year_built AS INTEGER) END
      AS year_built,
    CASE WHEN regexp_full_match(days_on_market, '[+-]?[0-9]+') THEN TRY_CAST(days_on_market AS INTEGER) END
      AS days_on_market,
    property_type, listing_agent, status, listing_url,
    {_key('address')} AS ka, {_key('city')} AS kc, {_key('state')} AS ks, {_key('zipcode')} AS kz,
    {_key('listing_agent')} AS kag, {_key('status')} AS kst
  FROM valid
)"""

# The five model tables, each first record found over all records.
MODEL_TABLES_SQL = """
city_first AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY kc, ks, kz ORDER BY row_ord) AS rn FROM rec)
  WHERE rn = 1
),
city AS (
  SELECT row_number() OVER (ORDER BY row_ord) AS city_id, city, state, zipcode, kc, ks, kz FROM city_first
),
agent AS (
  SELECT row_number() OVER (ORDER BY row_ord) AS agent_id, listing_agent, kag FROM (
    SELECT *, row_number() OVER (PARTITION BY kag ORDER BY row_ord) AS rn FROM rec) WHERE rn = 1
),
status AS (
  SELECT row_number() OVER (ORDER BY row_ord) AS status_id, status, kst FROM (
    SELECT *, row_number() OVER (PARTITION BY kst ORDER BY row_ord) AS rn FROM rec) WHERE rn = 1
),
property_first AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ka, kc, ks, kz ORDER BY row_ord) AS rn FROM rec)
  WHERE rn = 1
),
property AS (
  SELECT row_number() OVER (ORDER BY p.row_ord) AS property_id, p.address, c.city_id, p.price, p.bedrooms,
    p.bathrooms, p.area_sqft, p.lot_size, p.year_built, p.days_on_market, p.property_type,
    p.ka, p.kc, p.ks, p.kz, p.row_ord, p.batch_id
  FROM property_first p JOIN city c USING (kc, ks, kz)
),
listing_first AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY ka, kc, ks, kz, kag ORDER BY row_ord) AS rn FROM rec)
  WHERE rn = 1
),
listing AS (
  SELECT row_number() OVER (ORDER BY l.row_ord) AS listing_id, p.property_id, a.agent_id, s.status_id,
    l.listing_url, CAST(NULL AS DATE) AS list_date, CAST(NULL AS DATE) AS close_date,
    l.row_ord, l.batch_id
  FROM listing_first l
  JOIN property p USING (ka, kc, ks, kz)
  JOIN agent a USING (kag)
  JOIN status s USING (kst)
)"""

MODEL_SQL = f"WITH {MODEL_RECORDS_SQL},{MODEL_TABLES_SQL}"


def _model_query(select: str) -> str:
    return f"{MODEL_SQL}\n{select}"


def _mean(expr: str) -> str:
    return f"CAST(sum({expr}) AS DOUBLE) / nullif(count({expr}), 0)"


TOP_CITIES_BY_PRICE_SQL = _model_query(f"""
SELECT city, state, avg_price, city || ', ' || state AS label FROM (
  SELECT arg_min(c.city, c.city_id) AS city, arg_min(c.state, c.city_id) AS state,
    {_mean('p.price')} AS avg_price
  FROM property p JOIN city c USING (city_id)
  GROUP BY c.kc, c.ks
) ORDER BY avg_price DESC NULLS LAST, city, state LIMIT 10""")

BUILD_CITY_SQL = _model_query("SELECT city_id, city, state, zipcode FROM city")
BUILD_AGENT_SQL = _model_query("SELECT agent_id, listing_agent FROM agent")
BUILD_STATUS_SQL = _model_query("SELECT status_id, status FROM status")
BUILD_PROPERTY_SQL = _model_query("""
SELECT property_id, address, city_id, price, bedrooms, bathrooms, area_sqft, lot_size, year_built,
  days_on_market, property_type FROM property""")
BUILD_LISTING_SQL = _model_query("""
SELECT listing_id, property_id, agent_id, status_id, listing_url, list_date, close_date FROM listing""")

TABLE_COUNTS_SQL = _model_query("""
SELECT 'property' AS table_name, count(*) AS cnt FROM property
UNION ALL SELECT 'listing', count(*) FROM listing
UNION ALL SELECT 'city', count(*) FROM city
UNION ALL SELECT 'agent', count(*) FROM agent
UNION ALL SELECT 'status', count(*) FROM status""")

LISTINGS_BY_STATUS_SQL = _model_query("""
SELECT s.status, count(*) AS cnt FROM listing l JOIN status s USING (status_id)
GROUP BY s.status ORDER BY cnt DESC, s.status""")

PROPERTIES_BY_TYPE_SQL = _model_query("""
SELECT arg_min(property_type, property_id) AS property_type, count(*) AS cnt
FROM property GROUP BY lower(strip_accents(property_type)) ORDER BY cnt DESC, property_type""")

TYPE_SHARE_SQL = _model_query("""
SELECT arg_min(property_type, property_id) AS property_type, count(*) AS cnt,
  100.0 * count(*) / (SELECT count(*) FROM property) AS pct
FROM property GROUP BY lower(strip_accents(property_type)) ORDER BY cnt DESC, property_type""")

DAYS_ON_MARKET_BY_STATUS_SQL = _model_query(f"""
SELECT s.status, {_mean('p.days_on_market')} AS avg_dom
FROM listing l JOIN property p USING (property_id) JOIN status s USING (status_id)
GROUP BY s.status ORDER BY avg_dom DESC NULLS LAST, s.status""")

PRICE_BY_BEDROOMS_SQL = _model_query(f"""
SELECT bedrooms, {_mean('price')} AS avg_price FROM property WHERE bedrooms IS NOT NULL
GROUP BY bedrooms ORDER BY bedrooms""")

PRICE_BY_STATE_SQL = _model_query(f"""
SELECT arg_min(c.state, c.city_id) AS state, {_mean('p.price')} AS avg_price
FROM property p JOIN city c USING (city_id) GROUP BY c.ks ORDER BY avg_price DESC NULLS LAST, state""")

DAYS_ON_MARKET_BY_STATE_SQL = _model_query(f"""
SELECT arg_min(c.state, c.city_id) AS state, {_mean('p.days_on_market')} AS avg_dom
FROM property p JOIN city c USING (city_id) GROUP BY c.ks ORDER BY avg_dom DESC NULLS LAST, state""")

PRICE_BY_YEAR_BUILT_SQL = _model_query(f"""
SELECT year_built, count(*) AS properties, {_mean('price')} AS avg_price FROM property
WHERE year_built IS NOT NULL GROUP BY year_built ORDER BY year_built""")

TOP_AGENTS_SQL = _model_query("""
SELECT a.listing_agent, count(*) AS cnt, 100.0 * count(*) / (SELECT count(*) FROM listing) AS pct
FROM listing l JOIN agent a USING (agent_id) GROUP BY a.listing_agent
ORDER BY cnt DESC, a.listing_agent LIMIT 10""")

TOP_AGENTS_BY_STATE_SQL = _model_query("""
, per_state AS (
  SELECT c.ks, a.listing_agent, count(*) AS cnt FROM listing l
  JOIN property p USING (property_id) JOIN city c USING (city_id) JOIN agent a USING (agent_id)
  GROUP BY c.ks, a.listing_agent
), spell AS (SELECT ks, arg_min(state, city_id) AS state FROM city GROUP BY ks)
SELECT s.state, CAST(r.rank AS INTEGER) AS rank, r.listing_agent, r.cnt FROM (
  SELECT *, row_number() OVER (PARTITION BY ks ORDER BY cnt DESC, listing_agent) AS rank FROM per_state
) r JOIN spell s USING (ks) WHERE r.rank <= 3""")

PROPERTY_WITH_CITY_SQL = _model_query("""
SELECT p.property_id, p.address, p.city_id, c.city, c.state, c.zipcode, p.price, p.bedrooms, p.bathrooms,
  p.area_sqft, p.lot_size, p.year_built, p.days_on_market, p.property_type
FROM property p JOIN city c USING (city_id)""")

PROPERTY_CITY_LINKS_SQL = _model_query("SELECT property_id, city_id FROM property")
PROPERTY_AGENT_LINKS_SQL = _model_query("SELECT DISTINCT property_id, agent_id FROM listing")

_WIDE = """
wide AS (
  SELECT l.listing_id, p.price, p.area_sqft, p.bedrooms, p.days_on_market, p.property_type, c.city, c.state,
    s.status
  FROM listing l JOIN property p USING (property_id) JOIN city c USING (city_id) JOIN status s USING (status_id)
)"""


def _wide_query(select: str) -> str:
    return f"{MODEL_SQL},{_WIDE}\n{select}"


LISTING_WIDE_SQL = _wide_query("SELECT * FROM wide")

WIDE_TOP_CITIES_BY_PRICE_SQL = _wide_query(f"""
SELECT city, state, {_mean('price')} AS avg_price, city || ', ' || state AS label FROM wide
WHERE city IS NOT NULL AND state IS NOT NULL GROUP BY city, state
ORDER BY avg_price DESC NULLS LAST, city, state LIMIT 10""")

WIDE_LISTINGS_BY_STATUS_SQL = _wide_query("""
SELECT status, count(*) AS num_listings FROM wide WHERE status IS NOT NULL GROUP BY status
ORDER BY num_listings DESC, status""")

WIDE_LISTINGS_BY_TYPE_SQL = _wide_query("""
SELECT property_type, count(*) AS cnt FROM wide WHERE property_type IS NOT NULL GROUP BY property_type
ORDER BY cnt DESC, property_type""")

WIDE_TYPE_SHARE_SQL = _wide_query("""
SELECT property_type, count(*) AS cnt,
  100.0 * count(*) / (SELECT count(*) FROM wide WHERE property_type IS NOT NULL) AS pct
FROM wide WHERE property_type IS NOT NULL GROUP BY property_type ORDER BY cnt DESC, property_type""")

WIDE_DAYS_ON_MARKET_BY_STATUS_SQL = _wide_query(f"""
SELECT status, {_mean('days_on_market')} AS avg_dom FROM wide WHERE status IS NOT NULL GROUP BY status
ORDER BY avg_dom DESC NULLS LAST, status""")

WIDE_PRICE_BY_BEDROOMS_SQL = _wide_query(f"""
SELECT bedrooms, {_mean('price')} AS avg_price FROM wide WHERE bedrooms IS NOT NULL GROUP BY bedrooms
ORDER BY bedrooms""")

PRICE_VS_AREA_SQL = _wide_query("""
SELECT listing_id, area_sqft, price, property_type, city, state, status FROM wide
WHERE price IS NOT NULL AND area_sqft IS NOT NULL""")

PRICE_HISTOGRAM_SQL = _wide_query("""
, priced AS (SELECT * FROM wide WHERE price IS NOT NULL),
span AS (SELECT CAST(max(price) - min(price) AS DOUBLE) AS s FROM priced),
candidates AS (
  SELECT m * power(10, floor(log10(s / 20)) + d) AS c
  FROM span, (VALUES (1), (2), (5)) AS mm(m), (VALUES (-1), (0), (1)) AS dd(d)
  WHERE s > 0
),
width AS (
  SELECT CASE WHEN (SELECT s FROM span) > 0
    THEN (SELECT min(c) FROM candidates WHERE c * 20 >= (SELECT s FROM span)) ELSE 1 END AS w
)
SELECT property_type, CAST(floor(price / w) * w AS DOUBLE) AS bin_start,
  CAST((floor(price / w) + 1) * w AS DOUBLE) AS bin_end, count(*) AS cnt
FROM priced, width GROUP BY ALL""")

PREVIEW_WIDE_ROWS_SQL = _wide_query("SELECT * FROM wide ORDER BY listing_id LIMIT 5")


PRICE_BY_AREA_BAND_SQL = _wide_query(f"""
, sized AS (SELECT * FROM wide WHERE area_sqft IS NOT NULL),
width AS (
  SELECT min(m * CAST(power(10, d) AS BIGINT)) AS w FROM (VALUES (1), (2), (5)) AS mm(m), range(0, 10) AS dd(d)
  WHERE m * power(10, d) * 20 >= (SELECT max(area_sqft) - min(area_sqft) FROM sized)
)
SELECT area_sqft // w * w AS band_start, area_sqft // w * w + w AS band_end, count(*) AS cnt, {_mean('price')} AS avg_price
FROM sized, width GROUP BY 1, 2 ORDER BY 1""")
