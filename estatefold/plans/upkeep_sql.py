"""Reference SQL (DuckDB dialect) for jobs that change a stored listing model."""

from __future__ import annotations

from estatefold.plans.listing_model_sql import MODEL_RECORDS_SQL, MODEL_SQL, MODEL_TABLES_SQL

FILL_LISTING_DATES_SQL = f"""{MODEL_SQL},
seen AS (
  SELECT ka, kc, ks, kz, kag, CAST(received_at AS DATE) AS day,
    count(*) FILTER (WHERE kst <> 'sold') OVER (PARTITION BY ka, kc, ks, kz, kag ORDER BY received_at DESC, row_ord DESC) AS unsold
  FROM rec
),
dates AS (
  SELECT ka, kc, ks, kz, kag, min(day) AS list_date, min(day) FILTER (WHERE unsold = 0) AS close_date FROM seen GROUP BY ALL
)
SELECT l.listing_id, d.list_date, d.close_date
FROM listing l JOIN listing_first f USING (row_ord) JOIN dates d USING (ka, kc, ks, kz, kag)"""


def _newest(column: str, known: str) -> str:
    return f"last({column} ORDER BY received_at, row_ord) FILTER (WHERE {known}) AS {column}"


_MEASURES = ["price", "bedrooms", "bathrooms", "area_sqft", "year_built", "days_on_market"]

UPDATE_LISTING_MODEL_SQL = f"""{MODEL_SQL},
home AS (
  SELECT ka, kc, ks, kz, {', '.join(_newest(c, f'{c} IS NOT NULL') for c in _MEASURES)}, {_newest('property_type', "property_type <> ''")}
  FROM rec GROUP BY ka, kc, ks, kz
),
offer AS (
  SELECT ka, kc, ks, kz, kag, {_newest('kst', "kst <> 'unknown'")}, {_newest('listing_url', "listing_url <> ''")}
  FROM rec GROUP BY ka, kc, ks, kz, kag
)
SELECT l.listing_id, l.property_id, {', '.join(f'h.{c}' for c in _MEASURES)}, coalesce(h.property_type, '') AS property_type,
  coalesce(s.status, (SELECT status FROM status WHERE kst = 'unknown')) AS status, coalesce(o.listing_url, '') AS listing_url
FROM listing l JOIN listing_first f USING (row_ord) JOIN home h USING (ka, kc, ks, kz)
JOIN offer o USING (ka, kc, ks, kz, kag) LEFT JOIN status s ON s.kst = o.kst"""

_MODEL_ROWS_SQL = """
SELECT 'city' AS table_name, city_id AS id, [kc, ks, kz] AS key, [city, state, zipcode] AS vals FROM city
UNION ALL SELECT 'agent', agent_id, [kag], [listing_agent] FROM agent
UNION ALL SELECT 'status', status_id, [kst], [status] FROM status
UNION ALL SELECT 'property', property_id, [ka, kc, ks, kz], [address, property_type, CAST(price AS VARCHAR), CAST(bedrooms AS VARCHAR),
  CAST(bathrooms AS VARCHAR), CAST(area_sqft AS VARCHAR), CAST(year_built AS VARCHAR), CAST(days_on_market AS VARCHAR)] FROM property
UNION ALL SELECT 'listing', l.listing_id, [f.ka, f.kc, f.ks, f.kz, f.kag], [f.listing_url, f.kst]
  FROM listing l JOIN listing_first f USING (row_ord)"""

# The model of the whole feed against the model of all batches but the first.
WITHDRAW_FIRST_BATCH_SQL = f"""{MODEL_SQL},
stored AS ({_MODEL_ROWS_SQL}),
remaining AS (
  WITH listing_feed AS (SELECT * FROM main.listing_feed WHERE batch_id > (SELECT min(batch_id) FROM main.listing_feed)),
  {MODEL_RECORDS_SQL},{MODEL_TABLES_SQL} {_MODEL_ROWS_SQL}
)
SELECT s.table_name, s.id, CASE WHEN r.key IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM stored s LEFT JOIN remaining r ON s.table_name = r.table_name AND s.key = r.key
WHERE s.vals IS DISTINCT FROM r.vals"""
