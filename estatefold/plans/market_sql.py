"""Reference SQL (DuckDB dialect) for jobs on homes and markets, by plain comparison of rows."""

from __future__ import annotations

from estatefold.plans.listing_model_sql import MODEL_SQL

MERGE_SPLIT_PROPERTIES_SQL = f"""{MODEL_SQL},
short AS (SELECT property_id, ka, kc, ks, split_part(kz, '-', 1) AS z FROM property WHERE ka <> ''),
plain AS (SELECT property_id, ka, kc, ks, CASE WHEN z = '' OR length(z) >= 5 THEN z ELSE lpad(z, 5, '0') END AS z FROM short),
home AS (SELECT ka, kc, ks, z, min(property_id) AS kept_id FROM plain WHERE kc <> '' AND ks <> '' AND z <> '' GROUP BY ALL),
fits AS (
  SELECT p.property_id, h.kept_id, count(*) OVER (PARTITION BY p.property_id) AS homes
  FROM plain p JOIN home h ON p.ka = h.ka AND p.kc IN ('', h.kc) AND p.ks IN ('', h.ks) AND p.z IN ('', h.z)
)
SELECT property_id, kept_id FROM fits WHERE homes = 1
  AND kept_id IN (SELECT kept_id FROM fits WHERE homes = 1 GROUP BY kept_id HAVING count(*) > 1)"""

PROPERTY_HISTORY_SQL = f"""{MODEL_SQL},
seen AS (
  SELECT DISTINCT p.property_id, r.row_ord, r.received_at, r.price, r.kst
  FROM rec r JOIN property p USING (ka, kc, ks, kz)
),
marked AS (
  SELECT *, CASE WHEN row_number() OVER w > 1 AND price IS NOT DISTINCT FROM lag(price) OVER w AND kst = lag(kst) OVER w
    THEN 0 ELSE 1 END AS starts
  FROM seen WINDOW w AS (PARTITION BY property_id ORDER BY received_at, row_ord)
),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY property_id ORDER BY received_at, row_ord) AS version FROM marked),
period AS (
  SELECT property_id, version, any_value(price) AS price, any_value(kst) AS kst, min(received_at) AS valid_from, count(*) AS records
  FROM numbered GROUP BY property_id, version
)
SELECT property_id, CAST(version AS INTEGER) AS version, price, status, valid_from,
  lead(valid_from) OVER (PARTITION BY property_id ORDER BY version) AS valid_to, records
FROM period JOIN status USING (kst)"""

PRICE_AGAINST_COMPARABLES_SQL = f"""{MODEL_SQL},
priced AS (
  SELECT property_id, price, kc, ks, lower(strip_accents(property_type)) AS kt, bedrooms FROM property WHERE price IS NOT NULL
),
compared AS (
  SELECT p.property_id, p.price, count(o.price) AS comparables, median(CAST(o.price AS DOUBLE)) AS median_price
  FROM priced p LEFT JOIN priced o ON p.kc = o.kc AND p.ks = o.ks AND p.kt = o.kt
    AND p.bedrooms IS NOT DISTINCT FROM o.bedrooms AND p.property_id <> o.property_id
  GROUP BY p.property_id, p.price
)
SELECT *, CAST(price AS DOUBLE) / nullif(median_price, 0) AS ratio FROM compared"""

MONTHLY_MARKET_TREND_SQL = f"""{MODEL_SQL},
spelled AS (SELECT ks, arg_min(state, city_id) AS state FROM city GROUP BY ks),
months AS (
  SELECT c.ks, CAST(date_trunc('month', f.received_at) AS DATE) AS month, count(*) AS new_listings,
    CAST(sum(p.price) AS DOUBLE) / nullif(count(p.price), 0) AS avg_price
  FROM listing_first f JOIN property p USING (ka, kc, ks, kz) JOIN city c USING (city_id) GROUP BY 1, 2
)
SELECT state, m.month, m.new_listings, m.avg_price, 100 * (m.avg_price / nullif(b.avg_price, 0) - 1) AS change_pct
FROM months m JOIN spelled USING (ks) LEFT JOIN months b ON b.ks = m.ks AND b.month = m.month - INTERVAL 1 MONTH"""

STATUS_COUNT_LOG_SQL = f"""{MODEL_SQL},
gains AS (SELECT l.batch_id, s.status, count(*) AS added FROM listing l JOIN status s USING (status_id) GROUP BY ALL)
SELECT batch_id, status, added, CAST(sum(added) OVER (PARTITION BY status ORDER BY batch_id) AS BIGINT) AS cnt FROM gains"""

# The pairs that the price index of equal homes is fitted to: month, later month, log price change.
SAME_HOME_PAIRS_SQL = f"""{MODEL_SQL},
monthly AS (
  SELECT ka, kc, ks, kz, CAST(date_trunc('month', received_at) AS DATE) AS month, CAST(last(price ORDER BY received_at, row_ord) AS DOUBLE) AS price
  FROM rec WHERE price > 0 GROUP BY ALL
)
SELECT month, lead(month) OVER w AS later, ln(lead(price) OVER w / price) AS change
FROM monthly WINDOW w AS (PARTITION BY ka, kc, ks, kz ORDER BY month)"""
