"""SQL access to model tables: parameterised queries and the dashboard statements."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def run_sql(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    sql: str,
    args: Mapping[str, object] | list | None = None,
) -> DataFrame:
    """Run a SELECT over the given tables with optional bound parameters.

    Parameters use Spark's markers: named (``:name`` with a dict) or
    positional (``?`` with a list); values are bound, never spliced into the
    text. The tables' names hold for this query only: views of the caller that
    have the same names stay as they are.
    """
    views = {name: f"{name}_{uuid.uuid4().hex}" for name in tables}
    for name, view in views.items():
        tables[name].createTempView(view)
    try:
        named = ", ".join(f"`{name}` AS (SELECT * FROM `{view}`)" for name, view in views.items())
        return spark.sql(f"WITH {named} ({sql.strip().rstrip(';')})", args=args or None)
    finally:
        for view in views.values():
            spark.catalog.dropTempView(view)


# The dashboard's result sets as Spark SQL over the listing-model views. Text
# groups of the model grain are compared case- and accent-insensitively by
# grouping on the city and state rows' ids first and on folded text after.
DASHBOARD_SQL = {
    "table_counts": """
        SELECT 'property' AS table_name, count(*) AS cnt FROM property
        UNION ALL SELECT 'listing', count(*) FROM listing
        UNION ALL SELECT 'city', count(*) FROM city
        UNION ALL SELECT 'agent', count(*) FROM agent
        UNION ALL SELECT 'status', count(*) FROM status""",
    "listings_by_status": """
        SELECT s.status, count(*) AS cnt
        FROM listing l JOIN status s ON l.status_id = s.status_id
        GROUP BY s.status ORDER BY cnt DESC, s.status""",
    "days_on_market_by_status": """
        SELECT s.status, CAST(sum(p.days_on_market) AS DOUBLE) / count(p.days_on_market) AS avg_dom
        FROM listing l JOIN property p ON l.property_id = p.property_id
        JOIN status s ON l.status_id = s.status_id
        GROUP BY s.status ORDER BY avg_dom DESC NULLS LAST, s.status""",
    "price_by_bedrooms": """
        SELECT bedrooms, CAST(sum(price) AS DOUBLE) / count(price) AS avg_price
        FROM property WHERE bedrooms IS NOT NULL
        GROUP BY bedrooms ORDER BY bedrooms""",
}
