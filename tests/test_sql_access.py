"""Parameterised SQL over model tables."""

from __future__ import annotations

from estatefold.operators.sql_access import run_sql
from estatefold.plans.dashboard_jobs import query_model


def test_named_and_positional_parameters_are_bound(spark):
    # Invented rows for the test, including a value that would break spliced SQL.
    city = spark.createDataFrame(
        [(1, "Alton", "MA", "02134"), (2, "O'Hare", "IL", "60666"), (3, "Brook", "NY", "10001")],
        "city_id long, city string, state string, zipcode string",
    )
    named = run_sql(spark, {"city": city}, "SELECT city_id FROM city WHERE city = :name", {"name": "O'Hare"})
    assert [r["city_id"] for r in named.collect()] == [2]
    positional = run_sql(
        spark, {"city": city}, "SELECT city_id FROM city WHERE state IN (?, ?) ORDER BY city_id", ["MA", "NY"]
    )
    assert [r["city_id"] for r in positional.collect()] == [1, 3]
    plain = run_sql(spark, {"city": city}, "SELECT count(*) AS n FROM city")
    assert plain.first()["n"] == 3


def test_views_of_the_caller_stay(spark):
    spark.range(3).createOrReplaceTempView("city")
    city = spark.createDataFrame([("Alton",)], "city string")
    found = run_sql(spark, {"city": city}, "WITH c AS (SELECT * FROM city) SELECT city FROM c ORDER BY city;")
    assert [r.city for r in found.collect()] == ["Alton"]
    assert spark.table("city").count() == 3
    spark.catalog.dropTempView("city")


def test_model_query_takes_a_statement_and_parameters(spark, sf_small):
    sql = "SELECT (SELECT count(*) FROM mls) AS mls, count(*) AS n FROM status WHERE status = :status"
    found = query_model(spark, sf_small, sql, {"status": "Sold"}).first()
    assert found.n == 1 and found.mls > 0
