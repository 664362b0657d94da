"""The listing model and its reports agree with the brute-force reference SQL."""

from __future__ import annotations

import pytest

from estatefold.plans import listing_model_sql as S
from estatefold.plans import model_reports as M
from tests.oracle import assert_same_rows

CASES = [
    (M.top_cities_by_price, S.TOP_CITIES_BY_PRICE_SQL, True),
    (M.build_city, S.BUILD_CITY_SQL, False),
    (M.build_agent, S.BUILD_AGENT_SQL, False),
    (M.build_status, S.BUILD_STATUS_SQL, False),
    (M.build_property, S.BUILD_PROPERTY_SQL, False),
    (M.build_listing, S.BUILD_LISTING_SQL, False),
    (M.table_counts, S.TABLE_COUNTS_SQL, False),
    (M.listings_by_status, S.LISTINGS_BY_STATUS_SQL, True),
    (M.properties_by_type, S.PROPERTIES_BY_TYPE_SQL, True),
    (M.type_share, S.TYPE_SHARE_SQL, True),
    (M.days_on_market_by_status, S.DAYS_ON_MARKET_BY_STATUS_SQL, True),
    (M.price_by_bedrooms, S.PRICE_BY_BEDROOMS_SQL, True),
    (M.price_by_state, S.PRICE_BY_STATE_SQL, True),
    (M.days_on_market_by_state, S.DAYS_ON_MARKET_BY_STATE_SQL, True),
    (M.price_by_year_built, S.PRICE_BY_YEAR_BUILT_SQL, True),
    (M.top_agents, S.TOP_AGENTS_SQL, True),
    (M.top_agents_by_state, S.TOP_AGENTS_BY_STATE_SQL, False),
    (M.property_with_city, S.PROPERTY_WITH_CITY_SQL, False),
    (M.property_city_links, S.PROPERTY_CITY_LINKS_SQL, False),
    (M.property_agent_links, S.PROPERTY_AGENT_LINKS_SQL, False),
    (M.listing_wide, S.LISTING_WIDE_SQL, False),
    (M.wide_top_cities_by_price, S.WIDE_TOP_CITIES_BY_PRICE_SQL, True),
    (M.wide_listings_by_status, S.WIDE_LISTINGS_BY_STATUS_SQL, True),
    (M.wide_listings_by_type, S.WIDE_LISTINGS_BY_TYPE_SQL, True),
    (M.wide_type_share, S.WIDE_TYPE_SHARE_SQL, True),
    (M.wide_days_on_market_by_status, S.WIDE_DAYS_ON_MARKET_BY_STATUS_SQL, True),
    (M.wide_price_by_bedrooms, S.WIDE_PRICE_BY_BEDROOMS_SQL, True),
    (M.price_vs_area, S.PRICE_VS_AREA_SQL, False),
    (M.price_histogram, S.PRICE_HISTOGRAM_SQL, False),
    (M.price_by_area_band, S.PRICE_BY_AREA_BAND_SQL, True),
    (M.preview_wide_rows, S.PREVIEW_WIDE_ROWS_SQL, True),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_job_matches_reference_sql(spark, request, folder, job, sql, ordered):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data_dir), data_dir, sql, ordered=ordered)
