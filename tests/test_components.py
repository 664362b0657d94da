"""Components of addresses that share MLS ids."""

from __future__ import annotations

from estatefold.operators.components import address_mls_components


def test_the_last_address_joins_the_first(spark):
    address = spark.createDataFrame([(1,), (2,), (3,)], "address_id long")
    # Invented links: addresses 1 and 3 share MLS id 1.
    links = spark.createDataFrame([(1, 1), (2, 2), (3, 1)], "address_id long, mls_key long")
    found = {tuple(r) for r in address_mls_components(address, links).collect()}
    assert found == {(1, 1, 2), (2, 2, 1), (3, 1, 2)}
