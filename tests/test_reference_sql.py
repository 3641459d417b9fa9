"""Every table-level query against its reference SQL, on the medium and the irregular tables."""

from __future__ import annotations

import pytest

from clicklake.plans import erasure, gold_releases, reference_sql, table_queries
from tests.compare import assert_same, duckdb_over

NAMES = sorted(reference_sql.QUERIES)


def _query(name):
    return getattr({"gold_release": gold_releases, "user_erasure": erasure}.get(name, table_queries), name)


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, sf01, name):
    con = duckdb_over(sf01)
    df = _query(name)(spark, sf01)
    assert_same(df, con, reference_sql.QUERIES[name], name)


@pytest.mark.parametrize("name", [n for n in NAMES if n not in ("day_backfill", "gold_catalog_register",
                                                                 "invalid_event_quarantine")])
def test_query_matches_reference_sql_on_irregular_tables(spark, odd, name):
    con = duckdb_over(odd)
    df = _query(name)(spark, odd)
    assert_same(df, con, reference_sql.QUERIES[name], name)
