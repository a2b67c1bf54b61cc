"""Check that every exact query matches its reference SQL on realistic and edge-case datasets."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, nullcontext

import pytest

from ledgerflow.audits import queries as audit_queries
from ledgerflow.audits import sql as audit_sql
from ledgerflow.cli import discover_queries
from ledgerflow.operators import lookup, ordering, sieve
from ledgerflow.plans import (
    maintenance_queries,
    maintenance_sql,
    posting_queries,
    posting_sql,
    settlement_queries,
    settlement_sql,
    step_queries,
    step_sql,
)
from ledgerflow.reports import queries as report_queries
from ledgerflow.reports import sql as report_sql
from tests.support import assert_same_rows, run_sql

QUERY_SQL_PAIRS = {
    name: (query, getattr(sql_module, name.upper()))
    for query_module, sql_module in (
        (posting_queries, posting_sql),
        (step_queries, step_sql),
        (maintenance_queries, maintenance_sql),
        (settlement_queries, settlement_sql),
        (audit_queries, audit_sql),
        (report_queries, report_sql),
    )
    for name, query in discover_queries(query_module).items()
    if hasattr(sql_module, name.upper())
}


@contextmanager
def as_if_large(spark):
    """Force large-table code paths on small inputs: key salting, many range partitions and no broadcast joins."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(lookup, "SAMPLE_SHARE", 1.0)
        patch.setattr(lookup, "HOT_SAMPLE_ROWS", 3)
        patch.setattr(ordering, "MAX_ROWS_PER_RANGE", 60)
        patch.setattr(sieve, "FEW_KEYS", 0)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        yield
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture(
    scope="module", params=["small_tables", "awkward", "awkward as if large"]
)
def runs(request, spark):
    """Run the selected queries in a thread pool, since each spends most of its time waiting when tables are small."""
    fixture_name, _, large_suffix = request.param.partition(" ")
    folder = request.getfixturevalue(fixture_name)
    test_params = [
        item.callspec.params
        for item in request.session.items
        if item.parent is request.node
    ]
    query_names = [
        params["name"] for params in test_params if params["runs"] == request.param
    ]
    with as_if_large(spark) if large_suffix else nullcontext():
        pool = ThreadPoolExecutor(6)
        yield folder, {
            name: pool.submit(
                lambda query: query(spark, folder).toArrow(), QUERY_SQL_PAIRS[name][0]
            )
            for name in query_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERY_SQL_PAIRS)
def test_query_matches_reference_sql(runs, name):
    folder, futures = runs
    expected = run_sql(folder, QUERY_SQL_PAIRS[name][1])
    assert expected.num_rows > 0
    assert_same_rows(futures[name].result(), expected)
