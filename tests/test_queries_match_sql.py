"""Check that every query with a SQL equivalent matches that statement's result in DuckDB.

Queries run on the sample tables, and on edge-case tables with a low skew threshold so that even
keys with few rows are treated as skewed.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from faultwatch.plans.catalog import QUERIES, get_sql_statement
from faultwatch.primitives.ordered import SKEW_THRESHOLD_CONF
from tests.awkward_tables import EdgeCaseTables
from tests.support import assert_same_table, run_sql, write_tables

WITH_SQL = [name for name in QUERIES if get_sql_statement(name)]

# DuckDB counts one emoji edit as several, so edge-case names are checked by brute force instead.
EDIT_DISTANCE_QUERIES = ("group_name_suggestions", "group_name_clusters")

CASES = [("sample", name) for name in WITH_SQL]
CASES += [("awkward", name) for name in WITH_SQL if name not in EDIT_DISTANCE_QUERIES]


@pytest.fixture(scope="module")
def folders(data_root, tmp_path_factory):
    edge_case_dir = write_tables(
        tmp_path_factory.mktemp("awkward"), **EdgeCaseTables(seed=1).all()
    )
    return {"sample": str(data_root / "sf0.01"), "awkward": edge_case_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected cases concurrently, since one small query leaves most cores idle."""

    def run_query(tables, name):
        session = spark.newSession()
        if tables == "awkward":
            session.conf.set(SKEW_THRESHOLD_CONF, 6)
        return QUERIES[name](session, folders[tables]).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (case["tables"], case["name"]): pool.submit(run_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("tables", "name"), CASES)
def test_query_matches_reference_sql(folders, results, tables, name):
    expected = run_sql(folders[tables], get_sql_statement(name))
    assert expected.num_rows > 0
    assert_same_table(results[tables, name].result(), expected)
