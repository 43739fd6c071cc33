"""Test that every query expressible in SQL returns exactly the rows of its SQL specification."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from docklane.catalog import get_named_queries, sql_files
from tests.comparison import assert_same_rows, collect_as_arrow, run_reference_query
from tests.made_up import write_tables

QUERIES = get_named_queries()
QUERIES_WITH_SPECS = [name for name in QUERIES if name in sql_files()]


@pytest.fixture(scope="class")
def results(request, spark, data_dir):
    """Yield futures for the class's selected queries, run concurrently as each uses few cores."""
    selected_tests = [test for test in request.session.items if test.cls is request.cls]
    with ThreadPoolExecutor(max_workers=5) as pool:
        yield {
            name: pool.submit(
                lambda query: collect_as_arrow(query(spark, data_dir)), QUERIES[name]
            )
            for name in (test.callspec.params["name"] for test in selected_tests)
        }
        pool.shutdown(cancel_futures=True)


class TestOnTiesAndBoundaryValues:
    @pytest.fixture(scope="class")
    @classmethod
    def data_dir(cls, mixed_dir) -> str:
        return mixed_dir

    @pytest.mark.parametrize("name", QUERIES_WITH_SPECS)
    def test_query_matches_its_specification(self, results, data_dir, name):
        expected = run_reference_query(name, data_dir)
        assert expected.num_rows > 0
        assert_same_rows(results[name].result(), expected)


class TestOnEmptyTables:
    @pytest.fixture(scope="class")
    @classmethod
    def data_dir(cls, tmp_path_factory) -> str:
        return write_tables(tmp_path_factory.mktemp("empty"))

    @pytest.mark.parametrize("name", QUERIES)
    def test_query_returns_no_spurious_rows(self, results, data_dir, name):
        if name in QUERIES_WITH_SPECS:
            assert_same_rows(
                results[name].result(), run_reference_query(name, data_dir)
            )
        elif name == "warehouse_catalog":
            assert set(results[name].result()["null_rows"].to_pylist()) == {0}
        else:
            assert results[name].result().num_rows == 0
