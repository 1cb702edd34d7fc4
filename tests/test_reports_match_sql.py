"""Check each report that has a SQL equivalent against it, on realistic and edge-case data."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from meterloom.reports import PACKAGES, discover_reports
from meterloom.sql import load_statements
from tests.comparison import assert_matches_sql, get_query_plan

REPORTS = discover_reports()
STATEMENTS = {
    name: sql for package in PACKAGES for name, sql in load_statements(package).items()
}


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir):
    """Run the selected comparisons in a thread pool; running serially leaves most cores idle."""

    def check_report(name: str) -> None:
        result_df = REPORTS[name](spark, data_dir)
        assert_matches_sql(result_df, STATEMENTS[name], data_dir)
        assert not re.findall(
            "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_query_plan(result_df)
        )

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    report_names = dict.fromkeys(
        item.callspec.params["name"] for item in selected_tests
    )
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(check_report, name) for name in report_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
def test_report_matches_sql(comparisons, name):
    comparisons[name].result()
