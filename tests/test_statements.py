"""Check that queries return their documented columns and use scalable physical plans."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import NamedTuple

import pytest
from pyspark.sql import DataFrameWriter

from listenhouse.definitions import list_statements, load_statement
from listenhouse.queries import QUERIES
from tests.compare import get_physical_plan
from tests.settings import LARGE_DATA_CONF, MEDIUM_DATA_CONF, settings

PACKAGES = [
    f"listenhouse.{name}"
    for name in ("plans", "audits", "reports", "streaming", "models")
]
STATEMENTS = {
    name: load_statement(package, name)
    for package in PACKAGES
    for name in list_statements(package)
}
DOCUMENTATION = (Path(__file__).parents[1] / "docs" / "queries.md").read_text("utf-8")
# Datasets to run the queries on, each paired with the Spark config that determines their plans.
CASES = {
    "small_plans": ("sample", {}),
    "middling_plans": ("sample", MEDIUM_DATA_CONF),
    "large_plans": ("awkward_data", LARGE_DATA_CONF),
    "empty_tables": ("no_data", {}),
}
# Physical operators that compare all pairs of rows or evaluate row-at-a-time Python UDFs.
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


class QueryRun(NamedTuple):
    dataset: str
    folder: str
    results: dict

    def result(self, name):
        """Return the query result, asserting that its columns match the documentation."""
        arrow_table = self.results[name].result()
        [doc_entry] = [
            line
            for line in DOCUMENTATION.splitlines()
            if line.startswith(f"| `{name}` ")
        ]
        assert doc_entry.endswith(f"| {', '.join(arrow_table.schema.names)} |")
        return arrow_table


def assert_scalable_plan(df):
    plan = get_physical_plan(df)
    assert not any(operator in plan for operator in UNSCALABLE_OPERATORS), plan
    return df


@pytest.fixture(scope="module", params=CASES)
def run(request, spark):
    """Run the selected queries on one dataset, concurrently to save time."""
    dataset, conf = CASES[request.param]
    folder = request.getfixturevalue(dataset)
    original_write = DataFrameWriter.parquet
    selected_queries = {
        test.callspec.params["name"]
        for test in request.session.items
        if test.module is request.module
        and test.callspec.params["run"] == request.param
    }

    def write_with_plan_check(writer, path):
        assert_scalable_plan(writer._df)
        original_write(writer, path)

    def run_query(name):
        return assert_scalable_plan(QUERIES[name](spark, folder)).toArrow()

    with pytest.MonkeyPatch.context() as patch, settings(spark, conf):
        patch.setattr(DataFrameWriter, "parquet", write_with_plan_check)
        with ThreadPoolExecutor(6) as pool:
            futures = {
                name: pool.submit(run_query, name) for name in sorted(selected_queries)
            }
    return QueryRun(dataset, folder, futures)


@pytest.mark.parametrize("name", sorted(set(QUERIES) - set(STATEMENTS)))
def test_query_without_reference_sql_returns_rows_unless_input_is_empty(run, name):
    rows = [tuple(row.values()) for row in run.result(name).to_pylist()]
    empty_result = [(0, None, None)] if name == "measure_energy_error" else []
    assert (rows == empty_result) == (run.dataset == "no_data")
