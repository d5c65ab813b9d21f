"""Compare each query with its DuckDB SQL equivalent on sample, edge-case and empty tables."""

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from podium.plans import catalog, equivalent_sql
from podium.sources.scratch import materialize
from tests.helpers import (
    LARGE_TABLE_CONF,
    assert_matches_sql,
    checked_together,
    settings,
)

QUERIES, STATEMENTS = catalog(), equivalent_sql()
FORBIDDEN_PLAN_NODES = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)


@pytest.fixture(scope="module")
def every_plan_checked():
    """Validate the physical plan on every collect or write, including intermediate tables."""

    def with_plan_check(action):
        def wrapper(df: DataFrame):
            plan = df._jdf.queryExecution().sparkPlan().toString()
            assert not [
                node for node in FORBIDDEN_PLAN_NODES if node in plan
            ], f"bad plan:\n{plan}"
            return action(df)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrame, "collect", with_plan_check(DataFrame.collect))
        patch.setattr(
            DataFrame, "write", property(with_plan_check(DataFrame.write.fget))
        )
        yield


@pytest.fixture(scope="module", params=["small_dir", "awkward_dir", "empty_dir"])
def comparisons(request, spark, every_plan_checked):
    data_dir = request.getfixturevalue(request.param)

    def check_query(name: str) -> None:
        assert_matches_sql(QUERIES[name](spark, data_dir), STATEMENTS[name], data_dir)

    with settings(spark, LARGE_TABLE_CONF if request.param == "awkward_dir" else {}):
        with checked_together(request, check_query) as futures:
            yield futures


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_equivalent_sql(comparisons, name):
    comparisons[name].result()


def test_plan_check_detects_materialized_cross_join(spark, every_plan_checked):
    with pytest.raises(AssertionError, match="bad plan"):
        materialize(spark.range(2).crossJoin(spark.range(2).toDF("other")))
