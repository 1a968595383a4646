"""Helpers for inspecting executed Spark query plans."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is filled on exit with the formatted plan of each query in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_last_execution_id() -> int:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        count = status_store.executionsCount()
        return (
            status_store.executionsList(count - 1, 1).head().executionId()
            if count
            else -1
        )

    plans, previous_id = [], get_last_execution_id()
    yield plans
    executions = (
        status_store.execution(i)
        for i in range(previous_id + 1, get_last_execution_id() + 1)
    )
    plans += [
        execution.get().physicalPlanDescription()
        for execution in executions
        if execution.isDefined()
    ]


def find_scans(plans: list[str], path: str) -> list[str]:
    """Return the descriptions of Parquet scans that read at least one column from a path."""
    scans = (
        node
        for plan in plans
        for node in plan.split("\n\n")
        if ") Scan parquet" in node
    )
    return [
        scan for scan in scans if path in scan and "ReadSchema: struct<>" not in scan
    ]


def get_operator_row_counts(df: DataFrame) -> list[int]:
    """Execute a DataFrame and return the output row counts of its physical operators."""
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan()]
    row_counts = []
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        elif node.metrics().contains("numOutputRows"):
            row_counts.append(node.metrics().apply("numOutputRows").value())
        nodes += map(node.children().apply, range(node.children().size()))
    return row_counts
