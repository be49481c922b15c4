"""Scan, shuffle and broadcast metrics collected from Spark's executed plans."""

import time
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame

# For each plan node type, maps Spark SQL metrics to the `QueryMetrics` fields that accumulate them.
_METRICS = {
    "FileSourceScanExec": {"numOutputRows": "rows_read"},
    "ShuffleExchangeExec": {
        "shuffleRecordsWritten": "rows_shuffled",
        "shuffleBytesWritten": "bytes_shuffled",
    },
    "BroadcastExchangeExec": {"dataSize": "bytes_broadcast"},
}


@dataclass
class QueryMetrics:
    """Metrics summed across queries, with their final physical plans concatenated."""

    seconds: float = 0.0
    rows_read: int = 0
    rows_shuffled: int = 0
    bytes_shuffled: int = 0
    bytes_broadcast: int = 0
    query_plan: str = ""


_active_metrics: ContextVar[QueryMetrics | None] = ContextVar(
    "metered_work", default=None
)


@contextmanager
def collect_metrics() -> Iterator[QueryMetrics]:
    """Time the block and collect metrics for every DataFrame this thread materializes inside it."""
    metrics = QueryMetrics()
    start_time = time.perf_counter()
    token = _active_metrics.set(metrics)
    try:
        yield metrics
    finally:
        _active_metrics.reset(token)
        metrics.seconds = time.perf_counter() - start_time


def _walk_plan(plan: JavaObject) -> Iterator[tuple[str, JavaObject]]:
    node_type = plan.getClass().getSimpleName()
    yield node_type, plan
    if node_type == "AdaptiveSparkPlanExec":
        yield from _walk_plan(plan.executedPlan())
    elif node_type.endswith("QueryStageExec"):
        yield from _walk_plan(plan.plan())
    else:
        children = plan.children()
        for index in range(children.size()):
            yield from _walk_plan(children.apply(index))


def write_parquet(df: DataFrame, path: str) -> None:
    """Write `df` as Parquet and add its metrics to the enclosing `collect_metrics` block, if any."""
    metrics = _active_metrics.get()
    if metrics is None:
        df.write.parquet(path)
        return
    # DataFrameWriter replans the query and does not expose that plan, so write from this plan's RDD.
    spark = df.sparkSession
    execution = df._jdf.queryExecution()
    java_df = spark._jsparkSession.internalCreateDataFrame(
        execution.toRdd(), df._jdf.schema(), False
    )
    DataFrame(java_df, spark).write.parquet(path)
    metrics.query_plan += execution.executedPlan().toString()
    for node_type, node in _walk_plan(execution.executedPlan()):
        for metric, field in _METRICS.get(node_type, {}).items():
            setattr(
                metrics,
                field,
                getattr(metrics, field) + node.metrics().apply(metric).value(),
            )
