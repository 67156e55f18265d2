"""Compares results ignoring row order, with a tolerance for floating-point values."""

from __future__ import annotations

import math
import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator
from configparser import ConfigParser
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tests.support import plain_geometry as geo


@dataclass(frozen=True)
class ShapeMatcher:
    """Matches any valid geometry with the given area or length, regardless of vertex order.

    Its bounding box must equal ``bounds``, if given, and lie inside every box in ``within``.
    """

    area: float | None = None
    length: float | None = None
    bounds: tuple = ()
    within: tuple = ()


def merged(shapes: list[geo.Shape]) -> ShapeMatcher:
    """Return a matcher for the union of the given polygons."""
    xmin, ymin, xmax, ymax = zip(*[shape.box for shape in shapes])
    return ShapeMatcher(
        geo.covered(shapes), bounds=(min(xmin), min(ymin), max(xmax), max(ymax))
    )


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a DataFrame or Arrow table as tuples, with timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*[column.to_pylist() for column in table.columns]))


def schema_string(df: DataFrame) -> str:
    """Return a DataFrame's column names and types as a comma-separated string."""
    return ", ".join(map(" ".join, df.dtypes))


def expected_schema(job: str) -> str:
    """Return the output schema that a job's consumers depend on."""
    config = ConfigParser()
    config.read(Path(__file__).with_name("result_columns.ini"))
    return " ".join(config["columns"][job].split())


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(df: DataFrame) -> int:
    """Sum the row counts of all shuffle stages. The DataFrame must already have been collected."""

    def count_subtree_rows(plan) -> int:
        leaves, total = plan.collectLeaves(), 0
        for leaf in map(leaves.apply, range(leaves.size())):
            if leaf.nodeName() == "ShuffleQueryStage":
                total += int(str(leaf.getRuntimeStatistics().rowCount().get()))
            if leaf.nodeName().endswith("QueryStage"):
                total += count_subtree_rows(leaf.plan())
        return total

    return count_subtree_rows(df._jdf.queryExecution().executedPlan().executedPlan())


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the physical plans executed by this thread and any threads or streams it starts."""
    plans, call_site_tag = [], uuid.uuid4().hex
    store = spark._jsparkSession.sharedState().statusStore()
    spark.sparkContext.setLocalProperty("callSite.long", call_site_tag)
    try:
        yield plans
    finally:
        spark.sparkContext.setLocalProperty("callSite.long", None)
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty(60_000)
    executions = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(
        store.executionsList()
    )
    plans += [
        e.physicalPlanDescription() for e in executions if e.details() == call_site_tag
    ]


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that the actual and expected rows match one-to-one, in any order."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else list(actual)
    expected = list(expected)
    approx_indices = {
        i
        for row in expected
        for i, v in enumerate(row)
        if isinstance(v, float | ShapeMatcher)
    }

    def exact_match_key(row):
        return tuple(value for i, value in enumerate(row) if i not in approx_indices)

    unmatched_by_key = defaultdict(list)
    for row in expected:
        unmatched_by_key[exact_match_key(row)].append(row)
    unexpected = []
    for row in actual:
        candidates = unmatched_by_key[exact_match_key(row)]
        match = next(
            (
                candidate
                for candidate in candidates
                if all(map(_matches, row, candidate))
            ),
            None,
        )
        if match is None or len(match) != len(row):
            unexpected.append(row)
        else:
            candidates.remove(match)
    missing = [row for rows in unmatched_by_key.values() for row in rows]
    assert not unexpected and not missing, (
        f"Of {len(expected)} rows, {len(missing)} are missing: {_format_rows(missing)}\n"
        f"and {len(unexpected)} are unexpected: {_format_rows(unexpected)}"
    )


def _matches(actual, expected) -> bool:
    if actual is None or expected is None:
        return actual is expected
    if isinstance(expected, ShapeMatcher):
        shape = geo.parse(actual)
        comparisons = [(shape.area, expected.area), (shape.length, expected.length)]
        if shape.problem != "empty":
            comparisons += zip(shape.box, map(float, expected.bounds))
            for box in expected.within:
                clipped_box = [
                    *map(max, shape.box[:2], box),
                    *map(min, shape.box[2:], box[2:]),
                ]
                comparisons += zip(shape.box, map(float, clipped_box))
        return shape.problem != "invalid" and all(
            b is None or _matches(a, b) for a, b in comparisons
        )
    if isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-5)
    return actual == expected


def _format_rows(rows: list[tuple]) -> str:
    return "".join(
        f"\n  {[str(value)[:40] for value in row]}" for row in sorted(rows, key=str)[:5]
    )
