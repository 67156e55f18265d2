"""Test that the shared test helpers detect geometry mismatches and nested loop joins."""

import pytest

from tests.support import plain_geometry as geo
from tests.support.compare import ShapeMatcher, assert_same_rows, executed_plans, merged
from tests.support.shapes import box


def test_matchers_reject_translated_geometry():
    square = geo.parse(box(0, 0, 5, 5))
    translated = geo.parse(box(1, 0, 5, 5))
    for expected in (merged([square]), ShapeMatcher(25.0, within=(square.box,))):
        assert_same_rows([(square.wkb,)], [(expected,)])
        with pytest.raises(AssertionError):
            assert_same_rows([(translated.wkb,)], [(expected,)])


def test_executed_plans_captures_nested_loop_join_before_write(spark, workspace):
    with executed_plans(spark) as plans:
        workspace.create(
            "pairs", spark.range(3).crossJoin(spark.range(3).toDF("b"))
        ).collect()
    assert "NestedLoopJoin" in plans[0] and "NestedLoopJoin" not in plans[-1]
