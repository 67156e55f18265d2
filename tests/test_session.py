"""Test checkpointing to the shared directory and recovery from lost shuffle files."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from terralap import spatial_join
from terralap.operators.census import compute_layer_stats
from terralap.operators.grid import fit_grid
from terralap.session import SMALL_INPUT_SETTING, checkpoint, is_small, get_shared_dir
from tests.support.shapes import box, make_indexed_layer, make_random_boxes


def test_cluster_requires_configured_shared_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_large_checkpoints_are_written_to_shared_dir(spark):
    checkpointed_df = checkpoint(spark.range(5))
    assert checkpointed_df.count() == 5
    assert all(
        Path(get_shared_dir(spark)).name in file
        for file in checkpointed_df.inputFiles()
    )


def test_is_small_uses_total_input_size(spark, settings):
    settings(SMALL_INPUT_SETTING, "1000")
    small_df = spark.range(100)
    assert is_small(small_df)
    assert not is_small(small_df, small_df) and not is_small(spark.range(1000).limit(1))


def test_salted_partitioning_is_deterministic_after_shuffle_loss(spark, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    settings("spark.sql.adaptive.enabled", "false")
    skewed_df = make_random_boxes(spark, "a", 20_000, 3).repartition(5)
    zones = make_indexed_layer(spark, [box(0, 0, 9, 9)], "b")
    grid = fit_grid(spark, compute_layer_stats(skewed_df, zones))
    assert grid.splits
    partitions_rdd = (
        spatial_join(skewed_df, zones, grid=grid).select("a").rdd.glom().map(sorted)
    )
    before = partitions_rdd.collect()

    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert partitions_rdd.collect() == before and sum(map(len, before)) == 20_000
