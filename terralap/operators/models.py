"""Clustering and classification with MLlib, made to depend only on what the input holds."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terralap.operators.groups import salted_join
from terralap.session import checkpoint

_EXAMPLES_PER_TASK = 250_000
_KMEANS_ATTEMPTS = 10


def with_clusters(rows: DataFrame, measures: Sequence[str], groups: int) -> DataFrame:
    """Add a ``cluster_id`` from k-means on the standardised measures, counted by ascending mean.

    No group is empty, so there are fewer only if there are fewer distinct rows.
    """
    points, distinct = _build_weighted_examples(rows.select(*measures))
    if distinct == 0:
        return rows.withColumn("cluster_id", F.lit(0))
    # Few digits, so that the order in which tasks were summed can't change the scale.
    spreads = rows.agg(*[F.round(F.stddev_pop(name), 9) for name in measures]).first()
    scaled = [F.col(name) / (spread or 1.0) for name, spread in zip(measures, spreads)]
    if distinct <= groups:
        centres = [tuple(point) for point in points.select(*scaled).collect()]
    else:
        points = _repartition_deterministically(points, distinct, measures)
        centres = _fit_kmeans(
            points.withColumn("features", array_to_vector(F.array(*scaled))), groups
        )
    choices = [
        F.struct(
            sum((value - mean) ** 2 for value, mean in zip(scaled, centre)).alias(
                "distance"
            ),
            F.lit(number).alias("centre"),
        )
        for number, centre in enumerate(sorted(centres))
    ]
    nearest = F.array_min(F.array(*choices)).centre
    means = rows.groupBy(nearest).avg(*measures).collect()
    ascending = [
        centre for centre, *_ in sorted(means, key=lambda row: (*row[1:], row[0]))
    ]
    position = F.array_position(F.lit(ascending), nearest)
    return rows.withColumn("cluster_id", (position - 1).cast("int"))


def with_predictions(
    rows: DataFrame,
    train: DataFrame,
    label: str,
    numbers: Sequence[str],
    categories: Sequence[str],
) -> DataFrame:
    """Add the ``predicted`` label of a decision tree learned from ``train``; null if that is empty.

    Every label and every value of a category takes part: a value is described by how often it goes
    with each label. The coarser the numbers are, the fewer distinct examples there are.
    """
    examples, count = _build_weighted_examples(
        train.select(label, *numbers, *categories)
    )
    if count == 0:
        return rows.withColumn(
            "predicted", F.lit(None).cast(train.schema[label].dataType)
        )
    labels = [
        row[0] for row in examples.select(label).distinct().orderBy(label).collect()
    ]
    number = F.array_position(F.lit(labels), F.col(label)) - 1
    nominal = {"ml_attr": {"type": "nominal", "num_vals": max(2, len(labels))}}
    numbered = examples.select(
        "*", number.cast("double").alias("_label", metadata=nominal)
    )
    profiles = {
        name: _compute_label_distribution(numbered, name, len(labels))
        for name in categories
    }

    def with_features(frame: DataFrame) -> DataFrame:
        frame = frame.withColumn("_features", F.array(*numbers).cast("array<double>"))
        for name, profile in profiles.items():
            keyed = frame.withColumn("_value", _category_key(name))
            shares = F.coalesce("_shares", F.array_repeat(F.lit(0.0), len(labels) + 1))
            joined = salted_join(keyed, profile, ["_value"], "left")
            frame = joined.withColumn("_features", F.concat("_features", shares)).drop(
                "_shares"
            )
        return frame.withColumn("_features", array_to_vector(F.col("_features")))

    tree = DecisionTreeClassifier(
        featuresCol="_features",
        labelCol="_label",
        weightCol="weight",
        impurity="entropy",
        maxDepth=min(30, 4 + len(labels).bit_length()),
        maxBins=max(32, 2 * len(labels)),
        minWeightFractionPerNode=0.01 / len(labels),
        seed=0,
    )
    model = tree.fit(
        _repartition_deterministically(
            with_features(numbered), count, [label, *numbers, *categories]
        )
    )
    return model.transform(with_features(rows)).select(
        *rows.columns,
        F.get(F.lit(labels), F.col("prediction").cast("int")).alias("predicted"),
    )


def _fit_kmeans(points: DataFrame, groups: int) -> list[tuple[float, ...]]:
    """Return the centres of the first attempt that leaves no group empty."""
    kmeans = KMeans(k=groups, weightCol="weight", maxIter=50, tol=0.01)
    for attempt in range(_KMEANS_ATTEMPTS):
        model = kmeans.setSeed(attempt).setInitSteps(2 + attempt).fit(points)
        sizes = model.summary.clusterSizes
        if len(sizes) == groups and all(sizes):
            return [
                tuple(centre.round(9).tolist()) for centre in model.clusterCenters()
            ]
    raise RuntimeError(
        f"Found no {groups} non-empty groups in {_KMEANS_ATTEMPTS} attempts"
    )


def _category_key(column: str) -> Column:
    return F.to_json(F.struct(column))


def _compute_label_distribution(
    examples: DataFrame, column: str, labels: int
) -> DataFrame:
    """Per value of a category: the share of each label, and then the number of the commonest."""
    counts = examples.groupBy(_category_key(column).alias("_value"), "_label").sum(
        "weight"
    )
    per_value = (
        counts.toDF("_value", "label", "weight")
        .groupBy("_value")
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(int(label), weight))) AS weights"
            ),
            F.expr("sum(weight) AS total"),
            F.expr("max(struct(weight, label)).label AS commonest"),
        )
    )
    shares = (
        f"transform(sequence(0, {labels - 1}), n -> coalesce(weights[n], 0) / total)"
    )
    return checkpoint(
        per_value.selectExpr("_value", f"array_append({shares}, commonest) _shares")
    )


def _build_weighted_examples(rows: DataFrame) -> tuple[DataFrame, int]:
    """Collapse equal rows into one with a ``weight``, and count the result."""
    examples = checkpoint(rows.groupBy(*rows.columns).agg(F.count("*").alias("weight")))
    return examples, examples.count()


def _repartition_deterministically(
    examples: DataFrame, count: int, columns: Sequence[str]
) -> DataFrame:
    """Arrange examples by their values, so that a seeded model doesn't depend on their storage.

    A written table would not keep that layout.
    """
    tasks = max(1, math.ceil(count / _EXAMPLES_PER_TASK))
    return (
        examples.repartition(tasks, *columns)
        .sortWithinPartitions(*columns)
        .checkpoint()
    )
