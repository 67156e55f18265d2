"""Graph edges for ``connected_components``, from shared endpoints or intersecting geometries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terralap import layer
from terralap.functions import st
from terralap.layer import GEOMETRY
from terralap.operators.census import JoinStats, compute_layer_stats
from terralap.operators.dissolve import dissolve
from terralap.operators.groups import salted_join, with_group_aggregates
from terralap.operators.join import RIGHT_GEOMETRY, self_join, spatial_join
from terralap.operators.layout import place
from terralap.session import checkpoint

_DENSE_CLUSTER_ROWS = 16
# Numerical error in a computed union's boundary is far below ``_MARGIN`` metres, so an overlap of
# ``_MIN_CERTAIN_OVERLAP`` square metres is a true intersection.
_MARGIN = 1e-4
_MIN_CERTAIN_OVERLAP = 1.0


def link_shared_endpoints(lines: DataFrame, key: str) -> DataFrame:
    """Link lines with an identical endpoint to the line with the smallest ``key`` at that point."""
    endpoints = layer.filter_usable(lines).select(
        F.col(key).alias("a"), F.inline(st.line_endpoints(GEOMETRY))
    )
    links = with_group_aggregates(endpoints, ["x", "y"], F.min("a").alias("b"))
    return links.select("a", "b", st.z_order("x", "y").alias("place"))


def link_intersecting_shapes(
    features: DataFrame, key: str, stats: JoinStats | None = None
) -> DataFrame:
    """Link intersecting geometries. Links that are redundant for connectivity may be omitted."""
    stats = stats or compute_layer_stats(features)
    nodes = layer.select(layer.filter_usable(features), F.col(key).alias("id"))
    if stats.has_stacks:
        return _link_via_dense_clusters(nodes)
    return _link_pairwise(nodes, stats)


def _link_pairwise(nodes: DataFrame, stats: JoinStats | None = None) -> DataFrame:
    return (
        self_join(nodes, "id", stats)
        .select("id_a", "id_b", place())
        .toDF("a", "b", "place")
    )


def _link_via_dense_clusters(nodes: DataFrame) -> DataFrame:
    """Link intersecting geometries, dissolving dense clusters before the self join.

    Geometries that share an anchor point all intersect, so each is linked to the smallest ID in its
    cluster. Borderline matches are verified against the original geometries.
    """
    anchored = checkpoint(
        with_group_aggregates(
            nodes.withColumn("anchor", layer.evaluate_once(st.anchor(GEOMETRY))),
            ["anchor"],
            F.min("id").alias("first_id"),
            (F.count("*") >= _DENSE_CLUSTER_ROWS).alias("piled"),
        )
    )
    dense_rows = anchored.where("piled")
    dissolved = layer.select(dissolve(dense_rows, ["first_id"]), "first_id")
    reduced_nodes = checkpoint(
        layer.select(anchored.where("NOT piled"), "first_id").union(dissolved)
    )
    has_certain_overlap = (
        st.intersection_area(GEOMETRY, RIGHT_GEOMETRY) > _MIN_CERTAIN_OVERLAP
    )
    nearby_pairs = self_join(reduced_nodes, "first_id", within=_MARGIN)
    candidates = checkpoint(
        nearby_pairs.select(
            "first_id_a", "first_id_b", place(), has_certain_overlap
        ).toDF("a", "b", "place", "sure")
    )
    return (
        candidates.where("sure")
        .drop("sure")
        .union(
            _verify_candidate_links(
                candidates.where("NOT sure").select("a", "b").distinct(), anchored
            )
        )
        .union(anchored.select("id", "first_id", place()))
    )


def _verify_candidate_links(candidates: DataFrame, anchored: DataFrame) -> DataFrame:
    """Keep the links where a geometry in one cluster intersects a geometry in the other."""

    def get_cluster_geometries(node_col: str) -> DataFrame:
        members = layer.select(anchored, F.col("first_id").alias(node_col))
        return checkpoint(salted_join(members, candidates, [node_col]).distinct())

    right = get_cluster_geometries("b").withColumnsRenamed(
        {"a": "other_a", "b": "other_b"}
    )
    pairs = spatial_join(get_cluster_geometries("a"), right).where(
        "a = other_a AND b = other_b"
    )
    return pairs.groupBy("a", "b").agg(F.min(place()))
