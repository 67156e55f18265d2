"""Streaming alerts and incremental aggregates over cutblocks and harvest authorities.

Late rows are always counted, so a watermark could never evict state. State is therefore kept in
the stored tables, and each micro-batch is joined on a spatial grid fitted to that batch. The static
layer is parsed once, when the stream starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from terralap import layer
from terralap.functions.units import to_hundredths, to_rounded_hectares
from terralap.operators.groups import filter_by_keys, latest, union_all
from terralap.operators.join import PAIR_COUNT, counted_join
from terralap.plans.overlaps import CUTBLOCK_COLUMNS, intersection_area
from terralap.plans.selections import (
    CUTBLOCK_ID,
    FIRST_HARVEST_YEAR,
    WATERSHED_ID,
    filter_harvested_since,
    pending,
    get_watershed_zones,
)
from terralap.plans.versions import VERSION_ORDER, to_versioned_layer
from terralap.session import checkpoint, kept
from terralap.sources.tables import ParquetTables, to_layer
from terralap.sources.workspace import Workspace
from terralap.streaming.batches import BATCH, start_foreach_batch

HABITAT_ALERTS = "habitat_alerts"
PENDING_BY_MONTH = "pending_by_month"
HARVEST_TOTALS = "harvest_totals"
# State table of the cutblock versions included in the totals. No other job may write to it.
COUNTED_CUTBLOCKS = "harvest_totals_versions"

_ALERTS_SCHEMA = f"""{CUTBLOCK_ID} bigint, harvest_year int, habitat_id bigint, wha_tag string,
    intrsct_area_ha double"""
_PENDING_SCHEMA = f"month_start date, {WATERSHED_ID} bigint, authority_count bigint, pending_ha double"
_TOTALS_SCHEMA = f"{WATERSHED_ID} bigint, cutblock_count bigint, harvested_ha double"


def start_habitat_alerts(
    cutblocks: DataFrame,
    habitat: DataFrame,
    workspace: Workspace,
    first_year: int = FIRST_HARVEST_YEAR,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append deduplicated alerts to ``habitat_alerts`` for recent cutblocks intersecting habitat."""
    recent_cutblocks = layer.select(
        to_layer(filter_harvested_since(cutblocks, first_year)), *CUTBLOCK_COLUMNS
    )
    habitat_areas = kept(
        layer.select(habitat, F.col("objectid").alias("habitat_id"), "wha_tag")
    )

    def append_alerts(batch_df: DataFrame, batch_id: int, store: Workspace) -> None:
        overlap_ha = to_rounded_hectares(intersection_area()).alias("intrsct_area_ha")
        pairs = counted_join(batch_df, habitat_areas)
        alerts = pairs.select(
            *CUTBLOCK_COLUMNS, "habitat_id", "wha_tag", overlap_ha
        ).distinct()
        if store.exists(HABITAT_ALERTS):
            existing_alerts = store.read(
                HABITAT_ALERTS, matching=batch_df.select(CUTBLOCK_ID)
            )
            alerts = filter_by_keys(alerts, existing_alerts, "left_anti")
        store.append(HABITAT_ALERTS, alerts, batch_id)

    return start_foreach_batch(
        recent_cutblocks, workspace, HABITAT_ALERTS, append_alerts, trigger_interval
    )


def start_pending_by_month(
    authorities: DataFrame,
    watersheds: DataFrame,
    workspace: Workspace,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Aggregate newly pending authorities by UTC month and watershed into ``pending_by_month``."""
    utc_day = F.expr("date_from_unix_date(int(floor(unix_seconds(status_at) / 86400)))")
    pending_authorities = layer.select(
        to_layer(pending(authorities).where("status_at IS NOT NULL")),
        F.trunc(utc_day, "month").alias("month_start"),
    )
    keys = ["month_start", WATERSHED_ID]
    zones = kept(watersheds)

    def upsert_totals(batch_df: DataFrame, batch_id: int, store: Workspace) -> None:
        measures = "authority_count", "pending_ha"
        totals = _aggregate_overlaps(counted_join(batch_df, zones), keys, *measures)
        if store.exists(PENDING_BY_MONTH):
            batch_totals = checkpoint(totals)
            existing_totals = store.read(
                PENDING_BY_MONTH, matching=batch_totals.select(*keys)
            )
            totals = _merge_totals([batch_totals, existing_totals], keys, *measures)
        store.upsert(
            PENDING_BY_MONTH,
            totals.withColumn(BATCH, F.lit(batch_id)),
            keys,
            [BATCH],
            batch_id,
        )

    return start_foreach_batch(
        pending_authorities,
        workspace,
        PENDING_BY_MONTH,
        upsert_totals,
        trigger_interval,
    )


def start_harvest_totals(
    cutblocks: DataFrame,
    watersheds: DataFrame,
    workspace: Workspace,
    first_year: int = FIRST_HARVEST_YEAR,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain recent harvest per watershed in ``harvest_totals`` from the latest cutblock versions."""
    zones = kept(watersheds)

    def update_totals(batch_df: DataFrame, batch_id: int, store: Workspace) -> None:
        apply_revisions(batch_df, zones, store, batch_id, first_year)

    return start_foreach_batch(
        cutblocks, workspace, HARVEST_TOTALS, update_totals, trigger_interval
    )


def apply_revisions(
    cutblocks: DataFrame,
    watersheds: DataFrame,
    workspace: Workspace,
    batch_id: int,
    first_year: int,
) -> None:
    """Retract the previous contributions of a batch's cutblocks and add their current ones.

    Only the cutblocks in the batch are overlaid. Totals are written before versions so that a
    batch replayed after a restart can still read the versions it supersedes.
    """
    incoming = checkpoint(to_versioned_layer(cutblocks))
    changes = layer.select(
        filter_harvested_since(_signed_changes(incoming, workspace), first_year), "sign"
    )
    pairs = counted_join(checkpoint(changes), watersheds)
    signed_pairs = pairs.withColumn(PAIR_COUNT, F.col(PAIR_COUNT) * F.col("sign"))
    measures = "cutblock_count", "harvested_ha"
    totals = _aggregate_overlaps(signed_pairs, [WATERSHED_ID], *measures)
    if workspace.exists(HARVEST_TOTALS):
        totals = _merge_totals(
            [totals, workspace.read(HARVEST_TOTALS)], [WATERSHED_ID], *measures
        )
    workspace.replace(
        HARVEST_TOTALS, totals.where("cutblock_count > 0"), batch=batch_id
    )
    workspace.upsert(
        COUNTED_CUTBLOCKS, incoming, [CUTBLOCK_ID], VERSION_ORDER, batch_id
    )


def _aggregate_overlaps(
    pairs: DataFrame, keys: list[str], count_col: str, area_col: str
) -> DataFrame:
    """Count pairs and sum their overlap in hectares by key, rounding each overlap to two decimals."""
    overlap_ha = F.col(PAIR_COUNT) * to_rounded_hectares(intersection_area())
    overlaps = pairs.select(
        *keys, F.col(PAIR_COUNT).alias(count_col), overlap_ha.alias(area_col)
    )
    return _merge_totals([overlaps], keys, count_col, area_col)


def _merge_totals(
    partial_totals: list[DataFrame], keys: list[str], count_col: str, area_col: str
) -> DataFrame:
    """Sum totals by key, adding hectares as integer hundredths to avoid drift across batches."""
    aggregations = F.sum(count_col).alias(count_col), (
        F.sum(to_hundredths(F.col(area_col))) / 100
    ).alias(area_col)
    return union_all(partial_totals).groupBy(*keys).agg(*aggregations)


def _signed_changes(incoming: DataFrame, workspace: Workspace) -> DataFrame:
    """Return each incoming ID's current version with ``sign`` 1 and any previous one with -1."""
    previous = incoming.limit(0)
    if workspace.exists(COUNTED_CUTBLOCKS):
        previous = checkpoint(
            workspace.read(COUNTED_CUTBLOCKS, matching=incoming.select(CUTBLOCK_ID))
        )
    current = latest(union_all([incoming, previous]), [CUTBLOCK_ID], VERSION_ORDER)
    return union_all(
        [current.withColumn("sign", F.lit(1)), previous.withColumn("sign", F.lit(-1))]
    )


def stream_habitat_harvest_alerts(
    spark: SparkSession,
    data_dir: str,
    first_year: int = FIRST_HARVEST_YEAR,
    workspace: str | None = None,
) -> DataFrame:
    """Record an alert for each new cutblock intersecting a habitat area and return all alerts."""
    tables = ParquetTables(spark, data_dir)
    store = Workspace(spark, workspace)
    habitat = tables.layer("habitat_areas")
    start_habitat_alerts(
        tables.stream("cutblocks"), habitat, store, first_year
    ).awaitTermination()
    return store.read_or_empty(HABITAT_ALERTS, _ALERTS_SCHEMA)


def stream_pending_area_by_month(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Update and return the monthly pending harvest totals per watershed."""
    tables = ParquetTables(spark, data_dir)
    store = Workspace(spark, workspace)
    authorities = tables.stream("harvest_authorities")
    start_pending_by_month(
        authorities, get_watershed_zones(tables), store
    ).awaitTermination()
    return layer.drop_helper_columns(
        store.read_or_empty(PENDING_BY_MONTH, _PENDING_SCHEMA)
    )


def stream_current_harvest_totals(
    spark: SparkSession,
    data_dir: str,
    first_year: int = FIRST_HARVEST_YEAR,
    workspace: str | None = None,
) -> DataFrame:
    """Apply new and revised cutblocks and return the updated harvest totals per watershed."""
    tables = ParquetTables(spark, data_dir)
    store = Workspace(spark, workspace)
    cutblocks = tables.stream("cutblocks")
    start_harvest_totals(
        cutblocks, get_watershed_zones(tables), store, first_year
    ).awaitTermination()
    return store.read_or_empty(HARVEST_TOTALS, _TOTALS_SCHEMA)
