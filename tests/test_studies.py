"""Test job outputs, resuming after failure, and the SQL and command-line interfaces."""

from datetime import date
from pathlib import Path

import pytest

from terralap import Workspace, cli, layer
from terralap.plans.habitat_study import (
    ANALYSES,
    habitat_disturbance_study,
    run_habitat_study,
)
from terralap.plans.harvest import flatten_harvest_years
from terralap.plans.loading import ingest_wkt_layer, load_batch, build_full_map_extracts
from terralap.plans.quality import validate_shapes
from terralap.plans.roads import dissolve_road_buffers
from terralap.sources.report import CSV_OPTIONS
from terralap.sources.tables import ParquetTables
from terralap.sources.workspace import TableExistsError
from tests.support import plain_geometry as geo
from tests.support.brute_force import BruteForce
from tests.support.compare import assert_same_rows, executed_plans
from tests.support.shapes import INVALID_WKTS, box, make_indexed_layer


def stored_files(workspace, table_names):
    return {name: sorted(workspace.read(name).inputFiles()) for name in table_names}


def test_habitat_study_resumes_after_failure(spark, small_dir, workspace, monkeypatch):
    original_refresh = Workspace.refresh

    def fail_on_streams(self, name, *args):
        if name == "streams":
            raise RuntimeError("made-up stop")
        return original_refresh(self, name, *args)

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="made-up stop"
    ):
        patch.setattr(Workspace, "refresh", fail_on_streams)
        habitat_disturbance_study(spark, small_dir, workspace=workspace.folder)
    completed_tables = ["roads", "wha", "watersheds", "harvested_ctb", "approved_ctb"]
    files_before_resume = stored_files(workspace, completed_tables)

    result_df = habitat_disturbance_study(spark, small_dir, workspace=workspace.folder)
    expected = BruteForce(small_dir)
    assert_same_rows(result_df, expected.habitat_disturbance_study())
    assert stored_files(workspace, completed_tables) == files_before_resume
    streams = layer.drop_helper_columns(workspace.read("streams"))
    assert_same_rows(streams, expected.extract_watercourses())
    assert (
        workspace.read("unusable_shapes").where("table_name = 'watersheds'").count()
        == 4
    )


def test_habitat_study_without_tags_returns_empty_results(spark, small_dir, workspace):
    results = run_habitat_study(ParquetTables(spark, small_dir), workspace, tags=[])
    assert list(results) == list(ANALYSES) and all(
        df.isEmpty() for df in results.values()
    )


def test_load_batch_creates_missing_tables_and_returns_attributes(
    spark, small_dir, workspace
):
    extracts = build_full_map_extracts(ParquetTables(spark, small_dir))
    workspace.create("wha", extracts["wha"])
    result = load_batch(extracts, workspace)
    actions = dict(result.log.select("table_name", "action").collect())
    assert actions == dict.fromkeys(extracts, "created") | {"wha": "skipped"}
    assert result.attributes["wha"].columns == ["wha_tag", "feature_notes"]


def test_rejected_rows_are_quarantined_with_original_wkt(spark, small_dir, workspace):
    validate_shapes(spark, small_dir, workspace.folder)
    rejected_df = workspace.read("quarantine").where("table_name = 'watersheds'")
    assert_same_rows(rejected_df.select("shape_wkt"), [(wkt,) for wkt in INVALID_WKTS])
    ingest_wkt_layer(spark, small_dir, workspace.folder)
    assert workspace.read("cutblocks_unreadable").count() == 2


def test_flattened_layer_has_no_overlaps(spark, small_dir, workspace):
    years = flatten_harvest_years(spark, small_dir, workspace.folder).collect()
    geoms = [
        geo.parse(row.geometry) for row in workspace.read("latest_harvest").collect()
    ]
    assert geo.covered(geoms) == pytest.approx(sum(geom.area for geom in geoms))
    assert geo.covered(geoms) / 1e4 == pytest.approx(
        sum(y.latest_ha for y in years), abs=0.03
    )


def test_dissolve_does_not_overwrite_existing_table(spark, small_dir, workspace):
    dissolve_road_buffers(spark, small_dir, "092", "series", workspace.folder)
    with pytest.raises(TableExistsError):
        dissolve_road_buffers(spark, small_dir, "114", "series", workspace.folder)


def test_cli_runs_job_with_options(spark, small_dir, tmp_path):
    output = str(tmp_path / "top")
    cli.main(
        [
            "top_pending_watersheds",
            "--data-dir",
            small_dir,
            "--top",
            "1",
            "--output",
            output,
        ]
    )
    expected = [
        row for row in BruteForce(small_dir).top_pending_watersheds() if row[1] == 1
    ]
    assert_same_rows(spark.read.parquet(output), expected)


def test_cli_queries_workspace(spark, workspace, capsys):
    workspace.create(
        "my sites", make_indexed_layer(spark, [box(0, 0, 123, 10), *INVALID_WKTS])
    )
    sql = "SELECT sum(ST_Area(geometry)) FROM `my sites`"
    cli.main(["query_workspace", "--workspace", workspace.folder, "--sql", sql])
    assert "1230.0" in capsys.readouterr().out


def test_readme_lists_every_job():
    readme = (Path(cli.__file__).parents[1] / "README.md").read_text("utf-8")
    assert [
        name for name in cli.discover_table_jobs() if f"`{name}`" not in readme
    ] == []


def test_habitat_study_reads_each_input_once(spark, small_dir, workspace):
    with executed_plans(spark) as plans:
        run_habitat_study(ParquetTables(spark, small_dir), workspace)
    assert sum("st_inspect" in plan for plan in plans) == 6


def test_conflict_report_csv_contains_result_rows(spark, small_dir, tmp_path):
    result_df = cli.discover_table_jobs()["tenure_conflict_report"](
        spark, small_dir, report_folder=str(tmp_path)
    )
    report_df = spark.read.options(**CSV_OPTIONS).csv(
        f"{tmp_path}/*/conflicts", result_df.schema
    )
    assert_same_rows(report_df, BruteForce(small_dir).tenure_conflict_report())


def test_stored_accuracy_matches_returned_predictions(spark, data_root, workspace):
    predictions = cli.discover_table_jobs()["infer_road_class"](
        spark, f"{data_root}/sf0.01", workspace.folder
    )
    correct = [
        row.known_class == row.predicted_class
        for row in predictions.where("role = 'test'").collect()
    ]
    assert_same_rows(
        workspace.read("road_class_accuracy"),
        [(sum(correct) / len(correct), len(correct))],
    )
