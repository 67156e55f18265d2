"""Stored tables survive stops, and reports and exports read back without loss."""

import csv
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from terralap import Workspace, layer, st
from terralap.session import create_local_dataframe
from terralap.sources import workspace as workspace_module
from terralap.sources.report import export_wkt, with_totals_row, write_report
from terralap.sources.workspace import TableExistsError
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.shapes import INVALID_WKTS, box, make_layer, make_indexed_layer


def with_injected_failure(rows):
    return rows.withColumn(
        "id", F.expr("if(id = 3, raise_error('made-up failure'), id)")
    )


def test_a_layer_keeps_its_shape_column_and_coordinate_system(spark, workspace):
    features = make_layer(spark, [(1, box(0, 0, 1, 1))], "id int", srid=3005)
    workspace.create("sites", layer.rename_geometry(features, "outline"))
    stored = Workspace(spark, workspace.folder).read("sites")
    assert (layer.geometry_column(stored), layer.srid_of(stored)) == ("outline", 3005)
    assert stored.columns[-1] == "outline"


def test_create_replace_and_drop(spark, workspace):
    workspace.create("numbers", spark.range(3))
    with pytest.raises(TableExistsError):
        workspace.create("numbers", spark.range(4))
    assert (
        workspace.replace("numbers", workspace.read("numbers").where("id > 0")).count()
        == 2
    )
    workspace.drop("numbers")
    workspace.drop("numbers")
    assert workspace.tables() == []
    with pytest.raises(KeyError):
        workspace.read("numbers")
    assert workspace.create("numbers", spark.range(0)).columns == ["id"]


def test_any_name_stays_inside_the_workspace(spark, workspace):
    names = ["..", "../outside", "_hidden", "a b*{c}", "Élan 100%"]
    for name in names:
        workspace.create(name, spark.range(len(name)))
    assert sorted(workspace.tables()) == sorted(names)
    assert [workspace.read(name).count() for name in names] == list(map(len, names))
    assert [path.name for path in Path(workspace.folder).parent.iterdir()] == [
        "workspace"
    ]


def test_a_stop_leaves_the_earlier_table_and_no_half_table(spark, workspace):
    workspace.create("old", spark.range(2))
    for name in ("old", "new"):
        with pytest.raises(Exception, match="made-up failure"):
            workspace.replace(name, with_injected_failure(spark.range(9)))
        assert len(workspace.outdated_folders(name)) == 1
    assert workspace.tables() == ["old"] and workspace.read("old").count() == 2
    assert workspace.refresh("new", spark.range(9)) == "created"


def test_refresh_looks_only_at_the_row_count_and_column_names(spark, workspace):
    def offer(rows, *columns, force=False):
        return workspace.refresh("t", spark.range(rows).selectExpr(*columns), force)

    assert offer(3, "id", "1 AS a") == "created"
    files = workspace.read("t").inputFiles()
    assert offer(3, "2 AS a", "id") == "skipped"
    assert sorted(workspace.read("t").inputFiles()) == sorted(files)
    assert offer(4, "id", "1 AS a") == "replaced"
    assert offer(4, "id", "1 AS b") == "replaced"
    assert offer(4, "id", "7 AS b", force=True) == "replaced"
    assert workspace.read("t").first().b == 7


def test_append_matches_columns_by_name_and_takes_a_batch_once(spark, workspace):
    batches = [
        "SELECT 1 a, 'x' b",
        "SELECT 'y' b, 2 a",
        "SELECT 3 a",
        "SELECT 4.5D a, true c",
    ]
    for number in (0, 1, 1, 2, 3, 3, 2):
        stored = workspace.append("t", spark.sql(batches[number]), batch=number)
    assert_same_rows(
        stored,
        [(1.0, "x", None), (2.0, "y", None), (3.0, None, None), (4.5, None, True)],
    )


def test_a_compacted_table_still_knows_its_batches(spark, workspace):
    for batch in range(3):
        workspace.append("t", spark.range(2), batch)
    workspace.compact("t")
    assert len(workspace.outdated_folders("t")) == 3
    assert workspace.append("t", spark.range(2), batch=2).count() == 6


def test_upserts_keep_the_newest_row_through_rewrites(spark, workspace, monkeypatch):
    monkeypatch.setattr(workspace_module, "UPSERTS_PER_REWRITE", 2)
    batches = [
        [(1, 5), (1, 4)],
        [(1, 2), (2, None)],
        [(None, 1)],
        [(2, 1)],
        [(2, 1), (None, 3)],
    ]
    for rows in batches:
        workspace.upsert(
            "t", create_local_dataframe(spark, rows, "id int, v int"), ["id"], ["v"]
        )
    with pytest.raises(Exception, match="made-up failure"):
        late = with_injected_failure(spark.range(9).selectExpr("int(id) id", "9 AS v"))
        workspace.upsert("t", late, ["id"], ["v"])
    reopened = Workspace(spark, workspace.folder)
    assert_same_rows(reopened.read("t"), [(1, 5), (2, 1), (None, 3)])
    assert_same_rows(
        reopened.read("t", create_local_dataframe(spark, [(None,)], "id int")),
        [(None, 3)],
    )
    assert len(reopened.outdated_folders("t")) >= 3


def test_totals_sum_the_last_column_only_if_it_is_a_number(spark):
    rows = [(7, "a", 0.1), (8, "b", 0.2), (9, "c", None)]
    sheet = create_local_dataframe(spark, rows, "n int, t string, x double")
    assert collect_rows(with_totals_row(sheet))[-1] == ("Total", None, 0.3, True)
    assert collect_rows(with_totals_row(sheet.drop("x")))[-1] == ("Total", None, True)
    assert collect_rows(with_totals_row(sheet.limit(0))) == [
        ("Total", None, None, True)
    ]


def test_reports_are_dated_and_never_overwritten(spark, tmp_path):
    sheet = with_totals_row(
        create_local_dataframe(spark, [(' a,"b"\nÉ ', 2)], "name string, n int")
    )
    reports = [
        write_report({"s": sheet}, str(tmp_path), "r", date(2024, 4, 5))
        for _ in range(2)
    ]
    assert [Path(report).name for report in reports] == ["20240405_r", "20240405_r_2"]
    lines = []
    for part in sorted(Path(reports[0], "s").glob("*.csv")):
        header, *rows = csv.reader(part.read_text("utf-8").splitlines(keepends=True))
        assert header == ["name", "n"]
        lines += rows
    assert lines == [[' a,"b"\nÉ ', "2"], ["Total", "2"]]


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_an_export_reads_back_to_the_same_shapes(spark, tmp_path, file_format):
    features = make_indexed_layer(spark, [box(0.1, 1e-30, 1 / 3, 1e17), *INVALID_WKTS])
    moved = layer.rename_geometry(features, "outline").select(
        "outline", "id", *layer.HELPER_COLUMNS
    )
    export = export_wkt(moved, str(tmp_path / "export"), file_format)
    assert export.columns == ["id", "wkt_geom"]
    assert_same_rows(
        export.select("id", st.geomfromtext("wkt_geom")),
        collect_rows(layer.drop_helper_columns(features)),
    )


def test_a_table_without_a_shape_cannot_be_exported(spark, tmp_path):
    with pytest.raises(ValueError, match="no geometry column"):
        export_wkt(spark.range(1), str(tmp_path / "export"))


def test_many_appends_are_compacted_without_losing_rows(spark, workspace, monkeypatch):
    monkeypatch.setattr("terralap.sources.workspace.APPENDS_PER_REWRITE", 2)
    for batch in range(4):
        stored = workspace.append("numbers", spark.range(batch, batch + 1), batch)
    assert sorted(row.id for row in stored.collect()) == [0, 1, 2, 3]
    assert len(workspace.outdated_folders("numbers")) == 3 and workspace.has_batch(
        "numbers", 3
    )


def test_a_revision_removes_and_adds_rows_without_rewriting_the_table(spark, workspace):
    def revise(rows, *outdated, batch=None, key="source string"):
        added = create_local_dataframe(spark, rows, "source string, n int")
        return workspace.revise(
            "t", added, create_local_dataframe(spark, zip(outdated), key), batch
        )

    revise([("a", 1), ("a", 2), ("b", 3), (None, 4)])
    assert_same_rows(revise([("a", 5)], "a", None, batch=1), [("a", 5), ("b", 3)])
    assert_same_rows(revise([("a", 6)], "a", batch=1), [("a", 5), ("b", 3)])
    assert_same_rows(revise([(None, 7)], "b"), [("a", 5), (None, 7)])
    assert workspace.outdated_folders("t") == []
    assert_same_rows(revise([], 5, key="n int"), [(None, 7)])
    assert len(workspace.outdated_folders("t")) == 3
