"""Tests for distributed recursive file listing and incremental folder sync."""

import os
import re
import shutil

import pytest

from terralap import Workspace, layer
from terralap.plans.sync import sync_delivery_folders
from terralap.session import is_small
from terralap.sources.folders import list_files_recursive
from tests.support import gis_files as gis
from tests.support.compare import assert_same_rows, executed_plans

POINT_FIELDS = [("Shape", gis.SHAPE), ("NAME", gis.TEXT)]


def points(*names):
    return [([[(position, 1)]], [name]) for position, name in enumerate(names)]


def pits(stem, *names, **options):
    return gis.shapefile(
        stem, gis.POINT, [("NAME", "C", 8, 0)], points(*names), **options
    )


def wells(folder, **layers):
    tables = [
        (name, gis.POINT, POINT_FIELDS, points(*names))
        for name, names in layers.items()
    ]
    return gis.geodatabase(folder, tables)


def read_names(workspace, table):
    return sorted(name for (name,) in workspace.read(table).select("name").collect())


def modification_times(folder):
    return {path: path.stat().st_mtime_ns for path in folder.rglob("*")}


@pytest.fixture
def tree(tmp_path):
    (tmp_path / "tree").mkdir()
    return tmp_path / "tree"


@pytest.fixture
def sync(spark, tree, workspace):
    def run_sync():
        rows = sync_delivery_folders(spark, workspace.folder, [str(tree)]).collect()
        assert {row.folder for row in rows} <= {f"file:{tree}/"}
        return {
            (row.source, row.layer_name): (row.action, row.row_count) for row in rows
        }

    return run_sync


def test_listing_deduplicates_files_and_matches_globs(spark, tree, settings):
    names = [
        "_a/.b/_c",
        "empty",
        "x [1]/a:b *.txt",
        "d1/in/é.shp",
        "d2/in/é.SHX",
        "d2/out/é.shp",
    ]
    gis.save(
        tree, {name: b"12345"[:size] for name, size in zip(names, (5, 0, 1, 2, 3, 4))}
    )

    def list_file_sizes(*paths):
        listing = list_files_recursive(spark, [f"{tree}/{path}" for path in paths])
        return sorted(
            (row[0].removeprefix(f"file:{tree}/"), row[2]) for row in listing.collect()
        )

    assert list_file_sizes("", "_a") == sorted(zip(names, (5, 0, 1, 2, 3, 4)))
    assert list_file_sizes("d?/in/é.???", "x [1]") == [
        (names[3], 2),
        (names[4], 3),
        (names[2], 1),
    ]
    assert list_file_sizes("{d2/out,empty}") == [(names[5], 4), ("empty", 0)]
    for missing in ("gone", "gone/*", "d?/nothing"):
        with pytest.raises(FileNotFoundError, match="Nothing matches"):
            list_file_sizes("empty", missing)
    settings("spark.terralap.smallInputBytes", str(10 << 20))
    assert not is_small(list_files_recursive(spark, [f"{tree}/empty"]))


def test_listing_uses_symlink_target_metadata_and_skips_broken_links(spark, tree):
    gis.save(tree, {"file": b"12345"})
    os.utime(tree / "file", ns=(0, 1_700_000_000_123_000_000))
    for name, target in {"link": "file", "dead": "gone", "loop": "loop"}.items():
        (tree / name).symlink_to(target)
    listing = list_files_recursive(spark, [str(tree)])
    assert_same_rows(
        listing.selectExpr(
            "file_path", "file_length", "string(unix_millis(modified_at))"
        ),
        [(f"file:{tree}/{name}", 5, "1700000000123") for name in ("file", "link")],
    )


def test_listing_distributes_sibling_folders_across_tasks(spark, tree):
    gis.save(tree, {f"d{number}/file": b"" for number in range(200)})
    listing = list_files_recursive(spark, [str(tree)]).selectExpr(
        "input_file_name() AS task"
    )
    files_per_task = [count for _, count in listing.groupBy("task").count().collect()]
    assert sum(files_per_task) == 200 and max(files_per_task) <= 51


def test_sync_handles_all_change_types(sync, tree, workspace, tmp_path):
    assert sync() == {}
    files = wells("w.gdb", wells="w", dams="d") | wells("lost.gdb", wells="l")
    for folder in ("same", "gone", "cut", "edited"):
        files |= pits(f"{folder}/pits", folder)
    gis.save(
        tree,
        files | pits("recoded/pits", "é", code_page="UTF-8") | {"bad/pits.shp": b""},
    )
    first_run = sync()
    assert first_run.pop(("bad/pits.shp", "pits")) == ("damaged", 0)
    assert list(first_run.values()) == [("added", 1)] * 8

    (tree / "gone/pits.shp").unlink()
    (tree / "recoded/pits.cpg").unlink()
    os.utime(tree / "same/pits.dbf", (1, 1))
    # Simulate corruption by truncating a Shapefile and a geodatabase catalog to zero bytes.
    files = {"cut/pits.shp": b"", "lost.gdb/a00000001.gdbtablx": b""}
    files |= (
        pits("edited/pits", "EDITED") | pits("_in/.new/pits", "new") | pits("bad/pits")
    )
    gis.save(tree, files | wells("w.gdb", wells="w", dams="de"))
    second_run = sync()
    assert second_run == {
        ("same/pits.shp", "pits"): ("unchanged", 1),
        ("gone/pits.shp", "pits"): ("removed", 0),
        ("cut/pits.shp", "pits"): ("damaged", 1),
        ("edited/pits.shp", "pits"): ("replaced", 1),
        ("recoded/pits.shp", "pits"): ("replaced", 1),
        ("_in/.new/pits.shp", "pits"): ("added", 1),
        ("bad/pits.shp", "pits"): ("added", 0),
        ("w.gdb", "wells"): ("unchanged", 1),
        ("w.gdb", "dams"): ("replaced", 2),
        ("lost.gdb", "wells"): ("damaged", 1),
    }
    assert read_names(workspace, "pits") == ["EDITED", "cut", "new", "same", "Ã©"]
    assert (read_names(workspace, "wells"), read_names(workspace, "dams")) == (
        ["l", "w"],
        ["d", "e"],
    )
    assert (
        workspace.outdated_folders("pits") == [] and workspace.last_batch("wells") == 2
    )
    assert (
        workspace.read("damaged_sources").where("layer_name IS NOT NULL").count() == 2
    )

    mtimes_before = modification_times(tmp_path / "workspace")
    with executed_plans(workspace.spark) as plans:
        third_run = sync()
    assert modification_times(
        tmp_path / "workspace"
    ) == mtimes_before and "st_unpack" not in "".join(plans)
    assert third_run == {
        key: ("damaged" if action == "damaged" else "unchanged", count)
        for key, (action, count) in second_run.items()
        if action != "removed"
    }


def test_sync_compares_listings_without_broadcast_join(spark, sync, tree):
    gis.save(tree, pits("a/pits", "a"))
    sync()
    gis.save(tree, pits("b/pits", "b"))
    with executed_plans(spark) as plans:
        assert sorted(sync().values()) == [("added", 1), ("unchanged", 1)]
    listing_join_plans = [
        plan for plan in plans if re.search(r"Join \[file_path#", plan)
    ]
    assert len(listing_join_plans) == 2 and "BroadcastExchange" not in "".join(
        listing_join_plans
    )


def test_interrupted_sync_resumes_after_further_source_changes(
    sync, tree, workspace, monkeypatch
):
    original_files = pits("a/pits", "a") | pits("a/sites", "s")
    gis.save(tree, original_files)
    sync()
    gis.save(
        tree,
        pits("a/pits", "A") | pits("b/pits", "b") | pits("a/sites", "S", "T", crs=None),
    )
    original_revise = Workspace.revise

    def fail_on_sites(self, name, *args, **kwargs):
        if name == "sites":
            raise InterruptedError
        return original_revise(self, name, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Workspace, "revise", fail_on_sites)
        sync()
    assert (read_names(workspace, "pits"), read_names(workspace, "sites")) == (
        ["A", "b"],
        ["s"],
    )

    shutil.rmtree(tree / "b")
    (tree / "a/sites.prj").unlink()
    gis.save(tree, pits("a/pits", "a"))
    assert sync() == {
        ("a/pits.shp", "pits"): ("replaced", 1),
        ("b/pits.shp", "pits"): ("removed", 0),
        ("a/sites.shp", "sites"): ("replaced", 2),
    }
    assert (read_names(workspace, "pits"), read_names(workspace, "sites")) == (
        ["a"],
        ["S", "T"],
    )
    assert [layer.srid_of(workspace.read(name)) for name in ("pits", "sites")] == [
        3005,
        0,
    ]

    tree.rename(tree.with_name("unmounted"))
    with pytest.raises(FileNotFoundError):
        sync()
    assert read_names(workspace, "pits") == ["a"]


def test_listing_follows_symlinks_and_visits_each_folder_once(spark, tree, tmp_path):
    gis.save(
        tmp_path,
        dict.fromkeys(["tree/2024/d1/a", "one/b", "other/deep/c", "beside"], b""),
    )
    symlinks = {
        "tree/latest": "tree/2024/d1",
        "tree/2024/d1/top": "tree",
        "tree/2024/up": "",
        "tree/share": "one",
        "tree/2024/share_again": "one",
        "one/next": "other",
        "other/back": "one",
        "other/deep/home": "tree/2024",
        "tree/2024/a": "tree/2024/d1/a",
    }
    for name, target in symlinks.items():
        (tmp_path / name).symlink_to(tmp_path / target)

    def list_relative_paths(*paths):
        listing = list_files_recursive(
            spark, [f"{tree}/{path}" for path in paths]
        ).collect()
        return sorted(row.file_path.removeprefix(f"file:{tree}/") for row in listing)

    assert list_relative_paths("") == [
        "2024/a",
        "2024/d1/a",
        "share/b",
        "share/next/deep/c",
    ]
    assert (
        list_relative_paths("latest") == list_relative_paths("lat*/a") == ["latest/a"]
    )
    assert list_relative_paths("latest", "2024/d1") == ["2024/d1/a"]
