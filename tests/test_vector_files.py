"""Test that generated shapefiles and geodatabases round-trip exactly, regardless of chunking."""

import struct
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from terralap import layer
from terralap.session import create_local_dataframe
from terralap.sources.tables import ParquetTables
from terralap.sources.vector_files import (
    VectorPath,
    VectorScan,
    list_files,
    identify_source_files,
)
from tests.support import gis_files as gis
from tests.support import plain_geometry as geo
from tests.support import small_map
from tests.support.compare import (
    ShapeMatcher,
    assert_same_rows,
    get_physical_plan,
    collect_rows,
)
from tests.support.shapes import line, path

X = small_map.WEST + 1900
Y = small_map.SOUTH + 100
FRAME = 2, 1, 49_900.0, ShapeMatcher(area=49_900.0, bounds=(X, Y, X + 200, Y + 600))
NO_SHAPE = (None,) * 4


def files_table(spark, files):
    return create_local_dataframe(
        spark, files.items(), "file_path string, file_bytes binary"
    )


@pytest.mark.parametrize(
    "bad", ["a.shp.xml", "old.gdb.txt", "a.shp_old/b", "data.gdb", "a.json"]
)
def test_rejects_unsupported_paths(bad):
    with pytest.raises(ValueError, match="neither"):
        VectorPath.parse(bad)


@pytest.mark.parametrize(
    ("chunk", "inline_bytes"), [(5000, 10**7), (97, 10**7), (97, 0)]
)
def test_records_are_independent_of_chunking(spark, tmp_path, chunk, inline_bytes):
    record_numbers = range(1, 1301)
    records = [
        ([[(n, -n), (0.5, n)]], [f"n{n}"]) if n % 9 else gis.DELETED
        for n in record_numbers
    ]
    fields = [("Shape", gis.SHAPE), ("NAME", gis.TEXT)]
    files = gis.shapefile("paths", gis.LINE, [("NAME", "C", 8, 0)], records)
    files |= gis.geodatabase("all.gdb", [("paths", gis.LINE, fields, records)])
    gis.save(tmp_path / "a b+c%20é", files)
    files_df = list_files(spark, str(tmp_path), max_inline_bytes=inline_bytes)
    scan = VectorScan.of(files_df, records_per_chunk=chunk)
    assert scan.chunks.count() == 2 * -(-1300 // chunk)
    assert_same_rows(
        scan.to_layer().select("_record_number", "name", "geometry"),
        [
            (n, f"n{n}", geo.parse(line((n, -n), (0.5, n))).wkb)
            for n in record_numbers
            if n % 9
        ]
        * 2,
    )


def test_schema_merge_matches_fields_by_name_and_widens_types(spark):
    points = [[(1, 2), (3, 4)]]
    fields_a = [
        ("SIZE", "N", 4, 0),
        ("CODE", "N", 4, 0),
        ("GEOMETRY", "C", 1, 0),
        ("a.b", "L", 1, 0),
    ]
    fields_b = [("Code", "C", 4, 0), ("size", "N", 6, 2)]
    files = gis.shapefile(
        "a/sites", gis.MULTIPOINT, fields_a, [(points, ["1", "7", "g", "T"])]
    )
    files |= gis.shapefile(
        "b/sites", gis.MULTIPOINT, fields_b, [(points, ["x", "2.50"])]
    )
    geometry_only_layer = (
        "sites",
        gis.MULTIPOINT,
        [("Shape", gis.SHAPE)],
        [(points, [])],
    )
    files |= gis.geodatabase("c.gdb", [geometry_only_layer])
    sites = layer.drop_helper_columns(
        VectorScan.of(files_table(spark, files)).to_layer()
    )
    assert sites.columns == ["size", "code", "field_geometry", "a.b", "geometry"]
    wkb = geo.parse("MULTIPOINT (1 2, 3 4)").wkb
    assert_same_rows(
        sites,
        [(1.0, "7", "g", True, wkb), (2.5, "x", None, None, wkb), (*NO_SHAPE, wkb)],
    )


def test_tolerates_invalid_booleans_unknown_code_pages_and_mixed_epsg_codes(
    spark, caplog
):
    fields = [("OPEN", "L", 1, 0), ("NAME", "C", 4, 0)]
    records = [([[(1, 2)]], [flag, "é"]) for flag in "tYfN10?"]
    files = gis.shapefile("a/gates", gis.POINT, fields, records, "System")
    files |= gis.shapefile(
        "b/gates", gis.POINT, fields, [], crs=gis.CRS.replace("3005", "26910")
    )
    scan = VectorScan.of(files_table(spark, files))
    scan.warn_of_damage()
    assert [row.status for row in scan.sources.collect()] == ["sound"] * 2
    booleans = True, True, False, False, None, None, None
    assert_same_rows(
        layer.attributes(scan.to_layer()), [(value, "é") for value in booleans]
    )
    assert "'System'" in caplog.text and "[3005, 26910]" in caplog.text


def test_source_files_are_identified_by_path_suffix_only(spark):
    expected = [
        ("a.shp", "a", None, "shp"),
        ("d/é\n🌲.DBF", "d/é\n🌲", None, "dbf"),
        ("d/..prj", "d/.", None, "prj"),
        ("x.gdb/a00000001.cpg", "x.gdb/a00000001", None, "cpg"),
        (".gdb/a00000001.gdbtable", ".gdb", 1, "gdbtable"),
        ("x.gdb/é.GDB/A000000fF.GDBTABLX", "x.gdb/é.GDB", 255, "gdbtablx"),
    ]
    ignored_paths = ["", "shp", ".shp", "d/.shp", "a.shp\n", "a.shp.xml", "a.shp/notes"]
    ignored_paths += [
        "x/a00000001.gdbtable",
        "x.gdb/a0000001.gdbtable",
        "x.gdb/a0000000g.gdbtable",
    ]
    ignored_paths += ["x.gdb/old/a00000001.gdbtable", "x.gdb/a00000001.gdbtable\n"]
    files_df = files_table(
        spark, dict.fromkeys([*ignored_paths, *[row[0] for row in expected]], b"")
    )
    identified_df = identify_source_files(files_df.drop("file_bytes").repartition(2))
    assert_same_rows(identified_df, expected)
    assert "regexp_extract" not in get_physical_plan(identified_df)


def test_large_file_reads_use_hadoop_filesystem_and_propagate_io_errors(
    spark, tmp_path
):
    gis.save(tmp_path, small_map.deliveries())
    session = spark.newSession()
    session.conf.set("fs.viewfs.mounttable.remote.link./in", tmp_path.as_uri())
    inline_scan, file_scan = (
        VectorScan.of(
            list_files(session, "viewfs://remote/in/d?", max_inline_bytes=limit)
        )
        for limit in (10**7, 0)
    )
    expected = collect_rows(inline_scan.to_layer().drop(layer.BBOX))
    assert len(expected) == 11
    assert_same_rows(file_scan.to_layer().drop(layer.BBOX), expected)
    assert_same_rows(
        file_scan.damaged_sources, collect_rows(inline_scan.damaged_sources)
    )
    (tmp_path / "d1/trails.shp").write_bytes(b"")
    with pytest.raises(Exception, match="EOFException"):
        file_scan.to_layer().collect()


def test_decoded_records_are_consistent_with_file_headers(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    scan = VectorScan.of(ParquetTables(spark, data_dir).table("vector_files"))
    stats_df = (
        scan.records()
        .groupBy("source", "layer_name")
        .agg(
            F.count("*").alias("records"),
            F.count_if(F.col(layer.PROBLEM) == "unreadable").alias("unreadable"),
            F.expr(
                "array(min(_bbox.xmin), min(_bbox.ymin), max(_bbox.xmax), max(_bbox.ymax)) box"
            ),
        )
    )
    rows = stats_df.join(scan.sound_sources, ["source", "layer_name"]).collect()
    file_rows = collect_rows(pq.read_table(f"{data_dir}/vector_files.parquet"))
    files = {name: content for name, _, content in file_rows}
    assert len(rows) > 500 and not any(row.unreadable for row in rows)
    for row in rows:
        if row.format == "geodatabase":
            assert row.records == row.row_count
        elif None not in row.box:
            xmin, ymin, xmax, ymax = struct.unpack_from("<4d", files[row.source], 36)
            assert xmin <= row.box[0] <= row.box[2] <= xmax
            assert ymin <= row.box[1] <= row.box[3] <= ymax
