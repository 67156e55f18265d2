"""Tests for column pruning, bounding box filtering and vectorized decoding in vector scans."""

import struct
import sys
import uuid
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as some

from terralap import layer, read_vector
from terralap.sources import file_tasks, geodatabase
from terralap.sources.file_parts import FileParts
from terralap.sources.geodatabase import GeodatabaseTable
from terralap.sources.shapefile import Shapefile
from terralap.sources.spans import Spans
from terralap.sources.vector_files import VectorScan, list_files
from tests.support import gis_files as gis
from tests.support.compare import assert_same_rows, get_physical_plan

NAMES = ["NAME", *(f"NOTE_{number}" for number in range(5))]
# Bounding box that touches squares 10 and 12 and partially overlaps square 11.
BOX = (1050.0, 20.0, 1200.0, 30.0)


def make_square_records(count, y=0):
    squares = [gis.clockwise_ring(100 * n, y, 50) for n in range(count)]
    return [
        ([square], [f"{n}é{name}" for name in NAMES])
        for n, square in enumerate(squares)
    ]


def shapefile(stem, records):
    return gis.shapefile(
        stem, gis.POLYGON, [(name, "C", 254, 0) for name in NAMES], records
    )


def make_geodatabase(folder, records):
    fields = [(name, gis.TEXT) for name in NAMES] + [("Shape", gis.SHAPE)]
    return gis.geodatabase(folder, [("stands", gis.POLYGON, fields, records)])


def opened(decoder, count):
    records = make_square_records(count)
    files = (
        shapefile("a", records)
        if decoder is Shapefile
        else make_geodatabase("a.gdb", records)
    )
    loaded_files = [
        FileParts(p, len(b), False, [{"start": 0, "content": b}])
        for p, b in files.items()
    ]
    return decoder({file.path.rpartition(".")[2]: file for file in loaded_files})


@pytest.mark.parametrize("decoder", [Shapefile, GeodatabaseTable])
def test_decodes_only_selected_fields_of_records_in_bbox(decoder, monkeypatch):
    source, decode_calls = opened(decoder, 500), []
    for name in ("texts", "binaries"):

        def decode_spy(spans, *args, name=name, original=getattr(Spans, name)):
            decode_calls.append((name, len(spans.starts)))
            return original(spans, *args)

        monkeypatch.setattr(Spans, name, decode_spy)
    record_numbers, raw_records = source.stored(source.pick(np.arange(500), BOX))
    row_indices, (notes,), _ = source.layout.decode(raw_records, [3], BOX)
    assert record_numbers[row_indices].tolist() == [11, 12, 13]
    assert notes.to_pylist() == ["10éNOTE_2", "11éNOTE_2", "12éNOTE_2"]
    assert decode_calls == [("texts", 3), ("binaries", 3)]


@pytest.mark.parametrize("decoder", [Shapefile, GeodatabaseTable])
def test_decoding_is_vectorized(decoder):
    def count_trace_events(record_count):
        source = opened(decoder, record_count)
        indices = np.arange(record_count)
        events = []

        def trace(frame, event, arg):
            events.append(event)
            return trace

        previous_trace = sys.gettrace()
        sys.settrace(trace)
        try:
            source.ranges(indices)
            source.layout.decode(
                source.stored(indices)[1], range(len(NAMES)), (0, 0, 1e9, 1e9)
            )
        finally:
            sys.settrace(previous_trace)
        return len(events)

    count_trace_events(20)
    assert count_trace_events(2000) < 1.1 * count_trace_events(20)


@given(
    some.lists(
        some.none() | some.binary(max_size=5) | some.text(max_size=3).map(str.encode)
    ),
    some.sampled_from(["utf-8", "cp1252", "cp932"]),
)
def test_batch_text_decoding_matches_per_value_decoding(values, encoding):
    sizes = np.array([len(value or b"") for value in values], np.int64)
    data = np.frombuffer(b"".join(value or b"" for value in values), np.uint8)
    not_null = np.array([value is not None for value in values], bool)
    reversed_spans = Spans(data, sizes.cumsum() - sizes, sizes).of(
        np.arange(len(values))[::-1]
    )
    expected = [
        None if value is None else value.decode(encoding, "replace") for value in values
    ]
    assert reversed_spans.texts(not_null[::-1], encoding).to_pylist() == expected[::-1]


def test_decodes_guids_and_returns_null_for_invalid_timestamps():
    def decode_column(type_code, data, width):
        starts = np.arange(0, len(data), width)
        values = Spans(
            np.frombuffer(data, np.uint8), starts, np.full(len(starts), width)
        )
        return geodatabase._decode_column(
            type_code, values, np.ones(len(starts), bool)
        ).to_pylist()

    guid = uuid.UUID(bytes=bytes(range(160, 176)))
    assert decode_column(10, guid.bytes_le, 16) == [f"{{{guid}}}".upper()]
    noon, *invalid = decode_column(
        gis.DATETIME, struct.pack("<3d", 2.5, 1e300, float("nan")), 8
    )
    assert (str(noon), invalid) == ("1900-01-01 12:00:00", [None, None])


def test_bbox_filter_fetches_small_fraction_of_large_file(spark, tmp_path):
    gis.save(tmp_path, shapefile("near/stands", make_square_records(3000)))
    gis.save(tmp_path, make_geodatabase("far.gdb", make_square_records(3000, y=9000)))
    scan = VectorScan.of(list_files(spark, str(tmp_path), max_inline_bytes=0), box=BOX)
    parts = scan.chunks.selectExpr("format", "inline(flatten(files.parts))")
    ((file_format, size),) = parts.groupBy("format").sum("size").collect()
    assert (
        file_format == "shapefile"
        and size < (tmp_path / "near/stands.dbf").stat().st_size / 100
    )
    stands = scan.to_layer(types=scan.field_types(["Note_1"]))
    assert_same_rows(layer.attributes(stands), [(f"{n}éNOTE_1",) for n in (10, 11, 12)])
    # The decoder outputs one column per file format for the selected field.
    assert "string_2" in get_physical_plan(
        stands
    ) and "string_3" not in get_physical_plan(stands)


def test_column_pruning_reduces_bytes_sent_to_decoder(spark, tmp_path):
    records = make_square_records(3000)
    records[2500] = gis.DELETED
    gis.save(tmp_path, shapefile("stands", records))
    scan = VectorScan.of(list_files(spark, str(tmp_path)), fields=["NOTE_3", "name"])
    (size,) = (
        scan.chunks.selectExpr("inline(flatten(files.parts))")
        .groupBy()
        .sum("size")
        .first()
    )
    assert size < (tmp_path / "stands.dbf").stat().st_size / 2
    expected = [(f"{n}éNAME", f"{n}éNOTE_3") for n in range(3000) if n != 2500]
    assert_same_rows(layer.attributes(scan.to_layer()), expected)


def test_refetching_few_chunks_uses_single_partition(spark, tmp_path, settings):
    gis.save(tmp_path, shapefile("stands", make_square_records(3000)))
    files = list_files(spark, str(tmp_path), max_inline_bytes=0)
    settings("spark.sql.shuffle.partitions", "12")
    with patch.object(file_tasks, "_fetched", wraps=file_tasks._fetched) as fetch_spy:
        scan = VectorScan.of(files, file_format="shapefile", box=BOX)
    _, *refetches = fetch_spy.call_args_list
    assert {call.args[0].rdd.getNumPartitions() for call in refetches} == {1}
    assert_same_rows(scan.to_layer().select("_record_number"), [(11,), (12,), (13,)])


def test_bbox_filter_keeps_matching_records_when_bounds_are_missing(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(gis, "bounds", lambda vertices: (0, 0, 0, 0))
    records = make_square_records(20)
    gis.save(
        tmp_path, shapefile("stands", records) | make_geodatabase("a.gdb", records)
    )
    for path in ("stands.shp", "a.gdb/stands"):
        stands = read_vector(spark, f"{tmp_path}/{path}", fields=[], box=BOX)
        assert layer.visible_columns(stands) == ["geometry"]
        assert_same_rows(stands.select("_record_number"), [(11,), (12,), (13,)])
