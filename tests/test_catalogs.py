"""Test that batch decoding of geodatabase catalogs assigns each table to the right catalog."""

from unittest.mock import patch

from terralap.sources import file_tasks
from terralap.sources.spans import Spans
from tests.support import gis_files as gis


def make_catalog(base, *names, kept_bytes=None):
    layers = [name and (name, gis.POINT, [("Shape", gis.SHAPE)], []) for name in names]
    gdb_contents = gis.geodatabase(base, layers)
    files = []
    for ext in ("gdbtable", "gdbtablx"):
        path = f"{base}/a00000001.{ext}"
        content = gdb_contents[path][:kept_bytes]
        file = {"ending": ext, "path": path, "length": len(content), "in_place": False}
        files.append(
            file | {"parts": [{"start": 0, "content": content}], "cells": None}
        )
    return {"base": base, "table_number": 1, "files": files}


def tables_of(catalogs):
    entries = file_tasks._catalog_entries(iter(catalogs))
    tables = [
        (entry["base"], entry["table_number"], entry.get("layer_name"))
        for entry in entries
    ]
    return sorted(table for table in tables if not str(table[2]).startswith("GDB_"))


def test_catalogs_are_decoded_in_batches():
    catalogs, expected = [], [("cut.gdb", 1, None)]
    for n in range(300):
        catalogs.append(
            make_catalog(f"{n}.gdb", *[gis.DELETED] * (n % 3), f"é{n}", "aoi")
        )
        expected += [(f"{n}.gdb", 3 + n % 3, f"é{n}"), (f"{n}.gdb", 4 + n % 3, "aoi")]
    # Simulate a truncated catalog.
    catalogs.insert(100, make_catalog("cut.gdb", "aoi", kept_bytes=60))
    with patch.object(
        Spans, "texts", autospec=True, side_effect=Spans.texts
    ) as texts_spy:
        assert tables_of(catalogs) == sorted(expected)
    assert texts_spy.call_count == 2


def test_decode_failure_does_not_affect_other_catalogs(monkeypatch):
    # Inject a decoding failure for one catalog.
    def failing_texts(spans, present, original=Spans.texts):
        if b"faulty" in spans.data.tobytes():
            raise ValueError("Not a name")
        return original(spans, present)

    monkeypatch.setattr(Spans, "texts", failing_texts)
    catalogs = [
        make_catalog("a.gdb", "aoi"),
        make_catalog("b.gdb", "faulty"),
        make_catalog("c.gdb", "roads"),
    ]
    assert tables_of(catalogs) == [
        ("a.gdb", 3, "aoi"),
        ("b.gdb", 1, None),
        ("c.gdb", 3, "roads"),
    ]
