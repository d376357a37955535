"""GeoPackage geometry to WKT for the simple-feature types (blobs built by the test)."""

import sqlite3
import struct
import tracemalloc
import zipfile

import pyarrow as pa
import pytest

from kerbwise.functions.geometry import GeometryError, gpkg_to_wkt, wkb_to_wkt
from kerbwise.schemas import STREET_SCHEMA
from kerbwise.sources.geopackage import _features


def _gp(wkb: bytes, envelope: int = 0) -> bytes:
    flags = 1 | (envelope << 1)
    env = struct.pack("<4d", 0, 1, 0, 1) if envelope == 1 else b""
    return b"GP" + bytes([0, flags]) + struct.pack("<i", 27700) + env + wkb


def test_point_polygon_and_z():
    point = struct.pack("<BIdd", 1, 1, 1.5, -2.0)
    assert wkb_to_wkt(point) == "POINT (1.5 -2)"
    ring = [(0, 0), (1, 0), (1, 1), (0, 0)]
    poly = struct.pack("<BII", 1, 3, 1) + struct.pack("<I", len(ring)) + b"".join(struct.pack("<dd", *p) for p in ring)
    assert wkb_to_wkt(poly) == "POLYGON ((0 0, 1 0, 1 1, 0 0))"
    point_z = struct.pack("<BIddd", 1, 1001, 1.0, 2.0, 3.25)
    assert wkb_to_wkt(point_z) == "POINT Z (1 2 3.25)"


def test_big_endian_multipoint_and_envelope():
    member = struct.pack(">BIdd", 0, 1, 3.0, 4.0)
    multi = struct.pack(">BII", 0, 4, 1) + member
    assert gpkg_to_wkt(_gp(multi, envelope=1)) == "MULTIPOINT ((3 4))"


def test_empty_and_bad_blobs():
    empty_line = struct.pack("<BII", 1, 2, 0)
    assert wkb_to_wkt(empty_line) == "LINESTRING EMPTY"
    assert gpkg_to_wkt(None) is None
    with pytest.raises(GeometryError):
        gpkg_to_wkt(b"XX\x00\x01\x00\x00\x00\x00")
    with pytest.raises(GeometryError):
        gpkg_to_wkt(_gp(struct.pack("<BII", 1, 2, 5)))  # five points promised, none present


def test_geopackage_is_not_held_in_memory(tmp_path):
    size = 30_000_000
    con = sqlite3.connect(tmp_path / "a.gpkg")
    con.executescript(
        "CREATE TABLE gpkg_contents (table_name TEXT, data_type TEXT); INSERT INTO gpkg_contents VALUES ('s', 'features');"
        "CREATE TABLE gpkg_geometry_columns (table_name TEXT, column_name TEXT); INSERT INTO gpkg_geometry_columns VALUES ('s', 'geometry');"
        f"CREATE TABLE s (geometry BLOB, usrn INTEGER); INSERT INTO s VALUES (NULL, 7); CREATE TABLE other AS SELECT randomblob({size}) AS b;"
    )
    con.close()
    with zipfile.ZipFile(tmp_path / "a.zip", "w") as zf:
        zf.write(tmp_path / "a.gpkg", "a.gpkg")
    for name in ("a.gpkg", "a.zip"):
        files = pa.RecordBatch.from_pydict({"path": [name], "content": [(tmp_path / name).read_bytes()]})
        tracemalloc.start()
        rows = [row for batch in _features([STREET_SCHEMA["usrn"]], None)(iter([files])) for row in batch.to_pylist()]
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert rows == [{"usrn": 7, "geometry": None, "_error": None, "path": name}]
        assert peak < size / 4
