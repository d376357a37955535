"""Geometry text conversion: GeoPackage binary geometry to WKT.

A GeoPackage stores each geometry as a small header (magic `GP`, flags, SRS id, optional
envelope) followed by standard WKB. These helpers run inside Arrow batches on executors
(`sources.geopackage`); they handle the OGC simple-feature types with optional Z/M ordinates.
"""

from __future__ import annotations

import struct

_TYPE_NAMES = {
    1: "POINT", 2: "LINESTRING", 3: "POLYGON", 4: "MULTIPOINT", 5: "MULTILINESTRING",
    6: "MULTIPOLYGON", 7: "GEOMETRYCOLLECTION",
}
_ENVELOPE_BYTES = {0: 0, 1: 32, 2: 48, 3: 48, 4: 64}


class GeometryError(ValueError):
    """Raised for bytes that are not a valid GeoPackage geometry."""


def _fmt(v: float) -> str:
    s = repr(float(v))
    return s[:-2] if s.endswith(".0") else s


class _Reader:
    def __init__(self, data: bytes, pos: int):
        self.data, self.pos = data, pos

    def take(self, fmt: str):
        size = struct.calcsize(fmt)
        if self.pos + size > len(self.data):
            raise GeometryError("geometry bytes end early")
        out = struct.unpack_from(fmt, self.data, self.pos)
        self.pos += size
        return out

    def geometry(self) -> tuple[str, str]:
        (order,) = self.take("B")
        if order not in (0, 1):
            raise GeometryError(f"bad WKB byte order {order}")
        e = "<" if order == 1 else ">"
        (code,) = self.take(e + "I")
        has_z = bool(code & 0x80000000)
        has_m = bool(code & 0x40000000)
        if code & 0x20000000:
            self.take(e + "I")  # embedded SRID
        code &= 0x0FFFFFFF
        base, dims = code % 1000, code // 1000
        has_z = has_z or dims in (1, 3)
        has_m = has_m or dims in (2, 3)
        if base not in _TYPE_NAMES:
            raise GeometryError(f"unknown WKB geometry type {code}")
        n_ord = 2 + has_z + has_m
        name = _TYPE_NAMES[base]
        suffix = " ZM" if has_z and has_m else " Z" if has_z else " M" if has_m else ""

        def point() -> str:
            return " ".join(_fmt(v) for v in self.take(e + "d" * n_ord))

        def points() -> str:
            (n,) = self.take(e + "I")
            return "(" + ", ".join(point() for _ in range(n)) + ")"

        def rings() -> str:
            (n,) = self.take(e + "I")
            return "(" + ", ".join(points() for _ in range(n)) + ")"

        if base == 1:
            coords = self.take(e + "d" * n_ord)
            if all(c != c for c in coords):  # NaN coordinates encode an empty point
                return name, f"{name}{suffix} EMPTY"
            return name, f"{name}{suffix} (" + " ".join(_fmt(v) for v in coords) + ")"
        if base == 2:
            body = points()
        elif base == 3:
            body = rings()
        else:
            (n,) = self.take(e + "I")
            parts = [self.geometry()[1] for _ in range(n)]
            if base == 7:
                body = "(" + ", ".join(parts) + ")"
            else:
                # members are written without their type name inside a multi geometry
                body = "(" + ", ".join(p[p.index("("):] if "(" in p else "EMPTY" for p in parts) + ")"
        if body == "()":
            return name, f"{name}{suffix} EMPTY"
        return name, f"{name}{suffix} {body}"


def wkb_to_wkt(data: bytes, offset: int = 0) -> str:
    return _Reader(data, offset).geometry()[1]


def gpkg_to_wkt(blob: bytes | None) -> str | None:
    """WKT of a GeoPackage geometry blob; None for NULL. Raises `GeometryError` on bad bytes."""
    if blob is None:
        return None
    blob = bytes(blob)
    if len(blob) < 8 or blob[:2] != b"GP":
        raise GeometryError("missing GeoPackage geometry header")
    flags = blob[3]
    envelope = (flags >> 1) & 0x07
    if envelope not in _ENVELOPE_BYTES:
        raise GeometryError(f"bad envelope indicator {envelope}")
    start = 8 + _ENVELOPE_BYTES[envelope]
    return wkb_to_wkt(blob, start)
