"""Reading street features from GeoPackage files, optionally inside ZIP archives.

A GeoPackage is an SQLite database. Each file is read by one executor task: the bytes arrive
through `binaryFile` and go to a temporary file of the task, which the standard-library `sqlite3`
reads page by page, and features stream out as bounded Arrow batches with their geometry converted
to WKT. A geometry that fails to convert keeps its row with NULL geometry and an `_error`.
Parallelism beyond one task per file comes from repartitioning the features.
"""

from __future__ import annotations

import shutil
import sqlite3
import tempfile
import zipfile
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..functions.geometry import GeometryError, gpkg_to_wkt

FEATURE_BATCH_ROWS = 10_000


def _copy_gpkg(path: str, content: BinaryIO, target: BinaryIO) -> None:
    """Copy the GeoPackage that a file is or holds to `target`, a piece at a time."""
    if path.lower().endswith(".gpkg"):
        shutil.copyfileobj(content, target)
    else:
        with zipfile.ZipFile(content) as zf:
            names = [n for n in zf.namelist() if n.lower().endswith(".gpkg")]
            if not names:
                raise FileNotFoundError(f"no GeoPackage in archive {path}")
            with zf.open(names[0]) as member:
                shutil.copyfileobj(member, target)
    target.flush()


def _feature_table(con: sqlite3.Connection, layer: str | None) -> tuple[str, str]:
    rows = con.execute(
        "SELECT c.table_name, g.column_name FROM gpkg_contents c "
        "JOIN gpkg_geometry_columns g ON g.table_name = c.table_name "
        "WHERE c.data_type = 'features' ORDER BY c.table_name"
    ).fetchall()
    if layer is not None:
        rows = [r for r in rows if r[0] == layer]
    if not rows:
        raise ValueError("GeoPackage has no feature table" + (f" named {layer}" if layer else ""))
    return rows[0]


def _file_features(path: str, local: str, names: list[str], layer: str | None) -> Iterator[pa.RecordBatch]:
    con = sqlite3.connect(f"file:{quote(local)}?immutable=1", uri=True)
    try:
        table, geom_col = _feature_table(con, layer)
        cols = ", ".join(f'"{n}"' for n in names)
        cur = con.execute(f'SELECT {cols}, "{geom_col}" FROM "{table}" ORDER BY rowid')
        while True:
            rows = cur.fetchmany(FEATURE_BATCH_ROWS)
            if not rows:
                break
            out = {n: [] for n in names}
            out["geometry"], out["_error"], out["path"] = [], [], [path] * len(rows)
            for r in rows:
                for n, v in zip(names, r[:-1]):
                    out[n].append(v)
                try:
                    out["geometry"].append(gpkg_to_wkt(r[-1]))
                    out["_error"].append(None)
                except (GeometryError, IndexError) as exc:
                    out["geometry"].append(None)
                    out["_error"].append(f"geometry conversion failed: {exc}")
            yield pa.RecordBatch.from_pydict(out)
    finally:
        con.close()


def _features(attributes: list[T.StructField], layer: str | None):
    names = [f.name for f in attributes]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                with (tempfile.NamedTemporaryFile(suffix=".gpkg") as local, pa.BufferReader(content.as_buffer()) as file):
                    _copy_gpkg(path, file, local)
                    yield from _file_features(path, local.name, names, layer)
    return run


def read_geopackage(spark: SparkSession, paths: str | list[str], attributes: T.StructType,
                    layer: str | None = None) -> DataFrame:
    """Features of the first feature table (or `layer`) of each GeoPackage (or ZIP holding one).

    Output: the `attributes` columns (by name), `geometry` as WKT, `_error` (NULL when the
    geometry converted) and the file's `path`. A missing GeoPackage or feature table fails the load.
    """
    files = spark.read.format("binaryFile").load(paths)
    fields = [f for f in attributes.fields if f.name != "geometry"]
    out_schema = T.StructType(fields + [T.StructField("geometry", T.StringType()), T.StructField("_error", T.StringType()), T.StructField("path", T.StringType())])
    feats = files.select("path", "content").mapInArrow(_features(fields, layer), out_schema)
    return feats.hint("rebalance")


def geometry_to_wkt(df: DataFrame, col: str = "geometry", error_col: str = "_error") -> DataFrame:
    """Replace a binary GeoPackage geometry column by its WKT text, in Arrow batches on executors.

    A geometry that fails to convert keeps its row with NULL geometry and a message in
    `error_col`; NULL stays NULL without an error.
    """
    fields = []
    for f in df.schema.fields:
        fields.append(T.StructField(f.name, T.StringType()) if f.name == col else f)
    out_schema = T.StructType(fields + [T.StructField(error_col, T.StringType())])
    names = df.columns

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, errors = [], []
            for blob in batch.column(col).to_pylist():
                try:
                    texts.append(gpkg_to_wkt(blob))
                    errors.append(None)
                except (GeometryError, IndexError) as exc:
                    texts.append(None)
                    errors.append(f"geometry conversion failed: {exc}")
            arrays = [pa.array(texts, pa.string()) if n == col else batch.column(n) for n in names]
            yield pa.RecordBatch.from_arrays(arrays + [pa.array(errors, pa.string())], names=names + [error_col])

    return df.mapInArrow(convert, out_schema)
