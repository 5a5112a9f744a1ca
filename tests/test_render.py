"""Colours, dense rasters and PNG images."""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from conftest import tables_dir
from tessera.plans import serving, views


def decode_png(data: bytes) -> np.ndarray:
    """Decode an 8-bit RGBA PNG without filtering into an (h, w, 4) array, checking chunk CRCs."""
    assert data[:8] == b"\x89PNG\r\n\x1a\n"
    pos, idat, size = 8, b"", None
    while pos < len(data):
        (length,) = struct.unpack(">I", data[pos:pos + 4])
        kind = data[pos + 4:pos + 8]
        body = data[pos + 8:pos + 8 + length]
        (crc,) = struct.unpack(">I", data[pos + 8 + length:pos + 12 + length])
        assert crc == zlib.crc32(kind + body) & 0xFFFFFFFF
        if kind == b"IHDR":
            w, h, depth, colour, _, _, _ = struct.unpack(">IIBBBBB", body)
            assert (depth, colour) == (8, 6)
            size = (h, w)
        elif kind == b"IDAT":
            idat += body
        pos += 12 + length
    h, w = size
    raw = np.frombuffer(zlib.decompress(idat), dtype=np.uint8).reshape(h, 1 + 4 * w)
    assert (raw[:, 0] == 0).all()
    return raw[:, 1:].reshape(h, w, 4)


def test_images_equal_raster(spark):
    folder = tables_dir("sf0.001")
    images = {(r["tile_lat"], r["tile_lng"]): decode_png(r["png"]) for r in serving.tile_images(spark, folder).collect()}
    raster = serving.raster_layout(spark, folder)
    weight = (F.col("y") * 250 + F.col("x") + 1).cast("long")
    sums = raster.groupBy("tile_lat", "tile_lng").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.sum(weight * F.col(c)).alias(c) for c in "rgba"]).collect()
    assert len(sums) == len(images) > 0
    w = (np.arange(62500).reshape(250, 250) + 1).astype(np.int64)
    for row in sums:
        img = images[(row["tile_lat"], row["tile_lng"])].astype(np.int64)
        assert row["n"] == 62500
        for i, c in enumerate("rgba"):
            assert int((w * img[:, :, i]).sum()) == row[c]


def test_viewport_images_match_found(spark):
    folder = tables_dir("sf0.001")
    rows = views.render_viewports(spark, folder).collect()
    tiles = {(r["tile_lat"], r["tile_lng"]): r["png"] for r in serving.tile_images(spark, folder).collect()}
    assert rows
    for r in rows:
        if r["found"]:
            assert (decode_png(r["png"]) == decode_png(tiles[(r["tile_lat"], r["tile_lng"])])).all()
        else:
            assert (decode_png(r["png"]).reshape(-1, 4) == np.array([4, 139, 154, 255])).all()


def _dense_sums(rows):
    return sorted(tuple(r) for r in rows)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_densify_and_raster_match_sql_by_tile(spark, scale):
    from conftest import duck
    from tessera.plans import sql
    folder = tables_dir(scale)
    dense = serving.densify_tiles(spark, folder)
    got = dense.groupBy("tile_lat", "tile_lng").agg(
        F.count(F.lit(1)), F.count("elev"), F.sum("elev"),
        F.sum(F.col("elev").cast("long") * (F.col("off_lat") * 250 + F.col("off_lng") + 1))).collect()
    con = duck(folder)
    expected = con.execute(f"""SELECT tile_lat, tile_lng, count(*), count(elev), sum(elev),
        sum(CAST(elev AS BIGINT) * (off_lat * 250 + off_lng + 1)) FROM ({sql.DENSIFY_TILES}) GROUP BY ALL""").fetchall()
    assert _dense_sums(got) == _dense_sums(expected)
    raster = serving.raster_layout(spark, folder)
    got = raster.groupBy("tile_lat", "tile_lng").agg(
        *[F.sum(F.col(c).cast("long") * (F.col("byte_pos") + 1)) for c in "rgba"]).collect()
    expected = con.execute(f"""SELECT tile_lat, tile_lng, sum(r * (byte_pos + 1)), sum(g * (byte_pos + 1)),
        sum(b * (byte_pos + 1)), sum(a * (byte_pos + 1)) FROM ({sql.RASTER_LAYOUT}) GROUP BY ALL""").fetchall()
    assert _dense_sums(got) == _dense_sums(expected)
