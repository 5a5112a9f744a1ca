"""Column expressions against plain Python statements of the same rules, over exhaustive inputs."""

from __future__ import annotations

import itertools
import math
import re

from pyspark.sql import functions as F

from tessera.functions import grid, numbers

PLAIN = re.compile(r"-?([0-9]+\.?[0-9]*|\.[0-9]+)")


def test_plain_decimal_reader_accepts_exactly_the_grammar(spark):
    texts = ["".join(p) for n in range(0, 6) for p in itertools.product("01.-", repeat=n)]
    df = spark.createDataFrame([(t,) for t in texts], "t STRING")
    got = {r["t"]: r["v"] for r in df.select("t", numbers.read_plain_decimal(F.col("t")).alias("v")).collect()}
    for t in texts:
        expected = float(t) if PLAIN.fullmatch(t) else None
        assert got[t] == expected, t


def test_request_reader(spark):
    # Made-up request parameters as clients send them.
    cases = {" 44.5 ": 44.5, "\t-1.25": -1.25, "+3": 3.0, "1e2": 100.0, "2.5E-1": 0.25, ".5": 0.5,
             "undefined": None, "NaN": None, "": None, None: None, "1,5": None, "Infinity": None, "0x10": None}
    df = spark.createDataFrame([(k,) for k in cases], "t STRING")
    got = {r["t"]: r["v"] for r in df.select("t", numbers.read_request_number(F.col("t")).alias("v")).collect()}
    assert got == cases


def test_int_prefix_reader(spark):
    cases = {"120m": 120, " 87": 87, "-32768": -32768, "+5": 5, "": None, "NaN": None, "null": None,
             "m12": None, "-": None, None: None, "007": 7}
    df = spark.createDataFrame([(k,) for k in cases], "t STRING")
    got = {r["t"]: r["v"] for r in df.select("t", numbers.read_int_prefix(F.col("t")).alias("v")).collect()}
    assert got == cases


def test_snap_matches_exact_rounding_of_the_double_product(spark):
    # The pixel is the double product rounded (ties up); check around every half pixel of a range.
    coords = []
    for k in range(-3000, 3000):
        base = (k + 0.5) / 10000
        coords += [base, math.nextafter(base, math.inf), math.nextafter(base, -math.inf), k / 10000]
    df = spark.createDataFrame([(c,) for c in coords], "c DOUBLE")
    got = df.select("c", grid.snap_pixel(F.col("c")).alias("p")).collect()
    for r in got:
        v = r["c"] * 10000.0
        fl = math.floor(v)
        assert r["p"] == fl + (1 if v - fl >= 0.5 else 0)


def test_tile_origin_and_offset(spark):
    pixels = [432982, -12085, 249, -249, 250, -250, -251, 0, 1, -1]
    df = spark.createDataFrame([(p,) for p in pixels], "p INT")
    got = df.select("p", grid.tile_origin(F.col("p")).alias("o"), grid.tile_offset(F.col("p")).alias("f"),
                    grid.whole_degrees(F.col("p")).alias("d")).collect()
    for r in got:
        p = r["p"]
        origin = int(p / 250) * 250
        assert (r["o"], r["f"], r["d"]) == (origin, abs(p - origin), int(p / 10000))


def test_degree_text_is_shortest_round_trip(spark):
    origins = [i * 250 for i in range(-7200, 7201)]
    df = spark.createDataFrame([(o,) for o in origins], "o INT")
    got = {r["o"]: r["t"] for r in df.select("o", grid.degree_text(F.col("o")).alias("t")).collect()}
    for o in origins:
        assert got[o] == repr(o / 10000), o
