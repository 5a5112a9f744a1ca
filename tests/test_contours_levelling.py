"""Contour lines and height offsets between files, compared with plain versions."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from conftest import tables_dir
from tessera.operators import contours, levelling
from tessera.plans import profiling, storage, tiling

HEIGHTS = "lat_idx INT, lng_idx INT, elev INT"
SAMPLES = "source STRING, lat_px INT, lng_px INT, elevation DOUBLE"


def plain_lines(heights: dict) -> list[tuple]:
    """(level, closed, points), each crossing linked triangle by triangle and followed one by one."""
    links = defaultdict(list)
    for i, j in heights:
        for middle in ((i + 1, j), (i, j + 1)):
            corners = [(i, j), middle, (i + 1, j + 1)]
            if not {(i + 1, j), (i, j + 1), (i + 1, j + 1)} <= heights.keys():
                continue
            for level in range(-500, 9001, 100):
                crossed = [(level, *sorted(side)) for side in ((corners[0], corners[1]), (corners[1], corners[2]), (corners[0], corners[2]))
                           if (heights[side[0]] >= level) != (heights[side[1]] >= level)]
                if crossed:
                    links[crossed[0]].append(crossed[1])
                    links[crossed[1]].append(crossed[0])
    lines, seen = [], set()
    for start in sorted(links, key=lambda crossing: len(links[crossing])):
        line = []
        while start is not None and start not in seen:
            seen.add(start)
            line.append(start)
            start = next((other for other in links[start] if other not in seen), None)
        if line:
            points = [tuple((a + (b - a) * (level - heights[p]) / (heights[q] - heights[p])) / 1200 for a, b in zip(p, q)) for level, p, q in line]
            lines.append((line[0][0], len(links[line[0]]) == 2, points))
    return lines


def comparable(lines) -> list[tuple]:
    """Lines in an order and direction that do not depend on where they were started."""
    found = []
    for level, closed, points in lines:
        points = [(round(lat, 9) + 0.0, round(lng, 9) + 0.0) for lat, lng in points]
        turns = [points[i:] + points[:i] for i, p in enumerate(points) if p == min(points)] if closed else [points]
        found.append((level, closed, min(min(turn, turn[:1] + turn[:0:-1] if closed else turn[::-1]) for turn in turns)))
    return sorted(found)


def shown(df) -> list[tuple]:
    rows = df.collect()
    assert all(r["n_points"] == len(r["points"]) for r in rows)
    return [(r["level"], r["closed"], [tuple(p) for p in r["points"]]) for r in rows]


def test_contours_of_the_export_lines(spark):
    folder = tables_dir("odd")
    heights = {(i, j): elev for i, j, elev in tiling.grid_heights(spark, folder).collect()}
    expected = comparable(plain_lines(heights))
    assert expected and comparable(shown(storage.contour_lines(spark, folder))) == expected


def test_contours_across_blocks(spark):
    # Made-up heights: rough terrain with holes around the corner of four blocks, and one large cone over it elsewhere.
    random = np.random.default_rng(3)
    rough = {(i, j): int(random.integers(-300, 500)) for i in range(-14, 15) for j in range(-14, 15) if random.uniform() < 0.96}
    cone = {(480 + i, j): 1000 - 30 * max(abs(i), abs(j)) for i in range(-25, 26) for j in range(-25, 26)}
    heights = rough | cone
    lines = shown(contours.contour_lines(spark.createDataFrame([(*at, elev) for at, elev in heights.items()], HEIGHTS)))
    assert comparable(lines) == comparable(plain_lines(heights))
    assert sum(closed and max(lat for lat, _ in points) > 0.39 for _, closed, points in lines) == 8
    assert contours.contour_lines(spark.createDataFrame([(0, 0, 5)], HEIGHTS)).count() == 0


def plain_offsets(rows) -> dict:
    """Offsets by a dense solution over every pair of sources and pixel."""
    highest = defaultdict(dict)
    for source, lat, lng, elev in rows:
        highest[lat, lng][source] = max(elev, highest[lat, lng].get(source, elev))
    names = sorted({row[0] for row in rows})
    group, equations, right = {s: s for s in names}, [], []
    for seen in highest.values():
        for s in seen:
            for t in seen:
                if s < t:
                    equations.append([(n == s) - (n == t) for n in names])
                    right.append(seen[s] - seen[t])
                    least, other = sorted((group[s], group[t]))
                    group = {n: least if g == other else g for n, g in group.items()}
    for g in set(group.values()):
        equations.append([int(group[n] == g) for n in names])
        right.append(0)
    solved = np.linalg.lstsq(np.array(equations, float), np.array(right, float), rcond=None)[0]
    return {n: (group[n], pytest.approx(x, abs=1e-3)) for n, x in zip(names, solved)}


def test_offsets_of_the_export_files(spark):
    folder = tables_dir("odd")
    rows = [tuple(r) for r in profiling._valid_samples(spark, folder, keep=["source"]).select("source", "lat_px", "lng_px", "elevation").collect()]
    assert {r[0]: (r[1], r[2]) for r in profiling.level_source_heights(spark, folder).collect()} == plain_offsets(rows)


def test_offsets_along_a_chain_of_files(spark):
    # Made-up files: ten in a row that overlap by two pixels, some of them three deep, a pair apart, and one alone.
    random = np.random.default_rng(5)
    rows = [(f"f{k}", 0, p, float(random.normal(100 + 7 * k, 2))) for k in range(10) for p in range(4 * k, 4 * k + 6 + k % 3)]
    rows += [("a", 9, 9, 10.0), ("B", 9, 9, 4.0), ("B", 9, 9, 3.0), ("alone", 50, 50, 1.0)]
    found = {r[0]: (r[1], r[2]) for r in levelling.level_source_heights(spark.createDataFrame(rows, SAMPLES)).collect()}
    assert found == plain_offsets(rows)
    assert found["a"] == ("B", pytest.approx(3)) and found["alone"] == ("alone", 0)
    assert levelling.level_source_heights(spark.createDataFrame([], SAMPLES)).count() == 0
