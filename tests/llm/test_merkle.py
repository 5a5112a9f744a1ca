"""Hash trees compared with a plain version that hashes lists level by level."""

from __future__ import annotations

import zlib
from hashlib import sha256

from tessera.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, seen string, member int"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf_of(values) -> str:
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes: list[str], at: int) -> tuple[str, list[tuple[str, str]]]:
    """The top of a tree and what lies before and after node ``at`` in its run on every level."""
    beside = []
    while len(nodes) > 1:
        first = at - at % 3
        beside.append(("".join(nodes[first:at]), "".join(nodes[at + 1:first + 3])))
        nodes, at = [digest("".join(nodes[i:i + 3])) for i in range(0, len(nodes), 3)], at // 3
    return nodes[0], beside


def plain_manifest(rows: list[tuple]) -> dict[int, tuple]:
    groups = {}
    for row in sorted(rows):
        groups.setdefault(row[1], []).append(row)
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    leaves = {s: [leaf_of(r[:5]) for r in groups[s]] for s in order}
    tops = [climb(leaves[s], 0)[0] for s in order]
    found = {}
    for nth, source in enumerate(order):
        root, above = climb(tops, nth)
        for at, row in enumerate(groups[source]):
            beside = climb(leaves[source], at)[1] + above
            text = row[4]
            if text is not None and zlib.crc32(str(row[0]).encode()) % 2 == 0:
                text = text.replace("\n", "")
            node = leaf_of([*row[:4], text])
            for before, after in beside:
                node = digest(before + node + after)
            found[row[0]] = (leaves[source][at], tops[nth], root, digest("".join(b + a for b, a in beside)), node, node == root)
    return found


def test_manifest_equals_hashing_lists(spark, tmp_path):
    # Made-up rows: one large source, small ones of 1 to 4 rows, a null one, and texts with line breaks.
    rows = [(i * 7 - 50, "large", "en", i, f"line {i}\nnext") for i in range(2300)]
    rows += [(100_000 + 10 * n + i, f"s{n}é", None, None, [None, "", "a\r\nb", "x"][i]) for n in range(1, 5) for i in range(n)]
    rows += [(200_000 + i, None, "de", 1, "ä\n") for i in range(5)]
    spark.createDataFrame([(*r, "own", 3) for r in rows], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    result = merkle.document_manifest(spark, str(tmp_path))
    assert result.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    found = {r[0]: tuple(r[1:]) for r in result.collect()}
    expected = plain_manifest(rows)
    assert found == expected
    assert {v[-1] for v in expected.values()} == {True, False}


def test_single_row_and_no_rows(spark, tmp_path):
    for name, rows in (("one", [(1, "a", "en", 1, "x")]), ("none", [])):
        spark.createDataFrame([(*r, "own", 3) for r in rows], SCHEMA).write.parquet(str(tmp_path / name / "documents.parquet"))
        found = {r[0]: tuple(r[1:]) for r in merkle.document_manifest(spark, str(tmp_path / name)).collect()}
        assert found == plain_manifest(rows)
