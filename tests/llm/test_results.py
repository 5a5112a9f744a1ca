"""Whole results over the given tables, compared with plain Python versions of what each column means."""

from __future__ import annotations

import re
from collections import Counter
from hashlib import sha256
from itertools import combinations
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tessera.llm import bpe, huffman, jaccard, lattice, neighbours, packing, secrets, sharding, toxicity
from tessera.llm.tokens import tokenizer_file


def stored(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def ids_of(name: str, documents: list[dict]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return [e.ids for e in tokenizer.encode_batch([d["text"] or "" for d in documents], add_special_tokens=False)]


def checksum(ids: list[int]) -> int:
    return crc32(np.array(ids, "<u4").tobytes())


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def test_token_files(spark, odd):
    documents = stored(odd, "documents")
    rows = huffman.token_files(spark, odd).collect()
    expected = [(d["doc_id"], len(ids) + 1, checksum(ids + [0])) for d, ids in zip(documents, ids_of("byte_bpe_50k.json", documents))]
    assert Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in rows) == Counter(expected)
    rows.sort(key=lambda r: r.start)
    assert [r.start for r in rows] == np.cumsum([0, *(r.n_tokens for r in rows)])[:-1].tolist()
    known = [r.doc_id for r in rows if r.doc_id is not None]
    assert known == sorted(known)


def test_bpe_round_trip(spark, odd):
    documents = stored(odd, "documents")
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    expected = [(d["doc_id"], len(ids), digest(",".join(map(str, ids))), digest(tokenizer.decode(ids, skip_special_tokens=False)))
                for d, ids in zip(documents, ids_of("byte_bpe_50k.json", documents))]
    assert Counter(map(tuple, bpe.bpe_round_trip(spark, odd).collect())) == Counter(expected)


def test_packed_documents(spark, sf0001):
    documents = stored(sf0001, "documents")
    ids = {d["doc_id"]: found + [1] for d, found in zip(documents, ids_of("word_bpe_49k.json", documents))}
    rows = packing.packed_documents(spark, sf0001).collect()
    pieces, sequences = {}, {}
    for r in rows:
        pieces.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append(r)
        assert r.doc_tokens == len(ids[r.doc_id])
        assert r.ids_crc32 == checksum(ids[r.doc_id][r.start:r.start + r.length])
    assert pieces.keys() == ids.keys()
    for found, place, total in [(p, "start", len(ids[doc])) for doc, p in pieces.items()] + [(s, "offset", None) for s in sequences.values()]:
        found.sort(key=lambda r: r[place])
        ends = np.cumsum([0, *(r.length for r in found)]).tolist()
        assert [r[place] for r in found] == ends[:-1]
        assert ends[-1] == total if total else ends[-1] <= 2048


def test_document_secrets(spark, odd):
    # What each kind looks like, and the least length that counts.
    kinds = {"assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
             "access": (r"AKIA[A-Z0-9]+", 0, 20), "hex": (r"[0-9a-f]+", 0, 24)}
    expected = []
    for d in stored(odd, "documents"):
        spans = sorted((m.start(), nth, f"{kind}:{m.start()}:{m.end()}") for nth, (kind, (pattern, group, least)) in enumerate(kinds.items())
                       for m in re.finditer(pattern, d["text"] or "") if len(m.group(group)) >= least)
        counts = Counter(nth for _, nth, _ in spans)
        expected.append((d["doc_id"], counts[0], counts[1], counts[2], digest(",".join(s for *_, s in spans))))
    found = secrets.document_secrets(spark, odd).collect()
    assert Counter(tuple(r)[:5] for r in found) == Counter(expected)
    for r in found:
        base = [s for s in r.spans.split(",") if s.split(":")[0] in kinds]
        assert digest(",".join(base)) == r.base_sha256


def test_document_shards(spark, odd):
    texts = [(d["doc_id"], (d["text"] or "").encode()) for d in stored(odd, "documents")]
    rows = sharding.document_shards(spark, odd).collect()
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in rows) == Counter((i, len(t) + 8, crc32(t)) for i, t in texts)
    shards = {}
    for r in rows:
        assert r.law == "rows" and r.grown_shard is None
        shards.setdefault(r.shard, []).append(r.slot)
    assert sorted(shards) == list(range(24))
    assert all(sorted(slots) == list(range(len(slots))) for slots in shards.values())
    assert max(map(len, shards.values())) - min(map(len, shards.values())) <= 1


def test_similar_documents(spark, sf0001):
    sets = {}
    for d in stored(sf0001, "documents"):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m.group().lower(), d["text"] or ""))
        sets[d["doc_id"]] = {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()
    component = {i: i for i in sets}
    for a, b in combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            low, high = sorted((component[a], component[b]))
            component = {i: low if c == high else c for i, c in component.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.similar_documents(spark, sf0001).collect()}
    assert found == {i: (len(s), component[i]) for i, s in sets.items()}


@pytest.fixture(scope="module")
def cosines(sf0001):
    rows = stored(sf0001, "embeddings")
    x = np.array([r["embedding"] for r in rows], np.float64)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    return np.array([r["vec_id"] for r in rows]), x @ x.T


def test_near_duplicate_vectors(spark, sf0001, cosines):
    ids, scores = cosines
    near = scores >= 0.95
    component = ids.copy()
    for _ in ids:
        component = np.where(near, component[None, :], component[:, None]).min(axis=1)
    found = {tuple(r) for r in lattice.near_duplicate_vectors(spark, sf0001).collect()}
    assert found == {(i, n - 1, c, i == c) for i, n, c in zip(ids.tolist(), near.sum(axis=1).tolist(), component.tolist())}


def test_embedding_neighbours(spark, sf0001, cosines):
    ids, scores = cosines
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in neighbours.embedding_neighbours(spark, sf0001).collect()}
    expected = {}
    for at in np.flatnonzero(ids % 50 == 0):
        others = [i for i in np.lexsort((ids, -scores[at].round(12))) if i != at][:5]
        expected |= {(ids[at], rank): (ids[i], scores[at, i]) for rank, i in enumerate(others, 1)}
    assert found.keys() == expected.keys()
    assert all(found[k][0] == i and abs(found[k][1] - score) < 1e-12 for k, (i, score) in expected.items())


def test_toxicity_scores(spark, odd):
    rows = toxicity.toxicity_scores(spark, odd).collect()
    assert Counter(r.doc_id for r in rows) == Counter(d["doc_id"] for d in stored(odd, "documents"))
    for r in rows:
        assert r.held_out == (r.doc_id is not None and crc32(str(r.doc_id).encode()) % 5 == 0)
        assert 0 <= r.score <= 1 and r.predicted == (r.score >= 0.5)
