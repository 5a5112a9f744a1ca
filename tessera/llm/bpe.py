"""Byte-level BPE encoding by backtracking, and decoding by an offset table.

A sequence of tokens is the BPE encoding of its bytes exactly when every two neighbours are: when
merging their joined bytes gives the same two tokens back. So a piece of text is encoded left to
right with the longest token that an Aho-Corasick automaton found at each position, provided the
pair table allows it after the token before; else with the next shorter token, stepping back where
none is left. Positions that led nowhere are remembered, which keeps the time linear. The pair
table is filled as pairs come up.

Special tokens written out in a text are taken as those tokens. Null texts count as empty; rows
with a null or repeated ``doc_id`` are encoded like others, and an empty table gives an empty one.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.batches import kept, runs
from tessera.llm.tokens import ChunkEncoder, tokenizer_file

PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class BacktrackingEncoder(ChunkEncoder):
    """Encodes with the vocabulary and merges of a byte-level BPE tokenizer file."""

    def __init__(self, path: str):
        import ahocorasick
        import regex
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        alphabet = byte_alphabet()
        vocab = spec["model"]["vocab"]
        # Bytes are held as characters 0 to 255, so that the automaton can take them as text.
        self.texts = {i: "".join(chr(alphabet[c]) for c in token) for token, i in vocab.items()}
        self.ids = {text: i for i, text in self.texts.items()}
        merges = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        self.merged = {(vocab[a], vocab[b]): (rank, vocab[a + b]) for rank, (a, b) in enumerate(merges)}
        self.sizes = {i: len(text) for i, text in self.texts.items()}
        self.automaton = ahocorasick.Automaton()
        for text, i in self.ids.items():
            self.automaton.add_word(text, i)
        self.automaton.make_automaton()
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.cut_special = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self.pieces = regex.compile(PIECES)
        self.blank, self.known = " ", {}
        self.inner: dict[str, bytes] = {}
        self.pairs: dict[tuple[int, int], bool] = {}
        self.shorter: dict[int, int] = {}

    def merge(self, text: str) -> list[int]:
        """Plain BPE: repeat the earliest merge until none applies. Used on one or two tokens only."""
        ids = [self.ids[c] for c in text]
        while len(ids) > 1:
            found = min(((*self.merged[pair], i) for i, pair in enumerate(zip(ids, ids[1:])) if pair in self.merged),
                        default=None)
            if found is None:
                break
            ids[found[2]:found[2] + 2] = [found[1]]
        return ids

    def fits(self, before: int, token: int) -> bool:
        """Whether ``token`` may follow ``before`` (-1: nothing)."""
        pair = (before, token)
        known = self.pairs.get(pair)
        if known is None:
            text = self.texts.get(before, "") + self.texts[token]
            known = self.pairs[pair] = self.merge(text) == [t for t in pair if t >= 0]
        return known

    def next_shorter(self, token: int) -> int:
        """The longest token that is a true prefix of ``token``, or -1."""
        if token not in self.shorter:
            text = self.texts[token]
            self.shorter[token] = next((self.ids[text[:n]] for n in range(len(text) - 1, 0, -1) if text[:n] in self.ids), -1)
        return self.shorter[token]

    def encode_piece(self, piece: str) -> bytes:
        text = piece.encode("utf-8").decode("latin-1")
        longest = [0] * len(text)
        sizes = self.sizes
        for end, token in self.automaton.iter(text):
            longest[end + 1 - sizes[token]] = token
        tokens, at, failed = [-1], 0, set()
        token = longest[0]
        while at < len(text):
            if token < 0:
                failed.add(at)
                token = tokens.pop()
                at -= sizes[token]
            elif at + sizes[token] not in failed and self.fits(tokens[-1], token):
                tokens.append(token)
                at += sizes[token]
                token = longest[at] if at < len(text) else -1
                continue
            token = self.next_shorter(token)
        return array("I", tokens[1:]).tobytes()

    def _piece(self, piece: str) -> bytes:
        known, key = (self.known, piece[1:]) if piece[0] == " " and piece[1:] else (self.inner, piece)
        if key not in known:
            if len(self.inner) > 200_000:
                self.inner.clear()
            known[key] = self.encode_piece(piece)
        return known[key]

    def _ids(self, texts: list[str]) -> list[bytes]:
        out = []
        for text in texts:
            parts = self.cut_special.split(text) if self.special else [text]
            out.append(b"".join(
                array("I", [self.special[part]]).tobytes() if i % 2 else b"".join(map(self._piece, self.pieces.findall(part)))
                for i, part in enumerate(parts)))
        return out


class OffsetTable:
    """All tokens' bytes in one array, with each id's offset."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        alphabet = byte_alphabet()
        tokens = {i: bytes(alphabet[c] for c in token) for token, i in spec["model"]["vocab"].items()}
        tokens |= {t["id"]: t["content"].encode("utf-8") for t in spec.get("added_tokens", [])}
        rows = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self.data = np.frombuffer(b"".join(rows), np.uint8)
        self.offsets = np.concatenate([[0], np.cumsum([len(r) for r in rows])])

    def decode(self, ids: np.ndarray, sizes: np.ndarray) -> list[str]:
        """The texts of documents whose ids lie one after another; bytes that are no UTF-8 become U+FFFD."""
        starts = self.offsets[ids]
        lengths = self.offsets[ids + 1] - starts
        ends = np.cumsum(lengths)
        data = self.data[np.repeat(starts - (ends - lengths), lengths) + np.arange(int(lengths.sum()))].tobytes()
        cuts = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(sizes)])]
        return [data[a:b].decode("utf-8", "replace") for a, b in zip(cuts, cuts[1:])]


def encode_texts(documents: DataFrame, path: str) -> DataFrame:
    """(doc_id, ids): the BPE encoding of every whole text as an array of ids."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = kept(f"bpe {path}", lambda: BacktrackingEncoder(path))
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                ids = encoder.encode(part.column(1).to_pylist())
                offsets = np.concatenate([[0], np.cumsum([len(x) // 4 for x in ids])]).astype(np.int32)
                values = pa.array(np.frombuffer(b"".join(ids), np.int32))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).cast(pa.int64()), pa.ListArray.from_arrays(pa.array(offsets), values)], ["doc_id", "ids"])

    return documents.select("doc_id", "text").mapInArrow(work, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, path: str) -> DataFrame:
    """(doc_id, ids, text): the text of every row's ids; null ids count as none."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = kept(f"offsets {path}", lambda: OffsetTable(path))
        for batch in batches:
            sizes = batch.column(1).value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            for lo, hi in runs(sizes, 500_000):
                part = batch.slice(lo, hi - lo)
                texts = table.decode(part.column(1).flatten().to_numpy(zero_copy_only=False).astype(np.int64), sizes[lo:hi])
                yield part.append_column("text", pa.array(texts, pa.string()))

    return encoded.select("doc_id", "ids").mapInArrow(work, "doc_id long, ids array<int>, text string")


def bpe_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Encode and decode the whole ``documents`` table, with a digest of each document's ids and decoded text."""
    path = tokenizer_file("byte_bpe_50k.json")
    encoded = encode_texts(spark.read.parquet(f"{tables}/documents.parquet"), path)
    return decode_ids(encoded, path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))
