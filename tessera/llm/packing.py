"""Packing examples into training sequences under several limits at once.

Every example, or piece of one, is a vector: its tokens, one segment, and its tokens that bear
loss. A sequence has a limit on each. It is filled greedily with the piece whose vector has the
largest dot product with the room left, each dimension weighted by its mean demand (Panigrahy et
al., "Heuristics for Vector Bin Packing", 2011), so pieces that use what is plentiful go first.
Where pieces may be cut, the rest of a sequence is filled with the front of one.

Tasks pack their own rows, so nothing is shuffled; a task holds a bounded window of tokens and
carries poorly filled sequences into the next window. Examples over a limit are cut. Null ids
count as none and give one empty piece; equal rows are packed like others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.batches import binary_column, joined
from tessera.llm.tokens import encoded_batches, tokenizer_file

CAPACITY = 2048
WINDOW_TOKENS = 3_000_000
LEAST_CUT = 16
# A sequence at this share of any limit counts as full; others wait for more rows.
FULL = 0.98

PIECE = "doc_id long, start long, length long, doc_tokens long, ids binary, sequence_id long, offset long"


def fill_sequences(begin: np.ndarray, end: np.ndarray, loss: np.ndarray, limits: tuple[int, int, int],
                   cut: bool) -> list[list[tuple[int, int, int]]]:
    """Pack pieces of one token array: lists of (piece, from, to) per sequence.

    Piece i covers tokens ``begin[i]`` to ``end[i]``; ``loss[t]`` counts the loss-bearing tokens before t.
    """
    limit = np.array(limits, np.int64)
    piece, begin, end = np.arange(len(begin)), begin.copy(), end.copy()

    def reach(start: int, stop: int, room: np.ndarray) -> int:
        by_loss = int(np.searchsorted(loss, loss[start] + room[2], side="right")) - 1
        return min(stop, start + int(room[0]), by_loss)

    over = np.flatnonzero((end - begin > limit[0]) | (loss[end] - loss[begin] > limit[2]))
    extra = []
    for i in over:
        start, stop = int(begin[i]), int(end[i])
        while (to := reach(start, stop, limit)) < stop:
            extra.append((i, start, to))
            start = to
        begin[i] = start
    if extra:
        more = np.array(extra, np.int64)
        piece, begin, end = (np.concatenate([a, b]) for a, b in zip((piece, begin, end), more.T))
    # Pieces with equal vectors are one kind, so the choice is among kinds, however many pieces there are.
    tokens, bearing = end - begin, loss[end] - loss[begin]
    _, one, kind = np.unique(tokens * (limit[2] + 1) + bearing, return_index=True, return_inverse=True)
    kinds = np.stack([tokens[one], np.ones(len(one), np.int64), bearing[one]], axis=1)
    members, left = np.argsort(kind, kind="stable"), np.bincount(kind)
    first = np.cumsum(left) - left
    weight = np.array([tokens.mean(), 1, bearing.mean()]) / limit ** 2.0 if len(begin) else limit
    sequences, rest = [], None
    while rest or left.any():
        room, chosen = limit.copy(), []
        if rest:
            # What was cut off a piece opens the next sequence.
            chosen.append(rest)
            room -= (rest[2] - rest[1], 1, loss[rest[2]] - loss[rest[1]])
            rest = None
        alive = np.flatnonzero(left)
        wanted = kinds[alive]
        while True:
            fits = (wanted <= room).all(axis=1) & (left[alive] > 0)
            if not fits.any():
                break
            best = int(np.argmax(np.where(fits, wanted @ (weight * room), -1.0)))
            k = alive[best]
            # Of a kind that fits many times, half go in before the room is looked at again.
            n = max(1, min(int(left[k]), int((room // np.maximum(kinds[k], 1)).min())) // 2)
            left[k] -= n
            room -= n * kinds[k]
            taken = members[first[k] + left[k]:first[k] + left[k] + n]
            chosen += zip(piece[taken].tolist(), begin[taken].tolist(), end[taken].tolist())
        still = alive[left[alive] > 0]
        if cut and room[0] >= LEAST_CUT and room[1] and len(still):
            k = still[int(np.argmax(kinds[still, 0]))]
            i = members[first[k] + left[k] - 1]
            to = reach(int(begin[i]), int(end[i]), room)
            if to > begin[i]:
                left[k] -= 1
                chosen.append((int(piece[i]), int(begin[i]), to))
                rest = int(piece[i]), to, int(end[i])
        sequences.append(chosen)
    return sequences


def packed_batches(capacity: int = CAPACITY, max_segments: int = CAPACITY, max_loss: int | None = None,
                   cut: bool = True) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function that packs a task's batches of (doc_id, ids, loss) as :func:`pack_examples` describes."""
    limits = (capacity, max_segments, capacity if max_loss is None else max_loss)
    if min(limits) < 1:
        raise ValueError("every limit must be at least 1")

    def window(rows: list[tuple], first: int, last: bool) -> tuple[pa.RecordBatch, list[tuple], int]:
        """Pack (doc_id, start, doc_tokens, ids, loss) rows; hand back those of poorly filled sequences."""
        sizes = np.array([len(r[3]) for r in rows])
        ends = np.cumsum(sizes)
        ids = np.concatenate([r[3] for r in rows])
        bears = np.concatenate([r[4] for r in rows])
        borne = np.concatenate([[0], np.cumsum(bears, dtype=np.int64)])
        sequences = fill_sequences(ends - sizes, ends, borne, limits, cut)
        out, again = [], []
        for sequence in sequences:
            filled = sum(to - begin for _, begin, to in sequence)
            bearing = sum(int(borne[to] - borne[begin]) for _, begin, to in sequence)
            full = any(used >= FULL * limit for used, limit in zip((filled, len(sequence), bearing), limits))
            offset = 0
            for i, begin, to in sequence:
                doc, start, total = rows[i][:3]
                start += begin - int(ends[i] - sizes[i])
                if last or full:
                    out.append((doc, start, to - begin, total, begin, first, offset))
                    offset += to - begin
                else:
                    again.append((doc, start, total, ids[begin:to].copy(), bears[begin:to].copy()))
            first += bool(offset or (last and sequence))
        doc, start, length, total, begin, sequence_id, offset = zip(*out) if out else [()] * 7
        cuts = np.concatenate([[0], np.cumsum(np.array(length, np.int64))])
        order = np.repeat(np.array(begin, np.int64) - cuts[:-1], length) + np.arange(cuts[-1]) if out else np.zeros(0, np.int64)
        columns = [pa.array(c, pa.int64()) for c in (doc, start, length, total)]
        columns += [binary_column(ids[order].view(np.uint8), cuts * 4)]
        columns += [pa.array(c, pa.int64()) for c in (sequence_id, offset)]
        names = ["doc_id", "start", "length", "doc_tokens", "ids", "sequence_id", "offset"]
        return pa.RecordBatch.from_arrays(columns, names), again, first

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 33
        rows, held = [], 0
        for batch in batches:
            docs = batch.column(0).to_pylist()
            for doc, ids, loss in zip(docs, batch.column(1), batch.column(2)):
                ids = np.frombuffer(ids.as_buffer() or b"", "<u4")
                loss = np.frombuffer(loss.as_buffer(), np.uint8) if loss.is_valid else np.ones(len(ids), np.uint8)
                rows.append((doc, 0, len(ids), ids, loss))
                held += max(len(ids), 1)
                if held >= WINDOW_TOKENS:
                    packed, rows, first = window(rows, first, False)
                    yield packed
                    if sum(len(r[3]) for r in rows) > WINDOW_TOKENS // 2:
                        # More rows would hardly help these, and packing them again each time would take ever longer.
                        packed, rows, first = window(rows, first, True)
                        yield packed
                    held = sum(len(r[3]) for r in rows)
        if rows:
            yield window(rows, first, True)[0]

    return work


def pack_examples(examples: DataFrame, capacity: int = CAPACITY, max_segments: int = CAPACITY,
                  max_loss: int | None = None, cut: bool = True) -> DataFrame:
    """Place every id of every example in a sequence: one row per piece, with its ids and its place.

    ``examples`` has ``doc_id``, ``ids`` (unsigned little-endian 32-bit integers) and, where only some
    tokens bear loss, ``loss``: one byte per id, 0 or 1. ``cut`` lets whole examples be split to fill
    sequences; examples over a limit are always split. ``start`` counts a document's ids before the piece.
    """
    if "loss" not in examples.columns:
        examples = examples.withColumn("loss", F.lit(None).cast("binary"))
    return examples.select("doc_id", "ids", "loss").mapInArrow(packed_batches(capacity, max_segments, max_loss, cut), PIECE)


def pack_documents(documents: DataFrame, tokenizer: str, end_id: int = 1) -> DataFrame:
    """Encode whole texts, end each with ``end_id`` and pack them; every token of a document bears loss.

    One Python worker does both for a task, so ids never leave it before they are packed.
    """
    encode, pack = encoded_batches(tokenizer, end_id), packed_batches()

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return pack(pa.RecordBatch.from_arrays([ids.column(0), ids.column(2), pa.nulls(ids.num_rows, pa.binary())], ["doc_id", "ids", "loss"])
                    for ids in encode(batches))

    return documents.select("doc_id", "text").mapInArrow(work, PIECE)


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Where every piece of the ``documents`` table lies among sequences of 2,048 tokens, and its ids' checksum."""
    packed = pack_documents(spark.read.parquet(f"{tables}/documents.parquet"), tokenizer_file("word_bpe_49k.json"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
