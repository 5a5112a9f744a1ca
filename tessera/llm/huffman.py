"""Token-id files compressed with one canonical, length-limited Huffman code.

The code is built from the ids' counts over the whole corpus by the package-merge method, so no
code word is longer than a limit and one table look-up decodes a token. A file holds rows in
ascending ``doc_id`` order. Each row is an independent block: one document's bits, with the bit
offset of every 256th token, from which decoding can start. The code lengths are stored beside
the blocks; canonical codes need nothing else.

Null texts count as empty, rows with a null ``doc_id`` come first, rows with equal ids stay apart,
other columns are ignored and an empty table gives an empty file.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.batches import binary_column, joined, runs
from tessera.llm.tokens import encode_documents, tokenizer_file
from tessera.session import work_folder

MAX_BITS = 18
STEP = 256
_BATCH_TOKENS = 500_000


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """The lengths of the best prefix code without words over ``max_bits``; 0 where a count is 0."""
    lengths = np.zeros(len(counts), np.int64)
    used = np.flatnonzero(counts)
    if len(used) > 1 << max_bits:
        raise ValueError(f"{len(used)} symbols do not fit codes of {max_bits} bits")
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    order = used[np.argsort(counts[used], kind="stable")]
    leaves = counts[order].astype(np.float64)
    levels, packages = [], np.zeros(0)
    for _ in range(max_bits):
        merged = np.concatenate([leaves, packages])
        rank = np.argsort(merged, kind="stable")
        levels.append(rank < len(leaves))
        merged = merged[rank]
        packages = merged[:len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
    take = 2 * len(leaves) - 2
    for is_leaf in reversed(levels):
        n_leaves = int(is_leaf[:take].sum())
        lengths[order[:n_leaves]] += 1
        take = 2 * (take - n_leaves)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """The code word of each symbol: counted up by length, then by symbol."""
    codes = np.zeros(len(lengths), np.uint64)
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    if len(order):
        top = int(lengths.max())
        steps = np.uint64(1) << (top - lengths[order]).astype(np.uint64)
        starts = np.cumsum(steps) - steps
        codes[order] = starts >> (top - lengths[order]).astype(np.uint64)
    return codes


def decoding_table(lengths: np.ndarray) -> tuple[np.ndarray, int]:
    """For every possible run of the longest length's bits: symbol * 32 + code length."""
    top = int(lengths.max(initial=0))
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    table = np.repeat(order * 32 + lengths[order], 1 << (top - lengths[order]))
    return np.concatenate([table, np.ones((1 << top) - len(table), np.int64)]), top


def pack_bits(ids: np.ndarray, sizes: np.ndarray, lengths: np.ndarray,
              codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Encode documents' concatenated ids: bytes, byte offset per document, and each id's bit offset in its document.

    Every document starts at a byte and has at least one id.
    """
    bits = lengths[ids]
    ends = np.cumsum(bits)
    first = np.cumsum(sizes) - sizes
    document_bits = np.add.reduceat(bits, first)
    document_bytes = (document_bits + 7) // 8
    offsets = np.concatenate([[0], np.cumsum(document_bytes)])
    within = ends - bits - np.repeat((ends - bits)[first], sizes)
    at = within + np.repeat(offsets[:-1] * 8, sizes)
    word = at >> 5
    shifted = codes[ids] << (64 - bits - (at & 31)).astype(np.uint64)
    heads = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
    sums = np.add.reduceat(shifted, heads)
    out = np.zeros(int(offsets[-1]) // 4 + 3, np.uint64)
    out[word[heads]] = sums >> np.uint64(32)
    out[word[heads] + 1] |= sums & np.uint64(0xFFFFFFFF)
    return out.astype(">u4").view(np.uint8)[:offsets[-1]], offsets, within


def unpack_bits(data: np.ndarray, starts: np.ndarray, counts: np.ndarray,
                table: np.ndarray, top: int) -> np.ndarray:
    """Decode many runs at once: run i has ``counts[i]`` ids from bit ``starts[i]``; the ids come run after run."""
    data = np.concatenate([data, np.zeros(4, np.uint8)]).astype(np.uint32)
    window = data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:]
    order = np.argsort(-counts, kind="stable")
    at, left = starts[order], counts[order]
    to = (np.cumsum(counts) - counts)[order]
    ids = np.zeros(int(counts.sum()), np.uint32)
    active = len(order)
    for step in range(int(left[0]) if active else 0):
        while left[active - 1] <= step:
            active = int(np.searchsorted(-left, -step, side="left"))
        at = at[:active]
        entry = table[window[at >> 3] >> (32 - top - (at & 7)) & ((1 << top) - 1)]
        ids[to[:active] + step] = entry >> 5
        at = at + (entry & 31)
    return ids


def _count_ids(encoded: DataFrame) -> np.ndarray:
    """How often each id occurs in the corpus; there are at most as many rows as the vocabulary has entries."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            data, _ = joined(batch.column(0))
            found = np.bincount(data.view("<u2"), minlength=len(total))
            found[:len(total)] += total
            total = found
        ids = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(total[ids], pa.int64())], ["id", "n"])

    rows = encoded.select("ids").mapInArrow(work, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(max((r.id for r in rows), default=0) + 1, np.int64)
    for row in rows:
        counts[row.id] = row.n
    return counts


def _encode_blocks(encoded: DataFrame, lengths: np.ndarray) -> DataFrame:
    codes = canonical_codes(lengths)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in runs(batch.column(1).to_numpy(), _BATCH_TOKENS):
                part = batch.slice(lo, hi - lo)
                sizes = part.column(1).to_numpy()
                ids = joined(part.column(2))[0].view("<u2")
                data, offsets, within = pack_bits(ids, sizes, lengths, codes)
                first = np.cumsum(sizes) - sizes
                marks = (sizes + STEP - 1) // STEP
                nth = np.arange(marks.sum()) - np.repeat(np.cumsum(marks) - marks, marks)
                checkpoints = within[np.repeat(first, marks) + nth * STEP].astype("<u8")
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), binary_column(data, offsets),
                     binary_column(checkpoints.view(np.uint8), np.concatenate([[0], np.cumsum(marks)]) * 8)],
                    ["doc_id", "n_tokens", "bits", "checkpoints"])

    return encoded.select("doc_id", "n_tokens", "ids").mapInArrow(
        work, "doc_id long, n_tokens long, bits binary, checkpoints binary")


def _number_tokens(blocks: DataFrame) -> DataFrame:
    """Add ``start``: the ids before each document within its own file, in the order written."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = 0
        for batch in batches:
            sizes = batch.column("n_tokens").to_numpy()
            ends = seen + np.cumsum(sizes)
            yield batch.append_column("start", pa.array(ends - sizes, pa.int64()))
            seen = int(ends[-1]) if len(ends) else seen

    return blocks.mapInArrow(
        work, "part int, doc_id long, n_tokens long, bits binary, checkpoints binary, start long")


def write_token_files(documents: DataFrame, path: str, tokenizer: str, end_id: int = 0,
                      file_bytes: int = 64 << 20) -> None:
    """Encode every whole text, append ``end_id`` and write the ids to ``path`` in ascending ``doc_id`` order.

    The tokenizer's ids must lie under 65536. Texts are encoded once, into a work table; the corpus
    counts and the coded files are made from that.
    """
    spark = documents.sparkSession
    work = work_folder(spark, "token-ids")
    encode_documents(documents, tokenizer, end_id, narrow=True) \
        .write.option("compression", "zstd").parquet(work)
    encoded = spark.read.parquet(work)
    lengths = code_lengths(_count_ids(encoded))
    total = encoded.agg(F.sum("n_tokens")).first()[0] or 0
    files = max(1, round(total * 1.5 / file_bytes))
    bounds = encoded.approxQuantile("doc_id", [i / files for i in range(1, files)], 0.1 / files) if files > 1 else []
    part = F.lit(0)
    if bounds:
        part = F.size(F.filter(F.array(*map(F.lit, bounds)), lambda b: b <= F.col("doc_id")))
    blocks = _encode_blocks(encoded, lengths) \
        .withColumn("part", F.coalesce(F.when(F.col("doc_id").isNotNull(), part), F.lit(0))) \
        .select("part", "doc_id", "n_tokens", "bits", "checkpoints")
    _number_tokens(blocks.repartitionById(files, F.col("part")).sortWithinPartitions("doc_id", "n_tokens", "bits")) \
        .write.option("compression", "none").parquet(f"{path}/blocks")
    spark.createDataFrame([(i, int(n)) for i, n in enumerate(lengths) if n] or [(0, 1)], "id int, bits int") \
        .coalesce(1).write.parquet(f"{path}/code")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every document: ``start`` counts the ids of all documents before it.

    ``ids`` holds unsigned little-endian 32-bit integers.
    """
    blocks = spark.read.parquet(f"{path}/blocks")
    code = spark.read.parquet(f"{path}/code").collect()
    lengths = np.zeros(max(r.id for r in code) + 1, np.int64)
    for row in code:
        lengths[row.id] = row.bits
    sizes = sorted(blocks.groupBy("part").agg(F.sum("n_tokens").alias("n")).collect())
    before, seen = {}, 0
    for part, n in sizes:
        before[part] = seen
        seen += n

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, top = decoding_table(lengths)
        for batch in batches:
            for lo, hi in runs(batch.column("n_tokens").to_numpy(), _BATCH_TOKENS):
                part = batch.slice(lo, hi - lo)
                sizes = part.column("n_tokens").to_numpy()
                data, offsets = joined(part.column("bits"))
                marks = (sizes + STEP - 1) // STEP
                starts = joined(part.column("checkpoints"))[0].view("<u8").astype(np.int64)
                starts = starts + np.repeat(offsets[:-1] * 8, marks)
                counts = np.full(len(starts), STEP)
                counts[np.cumsum(marks) - 1] = sizes - (marks - 1) * STEP
                ids = unpack_bits(data, starts, counts, table, top)
                shift = np.array([before[p] for p in part.column("part").to_pylist()], np.int64)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(part.column("start").to_numpy() + shift),
                     part.column("n_tokens"),
                     binary_column(ids.view(np.uint8), np.concatenate([[0], np.cumsum(sizes)]) * 4)],
                    ["doc_id", "start", "n_tokens", "ids"])

    return blocks.select("part", "doc_id", "n_tokens", "start", "bits", "checkpoints").mapInArrow(
        work, "doc_id long, start long, n_tokens long, ids binary")


def token_files(spark: SparkSession, tables: str) -> DataFrame:
    """Write the token files of the whole ``documents`` table, read them back and digest each document's ids."""
    path = work_folder(spark, "token-files")
    write_token_files(spark.read.parquet(f"{tables}/documents.parquet"), path, tokenizer_file("byte_bpe_50k.json"))
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
