"""Phrases whose words occur together far more often than apart, from exact counts of whole texts.

1. Words and word pairs are counted by hash in a table of bounded size. What is rare there goes, and with it every
   longer phrase with a rare pair inside. Where a corpus outgrows the table, more phrases are counted next.
2. All phrases that may be frequent are counted exactly, summed within each task before the shuffle.
3. The counts are kept as two streams, one in the order of what a phrase starts with and one in that of what
   it ends with. Merge joins walk them in step with the phrases and read off the counts of both parts
   of every cut, and the highest count of the longer phrases around each phrase. No table of counts is held in memory.

Texts are lower-cased in A-Z only, cut into pieces at punctuation and line ends, and pieces into words at spaces
and tabs. Phrases stay inside a piece, and counts inside a language; a null language is ``und``. Null and empty
texts have no words, repeated rows count each time, and an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.batches import binary_column, joined, runs
from tessera.llm.counters import crowded_places, in_crowd
from tessera.session import work_folder

RUN_BYTES = 4 << 20
# Bytes of text for each part of the hash range that phrases are dealt into.
LIST_TEXT = 64 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BLANK = np.isin(np.arange(256), list(b" \t"))
_CUT = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
_BASE = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(32)


class Words:
    """The words of a run of texts: their bytes one after another with a blank behind each, hashes and pieces."""

    def __init__(self, texts: pa.Array, langs: pa.Array):
        data, offsets = joined(texts)
        inside = ~(_BLANK[data] | _CUT[data])
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        starts = np.flatnonzero(inside & (edge[:-1] | np.concatenate([[True], ~inside[:-1]])[:len(data)]))
        ends = np.flatnonzero(inside & (edge[1:] | np.concatenate([~inside[1:], [True]])[:len(data)])) + 1
        sizes = ends - starts
        self.text = np.searchsorted(offsets, starts, side="right") - 1
        self.piece = self.text + np.cumsum(_CUT[data])[starts] if len(starts) else starts
        self.at = np.concatenate([[0], np.cumsum(sizes + 1)])
        self.bytes = np.full(self.at[-1], 32, np.uint8)
        self.bytes[np.arange(sizes.sum()) + np.repeat(np.arange(len(sizes)), sizes)] = _LOWER[data[inside]]
        # Eight bytes at a time: a word's hash takes in each of its eight-byte groups, the last one cut to size.
        padded = np.concatenate([self.bytes, np.zeros(8, np.uint8)])
        self.langs = langs.fill_null("und").dictionary_encode()
        names = [int.from_bytes(blake2b(name.encode(), digest_size=8).digest(), "little") for name in self.langs.dictionary.to_pylist()]
        codes = np.array(names, np.uint64)[self.langs.indices.to_numpy()] if len(texts) else np.zeros(0, np.uint64)
        self.hashes = _mix(codes[self.text] + sizes.astype(np.uint64))
        left, at, going = sizes, self.at[:-1], np.arange(len(sizes))
        eight = np.lib.stride_tricks.sliding_window_view(padded, 8)
        while len(going):
            groups = np.ascontiguousarray(eight[at]).view("<u8").ravel()
            groups = groups & (np.uint64(2 ** 64 - 1) >> (8 * np.maximum(8 - left, 0)).astype(np.uint64))
            self.hashes[going] = _mix(self.hashes[going] * _BASE ^ groups)
            more = left > 8
            left, at, going = left[more] - 8, at[more] + 8, going[more]

    def phrases(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every phrase of ``size`` words."""
        first = np.arange(max(len(self.hashes) - size + 1, 0))
        first = first[self.piece[first] == self.piece[first + size - 1]]
        hashes = self.hashes[first]
        for k in range(1, size):
            hashes = _mix(hashes * _BASE + self.hashes[first + k])
        return first, hashes


def _texts(documents: DataFrame) -> DataFrame:
    return documents.select(F.col("lang").cast("string"), "text")


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[Words]:
    for batch in batches:
        for lo, hi in runs(np.diff(joined(batch.column(1))[1]), RUN_BYTES):
            yield Words(batch.column(1).slice(lo, hi - lo), batch.column(0).slice(lo, hi - lo))


def count_phrases(documents: DataFrame, least: int, longest: int) -> DataFrame:
    """(lang, size, phrase, n) of all phrases of up to ``longest`` words that occur ``least`` times or more.

    The row of size 0 has the number of all words of the language.
    """
    total = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    def words_and_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for words in _words(batches):
            for size in range(1, min(longest, 2) + 1):
                yield words.phrases(size)[1]

    places = documents.sparkSession.sparkContext.broadcast(
        crowded_places(_texts(documents), words_and_pairs, least, int(total) // 4))
    # Phrases travel in lists, one for each part of the hash range, as short rows would cost more than they hold.
    parts = max(64, int(total) // LIST_TEXT)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in _words(batches):
            langs = words.langs.indices.to_numpy()[words.text]
            pairs = np.zeros(len(words.hashes) + 1, bool)
            for size in range(longest + 1):
                if size:
                    first, hashes = words.phrases(size)
                    kept = in_crowd(places.value, hashes) if size < 3 else np.logical_and.reduce([pairs[first + k] for k in range(size - 1)])
                    first, hashes = first[kept], hashes[kept]
                    if size == 2:
                        pairs[first] = True
                else:
                    first, hashes = np.arange(len(langs)), langs.astype(np.uint64)
                hashes, one, n = np.unique(hashes, return_index=True, return_counts=True)
                part = ((hashes >> np.uint64(20)) % np.uint64(parts)).astype(np.int64)
                order = np.lexsort((part, langs[first[one]]))
                first, part, n = first[one][order], part[order], n[order]
                heads = np.flatnonzero(np.diff(langs[first] * parts + part, prepend=-1))
                # Every phrase with the blank behind it, which becomes the line end between two of a list.
                long = np.maximum(words.at[first + size] - words.at[first], 1)
                ends = np.concatenate([[0], np.cumsum(long)])
                phrases = words.bytes[np.repeat(words.at[first] - ends[:-1], long) + np.arange(ends[-1])]
                phrases[ends[1:] - 1] = 10
                lists = np.append(heads, len(first))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(part[heads]), words.langs.take(pa.array(words.text[first[heads]])).cast(pa.string()),
                     pa.array(np.full(len(heads), size, np.int32)), binary_column(phrases, ends[lists]).cast(pa.string()),
                     pa.ListArray.from_arrays(pa.array(lists, pa.int32()), pa.array(n, pa.int32()))],
                    ["part", "lang", "size", "phrases", "counts"])

    lists = _texts(documents).mapInArrow(work, "part long, lang string, size int, phrases string, counts array<int>")
    dealt = lists.repartition("part", "lang", "size") \
        .select("part", "lang", "size", F.split("phrases", "\n").alias("phrase"), F.col("counts").alias("n"))
    counted = dealt.select("part", "lang", "size", F.inline(F.arrays_zip("phrase", "n"))).where("n is not null")
    # A phrase always falls in the same part, so this needs no further shuffle.
    return counted.groupBy("part", "lang", "size", "phrase").agg(F.sum("n").alias("n")).drop("part") \
        .where((F.col("size") == 0) | (F.col("n") >= least))


# Every way to cut a phrase in two: after its first word, its first two, and so on.
_CUTS = """inline(transform(sequence(1, size - 1), k -> struct(
    k, substring_index(phrase, ' ', k) as left, substring_index(phrase, ' ', k - size) as right)))"""
# What a phrase holds but for its last word, and but for its first.
_INSIDE = "explode(array(substring_index(phrase, ' ', size - 1), substring_index(phrase, ' ', 1 - size)))"


def mine_phrases(documents: DataFrame, least: int = 10, longest: int = 3, most: int = 2000, share: int = 50) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``most`` best phrases of 2 to ``longest`` words of every language.

    ``a`` counts the phrase, ``l`` and ``r`` the two parts of its worst cut, ``n`` all words; the score is a million
    a^2 / (l r), rounded down. A phrase goes when a longer one around it occurs in ``share`` percent of its places.
    """
    spark = documents.sparkSession
    path = work_folder(spark, "phrases")
    count_phrases(documents, least, longest).write.parquet(path)
    counts = spark.read.parquet(path)
    phrases = counts.where("size > 1")

    def stream(part: str, n: str) -> DataFrame:
        return counts.where("size > 0").select("lang", F.col("phrase").alias(part), F.col("n").alias(n)).hint("merge")

    cuts = phrases.select("lang", "phrase", F.col("n").alias("a"), F.expr(_CUTS))
    # Products of counts pass 64 bits; decimals of 38 digits hold them.
    a, l, r = (F.col(c).cast("decimal(15,0)") for c in "alr")
    parts = cuts.join(stream("left", "l"), ["lang", "left"]).join(stream("right", "r"), ["lang", "right"]) \
        .withColumns({"over": a * a * F.lit(1_000_000).cast("decimal(7,0)"), "under": l * r})
    scored = parts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(F.expr("over div under").alias("score"), "k", "l", "r")).alias("cut"))
    # A phrase around another occurs no more often than the one that is a single word longer.
    around = phrases.where("size > 2").select("lang", F.expr(_INSIDE).alias("phrase"), "n") \
        .groupBy("lang", "phrase").agg(F.max("n").alias("longer")).hint("merge")
    kept = scored.join(around, ["lang", "phrase"], "left").where(100 * F.coalesce("longer", F.lit(0)) < share * F.col("a"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    words = counts.where("size = 0").select("lang", "n")
    return best.join(words, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_phrases(spark: SparkSession, tables: str) -> DataFrame:
    """The 2,000 best phrases of two and three words of every language in ``documents``."""
    return mine_phrases(spark.read.parquet(f"{tables}/documents.parquet"))
