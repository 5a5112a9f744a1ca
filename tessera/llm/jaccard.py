"""Similarity join of texts by the Jaccard measure of their word n-grams, exact for any threshold.

1. Every text becomes its set of hashed n-grams; equal sets are compared once.
2. Two similar sets must share one of their first few n-grams in any common order, so sets meet
   under those. N-grams that many texts hold come last in the order, which keeps the meetings small, and
   n-grams that only one set has among its first are left out before anything is shuffled.
3. In each meeting a signature tree is built: leaves hold a set's size and token bitmap, nodes the
   size range and OR-combined bitmap of their leaves. The tree is walked against itself, and a pair of
   nodes is dropped when even its largest possible overlap is too small.
4. Surviving pairs connect sets into candidate groups. Inside a group, longer bitmaps rule out what the short ones
   could not, and what is left is compared exactly.

Words are split at ASCII white space, and only A-Z is lower-cased. A text with fewer words than n
is one n-gram; null and blank texts have none and are linked with nothing. Rows with a null ``doc_id``
stay unlinked, rows with the same ``doc_id`` count as one document, and an empty table gives an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.batches import binary_column, joined, kept, runs
from tessera.llm.counters import crowded_places, in_crowd
from tessera.llm.groups import forest, in_blocks, labels, per_unit, telling_groups
from tessera.operators.membership import likely_members
from tessera.session import work_folder

BITS = 2048
FANOUT = 8
TREE_BLOCK = 1024
# Bytes of n-grams in a block of sets that are compared exactly.
SET_BLOCK = 12 << 20
# Bytes of bitmaps in a block of sets that are compared by them; a short one counts as 2,048.
BITMAP_BLOCK = 4 << 20
# N-grams in more than this share of the texts count as frequent; so there are at most a few hundred thousand.
FREQUENT = 5e-4

_BASE = 0x9E3779B97F4A7C15
_CLEAN = np.arange(256, dtype=np.uint8)
_CLEAN[65:91] += 32
_BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of unsigned 64-bit numbers over all others."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


class Powers:
    """Powers of an odd number and of its inverse, modulo 2 to the 64."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def reach(self, n: int) -> Powers:
        if len(self.up) < n:
            ups, downs = np.full(n, _BASE, np.uint64), np.full(n, pow(_BASE, -1, 1 << 64), np.uint64)
            ups[0] = downs[0] = 1
            self.up, self.down = np.cumprod(ups), np.cumprod(downs)
        return self


def ngram_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Each text's distinct n-grams as ascending hashes."""
    for lo, hi in runs(np.diff(joined(texts)[1]), 1 << 18):
        data, offsets = joined(texts.slice(lo, hi - lo))
        blank = _BLANK[data]
        first = np.zeros(len(data) + 1, bool)
        first[offsets] = True
        # A word starts at a text's first byte or after a blank, and ends before the next blank or text.
        starts = np.flatnonzero(~blank & (first[:-1] | np.concatenate([[True], blank[:-1]])))
        ends = np.flatnonzero(~blank & (first[1:] | np.concatenate([blank[1:], [True]]))) + 1
        powers = kept("powers", Powers).reach(len(data) + 1)
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum((_CLEAN[data].astype(np.uint64) + np.uint64(1)) * powers.up[:len(data)])])
        words = _mix((total[ends] - total[starts]) * powers.down[starts] + (ends - starts).astype(np.uint64))
        grams = np.full(max(len(words) - width + 1, 0), width, np.uint64)
        for k in range(width):
            grams = _mix(grams * np.uint64(31) + words[k:k + len(grams)])
        cuts = np.searchsorted(starts, offsets)
        for a, b in zip(cuts.tolist(), cuts[1:].tolist()):
            if 0 < b - a < width:
                gram = np.full(1, b - a, np.uint64)
                for word in words[a:b]:
                    gram = _mix(gram * np.uint64(31) + word)
                yield gram
            else:
                yield np.unique(grams[a:max(a, b - width + 1)])


def meeting_size(n: int, share: tuple[int, int]) -> int:
    """How many first n-grams of a set of n must be looked under for sets whose overlap is large enough."""
    return n - -(-share[0] * n // share[1]) + 1 if n else 0


def frequent_ngrams(documents: DataFrame, width: int, share: tuple[int, int], total: int) -> np.ndarray:
    """N-grams under which too many sets would meet. Each task reports those it saw at least three times."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def report() -> pa.RecordBatch:
            grams, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *held]), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(grams[n > 2].view(np.int64)), pa.array(n[n > 2])], ["gram", "n"])

        for batch in batches:
            for grams in ngram_sets(batch.column(0), width):
                # A slice alone would keep the whole set in memory.
                held.append(grams[:2 * meeting_size(len(grams), share)].copy())
                size += len(held[-1])
            if size > 2_000_000:
                yield report()
                held, size = [], 0
        yield report()

    counts = documents.select("text").mapInArrow(work, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    rows = counts.where(F.col("n") > max(16, FREQUENT * total)).select("gram").toArrow()
    return np.sort(rows.column(0).to_numpy().astype(np.int64).view(np.uint64))


def describe_sets(documents: DataFrame, width: int, share: tuple[int, int], frequent: np.ndarray) -> DataFrame:
    """(doc_id, n_shingles, mark_a, mark_b, first, bits): a set's size, checksums, first n-grams and bitmap."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for grams in ngram_sets(batch.column(1), width):
                n, take = len(grams), meeting_size(len(grams), share)
                first = grams[:take].copy()
                if len(frequent) and n:
                    known = frequent[np.minimum(np.searchsorted(frequent, grams), len(frequent) - 1)] == grams
                    if known[:take].any():
                        first = np.concatenate([grams[~known], grams[known]])[:take]
                bits = np.zeros(BITS, bool)
                bits[(grams % np.uint64(BITS)).astype(np.int64)] = True
                marks = grams.sum(dtype=np.uint64), _mix(grams).sum(dtype=np.uint64)
                rows.append((n, *(m.astype(np.uint64).view(np.int64) for m in marks), first.view(np.int64), np.packbits(bits).tobytes()))
            n, mark_a, mark_b, first, bits = zip(*rows) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), pa.array(mark_a, pa.int64()), pa.array(mark_b, pa.int64()),
                 pa.array(first, pa.list_(pa.int64())), pa.array(bits, pa.binary())],
                ["doc_id", "n_shingles", "mark_a", "mark_b", "first", "bits"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        work, "doc_id long, n_shingles long, mark_a long, mark_b long, first array<long>, bits binary")


def shared_ngrams(sets: DataFrame) -> DataFrame:
    """(grp, member): each set under those of its first n-grams that other sets may have among theirs."""
    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            yield batch.column(0).flatten().to_numpy().view(np.uint64)

    expected = sets.agg(F.sum(F.size("first"))).first()[0] or 0
    places = sets.sparkSession.sparkContext.broadcast(crowded_places(sets.select("first"), hashes, 2, 4 * expected))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = batch.column(1).flatten().to_numpy()
            member = np.repeat(batch.column(0).to_numpy(), batch.column(1).value_lengths().to_numpy())
            shared = in_crowd(places.value, grams.view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(grams[shared]), pa.array(member[shared])], ["grp", "member"])

    return sets.select("doc_id", "first").mapInArrow(work, "grp long, member long")


def possible_pairs(sizes: np.ndarray, bits: np.ndarray, share: tuple[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (i, j), i < j, of sets whose sizes and bitmaps allow the similarity, by walking a signature tree."""
    order = np.argsort(sizes, kind="stable")
    low = high = sizes[order]
    bits = bits[order]
    hidden = high - np.bitwise_count(bits).sum(axis=1)
    tree = [(low, high, hidden, bits)]
    while len(low) > FANOUT:
        cuts = np.arange(0, len(low), FANOUT)
        low, high = np.minimum.reduceat(low, cuts), np.maximum.reduceat(high, cuts)
        hidden, bits = np.maximum.reduceat(hidden, cuts), np.bitwise_or.reduceat(bits, cuts, axis=0)
        tree.append((low, high, hidden, bits))
    left, right = np.triu_indices(len(low))
    for level, (low, high, hidden, bits) in enumerate(reversed(tree)):
        if level:
            step = np.arange(FANOUT)
            left, right = (np.broadcast_to(x, (len(left), FANOUT, FANOUT)).ravel() for x in (
                left[:, None, None] * FANOUT + step[:, None], right[:, None, None] * FANOUT + step))
            inside = (left <= right) & (right < len(low))
            left, right = left[inside], right[inside]
        near = share[1] * high[left] >= share[0] * low[right]
        left, right = left[near], right[near]
        # N-grams that share a bit with another of their set are hidden; each could be part of the overlap.
        overlap = np.minimum(hidden[left], hidden[right])
        step = max(1, (1 << 21) // bits.shape[1])
        for at in range(0, len(left), step):
            part = slice(at, at + step)
            overlap[part] += np.bitwise_count(bits[left[part]] & bits[right[part]]).sum(axis=1).astype(np.int64)
        near = (share[0] + share[1]) * overlap >= share[0] * (low[left] + low[right])
        left, right = left[near], right[near]
    apart = left != right
    return order[left[apart]], order[right[apart]]


def set_bitmap(grams: np.ndarray) -> bytes:
    """A bitmap of two to four bits for each n-gram of a set."""
    bits = np.zeros(max(BITS, 2 << len(grams).bit_length()), bool)
    bits[(grams % np.uint64(len(bits))).astype(np.int64)] = True
    return np.packbits(bits).tobytes()


def linked_by_bitmaps(sizes: np.ndarray, bitmaps: list[bytes], share: tuple[int, int]) -> np.ndarray:
    """A matrix of the pairs that set bitmaps allow; larger bitmaps are folded to the size of the smaller one."""
    widths = np.array([len(b) for b in bitmaps])
    near = np.zeros((len(sizes), len(sizes)), bool)
    for width in np.unique(widths):
        both = np.flatnonzero(widths >= width)
        bits = np.stack([np.bitwise_or.reduce(np.frombuffer(bitmaps[i], np.uint64).reshape(-1, width // 8)) for i in both])
        left, right = (both[i] for i in possible_pairs(sizes[both], bits, share))
        own = np.minimum(widths[left], widths[right]) == width
        near[left[own], right[own]] = near[right[own], left[own]] = True
    return near


def exact_rows(sets: list[np.ndarray], share: tuple[int, int]):
    """A function giving the mask of sets similar to set i, found through the sets that hold its n-grams."""
    sizes = np.array([len(s) for s in sets])
    at = np.unique(np.concatenate(sets), return_inverse=True)[1]
    holders = np.repeat(np.arange(len(sets)), sizes)[np.argsort(at, kind="stable")]
    counts = np.bincount(at)
    begin = np.cumsum(counts) - counts
    cuts = np.cumsum(sizes) - sizes

    def linked(i: int) -> np.ndarray:
        own = at[cuts[i]:cuts[i] + sizes[i]]
        n = counts[own]
        found = holders[np.repeat(begin[own] - (np.cumsum(n) - n), n) + np.arange(int(n.sum()))]
        overlap = np.bincount(found, minlength=len(sets))
        return share[1] * overlap >= share[0] * (sizes + sizes[i] - overlap)

    return linked


def join_similar(documents: DataFrame, width: int = 5, share: tuple[int, int] = (4, 5)) -> DataFrame:
    """(doc_id, n_shingles, component_id) per row: the least ``doc_id`` that chains of similar texts reach.

    Two texts are similar when their overlap is at least ``share[0] / share[1]`` of their union.
    """
    spark = documents.sparkSession
    path = work_folder(spark, "jaccard")
    frequent = frequent_ngrams(documents, width, share, documents.count())
    describe_sets(documents, width, share, frequent).write.option("compression", "zstd").parquet(f"{path}/sets")
    sets = spark.read.parquet(f"{path}/sets")
    marks = ["n_shingles", "mark_a", "mark_b"]
    usable = sets.where("n_shingles > 0 and doc_id is not null")
    copies = usable.groupBy(*marks).agg(F.min("doc_id").alias("member"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    copies.write.parquet(f"{path}/copies")
    copies = spark.read.parquet(f"{path}/copies")
    # A document whose set occurs elsewhere under a lesser id is linked to that one and compared no more.
    same = usable.select("doc_id", *marks).join(copies, marks).where("doc_id <> member") \
        .select(F.col("doc_id").alias("u"), F.col("member").alias("v"))
    same.write.parquet(f"{path}/same")
    same = spark.read.parquet(f"{path}/same")
    meetings = shared_ngrams(usable).join(same.select(F.col("u").alias("member")), "member", "left_anti")
    telling_groups(meetings).write.parquet(f"{path}/meetings")
    meetings = spark.read.parquet(f"{path}/meetings")
    # Few sets meet any other, so only theirs are sent anywhere.
    described = usable.select(F.col("doc_id").alias("member"), "n_shingles", "bits")
    members = meetings.select("grp", F.lit(1).alias("weight"))
    meetings = meetings.join(likely_members(described, meetings, ["member"]), "member")

    def candidates(unit: pa.RecordBatch) -> Iterator[tuple[int, int]]:
        members, block = unit.column("member").to_numpy(), unit.column("block").to_numpy()
        bits = np.frombuffer(b"".join(unit.column("bits").to_pylist()), np.uint64).reshape(len(members), -1)
        left, right = possible_pairs(unit.column("n_shingles").to_numpy(), bits, share)
        if (block != block[0]).any():
            across = block[left] != block[right]
            left, right = left[across], right[across]
        if len(left) < 2:
            return zip(members[left], members[right])
        near = np.zeros((len(members), len(members)), bool)
        near[left, right] = near[right, left] = True
        return ((members[i], members[j]) for i, j in forest(len(members), near.__getitem__))

    groups = labels(per_unit(in_blocks(meetings, TREE_BLOCK, members), candidates, "u long, v long"))

    def read_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(ngram_sets(batch.column(2), width))
            data = np.concatenate([np.zeros(0, np.uint64), *found])
            offsets = np.concatenate([[0], np.cumsum([len(s) for s in found])]) * 8
            yield batch.set_column(2, "grams", binary_column(data.view(np.uint8), offsets)) \
                .append_column("bitmap", pa.array([set_bitmap(s) for s in found], pa.binary()))

    def allowed(unit: pa.RecordBatch) -> Iterator[tuple[int, int]]:
        members, block = unit.column("member").to_numpy(), unit.column("block").to_numpy()
        near = linked_by_bitmaps(unit.column("n").to_numpy(), unit.column("bitmap").to_pylist(), share)
        mixed = (block != block[0]).any()
        return ((members[i], members[j]) for i, j in forest(
            len(members), lambda i: near[i] & (block != block[i]) if mixed else near[i]))

    def similar(unit: pa.RecordBatch) -> Iterator[tuple[int, int]]:
        members, block = unit.column("member").to_numpy(), unit.column("block").to_numpy()
        row = exact_rows([np.frombuffer(s, np.uint64) for s in unit.column("grams").to_pylist()], share)
        mixed = (block != block[0]).any()
        return ((members[i], members[j]) for i, j in forest(
            len(members), lambda i: row(i) & (block != block[i]) if mixed else row(i)))

    texts = documents.select(F.col("doc_id").cast("long").alias("member"), "text")
    texts = groups.join(likely_members(texts, groups, ["member"]), "member").select("grp", "member", "text") \
        .mapInArrow(read_sets, "grp long, member long, grams binary, bitmap binary")
    texts.write.parquet(f"{path}/grams")
    texts = spark.read.parquet(f"{path}/grams")
    # Short bitmaps hardly tell long texts apart, so groups are first divided by bitmaps as long as the sets need.
    weights = texts.select("grp", F.greatest(F.length("bitmap"), F.lit(2048)).alias("weight"))
    described = texts.select("grp", "member", (F.length("grams") / 8).cast("long").alias("n"), "bitmap")
    labels(per_unit(in_blocks(described, BITMAP_BLOCK, weights), allowed, "u long, v long")).write.parquet(f"{path}/groups")
    groups = spark.read.parquet(f"{path}/groups")
    weights = groups.join(texts.select("member", F.length("grams").alias("weight")), "member").select("grp", "weight")
    texts = likely_members(texts, groups, ["member"]).select("member", "grams").join(groups, "member")
    links = per_unit(in_blocks(texts, SET_BLOCK, weights), similar, "u long, v long")
    found = labels(links.unionByName(same)).select(F.col("member").alias("doc_id"), F.col("grp").alias("component_id"))
    return sets.select("doc_id", "n_shingles").join(found, "doc_id", "left") \
        .withColumn("component_id", F.coalesce("component_id", "doc_id"))


def similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of the ``documents`` table's texts whose 4-word n-grams overlap by 85 % or more."""
    return join_similar(spark.read.parquet(f"{tables}/documents.parquet"), width=4, share=(85, 100))
