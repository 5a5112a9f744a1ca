"""Finding secrets with one automaton for all rules.

The rules' regular expressions are joined into a single deterministic byte automaton by subset
construction and minimisation. All bytes of a batch run through its transition array once, many
stretches of text side by side. A stretch begins at a document's start or after a byte that
no rule can contain, where the automaton is back at its start, so no match crosses stretches. Very long ones are
cut, and the automaton's state is carried across the cuts.
Only stretches that reached an accepting state are then walked rule by rule for exact spans.

Matches are leftmost, longest and non-overlapping per rule; those with too short a secret are
dropped afterwards. Positions are code points, the end exclusive. Null texts count as empty, every
input row gives one output row, and an empty table gives an empty one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.batches import joined, runs

# kind, pattern, and how many of its last, repeated characters a secret needs. Patterns whose repeated
# part would match ordinary text carry the length themselves.
RULES = (
    ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+""", 6),
    ("access", r"AKIA[A-Z0-9]+", 16),
    ("hex", r"[0-9a-f]{24,}", 1),
    ("github", r"gh[opsur]_[A-Za-z0-9]+", 36),
    ("webtoken", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 16),
    ("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 1),
)
BASE_KINDS = ("assign", "access", "hex")
STRETCH = 256
LONGEST = 8192


@dataclass
class Automaton:
    """``next[state, byte]``; state 0 is the start, and ``accepts[state]`` has a bit per rule."""

    next: np.ndarray
    accepts: np.ndarray


def _fragment(items, edges: list[list], at: int, fold: bool) -> int:
    """Add a parsed pattern's states after state ``at``; gives its end state. An edge is (bytes or None, target)."""
    def fresh() -> int:
        edges.append([])
        return len(edges) - 1

    for op, value in items:
        op = str(op)
        if op in ("LITERAL", "IN"):
            allowed: set[int] = set()
            for kind, what in ([(op, value)] if op == "LITERAL" else value):
                allowed |= {what} if str(kind) == "LITERAL" else set(range(what[0], what[1] + 1))
            if fold:
                allowed |= {ord(s) for b in allowed if chr(b).isalpha() for s in (chr(b).lower(), chr(b).upper())}
            end = fresh()
            edges[at].append((frozenset(allowed), end))
        elif op == "SUBPATTERN":
            end = _fragment(value[3], edges, at, fold or bool(value[1] & re.IGNORECASE))
        elif op == "BRANCH":
            end = fresh()
            for branch in value[1]:
                edges[_fragment(branch, edges, at, fold)].append((None, end))
        elif op == "MAX_REPEAT":
            least, most, body = value
            for _ in range(least):
                at = _fragment(body, edges, at, fold)
            end = fresh()
            edges[at].append((None, end))
            if str(most) == "MAXREPEAT":
                edges[_fragment(body, edges, end, fold)].append((None, end))
            else:
                for _ in range(most - least):
                    at = _fragment(body, edges, at, fold)
                    edges[at].append((None, end))
        else:
            raise ValueError(f"unsupported in a rule: {op}")
        at = end
    return at


def compile_rules(patterns: list[str], anywhere: bool) -> Automaton:
    """One minimal automaton for all patterns; with ``anywhere`` a match may begin at any byte."""
    edges: list[list] = [[]]
    ends = {}
    for rule, pattern in enumerate(patterns):
        edges.append([])
        edges[0].append((None, len(edges) - 1))
        ends[_fragment(re._parser.parse(pattern), edges, len(edges) - 1, False)] = 1 << rule

    def closed(states: set[int]) -> frozenset[int]:
        todo, seen = list(states), set(states)
        while todo:
            for on, target in edges[todo.pop()]:
                if on is None and target not in seen:
                    seen.add(target)
                    todo.append(target)
        return frozenset(s for s in seen if s in ends or any(on is not None for on, _ in edges[s]))

    begin = closed({0})
    # Bytes that every edge treats alike share one column while the subsets are built.
    sets = {on for state in edges for on, _ in state if on is not None}
    columns: dict[tuple, list[int]] = {}
    for byte in range(256):
        columns.setdefault(tuple(byte in on for on in sets), []).append(byte)
    groups = list(columns.values())
    number, rows, todo = {begin: 0}, [], [begin]
    for subset in todo:
        row = []
        for group in groups:
            target = closed({t for s in subset for on, t in edges[s] if on is not None and group[0] in on})
            target = target | begin if anywhere else target
            if target not in number:
                number[target] = len(number)
                todo.append(target)
            row.append(number[target])
        rows.append(row)
    step = np.array(rows)
    accepts = np.array([sum(ends.get(s, 0) for s in subset) for subset in todo])
    # Minimise: split classes of states until all states of a class go to the same classes.
    classes = np.unique(accepts, return_inverse=True)[1]
    while True:
        finer = np.unique(np.column_stack([classes, classes[step]]), axis=0, return_inverse=True)[1].ravel()
        if finer.max() == classes.max():
            break
        classes = finer
    order = np.concatenate([[classes[0]], np.delete(np.arange(classes.max() + 1), classes[0])])
    rank = np.argsort(order)
    first = np.unique(classes, return_index=True)[1][order]
    small = rank[classes[step[first]]]
    full = np.zeros((len(first), 256), np.int64)
    for column, group in enumerate(groups):
        full[:, group] = small[:, column:column + 1]
    return Automaton(full, accepts[first])


def stretches(data: np.ndarray, offsets: np.ndarray, resets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where stretches begin, and which of them a match may run into.

    They begin at every document and after the first resetting byte past every 256th. Where there is none for long, they
    are cut anyway.
    """
    marks = np.flatnonzero(resets[data]) + 1
    wanted = np.arange(STRETCH, len(data), STRETCH)
    at = np.searchsorted(marks, wanted)
    safe = np.unique(np.concatenate([offsets[:-1], marks[at[at < len(marks)]]]))
    safe = safe[safe < len(data)]
    pieces = -(-np.diff(np.append(safe, len(data))) // LONGEST)
    nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    return np.repeat(safe, pieces) + nth * LONGEST, nth > 0


def reached(automaton: Automaton, data: np.ndarray, starts: np.ndarray, cut: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run all stretches side by side: those that no match runs into, and whether a rule matched from there to the next.

    Stretches that were ``cut`` off the one before run again from the state it ended in, until none ends in another one.
    """
    # States in order of acceptance, so that one maximum tells whether any accepting state was met.
    order = np.argsort(automaton.accepts > 0, kind="stable")
    rank = np.argsort(order)
    step = (rank[automaton.next[order]] * 256).ravel()
    accepting = int((automaton.accepts == 0).sum()) * 256
    begin = int(rank[0]) * 256
    sizes = np.diff(np.append(starts, len(data)))

    def run(chosen: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        by_size = np.argsort(-sizes[chosen], kind="stable")
        at, left, state = starts[chosen][by_size], sizes[chosen][by_size], state[by_size]
        highest = np.zeros(len(at), np.int64)
        active = len(at)
        for t in range(int(left[0])):
            if left[active - 1] <= t:
                active = int(np.searchsorted(-left, -t, side="left"))
            state[:active] = step[state[:active] + data[at[:active] + t]]
            np.maximum(highest[:active], state[:active], out=highest[:active])
        back = np.argsort(by_size)
        return highest[back] >= accepting, state[back]

    enters = np.full(len(starts), begin)
    matched, leaves = run(np.arange(len(starts)), enters)
    while True:
        entered = np.where(cut, np.roll(leaves, 1), begin)
        again = np.flatnonzero(entered != enters)
        if not len(again):
            break
        enters = entered
        matched[again], leaves[again] = run(again, enters[again])
    whole = np.flatnonzero(enters == begin)
    return starts[whole], np.logical_or.reduceat(matched, whole)


def rule_spans(automaton: Automaton, text: bytes, least: int) -> list[tuple[int, int]]:
    """Leftmost, longest, non-overlapping matches of one rule in a stretch, without those too short."""
    step, accepts = automaton.next.tolist(), automaton.accepts.tolist()
    dead = [all(t == s for t in row) and not a for s, (row, a) in enumerate(zip(step, accepts))]
    found, at = [], 0
    while at < len(text):
        state, end, repeated = 0, 0, 0
        for i in range(at, len(text)):
            state = step[state][text[i]]
            if dead[state]:
                break
            if accepts[state]:
                end, repeated = i + 1, repeated + 1
        if end and repeated >= least:
            found.append((at, end))
        at = end or at + 1
    return found


def find_secrets(documents: DataFrame, rules: tuple = RULES) -> DataFrame:
    """(doc_id, found): each row's secrets as (kind, start, end), by start, then in the rules' order."""
    together = compile_rules([pattern for _, pattern, _ in rules], anywhere=True)
    single = [compile_rules([pattern], anywhere=False) for _, pattern, _ in rules]
    resets = (together.next == 0).all(axis=0)
    kinds = [kind for kind, _, _ in rules]
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.diff(joined(batch.column(1))[1])
            for lo, hi in runs(sizes, 8 << 20):
                data, offsets = joined(batch.column(1).slice(lo, hi - lo))
                found: list[list] = [[] for _ in range(hi - lo)]
                starts, matched = reached(together, data, *stretches(data, offsets, resets)) if len(data) else (offsets[:0], offsets[:0])
                ends = np.append(starts[1:], len(data))
                for i in np.flatnonzero(matched):
                    begin, text = int(starts[i]), data[starts[i]:ends[i]].tobytes()
                    row = int(np.searchsorted(offsets, begin, side="right")) - 1
                    before = int(np.count_nonzero(data[offsets[row]:begin] & 0xC0 != 0x80))
                    for rule, (_, _, least) in enumerate(rules):
                        for a, b in rule_spans(single[rule], text, least):
                            a = before + len(text[:a].decode("utf-8", "ignore"))
                            b = before + len(text[:b].decode("utf-8", "ignore"))
                            found[row].append((a, rule, b))
                spans = [[{"kind": kinds[rule], "start": a, "end": b} for a, rule, b in sorted(row)] for row in found]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(lo, hi - lo).cast(pa.int64()), pa.array(spans, pa.list_(span))], ["doc_id", "found"])

    return documents.select("doc_id", "text").mapInArrow(
        work, "doc_id long, found array<struct<kind:string,start:long,end:long>>")


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Count and list the secrets of every text of the ``documents`` table."""
    found = find_secrets(spark.read.parquet(f"{tables}/documents.parquet"))

    def written(spans):
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    def count(kind):
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("found", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select(
        "doc_id", *map(count, BASE_KINDS),
        F.sha2(written(base), 256).alias("base_sha256"), written(F.col("found")).alias("spans"))
