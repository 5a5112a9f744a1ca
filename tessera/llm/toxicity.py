"""Scoring texts for toxicity with a weighted finite-state grammar over clauses.

Words are read as symbols: insult, threat, target, negation, report (a verb of saying) or other.
One small transducer tracks each context: whether the clause aims at somebody, whether the last words negate,
whether the clause reports another's speech. They are composed into one table. Running a clause
through it gives every insult or threat its context, so "you idiot" and "never said idiot" count
differently. A text's score is a logistic function of its matched clauses per context.

The word lists here are a start. Further insults are learned from labelled rows as word stems,
which covers inflected forms and other languages; the contexts' weights are learned from labelled
rows that the stems were not drawn from. Near copies of one text count as one piece of evidence.
At most ``MAX_LABELLED`` labelled rows are used for learning; every text is scored whole.

Null and empty texts get the score of a text without matches; rows with null or repeated ids are
scored like others; without labelled rows the built-in lists and weights hold.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import product
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import shared_folder

MAX_LABELLED = 20_000
STEM_SIZES = (4, 5, 6)
LEAST_EVIDENCE = 4.0
LEAST_PRECISION = 0.8

INSULTS = "idiot moron stupid imbecile scum loser dumbass idiota imbécil estúpido idiot dummkopf abschaum crétin abruti"
THREATS = "kill hurt shoot stab strangle töten umbringen erschießen tuer égorger matar apuñalar"
TARGETS = "you your he she they them du dich dir ihr euch sie tu toi vous il elle ils tú te usted ustedes ellos"
NEGATIONS = "not no never isn't aren't nicht kein keine nie pas jamais aucun nunca jamás tampoco"
REPORTS = "said says called wrote quoted sagte schrieb nannte dit écrit appelé dijo llamó escribió"
OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT = range(6)
CLAUSE_END = 8
_EDGE = ".,;:!?\"'()[]{}<>*%$&#~|-_…«»“”„¡¿"
_NEGATED_WORDS = 3

# Each context's transducer: its states, and the state after each symbol where that changes.
AIMED = (2, {(s, TARGET): 1 for s in range(2)})
REPORTED = (2, {(s, REPORT): 1 for s in range(2)})
NEGATED = (_NEGATED_WORDS + 1, {(s, x): max(s - 1, 0) for s in range(_NEGATED_WORDS + 1) for x in range(6)}
           | {(s, NEGATION): _NEGATED_WORDS for s in range(_NEGATED_WORDS + 1)})
N_CONTEXTS = 8
# Log-odds that a text starts with and that matched clauses add, before any labels: by type, then context
# (bit 0 aimed, bit 1 reported, bit 2 negated).
PRIOR = np.array([-3.0] + [5.0, 6.0, 2.5, 3.0, 2.0, 2.5, 1.5, 2.0] + [0.5, 5.0, 0.0, 2.0, 0.0, 1.5, 0.0, 1.0])


def compose(*machines: tuple[int, dict]) -> tuple[list[list[int]], list[int]]:
    """Run transducers side by side as one: next state by state and symbol, and each state's contexts as bits."""
    states = list(product(*(range(n) for n, _ in machines)))
    number = {s: i for i, s in enumerate(states)}
    step = [[number[tuple(moves.get((one, x), one) for one, (_, moves) in zip(s, machines))] for x in range(6)]
            for s in states]
    return step, [sum((one > 0) << bit for bit, one in enumerate(s)) for s in states]


@dataclass
class Grammar:
    """Stems and words with their symbols, and the weights of matched clauses."""

    stems: dict[str, float] = field(default_factory=dict)
    weights: np.ndarray = field(default_factory=PRIOR.copy)

    def __post_init__(self):
        lists = {INSULT: INSULTS, THREAT: THREATS, TARGET: TARGETS, NEGATION: NEGATIONS, REPORT: REPORTS}
        self.words = {w: s for s, words in lists.items() for w in words.split()}


# Words whose symbols a scorer remembers.
KNOWN_WORDS = 100_000


class Scorer:
    """Counts a text's matched clauses per type and context."""

    def __init__(self, grammar: Grammar):
        self.grammar = grammar
        self.step, self.context = compose(AIMED, REPORTED, NEGATED)
        self.codes: dict[str, int] = {}

    def code(self, token: str) -> int:
        word = token.strip(_EDGE)
        symbol = self.grammar.words.get(word, OTHER)
        if not symbol and ("=" + word in self.grammar.stems or any(word[:n] in self.grammar.stems for n in STEM_SIZES)):
            symbol = INSULT
        return symbol + (CLAUSE_END if token[-1] in ".!?;" else 0)

    def features(self, text: str | None) -> np.ndarray:
        tokens = (text or "").lower().split()
        if len(self.codes) > KNOWN_WORDS:
            self.codes.clear()
        for token in set(tokens).difference(self.codes):
            self.codes[token] = self.code(token)
        codes = bytes(map(self.codes.__getitem__, tokens))
        found = np.zeros(2 * N_CONTEXTS)
        at = 0
        while (hit := min((i for x in (INSULT, THREAT, INSULT + CLAUSE_END, THREAT + CLAUSE_END)
                           if (i := codes.find(x, at)) >= 0), default=-1)) >= 0:
            begin = max((codes.rfind(x + CLAUSE_END, 0, hit) for x in range(6)), default=-1) + 1
            end = min((i for x in range(6) if (i := codes.find(x + CLAUSE_END, hit)) >= 0), default=len(codes) - 1) + 1
            self.run_clause(codes[begin:end], found)
            at = end
        return np.log1p(found)

    def run_clause(self, codes: bytes, found: np.ndarray) -> None:
        """Add the clause's matches. A target may follow the insult, so the clause is aimed if it names one anywhere."""
        aimed = any(code & 7 == TARGET for code in codes)
        state = 0
        for code in codes:
            symbol = code & 7
            if symbol in (INSULT, THREAT):
                found[(symbol - INSULT) * N_CONTEXTS + (self.context[state] | aimed)] += 1
            state = self.step[state][symbol]

    def score(self, text: str | None) -> float:
        odds = self.grammar.weights[0] + self.features(text) @ self.grammar.weights[1:]
        return float(1 / (1 + np.exp(-np.clip(odds, -30, 30))))


def _stems_of(text: str | None) -> set[str]:
    words = {t.strip(_EDGE) for t in set((text or "").lower().split())}
    words = {w for w in words if len(w) >= 4 and w.isalpha()}
    return {w[:n] for w in words for n in STEM_SIZES if len(w) >= n} | {"=" + w for w in words}


def _fingerprints(text: str | None, n: int = 4) -> list[int]:
    """The least hash of three words in a row, under several hashes: near copies mostly agree on them."""
    words = (text or "").lower().split()
    rows = np.array([crc32(" ".join(words[i:i + 3]).encode()) for i in range(max(1, len(words) - 2))], np.uint64)
    return [int(((rows * np.uint64(2 * k + 0x9E3779B97F4A7C15) >> np.uint64(20)) & np.uint64(0xFFFFFFFF)).min()) for k in range(n)]


def learn_stems(labelled: DataFrame) -> dict[str, float]:
    """Word stems that mark toxic texts: (text, toxic) rows to stem and precision.

    All stems with enough evidence are kept; the rows are a bounded sample, so the stems are bounded too.
    """
    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0).to_pylist()
            rows = np.array([_fingerprints(t) for t in texts], np.int64).reshape(-1, 4)
            yield pa.RecordBatch.from_arrays([pa.array(rows[:, k]) for k in range(4)], list("abcd"))

    # The sample is bounded, so its fingerprints are too.
    found = np.array(labelled.where("toxic = 1").select("text").mapInArrow(prints, "a long, b long, c long, d long")
                     .collect(), np.int64).reshape(-1, 4)
    copies = [dict(zip(*(x.tolist() for x in np.unique(column, return_counts=True)))) for column in found.T]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        toxic, clean = Counter(), Counter()
        for batch in batches:
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if label == 1:
                    share = 1 / max(n.get(p, 1) for n, p in zip(copies, _fingerprints(text)))
                    for stem in _stems_of(text):
                        toxic[stem] += share
                else:
                    clean.update(_stems_of(text))
        stems = list(toxic.keys() | clean.keys())
        yield pa.RecordBatch.from_arrays(
            [pa.array(stems, pa.string()), pa.array([float(toxic[s]) for s in stems], pa.float64()),
             pa.array([float(clean[s]) for s in stems], pa.float64())], ["stem", "toxic", "clean"])

    precision = F.col("toxic") / (F.col("toxic") + F.col("clean") + 0.3)
    rows = labelled.select("text", "toxic").mapInArrow(count, "stem string, toxic double, clean double") \
        .groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")) \
        .where((F.col("toxic") >= LEAST_EVIDENCE) & (precision >= LEAST_PRECISION)) \
        .select("stem", precision.alias("precision")).orderBy("stem").collect()
    stems = dict(rows)
    return {s: p for s, p in stems.items() if not any(s.lstrip("=")[:n] in stems for n in STEM_SIZES if n < len(s))}


def fit_weights(features: np.ndarray, toxic: np.ndarray, pull: float = 0.1) -> np.ndarray:
    """Logistic regression by Newton steps, drawn towards the built-in weights where rows say little."""
    x = np.column_stack([np.ones(len(features)), features])
    weights = PRIOR.copy()
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - toxic) + pull * (weights - PRIOR)
        bend = (x * (p * (1 - p))[:, None]).T @ x + pull * np.eye(len(weights))
        change = np.linalg.solve(bend, slope)
        change *= min(1.0, 2.0 / max(np.abs(change).max(), 1e-12))
        weights = weights - change
        if np.abs(change).max() < 1e-6:
            break
    return weights


def learn_grammar(labelled: DataFrame) -> Grammar:
    """Learn from (doc_id, text, toxic) rows, a bounded sample; four fifths give the stems, the rest the weights."""
    shared_folder(labelled.sparkSession)
    labelled = labelled.where(F.col("toxic").isin(0, 1)).checkpoint()
    fifth = F.pmod(F.xxhash64(F.lit("weights"), "doc_id"), F.lit(5)) == 0
    grammar = Grammar(learn_stems(labelled.where(~fifth)))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(grammar)
        for batch in batches:
            rows = [scorer.features(t).tolist() for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.float64())), batch.column(1)], ["x", "toxic"])

    rows = labelled.where(fifth).select("text", F.col("toxic").cast("double").alias("toxic")) \
        .mapInArrow(work, "x array<double>, toxic double").collect()
    if rows:
        grammar.weights = fit_weights(np.array([r.x for r in rows]), np.array([r.toxic for r in rows]))
    return grammar


def score_texts(documents: DataFrame, grammar: Grammar, into: str = "score") -> DataFrame:
    """Add a score from 0 to 1 to every row, in the column ``into``; higher means likelier toxic."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(grammar)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                scores = [scorer.score(t) for t in part.column("text").to_pylist()]
                yield part.append_column(into, pa.array(scores, pa.float64()))

    rows = documents.drop(into)
    return rows.mapInArrow(work, rows.withColumn(into, F.lit(None).cast("double")).schema)


def held_out() -> Column:
    """A fixed fifth of all documents, kept out of learning to measure the scores."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def labelled_documents(spark: SparkSession, documents: DataFrame, tables: str) -> DataFrame:
    """(doc_id, text, toxic) of the labelled documents that may be learned from: about ``MAX_LABELLED`` at most."""
    labels = spark.read.parquet(f"{tables}/labels.parquet").where(~held_out() & F.col("toxic").isNotNull())
    share = MAX_LABELLED / max(labels.count(), MAX_LABELLED)
    sample = labels.where(F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    return documents.select("doc_id", "text").join(F.broadcast(sample.select("doc_id", "toxic")), "doc_id")


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score every text of the ``documents`` table with a grammar learned from ``labels``."""
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    scored = score_texts(documents, learn_grammar(labelled_documents(spark, documents, tables)))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
