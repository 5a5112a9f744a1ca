"""Mined phrases compared with plain counting of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter

from tessera.llm import counters, phrases

SCHEMA = "doc_id long, text string, lang string, n int, rank string, phrase string"
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def plain_phrases(rows, least=10, most=2000):
    counts, totals = Counter(), Counter()
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    found = {}
    for (lang, *words), a in counts.items():
        if len(words) < 2 or a < least:
            continue
        cuts = [(1_000_000 * a * a // (counts[lang, *words[:k]] * counts[lang, *words[k:]]), k) for k in range(1, len(words))]
        score, k = min(cuts)
        found[lang, " ".join(words)] = (a, counts[lang, *words[:k]], counts[lang, *words[k:]], score)
    inside = {(lang, part) for (lang, phrase), (n, *_) in found.items() if phrase.count(" ") == 2
              for part in (phrase.rsplit(" ", 1)[0], phrase.split(" ", 1)[1]) if 100 * n >= 50 * found[lang, part][0]}
    result = []
    for lang in totals:
        rows = sorted((-s, -a, p.encode(), a, l, r, s) for (at, p), (a, l, r, s) in found.items() if at == lang and (at, p) not in inside)
        result += [(lang, i, p.decode(), a, l, r, totals[lang], s) for i, (_, _, p, a, l, r, s) in enumerate(rows[:most], 1)]
    return sorted(result)


def made_up_rows():
    """Texts made up for the test: words of all lengths, odd white space and marks, two languages and none."""
    draw = random.Random(3)
    words = ["a", "The", "MILL", "éclair", "extraordinarily", "extraordinaril", "river-bank", "中文", "x" * 40, "\x01", "12345678", "123456789"]
    ends = [" "] * 9 + ["  ", "\t", ". ", ",", "\n", "\r\n", " ! ", "\x0b"]
    rows = [(i, "".join(draw.choice(words) + draw.choice(ends) for _ in range(draw.randrange(60))), draw.choice(["en", "de", None, "und", ""]),
             0, "own", "own") for i in range(400)]
    return rows + [(900, None, "en", 0, "", ""), (901, "", "de", 0, "", ""), (902, "new york " * 5000, "en", 0, "", ""), (903, ".", "fr", 0, "", "")]


def test_phrases_equal_plain_counting(spark):
    rows = made_up_rows()
    documents = spark.createDataFrame(rows, SCHEMA).repartition(3)
    expected = plain_phrases(rows)
    assert len(expected) > 100
    found = phrases.mine_phrases(documents)
    assert sorted(map(tuple, found.collect())) == expected
    few = phrases.mine_phrases(documents, least=25, most=4)
    assert sorted(map(tuple, few.collect())) == plain_phrases(rows, 25, 4)


def test_a_full_table_of_counters_loses_nothing(spark, monkeypatch):
    # With a few counters nearly all places look frequent, so every phrase is counted.
    monkeypatch.setattr(counters, "SECTION", 16)
    monkeypatch.setattr(counters, "MOST_SECTIONS", 2)
    rows = made_up_rows()
    found = phrases.mine_phrases(spark.createDataFrame(rows, SCHEMA))
    assert sorted(map(tuple, found.collect())) == plain_phrases(rows)


def test_sample_tables_and_no_rows(spark, sf0001, tmp_path):
    documents = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text", "lang")
    found = phrases.document_phrases(spark, sf0001)
    assert found.dtypes == [("lang", "string"), ("rank", "int"), ("phrase", "string"), *((c, "bigint") for c in ("a", "l", "r", "n", "score"))]
    assert sorted(map(tuple, found.collect())) == plain_phrases([tuple(r) for r in documents.collect()])
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert phrases.document_phrases(spark, str(tmp_path)).count() == 0
