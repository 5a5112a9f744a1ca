"""Secrets in texts that no byte divides."""

from __future__ import annotations

import re

from tessera.llm.secrets import LONGEST, find_secrets


def test_secrets_across_cuts_of_long_texts(spark):
    # Made-up keys and hexadecimal runs, placed on and around every place where a long text is cut.
    key, run = "AKIA" + "Q7" * 10, "0123456789abcdef" * 2
    texts = []
    for shift in range(0, 33, 4):
        text = "x" * (LONGEST - shift) + key + "x" * (LONGEST - len(key)) + run + "x" * 50
        texts.append((shift, text))
    texts.append((99, "ab12" * LONGEST))
    found = {r.doc_id: [tuple(s) for s in r.found] for r in find_secrets(spark.createDataFrame(texts, "doc_id LONG, text STRING")).collect()}
    for doc_id, text in texts:
        expected = [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]{16,}", text)] + [("hex", *m.span()) for m in re.finditer("[0-9a-f]{24,}", text)]
        assert expected and found[doc_id] == expected
