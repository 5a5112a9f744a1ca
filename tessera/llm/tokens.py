"""Encoding whole texts with a tokenizer file of the ``tokenizers`` library.

Token boundaries never cross from a non-blank character to the space after it, so a text is cut
there and every distinct chunk is encoded once per Python worker. Where the tokenizer also starts a new
token at punctuation after a letter, texts are cut there too, so a word is the same chunk with and without
a comma. New words of letters alone are encoded many at once. The ids equal those of encoding the whole
text; natural text repeats its words, which makes this several times faster.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tessera.llm.batches import kept

# A space right after white space: there the text is not cut.
_RUN_OF_BLANKS = re.compile(r" (?<=\s )")
_CUT = re.compile(r"(?<!\s)(?= )")
# Punctuation right after a Latin or Cyrillic letter that stays one letter in lower case.
_MARK = re.compile("[.,;:!?](?<=[A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u012f\u0131-\u01bf\u0410-\u044f].)")
# Begins a chunk that no space precedes.
_GLUE = "\x01"
KEPT_CHUNKS = 400_000


class ChunkEncoder:
    """Texts to token ids, as bytes of little-endian unsigned 32-bit integers."""

    # Which ids begin a word after a space or, with ``suffixed``, end a word; None if the tokenizer doesn't mark words.
    edges: np.ndarray | None = None
    suffixed = False

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.blank = " " if self._ids([" a"]) != self._ids(["a"]) else ""
        self.known: dict[str, bytes] = {}
        splitter = self.tokenizer.pre_tokenizer
        added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        if splitter and not any(token.isalpha() or _MARK.search(token) for token in added) and all([span for _, span in splitter.pre_tokenize_str(f"ab{mark}")][:1] == [(0, 2)] for mark in ".,;:!?"):
            vocabulary = self.tokenizer.get_vocab()
            suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
            self.suffixed = bool(suffix)
            self.edges = np.zeros(max(vocabulary.values()) + 1, bool)
            self.edges[[i for token, i in vocabulary.items()
                        if (token.endswith(suffix) if suffix else token.startswith("\u0120"))]] = True

    def _ids(self, texts: list[str]) -> list[bytes]:
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", e.ids).tobytes() for e in encoded]

    def _word_ids(self, words: list[str]) -> list[bytes]:
        """The ids of words of letters, encoded as one text and told apart by the marks of their tokens."""
        ids = self._ids([" " + " ".join(words)])[0]
        at = np.flatnonzero(self.edges[np.frombuffer(ids, np.uint32)]) * 4
        # Every word has a mark, so where there are as many marks as words each has just one.
        if len(at) != len(words) or not self.suffixed and at[0]:
            return self._ids([self.blank + word for word in words])
        cuts = [0, *(at + 4).tolist()] if self.suffixed else [*at.tolist(), len(ids)]
        return [ids[a:b] for a, b in zip(cuts, cuts[1:])]

    def _learn(self, chunks: set[str]) -> None:
        words = [chunk for chunk in chunks if chunk.isalpha()] if self.edges is not None else []
        for i in range(0, len(words), 1000):
            part = words[i:i + 1000]
            self.known.update(zip(part, self._word_ids(part)))
        others = list(chunks.difference(words))
        for i in range(0, len(others), 1000):
            part = others[i:i + 1000]
            self.known.update(zip(part, self._ids([
                chunk[1:] if self.edges is not None and chunk[:1] == _GLUE else self.blank + chunk for chunk in part])))

    def encode(self, texts: Sequence[str | None]) -> list[bytes]:
        heads, tails, missing = [], [], set()
        known = self.known.get
        for text in texts:
            text = text or ""
            if self.edges is not None and _GLUE in text:
                heads.append(text)
                tails.append(b"")
                continue
            if self.blank and _RUN_OF_BLANKS.search(text):
                first, *rest = _CUT.split(text)
                rest = [chunk[1:] for chunk in rest]
            else:
                if self.edges is not None:
                    text = _MARK.sub(f" {_GLUE}\\g<0>", text)
                first, *rest = text.split(" ")
            heads.append(first)
            found = list(map(known, rest))
            if None in found:
                missing.update(chunk for chunk, ids in zip(rest, found) if ids is None)
                tails.append(rest)
            else:
                tails.append(b"".join(found))
        self._learn(missing)
        known = self.known.__getitem__
        out = [head + (rest if isinstance(rest, bytes) else b"".join(map(known, rest)))
               for head, rest in zip(self._ids(heads), tails)]
        if len(self.known) > KEPT_CHUNKS:
            # Chunks of these texts stay known; among them are the frequent ones.
            recent = {chunk for rest in tails if not isinstance(rest, bytes) for chunk in rest}
            self.known = {chunk: self.known[chunk] for chunk in recent}
        return out


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file; the folder defaults to the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encoder(path: str) -> ChunkEncoder:
    return kept(f"encoder {path}", lambda: ChunkEncoder(path))


def encoded_batches(path: str, end_id: int, narrow: bool = False) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function that turns batches of (doc_id, text) into those that :func:`encode_documents` describes."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = array("I", [end_id]).tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, 250):
                part = batch.slice(at, 250)
                ids = [found + end for found in encoder(path).encode(part.column(1).to_pylist())]
                sizes = [len(x) // 4 for x in ids]
                if narrow:
                    wide = [np.frombuffer(x, "<u4") for x in ids]
                    if max(x.max() for x in wide) > 0xFFFF:
                        raise ValueError(f"{path} has token ids over 65535, which 16 bits don't hold")
                    ids = [x.astype("<u2").tobytes() for x in wide]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).cast(pa.int64()), pa.array(sizes, pa.int64()), pa.array(ids, pa.binary())],
                    ["doc_id", "n_tokens", "ids"])

    return work


def encode_documents(documents: DataFrame, path: str, end_id: int, narrow: bool = False) -> DataFrame:
    """(doc_id, n_tokens, ids): every text's ids followed by ``end_id``; a null text counts as empty.

    ``ids`` holds unsigned little-endian integers of 32 bits, or of 16 where ``narrow`` is set; ids that need more are
    an error then.
    """
    return documents.select("doc_id", "text").mapInArrow(
        encoded_batches(path, end_id, narrow), "doc_id long, n_tokens long, ids binary")
