"""Exact token counts of whole texts, without making the tokens.

A byte-level vocabulary splits a text into words and then merges each word's
bytes pair by pair, always the pair of the lowest rank. Here the new words of
many texts lie in one array, each a run of symbols. In every round all words
merge their own lowest pair at once, wherever it occurs, until no pair of any
word can be merged. What counts is how many symbols are left. Counts of words
seen before are looked up.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator, Sequence
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlens.llm.words import blocks

#: Letters, numbers and spaces up to the end of the Latin letters.
LETTERS, NUMBERS, SPACES = "A-Za-zªµºÀ-ÖØ-öø-ɏ", "0-9²³¹¼-¾", "\t-\r \x85\xa0"
#: How byte-level vocabularies of this family split such a text into words.
WORD = re.compile(f"'(?:[stmd]|re|ve|ll)| ?[{LETTERS}]+| ?[{NUMBERS}]+| ?[^{SPACES}{LETTERS}{NUMBERS}]+|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+")
#: Classes of further characters differ between Unicode versions, so the vocabulary's library splits texts that hold them.
BEYOND_LATIN = re.compile("[ɐ-\U0010ffff]")
#: Characters of a long text that are split at a time, and where it can be cut: a word always starts at such a space.
SPAN = 1 << 20
CUT = re.compile(r"[!-~](?= [!-~])")
#: Words whose counts are kept before the older half goes.
TABLE_ROWS = 1_000_000
NO_PAIR = np.iinfo(np.int32).max


def byte_characters() -> dict[str, int]:
    """The characters that stand for bytes in byte-level vocabularies: visible ones for themselves, others from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}


class PairMerger:
    """Merges the bytes of many words at once by the ranks of a vocabulary file."""

    def __init__(self, model: dict):
        ids = model["vocab"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.base = max(ids.values()) + 2  # the last id ends every word
        left, right = (np.array([ids[p[side]] for p in pairs], np.int64) for side in (0, 1))
        keys = left * self.base + right
        self.merged = np.array([ids[a + b] for a, b in pairs], np.int64)
        self.ranks = np.argsort(keys, kind="stable").astype(np.int32)
        self.keys = keys[self.ranks]
        names = byte_characters()
        self.bytes = np.zeros(256, np.int64)
        self.bytes[list(names.values())] = [ids[c] for c in names]

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left * self.base + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], NO_PAIR)

    def counts(self, words: Sequence[bytes]) -> np.ndarray:
        """Symbols left of each word; words are not empty."""
        out = np.zeros(len(words), np.int64)
        symbols = self.bytes[np.frombuffer(b"".join(words), np.uint8)]
        sizes, names = np.array([len(w) for w in words], np.int64), np.arange(len(words))
        while len(names):
            left, best, starts = self._merge(symbols, sizes)
            out[names] = np.add.reduceat(left, starts, dtype=np.int64)
            keep = best < NO_PAIR
            symbols = symbols[left & np.repeat(keep, sizes)]
            sizes, names = out[names][keep], names[keep]
        return out

    def _merge(self, symbols: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Merge within ``symbols`` until half of them are merged or belong to finished words.

        Returns which symbols are left, the lowest rank that each word can
        still merge, and where each word starts.
        """
        n = len(symbols)
        ends = np.cumsum(sizes)
        starts = ends - sizes
        after, before = np.arange(1, n + 2), np.arange(-1, n)
        after[ends - 1] = before[starts] = after[n] = n
        own = np.append(symbols, self.base - 1)
        left, rank = np.ones(n, bool), self._rank(own, own[after])
        while True:
            best = np.minimum.reduceat(rank[:n], starts)
            if 2 * np.add.reduceat(left, starts, dtype=np.int64)[best < NO_PAIR].sum() <= n:
                symbols[:] = own[:n]
                return left, best, starts
            first = np.flatnonzero((rank[:n] == np.repeat(best, sizes)) & (rank[:n] < NO_PAIR))
            first = self._apart(first, after)
            second = after[first]
            third = after[second]
            own[first] = self.merged[rank[first]]
            after[first], before[third] = third, first
            left[second], rank[second] = False, NO_PAIR
            touched = np.concatenate([first, before[first]])
            rank[touched] = self._rank(own[touched], own[after[touched]])

    @staticmethod
    def _apart(first: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Pairs without those that begin with the end of the pair before them, counted from the left (as in ``aaa``)."""
        joined = np.append(False, first[1:] == after[first[:-1]])
        if not joined.any():
            return first
        k = np.arange(len(first))
        return first[(k - np.maximum.accumulate(np.where(joined, 0, k))) % 2 == 0]


class TokenCounter:
    """Counts tokens by a vocabulary file, and remembers the counts of recent words."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            known = json.load(file)
        self.merger = PairMerger(known["model"])
        self.special = re.compile("|".join(re.escape(t["content"]) for t in known["added_tokens"]) or "(?!)")
        self.split = Tokenizer.from_file(path).pre_tokenizer.pre_tokenize_str
        self.table: dict[str, int] = {}
        self.older: dict[str, int] = {}

    def words(self, text: str) -> Iterator[list[str]]:
        """The words of a text, a list for each span of it; special tokens are left out."""
        for part in self.special.split(text):
            start = 0
            while start < len(part):
                cut = CUT.search(part, start + SPAN)
                end = cut.end() if cut else len(part)
                span = part[start:end]
                yield WORD.findall(span) if not BEYOND_LATIN.search(span) else [span[a:b] for _, (a, b) in self.split(span)]
                start = end

    def _learn(self, words: set[str]) -> None:
        if len(self.table) > TABLE_ROWS // 2:
            self.older, self.table = self.table, {}
        new = []
        for word in words:
            if word in self.older:
                self.table[word] = self.older[word]
            else:
                new.append(word)
        if new:
            self.table.update(zip(new, self.merger.counts([w.encode() for w in new]).tolist()))

    def count(self, texts: Sequence[str]) -> list[int]:
        """Tokens of each text, special ones that are spelt out in it included."""
        spans = [(k, words) for k, text in enumerate(texts) for words in self.words(text)]
        out = [len(self.special.findall(text)) for text in texts]
        new = {w for w in set(chain.from_iterable(words for _, words in spans)) if w not in self.table}
        if new:
            kept = self.table
            self._learn(new)
            if self.table is not kept:  # a new table was begun; bring over the other words of these texts
                self.table.update((w, kept[w]) for _, words in spans for w in words if w in kept)
        for k, words in spans:
            out[k] += sum(map(self.table.__getitem__, words))
        return out


@cache
def counter_of(path: str) -> TokenCounter:
    """The counter of this Python process for a vocabulary file; later tasks go on with its words."""
    return TokenCounter(path)


def _counted(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = counter_of(path)
        for batch in blocks(batches, "text"):
            texts = pc.fill_null(batch.column("text"), "")
            sizes = pc.binary_length(texts).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("id"), sizes, pa.array(counter.count(texts.to_pylist()), pa.int64())], ["id", "n_bytes", "n_tokens"])

    return run


def token_counts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", tokenizer: str | None = None) -> DataFrame:
    """Per row: its id, ``n_bytes`` (UTF-8) and ``n_tokens`` of the whole text.

    ``tokenizer`` is a byte-level vocabulary file, whose library gives the
    same counts with its default settings and no tokens added at the ends. A
    missing or empty text has none. Repeated rows and null ids are kept, and
    other columns are ignored.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(_counted(path), f"id {kind}, n_bytes long, n_tokens long").withColumnRenamed("id", id_column)
