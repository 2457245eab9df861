"""Secrets in texts: fixed patterns, and random strings told apart by Markov models.

Three patterns find assignments to names such as ``password``, access keys
and long hexadecimal strings. Their matches are labelled samples of random
strings; all other runs of letters and digits in the corpus are samples of
ordinary words and identifiers. Character pairs are counted in both, over all
texts, and give two Markov models. A further string is reported when the
models' log-likelihood ratio says that it is random, as a whole or in a stretch
between characters such as ``/`` and ``-`` that join it to ordinary words.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlens.llm.words import STARTS_CHARACTER, Words, blocks

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
LEAST_VALUE = 12

ALPHABET = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
SIZE = len(ALPHABET)
LEAST_RANDOM = 16
#: Both kinds of string use these between their parts, so pairs with them say nothing.
JOINERS = [ALPHABET.index(c) for c in b"+/_=-"]
#: Pairs per character assumed beforehand: for random strings spread evenly, for
#: ordinary ones as often as each character occurs. Few samples leave usable models.
SMOOTHING = {"random": 20.0 * SIZE, "ordinary": 5.0}

#: Program names write the same words in capitals or joined by them. A lower-case pair
#: counts this often again in capitals, after a capital, and as the joint of two words.
CAPITALS, INITIALS, HUMPS = 0.2, 0.1, 0.03
#: A string counts as random from this part of the way between the means of ordinary and random ones.
LIMIT = 0.6

#: A part between joining characters that is shorter says nothing by itself and goes with a random one beside it.
LEAST_PART = 4

_CODES = np.full(256, SIZE, np.int64)
_CODES[np.frombuffer(ALPHABET, np.uint8)] = np.arange(SIZE)
_JOINS = np.isin(np.arange(SIZE + 1), JOINERS)

SPANS = "array<struct<kind:string,start:long,end:long>>"


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """Spans of the fixed patterns as (start, end, index in ``KINDS``), ends exclusive, by start."""
    found = []
    if ":" in text or "=" in text:
        found += [(*m.span(), 0) for m in ASSIGN.finditer(text) if len(m[2]) >= LEAST_VALUE]
    found += [(*m.span(), 1) for m in ACCESS.finditer(text)]
    found += [(*m.span(), 2) for m in HEX.finditer(text)]
    return sorted(found, key=lambda x: (x[0], x[2]))


def pair_counts(strings: bytes) -> np.ndarray:
    """How often each character of the alphabet follows another; other bytes divide strings."""
    codes = _CODES[np.frombuffer(strings, np.uint8)]
    return np.bincount(codes[:-1] * (SIZE + 1) + codes[1:], minlength=(SIZE + 1) ** 2)


def _samples(batches):
    for batch in blocks(batches, "text"):
        everything, random = np.zeros((SIZE + 1) ** 2, np.int64), []
        for text in batch.column("text").to_pylist():
            if text:
                everything += pair_counts(text.encode())
                random += [text[a:b].split("=")[-1].split(":")[-1].strip(" \"'") for a, b, _ in base_spans(text)]
        secret = pair_counts("\n".join(random).encode()) if random else np.zeros_like(everything)
        ordinary = np.maximum(everything - secret, 0)
        pair = np.flatnonzero(everything)
        yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(secret[pair]), pa.array(ordinary[pair])], ["pair", "random", "ordinary"])


def with_names(ordinary: np.ndarray) -> np.ndarray:
    """Pair counts of ordinary strings with those that program names made of the same words would add."""
    upper, lower = slice(0, 26), slice(26, 52)
    words = ordinary[lower, lower]
    joints = np.outer(words.sum(axis=0), words.sum(axis=1)) / max(words.sum(), 1.0)
    out = ordinary.copy()
    out[upper, upper] += CAPITALS * words
    out[upper, lower] += INITIALS * words
    out[lower, upper] += HUMPS * joints
    return out


def fit_ratio(pairs: np.ndarray, random: np.ndarray, ordinary: np.ndarray) -> np.ndarray:
    """Log-likelihood ratio of each character pair between random and ordinary strings.

    Ratios are counted from a limit between the means that the two models
    expect of their own strings, so a string whose mean is positive is random.
    """
    logs, weights = [], []
    for kind, counts in (("random", random), ("ordinary", ordinary)):
        table = np.zeros((SIZE + 1) ** 2)
        table[pairs] = counts
        table = table.reshape(SIZE + 1, SIZE + 1)[:SIZE, :SIZE]
        table = with_names(table) if kind == "ordinary" else table
        single = table.sum(axis=0) + 1 if kind == "ordinary" else np.ones(SIZE)
        table = table + SMOOTHING[kind] * single / single.sum()
        logs.append(np.log(table / table.sum(axis=1, keepdims=True)))
        weights.append(table / table.sum())
    pair_ratio = logs[0] - logs[1]
    pair_ratio[JOINERS, :] = 0
    pair_ratio[:, JOINERS] = 0
    random_mean, ordinary_mean = ((weight * pair_ratio).sum() for weight in weights)
    limit = LIMIT * random_mean + (1 - LIMIT) * ordinary_mean
    ratio = np.zeros((SIZE + 1, SIZE + 1))
    ratio[:SIZE, :SIZE] = pair_ratio - limit
    return ratio


def train_ratio(docs: DataFrame, text_column: str = "text") -> np.ndarray:
    """Models from the labelled samples of all texts; a table of 68 by 68 numbers."""
    counted = docs.select(F.col(text_column).alias("text")).mapInArrow(_samples, "pair long, random long, ordinary long")
    rows = counted.groupBy("pair").agg(F.sum("random"), F.sum("ordinary")).collect()
    columns = np.array([tuple(r) for r in rows], np.int64).reshape(-1, 3).T
    return fit_ratio(*columns)


def best_stretches(scores: list[float]) -> list[tuple[int, int]]:
    """Stretches of the highest sums, first and last place inclusive, none of which gains by growing or splitting."""
    found: list[tuple[int, int, float, float, int]] = []  # first, last, sum before the first, sum up to the last, place of the nearest lower start
    total = 0.0
    for k, score in enumerate(scores):
        before, total = total, total + score
        if score <= 0:
            continue
        first = k
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= before:
                j = found[j][4]
            if j < 0 or found[j][3] >= total:
                break
            first, _, before, _, _ = found[j]
            del found[j:]
        found.append((first, k, before, total, j))
    return [(a, b) for a, b, _, _, _ in found]


def random_stretches(codes: np.ndarray, known: np.ndarray, ratio: np.ndarray) -> list[tuple[int, int]]:
    """Random stretches of one run of the alphabet, without the characters that are ``known`` as secrets.

    A longer run has more stretches to choose from, so a stretch needs evidence
    that outweighs their number.
    """
    pairs = ratio[codes[:-1], codes[1:]]
    if not known.any() and pairs.mean() > 0:
        return [(0, len(codes))]
    joins = _JOINS[codes] & ~known
    if not known.any() and not joins.any():
        return []
    kind = np.where(joins, 2, known)
    cuts = np.flatnonzero(np.diff(kind)) + 1
    parts = [(a, b) for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(codes)]) if kind[a] != 2]
    sums = [float(pairs[a : b - 1].sum()) for a, b in parts]
    within = np.where(joins[:-1] | joins[1:], 0.0, pairs)
    least = 2 * np.log(len(codes))
    held = [bool(known[a]) for a, _ in parts]
    short = lambda k: 0 <= k < len(parts) and not held[k] and parts[k][1] - parts[k][0] < LEAST_PART
    out = []
    for first, last in best_stretches(sums):
        if parts[last][1] - parts[first][0] < LEAST_RANDOM:
            continue
        while not held[first] and short(first - 1):
            first -= 1
        while not held[last] and short(last + 1):
            last += 1
        a, b = parts[first][0], parts[last][1]
        edges = np.flatnonzero(np.diff(np.concatenate([[True], known[a:b], [True]]).astype(np.int8))) + a
        for start, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
            free = np.flatnonzero(~joins[start:end])
            if len(free) and within[start : end - 1].sum() > least:
                out.append((start + int(free[0]), start + int(free[-1]) + 1))
    return sorted(set(out))


def random_spans(texts: pa.Array, ratio: np.ndarray, base: list[list[tuple[int, int, int]]]) -> list[list[tuple[int, int, int]]]:
    """Per text, the random strings in long runs of the alphabet, in code points and outside the ``base`` spans."""
    words = Words(texts)
    codes = _CODES[words.bytes]
    points = np.concatenate([[0], np.cumsum(STARTS_CHARACTER[words.bytes])])
    known = np.zeros(len(codes), bool)
    for text, spans in enumerate(base):
        for a, b, kind in spans:
            first, last = np.searchsorted(points, points[words.offsets[text]] + np.array([a, b]), side="right") - 1
            known[first:last] = True
            if KINDS[kind] == "assign":  # it ends with its run, and what stands before it is a name
                codes[first:last] = SIZE
    inside = np.concatenate([[False], codes < SIZE, [False]])
    edge = np.zeros(len(codes) + 1, bool)
    edge[words.offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    long = ends - starts >= LEAST_RANDOM
    out: list[list[tuple[int, int, int]]] = [[] for _ in range(len(texts))]
    for start, end in zip(starts[long], ends[long]):
        for a, b in random_stretches(codes[start:end], known[start:end], ratio):
            text = int(np.searchsorted(words.offsets, start, side="right")) - 1
            first = points[words.offsets[text]]
            out[text].append((int(points[start + a] - first), int(points[start + b] - first), 3))
    return out


def spans_of(texts: pa.Array, ratio: np.ndarray) -> list[list[tuple[int, int, int]]]:
    """All spans of each text: those of the patterns, and random strings outside them."""
    base = [base_spans(text or "") for text in texts.to_pylist()]
    return [sorted(a + b, key=lambda x: (x[0], x[2])) for a, b in zip(base, random_spans(texts, ratio, base))]


def find_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", ratio: np.ndarray | None = None) -> DataFrame:
    """``id_column`` and ``secrets`` of every text: kind, start and end of each span.

    Positions are code points and ends are exclusive; spans are sorted by
    start, then in the order of ``KINDS``. A missing or empty text has none.
    The models are trained on ``docs`` unless ``ratio`` gives them.
    """
    ratio = train_ratio(docs, text_column) if ratio is None else ratio
    kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def run(batches):
        for batch in blocks(batches, "text"):
            spans = [[{"kind": KINDS[k], "start": a, "end": b} for a, b, k in x] for x in spans_of(batch.column("text"), ratio)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(spans, pa.list_(kind))], ["id", "secrets"])

    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return texts.mapInArrow(run, f"id {docs.schema[id_column].dataType.simpleString()}, secrets {SPANS}").withColumnRenamed("id", id_column)


def redact(text: str, spans: list[tuple[int, int, int]], mark: str = "[secret]") -> str:
    """The text with each span, or run of overlapping spans, replaced by ``mark``."""
    parts, at, end = [], 0, -1
    for a, b, _ in spans:
        if a >= end:
            parts += [text[at:a], mark]
        end = max(end, b)
        at = end
    return "".join(parts) + text[at:]


def redact_secrets(docs: DataFrame, text_column: str = "text", ratio: np.ndarray | None = None) -> DataFrame:
    """``docs`` with all rows and columns, secrets in the texts replaced; missing texts stay missing."""
    ratio = train_ratio(docs, text_column) if ratio is None else ratio
    place = docs.columns.index(text_column)

    def run(batches):
        for batch in blocks(batches, text_column):
            texts = batch.column(place)
            clean = [t if t is None else redact(t, s) for t, s in zip(texts.to_pylist(), spans_of(texts, ratio))]
            yield pa.RecordBatch.from_arrays([pa.array(clean, texts.type) if i == place else c for i, c in enumerate(batch.columns)], batch.schema.names)

    return docs.mapInArrow(run, docs.schema)
