"""A text-quality classifier trained without hand labels.

Several simple labellers look at one trait each (symbols, capitals, repeated
words, exclamation marks, lists) and vote junk, good or nothing. An
expectation-maximisation fit over the vote patterns of all texts estimates how
each labeller votes on good texts and on each kind of junk, and with it the
probability that a text is junk. There is one kind of junk per labeller,
because a text full of symbols need not shout or repeat itself.
Those probabilities train a logistic scorer over hashed word shapes, which
then judges every text by itself.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlens.llm.quality_rules import SYMBOLS, repeated_words
from bizlens.llm.stages import stage
from bizlens.llm.words import Words, blocks, mix

FEATURES = 1024
#: Added to a text's length, so that the shapes of a few words weigh little.
FEW_WORDS = 6
#: Per labeller: the share from which it votes junk, and up to which it votes good.
LABELLERS = {
    "symbols": (0.10, 0.03),
    "capitals": (0.40, 0.15),
    "same_as_previous": (0.20, 0.05),
    "exclamations": (0.20, 0.05),
    "repeated_runs": (0.80, 0.20),
    "separators": (0.15, 0.03),
}
NO_VOTE, GOOD, JUNK = 0, 1, 2

_BYTES = np.arange(256)
_FLAGS = {
    "symbol": np.isin(_BYTES, np.frombuffer(SYMBOLS, np.uint8)),
    "capital": (_BYTES >= 65) & (_BYTES <= 90),
    "letter": ((_BYTES >= 97) & (_BYTES <= 122)) | ((_BYTES >= 65) & (_BYTES <= 90)) | (_BYTES >= 192),
    "exclamation": _BYTES == 33,
    "digit": (_BYTES >= 48) & (_BYTES <= 57),
}


def describe(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Trait shares (texts x labellers) and hashed word-shape frequencies (texts x ``FEATURES``)."""
    words = Words(texts)
    n = np.maximum(words.counts, 1)
    per_word = {k: words.per_word(flag[words.bytes]) for k, flag in _FLAGS.items()}
    hashes, text = words.hashes(), words.text_of_words()
    length = words.ends - words.starts
    same = np.zeros(len(hashes), bool)
    same[1:] = (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])
    again = repeated_words(words, hashes)
    loud = (per_word["capital"] >= 2) & (2 * per_word["capital"] > per_word["letter"])
    bare = (per_word["letter"] == 0) & (per_word["digit"] == 0)
    exclaims = per_word["exclamation"] > 0
    odd = per_word["symbol"] >= 2
    traits = np.stack([odd, loud, same, exclaims, again, bare], axis=1)
    total = np.concatenate([np.zeros((1, traits.shape[1]), np.int64), np.cumsum(traits, axis=0, dtype=np.int64)])
    shares = np.diff(total[words.word_offsets], axis=0) / n[:, None]
    shape = traits @ (1 << np.arange(traits.shape[1])) * 64 + np.minimum(length, 15) * 4 + (per_word["digit"] > 0) * 2 + (per_word["capital"] == 1)
    slot = (mix(shape.astype(np.uint64)) % np.uint64(FEATURES)).astype(np.int64)
    counts = np.bincount(text * FEATURES + slot, minlength=len(texts) * FEATURES).reshape(len(texts), FEATURES)
    return shares, np.sqrt(counts / (n[:, None] + FEW_WORDS))


def votes_of(shares: np.ndarray) -> np.ndarray:
    """Each text's votes as one number, two bits per labeller."""
    junk, good = np.array(list(LABELLERS.values())).T
    votes = np.where(shares >= junk, JUNK, np.where(shares <= good, GOOD, NO_VOTE))
    return votes @ (4 ** np.arange(len(LABELLERS)))


def fit_labellers(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Probability of junk for each vote pattern, by expectation-maximisation.

    Class 0 is good text; class k is the kind of junk that labeller k looks
    for. Starts from the junk votes themselves. Weak priors keep rates off 0
    and 1 and say that labellers seldom call good texts junk.
    """
    size = len(LABELLERS)
    votes = (patterns[:, None] // 4 ** np.arange(size)) % 4
    given = np.stack([votes == v for v in (NO_VOTE, GOOD, JUNK)], axis=2).astype(float)
    belongs = np.column_stack([(votes != JUNK).all(axis=1), votes == JUNK]).astype(float)
    belongs /= belongs.sum(axis=1, keepdims=True)
    prior = np.tile(np.array([1.0, 5.0, 1.0]), (size + 1, size, 1))
    prior[0] = [1.0, 20.0, 0.1]
    prior[np.arange(size) + 1, np.arange(size)] = [0.1, 0.1, 20.0]
    for _ in range(rounds):
        weight = belongs * counts[:, None]
        table = np.einsum("pk,plv->klv", weight, given) + prior
        table /= table.sum(axis=2, keepdims=True)
        share = (weight.sum(axis=0) + 1) / (counts.sum() + size + 1)
        logs = np.log(share) + np.einsum("plv,klv->pk", given, np.log(table))
        belongs = np.exp(logs - logs.max(axis=1, keepdims=True))
        belongs /= belongs.sum(axis=1, keepdims=True)
    return 1 - belongs[:, 0]


def fit_scorer(x: np.ndarray, junk: np.ndarray, rounds: int = 300, decay: float = 1e-4) -> np.ndarray:
    """Weights (the last one constant) of a logistic scorer for the given probabilities."""
    x = np.column_stack([x, np.ones(len(x))])
    weights, speed = np.zeros(x.shape[1]), np.zeros(x.shape[1])
    for _ in range(rounds):
        error = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30))) - junk
        speed = 0.9 * speed - 1.0 * (x.T @ error / len(x) + decay * weights)
        weights = weights + speed
    return weights


def _votes(batches):
    for batch in blocks(batches, "text"):
        shares, _ = describe(batch.column("text"))
        yield pa.RecordBatch.from_arrays([pa.array(votes_of(shares).astype(np.int64))], ["votes"])


def _shapes(batches):
    for batch in blocks(batches, "text"):
        shares, shapes = describe(batch.column("text"))
        rows = [x.tobytes() for x in shapes.astype(np.float32)]
        yield pa.RecordBatch.from_arrays([pa.array(votes_of(shares).astype(np.int64)), pa.array(rows, pa.binary())], ["votes", "shapes"])


def _trained(junk_by_votes: dict[int, float]):
    def run(batches):
        votes, rows = [], []
        for batch in batches:
            votes += batch.column("votes").to_pylist()
            rows += batch.column("shapes").to_pylist()
        if rows:
            x = np.frombuffer(b"".join(rows), np.float32).reshape(len(rows), FEATURES)
            weights = fit_scorer(x, np.array([junk_by_votes.get(v, 0.5) for v in votes]))
            yield pa.RecordBatch.from_arrays([pa.array([weights.tolist()], pa.list_(pa.float64()))], ["weights"])

    return run


def _score(shapes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(np.clip(shapes @ weights[:-1] + weights[-1], -30, 30)))


def _scores(weights: np.ndarray, junk_by_votes: dict[int, float]):
    def run(batches):
        for batch in blocks(batches, "text"):
            shares, shapes = describe(batch.column("text"))
            score = _score(shapes, weights)
            weak = [1 - junk_by_votes.get(v, 0.5) for v in votes_of(shares).tolist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(weak, pa.float64()), pa.array(score)], ["id", "weak_label", "score"])

    return run


def _good(weights: np.ndarray, text_column: str, threshold: float):
    def run(batches):
        for batch in blocks(batches, text_column):
            _, shapes = describe(batch.column(text_column))
            yield batch.filter(pa.array(_score(shapes, weights) >= threshold))

    return run


def train_quality(texts: DataFrame, training_rows: int = 8000) -> tuple[np.ndarray, dict[int, float]] | None:
    """Weights of the scorer and the probability of junk for each vote pattern; nothing if there are no texts."""
    patterns = texts.select("text").mapInArrow(_votes, "votes long").groupBy("votes").count().collect()
    if not patterns:
        return None
    seen, counts = np.array([p["votes"] for p in patterns]), np.array([p["count"] for p in patterns], float)
    junk = dict(zip(seen.tolist(), fit_labellers(seen, counts).tolist()))
    share = min(1.0, training_rows / counts.sum())
    picked = texts.select("text").where(F.pmod(F.xxhash64(F.coalesce("text", F.lit(""))), F.lit(1 << 30)) < int(share * (1 << 30)))
    picked = picked.distinct()  # a text that many rows share counts once
    shapes = stage(picked.mapInArrow(_shapes, "votes long, shapes binary"), "shapes").coalesce(1)
    fitted = shapes.mapInArrow(_trained(junk), "weights array<double>").first()
    return np.array(fitted["weights"]) if fitted else np.zeros(FEATURES + 1), junk


def quality_scores(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", training_rows: int = 8000, threshold: float = 0.3) -> DataFrame:
    """One row per text: ``weak_label`` and ``score`` (probabilities of good quality) and ``kept``.

    The labellers' accuracies rest on the votes of all texts. The scorer is
    trained on about ``training_rows`` texts picked by a hash of the text, so
    copies count once or not at all, and scores every text. ``kept`` is true
    from ``threshold`` on, so a text goes only if it is clearly junk. Missing and empty texts are short texts and are
    judged like those. An empty table gives an empty result.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = docs.schema[id_column].dataType.simpleString()
    result = f"id {kind}, weak_label double, score double"
    model = train_quality(texts, training_rows)
    scored = texts.mapInArrow(_scores(*model), result) if model else docs.sparkSession.createDataFrame([], result)
    return scored.select(F.col("id").alias(id_column), "weak_label", "score", (F.col("score") >= threshold).alias("kept"))


def drop_low_quality(docs: DataFrame, text_column: str = "text", training_rows: int = 8000, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs``, all columns, that the classifier keeps; each is judged by its own text."""
    model = train_quality(docs.select(F.col(text_column).alias("text")), training_rows)
    return docs.mapInArrow(_good(model[0], text_column, threshold), docs.schema) if model else docs
