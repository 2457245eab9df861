"""Quality rules: fixed limits, then robust outliers within each language and source.

Every text is described by a few counts over its whole length. Fixed limits
reject very short and very repetitive texts. The others are compared with the
texts of their language and source: five transformed shares form a vector,
the minimum-covariance-determinant method finds the centre and spread of the
tightest three quarters of each group, and a text whose Mahalanobis distance
from that centre is improbable is rejected. The fewer texts a source has, the
more its centre and spread are drawn towards those of its language.

The estimate starts from medians and absolute deviations and is refined by
concentration steps, each a grouped quantile and grouped moments over all
rows. Only one row of parameters per group ever leaves the aggregates.
"""

from __future__ import annotations

from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlens.llm.stages import stage
from bizlens.llm.words import STARTS_CHARACTER, Words, blocks, mix, windows

SYMBOLS = b"#*$%&|<>"
LINE_SPACE = " \t\n\v\f\r"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_lines"]
DIMENSIONS = 5
#: Spread that any source is allowed in each transformed share, however uniform
#: its texts: word length, symbols, repeated words, capitals, repeated lines.
LEAST_SPREAD = (0.06, 0.06, 0.12, 0.06, 0.08)
CONCENTRATION_STEPS = 4
FIT = "pool string, centre array<double>, factor array<double>"

_IS_SYMBOL = np.isin(np.arange(256), np.frombuffer(SYMBOLS, np.uint8))
_IS_CAPITAL = (np.arange(256) >= 65) & (np.arange(256) <= 90)


def repeated_words(words: Words, hashes: np.ndarray, size: int = 3) -> np.ndarray:
    """Whether each word lies in a run of ``size`` words that its text holds twice or more."""
    text = words.text_of_words()
    covered = np.zeros(len(hashes), bool)
    runs = windows(hashes, size)
    whole = np.flatnonzero(text[: len(runs)] == text[size - 1 :]) if len(runs) else np.zeros(0, np.int64)
    if not len(whole):
        return covered
    keys = mix(runs[whole] + text[whole].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys)
    same = np.concatenate([[False], keys[order][1:] == keys[order][:-1], [False]])
    again = whole[order[same[1:] | same[:-1]]]
    for k in range(size):
        covered[again + k] = True
    return covered


def text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """The counts of ``COUNTS`` for each text; all are 0 for a missing one."""
    words = Words(texts)
    lines = [[x for x in (t or "").split("\n") if x.strip(LINE_SPACE)] for t in texts.to_pylist()]
    return {
        "n_words": words.counts,
        "word_chars": words.per_text_of_words(words.per_word(STARTS_CHARACTER[words.bytes])),
        "n_symbols": words.per_text(_IS_SYMBOL[words.bytes]),
        "n_dup_lines": np.array([len(x) - len(set(x)) for x in lines], np.int64),
        "n_repeat_words": words.per_text_of_words(repeated_words(words, words.hashes())),
        "n_capitals": words.per_text(_IS_CAPITAL[words.bytes]),
        "n_lines": np.array([len(x) for x in lines], np.int64),
    }


def _counts(batches):
    for batch in blocks(batches, "text"):
        counts = text_counts(batch.column("text"))
        yield pa.RecordBatch.from_arrays([batch.column(c) for c in ("id", "lang", "source")] + [pa.array(counts[c].astype(np.int64)) for c in COUNTS], ["id", "lang", "source", *COUNTS])


def _shares() -> list:
    """Shares as angles, which makes their spread nearly independent of their size."""
    angle = lambda part, whole: F.asin(F.sqrt(F.least(F.lit(1.0), F.col(part) / F.greatest(F.col(whole), F.lit(1)))))
    return [
        F.log(F.greatest(F.col("word_chars"), F.lit(1)) / F.greatest(F.col("n_words"), F.lit(1))),
        angle("n_symbols", "word_chars"),
        angle("n_repeat_words", "n_words"),
        angle("n_capitals", "word_chars"),
        F.asin(F.sqrt(F.col("n_dup_lines") / (F.col("n_lines") + 20))),  # one repeated line says little in a text of few lines
    ]


def chi_square(share: float, dimensions: int) -> float:
    """Quantile of the chi-square distribution by the Wilson-Hilferty formula."""
    step = 2 / (9 * dimensions)
    return dimensions * (1 - step + NormalDist().inv_cdf(share) * step**0.5) ** 3


def below_chi_square(value: float, dimensions: int) -> float:
    """Share of the chi-square distribution below ``value``, by the same formula."""
    step = 2 / (9 * dimensions)
    return NormalDist().cdf(((value / dimensions) ** (1 / 3) - 1 + step) / step**0.5)


#: Share of a pool's texts that its moments rest on.
CORE = 0.75
#: The nearest texts spread less than all of them; for a Gaussian by this factor.
CORE_SPREAD = below_chi_square(chi_square(CORE, DIMENSIONS), DIMENSIONS + 2) / CORE


def _covariance(mean: np.ndarray, products: list[float]) -> np.ndarray:
    spread = np.zeros((DIMENSIONS, DIMENSIONS))
    spread[np.tril_indices(DIMENSIONS)] = products
    return (spread + np.tril(spread, -1).T - np.outer(mean, mean)) / CORE_SPREAD


def _whitened(prior_texts: float = 0.0):
    """Turn each group's moments into a centre and a matrix that scales its spread to one.

    With ``prior_texts``, the moments of the group's ``n`` texts are mixed with
    those of its language, which count as so many texts. The distance between
    both centres adds to the spread.
    """

    def run(batches):
        for batch in batches:
            centres, factors = [], []
            for row in batch.to_pylist():
                mean = np.array(row["mean"])
                spread = _covariance(mean, row["products"])
                if prior_texts:
                    wide = np.array(row["wide_mean"])
                    own = row["n"] / (row["n"] + prior_texts)
                    spread = own * spread + (1 - own) * _covariance(wide, row["wide_products"]) + own * (1 - own) * np.outer(mean - wide, mean - wide)
                    mean = own * mean + (1 - own) * wide
                spread = spread + np.diag(LEAST_SPREAD) ** 2
                factors.append(np.linalg.inv(np.linalg.cholesky(spread))[np.tril_indices(DIMENSIONS)].tolist())
                centres.append(mean.tolist())
            yield pa.RecordBatch.from_arrays(
                [batch.column("pool"), pa.array(centres, pa.list_(pa.float64())), pa.array(factors, pa.list_(pa.float64()))], ["pool", "centre", "factor"]
            )

    return run


def _distance():
    """Squared Mahalanobis distance from ``centre`` under the triangular ``factor``."""
    total, k = F.lit(0.0), 0
    for i in range(DIMENSIONS):
        along = F.lit(0.0)
        for j in range(i + 1):
            along = along + F.col("factor")[k] * (F.col(f"x{j}") - F.col("centre")[j])
            k += 1
        total = total + along * along
    return total


def covariance_determinant(vectors: DataFrame) -> DataFrame:
    """``pool``, ``mean``, ``products``: moments of the tightest part of each pool.

    ``vectors`` has ``pool`` and the coordinates ``x0`` to ``x4``.
    """
    x = [F.col(f"x{i}") for i in range(DIMENSIONS)]
    middle = stage(vectors.groupBy("pool").agg(*[F.percentile_approx(c, 0.5, 1000).alias(f"m{i}") for i, c in enumerate(x)]), "medians")
    gaps = vectors.join(middle, "pool").groupBy("pool").agg(
        F.array(*[F.first(f"m{i}") for i in range(DIMENSIONS)]).alias("centre"),
        *[F.percentile_approx(F.abs(c - F.col(f"m{i}")), 0.5, 1000).alias(f"g{i}") for i, c in enumerate(x)],
    )
    diagonal = [1 / F.greatest(1.4826 * F.col(f"g{i}"), F.lit(LEAST_SPREAD[i])) if i == j else F.lit(0.0) for i in range(DIMENSIONS) for j in range(i + 1)]
    fit = stage(gaps.select("pool", "centre", F.array(*diagonal).alias("factor")), "spread")
    products = [x[i] * x[j] for i in range(DIMENSIONS) for j in range(i + 1)]
    for _ in range(CONCENTRATION_STEPS):
        placed = vectors.join(fit, "pool").withColumn("distance", _distance()).drop("centre", "factor")
        limit = stage(placed.groupBy("pool").agg(F.percentile_approx("distance", CORE, 1000).alias("limit")), "limits")
        nearest = placed.join(limit, "pool").where("distance <= limit")
        moments = nearest.groupBy("pool").agg(F.array(*[F.avg(c) for c in x]).alias("mean"), F.array(*[F.avg(p) for p in products]).alias("products"))
        moments = stage(moments, "moments")
        fit = moments.mapInArrow(_whitened(), FIT)
    return moments


def quality_rules(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", prior_texts: float = 100.0, tail: float = 1e-5) -> DataFrame:
    """One row per text: its counts, ``base_failed``, ``distance`` and ``kept``.

    ``base_failed`` marks texts with fewer than 50 words or with more than
    half of their words in repeated three-word runs. ``kept`` is false for
    them and for texts whose distance a Gaussian would exceed with
    probability ``tail``. Each source in a language has an estimate of its own,
    in which that of the language counts as ``prior_texts`` texts. A missing
    language or source counts as an empty name, a missing text as
    empty. Repeated rows are judged alike; an empty table gives an empty
    result.
    """
    named = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) if c in docs.columns else F.lit("").alias(c) for c in ("lang", "source")]
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), *named)
    kind = docs.schema[id_column].dataType.simpleString()
    counts = texts.mapInArrow(_counts, f"id {kind}, lang string, source string, " + ", ".join(f"{c} long" for c in COUNTS))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    counts = stage(counts.withColumn("base_failed", failed), "text-counts")
    vectors = counts.select("*", F.to_json(F.array("lang", "source")).alias("pool"), *[c.alias(f"x{i}") for i, c in enumerate(_shares())])
    judged, x = vectors.where("NOT base_failed"), [f"x{i}" for i in range(DIMENSIONS)]
    wide = covariance_determinant(judged.select(F.col("lang").alias("pool"), *x))
    wide = wide.select(F.col("pool").alias("lang"), F.col("mean").alias("wide_mean"), F.col("products").alias("wide_products"))
    sizes = judged.groupBy("pool", "lang").agg(F.count("*").alias("n"))
    moments = covariance_determinant(judged.select("pool", *x)).join(sizes, "pool").join(wide, "lang")
    fit = stage(moments.mapInArrow(_whitened(prior_texts), FIT), "spread")
    placed = vectors.join(fit, "pool", "left").withColumn("distance", _distance())
    kept = ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= chi_square(1 - tail, DIMENSIONS))
    return placed.select(F.col("id").alias(id_column), *COUNTS, "base_failed", "distance", kept.alias("kept"))


def drop_rejected(docs: DataFrame, id_column: str = "doc_id", **options) -> DataFrame:
    """The rows of ``docs``, all columns, that pass the quality rules.

    Each row gets the verdict on its own text, also where ids are missing or
    stand for several texts.
    """
    text_column = options.get("text_column", "text")
    judged = [c for c in (text_column, "lang", "source") if c in docs.columns]
    digest = F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in judged])
    rows = docs.select(F.struct(F.col(id_column).alias("id"), digest.alias("digest")).alias("row"), *judged)
    kept = quality_rules(rows, "row", **options).where("kept").select(F.col("row.id").alias("kept_id"), F.col("row.digest").alias("kept_digest"))
    return docs.join(kept, F.col(id_column).eqNullSafe(F.col("kept_id")) & (digest == F.col("kept_digest")), "left_semi")
