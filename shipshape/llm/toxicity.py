"""Toxic passages by maximum-scoring segment search.

Every word scores its log-odds in toxic against other documents, smoothed by a
Dirichlet prior; words that tell nothing lower the sum a little.
A linear scan finds all maximal segments of a text, that is every passage that
scores more than anything around it.  Under the theory of extreme values, the
best segment of harmless text of ``n`` words exceeds ``x`` with a frequency of
``K n exp(-lambda x)``, which tells how far each passage is beyond chance.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipshape.llm.common import bounded_sample, texts_of

#: Scripts written without spaces: Thai, Lao, Tibetan, Burmese, Khmer, kana, Chinese.
UNSPACED = ("฀-႟ក-៿々-〇぀-ヿ㐀-䶿一-鿿"
            "豈-﫿\U00020000-\U0003ffff")
#: Whole words; in scripts without spaces, each character with the next one.
WORD = re.compile(rf"(?=([{UNSPACED}]{{1,2}}))[{UNSPACED}]|([^\W{UNSPACED}]+)")
DRIFT = 0.1  # what a word without evidence takes from a passage
PRIOR = 0.1  # share of its pooled count by which each word starts in both classes
CERTAIN = 3.0  # standard deviations from which a word's log-odds count
SIGNIFICANT = 0.05  # passages as high that harmless text of the same length would hold


def words_of(text: str) -> list[str]:
    return [pair or word for pair, word in WORD.findall(text.lower())]


def maximal_segments(hits: list[tuple[int, float]]) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (first word, last word, score).

    ``hits`` holds position and score of the words that count, in order;
    every other word scores -DRIFT.  Each candidate remembers the nearest one
    before it that starts from a lower running sum, so that the search for it
    skips all between and the whole scan takes linear time.
    """
    found: list[tuple[int, int, float, float, int]] = []
    total, after = 0.0, 0
    for at, score in hits:
        before = total - DRIFT * (at - after)
        total, after = before + score, at + 1
        if score <= 0:
            continue
        first, low, high = at, before, total
        k = len(found) - 1
        while True:
            while k >= 0 and found[k][2] >= low:
                k = found[k][4]
            if k < 0 or found[k][3] >= high:
                break
            first, _, low, _, before_it = found[k]
            del found[k:]
            k = before_it
        found.append((first, at, low, high, k))
    return [(first, last, high - low) for first, last, low, high, _ in found]


class ToxicityModel:
    """Word scores, the two constants of the extreme-value law and the two of
    the curve from a document's evidence to its probability."""

    def __init__(self, weights: dict[str, float], rate: float, frequency: float):
        self.weights, self.rate, self.frequency = weights, rate, frequency
        self.slope, self.middle = 1.0, 0.0

    def segments(self, text: str) -> tuple[list[tuple[int, int, float]], int]:
        """Maximal segments and the number of words."""
        words = words_of(text)
        scores = map(self.weights.get, words)
        return maximal_segments([(i, s) for i, s in enumerate(scores) if s is not None]), len(words)

    def chance(self, n: int) -> float:
        """The score times ``rate`` that a passage of ``n`` words must beat."""
        return float(np.log(self.frequency * max(n, 1) / SIGNIFICANT))

    def passages(self, text: str) -> list[tuple[int, int, float]]:
        """Significant passages: first word, last word, and by how much their
        score is beyond the best of harmless text of this length."""
        found, n = self.segments(text)
        chance = self.chance(n)
        return [(first, last, self.rate * score - chance) for first, last, score in found
                if self.rate * score > chance]

    def evidence(self, text: str) -> float:
        return float(np.log1p(sum(excess for _, _, excess in self.passages(text))))

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * (evidence - self.middle), -500, 500)))


def _occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words by label, each with a checksum of the word and its neighbours."""
    for batch in batches:
        seen: set[tuple[int, str, int]] = set()
        for toxic, text in zip(batch.column("toxic").to_pylist(), texts_of(batch.column("text"))):
            words = text.lower().split()
            for before, word, after in zip(["", *words], words, [*words[1:], ""]):
                context = crc32(f"{before} {word} {after}".encode("utf-8", "replace"))
                seen.update((toxic, token, context) for token in words_of(word))
        columns = list(zip(*seen)) or [[], [], []]
        yield pa.RecordBatch.from_arrays(
            [pa.array(columns[0], pa.int32()), pa.array(columns[1], pa.string()),
             pa.array(columns[2], pa.int64())], ["toxic", "word", "context"])


def _weigh(counts: pd.DataFrame) -> ToxicityModel:
    """Log-odds with an informative Dirichlet prior, and from the harmless
    documents' word frequencies the rate at which high scores get rare."""
    toxic, clean = counts["toxic"].to_numpy(float), counts["clean"].to_numpy(float)
    if not toxic.sum() or not clean.sum():
        return ToxicityModel({}, 1.0, 1.0)
    prior = PRIOR * (toxic + clean)
    y, x = toxic + prior, clean + prior
    odds = np.log(y / (y.sum() - y)) - np.log(x / (x.sum() - x))
    sure = np.abs(odds) >= CERTAIN * np.sqrt(1 / y + 1 / x)
    share, scores = x / x.sum(), np.where(sure, odds, 0.0) - DRIFT
    low, high = 0.0, 1.0
    while (share * np.exp(np.minimum(high * scores, 700))).sum() < 1 and high < 64:
        low, high = high, 2 * high
    for _ in range(60):
        middle = (low + high) / 2
        grown = (share * np.exp(np.minimum(middle * scores, 700))).sum() > 1
        low, high = (low, middle) if grown else (middle, high)
    return ToxicityModel(dict(zip(counts["word"][sure], scores[sure])), high, 1.0)


def _fit_curve(evidence: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and middle of the logistic curve: the middle is the limit with
    the fewest errors, the slope spreads scores over what the rows show."""
    order = np.argsort(evidence, kind="stable")
    evidence, toxic = evidence[order], toxic[order]
    wrong = np.concatenate([[(~toxic).sum()], (~toxic).sum() + np.cumsum(toxic.astype(int) * 2 - 1)])
    limits = np.concatenate([[-1.0], (evidence[1:] + evidence[:-1]) / 2, [evidence[-1] + 1.0]])
    wrong[1:-1][evidence[1:] == evidence[:-1]] = len(toxic) + 1  # equal rows stay together
    return 4 / max(float(np.ptp(evidence)) / 2, 0.1), float(limits[wrong.argmin()])


def _evidence(model: ToxicityModel):
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = texts_of(batch.column("text"))
            found = [model.segments(t) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("toxic"), pa.array([n for _, n in found], pa.int64()),
                 pa.array([[s for _, _, s in x] for x, _ in found], pa.list_(pa.float64()))],
                ["toxic", "n", "scores"])
    return measure


def train(docs: DataFrame, labels: DataFrame, docs_per_label: int = 5000) -> ToxicityModel:
    """Model from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic 1 or 0).

    Uses about ``docs_per_label`` whole documents of each label, picked by the
    hash of their id.  A word counts once for each different pair of words
    around it, so that a passage copied many times weighs as one.
    """
    picked = bounded_sample(labels.where("toxic in (0, 1)").select("doc_id", "toxic"),
                            docs_per_label, "toxic").groupBy("doc_id") \
        .agg(F.max("toxic").cast("int").alias("toxic"))
    rows = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("toxic", "text")
    counts = (rows.mapInArrow(_occurrences, "toxic int, word string, context bigint").distinct()
              .groupBy("word").agg(F.count_if(F.col("toxic") == 1).alias("toxic"),
                                   F.count_if(F.col("toxic") == 0).alias("clean")).toPandas())
    model = _weigh(counts.sort_values("word", ignore_index=True))
    seen = rows.mapInArrow(_evidence(model), "toxic int, n bigint, scores array<double>").toPandas()
    clean = seen[seen["toxic"] == 0]
    scores = np.array([s for row in clean["scores"] for s in row])
    if len(scores):
        # Harmless segments at or above a usual height, as often as the law says.
        height = float(np.median(scores))
        model.frequency = float((scores >= height).sum() * np.exp(model.rate * height)
                                / clean["n"].sum())
    evidence = np.array([np.log1p(np.maximum(
        model.rate * np.array(s) - model.chance(n), 0).sum())
        for s, n in zip(seen["scores"], seen["n"])])
    if len(evidence):
        model.slope, model.middle = _fit_curve(evidence, seen["toxic"].to_numpy() == 1)
    return model


def toxicity_of(text: Column, model: ToxicityModel) -> Column:
    """Struct of ``score`` (0 to 1) and ``passages``, the significant ones
    with first and last word (from 0) and excess score."""
    kind = pa.struct([("first", pa.int32()), ("last", pa.int32()), ("excess", pa.float64())])

    def measure(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            found = [model.passages(t) for t in texts_of(column)]
            evidence = np.array([np.log1p(sum(x for _, _, x in p)) for p in found], float)
            passages = [[dict(zip(("first", "last", "excess"), x)) for x in p] for p in found]
            yield pa.StructArray.from_arrays(
                [pa.array(model.probability(evidence), pa.float64()),
                 pa.array(passages, pa.list_(kind))], ["score", "passages"])

    measure.__annotations__ = {"columns": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(measure, "score double, passages array<struct<first int, last int,"
                                " excess double>>").asNondeterministic()(text)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``score``, ``predicted`` (1 from a score of 0.5) and the
    toxic ``passages`` of every row of ``docs``.

    Null and empty texts have no passage and get the lowest score.  Other
    columns of ``docs`` are neither used nor returned.
    """
    return (docs.select("doc_id", toxicity_of(F.col("text"), model).alias("t"))
            .select("doc_id", "t.score", F.when(F.col("t.score") >= 0.5, 1).otherwise(0)
                    .alias("predicted"), "t.passages"))
