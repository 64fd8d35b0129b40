"""Quality rules judged together by an isolation forest.

Each text gives rule statistics (length, symbols, repeated lines and words,
capitals and so on).  A forest of random splits isolates unusual statistics
after few splits; the mean path length becomes an anomaly score, and the
score beyond which a document is rejected is calibrated on labelled rows.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipshape.llm.common import checkpointed, free_name, in_pieces, texts_of

SPACES = [9, 10, 11, 12, 13, 32]
SYMBOLS = [ord(c) for c in "#*$%&|<>"]
PUNCTUATION = [c for c in range(33, 127) if not chr(c).isalnum()]
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: Shares that the forest splits on; none of them depends on a text's length.
SHARES = ["symbols", "repeated_words", "repeated_lines", "word_length", "capitals",
          "punctuation", "commonest_word"]


def statistics(text: str) -> tuple[list[int], list[float]]:
    """COUNTS and SHARES of one text."""
    data = text.encode("utf-8", "replace")
    words = data.split()
    n = len(words)
    if not n:
        return [0, 0, sum(map(data.count, b"#*$%&|<>")), 0, 0], [0.0] * len(SHARES)
    seen = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    chars = len(data) - int(seen[0x80:0xC0].sum()) - int(seen[SPACES].sum())
    symbols = int(seen[SYMBOLS].sum())
    lines = [x for x in data.split(b"\n") if x.strip()]
    repeated_lines = len(lines) - len(set(lines))
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        often = Counter(windows)
        starts = np.fromiter((often[w] > 1 for w in windows), bool, n - 2)
        covered = np.zeros(n, bool)
        for shift in range(3):
            covered[shift:n - 2 + shift] |= starts
        repeated = int(covered.sum())
    shares = [symbols / chars, repeated / n, repeated_lines / len(lines), np.log(chars / n),
              seen[65:91].sum() / chars, seen[PUNCTUATION].sum() / chars,
              Counter(words).most_common(1)[0][1] / n if n >= 20 else 0.0]
    return [n, chars, symbols, repeated_lines, repeated], [float(x) for x in shares]


def mean_path(n: np.ndarray) -> np.ndarray:
    """Mean path length of a search for a missing key among ``n``."""
    n = n.astype(float)
    big = np.maximum(n, 2)
    return np.where(n > 2, 2 * (np.log(big - 1) + np.euler_gamma) - 2 * (big - 1) / big,
                    np.where(n == 2, 1.0, 0.0))


class IsolationForest:
    """Random split trees.  The children of node ``k`` are ``2 k + 1`` and
    ``2 k + 2``; each tree has arrays by node: feature (-1: leaf), split, and
    the path length that a leaf reports."""

    def __init__(self, trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]], depth: int,
                 expected: float):
        self.trees, self.depth, self.expected = trees, depth, expected

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Anomaly of each row, from 0 (ordinary) to 1 (isolated at once)."""
        if not self.trees or not len(rows):
            return np.zeros(len(rows))
        total, each = np.zeros(len(rows)), np.arange(len(rows))
        for feature, split, path in self.trees:
            at = np.zeros(len(rows), np.int64)
            for _ in range(self.depth):
                inner = feature[at] >= 0
                right = rows[each, feature[at]] > split[at]
                at = np.where(inner, 2 * at + 1 + right, at)
            total += path[at]
        return np.exp2(-total / len(self.trees) / self.expected)


def grow_forest(described: DataFrame, trees: int = 100, rows: int = 256,
                seed: int = 7) -> IsolationForest:
    """Isolation forest over all rows of ``described`` (doc_id, shares).

    Every row is dealt to one tree, or, in a small table, to as many as give
    each tree ``rows`` rows.  All trees grow at once, level by level: Spark
    finds the number of rows of each node and the range of their shares, and
    the driver draws the next splits, at most ``rows`` of a tree.
    """
    total = described.count()
    if not total:
        return IsolationForest([], 0, 1.0)
    depth = int(np.ceil(np.log2(rows)))
    turns = min(trees, -(-trees * rows // total))
    placed = described.select("shares", F.lit(0).alias("node"), F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(turns - 1)),
        lambda turn: F.pmod(F.xxhash64(F.lit(seed), "doc_id", "shares") % trees + turn, F.lit(trees))
        .cast("int"))).alias("tree"))
    feature = np.full((trees, 2 ** (depth + 1) - 1), -1)
    split, path = np.zeros((2, *feature.shape))
    rng, sizes, every = np.random.default_rng(seed), [], range(len(SHARES))
    for level in range(depth + 1):
        found = placed.groupBy("tree", "node").agg(
            F.count(F.lit(1)).alias("n"), *[F.min(F.col("shares")[i]).alias(f"low{i}") for i in every],
            *[F.max(F.col("shares")[i]).alias(f"high{i}") for i in every]) \
            .toPandas().sort_values(["tree", "node"])
        tree, node, n = (found[c].to_numpy() for c in ("tree", "node", "n"))
        low, high = (found[[f"{end}{i}" for i in every]].to_numpy() for end in ("low", "high"))
        if not level:
            sizes = n
        path[tree, node] = level + mean_path(n)
        inner = (high > low).any(axis=1) & (level < depth)
        if not inner.any():
            break
        tree, node, low, high = tree[inner], node[inner], low[inner], high[inner]
        chosen = (rng.random(low.shape) * (high > low)).argmax(axis=1)
        low, high = (np.take_along_axis(x, chosen[:, None], 1)[:, 0] for x in (low, high))
        at = np.minimum(rng.uniform(low, high), np.nextafter(high, low))
        feature[tree, node], split[tree, node] = chosen, at
        splits = described.sparkSession.createDataFrame(pd.DataFrame(
            {"tree": tree.astype(np.int32), "node": node.astype(np.int32),
             "feature": chosen.astype(np.int32), "split": at}))
        placed = placed.join(F.broadcast(splits), ["tree", "node"]).select(
            "shares", "tree", (2 * F.col("node") + 1 + (F.col("shares")[F.col("feature")]
                                                        > F.col("split")).cast("int")).alias("node"))
    return IsolationForest(list(zip(feature, split, path)), depth,
                           float(mean_path(np.array([max(sizes.mean(), 2)]))[0]))


class QualityModel:
    """A forest and the anomaly score above which a document is rejected."""

    def __init__(self, forest: IsolationForest, threshold: float):
        self.forest, self.threshold = forest, threshold

    def judge(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """COUNTS, whether the base rules fail, and the anomaly score."""
        found = [statistics(t) for t in texts]
        counts = np.array([c for c, _ in found], np.int64).reshape(-1, len(COUNTS))
        scores = self.forest.scores(np.array([s for _, s in found]).reshape(-1, len(SHARES)))
        return counts, base_failed(counts), scores


def base_failed(counts: np.ndarray) -> np.ndarray:
    """Under 50 words, or over half of the words in repeated windows."""
    return (counts[:, 0] < 50) | (100 * counts[:, 4] > 50 * counts[:, 0])


def calibrate(scores: np.ndarray, good: np.ndarray, bad: np.ndarray) -> float:
    """The limit that best separates good from bad rows: the largest
    difference between the shares of bad and of good rows above it.
    ``scores`` ascend; ``good`` and ``bad`` say how many rows have each.
    Without rows of both kinds nothing is anomalous enough."""
    if not good.sum() or not bad.sum():
        return 1.0
    best = int((np.cumsum(good) / good.sum() - np.cumsum(bad) / bad.sum()).argmax())
    return float((scores[best] + scores[min(best + 1, len(scores) - 1)]) / 2)


def _shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_pieces(batches):
        found = [statistics(t) for t in texts_of(batch.column("text"))]
        failed = base_failed(np.array([c for c, _ in found]).reshape(-1, len(COUNTS)))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(failed),
             pa.array([s for _, s in found], pa.list_(pa.float64()))],
            ["doc_id", "failed", "shares"])


def train(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Grow the forest on all documents and set the limit on all rows of
    ``labels`` (doc_id, quality 1 or 0) whose text passes the base rules.

    The driver receives the ranges of the trees' nodes and how many good and
    bad rows have each anomaly score, taken to four places.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    described = checkpointed(docs.select("doc_id", "text").mapInArrow(
        _shares, f"doc_id {kind}, failed boolean, shares array<double>"))
    forest = grow_forest(described)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array(batch.column("shares").to_pylist()).reshape(-1, len(SHARES))
            yield pa.RecordBatch.from_arrays(
                [pa.array(forest.scores(rows).round(4)), batch.column("quality")],
                ["score", "quality"])

    marked = labels.where("quality is not null").groupBy("doc_id") \
        .agg(F.min("quality").cast("int").alias("quality"))
    judged = described.where("not failed").join(marked, "doc_id").select("shares", "quality") \
        .mapInArrow(score, "score double, quality int").groupBy("score") \
        .agg(F.count_if(F.col("quality") == 1).alias("good"),
             F.count_if(F.col("quality") != 1).alias("bad")).toPandas().sort_values("score")
    return QualityModel(forest, calibrate(*(judged[c].to_numpy() for c in ("score", "good", "bad"))))


def quality_of(text: Column, model: QualityModel) -> Column:
    """Struct of COUNTS, ``base_failed``, ``anomaly`` and ``kept``; a null
    text counts as empty and fails the base rules."""
    kinds = [pa.int64()] * len(COUNTS) + [pa.bool_(), pa.float64(), pa.bool_()]

    def judge(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            counts, failed, scores = model.judge(texts_of(column))
            values = [*counts.T, failed, scores, ~failed & (scores <= model.threshold)]
            yield pa.StructArray.from_arrays([pa.array(v, k) for v, k in zip(values, kinds)],
                                             [*COUNTS, "base_failed", "anomaly", "kept"])

    judge.__annotations__ = {"columns": Iterator[pa.Array], "return": Iterator[pa.Array]}
    fields = ", ".join(f"{c} bigint" for c in COUNTS)
    return F.arrow_udf(judge, f"{fields}, base_failed boolean, anomaly double, kept boolean") \
        .asNondeterministic()(text)


def judge_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` with the statistics and verdict of every row of ``docs``;
    its other columns are neither used nor returned."""
    return docs.select("doc_id", quality_of(F.col("text"), model).alias("q")) \
        .select("doc_id", "q.*")


def of_good_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Rows of ``docs`` that pass the rules, all columns unchanged."""
    found = free_name(docs, "found_quality")
    return docs.withColumn(found, quality_of(F.col("text"), model)) \
        .where(F.col(found)["kept"]).drop(found)
