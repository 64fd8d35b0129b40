"""Language identification by prediction by partial matching (PPM).

For every language a tree of byte contexts of variable order holds how often
each byte followed each context.  The code length of a text under a language
is the sum over its bytes of -log2 of the byte's probability in the longest
context known, plus the escapes from longer contexts that have not seen the
byte (escape method C).  The statistics are frozen after training.  The
language with the shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipshape.llm.common import bounded_sample, checkpointed, texts_of

UNKNOWN = "und"
ORDER = 3  # bytes of context at most; grams of ORDER + 1 bytes fit 32 bits
BLOCK = 1 << 18  # bytes scored at once
COUNTED = 1 << 21  # bytes whose grams are counted at once
GRAMS = 1_000_000  # counts of grams, over all languages, that the trees are built from
MARGIN = 1.5  # times the usual bits per byte that a text of a known language may need
FREE = 300  # bits beyond that


def _grams(data: np.ndarray) -> np.ndarray:
    """At each position the byte (lowest) with the ORDER bytes before it."""
    grams = data.astype(np.uint32)
    for k in range(1, ORDER + 1):
        grams[k:] |= data[:-k].astype(np.uint32) << np.uint32(8 * k)
    return grams


def _padded(text: str) -> bytes:
    return b"\n" * ORDER + text.lower().encode("utf-8", "replace")


def _gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def counted(lang: str, found: list[np.ndarray]) -> pa.RecordBatch:
        grams, counts = np.unique(np.concatenate(found), return_counts=True)
        return pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(grams), pa.string()), pa.array(grams.astype(np.int64)),
             pa.array(counts.astype(np.int64))], ["lang", "gram", "n"])

    for batch in batches:
        langs = batch.column("lang").to_pylist()
        texts = texts_of(batch.column("text"))
        for lang in sorted(set(langs)):
            found, size = [], 0
            for text in (t for t, of in zip(texts, langs) if of == lang):
                found.append(_grams(np.frombuffer(_padded(text), np.uint8))[ORDER:])
                size += len(found[-1])
                if size >= COUNTED:
                    yield counted(lang, found)
                    found, size = [], 0
            if found:
                yield counted(lang, found)


class ContextTrees:
    """Frozen code lengths of all languages.

    Per order the grams seen in any language, sorted, with their code length
    under each language, and the contexts with the cost of escaping them.
    """

    def __init__(self, counts: dict[str, tuple[np.ndarray, np.ndarray]]):
        self.languages = sorted(counts)
        self.grams, self.costs, self.contexts, self.escapes = [], [], [], []
        for order in range(ORDER + 1 if counts else 0):
            mask = np.uint32((1 << 8 * (order + 1)) - 1)
            cut = {x: (g & mask, n) for x, (g, n) in counts.items()}
            grams = np.unique(np.concatenate([g for g, _ in cut.values()]))
            seen = np.stack([np.bincount(np.searchsorted(grams, cut[x][0]), cut[x][1], len(grams))
                             for x in self.languages], axis=1)
            contexts, of = np.unique(grams >> np.uint32(8), return_inverse=True)
            total, kinds = np.zeros((2, len(contexts), len(self.languages)))
            np.add.at(total, of, seen)
            np.add.at(kinds, of, seen > 0)
            known = kinds > 0
            escape = np.log2((total + kinds) / np.where(known, kinds, 1), where=known,
                             out=np.zeros_like(total))
            shorter = self._lookup(order - 1, grams & (mask >> np.uint32(8)))
            own = np.log2(np.where(seen > 0, (total + kinds)[of], 1) / np.where(seen > 0, seen, 1))
            self.grams.append(grams)
            self.costs.append(np.where(seen > 0, own, escape[of] + shorter).astype(np.float32))
            self.contexts.append(contexts)
            self.escapes.append(escape.astype(np.float32))

    def _lookup(self, order: int, grams: np.ndarray) -> np.ndarray:
        if order < 0:
            return np.full((len(grams), len(self.languages)), 8, np.float32)
        at = np.searchsorted(self.grams[order], grams)
        at[at == len(self.grams[order])] = 0
        costs = self.costs[order][at]
        missed = np.flatnonzero(self.grams[order][at] != grams)
        if len(missed):
            grams = grams[missed]
            context = grams >> np.uint32(8)
            at = np.searchsorted(self.contexts[order], context)
            at[at == len(self.contexts[order])] = 0
            known = (self.contexts[order][at] == context)[:, None]
            shorter = grams & np.uint32((1 << 8 * order) - 1)
            costs[missed] = self._lookup(order - 1, shorter) + known * self.escapes[order][at]
        return costs

    def code_lengths(self, texts: list[str]) -> np.ndarray:
        """Bits of every text under every language; long texts are scored in
        pieces that carry their context along."""
        bits = np.zeros((len(texts), len(self.languages)))
        block, owners, size = [], [], 0

        def flush() -> None:
            ends = np.cumsum([len(p) for p in block])
            starts = ends - [len(p) for p in block]
            costs = self._lookup(ORDER, _grams(np.frombuffer(b"".join(block), np.uint8)))
            sums = np.concatenate([np.zeros((1, costs.shape[1])),
                                   np.cumsum(costs, axis=0, dtype=np.float64)])
            np.add.at(bits, owners, sums[ends] - sums[starts + ORDER])

        for i, text in enumerate(texts):
            data = _padded(text)
            for start in range(0, len(data) - ORDER, BLOCK):
                block.append(data[start:start + BLOCK + ORDER])
                owners.append(i)
                size += len(block[-1])
                if size >= BLOCK:
                    flush()
                    block, owners, size = [], [], 0
        if block:
            flush()
        return bits

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """Language and its probability among all languages, alike likely
        beforehand; texts without a letter are ``und`` with 0."""
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        bits = self.code_lengths(texts)
        best = bits.argmin(axis=1)
        scores = 1 / np.exp2(bits.min(axis=1, keepdims=True) - bits).sum(axis=1)
        lettered = np.array([any(map(str.isalpha, t)) for t in texts], bool)
        return ([self.languages[b] if has else UNKNOWN for b, has in zip(best, lettered)],
                np.where(lettered, scores, 0.0))


def train(labelled: DataFrame, docs_per_language: int | None = None) -> ContextTrees:
    """Context trees from the texts of ``labelled`` (doc_id, text, lang).

    Rows with a null ``lang`` teach nothing; all others do, unless
    ``docs_per_language`` asks for about so many whole documents of each
    language, picked by the hash of their id.  Spark counts the grams, and the
    driver receives one number per language and gram.  Should there be more
    than GRAMS of these, the rarest are left to the shorter contexts.
    """
    labelled = labelled.where("lang is not null").select("doc_id", "text", "lang")
    if docs_per_language is not None:
        labelled = bounded_sample(labelled, docs_per_language, "lang")
    counted = checkpointed(labelled.select("lang", "text")
                           .mapInArrow(_gram_counts, "lang string, gram bigint, n bigint")
                           .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    if counted.count() > GRAMS:
        often = counted.groupBy(F.least("n", F.lit(10_000)).alias("n")).count().toPandas() \
            .sort_values("n", ascending=False)
        fits = often["n"][often["count"].cumsum() <= GRAMS]
        counted = counted.where(F.col("n") >= int(fits.min() if len(fits) else 10_000))
    found = counted.toPandas()
    return ContextTrees({lang: (g["gram"].to_numpy(np.uint32), g["n"].to_numpy(np.float64))
                         for lang, g in found.groupby("lang")})


def language_of(text: Column, trees: ContextTrees) -> Column:
    """Struct of ``lang`` (``und`` for null texts and texts without a letter)
    and ``score``, the winning language's probability."""
    def predict(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            langs, scores = trees.predict(texts_of(column))
            yield pa.StructArray.from_arrays(
                [pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    predict.__annotations__ = {"columns": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(predict, "lang string, score double").asNondeterministic()(text)


def identify_languages(docs: DataFrame, trees: ContextTrees) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every row of ``docs``.

    Other columns of ``docs`` are neither used nor returned, so their names
    can't clash; repeated rows each get their result, an empty table an
    empty one.
    """
    return (docs.select("doc_id", language_of(F.col("text"), trees).alias("found"))
            .select("doc_id", F.col("found.lang").alias("lang_pred"), "found.score"))


def usual_rates(labelled: DataFrame, trees: ContextTrees) -> dict[str, float]:
    """Bits per byte that 99 % of the texts of each language stay below in
    their own language's tree, measured on all texts whose language is stated.

    Rates are taken to a thousandth of a bit, so that Spark keeps how often
    each occurs and no text's own.
    """
    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = {lang: i for i, lang in enumerate(trees.languages)}
        for batch in batches:
            texts, langs = texts_of(batch.column("text")), batch.column("lang").to_pylist()
            bits = trees.code_lengths(texts)
            rows = [(lang, bits[i, place[lang]] / len(text.encode("utf-8", "replace")))
                    for i, (text, lang) in enumerate(zip(texts, langs)) if text and lang in place]
            yield pa.RecordBatch.from_arrays(
                [pa.array([x for x, _ in rows], pa.string()),
                 pa.array([x for _, x in rows], pa.float64())], ["lang", "rate"])

    return {r["lang"]: r["usual"] for r in labelled.where("lang is not null")
            .select("lang", "text").mapInArrow(rate, "lang string, rate double")
            .groupBy("lang").agg(F.percentile(F.round("rate", 3), 0.99).alias("usual")).collect()}


def in_known_language(docs: DataFrame, trees: ContextTrees, least: float = 0.5,
                      rates: dict[str, float] | None = None) -> DataFrame:
    """Rows of ``docs`` in one of the languages that ``trees`` knows, all
    columns unchanged.

    A text stays if its language is recognised with a probability of ``least``
    or more.  That alone only says which of the known languages comes closest,
    so with ``rates`` (of ``usual_rates``) texts go that need MARGIN times the
    bits per byte usual in that language: those in other languages and
    gibberish.  Some bits are free, so that a short text isn't judged by one
    rare word or number.  Null texts and texts without a letter go.
    """
    def judge(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        limits = np.array([MARGIN * (rates or {}).get(x, np.inf) for x in trees.languages])
        for column in columns:
            texts = texts_of(column)
            if not trees.languages:
                yield pa.array(np.zeros(len(texts), bool))
                continue
            bits = trees.code_lengths(texts)
            best, fewest = bits.argmin(axis=1), bits.min(axis=1)
            sizes = np.array([len(t.encode("utf-8", "replace")) for t in texts])
            lettered = np.array([any(map(str.isalpha, t)) for t in texts], bool)
            yield pa.array(lettered & (1 / np.exp2(fewest[:, None] - bits).sum(axis=1) >= least)
                           & (fewest <= limits[best] * np.maximum(sizes, 1) + FREE))

    judge.__annotations__ = {"columns": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return docs.where(F.arrow_udf(judge, "boolean")(F.col("text")))
