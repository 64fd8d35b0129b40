"""Alignment of the tokens of two tokenizers over the same texts.

Every text is encoded twice.  Tokens of the two encodings whose bytes overlap
are linked; where tokens of both end at the same byte, the text is cut into
groups.  Links and cuts come from a merge that runs in lockstep for all texts
of a batch: one state vector holds, for each text, the current token of both
encodings, and every step emits a link for each text and advances the token
that ends first.

How often two token ids are linked corpus-wide then rates each document's
links.  The counts follow Zipf's law, so the most frequent pairs travel to all
tasks, which settles nearly every link on the spot; links of rarer pairs are
joined with their counts by Spark.
"""

from __future__ import annotations

import json
import posixpath
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shipshape.llm.common import checkpointed, forget_latest, kept_in_worker, texts_of
from shipshape.session import job_dir

REMEMBERED = 500_000  # chunks whose tokens a worker keeps
LONGEST = 64  # characters of such a chunk
SLICE = 1_000_000  # characters, or bytes of ids, that are handled at once
LANE = 128  # tokens after which a long text goes on in a lane of its own
FREQUENT = 1_000_000  # linked pairs of ids whose counts travel to the tasks

Ids = np.ndarray


def id_kind(size: int) -> np.dtype:
    """Smallest little-endian type for the ids of a vocabulary."""
    return np.dtype("<u2" if size <= 1 << 16 else "<u4")


class TokenizerPair:
    """Encoders of a byte-level tokenizer (A, content of its file) and of a
    sentence-piece model (B, its serialized form), and their tokens' bytes."""

    def __init__(self, byte_level: str, pieces: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer
        self.a = Tokenizer.from_str(byte_level)
        self.a.encode_special_tokens = True  # their strings are ordinary text
        self.b = SentencePieceProcessor(model_proto=pieces)
        vocabulary = json.loads(byte_level)["model"]["vocab"]
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in plain]
        byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
        self.a_bytes = [b""] * (1 + max(vocabulary.values()))
        for token, i in vocabulary.items():
            self.a_bytes[i] = bytes(byte[c] for c in token) if all(c in byte for c in token) \
                else token.encode()
        self.b_bytes = [bytes([int(p[1:-1], 16)]) if self.b.is_byte(i)
                        else p.replace("▁", " ").encode()
                        for i, p in enumerate(map(self.b.id_to_piece, range(len(self.b))))]
        self.sizes = [np.array([len(t) for t in tokens], np.int64)
                      for tokens in (self.a_bytes, self.b_bytes)]
        self.kinds = [id_kind(len(size)) for size in self.sizes]
        self.before = len(self.b.encode("x"))
        #: Whether a token of B goes on after a space that ends a word.
        self.crosses = any(re.search(rb"[^ ] ", t) for t in self.b_bytes)
        self.known: dict[str, tuple[bytes, bytes] | None] = {}

    def _chunks(self, text: str) -> list[str]:
        """Parts between spaces whose tokens, with the space before each, don't
        depend on the parts around them."""
        if self.crosses:
            return [text]
        if "  " in text or text[:1] == " " or text[-1:] == " ":
            return regex.split(r"(?<=\S) (?!$)", text)
        return text.split(" ") if text else []

    def _a_ids(self, text: str) -> list[int]:
        return self.a.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _spell(self, chunks: list[str]) -> list[tuple[bytes, bytes] | None]:
        """Tokens of a space and each chunk inside a longer text; None where
        they don't spell its bytes.  All chunks are encoded as one text."""
        text = " " + " ".join(chunks)
        raw = text.encode("utf-8", "replace")
        ends, sides = np.cumsum([len(c.encode("utf-8", "replace")) + 1 for c in chunks]), []
        for ids, tokens, sizes, kind in zip(
                (self._a_ids(text), self.b.encode("x" + text)[self.before:]),
                (self.a_bytes, self.b_bytes), self.sizes, self.kinds):
            if b"".join(map(tokens.__getitem__, ids)) != raw:
                half = len(chunks) // 2
                return self._spell(chunks[:half]) + self._spell(chunks[half:]) if half else [None]
            found = np.array(ids, kind)
            last = kind.itemsize * (np.searchsorted(np.cumsum(sizes[found]), ends) + 1)
            data = found.tobytes()
            sides.append([data[i:j] for i, j in zip([0, *last.tolist()], last.tolist())])
        return list(zip(*sides))

    def _whole(self, text: str) -> tuple[bytes, bytes]:
        """Tokens of a text by itself, none if they don't spell its bytes."""
        sides = self._a_ids(" " + text), self.b.encode(text)
        raw = (" " + text).encode("utf-8", "replace")
        if any(b"".join(map(tokens.__getitem__, ids)) != raw
               for tokens, ids in zip((self.a_bytes, self.b_bytes), sides)):
            return b"", b""
        return tuple(np.array(ids, kind).tobytes() for ids, kind in zip(sides, self.kinds))

    def encode(self, texts: list[str]) -> list[tuple[bytes, bytes]]:
        """For each text the ids of A for a space and the text, and of B for
        the text; none if the tokens' bytes aren't those of a space and the text."""
        known = self.known
        chunks = [self._chunks(t) for t in texts]
        new = set().union(*chunks).difference(known)
        # A space at the end of a text would join the one before the next chunk.
        alone = [c for c in new if c[-1:] in ("", " ")]
        inner = list(new.difference(alone))
        known.update(zip(inner, self._spell(inner)) if inner else ())
        known.update((c, self._spell([c])[0]) for c in alone)
        found = []
        for text, parts in zip(texts, chunks):
            ids = [known[c] for c in parts]
            if None in ids:
                found.append(self._whole(text))
            else:
                found.append((b"".join([a for a, _ in ids]), b"".join([b for _, b in ids])))
        for chunk in new:
            if len(chunk) > LONGEST:
                del known[chunk]
        if len(known) > REMEMBERED:
            forget_latest(known)
        return found


def merge_in_lockstep(a_ends: Ids, b_ends: Ids, starts: Ids) -> tuple[Ids, Ids, Ids, Ids]:
    """Links and cuts of texts that stand one after the other.

    ``a_ends`` and ``b_ends`` hold the byte at which each token ends, and
    ``starts`` the first A token of each text.  Returns the A and the B token
    of every link and of every cut.  Texts of more than LANE tokens go on in
    further lanes, so one long text doesn't keep the others waiting.
    """
    if not len(a_ends):
        return (np.zeros(0, np.int64),) * 4
    a = np.union1d(starts, np.arange(0, len(a_ends), LANE))
    stop = np.append(a[1:], len(a_ends))
    first_byte = np.where(a > 0, a_ends[a - 1], 0)
    b = np.searchsorted(b_ends, first_byte, side="right")
    links, cuts = [], []
    while len(a):
        links.append((a, b))
        a_end, b_end = a_ends[a], b_ends[b]
        both = a_end == b_end
        cuts.append((a[both], b[both]))
        a, b = a + (a_end <= b_end), b + (b_end <= a_end)
        going = a < stop
        if not going.all():
            a, b, stop = a[going], b[going], stop[going]
    return tuple(np.concatenate(x) for pairs in (links, cuts) for x in zip(*pairs))


class Aligned:
    """Merged tokens of some texts, from the ids of each and the byte sizes of
    all tokens of both vocabularies."""

    def __init__(self, sizes: list[Ids], *ids: list[bytes]):
        kinds = [id_kind(len(size)) for size in sizes]
        self.a, self.b = (np.frombuffer(b"".join(side), kind) for side, kind in zip(ids, kinds))
        self.n_a, self.n_b = (np.array([len(x) // kind.itemsize for x in side], np.int64)
                              for side, kind in zip(ids, kinds))
        a_ends, b_ends = np.cumsum(sizes[0][self.a]), np.cumsum(sizes[1][self.b])
        starts = np.cumsum(self.n_a) - self.n_a
        self.link_a, self.link_b, cut_a, cut_b = merge_in_lockstep(
            a_ends, b_ends, np.unique(starts[self.n_a > 0]))
        self.cut_a, self.cut_b = np.sort(cut_a), np.sort(cut_b)
        self.text_of_a = np.repeat(np.arange(len(self.n_a)), self.n_a)
        self.n_groups = np.bincount(self.text_of_a[self.cut_a], minlength=len(self.n_a))
        self.n_links = np.bincount(self.text_of_a[self.link_a], minlength=len(self.n_a))
        self.width = len(sizes[1])

    def linked_ids(self) -> Ids:
        """One number per link for its two ids."""
        return self.a[self.link_a].astype(np.int64) * self.width + self.b[self.link_b]

    def groups(self, names: list[np.ndarray]) -> list[str]:
        """The groups of each text, as in ``a1,a2|b1;a3|b2,b3``.  ``names``
        has the ids of A and B in decimal, inside and at the end of a group."""
        a_last, b_last = np.zeros(len(self.a), np.int64), np.zeros(len(self.b), np.int64)
        a_last[self.cut_a] = b_last[self.cut_b] = 1
        # The A tokens of a group stand behind all B tokens of earlier groups,
        # its B tokens behind all A tokens up to its own.
        a_group, b_group = np.cumsum(a_last) - a_last, np.cumsum(b_last) - b_last
        b_before = np.append(0, self.cut_b + 1)
        words = np.empty(len(self.a) + len(self.b), object)
        words[np.arange(len(self.a)) + b_before[a_group]] = names[0][a_last, self.a]
        words[np.arange(len(self.b)) + self.cut_a[b_group] + 1] = names[1][b_last, self.b]
        ends = np.cumsum(self.n_a + self.n_b).tolist()
        return ["".join(words[i:j].tolist())[:-1] for i, j in zip([0, *ends], ends)]


def _slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Parts of the batch with together about SLICE bytes in ``column``."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes) // SLICE
    bounds = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(sizes)]
    for i, j in zip(bounds, bounds[1:]):
        if i < j:
            yield batch.slice(i, j - i)


def encode_twice(docs: DataFrame, byte_level: str, pieces: bytes) -> DataFrame:
    """``doc_id`` and the ids ``a`` and ``b`` of both tokenizers for each text."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = kept_in_worker(TokenizerPair, byte_level, pieces)
        for batch in batches:
            for part in _slices(batch, "text"):
                ids = pair.encode(texts_of(part.column("text")))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *(pa.array(x, pa.binary()) for x in zip(*ids))],
                    ["doc_id", "a", "b"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {id_type}, a binary, b binary")


def pair_counts(encoded: DataFrame, sizes: list[Ids]) -> DataFrame:
    """How many links of the corpus join each pair of ids: ``pair`` (the A id
    times the size of B's vocabulary, plus the B id), ``count`` and ``best``,
    whether no other A id is linked more often with this B id."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, fresh = (np.zeros(0, np.int64),) * 2, []

        def added() -> tuple[Ids, Ids]:
            ids, places = np.unique(np.concatenate([total[0], *(i for i, _ in fresh)]),
                                    return_inverse=True)
            n = np.concatenate([total[1], *(n for _, n in fresh)])
            return ids, np.bincount(places, n, len(ids)).astype(np.int64)

        for batch in batches:
            for part in _slices(batch, "a"):
                found = Aligned(sizes, *(part.column(c).to_pylist() for c in "ab"))
                fresh.append(np.unique(found.linked_ids(), return_counts=True))
                if len(fresh) == 20:
                    total, fresh = added(), []
            if len(total[0]) > FREQUENT:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in total], ["pair", "count"])
                total = (np.zeros(0, np.int64),) * 2
        if fresh or len(total[0]):
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in added()], ["pair", "count"])

    # A window holds at most as many rows as A has tokens.
    most = F.max("count").over(Window.partitionBy("b"))
    return encoded.select("a", "b").mapInArrow(count, "pair bigint, count bigint") \
        .groupBy("pair").agg(F.sum("count").alias("count")) \
        .withColumn("b", F.col("pair") % len(sizes[1])) \
        .select("pair", "count", (F.col("count") == most).alias("best"))


def align_tokens(docs: DataFrame, byte_level: str, pieces: bytes,
                 frequent: int = FREQUENT, digest: bool = False) -> DataFrame:
    """Alignment of two tokenizers' tokens over each text of ``docs``.

    ``byte_level`` is the content of a byte-level tokenizer's file (A, which
    reads a space and the text), ``pieces`` a serialized sentence-piece model
    (B, which adds the space itself).  Returns one row per row of ``docs``:
    ``doc_id``, the numbers of tokens ``n_a`` and ``n_b``, of groups
    ``n_groups`` and of links ``n_links``; ``n_best``, the links whose pair of
    ids is the most frequent one of its B id corpus-wide, ties included;
    ``count_sum``, the corpus-wide counts of all links' pairs added up; and
    ``groups``, the ids in decimal as in ``a1,a2|b1;a3|b2,b3``, or its SHA-256
    with ``digest``.  Texts that are null, empty or not spelled by both
    tokenizers byte for byte have no tokens: zeros and an empty string.

    The ids are stored in the cluster's shared folder and read twice, first to
    count.  Counts of the ``frequent`` most frequent pairs are sent to all
    tasks, 17 bytes each; the others are joined.  Other columns of ``docs`` are
    neither used nor returned.
    """
    spark = docs.sparkSession
    folder = job_dir(spark, "token_alignment")
    encode_twice(docs, byte_level, pieces).write.option("compression", "zstd") \
        .parquet(posixpath.join(folder, "encoded"))
    encoded = spark.read.parquet(posixpath.join(folder, "encoded"))
    pair = TokenizerPair(byte_level, pieces)
    sizes, vocabularies = pair.sizes, [len(size) for size in pair.sizes]
    counts = checkpointed(pair_counts(encoded, sizes))
    top = counts.orderBy(F.desc("count"), "pair").limit(frequent).toArrow()
    order = np.argsort(top.column("pair").to_numpy())
    top_pair, top_count, top_best = (top.column(c).to_numpy()[order] for c in counts.columns)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    numbers = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from hashlib import sha256
        names = [np.array([[f"{i}{end}" for i in range(n)] for end in ends], object)
                 for n, ends in zip(vocabularies, (",|", ",;"))]
        for batch in batches:
            for part in _slices(batch, "a"):
                n = len(part)
                found = Aligned(sizes, *(part.column(c).to_pylist() for c in "ab"))
                # Links of one text and pair are counted once and then together.
                owner = found.text_of_a[found.link_a]
                ids, places = np.unique(found.linked_ids(), return_inverse=True)
                at = np.minimum(np.searchsorted(top_pair, ids), max(len(top_pair) - 1, 0))
                known = top_pair[at] == ids if len(top_pair) else np.zeros(len(ids), bool)
                count, best = np.zeros(len(ids), np.int64), np.zeros(len(ids), bool)
                count[known], best[known] = top_count[at[known]], top_best[at[known]]
                sums = np.zeros(n, np.int64)
                np.add.at(sums, owner, count[places])
                n_best = np.bincount(owner[best[places]], minlength=n)
                rare = ~known[places]
                rare_keys, times = np.unique(
                    np.stack([owner[rare], ids[places[rare]]]), axis=1, return_counts=True) \
                    if rare.any() else (np.zeros((2, 0), np.int64), np.zeros(0, np.int64))
                bounds = pa.array(np.searchsorted(rare_keys[0], np.arange(n + 1)), pa.int32())
                groups = found.groups(names)
                if digest:
                    groups = [g and sha256(g.encode()).hexdigest() for g in groups]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"),
                     *(pa.array(x.astype(np.int64)) for x in (
                         found.n_a, found.n_b, found.n_groups, found.n_links, n_best, sums)),
                     pa.array(groups, pa.string()),
                     pa.ListArray.from_arrays(bounds, pa.array(rare_keys[1])),
                     pa.ListArray.from_arrays(bounds, pa.array(times))],
                    ["doc_id", *numbers, "groups", "rare", "times"])

    aligned = encoded.mapInArrow(
        align, f"doc_id {id_type}, {', '.join(f'{n} bigint' for n in numbers)}, groups string,"
               " rare array<bigint>, times array<bigint>")
    if len(top_pair) < frequent:  # these are all pairs
        return aligned.drop("rare", "times")
    path = posixpath.join(job_dir(spark, "token_alignment"), "aligned")
    aligned.withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    aligned = spark.read.parquet(path)
    rest = (aligned.select("row", F.explode(F.arrays_zip("rare", "times")).alias("link"))
            .select("row", F.col("link.rare").alias("pair"), F.col("link.times").alias("times"))
            .join(counts, "pair").groupBy("row")
            .agg(F.sum(F.col("times") * F.col("count")).alias("more"),
                 F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("more_best")))
    return aligned.join(rest, "row", "left").select(
        "doc_id", *numbers[:4],
        (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more", F.lit(0))).alias("count_sum"), "groups")
