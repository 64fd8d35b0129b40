"""Byte-level BPE encoding and decoding.

A text is cut by the vocabulary's split pattern; inside each part the
neighbouring pair of lowest rank is merged, leftmost first, until none is in
the vocabulary.  A segment tree over the part's byte positions holds the
leftmost minimum rank, so a merge costs a few updates of logarithmic depth and
even a part of megabytes takes little more than linear time.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipshape.llm.common import forget_latest, kept_in_worker, texts_of

#: The split pattern that belongs to the public byte-level vocabularies.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: White space followed by other characters; no part of SPLIT runs past its end.
CHUNK = r"\s*\S+|\s+"
REMEMBERED = 400_000  # chunks, and parts, whose ids a worker keeps
LONGEST = 64  # characters of a chunk that is remembered
SLICE = 500  # texts that a worker hands on at once
LARGE = 10_000  # bytes of a part from which memory matters


def read_ranks(path: str) -> bytes:
    """The rank file as it is, read where the job is planned."""
    with open(path, "rb") as f:
        return f.read()


def merge_pairs(part: bytes, ranks: dict[bytes, int]) -> Sequence[int]:
    """Ids of one part of a text."""
    if part in ranks:
        return [ranks[part]]
    n, get = len(part), ranks.get
    size = 1 << (n - 1).bit_length()
    never = 1 << 62
    # A leaf holds rank * size + position of the pair that starts there, so
    # the smallest value is the leftmost pair of lowest rank.
    # Typed arrays take a fraction of a list's memory, lists are a bit faster.
    tree = array("q", [never]) * (2 * size) if n > LARGE else [never] * (2 * size)
    for i in range(n - 1):
        rank = get(part[i:i + 2])
        if rank is not None:
            tree[size + i] = rank * size + i
    for i in range(size - 1, 0, -1):
        a, b = tree[2 * i], tree[2 * i + 1]
        tree[i] = a if a < b else b
    kind = (lambda x: array("i", x)) if n > LARGE else list
    end = kind(range(1, n + 1))  # of the token that starts here
    begin = kind(range(-1, n))  # of the token before the one that starts here

    def put(i: int, value: int) -> None:
        i += size
        tree[i] = value
        while i > 1:
            other = tree[i ^ 1]
            if other < value:
                value = other
            i >>= 1
            if tree[i] == value:
                return
            tree[i] = value

    while tree[1] != never:
        i = tree[1] % size
        gone = end[i]
        after = end[i] = end[gone]
        put(gone, never)
        if after < n:
            begin[after] = i
            rank = get(part[i:end[after]])
            put(i, never if rank is None else rank * size + i)
        else:
            put(i, never)
        before = begin[i]
        if before >= 0:
            rank = get(part[before:after])
            put(before, never if rank is None else rank * size + before)
    ids, i = array("i"), 0
    while i < n:
        ids.append(ranks[part[i:end[i]]])
        i = end[i]
    return ids


class ByteBpe:
    """Encoder and decoder for one vocabulary of byte strings and ranks."""

    def __init__(self, rank_file: bytes, split: str = SPLIT):
        self.ranks = {base64.b64decode(token): int(rank)
                      for token, rank in map(bytes.split, rank_file.splitlines()) if rank}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.split, self.chunk = regex.compile(split), regex.compile(CHUNK)
        self.chunks: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {}

    def _encode_chunk(self, chunk: str) -> bytes:
        found = []
        for part in self.split.findall(chunk):
            ids = self.parts.get(part)
            if ids is None:
                merged = merge_pairs(part.encode("utf-8", "replace"), self.ranks)
                ids = np.array(merged, "<u4").tobytes()
                if len(part) <= LONGEST:
                    if len(self.parts) >= REMEMBERED:
                        forget_latest(self.parts)
                    self.parts[part] = ids
            found.append(ids)
        return b"".join(found)

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        known, found = self.chunks, []
        for chunk in self.chunk.findall(text):
            ids = known.get(chunk)
            if ids is None:
                ids = self._encode_chunk(chunk)
                if len(chunk) <= LONGEST:
                    if len(known) >= REMEMBERED:
                        forget_latest(known)
                    known[chunk] = ids
            found.append(ids)
        return b"".join(found)

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def decoded(ids: Column, rank_file: bytes) -> Column:
    """Bytes that the ids stand for; null for null."""
    def decode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = kept_in_worker(ByteBpe, rank_file)
        for column in columns:
            yield pa.array([None if x is None else coder.decode(x) for x in column.to_pylist()],
                           pa.binary())

    decode.__annotations__ = {"columns": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(decode, "binary").asNondeterministic()(ids)


def encode_documents(docs: DataFrame, rank_file: bytes, back: bool = False) -> DataFrame:
    """``doc_id`` and ``ids`` (little-endian unsigned 32-bit) of every row of
    ``docs``; its other columns are neither used nor returned.

    With ``back`` the worker that encoded a text also decodes its ids again,
    into ``decoded``, so one vocabulary per worker serves both.
    """
    names = ["doc_id", "ids", *["decoded"] * back]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = kept_in_worker(ByteBpe, rank_file)
        for batch in batches:
            for start in range(0, len(batch), SLICE):
                part = batch.slice(start, SLICE)
                ids = [coder.encode(t) for t in texts_of(part.column("text"))]
                columns = [ids, *[map(coder.decode, ids)] * back]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *(pa.array(c, pa.binary()) for c in columns)], names)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        encode, f"doc_id {id_type}, ids binary" + ", decoded binary" * back)
