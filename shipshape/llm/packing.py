"""Best-fit packing of tokenized documents into sequences of fixed length.

Documents are tokenized and cut where they exceed a sequence; the pieces are
then packed by bin completion.  How many pieces have each length is all that
the search needs, and a sequence of 2048 tokens allows only 2048 lengths, so
the search handles any number of documents.  It fills the sequence around the
longest piece left, repeats that filling as often as the pieces allow, and
backtracks while the waste so far leaves hope of beating the best packing
known, at first that of best-fit decreasing.  Spark then numbers the pieces of
each length and hands them their places.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shipshape.llm.common import checkpointed, forget_latest, in_pieces, kept_in_worker, texts_of

#: Parts of a chunk: contractions, runs of letters, digits, other runs.
PART = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"
REMEMBERED = 250_000  # chunks and parts whose ids a task keeps
LONGEST = 64
NUMBERED = 1000  # pieces of one length from which their numbering is split
EFFORT = 400_000  # steps of the search before it settles for the best so far

Filling = tuple[int, dict[int, int]]  # sequences filled alike; copies by length


def best_fit_decreasing(counts: np.ndarray, capacity: int) -> list[Filling]:
    """Every piece, longest first, goes to the fullest sequence with room."""
    room: dict[int, list[Filling]] = {}
    for length in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[length])
        while left:
            fits = [r for r in room if r >= length]
            if not fits:
                copies = capacity // length
                times, copies = (left // copies, copies) if left >= copies else (1, left)
                room.setdefault(capacity - copies * length, []).append((times, {length: copies}))
                left -= times * copies
                continue
            tight = min(fits)
            times, filling = room[tight].pop()
            used = min(times, left)
            if used < times:
                room[tight].append((times - used, filling))
            if not room[tight]:
                del room[tight]
            more = filling | {length: filling.get(length, 0) + 1}
            room.setdefault(tight - length, []).append((used, more))
            left -= used
    return [f for fillings in room.values() for f in fillings]


def fillings(counts: np.ndarray, room: int, steps: int, width: int = 3) -> list[dict[int, int]]:
    """Undominated ways to fill ``room`` with available pieces, best first.

    Only fillings that leave no room for another piece count, since adding it
    would dominate them, and only those that waste less than all found before.
    """
    lengths = np.where(counts[:room + 1] > 0, np.arange(room + 1), 0)
    floor = np.maximum.accumulate(lengths).tolist()
    found: list[dict[int, int]] = []
    least, taken = room + 1, {}

    def search(room: int, limit: int) -> None:
        nonlocal least, steps
        piece = floor[min(room, limit)]
        maximal = True
        while piece and least and steps > 0:
            steps -= 1
            if taken.get(piece, 0) < counts[piece]:
                maximal = False
                taken[piece] = taken.get(piece, 0) + 1
                search(room - piece, piece)
                taken[piece] -= 1
            piece = floor[piece - 1]
        if maximal and room < least:
            least = room
            found.append({x: n for x, n in taken.items() if n})

    search(room, room)
    return found[::-1][:width]


def complete_bins(counts: np.ndarray, capacity: int, effort: int = EFFORT) -> list[Filling]:
    """Fillings that hold every piece, in as few sequences as found.

    ``counts[n]`` is the number of pieces of ``n`` tokens.
    """
    best = best_fit_decreasing(counts, capacity)
    fewest = sum(times for times, _ in best)
    sizes = np.arange(len(counts))
    total = int((counts * sizes).sum())
    needed = -(-total // capacity)
    counts, path, used = counts.copy(), [], 0
    options: list[list[Filling]] = []
    while fewest > needed and effort > 0:
        waste = used * capacity - (total - int((counts * sizes).sum()))
        hopeful = waste <= (fewest - 1) * capacity - total
        if hopeful and not counts.any():
            best, fewest = list(path), used
            hopeful = False
        ways: list[Filling] = []
        if hopeful:
            longest = int(np.flatnonzero(counts)[-1])
            counts[longest] -= 1
            for filling in fillings(counts, capacity - longest, min(effort, 2000)) or [{}]:
                filling = filling | {longest: filling.get(longest, 0) + 1}
                effort -= 50
                ways.append((min((int(counts[x]) + (x == longest)) // n
                                 for x, n in filling.items()), filling))
            counts[longest] += 1
        options.append(ways[::-1])
        while options and not options[-1]:
            options.pop()
            if path:
                times, filling = path.pop()
                used -= times
                for x, n in filling.items():
                    counts[x] += times * n
        if not options:
            break
        times, filling = options[-1].pop()
        path.append((times, filling))
        used += times
        for x, n in filling.items():
            counts[x] -= times * n
    return best


def places(packing: list[Filling]) -> pd.DataFrame:
    """Where the pieces of each length go, by their number within the length."""
    rows, taken, sequence = [], {}, 0
    for times, filling in packing:
        offset = 0
        for length, copies in sorted(filling.items(), reverse=True):
            first = taken.get(length, 0)
            taken[length] = first + times * copies
            rows.append((length, first, taken[length], sequence, copies, offset))
            offset += length * copies
        sequence += times
    return pd.DataFrame(rows, columns=["length", "first", "beyond", "sequence", "copies", "at"],
                        dtype="int64")


class WordBpe:
    """Encoder for lower-casing tokenizers whose parts never span white space.

    Words repeat, so ids are remembered by chunk (what spaces enclose) and by
    part.  The library is asked for parts only; chunks with characters beyond
    Latin-1, whose normal form may differ, go through its whole pipeline.
    """

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.encode_special_tokens = True  # their strings are ordinary text
        self.model = self.tokenizer.model
        self.part = regex.compile(PART)
        # Byte-level models spell bytes without a printable character from 256 on.
        plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
        self.spelling = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in plain)}
        self.chunks: dict[str, bytes] = {"": b""}
        self.parts: dict[str, bytes] = {}

    def _encode_part(self, part: str) -> bytes:
        spelled = part if part.isascii() and part.isprintable() \
            else part.encode().decode("latin-1").translate(self.spelling)
        ids = b"".join([t.id.to_bytes(4, "little") for t in self.model.tokenize(spelled)])
        if len(part) <= LONGEST:
            if len(self.parts) >= REMEMBERED:
                forget_latest(self.parts)
            self.parts[part] = ids
        return ids

    def _encode_chunk(self, chunk: str) -> bytes:
        if max(chunk) > "\xff":
            ids = self.tokenizer.encode(chunk, add_special_tokens=False).ids
            found = np.array(ids, "<u4").tobytes()
        else:
            known = self.parts
            found = b"".join([known.get(p) or self._encode_part(p)
                              for p in self.part.findall(chunk.lower())])
        if len(chunk) <= LONGEST:
            if len(self.chunks) >= REMEMBERED:
                forget_latest(self.chunks)
            self.chunks[chunk] = found
        return found

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        known = self.chunks
        chunks = text.replace("\n", " ").split(" ")
        return b"".join([known[c] if c in known else self._encode_chunk(c) for c in chunks])


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end: int,
                 with_ids: bool = False) -> DataFrame:
    """Pieces of up to ``capacity`` tokens of each document, which ends in the
    token ``end``: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``
    and, if asked for, ``token_ids``."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    columns = {"piece": pa.int32(), "start": pa.int64(), "length": pa.int64(),
               "ids_crc32": pa.int64()} | ({"token_ids": pa.list_(pa.int32())} if with_ids else {})

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = kept_in_worker(WordBpe, tokenizer)
        closing = np.array([end], "<u4").tobytes()
        for batch in in_pieces(batches):
            owners, rows = [], []
            for i, text in enumerate(texts_of(batch.column("text"))):
                ids = coder.encode(text) + closing
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    owners.append(i)
                    row = [piece, at // 4, len(part) // 4, zlib.crc32(part)]
                    rows.append(row + [np.frombuffer(part, "<i4")] * with_ids)
            values = list(zip(*rows)) or [[]] * len(columns)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(owners, pa.int64())),
                 *(pa.array(list(v), k) for v, k in zip(values, columns.values()))],
                ["doc_id", *columns])

    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {id_type}, piece int, start bigint, length bigint, ids_crc32 bigint"
             + ", token_ids array<int>" * with_ids)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end: int = 0,
                   with_ids: bool = False) -> DataFrame:
    """Layout of ``docs`` in sequences of at most ``capacity`` tokens.

    One row per piece: the columns of ``token_pieces`` with ``sequence_id``
    and ``offset``, the piece's place there without gaps.  ``tokenizer`` is
    the content of a tokenizer file.  A null or empty text is one piece with
    the closing token alone; repeated rows are packed each; an empty table
    gives no rows.  Other columns are neither used nor returned.

    There are never more sequences than best-fit decreasing gives, which is at
    most 11/9 of the fewest possible and 4.  The search ends early once there
    are as few as all tokens fill, and otherwise when its EFFORT is spent.
    """
    pieces = checkpointed(token_pieces(docs, tokenizer, capacity, end, with_ids))
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    # Each full piece is a sequence by itself; its id needs no shuffle.
    full = pieces.where(F.col("length") == capacity).select(
        *columns, (-1 - F.monotonically_increasing_id()).alias("sequence_id"),
        F.lit(0).cast("bigint").alias("offset"), *["token_ids"] * with_ids)
    pieces = pieces.where(F.col("length") < capacity)
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():  # at most one row per length
        counts[length] = n
    layout = places(complete_bins(counts, capacity))
    # The most frequent length is spread over all partitions, however frequent.
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salts = min(partitions, 1 + int(counts.max()) // NUMBERED)
    pieces = pieces.withColumn("salt", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(salts)))
    parts = pieces.groupBy("length", "salt").count()
    earlier = parts.select("length", "salt", F.coalesce(
        F.sum("count").over(Window.partitionBy("length").orderBy("salt")
                            .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    order = Window.partitionBy("length", "salt").orderBy("doc_id", "piece", "ids_crc32")
    numbered = (pieces.withColumn("row", F.row_number().over(order) - 1)
                .join(earlier, ["length", "salt"])
                .withColumn("number", F.col("row") + F.col("before")))
    slots = docs.sparkSession.createDataFrame(
        layout, "length bigint, first bigint, beyond bigint, sequence bigint, copies bigint,"
                " at bigint")
    # Bounded by the number of lengths and fillings, not by the documents.
    placed = numbered.join(F.broadcast(slots), (numbered["length"] == slots["length"])
                           & (F.col("number") >= F.col("first"))
                           & (F.col("number") < F.col("beyond")))
    return placed.select(
        *[numbered[c] for c in columns],
        (F.col("sequence") + F.expr("(number - first) div copies")).alias("sequence_id"),
        (F.col("at") + F.expr("(number - first) % copies") * numbered["length"]).alias("offset"),
        *["token_ids"] * with_ids).unionByName(full)
