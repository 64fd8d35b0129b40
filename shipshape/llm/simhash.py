"""Near-duplicate detection by SimHash fingerprints.

A document's words are joined to shingles, each shingle is hashed to 64 bits,
and a bit of the fingerprint is set where over half of the hashes set it.
Documents link when their fingerprints differ in few bits.  Such pairs are
found through pigeonhole blocks: a fingerprint is cut into ``distance + 2``
blocks, and two fingerprints within the distance agree on at least two of
them, so joining on every pair of blocks finds every link.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipshape.llm.common import checkpointed, connected_components, free_name

SEED = 42
SLICE = 1 << 16  # shingles whose bits are counted at once
CROWD = 64  # fingerprints under one block key that are still compared in pairs


def fingerprint(text: bytes, width: int) -> int:
    """SimHash of ``text``: A-Z lower-cased, words split at ASCII white space,
    shingles of ``width`` words with repeats; a shorter text is one shingle,
    and a text without words has fingerprint 0."""
    words = text.lower().split()
    if not words:
        return 0
    shingles = [b" ".join(s) for s in zip(*(words[i:] for i in range(min(width, len(words)))))]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), ">u8", len(shingles))
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), SLICE):
        part = hashes[start:start + SLICE]
        ones += np.unpackbits(part.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprint_of(text: Column, width: int = 3) -> Column:
    """Fingerprint of each text as a signed 64-bit integer."""
    def digest(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            prints = [fingerprint(t or b"", width) for t in column.cast(pa.binary()).to_pylist()]
            yield pa.array(np.array(prints, np.uint64).view(np.int64))

    digest.__annotations__ = {"columns": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(digest, "bigint").asNondeterministic()(text)


def fingerprint_links(prints: DataFrame, distance: int = 2) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints of ``prints``
    (column ``f``) within ``distance`` bits of one another.

    Under a block key with few fingerprints each pair is compared.  A crowded
    key would give pairs by the square of its size; there every fingerprint
    names instead the points at up to half the distance around it, and all
    that share a point link to the smallest of them.  Two fingerprints within
    the distance always share such a point and two that share one are within
    it, so the links connect exactly the same fingerprints.
    """
    if distance % 2:
        raise ValueError("distance must be even: crowded blocks meet half way")
    blocks = distance + 2
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [sum(((1 << edges[i + 1]) - 1) ^ ((1 << edges[i]) - 1) for i in pair)
             for pair in combinations(range(blocks), 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keyed = prints.select("f", F.posexplode(F.array(*[F.col("f").bitwiseAND(F.lit(m))
                                                      for m in signed])).alias("k", "block"))
    sizes = keyed.groupBy("k", "block").count().where("count > 1")
    keyed = checkpointed(keyed.join(sizes, ["k", "block"]))
    few = keyed.where(F.col("count") <= CROWD)
    pairs = (few.select("k", "block", F.col("f").alias("a"))
             .join(few.select("k", "block", F.col("f").alias("b")), ["k", "block"])
             .where((F.col("a") > F.col("b"))
                    & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance))
             .select("a", "b"))
    flips = [sum(1 << b for b in bits) for n in range(distance // 2 + 1)
             for bits in combinations(range(64), n)]
    flips = [m - (1 << 64) if m >> 63 else m for m in flips]
    # The points don't depend on the block, so each crowded fingerprint names them once.
    points = (keyed.where(F.col("count") > CROWD).select("f").distinct()
              .select("f", F.explode(F.lit(flips)).alias("flip"))
              .select("f", F.col("f").bitwiseXOR(F.col("flip")).alias("point")))
    least = points.groupBy("point").agg(F.min("f").alias("b"), F.max("f").alias("most")) \
        .where("b != most").select("point", "b")
    shared = points.join(least, "point").where("f != b").select(F.col("f").alias("a"), "b")
    return pairs.unionByName(shared).distinct()


def duplicate_groups(prints: DataFrame, distance: int = 2) -> DataFrame:
    """Add ``component_id`` to ``prints`` (``doc_id``, ``f``, any others): the
    smallest document id reachable over links of up to ``distance`` bits.

    Copies share a fingerprint, so each distinct fingerprint is compared
    once, however many documents carry it.  A document without partners is
    its own group; repeated rows each keep theirs.
    """
    owners = checkpointed(prints.groupBy("f").agg(F.min("doc_id").alias("least_id")))
    groups = connected_components(fingerprint_links(owners.select("f"), distance))
    rooted = owners.join(groups.withColumnRenamed("node", "f"), "f", "left") \
        .withColumn("component", F.coalesce("component", "f"))
    roots = rooted.groupBy("component").agg(F.min("least_id").alias("component_id"))
    found = rooted.join(roots, "component").select("f", "component_id")
    return prints.join(found, "f")


def near_duplicates(docs: DataFrame, width: int = 3, distance: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of
    every row of ``docs``; null texts count as empty.

    Other columns aren't used or returned.  An empty table gives an empty
    result.
    """
    prints = checkpointed(docs.select("doc_id", fingerprint_of(F.col("text"), width).alias("f")))
    return duplicate_groups(prints, distance).select(
        "doc_id", F.lower(F.lpad(F.hex("f"), 16, "0")).alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame, width: int = 3, distance: int = 2) -> DataFrame:
    """One row of ``docs`` per group of near-duplicates, that with the
    smallest id (of repeated rows any one), all columns unchanged.

    Rows without an id can't stand for a group; they stay, once per text.
    """
    groups = near_duplicates(docs, width, distance)
    kept = groups.where("doc_id = component_id").select("doc_id").distinct()
    firsts = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    unnamed = docs.where("doc_id is null").dropDuplicates(["text"])
    return firsts.select(*docs.columns).unionByName(unnamed)
