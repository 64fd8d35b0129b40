"""Helpers shared by the corpus operators."""

from __future__ import annotations

import hashlib
import sys
import threading
import types
import weakref
from collections.abc import Callable, Iterable, Iterator
from itertools import islice
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipshape.session import shared_dir

IDLE = 5  # seconds that a worker keeps an object which no task uses


def free_name(df: DataFrame, base: str) -> str:
    """A column name starting with ``base`` that ``df`` doesn't use yet."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def texts_of(column: pa.Array) -> list[str]:
    """Values of a string column; nulls become empty texts, and bytes that
    aren't valid UTF-8 become replacement characters."""
    try:
        return [t or "" for t in column.to_pylist()]
    except UnicodeDecodeError:
        return [(t or b"").decode("utf-8", "replace") for t in column.cast(pa.binary()).to_pylist()]


def kept_in_worker(build: Callable, *parts: str | bytes) -> Any:
    """``build(*parts)``, made once per Python worker and used again by its
    later tasks.

    Functions of this package travel by value, so a module's globals last for
    one task only; an entry of its own in ``sys.modules`` outlives it.  Just the
    latest two objects are kept, and none for longer than IDLE to twice IDLE
    seconds after the last task that used it: whatever the worker runs next
    needs the memory.
    """
    store = vars(sys.modules.setdefault("_kept_in_worker", types.ModuleType("_kept_in_worker")))
    kept = store.setdefault("objects", {})
    digest = hashlib.sha256()
    for part in parts:
        digest.update(hashlib.sha256(part.encode() if isinstance(part, str) else part).digest())
    key = build.__module__, build.__qualname__, digest.digest()
    found = kept.get(key)
    if found is None:
        for other in list(kept)[:-1]:
            kept.pop(other, None)
        found = kept[key] = build(*parts)
    if "timer" in store:
        store["timer"].cancel()
    _forget_when_idle(store)
    return found


def _forget_when_idle(store: dict) -> None:
    """After IDLE seconds drop the kept objects that no task refers to; look
    again later if one does."""
    def forget() -> None:
        kept = store["objects"]
        for key in list(kept):
            left = weakref.ref(kept.pop(key))
            in_use = left()
            if in_use is not None:
                kept[key] = in_use
        if kept:
            _forget_when_idle(store)

    store["timer"] = threading.Timer(IDLE, forget)
    store["timer"].daemon = True
    store["timer"].start()


def in_pieces(batches: Iterable[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, so that only so many texts
    and their results are Python objects at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def forget_latest(known: dict) -> None:
    """Drop the later half of what was remembered; what was met first is, as a
    rule, what is met most."""
    for key in list(islice(reversed(known), len(known) // 2)):
        del known[key]


def bounded_sample(df: DataFrame, most: int, group: str | None = None) -> DataFrame:
    """About ``most`` rows of ``df`` (of each ``group`` value, if given), or
    all where there are fewer.

    Rows are picked by the hash of their ``doc_id``, so a rerun picks the same
    ones.  ``group`` must have few distinct values: their counts come to the
    driver.
    """
    slots = 1 << 30
    hashed = F.pmod(F.xxhash64(F.lit("sample"), F.col("doc_id")), F.lit(slots))
    if group is None:
        return df.where(hashed < min(slots, slots * most // max(1, df.count())))
    counts = {r[0]: r[1] for r in df.groupBy(group).count().collect() if r[0] is not None}
    if not counts:
        return df.where(F.lit(False))
    share = F.create_map(*[F.lit(x) for g, n in counts.items()
                           for x in (g, min(slots, slots * most // n))])
    return df.where(hashed < share[F.col(group)])


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` stored in the cluster's shared checkpoint folder, lineage cut."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node of every node that an edge touches.

    ``edges`` has columns ``a`` and ``b`` of one comparable type.  Alternates
    the large-star and small-star steps: each points nodes at the smallest
    neighbour seen, so the number of steps grows with the logarithm of the
    longest chain.  A node of high degree costs one partial aggregation and a
    join that Spark can split; its neighbours are never gathered in one place.
    Returns ``node`` and ``component``; nodes without edges are absent.
    """
    links = checkpointed(edges.where("a != b")
                         .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                         .distinct())
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = (both.join(least, "a").where("b > a")
                 .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a")
                 .select(F.explode(F.array(F.struct("a", F.col("m").alias("b")),
                                           F.struct(F.col("b").alias("a"), F.col("m").alias("b"))))
                         .alias("e"))
                 .select("e.a", "e.b").where("a != b").distinct())
        new = checkpointed(small)
        # Finished once every node hangs directly below one root and nothing else.
        places = new.select(F.col("a").alias("node"), F.lit(1).alias("above"),
                            F.lit(0).alias("below")) \
            .unionByName(new.select(F.col("b").alias("node"), F.lit(0).alias("above"),
                                    F.lit(1).alias("below")))
        if places.groupBy("node").agg(F.sum("above").alias("above"), F.max("below").alias("below")) \
                .where("above + below > 1").isEmpty():
            nodes = new.select(F.col("a").alias("node"), F.col("b").alias("component"))
            return nodes.unionByName(nodes.select(F.col("component").alias("node"), "component")
                                     .distinct())
        links = new
