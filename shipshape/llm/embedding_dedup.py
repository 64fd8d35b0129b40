"""Near-duplicate embeddings by NN-descent.

Every vector keeps a short list of its nearest neighbours so far.  Neighbours
of a common vector are likely neighbours of each other, so each round compares
the vectors that meet in a list, and those that fresh random partitions bring
together, and keeps the closest.  Planted vectors, each a near-duplicate of a
real one, audit the recall and end the rounds; no real vector lists them.
Where a list is full of near-duplicates it may have missed some: it is enlarged
to the whole dense region around it, and regions are searched for neighbours
in other regions until none are left to join.  Only links whose cosine,
computed in double precision, reaches the threshold stay.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shipshape.llm.common import bounded_sample, checkpointed, connected_components

LIST = 8  # neighbours that each vector keeps
TREES = 8  # random partitions that each round adds
LEAF = 48  # vectors compared at first in one part of a partition
BLOCK = 512  # vectors of a dense region compared at once with as many others
MARGIN = 0.02  # what rounding to 8 bits may change in a cosine
EDGE = "a bigint, b bigint, near float"
TURNS = 2  # rounds whose random partitions are drawn in one pass over the vectors
NODE = "a bigint, part bigint, q binary, own bigint, planted boolean"


def _rounded(vectors: np.ndarray) -> np.ndarray:
    """Unit vectors in steps of 1/127; dimensions may differ by row."""
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)  # squares can't overflow or vanish
    return np.rint(vectors / np.linalg.norm(vectors, axis=1, keepdims=True) * 127).astype(np.int8)


def _prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        small = [_rounded(np.array([v]))[0].tobytes() for v in batch.column("embedding").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("part"),
                                          pa.array(small, pa.binary())], ["a", "part", "q"])


def _plant(threshold: float):
    """A near-duplicate of each vector, in a random direction from it."""
    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cosine = min(1.0, threshold + MARGIN / 4)
        for batch in batches:
            made = []
            for a, q in zip(batch.column("a").to_pylist(), batch.column("q").to_pylist()):
                vector = np.frombuffer(q, np.int8).astype(float)
                vector /= np.linalg.norm(vector)
                away = np.random.default_rng(a % (1 << 64)).normal(size=len(vector))
                away -= (away @ vector) * vector
                away *= np.sqrt(1 - cosine ** 2) / max(np.linalg.norm(away), 1e-9)
                made.append(_rounded((cosine * vector + away)[None])[0].tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("part"),
                                              pa.array(made, pa.binary())], ["a", "part", "q"])
    return plant


def _sides(turn: int):
    """Add the side of each random plane that a vector lies on: a number per
    tree, for the trees of this turn and the next ones up to TURNS."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, np.ndarray] = {}  # by dimension
        for batch in batches:
            sides = []
            for q in batch.column("q").to_pylist():
                if len(q) not in planes:
                    planes[len(q)] = np.random.default_rng([len(q), turn]).normal(
                        size=(len(q), TURNS * TREES * 62)).astype(np.float32)
                bits = np.frombuffer(q, np.int8).astype(np.float32) @ planes[len(q)] > 0
                sides.append(bits.reshape(TURNS * TREES, 62) @ (1 << np.arange(62)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sides, pa.list_(pa.int64()))],
                                             [*batch.schema.names, "sides"])
    return find


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the vectors that meet in each row; of each one's partners the
    closest LIST stay, if closer than the last on its list.  Vectors of one
    group (``own``) aren't partners, and planted ones are nobody's."""
    for batch in batches:
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for members in batch.column("members"):
            members = members.values
            ids = members.field("a").to_numpy()
            q = np.frombuffer(b"".join(members.field("q").to_pylist()), np.int8)
            q = q.reshape(len(ids), -1).astype(np.float32) / 127
            near = q @ q.T
            own = members.field("own").to_numpy()
            near[own[:, None] == own[None, :]] = -2
            near[:, members.field("planted").to_numpy(zero_copy_only=False)] = -2
            worst = members.field("worst").to_numpy()
            keep = min(LIST, len(ids) - 1)
            top = np.argpartition(-near, keep - 1, axis=1)[:, :keep]
            close = np.take_along_axis(near, top, axis=1)
            row, column = np.nonzero(close > worst[:, None])
            found.append((ids[row], ids[top[row, column]], close[row, column]))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0)] * 3
        yield pa.RecordBatch.from_arrays(
            [pa.array(columns[0].astype(np.int64)), pa.array(columns[1].astype(np.int64)),
             pa.array(columns[2].astype(np.float32))], ["a", "b", "near"])


def _met(members: DataFrame, *key: str) -> DataFrame:
    """Edges among the members (``a``, ``q``, ``own``, ``planted``, ``worst``)
    under each key."""
    # By all of the key: a partitioning by a part of it would be kept otherwise,
    # and put all deals of a crowded side into one task.
    rows = members.repartition(*key).groupBy(*key).agg(F.collect_list(
        F.struct("a", "q", "own", "planted", "worst")).alias("members"))
    return rows.where(F.size("members") > 1).select("members").mapInArrow(_meet, EDGE)


def _closest(edges: DataFrame, most: int) -> DataFrame:
    """The ``most`` closest different neighbours of each ``a``."""
    best = edges.groupBy("a", "b").agg(F.max("near").alias("near"))
    order = Window.partitionBy("a").orderBy(F.desc("near"), "b")
    return best.withColumn("place", F.row_number().over(order)).where(F.col("place") <= most) \
        .drop("place")


def _side_by_side(nodes: DataFrame, turn: int) -> DataFrame:
    """Edges between vectors that share one of this turn's ``sides`` of enough
    random planes."""
    sizes = nodes.groupBy("part").agg(F.count("*").alias("n"))
    bits = F.greatest(F.lit(0), F.ceil(F.log2(F.col("n") / LEAF))).cast("int")
    sides = F.slice("sides", turn % TURNS * TREES + 1, TREES)
    leaves = nodes.join(sizes, "part") \
        .select("a", "q", "own", "planted", "part", bits.alias("bits"),
                F.posexplode(sides).alias("tree", "side")) \
        .withColumn("side", F.expr("side & (shiftleft(1L, bits) - 1)"))
    crowd = leaves.groupBy("part", "tree", "side").agg(F.count("*").alias("n"))
    dealt = F.pmod(F.xxhash64("a", "tree", F.lit(turn)), F.ceil(F.col("n") / (2 * LEAF)))
    return _met(leaves.join(crowd, ["part", "tree", "side"]).select(
        "a", "q", "own", "planted", F.lit(-1.0).cast("float").alias("worst"), "part", "tree", "side",
        dealt.alias("deal")), "part", "tree", "side", "deal")


def _neighbours_meet(nodes: DataFrame, lists: DataFrame) -> DataFrame:
    """Edges between neighbours of a common vector, in either direction."""
    worst = lists.groupBy("a").agg(F.min("near").alias("low"), F.count("*").alias("n")) \
        .select("a", F.when(F.col("n") >= LIST, F.col("low")).alias("low"))
    known = nodes.drop("part", "sides").join(worst, "a", "left") \
        .withColumn("worst", F.coalesce("low", F.lit(-1.0)).cast("float"))
    both = lists.unionByName(lists.select(F.col("b").alias("a"), F.col("a").alias("b"), "near"))
    meeting = _closest(both, 2 * LIST).select(F.col("a").alias("centre"), F.col("b").alias("a"))
    own = lists.select(F.col("a").alias("centre"), "a").distinct()
    return _met(meeting.unionByName(own).join(known, "a"), "centre")


def _true_counts(nodes: DataFrame, queries: DataFrame, threshold: float) -> DataFrame:
    """For each of the few ``queries`` (``a``) that has any, the number ``n``
    of vectors of other groups at or above the threshold, from comparing it
    with every vector of its part."""
    sample = queries.select("a", "part", "q", "own").collect()
    parts: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
    for part in {r["part"] for r in sample}:
        rows = [r for r in sample if r["part"] == part]
        parts[part] = (np.array([r["a"] for r in rows]), np.array([r["own"] for r in rows]),
                       np.stack([np.frombuffer(r["q"], np.int8) for r in rows]))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            of, group = batch.column("part").to_numpy(), batch.column("own").to_numpy()
            rows = batch.column("q").to_pylist()
            for part in set(of.tolist()) & parts.keys():
                ids, own, q = parts[part]
                at = np.flatnonzero(of == part)
                other = np.frombuffer(b"".join(rows[i] for i in at), np.int8)
                near = other.reshape(-1, q.shape[1]).astype(np.float32) @ q.T.astype(np.float32)
                counts = ((near >= threshold * 127 * 127) & (group[at][:, None] != own)).sum(axis=0)
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(counts)], ["a", "n"])

    return nodes.select("part", "q", "own").mapInArrow(compare, "a bigint, n bigint") \
        .groupBy("a").agg(F.sum("n").alias("n")).where("n > 0")


def neighbour_lists(nodes: DataFrame, threshold: float, recall: float = 0.98, rounds: int = 100,
                    queries: int = 1000) -> DataFrame:
    """Lists ``a``, ``b``, ``near`` of the closest vectors of other groups, after
    as many rounds as the recall asks.

    ``nodes`` has ``a``, ``part``, ``q`` and the group ``own``.  The recall is
    the share of a planted vector's near-duplicates (up to a full list) that
    its list holds; about ``queries`` vectors are planted.  Fails if the recall
    isn't reached in ``rounds`` rounds.
    """
    chosen = bounded_sample(nodes.withColumnRenamed("a", "doc_id"), queries) \
        .withColumnRenamed("doc_id", "a").select("a", "part", "q")
    planted = chosen.mapInArrow(_plant(threshold), "a bigint, part bigint, q binary") \
        .withColumn("a", F.xxhash64(F.lit("planted"), "a")) \
        .select("a", "part", "q", F.col("a").alias("own"), F.lit(True).alias("planted"))
    planted = checkpointed(planted)
    truth = checkpointed(_true_counts(nodes, planted, threshold))
    nodes = nodes.select("a", "part", "q", "own", F.lit(False).alias("planted")) \
        .unionByName(planted)
    sided = NODE + ", sides array<bigint>"
    nodes = checkpointed(nodes.mapInArrow(_sides(0), sided))
    lists = checkpointed(_closest(_side_by_side(nodes, 0), LIST))
    for turn in range(1, rounds + 1):
        if turn % TURNS == 0:
            nodes = checkpointed(nodes.drop("sides").mapInArrow(_sides(turn), sided))
        lists = checkpointed(_closest(lists.unionByName(_neighbours_meet(nodes, lists))
                                      .unionByName(_side_by_side(nodes, turn)), LIST))
        held = lists.where(F.col("near") >= threshold - 1e-5).join(truth, "a", "left_semi") \
            .groupBy("a").agg(F.count("*").alias("held"))
        found = truth.join(held, "a", "left").agg(F.avg(F.least(
            F.lit(1.0), F.coalesce("held", F.lit(0)) / F.least("n", F.lit(LIST))))).first()[0]
        if found is None or found >= recall:  # None: there are no vectors
            return lists.join(planted, "a", "left_anti")
    raise RuntimeError(f"near-duplicate search found {found:.1%} of the planted vectors'"
                       f" neighbours in {rounds} rounds, less than {recall:.1%}")


def dense_regions(nodes: DataFrame, full: DataFrame, links: DataFrame,
                  threshold: float) -> DataFrame:
    """``node`` and ``component`` of the vectors ``full`` (``a``), whose lists may
    have missed some: regions joined by ``links`` (``a``, ``b``) and by links
    found between regions, until there are none."""
    crowded = checkpointed(nodes.join(full, "a", "left_semi"))
    while True:
        regions = checkpointed(connected_components(links))
        grouped = crowded.join(regions.withColumnRenamed("node", "a"), "a", "left") \
            .withColumn("own", F.coalesce("component", "a")).drop("component")
        several = grouped.groupBy("part").agg(F.min("own").alias("x"), F.max("own").alias("y")) \
            .where("x < y")
        grouped = checkpointed(grouped.join(several, "part", "left_semi"))
        if grouped.isEmpty():
            return regions
        between = checkpointed(neighbour_lists(grouped, threshold)
                               .where(F.col("near") >= threshold - MARGIN).select("a", "b"))
        if between.isEmpty():
            return regions
        links = links.unionByName(between)


def _unit(column: pa.Array) -> np.ndarray:
    vectors = np.array(column.to_pylist(), np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _dense_links(threshold: float):
    """Links among the vectors of each row: how many vectors each one links
    to, and the smallest id of the group it belongs to there."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, i, j in zip(batch.column("members"), batch.column("i").to_pylist(),
                                 batch.column("j").to_pylist()):
                members = row.values
                ids, block = members.field("a").to_numpy(), members.field("block").to_numpy()
                copies, unit = members.field("copies").to_numpy(), _unit(members.field("embedding"))
                linked = unit @ unit.T >= threshold
                np.fill_diagonal(linked, False)
                if i != j:
                    linked &= block[:, None] != block[None, :]
                least = ids.copy()
                while True:
                    lower = np.minimum(least, np.where(linked, least[None, :], least[:, None])
                                       .min(axis=1))
                    if (lower == least).all():
                        break
                    least = lower
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids), pa.array(least), pa.array(linked @ copies)], ["a", "b", "n"])
    return compare


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.93) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every row of
    ``vectors`` (vec_id, embedding, label).

    Vectors link where labels are equal and their cosine is ``threshold`` or
    more.  ``n_links`` counts the other rows a row links to, ``component_id``
    is the smallest ``vec_id`` reachable and ``kept`` marks that row.  Rows
    with a null id or label, and vectors that are null, zero or hold null or
    non-finite numbers, link with nothing.  Equal vectors of a label are
    compared once.
    """
    rows = vectors.select("vec_id", "embedding", "label")
    usable = F.coalesce(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0)
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x)
                   & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0), F.lit(False))
    part = F.xxhash64("label", F.size("embedding"))
    keyed = checkpointed(rows.select("vec_id", F.when(usable, F.struct("label", "embedding"))
                                     .alias("v")).withColumn("key", F.sha2(F.to_json("v"), 256)))
    groups = checkpointed(keyed.where("v is not null").groupBy("key").agg(
        F.min("vec_id").alias("a"), F.count("*").alias("copies"), F.first("v").alias("v"))
        .select("key", "a", "copies", F.col("v.label").alias("label"),
                F.col("v.embedding").alias("embedding"))
        .withColumn("part", part))
    nodes = checkpointed(groups.select("a", "part", "embedding").mapInArrow(
        _prepare, "a bigint, part bigint, q binary").withColumn("own", F.col("a")))
    lists = checkpointed(neighbour_lists(nodes, threshold))
    close = lists.where(F.col("near") >= threshold - MARGIN)
    full = close.groupBy("a").count().where(F.col("count") >= LIST).select("a")
    full = checkpointed(full)
    pairs = close.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    marked = checkpointed(
        pairs.join(full.withColumn("full_a", F.lit(True)), "a", "left")
        .join(full.select(F.col("a").alias("b"), F.lit(True).alias("full_b")), "b", "left"))
    dense = F.coalesce(F.col("full_a") & F.col("full_b"), F.lit(False))

    # Links of which one end has a list with room: each is known.
    data = groups.select("a", "copies", "embedding")
    x, y = (data.select(F.col("a").alias(k), F.col("copies").alias(f"copies_{k}"),
                        F.col("embedding").alias(f"embedding_{k}")) for k in "ab")

    def dot(p: str, q: str):
        return F.aggregate(F.zip_with(p, q, lambda s, t: s.cast("double") * t.cast("double")),
                           F.lit(0.0), lambda s, t: s + t)

    cosine = dot("embedding_a", "embedding_b") / (
        F.sqrt(dot("embedding_a", "embedding_a")) * F.sqrt(dot("embedding_b", "embedding_b")))
    sparse = checkpointed(marked.where(~dense).select("a", "b").join(x, "a").join(y, "b")
                          .where(cosine >= threshold).select("a", "b", "copies_a", "copies_b"))

    # Dense regions: all their vectors are compared, block by block.
    regions = dense_regions(nodes, full, marked.where(dense).select("a", "b"), threshold)
    sized = regions.join(regions.groupBy("component").agg(
        F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")), "component")
    blocked = (sized.withColumnRenamed("node", "a").join(data, "a")
               .withColumn("block", F.pmod(F.hash("a"), "blocks"))
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
               .groupBy("component", F.least("block", "other").alias("i"),
                        F.greatest("block", "other").alias("j"))
               .agg(F.collect_list(F.struct("a", "block", "copies", "embedding")).alias("members")))
    within = checkpointed(blocked.select("i", "j", "members").mapInArrow(
        _dense_links(threshold), "a bigint, b bigint, n bigint"))

    links = sparse.select("a", "b").unionByName(within.select("a", "b"))
    components = connected_components(links).withColumnRenamed("node", "a")
    counts = sparse.select("a", F.col("copies_b").alias("n")) \
        .unionByName(sparse.select(F.col("b").alias("a"), F.col("copies_a").alias("n"))) \
        .unionByName(within.select("a", "n")).groupBy("a").agg(F.sum("n").alias("n"))
    found = groups.select("key", "a", "copies").join(counts, "a", "left") \
        .join(components, "a", "left") \
        .select("key", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("component", "a").alias("component_id"))
    alone = keyed.where("v is null").select("vec_id", F.lit(0).cast("bigint").alias("n_links"),
                                            F.col("vec_id").alias("component_id"))
    return keyed.where("v is not null").select("vec_id", "key").join(found, "key") \
        .select("vec_id", "n_links", "component_id").unionByName(alone) \
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
