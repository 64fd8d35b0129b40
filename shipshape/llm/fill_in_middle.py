"""Rearranging texts so that a model learns to fill in a missing middle.

Two cuts at random units of a text (a word with the white space before it)
give a prefix, a middle and a suffix, which are then put in another order
between marks.  An indexable skip list over the units finds where a cut lies:
the links of its express lanes carry how many units and how many code points
they pass, so adding them up on the way down ends exactly at the cut.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipshape.llm.common import texts_of

#: A word with the white space before it, or the white space at the end.
UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
MARKS = ("<P>", "<S>", "<M>")  # before the prefix, the suffix and the middle
SPAN = 8  # links of a lane that one link of the next lane passes on average


class UnitSkipList:
    """Skip list over consecutive units, given their widths in code points.

    The lowest lane links each unit to the next one; about one node in SPAN
    also stands on the lane above.  A lane holds, for each of its nodes, the
    same node's place one lane below and the units and code points that the
    link to the next node passes.
    """

    def __init__(self, widths: np.ndarray):
        units, chars = np.ones(len(widths), np.int64), np.asarray(widths, np.int64)
        self.lanes = [(None, units, chars)]
        coins = np.random.default_rng(len(widths))
        while len(units) > SPAN:
            rises = coins.random(len(units)) * SPAN < 1
            rises[0] = True
            below = np.flatnonzero(rises)
            units, chars = np.add.reduceat(units, below), np.add.reduceat(chars, below)
            self.lanes.append((below, units, chars))

    def chars_before(self, rank: int) -> int:
        """Code points in the first ``rank`` units."""
        node = passed = 0
        for below, units, chars in reversed(self.lanes):
            while rank and units[node] <= rank:
                rank -= int(units[node])
                passed += int(chars[node])
                node += 1
            if not rank:
                break
            node = below[node]
        return passed


def _cuts(text: Column, first: Column, second: Column) -> Column:
    """Number of units ``n`` of each text, and the code points before and
    between the cuts after ``first % (n + 1)`` and ``second % (n + 1)`` units."""
    def cut(columns: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, *ranks in columns:
            rows = []
            for unit_text, *drawn in zip(texts_of(texts), *(r.to_pylist() for r in ranks)):
                widths = np.fromiter(map(len, UNIT.findall(unit_text)), np.int64)
                low, high = sorted(r % (len(widths) + 1) for r in drawn)
                units = UnitSkipList(widths)
                before = units.chars_before(low)
                rows.append((len(widths), before, units.chars_before(high) - before))
            yield pa.StructArray.from_arrays(
                [pa.array(v, pa.int64()) for v in (zip(*rows) if rows else ([], [], []))],
                ["n", "prefix_chars", "middle_chars"])

    cut.__annotations__ = {"columns": Iterator[tuple[pa.Array, pa.Array, pa.Array]],
                           "return": Iterator[pa.Array]}
    kind = "n bigint, prefix_chars bigint, middle_chars bigint"
    return F.arrow_udf(cut, kind).asNondeterministic()(text, first, second)


def fill_in_middle(docs: DataFrame, plain_percent: int = 50, suffix_first_percent: int = 80,
                   seed: int = 42) -> DataFrame:
    """Texts rearranged for training a model to fill in their middle.

    Returns ``doc_id``, ``n`` (units of the text), ``form``, ``prefix_chars``,
    ``middle_chars`` and ``output``.  Forms: ``psm`` has the prefix, suffix and
    middle in this order, each after its mark; ``spm`` has the suffix first;
    ``plain`` is the text itself, for about ``plain_percent`` of the documents,
    for empty and null texts, and for texts that hold one of the marks.  Of the
    others about ``suffix_first_percent`` are ``spm``.  All choices follow from
    ``seed`` and the document's id, so a rerun makes the same ones; repeated
    rows come out alike, and rows without an id share their draws.  Other
    columns of ``docs`` are neither used nor returned.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))),
                    256)
    draws = [F.conv(F.substring(digest, at, 8), 16, 10).cast("bigint") for at in (1, 9, 17, 25)]
    text = F.coalesce("text", F.lit(""))
    marked = F.lit(False)
    for mark in MARKS:
        marked |= text.contains(mark)
    form = F.when((text == "") | marked | (draws[2] % 100 >= 100 - plain_percent), "plain") \
        .when(draws[3] % 100 < suffix_first_percent, "spm").otherwise("psm")
    cut = docs.select("doc_id", text.alias("text"), form.alias("form"),
                      _cuts(text, draws[0], draws[1]).alias("cut"))
    before, between = F.col("cut.prefix_chars"), F.col("cut.middle_chars")
    prefix, middle, suffix = (
        F.concat(F.lit(mark), F.substr(F.col("text"), start, length)) for mark, start, length in (
            (MARKS[0], F.lit(1), before.cast("int")),
            (MARKS[2], (before + 1).cast("int"), between.cast("int")),
            (MARKS[1], (before + between + 1).cast("int"), F.length("text"))))
    moved = F.col("form") != "plain"
    return cut.select(
        "doc_id", "cut.n", "form", F.when(moved, before).alias("prefix_chars"),
        F.when(moved, between).alias("middle_chars"),
        F.when(F.col("form") == "psm", F.concat(prefix, suffix, middle))
        .when(moved, F.concat(suffix, prefix, middle)).otherwise(F.col("text")).alias("output"))


def restored(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` rearranged into ``output``."""
    parts = F.split(output, "|".join(map(re.escape, MARKS)), -1)
    return F.when(form == "psm", F.concat(parts[1], parts[3], parts[2])) \
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output)
