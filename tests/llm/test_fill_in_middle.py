"""Fill-in-middle transformation against a plain version and by round trip.
All texts are made up."""

import random
import re
from hashlib import sha256

import numpy as np
from pyspark.sql import functions as F

from shipshape.llm.fill_in_middle import UnitSkipList, fill_in_middle, restored

UNIT = r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+"


def plain_version(doc_id, text):
    units = re.findall(UNIT, text)
    h = [int(sha256(f"42:{doc_id}".encode()).hexdigest()[8 * i:8 * i + 8], 16) for i in range(4)]
    low, high = sorted(x % (len(units) + 1) for x in h[:2])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    prefix, middle, suffix = ("".join(units[i:j]) for i, j in ((0, low), (low, high), (high, None)))
    form = "spm" if h[3] % 100 < 80 else "psm"
    return (len(units), form, len(prefix), len(middle),
            f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm"
            else f"<P>{prefix}<S>{suffix}<M>{middle}")


def test_texts_are_rearranged_and_restored(spark):
    rng = random.Random(41)
    chars = list("ab é漢🙂 \t\n\r\x1c <>PSM\\$")
    texts = ["".join(rng.choice(chars) for _ in range(rng.randrange(40))) for _ in range(1200)]
    texts += ["", " \n ", "a <M> b", "x", "word " * 100000, "y" * 500000, " " * 100000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, form string").repartition(3)
    found = fill_in_middle(docs).withColumn("back", restored(F.col("output"), F.col("form")))
    rows = {r.doc_id: tuple(r)[1:] for r in found.collect()}
    for i, text in enumerate(texts):
        assert rows[i] == (*plain_version(i, text), text), i
    assert {r[1] for r in rows.values()} == {"plain", "spm", "psm"}
    assert fill_in_middle(docs.where("false")).count() == 0


def test_odd_rows_and_other_rates(spark):
    docs = spark.createDataFrame([(1, None), (None, "a b c"), (2, "a b c"), (2, "a b c")],
                                 "doc_id long, text string")
    rows = fill_in_middle(docs, plain_percent=0, suffix_first_percent=0).collect()
    assert sorted(r.form for r in rows) == ["plain", "psm", "psm", "psm"]
    assert [(r.n, r.output) for r in rows if r.doc_id == 1] == [(0, "")]
    twice = [r for r in rows if r.doc_id == 2]
    assert twice[0] == twice[1]
    assert {r.form for r in fill_in_middle(docs, plain_percent=100).collect()} == {"plain"}


def test_skip_list_finds_every_rank():
    rng = np.random.default_rng(42)
    for n in (0, 1, 8, 9, 100, 5000):
        widths = rng.integers(1, 12, n)
        units, ends = UnitSkipList(widths), np.append(0, np.cumsum(widths))
        assert [units.chars_before(r) for r in range(n + 1)] == ends.tolist()
