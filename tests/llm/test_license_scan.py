"""Licence statements against a plain search.  All texts are made up."""

import random
import re

import pytest

from shipshape.llm import license_scan

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def test_notices_match_a_plain_search(spark):
    rng = random.Random(31)
    parts = ["cc", "CC", "by", "nc", "sa", "General", "public", "license", "all", "rights", "reserved",
             "Ünal", "É", "lesser", "x1", "apache", "漢字"]
    gaps = [" ", "-", "\n", ", ", "  ", "_", " ", "\x00"]
    texts = ["".join(rng.choice(parts) + rng.choice(gaps) for _ in range(rng.randrange(40)))
             for _ in range(400)]
    texts += [None, "", " - ", "cc by " * 30000, "all rights reserved all rights reserved"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, labels string").repartition(3)
    rows = {r.doc_id: r for r in license_scan.scan_licenses(docs).collect()}
    for i, text in enumerate(texts):
        words = words_of(text)
        expected = [(at, phrase) for phrase in license_scan.NOTICES
                    for n in [phrase.count(" ") + 1]
                    for at in range(len(words) - n + 1) if words[at:at + n] == phrase.split()]
        assert rows[i].n_words == len(words)
        assert sorted((n.word, n.phrase) for n in rows[i].notices) == sorted(expected), text
        assert rows[i].labels == sorted({license_scan.NOTICES[p] for _, p in expected})
        assert (rows[i].score > 0) == bool(expected) and rows[i].score <= 1
    assert license_scan.scan_licenses(docs.where("false")).count() == 0


@pytest.mark.parametrize(("text", "restriction", "labels"), [
    ("MIT", 0.1, {"mit"}),
    ("MIT OR GPL-2.0-only", 0.1, {"mit", "gpl"}),
    ("MIT AND GPL-2.0-only", 0.7, {"mit", "gpl"}),
    ("GPL-2.0-or-later WITH Classpath-exception-2.0", 0.5, {"gpl"}),
    ("CC-BY-NC-4.0 OR MIT AND GPL-3.0+", 0.7, {"cc-by-nc", "mit", "gpl"}),
    ("(CC-BY-NC-4.0 OR MIT) AND Apache-2.0", 0.15, {"cc-by-nc", "mit", "apache"}),
    ("AGPL-3.0-only OR (GPL-2.0-only WITH x AND Zlib)", 0.5, {"agpl", "gpl", "zlib"}),
    ("MIT */ int main()", 0.1, {"mit"}),
    ("MIT OR", 0.1, {"mit"}),
    ("((MIT AND (", 0.1, {"mit"}),
    ("LicenseRef-Own", 0.9, {"licenseref-own"}),
    ("OR MIT", 0.0, set()),
    (") MIT", 0.0, set()),
    ("(", 0.0, set()),
    ("", 0.0, set()),
    ("(" * 50000 + "ISC", 0.1, {"isc"}),
])
def test_expressions(text, restriction, labels):
    assert license_scan.evaluate_expression(text) == (restriction, labels)


def test_tags_are_read_where_they_stand():
    scanner = license_scan.LicenseScanner(license_scan.NOTICES)
    text = ("é one\n// SPDX-License-Identifier: MIT OR GPL-2.0-only\n"
            "# spdx-license-identifier: (Apache-2.0 AND BSD-3-Clause)\nend")
    n, notices, labels, score = scanner.scan(text)
    assert (n, notices) == (len(words_of(text)), [])
    assert labels == ["apache", "bsd", "gpl", "mit"] and score == 0.15
