"""Licences that texts state: notices in prose and machine-readable tags.

An Aho-Corasick automaton finds all notice phrases and identifier tags in one
pass over a text's words.  The expression after a tag, such as ``MIT OR
(GPL-2.0-only WITH Classpath-exception-2.0)``, goes through a shunting-yard
parser that evaluates how restricted the text is: of licences joined by OR the
freest may be chosen, those joined by AND all bind, and an exception after
WITH loosens a licence.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import islice

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from shipshape.llm.common import texts_of

TAG = "spdx license identifier"
#: Phrases that state a licence, in lower-case words, with the licence's label.
NOTICES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
    "affero general public license": "agpl",
    "lesser general public license": "lgpl",
    "apache license": "apache",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "mit license": "mit",
    "permission is hereby granted free of charge to any person": "mit",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "creative commons attribution": "cc-by",
    "cc by sa": "cc-by-sa",
    "attribution sharealike": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "attribution noncommercial": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "attribution noderivatives": "cc-by-nd",
    "cc0": "cc0",
    "dedicated to the public domain": "cc0",
}
#: How much each licence restricts use, from 0 (not at all) to 1 (no use allowed).
RESTRICTION = {
    "cc0": 0.05, "unlicense": 0.05, "0bsd": 0.05, "mit": 0.1, "isc": 0.1, "zlib": 0.1, "bsd": 0.1,
    "apache": 0.15, "cc-by": 0.2, "mpl": 0.4, "epl": 0.4, "lgpl": 0.5, "cc-by-sa": 0.6, "gpl": 0.7,
    "agpl": 0.8, "cc-by-nd": 0.9, "cc-by-nc": 0.9, "reserved": 1.0,
}
UNKNOWN = 0.9  # restriction of a licence that isn't listed
LOOSENED = 0.5  # most that a licence with an exception restricts
BINDS = {"or": 1, "and": 2, "with": 3}
LINE = re.compile(rb"[ \t:=\"']*([^\r\n]*)")
SYMBOL = re.compile(r"[()]|[A-Za-z0-9][\w.+:-]*")
#: A-Z to a-z; all ASCII characters but letters and digits to a space.
WORDS_ONLY = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32
                   for b in range(256))


def license_label(name: str) -> str:
    """The listed licence that an identifier such as ``GPL-2.0-only`` belongs
    to, or the identifier itself."""
    name = name.lower().rstrip("+")
    parts = name.split("-")
    return next((known for n in range(len(parts), 0, -1)
                 if (known := "-".join(parts[:n])) in RESTRICTION), name)


def evaluate_expression(text: str) -> tuple[float, set[str]]:
    """Restriction and labels of the licence expression that ``text`` begins
    with; 0 and no label where there is none.

    What follows a complete expression is left alone, and so is an operator
    without a second operand; brackets left open close at the end.
    """
    values: list[float] = []
    waiting: list[str] = []
    labels: set[str] = set()

    def settle(binding: int) -> None:
        while waiting and BINDS.get(waiting[-1], 0) >= binding:
            second, operator = values.pop(), waiting.pop()
            if operator == "with":
                values[-1] = min(values[-1], LOOSENED)
            else:
                values[-1] = (min if operator == "or" else max)(values[-1], second)

    complete = False  # an operand has just ended
    for symbol in SYMBOL.findall(text):
        operator = symbol.lower()
        if complete and operator in BINDS:
            settle(BINDS[operator])
            waiting.append(operator)
            complete = False
        elif complete and symbol == ")" and "(" in waiting:
            settle(1)
            waiting.pop()
        elif not complete and symbol == "(":
            waiting.append(symbol)
        elif not complete and symbol != ")" and operator not in BINDS:
            exception = bool(waiting) and waiting[-1] == "with"
            label = license_label(symbol)
            values.append(RESTRICTION.get(label, UNKNOWN))
            labels |= set() if exception else {label}
            complete = True
        else:
            break
    while waiting and not complete:
        complete = waiting.pop() != "("  # an operator that lacks its second operand
    while waiting:
        settle(1)
        if waiting:
            waiting.pop()
    return (values[0], labels) if values else (0.0, labels)


class LicenseScanner:
    """Finds the phrases of ``notices`` and identifier tags."""

    def __init__(self, notices: dict[str, str]):
        self.notices = notices
        self.automaton = ahocorasick.Automaton()
        for phrase in [*notices, TAG]:
            self.automaton.add_word(f" {phrase} ", phrase)
        self.automaton.make_automaton()

    def scan(self, text: str) -> tuple[int, list[tuple[str, str, int]], list[str], float]:
        """Number of words; phrase, label and first word of each notice;
        labels; restriction."""
        raw = text.encode("utf-8", "replace")
        plain = raw.translate(WORDS_ONLY)
        words = plain.split()
        joined = f" {b' '.join(words).decode('latin-1')} "
        found, labels, score = [], set(), 0.0
        read = last = 0  # words that end before a place, and that place
        tags = []
        for end, phrase in self.automaton.iter(joined):
            read += joined.count(" ", last, end)
            last = end
            start = read - 1 - phrase.count(" ")
            if phrase == TAG:
                tags.append(start + 2)
            else:
                label = self.notices[phrase]
                found.append((phrase, label, start))
                labels.add(label)
        places = re.finditer(rb"[^ ]+", plain)
        done = 0
        for word in tags:
            at = next(islice(places, word - done, None)).end()
            done = word + 1
            restriction, named = evaluate_expression(LINE.match(raw, at)[1].decode("utf-8", "replace"))
            labels |= named
            score = max(score, restriction)
        score = max([score, *(RESTRICTION.get(x, UNKNOWN) for x in {n[1] for n in found})])
        return len(words), found, sorted(labels), score


def scan_licenses(docs: DataFrame, notices: dict[str, str] = NOTICES) -> DataFrame:
    """Licences stated in each text of ``docs``.

    ``notices`` maps phrases to labels.  A phrase is found wherever its words
    stand one after the other, whatever separates them; words are runs of ASCII
    letters and digits and of all other characters beyond ASCII, with A-Z
    lower-cased.  Returns ``doc_id``, ``n_words``, ``notices`` (phrase, label
    and number of the first word of each, overlapping ones included), ``labels``
    (distinct, sorted, those of tags too) and ``score``: how much the strictest
    of the statements restricts use, from 0 (nothing stated) to 1 (all rights
    reserved).  Null and empty texts have no words.  Repeated rows give
    repeated results; other columns are neither used nor returned.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    notice = pa.struct([("phrase", pa.string()), ("label", pa.string()), ("word", pa.int64())])
    kinds = [pa.int64(), pa.list_(notice), pa.list_(pa.string()), pa.float64()]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = LicenseScanner(notices)
        for batch in batches:
            rows = []
            for text in texts_of(batch.column("text")):
                n, found, labels, score = scanner.scan(text)
                rows.append((n, [dict(zip(("phrase", "label", "word"), f)) for f in found],
                             labels, score))
            columns = zip(*rows) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(list(c), k) for c, k in zip(columns, kinds))],
                ["doc_id", "n_words", "notices", "labels", "score"])

    return docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {id_type}, n_words bigint, notices array<struct<phrase string, label string,"
              " word bigint>>, labels array<string>, score double")
