"""Token counts of greedy word-piece tokenization in linear time.

A word is cut into the longest vocabulary entry at its start, the longest at
what remains, and so on.  The vocabulary trie carries failure links: where a
word leaves the trie, the link leads to the node of what remains once the
longest entries before it are taken off, and their number is stored beside the
link.  Each character is read once and no piece is ever built.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipshape.llm.common import texts_of

#: Words of the vocabulary: contractions, runs of letters, digits, other runs.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
END = "\u0100"  # beyond all bytes; closes each word, as in entries that may only end one
REMEMBERED = 400_000
LONGEST = 64


def read_vocabulary(path: str) -> list[str]:
    """Entries of a tokenizer file whose word ends are marked ``</w>``, with
    its printable stand-ins for bytes turned back into the bytes (as code
    points below 256)."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte = {chr(b): chr(b) for b in printable} | {chr(256 + i): chr(b) for i, b in enumerate(others)}
    with open(path, encoding="utf-8") as f:
        model = json.load(f)
    special = {t["content"] for t in model.get("added_tokens", [])}
    found = []
    for entry in model["model"]["vocab"]:
        if entry not in special:
            ends = entry.endswith("</w>")
            found.append("".join(byte[c] for c in (entry[:-4] if ends else entry)) + END * ends)
    return found


class PieceCounter:
    """Longest-match automaton of a vocabulary.

    ``step`` maps a node and a character to the next node; ``fail`` and
    ``popped`` hold each node's failure link (-1: none) and the number of
    pieces taken off on the way.
    """

    def __init__(self, vocabulary: list[str]):
        self.step: list[dict[str, int]] = [{}]
        parents, whole = [(0, "")], {0: False}
        for entry in vocabulary:
            node = 0
            for char in entry:
                following = self.step[node].get(char)
                if following is None:
                    following = self.step[node][char] = len(self.step)
                    self.step.append({})
                    parents.append((node, char))
                node = following
            if node:
                whole[node] = True
        self.fail, self.popped = [-1] * len(self.step), [0] * len(self.step)
        queue = list(self.step[0].values())
        for node in queue:
            queue.extend(self.step[node].values())
            if whole.get(node):
                self.fail[node], self.popped[node] = 0, 1
                continue
            parent, char = parents[node]
            at, popped = self.fail[parent], self.popped[parent]
            while at >= 0 and char not in self.step[at]:
                popped += self.popped[at]
                at = self.fail[at]
            if at >= 0:
                self.fail[node], self.popped[node] = self.step[at][char], popped
        self.known: dict[str, int] = {}

    def count_word(self, word: str) -> int:
        """Pieces of ``word`` (ending in END where the vocabulary marks word
        ends).  Where only the word end is left over, the last piece closes the
        word; otherwise a word that the vocabulary can't spell counts as 1, the
        unknown token."""
        step, fail, popped = self.step, self.fail, self.popped
        node = count = 0
        for char in word:
            following = step[node].get(char)
            while following is None:
                if not node and char == END and count:
                    return count
                count += popped[node]
                node = fail[node]
                if node < 0:
                    return 1
                following = step[node].get(char)
            node = following
        while node:
            count += popped[node]
            node = fail[node]
            if node < 0:
                return 1
        return count

    def count(self, text: str) -> int:
        """Pieces of all words of ``text``, lower-cased, by their UTF-8 bytes."""
        total, known = 0, self.known
        for chunk in text.lower().split():
            n = known.get(chunk)
            if n is None:
                n = sum(self.count_word(w.encode("utf-8", "replace").decode("latin-1") + END)
                        for w in WORD.findall(chunk))
                if len(chunk) <= LONGEST:
                    if len(known) >= REMEMBERED:
                        known.clear()
                    known[chunk] = n
            total += n
        return total


def piece_count(text: Column, vocabulary: list[str]) -> Column:
    """Number of word pieces of each text; 0 for null."""
    def count(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = PieceCounter(vocabulary)
        for column in columns:
            yield pa.array(np.array([counter.count(t) for t in texts_of(column)], np.int64))

    count.__annotations__ = {"columns": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(count, "bigint").asNondeterministic()(text)


def count_tokens(docs: DataFrame, vocabulary: list[str]) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of every row of ``docs``; its other columns
    are neither used nor returned."""
    return docs.select("doc_id", piece_count(F.col("text"), vocabulary).alias("n_tokens"))
