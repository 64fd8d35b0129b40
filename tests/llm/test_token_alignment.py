"""Token alignment against a plain comparison of all pairs of tokens.
All texts are made up for the tests."""

import os
import random
from collections import Counter
from hashlib import sha256

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shipshape.llm import token_alignment

ODD_CHARS = list("ab cd'sÉéΣσςİI\t\n\r\x0b\x1c   ;1２3!?.,<|>漢字🙂\x00▁　́")


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as a, \
            open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as b:
        return a.read(), b.read()


def plain_encoder(byte_level, pieces):
    """Ids and end bytes of both tokenizers' tokens, straight from the libraries."""
    a_model, b_model = Tokenizer.from_str(byte_level), SentencePieceProcessor(model_proto=pieces)
    a_model.encode_special_tokens = True
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in plain}
    byte |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}

    def spans(ids, tokens):
        at, found = 0, []
        for i, t in zip(ids, tokens):
            found.append((i, at, at + len(t)))
            at += len(t)
        return found

    def encode(text):
        if not text:
            return [], []
        a = a_model.encode(" " + text, add_special_tokens=False).ids
        b = b_model.encode(text)
        a_bytes = [bytes(byte[c] for c in a_model.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(b_model.id_to_piece(i)[3:-1], 16)]) if b_model.is_byte(i)
                   else b_model.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            return [], []
        return spans(a, a_bytes), spans(b, b_bytes)

    return encode


def brute(texts, encode):
    encoded = [encode(t) for t in texts]
    linked = [[(i, j) for i, s, e in a for j, t, f in b if s < f and t < e] for a, b in encoded]
    counts = Counter(x for links in linked for x in links)
    most = {}
    for (_, j), n in counts.items():
        most[j] = max(most.get(j, 0), n)
    rows = []
    for (a, b), links in zip(encoded, linked):
        ends = sorted({e for *_, e in a} & {e for *_, e in b})
        groups = []
        for low, high in zip([0, *ends], ends):
            groups.append("|".join(",".join(str(i) for i, s, e in side if low <= s and e <= high)
                                   for side in (a, b)))
        rows.append((len(a), len(b), len(ends), len(links), sum(counts[x] == most[x[1]] for x in links),
                     sum(counts[x] for x in links), ";".join(groups)))
    return rows


def made_up_texts():
    rng = random.Random(21)
    words = ["".join(rng.choice("aeioubdrstnlé") for _ in range(rng.randrange(2, 9))) for _ in range(60)]
    texts = ["".join(rng.choice(ODD_CHARS) for _ in range(rng.randrange(30))) for _ in range(300)]
    texts += [" ".join(rng.choice(words) for _ in range(40)) for _ in range(40)]
    return [*texts, texts[-1], texts[-1], None, "", " ", "\n \n  x", ");\r\n x", "<|endoftext|></s> a",
            "unspaced" * 300, " ".join(words * 12)]


@pytest.mark.parametrize("frequent", [token_alignment.FREQUENT, 50, 0])
def test_alignment_matches_all_pairs(spark, files, frequent):
    """Whichever pairs of ids travel to the tasks, the result is the same."""
    texts = made_up_texts()
    expected = brute(texts, plain_encoder(*files))
    assert sum(r[0] == 0 for r in expected) < 150  # most odd texts have tokens, too
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)],
                                 "doc_id long, text string, n_a long").repartition(3)
    rows = {r.doc_id: tuple(r)[1:] for r in
            token_alignment.align_tokens(docs, *files, frequent=frequent).collect()}
    assert [rows[i] for i in range(len(texts))] == expected


def test_digest_and_empty_table(spark, files):
    docs = spark.createDataFrame([(1, "some words"), (1, "some words"), (None, None)],
                                 "doc_id long, text string")
    rows = sorted(tuple(r) for r in token_alignment.align_tokens(docs, *files, digest=True)
                  .select("n_a", "groups").collect())
    groups = brute(["some words"], plain_encoder(*files))[0][-1]
    assert rows == [(0, ""), *[(2, sha256(groups.encode()).hexdigest())] * 2]
    assert token_alignment.align_tokens(docs.where("false"), *files).count() == 0


def test_lanes_do_not_change_the_merge(files, monkeypatch):
    pair = token_alignment.TokenizerPair(*files)
    texts = [t or "" for t in made_up_texts()]

    def links():
        found = token_alignment.Aligned(pair.sizes, *zip(*pair.encode(texts)))
        return sorted(zip(found.link_a.tolist(), found.link_b.tolist())), found.cut_a.tolist()

    whole = links()
    monkeypatch.setattr(token_alignment, "LANE", 7)
    assert links() == whole
