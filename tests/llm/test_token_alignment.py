"""Token alignment, compared with plain Python on small made-up texts."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest

from keyroute.llm import token_alignment

# Strings that the tokenizers treat differently; the last ones can't be spelled by the second side.
PARTS = [
    "the", "The", "don't", " ", "  ", "    ", "\n", "\t", "\r", "\u2003", "\u00a0", "\u3000", "\u00e9t\u00e9", "\u00fcber", "\u4e2d\u6587",
    "\U0001f600", "e\u0301", "123", "!?", "\x00", "\x1c", "\x7f", "\x85", "<|endoftext|>", "</s>", "<s>", "<unk>", "<0x41>", "word", "\u2581",
]


def byte_characters():
    """Each character of a byte-level vocabulary and its byte."""
    printable = [b for b in range(256) if chr(b).isprintable() and b not in (0x20,)]
    rest = iter(range(256, 512))
    return {(chr(b) if b in printable else chr(next(rest))): b for b in range(256)}


def brute(texts, a_path, b_path):
    """Per text: both sides' tokens, groups and links as lists of ids."""
    import sentencepiece
    from tokenizers import Tokenizer

    first = Tokenizer.from_file(a_path)
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=b_path)
    of = byte_characters()
    result = []
    for text in texts:
        a = b = []
        if text:
            a = [(i, bytes(of[c] for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids]
            names = [(i, second.id_to_piece(i)) for i in second.encode(text)]
            b = [(i, bytes([int(n[3:5], 16)]) if second.is_byte(i) else n.replace("\u2581", " ").encode()) for i, n in names]
            if {b"".join(t for _, t in side) for side in (a, b)} != {(" " + text).encode()}:
                a = b = []
        spans = []
        for side in (a, b):
            at, own = 0, []
            for i, token in side:
                own.append((i, at, at + len(token)))
                at += len(token)
            spans.append(own)
        links = [(i, j) for i, x, y in spans[0] for j, u, v in spans[1] if max(x, u) < min(y, v)]
        ends = sorted({y for *_, y in spans[0]} & {v for *_, v in spans[1]})
        groups = [
            "|".join(",".join(str(i) for i, x, y in side if low <= x and y <= high) for side in spans) for low, high in zip([0, *ends], ends)
        ]
        result.append((len(a), len(b), groups, links))
    return result


@pytest.fixture(scope="module")
def paths():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def test_alignment_and_counts_match_plain_python(spark, paths):
    rng = random.Random(8)
    texts = ["".join(rng.choice(PARTS[:-1]) + rng.choice(["", " ", " "]) for _ in range(rng.randint(1, 30))) for _ in range(300)]
    texts += ["".join(rng.choice(PARTS) for _ in range(20)) for _ in range(30)]
    texts += [None, "", " ", "  ", "\n", " a", "a ", "a  b", "\u2581", texts[0], texts[0], "ab" * 3000]
    rows = [(i if i % 7 else None, t, "kept", "clash") for i, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id LONG, text STRING, place STRING, N_links STRING").repartition(3)
    aligned = token_alignment.align_tokens(documents.withColumn("number", documents["text"]), *paths).cache()
    got = token_alignment.count_links(aligned)
    assert got.columns == ["doc_id", "place", "number", "n_a", "n_b", "n_groups", "n_links", "token_groups", "n_best", "count_sum"]

    expected = brute(texts, *paths)
    counts = Counter(link for *_, links in expected for link in links)
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    wanted = Counter(
        (row[0], row[1], a, b, len(groups), len(links), ";".join(groups), sum(counts[link] == highest[link[1]] for link in links), sum(counts[link] for link in links))
        for row, (a, b, groups, links) in zip(rows, expected)
    )
    found = got.collect()
    assert Counter((r["doc_id"], r["number"], *r[3:]) for r in found) == wanted
    assert sum(r["n_a"] == 0 for r in found) > 10 and sum(r["n_a"] > 0 for r in found) > 250
    aligned.unpersist()


def test_no_texts(spark, paths):
    none = spark.createDataFrame([], "doc_id LONG, text STRING")
    assert token_alignment.count_links(token_alignment.align_tokens(none, *paths)).count() == 0
    empty = spark.createDataFrame([(1, None), (2, "")], "doc_id LONG, text STRING")
    rows = token_alignment.count_links(token_alignment.align_tokens(empty, *paths)).collect()
    assert [tuple(r[1:]) for r in rows] == [(0, 0, 0, 0, "", 0, 0)] * 2
