"""The corpus queries over a small folder of tables, column by column against plain Python and the tokenizer libraries."""

from __future__ import annotations

import hashlib
import itertools
import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from keyroute.llm import queries
from keyroute.session import shared_root
from tests.llm.test_documents import PATTERN, made_up, words

DOCUMENTS = "doc_id LONG, text STRING, lang STRING, source STRING, n_chars LONG"


@pytest.fixture(scope="module")
def texts():
    """Invented texts by document id, one of them long, some of them copies."""
    found = {i: text for i, text, *_ in made_up(count=80, seed=9)}
    first = len(found)
    return found | {first: "word " * 2500, first + 1: found[40], first + 2: "<|endoftext|> 😀\x00"}


@pytest.fixture(scope="module")
def tables(spark, texts, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, t, "en" if i % 3 else None, "ab"[i % 2], len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    urls = ["http://a.net/x", "https://EXAMPLE.net/en/1?q", "http://www.example.com/de/", "http://b.org/fr/#/", "x", None]
    spark.createDataFrame(list(enumerate(urls)), "page_id LONG, url STRING").write.parquet(f"{folder}/pages.parquet")
    return folder


def by_id(df, key="doc_id"):
    rows = df.collect()
    found = {r[key]: r for r in rows}
    assert len(found) == len(rows)
    return found


def test_page_verdicts(spark, tables):
    got = by_id(queries.filter_page_urls(spark, tables), "page_id")
    assert [tuple(got[i])[1:5] for i in range(6)] == [
        ("a.net", "/x", "net/", "block"),
        ("example.net", "/en/1", "example.net/en/", "allow"),
        ("www.example.com", "/de/", "example.com/de/", "block"),
        ("b.org", "/fr/", "org/fr/", "allow"),
        ("", "", None, "allow"),
        ("", "", None, "allow"),
    ]


def test_quality_verdicts(spark, tables, texts):
    got = by_id(queries.judge_document_quality(spark, tables))
    assert set(got) == set(texts)
    for i, text in texts.items():
        found = words(text)
        windows = Counter(zip(found, found[1:], found[2:]))
        again = {k + j for k, w in enumerate(zip(found, found[1:], found[2:])) if windows[w] > 1 for j in range(3)}
        failed = len(found) < 50 or 100 * len(again) > 50 * len(found)
        assert (got[i]["n_words"], got[i]["n_repeat_words"], got[i]["base_failed"]) == (len(found), len(again), failed)
        assert not (failed and got[i]["kept"])
    assert any(r["kept"] for r in got.values())


def test_near_duplicate_groups(spark, tables, texts):
    sets = {}
    for i, text in texts.items():
        found = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(found[k : k + 3]) for k in range(max(1, len(found) - 2))} if found else set()
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    got = by_id(queries.group_near_duplicates(spark, tables))
    assert {i: (r["n_shingles"], r["component_id"], r["kept"]) for i, r in got.items()} == {
        i: (len(s), group[i], group[i] == i) for i, s in sets.items()
    }


def test_token_counts_and_shards(spark, tables, texts):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(queries.tokenizer_file("word_bpe_49k.json"))
    ids = {i: library.encode(t or "", add_special_tokens=False).ids for i, t in texts.items()}
    counted = by_id(queries.count_document_tokens(spark, tables))
    assert {i: tuple(r)[1:] for i, r in counted.items()} == {
        i: (len((texts[i] or "").encode()), len(own), len(own) > 2048) for i, own in ids.items()
    }
    assert {r["over_limit"] for r in counted.values()} == {True, False}
    cache = os.path.join(shared_root(spark), "keyroute", "token-counts")
    stored = spark.read.parquet(cache).count()
    assert by_id(queries.count_document_tokens(spark, tables)) == counted
    assert spark.read.parquet(cache).count() == stored
    shards, start = by_id(queries.write_token_shards(spark, tables)), 0
    for i in sorted(texts):
        own = np.array([*ids[i], queries.END_ID], "<u4")
        assert tuple(shards[i]) == (i, start, len(own), zlib.crc32(own.tobytes()))
        start += len(own)


def test_encoded_documents(spark, tables, texts):
    import tiktoken
    from tiktoken.load import load_tiktoken_bpe

    ranks = load_tiktoken_bpe(queries.tokenizer_file("byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    digest = lambda data: hashlib.sha256(data).hexdigest()
    got = by_id(queries.encode_documents(spark, tables))
    for i, text in texts.items():
        ids = library.encode_ordinary(text or "")
        assert tuple(got[i]) == (i, len(ids), digest(" ".join(map(str, ids)).encode()), digest((text or "").encode()))


def test_language_model_scores(spark, tables, texts):
    got = by_id(queries.score_documents(spark, tables))
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    tokens = {i: [*words(lower(t)), None] for i, t in texts.items()}
    held_out = {i: zlib.crc32(str(i).encode()) % 10 == 0 for i in texts}
    counts = Counter(w for i, own in tokens.items() if not held_out[i] for w in own)
    total = counts.total()
    for i, own in tokens.items():
        row = got[i]
        assert (row["held_out"], row["n_tokens"], row["n_known"], row["train_tokens"]) == (
            held_out[i], len(own), sum(w in counts for w in own), total
        )
        assert row["base_score"] == pytest.approx(sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in own))
        assert row["score"] < 0


def test_fingerprints_of_edited_and_next_texts(spark, tables, texts):
    got = by_id(queries.fingerprint_documents(spark, tables))
    order = sorted(texts, reverse=True)
    for i, following in zip(order, order[1:] + order[:1]):
        text, other, row = texts[i] or "", texts[following] or "", got[i]
        cut = len(text) // 3
        edited = text[: len(text) - cut] + other[:cut]
        assert (row["n_chars"], row["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        own = set(row["fingerprint"].split())
        for column, near in (("near_edited", row["edited_fingerprint"]), ("near_next", got[following]["fingerprint"])):
            near = set(near.split())
            assert row[column] == pytest.approx(len(own & near) / len(own | near) if own | near else 1)


def test_pipeline_keeps_one_of_each_good_text(spark, tables, texts):
    rows = corpus_pipeline.run(spark, tables).collect()
    kept = [r["doc_id"] for r in rows]
    assert kept and len(set(kept)) == len(kept) and set(kept) <= set(texts)
    assert len({texts[i] for i in kept}) == len(kept)
    judged = by_id(queries.judge_document_quality(spark, tables))
    assert all(judged[i]["kept"] for i in kept)


def test_stages_leave_clashing_columns_alone(spark, texts):
    names = ["n_words", "kept", "topic", "tokens", "base_failed", "own_0"]
    rows = [(i, t, "en", None, *[f"{name} {i}" for name in names]) for i, t in texts.items()]
    documents = spark.createDataFrame(rows, "doc_id LONG, text STRING, lang STRING, source STRING, " + ", ".join(f"{n} STRING" for n in names))
    for stage in (corpus_pipeline.keep_good_documents, corpus_pipeline.mix):
        kept = stage(spark, documents, "")
        assert kept.columns == documents.columns
        found = [tuple(r) for r in kept.collect()]
        assert found and set(found) <= set(rows)


def test_mixed_sources(spark, tables, texts):
    got = by_id(queries.mix_document_sources(spark, tables))
    assert set(got) == set(texts)
    assert all(0 <= r["probability"] <= 1 for r in got.values()) and {r["kept"] for r in got.values()} == {True, False}


def test_nearest_vectors(spark, tmp_path):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(400, 8)).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(400, None), (420, [0.0] * 8), (440, [float("nan")] * 8)]
    spark.createDataFrame(rows, "vec_id LONG, embedding ARRAY<FLOAT>").write.parquet(str(tmp_path / "embeddings.parquet"))
    got = {}
    for r in queries.find_nearest_vectors(spark, str(tmp_path)).collect():
        got[r["query_id"], r["rank"]] = (r["vec_id"], r["score"])
    scores = vectors.astype(float) @ vectors.astype(float).T
    hits = 0
    for query in range(0, 400, 20):
        found = [got[query, rank] for rank in range(1, 21)]
        assert all(score == pytest.approx(scores[query, i]) for i, score in found)
        assert found == sorted(found, key=lambda pair: (-pair[1], pair[0]))
        best = [i for i in np.argsort(-scores[query]) if i != query][:20]
        hits += len({i for i, _ in found} & set(best))
    assert len(got) == 400 and hits >= 0.9 * 400
