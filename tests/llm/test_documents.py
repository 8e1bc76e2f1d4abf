"""Operators on documents, compared with plain Python on small texts that the tests make up."""

from __future__ import annotations

import itertools
import os
import random
import re
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from keyroute.llm import byte_bpe, chat_roles, language_model, near_duplicates, quality_rules, source_mixing, spot_signatures
from keyroute.llm import token_counts, token_shards, tokenizer, url_filter
from keyroute.session import shared_root

TEXTS = "doc_id LONG, text STRING, lang STRING, source STRING, n_words STRING"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def made_up(count=60, seed=5):
    """Invented texts: random words, near copies, repeated lines, odd characters, nulls, and a column named as a result."""
    rng = random.Random(seed)
    vocabulary = ["the", "of", "der", "la", "and", "don't", "été", "#", "|", "x&y", "\u00a0", "12", "end."] + [f"word{i}" for i in range(80)]
    texts = [None, "", " \n\t", "one", "one two", "the the the the", "a\nb\na\n\na"]
    texts += [" ".join(rng.choices(vocabulary, k=rng.randint(1, 150))) for _ in range(count)]
    for text in texts[10:25]:
        copy = text.split(" ")
        copy[rng.randrange(len(copy))] = "changed"
        texts += [" ".join(copy), text.upper()]
    return [(i, t, rng.choice(["en", None]), rng.choice(["a", "b", None]), "clash") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return made_up()


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, TEXTS)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], TEXTS)


def test_longest_url_rule_decides(spark):
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("www.example.net", "/", "block"), (None, "/", "block"), ("org", "", "block")]
    hosts = ["example.net", "WWW.Example.net", "a.example.net", "network", "x.org", "net", ""]
    urls = [f"http://{h}{p}" for h in hosts for p in ("", "/", "/en/1?q=/", "/EN/", "#/en/", "/en/\nx")] + [None, "example.net/en/", "a://b://net/"]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls + urls)], "page_id INT, url STRING, Host STRING")
    got = url_filter.filter_urls(pages, spark.createDataFrame(rules, "host STRING, path STRING, verdict STRING")).collect()
    assert len(got) == 2 * len(urls)
    for row in got:
        parts = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", row["url"] or "")
        host, path = (parts[1].lower(), parts[2]) if parts else ("", "")
        fits = [(len(h + p), h + p, v) for h, p, v in rules if h and ("." + host).endswith("." + h) and path.startswith(p)]
        best = max(fits, default=(0, None, "allow"))
        assert (row["host"], row["path"], row["rule"], row["verdict"]) == (host, path, *best[1:])


def test_text_measures(documents, none):
    def brute(text):
        found = words(text)
        windows = [tuple(found[i : i + 3]) for i in range(len(found) - 2)]
        again = {i + k for i, w in enumerate(windows) if Counter(windows)[w] > 1 for k in range(3)}
        lines = [line for line in (text or "").split("\n") if words(line)]
        symbols = sum(c in "#*$%&|<>" for c in text or "")
        return len(found), sum(map(len, found)), symbols, len(lines) - len(set(lines)), len(again)

    for row in quality_rules.with_measures(documents).collect():
        assert tuple(row[m] for m in quality_rules.MEASURES) == brute(row["text"])
    assert quality_rules.judge_quality(quality_rules.with_measures(none)).count() == 0


def test_limits_follow_the_group(spark):
    # Made-up measures: in source b, every text is rich in symbols, in source a only one.
    rows = [(i, "en", s, 100, 500, n, 0, 0) for s, usual in (("a", 0), ("b", 60)) for i, n in enumerate([usual] * 300 + [80])]
    columns = "doc_id LONG, lang STRING, source STRING, " + ", ".join(f"{m} LONG" for m in quality_rules.MEASURES)
    judged = quality_rules.judge_quality(spark.createDataFrame(rows, columns)).collect()
    assert {(r["source"], r["n_symbols"]) for r in judged if not r["kept"]} == {("a", 80)}


def test_raking_meets_targets(spark, none):
    cells = spark.createDataFrame([(s, t, n) for s, t, n in [("a", "x", 70.0), ("a", "y", 10.0), ("b", "x", 10.0), (None, "y", 10.0)]], "source STRING, topic STRING, tokens DOUBLE")
    targets = {
        "source": spark.createDataFrame([("a", 0.7), ("b", 0.1), (None, 0.2)], "source STRING, target DOUBLE"),
        "topic": spark.createDataFrame([("x", 0.7), ("y", 0.3)], "topic STRING, target DOUBLE"),
    }
    raked = source_mixing.rake(cells, targets, budget=0.2).collect()
    kept = sum(r["tokens"] * r["probability"] for r in raked)
    for margin, value, share in (("source", "a", 0.7), ("source", None, 0.2), ("topic", "y", 0.3)):
        own = sum(r["tokens"] * r["probability"] for r in raked if r[margin] == value)
        assert own / kept == pytest.approx(share, abs=0.01)
    assert source_mixing.mix_sources(none).count() == 0


def test_topics_follow_the_whole_text(spark):
    # Made-up texts and addresses.
    filler = "and so it went on for a while " * 10
    texts = {
        "Copyright by a@example.com | x | " + filler + "The doctor saw Patients in the hospital, then the court": "health",
        "- Der Richter und das Gericht lesen das Gesetz.": "law",
        "a@example.com, all rights reserved. " + filler: "other",
        filler * 5 + "one planet": "other",
        "Gamers' teamwork": "other",
        "": "other",
        None: "other",
    }
    documents = spark.createDataFrame([(i, t, "en", "a", "given") for i, t in enumerate(texts)], TEXTS)
    assert [r["topic"] for r in source_mixing.mix_sources(documents).orderBy("doc_id").collect()] == list(texts.values())
    assert {r["topic"] for r in source_mixing.mix_sources(documents, topic="n_words").collect()} == {"given"}


@pytest.mark.parametrize("size, similarity", [(3, 0.85), (5, 0.8)])
def test_near_duplicates_match_all_pairs(documents, none, rows, size, similarity):
    sets = {}
    for doc_id, text, *_ in rows:
        found = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(found[i : i + size]) for i in range(max(1, len(found) - size + 1))} if found else set()
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sets, 2):
        if sets[a] and len(sets[a] & sets[b]) >= similarity * len(sets[a] | sets[b]) - 1e-9:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    got = near_duplicates.near_duplicates(documents, size, similarity).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in got} == {i: (len(s), group[i], group[i] == i) for i, s in sets.items()}
    assert near_duplicates.near_duplicates(none, size, similarity).count() == 0


def test_one_row_of_each_group_stays_whatever_the_ids(spark):
    # Made-up texts; ids are repeated or missing.
    copied, again, alone = ("a text that others copy word by word", "a row that came twice with one id", "only this row has this text")
    rows = [(None, copied), (2, copied), (1, copied), (1, alone), (3, again), (3, again), (None, "no id and no copy"), (None, None), (4, "")]
    kept = corpus_pipeline.keep_one_of_each(spark, spark.createDataFrame(rows, "doc_id LONG, text STRING"), "")
    assert Counter(map(tuple, kept.collect())) == Counter([(1, copied), (1, alone), (3, again), *rows[6:]])


def test_chats_are_repaired_at_least_cost(spark):
    # Made-up chat turns, most of them in an illegal order, and one conversation that spans partitions.
    rng = random.Random(3)
    turns = [(c or None, t, rng.choice(["user", "assistant", "system", None, "bot"]), rng.choice(["hi", None])) for c in range(40) for t in range(rng.randint(1, 6))]
    turns += [(99, t, rng.choice(["user", "assistant"]), "x") for t in range(300)]
    got = chat_roles.format_chats(spark.createDataFrame(turns, "conv_id LONG, turn LONG, role STRING, text STRING")).orderBy("position").collect()
    assert len(got) == len(turns)
    number = {name: i for i, name in enumerate(chat_roles.ROLES)}
    for conv in {r["conv_id"] for r in got}:
        own = [r for r in got if r["conv_id"] == conv]
        roles = [number.get(r["role"], 0) for r in own]

        def cost(path):
            return sum(chat_roles._COSTS[role][before, taken] for role, before, taken in zip(roles, (0, *path), path))

        least = min(map(cost, itertools.product((1, 2, 3), repeat=len(own)))) if len(own) < 7 else chat_roles.run_costs(roles)[0].min()
        assert cost([number[r["repaired_role"]] for r in own]) == least
    assert chat_roles.format_chats(spark.createDataFrame([], "conv_id LONG, turn LONG, role STRING, text STRING")).count() == 0


ODD = ["'", "s", "t", "re", "ll", "d", " ", "  ", "\n", "\t", "\u2003", "A", "é", "1", "٣", "!", "中", "😀", "\x1c", "\u0301", "Σ", "<|endoftext|>"]


def odd_texts(count=3000):
    """Random strings of characters that tokenizers treat differently; made up for the test."""
    rng = random.Random(1)
    return ["".join(rng.choices(ODD, k=rng.randint(0, 25))) for _ in range(count)] + [None, "", "ab" * 2000, " " * 500]


def test_byte_bpe_equals_the_library():
    import tiktoken

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    ours = byte_bpe.load_vocabulary(path)
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ours._ranks, special_tokens={})
    texts = odd_texts()
    ids, offsets, bounds = ours.encode(pa.array(texts, pa.string()))
    for text, a, b in zip(texts, bounds, bounds[1:]):
        assert ids[a:b].tolist() == library.encode_ordinary(text or "")
        assert ours.decode(ids[a:b], offsets[a:b]) == (text or "").encode()


def test_one_pass_equals_encoding_then_decoding(spark, documents, none, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    named = documents.withColumnRenamed("n_words", "ids")
    apart = byte_bpe.decode_texts(byte_bpe.encode_texts(named, path), path).collect()
    found = {r["doc_id"]: r for r in byte_bpe.round_trip(named, path).collect()}
    assert {i: (r["ids"], bytes(r["decoded"])) for i, r in found.items()} == {r["doc_id"]: (r["ids"], bytes(r["decoded"])) for r in apart}
    assert all(bytes(found[i]["decoded"]) == (text or "").encode() for i, text, *_ in rows)
    assert byte_bpe.round_trip(none, path).columns == ["doc_id", "lang", "source", "n_words", "ids", "decoded"]
    assert byte_bpe.round_trip(none, path).count() == 0


def test_counts_and_shards_equal_the_library(spark, documents, none, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    encode = lambda text: library.encode(text or "", add_special_tokens=False).ids
    texts = odd_texts()
    ids, bounds = tokenizer.load_tokenizer(path).encode(pa.array(texts, pa.string()))
    assert all(ids[a:b].tolist() == encode(t) for t, a, b in zip(texts, bounds, bounds[1:]))

    cache = str(tmp_path / "cache")
    for _ in range(2):
        counted = token_counts.count_tokens(documents, path, cache).collect()
        assert all(r["n_tokens"] == len(encode(r["text"])) for r in counted)
    stored = spark.read.parquet(cache)
    assert stored.count() == stored.select("content").distinct().count()

    token_shards.write_shards(documents, path, str(tmp_path / "shards"), end_id=1, ids_per_shard=500)
    start = 0
    for row, source in zip(token_shards.read_shards(spark, str(tmp_path / "shards")).orderBy("doc_id").collect(), documents.orderBy("doc_id").collect()):
        expected = np.array([*encode(source["text"]), 1], "<u4")
        assert (row["doc_id"], row["start"], bytes(row["ids"])) == (source["doc_id"], start, expected.tobytes())
        start += len(expected)
    shard = spark.read.parquet(str(tmp_path / "shards" / "shards")).first()
    text = next(t for i, t, *_ in made_up() if i == shard["doc_ids"][0])
    assert token_shards.document_ids(shard.asDict(), 0).tolist() == [*encode(text), 1]
    assert token_counts.count_tokens(none, path, cache).count() == 0


def test_grammar_round_trip():
    rng = np.random.default_rng(2)
    ids = np.tile(rng.integers(0, 30, 200), 40)
    begins = np.array([0, 0, 500, 501, len(ids)])
    made = token_shards.compress(ids, begins, base=30)
    assert len(made["symbols"]) < len(ids) / 4
    for a, b, x, y in zip(begins, begins[1:], made["begins"], made["begins"][1:]):
        assert token_shards.expand(made["symbols"][x:y], 30, made["left"], made["right"]).tolist() == ids[a:b].tolist()


def test_language_model_beats_word_counts_on_unseen_texts(spark, none):
    # Made-up texts in two invented languages whose words never mix.
    rng = random.Random(4)
    common = {"en": ["the", "of", "and"], "de": ["der", "die", "und"]}
    text = lambda lang: " ".join(w for _ in range(40) for w in (rng.choice(common[lang]), f"{lang}{min(rng.randrange(1, 400), rng.randrange(1, 400))}"))
    rows = [(i, text(rng.choice(["en", "de"]))) for i in range(400)] + [(400, None), (401, "")]
    documents = spark.createDataFrame(rows, "doc_id LONG, text STRING")
    scored = {r["doc_id"]: r for r in language_model.score_texts(documents, documents.where("doc_id % 10 != 0")).collect()}
    counts = Counter(w for i, t in rows if i % 10 for w in [*words(t), None])
    total = sum(counts.values())
    for i, t in rows:
        tokens = [*words(t), None]
        base = sum(np.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in tokens)
        row = scored[i]
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(tokens), sum(w in counts for w in tokens), total)
        assert row["base_score"] == pytest.approx(base)
    unseen = [r for i, r in scored.items() if i % 10 == 0]
    assert sum(r["score"] for r in unseen) > sum(r["base_score"] for r in unseen)
    assert language_model.score_texts(none, none).count() == 0


def test_every_word_predicts_its_followers(spark):
    # Made-up texts of 600 invented words, none of them frequent, in which each word has one follower.
    text = lambda i: " ".join(f"w{(i + k) % 600}" for k in range(30))
    rows = [(i, text(i)) for i in range(600)] + [(600, "w5 w6 w7"), (601, "w5 w300 w7")]
    documents = spark.createDataFrame(rows, "doc_id LONG, text STRING")
    scored = {r["doc_id"]: r["score"] for r in language_model.score_texts(documents.where("doc_id >= 600"), documents.where("doc_id < 600")).collect()}
    assert scored[600] > scored[601] + 2

    model = language_model.train(documents)
    seen = language_model.predicted(model, model.pairs).groupBy("context").agg({"*": "count"})
    assert seen.count() == model.contexts.count() == 601
    # After any word, the chances of all words and of an unseen one sum to one.
    own = model.pairs.join(model.contexts, "context").selectExpr("context", f"(customers - {language_model.DISCOUNT} * tables) / room as own", "escape")
    sums = own.groupBy("context").agg({"own": "sum", "escape": "max"}).collect()
    assert all(r["sum(own)"] + r["max(escape)"] == pytest.approx(1) for r in sums)
    unseen = model.parent.even() / (language_model.PARENT_STRENGTH + model.parent.customers)
    assert model.words.agg({"chance": "sum"}).first()[0] + unseen == pytest.approx(1)


def test_language_model_stores_little_of_pairs_that_occur_once(spark):
    # Made-up texts of invented words, in which hardly any pair of words occurs twice.
    rng = random.Random(6)
    rows = [(i, " ".join(f"w{rng.randrange(3000)}" for _ in range(500))) for i in range(400)]
    documents = spark.createDataFrame(rows, "doc_id LONG, text STRING")
    root = Path(shared_root(spark).removeprefix("file:"))
    stored = lambda: sum(p.stat().st_size for p in root.rglob("*.parquet") if p.is_file())
    before = stored()
    assert language_model.score_texts(documents, documents).count() == 400
    assert stored() - before < 12 * 400 * 500


def test_tables_that_only_training_needs_leave_the_disk(spark):
    documents = spark.createDataFrame([(i, f"a b c{i % 7} a b d{i % 5}") for i in range(50)], "doc_id LONG, text STRING")
    root = Path(shared_root(spark).removeprefix("file:"))
    stored = lambda: {p for p in root.rglob("*.parquet") if p.is_file()}
    before = stored()
    model = language_model.train(documents)
    of_pairs = {p.parent for p in stored() - before if {"context", "word"} <= set(pq.read_schema(p).names)}
    assert len(of_pairs) == 1
    assert model.repeated.count() > 0


def test_fingerprints_survive_edits(documents, none):
    source = sorted(documents.collect(), key=lambda r: -r["doc_id"])
    got = {r["doc_id"]: r for r in spot_signatures.fingerprint_edits(documents).collect()}
    assert len(got) == len(source)
    for row, following in zip(source, source[1:] + source[:1]):
        text, other = row["text"] or "", following["text"] or ""
        cut = len(text) // 3
        assert got[row["doc_id"]]["edited"] == text[: len(text) - cut] + other[:cut]
        assert got[row["doc_id"]]["next_signatures"] == got[following["doc_id"]]["signatures"]
    assert spot_signatures.fingerprint_edits(none).count() == 0


def test_signatures_chain_content_words(spark):
    row = spark.sql("select split('the big of red dog', ' ') as words, split('of red dog', ' ') as part, array() as none")
    chains = row.select(spot_signatures.signatures(row["words"]), spot_signatures.signatures(row["part"])).first()
    assert len(chains[0]) == 2 and set(chains[1]) < set(chains[0])


def test_crc_of_ids_matches_zlib(spark):
    assert spark.sql("select crc32(X'01000000')").first()[0] == zlib.crc32(b"\x01\0\0\0")


def test_few_other_documents_are_read_again(spark):
    documents = spark.range(-100_000, 300_000).selectExpr("id AS doc_id", "'a b c' AS text").union(spark.sql("SELECT CAST(NULL AS BIGINT), 'a'"))
    wanted = documents.where("doc_id % 2 = 0").select("doc_id")
    flagged = near_duplicates._flagged(documents, wanted)
    assert flagged.where("doc_id % 2 = 0").count() == 200_000
    assert flagged.where("doc_id IS NULL OR doc_id % 2 != 0").count() < 2_000
