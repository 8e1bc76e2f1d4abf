"""A hierarchical Pitman-Yor language model, trained and applied over a whole corpus.

Words are customers of Chinese restaurants. Every word has a restaurant for the
words that follow it, and all these restaurants share a parent. A customer joins
a table that serves its word or opens a new one, and each new table sends a
customer to the parent. What a restaurant hasn't served often is thus predicted
by the parent, and what the parent hasn't, by equal chances for all words.

There are as many restaurants as words, so neither they nor their customers are
held in memory: pairs of a word and the one before it are rows of a table, and
the totals of restaurants and words are joined to them. Each round seats the
customers of all pairs anew, given the totals of the round before; the last
round keeps several seatings and averages them. A pair that occurs once has one
table in any seating, so only the others take part.

Most pairs occur once. Of those, only sorted 64-bit keys are stored. Tokens and
keys are shuffled in packed blocks, one for each part of the range of keys.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from keyroute.llm.tables import map_batches, replaced, shuffle_partitions
from keyroute.llm.words import hash_words, mix, numbered, smaller_batches
from keyroute.session import new_run_dir

DISCOUNT, STRENGTH = 0.6, 10.0
PARENT_DISCOUNT, PARENT_STRENGTH = 0.6, 10.0

# A pair of words counts as frequent from this share of all tokens; so at most
# four million pairs do, which every task can hold.
FREQUENT_SHARE = 1 / (1 << 22)

# So many of the most frequent words are known to every task; others meet their chances in a join.
COMMON_WORDS = 1 << 20

# Stands for the end of a text, which is a token as well, and comes before the first word.
END = np.uint64(1)

# As the context of a word, stands for all contexts: such pairs count words.
ANY = np.uint64(0)

_KEY = np.uint64(0x9E3779B97F4A7C15)


class Parent(NamedTuple):
    """Customers and tables of the parent restaurant, and the number of words."""

    customers: float
    tables: float
    words: int

    def even(self) -> float:
        """What equal chances for all words, and one for unseen words, weigh there."""
        return (PARENT_STRENGTH + PARENT_DISCOUNT * self.tables) / (self.words + 1)

    def chance(self, customers: Column, tables: Column) -> Column:
        """The parent's prediction of words with so many customers and tables there."""
        return (customers - PARENT_DISCOUNT * tables + self.even()) / (PARENT_STRENGTH + self.customers)


class Model(NamedTuple):
    """What training learns.

    ``pairs`` has ``context``, ``word``, ``customers`` and ``tables``; those
    that occur once are counted again whenever it is read. ``repeated`` has
    the others, and ``once`` packed keys of those that occur once, by ``part``;
    ``contexts`` has ``context``, ``room`` (what its chances are divided by)
    and ``escape`` (the chance that the parent predicts the word); ``words``
    has ``word``, ``total`` count and ``chance`` by the parent.
    """

    pairs: DataFrame
    repeated: DataFrame
    once: DataFrame
    contexts: DataFrame
    words: DataFrame
    parent: Parent
    total: int
    parts: int


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts' tokens, the token before each, and the range of tokens of each text.

    A token is the hash of a word, or END.
    """
    hashes, bounds = hash_words(texts)
    bounds = bounds + np.arange(len(bounds))
    found = np.full(bounds[-1], END)
    words = np.ones(len(found), bool)
    words[bounds[1:] - 1] = False
    found[words] = hashes
    return found, np.append(END, found[:-1])[: len(found)], bounds


def _opened(random: np.random.Generator, customers: np.ndarray, new: np.ndarray, discount: float) -> np.ndarray:
    """Tables of one word after so many customers took a seat in turn, where ``new`` weighs a new table.

    The first 16 customers are seated one by one, later ones in groups that
    grow with the number seated, whose members don't see each other.
    """
    tables, seated = np.minimum(customers, 1), 1
    rest = np.flatnonzero(customers > 1)
    while len(rest):
        group = np.minimum(customers[rest] - seated, max(1, seated // 16))
        weight = new[rest]
        tables[rest] += random.binomial(group, weight / (weight + seated - discount * tables[rest]))
        seated += max(1, seated // 16)
        rest = rest[customers[rest] > seated]
    return tables


def _seated(rows: DataFrame, discount: float, seed: int, times: int = 1) -> DataFrame:
    """Replace ``new``, the weight of a new table, by the ``tables`` that a row's ``customers`` open, on average over ``times`` seatings."""

    def seat(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        random = np.random.default_rng([seed, TaskContext.get().partitionId()])
        for batch in batches:
            customers, new = (batch.column(name).to_numpy() for name in ("customers", "new"))
            tables = sum(_opened(random, customers, new, discount) for _ in range(times)) / times
            kept = batch.select([name for name in batch.schema.names if name != "new"])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(tables, pa.float64())], [*kept.schema.names, "tables"])

    return map_batches(rows, seat, StructType(rows.drop("new").schema.fields).add("tables", DoubleType()))


def _keys(words: np.ndarray, contexts: np.ndarray) -> np.ndarray:
    return mix(words + contexts * _KEY)


def _packed(values: np.ndarray) -> bytes:
    """The first bytes of all values, then their second bytes and so on, which compresses well."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def _unpacked(blocks: list[bytes], kind: type) -> np.ndarray:
    """The values of all blocks in a row."""
    size = np.dtype(kind).itemsize
    return np.concatenate([np.zeros(0, kind), *[np.frombuffer(b, np.uint8).reshape(size, -1).T.copy().view(kind).ravel() for b in blocks]])


def _parted(keys: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order that brings keys of the same part together, the parts that have any, and where each begins and the last ends."""
    part = ((keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.min_scalar_type(parts))
    sizes = np.bincount(part, minlength=parts)
    used = np.flatnonzero(sizes)
    return np.argsort(part, kind="stable"), used, np.append(0, np.cumsum(sizes[used]))


def _blocks(keys: np.ndarray, parts: int, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row for each part of the keys, with its values of every column packed."""
    order, used, bounds = _parted(keys, parts)
    rows = [pa.array(used, pa.int32())]
    for values in columns.values():
        values = values[order]
        rows.append(pa.array([_packed(values[a:b]) for a, b in zip(bounds, bounds[1:])], pa.binary()))
    return pa.RecordBatch.from_arrays(rows, ["part", *columns])


def _distinct(contexts: np.ndarray, words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """The distinct pairs in the order of their keys: keys, contexts, words and the sum of their counts."""
    keys = _keys(words, contexts)
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    sums = np.add.reduceat(counts[order], first) if len(first) else counts
    return keys[first], contexts[order[first]], words[order[first]], sums


def _pairs(documents: DataFrame, parts: int, pack_once: bool) -> DataFrame:
    """(context, word, customers, part, once): how often each word follows each other, and any.

    With ``pack_once``, pairs that occur once have no rows; each ``part`` has
    one with their keys packed in ``once``.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in smaller_batches(batches, "text", 1 << 24):
            words, contexts, _ = tokens(batch.column("text"))
            own, _, of = numbered(words)
            keys, contexts, words, counts = _distinct(contexts, words, np.ones(len(words), np.int64))
            contexts, words = np.append(contexts, np.full(len(own), ANY)), np.append(words, own)
            counts = np.append(counts, np.bincount(of, minlength=len(own))).astype(np.uint32)
            yield _blocks(np.append(keys, _keys(own, ANY)), parts, {"context": contexts, "word": words, "customers": counts})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, blocks = None, ([], [], [])
        for batch in batches:
            part = batch.column("part")[0].as_py() if len(batch) else part
            for block, name in zip(blocks, ("context", "word", "customers")):
                block += batch.column(name).to_pylist()
        if part is None:
            return
        contexts, words, counts = (_unpacked(block, kind) for block, kind in zip(blocks, (np.uint64, np.uint64, np.uint32)))
        keys, contexts, words, counts = _distinct(contexts, words, counts.astype(np.int64))
        rows = (counts > 1) | (contexts == ANY) | (not pack_once)
        columns = [pa.array(contexts[rows].view(np.int64)), pa.array(words[rows].view(np.int64)), pa.array(counts[rows])]
        names, count = ["context", "word", "customers", "part", "once"], int(rows.sum())
        yield pa.RecordBatch.from_arrays([*columns, pa.nulls(count, pa.int32()), pa.nulls(count, pa.binary())], names)
        if pack_once:
            # Differences of sorted keys are small, so their highest bytes take no room.
            once = _packed(np.diff(keys[~rows], prepend=np.uint64(0)))
            yield pa.RecordBatch.from_arrays([*[pa.nulls(1, pa.int64())] * 3, pa.array([part], pa.int32()), pa.array([once], pa.binary())], names)

    found = map_batches(documents.select("text"), count, "part INT, context BINARY, word BINARY, customers BINARY")
    return map_batches(found.repartitionById(parts, F.col("part")), add, "context BIGINT, word BIGINT, customers BIGINT, part INT, once BINARY")


def _totals(words: DataFrame, repeated: DataFrame, key: str) -> DataFrame:
    """For each context or word: its ``customers``, and the ``tables`` of the pairs that occur once.

    Every token is the context of another, so contexts have the same customers as words.
    """
    every = words.select(F.col("word").alias(key), "customers", F.col("customers").alias("tables"))
    rows = every.unionByName(repeated.select(key, F.lit(0).cast("bigint").alias("customers"), (-F.col("customers")).alias("tables")))
    return rows.groupBy(key).agg(F.sum("customers").alias("customers"), F.sum("tables").cast("double").alias("tables"))


def _with_tables(totals: DataFrame, seated: DataFrame, key: str) -> DataFrame:
    """``totals`` with the tables of the ``seated`` pairs added."""
    rows = totals.unionByName(seated.select(key, F.lit(0).cast("bigint").alias("customers"), "tables"))
    return rows.groupBy(key).agg(F.sum("customers").alias("customers"), F.sum("tables").alias("tables"))


def _parent(words: DataFrame, seated: DataFrame, before: Parent, folder: str, seed: int, times: int = 1) -> tuple[DataFrame, Parent]:
    """(word, total, customers, tables) of the parent for words that occur more than once, and the parent's sums over all words."""
    above = _with_tables(words.where("customers > 1"), seated, "word").select(
        "word", F.col("customers").alias("total"), F.col("tables").alias("sent"), F.round("tables").cast("bigint").alias("customers"), F.lit(before.even()).alias("new")
    )
    above = replaced(_seated(above, PARENT_DISCOUNT, seed, times), "parent", folder)
    customers, tables, count = above.agg(F.sum("sent"), F.sum("tables"), F.count("*")).first()
    once = before.words - count
    return above.select("word", "total", F.col("sent").alias("customers"), "tables"), Parent((customers or 0) + once, (tables or 0) + once, before.words)


def train(documents: DataFrame, rounds: int = 4, seatings: int = 5) -> Model:
    """Learn from every text in ``documents``."""
    spark = documents.sparkSession
    folder, parts = new_run_dir(spark, "llm"), shuffle_partitions(spark)
    counted = replaced(_pairs(documents, parts, pack_once=True), "counted", folder)
    is_word = F.col("context") == int(ANY)
    pairs = counted.where(~is_word).select("context", "word", "customers")
    every = counted.where(is_word).select("word", "customers")
    contexts, words = (replaced(_totals(every, pairs, key), f"{key}s", folder) for key in ("context", "word"))
    total, size = words.agg(F.coalesce(F.sum("customers"), F.lit(0)), F.count("*")).first()
    parent = Parent(float(size), float(size), size)
    seated = pairs.withColumn("tables", F.lit(1.0))
    repeated = contexts.where("customers > tables")
    for seed in range(rounds + 1):
        times = seatings if seed == rounds else 1
        above, parent = _parent(words, seated, parent, folder, 2 * seed)
        rooms = _with_tables(repeated, seated, "context").select("context", (STRENGTH + DISCOUNT * F.col("tables")).alias("room"))
        served = above.select("word", parent.chance(F.col("customers"), F.col("tables")).alias("chance"))
        weighed = seated.drop("tables").join(rooms.hint("shuffle_hash"), "context").join(served.hint("shuffle_hash"), "word")
        weighed = weighed.select("context", "word", "customers", (F.col("room") * F.col("chance")).alias("new"))
        seated = replaced(_seated(weighed, DISCOUNT, 2 * seed + 1, times), f"seated-{seed % 2}", folder)

    above, parent = _parent(words, seated, parent, folder, 2 * rounds + 2, seatings)
    one = F.lit(1.0)
    chances = above.select("word", "total", parent.chance(F.col("customers"), F.col("tables")).alias("chance")).union(
        words.where("customers = 1").select("word", "customers", parent.chance(one, one))
    )
    room = STRENGTH + F.col("customers")
    rooms = _with_tables(contexts, seated, "context").select("context", room.alias("room"), ((STRENGTH + DISCOUNT * F.col("tables")) / room).alias("escape"))
    # What the model keeps takes the places of tables that only training needs, so that these don't stay on disk.
    rooms = replaced(rooms, f"seated-{(rounds + 1) % 2}", folder)
    packed = replaced(counted.where("once is not null").select("part", "once"), "contexts", folder)
    chances = replaced(chances, "counted", folder)
    once = _pairs(documents, parts, pack_once=False).where(~is_word & (F.col("customers") == 1)).select("context", "word", "customers", one.alias("tables"))
    return Model(once.unionByName(seated), seated, packed, rooms, chances, parent, total, parts)


def predicted(model: Model, pairs: DataFrame) -> DataFrame:
    """(context, word, total, score): log10 of the chance of each of the model's ``pairs``."""
    own = (F.col("customers") - DISCOUNT * F.col("tables")) / F.col("room")
    return pairs.join(model.contexts, "context").select("context", "word", own.alias("own"), "escape").join(model.words, "word").select(
        "context", "word", "total", F.log10(F.col("own") + F.col("escape") * F.col("chance")).alias("score")
    )


def score_texts(documents: DataFrame, training: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every whole text by a model learnt from the texts in ``training``.

    Texts are split at ASCII white space, A-Z counting as a-z; the end of a
    text is a token too. Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens
    that occur in training), ``train_tokens``, ``base_score`` (log10
    probability by word counts plus 0.1) and ``score`` (by the model).

    Null texts count as empty and consist of their end. Rows that share an id
    are scored as one text. Without training texts, all words are equally
    unlikely.
    """
    model = train(training.select(F.col(text).alias("text")))
    base = F.log10((F.coalesce("total", F.lit(0)) + 0.1) / F.lit(model.total + 0.1 * (model.parent.words + 1)))

    # Frequent pairs are scored where the text is read; the rest meets the model's pairs, part by part.
    often = predicted(model, model.repeated.where(F.col("customers") >= FREQUENT_SHARE * model.total))
    often = often.select("context", "word", base.alias("base"), "score").toArrow()
    keys = _keys(*(often[name].to_numpy().view(np.uint64) for name in ("word", "context")))
    order = np.argsort(keys)
    frequent = (keys[order], often["base"].to_numpy()[order], often["score"].to_numpy()[order])
    common = _common_words(model).join(model.contexts.withColumnRenamed("context", "word"), "word")
    common = common.select("word", base.alias("base"), "chance", "room", "escape").toArrow()
    hashes = common["word"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    known = (hashes[order], *(common[name].to_numpy()[order] for name in ("base", "chance", "room", "escape")))

    source, spark = documents.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text")), documents.sparkSession
    met = replaced(_met(source, model, spark.sparkContext.broadcast((frequent, known))), "met", new_run_dir(spark, "llm"))

    # Only tokens with a rare word, or after one, still lack their chances.
    unseen = F.lit(model.parent.even() / (PARENT_STRENGTH + model.parent.customers))
    chance = F.coalesce(F.col("own") / F.col("room"), F.lit(0.0)) + F.coalesce("escape", F.lit(1.0)) * F.coalesce("chance", unseen)
    left = met.where("word is not null").select("doc_id", "context", "word", "own")
    left = left.join(model.contexts.hint("shuffle_hash"), "context", "left").select("doc_id", "word", "own", "room", "escape")
    left = left.join(model.words.hint("shuffle_hash"), "word", "left").select(
        "doc_id", F.lit(1).cast("bigint").alias("n_tokens"), F.col("total").isNotNull().cast("bigint").alias("n_known"),
        base.alias("base"), F.log10(chance).alias("score"),
    )
    return (
        met.where("word is null").drop("context", "word", "own").unionByName(left)
        .groupBy("doc_id")
        .agg(F.sum("n_tokens").alias("n_tokens"), F.sum("n_known").alias("n_known"), F.sum("base").alias("base_score"), F.sum("score").alias("score"))
        .withColumn("train_tokens", F.lit(model.total).cast("bigint"))
    )


def _common_words(model: Model) -> DataFrame:
    """The model's most frequent words, at most COMMON_WORDS, and the end of a text."""
    sizes = model.words.groupBy("total").count().toPandas().sort_values("total", ascending=False)
    fitting = sizes["total"][sizes["count"].cumsum() <= COMMON_WORDS]
    least = int(fitting.min()) if len(fitting) else model.total + 1
    return model.words.where((F.col("total") >= least) | (F.col("word") == int(END)))


def _places(table: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each value is in the sorted table, and whether it is there; much faster for sorted values."""
    if not len(table):
        return np.zeros(len(values), np.int64), np.zeros(len(values), bool)
    place = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return place, table[place] == values


def _places_sorting(table: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Like ``_places``, for many values in any order."""
    order = np.argsort(values)
    place, found = np.empty(len(values), np.int64), np.empty(len(values), bool)
    place[order], found[order] = _places(table, values[order])
    return place, found


def _met(documents: DataFrame, model: Model, tables: Broadcast) -> DataFrame:
    """Sums of what is known of each text's tokens, and one row for each token that is a rare word or follows one.

    Such a row has ``context``, ``word`` and ``own``, what the pair weighs in
    the context's restaurant.
    """
    parts = model.parts

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (pairs, bases, scores), (hashes, word_bases, *_) = tables.value
        names = ["part", "doc_ids", "sizes", "context", "word", "sums"]
        for batch in smaller_batches(batches, "text", 1 << 23):
            words, contexts, bounds = tokens(batch.column("text"))
            text, doc_ids = np.repeat(np.arange(len(batch)), np.diff(bounds)), batch.column("doc_id")
            keys = _keys(words, contexts)
            place, often = _places_sorting(pairs, keys)
            # Common words go by their number, which is small, others by their hash.
            distinct, _, of = numbered(words)
            number, common = _places_sorting(hashes, distinct)
            codes = np.where(common, number.astype(np.uint64), distinct)[of]
            # The last token is an end, as is what comes before the first.
            before, common = np.roll(codes, 1), common[of]
            based = np.flatnonzero(~often & common & np.roll(common, 1))
            often, rest = np.flatnonzero(often), np.flatnonzero(~often)
            total = lambda of_often, of_based: np.bincount(text[often], of_often, len(batch)) + np.bincount(text[based], of_based, len(batch))
            sums = [total(np.ones(len(often)), np.ones(len(based))), total(bases[place[often]], word_bases[codes[based].astype(np.int64)])]
            sums = _packed(np.concatenate([*sums, total(scores[place[often]], np.zeros(len(based)))]))
            whole = pa.ListArray.from_arrays(pa.array([0, len(batch)], pa.int32()), doc_ids)
            part = pa.array([int(keys.sum() % np.uint64(parts))], pa.int32())
            yield pa.RecordBatch.from_arrays([part, whole, *[pa.nulls(1, pa.binary())] * 3, pa.array([sums], pa.binary())], names)

            order, used, bounds = _parted(keys[rest], parts)
            rest = rest[order]
            # In each part, tokens of the same text are neighbours.
            begins = np.diff(text[rest], prepend=-1) != 0
            begins[bounds[:-1]] = True
            begins = np.flatnonzero(begins)
            lists = np.searchsorted(begins, bounds)
            packed = lambda values, cuts: pa.array([_packed(values[a:b]) for a, b in zip(cuts, cuts[1:])], pa.binary())
            columns = [
                pa.array(used, pa.int32()), pa.ListArray.from_arrays(pa.array(lists, pa.int32()), doc_ids.take(pa.array(text[rest[begins]]))),
                packed(np.diff(begins, append=len(rest)).astype(np.uint32), lists), packed(before[rest], bounds), packed(codes[rest], bounds),
            ]
            yield pa.RecordBatch.from_arrays([*columns, pa.nulls(len(used), pa.binary())], names)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            context, word, customers, seated = (batch.column(name).to_numpy() for name in ("context", "word", "customers", "tables"))
            keys = _keys(word.view(np.uint64), context.view(np.uint64))
            yield _blocks(keys, parts, {"keys": keys, "own": customers - DISCOUNT * seated})

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, (hashes, _, chance, room, escape) = tables.value
        doc_ids, blocks = [pa.array([], pa.int64())], {name: [] for name in ("sizes", "context", "word", "keys", "own", "once")}
        for batch in batches:
            for name, block in blocks.items():
                block += batch.column(name).drop_null().to_pylist()
            doc_ids.append(batch.filter(batch.column("sizes").is_valid()).column("doc_ids").flatten())
            known = batch.filter(batch.column("sums").is_valid())
            for ids, sums in zip(known.column("doc_ids"), known.column("sums").to_pylist()):
                count, base, score = _unpacked([sums], np.float64).reshape(3, -1)
                yield _found(ids.values, n_tokens=count.astype(np.int64), n_known=count.astype(np.int64), base=base, score=score)

        sizes, before, codes = _unpacked(blocks["sizes"], np.uint32), _unpacked(blocks["context"], np.uint64), _unpacked(blocks["word"], np.uint64)
        if not len(sizes):
            return
        text, doc_ids = np.repeat(np.arange(len(sizes)), sizes), pa.concat_arrays(doc_ids)
        contexts, words = before.copy(), codes.copy()
        for values in (contexts, words):
            common = values < len(hashes)
            values[common] = hashes[values[common].astype(np.int64)]
        keys, own = _keys(words, contexts), np.zeros(len(words))
        in_order = np.argsort(keys)
        keys = keys[in_order]
        repeated = _unpacked(blocks["keys"], np.uint64)
        order = np.argsort(repeated)
        place, found = _places(repeated[order], keys)
        own[in_order[found]] = _unpacked(blocks["own"], np.float64)[order][place[found]]
        for once in blocks["once"]:
            own[in_order[_places(np.cumsum(_unpacked([once], np.uint64)), keys)[1]]] = 1 - DISCOUNT

        common = (before < len(hashes)) & (codes < len(hashes))
        c, w = before[common].astype(np.int64), codes[common].astype(np.int64)
        score = np.bincount(text[common], np.log10(own[common] / room[c] + escape[c] * chance[w]), len(sizes))
        none = np.zeros(len(sizes), np.int64)
        yield _found(doc_ids, n_tokens=none, n_known=none, base=none.astype(float), score=score)
        rare = np.flatnonzero(~common)
        yield _found(doc_ids.take(pa.array(text[rare])), context=contexts[rare].view(np.int64), word=words[rare].view(np.int64), own=own[rare])

    read_texts = map_batches(documents, read, "part INT, doc_ids ARRAY<BIGINT>, sizes BINARY, context BINARY, word BINARY, sums BINARY")
    weighed = map_batches(model.repeated, weigh, "part INT, keys BINARY, own BINARY")
    rows = read_texts.unionByName(weighed, allowMissingColumns=True).unionByName(model.once, allowMissingColumns=True)
    schema = "doc_id BIGINT, " + ", ".join(f"{name} {'DOUBLE' if kind == pa.float64() else 'BIGINT'}" for name, kind in _FOUND.items())
    return map_batches(rows.repartitionById(parts, F.col("part")), meet, schema)


_FOUND = {
    "context": pa.int64(), "word": pa.int64(), "own": pa.float64(),
    "n_tokens": pa.int64(), "n_known": pa.int64(), "base": pa.float64(), "score": pa.float64(),
}


def _found(doc_ids: pa.Array, **columns: np.ndarray) -> pa.RecordBatch:
    """Rows of ``_met``, whose other columns are null."""
    values = [pa.array(columns[name], kind) if name in columns else pa.nulls(len(doc_ids), kind) for name, kind in _FOUND.items()]
    return pa.RecordBatch.from_arrays([doc_ids, *values], ["doc_id", *_FOUND])
