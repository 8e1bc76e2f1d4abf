"""Near-duplicate documents by the overlap of their word shingles.

One hash function orders all shingles. A document's sketch keeps its smallest
hashes, so the sketches of similar documents share most of their values. An
inverted list for each value brings such documents together, the sketch of two
documents' union estimates their similarity, and the full sets of shingles
confirm it.

Two things keep long lists harmless. Documents are listed only under the
rarest values of their sketch, as many as it takes for any two similar ones to
meet; a passage that many documents quote is rarely among them. And each list
first compares its members with one of them, its hub: in a large group of
copies that already links nearly all, and only members of groups that are still
apart are compared with each other.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyroute.llm.components import components
from keyroute.llm.slots import shared_table, slots
from keyroute.llm.tables import map_batches, stored
from keyroute.llm.words import hash_shingles, hash_words, smaller_batches

SKETCH_SIZE = 64

# Similar documents meet in at least this many lists, unless they are very short.
# A quoted passage brings others together in fewer.
MEETINGS = 8

# Flags that mark wanted documents, by the hash of their id: 8 MB whatever the input.
_FLAGS = 1 << 26


def _shingle_sets(documents: DataFrame, words: int) -> DataFrame:
    """(doc_id, n_shingles, content, sketch): the size of each document's set, a digest of it, and its smallest hashes."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in smaller_batches(batches, "text"):
            hashes, bounds = hash_words(batch.column("text"))
            sizes, contents, sketches = [], [], []
            for begin, end in zip(bounds.tolist(), bounds[1:].tolist()):
                shingles = hash_shingles(hashes[begin:end], words)
                sizes.append(len(shingles))
                contents.append(hashlib.blake2b(shingles, digest_size=16).digest())
                sketches.append(shingles[:SKETCH_SIZE].tobytes())
            columns = [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(contents), pa.array(sketches)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "content", "sketch"])

    return map_batches(documents.select("doc_id", "text"), sketch, "doc_id BIGINT, n_shingles BIGINT, content BINARY, sketch BINARY")


def _listed(size: int, similarity: float, whole: bool) -> tuple[int, int]:
    """How many of its rarest values list a set or a sketch, and in how many lists it then meets every similar one.

    Of a set's values, at least the share ``similarity`` is in any similar
    set. Where sketches don't hold whole sets, the shared part of a sketch
    varies by chance; six standard deviations are allowed for.
    """
    if whole:
        return size - math.ceil(similarity * size - 1e-9) + 1, 1
    kept = min(size, SKETCH_SIZE)
    shared = similarity * kept
    if size > similarity * SKETCH_SIZE:
        shared -= 6 * math.sqrt(kept * similarity * (1 - similarity))
    shared = max(1, math.ceil(shared - 1e-9))
    meetings = min(MEETINGS, shared)
    return kept - shared + meetings, meetings


def _inverted_lists(sets: DataFrame, column: str, similarity: float) -> DataFrame:
    """Each document under its rarest values: (value, doc_id, size, place, rank, meetings).

    ``place`` counts its values from the rarest, from 1; a low ``rank`` means
    that its values are common. How common a value is only decides the order,
    so counts that share a slot cost time but no result.
    """
    counts = sets.sparkSession.sparkContext.broadcast(shared_table(sets.select(column)))
    whole = column == "shingles"

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("n_shingles").to_pylist()
            values, ranks, lengths, meetings = [np.zeros(0, np.uint64)], [], [], []
            for size, hashes in zip(sizes, batch.column(column).to_pylist()):
                own = np.frombuffer(hashes, np.uint64)
                found = counts.value[slots(own)]
                length, least = _listed(size, similarity, whole)
                values.append(own[np.lexsort((own, found))[:length]])
                lengths.append(length)
                meetings.append(least)
                ranks.append(-int(np.log2(found).mean() * 1000))
            of = np.repeat(np.arange(len(batch)), lengths)
            place = np.arange(len(of)) - np.repeat(np.cumsum(lengths) - lengths, lengths) + 1
            columns = [
                pa.array(np.concatenate(values).view(np.int64)), batch.column("doc_id").take(pa.array(of)),
                pa.array(np.array(sizes)[of]), pa.array(place), pa.array(np.array(ranks)[of]), pa.array(np.array(meetings)[of]),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["value", "doc_id", "size", "place", "rank", "meetings"])

    schema = "value BIGINT, doc_id BIGINT, size BIGINT, place BIGINT, rank BIGINT, meetings BIGINT"
    return map_batches(sets.select("doc_id", "n_shingles", column), listed, schema)


def _similar(pairs: DataFrame, sets: DataFrame, column: str, similarity: float, margin: float = 0.0) -> DataFrame:
    """The (a, b) of ``pairs`` whose packed hashes in ``sets`` are alike enough.

    Sketches estimate the similarity from the smallest hashes of the union,
    less ``margin`` standard deviations; full sets give it exactly.
    """
    whole = column == "shingles"

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alike = []
            for one, other in zip(batch.column("one").to_pylist(), batch.column("other").to_pylist()):
                one, other = np.frombuffer(one, np.uint64), np.frombuffer(other, np.uint64)
                union = np.sort(np.concatenate([one, other]))
                again = union[1:] == union[:-1]
                size = len(union) - np.count_nonzero(again)
                if not whole and max(len(one), len(other)) >= SKETCH_SIZE and size > SKETCH_SIZE:
                    # The union's own sketch ends with its SKETCH_SIZE-th smallest value.
                    first = np.flatnonzero(np.concatenate([[True], ~again]))[SKETCH_SIZE]
                    again, size = again[: first - 1], SKETCH_SIZE
                least = similarity * size - margin * math.sqrt(size * similarity * (1 - similarity))
                alike.append(np.count_nonzero(again) >= least - 1e-9)
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(alike, pa.bool_()))

    one = sets.select(F.col("doc_id").alias("a"), F.col(column).alias("one"))
    other = sets.select(F.col("doc_id").alias("b"), F.col(column).alias("other"))
    return map_batches(pairs.join(one, "a").join(other, "b").select("a", "b", "one", "other"), compare, "a BIGINT, b BIGINT")


def _flagged(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """(doc_id, text) of the documents whose flag is set by one of the ``wanted`` ids: all of those, and few others."""
    flag = F.pmod(F.xxhash64("doc_id"), F.lit(_FLAGS))
    flags = wanted.groupBy(F.bitmap_bucket_number(flag).alias("block")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(flag)).alias("flags"))
    place = F.bitmap_bit_position(flag)
    byte = F.conv(F.hex(F.substring("flags", (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    placed = documents.where("doc_id is not null").withColumn("block", F.bitmap_bucket_number(flag))
    return placed.join(F.broadcast(flags), "block").where(F.getbit(byte, (place % 8).cast("int")) == 1).select("doc_id", "text")


def _full_sets(documents: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """(doc_id, n_shingles, shingles): the whole packed set of each wanted document.

    The texts of nearly all others stay out of Python; the join then drops
    those that share a flag by chance.
    """

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in smaller_batches(batches, "text"):
            hashes, bounds = hash_words(part.column("text"))
            sets = [hash_shingles(hashes[a:b], words).tobytes() for a, b in zip(bounds.tolist(), bounds[1:].tolist())]
            sizes = [len(hashes) // 8 for hashes in sets]
            columns = [part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(sets, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "shingles"])

    found = map_batches(_flagged(documents, wanted), shingle, "doc_id BIGINT, n_shingles BIGINT, shingles BINARY")
    return found.join(wanted, "doc_id", "left_semi")


def _links_to_hubs(lists: DataFrame, documents: DataFrame, sketches: DataFrame, words: int, similarity: float) -> DataFrame:
    """The members of each list that are similar to its hub: likely by their sketches, then certain by their full sets."""
    sized = F.least("size", "hub_size") >= similarity * F.greatest("size", "hub_size") - 1e-9
    pairs = lists.where(F.col("doc_id") != F.col("hub")).where(sized).select(F.col("hub").alias("a"), F.col("doc_id").alias("b"))
    likely = stored(_similar(pairs.distinct(), sketches, "sketch", similarity, margin=5.0), "likely")
    wanted = stored(likely.select("a").union(likely.select("b")).distinct().toDF("doc_id"), "wanted")
    sets = stored(_full_sets(documents, wanted, words), "sets")
    return stored(_similar(likely, sets, "shingles", similarity), "links")


def _links_between(lists: DataFrame, grouped: DataFrame, documents: DataFrame, words: int, similarity: float) -> DataFrame:
    """The links between members of a list whose components are still apart.

    They are listed anew by their full sets. Two sets that share enough must
    share a value among their rarest, the fewer the closer their sizes: that
    leaves out copies with many edits of their own, which resemble the hub but
    hardly each other.
    """
    members = lists.where("members > 2 and doc_id != hub").join(grouped.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    members = members.select("value", "doc_id", "meetings", F.coalesce("component", "doc_id").alias("component"))
    split = members.groupBy("value").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least < most")
    # If either of two were the hub of a list they share, they would have been compared.
    apart = members.join(split, "value", "left_semi").groupBy("doc_id", "component", "meetings").count()
    apart = stored(apart.where("count >= meetings").select("doc_id", "component"), "apart")
    sets = stored(_full_sets(documents, apart.select("doc_id"), words), "sets")
    entries = stored(_inverted_lists(sets, "shingles", similarity).join(apart, "doc_id"), "entries")
    one, other = entries.alias("one"), entries.alias("other")
    shared = F.ceil(F.lit(similarity / (1 + similarity)) * (F.col("one.size") + F.col("other.size")) - 1e-9)
    met = one.join(
        other,
        (F.col("one.value") == F.col("other.value"))
        & (F.col("one.component") < F.col("other.component"))
        & (F.col("one.place") <= F.col("one.size") - shared + 1)
        & (F.col("other.place") <= F.col("other.size") - shared + 1),
    )
    pairs = met.select(F.col("one.doc_id").alias("a"), F.col("other.doc_id").alias("b")).distinct()
    return stored(_similar(pairs, sets, "shingles", similarity), "links")


def near_duplicates(documents: DataFrame, words: int = 5, similarity: float = 0.8) -> DataFrame:
    """Group documents whose sets of ``words``-word shingles have a Jaccard similarity of ``similarity`` or more.

    Words stand between ASCII white space, and A-Z count as a-z. Returns
    ``doc_id``, ``n_shingles`` (size of the set), ``component_id`` (the
    smallest id that can be reached over similar documents) and ``kept`` (true
    for that document) for every row of ``documents``.

    Texts with fewer words have one shingle, the whole text. Documents without
    words, null texts among them, resemble nothing and are kept. Rows that
    share an id count as one document with several texts. Documents with a
    null id join the component of their text's copies, or stay alone with a
    null component.
    """
    documents = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    sets = stored(_shingle_sets(documents, words), "sets")
    filled = sets.where("n_shingles > 0 and doc_id is not null")
    # Copies have the same set: one of them stands for all.
    sketches = stored(
        filled.groupBy("content").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch")),
        "sketches",
    )
    entries = _inverted_lists(sketches, "sketch", similarity).repartition("value")
    # Both sides of the join below read the same columns, so that Spark lists and shuffles the entries once.
    hubs = entries.groupBy("value").agg(F.count("*").alias("members"), F.min(F.struct("rank", "doc_id", "size", "meetings")).alias("hub"))
    lists = stored(
        entries.join(hubs.where("members > 1"), "value").select(
            "value", "doc_id", "size", "rank", "meetings", "members", F.col("hub.doc_id").alias("hub"), F.col("hub.size").alias("hub_size")
        ),
        "lists",
    )
    links = _links_to_hubs(lists, documents, sketches, words, similarity)
    grouped = components(links)
    grouped = components(links.union(_links_between(lists, grouped, documents, words, similarity)))

    reached = sketches.select("content", F.col("doc_id").alias("first")).join(grouped.withColumnRenamed("node", "first"), "first", "left")
    component = reached.select("content", F.coalesce("component", "first").alias("component"))
    return sets.select("doc_id", "n_shingles", "content").join(component, "content", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"),
        (F.coalesce("component", "doc_id").eqNullSafe(F.col("doc_id"))).alias("kept"),
    )
