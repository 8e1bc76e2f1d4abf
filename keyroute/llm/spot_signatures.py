"""Document fingerprints that survive edits: content words found behind common words.

Running text is full of small words; menus, tables and boilerplate aren't.
Each small word anchors a signature made of the content words that follow it,
so the set of a document's signatures follows its prose. Sets are compared by
their Jaccard similarity; sizes can rule out pairs that can't be similar enough.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyroute.llm.tables import shuffle_partitions

# Common words that anchor signatures: English, French, German, Spanish.
ANCHORS = (
    "the a an of and to in is was that for it "
    "le la les des du et un une que est "
    "der die das den und von ist zu nicht "
    "el los las del y en se por con"
).split()

_WORD = r"[\p{L}\p{N}]+"


def signatures(words: Column, chain: int = 2, anchors: list[str] = ANCHORS) -> Column:
    """The distinct signatures, in order, of an array of words: each anchor with the ``chain`` content words after it.

    Words without any anchor make one signature together; no words, none.
    ``words`` must be a column, not an expression, as it is used repeatedly.
    """
    content = F.filter(words, lambda w: ~w.isin(anchors))
    places = F.filter(F.transform(words, lambda w, i: F.when(w.isin(anchors), i).otherwise(-1)), lambda i: i >= 0)

    def chained(both: Column) -> Column:
        # Before the j-th anchor, at place i, stand i - j content words.
        return F.transform(
            both["places"],
            lambda i, j: F.hash(F.get(words, i), *[F.get(both["content"], i - j + k) for k in range(chain)]),
        )

    once = F.transform(F.array(F.struct(content.alias("content"), places.alias("places"))), chained)
    found = F.sort_array(F.array_distinct(F.get(once, 0)))
    whole = F.when(F.size(words) > 0, F.array(F.hash(F.array_join(words, " ")))).otherwise(F.array().cast("array<int>"))
    return F.when(F.exists(words, lambda w: w.isin(anchors)), found).otherwise(whole)


def text_words(text: Column) -> Column:
    """Lower-case runs of letters and digits; a text without any counts as one word, null and empty texts as none."""
    text = F.coalesce(text, F.lit(""))
    return F.when(F.regexp_like(text, F.lit(_WORD)), F.regexp_extract_all(F.lower(text), F.lit(_WORD), F.lit(0))).otherwise(
        F.filter(F.array(text), lambda t: t != "")
    )


def likeness(one: Column, other: Column, least: float = 0.0) -> Column:
    """Jaccard similarity of two signature sets, 0 to 1; two empty sets are alike.

    Callers that only look for similar sets can name the ``least`` similarity
    that matters. Pairs whose sizes alone keep them below it then count as 0
    without being compared.
    """
    a, b = F.size(one), F.size(other)
    shared = F.size(F.array_intersect(one, other))
    too_far = F.least(a, b) < least * F.greatest(a, b)
    return F.when((a == 0) & (b == 0), 1.0).when(too_far, 0.0).otherwise(shared / (a + b - shared))


def in_order(documents: DataFrame, order: str) -> DataFrame:
    """Cut the documents into blocks of neighbouring ``order`` values, each with the first row of the next block.

    Adds ``key`` (``order`` as a number), ``block`` and ``beyond`` (whether a row is
    the next block's, in descending order).
    After the last document comes the first again. The blocks' bounds are
    quantiles, a few for each shuffle partition.
    """
    key = F.coalesce(F.col(order).cast("bigint"), F.lit(-(1 << 63)))
    count = 8 * shuffle_partitions(documents.sparkSession)
    found = documents.select(key.alias("key")).agg(
        F.percentile_approx("key", [i / count for i in range(1, count)], F.lit(100 * count)).alias("inner"), F.max("key").alias("last")
    ).first()
    bounds = sorted({*(found["inner"] or []), found["last"]} - {None})
    # Block k holds the keys above bound k - 1, up to bound k, which is itself a key.
    step = math.isqrt(len(bounds)) + 1
    rows = [bounds[i : i + step] for i in range(0, len(bounds), step)] or [[0]]
    literal = lambda values, kind: F.from_json(F.lit(str(values)), kind)
    row = F.size(F.filter(literal([r[-1] for r in rows], "array<bigint>"), lambda b: b < key))
    place = F.size(F.filter(F.get(literal(rows, "array<array<bigint>>"), row), lambda b: b < key))
    block = row * step + place
    at_bound = F.array_contains(F.get(literal(rows, "array<array<bigint>>"), row), key)
    copies = F.when(
        at_bound,
        F.array(F.struct(block.alias("block"), F.lit(0).alias("beyond")), F.struct(((block + 1) % max(1, len(bounds))).alias("block"), F.lit(1).alias("beyond"))),
    ).otherwise(F.array(F.struct(block.alias("block"), F.lit(0).alias("beyond"))))
    return documents.select("*", key.alias("key"), F.explode(copies).alias("copy")).select("*", "copy.*").drop("copy")


def fingerprint_edits(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", cut: int = 3) -> DataFrame:
    """Fingerprint every whole text, and see how the fingerprint stands an edit.

    The edited text has its last ``1 / cut`` of code points replaced by as
    many from the start of the next document, in descending ``doc_id`` order,
    which wraps around. Returns ``doc_id``, ``n_chars``, ``edited`` (text),
    ``signatures``, ``edited_signatures`` and ``next_signatures`` (arrays).

    Null texts count as empty. Null ids come last; documents that share an id
    are ordered by their text. A single document is its own neighbour.
    """
    source = documents.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = in_order(source, "doc_id").repartition("block")
    rows = rows.select("*", text_words(F.col("text")).alias("words"))
    rows = rows.select("doc_id", "text", "key", "block", "beyond", signatures(F.col("words")).alias("signatures"))
    order = Window.partitionBy("block").orderBy("beyond", F.desc("key"), "text")
    following = F.lead(F.struct("text", "signatures")).over(order)
    rows = rows.select("doc_id", "text", "beyond", "signatures", following.alias("next")).where("beyond = 0")
    size = F.length("text")
    taken = F.floor(size / cut).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), size - taken), F.substring("next.text", F.lit(1), taken))
    rows = rows.select("doc_id", size.cast("bigint").alias("n_chars"), "signatures", F.col("next.signatures").alias("next_signatures"), edited.alias("edited"))
    rows = rows.select("*", text_words(F.col("edited")).alias("words"))
    return rows.select("doc_id", "n_chars", "edited", "signatures", signatures(F.col("words")).alias("edited_signatures"), "next_signatures")
