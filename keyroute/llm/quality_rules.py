"""Quality rules whose limits come from the corpus itself.

Fixed cutoffs misjudge languages with long words and sources with their own
layout. Here every language and source gets limits from quantile sketches of
its own documents; the sketches merge, so small groups borrow the limits of
their language, and rare languages those of the whole corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyroute.llm.tables import stored, without

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Each ratio with the least limit it may get: in most groups three quarters of
# the documents have no symbols or repeats at all, so their quartiles coincide.
RATIOS = {
    "symbols_per_word": 0.1,
    "chars_per_word": 0.0,
    "dup_lines_per_word": 0.02,
    "repeat_share": 0.45,
}


def _repeat_words(hashes: Column, bits: Column) -> Column:
    """Words inside 3-word windows that occur more than once, from the words' hashes.

    Each window is one number: its hash in the high bits, its position in the
    low ``bits``. Sorted, equal windows are neighbours. The hash keeps 64 bits
    less those of the position (49 at 30,000 words).
    """
    windows = F.transform(
        F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - 2, F.lit(0))),
        lambda h, i: F.call_function("shiftleft", F.xxhash64(h, F.get(hashes, i + 1), F.get(hashes, i + 2)), bits).bitwiseOR(
            i.cast("bigint")
        ),
    )
    return F.sort_array(windows)


def with_measures(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts in ``MEASURES`` for each whole text; null counts as empty.

    ``n_words`` words between white space, ``word_chars`` code points in them,
    ``n_symbols`` characters like ``#`` or ``|``, ``n_dup_lines`` lines with a
    word that equal an earlier line, ``n_repeat_words`` words in 3-word
    windows found twice or more.
    """
    source = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(source, "\n", -1), lambda line: F.regexp_like(line, F.lit(WORD)))
    base = without(documents, *MEASURES)
    kept = [F.col(f"`{c}`") for c in base.columns]
    steps = documents.select(
        F.struct(*kept).alias("row"),
        F.regexp_extract_all(source, F.lit(WORD), F.lit(0)).alias("words"),
        (F.length(source) - F.length(F.regexp_replace(source, SYMBOLS, ""))).cast("bigint").alias("n_symbols"),
        lines.alias("lines"),
    )
    steps = steps.select(
        "row", "n_symbols", "lines",
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
    )
    counts = ["word_chars", "n_symbols"]
    steps = steps.select(
        "row", *counts, "hashes", F.length(F.bin(F.size("hashes"))).alias("bits"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
    )
    counts.append("n_dup_lines")
    steps = steps.select(
        "row", *counts, "bits", F.size("hashes").cast("bigint").alias("n_words"),
        _repeat_words(F.col("hashes"), F.col("bits")).alias("windows"),
    )
    counts.append("n_words")
    window_hash = lambda w: F.call_function("shiftright", w, F.col("bits"))
    found_again = F.filter(
        "windows",
        lambda w, i: F.coalesce(window_hash(w) == window_hash(F.get("windows", i + 1)), F.lit(False))
        | F.coalesce(window_hash(w) == window_hash(F.get("windows", i - 1)), F.lit(False)),
    )
    position = lambda w: w.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("bits")) - 1)
    steps = steps.select(
        "row", *counts, F.sort_array(F.transform(found_again, position)).alias("at")
    )
    covered = F.transform("at", lambda p, i: F.least(F.coalesce(F.get("at", i + 1) - p, F.lit(3)), F.lit(3)))
    return steps.select(
        "row.*", *counts, F.aggregate(covered, F.lit(0).cast("bigint"), lambda total, n: total + n).alias("n_repeat_words")
    ).select(*[F.col(f"`{c}`") for c in base.columns], *MEASURES)


def _ratios() -> list[Column]:
    words = F.greatest("n_words", F.lit(1))
    return [
        (F.col("n_symbols") / words).alias("symbols_per_word"),
        (F.col("word_chars") / words).alias("chars_per_word"),
        (F.col("n_dup_lines") / words).alias("dup_lines_per_word"),
        (F.col("n_repeat_words") / words).alias("repeat_share"),
    ]


def group_limits(measured: DataFrame, spread: float = 4.0, min_documents: int = 200, sketch_size: int = 200) -> DataFrame:
    """The highest ratios that pass, for every (lang, source).

    A limit lies ``spread`` times the interquartile range above the upper
    quartile, and at least half above the median. Groups of fewer than ``min_documents`` documents use the merged
    sketches of their language, or of all documents if that is small as well.
    """
    names = list(RATIOS)
    sketches = stored(
        measured.select("lang", "source", *_ratios()).groupBy("lang", "source").agg(
            F.count("*").alias("n"), *[F.kll_sketch_agg_double(name, sketch_size).alias(name) for name in names]
        ),
        "sketches",
    )
    merged = [F.kll_merge_agg_double(name, sketch_size).alias(name) for name in names]
    language = sketches.groupBy("lang").agg(F.sum("n").alias("n"), *merged)
    corpus = sketches.groupBy().agg(F.sum("n").alias("n"), *merged).where("n > 0")

    def limits(groups: DataFrame) -> Column:
        bounds = []
        for name, least in RATIOS.items():
            low, middle, high = (F.kll_sketch_get_quantile_double(name, F.lit(q)) for q in (0.25, 0.5, 0.75))
            bounds.append(F.greatest(high + spread * (high - low), 1.5 * middle, F.lit(least)).alias(name))
        return F.struct(*bounds)

    own = sketches.select("lang", "source", F.when(F.col("n") >= min_documents, limits(sketches)).alias("own"))
    by_language = language.select(F.col("lang").alias("of"), F.when(F.col("n") >= min_documents, limits(language)).alias("shared"))
    # One row: the corpus has one set of limits.
    everywhere = corpus.select(limits(corpus).alias("overall"))
    joined = own.join(by_language, F.col("lang").eqNullSafe(F.col("of")), "left").join(F.broadcast(everywhere), how="left")
    return stored(joined.select("lang", "source", F.coalesce("own", "shared", "overall").alias("limits")), "limits")


def judge_quality(measured: DataFrame, min_words: int = 50, max_repeat_percent: int = 50, **limits: float) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to documents with ``MEASURES``, ``lang`` and ``source``.

    ``base_failed`` marks documents with fewer than ``min_words`` words or
    more than ``max_repeat_percent`` percent repeated words. ``kept`` is false
    for those and for documents above one of their group's limits (see
    ``group_limits``). Null languages and sources form groups of their own.
    Repeated documents are judged alike. An empty table stays empty.
    """
    kept_columns = without(measured, "base_failed", "kept").columns
    groups = group_limits(measured, **limits).select(F.col("lang").alias("in_lang"), F.col("source").alias("in_source"), "limits")
    rows = measured.select(F.struct(*[F.col(f"`{c}`") for c in kept_columns]).alias("row"), "lang", "source", *MEASURES)
    same_group = F.col("lang").eqNullSafe(F.col("in_lang")) & F.col("source").eqNullSafe(F.col("in_source"))
    within = F.lit(True)
    for ratio, name in zip(_ratios(), RATIOS):
        within = within & (ratio <= F.col(f"limits.{name}"))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    return rows.join(groups, same_group, "left").select(
        "row.*", failed.alias("base_failed"), (~failed & F.coalesce(within, F.lit(True))).alias("kept")
    )
