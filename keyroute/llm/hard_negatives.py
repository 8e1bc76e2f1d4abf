"""Hard negatives for training embeddings: rows of another label that are nearly as close to an anchor as its positives.

Rows meet anchors in groups. Within a group they are sorted by length into
buckets that keep a sorted list of each coordinate. An anchor's focus
coordinates, its largest ones, allow only a range of each list, given the
scores that still count. Only rows within all of these ranges are scored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyroute.llm.tables import stored
from keyroute.llm.vectors import finite, first_of_each, matrix, meet, of_common_length, ranked

# Rows in the first and in the largest length buckets, anchors compared with one at once, and focus coordinates.
_FIRST_BUCKET = 1 << 7
_BUCKET = 1 << 11
_ANCHORS_AT_ONCE = 1 << 9
_FOCUS = 3
# How far rounding may move the ends of a range.
_SLACK = 1e-9


class Bucket:
    """Rows of similar length, with the order of each of their coordinates."""

    def __init__(self, vectors: np.ndarray, lengths: np.ndarray):
        self.vectors = vectors
        self.shortest, self.longest = lengths.min(), lengths.max()
        directions = vectors / np.where(lengths > 0, lengths, 1)[:, None]
        order = np.argsort(directions, axis=0)
        self.lists = np.take_along_axis(directions, order, axis=0).T
        # The place of each row in each coordinate's list.
        self.places = np.argsort(order, axis=0).T
        self.zero = lengths == 0

    def candidates(self, anchors: np.ndarray, lengths: np.ndarray, least: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Which rows can have an inner product from ``least`` to ``most`` with each anchor."""
        directions = anchors / np.where(lengths > 0, lengths, 1)[:, None]
        with np.errstate(divide="ignore", invalid="ignore"):
            low = least / (lengths * np.where(least > 0, self.longest, self.shortest))
            high = most / (lengths * np.where(most > 0, self.shortest, self.longest))
        low, high = np.nan_to_num(low, nan=-1.0), np.nan_to_num(high, nan=1.0)
        possible = (low <= 1 + _SLACK) & (high >= -1 - _SLACK) & (least <= most)
        # Angles between anchor and row that these products allow.
        near, far = np.arccos(np.clip(high + _SLACK, -1, 1)), np.arccos(np.clip(low - _SLACK, -1, 1))
        found = np.repeat(possible[:, None], len(self.vectors), axis=1)
        focus = np.argsort(-np.abs(directions), axis=1)[:, :_FOCUS]
        for coordinate in focus.T:
            # A row's angle to the coordinate's axis differs from the anchor's by at most the angle between them.
            own = np.arccos(np.clip(directions[np.arange(len(anchors)), coordinate], -1, 1))
            smallest = np.maximum(0, np.maximum(near - own, own - far))
            largest = np.minimum(np.pi, np.minimum(own + far, 2 * np.pi - own - near))
            top, bottom = np.cos(smallest) + _SLACK, np.cos(np.maximum(smallest, largest)) - _SLACK
            for c in np.unique(coordinate):
                these = np.flatnonzero(coordinate == c)
                begin, end = np.searchsorted(self.lists[c], bottom[these]), np.searchsorted(self.lists[c], top[these], "right")
                if (end - begin < len(self.vectors)).any():
                    found[these] &= (self.places[c] >= begin[:, None]) & (self.places[c] < end[:, None])
        found[:, self.zero] = possible[:, None]
        found[lengths == 0] = (least <= most)[lengths == 0, None]
        return found


def buckets(vectors: np.ndarray) -> list[tuple[np.ndarray, Bucket]]:
    """Buckets of rows by falling length, each with the numbers of its rows.

    The first ones are small: they narrow down the scores that later ones have to offer.
    """
    lengths = np.sqrt((vectors * vectors).sum(axis=1))
    order, made, begin, size = np.argsort(-lengths, kind="stable"), [], 0, _FIRST_BUCKET
    while begin < len(order):
        own = order[begin : begin + size]
        made.append((own, Bucket(vectors[own], lengths[own])))
        begin, size = begin + size, min(2 * size, _BUCKET)
    return made


def best_in_windows(
    rows: pa.Table, anchors: np.ndarray, low: np.ndarray, high: np.ndarray, allowed: np.ndarray, most: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each anchor and window of scores, up to ``most`` best rows: numbers of window and row, and scores.

    ``low`` and ``high`` hold an anchor's windows side by side; ``allowed`` says
    which rows an anchor may take.
    """
    ids, made = rows.column("row_id").to_numpy(), buckets(matrix(rows.column("row_vector")))
    parts = [
        _search(ids, made, anchors[a:b], low[a:b].astype(np.float64), high[a:b], allowed[a:b], most, a * low.shape[1])
        for a, b in ((a, a + _ANCHORS_AT_ONCE) for a in range(0, len(anchors), _ANCHORS_AT_ONCE))
    ]
    return tuple(np.concatenate(columns) for columns in zip(*parts))


def _search(
    ids: np.ndarray, made: list[tuple[np.ndarray, Bucket]], anchors: np.ndarray, low: np.ndarray, high: np.ndarray,
    allowed: np.ndarray, most: int, first_window: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    windows, lengths = low.shape[1], np.sqrt((anchors * anchors).sum(axis=1))
    window, row, score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    for own, bucket in made:
        is_open = low <= high
        least, greatest = np.where(is_open, low, np.inf).min(axis=1), np.where(is_open, high, -np.inf).max(axis=1)
        fits = bucket.candidates(anchors, lengths, least, greatest) & allowed[:, own]
        asking, offered = np.flatnonzero(fits.any(axis=1)), np.flatnonzero(fits.any(axis=0))
        scores = anchors[asking] @ bucket.vectors[offered].T
        scores[~fits[np.ix_(asking, offered)]] = np.nan
        for w in range(windows):
            i, j = np.nonzero((scores >= low[asking, w, None]) & (scores <= high[asking, w, None]))
            window, row = np.append(window, asking[i] * windows + w), np.append(row, own[offered[j]])
            score = np.append(score, scores[i, j])
        kept = first_of_each(window, score, ids[row], most)
        window, row, score = window[kept], row[kept], score[kept]
        # A full window takes no row that scores less than its last one.
        full = np.flatnonzero(np.bincount(window, minlength=low.size) == most)
        lowest = np.full(low.size, np.inf)
        np.minimum.at(lowest, window, score)
        low.ravel()[full] = lowest[full]
    return window + first_window, row, score


def _usable(rows: DataFrame, id: str, vector: str, label: str, scale: int) -> DataFrame:
    """Rows that take part, with whole numbers for components."""
    whole = F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * scale).cast("double"))
    complete = rows.where(F.col(id).isNotNull() & F.col(label).isNotNull() & finite(F.col(vector)))
    return of_common_length(complete, vector).select(
        F.col(id).cast("bigint").alias("row_id"), F.col(label).cast("string").alias("row_label"), whole.alias("row_vector")
    )


def mine_hard_negatives(
    rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90,
    id: str = "vec_id", vector: str = "embedding", label: str = "label", scale: int = 256,
) -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels in a window below the positive.

    Components are rounded down to multiples of 1 / ``scale`` and scores are
    inner products of the whole numbers above it. An anchor's positives are the
    ``positives`` best other rows of its label. A negative scores from ``least``
    to ``most`` percent of its positive. Ties go to the smaller id.

    ``is_anchor`` is a condition on ``row_id``. Rows without id, label or
    vector, with missing or infinite components, or with fewer or more
    components than most rows have, take no part. Rows that repeat an id count
    as one and the same anchor, never as its own positive, and each as a
    possible negative. Returns ``anchor_id``, ``positive_id``, ``rank`` from 1,
    ``negative_id``, ``positive_score`` and ``negative_score``.
    """
    usable = stored(_usable(rows, id, vector, label, scale), "vectors")
    names = {"row_id": "anchor_id", "row_label": "anchor_label", "row_vector": "anchor_vector"}
    anchors = stored(usable.where(is_anchor).dropDuplicates(["row_id"]).withColumnsRenamed(names), "anchors")

    def nearest(group: pa.Table, asking: pa.Table) -> pa.Table:
        vectors, anchor_ids = matrix(asking.column("anchor_vector")), asking.column("anchor_id").to_numpy()
        allowed = _same_label(asking, group) & (anchor_ids[:, None] != group.column("row_id").to_numpy())
        unlimited = np.full((len(asking), 1), np.inf)
        of, row, scores = best_in_windows(group, vectors, -unlimited, unlimited, allowed, positives)
        return pa.table({
            "anchor_id": anchor_ids[of], "positive_id": group.column("row_id").to_numpy()[row], "positive_score": scores.astype(np.int64),
        })

    found = meet(usable, anchors, nearest, "anchor_id BIGINT, positive_id BIGINT, positive_score BIGINT")
    best = ranked(found, ["anchor_id"], "positive_score", "positive_id", positives).withColumnRenamed("rank", "place")
    own = best.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("place", "positive_id", "positive_score"))).alias("positives"))
    asked = stored(anchors.join(own, "anchor_id"), "anchors-with-positives")

    def below(group: pa.Table, asking: pa.Table) -> pa.Table:
        listed = asking.column("positives").combine_chunks()
        place = listed.flatten()
        of = np.repeat(np.arange(len(asking)), listed.value_lengths().to_numpy())
        at = place.field("place").to_numpy() - 1
        ids, scores = np.zeros((2, len(asking), positives), np.int64)
        ids[of, at], scores[of, at] = place.field("positive_id").to_numpy(), place.field("positive_score").to_numpy()
        low, high = -(-least * scores // 100), most * scores // 100
        missing = np.ones_like(ids, bool)
        missing[of, at] = False
        low, high = np.where(missing, 1, low), np.where(missing, 0, high)
        window, row, found = best_in_windows(group, matrix(asking.column("anchor_vector")), low, high, ~_same_label(asking, group), negatives)
        return pa.table({
            "anchor_id": asking.column("anchor_id").to_numpy()[window // positives],
            "place": (window % positives + 1).astype(np.int32),
            "positive_id": ids.ravel()[window],
            "positive_score": scores.ravel()[window],
            "negative_id": group.column("row_id").to_numpy()[row],
            "negative_score": found.astype(np.int64),
        })

    schema = "anchor_id BIGINT, place INT, positive_id BIGINT, positive_score BIGINT, negative_id BIGINT, negative_score BIGINT"
    mined = ranked(meet(usable, asked, below, schema), ["anchor_id", "place"], "negative_score", "negative_id", negatives)
    return mined.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def _same_label(asking: pa.Table, group: pa.Table) -> np.ndarray:
    """Whether each anchor and each row have one label."""
    labels = pa.chunked_array([*asking.column("anchor_label").chunks, *group.column("row_label").chunks], pa.string())
    codes = labels.combine_chunks().dictionary_encode().indices.to_numpy()
    return codes[: len(asking), None] == codes[None, len(asking) :]
