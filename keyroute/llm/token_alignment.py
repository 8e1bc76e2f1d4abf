"""Aligning the tokens of two tokenizers over the same texts, and counting which tokens meet.

Both tokenizers cut a text anew at every single blank between characters that
aren't white space. What stands between two such cuts is a stretch; each
distinct stretch of a batch of texts is encoded and aligned once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from keyroute.llm.tables import map_batches, ship_package, without
from keyroute.llm.words import hash_runs, numbered, smaller_batches, spread, text_bytes

ALIGNED = "n_a BIGINT, n_b BIGINT, n_groups BIGINT, n_links BIGINT, token_groups STRING"
COUNTED = "n_best BIGINT, count_sum BIGINT"
# A text's links by number of its batch's id pair, and the id pairs of the
# whole batch, which its first text carries.
_LINKS = "batch BIGINT, met ARRAY<INT>, times ARRAY<INT>, pairs ARRAY<STRUCT<a: INT, b: INT, links: BIGINT>>"
_PAIR = pa.struct([("a", pa.int32()), ("b", pa.int32()), ("links", pa.int64())])

# Bytes of text aligned at once, and distinct stretches that the tokenizers get at once.
_TEXT_AT_ONCE = 1 << 22
_STRETCHES_AT_ONCE = 1 << 13

_BLANK = 0x20
# First bytes of characters that aren't white space. C2, E1, E2 and E3 begin
# some that are, so they don't count.
_SOLID = np.ones(256, bool)
_SOLID[[*range(0x21), 0x7F, 0xC2, 0xE1, 0xE2, 0xE3]] = False


class TokenBytes:
    """The bytes behind each id of a vocabulary."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.text = np.frombuffer(b"".join(tokens), np.uint8)
        self.lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))

    def spells(self, ids: np.ndarray, counts: np.ndarray, texts: list[bytes]) -> np.ndarray:
        """Whether each text consists of the bytes of its ids, which lie in ``ids`` in a row."""
        ends = np.concatenate([[0], np.cumsum(self.lengths[ids])])[np.concatenate([[0], np.cumsum(counts)])]
        spelled = spread(self.text, self.lengths, ids).tobytes()
        if spelled == b"".join(texts) and (np.diff(ends) == np.fromiter(map(len, texts), np.int64, len(texts))).all():
            return np.ones(len(texts), bool)
        return np.array([spelled[a:b] == text for text, a, b in zip(texts, ends.tolist(), ends[1:].tolist())], bool)


def _byte_characters() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable characters of Latin-1 stand for themselves, the other bytes, in
    order, for the characters from U+0100 on.
    """
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(0x100 + n): b for n, b in enumerate(others)}


class ByteLevelEncoder:
    """A byte-level tokenizer of a ``.json`` file; special tokens' strings in a text are plain text."""

    def __init__(self, path: str):
        self._library = Tokenizer.from_file(path)
        self._library.encode_special_tokens = True
        self._library.no_truncation()
        self._library.no_padding()
        of = _byte_characters()
        names = [self._library.id_to_token(i) or "" for i in range(self._library.get_vocab_size())]
        self.vocabulary = TokenBytes([bytes(map(of.__getitem__, name)) if set(name) <= of.keys() else name.encode() for name in names])

    def encode(self, stretches: list[str]) -> list[list[int]]:
        return [found.ids for found in self._library.encode_batch_fast(stretches, add_special_tokens=False)]


class PieceEncoder:
    """A tokenizer of a ``.model`` file, which itself puts a blank before each text."""

    def __init__(self, path: str):
        self._library = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(self._library.get_piece_size())
        name = self._library.id_to_piece
        self.vocabulary = TokenBytes(
            [bytes([int(name(i)[1:-1], 16)]) if self._library.is_byte(i) else name(i).replace("▁", " ").encode() for i in ids]
        )

    def encode(self, stretches: list[str]) -> list[list[int]]:
        return self._library.encode([stretch[1:] for stretch in stretches], num_threads=1)


@cache
def _encoders(a: str, b: str) -> tuple[ByteLevelEncoder, PieceEncoder, np.ndarray, np.ndarray]:
    """Both tokenizers, loaded once for each worker process, and each id's text followed by each separator."""
    first, second = ByteLevelEncoder(a), PieceEncoder(b)
    written = [
        f"{i}{separator}".encode()
        for vocabulary, separators in ((first.vocabulary, ",|"), (second.vocabulary, ",;"))
        for separator in separators
        for i in range(len(vocabulary.tokens))
    ]
    return first, second, np.frombuffer(b"".join(written), np.uint8), np.fromiter(map(len, written), np.int64, len(written))


def _stretches(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Where the stretches of all texts, none of them empty, begin in their bytes."""
    begins = data == _BLANK
    begins[1:] &= data[:-1] != _BLANK
    begins[:-1] &= _SOLID[data[1:]]
    begins[-1] = False
    begins[ends[:-1]] = True
    return np.flatnonzero(begins)


def _encode(encoder: ByteLevelEncoder | PieceEncoder, stretches: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All stretches' ids in a row, how many each has, and whether they spell it."""
    ids, counts, whole = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, bool)]
    for a in range(0, len(stretches), _STRETCHES_AT_ONCE):
        own = stretches[a : a + _STRETCHES_AT_ONCE]
        found = encoder.encode([stretch.decode() for stretch in own])
        counts.append(np.fromiter(map(len, found), np.int64, len(found)))
        ids.append(np.fromiter(chain.from_iterable(found), np.int64, int(counts[-1].sum())))
        whole.append(encoder.vocabulary.spells(ids[-1], counts[-1], own))
    return np.concatenate(ids), np.concatenate(counts), np.concatenate(whole)


def covering(begins: np.ndarray, others: np.ndarray, documents: np.ndarray, other_documents: np.ndarray) -> np.ndarray:
    """For each token, the number of the other side's token that covers its first byte.

    Both sides' tokens come in order and cover the same bytes of each document.
    """
    left = pd.DataFrame({"begin": begins, "document": documents})
    right = pd.DataFrame({"begin": others, "document": other_documents, "token": np.arange(len(others))})
    return pd.merge_asof(left, right, on="begin", by="document")["token"].to_numpy()


class AlignedStretches:
    """The tokens, links and groups of distinct stretches of text."""

    def __init__(self, stretches: list[bytes], a: str, b: str):
        first, second, written, written_lengths = _encoders(a, b)
        (a_ids, self.n_a, a_whole), (b_ids, self.n_b, b_whole) = (_encode(side, stretches) for side in (first, second))
        token_a, token_b = first.vocabulary.tokens, second.vocabulary.tokens
        self.whole = a_whole & b_whole
        a_ids, b_ids = a_ids[np.repeat(self.whole, self.n_a)], b_ids[np.repeat(self.whole, self.n_b)]
        self.n_a, self.n_b = self.n_a * self.whole, self.n_b * self.whole
        of_a, of_b = (np.repeat(np.arange(len(stretches)), n) for n in (self.n_a, self.n_b))
        a_ends, b_ends = np.cumsum(first.vocabulary.lengths[a_ids]), np.cumsum(second.vocabulary.lengths[b_ids])
        a_begins, b_begins = a_ends - first.vocabulary.lengths[a_ids], b_ends - second.vocabulary.lengths[b_ids]

        over_a, over_b = covering(a_begins, b_begins, of_a, of_b), covering(b_begins, a_begins, of_b, of_a)
        # Tokens that begin together cover each other; they count once.
        later = b_begins > a_begins[over_b]
        link_a = np.concatenate([np.arange(len(a_ids)), over_b[later]])
        link_b = np.concatenate([over_a, np.flatnonzero(later)])
        order = np.argsort(of_a[link_a], kind="stable")
        self.n_links = np.bincount(of_a[link_a], minlength=len(stretches))
        # The id pair of each link, by stretch.
        self.links = (a_ids[link_a] * len(token_b) + b_ids[link_b])[order]

        a_closes, b_closes = np.isin(a_ends, b_ends), np.isin(b_ends, a_ends)
        self.n_groups = np.bincount(of_a[a_closes], minlength=len(stretches))
        # Tokens in the order in which groups list them: each group's of the first side, then of the second.
        a_group, b_group = np.cumsum(a_closes) - a_closes, np.cumsum(b_closes) - b_closes
        listed = np.argsort(np.concatenate([2 * a_group, 2 * b_group + 1]), kind="stable")
        codes = np.concatenate([a_ids + len(token_a) * a_closes, 2 * len(token_a) + b_ids + len(token_b) * b_closes])[listed]
        lengths = written_lengths[codes]
        text = spread(written, written_lengths, codes).tobytes().decode("ascii")
        stops = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(self.n_a + self.n_b)])].tolist()
        self.groups = [text[x:y] for x, y in zip(stops, stops[1:])]


def _align(texts: pa.Array, a: str, b: str) -> dict[str, pa.Array]:
    """The columns of ``ALIGNED`` and the links of a batch of texts."""
    count = len(texts)
    filled = np.flatnonzero(np.diff(text_bytes(texts)[1]))
    n_b_ids = len(_encoders(a, b)[1].vocabulary.tokens)
    numbers = {name: np.zeros(count, np.int64) for name in ("n_a", "n_b", "n_groups", "n_links")}
    groups = [""] * count
    pairs, met, times, met_ends = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(count + 1, np.int64)
    total = np.zeros(0, np.int64)
    if len(filled):
        led = pc.binary_join_element_wise(pa.scalar("", pa.large_string()), texts.take(filled).cast(pa.large_string()), pa.scalar(" ", pa.large_string()))
        data, ends = text_bytes(led)
        starts = _stretches(data, ends)
        _, first, of = numbered(hash_runs(data, starts))
        raw, stops = data.tobytes(), np.append(starts[1:], len(data))
        known = AlignedStretches([raw[x:y] for x, y in zip(starts[first].tolist(), stops[first].tolist())], a, b)

        # A text counts only if both sides spell all of its stretches.
        bounds = np.searchsorted(starts, ends)
        whole = np.logical_and.reduceat(known.whole[of], bounds[:-1])
        used = np.repeat(whole, np.diff(bounds))
        text_of = np.repeat(np.arange(len(filled)), np.diff(bounds))[used]
        of = of[used]
        for name, values in numbers.items():
            values[filled] = np.bincount(text_of, getattr(known, name)[of], len(filled)).astype(np.int64)
        edges = np.searchsorted(text_of, np.arange(len(filled) + 1)).tolist()
        listed = of.tolist()
        for n, x, y in zip(filled.tolist(), edges, edges[1:]):
            groups[n] = "".join([known.groups[s] for s in listed[x:y]])[:-1]

        pairs, pair_of = np.unique(known.links, return_inverse=True)
        links = spread(pair_of, known.n_links, of)
        link_text = np.repeat(filled[text_of], known.n_links[of])
        keys, times = np.unique(link_text * max(len(pairs), 1) + links, return_counts=True)
        met = keys % max(len(pairs), 1)
        met_ends = np.searchsorted(keys, np.arange(count + 1) * max(len(pairs), 1))
        total = np.bincount(met, times, len(pairs)).astype(np.int64)
    listed_pairs = pa.StructArray.from_arrays(
        [pa.array((pairs // n_b_ids).astype(np.int32)), pa.array((pairs % n_b_ids).astype(np.int32)), pa.array(total)], fields=list(_PAIR)
    )
    own = np.full(count + 1, len(pairs), np.int32)
    own[0] = 0
    offsets = pa.array(met_ends.astype(np.int32))
    return {
        **{name: pa.array(values) for name, values in numbers.items()},
        "token_groups": pa.array(groups, pa.string()),
        "met": pa.ListArray.from_arrays(offsets, pa.array(met.astype(np.int32))),
        "times": pa.ListArray.from_arrays(offsets, pa.array(times.astype(np.int32))),
        "pairs": pa.ListArray.from_arrays(pa.array(own), listed_pairs),
    }


def align_tokens(documents: DataFrame, a: str, b: str, text: str = "text") -> DataFrame:
    """Align each text's tokens by tokenizer ``a`` with those by tokenizer ``b``.

    ``a`` is the path, on every machine, of a byte-level ``.json`` file, ``b``
    that of a ``.model`` file whose tokenizer puts a blank before a text; ``a``
    gets one as well. ``text`` is replaced by

    - ``n_a`` and ``n_b``, the tokens of each side,
    - ``token_groups``, the ids between one byte where tokens of both sides
      end and the next such byte, as ``a1,a2|b1;a3|b2,b3``, and ``n_groups``,
    - ``n_links``, the pairs of tokens whose bytes overlap, and columns that
      :func:`count_links` needs.

    Null and empty texts, and texts that one side can't spell byte for byte,
    have no tokens and no groups. Repeated rows stay. Input columns named like
    a result are replaced.
    """
    names = [*StructType.fromDDL(f"{ALIGNED}, {COUNTED}, {_LINKS}").names]
    kept = without(documents, text, *names)
    schema = StructType([*kept.schema.fields, *StructType.fromDDL(f"{ALIGNED}, {_LINKS}").fields])
    rows = without(documents.withColumn("__text", F.col(f"`{text}`")), text, *names)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for n, batch in enumerate(smaller_batches(batches, "__text", _TEXT_AT_ONCE)):
            found = _align(batch.column("__text"), a, b)
            found["batch"] = pa.array(np.full(len(batch), first + n))
            columns = {name: batch.column(name) for name in batch.schema.names if name != "__text"} | found
            yield pa.RecordBatch.from_arrays([columns[name] for name in schema.names], schema.names)

    return map_batches(rows, align, schema)


def count_links(aligned: DataFrame) -> DataFrame:
    """Add how common each text's links are in all of ``aligned``, a stored result of :func:`align_tokens`.

    An id pair's count is the number of links that hold it anywhere.
    ``count_sum`` adds up the counts of a text's links, and ``n_best`` tells how
    many of them hold a pair that no other pair with the same id of the second
    tokenizer exceeds. Both are 0 for texts without tokens.

    Each batch of texts has sent its distinct id pairs once; their counts come
    back to it in one group, no larger than the batch.
    """
    ship_package(aligned.sparkSession)
    pairs = aligned.where(F.size("pairs") > 0).select("batch", F.posexplode("pairs").alias("pair", "found")).select("batch", "pair", "found.*")
    counts = pairs.groupBy("a", "b").agg(F.sum("links").alias("count"))
    highest = counts.groupBy("b").agg(F.max("count").alias("highest"))
    known = counts.join(highest, "b").select("a", "b", "count", (F.col("count") == F.col("highest")).alias("best"))
    returned = pairs.join(known, ["a", "b"]).select(F.col("batch").alias("back_to"), "pair", "count", "best")
    rows = aligned.drop("pairs")
    kept = [field for field in aligned.schema.fields if field.name not in StructType.fromDDL(_LINKS).names]
    schema = StructType([*kept, *StructType.fromDDL(COUNTED).fields])

    def add_up(texts: pa.Table, counted: pa.Table) -> pa.Table:
        count, best = np.zeros((2, counted.num_rows), np.int64)
        place = counted.column("pair").to_numpy()
        count[place], best[place] = counted.column("count").to_numpy(), counted.column("best").to_numpy()
        met, times = (texts.column(name).combine_chunks() for name in ("met", "times"))
        of = np.repeat(np.arange(len(texts)), pc.list_value_length(met).to_numpy())
        met, times = met.flatten().to_numpy(), times.flatten().to_numpy()
        # Whole numbers: sums in floating point would round large ones.
        sums = np.zeros((2, len(texts)), np.int64)
        np.add.at(sums[0], of, times * best[met])
        np.add.at(sums[1], of, times * count[met])
        return pa.Table.from_arrays([*[texts.column(f.name) for f in kept], *map(pa.array, sums)], schema.names)

    return rows.groupBy("batch").cogroup(returned.groupBy("back_to")).applyInArrow(add_up, schema)
