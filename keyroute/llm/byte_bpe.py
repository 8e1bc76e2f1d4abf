"""Byte-level BPE encoding and decoding with array operations in place of regular expressions.

Text is first cut into pieces: contractions such as ``'ll``, then words,
numbers and other signs, each with one space before it, and white space. The
cut is a small state machine over character classes. What a character does to
the state is a function from states to states, and composing functions is
associative, so whole blocks of text are composed side by side and only the
blocks' results are chained. Each piece is then merged into tokens by rank,
with the results of frequent pieces cached.
"""

from __future__ import annotations

import base64
import heapq
import unicodedata
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from keyroute.llm.tables import map_batches, without
from keyroute.llm.words import hash_runs, numbered, smaller_batches, spread, text_bytes

# States: what the next character would continue.
FRESH, LETTERS, NUMBERS, SIGNS, SPACES, PREFIX, ONE_MORE, TWO_MORE = range(8)

# Symbols: the class of a character, with what follows it where that matters.
LETTER, NUMBER, SIGN, SPACE_BEFORE, BLANK_BEFORE, BLANK, SHORT_FORM, LONG_FORM = range(8)

# For each symbol: the state it leads to from any other state, and the states
# that it continues, with the state it then leads to.
_RULES = {
    LETTER: (LETTERS, {LETTERS: LETTERS, PREFIX: LETTERS, ONE_MORE: FRESH, TWO_MORE: ONE_MORE}),
    NUMBER: (NUMBERS, {NUMBERS: NUMBERS, PREFIX: NUMBERS}),
    SIGN: (SIGNS, {SIGNS: SIGNS, PREFIX: SIGNS}),
    SPACE_BEFORE: (PREFIX, {}),
    BLANK_BEFORE: (FRESH, {}),
    BLANK: (SPACES, {SPACES: SPACES}),
    SHORT_FORM: (ONE_MORE, {SIGNS: SIGNS, PREFIX: SIGNS}),
    LONG_FORM: (TWO_MORE, {SIGNS: SIGNS, PREFIX: SIGNS}),
}
_NEXT = np.array([[joins.get(state, other) for state in range(8)] for other, joins in _RULES.values()], np.uint8)
_STARTS = np.array([[state not in joins for state in range(8)] for _, joins in _RULES.values()])

_WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
_BLOCK = 128
_BYTES_AT_ONCE = 1 << 22
_CACHED_PIECES = 1 << 19
_LONG_PIECE = 200


@cache
def _char_classes() -> np.ndarray:
    """LETTER, NUMBER, SIGN or BLANK for every code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    classes = np.array([kinds.get(unicodedata.category(chr(c))[0], SIGN) for c in range(0x110000)], np.uint8)
    classes[_WHITE_SPACE] = BLANK
    return classes


@cache
def _functions() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All compositions of the symbols' functions, what each does to a state, and which one each pair composes to.

    The first eight are the symbols' own, the next eight the same at the
    start of a text, where every state counts as FRESH.
    """
    own = [tuple(int(x) for x in row) for row in _NEXT]
    found = own + [(row[FRESH],) * 8 for row in own]
    number = {f: i for i, f in reversed(list(enumerate(found)))}
    for f in found:
        for g in found[:16]:
            both = tuple(g[state] for state in f)
            if both not in number:
                number[both] = len(found)
                found.append(both)
    table = np.array([[number[tuple(g[state] for state in f)] for g in found] for f in found], np.uint16)
    return np.array(found, np.uint8), table.ravel(), np.array([number[f] for f in found], np.uint16)


def _states_before(functions: np.ndarray) -> np.ndarray:
    """The state before each character, given each character's function."""
    apply, compose, _ = _functions()
    count = len(apply)
    if len(functions) <= _BLOCK:
        states, state = np.empty(len(functions), np.uint8), FRESH
        for i, f in enumerate(functions.tolist()):
            states[i] = state
            state = apply[f, state]
        return states
    rows = -(-len(functions) // _BLOCK)
    padded = np.zeros(rows * _BLOCK, np.uint16)
    padded[: len(functions)] = functions
    columns = np.ascontiguousarray(padded.reshape(rows, _BLOCK).T)
    whole = columns[0]
    for column in columns[1:]:
        whole = compose[whole.astype(np.int32) * count + column]
    state = _states_before(whole)
    states = np.empty((_BLOCK, rows), np.uint8)
    for i, column in enumerate(columns):
        states[i] = state
        state = apply[column, state]
    return np.ascontiguousarray(states.T).ravel()[: len(functions)]


def piece_starts(chars: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Where pieces begin in the code points of several texts in a row, which begin at ``text_starts``."""
    if not len(chars):
        return np.zeros(0, np.int64)
    classes = _char_classes()[chars]
    first = np.zeros(len(chars) + 1, bool)
    first[text_starts] = True
    first[-1] = True
    ends = first[1:]  # a text ends after this character
    following = np.append(classes[1:], BLANK)
    blank = np.flatnonzero((classes == BLANK) & (following != BLANK) & ~ends)
    classes[blank] = np.where(chars[blank] == 0x20, SPACE_BEFORE, BLANK_BEFORE)
    quotes = np.flatnonzero((chars == ord("'")) & ~ends)
    if len(quotes):
        one = chars[quotes + 1]
        two = np.where(ends[quotes + 1], 0, chars[np.minimum(quotes + 2, len(chars) - 1)])
        classes[quotes[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT_FORM
        long = np.zeros(len(quotes), bool)
        for a, b in ("re", "ve", "ll"):
            long |= (one == ord(a)) & (two == ord(b))
        classes[quotes[long]] = LONG_FORM
    functions = _functions()[2][classes + 8 * first[:-1]]
    return np.flatnonzero(_STARTS[classes, _states_before(functions)] | first[:-1])


class ByteBpe:
    """A byte-level BPE vocabulary: token bytes with their ranks, which are also their ids."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self._cache: dict[int, tuple[int, ...]] = {}  # tokens by the piece's hash
        size = max(ranks.values(), default=-1) + 1
        tokens = [b""] * size
        for token, rank in ranks.items():
            tokens[rank] = token
        self._lengths = np.fromiter(map(len, tokens), np.int64, size)
        self._places = np.cumsum(self._lengths) - self._lengths
        self._bytes = np.frombuffer(b"".join(tokens), np.uint8)

    @classmethod
    def from_lines(cls, lines: Iterable[bytes]) -> ByteBpe:
        """From lines of a base64 token and its rank, as in ``.tiktoken`` files."""
        pairs = (line.split() for line in lines if line.strip())
        return cls({base64.b64decode(token): int(rank) for token, rank in pairs})

    def merge(self, piece: bytes) -> tuple[int, ...]:
        """The tokens of one piece: neighbours merge, lowest rank first and leftmost among equals."""
        ranks = self._ranks
        if piece in ranks:
            return (ranks[piece],)
        if len(piece) > _LONG_PIECE:
            return self._merge_long(piece)
        never = len(self._lengths)
        cuts = list(range(len(piece) + 1))
        pairs = [ranks.get(piece[i : i + 2], never) for i in range(len(piece) - 1)]
        while pairs and (least := min(pairs)) < never:
            i = pairs.index(least)
            del cuts[i + 1], pairs[i]
            if i < len(pairs):
                pairs[i] = ranks.get(piece[cuts[i] : cuts[i + 2]], never)
            if i:
                pairs[i - 1] = ranks.get(piece[cuts[i - 1] : cuts[i + 1]], never)
        return tuple([ranks[piece[a:b]] for a, b in zip(cuts, cuts[1:])])

    def _merge_long(self, piece: bytes) -> tuple[int, ...]:
        """As ``merge``, with the pairs in a heap, so that time grows little faster than the piece."""
        ranks = self._ranks
        ends = list(range(1, len(piece) + 1))  # of the part that begins at each place; 0 once merged away
        before = list(range(-1, len(piece) - 1))

        def joined(start: int) -> tuple[int, int, int] | None:
            middle = ends[start]
            if middle < len(piece) and (rank := ranks.get(piece[start : ends[middle]])) is not None:
                return rank, start, ends[middle]
            return None

        heap = [pair for start in range(len(piece) - 1) if (pair := joined(start))]
        heapq.heapify(heap)
        while heap:
            rank, start, end = heapq.heappop(heap)
            middle = ends[start]
            if not middle or middle >= end or ends[middle] != end:
                continue  # one of the two has merged with another since
            ends[start], ends[middle] = end, 0
            if end < len(piece):
                before[end] = start
            for changed in (before[start], start):
                if changed >= 0 and (pair := joined(changed)):
                    heapq.heappush(heap, pair)
        return tuple(ranks[piece[start:end]] for start, end in enumerate(ends) if end)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All texts' ids in a row, the byte of its text at which each id begins, and the range of ids of each text."""
        data, ends = text_bytes(texts)
        ids, offsets, counts = [], [], np.zeros(len(texts) + 1, np.int64)
        begin = 0
        while begin < len(texts):
            end = max(begin + 1, int(np.searchsorted(ends, ends[begin] + _BYTES_AT_ONCE, "right")) - 1)
            own = self._encode_some(data[ends[begin] : ends[end]].tobytes(), ends[begin : end + 1] - ends[begin])
            ids.append(own[0])
            offsets.append(own[1])
            counts[begin + 1 : end + 1] = own[2]
            begin = end
        joined = lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, kind)
        return joined(ids, np.int32), joined(offsets, np.int64), np.cumsum(counts)

    def _encode_some(self, raw: bytes, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        if not raw:
            return np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(len(ends) - 1, np.int64)
        chars = np.frombuffer(raw.decode().encode("utf-32-le"), np.uint32)
        byte_of = np.flatnonzero((np.frombuffer(raw, np.uint8) & 0xC0) != 0x80)
        filled = ends[:-1][np.diff(ends) > 0]
        starts = byte_of[piece_starts(chars, np.searchsorted(byte_of, filled))]
        found, first, of = numbered(hash_runs(np.frombuffer(raw, np.uint8), starts))
        known, begins, stops = self._cache, starts[first].tolist(), np.append(starts[1:], len(raw))[first].tolist()
        pieces = found.tolist()
        for piece, begin, end in zip(pieces, begins, stops):
            if piece not in known:
                known[piece] = self.merge(raw[begin:end])
        tokens = [known[piece] for piece in pieces]
        if len(known) > _CACHED_PIECES:
            known.clear()
        ids = spread(np.fromiter(chain.from_iterable(tokens), np.int32), np.fromiter(map(len, tokens), np.int64), of)
        lengths = self._lengths[ids]
        places = np.cumsum(lengths) - lengths  # in raw, as tokens cover it whole
        text = np.searchsorted(ends, places, "right") - 1
        return ids, places - ends[text], np.bincount(text, minlength=len(ends) - 1)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> bytes:
        """The bytes of one text from its ids and the places they begin at."""
        if not len(ids):
            return b""
        lengths = self._lengths[ids]
        moved = np.repeat(self._places[ids] - offsets, lengths)
        return self._bytes[moved + np.arange(offsets[0], offsets[-1] + lengths[-1])].tobytes()


@cache
def load_vocabulary(path: str) -> ByteBpe:
    """The vocabulary in a ``.tiktoken`` file, loaded once for each worker process."""
    with open(path, "rb") as lines:
        return ByteBpe.from_lines(lines)


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values, pa.int32()))


def _encoded(batches: Iterator[pa.RecordBatch], vocabulary: str, text: str) -> Iterator[pa.RecordBatch]:
    tokenizer = load_vocabulary(vocabulary)
    for batch in smaller_batches(batches, text):
        ids, offsets, bounds = tokenizer.encode(batch.column(text))
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, _lists(ids, bounds), _lists(offsets, bounds)], [*batch.schema.names, "ids", "offsets"]
        )


def _decoded(batches: Iterator[pa.RecordBatch], vocabulary: str) -> Iterator[pa.RecordBatch]:
    tokenizer = load_vocabulary(vocabulary)
    for batch in batches:
        ids, offsets = (batch.column(name) for name in ("ids", "offsets"))
        texts = [
            tokenizer.decode(np.asarray(own.values), np.asarray(places.values)) if own.is_valid else b""
            for own, places in zip(ids, offsets)
        ]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], [*batch.schema.names, "decoded"])


_IDS, _OFFSETS = (T.StructField(name, T.ArrayType(T.IntegerType())) for name in ("ids", "offsets"))
_DECODED = T.StructField("decoded", T.BinaryType())


def encode_texts(documents: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """Add ``ids``, the tokens of each whole text, and ``offsets``, the byte at which each begins.

    ``vocabulary`` is the path of a ``.tiktoken`` file, present on every
    machine. Null texts count as empty and have no ids. Input columns called
    ``ids`` or ``offsets`` are replaced.
    """
    kept = without(documents, "ids", "offsets")
    return map_batches(kept, lambda batches: _encoded(batches, vocabulary, text), T.StructType([*kept.schema, _IDS, _OFFSETS]))


def decode_texts(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """Add ``decoded``, the bytes that each row's ``ids`` and ``offsets`` stand for; null ids count as none."""
    kept = without(encoded, "decoded")
    return map_batches(kept, lambda batches: _decoded(batches, vocabulary), T.StructType([*kept.schema, _DECODED]))


def round_trip(documents: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """Replace each text by its ``ids`` and the bytes that they decode to, ``decoded``.

    The same as ``encode_texts`` and then ``decode_texts``, in one pass: a task
    needs one Python process, and neither texts nor offsets travel back.
    """
    kept = without(documents, "ids", "offsets", "decoded")
    schema = T.StructType([*[field for field in kept.schema if field.name != text], _IDS, _DECODED])

    def both(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _decoded(_encoded(batches, vocabulary, text), vocabulary):
            yield batch.select(schema.names)

    return map_batches(kept, both, schema)
