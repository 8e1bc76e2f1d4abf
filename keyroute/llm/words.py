"""Hashing the words and word shingles of many texts at once with NumPy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACES = [9, 10, 11, 12, 13, 32]

# What each byte adds to the hash of its run, and to that of its word: there
# white space adds nothing, and A-Z count as a-z.
_PLAIN = np.arange(1, 257, dtype=np.uint64)
_CASED = _PLAIN.copy()
_CASED[SPACES] = 0
_VALUE = _CASED.copy()
_VALUE[65:91] += np.uint64(32)

# Odd multipliers by position in the word. Those of each further block of as
# many bytes are multiplied by an odd number of the block's own.
_PLACES = 1 << 12
_FACTOR = np.random.default_rng(20_240_229).integers(0, 1 << 63, _PLACES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

_RUNS_AT_ONCE = 1 << 17


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly over all 64-bit numbers, one to one."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text begins and the last ends; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def hash_runs(data: np.ndarray, starts: np.ndarray, values: np.ndarray = _PLAIN) -> np.ndarray:
    """A 64-bit hash of each run of bytes from one of ``starts`` to the next or the end."""
    hashes = np.empty(len(starts), np.uint64)
    for a in range(0, len(starts), _RUNS_AT_ONCE):
        own = starts[a : a + _RUNS_AT_ONCE]
        end = starts[a + _RUNS_AT_ONCE] if a + _RUNS_AT_ONCE < len(starts) else len(data)
        place = np.arange(own[0], end) - np.repeat(own, np.diff(own, append=end))
        factor = _FACTOR[place & (_PLACES - 1)]
        far = np.flatnonzero(place >= _PLACES)
        factor[far] *= mix((place[far] // _PLACES).astype(np.uint64)) | np.uint64(1)
        hashes[a : a + len(own)] = np.add.reduceat(values[data[own[0] : end]] * factor, own - own[0])
    return mix(hashes)


def word_starts(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of all texts begin in their bytes, and the range of words of each text.

    Words are what stands between ASCII white space; text ``i`` has the words
    ``bounds[i]`` to ``bounds[i + 1]``.
    """
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(len(ends), np.int64)
    inside = _CASED[data] > 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    first = ends[:-1][ends[:-1] < len(data)]
    begins[first] = inside[first]
    starts = np.flatnonzero(begins)
    return starts, np.searchsorted(starts, ends)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, A-Z lower-cased, and the range of words of each text."""
    data, ends = text_bytes(texts)
    starts, bounds = word_starts(data, ends)
    return hash_runs(data, starts, _VALUE), bounds


def hash_written(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every word that begins at one of ``starts``, as written; white space behind it adds nothing."""
    return hash_runs(data, starts, _CASED)


def numbered(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct values in order of appearance, where each appears first, and each value's number among them."""
    coded = pa.array(values).dictionary_encode()
    number = np.asarray(coded.indices)
    first = np.flatnonzero(np.diff(np.maximum.accumulate(number), prepend=-1))
    return np.asarray(coded.dictionary), first, number


def spread(values: np.ndarray, lengths: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Of lists that lie in ``values`` in a row, with these ``lengths``, the ``chosen`` ones in a row."""
    begins, wanted = np.cumsum(lengths) - lengths, lengths[chosen]
    return values[np.repeat(begins[chosen] - (np.cumsum(wanted) - wanted), wanted) + np.arange(wanted.sum())]


def smaller_batches(batches: Iterator[pa.RecordBatch], text: str, most: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``most`` bytes of text, or of one row."""
    for batch in batches:
        ends = text_bytes(batch.column(text))[1]
        begin = 0
        while begin < len(batch):
            end = max(begin + 1, int(np.searchsorted(ends, ends[begin] + most, "right")) - 1)
            yield batch.slice(begin, end - begin)
            begin = end


def hash_shingles(words: np.ndarray, size: int) -> np.ndarray:
    """The distinct hashes, in order, of all runs of ``size`` words; of all words as one run if they are fewer."""
    if not len(words):
        return words
    size = min(size, len(words))
    runs = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        runs = mix(runs * np.uint64(0x9E3779B97F4A7C15) + words[k : len(words) - size + 1 + k])
    return np.unique(runs)
