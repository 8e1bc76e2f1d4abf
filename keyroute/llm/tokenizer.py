"""Fast exact encoding with the tokenizers library, word by word."""

from __future__ import annotations

import json
import os
import re
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from keyroute.llm.words import SPACES, hash_written, numbered, text_bytes, word_starts

# Words are cached by their hash's first bits, until their ids are as many as this.
_SLOT_BITS = 21
_CACHED_IDS = 1 << 23

# Western European letters, and ASCII punctuation behind them: most words look like this.
_PLAIN_WORD = re.compile(r"[A-Za-zÀ-ÖØ-öø-ÿ]+[!-/:-@\[-`{-~]*")

# What each byte is in such words. Letters beyond ASCII are _WIDE and another byte.
_SPACE, _LETTER, _MARK, _OTHER = range(4)
_WIDE = 0xC3
_KINDS = np.full(256, _OTHER, np.uint8)
_KINDS[33:127] = [_LETTER if chr(b).isalpha() else _OTHER if chr(b).isdigit() else _MARK for b in range(33, 127)]
_KINDS[SPACES], _KINDS[_WIDE] = _SPACE, _LETTER

_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)

# The character that stands for each byte in a byte-level vocabulary; white space stays a blank.
_PRINTED = np.zeros(256, bool)
_PRINTED[[*range(33, 127), *range(161, 173), *range(174, 256)]] = True
_SPELLED = np.where(_PRINTED, np.arange(256), 255 + np.cumsum(~_PRINTED)).astype("<u4")
_SPELLED[SPACES] = 32

# The steps before the merges that PlainWords knows how to do for such words.
_NORMALIZERS = [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_SPLITTERS = [
    {"type": "Split", "pattern": {"Regex": _SPLIT}, "behavior": "Removed", "invert": True},
    {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False},
]


class PlainWords:
    """Encodes many words of letters, with or without punctuation behind them, in one call of the library.

    Of the steps before a tokenizer's merges, these words only need to be
    lower-cased and parted where the letters end. Each part's last token is
    marked as the end of a word, which tells where the next part begins.
    """

    def __init__(self, library: Tokenizer, suffix: str):
        self._merges = Tokenizer(library.model)
        self._merges.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        tokens = library.get_vocab(with_added_tokens=False)
        self._closes = np.zeros(max(tokens.values()) + 1, bool)
        self._closes[[number for token, number in tokens.items() if token.endswith(suffix)]] = True

    @classmethod
    def of(cls, library: Tokenizer) -> PlainWords | None:
        """None for tokenizers that may treat such words in another way."""
        made = json.loads(library.to_str())
        model, suffix = made["model"], made["model"].get("end_of_word_suffix")
        steps = [(made["normalizer"] or {}).get("normalizers"), (made["pre_tokenizer"] or {}).get("pretokenizers")]
        if steps != [_NORMALIZERS, _SPLITTERS] or model["type"] != "BPE" or not suffix or model["dropout"] or model["ignore_merges"]:
            return None
        every_byte = all(c in model["vocab"] and c + suffix in model["vocab"] for c in pre_tokenizers.ByteLevel.alphabet())
        inside = any(_PLAIN_WORD.fullmatch("a" + token["content"]) for token in made["added_tokens"])
        return cls(library, suffix) if every_byte and not inside else None

    def encode(self, words: list[str]) -> list[bytes]:
        """The ids of each of these plain words."""
        data, ends = text_bytes(pa.array(words, pa.string()))
        data, starts, _ = plain_parts(data, ends[:-1])
        ids, lengths = self.encode_parts(data, starts, np.append(starts[1:], len(data)))
        bounds = np.append(0, np.cumsum(lengths))[np.searchsorted(starts, ends)]
        return [ids[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]

    def encode_parts(self, data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all these parts of plain words in a row, and how many each has."""
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        spelled = _SPELLED[data[_ranges(starts, stops - starts)]]
        spelled = np.insert(spelled, np.cumsum(stops - starts)[:-1], 32).tobytes().decode("utf-32-le")
        ids = np.array(self._merges.encode_batch_fast([spelled], add_special_tokens=False)[0].ids, np.uint32)
        return ids, np.diff(np.flatnonzero(self._closes[ids]), prepend=-1)


def plain_parts(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower-case plain words and part them where their letters end; other words stay as they are.

    Returns the bytes, where each part begins, and whether it is of a plain word.
    """
    if not len(starts):
        return data, starts, np.zeros(0, bool)
    kinds, lower = _KINDS[data], _LOWER[data]
    wide = np.flatnonzero(data[:-1] == _WIDE) + 1
    wide = wide[(data[wide] >= 0x80) & (data[wide] != 0x97) & (data[wide] != 0xB7)]  # not the signs × and ÷
    kinds[wide] = _LETTER
    lower[wide[data[wide] < 0x9F]] += 0x20  # À to Þ

    word_of = lambda places: np.searchsorted(starts, places, "right") - 1
    plain = kinds[starts] == _LETTER
    plain[word_of(np.flatnonzero(kinds == _OTHER))] = False
    again = np.flatnonzero((kinds[1:] == _LETTER) & (kinds[:-1] == _MARK)) + 1
    word = word_of(again)
    plain[word[starts[word] < again]] = False
    marks = np.flatnonzero((kinds[1:] == _MARK) & (kinds[:-1] == _LETTER)) + 1
    word = word_of(marks)
    marks, word = marks[plain[word]], word[plain[word]]

    others = np.flatnonzero(~plain)
    written = _ranges(starts[others], np.diff(starts, append=len(data))[others])
    lower[written] = data[written]
    return lower, np.insert(starts, word + 1, marks), np.insert(plain, word + 1, True)


def _ranges(begins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All numbers of ranges that have these beginnings and lengths, in a row."""
    return np.repeat(begins - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())


class WordTokenizer:
    """A tokenizer that drops white space and never joins what it separates.

    A text's ids are then those of its words in a row, and each distinct word
    has to be encoded only once. Plain words are even parted from the
    punctuation behind them. Special tokens' strings inside a text are handled
    as the library does by default.
    """

    def __init__(self, path: str):
        self._library = Tokenizer.from_file(path)
        self._library.no_truncation()
        self._library.no_padding()
        self._plain = PlainWords.of(self._library)
        self.size = self._library.get_vocab_size(with_added_tokens=True)
        self._forget()

    def _forget(self) -> None:
        # Of the words that share a slot, the last one is known: its hash, and where its ids are.
        self._known = np.zeros(1 << _SLOT_BITS, np.uint64)
        self._begins, self._lengths = np.zeros((2, 1 << _SLOT_BITS), np.int32)
        self._ids = np.zeros(0, np.uint32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids in a row, and the range of ids of each text; null counts as empty."""
        data, ends = text_bytes(texts)
        starts, _ = word_starts(data, ends)
        plain = np.zeros(len(starts), bool)
        if self._plain:
            data, starts, plain = plain_parts(data, starts)
        hashes, first, of = numbered(hash_written(data, starts))
        slots = (hashes >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)
        begins, lengths = self._begins[slots].astype(np.int64), self._lengths[slots].astype(np.int64)

        new = np.flatnonzero(self._known[slots] != hashes)
        new = new[np.argsort(~plain[first[new]], kind="stable")]
        ids, lengths[new] = self._encode_new(data, starts[first[new]], np.append(starts[1:], len(data))[first[new]], plain[first[new]])
        begins[new] = len(self._ids) + np.cumsum(lengths[new]) - lengths[new]
        self._ids = np.concatenate([self._ids, ids])
        # Of new words that share a slot, only one may be written.
        new = new[np.unique(slots[new], return_index=True)[1]]
        self._known[slots[new]], self._begins[slots[new]], self._lengths[slots[new]] = hashes[new], begins[new], lengths[new]

        found = self._ids[_ranges(begins[of], lengths[of])].astype(np.int64)
        if len(self._ids) > _CACHED_IDS:
            self._forget()
        return found, np.append(0, np.cumsum(lengths[of]))[np.searchsorted(starts, ends)]

    def _encode_new(self, data: np.ndarray, starts: np.ndarray, stops: np.ndarray, plain: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of these words in a row, plain ones first, and how many each has."""
        count, raw = int(plain.sum()), data.tobytes()
        ids, lengths = self._plain.encode_parts(data, starts[:count], stops[:count]) if count else (np.zeros(0, np.uint32), np.zeros(0, np.int64))
        others = [raw[a:b].rstrip(bytes(SPACES)).decode() for a, b in zip(starts[count:].tolist(), stops[count:].tolist())]
        encoded = [e.ids for e in self._library.encode_batch_fast(others, add_special_tokens=False)]
        return (
            np.concatenate([ids, np.fromiter(chain.from_iterable(encoded), np.uint32)]),
            np.concatenate([lengths, np.fromiter(map(len, encoded), np.int64, len(encoded))]),
        )


@cache
def load_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer in a ``.json`` file, loaded once for each worker process."""
    # Every core has a task of its own, so the library's threads would only wait for each other.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordTokenizer(path)
