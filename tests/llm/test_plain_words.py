"""Words encoded together, many in one call of the library. All words are made up for the tests."""

from __future__ import annotations

import os

import pyarrow as pa
import pytest
from tokenizers import Tokenizer, pre_tokenizers

from keyroute.llm.tokenizer import PlainWords, WordTokenizer

WORDS = ["Haus", "HAUS.", "élève,", "ÀÉÎÕÜ", "straße?!", "a", "I'", "x</", "ÿ<|", "end>", "naïve...", "qqqqqqqqqqqqqqq)", "Haus"]


@pytest.fixture
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_words_encoded_together_keep_their_own_ids(library):
    found = PlainWords.of(library).encode(WORDS)
    assert [memoryview(ids).cast("I").tolist() for ids in found] == [library.encode(w, add_special_tokens=False).ids for w in WORDS]


def test_other_tokenizers_encode_word_by_word(library):
    library.add_tokens(["aus."])
    assert PlainWords.of(library) is None
    other = Tokenizer(library.model)
    assert PlainWords.of(other) is None
    other.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    assert PlainWords.of(other) is None


def test_odd_words_keep_their_own_ids(library):
    texts = ["Ça ÇA, ça! naïve×÷ ß. ẞ é, Ÿ.", "don't 'tis I'm. a.b a1, ...", "<|ENDOFTEXT|> <|endoftext|>,  x", "", None, "Þ\t\n þ.end"]
    ids, bounds = WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).encode(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [library.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_forms_of_a_word_are_encoded_once(monkeypatch):
    given = []

    class Recorded:
        def __init__(self, made):
            self.made = made

        def encode_batch_fast(self, texts, **options):
            given.extend(word for text in texts for word in text.split())
            return self.made.encode_batch_fast(texts, **options)

    words = WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    monkeypatch.setattr(words._plain, "_merges", Recorded(words._plain._merges))
    for _ in range(2):
        words.encode(pa.array(["haus Haus, HAUS. haus!", "Haus. haus,"]))
    assert sorted(given) == ["!", ",", ".", "haus"]
