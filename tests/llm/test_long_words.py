"""Words longer than the table of position factors: made up so that they differ only by bytes far apart."""

from __future__ import annotations

import os

import pyarrow as pa
import pytest

from keyroute.llm import byte_bpe, near_duplicates, tokenizer
from keyroute.llm.words import hash_words

BLOCK = 4096


def swapped(first: int, second: int) -> list[str]:
    """One long word, and the same with the letters at two places exchanged."""
    letters = ["x"] * (3 * BLOCK)
    letters[first], letters[second] = "a", "b"
    other = letters.copy()
    other[first], other[second] = "b", "a"
    return ["".join(letters), "".join(other)]


PAIRS = [swapped(0, BLOCK), swapped(7, 7 + 2 * BLOCK), swapped(BLOCK + 1, 2 * BLOCK + 1)]


@pytest.mark.parametrize("texts", PAIRS)
def test_long_words_keep_their_own_tokens(texts):
    import tokenizers

    assert len(set(hash_words(pa.array(texts))[0].tolist())) == 2
    folder = os.environ["TOKENIZER_DIR"]
    library = tokenizers.Tokenizer.from_file(os.path.join(folder, "word_bpe_49k.json"))
    ids, bounds = tokenizer.load_tokenizer(os.path.join(folder, "word_bpe_49k.json")).encode(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [library.encode(t, add_special_tokens=False).ids for t in texts]
    pieces = byte_bpe.load_vocabulary(os.path.join(folder, "byte_bpe_50k.tiktoken"))
    ids, offsets, bounds = pieces.encode(pa.array(texts))
    assert [pieces.decode(ids[a:b], offsets[a:b]).decode() for a, b in zip(bounds, bounds[1:])] == texts


def test_texts_of_different_long_words_are_no_copies(spark):
    documents = spark.createDataFrame(list(enumerate(PAIRS[0])), "doc_id LONG, text STRING")
    assert near_duplicates.near_duplicates(documents, words=3, similarity=0.85).where("kept").count() == 2
