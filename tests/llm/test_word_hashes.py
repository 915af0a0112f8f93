"""Test vectorised word hashing against the xxhash library."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from marketlens.llm.word_hashes import CACHED_TEXT_BYTES, hash_words


def generate_random_words(rng):
    """Generate words of every length up to 20, including control and non-ASCII characters."""
    alphabets = "abXYZ09", "aZ\x00\x1f\x7fÉ\xa0語😀"
    words = (
        "".join(rng.choices(alphabet, k=n)) for n in range(21) for alphabet in alphabets
    )
    return "".join(word + rng.choice(" \t\n\x0b\x0c\r") for word in words)


@pytest.mark.parametrize(
    "texts",
    [
        [],
        ["", " \n"],
        ["A"],
        ["one", "x" * 2 * CACHED_TEXT_BYTES, "", "Two words"],
        [generate_random_words(Random(seed)) for seed in range(600)],
    ],
)
def test_word_hashes_match_xxhash_of_lowercased_bytes(texts):
    hashes, counts = hash_words(pa.array(["skipped", *texts])[1:])
    words = [text.encode().lower().split() for text in texts]
    expected = [
        xxhash.xxh3_64_intdigest(word) for text_words in words for word in text_words
    ]
    assert hashes.view(np.uint64).tolist() == expected and counts.tolist() == list(
        map(len, words)
    )
