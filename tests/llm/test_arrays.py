"""Tests that word hashing is independent of chunk boundaries and uses bounded memory."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from bounceback.llm import arrays
from bounceback.llm.arrays import Characters, runs
from tests.llm.corpora import LONG_TEXT, prose


def find_word_spans(text: str) -> tuple[Characters, np.ndarray, np.ndarray]:
    characters = Characters.of(pa.array([text]))
    return characters, *runs(characters.codes > ord(" "))


@pytest.mark.parametrize("step", [1, 7, 100])
@pytest.mark.parametrize(
    "text", ["", f"{prose(1)} {'x' * 300} 語 {prose(2)}"], ids=["empty", "prose"]
)
def test_word_hash_is_independent_of_context_and_chunk_size(monkeypatch, text, step):
    expected_hashes = [
        Characters.hash_words(*find_word_spans(word)).item() for word in text.split()
    ]
    monkeypatch.setattr(arrays, "_HASHED_PER_STEP", step)
    assert Characters.hash_words(*find_word_spans(text)).tolist() == expected_hashes


def test_hashing_long_text_uses_bounded_memory_per_character():
    characters, starts, ends = find_word_spans(LONG_TEXT * 12)
    tracemalloc.start()
    characters.hash_words(starts, ends)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 8 * len(characters.codes)
