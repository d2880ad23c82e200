"""Tokenize documents and split them into pieces that fit a training sequence."""

import os
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from bounceback.llm.arrays import chunk_texts, expand_counts, lengths_to_offsets
from bounceback.llm.corpus import CompressedBroadcast, valid_utf8_text

DEFAULT_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_LENGTH = 2_048
TOKEN_TYPE = np.dtype("<u4")

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_CHUNK_BYTES = 2**22
_ENCODE_BATCH_BYTES = 2**17
_JOINED_BYTES = 2**12
_CACHE_BYTES = 2**25
_PLAIN_WORD_PATTERN = "^[A-Za-zÀ-ÖØ-öø-ÿА-я]+[.,:;!?]?$"
_PROBE_TEXT = "It's  a\ttest:\n1 22, (x) e \u0301 ΟΔΟΣ 語 - 're end. "


class _Encoder:
    """Text encoder that caches token ids per word if the tokenizer drops whitespace and encodes words independently."""

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], _TOKEN_IDS_TYPE)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark gives each task one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _reads_words_apart(self) -> bool:
        if not getattr(self._tokenizer.model, "end_of_word_suffix", None):
            return False
        full_text_ids, per_word_ids = (
            self._encode_each(pa.array(texts)).flatten()
            for texts in ([_PROBE_TEXT], _PROBE_TEXT.split())
        )
        return full_text_ids.equals(per_word_ids)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, without special tokens."""
        if not self._reads_words_apart:
            return self._encode_each(texts)
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_encoded = pc.dictionary_encode(words.flatten())
        ids = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(words.offsets), ids.values)

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        encoded_chunks = [pa.array([], _TOKEN_IDS_TYPE)]
        for chunk in chunk_texts(texts, _ENCODE_BATCH_BYTES):
            encodings = self._tokenizer.encode_batch_fast(
                chunk.to_pylist(), add_special_tokens=False
            )
            encoded_chunks.append(
                pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)
            )
        return pa.concat_arrays(encoded_chunks)

    @cached_property
    def _ends_word(self) -> np.ndarray:
        vocabulary = self._tokenizer.get_vocab()
        suffix = self._tokenizer.model.end_of_word_suffix
        return (
            np.bincount(
                list(vocabulary.values()),
                [token.endswith(suffix) for token in vocabulary],
            )
            > 0
        )

    def _encode_plain(self, words: pa.Array) -> pa.ListArray:
        """Fast path of `_encode_each` for plain words: join and encode them, then split at end-of-word tokens."""
        joined = [
            " ".join(chunk.to_numpy(zero_copy_only=False))
            for chunk in chunk_texts(words, _JOINED_BYTES)
        ]
        ids = self._encode_each(pa.array(joined, pa.string())).flatten()
        word_ends = np.append(0, np.flatnonzero(self._ends_word[ids.to_numpy()]) + 1)
        # Trailing punctuation counts as a separate word. If the tokenizer disagrees, the counts differ, so fall back.
        word_offsets = lengths_to_offsets(
            2 - pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False)
        )
        if word_offsets[-1] != len(word_ends) - 1:
            return self._encode_each(words)
        return pa.ListArray.from_arrays(word_ends[word_offsets].astype(np.int32), ids)

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        matches = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        misses = np.flatnonzero(cache_indices < 0)
        is_plain = pc.match_substring_regex(
            words.take(misses), _PLAIN_WORD_PATTERN
        ).to_numpy(zero_copy_only=False)
        misses = np.append(misses[is_plain], misses[~is_plain])
        n_plain = is_plain.sum()
        new_words, cache_indices[misses] = words.take(misses), len(
            self._words
        ) + np.arange(len(misses))
        ids = pa.concat_arrays(
            [
                self._ids,
                self._encode_plain(new_words[:n_plain]),
                self._encode_each(new_words[n_plain:]),
            ]
        )
        if self._words.nbytes + new_words.nbytes + ids.nbytes <= _CACHE_BYTES:
            self._words, self._ids = pa.concat_arrays([self._words, new_words]), ids
        return ids.take(cache_indices)


def _read_tokenizer_json(path: str | None) -> str:
    with open(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER),
        encoding="utf-8",
    ) as file:
        return file.read()


def _split_into_pieces(
    doc_ids: pa.Array, ids: pa.ListArray, max_length: int, end_token: int
) -> pa.RecordBatch:
    doc_lengths = ids.value_lengths().to_numpy().astype(np.int64)
    tokens = np.insert(
        ids.flatten().to_numpy().astype(TOKEN_TYPE), np.cumsum(doc_lengths), end_token
    )
    doc_indices, piece_indices = expand_counts(doc_lengths // max_length + 1)
    starts = piece_indices * max_length
    piece_lengths = np.minimum(doc_lengths[doc_indices] + 1 - starts, max_length)
    byte_offsets = pa.py_buffer(
        (lengths_to_offsets(piece_lengths) * TOKEN_TYPE.itemsize).astype(np.int32)
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": starts,
            "length": piece_lengths,
            "token_ids": pa.Array.from_buffers(
                pa.binary(),
                len(doc_indices),
                [None, byte_offsets, pa.py_buffer(tokens)],
            ),
        }
    )


def tokenize_pieces(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    max_length: int = SEQUENCE_LENGTH,
    end_token: int = 0,
) -> DataFrame:
    """Tokenize each text without truncation, append `end_token`, and split sequences longer than `max_length`.

    Returns `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length` and `token_ids`, packed
    as little-endian 32-bit integers. A null or empty text yields one piece containing only the end token. Rows with
    null or duplicate ids are still encoded, other columns are ignored, and empty input gives an empty result.
    `tokenizer_path` is a `tokenizers` file on the submitting machine and defaults to one in `$TOKENIZER_DIR`.
    """
    encoder = CompressedBroadcast(
        docs.sparkSession, _Encoder(_read_tokenizer_json(tokenizer_path))
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offset = 0
            for texts in chunk_texts(batch["text"], _CHUNK_BYTES):
                yield _split_into_pieces(
                    batch["doc_id"].slice(offset, len(texts)),
                    encoder.value.encode(texts),
                    max_length,
                    end_token,
                )
                offset += len(texts)

    texts = docs.select(col("doc_id").cast("long"), valid_utf8_text().alias("text"))
    return texts.mapInArrow(
        encode_batches,
        "doc_id long, piece int, start long, length long, token_ids binary",
    )
