"""TF-IDF passage vectors and their latent space, computed with a distributed randomised SVD.

A passage is a row of `PASSAGE_WORDS` term ids, zero-padded if the text is shorter.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from bounceback.llm.arrays import (
    Characters,
    changes,
    character_table,
    chunk_texts,
    expand_counts,
    lengths_to_offsets,
)
from bounceback.llm.corpus import CompressedBroadcast

PASSAGE_WORDS = 24
STRIDE = PASSAGE_WORDS // 2
# Words are hashed into this many terms, which bounds the size of the IDF table.
TERMS = 2**21
CHUNK_BYTES = 2**18

# Bounds the size of the basis. In a larger vocabulary, multiple terms share a row.
_BASIS_ROWS = 2**15
_OVERSAMPLING = 16
_ROWS_PER_STEP = 32
_SUMMED_BLOCKS = 256


def character_classes() -> np.ndarray:
    """Map each code point to 0 (separator), 1 (word character) or 2 (single-character word)."""
    return character_table(r"[\p{L}\p{M}\p{N}]").astype(np.uint8) << character_table(
        r"[\p{Han}\p{Hiragana}]"
    )


class Passages:
    """A batch of texts split into overlapping passages. The last passage of each text is aligned to its end."""

    def __init__(self, texts: pa.Array, class_table: np.ndarray):
        characters = Characters.of(pc.utf8_lower(texts))
        char_classes = class_table.take(characters.codes, mode="clip")
        boundaries = np.flatnonzero(changes(char_classes) | (char_classes == 2))
        word_runs = np.flatnonzero(char_classes[boundaries])
        self.words = characters.hash_words(
            boundaries[word_runs], boundaries[word_runs + 1]
        )
        word_counts = characters.count_per_text(boundaries[word_runs])
        self.offsets = lengths_to_offsets(word_counts)
        max_starts = np.maximum(word_counts - PASSAGE_WORDS, 0)
        self.owners, passage_idx = expand_counts(
            -(-max_starts // STRIDE) + (word_counts > 0)
        )
        self.firsts = self.offsets[self.owners] + np.minimum(
            passage_idx * STRIDE, max_starts[self.owners]
        )
        positions = self.firsts[:, None] + np.arange(PASSAGE_WORDS)
        in_text = positions < self.offsets[self.owners + 1, None]
        self.terms = hashes_to_terms(self.words).take(positions, mode="clip") * in_text

    def words_by_text(self) -> list[np.ndarray]:
        """Return one array of word hashes per text."""
        return np.split(self.words, self.offsets[1:])[:-1]


def hashes_to_terms(word_hashes: np.ndarray) -> np.ndarray:
    """Map word hashes to 1-based term ids."""
    return (word_hashes % np.uint64(TERMS - 1)).astype(np.int32) + 1


def _term_counts(terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the passage index, term id and count of every distinct term in each passage."""
    sorted_terms = np.sort(terms, axis=1).ravel()
    is_start = changes(sorted_terms)
    is_start[::PASSAGE_WORDS] = True
    run_starts = np.flatnonzero(is_start)
    return (
        run_starts // PASSAGE_WORDS,
        sorted_terms[run_starts],
        np.diff(run_starts, append=len(sorted_terms)),
    )


def tfidf_norms(terms: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each passage's TF-IDF vector."""
    passage_idx, term_ids, counts = _term_counts(terms)
    return np.sqrt(
        np.bincount(passage_idx, (counts * idf[term_ids]) ** 2, len(terms))
    ).astype(np.float32)


def _sum_partition_arrays(
    df: DataFrame, partition_fn: Callable[[Iterator[pa.RecordBatch]], np.ndarray]
) -> np.ndarray:
    """Return the flattened element-wise sum of the float32 arrays that `partition_fn` produces for each partition.

    The arrays are split into blocks, which are shuffled and summed independently.
    """

    def emit_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = np.array_split(partition_fn(batches).ravel(), _SUMMED_BLOCKS)
        yield pa.record_batch(
            {
                "block": range(len(blocks)),
                "values": [block.tobytes() for block in blocks],
            }
        )

    def sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for block_id, values in zip(
                batch["block"].to_pylist(), batch["values"], strict=True
            ):
                totals[block_id] = totals.get(block_id, np.zeros(1)) + np.frombuffer(
                    values.as_buffer(), np.float32
                )
        for block_id, total in totals.items():
            yield pa.record_batch(
                {"block": [block_id], "values": [total.astype(np.float32).tobytes()]}
            )

    schema = "block long, values binary"
    sums = (
        df.mapInArrow(emit_blocks, schema)
        .repartition("block")
        .mapInArrow(sum_blocks, schema)
        .toArrow()
    )
    return np.frombuffer(
        b"".join(sums.sort_by("block")["values"].to_pylist()), np.float32
    )


def compute_idf(texts: DataFrame) -> tuple[np.ndarray, int]:
    """Return each term's IDF over all passages in `texts`, along with the total number of passages."""
    class_table = character_classes()

    def count_passages(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts, n_passages = np.zeros(TERMS, np.int64), 0
        for batch in batches:
            for chunk in chunk_texts(batch["text"], CHUNK_BYTES):
                terms = Passages(chunk, class_table).terms
                np.add.at(counts, _term_counts(terms)[1], 1)
                n_passages += len(terms)
        counts[0] = n_passages
        return counts.astype(np.float32)

    # A DataFrame with no partitions produces an empty array, which the resize fills with zeros.
    counts = np.resize(_sum_partition_arrays(texts, count_passages), TERMS).astype(
        np.float64
    )
    idf = np.log((counts[0] + 2) / (counts + 1)).astype(np.float32)
    idf[0] = 0
    return idf, int(counts[0])


@dataclass(frozen=True)
class LatentSpace:
    """A latent space in which `rows` maps term ids to rows of `basis`. Out-of-vocabulary terms share a zero row."""

    idf: np.ndarray
    rows: np.ndarray
    basis: np.ndarray

    def with_unit_terms(self) -> "LatentSpace":
        """Return a copy with L2-normalised term vectors, restoring the weight that rare terms lose to truncation."""
        norms = np.linalg.norm(self.basis, axis=1, keepdims=True)
        return LatentSpace(self.idf, self.rows, self.basis / np.maximum(norms, 1e-9))

    def project(self, terms: np.ndarray) -> np.ndarray:
        """Project the passages' L2-normalised TF-IDF vectors into the latent space."""
        return self._combine(
            terms, self.idf[terms] / tfidf_norms(terms, self.idf)[:, None]
        )

    def directions(self, terms: np.ndarray) -> np.ndarray:
        """Return unit-length passage embeddings, whose dot products are cosine similarities. Zero vectors stay zero."""
        projected = self._combine(terms, self.idf[terms])
        return (
            projected
            / np.maximum(np.sqrt(np.vecdot(projected, projected)), 1e-9)[:, None]
        )

    def _combine(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        rows = self.rows[terms]
        projected = np.empty((len(terms), 1, self.basis.shape[1]), np.float32)
        for start in range(0, len(terms), _ROWS_PER_STEP):
            batch = slice(start, start + _ROWS_PER_STEP)
            np.matmul(
                weights[batch, None],
                self.basis.take(rows[batch], axis=0),
                out=projected[batch],
            )
        return projected[:, 0]


def _gram_product(passages: DataFrame, space: LatentSpace) -> np.ndarray:
    """Compute `A.T @ A @ basis`, where A has one weighted row per passage."""
    broadcast = CompressedBroadcast(passages.sparkSession, space)

    def compute_partial_product(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        space = broadcast.value
        product = np.zeros_like(space.basis)
        for batch in batches:
            terms = batch["terms"].flatten().to_numpy().reshape(-1, PASSAGE_WORDS)
            scales = batch["weight"].to_numpy() / tfidf_norms(terms, space.idf)
            projected = space.project(terms) * scales[:, None].astype(np.float32)
            for column in terms.T:
                order = np.argsort(rows := space.rows[column])
                starts = np.flatnonzero(changes(rows[order]))
                product[rows[order[starts]]] += np.add.reduceat(
                    space.idf[column[order], None] * projected[order], starts
                )
        return product

    total = _sum_partition_arrays(passages, compute_partial_product).reshape(
        space.basis.shape
    )
    broadcast.release()
    return total


def randomised_svd(
    passages: DataFrame,
    idf: np.ndarray,
    vocabulary: np.ndarray,
    rank: int,
    iterations: int = 2,
) -> LatentSpace:
    """Compute the top right singular vectors of the passages (`terms`, `weight`), restricted to `vocabulary`.

    Uses the subspace iteration of Halko, Martinsson and Tropp, "Finding Structure with Randomness" (2011).
    Each product with the passage matrix is one Spark job; only vocabulary-by-rank matrices leave the executors.
    """
    rows = np.zeros(TERMS, np.int32)
    rows[vocabulary] = np.arange(len(vocabulary)) % _BASIS_ROWS + 1

    def build_space(basis: np.ndarray) -> LatentSpace:
        return LatentSpace(
            idf, rows, np.pad(basis, ((1, 0), (0, 0))).astype(np.float32)
        )

    n_rows = int(rows.max())
    basis = np.random.default_rng(0).standard_normal(
        (n_rows, min(rank + _OVERSAMPLING, n_rows)), np.float32
    )
    for _ in range(iterations):
        basis = np.linalg.qr(_gram_product(passages, build_space(basis))[1:])[0]
    _, eigenvectors = np.linalg.eigh(
        basis.T @ _gram_product(passages, build_space(basis))[1:]
    )
    return build_space(basis @ eigenvectors[:, ::-1][:, :rank])
