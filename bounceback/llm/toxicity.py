"""A toxicity classifier: logistic regression on character n-grams scaled by naive Bayes log-count ratios.

Follows Wang and Manning, "Baselines and Bigrams" (2012). Each n-gram yields two binary features: whether it occurs at
least once in the lower-cased text, and at least twice. This keeps a few abusive words from being diluted in long texts.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    log,
    shiftrightunsigned,
    when,
    xxhash64,
)

from bounceback.llm.arrays import GOLDEN_GAMMA, Characters, changes, chunk_texts
from bounceback.llm.corpus import checkpoint_table, first_per_group, valid_utf8_text
from bounceback.llm.lbfgs import minimise

NGRAM_LENGTHS = (3, 4, 5, 6)
_HASH_BITS = 21
# A feature id is a hash bucket followed by one bit, which is set for the second occurrence.
_FEATURE_BITS = _HASH_BITS + 1
_CHUNK_BYTES = 2**16
# G-test critical value at p = 0.001 for the difference between a feature's clean and toxic rates.
_SIGNIFICANCE_THRESHOLD = 10.83
_STRETCH_CHARACTERS = 2**19
# Losses and errors are rounded to multiples of this, so that their sums are exact in any order.
_QUANTIZATION_STEP = 2.0**-24
# Cap the number of training tasks, since each one returns a full gradient.
_FIT_TASKS = 16

# Parallel arrays with the text index and hash bucket of each n-gram.
_Ngrams = tuple[np.ndarray, np.ndarray]


def _hash_ngrams(texts: pa.Array) -> Iterator[list[_Ngrams]]:
    """Yield the hashed n-grams starting in each character block, by length. Texts are space-padded at both ends."""
    characters = Characters.of(pc.utf8_replace_slice(pc.utf8_lower(texts), 0, 0, " "))
    for start in range(0, len(characters.codes), _STRETCH_CHARACTERS):
        block = characters.codes[
            start : start + _STRETCH_CHARACTERS + max(NGRAM_LENGTHS)
        ]
        codes = np.maximum(block, ord(" ")).astype(np.uint64)
        offsets = characters.offsets - start
        text_indices = np.repeat(
            np.arange(len(texts)), np.diff(offsets.clip(0, len(codes)))
        )
        hashes, ngrams = codes * GOLDEN_GAMMA, []
        for length in range(2, max(NGRAM_LENGTHS) + 1):
            hashes = (hashes[:-1] ^ codes[length - 1 :]) * GOLDEN_GAMMA
            if length in NGRAM_LENGTHS:
                buckets = (
                    hashes[:_STRETCH_CHARACTERS] >> np.uint64(64 - _HASH_BITS)
                ).view(np.int64)
                # N-grams that cross a text boundary go to bucket 0, which is never used as a feature.
                cross_boundary = (offsets[1:, None] - np.arange(1, length)).ravel()
                buckets[
                    cross_boundary[
                        (cross_boundary >= 0) & (cross_boundary < len(buckets))
                    ]
                ] = 0
                ngrams.append((text_indices[: len(buckets)], buckets))
        yield ngrams


def _extract_features(blocks: Iterable[list[_Ngrams]]) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, feature id) pairs for blocks of hashed n-grams."""
    pairs = np.zeros(0, np.int64)
    for ngrams in blocks:
        new_pairs = (
            text_indices << _FEATURE_BITS | buckets << 1
            for text_indices, buckets in ngrams
        )
        pairs = np.sort(np.concatenate([pairs & ~1, *new_pairs]))
        pairs |= ~changes(pairs)
        pairs = pairs[changes(pairs)]
    return pairs >> _FEATURE_BITS, pairs & (2**_FEATURE_BITS - 1)


class _FeatureLookup:
    """Maps texts to the indices of the selected features they contain."""

    def __init__(self, features: np.ndarray):
        self._places = np.full(2**_FEATURE_BITS, -1, np.int32)
        self._places[features] = np.arange(len(features))
        self._matters = np.zeros(2**_HASH_BITS, bool)
        self._matters[features >> 1] = True

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        text_indices, features = _extract_features(
            [self._sift(*group) for group in ngrams] for ngrams in _hash_ngrams(texts)
        )
        feature_indices = self._places[features]
        return text_indices[feature_indices >= 0], feature_indices[feature_indices >= 0]

    def _sift(self, owners: np.ndarray, buckets: np.ndarray) -> _Ngrams:
        matches = np.flatnonzero(self._matters.take(buckets))
        return owners[matches], buckets[matches]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0.0, -logits))


@dataclass(frozen=True)
class ToxicityModel:
    """The selected features, their log-count ratios, and the fitted logistic regression parameters."""

    features: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    intercept: float


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    examples_per_class: int = 10_000,
    penalty: float = 1.0,
    passes: int = 40,
) -> ToxicityModel:
    """Train the classifier on the documents labelled in `labels` (`doc_id`, `toxic` 0 or 1).

    At most `examples_per_class` ids per class are sampled by hash. Null labels and ids are ignored. Examples are
    deduplicated by id and by text, and count as toxic if any duplicate is labelled toxic. Every feature whose rate
    differs significantly between classes is selected. The weights are fitted with an L2 `penalty`, in at most `passes`
    Spark passes over the sparse feature rows. If either class has no examples, every text's score is the smoothed
    fraction of toxic examples, which is below 0.5 if there are none.
    """
    examples = checkpoint_table(
        _sample_examples(docs, labels, examples_per_class), "toxicity-examples"
    )
    class_counts = dict(examples.groupBy("toxic").count().collect())
    n_clean = class_counts.get(False, 0)
    n_toxic = class_counts.get(True, 0)
    if not n_clean or not n_toxic:
        return ToxicityModel(
            np.zeros(0, np.int64),
            np.zeros(0),
            np.zeros(0),
            np.log((n_toxic + 0.5) / (n_clean + 1)),
        )
    selected = (
        _compute_log_count_ratios(examples, n_clean, n_toxic)
        .toArrow()
        .sort_by("feature")
    )
    features = selected["feature"].to_numpy()
    ratios = selected["ratio"].to_numpy()
    loss_fn = partial(
        _penalised_loss, _build_sparse_rows(examples, features), ratios, penalty
    )
    params = minimise(
        loss_fn, np.append(np.zeros(len(features)), np.log(n_toxic / n_clean)), passes
    )
    return ToxicityModel(features, ratios, params[:-1], float(params[-1]))


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_per_class: int
) -> DataFrame:
    doc_labels = (
        labels.select("doc_id", (col("toxic").cast("int") > 0).alias("toxic"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    doc_labels = checkpoint_table(doc_labels, "toxicity-labels")
    id_hash = shiftrightunsigned(xxhash64("doc_id"), 1)
    # A single task selects each class's smallest hashes, so pre-filter to about twice the sample size.
    sampled = doc_labels.limit(0)
    for toxic, class_count in doc_labels.groupBy("toxic").count().collect():
        candidates = doc_labels.where(
            (col("toxic") == toxic)
            & (id_hash / 2.0**63 <= (2 * max_per_class + 100) / class_count)
        )
        sampled = sampled.union(candidates.orderBy(id_hash).limit(max_per_class))
    texts = docs.select("doc_id", valid_utf8_text().alias("text")).join(
        broadcast(sampled), "doc_id"
    )
    return (
        first_per_group(texts, ["doc_id"])
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
    )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute each feature's document frequency in the clean and toxic texts of one partition."""
    counts = np.zeros((2, 2**_FEATURE_BITS), np.int32)
    for batch in batches:
        for label, mask in enumerate((pc.invert(batch["toxic"]), batch["toxic"])):
            for chunk in chunk_texts(batch["text"].filter(mask), _CHUNK_BYTES):
                np.add.at(
                    counts[label],
                    _extract_features(_hash_ngrams(chunk))[1],
                    np.int32(1),
                )
    seen = np.flatnonzero(counts.any(axis=0))
    yield pa.record_batch(
        {"feature": seen, "clean": counts[0, seen], "toxic": counts[1, seen]}
    )


def _compute_log_count_ratios(examples: DataFrame, clean: int, toxic: int) -> DataFrame:
    counts = (
        examples.mapInArrow(_count_features, "feature long, clean int, toxic int")
        .where(col("feature") > 1)
        .groupBy("feature")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    )

    def log_likelihood(successes: Column, trials: int) -> Column:
        return sum(
            when(n > 0, n * log(n / trials)).otherwise(0.0)
            for n in (successes, trials - successes)
        )

    clean_freq = col("clean")
    toxic_freq = col("toxic")
    per_class_log_likelihood = log_likelihood(clean_freq, clean) + log_likelihood(
        toxic_freq, toxic
    )
    g_statistic = 2 * (
        per_class_log_likelihood
        - log_likelihood(clean_freq + toxic_freq, clean + toxic)
    )
    # Smoothing adds the same rate to both classes to avoid biasing the ratio.
    smoothing = 2 / (clean + toxic)
    ratio = log((toxic_freq / toxic + smoothing) / (clean_freq / clean + smoothing))
    scored = counts.select(
        "feature", ratio.alias("ratio"), g_statistic.alias("evidence")
    )
    return scored.where(col("evidence") > _SIGNIFICANCE_THRESHOLD).drop("evidence")


def _delta_encode(places: np.ndarray) -> bytes:
    """Delta-encode sorted indices in the smallest integer type that fits, after a one-byte header with its width."""
    deltas = np.diff(places, prepend=0)
    deltas = deltas.astype(np.min_scalar_type(deltas.max(initial=0)))
    return bytes([deltas.itemsize]) + deltas.tobytes()


def _delta_decode(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed[1:], f"u{packed[0]}").astype(np.int64).cumsum()


def _build_sparse_rows(examples: DataFrame, features: np.ndarray) -> DataFrame:
    """Return a checkpointed table of each example's label and its delta-encoded indices into `features` (`places`)."""

    @arrow_udf("binary")
    def encode_feature_indices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lookup = _FeatureLookup(features)
        for texts in batches:
            for chunk in chunk_texts(texts, _CHUNK_BYTES):
                text_indices, feature_indices = lookup(chunk)
                rows = np.split(
                    feature_indices,
                    np.searchsorted(text_indices, np.arange(1, len(chunk))),
                )
                yield pa.array(map(_delta_encode, rows), pa.binary())

    rows = examples.select(
        encode_feature_indices("text").alias("places"), col("toxic").cast("int")
    )
    return checkpoint_table(rows, "toxicity-rows").coalesce(_FIT_TASKS)


def _penalised_loss(
    rows: DataFrame, ratios: np.ndarray, penalty: float, point: np.ndarray
) -> tuple[float, np.ndarray]:
    """Compute the L2-regularised log loss and its gradient at `point` (weights, then intercept) in one Spark job."""
    weights = point[:-1]
    scaled_weights = ratios * point[:-1]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(len(scaled_weights) + 2)
        for batch in batches:
            for packed, target in zip(
                batch["places"], batch["toxic"].to_pylist(), strict=True
            ):
                feature_indices = _delta_decode(packed.as_py())
                logit = scaled_weights.take(feature_indices).sum() + point[-1]
                unrounded = (
                    _sigmoid(logit) - target,
                    np.logaddexp(0.0, logit) - target * logit,
                )
                error, loss = (
                    round(value / _QUANTIZATION_STEP) * _QUANTIZATION_STEP
                    for value in unrounded
                )
                np.add.at(sums, feature_indices, error)
                sums[-2:] += error, loss
        yield pa.record_batch({"sums": [sums.tobytes()]})

    sums = sum(
        np.frombuffer(partial_sums)
        for (partial_sums,) in rows.mapInArrow(
            aggregate_partition, "sums binary"
        ).collect()
    )
    return sums[-1] + penalty * (weights @ weights) / 2, np.append(
        ratios * sums[:-2] + penalty * weights, sums[-2]
    )


def _build_score_column(model: ToxicityModel) -> Column:
    @arrow_udf("double")
    def predict_toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lookup = _FeatureLookup(model.features)
        scaled_weights = model.ratios * model.weights
        for texts in batches:
            logits = [np.zeros(0)]
            for chunk in chunk_texts(texts, _CHUNK_BYTES):
                text_indices, feature_indices = lookup(chunk)
                logits.append(
                    np.bincount(
                        text_indices, scaled_weights[feature_indices], len(chunk)
                    )
                )
            yield pa.array(_sigmoid(np.concatenate(logits) + model.intercept))

    return predict_toxicity(valid_utf8_text())


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a `score` column between 0 and 1, replacing any existing one. Requires no shuffle.

    The score depends only on the full text, so duplicate rows get the same score and ids may be null. Null and empty
    texts have no n-grams and are scored from the intercept alone. Empty input gives an empty result. Very long texts
    are hashed in overlapping blocks, which gives the same result and uses about 10 bytes per character.
    """
    return docs.withColumn("score", _build_score_column(model))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below `threshold`, with all columns unchanged."""
    return docs.where(_build_score_column(model) < threshold)
