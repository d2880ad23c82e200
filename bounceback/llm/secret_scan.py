"""Secret scanning using only native DataFrame operations.

Regex rules detect known secret formats. Other long tokens are scored by two character-level Markov chains, one
trained on random strings and one on ordinary identifiers, and reported if the log-likelihood ratio favours the first.
"""

import math
import string
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    base64,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    element_at,
    exists,
    explode,
    flatten,
    get,
    greatest,
    initcap,
    inline,
    least,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sequence,
    sha1,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from bounceback.llm.corpus import valid_utf8_text

# Regex for each secret kind: a credential assignment, a cloud access key, or a long hex string.
SECRET_PATTERNS = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
}
MIN_ASSIGNED_LENGTH = 6
MODEL_KIND = "random"

ALPHABET = string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/_-"
_TOKEN_CHARACTER = "[A-Za-z0-9+/_-]"
_ASCII_SIZE = 128
_CUMSUM_BLOCK_SIZE = 128
_PHRASES_PER_TEXT = 100


@dataclass(frozen=True)
class SecretModel:
    """Transition log-likelihood ratios (secret vs. non-secret) for each character bigram, in nats."""

    log_ratios: dict[str, float]


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `func`, so Spark does not re-evaluate it on every loop iteration."""
    return transform(array(value), func)[0]


def _places(length: Column) -> Column:
    return F.slice(sequence(lit(1), length), 1, greatest(length, lit(0)))


def bootstrap_samples(docs: DataFrame, samples_per_class: int = 50_000) -> DataFrame:
    """Generate up to `samples_per_class` labelled samples (`sample`, `is_secret`) per class from an unlabelled corpus.

    Three-word phrases are sampled by hash and formatted in common identifier styles as negative examples. Their
    digests, in common key encodings, serve as positive examples.
    """
    texts = docs.select(valid_utf8_text().alias("text"))
    target_count = math.ceil(samples_per_class / _PHRASES_PER_TEXT)
    sampled_texts = texts.where(
        pmod(xxhash64("text"), lit(max(docs.count(), 1))) < target_count
    )
    matches = regexp_extract_all(
        regexp_replace(lower("text"), "[^a-z]+", " "), lit(r"\b\w++ \w++ \w++"), 0
    )
    phrases = sampled_texts.select(explode(matches).alias("phrase")).distinct()
    phrases = phrases.orderBy(xxhash64("phrase")).limit(samples_per_class)

    phrase = col("phrase")
    number = (crc32("phrase") % 2_100).cast("string")
    pascal_case = translate(initcap(phrase), " ", "")
    snake_case = translate(phrase, " ", "_")
    identifiers = [
        translate(phrase, " ", ""),
        pascal_case,
        snake_case,
        upper(snake_case),
        translate(phrase, " ", "/"),
        concat(pascal_case, number),
        concat_ws("-", translate(phrase, " ", "-"), number, reverse(number)),
    ]
    digest = sha1(phrase)
    encoded = translate(base64(unhex(digest)), "=", "")
    alphanumeric = translate(encoded, "+/", "")
    keys = [
        encoded,
        translate(encoded, "+/", "-_"),
        upper(alphanumeric),
        lower(alphanumeric),
        digest,
    ]

    def build_sample(variants: list[Column], is_secret: bool) -> Column:
        variant = array(*variants)[pmod(F.hash(phrase), lit(len(variants)))]
        return struct(variant.alias("sample"), lit(is_secret).alias("is_secret"))

    return phrases.select(
        inline(array(build_sample(identifiers, False), build_sample(keys, True)))
    )


def fit_secret_model(samples: DataFrame, smoothing: float = 0.02) -> SecretModel:
    """Fit both Markov chains on all samples (`sample`, `is_secret`), ignoring nulls and bigrams outside `ALPHABET`.

    Each row of the transition matrix is interpolated with a uniform distribution of weight `smoothing`. With no
    samples, every log ratio is 0.
    """
    sample = col("sample")
    bigrams = transform(
        _places(F.length(sample) - 1), lambda position: substring(sample, position, 2)
    )
    counts_df = (
        samples.select(col("is_secret").cast("boolean"), explode(bigrams).alias("pair"))
        .groupBy("is_secret", "pair")
        .count()
        .where(
            col("is_secret").isNotNull()
            & col("pair").rlike(rf"\A{_TOKEN_CHARACTER}{{2}}\z")
        )
    )
    counts = {
        (is_secret, bigram): count for is_secret, bigram, count in counts_df.collect()
    }

    def estimate_transition_probs(is_secret: bool) -> dict[str, float]:
        probs = {}
        for first in ALPHABET:
            row = {
                first + second: counts.get((is_secret, first + second), 0) + 0.5
                for second in ALPHABET
            }
            total = sum(row.values())
            probs |= {
                bigram: (1 - smoothing) * count / total + smoothing / len(row)
                for bigram, count in row.items()
            }
        return probs

    secret_probs = estimate_transition_probs(True)
    identifier_probs = estimate_transition_probs(False)
    return SecretModel(
        {
            bigram: math.log(secret_probs[bigram] / identifier_probs[bigram])
            for bigram in secret_probs
        }
    )


def log_likelihood_ratio(token: Column, model: SecretModel) -> Column:
    """Sum the log ratios of a token's character bigrams. Bigrams outside `ALPHABET` contribute 0."""
    log_ratios = (
        model.log_ratios.get(chr(first) + chr(second), 0.0)
        for first in range(_ASCII_SIZE)
        for second in range(_ASCII_SIZE)
    )
    # Spark constant-folds this expression, which is much faster to build than an array of individual literals.
    lookup = split(lit(",".join(f"{ratio:.4g}" for ratio in log_ratios)), ",").cast(
        "array<double>"
    )
    codes = transform(
        split(token, ""),
        lambda character: least(F.ascii(character), lit(_ASCII_SIZE - 1)),
    )

    def sum_log_ratios(codes: Column) -> Column:
        positions = _places(size(codes) - 1)
        return aggregate(
            positions,
            lit(0.0),
            lambda acc, i: acc + lookup[codes[i - 1] * _ASCII_SIZE + codes[i]],
        )

    return _evaluate_once(codes, sum_log_ratios)


def _cumulative_sum(values: Column) -> Column:
    """Return the cumulative sum of an array. Appending copies the array, so long arrays are summed in blocks."""

    def compute_prefix_sums(values: Column, initial: Column) -> Column:
        return aggregate(
            values,
            array(initial),
            lambda acc, value: array_append(acc, element_at(acc, -1) + value),
        )

    def accumulate_blocks(blocks: Column) -> Column:
        block_sums = transform(
            blocks,
            lambda block: aggregate(block, lit(0), lambda acc, value: acc + value),
        )
        return _evaluate_once(
            compute_prefix_sums(block_sums, lit(0)),
            lambda offsets: flatten(
                transform(
                    blocks,
                    lambda block, i: F.slice(
                        compute_prefix_sums(block, offsets[i]), 2, _CUMSUM_BLOCK_SIZE
                    ),
                )
            ),
        )

    def split_into_blocks(values: Column) -> Column:
        block_starts = sequence(
            lit(1), greatest(size(values), lit(1)), lit(_CUMSUM_BLOCK_SIZE)
        )
        return transform(
            block_starts, lambda start: F.slice(values, start, _CUMSUM_BLOCK_SIZE)
        )

    return _evaluate_once(_evaluate_once(values, split_into_blocks), accumulate_blocks)


def _find_match_spans(
    text: Column, pattern: str, rank: int, predicate: Callable[[Column], Column]
) -> Column:
    """Return the `start`, `rank` and `end` of the leftmost, non-overlapping matches that satisfy `predicate`.

    Spark does not return match offsets, so they are computed as a cumulative sum of match and gap lengths.
    """

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = _cumulative_sum(
            zip_with(gaps, matches, lambda gap, match: F.length(gap) + match["length"])
        )

        def build_span(match: Column, end: Column) -> Column:
            fields = (
                (end - match["length"]).alias("start"),
                lit(rank).alias("rank"),
                end.alias("end"),
            )
            return when(match["passes"], struct(*fields))

        spans = array_compact(zip_with(matches, ends, build_span))
        return when(exists(matches, lambda match: match["passes"]), spans).otherwise(
            array()
        )

    matches = transform(
        regexp_extract_all(text, lit(pattern), 0),
        lambda match: struct(
            F.length(match).alias("length"), predicate(match).alias("passes")
        ),
    )
    return _evaluate_once(matches, locate_matches)


def scan_secrets(
    docs: DataFrame,
    model: SecretModel,
    min_length: int = 16,
    min_ratio: float = 12.0,
    min_ratio_per_bigram: float = 0.5,
) -> DataFrame:
    """Add or replace the `secrets` column with detected spans, sorted by start, then kind. Requires no shuffle.

    Every valid match of `SECRET_PATTERNS` is reported. A token of at least `min_length` characters is reported as
    kind `random` if its log-likelihood ratio meets both thresholds, unless the previous span already covers it.
    The result depends only on the text, so duplicate rows get the same spans and ids may be null. Null and empty
    texts have no spans, and empty input returns an empty result.
    A very long text is scanned in full by a single JVM task.
    """

    def has_long_value(match: Column) -> Column:
        return (
            F.length(regexp_extract(match, SECRET_PATTERNS["assign"], 2))
            >= MIN_ASSIGNED_LENGTH
        )

    def looks_random(token: Column) -> Column:
        threshold = greatest(
            lit(min_ratio), min_ratio_per_bigram * (F.length(token) - 1)
        )
        return log_likelihood_ratio(token, model) >= threshold

    patterns = SECRET_PATTERNS | {MODEL_KIND: f"{_TOKEN_CHARACTER}{{{min_length},}}"}
    validators = {"assign": has_long_value, MODEL_KIND: looks_random}

    def detect_spans(text: Column) -> Column:
        span_arrays = (
            _find_match_spans(
                text, pattern, rank, validators.get(kind, lambda _: lit(True))
            )
            for rank, (kind, pattern) in enumerate(patterns.items())
        )
        return sort_array(concat(*span_arrays))

    def build_findings(spans: Column) -> Column:
        def should_report(span: Column, i: Column) -> Column:
            return (span["rank"] < len(SECRET_PATTERNS)) | (
                coalesce(get(spans, i - 1)["end"], lit(0)) < span["end"]
            )

        def format_span(span: Column) -> Column:
            kind = lit(list(patterns))[span["rank"]]
            by_rule = span["rank"] < len(SECRET_PATTERNS)
            fields = {
                "kind": kind,
                "start": span["start"],
                "end": span["end"],
                "by_rule": by_rule,
            }
            return struct(*(value.alias(name) for name, value in fields.items()))

        return transform(F.filter(spans, should_report), format_span)

    return docs.withColumn(
        "secrets",
        _evaluate_once(_evaluate_once(valid_utf8_text(), detect_spans), build_findings),
    )
