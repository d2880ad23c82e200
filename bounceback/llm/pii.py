"""PII detection using validated regex rules, plus a BiLSTM-CRF tagger for values the rules miss.

The tagger is trained on labelled spans. When no labels are available, rule matches serve as weak labels. The
training data is augmented with format variants of each labelled value, so the tagger can detect a phone number
without its country code or an email address written with "[at]".
"""

import random
import re
import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, pmod, xxhash64

from bounceback.llm.arrays import Characters, changes, chunk_texts, expand_counts
from bounceback.llm.corpus import checkpoint_table, valid_utf8_text
from bounceback.llm.spans import SPANS_SCHEMA
from bounceback.llm.tagger import (
    TrainingConfig,
    Weights,
    encode_symbols,
    tag_texts,
    train,
)

# Regex for each PII kind. The optional domain and the lookbehind do not affect the results; they prevent the
# search from restarting inside a long run of letters or digits.
PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
    "ip": re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+"),
    "card": re.compile(r"[0-9](?:[\x20-]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
KINDS = tuple(PATTERNS)

# Alternative formats for data augmentation, as (pattern, replacement) pairs.
_FORMAT_VARIANTS = {
    "email": [
        ("@", "[at]"),
        ("@", " [at] "),
        ("@", "(at)"),
        (r"[0-9.]+@", "@"),
        (r"@[^.]+\.(?=.+\.)", "@"),
    ],
    "ip": [(r"\.", "[.]")],
    "card": [(r"([0-9]{4})(?=[0-9])", rf"\1{separator}") for separator in " -."],
    "phone": [
        (r"^\+[0-9]+ ", ""),
        (r"^\+[0-9]+ \(([0-9]+)\) ", r"\1-"),
        (r"[ ()-]+", "."),
        (r"[ ()-]+", " "),
    ],
}

# (prefix, suffix) pairs that wrap a value inserted at another position in its text.
_CONTEXT_DELIMITERS = [(" ", " ")] * 4 + [
    (" ", ". "),
    (" ", ", "),
    ("\n", "\n"),
    (" <", "> "),
    (' "', '" '),
    (": ", "\n"),
]

# Patterns a predicted span must contain, to filter out false positives such as plain words and short numbers.
_REQUIRED_PATTERNS = {
    "email": r"(@|\Wat\W)[^.]*\.",
    "ip": r"[0-9](\D+[0-9]+){3}",
    "card": r"([0-9]\D*){12}",
    "phone": r"([0-9]\D*){7}",
}

_DIGIT_PATTERN = re.compile("[0-9]")
_DIGIT_OR_SYMBOL_PATTERN = re.compile(r"[!-+\-/-@\[-`{-~]")
_TRAINING_WINDOW = 64
_CHUNK_BYTES = 2**20
_SPAN_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int32(), "end": pa.int32(), "by_rule": pa.bool_()}
)


class Span(NamedTuple):
    """A PII span, with offsets in code points."""

    kind: str
    start: int
    end: int
    by_rule: bool = True


def _is_valid_match(kind: str, match: re.Match) -> bool:
    if kind == "email":
        return match[1] is not None
    if kind == "ip":
        return all(
            len(octet) <= 3 and int(octet or 0) <= 255
            for octet in (p.lstrip("0") for p in match[0].split("."))
        )
    digits = _DIGIT_PATTERN.findall(match[0])
    if kind == "phone":
        return 10 <= len(digits) <= 15
    luhn_terms = (
        sum(divmod(int(digit) << i % 2, 10)) for i, digit in enumerate(reversed(digits))
    )
    return 14 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0


def _sort_spans(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda span: (span.start, KINDS.index(span.kind)))


def find_rule_spans(text: str) -> list[Span]:
    """Return each pattern's leftmost, non-overlapping matches that pass validation, sorted by start, then kind."""
    has_digits = any(digit in text for digit in "0123456789")
    kinds = [kind for kind in KINDS if ("@" in text if kind == "email" else has_digits)]
    matches = (
        (kind, match) for kind in kinds for match in PATTERNS[kind].finditer(text)
    )
    return _sort_spans(
        [
            Span(kind, *match.span())
            for kind, match in matches
            if _is_valid_match(kind, match)
        ]
    )


def _find_tagger_spans(
    weights: Weights, texts: pa.Array, rule_spans: list[list[Span]]
) -> Iterator[tuple[int, Span]]:
    """Yield (text index, span) for each predicted span that does not overlap a rule span."""
    characters = Characters.of(texts)
    tags = tag_texts(weights, encode_symbols(characters.codes), characters.offsets)
    tags[characters.offsets[1:] - 1] = 0
    covered = np.zeros(len(tags), bool)
    for text_offset, spans in zip(characters.offsets, rule_spans, strict=False):
        for span in spans:
            covered[text_offset + span.start : text_offset + span.end] = True
    run_starts = np.flatnonzero(changes(tags))
    for run in np.flatnonzero(tags[run_starts]):
        start, end = run_starts[run], run_starts[run + 1]
        kind = KINDS[tags[start] - 1]
        value = characters.codes[start:end].tobytes().decode("utf-32-le")
        if not covered[start:end].any() and re.search(_REQUIRED_PATTERNS[kind], value):
            text_index = np.searchsorted(characters.offsets, start, "right") - 1
            text_offset = characters.offsets[text_index]
            yield text_index, Span(
                kind, int(start - text_offset), int(end - text_offset), by_rule=False
            )


def find_pii(docs: DataFrame, tagger: Weights | None) -> DataFrame:
    """Add or replace the `pii` column with detected spans, sorted by start, then kind. Requires no shuffle.

    Includes all spans from `find_rule_spans` and, if a tagger is given, predicted spans that do not overlap them.
    The result depends only on the full text, so duplicate rows get the same spans and ids may be null. Null and
    empty texts have no spans, and empty input returns an empty result.
    A very long text is tagged in full, window by window, by a single Python worker.
    """

    @arrow_udf(SPANS_SCHEMA)
    def detect_spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in chunk_texts(batch, _CHUNK_BYTES):
                text_spans = [find_rule_spans(text) for text in texts.to_pylist()]
                if tagger is not None:
                    for text_index, span in list(
                        _find_tagger_spans(tagger, texts, text_spans)
                    ):
                        text_spans[text_index].append(span)
                yield pa.array(
                    [
                        [tuple(span) for span in _sort_spans(spans)]
                        for spans in text_spans
                    ],
                    pa.list_(_SPAN_TYPE),
                )

    return docs.withColumn("pii", detect_spans(valid_utf8_text()))


def _generate_non_pii_number(rng: random.Random) -> str:
    """Return a numeric negative example: a count, year, date, time, price or version."""
    formats = (
        "9",
        "99",
        "999",
        "9999",
        "99999",
        "9999-99-99",
        "99/99/9999",
        "99.99.9999",
        "99:99:99",
        "9999-9999",
    )
    return rng.choice(
        [
            *formats,
            "9,999,999",
            "999.99",
            "$9,999.99",
            "9.99.9",
            "v9.9.99",
            "9.99999",
            "(9999)",
            "99%",
        ]
    )


def _randomize_first_word(value: str, rng: random.Random) -> str:
    """Replace the first word, if any, with random letters so that the tagger does not memorize names."""
    return re.sub(
        "[A-Za-z]+",
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9))),
        value,
        count=1,
    )


def _extract_window(text: str, tags: np.ndarray, offset: int) -> tuple[bytes, bytes]:
    """Return the symbols and tags of a training window, padding out-of-bounds positions with newlines."""
    start = max(offset, 0)
    end = offset + _TRAINING_WINDOW
    padded = ("\n" * (start - offset) + text[start:end]).ljust(_TRAINING_WINDOW, "\n")
    symbols = encode_symbols(np.frombuffer(padded.encode("utf-32-le"), np.uint32))
    return symbols.tobytes(), (bytes(start - offset) + tags[start:end].tobytes()).ljust(
        _TRAINING_WINDOW, b"\0"
    )


def _generate_training_windows(
    text: str, spans: list[dict]
) -> Iterator[tuple[str, bytes, bytes]]:
    """Yield (group, symbols, tags) training windows for a text.

    Each span yields a window in its original context, relocated and reformatted copies, and numeric negative
    examples. Up to two background windows are also sampled from the text.
    """
    rng = random.Random(xxhash.xxh64_intdigest(text.encode()))
    spans = [
        Span(span["kind"], span["start"], span["end"])
        for span in spans
        if span and span["kind"] in KINDS and None not in (span["start"], span["end"])
        if 0 <= span["start"] < span["end"] <= len(text)
    ]
    tags = np.zeros(len(text), np.uint8)
    for span in spans:
        tags[span.start : span.end] = KINDS.index(span.kind) + 1

    def build_replacement_window(
        start: int, end: int, value: str, tag: int, delimiters: tuple[str, str]
    ) -> tuple[bytes, bytes]:
        before = slice(max(0, start - _TRAINING_WINDOW), start)
        after = slice(end, end + _TRAINING_WINDOW)
        new_tags = np.repeat(
            np.array([0, tag, 0], np.uint8),
            [len(delimiters[0]), len(value), len(delimiters[1])],
        )
        offset = len(text[before]) - rng.randrange(
            max(1, _TRAINING_WINDOW - len(new_tags))
        )
        rewritten = text[before] + value.join(delimiters) + text[after]
        return _extract_window(
            rewritten, np.concatenate([tags[before], new_tags, tags[after]]), offset
        )

    def build_insertion_window(value: str, tag: int) -> tuple[bytes, bytes]:
        position = rng.randrange(len(text))
        position = 0 if tags[position] else position
        return build_replacement_window(
            position, position, value, tag, rng.choice(_CONTEXT_DELIMITERS)
        )

    for span in spans:
        value, tag = text[span.start : span.end], KINDS.index(span.kind) + 1
        yield span.kind, *build_replacement_window(
            span.start, span.end, value, tag, ("", "")
        )
        for variant in _FORMAT_VARIANTS[span.kind]:
            yield span.kind, *build_insertion_window(
                _randomize_first_word(value, rng), tag
            )
            yield span.kind, *build_insertion_window(
                re.sub(*variant, _randomize_first_word(value, rng)), tag
            )
            yield "decoy", *build_insertion_window(_generate_non_pii_number(rng), 0)
    position = rng.randrange(len(text) + 1)
    yield "anywhere", *_extract_window(text, tags, position - _TRAINING_WINDOW // 2)
    if digit_or_symbol := _DIGIT_OR_SYMBOL_PATTERN.search(text, position):
        yield "unusual", *_extract_window(
            text, tags, digit_or_symbol.start() - rng.randrange(_TRAINING_WINDOW)
        )


def _generate_window_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        labelled = zip(batch["text"], batch["pii"], strict=True)
        rows = [
            row
            for text, spans in labelled
            for row in _generate_training_windows(text.as_py(), spans.as_py())
        ]
        if rows:
            yield pa.record_batch(
                list(map(list, zip(*rows, strict=True))),
                names=["group", "symbols", "tags"],
            )


def _sample_by_group(windows: DataFrame, limit: int) -> pa.Table:
    """Sample up to `limit` windows per group. Each task filters by hash to avoid collecting entire groups."""
    group_counts = broadcast(windows.groupBy("group").count())
    sampled = windows.join(group_counts, "group").withColumn(
        "lot", xxhash64("symbols", "tags")
    )
    sampled = sampled.where(pmod("lot", "count") < 2 * limit).toArrow()
    sampled = sampled.sort_by([("group", "ascending"), ("lot", "ascending")])
    _, ranks = expand_counts(
        np.unique(sampled["group"].to_numpy(), return_counts=True)[1]
    )
    return sampled.filter(ranks < limit)


def fit_tagger(
    labelled_docs: DataFrame,
    windows_per_group: int = 1_000,
    settings: TrainingConfig = TrainingConfig(),
) -> Weights | None:
    """Train the tagger on texts whose `pii` lists every span (`kind`, `start`, `end`), e.g. `find_pii(docs, None)`.

    Samples up to `windows_per_group` distinct windows by hash from each of seven groups: the four PII kinds and
    three types of background text. Rows with null `pii` are ignored, as are spans that are incomplete, out of
    bounds or of an unknown kind. Returns None if there are no spans to train on.
    """
    texts = labelled_docs.select(valid_utf8_text().alias("text"), "pii").where(
        col("pii").isNotNull()
    )
    windows = texts.mapInArrow(
        _generate_window_batches, "group string, symbols binary, tags binary"
    ).distinct()
    sampled = _sample_by_group(
        checkpoint_table(windows, "training-windows"), windows_per_group
    )
    symbols, tags = (
        np.frombuffer(b"".join(sampled[name].to_pylist()), np.uint8)
        .reshape(-1, _TRAINING_WINDOW)
        .T
        for name in ("symbols", "tags")
    )
    if not tags.any():
        return None
    # Weight by inverse group size so that all groups, including rare kinds, are sampled equally often.
    _, group_ids, group_sizes = np.unique(
        sampled["group"].to_numpy(), return_inverse=True, return_counts=True
    )
    return train(
        symbols,
        tags,
        1 / len(group_sizes) / group_sizes[group_ids],
        len(KINDS) + 1,
        settings,
    )
