"""Summary columns for the spans detected by the scanners.

Each span has a `kind`, `start` and exclusive `end` offsets in code points, and a `by_rule` flag indicating
whether a rule or a model detected it.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, concat_ws, sha2, size, transform

SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, by_rule: boolean>>"


def _format_spans(spans: Column) -> Column:
    formatted = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(formatted, ",")


def summarize_spans(spans: Column, kinds: Sequence[str]) -> list[Column]:
    """Return per-kind counts and a digest of rule-based spans, then all spans as comma-separated `kind:start:end`."""
    rule_spans = F.filter(spans, lambda span: span["by_rule"])

    def count_kind(kind: str) -> Column:
        return (
            size(F.filter(rule_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return [
        *map(count_kind, kinds),
        sha2(_format_spans(rule_spans), 256).alias("base_sha256"),
        _format_spans(spans).alias("spans"),
    ]
