"""Synthetic documents and helpers for testing the corpus operators."""

import random
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from bounceback.storage.tables import create_literal_df

SYLLABLES = "ba be bo da di fa go ka ki la le lo ma mi na no pa ra re ri sa so ta te tu va".split()

# Names that the operators use for output or intermediate columns, plus two that need quoting.
CLASHING_COLUMNS = (
    "digest _digest _DIGEST_ keep_id _keep_id group_size kept _rank id _id checksum _checksum data fingerprint label "
    "first score spans _record lang_pred pii secrets leaks _leaks slot _slot shard _shard length offset _key _place "
    "item sequence_id toxic count a.b c`d"
).split()


def prose(seed: int, n_words: int = 80, syllables: list[str] = SYLLABLES) -> str:
    """Generate a text of random synthetic words that is distinct for each seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


LONG_TEXT = prose(-1, 60_000)

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, prose(4)),
    (4, prose(4)),
    (5, prose(5)),
    (5, prose(55)),
    (None, prose(6)),
    (None, prose(66)),
    (None, None),
    (0, prose(6)),
    (-(2**63), "naïve \U0001f600 語 \0 İ"),
    (2**63 - 1, LONG_TEXT),
]


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame from `(doc_id, text)` rows."""
    return create_literal_df(spark, rows, "doc_id bigint, text string").repartition(3)


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    """Add each column in `CLASHING_COLUMNS`, with its own name as a literal value."""
    return docs.withColumns({name: lit(name) for name in CLASHING_COLUMNS})


def to_row_counter(df: DataFrame, *columns: str) -> Counter:
    """Count occurrences of each distinct row over `columns`, or over all columns by default."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def assert_columns_untouched(result_df: DataFrame, *replaced_columns: str) -> None:
    """Assert that each clashing column appears exactly once and is unchanged unless listed in `replaced_columns`."""
    assert sorted(result_df.columns) == sorted(
        {"doc_id", "text", *CLASHING_COLUMNS, *replaced_columns}
    )
    for row in result_df.drop("text").collect():
        assert all(
            row[name] == name
            for name in CLASHING_COLUMNS
            if name not in replaced_columns
        )
