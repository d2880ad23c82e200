"""Tests that the documentation stays in sync with the registered queries."""

import re
from pathlib import Path

from bounceback.cli import QUERIES

ROOT = Path(__file__).parents[1]


def test_query_guide_matches_registered_queries():
    assert set(
        re.findall(
            r"^\| `(\w+)`", (ROOT / "docs" / "queries.md").read_text(), re.MULTILINE
        )
    ) == set(QUERIES)


def test_readme_mentions_all_registered_queries():
    assert set(QUERIES) <= set(re.findall(r"`(\w+)`", (ROOT / "README.md").read_text()))
