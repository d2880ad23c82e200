"""Infer each host's page template from equivalence classes (Arasu and Garcia-Molina, SIGMOD 2003).

Tokens generated by the same part of a template occur equally often on every page, so they share an occurrence vector.
The frequent classes of such tokens that are consistently ordered and properly nested form the template, and the gaps
between their tokens are its slots. Occurrence vectors are never materialised. Spark sums a random projection of each
one with map-side aggregation, so a host may have any number of pages.
"""

from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_remove,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode_outer,
    inline,
    lit,
    lower,
    make_valid_utf8,
    map_from_entries,
    posexplode,
    regexp_extract,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from bounceback.llm.arrays import list_array, struct_array
from bounceback.llm.corpus import checkpoint_table
from bounceback.llm.markup import BOX, HEADLINE, MAIN, parse_page
from bounceback.operators.skew import join_skewed

Value = TypeVar("Value")

# Token roles in a template: boilerplate text, a list of links or records, a slot for body text, or a slot that
# occurs once per page and so may wrap the whole article.
FIXED = "fixed"
LIST = "list"
SLOT = "slot"
FRAME = "frame"

_OUTLINE_FIELDS = (
    "token",
    "parent",
    "kind",
    "depth",
    "is_first",
    "prose",
    "linked",
    "blocks",
)
_TEMPLATE_SCHEMA = "array<struct<token:long, part:string, weight:double>>"

# Maximum fraction of its pages on which a valid class may violate ordering or nesting.
_MAX_VIOLATION_RATE = 0.1
# Fraction of shared prose above which pages are near-duplicates. The lower threshold applies if all titles match.
_NEARLY_ALL, _WITH_SAME_TITLES = 0.8, 0.25


def page_html() -> Column:
    """Return the `html` column with nulls coalesced to empty strings and invalid UTF-8 bytes replaced."""
    return make_valid_utf8(coalesce(col("html"), lit("")))


def page_host() -> Column:
    """Extract the lower-case host from `url`, falling back to an HTML hash that only exact duplicates share."""
    host = lower(
        regexp_extract("url", r"^\s*(?:[\w+.-]*:?//)?(?:[^/?#@]*@)?([^/?#:\s]*)", 1)
    )
    return when(host != "", make_valid_utf8(host)).otherwise(
        concat(lit("/"), xxhash64("html"))
    )


def map_cached_by_host(
    hosts: pa.Array, values: pa.Array, transform: Callable[[list], Value]
) -> Iterator[Value]:
    """Apply an expensive `transform` to each row's value, caching per host. Values must be equal within a host."""
    cache = {}
    for row, host in enumerate(hosts.to_pylist()):
        if host not in cache:
            cache[host] = transform(values[row].as_py() or [])
        yield cache[host]


def _build_outline(html: str) -> np.ndarray:
    nodes, rows, seen = parse_page(html), [], set()
    for node in nodes:
        structural_fields = (
            node.token,
            nodes[node.parent].token,
            node.kind,
            node.depth,
            node.token not in seen,
        )
        rows.append((*structural_fields, node.prose, node.linked, node.blocks))
        seen.add(node.token)
    return np.array(rows, np.int64)


def outline_pages(pages: DataFrame) -> DataFrame:
    """Return each page's `host`, its hash as `page`, and its parsed token `nodes` without their text."""

    @arrow_udf(
        f"array<struct<{', '.join(f'{name}:long' for name in _OUTLINE_FIELDS)}>>"
    )
    def build_outlines(htmls: pa.Array) -> pa.Array:
        nodes = [_build_outline(html.as_py()) for html in htmls]
        fields = struct_array(
            **dict(zip(_OUTLINE_FIELDS, np.concatenate(nodes).T, strict=True))
        )
        return list_array(np.array([*map(len, nodes)]), fields)

    page_hash = xxhash64("url", "html")
    return pages.select(
        page_host().alias("host"),
        page_hash.alias("page"),
        build_outlines(page_html()).alias("nodes"),
    )


def find_equivalence_classes(
    outlines: DataFrame, min_share: float, min_pages: int
) -> DataFrame:
    """Return each host's frequent `classes` by descending frequency, with `tokens` sorted by mean first position.

    The number of frequent tokens per host is bounded by `1 / min_share` times its mean number of tokens per page.
    """
    is_first = col("is_first")
    signature_aggs = {
        "n_pages": F.sum(is_first),
        "n": count("*"),
        "high": F.sum(shiftright("page", 32)),
        "low": F.sum(shiftright(shiftleft("page", 32), 32)),
        "page_prose": F.sum(is_first * col("page_prose")),
        "page_titles": F.sum(is_first * col("page_titles")),
    }
    page_stats = {
        "page_prose": col("nodes")[0]["prose"],
        "page_titles": size("nodes") - size(array_remove("nodes.kind", HEADLINE)),
    }
    token_aggs = {"place": F.sum(is_first * col("pos"))} | {
        name: F.sum(name) for name in ("prose", "linked", "blocks")
    }
    key_columns = ["token", "parent", "kind", "depth"]
    tokens = (
        outlines.withColumns(page_stats)
        .select("host", "page", *page_stats, posexplode("nodes"))
        .select("host", "page", *page_stats, "pos", "col.*")
        .groupBy("host", *key_columns)
        .agg(
            *(expr.alias(name) for name, expr in (signature_aggs | token_aggs).items())
        )
        .where((col("kind") > HEADLINE) | (col("n_pages") >= min_pages))
    )
    tokens = checkpoint_table(tokens, "page-tokens")
    host_page_counts = tokens.where(col("depth") == 0).select(
        "host", col("n_pages").alias("host_pages")
    )
    classes = (
        join_skewed(tokens, host_page_counts, ["host"])
        .where(col("n_pages") >= min_share * col("host_pages"))
        .repartition("host")
        .groupBy("host", *signature_aggs)
        .agg(
            sort_array(collect_list(struct(*token_aggs, *key_columns))).alias("tokens")
        )
        .where(array_max("tokens.kind") > HEADLINE)
    )
    ranked = sort_array(
        collect_list(struct("n_pages", -col("n"), "n", *page_stats, "tokens")),
        asc=False,
    )
    return classes.groupBy("host").agg(ranked.alias("classes"))


def _places(classes: list[list[int]]) -> dict[int, tuple[int, int, int]]:
    """Map each token to (class index, rank in class, next expected rank), skipping single-token classes."""
    return {
        token: (class_index, rank, (rank + 1) % len(tokens))
        for class_index, tokens in enumerate(classes)
        for rank, token in enumerate(tokens)
        if len(tokens) > 1
    }


def _find_violating_classes(
    tokens: Sequence[int], places: Mapping[int, tuple[int, int, int]]
) -> list[int]:
    """Return the classes that are out of order on a page, or that overlap a more frequent class without nesting."""
    violating, open_classes = set(), {}
    for class_index, rank, next_rank in filter(None, map(places.get, tokens)):
        if rank != open_classes.get(class_index, 0):
            violating.add(class_index)
        elif rank and (innermost := next(reversed(open_classes))) != class_index:
            violating.add(max(class_index, innermost))
        open_classes[class_index] = next_rank
        if not next_rank:
            del open_classes[class_index]
    return list(violating)


def count_violations(outlines: DataFrame, classes: DataFrame) -> DataFrame:
    """Count the pages on which each class violates ordering or nesting.

    Returns one row per host with violations, where `faults` maps class index to page count.
    """

    @arrow_udf("array<int>")
    def find_violations(
        hosts: pa.Array, pages: pa.Array, token_orders: pa.Array
    ) -> pa.Array:
        tokens = (page.values.to_numpy().tolist() for page in pages)
        return pa.array(
            map(
                _find_violating_classes,
                tokens,
                map_cached_by_host(hosts, token_orders, _places),
            ),
            pa.list_(pa.int32()),
        )

    token_orders = classes.select(
        "host",
        F.transform("classes", lambda eq_class: eq_class["tokens"]["token"]).alias(
            "orders"
        ),
    )
    return (
        join_skewed(
            outlines.select("host", "page", "nodes.token"), token_orders, ["host"]
        )
        .select(
            "host",
            explode_outer(find_violations("host", "token", "orders")).alias("number"),
        )
        .groupBy("host", "number")
        .count()
        .dropna()
        .groupBy("host")
        .agg(map_from_entries(collect_list(struct("number", "count"))).alias("faults"))
    )


def _extract_boilerplate(eq_class: dict) -> Iterator[tuple[int, str]]:
    """Yield (token, role) pairs for the boilerplate text of a valid class.

    A class that repeats within a page with that text is also marked as a list of records, such as comments.
    """
    tokens = eq_class["tokens"]
    page_prose = eq_class["page_prose"]
    text_tokens = [token for token in tokens if token["kind"] <= HEADLINE]
    shared_titles = eq_class["n"] * sum(
        text["kind"] == HEADLINE for text in text_tokens
    )
    duplicate_threshold = (
        _WITH_SAME_TITLES
        if 0 < shared_titles == eq_class["page_titles"]
        else _NEARLY_ALL
    )
    if sum(text["prose"] for text in text_tokens) > duplicate_threshold * page_prose:
        return
    if eq_class["n"] > eq_class["n_pages"] and any(
        text["blocks"] for text in text_tokens
    ):
        if max(token["prose"] for token in tokens) <= _NEARLY_ALL * page_prose:
            yield from ((token["token"], LIST) for token in tokens)
    yield from ((text["token"], FIXED) for text in text_tokens)


def _classify_element(
    token: dict, n_occurrences: int, n_pages: int, is_linked: bool
) -> str:
    """Classify an element as LIST, FRAME or SLOT.

    A single linked paragraph is not a list, and an anonymous container used as a paragraph is not a frame.
    """
    kind = token["kind"]
    has_multiple_blocks = token["blocks"] > n_occurrences
    if (
        is_linked
        and token["depth"]
        and kind < MAIN
        and (has_multiple_blocks or kind >= BOX)
    ):
        return LIST
    return (
        FRAME
        if n_occurrences == n_pages
        and (kind > BOX or (kind == BOX and has_multiple_blocks))
        else SLOT
    )


def _build_host_template(
    classes: list[dict], violation_counts: Mapping[int, int]
) -> list[dict]:
    """Build one host's template. A token's `weight` is the mean amount of prose in its slots per page containing it.

    The elements of an invalid class are treated as individually valid, and its text tokens as page content.
    """
    roles, members = {}, []
    for class_index, eq_class in enumerate(classes):
        members += [
            (token, eq_class["n_pages"], eq_class["n"]) for token in eq_class["tokens"]
        ]
        if (
            violation_counts.get(class_index, 0)
            <= _MAX_VIOLATION_RATE * eq_class["n_pages"]
        ):
            roles.update(_extract_boilerplate(eq_class))
    template = []
    removed_prose = Counter()
    removed_links = Counter()
    for token, n_pages, n_occurrences in sorted(
        members, key=lambda member: -member[0]["depth"]
    ):
        key = token["token"]
        role = roles.get(token["token"])
        prose = token["prose"] - removed_prose[key]
        linked = token["linked"] - removed_links[key]
        if role is None and token["kind"] > HEADLINE:
            role = _classify_element(
                token, n_occurrences, n_pages, is_linked=linked > prose
            )
        if role in (FIXED, LIST):
            prose = linked = 0
        removed_prose[token["parent"]] += token["prose"] - prose
        removed_links[token["parent"]] += token["linked"] - linked
        if role:
            template.append({"token": key, "part": role, "weight": prose / n_pages})
    return template


def _build_templates(
    outlines: DataFrame, min_share: float, min_pages: int
) -> DataFrame:
    @arrow_udf(_TEMPLATE_SCHEMA)
    def build_template(classes: pa.Array, violation_counts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _build_host_template(host_classes.as_py(), dict(counts.as_py() or ()))
                for host_classes, counts in zip(classes, violation_counts)
            ]
        )

    classes = checkpoint_table(
        find_equivalence_classes(outlines, min_share, min_pages), "page-classes"
    )
    classes_with_violations = classes.join(
        count_violations(outlines, classes), "host", "left"
    )
    return classes_with_violations.select(
        "host", build_template("classes", "faults").alias("template")
    )


def infer_templates(
    pages: DataFrame, min_share: float = 0.1, min_pages: int = 5
) -> DataFrame:
    """Infer a `template` for each `host` from all of its pages and return a checkpointed table.

    A class must occur on at least `min_share` of the host's pages and contain an element, which excludes lines that
    many articles happen to share. A text token must also occur on at least `min_pages` pages, so templates of smaller
    hosts contain only elements.
    """
    outlines = checkpoint_table(outline_pages(pages), "page-outlines")
    return checkpoint_table(
        _build_templates(outlines, min_share, min_pages), "page-templates"
    )


def _find_low_coverage_hosts(
    outlines: DataFrame, templates: DataFrame, min_coverage: float
) -> DataFrame:
    """Return hosts that have no template, or whose template's elements cover under `min_coverage` of their prose."""
    direct_prose = when(col("kind") <= HEADLINE, col("prose")).otherwise(0)
    covered_prose = F.sum(when(col("part").isNotNull(), col("prose")))
    return (
        outlines.select("host", inline("nodes"))
        .groupBy("host", col("parent").alias("token"))
        .agg(F.sum(direct_prose).alias("prose"))
        .join(templates.select("host", inline("template")), ["host", "token"], "left")
        .groupBy("host")
        .agg((covered_prose >= min_coverage * F.sum("prose")).alias("fits"))
        .where(~col("fits").eqNullSafe(True))
        .select("host")
    )


def update_templates(
    templates: DataFrame,
    pages: DataFrame,
    min_coverage: float = 0.5,
    min_share: float = 0.1,
    min_pages: int = 5,
) -> DataFrame:
    """Incrementally update existing `templates` with the `pages` of a new crawl and return a checkpointed table.

    A few new pages are less informative than a host's earlier crawl, so its template is retained as long as its
    elements cover at least `min_coverage` of the new prose. Templates for new or redesigned hosts are inferred from
    `pages`, as in `infer_templates`. Hosts without new pages are unchanged, so an empty crawl is a no-op.
    """
    outlines = checkpoint_table(outline_pages(pages), "page-outlines")
    stale_hosts = checkpoint_table(
        _find_low_coverage_hosts(outlines, templates, min_coverage), "stale-hosts"
    )
    new_templates = _build_templates(
        join_skewed(outlines, stale_hosts, ["host"], "left_semi"), min_share, min_pages
    )
    unchanged_templates = templates.select("host", "template").join(
        stale_hosts, "host", "left_anti"
    )
    return checkpoint_table(unchanged_templates.union(new_templates), "page-templates")
