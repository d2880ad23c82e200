"""Extract the main text of web pages by removing each host's template and keeping the article content."""

from collections import defaultdict
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from bounceback.llm.corpus import unique_column_name
from bounceback.llm.markup import ARTICLE, FLOW, HEADLINE, MAIN, Node, parse_page
from bounceback.llm.templates import (
    FIXED,
    FRAME,
    LIST,
    infer_templates,
    page_host,
    page_html,
    map_cached_by_host,
)
from bounceback.operators.skew import join_skewed

# Maps each token to its template part type and its weight.
Template = Mapping[int, tuple[str, float]]

# A frame above this share of its parent's weight is treated as the sole article container. Titles boost the weight.
_DOMINANT_SHARE = 0.6
_TITLE_FACTOR = 3


def _ancestor_path(nodes: list[Node], index: int) -> list[int]:
    """Return the indices of a node and its ancestors, ending at the root."""
    path = [index]
    while path[-1]:
        path.append(nodes[path[-1]].parent)
    return path


def _find_article_frame(
    nodes: list[Node], candidates: list[int], title_path: list[int], template: Template
) -> int:
    """Return the index of the innermost frame that contains the article.

    Frame weights are averaged over the host's pages, so a short article next to a long sidebar is still found.
    """
    frames = {
        index
        for index in candidates
        if template.get(nodes[index].token, (None,))[0] == FRAME
    }
    children = defaultdict(list)
    title_nodes = set(title_path)
    for index in candidates[1:]:
        children[nodes[index].parent].append(index)

    def get_weight(index: int) -> float:
        node = nodes[index]
        factor = (
            _TITLE_FACTOR
            if index in frames and (index in title_nodes or node.kind >= MAIN)
            else 1
        )
        return factor * template.get(node.token, (None, node.prose))[1]

    frame = next(
        (
            index
            for index in title_path
            if index in frames and nodes[index].kind >= MAIN
        ),
        0,
    )
    while nodes[frame].kind != ARTICLE and (
        child_frames := [index for index in children[frame] if index in frames]
    ):
        slots = {
            nodes[index].token if nodes[index].token in template else -index: index
            for index in children[frame]
        }
        if get_weight(
            best := max(child_frames, key=get_weight)
        ) <= _DOMINANT_SHARE * sum(map(get_weight, slots.values())):
            break
        frame = best
    return frame


def extract_article_blocks(nodes: list[Node], template: Template) -> list[str]:
    """Return the non-boilerplate text blocks in the article frame.

    If the title precedes the frame, it is included along with the body text between the two.
    """
    is_candidate = [nodes[0].token in template]
    for node in nodes[1:]:
        is_boilerplate = node.is_furniture or template.get(node.token, (None,))[0] in (
            FIXED,
            LIST,
        )
        is_candidate.append(is_candidate[node.parent] and not is_boilerplate)
    candidates = [index for index, keep in enumerate(is_candidate) if keep]
    titles = [index for index in candidates if nodes[index].kind == HEADLINE]
    title_path = _ancestor_path(nodes, titles[0] if titles else 0)
    frame = _find_article_frame(nodes, candidates, title_path, template)

    selected = {frame}
    if titles and titles[0] < frame:
        ancestors = set(_ancestor_path(nodes, frame))
        intro_nodes = (
            index
            for index in candidates
            if titles[0] < index < frame and nodes[index].kind <= FLOW
        )
        selected |= {
            titles[0],
            *(index for index in intro_nodes if nodes[index].parent in ancestors),
        }
    for index in candidates:
        if nodes[index].parent in selected:
            selected.add(index)
    return [
        nodes[index].text
        for index in candidates
        if index in selected and nodes[index].text
    ]


def _index_by_token(template: list[dict]) -> Template:
    return {entry["token"]: (entry["part"], entry["weight"]) for entry in template}


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Add each page's main `text` from its `url` and full `html`, using `templates` (default: `infer_templates`).

    Removes static template text, link and record lists, slots outside the article frame, and elements marked as
    menus, ads or similar boilerplate. Character references are decoded, whitespace within a block is collapsed, and
    blocks are joined with single spaces. Pages are not shuffled if the templates are small enough to broadcast;
    otherwise, skewed hosts are split across partitions.

    The text is empty if the page is null or empty, or if its host is missing from the supplied `templates`. A page
    with no host, or the only page on its host, has its template inferred from that page alone. Returns one row per
    input row, so empty input gives empty output. Duplicate rows and pages keep their article, because shared content
    is not treated as template when it makes up nearly the whole page. Frames that tie on weight are all kept. An
    existing `text` column is replaced and all others are preserved. Even a very long page is parsed in full by a
    single Python worker, using about 500 bytes per tag.
    """
    templates = infer_templates(pages) if templates is None else templates

    @arrow_udf("string")
    def main_text_udf(
        hosts: pa.Array, htmls: pa.Array, host_templates: pa.Array
    ) -> pa.Array:
        rows = zip(
            htmls,
            map_cached_by_host(hosts, host_templates, _index_by_token),
            strict=True,
        )
        texts = [
            " ".join(extract_article_blocks(parse_page(page.as_py()), template))
            for page, template in rows
        ]
        return pa.array(texts, pa.string())

    host_col = unique_column_name(pages, "host")
    template_col = unique_column_name(pages, "template")
    lookup = templates.select(
        col("host").alias(host_col), col("template").alias(template_col)
    )
    joined = join_skewed(
        pages.withColumn(host_col, page_host()), lookup, [host_col], "left"
    )
    return joined.withColumn(
        "text", main_text_udf(host_col, page_html(), template_col)
    ).drop(host_col, template_col)
