"""Test template inference and main text extraction. All sites are synthetic, so each page's article is known."""

import html
import random
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from bounceback.llm.main_text import extract_main_text
from bounceback.llm.markup import HEADLINE, parse_page
from bounceback.llm.queries import page_texts
from bounceback.llm.templates import (
    infer_templates,
    find_equivalence_classes,
    outline_pages,
    update_templates,
)
from bounceback.storage.tables import create_literal_df
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    LONG_TEXT,
    to_row_counter,
    prose,
    with_clashing_columns,
)
from tests.support import get_physical_plan


def make_pages_df(spark, rows):
    return create_literal_df(
        spark, rows, "url string, html string, article string"
    ).repartition(3)


def assert_articles(spark, rows) -> None:
    actual = (
        extract_main_text(make_pages_df(spark, rows))
        .select("url", "text", "article")
        .collect()
    )
    assert len(actual) == len(rows)
    assert [row for row in actual if row.text != row.article] == []


def render_links(seed: int) -> str:
    return "".join(
        f'<li><a href="/{word}">{word}</a>' for word in prose(seed, 6).split()
    )


def article(seed: int) -> tuple[str, list[str]]:
    rng = random.Random(seed)
    lengths = [3] if seed % 10 == 0 else rng.choices(range(30, 90), k=rng.randint(2, 6))
    return prose(seed, 5), [
        prose(seed * 10 + offset, length)
        for offset, length in enumerate(lengths, 10**6)
    ]


def render_paragraphs(paragraphs: list[str]) -> str:
    return "".join(f"<p>{text}</p>" for text in paragraphs)


def unlabelled_page(seed: int) -> tuple[str, str, str]:
    """Build a page with no semantic tags or classes. Every tenth article is shorter than its boilerplate."""
    title, paragraphs = article(seed)
    comments = "".join(
        f"<div class=k><div class=l>{prose(seed + n, 1)}</div><p>{prose(-seed - n, 25)}<div>Reply</div></div>"
        for n in range(seed % 4)
    )
    page = (
        f"<html><title>{title}</title><body>{'<div class=z>We store small files.</div>' * (seed % 2)}"
        f"<div class=a><h1>The Daily Test</h1><ul>{render_links(seed)}</ul></div><div class=b>"
        f"<div class=c><h1>{title}</h1>{render_paragraphs([*paragraphs, 'Pass this story on.'])}<ul>{render_links(-seed)}</ul>{comments}"
        f"</div><div class=d><p>{prose(seed + 7, 20)}<p>{prose(-7, 300)}</div></div><div class=e>{prose(seed, 9)}</div>"
    )
    return f"https://unlabelled.example/{seed}", page, " ".join([title, *paragraphs])


def table_page(seed: int) -> tuple[str, str, str]:
    _, paragraphs = article(seed)
    cells = (
        f"<td>{render_links(seed)}<td>{'<br>'.join(paragraphs)}<td>{prose(-seed, 20)}"
    )
    return (
        f"http://TABLES.example:80/{seed}",
        f"<table><tr><td>{prose(seed, 4)}<tr>{cells}</table>",
        " ".join(paragraphs),
    )


def labelled_page(seed: int) -> tuple[str, str, str]:
    title, (lead, *paragraphs) = article(seed)
    page = (
        f'<body class="comments-open"><form><header><h1>Site {seed}</h1></header><div class="page has-sidebar">'
        f'<div id="cookieNotice">{prose(-seed, 30)}</div><article><header><h1><a href="/">{title}</a></h1></header>'
        f'<p>{lead}<button>Copy</button><div class="ad-slot">Buy</div><div hidden>Gone</div>{render_paragraphs(paragraphs)}'
        f"<footer>Filed away</footer></article><aside>{prose(seed, 400)}</aside>"
        f'<section id="comments"><article><p>{prose(seed + 1, 500)}</article></section></div></form>'
    )
    return f"https://alone-{seed}.example/", page, " ".join([title, lead, *paragraphs])


def make_simple_page(host: str, seed: int, *blocks: str) -> tuple[str, str, str]:
    page = f"<div class=c><h1>{blocks[0]}</h1>{render_paragraphs(blocks[1:])}</div>"
    return f"https://{host}/{seed}", page, " ".join(blocks)


@pytest.fixture(scope="module")
def sample_pages(larger_data_dir):
    def extract_expected_article(page: str) -> str:
        article_html = page[page.index("<article>") : page.index("</article>")].replace(
            "<b>", ""
        )
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())

    rows = pq.read_table(f"{larger_data_dir}/pages.parquet").to_pylist()
    return {
        row["page_id"]: (row["url"], row["html"], extract_expected_article(row["html"]))
        for row in rows
    }


def test_extracts_exact_article_from_sample_pages(spark, larger_data_dir, sample_pages):
    expected = Counter(
        (page_id, url, text, len(text))
        for page_id, (url, _, text) in sample_pages.items()
    )
    result_df = page_texts(spark, larger_data_dir)
    assert "Exchange hashpartitioning" not in get_physical_plan(result_df)
    assert to_row_counter(result_df) == expected


def test_templates_extract_sample_articles_without_semantic_tags(spark, sample_pages):
    def replace_semantic_tags(page: str) -> str:
        return re.sub(r'<(/?)(?:nav|article|footer|div class="ad")>', r"<\1div>", page)

    assert_articles(
        spark,
        [
            (url, replace_semantic_tags(page), text)
            for url, page, text in sample_pages.values()
        ],
    )


def test_extracts_articles_from_three_layouts_with_host_skew(spark, either_size):
    rows = [
        *map(unlabelled_page, range(1, 200)),
        *map(table_page, range(1, 30)),
        *map(labelled_page, range(1, 12)),
    ]
    assert_articles(spark, rows)


def test_template_removal_requires_other_pages_from_same_host(spark):
    (single_page,) = extract_main_text(
        make_pages_df(spark, [unlabelled_page(10)])
    ).collect()
    assert single_page.text != single_page.article
    templates = infer_templates(
        make_pages_df(spark, map(unlabelled_page, range(11, 40)))
    )
    result_df = extract_main_text(
        make_pages_df(spark, [unlabelled_page(10), table_page(1)]), templates
    )
    assert to_row_counter(result_df, "text") == Counter([(single_page.article,), ("",)])


def test_supports_multiple_layouts_per_host(spark):
    rows = [
        *map(unlabelled_page, range(1, 60)),
        *map(table_page, range(1, 20)),
        labelled_page(1),
    ]
    assert_articles(
        spark, [("https://one.example/", page, text) for _, page, text in rows]
    )


def test_equivalence_classes_group_frequent_tokens_by_occurrence_vector(spark):
    rows = [*map(unlabelled_page, range(1, 41))]
    pages = [parse_page(page) for _, page, _ in rows]
    counts, kinds = [Counter(node.token for node in nodes) for nodes in pages], {}
    for nodes in pages:
        kinds |= {node.token: node.kind for node in nodes}
    tokens_by_vector = defaultdict(set)
    for token, kind in kinds.items():
        if sum(token in count for count in counts) >= (4 if kind > HEADLINE else 5):
            tokens_by_vector[tuple(count[token] for count in counts)].add(token)
    expected = {
        frozenset(tokens)
        for tokens in tokens_by_vector.values()
        if max(map(kinds.get, tokens)) > HEADLINE
    }
    (host,) = find_equivalence_classes(
        outline_pages(make_pages_df(spark, rows)), min_share=0.1, min_pages=5
    ).collect()
    assert {
        frozenset(member.token for member in token_class.tokens)
        for token_class in host.classes
    } == expected
    assert len(expected) >= 5


def test_preserves_text_in_unordered_or_unnested_equivalence_classes(spark):
    def make_unordered_page(seed: int) -> tuple[str, str, str]:
        shared_lines = ["Time flies.", "Money talks."][:: 1 if seed % 2 else -1]
        return make_simple_page(
            "unordered.example", seed, prose(seed, 4), *shared_lines, prose(-seed)
        )

    def make_unnested_page(seed: int) -> tuple[str, str, str]:
        before, after = (
            ("<h2>Part one</h2>", "<h3>Part two</h3>") if seed % 2 else ("", "")
        )
        page = f"<div><p>{prose(seed)}</p>{before}<pre>{seed}</pre>{after}<h4>{-seed}</h4></div>"
        return (
            "https://unnested.example/",
            page,
            " ".join(re.sub("<[^>]*>", " ", page).split()),
        )

    assert_articles(
        spark,
        [
            *map(make_unordered_page, range(1, 21)),
            *map(make_unnested_page, range(1, 21)),
        ],
    )


def test_duplicates_and_common_lines_are_not_treated_as_template(spark):
    title, paragraphs = article(1)
    duplicates = [
        make_simple_page("copies.example", seed, title, *paragraphs)
        for seed in range(9)
    ]
    near_duplicates = [
        make_simple_page("near.example", seed, title, *paragraphs, prose(seed, 120))
        for seed in range(9)
    ]
    common = ["All rights reserved."]
    common_line_pages = [
        make_simple_page(
            "lines.example", n, prose(n, 4), prose(-n), *common * (n % 5 > 0)
        )
        for n in range(1, 30)
    ]
    assert_articles(spark, duplicates + near_duplicates + common_line_pages)


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<p>a&amp;lt;b &#233;&#x41;&nbsp;\n c&am", ["a&lt;b éA c&am"]),
        ("<P>un<B>broken</P>next<BR/>line", ["unbroken", "next", "line"]),
        ("<b><p>mis</b>nested</p>", ["misnested"]),
        (
            """<script>x="</p>"</script><style>p{}</style><!-- <p>no --><p title='a>b'>1 < 2 <3""",
            ["1 < 2 <3"],
        ),
        (
            "\ufeff<ul><li>one<li>two</ul></div></b>three<!-- never closed",
            ["one", "two", "three"],
        ),
        ("<p>shown <span class=ad>not <i>this</i></span>again<a href", ["shown again"]),
        (f"&#{'9' * 5000}; &#{'0' * 5000}66;", ["\ufffd B"]),
    ],
    ids=range(7),
)
def test_parses_malformed_html(page, blocks):
    assert [node.text for node in parse_page(page) if node.text] == blocks


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <li> <td> <tr> <div> </div> <b> </b> <a> </a> <br> </html> x".split()
        )
    )
)
def test_parser_preserves_text_for_any_tag_order(fragments):
    assert "".join(
        node.text for node in parse_page("".join(fragments))
    ) == "x" * fragments.count("x")


def test_edge_case_rows_and_empty_tables(spark, either_size):
    rows = [
        (None, None, ""),
        ("https://a.example/", None, ""),
        ("", "", ""),
        (None, "no markup at all", "no markup at all"),
        ("::not a url::", "<nav>Home</nav><footer>End</footer>", ""),
        *[(None, *labelled_page(1)[1:])] * 6,
        (
            "https://tie.example/",
            "<div class=a>left</div><div class=b>also</div>",
            "left also",
        ),
        (
            "https://long.example/",
            f"<article>{f'<p>{LONG_TEXT}' * 5}",
            " ".join([LONG_TEXT] * 5),
        ),
        ("https://deep.example/", "<div><b>" * 20_000 + "語 \0", "語 \0"),
    ]
    pages = with_clashing_columns(make_pages_df(spark, rows))
    extra_cols = {
        name: lit(name)
        for name in ("text", "host", "_host", "template", "_template", "_salt", "nodes")
    }
    result_df = extract_main_text(pages.withColumns(extra_cols))
    assert to_row_counter(result_df, "url", "text") == Counter(
        (url, text) for url, _, text in rows
    )
    assert result_df.columns == [*pages.columns, *extra_cols]
    passthrough_cols = [*CLASHING_COLUMNS, *list(extra_cols)[1:]]
    assert all(
        row[name] == name
        for row in result_df.drop("html", "article", "text").collect()
        for name in passthrough_cols
    )
    assert extract_main_text(make_pages_df(spark, [])).isEmpty()


def test_incremental_crawl_updates_templates_only_for_new_and_redesigned_hosts(
    spark, as_if_large
):
    before_redesign = [
        make_simple_page("tables.example", seed, prose(seed, 4), prose(-seed))
        for seed in range(1, 7)
    ]
    absent_page = make_simple_page("absent.example", 1, "Title", prose(1))
    templates = infer_templates(
        make_pages_df(
            spark, [*map(unlabelled_page, range(11, 40)), *before_redesign, absent_page]
        )
    )
    # Extracting the first page's article requires the template inferred from the earlier crawl of its host.
    new_crawl = [
        unlabelled_page(10),
        *map(table_page, range(1, 30)),
        labelled_page(1),
        (None, None, ""),
    ]
    updated_templates = update_templates(templates, make_pages_df(spark, new_crawl))
    assert (
        set(to_row_counter(updated_templates, "host").values()) == {1}
        and updated_templates.count() == 5
    )
    result_df = extract_main_text(
        make_pages_df(spark, [*new_crawl, absent_page]), updated_templates
    )
    assert to_row_counter(result_df, "text") == Counter(
        (text,) for _, _, text in [*new_crawl, absent_page]
    )
    assert sorted(
        update_templates(templates, make_pages_df(spark, [])).collect()
    ) == sorted(templates.collect())
