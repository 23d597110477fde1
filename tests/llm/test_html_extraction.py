"""Tests for HTML main text extraction. All pages are synthetic, and some are deliberately malformed."""

import pytest

from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    LARGE_SCALE_CONF,
    LONG_TEXT,
    generate_text,
    with_conflicting_columns,
)
from wardflow.llm import html_extraction
from wardflow.llm.html_extraction import extract_main_text
from wardflow.llm.web.dom import parse
from wardflow.llm.web.wrapper import Slot, extract_articles, count_matching_nodes
from wardflow.session import settings_applied

PAGE_SCHEMA = "page_id long, url string, html string"


def make_paragraphs(seed):
    return [
        generate_text(seed, 4),
        *(generate_text(100 * seed + n, 40) for n in range(2 + seed % 3)),
    ]


def anonymous_page(seed):
    """Build a page with no semantic hints, so its article can only be found by comparing pages of the same site."""
    title, *body = make_paragraphs(seed)
    menu = "".join(
        f'<li><a href="/{n}">{generate_text(seed + n, 2)}</a>' for n in range(5)
    )
    optional_section = f"<section>{generate_text(seed + 7, 3)}</section>" * (seed % 2)
    return f"""<div><ul>{menu}</ul></div>{optional_section}<div><div>{generate_text(7001, 300)}</div></div>
        <div><h1>{title}</h1><p>{"<p>".join(body)}<p>Thanks for reading!</div>
        <div>{generate_text(seed + 9000, 6)}</div><table><tr><td>{generate_text(7002, 200)}</table>"""


def test_infers_template_from_pages_alone():
    assert extract_articles(list(map(anonymous_page, range(1, 9)))) == [
        " ".join(make_paragraphs(seed)) for seed in range(1, 9)
    ]
    assert generate_text(7001, 300) in extract_articles([anonymous_page(1)])[0]


def test_template_slot_distinguishes_article_from_varying_sibling_divs():
    def make_article(seed):
        """Build the article's paragraphs. On page 1 the advert is longer, so only other pages identify the slot."""
        return make_paragraphs(seed)[: 1 if seed == 1 else None]

    def make_page(seed):
        title, *body = make_article(seed)
        advert = f"<div>{generate_text(seed + 50, 12)}</div>" * (seed % 3 > 0)
        footer = f"<div>{generate_text(seed + 70, 9)}</div>"
        return f"{advert}<div><h1>{title}</h1><p>{'<p>'.join(body)}</div>{footer}"

    assert extract_articles(list(map(make_page, range(1, 9)))) == [
        " ".join(make_article(seed)) for seed in range(1, 9)
    ]


def test_removes_varying_boilerplate_even_if_longer_than_article():
    def make_page(seed):
        noise = generate_text(seed + 50, 400)
        return f"""<body class="has-sidebar"><header>{noise}</header><p id=cookie-notice>{noise}<main><article>
            <header><h1>{generate_text(seed, 3)}</h1></header><p>{generate_text(seed, 30)}<div class="ad slot">{noise}</div>
            <p>end {seed}<form>{noise}</form></article>
            <div id="comments"><article>{noise}</article></div></main><aside>{noise}</aside><footer>{noise}"""

    for num_pages in (1, 5):
        expected = [
            f"{generate_text(n, 3)} {generate_text(n, 30)} end {n}"
            for n in range(num_pages)
        ]
        assert extract_articles(list(map(make_page, range(num_pages)))) == expected


def test_duplicate_articles_are_not_treated_as_boilerplate():
    pages = [
        f"<nav>{n}</nav><article><p>{generate_text(1)}<p>version {n}</article>"
        for n in range(6)
    ]
    assert extract_articles(pages) == [
        f"{generate_text(1)} version {n}" for n in range(6)
    ]


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p>a &amp;lt; b&#233; &copy;\n\t c<br>d<b>e</b></p><p> f ",
            "a &lt; bé © c de f",
        ),
        (
            '<title>t</title><SCRIPT>x="</p>"</script><style>p{}</style><!-- <p>c --><p title="a>b">1 < 2',
            "1 < 2",
        ),
        ("</div></p>stray<div><svg/>open<a href=", "stray open"),
        (
            "<form><main><p>a whole page in a form</main></form>",
            "a whole page in a form",
        ),
        ("<nav>only</nav><footer>furniture</footer>", ""),
        ("text" + "<a " * 100_000, "text"),
    ],
    ids=range(6),
)
def test_handles_edge_case_and_malformed_html(html, text):
    assert extract_articles([html]) == [text]


def test_preserves_text_order_in_deep_and_wide_dom_trees():
    deep_html = "".join(f"<div>{n}" for n in range(3000)) + "".join(
        f"</div>{n}" for n in range(3000, 6000)
    )
    wide_html = "".join(f"<div class={'abc'[n % 3]}>{n}</div>" for n in range(6000))
    pages = [
        f"<article>{body}</article>" for body in (deep_html, wide_html, f"{wide_html} ")
    ]
    assert extract_articles(pages) == [" ".join(map(str, range(6000)))] * 3


def test_tree_matching_respects_depth_and_sibling_order():
    root = Slot(("html",))
    root.children = [Slot(("nav",)), Slot(("div",)), Slot(("ul",))]
    root.children[1].children = [Slot(("ol",))]
    assert (
        count_matching_nodes(
            root, parse("<div><ol></ol></div><nav></nav><section><ul></ul></section>")
        )
        == 3
    )


@pytest.mark.parametrize("settings", [{}, LARGE_SCALE_CONF], ids=["small", "huge"])
def test_groups_pages_by_host_and_splits_large_hosts(spark, settings):
    rows = [
        (n, f"https://{'WWW.' * (n % 2)}big.example:80/{n}", anonymous_page(n))
        for n in range(1, 200)
    ]
    rows.append(
        (
            0,
            "http://small.example/",
            "<div></div><div></div><div>Thanks for reading!</div>",
        )
    )
    texts = [
        "Thanks for reading!",
        *(" ".join(make_paragraphs(n)) for n in range(1, 200)),
    ]
    with settings_applied(spark, settings):
        extracted_df = extract_main_text(spark.createDataFrame(rows, PAGE_SCHEMA))
        assert_rows_equal(
            extracted_df,
            (
                (page_id, url, texts[page_id], len(texts[page_id]))
                for page_id, url, _ in rows
            ),
        )


def test_duplicate_rows_do_not_exceed_page_batch_limit(spark, monkeypatch):
    original_extract = html_extraction._extract

    def extract_with_size_check(page_batch):
        if len(page_batch) > html_extraction.COHORT_PAGES:
            raise ValueError(f"A cohort of {len(page_batch)} pages")
        return original_extract(page_batch)

    monkeypatch.setattr(html_extraction, "_extract", extract_with_size_check)
    page_ids = [*range(1, 9), *[3] * 200]
    rows = [
        *(
            (page_id, f"//a.example/{page_id}", anonymous_page(page_id))
            for page_id in page_ids
        ),
        *[(None, None, None)] * 200,
    ]
    extracted_df = extract_main_text(
        spark.createDataFrame([*rows, (None, None, "other")], PAGE_SCHEMA).coalesce(2)
    )
    expected = [
        *((page_id, " ".join(make_paragraphs(page_id))) for page_id in page_ids),
        *[(None, "")] * 200,
        (None, "other"),
    ]
    assert_rows_equal(extracted_df.select("page_id", "text"), expected)


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        (1, None, None),
        (2, "::", ""),
        (None, "a", "😀"),
        (4, "b", LONG_TEXT),
        *[(5, "c", "same")] * 4,
    ]
    extracted_df = extract_main_text(
        with_conflicting_columns(spark.createDataFrame(rows, PAGE_SCHEMA))
    )
    assert_rows_equal(
        extracted_df,
        ((page_id, url, html or "", len(html or "")) for page_id, url, html in rows),
    )
    assert extract_main_text(spark.createDataFrame([], PAGE_SCHEMA)).count() == 0
