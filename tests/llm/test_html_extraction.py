"""Tests for HTML parsing, wrapper induction and main text extraction on synthetic pages."""

import re
from html import escape, unescape
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetwarden.llm.html_extraction import (
    _Extractor,
    extract_main_text,
    infer_wrappers,
    wrapper_to_regex,
)
from fleetwarden.llm.markup import parse
from fleetwarden.llm.queries import main_texts
from fleetwarden.llm.tables import read_table
from fleetwarden.llm.wrappers import generalize, loads, build_wrapper
from tests.llm.support import pages, prose
from tests.support import collect_sorted_rows

TEMPLATES = {
    "semantic": """<header><h1>The Site</h1><nav>{links}</nav></header><div id="cookies">{x}</div>
        <main><article><header><h1>{title}</h1></header>{body}<div class="ad">{x}</div>
        <form><label>{x}</label></form><div>Thank you for reading</div></article>
        <section id="comments"><article><p>{long}</article></section></main><aside>{x}</aside>""",
    "classes": """<div class="page has-sidebar"><div class="c1">{links}</div><h1>{title}</h1>
        <div class="c2"><div class="text">{body}<div class="c3">{links}</div></div></div>
        <div class="c4"><p>{x}</div><div class="commentList"><p>{long}</div></div>""",
    "unmarked": """<div class="k1">{links}</div><div class="k2"><div class="k3"><h1>{title}</h1>
        {body}</div><div class="k4"><h3>Replies</h3><div class="k5"><b>{x}</b><p>{x}</div>
        <div class="k5"><p>{long}</div></div></div><div class="k6">{x}</div>""",
    "bare": """<div>Welcome to the site</div>{sometimes}<div>{links}</div><div><h1>{title}</h1>
        {body}</div><div><p>{x}</p></div><div>All rights reserved</div>""",
    "table": """<form id="all"><table><tr><td>The Site<tr><td>{links}<td><h1>{title}</h1>{body}
        <td>{x}<tr><td>Imprint and a long legal notice that is on all pages</table></form>""",
}


def extract_block_texts(html):
    return [
        block.text
        for block in sorted(
            b for p in build_wrapper(parse(html)).walk() for b in p.blocks
        )
    ]


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<P>a <b>b</b>c\n\t d<br>e<p>f", ["a bc d", "e", "f"]),
        ("&lt;p&gt; &amp;amp; &#233;&#x1F600;&nbsp;1 < 2", ["<p> &amp; é😀 1 < 2"]),
        (
            '<script>"</p>"</script><style>p{}</style><!-- <p>x --><a title="a>b">c</a>',
            ["c"],
        ),
        (
            "<title>t</title></div>a<button>go</button><span hidden>x<span></span>y</span>b",
            ["ab"],
        ),
        ("a<svg/>b<!-- never closed", ["ab"]),
        ("<div>" * 5000 + "deep" + "</div>" * 5000 + "after", ["deep", "after"]),
        ("a&#" + "9" * 5000 + ";<a " + '="' * 50_001, ["a\ufffd"]),
    ],
    ids=range(7),
)
def test_parses_html_into_text_blocks(html, blocks):
    assert extract_block_texts(html) == blocks


def learn_wrapper(htmls):
    wrapper, *samples = (build_wrapper(parse(html)) for html in htmls)
    for sample in samples:
        generalize(wrapper, sample)
    return loads(wrapper.dumps())


def infer_expression(*htmls):
    return learn_wrapper(htmls).expression()


def test_mismatches_generalize_to_slots_optionals_and_repeats():
    assert infer_expression(
        "<h2>Books</h2><p>A", "<h2>Books</h2><pre>New</pre><p>B"
    ) == ("<body><h2>#constant</>(<pre>#constant</>)?<p>#slot</></>")
    assert (
        infer_expression("<div>A</div>", "<div>B</div><div>C</div>")
        == "<body>(<div>#slot</>)+</>"
    )
    assert infer_expression(
        "<div>Top</div><div>A</div>", "<div>Top</div><div>B</div>"
    ) == ("<body><div>#constant</><div>#slot</></>")


@settings(deadline=None, derandomize=True, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(["div", "pre", "h2", "ul"]), max_size=8), min_size=1
    )
)
def test_wrapper_matches_all_training_pages(layouts):
    expression = infer_expression(
        *("".join(f"<{tag}></{tag}>" for tag in tags) for tags in layouts)
    )
    assert "|" not in expression
    for tags in layouts:
        assert re.fullmatch(
            expression, f"<body>{''.join(f'<{tag}></>' for tag in tags)}</>"
        )


def generate_page(rng, template, n_paragraphs):
    title = prose(rng, 5)
    body = [f"{prose(rng, 40)} <&>" for _ in range(n_paragraphs)]
    html = TEMPLATES[template].format(
        title=title,
        body="".join(f"<p>{escape(text)}" + rng.choice(["", "</p>"]) for text in body),
        links="".join(
            f'<li><a href="/">{prose(rng, 3)}</a>' for _ in range(rng.randint(2, 6))
        ),
        x=prose(rng, 12),
        long=prose(rng, 500),
        sometimes=rng.choice(["", "<div><pre>Closed for repairs</pre></div>"]),
    )
    return html, "\n".join([title, *body])


@pytest.fixture(scope="module")
def crawl():
    rng = Random(1)
    hosts = [(name, name) for name in TEMPLATES] + [
        ("both", "semantic"),
        ("both", "table"),
    ]
    rows = [
        (host, *generate_page(rng, name, n % 6))
        for n in range(24)
        for host, name in hosts
    ]
    rows += [("single", *generate_page(rng, "table", 2))]
    rows += [("copies", *generate_page(rng, "bare", 3))] * 4
    return [
        (n, f"http://{host}.example/", html, text)
        for n, (host, html, text) in enumerate(rows)
    ]


@pytest.mark.usefixtures("like_a_cluster")
def test_extracts_articles_from_all_templates(spark, crawl):
    actual = collect_sorted_rows(
        extract_main_text(pages(spark, [row[:3] for row in crawl]))
    )
    assert actual == [(n, url, text, len(text)) for n, url, _, text in crawl]


def test_wrappers_are_order_independent_and_generalize_to_unseen_pages(spark, crawl):
    rows = [row[:3] for row in crawl]
    wrappers, reordered = (
        infer_wrappers(pages(spark, sample)) for sample in (rows[:99], rows[98::-1])
    )
    regexes, reordered_regexes = (
        {h: wrapper_to_regex(w) for h, w in collect_sorted_rows(df)}
        for df in (wrappers, reordered)
    )
    assert regexes == reordered_regexes and len(regexes) == len(TEMPLATES) + 1
    actual = collect_sorted_rows(
        extract_main_text(pages(spark, rows[99:]), wrappers), "page_id", "text"
    )
    assert actual == [(n, text) for n, *_, text in crawl[99:]]


def test_learns_all_layouts_for_host_with_thousands_of_elements(spark):
    rng, rows, expected = Random(2), [], []
    for _ in range(60):
        container_class, *class_names = (
            "".join(rng.choices("qxzjk", k=12)) for _ in range(61)
        )
        link_divs = "".join(
            f'<div class="{name}"><a href="/">more</a></div>' for name in class_names
        )
        for _ in range(3):
            title, body = prose(rng, 5), prose(rng, 80)
            article = f"<article><h1>{title}</h1><p>{body}</p><div>Thanks a lot</div></article>"
            html = f'<div class="{container_class}">{article}{link_divs}</div>'
            rows.append((len(rows), "http://large.example/", html))
            expected.append(f"{title}\n{body}")
    actual = collect_sorted_rows(
        extract_main_text(pages(spark, rows)), "page_id", "text"
    )
    assert actual == list(enumerate(expected))


def assert_extracts_only_article(layout, n_pages):
    """Assert that only the article text is extracted, and return the learned wrapper.

    In `layout`, `{a}` to `{c}` are article text, `{x}` is non-article text and `{name}` is a
    random per-page class name or ID.
    """
    rng = Random(3)
    template = '<nav><a href="/">Home</a></nav>{}<div class="comments"><p>{{x}}</div><footer>{{x}}'
    page_fields = [
        {key: prose(rng, n) for key, n in {"a": 5, "b": 40, "c": 30, "x": 50}.items()}
        | {"name": "".join(rng.choices("qxzjk", k=14))}
        for _ in range(n_pages)
    ]
    htmls = [template.format(layout).format(**fields) for fields in page_fields]
    extractor = _Extractor(learn_wrapper(htmls))
    assert [*map(extractor.main_text, htmls)] == [
        "{a}\n{b}\n{c}".format(**fields) for fields in page_fields
    ]
    return extractor.wrapper


@pytest.mark.parametrize("n_pages", [1, 8])
@pytest.mark.parametrize(
    "layout",
    [
        '<article><h1>{a}</h1><p>{b}<p id="market-share">{c}</article>',
        '<article><h1>{a}</h1><p>{b}<section id="related-work"><p>{c}</section></article>',
        '<article><h1>{a}</h1><h2 id="ad-hoc-networks">{b}</h2><p>{c}</article>',
        '<article><h1>{a}</h1><p>{b}<p><span class="share-price">{c}</span></article>',
        '<div><h1>{a}</h1><div class="elementor-widget-container"><p>{b}<p>{c}</div></div>',
        '<div><h1>{a}</h1><div class="elementor-widget-container">{b}<br>{c}</div></div>',
        '<div class="content-sidebar-wrap"><article><h2>{a}</h2><p>{b}<p>{c}</article>'
        '<div class="sidebar"><p>{x}</div></div>',
        '<div class="widget"><h3>{a}</h3><p>{b}<p>{c}</div><div class="sidebar"><p>{x}</div>',
        '<article><h1>{a}</h1><p>{b}<div class="google-ad">{x}</div><p>{c}'
        '<div class="related-posts"><p>{x}</div><div class="share"><p>{x} {x}</div></article>',
        '<article><h1>{a}</h1><p>{b}<p>{c}<div id="acme-comments"><div class="c"><p>{x}</div>'
        '<div class="c"><p>{x}</div></div></article>',
        '<div class="main right-sidebar"><article><h2>{a}</h2><p>{b}<p>{c}</article></div>'
        '<div class="bio"><p>{a}</div>',
        '<div class="content-sidebar-wrap"><article><h2>{a}</h2>{b}<br>{c}</article></div>',
        '<article class="sponsored"><h2>{a}</h2><p>{b}<p>{c}</article>',
        '<article><h1>{a}</h1><p>{b}<table class="market-share"><tr><td>{c}</table></article>',
        '<article><h1>{a}</h1><p>{b}<p>{c}<div class="acme-comments"><p>{x}</div></article>',
        '<div class="story"><h2>{a}</h2><p>{b}<p>{c}</div><div class="td-sidebar"><p>{x}</div>',
        '<article><h1>{a}</h1><p>{b}<section id="navigation"><p>{c}</section></article>',
        '<article><h1>{a}</h1><h2 id="menu">{b}</h2><p>{c}'
        '<section id="pagination"><a href="/2">{x}</a></section></article>',
        '<article><h1>{a}</h1><p>{b}<div class="ad-leaderboard"><p>{x}</div><p>{c}</article>',
    ],
    ids=range(19),
)
def test_class_or_id_alone_does_not_drop_article_text(layout, n_pages):
    assert_extracts_only_article(layout, n_pages)


def test_keeps_both_containers_on_tie():
    html = '<div class="one"><p>abc def</p></div><div class="two"><p>ghi jkl</p></div>'
    assert _Extractor(learn_wrapper([html])).main_text(html) == "abc def\nghi jkl"


@pytest.mark.parametrize("depth", [5, 5000])
def test_extraction_is_independent_of_nesting_depth(depth):
    page = '<div id="menu">{x}</div><article><h1>{a}</h1><p>{b}<p>{c}</article><aside>{x}</aside>'
    wrapper = assert_extracts_only_article("<div>" * depth + page, 3)
    assert wrapper.expression().count("<div>") == depth


def test_page_specific_classes_and_ids_do_not_grow_wrapper():
    layout = """<div class="{name}"><a href="/">{x}</a></div><article class="post-{name}">
        <h1>{a}</h1><p id="a{name}">{b}<p id="b{name}">{c}<div>Thanks a lot</div></article>"""
    assert len(assert_extracts_only_article(layout, 2000).dumps()) < 2000


def test_handles_edge_case_rows_and_empty_input(spark):
    lines = [f"line {n} 😀" for n in range(20_000)]
    rows = [
        (1, None, None),
        (2, "no host", ""),
        (3, "x://a", "<nav>menu</nav><script>"),
    ]
    rows += [(4, "x://b", "plain")] * 2 + [(None, "x://c", "<p>" + "<p>".join(lines))]
    assert collect_sorted_rows(
        extract_main_text(pages(spark, rows)), "page_id", "text", "n_chars"
    ) == [
        (None, "\n".join(lines), len("\n".join(lines))),
        *[(n, "", 0) for n in (1, 2, 3)],
        *[(4, "plain", 5)] * 2,
    ]
    assert extract_main_text(pages(spark, [])).collect() == []


def test_query_returns_article_element_text(spark, sample_dir):
    rows = collect_sorted_rows(
        read_table(spark, sample_dir, "pages"), "page_id", "html"
    )
    articles = (
        (n, re.search("(?s)<article>.*</article>", html)[0]) for n, html in rows
    )

    def to_plain_text(article):
        blocks = re.split(r"</?(?:article|br|h1|p)>", article)
        texts = (
            " ".join(unescape(re.sub("<[^>]*>", "", block)).split()) for block in blocks
        )
        return "\n".join(filter(None, texts))

    expected = [(n, to_plain_text(article)) for n, article in articles]
    assert (
        collect_sorted_rows(main_texts(spark, sample_dir), "page_id", "text")
        == expected
    )
