"""All sites and pages in this module, including the malformed ones, are synthetic test data."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from callaudit.llm import queries
from callaudit.llm.html_extraction import extract_main_text, induce_wrappers
from callaudit.llm.html_tree import Page
from callaudit.llm.wrappers import (
    Slot,
    extract_article_text,
    match_trees,
    merge_wrappers,
    build_outline,
)
from tests.helpers import assert_same_rows, values
from tests.llm.made_up import TextGenerator

LAYOUTS = {
    "semantic": """<header><h1>The Daily</h1></header><nav>{menu}</nav><div class="cookie-notice">{notice}</div>
        <main><article><header><h1>{title}</h1></header>{body}<div class="share">{advert}</div></article>
        <section id="comments">{comments}</section></main><aside><p>{advert}</p></aside><footer>{notice}</footer>""",
    "meaningless names": """<div class="q"><h1>The Daily</h1>{menu}</div><div class="r"><p>{notice}</p></div>
        <div class="s"><div class="t"><h1>{title}</h1><div class="u">{body}<p>{notice}</p></div></div>
        <div class="v">{comments}</div><div class="w">{advert}</div></div><div class="x">{notice}</div>""",
    "nameless": """<div>{menu}</div><div>{advert}</div><div><h1>{title}</h1>{body}</div><div>{comments}</div>
        <div>{notice}</div>""",
    "table": """<table><tr><td>{notice}<tr><td>{menu}<td><h1>{title}</h1>{body}<td>{advert}<tr><td>{notice}</table>""",
    "headline apart": """<div class="a">{menu}</div><div class="b"><h1>{title}</h1></div><div class="c">{body}</div>
        <div class="d">{comments}</div>""",
    "one form": """<form><div class="page has-sidebar">{menu}<div class="post comments-open"><h1>{title}</h1>{body}
        {comments}</div></div></form>""",
}


def make_site_pages(layout, n_pages):
    """Yield (html, expected article text) pairs for the given layout."""
    generator = TextGenerator(layout)
    notice = generator.prose(150)
    for _ in range(n_pages):
        title, *paragraphs = generator.prose(6), *(
            generator.prose(generator.randint(20, 60))
            for _ in range(generator.randint(1, 6))
        )
        html = LAYOUTS[layout].format(
            title=title,
            body="".join(f"<p>{text}</p>" for text in paragraphs),
            menu=f"<ul>{''.join(f'<li><a href=/{word}>{word}</a>' for word in generator.words(8))}</ul>",
            notice=notice,
            advert=generator.prose(12),
            comments="".join(
                f"<div class=k><b>{generator.prose(1)}</b><p>{generator.prose(50)}</p></div>"
                for _ in range(generator.randint(0, 7))
            ),
        )
        yield html, "\n\n".join([title, *paragraphs])


@pytest.mark.parametrize("layout", LAYOUTS)
def test_wrapper_extracts_articles_from_unseen_pages(layout):
    pages = list(make_site_pages(layout, 30))
    wrapper = merge_wrappers(build_outline(Page(html)) for html, _ in pages[:8])
    assert [extract_article_text(Page(html), wrapper) for html, _ in pages] == [
        article for _, article in pages
    ]


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("", ""),
        ("just  text, 1 < 2", "just text, 1 < 2"),
        ("<nav>only a menu</nav>", ""),
        (
            "<p>a&amp;b&nbsp;&#233;&#x1F600; &amp;lt;\n c<br>d<P>un<b>bro</b>ken",
            "a&b é😀 &lt; c d\n\nunbroken",
        ),
        (
            '<title>t</title><script>"</p><p>x"</script><style>p{}</style><!-- <p>y --><p title="a>b">z</p>',
            "z",
        ),
        (
            "<article><p>a<p hidden>b<p>c<span class=ad>d</span><button>e</button><ul><li>f<li>g</ul>h</article>",
            "a\n\nc\n\nf\n\ng\n\nh",
        ),
        (
            "<article><p>See</p><p><a href=x>this link</a></p><table><tr><td>1<td>2</table></article>",
            "See\n\nthis link\n\n1\n\n2",
        ),
        (
            "<article><p>A longer lead</p>"
            + "<div class=part><h2 id=related-work>b</h2><p>c</div>" * 2,
            "A longer lead" + "\n\nb\n\nc" * 2,
        ),
        ("<pre>x = 1 <span class=comment># one</span></pre>", "x = 1 # one"),
        ("<p>kept<script>never closed", "kept"),
        ("<div>" * 5000 + "deep", "deep"),
        ("<p><b>a" * 3000, "\n\n".join("a" * 3000)),
        ("<p>kept</p>" + '<a b="' * 50_000, "kept"),
    ],
    ids=lambda value: value[:20],
)
def test_single_page_extraction_uses_markup(html, text):
    assert extract_article_text(Page(html), None) == text
    assert (
        extract_article_text(Page(html), Slot.load(build_outline(Page(html)).dump()))
        == text
    )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(
            st.sampled_from(
                '<p> </p> <div> </div> <li> <td> <article> <main> <h1> <nav> <a href> </a> < > " <!-- &#0; &#xD800; a b'.split()
            ),
            max_size=25,
        ).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_arbitrary_markup_yields_only_blocks_from_source_page(htmls):
    wrapper = merge_wrappers(build_outline(Page(html)) for html in htmls)
    for page in map(Page, htmls):
        assert set(extract_article_text(page, wrapper).split("\n\n")) <= {
            "",
            *page.blocks,
        }


def test_tree_matching_prefers_larger_subtree_and_preserves_order():
    first = build_outline(
        Page("<div>a</div><div><h1>b</h1><p>c</p></div><footer>d</footer>")
    )
    second = build_outline(Page("<footer>d</footer><div><h1>x</h1><p>y</p></div>"))
    mapping = match_trees(first, second)
    assert len(mapping) == 4 and mapping[second.children[1]] is first.children[1]


def test_duplicate_articles_are_not_treated_as_boilerplate():
    htmls = [
        f"<div class=ad>advert {i}</div><article><h1>Title</h1><p>Story.</p></article>"
        for i in range(5)
    ]
    assert (
        extract_article_text(
            Page(htmls[0]), merge_wrappers(build_outline(Page(html)) for html in htmls)
        )
        == "Title\n\nStory."
    )


def test_multilevel_merge_uses_all_pages_of_large_host(spark):
    pages = list(make_site_pages("meaningless names", 40))
    rows = [
        (page_id, f"https://Big.example:8080/{page_id}", html)
        for page_id, (html, _) in enumerate(pages)
    ]
    pages_df = spark.createDataFrame(
        rows + rows[:3], "page_id int, url string, html string"
    )
    wrappers_df = induce_wrappers(pages_df, fan_in=4)
    [(host, wrapper)] = values(wrappers_df, "host", "wrapper")
    assert (host, Slot.load(wrapper).pages) == ("big.example", 40)
    assert dict(
        values(extract_main_text(pages_df, wrappers_df), "page_id", "text")
    ) == dict(enumerate(text for _, text in pages))


@pytest.mark.parametrize("is_empty", [False, True])
def test_page_articles_returns_text_for_every_row(spark, tmp_path, is_empty):
    long_text = TextGenerator(1).prose(200_000)
    rows = (
        []
        if is_empty
        else [
            (1, "http://a.example/", None, ""),
            (2, None, "<p>😀</p>", "😀"),
            (2, None, "<p>😀</p>", "😀"),
            (None, "no url", "<p>b", "b"),
            (3, "http://a.example/long", f"<nav>x</nav><p>{long_text}", long_text),
        ]
    )
    schema = pa.schema(
        {"page_id": pa.int64()}
        | dict.fromkeys(["url", "html", "text", "host", "wrapper"], pa.string())
    )
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, (*row[:3], *"xyz"))) for row in rows], schema
        ),
        tmp_path / "pages.parquet",
    )
    expected = [
        {"page_id": page_id, "url": url, "text": text, "n_chars": len(text)}
        for page_id, url, _, text in rows
    ]
    assert_same_rows(queries.page_articles(spark, str(tmp_path)), expected)
