"""Tests for rendering HTML as plain text. The markup is synthetic, and much of it is intentionally malformed."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import create_df, values
from tests.llm.corpora import with_clashing_columns
from tiffinlake.llm import jobs
from tiffinlake.llm.corpus import read_table
from tiffinlake.llm.html_text import render_html, with_page_text

HTML_TO_EXPECTED_TEXT = {
    "<h1>Title</h1><p>One\n  two<p>Three<div>Four</div><div>Five</div>": "Title\n\nOne two\n\nThree\n\nFour\nFive",
    "un<b>bro</b>ken <i> word </i> end": "unbroken word end",
    "a<br>b<br><br>c</br>d<br><p>e": "a\nb\n\nc\nd\n\ne",
    "a</p>b<hr>c": "a\n\nb\n\nc",
    "<h1>a<h2>b</h3>c": "a\n\nb\n\nc",
    "<pre>\n  x  y\n\n z\n</pre>after": "  x  y\n\n z\n\nafter",
    "<span style='white-space: pre'>a  b</span>  c<span style='display:block'>d</span>": "a  b c\nd",
    "<blockquote>quoted<br>lines</blockquote>": "  quoted\n  lines",
    "<dl><dt>Term<dd>Meaning<dt>Other</dl>": "Term\n  Meaning\nOther",
    "<ul><li>a<li>b<br>more<ol start=9><li>c<li>d</ol><li>e</ul>f": "- a\n- b\n  more\n  9. c\n  10. d\n- e\n\nf",
    "<ol reversed><li>a<li hidden>x<li>b</ol><ol><li value=5>c<li>d</ol>": "2. a\n1. b\n\n5. c\n6. d",
    "<select><option>a<option>b</select>": "a\nb",
    "1 < 2 &amp;&amp; 3 &gt; 2 &#x41;&#66;&copy &nosuch; a&nbsp;b": "1 < 2 && 3 > 2 AB© &nosuch; a\N{NO-BREAK SPACE}b",
    '<a title="x > y" href=a"b>link</a> cut <a href="': "link cut",
    "<!DOCTYPE html><?xml x?><head><title>t</title><style>p{}</style><script>'</p><p>'</script>shown": "shown",
    "a<!-- <p>b -->c<!-->d<!-- never ends": "acd",
    "<textarea><b>&lt;</textarea><template><p>x</template><noscript>y</noscript>": "<b><",
    "<p hidden>a<p>b<div STYLE='color:red; DISPLAY : None'><p>c</div><dialog>d</dialog><dialog open>e": "b\n\ne",
    "<div style='visibility:hidden'>a<b style='visibility:visible'>b</b><i>c</i></div>": "b",
    "<b hidden><p>a</b></p>b<span aria-hidden=true title=hidden>c</span><input hidden>d": "bcd",
    "<svg><title/><desc>x</desc><text>a</text></svg>b<video>no player</video>": "ab",
    "<table><caption>Menu<tr><th>Dish<th>Price<tr><td>Groundnut soup<td>9</table>": (
        "Menu\nDish            Price\nGroundnut soup  9"
    ),
    "<table><td rowspan=2>a<td>bb<td>c<tr><td>d<td>e<tr><td colspan=2>a wide cell<td>f</table>": (
        "a  bb        c\n   d         e\na wide cell  f"
    ),
    "<table><tr><td>寿司<td>x<br>y<tr><td><td>z<tr hidden><td>a long hidden cell</table>": "寿司  x\n      y\n      z",
    "<table><tr><td>a</td>stray<td>b</table><td>c": "stray\na  b\n\nc",
    "<table><tr><td>side<td><table><tr><td>a<td>b</table></table>": "side\n\na  b",
}

TAGS = "a b br caption dd div h1 li ol option p pre table tbody td th tr ul".split()


@pytest.mark.parametrize(("markup", "text"), HTML_TO_EXPECTED_TEXT.items())
def test_layout_and_visibility(markup, text):
    assert render_html(markup) == text


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")] + [""] * 12
        ),
        max_size=40,
    )
)
def test_arbitrary_tag_sequences_do_not_drop_or_duplicate_text(fragments):
    markup = "".join(fragment or f"[{i}]" for i, fragment in enumerate(fragments))
    assert sorted(re.findall(r"\[\d+]", render_html(markup))) == sorted(
        re.findall(r"\[\d+]", markup)
    )


@pytest.mark.parametrize(
    "opening", ["<div>", "<ul><li>", "<table><tr><td>", "<b><p></b>", "</i><span>"]
)
def test_deeply_nested_pages_are_not_truncated(opening):
    assert render_html(f"{opening}x" * 20_000).count("x") == 20_000


def test_out_of_range_numbers_do_not_raise():
    digits = "9" * 9000
    markup = f"&#{digits};<table><td colspan={digits} rowspan=-1>a<td>b"
    assert render_html(markup) == "\N{REPLACEMENT CHARACTER}\n\na\nb"


def test_handles_edge_case_pages(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "<script>x"),
        (None, "<p>a"),
        (None, "<p>a"),
        (4, "<p>long " * 100_000),
    ]
    pages_df = with_clashing_columns(
        create_df(spark, "page_id bigint, html string", rows).selectExpr(
            "*", "'old' AS text"
        )
    )
    rendered_df = with_page_text(pages_df)
    assert rendered_df.columns == pages_df.columns
    assert values(rendered_df, "text", by="page_id") == [
        "a",
        "a",
        None,
        "",
        "",
        "\n\n".join(["long"] * 100_000),
    ]
    assert with_page_text(pages_df.limit(0)).isEmpty()


def test_sample_pages_preserve_all_visible_characters(spark, sample_feeds):
    def extract_visible_text(markup):
        return html.unescape(
            re.sub(r"<head>.*?</head>|<!--.*?-->|<[^>]*>", "", markup, flags=re.DOTALL)
        )

    pages = values(read_table(spark, sample_feeds, "pages"), "html", by="page_id")
    texts = values(jobs.page_texts(spark, sample_feeds), "text", by="page_id")
    assert [re.sub(r"[\s-]", "", text) for text in texts] == [
        re.sub(r"[\s-]", "", extract_visible_text(page)) for page in pages
    ]
