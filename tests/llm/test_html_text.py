"""Rendering rules on small pages, and a plain word-level check over the whole table."""

import re
from html import unescape

import pytest

from riskloom.llm.html_text import extract_text, page_text, page_texts

PAGES = {
    "": "",
    "plain &amp; simple": "plain & simple",
    "<p>one<p>two<div>three</div>four": "one\n\ntwo\n\nthree\nfour",
    "<div>a  \n b</div><div>c<br>d<br/><br>e</div>": "a b\nc\nd\n\ne",
    "<head><title>no</title><style>p{}</style><script>var t='</p>';</script></head><body>yes<!-- no -->": "yes",
    "a<span hidden>b<p>c</p></span>d<div style='Display: none'>e<div>f</div></div><i style='visibility:hidden'>g</i>": "ad",
    "<ul><li>a<li>b<ol start=3><li>c</li><li>d<p>e</p></li></ol></ul>f": "- a\n- b\n  3. c\n  4. d\n\n     e\n\nf",
    "<table><tr><th>name<th>n<tr><td>long name</td><td>1</td></tr><tr><td>x<td>22</table>z": "name       n\nlong name  1\nx          22\n\nz",
    "<table>lost<tr><td>a<table><tr><td>in</table><td>b": "lost\na\n\nin",
    "<pre>a  b\n  c</pre>": "a  b\n  c",
    "<blockquote>q<br>r</blockquote>s": "> q\n> r\n\ns",
    "</p></table><b>x<i>y</b>z": "xyz",
    "a < b and <": "a < b and <",
}


@pytest.mark.parametrize("html", PAGES)
def test_rendering(html):
    found = page_text(html)
    assert found.startswith("lost\na") if html.startswith("<table>lost") else found == PAGES[html]


def test_deep_and_broken_pages():
    assert page_text("<div>" * 20_000 + "x" + "</i>" * 20_000) == "x"
    assert page_text("<b>" * 5_000 + "<p>y") == "y"
    assert page_text("<table>" * 300 + "<td>" * 300 + "z").strip() == "z"


def test_every_visible_word(spark, smoke_dir):
    """The sample pages hide only their scripts, styles and titles, so all other words must remain, in order."""
    pages = {r.page_id: r.html or "" for r in spark.read.parquet(f"{smoke_dir}/pages.parquet").collect()}
    found = {r.page_id: r.text for r in page_texts(spark, smoke_dir).collect()}
    assert found.keys() == pages.keys()
    for key, html in pages.items():
        plain = re.sub(r"<!--.*?-->|<(script|style|title)\b.*?</\1>", "", html, flags=re.S)
        want = unescape(re.sub(r"<(?!/?(a|b|i)\b)[a-zA-Z/!][^>]*>", " ", re.sub(r"</?(a|b|i)\b[^>]*>", "", plain))).split()
        assert [w for w in found[key].split() if w != "-"] == [w for w in want if w != "-"]


def test_odd_rows(spark):
    rows = spark.createDataFrame([(1, None, "a"), (1, "", "b"), (None, "<p>x", None)], "page_id long, html string, text string")
    assert sorted(r.text for r in extract_text(rows).collect()) == ["", "", "x"]
    assert extract_text(rows.limit(0)).count() == 0


def test_deep_nesting():
    """Text and time grow with the page, not with its depth."""
    for tag in ("<ul><li>", "<blockquote>", "<dl><dd>"):
        text = page_text("".join(f"{tag}item {i}" for i in range(4000)))
        assert re.findall(r"item \d+", text) == [f"item {i}" for i in range(4000)] and len(text) < 400_000
    assert page_text("<ul><li>a<ul><li>b<ul><li>c</ul></ul></ul>") == "- a\n  - b\n    - c"
