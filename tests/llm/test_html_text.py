import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dimledger.llm.html_text import MAX_TABLE_WIDTH, extract_text, render
from dimledger.sources.literals import create_local_df
from tests.helpers import to_multiset
from tests.llm.corpus import with_clashing_columns

LAYOUT_CASES = {
    "<h1>Top</h1><p>one\n  two<p>th<b>r</b>ee<div>four</div><div>five</div>": "Top\n\none two\n\nthree\n\nfour\nfive",
    "a<br>b<br><br>c<br><p> d <i> e </i> </p>": "a\nb\n\nc\n\nd e",
    "<pre>\n  x  y\n\n z</pre>after": "  x  y\n\n z\n\nafter",
    "&lt;a&gt; &amp &#x1F642; 1 < 2&nbsp;&nbsp;3": "<a> & 🙂 1 < 2  3",
    "<p><b>bold<p>next</b> plain</p>x</p>y": "bold\n\nnext plain\n\nx\n\ny",
    "<ul><li>a<ol start=9><li>b<br>c<li hidden>x<li>d</ol><li>e</ul>": "- a\n  9. b\n     c\n  10. d\n- e",
    "<ol reversed><li>a<li>b<li value=7>c</ol>": "3. a\n2. b\n7. c",
    "<dl><dt>term<dd>meaning<dt>next</dl><blockquote>quote</blockquote>": "term\n  meaning\nnext\n\n  quote",
    "<table><th>name<th>n<tr><td>apples<td align=right>7<tr><td>漢字<td>1200</table>": (
        "name    n\napples     7\n漢字    1200"
    ),
    "<table><tr><td rowspan=2>a<td colspan=2>wide cell<tr><td>b<td>c<br>d</table>": "a  wide cell\n   b  c\n      d",
    "<table>stray<caption>Cap<tfoot><tr><td>foot<tbody><tr><td>x<td><table><td>in<td>ner</table></table>": (
        "stray\nCap\nx     in  ner\nfoot"
    ),
    "<ol type=a start=26><li>x<li>y<li type=I value=1994>z<li value=0>w</ol>": "z. x\naa. y\nMCMXCIV. z\n0. w",
    "<ol type=A style='list-style-type: lower-roman' start=3999><li>x<li>y</ol>": "mmmcmxcix. x\n4000. y",
    "<style>nav ul { list-style: none }</style><nav><ul><li>a<li>b</nav><ul><li>c": "a\nb\n\n- c",
    "<table><tr><td>first</td></tr><table><tr><td>second</table>": "first\n\nsecond",
    "<table><thead><tr><th rowspan=3>a<th>b<tbody><tr><td rowspan=0>c<td>d<tr><td>e</table>": "a  b\nc  d\n   e",
    "<table><tr><td>a&shy;b<td>1<tr><td>cd<td>2</table>": "a\xadb  1\ncd  2",
    "<td>no table</td> here": "no table here",
    "<p style='white-space: pre-line'>a   b \n  c <i>d</i>": "a b\nc d",
}
HIDDEN_TEXT_CASES = [
    '<script>var end = "</p>gone";</script>',
    "<!-- <p>gone --><!DOCTYPE gone><template><p>gone</template>",
    '<div hidden><p>gone</div><span title="a > b" style="color: red; DISPLAY : none">gone</span>',
    "<style>/* } */ .ad, #x { display: none }</style><div class='big ad'>gone</div><p id=x>gone</p>",
    "<details>gone</details><dialog>gone</dialog><noscript><p>gone</noscript><svg><title>gone</title><path/></svg>",
    "<table><tr hidden><td>gone<tr><td style='visibility:hidden'>gone</table>",
    "<style>NAV > ul b, [role='note'] { display: none }</style><nav><ul><ul><b>gone</nav><i role=note>gone</i>",
    "<style>html .home p { display: none !important }</style><body class=home><p style='display: block'>gone</p>",
    "<style>audio, video { display: inline-block }</style><video>gone</video>",
]
VISIBLE_TEXT_CASES = [
    "<p hidden>gone<p>here",
    "<ul><li hidden>gone<li style='display:inline'>here</ul>",
    "<details><summary>here</summary>gone</details>",
    "<div style='visibility:hidden'>gone<b style='visibility:visible'>here</b></div>",
    "<style>@media print { p { display: none } } .a { display: none } .b { display: block }</style><p class='b a'>here",
    "here<a href='never closed>gone",
    "<style>.tab.open { display: block } .tab { display: none }</style><p class=tab>gone<p class='open tab'>here",
    "<style>#main p { display: block } p.a.b { display: none }</style><div id=main><p class='a b'>here",
    "<style>div > b, b:hover, i + b { display: none }</style><div><i><b>here",
    "<style media=print>p { display: none }</style><template><style>p { display: none }</style></template><p>here",
    "<style>p { display: none } @media screen and (min-width: 40em) { p { display: block } }</style><p>here",
    "<style>@media (max-width: 40em) { p { display: none } }</style><p>here",
]
TAGS = "p div b a ul ol li dl dd table tbody tr td th caption pre h1 h2 br select option svg button".split()


@pytest.mark.parametrize("html", LAYOUT_CASES)
def test_layout(html):
    assert render(html)[1] == LAYOUT_CASES[html]


@pytest.mark.parametrize(
    "html", [*(f"{hidden}here" for hidden in HIDDEN_TEXT_CASES), *VISIBLE_TEXT_CASES]
)
def test_only_visible_text_is_rendered(html):
    assert render(html)[1] == "here"


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")]),
        max_size=60,
    )
)
def test_malformed_html_does_not_drop_or_duplicate_words(tags):
    text = render("".join(f"{tag} w{index} " for index, tag in enumerate(tags)))[1]
    assert sorted(word for word in text.split() if word[0] == "w") == sorted(
        f"w{n}" for n in range(len(tags))
    )


@pytest.mark.parametrize(
    "unit",
    [
        "<div>x ",
        "<ul><li>x ",
        "<table><td>x ",
        "<b><p>x </b>",
        "x &#" + "9" * 5000 + ";",
    ],
)
def test_preserves_text_in_deeply_nested_and_long_pages(unit):
    assert render(unit * 3000)[1].count("x") == 3000


def test_unclosed_blocks_in_inline_elements_have_bounded_nesting():
    assert render(f"<b>{'<i>' * 50}<div>x</b>" * 200)[1].count("x") == 200


def test_svg_title_is_not_used_as_page_title():
    assert render("<svg><title>icon</title></svg>text") == (None, "text")


def test_oversized_cell_pads_other_rows_only_to_max_width():
    lines = render(f"<table><td>{'x' * 10_000}<td>y" + "<tr><td>a<td>b" * 3)[1].split(
        "\n"
    )
    assert list(map(len, lines)) == [10_003, *[MAX_TABLE_WIDTH + 1] * 3]


def test_every_row_is_rendered(spark):
    page = "<html><head><title> A &amp;\n B </title></head><body>text"
    pages_df = create_local_df(
        spark,
        [(1, page), (1, page), (None, ""), (2, None)],
        "page_id long, html string",
    )
    result_df = extract_text(with_clashing_columns(pages_df, "text", "title"))
    assert to_multiset(result_df) == to_multiset(
        [(1, "A & B", "text"), (1, "A & B", "text"), (None, None, ""), (2, None, "")]
    )
    assert extract_text(pages_df.limit(0)).collect() == []
