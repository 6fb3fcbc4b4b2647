import html
import re

from spokehouse.llm import queries
from spokehouse.llm.html_extraction import main_text
from spokehouse.sources.tables import create_metadata_table
from tests.llm.texts import generate_text, with_conflicting_columns
from tests.support import assert_rows, read_rows

# Synthetic HTML pages and their expected article text.
A, B, C = (generate_text(seed, 60) for seed in range(3))
LINKS = (
    "<div>"
    + "".join(f"<a href='/{i}'>Section number {i}</a> " for i in range(30))
    + "</div>"
)
PAGES = {
    "null": (None, ""),
    "empty": ("", ""),
    "plain text": ("only  text", "only text"),
    "nothing but furniture": (
        "<nav><a href=/>Home</a></nav><footer>Imprint</footer>",
        "",
    ),
    "unmarked layout": (
        f"{LINKS}<div><div><p>{A}<p>Short.<p>{B}</div><div>{LINKS}<p>Try our app</p></div></div><div>All rights</div>",
        f"{A}\n\nShort.\n\n{B}",
    ),
    "table layout": (
        f"<table><tr><td>{LINKS}<td>{A}<br><br>{B}<br>end<tr><td>Imprint</table>",
        f"{A}\n\n{B} end",
    ),
    "split article": (
        f"{LINKS}<h1>Title</h1><div class=part><p>{A}<p>{B}</div><div>Buy now</div><div class=part><p>{C}</div>"
        "<div class=part><i>1</i> <i>2</i> <i>3</i></div>",
        f"Title\n\n{A}\n\n{B}\n\n{C}",
    ),
    "marked furniture": (
        f"<header><h1>Site</h1></header><div id=cookieNotice><p>{C}</div><div class='page has-sidebar'><article>"
        f"<header><h1>Title</h1></header><section><p>{A}</section><div class=ad>{C}</div><section><p>End.</section>"
        f"<form><label>Mail</label><button>Send</button></form><p hidden>x</p>{LINKS}</article><aside><p>{B}</aside>"
        f"<section id=comments>{f'<article><p>{B}<p>{C}</article>' * 9}</section></div>",
        f"Title\n\n{A}\n\nEnd.",
    ),
    "inline markup": (
        "<title>T</title><style>p{}</style><script>x='</p><p>no'</script><p>in<b>line</b> <a href=/>link</a>,\n"
        "\t&lt;b&gt; &amp;amp; caf&#233;&nbsp;<!-- <p>no --> <![odd]> ok<ul><li>one<li>two</ul><p>ok</p><p>ok",
        "inline link, <b> &amp; café ok\n\none\n\ntwo\n\nok\n\nok",
    ),
    "deep": ("<div><span>" * 20_000 + A + "</b>" * 20_000, A),
    "long": ("<article>" + f"<p>{A}" * 10_000, "\n\n".join([A] * 10_000)),
}


def test_extracts_main_text_from_edge_case_and_boilerplate_pages(spark):
    rows = [(name, page) for name, (page, _) in PAGES.items()]
    pages = with_conflicting_columns(
        create_metadata_table(
            spark, [*rows, rows[2], (None, "x")], "name STRING, html STRING"
        )
    )
    actual = pages.select("name", main_text()).collect()
    assert len(actual) == len(rows) + 2
    assert dict(actual) == {name: text for name, (_, text) in PAGES.items()} | {
        None: "x"
    }
    assert pages.limit(0).select(main_text()).collect() == []


def test_extracts_exact_article_text_from_sample_pages(spark, sample_data):
    expected = []
    for page in read_rows(sample_data, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<.*?>", article)
        )
        text = "\n\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows(queries.page_texts(spark, sample_data), expected)
