"""Pages here are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from landledger.llm.html_text import main_text, main_text_of

STORY = ["The river rose in the night and took two bridges with it before anyone woke.",
         "By noon the water had reached the market square, and shopkeepers carried their goods upstairs.",
         "Short line.", "Nobody was hurt, said the mayor, who had spent the morning in a borrowed boat."]
PARAGRAPHS = "".join(f"<p>{x}</p>" for x in STORY)


def lines(*more):
    return "\n".join([*more, *STORY])


@pytest.mark.parametrize("html, expected", [
    (None, ""), ("", ""), ("   \n", ""), ("plain words", "plain words"), ("<nav><a href=x>Home</a></nav>", ""),
    ("<p>cut off <a hre", "cut off"), ("<p>one<!-- open <p>two", "one"), ("<p>a &amp; b &lt;c&gt; &#233;&nbsp;f &am", "a & b <c> é f &am"),
    ("<article>a\n b<br>c<b>d</b><p>e<p> f </article>", "a b cd\ne\nf"), ("<p>x</p><p></p><p> \t</p><p>x</p>", "x\nx"),
    ("<article><h1>Two words</h1></article><div class='ad'>" + "much more text than that " * 50 + "</div>", "Two words"),
    ("<title>t</title><body><p>a < b and c > d</p>", "a < b and c > d"), ("</p></div>x</html> y", "x y"),
])
def test_small_and_broken_pages(html, expected):
    assert main_text(html) == expected


def test_everything_around_the_article_goes():
    html = f"""<!DOCTYPE html><html><head><title>News</title><style>p {{}}</style></head><body class="has-sidebar">
    <header><h1>Daily News</h1></header><div id="cookie-notice"><p>We use cookies to make this page better for you.</p></div>
    <ul class="menu"><li><a href="/">Home</a><li><a href="/a">World</a></ul>
    <main><article><header><h1>Flood</h1></header>{PARAGRAPHS}<aside><p>Also read this long story about rain and wind.</p></aside>
    <form><label>Mail</label><input><button>Subscribe</button></form><script>document.write("<p>no</p>")</script></article>
    <section id="comments"><h2>Comments</h2><article class="comment"><p>I was there and saw it all, what a day that was.</p></article></section>
    </main><div class="sidebar"><p>Weather for the weekend: more rain, then sun in the south.</p></div><footer>(c) Daily News</footer></body></html>"""
    assert main_text(html) == lines("Flood")


def test_density_finds_an_article_without_a_name():
    links = "".join(f'<li><a href="/{k}">Another story number {k} of this week</a></li>' for k in range(30))
    html = f"<body><div><ul>{links}</ul></div><div><div><h1>Flood</h1>{PARAGRAPHS}</div></div><div><a href=x>Up</a> <a href=y>Next</a></div></body>"
    assert main_text(html) == lines("Flood")


def test_a_form_around_the_whole_page_is_a_frame():
    assert main_text(f"<form><nav>menu</nav><div id='content'>{PARAGRAPHS}</div></form>") == lines()


def test_long_and_deep_pages():
    many = 20_000
    assert main_text("<div>" * many + "<p>deep</p>") == "deep"
    assert main_text("<article>" + "<p>same words</p>" * many).split("\n") == ["same words"] * many
    assert main_text("<p>" + "word " * 400_000) == "word " * 399_999 + "word"


def test_column_keeps_all_rows(spark):
    pages = spark.createDataFrame([(1, None, 2), (None, "<p>a</p>", 1), (1, None, 2)], "page_id long, html string, text int")
    rows = pages.select("page_id", main_text_of(F.col("html")).alias("found")).collect()
    assert sorted(rows, key=str) == sorted([(1, ""), (None, "a"), (1, "")], key=str)
    assert pages.limit(0).select(main_text_of(F.col("html"))).collect() == []
