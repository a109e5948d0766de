"""Main text of made-up pages, with and without helpful markup."""

import time

import pytest

from groupsort.llm.main_text import extract_main_text, main_text

STORY = "The river rose in the night and it was by the old mill that they found the boat of the miller on the stones."
OTHER = "In the morning the people of the village went to the mill, and the miller was sitting in the sun by the door."


def test_article_without_its_surroundings():
    page = f"""<!DOCTYPE html><html><head><title>River &amp; mill</title><style>p{{}}</style>
        <script>var t = "</p><p>{STORY}</p>";</script></head><body>
        <header><h1>The Daily News of the Valley</h1></header>
        <nav><ul><li><a href="/">Home</a></li><li><a href=/about>About us</a></li></ul></nav>
        <div class="cookie-notice">We use cookies on this site and it is for you to say if that is fine with you or not.</div>
        <article><header><h2>River &amp; mill</h2></header>
        <p>{STORY}<p>No&nbsp;end:<br>
            caf&eacute; &lt;b&gt; <b>bold</b>est, <!-- <p>hidden</p> --> it goes on.</p>
        <aside>{OTHER}</aside><form><label>Name of the reader of the story</label></form>
        <section id="comments"><p>{OTHER}</p></section><p>Ends.</p></article>
        <footer>{OTHER}</footer></body>"""
    assert main_text(page) == f"River & mill\n{STORY}\nNo end: café <b> boldest, it goes on.\nEnds."


def test_blocks_without_markup_follow_their_neighbours():
    link = '<div><a href="/x">Ten things to see in the valley</a></div>'
    page = f"{link}<div>Menu</div>{link}<div>At the mill</div><div>{STORY}</div><div>Later</div><div>{OTHER}</div>{link}<div>Top</div>{link}"
    assert main_text(page) == f"At the mill\n{STORY}\nLater\n{OTHER}"


@pytest.mark.parametrize("page", [None, "", "<p></p>", "<nav>Menu</nav>", "<!-- " + STORY, "<script>" + STORY, "<p " + STORY])
def test_pages_without_main_text(page):
    assert main_text(page) == ""


def test_short_articles_stay_whole():
    assert main_text("<nav><a>x</a></nav><article><h1>One</h1><p>One</p></article><footer>two</footer>") == "One\nOne"
    assert main_text("<main>x = 1; y = 2; z = 3; a = b; c = d; e = f; g = h; i = j; k = l</main>").startswith("x = 1")


@pytest.mark.parametrize("piece", ["<a ", "<!--", "<p class=\"a", "<", "&", "<div>", "</div>", "<div></p>", "<p>a<", "<b><!"])
def test_time_grows_with_the_length(piece):
    start = time.perf_counter()
    main_text("<i>" * 50_000 + "<div>" * 50_000 + piece * 50_000)
    assert time.perf_counter() - start < 10


def test_every_row_has_a_result(spark):
    rows = [(1, "u", f"<p>{STORY}</p>"), (1, "u", f"<p>{STORY}</p>"), (None, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 AS text", "2 AS n_chars")
    assert sorted(map(tuple, extract_main_text(pages).collect()), key=repr) == [
        (1, "u", STORY, len(STORY)), (1, "u", STORY, len(STORY)), (None, None, "", 0)]
    assert extract_main_text(pages.where("page_id = 5")).count() == 0
