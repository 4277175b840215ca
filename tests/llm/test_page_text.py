"""Main text of made-up pages."""

from __future__ import annotations

from wordtally.llm.page_text import main_text

SCHEMA = "page_id long, url string, html string, _host int"  # with a name the operator uses itself


def texts(spark, pages: list) -> dict:
    rows = main_text(spark.createDataFrame(pages, SCHEMA)).collect()
    assert len(rows) == len(pages)
    return {r.page_id: r.text for r in rows}


def page(title: str, *paragraphs: str) -> str:
    body = "".join(f"<p>{p}</p>" for p in paragraphs)
    return (f"<!DOCTYPE html><html><head><title>{title}</title><style>p {{color: red}}</style></head><body>"
            "<nav><a href='/'>Home</a> <a href='/about'>About us</a></nav><div class='cookie-notice'>We use cookies</div>"
            f"<article><h1>{title}</h1>{body}<script>track('x < y')</script></article>"
            "<div id=sidebar>Popular now</div><div class='comments'><p>First!</p></div><footer>Imprint</footer></body></html>")


def test_article_stays_and_everything_beside_it_goes(spark):
    pages = [(i, f"https://a.example/{i}", page(f"Title {i}", f"One &amp; two\n  {i}", "A <b>bold</b> caf&eacute; &#8212; x"), 1)
             for i in range(12)]
    assert texts(spark, pages) == {i: f"Title {i} One & two {i} A bold café — x" for i in range(12)}


def test_branch_that_repeats_on_every_page_of_a_host_goes(spark):
    def plain(i: int) -> str:
        return (f"<body><div class=top>Our shop since 1990</div><div class=story>Story {i} about thing {i * i}</div>"
                "</body>")
    got = texts(spark, [(i, f"http://b.example/{i}", plain(i), 1) for i in range(40)])
    assert got == {i: f"Story {i} about thing {i * i}" for i in range(40)}


def test_article_inside_a_wrapper_stays(spark):
    story = "<article data-id='share-12'><p>The story</p></article><div class=comments><article>Me too</article></div>"
    pages = [f"<body class='has-sidebar'>{story}", f"<body><form action=/><div>{story}</div><button>Go</button></form>",
             f"<body><form id=search><main class=widget><p>The story</p></main></form><aside><article>Ad</article></aside>",
             f"<body class=search><div class='page no-sidebar'>{story}</div>"]
    got = texts(spark, [(i, f"http://{i}.example/", html, 1) for i, html in enumerate(pages)])
    assert got == dict.fromkeys(range(len(pages)), "The story")


def test_notice_inside_every_article_of_a_host_goes(spark):
    def story(i: int) -> str:
        return f"<article id=post-{i}><div class=box>Support our work today</div><p>Story {i} of {i * i}</p></article>"
    got = texts(spark, [(i, f"http://f.example/{i}", story(i), 1) for i in range(30)])
    assert got == {i: f"Story {i} of {i * i}" for i in range(30)}
    few = texts(spark, [(i, f"http://f.example/{i}", story(i), 1) for i in range(3)])
    assert few == {i: f"Support our work today Story {i} of {i * i}" for i in range(3)}


def test_copies_of_a_page_keep_their_text(spark):
    long = "".join(f"<p>Paragraph {i}</p>" for i in range(10))
    pages = [(i, "http://d.example/a", "<body><div>One story</div></body>", 1) for i in range(2)]
    pages += [(i, "http://e.example/a", f"<body><div>{long}</div></body>", 1) for i in range(2, 10)]
    got = texts(spark, pages)
    assert got[0] == got[1] == "One story"
    assert {got[i] for i in range(2, 10)} == {" ".join(f"Paragraph {i}" for i in range(10))}


def test_odd_pages(spark):
    long = "word " * 50_000
    got = texts(spark, [
        (1, None, None, 1), (2, "", "", 1), (3, "not a url", "<article>open &lt;tag&gt; <p>never closed", 1),
        (4, "http://c.example", f"<main><p>{long}</p></main>", 1), (5, "http://c.example", "<script>only code", 1)])
    assert got == {1: "", 2: "", 3: "open <tag> never closed", 4: long.strip(), 5: ""}
    assert main_text(spark.createDataFrame([], SCHEMA)).collect() == []
