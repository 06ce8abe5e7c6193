"""Record and link extraction on pages built here, including broken markup (made up for the test)."""

from __future__ import annotations

from niaga.functions import html as H
from niaga.plans.web import jobs as J

PAGE = """<html><head><title>T</title><script>var x = "<a href='/no'>no</a>";</script></head><body>
<nav><ul><li><a href="/a">A &amp; B</a><li><a href="https://other.example/x"> X </a></li><li><a>no href</a></ul></nav>
<article><h1>Judul  Satu</h1><p>Lead <b>text<br>here<p>Second</article>
<article><p>Only a paragraph</article>
<div class="quote"><span class="text">Q1</span><a class="tag" href="/t1">t1</a><a class="tag" href="/t2">t2</a></div>
"""


def test_parser_on_broken_markup():
    recs = H.page_records(PAGE, "article", {"title": "h1", "lead": "p"}, ("paragraphs", "p"))
    assert recs == [{"title": "Judul Satu", "lead": "Lead text here", "paragraphs": ["Lead text here", "Second"]}]
    recs = H.page_records(PAGE, "article", {"lead": "p"}, ("paragraphs", "p"))
    assert [r["lead"] for r in recs] == ["Lead text here", "Only a paragraph"]
    links = H.page_links(PAGE, "https://shop.example/id/1", "nav")
    assert [(x["title"], x["link"]) for x in links] == [("A & B", "https://shop.example/a"),
                                                        ("X", "https://other.example/x")]
    quotes = H.page_records(PAGE, "div.quote", {"text": "span.text"}, ("tags", "a.tag"))
    assert quotes == [{"text": "Q1", "tags": ["t1", "t2"]}]


def test_text_keeps_document_order():
    def text(html):
        return H.find_all(H.parse(f"<p>{html}</p>"), "p")[0].all_text()

    assert text("Hello <b>big</b> world") == "Hello big world"
    assert text("a<i>b</i>c <a href=x>d <u>e</u></a>, f") == "abc d e, f"
    assert text("one<br>two<img src=x>three") == "one two three"
    nested = H.page_records("<article><h1>x <em>y</em> z</h1><div>1<div>2</div>3</div></article>", "article",
                            {"title": "h1"}, ("boxes", "div"))
    assert nested == [{"title": "x y z", "boxes": ["1 2 3", "2"]}]


def test_deeply_nested_page():
    deep = "<nav>" + "<div>" * 20_000 + "<a href='/x'>in <b>here</b></a>" + "</div>" * 20_000 + "</nav>"
    assert [(x["title"], x["href"]) for x in H.page_links(deep, None, "nav")] == [("in here", "/x")]


def test_jobs_on_pages_table(spark):
    pages = spark.createDataFrame([(1, "https://shop.example/id/1", PAGE), (2, "https://shop.example/id/2", None),
                                   (3, "https://shop.example/id/3", "<nav><a href='b'>b</a>")],
                                  "page_id bigint, url string, html string")
    links = [(r.page_id, r.link_no, r.title, r.link) for r in J.page_links(pages, "nav").orderBy("page_id", "link_no").collect()]
    assert links == [(1, 1, "A & B", "https://shop.example/a"), (1, 2, "X", "https://other.example/x"),
                     (3, 1, "b", "https://shop.example/id/b")]
    recs = J.page_records(pages, "article", J.ARTICLE_FIELDS, J.ARTICLE_LIST).orderBy("page_id", "block_no").collect()
    assert [(r.page_id, r.block_no, r.title) for r in recs] == [(1, 1, "Judul Satu")]


def test_nav_links_found_among_random_markup():
    from urllib.parse import urljoin

    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    from niaga.functions.html import page_links

    word = st.text(alphabet="abcxyz", min_size=1, max_size=6)
    link = st.tuples(word, word)
    noise = st.sampled_from(["<p>", "<br>", "<b>x</b>", "<img src=a.png>", "<!-- c -->", "<span>y", "</i>",
                             "<script>var a='<a href=\"/no\">no</a>';</script>"])

    @settings(max_examples=40, deadline=None, suppress_health_check=list(HealthCheck))
    @given(st.lists(link, max_size=5), st.lists(link, max_size=3), st.lists(noise, max_size=4))
    def check(inside, outside, junk):
        nav = "".join(f"<li><a href=\"/{h}\">{t}</a>{j}</li>" for (t, h), j in zip(inside, junk + [""] * 5))
        out = "".join(f"<a href=\"/{h}\">{t}</a>" for t, h in outside)
        html = f"<html><body>{out}<nav><ul>{nav}</ul></nav>{''.join(junk)}{out}</body></html>"
        got = page_links(html, "https://toko.example/a/", "nav")
        assert [(g["title"], g["href"], g["link"]) for g in got] == [
            (t, f"/{h}", urljoin("https://toko.example/a/", f"/{h}")) for t, h in inside]

    check()


def test_article_records_among_random_markup():
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    from niaga.functions.html import page_records

    # Text is compared with inner whitespace collapsed, as page text is read.
    word = st.text(alphabet="abc xyz", min_size=1, max_size=8).map(lambda w: " ".join(w.split())).filter(bool)
    article = st.tuples(st.one_of(st.none(), word), st.lists(word, max_size=4))

    @settings(max_examples=40, deadline=None, suppress_health_check=list(HealthCheck))
    @given(st.lists(article, max_size=4), st.booleans())
    def check(articles, close_paragraphs):
        end = "</p>" if close_paragraphs else ""
        body = ""
        for title, paras in articles:
            head = f"<h1>{title}</h1>" if title is not None else ""
            body += "<article>" + head + "".join(f"<p>{p}{end}" for p in paras) + "</article><div>ad<p>skip</p></div>"
        got = page_records(f"<html><body>{body}</body></html>", "article", {"title": "h1", "lead": "p"},
                           ("paragraphs", "p"))
        want = [{"title": t, "lead": ps[0], "paragraphs": ps} for t, ps in articles if t is not None and ps]
        assert got == want

    check()


def test_pages_of_a_large_batch_are_given_back_in_small_parts():
    import pyarrow as pa

    from niaga.functions.html import PAGES_AT_ONCE, records_udf

    html = pa.array(["<article><h1>A</h1><p>b</p></article>", None] * 500)
    parts = list(records_udf("article", {"title": "h1"}, ("texts", "p")).func(iter([html])))
    assert max(map(len, parts)) <= PAGES_AT_ONCE
    assert [r for part in parts for r in part.to_pylist()] == [[{"title": "A", "texts": ["b"]}], []] * 500
