"""Articles are found whole, without the parts around them. All pages are made up."""

from __future__ import annotations

import time

import pytest

from ledgerlake.llm.main_text import extract_pages, main_text

LONG = "Some plain words that make up a paragraph of the article, with a few more words to give it length."
NAV = '<nav><ul><li><a href="/a">Home</a></li><li><a href="/b">News</a></li></ul></nav>'


@pytest.mark.parametrize("page,text", [
    ("", ""), ("plain", "plain"), ("<p>a &amp; b\n\n c</p>", "a & b c"), ("<div", "<div"),
    (f"<html><body>{NAV}<article><h1>T</h1><p><b>One {LONG}<br><p>Two&nbsp;x</p></article>"
     f"<footer>&copy; me</footer></body></html>", f"T\nOne {LONG}\nTwo x"),
    (f'<body class="has-sidebar"><div class="cookie-notice">{LONG * 3}</div><div id="c"><h2>T</h2><p>{LONG}</p>'
     f'<p>x</p><p>{LONG}</p></div><div class="comments"><p>{LONG * 5}</p></div><script>a="</p>"</script>'
     f'<form>{LONG}</form></body>', f"T\n{LONG}\nx\n{LONG}"),
    (f"<article><h1>T</h1><p>{LONG}</article>", f"T\n{LONG}"),
    (f'<div class="content has-sidebar"><article><h2 id="search-results">S</h2><p>{LONG}</p><section id="related-work">'
     f'<p>R {LONG}</p></section><div id="notice">N</div><div class="ad">Buy</div></article></div>',
     f"S\n{LONG}\nR {LONG}\nN"),
    (f'<div class="widget"><main><h2 id="share">S</h2><p>{LONG}</p></main></div><div class="related-posts">x</div>',
     f"S\n{LONG}"),
    (f'<div><p>{LONG}</p><p>{LONG}</p></div><aside><article>Teaser</article></aside>', f"{LONG}\n{LONG}"),
    (f'<article><header><h1>T</h1><p>By me</p></header><p>If <math><mi>x</mi><mo>=</mo><mn>1</mn></math>, {LONG}</p></article>'
     f'<header><h2>Site</h2></header>', f"T\nIf x=1, {LONG}"),
    (f"<p title=it's>{LONG}</p><p>1 < 2</p>", f"{LONG}\n1 < 2"), (f'<p>{LONG}</p><a href="x>y</a>', f"{LONG}\ny"),
])
def test_pages(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize("area", ['<div class="comments">{}</div>', '<section id="user-comments">{}</section>',
                                  '<div class="comments-section">{}</div>', '<div id="disqus_thread"><div>{}</div></div>'])
@pytest.mark.parametrize("comment", ["<article><p>{}</p></article>", "<p>{}</p>", '<li class="comment"><p>{}</p></li>'])
@pytest.mark.parametrize("article", ["<article>{}</article>", '<div class="post">{}</div>', "<main>{}</main>"])
def test_comments_longer_than_the_article(area, comment, article):
    comments = area.format("".join(comment.format(f"Comment {i}. {LONG * 3}") for i in range(9)))
    text = f"<h1>T</h1><p>{LONG}</p><p>{LONG}</p>"
    assert main_text(f"<body>{NAV}{article.format(text)}{comments}</body>") == f"T\n{LONG}\n{LONG}"
    assert main_text(f"<body>{article.format(text + comments)}</body>") == f"T\n{LONG}\n{LONG}"


@pytest.mark.parametrize("part", ['<a b="', "<a '", "<a <", "<!", "<", "<a b='x\" ", '<p title="a>b">x', "<!--"])
def test_broken_tags_take_linear_time(part):
    begin = time.process_time()
    main_text(f"<p>{LONG}</p>" + part * (1_000_000 // len(part)))
    assert time.process_time() - begin < 15


@pytest.mark.parametrize("around", ["<div>{}</div>", "{}", "<div><div>{}</div></div>"])
def test_sections_of_unequal_density(around):
    sections = [[(letter * 9 + " ") * (size // 10) for _ in range(8)] for letter, size in zip("abc", (250, 240, 230))]
    sections.append(["A short end."])
    page = "".join("<section>" + "".join(f"<p>{p}</p>" for p in s) + "</section>" for s in sections)
    links = "<div>" + '<a href="/x">Some other page</a> ' * 9 + "</div>"
    assert main_text(f"<body>{links}{around.format(page)}{links}</body>") == "\n".join(
        p.strip() for s in sections for p in s)
    assert main_text(f"<body>{around.format(page)}</body>") == "\n".join(p.strip() for s in sections for p in s)


def test_table(spark):
    rows = [(1, "u", None), (2, None, "<p>é🙂"), (2, None, "<p>é🙂"), (None, "u", "<b>" * 3000 + "deep")]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert [(r.page_id, r.url, r.text, r.n_chars) for r in extract_pages(df).collect()] == [
        (1, "u", "", 0), (2, None, "é🙂", 2), (2, None, "é🙂", 2), (None, "u", "deep", 4)]
