from matchlake.llm.main_text import extract, main_text

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body><header><h1>Site</h1></header>
<nav><ul><li><a href="/">Home</a></ul></nav><div id="cookie-notice">We use cookies</div><main><article><h1>Big news</h1>
<p>First <b>para</b>graph, long enough to be running text.<p>Short &amp; sweet.</p><div class="ad">Buy</div>
<form><label>Mail</label></form><ul><li>One<li>Two</ul></article>
<section class="comments"><p>A long comment by a reader, longer than all of the article taken together, on and on.</p></section>
</main><aside>Side</aside><footer>&copy; F</footer></body></html>"""


def test_only_the_article_is_kept():
    want = "Big news First paragraph, long enough to be running text. Short & sweet. One Two"
    assert main_text(PAGE) == want
    assert main_text(PAGE.replace("article>", "div>").replace("main>", "div>")).endswith(want[9:])


def test_odd_pages(spark):
    pages = spark.createDataFrame([(1, "u", None), (2, None, ""), (3, "u", "plain <"), (3, "u", "<p>a<br>b</i></p>" * 2)],
                                  "page_id long, url string, html string")
    assert sorted((r["page_id"], r["text"]) for r in extract(pages).collect()) == [(1, ""), (2, ""), (3, "a b a b"), (3, "plain <")]


def test_names_of_wrappers_lose_no_article():
    article = PAGE[PAGE.index("<article>"):PAGE.index("</article>") + 10]
    want = "Big news First paragraph, long enough to be running text. Short & sweet. One Two"
    outside = '<div class="menu"><a href="/">Home</a></div>%s<div class="footer">All rights reserved</div>'
    for wrapper in ('<div class="has-sidebar">%s</div>', '<div class="content-sidebar-wrap"><main>%s</main></div>',
                    '<form id="aspnetForm">%s</form>', '<div class="with-header"><div>%s</div></div>'):
        assert main_text(outside % (wrapper % article)) == want
        plain = article.replace("article>", "div>")
        assert main_text(outside % (wrapper % plain)).startswith(want[:60])
    headed = article.replace("<h1>Big news</h1>", '<div class="article-header"><h1>Big news</h1></div>')
    assert main_text(headed) == want
    aside = article.replace("</article>", '<div class="sidebar"><p>Read more about us here.</p></div></article>')
    assert main_text(aside) == want
