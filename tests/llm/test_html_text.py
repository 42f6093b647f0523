"""Main text of made-up web pages."""

import pytest

from cratedigger.llm.html_text import extract_main_text, page_text

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head>
<body class="with-sidebar"><header class="site-header"><h1>Site</h1></header><nav><ul><li><a>Home</a><li>About</ul></nav>
<div class="ad">Buy</div><div class="cookie-notice">We use cookies</div>
<article><header class="entry-header"><h1>A &amp; B</h1></header><p><b>First&nbsp;  line<br>goes <i>on</i>
<p>Second &lt;p&gt; &eacute;<div class="share">Share</div><ul><li>One<li>Two</ul><aside>Side</aside><form>Mail <input></form>
<section id="comments"><article><p>Nice post</article></section></article>
<div class="sidebar">More</div><footer>&copy; x</footer></body></html>"""


def test_article_without_its_surroundings():
    assert page_text(PAGE, set()) == "A & B\n\nFirst line goes on\n\nSecond <p> é\n\nOne\n\nTwo"


@pytest.mark.parametrize("tag", ["article", "main"])
@pytest.mark.parametrize("name", ["post type-post category-social", "post-12 comments-open", "tag-alerts", "page no-comments"])
def test_class_words_of_the_article_and_its_wrappers(tag, name):
    text = "An article longer than its comments"
    inner = f'<p>{text}</p><div class="share">Share</div><section class="comments"><article>Nice</article></section>'
    beside = '<div class="related"><article>Other</article></div><div class="comments">Reply</div>'
    assert page_text(f'<{tag} class="{name}">{inner}</{tag}>{beside}', set()) == text
    assert page_text(f'<div class="{name}"><nav>Home</nav><{tag}>{inner}</{tag}>{beside}</div>', set()) == text
    assert page_text(f'<main><div id="{name}"><article class="{name}">{inner}</article>{beside}</div></main>', set()) == text


def test_comments_in_articles_are_no_main_part():
    assert page_text('<div>A long text without an article</div><div id="comments"><article>Nice</article></div>', set()) == (
        "A long text without an article")


def test_site_text_repeated_inside_marked_articles(spark):
    """A notice in every article goes, whatever the number of paragraphs; an article published many times stays."""
    page = '<body><article id="post-{0}" class="post-{0} category-{0}"><h1>Title {0}</h1>{1}<p>Read our terms</p></article></body>'
    rows = [(i, "http://a.example/%d" % i, page.format(i, "".join(f"<p>Part {i} {k}</p>" for k in range(i % 4)))) for i in range(8)]
    rows += [(10 + i, "http://b.example/", f"<nav>{i}</nav><article><p>Same article</p></article>") for i in range(5)]
    out = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [out[i] for i in range(8)] == ["\n\n".join([f"Title {i}", *(f"Part {i} {k}" for k in range(i % 4))]) for i in range(8)]
    assert [out[i] for i in range(10, 15)] == ["Same article"] * 5


def test_template_of_a_site_without_marked_articles(spark):
    """Texts that stand on most pages of a host go; texts of repeated pages and of other hosts stay."""
    body = "<html><body><div><b>Our great site</b></div><div><p>Text {0}</p><p>Call us</p></div></body></html>"
    rows = [(i, "http://a.example/%d" % i, body.format(i), "old") for i in range(6)]
    rows += [(10 + i, "http://b.example/", "<p>Same page</p>", None) for i in range(9)]
    rows += [(30, None, None, None), (31, "", "", ""), (32, "x", "<script>1</script>", ""), (33, None, "just text", "")]
    rows += [(34, "http://c.example", "<p>" + "long " * 50_000, "")]
    out = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()}
    assert [out[i] for i in range(6)] == [f"Text {i}" for i in range(6)]
    assert [out[i] for i in range(10, 19)] == ["Same page"] * 9
    assert [out[i] for i in range(30, 34)] == ["", "", "", "just text"] and len(out[34]) == 249_999
    empty = spark.createDataFrame([], "url string, html string")
    assert extract_main_text(empty).columns == ["url", "html", "text"] and extract_main_text(empty).count() == 0


def test_sections_and_headings_of_articles_stay():
    section = '<section id="{}"><h2 id="Social_structure">{}</h2><p>Prose</p></section>'
    page = "<article><h1>T</h1>" + "".join(section.format(i, i) for i in ("discussion", "related-work", "results")) + (
        '<section id="comments"><h2>Comments</h2><p>Nice</p></section><section id="related"><h2>Related</h2><a>Other</a></section>'
        '<p>So <math><mi>a</mi><mo>=</mo><mn>1</mn><annotation>a=1</annotation></math></p></article>')
    assert page_text(page, set()).split("\n\n") == ["T", "discussion", "Prose", "related-work", "Prose", "results", "Prose", "So a=1"]


def test_headings_shared_by_the_articles_of_a_site(spark):
    page = "<article><h1>Cake {0}</h1><h2>Ingredients</h2><p>Egg {0}</p><h2>Method</h2><p>Bake {0}</p><p>Read our terms of use</p></article>"
    rows = [(i, f"http://a.example/{i}", page.format(i)) for i in range(6)]
    out = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.text for r in out} == {f"Cake {i}\n\nIngredients\n\nEgg {i}\n\nMethod\n\nBake {i}" for i in range(6)}


@pytest.mark.parametrize("tag", ["div", "b", "article", 'p class="comments"'])
def test_a_hundred_thousand_unclosed_tags(tag):
    import tracemalloc
    tracemalloc.start()
    text = page_text(f"<{tag}>" * 100_000 + "deep", set())
    assert text == ("" if "comments" in tag else "deep") and tracemalloc.get_traced_memory()[1] < 300e6
    tracemalloc.stop()
