import time

from pulsesync.llm import html_text

# made-up pages of one host
SHELL = """<!DOCTYPE html><html><head><title>t</title><style>p{{}}</style></head><body><header>Site</header><nav><a href="/">Home {n}</a></nav>
<div class="cookie-notice">We use cookies</div>{main}<aside>Side {n}</aside><div id="comments"><p>Nice {n}</p></div>
<form><input name=q><p>Search</p></form><script>var a = "</p><p>no";</script><footer>&copy; {n}</footer></body></html>"""
ARTICLE = '<article><h1>Title&nbsp;{n}</h1><div class="ad">Buy {n}</div><p>First\n  <b>bold {n}</b>&amp; more<br>line<p>Second &lt;{n}&gt;<ul><li>a{n}<li>b</ul>tail</article>'
WANTED = "Title {n}\nFirst bold {n}& more line\nSecond <{n}>\na{n}\nb\ntail"


def texts(spark, rows):
    frame = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    return {r["page_id"]: (r["text"], r["n_chars"]) for r in html_text.extracted_texts(frame).collect()}


def test_articles_without_their_surroundings(spark):
    pages = [(n, f"http://a.test/{n}", SHELL.format(n=n, main=ARTICLE.format(n=n)), "x") for n in range(20)]
    pages += [(20, "http://a.test/20", SHELL.format(n=20, main=ARTICLE.format(n=20)).split("</article>")[0], "x")]
    out = texts(spark, pages)
    assert {n: t for n, (t, _) in out.items()} == {n: WANTED.format(n=n) for n in range(21)}
    assert all(size == len(text) for text, size in out.values())


def test_fixed_texts_go_when_a_host_marks_no_article(spark):
    pages = [(n, "http://b.test/", f"<body><p>Welcome to our site</p><div><p>Story {n}</p><p>More {n}</p></div></body>", None) for n in range(9)]
    assert {t for t, _ in texts(spark, pages).values()} == {f"Story {n}\nMore {n}" for n in range(9)}


def test_odd_pages(spark):
    out = texts(spark, [(1, None, None, None), (2, "", "", None), (3, None, "plain &eacute; text <", None), (4, "x", "<p " + 'a="' * 3000, None)])
    assert out[1] == out[2] == ("", 0)
    assert out[3] == ("plain é text <", 14)


def test_wrapper_knows_slots_repeats_and_options(spark):
    # made-up pages: the heading never changes, two pages in three have a list, and its first item is always the same
    items = "<ul><li>Same item</li><li>Item {n}</li><li>Other {n}</li></ul>"
    pages = [(n, "http://d.test/", f"<div><h2>Same</h2>{items.format(n=n) if n % 3 else ''}<p>{n}</p></div>", None) for n in range(12)]
    assert {n: t for n, (t, _) in texts(spark, pages).items()} == {n: f"Item {n}\nOther {n}\n{n}" if n % 3 else str(n) for n in range(12)}


def test_copies_of_a_page_are_no_template(spark):
    # made-up pages: most addresses of the host show the same story
    page = "<body><p>Welcome</p><div><h1>Title {n}</h1><p>Story {n}</p></div></body>"
    pages = [(n, f"http://e.test/{n}", page.format(n=max(0, n - 30)), None) for n in range(40)]
    assert {n: t for n, (t, _) in texts(spark, pages).items()} == {n: f"Title {max(0, n - 30)}\nStory {max(0, n - 30)}" for n in range(40)}
    assert texts(spark, pages[:20])[3][0] == "Welcome\nTitle 0\nStory 0"


def test_every_layout_of_a_host_keeps_its_own_article(spark):
    # made-up pages: a few show the story in another element, beside a teaser in the usual one
    usual = [(n, "http://f.test/", f"<body><article>Usual story number {n}</article></body>", None) for n in range(30)]
    other = '<body><main class="report"><p>A much longer report, number {n}</p></main><article>Teaser {n}</article></body>'
    rare = [(n, "http://f.test/", other.format(n=n), None) for n in range(30, 33)]
    out = texts(spark, usual + rare)
    assert all(out[n][0] == (f"Usual story number {n}" if n < 30 else f"A much longer report, number {n}") for n in range(33))


def test_articles_inside_elements_named_like_surroundings(spark):
    # made-up pages
    story = "<h1>Title {n}</h1><p>A long story about {n}</p>"
    shells = [
        '<div class="content no-sidebar"><article>{s}</article></div>',
        '<article class="post category-social">{s}</article>',
        '<form id="aspnet"><nav>Menu</nav><main>{s}</main><aside><article>Other</article></aside></form>',
        '<form><div>{s}</div><div class="site-footer">Imprint</div></form>',
        '<div class="sidebar"><article class="social">{s}</article></div>',
    ]
    pages = [(n, f"http://c{n}.test/", f"<body>{shell.format(s=story.format(n=n))}</body>", None) for n, shell in enumerate(shells)]
    assert {n: t for n, (t, _) in texts(spark, pages).items()} == {n: f"Title {n}\nA long story about {n}" for n in range(len(shells))}


def test_template_texts_inside_the_article_go(spark):
    # made-up pages: the article holds two fixed lines without a telling class
    article = "<article><p>From our own reporters</p><h1>Title {n}</h1><p>Story {n}</p><p>Yes</p><div>Read more of this on Monday</div></article>"
    out = texts(spark, [(n, f"http://g.test/{n}", article.format(n=n), None) for n in range(12)])
    assert {n: t for n, (t, _) in out.items()} == {n: f"Title {n}\nStory {n}\nYes" for n in range(12)}


def test_near_copies_keep_their_text(spark):
    """Invented release notes that differ only in their heading."""
    same = "<p>Restart the service after you install it.</p><p>All settings are kept as they were.</p>"
    rows = [(k, f"https://a.example/{k}", f"<article><h1>Version 1.{k}</h1>{same}</article>") for k in range(4)]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string")
    texts = {r["page_id"]: r["text"] for r in html_text.extracted_texts(frame).collect()}
    assert texts == {k: f"Version 1.{k}\nRestart the service after you install it.\nAll settings are kept as they were." for k in range(4)}


def test_deep_and_broken_markup_neither_crashes_nor_stalls():
    text = lambda html: [line for _, line in html_text.page_blocks(html)[1]]
    assert text("<font>" * 3000 + "one<b> two</b> three") == ["one two three"]
    assert text("<div>" * 3000 + "in" + "<nav>" * 3000 + "menu" + "</nav>" * 3000 + " side" + "</div>" * 3000 + "out") == ["in side", "out"]
    start = time.perf_counter()
    for piece in ('<a "', "<a ='", "<a ", "<", "<!", "<a =\"'>"):
        text(piece * 15_000)
    assert time.perf_counter() - start < 20
    assert text('<p class="x"">kept</p><p>1 < 2') == ["kept", "1 < 2"]
