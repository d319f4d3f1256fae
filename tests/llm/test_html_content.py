from duewatch.llm.html_content import extract_pages, main_text

# An invented page with everything that is not its article.
PAGE = """<!DOCTYPE html><html><head><title>Name</title><style>p{}</style><script>var x = "</p>";</script></head><body>
<header><h1>Site</h1></header><nav><ul><li>Home<li>News</ul></nav><div class="cookie-notice">We use cookies.</div>
<article><h1>On &amp; on</h1><p>A first, rather long paragraph of the article,\n with <b>bold</b> words.<p>Short.</p>
<div class="ad">Buy now!</div><form>Name <input></form><p>Another long paragraph that ends the article here.</p>
<section id="comments"><p>First!</p></section></article><aside>Also read this</aside><footer>&copy; us</footer></body></html>"""
TEXT = "On & on A first, rather long paragraph of the article, with bold words. Short. Another long paragraph that ends the article here."


def test_only_the_article_is_left():
    assert main_text(PAGE) == TEXT


def test_the_article_is_found_without_its_element():
    page = PAGE.replace("<article>", "<div><div>").replace("</article>", "</div></div>")
    assert main_text(page) == TEXT


def test_names_of_wrappers_hide_no_article():
    for name in ("layout no-sidebar", "with-comments", "page_has-banner", "content-sidebar", "search widget"):
        for page in (PAGE, PAGE.replace("<article>", "<div>").replace("</article>", "</div>")):
            wrapped = page.replace("<header>", f'<div class="{name}"><div id="{name}"><header>').replace("</footer>", "</footer></div></div>")
            assert main_text(wrapped) == TEXT


def test_odd_pages(spark):
    html = [None, "", "<p>", "no tags", "<p>cut off <b>in the mid", "<<>>&&&;", "<nav>Home", PAGE]
    rows = [(i, None, text, "x") for i, text in enumerate(html)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = {r.page_id: (r.text, r.n_chars) for r in extract_pages(pages).collect()}
    texts = ["", "", "", "no tags", "cut off in the mid", found[5][0], "", TEXT]
    assert found == {i: (text, len(text)) for i, text in enumerate(texts)}
    assert extract_pages(pages.limit(0)).count() == 0


LONG = "A long paragraph about the work, which goes on for more than a line and says what there is to say about it."


def test_names_made_from_headings_hide_nothing():
    parts = [
        '<h2 id="search-methods">Search methods</h2>',
        f'<section id="related-work"><h2>Related work</h2><p>{LONG}</section>',
        f'<section id="search"><h2>Search</h2><p>{LONG}</section>',
        '<p class="share-price">The price of a share fell.',
    ]
    page = f"<article><h1>Title</h1><p>{LONG}</p>{f'<p>{LONG}</p>'.join(parts)}<p>{LONG}</p></article>"
    text = main_text(f"<body><nav><a>Home</a></nav>{page}</body>")
    assert text.count(LONG) == 7
    assert all(words in text for words in ("Search methods", "Related work", "The price of a share fell."))


def test_a_form_around_the_page_is_a_wrapper():
    wrapped = PAGE.replace("<header>", "<form><header>").replace("</footer>", "</footer></form>")
    assert main_text(wrapped) == TEXT
    assert main_text(f"<body><form><h1>Title</h1><p>{LONG}</p></form></body>") == f"Title {LONG}"


def test_omitted_tags():
    assert main_text(f"<!DOCTYPE html><title>Name</title><h1>Title</h1><p>{LONG}") == f"Title {LONG}"
    assert main_text(f"<html><head><title>Name</title><meta charset=utf-8><p class=ad>Buy!<p>{LONG}<ul><li>One<li>Two</ul>") == f"{LONG} One Two"


def test_long_comments_are_left_out():
    comments = f'<div class="comment-list">{f"<article><p>{LONG}</p></article>" * 9}</div>'
    assert main_text(f"<body><article><h1>Title</h1><p>{LONG}</p>{comments}</article></body>") == f"Title {LONG}"


def test_density_finds_menus_without_names():
    # Only the clusters tell these links from a list that belongs to the article.
    menu = "<ul>" + "".join(f'<li><a href="/{i}"><b>Go {i}</b></a></li>' for i in range(12)) + "</ul>"
    items = "<ul>" + "".join(f"<li>{LONG} {i}</li>" for i in range(3)) + "</ul>"
    text = main_text(f"<body><article><h1>Title</h1><p>{LONG}</p>{items}{menu}<p>{LONG}</p></article></body>")
    assert text == f"Title {LONG} {LONG} 0 {LONG} 1 {LONG} 2 {LONG}"
    page = f"<body><div>{menu}</div><div><div><h1>Title</h1></div><div>{f'<p>{LONG}</p>' * 5}</div></div><div>{menu}</div></body>"
    assert main_text(page) == " ".join(["Title", *[LONG] * 5])


def test_time_is_linear_in_open_elements():
    page = "<div>word " * 100_000
    assert main_text(page) == " ".join(["word"] * 100_000)
