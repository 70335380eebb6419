from clubhouse.llm import html_text
from clubhouse.llm.html_text import main_text, page_texts

LONG = "many words of the article " * 12


def test_article_without_its_surroundings():
    html = f"""<!DOCTYPE html><html><head><title>T</title><script>var a="<p>no</p>"</script></head><body>
    <nav><ul><li><a href="/">Menu</a></ul></nav><div class="cookie-notice">We use cookies</div>
    <article><h1>The &amp; title</h1><p><b>{LONG}<br>next&nbsp;line<br><p>Short.</p>
    <form>Name <input></form><div id="comments"><p>{LONG}</div></article>
    <aside>More</aside><footer>&copy; site</footer>"""
    assert main_text(html).split("\n") == ["The & title", f"{LONG}next line", "Short."]


def test_dense_part_of_a_page_without_article():
    links = "".join(f"<li><a href='/{i}'>other page {i}</a></li>" for i in range(30))
    html = f"<body><div><ul>{links}</ul></div><div><p>{LONG}</p><p>{LONG}x</p></div></body>"
    assert main_text(html) == f"{LONG.strip()}\n{LONG}x"


def test_head_without_end_tag():
    head = "<!DOCTYPE html><html><head><meta charset=utf-8><title>T</title><script>x()</script>"
    for start in ("<body>", "", "<noscript><style>p{}</style><body>"):
        assert main_text(f"{head}{start}<article><h1>Title</h1><p>{LONG}</article>") == f"Title\n{LONG.strip()}"
    assert main_text(f"{head}Only words") == "Only words"


def test_names_never_drop_the_article():
    text = f"<h1>Title</h1><p>{LONG}</p><h2 id='related-work'>Related work</h2><p class='notice'>{LONG}x</p><h2 id='cookies'>Cookies</h2><p>Few.</p>"
    whole = f"Title\n{LONG.strip()}\nRelated work\n{LONG}x\nCookies\nFew."
    extras = "<div class='share-buttons'>Share this</div><div id='comments'><p>Nice!</p></div>"
    for name in ("content has-sidebar", "elementor-widget-container", "widget", "sidebar-right"):
        assert main_text(f"<body><div class='{name}'><article>{text}{extras}</article></div>") == whole
        assert main_text(f"<body><article><div class='{name}'>{text}{extras}</div></article>") == whole
        assert main_text(f"<body><div class='{name}'>{text}{extras}</div>") == whole
    assert main_text(f"<body><div class='ad'>{LONG}</div><article><h1>Short</h1></article>") == "Short"


def test_thin_sections_and_headings_beside_the_densest_part():
    menu = "".join(f"<li><a href='/{i}'>other page {i}</a></li>" for i in range(9))
    first, second = [f"{i} {LONG}{LONG}".strip() for i in range(10)], [f"{i} A short paragraph of a later section." for i in range(5)]
    sections = "".join(f"<section>{''.join(f'<p>{p}</p>' for p in part)}</section>" for part in (first, second))
    for title in ("<h1>Title</h1>", "<h1><a href='/'>Title</a></h1>", "<div><h1>Title</h1></div>"):
        html = f"<body><div><a href='/'>Home</a> <a href='/x'>News</a><ul>{menu}</ul></div>{title}<div>Intro.{sections}</div><ul>{menu}</ul>"
        assert main_text(html).split("\n") == ["Title", "Intro.", *first, *second]


def test_odd_pages(spark):
    deep = "<div>" * 3000 + "deep"
    odd = [None, "", "plain", "<![if x]>a", "<p>a<p>b", "</div>c<", "<b>a<p>b</b>c</p>", deep, "<table><tr><td>1<td>2</table>"]
    pages = spark.createDataFrame([(i, None, html, 1) for i, html in enumerate(odd)] + [(None, "u", "x", 1)], "page_id long, url string, html string, text int")
    found = {r.page_id: r.text for r in page_texts(pages).collect()}
    assert found == {0: "", 1: "", 2: "plain", 3: "a", 4: "a\nb", 5: "c<", 6: "a\nbc", 7: "deep", 8: "1\n2", None: "x"}
    assert page_texts(pages.limit(0)).count() == 0


def test_unnamed_adverts_and_footers_go(monkeypatch):
    # No element has a class, an id or a telling tag: only the density tells them apart.
    menu = "".join(f"<li><a href='/{i}'>other page {i}</a></li>" for i in range(9))
    text = "".join(f"<p>{i} {LONG}</p>" for i in range(4)) + "<p>Short.</p><h2>Later</h2>" + f"<p>{LONG}x</p>"
    lines = [*(f"{i} {LONG}".strip() for i in range(4)), "Short.", "Later", f"{LONG}x"]
    advert, footer = "<div>Win a free prize today.</div>", "<div>All rights reserved.</div>"
    for page in (
        f"{advert}<h1>Title</h1><div>{text}</div>{footer}",
        f"<ul>{menu}</ul>{advert}<div><h1>Title</h1>{text}</div>{footer}<h3>More pages</h3><ul>{menu}</ul>",
        f"<h1>Title</h1>{text}{advert}{footer}",
        f"<div><div>{advert}</div><div><h1>Title</h1><div>{text}</div></div></div><h3>About</h3>{footer}",
    ):
        assert main_text(f"<body>{page}</body>").split("\n") == ["Title", *lines]
    # A long list of short entries has more text than the article, but far less in each tag.
    entries = "".join(f"<div><b>{i}</b> <i>user</i> <u>wrote</u> <s>a</s> <b>word</b></div>" for i in range(150))
    page = f"<body><div>{entries}</div><div>{text}</div></body>"
    assert main_text(page).split("\n") == lines
    monkeypatch.setattr(html_text, "_density", lambda node, link_share: float(node.chars))
    assert main_text(page).split("\n") != lines


def test_headings_in_the_header_of_an_article():
    header = "<header><h1>The title</h1><p>By somebody</p><h2>Its <i>second</i> line</h2></header>"
    assert main_text(f"<body><header><h1>Site</h1></header><article>{header}<p>{LONG}</p></article>") == f"The title\nIts second line\n{LONG.strip()}"
