import random
from html.parser import HTMLParser

from pyspark.sql import functions as F

from carepulse.llm.page_text import _article, _text_key, extract_texts, host_templates, main_text, page_blocks, page_texts


class Article(HTMLParser):
    """Blocks of the article element, as the standard library's parser sees them."""

    def __init__(self, page):
        super().__init__()
        self.inside, self.blocks = False, [""]
        self.feed(page)
        self.close()

    def handle_starttag(self, tag, attrs):
        self.inside |= tag == "article"
        self.blocks.append("") if tag in ("p", "h1", "article") else None

    def handle_endtag(self, tag):
        self.inside &= tag != "article"
        self.blocks.append("") if tag in ("p", "h1", "article") else None

    def handle_data(self, data):
        if self.inside:
            self.blocks[-1] += data


def test_articles_of_the_crawl(spark, documents):
    pages = {r.page_id: r for r in spark.read.parquet(f"{documents}/pages.parquet").collect()}
    got = page_texts(spark, documents).collect()
    assert len(got) == len(pages)
    for r in got:
        want = "\n".join(t for b in Article(pages[r.page_id].html).blocks if (t := " ".join(b.split())))
        assert (r.url, r.text, r.n_chars) == (pages[r.page_id].url, want, len(want))


def test_markup():
    page = """<html><head><title>T</title><style>p{}</style></head><body class="has-sidebar"><header>Site</header><NAV><a href=x>Home</a></NAV>
      <div id=cookie-notice>We use cookies</div><main><h1>A &amp; B</h1><p>one <b>bo</b>ld<br>two &lt;3 <!-- no > --> <a title="a > b" href='#'>link</a>
      <p>next<ul><li>item <li>item</ul><script>if (a</p>) "</div>"</script><form><p>Name <input></p></form><div class="user comments"><p>First!</p></div>
      <aside>More</aside>loose</main><footer>&copy; us</footer></body></html>"""
    assert main_text(page) == "A & B\none bold two <3 link\nnext\nitem\nitem\nloose"
    assert main_text("plain & simple") == "plain & simple"
    assert main_text("<div><a>menu</a></div><div>Text with <a>link</a></div><div") == "Text with link"
    assert main_text(None) == main_text("") == main_text("<p></p><!-- open") == ""


def test_names_do_not_hide_the_article():
    for page in ('<article class="post has-sidebar"><p>Text</p></article>', '<main class="search"><p>Text</p></main>', '<div class="content no-sidebar"><p>Text</p></div>',
                 '<main><section id="search"><p>Text</p></section></main>', '<section id=search><p>Text</p></section>', '<div class="widget"><article><p>Text</p></article></div>',
                 '<div class="sidebar"><main><p>Text</p></main></div>', '<article><p>Text</p></article><div class="related"><article><p>Teaser</p></article></div>',
                 '<article><p>Text</p><div class="comments"><article><p>First!</p></article></div></article>', '<p>Text</p><div class="post sidebar"><p>More</p></div>'):
        assert main_text(f"<html><body>{page}</body></html>") == "Text", page


def test_parts_beside_the_article_go():
    for part in ('<div id="comments"><p>First!</p></div>', '<ol class="comment-list"><li>First!</ol>', '<div id="footer">Legal</div>', '<div id="sidebar"><p>More</p></div>',
                 '<div class="site-footer">Legal</div>', '<div class="cookie-banner"><p>We use cookies</p></div>'):
        for page in (f"<main><p>Text</p>{part}</main>", f"<div><p>Text</p></div>{part}", f"<article><p>Text</p>{part}</article>"):
            assert main_text(f"<html><body>{page}</body></html>") == "Text", page
    for page in ('<div class="sidebar-layout"><p>Text</p></div>', '<main><h2 id="comments">Text</h2></main>', '<div id="page-with-sidebar"><p>Text</p></div>', '<p><a href="x">Text</a></p>'):
        assert main_text(page) == "Text", page


def template_by_brute_force(pages):
    """Keys of the template's texts, from whole occurrence vectors over the distinct articles of one host."""
    distinct = list({_article(blocks): blocks for blocks in map(page_blocks, pages)}.values())
    vectors = {}
    for i, blocks in enumerate(distinct):
        for token in ["page", *(("element", x.element) for x in blocks), *(("text", _text_key(x), x.main) for x in blocks)]:
            vectors.setdefault(token, [0] * len(distinct))[i] += 1
        for x in {x.element for x in blocks}:
            assert vectors["element", x][i] == sum(b.element == x for b in blocks)
    structure = [v for token, v in vectors.items() if token[0] != "text"]
    enough = lambda token, v: sum(map(bool, v)) >= (2 if v == vectors["page"] and not token[2] else 10)
    return {token[1] for token, v in vectors.items() if token[0] == "text" and v in structure and enough(token, v)}


def test_templates_equal_brute_force(spark):
    rnd = random.Random(8)
    hosts = {}
    for host, n in {"one": 1, "two": 2, "few": 6, "many": 40}.items():
        hosts[host] = []
        for i in range(n):
            parts = ["<div class=top>Welcome</div>", "<p>We use cookies</p>"]
            parts += [f"<p>{rnd.choice('abcdefgh')} {rnd.randrange(40)}</p>" for _ in range(rnd.randrange(1, 9))]
            parts += ["<div class=offer>Buy now</div><div class=price>Today only</div>"] * (i % 3 == 0) + [f"<main><h2>Summary</h2><p>{i}</p></main>"] * (host == "few") + ["<i>Legal text</i>"]
            hosts[host].append("<body>" + "".join(parts) + "</body>")
    rows = [(f"http://{host}.example/{i}", page) for host, pages in hosts.items() for i, page in enumerate(pages)]
    found = {r.host: set(r.template) for r in host_templates(spark.createDataFrame(rows, "url string, html string").withColumn("host", F.parse_url("url", F.lit("HOST")))).collect()}
    for host, pages in hosts.items():
        assert found.get(f"{host}.example", set()) == template_by_brute_force(pages), host
    many = main_text(hosts["many"][0], found["many.example"])
    assert not any(x in many for x in ("Welcome", "cookies", "Buy", "Today", "Legal")) and many
    assert main_text(hosts["few"][1], found["few.example"]) == "Summary\n1"


def test_texts_of_the_template_go(spark):
    def page(i, extra=""):
        return f"<body><div class=x>Welcome to our site</div><div class=y><p>Story {i % 25}</p><p>Told by many</p>{extra}</div><div class=z>Legal text</div></body>"

    rows = [(i, "http://a.example/1", page(i), "h") for i in range(40)] + [(50 + i, "http://b.example/", page(i), "h") for i in range(3)]
    rows += [(90, None, None, "h"), (91, "::bad::", "", "h"), (91, "::bad::", "", "h"), (None, "http://a.example/2", page(7, "<p>x</p>" * 30_000), None)]
    got = {r.page_id: r for r in extract_texts(spark.createDataFrame(rows, "page_id bigint, url string, html string, host string").repartition(5)).collect()}
    assert got[3].text == "Story 3" and got[51].text == "Story 1"
    assert got[90].text == got[91].text == "" and got[None].text.startswith("Story 7\nx\nx") and got[None].n_chars == len(got[None].text)
    assert extract_texts(spark.createDataFrame([], "page_id bigint, url string, html string")).count() == 0


def test_copies_of_an_article_are_no_template(spark):
    def page(story):
        rows = "".join(f"<tr><td>Row {story} {k}</td></tr>" for k in range(3))
        return (f'<body class="postid-{story}"><div class=x>Welcome to our site</div><div id="post-{story}"><h1>Title {story}</h1><h2 id="setup">Part {story}</h2><p>Story {story}</p>'
                f"<table>{rows}</table></div></body>")

    pages = [(i, f"http://a.example/{i}", page(7)) for i in range(12)] + [(100 + i, f"http://a.example/s{i}", page(20 + i)) for i in range(15)]
    pages += [(200 + i, f"http://b.example/{i}", f'<article id="post-7"><h1>Title</h1><p>Views: {i}</p><section><h2>Part</h2></section></article>' if i < 12 else
               f'<article id="post-{i}"><h1>Title {i}</h1><p>Views: {i}</p><section><h2>Part {i}</h2></section></article>') for i in range(30)]
    pages = spark.createDataFrame(pages * 2, "page_id bigint, url string, html string")  # loaded twice
    got = {r.page_id: r.text for r in extract_texts(pages).collect()}
    assert got[3] == "Title 7\nPart 7\nStory 7\nRow 7 0\nRow 7 1\nRow 7 2"
    assert got[104].startswith("Title 24\nPart 24\nStory 24")
    assert got[203] == "Title\nViews: 3\nPart"
