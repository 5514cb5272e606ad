"""Main text of small made-up pages, and minimum cuts against all labellings."""

import html
import itertools
import random
import time

from starloom.llm import html_text

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="</p><p>no";</script></head><body class="main content"><header><a href=/>Home</a></header>
<nav><ul><li><a href="/a">The first</a><li><a href="/b">and second</a></ul></nav><div class="cookie-notice">We use cookies. Please accept them now.</div>
{open}<h1>A title &amp; more</h1><p><b>One  two&nbsp;three.<br>Four<p>Ti.</p><div id="ad-1">Buy this great thing today, it is cheap.</div><!-- <p>hidden</p> --><p>The last
paragraph, which has a few more words than others.</p>{close}
<section id="comments"><article class=comment><p>I think that this is a great post, thank you for it.</p></article></section>
<aside>Read also: other things that we wrote.</aside><form><label>Name</label><input><button>Send</button></form><footer>&copy; 2020 &middot; All rights reserved.</footer>"""
TEXT = "A title & more One two three. Four Ti. The last paragraph, which has a few more words than others."


def test_article_only():
    for tag in ("article", "main"):
        assert html_text.main_text(PAGE.replace("{open}", f"<{tag}>").replace("{close}", f"</{tag}>")) == TEXT
    assert html_text.main_text(PAGE.replace("{open}", '<div class="post-body">').replace("{close}", "</div>").replace("main content", "x")) == TEXT


def test_page_without_marks_uses_text_and_neighbours():
    page = "<div><a href=/>Home</a></div><div><a href=/n>News</a></div><div><p>" + "</p><p>".join(["Some words make a sentence that is long enough to be read. " * 2, "Short one", "And more of the words that make a sentence, as above, to the end."]) + "</p></div>"
    assert html_text.main_text(page).startswith("Some words") and "Short one" in html_text.main_text(page)


def test_elements_named_like_raw_ones():
    for icon in ('<svg-icon name="menu"></svg-icon>', "<template-card>", '<svg viewBox="0 0 9 9" title="a>b"/>', "<svg/>", "<svg><path d=''/></svg>", "<style-guide></style-guide>"):
        assert html_text.main_text(PAGE.replace("<nav>", f"<nav>{icon}").replace("{open}", f"{icon}<article>").replace("{close}", "</article>")) == TEXT, icon


def test_article_inside_marked_wrappers():
    wrappers = ['<form id="aspnetForm">', '<div class="content-sidebar-wrap">', '<div class="has-sidebar">', '<form><div class="has-sidebar no-ads">', '<div class="sidebar">']
    for wrapper in wrappers:
        page = PAGE.replace("</header>", "</header>" + wrapper).replace("{open}", "<article>").replace("{close}", "</article>")
        assert html_text.main_text(page) == TEXT, wrapper
    assert html_text.main_text(PAGE.replace("{open}", '<article class="post category-social">').replace("{close}", "</article>")) == TEXT
    words = "Some words make a sentence that is long enough to be read by all who come here."
    for wrapper in wrappers[:4]:
        assert html_text.main_text(f"<body><nav><a href=/>Home</a></nav>{wrapper}<div><p>{words}</p><p>{words}</p></div><footer>All rights reserved.</footer>") == f"{words} {words}", wrapper


def test_side_parts_stay_out():
    post = "<article><p>" + "A few words of the article. " * 9 + "</p>{}</article>"
    for part in ('<form class="x"><p>Subscribe to our letter and get all the news by mail.</p></form>', '<div class="related-posts"><article><p>Another post that you may like to read.</p></article></div>'):
        assert "letter" not in (text := html_text.main_text(post.format(part))) and "Another" not in text and text
    assert html_text.main_text('<nav><a href="/a">One</a></nav><footer><div class="footer-content">All rights reserved.</div></footer>') == ""


def test_odd_pages(spark):
    pages = [None, "", "plain text only, without any markup at all.", "<p>a < b and c", "<div" * 2000, "<script>never closed <p>x</p>", "<p>" + "long " * 50000 + "</p>", "</p></div>&#x41;&bogus; end of the text here."]
    df = spark.createDataFrame([(i, h, "clash") for i, h in enumerate(pages)], "page_id long, html string, text string")
    got = {r["page_id"]: r["text"] for r in html_text.extract_text(df).collect()}
    assert [got[i] for i in (0, 1, 2, 5)] == ["", "", pages[2], ""] and got[6] == ("long " * 50000).strip() and got[7] == "A&bogus; end of the text here."
    assert html_text.extract_text(df.limit(0)).count() == 0


def test_quotes_and_comments():
    """Quotes open a value only after an equals sign; empty comments end at once."""
    assert html_text.main_text("<p title=Bob's>First one.</p><p>We don't know.</p><p>Last one.</p>") == "First one. We don't know. Last one."
    for odd in ("<!-->", "<!--->", "<!-- a > b --!>", '<hr class="x"">', "<hr title='a > b'>", "<hr alt=>", '<hr data-x = "a > b">'):
        assert html_text.main_text(PAGE.replace("{open}", f"{odd}<article>{odd}").replace("{close}", f"{odd}</article>")) == TEXT, odd
    assert html_text.main_text("<h1>A title</h1><p>One.</p><p>Two words.</p><p>Three.</p>") == "A title One. Two words. Three."
    assert "sought" in html_text.main_text("<article><p>Some text.</p><p class='search-term'>What was sought.</p><p>More text.</p></article>")


def test_generated_pages():
    """Made-up pages of known article text between side parts, with awkward attributes, comments and unclosed tags."""
    rnd = random.Random(7)
    word = lambda: rnd.choice(["we", "don't", "know", "l'été", "a&amp;b", "&quot;so&quot;", "x&lt;y", "Ünder", "the", "of", "5", "—"])
    sentence = lambda n: " ".join(word() for _ in range(n)).capitalize() + rnd.choice(".?!")
    odd = lambda: rnd.choice(["", "", "<!-->", "<!-- it's <p>not</p> here -->", "<script>if (a<b) c='</p>'</script>", "<img alt=it's>", '<hr title="a>b"">', "<style>p>a{}</style>"])
    side = lambda: rnd.choice([
        "<nav><ul><li><a href=/a>{}</a><li><a href='/b'>{}</a></ul></nav>", "<aside>{} {}</aside>", "<div class='ad'>{} {}</div>", "<div class=\"cookie-notice\"><p>{}<p>{}</div>",
        "<form action=/q><label>{}</label><button>{}</button></form>", "<section id=comments><p>{}</p><p>{}</p></section>"]).format(sentence(4), sentence(9))
    for _ in range(300):
        texts = [sentence(rnd.choice((1, 3, 12, 60))) for _ in range(rnd.randint(1, 9))]
        inside = "".join(odd() + rnd.choice(["<p>{}</p>", "<p class=lead>{}", "<p title=Bob's><b>{}</b></p>", "<h2>{}</h2>", "<div><p>{}</p></div>"]).format(t) for t in texts)
        page = f"<html><title>{word()}</title><body>{side()}{odd()}<article>{inside}</article>{odd()}{side()}{side()}<footer>{sentence(5)}</footer>"
        assert html_text.main_text(page) == " ".join(map(html.unescape, texts)), page


def test_time_grows_with_length():
    def seconds(page):
        start = time.process_time()
        html_text.main_text(page)
        return time.process_time() - start

    for part in ("<div ", "<!", "</", "<script ", "<a b='", '<a b="', "<svg ", "<div><p>A few words.</p></div><p>Home</p>", "<p>Some more words than there were before, and on they go.</p><p>x</p>"):
        assert seconds(part * 16000) < 12 * seconds(part * 4000) + 0.3, part


def test_minimum_cut_is_cheapest():
    rnd = random.Random(4)
    for _ in range(200):
        n = rnd.randint(1, 7)
        scores = [rnd.uniform(-3, 3) for _ in range(n)]
        edges = [(a, b, rnd.uniform(0, 2)) for a in range(n) for b in range(a) if rnd.random() < 0.5]

        def cost(labels):
            return sum(abs(s) for s, x in zip(scores, labels) if (s > 0) != x) + sum(c for a, b, c in edges if labels[a] != labels[b])

        best = min(map(cost, itertools.product([False, True], repeat=n)))
        assert abs(cost(html_text.minimum_cut(scores, edges)) - best) < 1e-6
        assert abs(cost(html_text.cheapest_labels(scores, edges)) - best) < 1e-6
