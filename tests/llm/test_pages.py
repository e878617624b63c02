"""Main text of made-up pages, and URL rules against plain string tests."""

import random
import time
from urllib.parse import quote

import pytest
from pyspark.sql import functions as F

from shelfwise.llm import main_text
from shelfwise.llm.url_rules import Rule, UrlAutomaton, canonical_host, canonical_path, judge

LONG = "This sentence of the article goes on for quite a while, so that its line is plainly content."
MENU = "<ul><li><a href='/'>Home</a></li><li><a href='/n'>News &amp; more</a></li></ul>"
PAGES = {
    "elements": (f"<nav>{MENU}</nav><article><h1>Title</h1><p>{LONG}<p>Short.<br>One\n\tmore<b>over</b> &eacute;"
                 f"</article><footer>{LONG}</footer>", f"Title {LONG} Short. One moreover é"),
    "classes": (f"<div class='top-menu'>{MENU}</div><div id=content><h2>Title</h2><div><p>{LONG}</p><p>So.</p></div>"
                f"</div><div class='reader-comments'><p>{LONG} {LONG}</p></div><div class=sideBar>{LONG}</div>",
                f"Title {LONG} So."),
    "scripts": (f"<script>var a='</p><p>{LONG}'</script><style>p{{}}</style><main><p>{LONG}</p>"
                f"<form><p>{LONG}</p></form></main>", LONG),
    "unclosed": (f"<body class=has-sidebar><div class=ad>Buy</div><article><p><b>{LONG}<br><p>End.", f"{LONG} End."),
    "subject in the class": (f"<article class='post category-cookies comments-open'><p>{LONG}</p></article>", LONG),
    "subject of a container": (f"<div class='post tag-search comments-open'><p>{LONG}</p><p>So.</p></div>", f"{LONG} So."),
    "heading with an id": (f"<article><h2 id='related-work'>Related work</h2><p>{LONG}</p></article>",
                           f"Related work {LONG}"),
    "code comments": (f"<article><p>{LONG}</p><pre><span class='token comment'># one</span>\nf(x) "
                      f"<i class=hljs-comment># two</i></pre></article>", f"{LONG} # one f(x) # two"),
    "formula": (f"<article><p>{LONG} So <math><semantics><mrow><mi>a</mi><mo>=</mo><msup><mi>b</mi><mn>2</mn></msup>"
                f"</mrow><annotation>a=b^2</annotation></semantics></math> holds.</p></article>", f"{LONG} So a=b2 holds."),
    "prose under a doubtful name": (
        f"<article><p>{LONG}</p><section id=related-work><h3>Others</h3><p>{LONG}</p></section><p class=notice>Short.</p>"
        f"<div class='related'>{MENU}</div><div class=cookie-notice>{LONG}</div></article>", f"{LONG} Others {LONG} Short."),
    "layout around the article": (f"<div class='sidebar-right'><h1>Title</h1><p>{LONG}</p></div>", f"Title {LONG}"),
    "article in sibling parts": (
        f"<div><a href='/'>Home</a></div><div><h1>Title</h1>{f'<p>{LONG * 4}</p>' * 22}</div><div>Between.</div>"
        f"<div><h2>Last</h2><p>One.</p><p>{LONG * 4}</p><p>Two.</p><p>Three.</p></div><div>2020</div>",
        f"Title {f'{LONG * 4} ' * 22}Between. Last One. {LONG * 4} Two. Three."),
    "two articles": (f"<article>{f'<p>{LONG}</p>' * 30}</article><article><h2>Next</h2><p>{LONG}</p><p>So.</p></article>",
                     f"{f'{LONG} ' * 30}Next {LONG} So."),
    "one form around the page": (
        f"<form id=aspnetForm><ul class=menu><li><a href='/'>Home</a></ul><div><h2>Title</h2><p>{LONG}</p><p>{LONG}</p></div>"
        f"<form class=search><label>Search</label></form></form>", f"Title {LONG} {LONG}"),
    "article in a form": (f"<form><div class=menu>{MENU * 9}</div><article><p>{LONG}</p></article></form><div>{LONG}</div>",
                          f"{LONG} {LONG}"),
    "comment form": (f"<div><h2>Title</h2><p>{LONG}</p></div><form><p>{LONG[:80]}</p><textarea></textarea></form>",
                     f"Title {LONG}"),
    "featured article": (f"<div class='post promoted'><h2>Title</h2><p>{LONG}</p></div><div class=promoted>{LONG}</div>",
                         f"Title {LONG}"),
    "header of the main part": (f"<header>Site</header><main><header><h1>Title</h1></header><p>{LONG}</p></main>",
                                f"Title {LONG}"),
    "declaration": (f"<![if IE]><p>{LONG}</p>", None),
    "no markup": ("just  text", "just text"),
    "empty": ("", ""),
    "null": (None, ""),
    "only menus": (f"<nav>{MENU}</nav>", ""),
}


@pytest.mark.parametrize("name", PAGES)
def test_main_text(name):
    page, want = PAGES[name]
    got = main_text.main_text(page)
    assert got == want if want is not None else LONG in got


def test_deep_nesting_takes_no_square_time():
    for page in ("<div>" * 100_000, "<div class=menu>" * 100_000, "<div>x" * 100_000 + "</p>" * 100_000):
        start = time.monotonic()
        main_text.main_text(page + LONG)
        assert time.monotonic() - start < 20


def test_long_articles_are_kept_whole(spark):
    words = [f"w{i}" for i in range(60_000)]
    page = "<article>" + "".join(f"<p>{' '.join(words[i:i + 40])}</p>" for i in range(0, 60_000, 40)) + "</article>"
    df = spark.createDataFrame([(1, page), (2, None)], "page_id long, html string")
    got = {r[0]: r[1] for r in df.select("page_id", main_text.extract(F.col("html"))).collect()}
    assert got == {1: " ".join(words), 2: ""}


RULES = [Rule("net/", "block"), Rule("example.net/en/", "allow"), Rule("com/a*z/", "block"), Rule("é.org/", "allow"),
         *[Rule(f"host{i}.org/p{i}/", "block") for i in range(40)]]


def plain_rule(host, path):
    def fits(rule):
        name, _, prefix = rule.text.partition("/")
        if "*" in prefix:
            head = path[1:].split("/")
            return (host == name or host.endswith("." + name)) and len(head) > 1 and (
                head[0].startswith("a") and head[0].endswith("z") and len(head[0]) > 1)
        return (host == name or host.endswith("." + name)) and path.startswith("/" + prefix)

    return max((r for r in RULES if fits(r)), key=lambda r: len(r.text), default=None)


def test_rules_equal_plain_tests(spark):
    rng = random.Random(8)
    hosts = ["net", "x.NET", "example.net", "m.example.net", "myexample.net", "q.com", "com", "é.org", "host7.org",
             "a.host39.org", "org", ""]
    paths = ["", "/", "/en/1", "/en", "/abz/", "/a/z/", "/az/x.net/", "/p7/", "/p39/x", "/" + quote("é") * 3000]
    urls = [f"http://{rng.choice(hosts)}{rng.choice(paths)}{rng.choice(('', '?q=/en/', '#://net/'))}" for _ in range(500)]
    urls += [None, "", "net/en", "://net/", "a://b://c/d", "http://x.net?y/", "HTTP://A.Net/\nB"]
    df = spark.createDataFrame([(u, "x") for u in urls], "url string, rule string")
    parts = df.select("url", canonical_host(F.col("url")).alias("host"), canonical_path(F.col("url")).alias("path"))
    rows = parts.withColumn("judged", judge(RULES, F.col("host"), F.col("path"))).collect()
    for r in rows:
        rest = r["url"].split("://", 1)[1] if r["url"] and "://" in r["url"] else ""
        cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        tail = min([rest.find(c, cut) for c in "?#" if c in rest[cut:]], default=len(rest))
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:cut])
        assert (r["host"], r["path"]) == (host, rest[cut:tail])
        want = plain_rule(host, r["path"])
        assert tuple(r["judged"]) == ((want.text, want.verdict) if want else (None, "allow")), r["url"]


def test_many_rules_take_many_words():
    assert UrlAutomaton(RULES).words > 5
