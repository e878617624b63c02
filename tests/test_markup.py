"""Lenient HTML parsing, card extraction round trips and screen parsing."""

import datetime as dt
import xml.etree.ElementTree as ET

from pyspark.sql import functions as F

import pyarrow as pa

from shelfwise.functions import elements as E
from shelfwise.functions import markup as M
from shelfwise.operators import extract as X

# A product card made up for the test; its img tag is never closed, as browsers allow.
CARD = (
    '<li class="prod_item prod_layer">'
    '<div class="thumb_image"><a href="/p/1"><img data-original="//i.example/a.jpg?s=1" src="//i.example/blank.gif"></a></div>'
    '<p class="prod_name"><a> 노트북 A </a></p>'
    '<p class="price_sect"><a>1,200,000원</a></p>'
    '<div class="info"><a>16GB / 512GB</a></div>'
    "</li>"
)


def page(body, page_id=1, kind="listing", row_no=None, profile_id=None, channel=None):
    return (page_id, kind, "https://example.test/list", 2026070109, dt.datetime(2026, 7, 1, 9), dt.datetime(2026, 7, 1, 9),
            row_no, profile_id, channel, body)


PAGE_SCHEMA = ("page_id long, page_kind string, url string, run_id long, fetched_at timestamp_ntz, "
               "landed_at timestamp_ntz, row_no long, profile_id long, channel string, html string")


def tree(html):
    """The parsed page written out again, each element with its end."""
    elements = M.parse_pages([html]).to_pylist()[0]

    def written(e):
        attrs = "".join(f' {name}="{value}"' for name, value in e["attrs"])
        children = "".join(written(c) + c["tail"] for c in elements[e["pos"] + 1:e["end"]] if c["parent"] == e["pos"])
        return f"<{e['tag']}{attrs}>{e['text']}{children}</{e['tag']}>"

    return written(elements[0])


def cards_of(spark, body):
    return X.extract_product_cards(spark.createDataFrame([page(body)], PAGE_SCHEMA)).orderBy("card_pos").collect()


def test_tree_recovers_like_a_browser():
    assert tree('<p>a &amp; b<p>c<div><span>d</div>e<img src="x&y">') == (
        '<html><p>a & b</p><p>c</p><div><span>d</span></div>e<img src="x&y"></img></html>')
    assert tree("<!DOCTYPE html><html lang=ko><body>a</body></html>") == '<html lang="ko"><body>a</body></html>'
    assert tree(" ") == "<html> </html>"
    assert M.parse_pages(["", None, "x"]).is_null().to_pylist() == [True, True, False]


def test_elements_nested_without_end():
    elements = M.parse_pages(["<b>1</b>" + "<div>" * 50_000 + "x", "<i>2</i>"])
    deepest = elements[0][-1].as_py()
    assert (deepest["text"], deepest["parent"], deepest["end"], len(elements[1])) == ("x", 50_000, 50_002, 2)


def test_truncated_page_drops_the_cut_tag(spark):
    cards = cards_of(spark, "<ul>" + CARD + '<li class="prod_item prod_layer"><p class="prod_name"><a>X</a></p><p cla')
    assert len(cards) == 2
    assert cards[1]["name"] == "X" and cards[1]["price_text"] is None and cards[1]["has_img"] is False


def test_script_bodies_are_text(spark):
    script = '<script>var a = "<li class=\'prod_item prod_layer\'>";</script><ul>'
    assert len(cards_of(spark, script + CARD + "</ul>")) == 1
    assert cards_of(spark, f"<textarea>{CARD}</textarea><title>{CARD}</title>") == []


def test_card_fields_are_the_first_matches_inside_the_card(spark):
    inner = CARD.replace("노트북 A", "<b>inner</b> &amp; more")
    outer = ('<li class="new\tprod_layer prod_item"><p class="prod_names"><a>no</a></p><p class="prod_name"><b><a>deeper</a></b>'
             f"<a>outer</a></p><ul>{inner}</ul></li>")
    got = [(c["name"], c["href"], c["price_text"]) for c in cards_of(spark, "<p class=prod_name><a>before</a></p>" + outer)]
    assert got == [("outer", "/p/1", "1,200,000원"), ("inner & more", "/p/1", "1,200,000원")]


def test_fixture_card_round_trip(spark):
    pages = spark.createDataFrame([page("<html><body><ul>" + CARD + CARD.replace("노트북 A", "노트북 &lt;B&gt;") + "</ul>")],
                                  PAGE_SCHEMA)
    cards = X.extract_product_cards(pages).orderBy("card_pos").collect()
    assert [c["name"] for c in cards] == ["노트북 A", "노트북 <B>"]
    c = cards[0]
    assert (c["price_text"], c["href"], c["has_img"], c["data_original"], c["src"], c["spec"]) == (
        "1,200,000원", "/p/1", True, "//i.example/a.jpg?s=1", "//i.example/blank.gif", "16GB / 512GB")


def test_cards_of_null_empty_and_repeated_pages(spark):
    pages = spark.createDataFrame([page(None, 1), page("", 2), page(CARD, 3), page(CARD, 3)], PAGE_SCHEMA)
    assert X.extract_product_cards(pages).count() == 1


def test_ranked_titles_skip_and_close_up(spark):
    kids = '<div class="card ad"></div>' * 4 + "".join(
        f'<div class="card"><h3 class="card-title"> T{i} </h3></div>' if i != 2 else '<div class="card"></div>'
        for i in range(1, 30)
    )
    pages = spark.createDataFrame([page(f'<div id="resultList">{kids}</div>', kind="results", profile_id=7, channel="edge")],
                                  PAGE_SCHEMA)
    titles = [r["title"] for r in X.extract_ranked_titles(pages).orderBy("rank").collect()]
    assert titles == [f"T{i}" for i in range(1, 21) if i != 2]


def test_seller_rules_and_fallback(spark):
    rules = spark.createDataFrame(
        [("shop", "//div[@id='price']/strong", "//div[@id='delivery']/span", None, None),
         (None, "//strong[@class='price']", "//span[@class='fee']", "//h1[@class='store-head']", "파트너 스토어")],
        "seller string, price_path string, shipping_path string, marker_path string, marker_text string",
    )
    sheet = spark.createDataFrame([(2, "shop"), (3, "other"), (4, "gone"), (5, " shop")], "row_no long, seller string")
    pages = spark.createDataFrame(
        [page('<div id="price"><strong>1,000원</strong></div><div id="delivery"><span>무료배송</span></div>', 1, "seller", 2),
         page('<h1 class="store-head"> 파트너 스토어 </h1><strong class="price">2,000원</strong>', 2, "seller", 3),
         page('<div class="error">없음</div>', 3, "seller", 4),
         page('<div id="price"><strong>1,000원</strong></div>', 4, "seller", 5)],
        PAGE_SCHEMA,
    )
    out = {r["row_no"]: tuple(r)[2:5] for r in X.extract_seller_fields(pages, sheet, rules).collect()}
    assert out[2] == ("seller", "1,000원", "무료배송")
    assert out[3] == ("fallback", "2,000원", None)
    assert out[4] == ("unsupported", None, None)
    assert out[5] == ("unsupported", None, None)


def test_unreadable_rules_mark_their_own_pages(spark):
    paths = {"a": "//b", "b": "//b[contains(@class, 'x')]", "c": "//b/text()", "d": "//b[", "e": "//b[last()]", "f": "//b | //i"}
    rules = spark.createDataFrame([(s, p, "//i", None, None) for s, p in paths.items()],
                                  "seller string, price_path string, shipping_path string, marker_path string, marker_text string")
    sheet = spark.createDataFrame(list(enumerate(paths)), "row_no long, seller string")
    pages = spark.createDataFrame([page("<b class=x>1</b><i>2</i>", i, "seller", i) for i in range(len(paths))], PAGE_SCHEMA)
    got = {r["row_no"]: tuple(r)[2:5] for r in X.extract_seller_fields(pages, sheet, rules).collect()}
    assert got[0] == got[1] == got[4] == ("seller", "1", "2") and len(got) == len(paths)
    assert all(got[i] == ("unsupported", None, None) for i in (2, 3, 5))


def nested(path, text):
    """Markup, made up for the test, in which ``path`` leads to ``text``."""
    markup = text
    for step in reversed(path.removeprefix("//").split("/")):
        tag, _, rest = step.partition("[")
        if rest.startswith("@id"):
            markup = f"<div id={rest[4:-1]}>{markup}</div>"
        else:
            filler = f"<{tag}>no</{tag}>" * (int(rest[:-1]) - 1 if rest else 0)
            markup = f"{filler}<{tag}>{markup}</{tag}>"
    return markup


def test_long_positional_paths_and_thousands_of_rules(spark):
    stores = {
        "deep": ('//*[@id="content"]/div[2]/div[1]/div[2]/div[6]/div/strong', '//*[@id="side"]/div[2]/dl/dd'),
        "list": ('//*[@id="box"]/div[3]/div[2]/ul/li[1]/div[2]/span[1]', '//*[@id="top"]/div[2]/div[2]/button'),
        "sixty": ('//*[@id="a"]' + "/div[2]" * 60, '//*[@id="b"]/span[3]/strong'),
        None: ('//*[@id="main"]/fieldset/div[1]/div/strong/span[2]', '//*[@id="fee"]/div/div/span'),
    }
    marker = '//*[@id="header"]/div/div[1]/a[2]/span'
    rules = [(s, *paths, None if s else marker, None if s else "Store") for s, paths in stores.items()]
    rules += [(f"other{i}", "//b", "//i", None, None) for i in range(2000)]
    sheet = spark.createDataFrame([(i, s or "unknown") for i, s in enumerate(stores)], "row_no long, seller string")
    bodies = [nested(p, "1,000원") + nested(f, "무료") + nested(marker, " Store ") for p, f in stores.values()]
    pages = spark.createDataFrame([page(b, i, "seller", i) for i, b in enumerate(bodies)], PAGE_SCHEMA)
    found = X.extract_seller_fields(pages, sheet, spark.createDataFrame(
        rules, "seller string, price_path string, shipping_path string, marker_path string, marker_text string"))
    assert found._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    assert sorted(tuple(r)[1:5] for r in found.collect()) == [
        (i, "seller" if s else "fallback", "1,000원", "무료") for i, s in enumerate(stores)]


def texts_at(spark, html, paths):
    """The text at each path of the page, found in Spark."""
    rows = spark.createDataFrame([(i, html, path) for i, path in enumerate(paths)], "i int, html string, path string")
    read = (rows.select("i", M.page_elements(F.col("html")).alias("page"), E.location_steps(F.col("path")).alias("steps"))
            .withColumn("found", E.element_at_path(F.col("page"), F.col("steps"))))
    return [r[1] for r in read.select("i", E.all_text(F.col("page"), F.col("found"))).orderBy("i").collect()]


def test_table_siblings_and_decoded_text(spark):
    row = "<table><tr><td>1<td>2<table><tr><td>in</table><tr><th>3<td>4 &amp; 5</table><textarea>a &lt; b</textarea>"
    assert texts_at(spark, row, ["//td[2]", "//tr[2]/td", "//textarea", "//td[3]"]) == ["2in", "4 & 5", "a < b", None]
    assert texts_at(spark, "<select><option>x<option>y</select>", ["//option[2]"]) == ["y"]


def test_paths_find_what_an_xml_library_finds(spark):
    xml = ('<html><body><div id="a"><span>1</span><b class="x y">2</b><span>3<i>4</i>5</span></div><div>6<div id="c/d">'
           '<span class="">7</span></div></div><b>8</b><div id="a"><b>9</b></div></body></html>')
    root = ET.Element("document")
    root.append(ET.fromstring(xml))
    paths = ["/html/body/div", "//div/div", "//div[@id='a']/b", "//div[@id='a']//i", "//div[@id]/span[2]", "//span[last()]",
             "//b[last()]", '//*[@id="c/d"]/span', "//*[@class='']", "//div[.='9']/b", "/body", "//span/b", "/html//div[3]/b",
             "//body/*", "//div//span", "//div[2]//div[1]"]
    found = [root.find("." + path) for path in paths]
    assert texts_at(spark, xml, paths) == [None if e is None else "".join(e.itertext()) for e in found]
    partly = ["//b[contains(@class, 'y')]", "//div[contains(., '7')]/div", "//b[contains(@class,'z')]", None, "b", "//b[1][@x", ""]
    assert texts_at(spark, xml, partly) == ["2", "7", None, None, None, None, None]


def test_screen_parse_malformed_is_none():
    assert M.parse_screen("<hierarchy><node text='a'") is None
    nodes = M.parse_screen("<hierarchy><node text='a&amp;b' class='c'/></hierarchy>")
    assert nodes[1]["text"] == "a&b" and nodes[1]["cls"] == "c"


def test_pages_of_a_large_batch_come_back_in_pieces():
    batch = pa.array([None, "<p>a</p>" * 40_000, "", "<b>" + "x" * 900_000, "<i>1</i>", "<i>2</i>"])
    pieces = list(M._page_elements.func(iter([batch])))
    assert [len(piece) for piece in pieces] == [4, 2]
    assert pa.concat_arrays(pieces).equals(M.parse_pages(batch.to_pylist()))


def test_screens_of_a_large_batch_come_back_in_pieces():
    screen = "<hierarchy>" + "<node text='a'/>" * 20_000 + "</hierarchy>"
    batch = pa.array([screen, None, screen, screen, screen, "<cut"])
    pieces = list(M._screen_nodes.func(iter([batch])))
    assert [len(piece) for piece in pieces] == [5, 1]
    assert pa.concat_arrays(pieces).to_pylist() == [M.parse_screen(xml) for xml in batch.to_pylist()]


def test_a_tag_and_the_text_after_it_are_read_at_once():
    assert len(M._TOKEN.findall("<p>a</p>b<script>if (a<b) c</script>d<br>e<!-- <p> -->f")) == 5


def test_repeated_short_attribute_lists_are_read_once():
    M._parse_short_attrs.cache_clear()
    long_link = "/" + "x" * M.SHORT_ATTRS
    page = f'<p class="name"><a href="{long_link}">A</a></p>'
    first, second = M.parse_pages([page, page]).to_pylist()
    assert first == second
    assert [dict(e["attrs"]) for e in first] == [{}, {"class": "name"}, {"href": long_link}]
    read = M._parse_short_attrs.cache_info()
    assert (read.hits, read.misses) == (1, 1)  # long lists, such as links, are not kept
