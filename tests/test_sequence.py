"""Order-dependent screen rules on hand-made screens."""

from shelfwise.operators import sequence as S
from shelfwise.plans.option_catalog import screen_options

# An option sheet as a UI dump (made up for the test).
FIXTURE_SCREEN = """<hierarchy>
  <node text="옵션 선택"/>
  <node text="(품절)"/>
  <node text="*사과 1kg"/>
  <node text="9,900원 12,000원"/>
  <node text="재입고 알림" class="android.widget.Button" bounds="[10,20][31,41]"/>
  <node text="배 2kg"/>
  <node text="1"/>
  <node text="5,000원"/>
  <node text="장바구니 담기" class="android.widget.Button" bounds="[0,90][100,110]"/>
</hierarchy>"""


def screen(*texts):
    body = "".join(f'<node text="{t}"/>' for t in texts)
    return f"<hierarchy>{body}<node text='장바구니 담기'/></hierarchy>"


def screens_df(spark, xmls, name="p"):
    rows = [(i, 1, i, name, None, x) for i, x in enumerate(xmls)]
    return spark.createDataFrame(rows, "screen_id long, session_id long, screen_no int, product_name string, "
                                       "category string, xml string")


def texts_of(df, sid):
    return [r["text"] for r in df.where(f"screen_id = {sid}").orderBy("pos").collect()]


def test_carry_sold_out(spark):
    df = screens_df(spark, [screen("(품절)", "담기", "1", "*사과", "(품절)")])
    assert texts_of(S.carry_sold_out(df), 0) == ["(품절) 사과"]


def test_pairs_walk_back_in_steps_of_two(spark):
    df = screens_df(spark, [
        screen("옵션 선택", "사과", "9,900원", "배", "5,000원"),
        screen("사과", "9,900원", "안내"),
        screen("사과", "할인 9,900원"),
        screen("5,000원", "배", "3,000원"),
    ])
    pairs = {}
    for r in S.pair_names_with_prices(df).collect():
        pairs.setdefault(r["screen_id"], []).append((r["pair_no"], r["option_name"], r["price_text"]))
    assert sorted(pairs[0]) == [(1, "사과", "9,900원"), (2, "배", "5,000원")]
    assert 1 not in pairs and 2 not in pairs
    assert pairs[3] == [(1, "배", "3,000원")]


def test_texts_after_anchor(spark):
    df = screens_df(spark, ["<h><n text='a'/><n text='X'/><n text='b'/><n text='X'/></h>"])
    assert texts_of(S.texts_after_anchor(df, "X"), 0) == ["b", "X"]
    assert texts_of(S.texts_after_anchor(df, "Z"), 0) == ["a", "X", "b", "X"]


def test_fixture_screen_options(spark):
    df = screens_df(spark, [FIXTURE_SCREEN], "과일 3종")
    names = spark.createDataFrame([("과일 3종",)], "product_name string")
    rows = sorted(tuple(r)[1:7] for r in screen_options(df, names).collect())
    assert rows == [
        ("(품절) 사과 1kg", "9,900", "옵션", "12,000", "17%", "9,900"),
        ("배 2kg", "5,000", "옵션", "5,000", None, None),
    ]


def test_label_option_groups_without_kind(spark):
    df = screens_df(spark, [screen("사과", "9,900원", "배", "5,000원"), screen("사과", "9,900원")])
    labels = {r["screen_id"]: r["kind"] for r in S.label_option_groups(S.screen_pairs(df), "").collect()}
    assert labels == {0: "옵션", 1: ""}
