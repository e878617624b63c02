"""Daily product/option sheet jobs.

The sheet has one row per ``row_no``: ``obs_date``, ``product_name``,
``option_name``, ``option_price``, ``kind``, ``list_price``,
``discount_rate``, ``sale_price``.  Rows may land days late and blocks may
be pasted twice, so nothing here relies on ``row_no`` being in date order.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfwise.functions.text import ascii_digits_number, delete_all, fullmatch, strip

SHEET_COLUMNS = [
    "row_no", "obs_date", "product_name", "option_name", "option_price", "kind",
    "list_price", "discount_rate", "sale_price",
]
CONTENT_COLUMNS = SHEET_COLUMNS[1:]
TEXT_COLUMNS = SHEET_COLUMNS[2:]

OPTION_KIND = "옵션"  # option
SOLD_OUT = "(품절)"  # sold-out marker
# Delivery labels removed from passed-through option names and kinds.
DELIVERY_LABELS = ("빠른배달", "새벽도착")

# Product names that need an option lookup on the app: option, pick N,
# N kinds, N bunches, choice, pick-and-mix, '~', BEST N, '/'.
LOOKUP_PATTERNS = ("옵션", "택[0-9]+", "[0-9]+종", "[0-9]+송이", "선택", "골라담기", "~", r"BEST\s*[0-9]+", "/")


def latest_day(sheet: DataFrame) -> Column:
    """Scalar subquery: the latest obs_date of the sheet."""
    return sheet.select(F.max("obs_date")).scalar()


def as_of_column(sheet: DataFrame, as_of=None) -> Column:
    return F.lit(as_of).cast("date") if as_of is not None else latest_day(sheet)


def drop_blank_names(sheet: DataFrame) -> DataFrame:
    """Rows whose product_name holds a character other than white space."""
    return sheet.where(F.col("product_name").isNotNull() & (strip(F.col("product_name")) != ""))


def filter_day(sheet: DataFrame, as_of=None, days_back: int = 0) -> DataFrame:
    """Rows of ``as_of`` minus ``days_back`` days (as_of defaults to the latest day)."""
    day = F.date_sub(as_of_column(sheet, as_of), days_back)
    return sheet.where(F.col("obs_date") == day)


def needs_lookup(name: Column, patterns=LOOKUP_PATTERNS) -> Column:
    """Case-sensitive search for any of the lookup patterns (ASCII digits)."""
    return F.coalesce(name.rlike("(?U)" + "|".join(f"(?:{p})" for p in patterns)), F.lit(False))


def route_by_name_pattern(sheet: DataFrame, patterns=LOOKUP_PATTERNS) -> DataFrame:
    return sheet.withColumn("needs_lookup", needs_lookup(F.col("product_name"), patterns))


def day_rows(sheet: DataFrame, as_of=None) -> DataFrame:
    """The day's non-blank rows, flagged for option lookup."""
    return route_by_name_pattern(filter_day(drop_blank_names(sheet), as_of))


def passthrough_options(day: DataFrame, labels=DELIVERY_LABELS) -> DataFrame:
    """Each unflagged day row becomes the day's first row with its name.

    row_no stays the input row's; the other columns come from the row with
    the lowest row_no among the day's rows of the same exact name.  Labels
    are deleted from option_name and kind; NULL cells become ''.  The first
    row per name is an aggregate joined back, which splits a hot name across
    tasks instead of sorting it in one window.
    """
    plain = day.where(~F.col("needs_lookup"))
    firsts = plain.groupBy("obs_date", "product_name").agg(
        F.min_by(F.struct(*TEXT_COLUMNS[1:]), F.col("row_no")).alias("first")
    )
    joined = plain.select("row_no", "obs_date", "product_name").join(firsts, ["obs_date", "product_name"])
    cols = []
    for c in TEXT_COLUMNS[1:]:
        v = F.col(f"first.{c}")
        if c in ("option_name", "kind"):
            v = delete_all(v, labels)
        cols.append(F.coalesce(v, F.lit("")).alias(c))
    return joined.select("row_no", "obs_date", "product_name", *cols)


def new_since_yesterday(sheet: DataFrame, as_of=None) -> DataFrame:
    """Rows of as_of whose product name does not occur the day before."""
    named = drop_blank_names(sheet)
    day = as_of_column(sheet, as_of)
    today = named.where(F.col("obs_date") == day)
    yesterday = named.where(F.col("obs_date") == F.date_sub(day, 1)).select("product_name").distinct()
    return today.join(yesterday, "product_name", "left_anti")


def first_days(sheet: DataFrame) -> DataFrame:
    """product_name and first_day: the earliest day of every named product."""
    return drop_blank_names(sheet).groupBy("product_name").agg(F.min("obs_date").alias("first_day"))


def relisted_products(sheet: DataFrame, as_of=None, first_seen: DataFrame | None = None) -> DataFrame:
    """Rows new since yesterday whose name was seen before yesterday.

    ``first_seen`` is a kept table of :func:`first_days`; with it, only the
    rows of two days are read from the sheet.
    """
    first_seen = first_seen if first_seen is not None else first_days(sheet)
    earlier = first_seen.where(F.col("first_day") < F.date_sub(as_of_column(sheet, as_of), 1)).select("product_name")
    return new_since_yesterday(sheet, as_of).join(earlier, "product_name", "left_semi")


def sheet_price(c: Column) -> Column:
    """A sheet price read as a number: commas deleted, stripped, ASCII digits."""
    return ascii_digits_number(c)


def option_days(sheet: DataFrame) -> DataFrame:
    """product_name, option_key, obs_date and option_price: each option once a day, by its lowest row_no."""
    named = drop_blank_names(sheet).withColumn("option_key", F.coalesce(F.col("option_name"), F.lit("")))
    return named.groupBy("product_name", "option_key", "obs_date").agg(
        F.min_by("option_price", "row_no").alias("option_price")
    )


def option_price_changes(sheet: DataFrame) -> DataFrame:
    """Day-over-day option price changes across the whole history.

    The lowest row_no represents a (product, option, day); each represented
    day is compared with the latest earlier one.  change: up, down, same, or
    NULL when either price is unreadable.
    """
    days = option_days(sheet)
    w = Window.partitionBy("product_name", "option_key").orderBy("obs_date")
    price = sheet_price(F.col("option_price"))
    with_prev = days.select(
        "product_name", "option_key", "obs_date", price.alias("price"),
        F.lag("obs_date").over(w).alias("prev_date"),
        F.lag(price).over(w).alias("prev_price"),
    ).where(F.col("prev_date").isNotNull())
    change = (
        F.when(F.col("price").isNull() | F.col("prev_price").isNull(), None)
        .when(F.col("price") > F.col("prev_price"), "up")
        .when(F.col("price") < F.col("prev_price"), "down")
        .otherwise("same")
    )
    return with_prev.select(
        "product_name", F.col("option_key").alias("option_name"), "obs_date", "prev_date",
        "prev_price", "price", change.alias("change"),
    )


def daily_price_index(sheet: DataFrame) -> DataFrame:
    """Chained price index over the options priced on a day and on the sheet's preceding day.

    matched: options with a price above 0 on both days; relative: the
    geometric mean of their price ratios, NULL without any; price_index: 100
    on the first day, then moved by each day's relative.  The chain runs over
    one row per day.
    """
    calendar = drop_blank_names(sheet).select("obs_date").distinct()
    by_day = Window.orderBy("obs_date")
    calendar = calendar.select("obs_date", F.lag("obs_date").over(by_day).alias("day_before"))
    by_option = Window.partitionBy("product_name", "option_key").orderBy("obs_date")
    priced = option_days(sheet).withColumn("price", sheet_price(F.col("option_price"))).where(F.col("price") > 0)
    steps = priced.select(
        "obs_date", F.lag("obs_date").over(by_option).alias("day_before"),
        F.log(F.col("price") / F.lag("price").over(by_option)).alias("step"),
    ).where(F.col("day_before").isNotNull())
    # Steps over the same two days are reduced before they meet the calendar.
    moves = steps.groupBy("obs_date", "day_before").agg(F.count("*").alias("matched"), F.avg("step").alias("move"))
    days = calendar.join(moves, ["obs_date", "day_before"], "left")
    upto = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.select(
        "obs_date", F.coalesce("matched", F.lit(0)).cast("bigint").alias("matched"), F.exp("move").alias("relative"),
        (100 * F.exp(F.coalesce(F.sum("move").over(upto), F.lit(0.0)))).alias("price_index"),
    )


def discount_claims(sheet: DataFrame, days: int = 30) -> DataFrame:
    """Rows that claim a discount, against the option's lowest price in the ``days`` days before.

    A sold-out marker before the option name does not make it another option.
    verdict: real (cheaper than ever in that time), not_lower or no_history.
    Prices are reduced to one per option and day before the window, which so
    holds at most one row per day.
    """
    if days < 1:
        raise ValueError("days must be positive")
    option = F.regexp_replace(F.coalesce("option_name", F.lit("")), r"(?U)\A\(품절\)\s*", "")
    priced = drop_blank_names(sheet).select(
        "row_no", "obs_date", "product_name", "option_name", option.alias("option_key"),
        sheet_price(F.col("list_price")).alias("list_price"), sheet_price(F.col("option_price")).alias("option_price"),
    ).where(F.col("option_price").isNotNull())
    key = ["product_name", "option_key", "obs_date"]
    before = Window.partitionBy(*key[:2]).orderBy(F.unix_date("obs_date")).rangeBetween(-days, -1)
    lows = priced.groupBy(*key).agg(F.min("option_price").alias("low")).select(
        *key, F.min("low").over(before).alias("prior_low"))
    claims = priced.where(F.col("list_price") > F.col("option_price")).join(lows, key)
    verdict = (
        F.when(F.col("prior_low").isNull(), "no_history")
        .when(F.col("option_price") < F.col("prior_low"), "real")
        .otherwise("not_lower")
    )
    return claims.select("row_no", "obs_date", "product_name", "option_name", "list_price", "option_price",
                         "prior_low", verdict.alias("verdict"))


def option_price_quantiles(sheet: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of readable option prices per day.

    ``percentile_approx`` keeps a bounded sketch per day (rank error about
    1/accuracy), merged map-side, so a busy day never collects its rows.
    """
    priced = sheet.select("obs_date", sheet_price(F.col("option_price")).alias("p")).where(F.col("p").isNotNull())
    q = F.percentile_approx(F.col("p").cast("double"), [0.5, 0.9], accuracy)
    return priced.groupBy("obs_date").agg(F.count("*").alias("rows"), q.alias("q")).select(
        "obs_date", "rows", F.get("q", 0).alias("p50"), F.get("q", 1).alias("p90")
    )


def top_discounts(sheet: DataFrame, k: int = 10) -> DataFrame:
    """The k deepest discounts per day, ties by lower row_no.

    The ``row_number() <= k`` filter lets Spark keep only k rows per day in
    each task before the shuffle.
    """
    rate = strip(F.col("discount_rate"))
    pct = F.when(fullmatch(rate, "-?[0-9]+%"), F.regexp_replace(rate, "%", "").try_cast("int"))
    rated = drop_blank_names(sheet).select(
        "obs_date", "row_no", "product_name", "option_name", pct.alias("discount_pct")
    ).where(F.col("discount_pct").isNotNull())
    w = Window.partitionBy("obs_date").orderBy(F.col("discount_pct").desc(), F.col("row_no"))
    ranked = rated.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("obs_date", "rank", "row_no", "product_name", "option_name", "discount_pct")


def sold_out_share(sheet: DataFrame) -> DataFrame:
    """Per day and option product: options, sold-out options and their share."""
    opts = drop_blank_names(sheet).where(F.col("kind") == OPTION_KIND)
    sold = F.coalesce(F.col("option_name").startswith(SOLD_OUT), F.lit(False))
    return opts.groupBy("obs_date", "product_name").agg(
        F.count("*").alias("options"), F.count_if(sold).alias("sold_out")
    ).withColumn("share", F.col("sold_out") / F.col("options"))


def validate_sheet(sheet: DataFrame) -> DataFrame:
    """Adds ``reason``: the first rule a row breaks, NULL for a valid row.

    no_name, bad_price (option_price not digits or comma-grouped digits),
    bad_rate (a non-empty discount_rate not like -12%), duplicate (an
    earlier row_no has the same content, NULL equal to NULL).
    """
    first_row = sheet.groupBy(*CONTENT_COLUMNS).agg(F.min("row_no").alias("first_row_no"))
    cond = reduce(lambda a, b: a & b, [sheet[c].eqNullSafe(first_row[c]) for c in CONTENT_COLUMNS])
    with_first = sheet.join(first_row, cond, "left").select(sheet["*"], first_row["first_row_no"])
    price = strip(F.col("option_price"))
    rate = F.col("discount_rate")
    reason = (
        F.when(F.col("product_name").isNull() | (strip(F.col("product_name")) == ""), "no_name")
        .when(~F.coalesce(fullmatch(price, "[0-9]+|[0-9]{1,3}(?:,[0-9]{3})+"), F.lit(False)), "bad_price")
        .when((F.coalesce(rate, F.lit("")) != "") & ~F.coalesce(fullmatch(rate, "-?[0-9]+%"), F.lit(False)), "bad_rate")
        .when(F.col("row_no") > F.col("first_row_no"), "duplicate")
    )
    return with_first.withColumn("reason", reason).drop("first_row_no")


def first_rows_by_content(sheet: DataFrame) -> DataFrame:
    """For each distinct content (all columns but row_no), its lowest row."""
    return sheet.groupBy(*CONTENT_COLUMNS).agg(F.min("row_no").alias("row_no")).select(*SHEET_COLUMNS)
