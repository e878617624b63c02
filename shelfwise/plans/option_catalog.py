"""Option catalog: one day's option table from the sheet and landed screens.

Plain products pass through from the sheet; products whose names call for
an option lookup are priced from their landed option-sheet screens.  Names
that need a lookup but have no screen yet form the collector's work list.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators import options as O
from shelfwise.operators import sequence as S
from shelfwise.sources.sheets import OPTION_TABLE_COLUMNS, append_options, batch_payloads
from shelfwise.session import reliable_checkpoint


def flagged_names(day: DataFrame) -> DataFrame:
    return day.where(F.col("needs_lookup")).select("obs_date", "product_name").distinct()


def screen_options(app_screens: DataFrame, names: DataFrame, kind: str = S.OPTION_KIND) -> DataFrame:
    """Priced options of the option-sheet screens of the given product names.

    Screens are semi-joined to the names before any parsing, so only the
    screens that are needed reach the Python stage.
    """
    wanted = app_screens.join(names.select("product_name").distinct(), "product_name", "left_semi")
    pairs = S.screen_pairs(wanted, extra=("product_name",))
    priced = S.price_option_pairs(S.label_option_groups(pairs, kind))
    return priced.select("product_name", "option_name", "option_price", "kind", "list_price",
                         "discount_rate", "sale_price", "screen_id", "pair_no")


def ordered_option_rows(option_sheet: DataFrame, app_screens: DataFrame, as_of=None) -> DataFrame:
    """The day's option rows with ``row_order``: sheet rows by row_no first,
    then looked-up options by screen and pair."""
    day = O.day_rows(option_sheet, as_of)
    plain = O.passthrough_options(day).select(
        *OPTION_TABLE_COLUMNS, F.struct(F.lit(0).alias("part"), F.col("row_no").alias("a"), F.lit(0).cast("long").alias("b")).alias("row_order")
    )
    names = flagged_names(day)
    looked_up = names.join(screen_options(app_screens, names), "product_name").select(
        *OPTION_TABLE_COLUMNS, F.struct(F.lit(1).alias("part"), F.col("screen_id").alias("a"), F.col("pair_no").cast("long").alias("b")).alias("row_order")
    )
    return plain.unionByName(looked_up)


def build_option_catalog(option_sheet: DataFrame, app_screens: DataFrame, as_of=None) -> DataFrame:
    """The day's option rows: obs_date, product_name, option columns."""
    return ordered_option_rows(option_sheet, app_screens, as_of).select(*OPTION_TABLE_COLUMNS)


def lookup_worklist(option_sheet: DataFrame, app_screens: DataFrame, as_of=None) -> DataFrame:
    """Flagged names of the day without any option-sheet screen."""
    names = flagged_names(O.day_rows(option_sheet, as_of))
    sheets = S.option_sheets(app_screens).select("product_name")
    return names.join(sheets, "product_name", "left_anti").select("obs_date", "product_name")


@dataclass
class OptionRun:
    rows: DataFrame
    payloads: DataFrame
    worklist: DataFrame


def run_option_catalog(option_sheet: DataFrame, app_screens: DataFrame, as_of=None, *, table: str | None = None,
                       payload_out: str | None = None, worklist_out: str | None = None,
                       chunk_size: int = 50) -> OptionRun:
    """Build the day's rows, append them to the option table, render payloads
    of ``chunk_size`` rows and list the collector's work."""
    ordered = reliable_checkpoint(ordered_option_rows(option_sheet, app_screens, as_of))
    rows = ordered.select(*OPTION_TABLE_COLUMNS)
    bucket = F.struct(F.col("row_order.part"), F.floor(F.col("row_order.a") / 4096))
    payloads = batch_payloads(ordered, chunk_size, order="row_order", bucket=bucket)
    worklist = lookup_worklist(option_sheet, app_screens, as_of)
    if table is not None:
        append_options(rows, table)
    if payload_out is not None:
        payloads.write.mode("overwrite").parquet(payload_out)
    if worklist_out is not None:
        worklist.write.mode("overwrite").parquet(worklist_out)
    return OptionRun(rows=rows, payloads=payloads, worklist=worklist)
