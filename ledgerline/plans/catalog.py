"""Reference data: item catalogue and lookups, exchange rates and fiscal periods."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.columns import decode_currency
from ledgerline.operators.shaping import clamp_page_size, first_per_key, listing_summary, page

# Columns of a full item record, in the order the item lookup returns them.
ITEM_RECORD = ("item_id", "inv_mast_uid", "item_desc", "delete_flag", "weight", "net_weight",
               "inactive", "default_sales_discount_group", "extended_desc", "keywords",
               "base_unit", "commodity_code", "length", "width", "height")


def _item_order(descending: bool) -> list[Column]:
    first = F.col("item_id").desc() if descending else F.col("item_id").asc()
    return [first, F.col("inv_mast_uid").asc()]


ITEM_PAGE_SIZE = 100


def items(inv_mast: DataFrame, inactive: bool | None = None, descending: bool = False,
          wide: bool = False, sort: bool = True, page_no: int | None = None,
          size: int | None = None) -> DataFrame:
    """The item catalogue by item id; ``inactive`` selects only inactive or active items.

    With ``page_no`` one page is returned (100 items by default, no upper limit).
    """
    df = inv_mast
    if inactive is not None:
        df = df.where(F.col("inactive") == F.lit("Y" if inactive else "N"))
    cols = list(ITEM_RECORD) if wide else ["item_id", "item_desc"]
    out = df.select(*cols, *([] if wide else ["inv_mast_uid"]))
    if page_no is not None:
        out = page(out, _item_order(descending), page_no,
                   clamp_page_size(size, ITEM_PAGE_SIZE, None))
    elif sort:
        out = out.orderBy(*_item_order(descending))
    return out if wide else out.drop("inv_mast_uid")


def top_items(inv_mast: DataFrame, n: int = 100, descending: bool = False,
              inactive: bool | None = None) -> DataFrame:
    """The first ``n`` items by item id: a bounded top-k, each task keeping ``n`` rows."""
    return items(inv_mast, inactive, descending, sort=False).select("item_id", "item_desc") \
        .orderBy(F.col("item_id").desc() if descending else F.col("item_id").asc(),
                 F.col("item_desc").asc()).limit(n)


def item_lookup(inv_mast: DataFrame, keys: DataFrame, per_key: int = 1) -> DataFrame:
    """Full item records for a table of item ids (column ``key``), ``per_key`` each.

    Keys are trimmed before matching; the first records by item uid are returned.
    """
    k = keys.select("key", F.trim("key").alias("_item"))
    matched = k.join(inv_mast.select(*ITEM_RECORD),
                     F.col("_item") == F.col("item_id"), "inner").drop("_item")
    return first_per_key(matched, ["key"], [F.col("inv_mast_uid")], per_key)


def exchange_rates(rates: DataFrame) -> DataFrame:
    """Currency pairs with the rate and its inverse, both as decimal(10,4).

    The inverse uses the unrounded rate; a zero rate gives a NULL inverse instead of an
    error.
    """
    rate = F.col("exchange_rate")
    return rates.select(
        decode_currency("from_currency_id", "rate").alias("from_currency"),
        decode_currency("to_currency_id", "rate").alias("to_currency"),
        rate.cast("decimal(10,4)").alias("exchange_rate"),
        F.round(F.try_divide(F.lit(1).cast("decimal(19,9)"), rate), 4)
        .cast("decimal(10,4)").alias("reverse_exchange_rate"),
        "exchange_date")


def fiscal_periods(periods: DataFrame, year: int) -> DataFrame:
    """Accounting periods of one fiscal year for every company, by company and period."""
    return periods.where(F.col("year_for_period") == F.lit(int(year))).select(
        "company_no", "period", "year_for_period", "period_closed", "date_last_modified",
        "beginning_date", "ending_date").orderBy("company_no", "period")


def item_page_summary(inv_mast: DataFrame, page_no: int = 1, size: int | None = None,
                      inactive: bool | None = None) -> DataFrame:
    """Paging footer of the item listing: always the filtered count."""
    df = inv_mast
    if inactive is not None:
        df = df.where(F.col("inactive") == F.lit("Y" if inactive else "N"))
    return listing_summary(df, page_no, size, default=ITEM_PAGE_SIZE, maximum=None)
