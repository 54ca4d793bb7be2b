"""Payment-terms jobs: per-id summaries and discount schedules.

The ``terms`` table holds one row per discount tier. A schedule is built in a single
aggregation per terms id: the tier lines are collected, ordered and followed by a net
line, all with array expressions on the grouped row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.columns import sql_trim, trim_ws, ts_literal
from ledgerline.operators.shaping import clamp_page_size, listing_summary, page
from ledgerline.sources.tables import Tables

PCT = "decimal(22,4)"


def _since(df: DataFrame, updated_since) -> DataFrame:
    if updated_since is None:
        return df
    ts = ts_literal(updated_since)
    return df.where(F.col("date_last_modified") >= ts)


def terms_summary(terms: DataFrame, updated_since=None) -> DataFrame:
    """One row per terms id as stored, each field its own maximum over the tiers."""
    return _since(terms, updated_since).groupBy("terms_id").agg(
        F.max("terms_desc").alias("terms_desc"),
        F.max("net_days").alias("net_days"),
        F.max("terms_day_of_month").alias("terms_day_of_month"),
        F.max("terms_months").alias("terms_months"),
        F.max("date_last_modified").alias("date_last_modified"),
        F.count(F.lit(1)).alias("tier_count"))


def _line(pct, eom, days, months) -> F.Column:
    return F.struct(pct.cast(PCT).alias("cash_discount_percentage"),
                    eom.alias("end_of_month"),
                    days.cast("int").alias("number_of_days"),
                    months.cast("int").alias("number_of_months"))


def payment_terms(terms: DataFrame, updated_since=None, company_id: str | None = None,
                  sort: bool = True, page_no: int | None = None, size: int | None = None
                  ) -> DataFrame:
    """One schedule per trimmed terms id; blank and NULL ids are dropped.

    Lines: one per tier with a positive discount, ordered by discount days (NULL last)
    then percentage; then a net line when its days or months are non-zero; one all-zero
    line when nothing else remains.
    """
    rows = _since(terms, updated_since).withColumn("_id", trim_ws(F.col("terms_id")))
    rows = rows.where(F.col("_id").isNotNull() & (F.col("_id") != ""))
    if page_no is not None:
        ids = page(rows.select("_id").distinct(), [F.col("_id")], page_no,
                   clamp_page_size(size))
        rows = rows.join(ids, "_id", "left_semi")
    pct = F.col("discount_pct") * F.lit(100)
    tier = F.struct(
        F.col("discount_days").isNull().alias("_nulldays"),
        F.col("discount_days").alias("_days"),
        pct.cast(PCT).alias("_pct"),
        _line(pct, F.coalesce(F.col("day_of_month") != 0, F.lit(False)),
              F.coalesce("discount_days", F.lit(0)), F.coalesce("months", F.lit(0))
              ).alias("line"))
    grouped = rows.groupBy("_id").agg(
        F.array_sort(F.collect_list(F.when(F.col("discount_pct") > 0, tier))).alias("_tiers"),
        F.max("terms_desc").alias("_desc"),
        F.max("net_days").alias("_net_days"),
        F.max("terms_day_of_month").alias("_tdom"),
        F.max("terms_months").alias("_tmonths"),
        F.max("date_last_modified").alias("updated_at"))
    tier_lines = F.transform("_tiers", lambda x: x["line"])
    net_days = F.coalesce("_net_days", F.lit(0))
    net_months = F.coalesce("_tmonths", F.lit(0))
    net = _line(F.lit(0), F.coalesce(F.col("_tdom") != 0, F.lit(False)), net_days, net_months)
    with_net = F.when((net_days != 0) | (net_months != 0),
                      F.concat(tier_lines, F.array(net))).otherwise(tier_lines)
    zero = F.array(_line(F.lit(0), F.lit(False), F.lit(0), F.lit(0)))
    lines = F.when(F.size(with_net) > 0, with_net).otherwise(zero)
    label = F.lit(company_id).cast("string")
    external = (F.concat(label, F.lit(";"), F.col("_id")) if company_id is not None
                else F.col("_id"))
    out = grouped.select(
        F.col("_id").alias("terms_id"),
        external.alias("external_id"),
        label.alias("company_id"),
        F.when(F.col("_desc").isNotNull() & (F.col("_desc") != ""), F.col("_desc"))
        .otherwise(F.col("_id")).alias("name"),
        "updated_at",
        F.when(F.col("_tdom").isNull() & F.col("_tmonths").isNull(), F.lit(None))
        .otherwise(net_months).cast("int").alias("start_months"),
        lines.alias("lines"))
    return out.orderBy("terms_id") if sort else out


def terms_page_summary(terms: DataFrame, page_no: int = 1, size: int | None = None,
                       updated_since=None) -> DataFrame:
    """Paging footer of the payment-terms listing, counting distinct non-blank ids."""
    rows = _since(terms, updated_since).withColumn("_id", trim_ws(F.col("terms_id")))
    rows = rows.where(F.col("_id").isNotNull() & (F.col("_id") != ""))
    return listing_summary(rows, page_no, size, distinct_on="_id")


def terms_schedule(terms: DataFrame) -> DataFrame:
    """Every schedule line of every terms id, with its 1-based position."""
    schedules = payment_terms(terms, sort=False)
    return schedules.select("terms_id", F.posexplode("lines").alias("_pos", "_l")).select(
        "terms_id", (F.col("_pos") + 1).cast("int").alias("position"),
        F.col("_l.cash_discount_percentage").alias("cash_discount_percentage"),
        F.col("_l.end_of_month").alias("end_of_month"),
        F.col("_l.number_of_days").alias("number_of_days"),
        F.col("_l.number_of_months").alias("number_of_months"))


def run_terms_summary(spark: SparkSession, root: str) -> DataFrame:
    return terms_summary(Tables(spark, root).terms)


def run_payment_terms(spark: SparkSession, root: str) -> DataFrame:
    return payment_terms(Tables(spark, root).terms)


def run_terms_schedule(spark: SparkSession, root: str) -> DataFrame:
    return terms_schedule(Tables(spark, root).terms)


# Reference SQL (DuckDB) for the terms jobs, used to check them.
TERMS_SUMMARY_SQL = """
SELECT terms_id, max(terms_desc) AS terms_desc, max(net_days) AS net_days,
       max(terms_day_of_month) AS terms_day_of_month, max(terms_months) AS terms_months,
       max(date_last_modified) AS date_last_modified, count(*)::BIGINT AS tier_count
FROM terms GROUP BY terms_id
"""

TERMS_SCHEDULE_SQL = f"""
WITH r AS (
  SELECT *, {sql_trim('terms_id')} AS tid FROM terms
), g AS (
  SELECT tid,
         list({{'p': (discount_pct * 100)::DECIMAL(22,4),
                'e': coalesce(day_of_month <> 0, false),
                'd': coalesce(discount_days, 0), 'm': coalesce(months, 0)}}
              ORDER BY discount_days NULLS LAST, discount_pct)
           FILTER (WHERE discount_pct > 0) AS tiers,
         coalesce(max(net_days), 0) AS nd, max(terms_day_of_month) AS tdom,
         coalesce(max(terms_months), 0) AS tm
  FROM r WHERE tid IS NOT NULL AND tid <> '' GROUP BY tid
), l AS (
  SELECT tid,
         CASE WHEN nd <> 0 OR tm <> 0
              THEN list_append(coalesce(tiers, []),
                   {{'p': 0::DECIMAL(22,4), 'e': coalesce(tdom <> 0, false), 'd': nd,
                     'm': tm}})
              ELSE coalesce(tiers, []) END AS lines
  FROM g
), f AS (
  SELECT tid, CASE WHEN len(lines) > 0 THEN lines
                   ELSE [{{'p': 0::DECIMAL(22,4), 'e': false, 'd': 0, 'm': 0}}] END AS lines
  FROM l
)
SELECT tid AS terms_id, position::INTEGER AS position, x.p AS cash_discount_percentage,
       x.e AS end_of_month, x.d::INTEGER AS number_of_days, x.m::INTEGER AS number_of_months
FROM (SELECT tid, unnest(lines) AS x, generate_subscripts(lines, 1) AS position FROM f)
"""
