"""Order export: render staged order sets as tab-delimited import files and record them.

Work queue: staged header rows whose ``exported`` flag (spaces trimmed) is not exactly
'Y' and whose set is not yet in the append-only export ledger. Each pending set with a
header and at least one line becomes two files, ``SOH<set>.txt`` (the header record)
and ``SOL<set>.txt`` (the line records in line order). Files are written by executors,
each set by one task, and a set enters the ledger only after both of its files exist,
so a failed set stays pending and a rerun rewrites identical bytes.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.columns import sql_trim, trim_ws
from ledgerline.functions.export_format import (
    export_date,
    export_number,
    export_price,
    one_line,
    pad_set_number,
)
from ledgerline.operators.shaping import number_rows
from ledgerline.schemas import schema_of
from ledgerline.session import scratch_folder
from ledgerline.sources.files import read_text_files, write_text_files
from ledgerline.sources.paths import filesystem_for
from ledgerline.sources.tables import Tables

# Column kinds of the import layouts; every other column is text written as stored.
HEADER_DATES = ("order_date", "requested_date", "quote_expiration_date", "promise_date")
HEADER_NUMBERS = ("customer_id", "sales_location_id", "ship_to_id", "source_location_id",
                  "carrier_id")
LINE_DATES = ("required_date", "expedite_date", "promise_date")
LINE_PRICES = ("unit_price", "commission_cost", "other_cost", "po_cost")
LINE_NUMBERS = ("line_no", "unit_quantity", "source_location_id", "ship_location_id",
                "supplier_id", "allocation_qty")

LEDGER_SCHEMA = "import_set_no string, batch_id bigint"
# Set numbers allowed in a file name: letters, digits, '_' and '-'.
SAFE_SET = re.compile(r"^[A-Za-z0-9_-]+$")


def header_layout() -> list[str]:
    """The 50 header columns in stored order; the exported flag is not part of it."""
    return [f.name for f in schema_of("staged_header").fields if f.name != "exported"]


def line_layout() -> list[str]:
    """The 32 line columns in stored order."""
    return [f.name for f in schema_of("staged_line").fields]


def _formatted(name: str, dates=(), prices=(), numbers=()) -> F.Column:
    if name in dates:
        return export_date(name)
    if name in prices:
        return export_price(name)
    if name in numbers:
        return export_number(name)
    return F.col(name)


def _record(layout: list[str], set_col: str, **kinds) -> F.Column:
    fields = []
    for name in layout:
        value = one_line(_formatted(name, **kinds))
        fields.append(pad_set_number(value) if name == set_col else value)
    return F.concat_ws("\t", *fields)


def header_record() -> F.Column:
    return _record(header_layout(), "import_set_no", dates=HEADER_DATES, numbers=HEADER_NUMBERS)


def line_record() -> F.Column:
    return _record(line_layout(), "import_set_number", dates=LINE_DATES, prices=LINE_PRICES,
                   numbers=LINE_NUMBERS)


def render_header_records(staged_header: DataFrame) -> DataFrame:
    """Every staged header row as one 50-field tab-delimited record."""
    return staged_header.select("import_set_no", header_record().alias("record"))


def render_line_records(staged_line: DataFrame) -> DataFrame:
    """Every staged line row as one 32-field tab-delimited record."""
    return staged_line.select("import_set_number", "line_no",
                                      line_record().alias("record"))


def _date_rows(df: DataFrame, source: str, key: str, line_no, cols) -> DataFrame:
    entries = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("raw"),
                                 export_date(c).alias("formatted")) for c in cols])
    return df.select(F.lit(source).alias("source"), F.col(key).alias("set_key"),
                     line_no.cast("decimal(18,2)").alias("line_no"),
                     F.explode(entries).alias("_e")).select(
        "source", "set_key", "line_no", "_e.column", "_e.raw", "_e.formatted")


def normalise_export_dates(staged_header: DataFrame, staged_line: DataFrame) -> DataFrame:
    """One row per staged row and date column with the raw and the formatted text."""
    return _date_rows(staged_header, "header", "import_set_no", F.lit(None),
                      HEADER_DATES) \
        .unionByName(_date_rows(staged_line, "line", "import_set_number",
                                F.col("line_no"), LINE_DATES))


def _number_rows(df: DataFrame, source: str, key: str, line_no, prices, numbers) -> DataFrame:
    entries = [F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("raw"),
                        export_price(c).alias("formatted")) for c in prices]
    entries += [F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("raw"),
                         export_number(c).alias("formatted")) for c in numbers]
    return df.select(F.lit(source).alias("source"), F.col(key).alias("set_key"),
                     line_no.cast("decimal(18,2)").alias("line_no"),
                     F.explode(F.array(*entries)).alias("_e")).select(
        "source", "set_key", "line_no", "_e.column", "_e.raw", "_e.formatted")


def normalise_export_numbers(staged_header: DataFrame, staged_line: DataFrame) -> DataFrame:
    """One row per staged row and numeric column with the raw and the formatted text."""
    return _number_rows(staged_header, "header", "import_set_no", F.lit(None), (),
                        HEADER_NUMBERS) \
        .unionByName(_number_rows(staged_line, "line", "import_set_number",
                                  F.col("line_no"), LINE_PRICES, LINE_NUMBERS))


def empty_ledger(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], LEDGER_SCHEMA)


def read_ledger(spark: SparkSession, path: str | None) -> DataFrame:
    """The export ledger at ``path``, one row per set (earliest batch), or empty."""
    if path is None:
        return empty_ledger(spark)
    filesystem, inner = filesystem_for(path)
    if filesystem.get_file_info(inner).type.name == "NotFound":
        return empty_ledger(spark)
    df = spark.read.schema(LEDGER_SCHEMA).parquet(path)
    return df.groupBy("import_set_no").agg(F.min("batch_id").alias("batch_id"))


def pending_set_numbers(staged_header: DataFrame, ledger: DataFrame | None = None
                        ) -> DataFrame:
    """Distinct non-blank set numbers of header rows not flagged exported nor in the ledger.

    The flag counts as exported only when, spaces trimmed, it is exactly 'Y'.
    """
    pending = staged_header.where(
        ~F.coalesce(F.trim(F.col("exported")) == "Y", F.lit(False))
        & F.col("import_set_no").isNotNull() & (trim_ws(F.col("import_set_no")) != ""))
    sets = pending.select("import_set_no").distinct()
    if ledger is not None:
        sets = sets.join(ledger.select("import_set_no"), "import_set_no", "left_anti")
    return sets


def pending_sets(staged_header: DataFrame, ledger: DataFrame | None = None) -> DataFrame:
    """Distinct set numbers still waiting for export, ranked in numeric order.

    Sets whose number is not integer text come first in binary text order, then the
    integer ones by value; the rank is a gap-free global position.
    """
    sets = pending_set_numbers(staged_header, ledger)
    is_int = F.col("import_set_no").rlike(r"^[0-9]+$")
    value = F.when(is_int, F.col("import_set_no").try_cast("decimal(38,0)"))
    order = [is_int.asc(), value.asc(), F.col("import_set_no").asc()]
    return number_rows(sets, order, name="rank").select(
        "import_set_no", F.col("rank").cast("int").alias("rank"))


def exportable_sets(staged_header: DataFrame, staged_line: DataFrame,
                    ledger: DataFrame | None = None, with_records: bool = False) -> DataFrame:
    """Each pending set with its chosen header and its line count.

    Of several header rows the one whose rendered record is smallest in binary order is
    used. Lines match the set number exactly; repeated line rows all count.
    """
    pending = pending_set_numbers(staged_header, ledger)
    headers = (render_header_records(staged_header.join(pending, "import_set_no", "left_semi"))
               .groupBy("import_set_no").agg(F.min("record").alias("header_record")))
    lines = (staged_line.join(pending.withColumnRenamed("import_set_no", "import_set_number"),
                              "import_set_number", "left_semi"))
    if with_records:
        recs = render_line_records(lines).select(
            "import_set_number", F.struct("line_no", "record").alias("_l"))
        per_set = recs.groupBy("import_set_number").agg(
            F.count(F.lit(1)).alias("line_count"),
            F.array_sort(F.collect_list("_l")).alias("_lines"))
    else:
        per_set = lines.groupBy("import_set_number").agg(F.count(F.lit(1)).alias("line_count"))
    per_set = per_set.withColumnRenamed("import_set_number", "import_set_no")
    out = (pending.join(headers, "import_set_no", "left").join(per_set, "import_set_no", "left")
           .withColumn("has_header", F.col("header_record").isNotNull())
           .withColumn("line_count", F.coalesce("line_count", F.lit(0)).cast("long"))
           .withColumn("exportable", F.col("has_header") & (F.col("line_count") > 0)))
    if with_records:
        lines_text = F.concat(*[F.array_join(F.transform("_lines", lambda x: x["record"]),
                                             "\n"), F.lit("\n")])
        return out.select("import_set_no", "has_header", "line_count", "exportable",
                          F.concat("header_record", F.lit("\n")).alias("header_text"),
                          F.when(F.col("line_count") > 0, lines_text).alias("lines_text"))
    return out.select("import_set_no", "has_header", "line_count", "exportable")


def staging_backlog(staged_header: DataFrame, staged_line: DataFrame,
                    ledger: DataFrame | None = None) -> DataFrame:
    """Pending sets by state: exportable, missing lines, or named only by lines."""
    sets = exportable_sets(staged_header, staged_line, ledger)
    with_header = sets.select(
        F.when(F.col("exportable"), F.lit("exportable")).otherwise(F.lit("no_lines"))
        .alias("state"), F.col("line_count").alias("lines"))
    headless = (staged_line.where(trim_ws(F.col("import_set_number")) != "")
                .join(staged_header.select(F.col("import_set_no").alias("import_set_number")),
                      "import_set_number", "left_anti"))
    if ledger is not None:
        headless = headless.join(
            ledger.select(F.col("import_set_no").alias("import_set_number")),
            "import_set_number", "left_anti")
    no_header = headless.groupBy("import_set_number").agg(F.count(F.lit(1)).alias("lines")) \
        .select(F.lit("no_header").alias("state"), "lines")
    counted = with_header.unionByName(no_header).groupBy("state").agg(
        F.count(F.lit(1)).alias("sets"), F.sum("lines").alias("lines"))
    states = sets.sparkSession.createDataFrame(
        [("exportable",), ("no_header",), ("no_lines",)], "state string")
    return states.join(counted, "state", "left").select(
        "state", F.coalesce("sets", F.lit(0)).cast("long").alias("sets"),
        F.coalesce("lines", F.lit(0)).cast("long").alias("lines"))


def last_import_set(staged_header: DataFrame) -> DataFrame:
    """Highest import set number that is integer text after trimming; 0 when none."""
    v = trim_ws(F.col("import_set_no"))
    n = F.when(v.rlike(r"^[0-9]+$"), v.try_cast("bigint"))
    return staged_header.agg(F.coalesce(F.max(n), F.lit(0)).cast("long").alias("last_set_no"))


# ---------------------------------------------------------------- file writing

def write_import_files(rendered: DataFrame, out_dir: str) -> DataFrame:
    """Write SOH<set>.txt and SOL<set>.txt for every rendered set; one result row per set.

    Set numbers are used as stored, unpadded; a set whose number is not safe in a file
    name is not written and reported with an error.
    """
    names = [F.concat(F.lit(start), F.col("import_set_no"), F.lit(".txt")).alias(name)
             for start, name in (("SOH", "header_file"), ("SOL", "lines_file"))]
    results = write_text_files(
        rendered.select("import_set_no", F.col("line_count").cast("int").alias("line_count"),
                        F.array(*names).alias("names"),
                        F.array("header_text", "lines_text").alias("texts")),
        out_dir, "import_set_no")
    unsafe = ~F.col("import_set_no").rlike(SAFE_SET.pattern)
    return results.select(
        "import_set_no", *names, "line_count", (F.col("written") & ~unsafe).alias("written"),
        F.when(unsafe, F.lit("set number is not safe in a file name"))
        .otherwise(F.col("error")).alias("error"))


def with_file_texts(sets: DataFrame, out_dir: str) -> DataFrame:
    """Exported sets with the texts of their two files as they were written."""
    texts = read_text_files(sets.withColumn("names", F.array("header_file", "lines_file")),
                            out_dir)
    return texts.where(~F.exists("texts", lambda text: text.isNull())).select(
        *sets.columns, F.col("texts")[0].alias("header_text"),
        F.col("texts")[1].alias("lines_text"))


def mark_exported(results: DataFrame, ledger_path: str, batch_id: int) -> DataFrame:
    """Append sets whose two files were written to the ledger; return the ledger after.

    A set already in the ledger is not added again; failed sets add nothing.
    """
    spark = results.sparkSession
    before = read_ledger(spark, ledger_path)
    new = (results.where(F.col("written")).select("import_set_no").distinct()
           .join(before.select("import_set_no"), "import_set_no", "left_anti")
           .withColumn("batch_id", F.lit(int(batch_id)).cast("long")))
    new.write.mode("append").parquet(ledger_path)
    return read_ledger(spark, ledger_path)


@dataclass
class ExportRun:
    """Outcome of one export run."""

    exported: DataFrame   # one row per set written and recorded in this run
    skipped: DataFrame    # pending sets lacking a header or lines; they stay pending
    failed: DataFrame     # sets whose files could not be written; they stay pending
    ledger: DataFrame     # the ledger after the run


def export_orders(staged_header: DataFrame, staged_line: DataFrame, out_dir: str,
                  ledger_path: str, batch_id: int) -> ExportRun:
    """Export every pending set that has a header and lines, then record it."""
    spark = staged_header.sparkSession
    ledger = read_ledger(spark, ledger_path)
    sets = exportable_sets(staged_header, staged_line, ledger, with_records=True)
    results = write_import_files(sets.where("exportable"), out_dir)
    after = mark_exported(results, ledger_path, batch_id)
    exported = with_file_texts(results.where("written"), out_dir).select(
        "import_set_no", "header_file", "lines_file", "header_text", "lines_text", "line_count")
    skipped = sets.where(~F.col("exportable")).select("import_set_no", "has_header",
                                                      "line_count")
    failed = results.where(~F.col("written")).select("import_set_no", "error")
    return ExportRun(exported, skipped, failed, after)


def write_consolidated_import(staged_header: DataFrame, staged_line: DataFrame,
                              out_dir: str, ledger: DataFrame | None = None) -> DataFrame:
    """Write every exportable set's records into two record streams instead of two files
    per set: ``headers/`` and ``lines/`` text datasets, ordered by set and line.

    At scale a pair of files per order means millions of small files; here Spark's own
    text writer produces a few large files, ordered by (set, line) across the part files.
    Returns the sets written. The records are the same as in the per-set files.
    """
    sets = exportable_sets(staged_header, staged_line, ledger).where("exportable") \
        .select("import_set_no")
    headers = (render_header_records(staged_header.join(sets, "import_set_no", "left_semi"))
               .groupBy("import_set_no").agg(F.min("record").alias("record")))
    lines = render_line_records(staged_line.join(
        sets.withColumnRenamed("import_set_no", "import_set_number"), "import_set_number",
        "left_semi"))
    headers.orderBy("import_set_no").select("record").write.mode("errorifexists") \
        .text(f"{out_dir.rstrip('/')}/headers")
    lines.orderBy("import_set_number", "line_no", "record").select("record") \
        .write.mode("errorifexists").text(f"{out_dir.rstrip('/')}/lines")
    return sets


def read_import_files(spark: SparkSession, out_dir: str,
                      results: DataFrame | None = None) -> DataFrame:
    """The files in an output folder read back whole: file name and content.

    With the ``results`` of writing them, only their files are read, by name. That suits any
    number of files; without it the folder is listed first.
    """
    if results is not None:
        files = results.select(F.explode(F.array("header_file", "lines_file")).alias("file_name"))
        texts = read_text_files(files.distinct().withColumn("names", F.array("file_name")),
                                out_dir)
        return texts.select("file_name", F.col("texts")[0].alias("content")) \
            .where("content IS NOT NULL")
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.txt").load(out_dir)
    return files.select(F.regexp_extract("path", r"([^/]+)$", 1).alias("file_name"),
                        F.decode("content", "UTF-8").alias("content"))


def run_pending_sets(spark: SparkSession, root: str) -> DataFrame:
    return pending_sets(Tables(spark, root).staged_header)


def run_exportable_sets(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return exportable_sets(t.staged_header, t.staged_line)


def run_normalise_export_dates(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return normalise_export_dates(t.staged_header, t.staged_line)


def run_normalise_export_numbers(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return normalise_export_numbers(t.staged_header, t.staged_line)


def run_render_header_records(spark: SparkSession, root: str) -> DataFrame:
    return render_header_records(Tables(spark, root).staged_header)


def run_render_line_records(spark: SparkSession, root: str) -> DataFrame:
    return render_line_records(Tables(spark, root).staged_line)


def run_staging_backlog(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return staging_backlog(t.staged_header, t.staged_line)


def run_last_import_set(spark: SparkSession, root: str) -> DataFrame:
    return last_import_set(Tables(spark, root).staged_header)


def run_export_orders(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    base = scratch_folder(spark, "export")
    run = export_orders(t.staged_header, t.staged_line, f"{base}/files", f"{base}/ledger", 1)
    return run.exported


def run_write_import_files(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    out_dir = f"{scratch_folder(spark, 'import-files')}/files"
    sets = exportable_sets(t.staged_header, t.staged_line, with_records=True)
    results = write_import_files(sets.where("exportable"), out_dir)
    return read_import_files(spark, out_dir, results)


def run_mark_exported(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    base = scratch_folder(spark, "export")
    return export_orders(t.staged_header, t.staged_line, f"{base}/files", f"{base}/ledger",
                         1).ledger


# Reference SQL (DuckDB) for the export jobs, used to check them. The record SQL is
# built from the same layouts, with every formatting rule restated in SQL.
def _sql_strip(x: str) -> str:
    return rf"regexp_replace(regexp_replace({x}, '(\.[0-9]*?)0+$', '\1'), '\.$', '')"


def _sql_date(col: str) -> str:
    v = sql_trim(col)
    return (f"(CASE WHEN {v} IS NULL OR {v} IN ('', '00000000', '0000-00-00') THEN '' "
            f"WHEN regexp_matches({v}, '^[0-9]{{8}}$') THEN "
            f"CASE WHEN CAST(substr({v}, 1, 2) AS INTEGER) > 12 "
            f"THEN substr({v}, 5, 2) || '/' || substr({v}, 7, 2) || '/' || substr({v}, 1, 4) "
            f"ELSE substr({v}, 1, 2) || '/' || substr({v}, 3, 2) || '/' || substr({v}, 5, 4) END "
            f"WHEN regexp_matches({v}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') "
            f"THEN substr({v}, 6, 2) || '/' || substr({v}, 9, 2) || '/' || substr({v}, 1, 4) "
            f"ELSE {v} END)")


def _sql_price(col: str) -> str:
    v = sql_trim(f"CAST({col} AS VARCHAR)")
    # Half-up rounding to 4 places depends on no digit after the fifth.
    five = rf"regexp_extract({v}, '^[^.]*(\.[0-9]{{0,5}})?')"
    rounded = _sql_strip(f"CAST(round(CAST({five} AS DECIMAL(38,5)), 4) AS VARCHAR)")
    return (f"(CASE WHEN {v} IS NULL OR {v} = '' THEN '' "
            rf"WHEN regexp_matches({v}, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') "
            f"THEN {rounded} ELSE {v} END)")


def _sql_number(col: str) -> str:
    return f"coalesce({_sql_strip(f'CAST({col} AS VARCHAR)')}, '')"


def _sql_record(layout, set_col, dates=(), prices=(), numbers=()) -> str:
    fields = []
    for name in layout:
        raw = (_sql_date(name) if name in dates else _sql_price(name) if name in prices
               else _sql_number(name) if name in numbers else name)
        v = sql_trim(f"translate(coalesce(CAST({raw} AS VARCHAR), ''), "
                     "chr(9) || chr(13) || chr(10), '   ')")
        if name == set_col:
            v = f"(CASE WHEN length({v}) BETWEEN 1 AND 3 THEN lpad({v}, 4, '0') ELSE {v} END)"
        fields.append(v)
    return "concat_ws(chr(9), " + ", ".join(fields) + ")"


HEADER_RECORD_SQL = _sql_record(header_layout(), "import_set_no", dates=HEADER_DATES,
                                numbers=HEADER_NUMBERS)
LINE_RECORD_SQL = _sql_record(line_layout(), "import_set_number", dates=LINE_DATES,
                              prices=LINE_PRICES, numbers=LINE_NUMBERS)

RENDER_HEADER_RECORDS_SQL = f"SELECT import_set_no, {HEADER_RECORD_SQL} AS record " \
                            "FROM staged_header"
RENDER_LINE_RECORDS_SQL = f"SELECT import_set_number, line_no, {LINE_RECORD_SQL} AS record " \
                          "FROM staged_line"


def _sql_unpivot(table, source, key, line_no, cols, fmt) -> str:
    parts = [f"SELECT '{source}' AS source, {key} AS set_key, "
             f"CAST({line_no} AS DECIMAL(18,2)) AS line_no, '{c}' AS \"column\", "
             f"CAST({c} AS VARCHAR) AS raw, {fmt(c)} AS formatted FROM {table}" for c in cols]
    return "\nUNION ALL\n".join(parts)


NORMALISE_EXPORT_DATES_SQL = (
    _sql_unpivot("staged_header", "header", "import_set_no", "NULL", HEADER_DATES, _sql_date)
    + "\nUNION ALL\n"
    + _sql_unpivot("staged_line", "line", "import_set_number", "line_no", LINE_DATES,
                   _sql_date))

NORMALISE_EXPORT_NUMBERS_SQL = (
    _sql_unpivot("staged_header", "header", "import_set_no", "NULL", HEADER_NUMBERS,
                 _sql_number)
    + "\nUNION ALL\n"
    + _sql_unpivot("staged_line", "line", "import_set_number", "line_no", LINE_PRICES,
                   _sql_price)
    + "\nUNION ALL\n"
    + _sql_unpivot("staged_line", "line", "import_set_number", "line_no", LINE_NUMBERS,
                   _sql_number))

_PENDING_SQL = f"""
SELECT DISTINCT import_set_no FROM staged_header
WHERE NOT coalesce(trim(exported, ' ') = 'Y', false) AND import_set_no IS NOT NULL
  AND {sql_trim('import_set_no')} <> ''
"""

PENDING_SETS_SQL = f"""
SELECT import_set_no,
       row_number() OVER (ORDER BY regexp_matches(import_set_no, '^[0-9]+$'),
         CASE WHEN regexp_matches(import_set_no, '^[0-9]+$')
              THEN CAST(import_set_no AS DECIMAL(38,0)) END, import_set_no)::INTEGER AS rank
FROM ({_PENDING_SQL})
"""

EXPORTABLE_SETS_SQL = f"""
WITH p AS ({_PENDING_SQL}),
h AS (SELECT import_set_no, min({HEADER_RECORD_SQL}) AS rec FROM staged_header
      WHERE import_set_no IN (SELECT import_set_no FROM p) GROUP BY import_set_no),
l AS (SELECT import_set_number, count(*) AS n FROM staged_line GROUP BY import_set_number)
SELECT p.import_set_no, h.rec IS NOT NULL AS has_header, coalesce(l.n, 0)::BIGINT AS line_count,
       h.rec IS NOT NULL AND coalesce(l.n, 0) > 0 AS exportable
FROM p LEFT JOIN h ON h.import_set_no = p.import_set_no
LEFT JOIN l ON l.import_set_number = p.import_set_no
"""

STAGING_BACKLOG_SQL = f"""
WITH e AS ({EXPORTABLE_SETS_SQL}),
nh AS (SELECT import_set_number, count(*) AS n FROM staged_line
       WHERE {sql_trim('import_set_number')} <> ''
         AND import_set_number NOT IN (SELECT import_set_no FROM staged_header
                                       WHERE import_set_no IS NOT NULL)
       GROUP BY import_set_number),
c AS (
  SELECT CASE WHEN exportable THEN 'exportable' ELSE 'no_lines' END AS state,
         count(*) AS sets, sum(line_count) AS lines FROM e GROUP BY 1
  UNION ALL SELECT 'no_header', count(*), sum(n) FROM nh
)
SELECT s.state, coalesce(sum(c.sets), 0)::BIGINT AS sets,
       coalesce(sum(c.lines), 0)::BIGINT AS lines
FROM (VALUES ('exportable'), ('no_header'), ('no_lines')) s(state)
LEFT JOIN c ON c.state = s.state GROUP BY s.state
"""

LAST_IMPORT_SET_SQL = f"""
SELECT coalesce(max(CASE WHEN regexp_matches({sql_trim('import_set_no')}, '^[0-9]+$')
                     THEN TRY_CAST({sql_trim('import_set_no')} AS BIGINT) END), 0)::BIGINT
       AS last_set_no
FROM staged_header
"""
