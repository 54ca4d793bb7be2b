"""Column expressions that conform ERP values: text, flags, codes, timestamps and money.

Every helper maps Columns to a Column built from Spark's own functions, so it stays inside
whole-stage code generation and never crosses into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space, as a Java regular-expression class.
_WS = r"\p{IsWhite_Space}"
_EDGE_WS = rf"^[{_WS}]+|[{_WS}]+$"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def trim_ws(col) -> Column:
    """Strip leading and trailing Unicode white space, tabs and line breaks included.

    Spark's ``trim`` strips only the space character, so a regular expression is used.
    """
    return F.regexp_replace(_c(col), _EDGE_WS, "")


def clean_text(col) -> Column:
    """Trimmed text; NULL, empty or white-space-only input gives NULL."""
    trimmed = trim_ws(_c(col).cast("string"))
    return F.when(trimmed != "", trimmed)


def is_blank(col) -> Column:
    """True for NULL, empty or white-space-only text."""
    return F.coalesce(trim_ws(_c(col)) == "", F.lit(True))


def join_nonblank(*cols, sep: str = " ", trim_parts: bool = False) -> Column:
    """Join the parts that are neither NULL nor blank with ``sep``; NULL when none is left."""
    parts = [trim_ws(_c(c)) if trim_parts else _c(c) for c in cols]
    kept = F.filter(F.array(*parts), lambda x: x.isNotNull() & (trim_ws(x) != ""))
    return F.when(F.size(kept) > 0, F.array_join(kept, sep))


def is_yes(col) -> Column:
    """A Y/N flag as a boolean: true only for exactly 'Y'; NULL and other values are false."""
    return F.coalesce(_c(col) == "Y", F.lit(False))


# Currency ids known to the ERP and their ISO codes.
CURRENCY_CODES = {1: "CAD", 3: "USD", 4: "EUR", 6: "CNY"}
# The exchange-rate listing knows only these three.
RATE_CURRENCY_CODES = {1: "CAD", 3: "USD", 4: "EUR"}
# Payment transmission method that means an electronic transfer.
ACH_METHOD = 2694


def _known(col: Column, codes: dict[int, str]) -> Column:
    expr = None
    for key, code in codes.items():
        expr = (F.when(col == key, F.lit(code)) if expr is None
                else expr.when(col == key, F.lit(code)))
    return expr


def decode_currency(col, fallback: str = "document") -> Column:
    """Currency id to code, with each dataset's rule for ids it does not know.

    * ``document`` (POs, receipts, vouchers): the id as text; NULL for 0 and NULL.
    * ``payment``: the id as text, '0' included; NULL for NULL.
    * ``supplier``: 'UNKNOWN' for any other value, NULL included.
    * ``rate``: only CAD, USD and EUR are known; everything else is NULL.
    """
    c = _c(col)
    if fallback == "rate":
        return _known(c, RATE_CURRENCY_CODES)
    known = _known(c, CURRENCY_CODES)
    if fallback == "document":
        return known.when((c.isNotNull()) & (c != 0), c.cast("string"))
    if fallback == "payment":
        return known.otherwise(c.cast("string"))
    if fallback == "supplier":
        return known.otherwise(F.lit("UNKNOWN"))
    raise ValueError(f"unknown currency fallback {fallback!r}")


def payment_method(col) -> Column:
    """'ACH/EFT' for the electronic transmission method, else 'Cheque' (NULL included)."""
    return F.when(_c(col) == ACH_METHOD, F.lit("ACH/EFT")).otherwise(F.lit("Cheque"))


ISO_MILLIS = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"


def ts_literal(value) -> Column:
    """A zone-less timestamp literal from a datetime, a date (midnight) or ISO text.

    Built from text, so neither the Python process's nor the session's time zone can
    shift it.
    """
    import datetime as dt
    if isinstance(value, dt.datetime):
        text = value.replace(tzinfo=None).isoformat(sep=" ")
    elif isinstance(value, dt.date):
        text = f"{value.isoformat()} 00:00:00"
    else:
        text = str(value)
    return F.to_timestamp_ntz(F.lit(text))


def iso_utc(col) -> Column:
    """A zone-less timestamp, taken as UTC, as ISO-8601 text with milliseconds.

    Microseconds are cut, not rounded; NULL stays NULL.
    """
    return F.date_format(_c(col), ISO_MILLIS)


def round_cents(col) -> Column:
    """Round a double to cents with halves toward positive infinity.

    ``floor(x * 100 + 0.5) / 100`` in double arithmetic, so 1.005 gives 1.00 and
    -0.125 gives -0.12, the way the source system rounds its amounts.
    """
    return F.floor(_c(col) * F.lit(100.0) + F.lit(0.5)).cast("double") / F.lit(100.0)


def line_raw_amount(qty, unit_size, unit_quantity, pricing_size, price) -> Column:
    """Unrounded line amount ``((qty * size) / pricing size) * price`` in doubles.

    Size is the first non-NULL of unit size, unit quantity and 1; a NULL or zero pricing
    size counts as 1; a NULL or zero quantity or price gives 0.
    """
    q = _c(qty).cast("double")
    p = _c(price).cast("double")
    size = F.coalesce(_c(unit_size).cast("double"), _c(unit_quantity).cast("double"),
                      F.lit(1.0))
    ps = _c(pricing_size).cast("double")
    psize = F.when(ps.isNull() | (ps == 0), F.lit(1.0)).otherwise(ps)
    zero = q.isNull() | (q == 0) | p.isNull() | (p == 0)
    return F.when(zero, F.lit(0.0)).otherwise(((q * size) / psize) * p)


# SQL text of the same rules, for checking jobs against an independent engine (DuckDB).
# Unicode white space as an RE2 class: tab, line feed, vertical tab, form feed,
# carriage return, next line and every separator character.
SQL_WS = r"[\t\n\x0B\f\r\x{85}\p{Z}]"


def sql_trim(expr: str) -> str:
    return f"regexp_replace({expr}, '^{SQL_WS}+|{SQL_WS}+$', '', 'g')"


def sql_clean(expr: str) -> str:
    return f"nullif({sql_trim(expr)}, '')"


def sql_round_cents(expr: str) -> str:
    return f"(floor(({expr}) * 100.0 + 0.5) / 100.0)"


def sql_raw_amount(prefix: str = "") -> str:
    p = prefix
    q, price = f"CAST({p}qty_ordered AS DOUBLE)", f"CAST({p}unit_price AS DOUBLE)"
    size = (f"coalesce(CAST({p}unit_size AS DOUBLE), CAST({p}unit_quantity AS DOUBLE), 1.0)")
    ps = f"CAST({p}pricing_unit_size AS DOUBLE)"
    psize = f"(CASE WHEN {ps} IS NULL OR {ps} = 0 THEN 1.0 ELSE {ps} END)"
    return (f"(CASE WHEN {q} IS NULL OR {q} = 0 OR {price} IS NULL OR {price} = 0 THEN 0.0 "
            f"ELSE (({q} * {size}) / {psize}) * {price} END)")


def sql_is_yes(expr: str) -> str:
    return f"coalesce({expr} = 'Y', false)"
