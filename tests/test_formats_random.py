"""Export field rules on many generated values, against plain-Python versions of them."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from ledgerline.functions.columns import clean_text


def py_date(v):
    if v is None:
        return ""
    v = v.strip()
    if v in ("", "00000000", "0000-00-00"):
        return ""
    if len(v) == 8 and v.isascii() and v.isdigit():
        if int(v[:2]) > 12:
            return f"{v[4:6]}/{v[6:8]}/{v[:4]}"
        return f"{v[:2]}/{v[2:4]}/{v[4:]}"
    if len(v) == 10 and v[4] == "-" and v[7] == "-" and (v[:4] + v[5:7] + v[8:]).isdigit() \
            and v.isascii():
        return f"{v[5:7]}/{v[8:]}/{v[:4]}"
    return v


def py_price(v):
    if v is None or v.strip() == "":
        return ""
    t = v.strip()
    body = t[1:] if t[:1] in "+-" else t
    numeric = body.isascii() and body.replace(".", "", 1).isdigit() and body not in (".",)
    if not numeric:
        return t
    try:
        d = Decimal(t).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return t
    text = format(d, "f")
    if "." in text:
        text = text.rstrip("0").rstrip(".")
    return "0" if text in ("-0", "") else text


def _dates(rng):
    pick = rng.random()
    if pick < 0.3:
        return "".join(rng.choice("0123456789") for _ in range(8))
    if pick < 0.5:
        return f"{rng.randint(0, 9999):04d}-{rng.randint(0, 99):02d}-{rng.randint(0, 99):02d}"
    if pick < 0.6:
        return rng.choice(["", " ", "00000000", "0000-00-00", None, " 20240315 "])
    return "".join(rng.choice("0123456789/- ab") for _ in range(rng.randint(1, 11)))


def _prices(rng):
    pick = rng.random()
    if pick < 0.5:
        whole = str(rng.randint(0, 10 ** rng.randint(1, 7)))
        frac = "".join(rng.choice("0123456789") for _ in range(rng.randint(0, 7)))
        sign = rng.choice(["", "", "-", "+"])
        return f"{sign}{whole}.{frac}" if frac or rng.random() < 0.2 else f"{sign}{whole}"
    if pick < 0.6:
        return rng.choice(["", "  ", None, "TBD", ".5", "5.", "-0.00001", "1e5", " 7 "])
    return "".join(rng.choice("0123456789.-x ") for _ in range(rng.randint(1, 9)))


def test_clean_text_matches_python(spark):
    rng = random.Random(11)
    alphabet = "ab é中\t\n\r 　  "
    values = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 8)))
              for _ in range(2000)] + [None]
    got = spark.createDataFrame([(v,) for v in values], "v string") \
        .select(clean_text("v").alias("c")).collect()
    for v, r in zip(values, got):
        want = None if v is None else (v.strip() or None)
        assert r.c == want, (v, r.c)
