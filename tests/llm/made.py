"""Made-up documents for the tests of the corpus operators."""

from __future__ import annotations

import random

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {"en": "th er on an re he in ed nd ha".split(),
             "de": "sch ung ich ein ge ver keit be zu ß".split()}


def words(n: int, seed: int, lang: str = "en") -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 5))) for _ in range(n)]


def frame(spark, texts: dict | list, lang: str | None = "en"):
    """Documents with the given texts, by id or in order."""
    rows = texts.items() if isinstance(texts, dict) else enumerate(texts)
    return spark.createDataFrame([(i, t, lang, "s", len(t or "")) for i, t in rows], DOCUMENTS)
