"""Texts rearranged so that a model learns to fill in their middle.

A text is cut twice into prefix, middle and suffix, and these are put in another order behind
marks. Cuts fall between units: characters, or whatever a pattern matches, such as words or
lines. Two cut ranks count units, but a text is sliced by characters, so each text gets an
indexable skip list: its lowest lane has a link per unit, every higher lane a link over
``SPAN`` links below, and each link knows how many units and how many characters it spans.
Going down the lanes, the widths passed add up to the exact place of a cut.

A document's cuts and form follow from its id and ``seed`` alone, so a run repeats them.

* NULL counts as the empty text. Empty texts, texts that contain a mark, and the share of
  texts set aside stay plain.
* Rows may repeat; equal rows give equal results. A NULL id is a value of its own. An empty
  table gives an empty result, and other columns are kept, whatever their names.
"""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from ledgerline.llm.tables import read

#: Links of a lane that one link of the next lane spans.
SPAN = 16

RESULT = (StructType().add("n", LongType()).add("form", StringType())
          .add("prefix_chars", LongType()).add("middle_chars", LongType())
          .add("output", StringType()))


class SkipList:
    """Finds the character at which a text's unit of any rank begins."""

    def __init__(self, chars: np.ndarray):
        """``chars`` holds the length of each unit in characters."""
        units = np.ones(len(chars), np.int64)
        self.count, self.lanes = len(chars), [(units, chars)]
        while len(units) > SPAN:
            starts = np.arange(0, len(units), SPAN)
            units, chars = np.add.reduceat(units, starts), np.add.reduceat(chars, starts)
            self.lanes.append((units, chars))

    def offset(self, rank: int) -> int:
        """The number of characters before the unit of 0-based ``rank``."""
        link = passed = offset = 0
        for units, chars in reversed(self.lanes):
            link *= SPAN
            ahead = slice(link, link + SPAN)
            for unit_width, char_width in zip(units[ahead].tolist(), chars[ahead].tolist()):
                if passed + unit_width > rank:
                    break
                link, passed, offset = link + 1, passed + unit_width, offset + char_width
        return offset


@dataclass(frozen=True)
class Infilling:
    """How texts are cut and rearranged.

    ``plain`` and ``spm`` are percentages: of all texts, those left as they are, and of the
    others, those whose suffix comes first. ``unit`` is a pattern for the units between which
    cuts may fall; characters that it skips belong to the unit before. Without one, units are
    characters. Marks must begin with a character that occurs nowhere else in them.
    """

    seed: str = "1"
    plain: int = 10
    spm: int = 20
    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"
    unit: str | None = None

    def units(self, text: str) -> SkipList:
        if self.unit is None:
            return SkipList(np.ones(len(text), np.int64))
        starts = [m.start() for m in re.finditer(self.unit, text) if m.end() > m.start()]
        return SkipList(np.diff([0, *starts[1:], len(text)]) if starts else np.zeros(0, np.int64))

    def apply(self, doc_id: int | None, text: str) -> tuple:
        """The fields of ``RESULT`` for one document."""
        units = self.units(text)
        digest = hashlib.sha256(f"{self.seed}:{'' if doc_id is None else doc_id}".encode())
        draws = [int(digest.hexdigest()[i:i + 8], 16) for i in range(0, 32, 8)]
        if not text or any(m in text for m in (self.prefix, self.suffix, self.middle)) \
                or draws[2] % 100 >= 100 - self.plain:
            return units.count, "plain", None, None, text
        first, second = (units.offset(r) for r in
                         sorted((draws[0] % (units.count + 1), draws[1] % (units.count + 1))))
        before = self.prefix + text[:first]
        after, between = self.suffix + text[second:], self.middle + text[first:second]
        spm = draws[3] % 100 < self.spm
        return (units.count, "spm" if spm else "psm", first, second - first,
                after + before + between if spm else before + after + between)


def infilled(infilling: Infilling, id_col: str, text_col: str) -> Column:
    """A struct with the number of units, the form, the lengths of the parts and the output."""
    @F.pandas_udf(RESULT)
    def arranged(ids: pd.Series, texts: pd.Series) -> pd.DataFrame:
        rows = [infilling.apply(None if i is None else int(i), t or "")
                for i, t in zip(ids, texts)]
        return pd.DataFrame(rows, columns=RESULT.names).astype(
            {"prefix_chars": "Int64", "middle_chars": "Int64"})
    # Ids travel as text, since NULL would turn a column of numbers into fractions.
    return arranged(F.col(id_col).cast("string"), F.col(text_col))


def restored(infilling: Infilling, output: Column, form: Column) -> Column:
    """The text that an output was made from."""
    marks = "|".join(rf"\Q{m}\E" for m in (infilling.prefix, infilling.suffix, infilling.middle))
    part = F.split(output, marks, -1)
    return (F.when(form == "plain", output)
            .when(form == "psm", F.concat(part[1], part[3], part[2]))
            .otherwise(F.concat(part[2], part[3], part[1])))


def run_fill_middle(spark: SparkSession, root: str) -> DataFrame:
    """Every document's form and parts, with digests of its output and of the text read back."""
    infilling = Infilling()
    docs = read(spark, root, "documents").select(
        "doc_id", infilled(infilling, "doc_id", "text").alias("x")).select("doc_id", "x.*")
    text = restored(infilling, F.col("output"), F.col("form"))
    return docs.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(text, 256).alias("restored_sha256"))
