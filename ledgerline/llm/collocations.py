"""Phrases whose words occur together far more often than apart, per language.

Phrases are counted as fingerprints, never as text. A word's fingerprint is a 64-bit hash of it
and its language; that of a longer run of words is made from the fingerprints of its first and
its last part, each one word shorter. These two parts also tell runs apart exactly where they are
counted. The last four bits of a fingerprint hold the run's number of words.

Most runs of words are rare, so a first scan counts only the upper half of their fingerprints,
which takes two bytes a run to shuffle. A filter of fixed size remembers those found often enough,
and the second scan counts only the runs that pass it, exactly. The filter never loses a frequent
phrase; when it fills up, more rare ones are shuffled.

Scores follow from these counts alone, so a last scan reads only the phrases that are returned.

* Texts are lower-cased (A-Z only) and split into pieces at ``.,;:!?`` and line ends, pieces
  into words at spaces and tabs. Phrases don't cross pieces. NULL counts as the empty text, and
  a NULL language as ``und``.
* Repeated rows are further occurrences. Ties are broken by phrase. An empty table gives an empty
  result, and other columns don't matter.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from ledgerline.llm.features import mixed, word_hashes
from ledgerline.llm.tables import read
from ledgerline.operators.components import staged

#: Characters whose texts are read at a time, and words whose phrases are counted at a time. A
#: longer text is read alone.
GROUP, SLICE = 1 << 21, 1 << 19
#: Runs of words that a task gathers before it passes on their halves, and their counts.
HALVES_HELD, COUNTS_HELD = 1 << 21, 1 << 19
#: The filter's size as a power of two, in bits, and that of the parts it is built in.
FILTER_BITS, PART_BITS = 27, 20
#: Upper halves of fingerprints are counted in parts of so many blocks of 2**16 values.
BLOCKS = 64

_BREAK = b"\n"
_CLEAN = bytes.maketrans(string.ascii_uppercase.encode() + b".,;:!?\n\v\f\r",
                         string.ascii_lowercase.encode() + _BREAK * 10)
_SIZE = np.uint64(15)


def _clean(text: str | None) -> bytes:
    """The text with a word of its own at the end of each piece and of the text."""
    return ((text or "").encode().translate(_CLEAN) + _BREAK).replace(_BREAK, b" \n ")


def _words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return word_hashes(texts, b" \t")


_BREAK_HASH = _words([_BREAK])[0][0]


def _joined(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Fingerprints of runs from those of their parts without the last and the first word."""
    return (mixed(first * np.uint64(0x9E3779B97F4A7C15) + last) & ~_SIZE) | (
        (first & _SIZE) + np.uint64(1))


def _groups(batches) -> Iterator[pd.DataFrame]:
    """The rows of all batches, about ``GROUP`` characters at a time."""
    for rows in batches:
        group = rows["text"].str.len().fillna(0).cumsum() // GROUP
        for _, part in rows.groupby(group.to_numpy(), sort=False):
            yield part


def _runs(hashes: np.ndarray, offsets: np.ndarray, language: pd.Series, longest: int,
          kept: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, ...]]:
    """All runs of up to ``longest`` words, for up to ``SLICE`` words and one size at a time.

    Each comes with the number of its first word, its fingerprint and those of its two parts; a
    single word's are itself and its language. With the filter ``kept``, runs of several words
    are left out unless they and all runs inside them pass it.
    """
    languages = np.repeat(language.to_numpy().view(np.uint64) & ~_SIZE, np.diff(offsets))
    for at in range(0, len(hashes), SLICE):
        part = slice(at, at + SLICE + longest - 1)
        whole = hashes[part] != _BREAK_HASH
        runs = (mixed(hashes[part] + languages[part]) & ~_SIZE) | np.uint64(1)
        starts = np.flatnonzero(whole[:SLICE])
        yield at + starts, runs[starts], runs[starts], languages[part][starts]
        for _ in range(1, longest):
            parts, runs = runs, _joined(runs[:-1], runs[1:])
            whole = whole[:-1] & whole[1:]
            if kept is not None:
                whole &= _passes(kept, runs)
            starts = np.flatnonzero(whole[:SLICE])
            yield at + starts, runs[starts], parts[starts], parts[starts + 1]


def _half_counts(longest: int, min_count: int) -> Callable:
    """Lists the upper halves of the fingerprints of all runs of 2 to ``longest`` words.

    They are sorted and stored by their lower 16 bits, with the number of values in each block.
    None is listed more than ``min_count`` times at once, as more would not matter.
    """
    def packed(held: list[np.ndarray]) -> pd.DataFrame:
        halves = np.sort(np.concatenate(held))
        more = np.ones(len(halves), bool)
        more[min_count:] = halves[min_count:] != halves[:-min_count]
        halves = halves[more]
        blocks = np.bincount(halves >> np.uint32(16), minlength=1 << 16).reshape(-1, BLOCKS)
        ends = np.concatenate(([0], np.cumsum(blocks.sum(axis=1))))
        found = np.flatnonzero(blocks.any(axis=1))
        low, blocks = halves.astype(np.uint16), blocks.astype(np.uint32)
        return pd.DataFrame({
            "part": found, "blocks": [blocks[i].tobytes() for i in found],
            "low": [low[ends[i]:ends[i + 1]].tobytes() for i in found]})

    def counted(batches):
        held, n = [], 0
        for rows in _groups(batches):
            words = _words([_clean(t) for t in rows["text"]])
            for _, runs, _, _ in _runs(*words, rows["language"], longest):
                if len(runs) and runs[0] & _SIZE > 1:
                    held.append((runs >> np.uint64(32)).astype(np.uint32))
                    n += len(runs)
                if n >= HALVES_HELD:
                    yield packed(held)
                    held, n = [], 0
        if held:
            yield packed(held)
    return counted


def _frequent_halves(min_count: int) -> Callable:
    """The halves listed at least ``min_count`` times, as keys, from rows in order of parts."""
    def frequent(part: int, rows: list[pd.DataFrame]) -> pd.DataFrame:
        sizes = np.frombuffer(b"".join(b for r in rows for b in r["blocks"]), np.uint32)
        low = np.frombuffer(b"".join(x for r in rows for x in r["low"]), np.uint16)
        block = np.tile(np.arange(BLOCKS, dtype=np.uint32), len(sizes) // BLOCKS)
        halves = np.sort((np.repeat(block, sizes) << np.uint32(16)) | low)
        new = np.flatnonzero(np.concatenate(([True], halves[1:] != halves[:-1])))
        often = halves[new[np.diff(np.append(new, len(halves))) >= min_count]]
        keys = (often.astype(np.uint64) + np.uint64(part * BLOCKS << 16)) << np.uint64(32)
        return pd.DataFrame({"key": keys.view(np.int64)})

    def counted(batches):
        part, held = None, []
        for batch in batches:
            for found, rows in batch.groupby("part"):
                if held and found != part:
                    yield frequent(part, held)
                    held = []
                part = int(found)
                held.append(rows)
        if held:
            yield frequent(part, held)
    return counted


def _filter(keys: DataFrame) -> np.ndarray:
    """A bit for every possible beginning of a key, set where one of ``keys`` has it."""
    slots = keys.select(F.shiftrightunsigned("key", 64 - FILTER_BITS).alias("slot"))
    words = slots.groupBy(F.shiftright("slot", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 AS int))")).alias("bits"))
    size = 1 << (PART_BITS - 6)

    def filled(part: pd.DataFrame) -> pd.DataFrame:
        row = np.zeros(size, np.int64)
        row[part["word"].to_numpy() % size] = part["bits"]
        return pd.DataFrame({"part": [part["word"].iloc[0] // size], "bits": [row.tobytes()]})

    # The groups and the result have a fixed largest size, whatever the corpus.
    parts = words.groupBy(F.shiftright("word", PART_BITS - 6)).applyInPandas(
        filled, "part long, bits binary").collect()
    bits = np.zeros((1 << (FILTER_BITS - PART_BITS), size), np.int64)
    for part in parts:
        bits[part["part"]] = np.frombuffer(part["bits"], np.int64)
    return bits.view(np.uint8).reshape(-1)


def _passes(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    slots = keys >> np.uint64(64 - FILTER_BITS)
    return (bits[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8)) & 1 > 0


def _summed(runs: np.ndarray, key: np.ndarray, key2: np.ndarray, n: np.ndarray
            ) -> tuple[np.ndarray, ...]:
    """The same counts with one row per run; runs that share a fingerprint may have several."""
    order = np.argsort(runs)
    runs, key, key2 = runs[order], key[order], key2[order]
    new = np.flatnonzero(np.concatenate((
        [True], (key[1:] != key[:-1]) | (key2[1:] != key2[:-1])))[:len(runs)])
    return runs[new], key[new], key2[new], np.add.reduceat(n[order], new) if len(new) else n


def _run_counts(kept: Broadcast, longest: int) -> Callable:
    """Counts words, and the runs of up to ``longest`` words that pass the filter.

    ``key`` and ``key2`` are the fingerprints of a run's two parts. A language counts all its
    words, with a ``key2`` of 0.
    """
    def total(held: list[tuple]) -> pd.DataFrame:
        _, key, key2, n = _summed(*map(np.concatenate, zip(*held)))
        return pd.DataFrame({"key": key.view(np.int64), "key2": key2.view(np.int64), "n": n})

    def counted(batches):
        held, rows_held = [], 0
        for rows in _groups(batches):
            words = _words([_clean(t) for t in rows["text"]])
            for _, runs, key, key2 in _runs(*words, rows["language"], longest, kept.value):
                held.append(_summed(runs, key, key2, np.ones(len(runs), np.int64)))
                rows_held += len(held[-1][0])
                if len(runs) and runs[0] & _SIZE == 1:
                    found, n = np.unique(key2, return_counts=True)
                    held.append((found, found, np.zeros_like(found), n))
                if rows_held >= COUNTS_HELD:
                    yield total(held)
                    held, rows_held = [], 0
        if held:
            yield total(held)
    return counted


@F.pandas_udf(LongType())
def _fingerprint(key: pd.Series, key2: pd.Series) -> pd.Series:
    """The fingerprint of a counted run."""
    first, last = (k.to_numpy().view(np.uint64) for k in (key, key2))
    return pd.Series(np.where(last & _SIZE > 0, _joined(first, last), first).view(np.int64))


def _read_phrases(wanted: Broadcast, longest: int) -> Callable:
    """Reads the phrases whose fingerprints pass the filter, each about once in a task."""
    def found(batches):
        seen = np.zeros(0, np.uint64)
        for rows in _groups(batches):
            texts, lang = [_clean(t) for t in rows["text"]], rows["lang"].to_numpy()
            hashes, offsets = _words(texts)
            places, keys = [], []
            for starts, runs, key, key2 in _runs(hashes, offsets, rows["language"], longest):
                passed = _passes(wanted.value, runs) & (runs & _SIZE > 1)
                own, first = np.unique(runs[passed], return_index=True)
                first = np.flatnonzero(passed)[first[~np.isin(own, seen)]]
                seen = np.union1d(seen, own)
                places.append(starts[first])
                keys.append((runs[first], key[first], key2[first]))
            if not sum(map(len, places)):
                continue
            place = np.concatenate(places)
            runs, key, key2 = map(np.concatenate, zip(*keys))
            text = np.searchsorted(offsets, place, "right") - 1
            words = {i: [w for w in texts[i].replace(b"\t", b" ").split(b" ") if w]
                     for i in np.unique(text).tolist()}
            yield pd.DataFrame({
                "key": key.view(np.int64), "key2": key2.view(np.int64), "lang": lang[text],
                "phrase": [b" ".join(words[i][at:at + n]).decode() for i, at, n in zip(
                    text.tolist(), (place - offsets[text]).tolist(), (runs & _SIZE).tolist())]})
    return found


def _weakest_cut() -> Column:
    """The cut of a phrase with the lowest score, from the counts of its beginnings and ends."""
    def wide(count: Column) -> Column:
        return count.cast("decimal(20,0)")

    def cut(k: Column) -> Column:
        left, right = F.get("heads", k - 1), F.get("tails", F.size("tails") - k - 1)
        score = F.call_function("div", F.lit(1_000_000) * wide(F.col("a")) * wide(F.col("a")),
                                wide(left) * wide(right))
        return F.struct(score.alias("score"), k.alias("cut"), left.alias("l"), right.alias("r"))
    return F.array_min(F.transform(F.sequence(F.lit(1), F.size("heads") - 1), cut))


def collocations(docs: DataFrame, longest: int = 3, min_count: int = 10, inside_percent: int = 50,
                 top: int = 2000, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words (at most 15) of each language.

    A phrase that occurs ``a`` times is cut where its parts, found ``l`` and ``r`` times, come
    together least often by themselves: its ``score`` is the least a * a / (l * r), in
    millionths. Phrases need ``min_count`` occurrences, and those of which a longer phrase
    makes up ``inside_percent`` or more are left out. ``n`` counts the language's words.
    """
    context = docs.sparkSession.sparkContext
    lang = F.coalesce(F.col(lang_col), F.lit("und"))
    texts = docs.select(lang.alias("lang"), F.xxhash64(lang).alias("language"),
                        F.col(text_col).alias("text"))
    hashed = texts.select("language", "text")
    frequent = (hashed.mapInPandas(_half_counts(longest, min_count),
                                   "part int, blocks binary, low binary")
                .repartition("part").sortWithinPartitions("part")
                .mapInPandas(_frequent_halves(min_count), "key long"))
    kept = context.broadcast(_filter(frequent))
    size = F.expr("cast((key & 15) + if((key2 & 15) > 0, 1, 0) AS int)")
    counts = staged(hashed.mapInPandas(_run_counts(kept, longest), "key long, key2 long, n long")
                    .groupBy("key", "key2").agg(F.sum("n").alias("a")).withColumn("size", size)
                    .where((F.col("a") >= min_count) | (F.col("size") == 0))
                    .withColumn("run", _fingerprint("key", "key2")), "phrase-counts")

    # Each run's parts are frequent too. From them it takes the counts of all its beginnings
    # and ends, shortest first.
    one = F.array("a")
    runs = counts.where("size = 1").select("run", F.col("key2").alias("language"),
                                           one.alias("heads"), one.alias("tails"))
    phrases = None
    for words in range(2, longest + 1):
        runs = staged(
            counts.where(F.col("size") == words)
            .join(runs.select(F.col("run").alias("key"), "language", "heads"), "key")
            .join(runs.select(F.col("run").alias("key2"), "tails"), "key2")
            .select("run", "key", "key2", "a", "language", F.concat("heads", one).alias("heads"),
                    F.concat("tails", one).alias("tails")), "phrase-parts")
        phrases = runs if phrases is None else phrases.unionByName(runs)

    # A phrase inside a longer one is also inside one that has a single word more and occurs
    # at least as often, so only these are compared.
    longer = counts.where("size > 2")
    around = (longer.select(F.col("key").alias("run"), "a")
              .unionByName(longer.select(F.col("key2").alias("run"), "a"))
              .groupBy("run").agg(F.max("a").alias("longer")))
    strongest = Window.partitionBy("language").orderBy(F.desc("score"), F.desc("a"))
    # Phrases that tie for the last place all stay until they are read.
    best = staged(
        phrases.join(around, "run", "left")
        .where(F.coalesce(100 * F.col("longer") < inside_percent * F.col("a"), F.lit(True)))
        .withColumn("weakest", _weakest_cut())
        .select("run", "key", "key2", "language", "a", "weakest.l", "weakest.r", "weakest.score")
        .withColumn("place", F.rank().over(strongest)).where(F.col("place") <= top),
        "best-phrases")

    wanted = context.broadcast(_filter(best.select(F.col("run").alias("key"))))
    read_texts = texts.mapInPandas(_read_phrases(wanted, longest),
                                   "key long, key2 long, lang string, phrase string").distinct()
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    totals = counts.where("size = 0").select(F.col("key").alias("language"),
                                             F.col("a").alias("n"))
    return (best.join(read_texts, ["key", "key2"])
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .join(totals, "language").select(
                "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n",
                "score"))


def run_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words of every language."""
    return collocations(read(spark, root, "documents"))
