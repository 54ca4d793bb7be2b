"""Packing tokenised documents into training sequences of fixed length.

Only documents longer than a sequence are cut, into full pieces after a first piece that
takes the rest. What matters for packing is then a piece's length alone, and there are only
as many lengths as a sequence has tokens. So the search works on the number of pieces of
each length, which stays small however large the corpus is, and covers all of it at once.

The search is bin completion: around the longest piece left, it goes through the fillings
that no other filling improves, least waste first. It repeats the chosen one as often as the
pieces last, then less often, and turns back when the waste so far rules out fewer sequences
than the best packing known. Best-fit packing is the first one known. The search ends when
the number of sequences meets a lower bound, or when nothing is left to try. Its only limit
is the number of ``STEPS``, after which the best packing found is taken.

NULL and empty texts are documents of one token, the end. Repeated rows are packed as often
as they occur, pieces of equal length in any order, and an empty table needs no sequences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.tables import read
from ledgerline.llm.tokens import encoder, tokenizer_file
from ledgerline.operators.components import staged

SEQUENCE = 1024
#: Fillings that the search looks at; without a limit it could take for ever.
STEPS = 20_000

#: A way to fill a sequence: its piece lengths, longest first.
Filling = tuple[int, ...]


def _undominated(filling: Filling, waste: int, left: dict[int, int]) -> bool:
    """Whether no piece in ``left`` fits in place of some pieces of ``filling``, or none, that
    are no longer than it together."""
    def reached(pieces: Filling) -> int:
        """A bit for each length that would fit in place of some of the pieces."""
        sums = 1
        for x in pieces:
            sums |= sums << x
        width = waste
        while width:
            step = (width + 1) // 2
            sums, width = sums | sums << step, width - step
        return sums

    own = set(filling)
    sums = reached(filling)
    if any(sums >> y & 1 for y in left if y not in own):
        return False
    return not any(reached(tuple(x for x in filling if x != y)) >> y & 1
                   for y in own if y in left)


def fillings(room: int, counts: dict[int, int],
             after: Filling | None = None) -> Iterator[tuple[int, Filling]]:
    """(waste, lengths) of all ways to fill ``room`` from ``counts``, least waste first and
    longer pieces before shorter ones; with ``after``, those that follow it in this order."""
    lengths = sorted((x for x in counts if x <= room), reverse=True)
    # A bit for each sum that the lengths from a place on can make.
    sums, within = [1], (2 << room) - 1
    for x in reversed(lengths):
        reach, copies, step = sums[-1], min(counts[x], room // x), 1
        while copies:
            step = min(step, copies)
            reach, copies, step = (reach | reach << step * x) & within, copies - step, 2 * step
        sums.append(reach)
    sums.reverse()

    def exact(total: int, i: int, after: Filling | None) -> Iterator[Filling]:
        if not total:
            if after is None:
                yield ()
            return
        while sums[i] >> total & 1:
            x = lengths[i]
            i += 1
            if after and x > after[0]:
                continue
            most = min(counts[x], total // x)
            if after and x == after[0]:
                most = min(most, after.count(x))
            for n in range(most, 0, -1):
                if sums[i] >> total - n * x & 1:
                    same = after and after[:n] == (x,) * n and after.count(x) == n
                    for rest in exact(total - n * x, i, after[n:] if same else None):
                        yield (x,) * n + rest

    first = 0 if after is None else room - sum(after)
    for waste in range(first, room + 1):
        for filling in exact(room - waste, 0, after if waste == first else None):
            yield waste, filling


def _used(counts: dict[int, int], filling: Filling, times: int) -> dict[int, int]:
    left = dict(counts)
    for x in filling:
        left[x] -= times
    return {x: n for x, n in left.items() if n}


def _times(counts: dict[int, int], filling: Filling) -> int:
    return min(counts[x] // filling.count(x) for x in set(filling))


def best_fit(counts: dict[int, int], size: int) -> list[tuple[Filling, int]]:
    """Fill around the longest piece left with the longest piece that fits, again and again."""
    plan = []
    while counts:
        filling, room = (max(counts),), size - max(counts)
        for x in sorted(counts, reverse=True):
            while x <= room and filling.count(x) < counts[x]:
                filling, room = (*filling, x), room - x
        plan.append((filling, _times(counts, filling)))
        counts = _used(counts, *plan[-1])
    return plan


def fewest_possible(counts: dict[int, int], size: int) -> int:
    """A number of sequences that no packing can do without.

    Pieces over half a sequence never share one. Of the smaller pieces, those of at least
    ``least`` fit only beside pieces that leave so much room.
    """
    number = np.zeros(size + 1, np.int64)
    for x, n in counts.items():
        number[x] = n
    tokens, half = number * np.arange(size + 1), size // 2
    bound = -(-int(tokens.sum()) // size)
    for least in range(1, half + 1):
        joined = slice(half + 1, size - least + 1)
        room = number[joined].sum() * size - tokens[joined].sum()
        more = max(0, -(-int(tokens[least:half + 1].sum() - room) // size))
        bound = max(bound, int(number[half + 1:].sum()) + more)
    return bound


def pack_lengths(counts: dict[int, int], size: int = SEQUENCE,
                 steps: int = STEPS) -> list[tuple[Filling, int]]:
    """Fillings, and how many sequences each fills, that use every piece in ``counts``.

    ``counts`` has the number of pieces of each length from 1 to ``size``.
    """
    counts = {x: n for x, n in counts.items() if n}
    total = sum(x * n for x, n in counts.items())
    best = best_fit(counts, size)
    fewest = sum(n for _, n in best)
    bound = fewest_possible(counts, size)

    def choices(counts: dict[int, int], waste: int,
                last: Filling) -> Iterator[tuple[Filling, int, int] | None]:
        """(filling, times, waste of each) around the longest piece; None for a filling that
        another one improves. Fillings of one longest piece come in order, after ``last``."""
        longest = max(counts)
        after = last[1:] if last[:1] == (longest,) else None
        for lost, rest in fillings(size - longest, _used(counts, (longest,), 1), after):
            filling = (longest, *rest)
            times = _times(counts, filling)
            if lost > (fewest - 1) * size - total - waste:
                return
            if not _undominated(rest, lost, _used(counts, filling, 1)):
                yield None
                continue
            while times:
                if lost:
                    times = min(times, ((fewest - 1) * size - total - waste) // lost)
                    if times < 1:
                        break
                yield filling, times, lost
                times -= 1

    plan: list[tuple[Filling, int]] = []
    path = [(choices(counts, 0, ()), counts, 0)] if counts else []
    while path and fewest > bound and steps:
        steps -= 1
        options, left, waste = path[-1]
        choice = next(options, ())
        if choice is None:
            continue
        del plan[len(path) - 1:]
        if not choice:
            path.pop()
            continue
        filling, times, lost = choice
        plan.append((filling, times))
        left, waste = _used(left, filling, times), waste + lost * times
        if left:
            path.append((choices(left, waste, filling), left, waste))
        elif (n := sum(t for _, t in plan)) < fewest:
            best, fewest = list(plan), n
    return best


def cut_documents(docs: DataFrame, tokenizer: str, end_id: int = 2, size: int = SEQUENCE,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The pieces of all documents, with their token ids, written to the checkpoint folder.

    A piece has the document's id, its number ``piece``, its ``start`` in the document, its
    ``length`` and ``tokens``, little-endian 32-bit ids. ``task`` and ``nth`` number the
    pieces of each length. NULL counts as the empty text, whose only token is the end.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, encode = np.zeros(size + 1, np.int64), encoder(tokenizer, end_id, "<u4").encode
        for batch in batches:
            for a in range(0, len(batch), 2000):
                part, rows = batch.iloc[a:a + 2000], []
                for key, task, ids in zip(part["id"], part["task"],
                                          encode(part["text"].tolist())):
                    n, start = len(ids) // 4, 0
                    for piece, end in enumerate(range((n - 1) % size + 1, n + 1, size)):
                        rows.append((key, piece, start, end - start, ids[4 * start:4 * end],
                                     task, seen[end - start]))
                        seen[end - start] += 1
                        start = end
                yield pd.DataFrame(rows, columns=["id", "piece", "start", "length", "tokens",
                                                  "task", "nth"])

    key = docs.schema[id_col].dataType.simpleString()
    pieces = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"),
                         F.spark_partition_id().alias("task")).mapInPandas(
        cut, f"id {key}, piece int, start long, length long, tokens binary, task int, nth long")
    return staged(pieces.withColumnRenamed("id", id_col), "pieces")


def place_pieces(pieces: DataFrame, size: int = SEQUENCE) -> DataFrame:
    """``pieces`` with the ``sequence_id`` each is packed into and its ``offset`` there.

    ``pieces`` needs the columns ``length``, ``task`` and ``nth`` of ``cut_documents``;
    others are kept. Only the number of pieces per length reaches the driver.
    """
    by_task = pieces.groupBy("task", "length").agg(F.count(F.lit(1)).alias("n"))
    counts = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("n").alias("n"))
              .collect()}
    spans, taken, sequences = [], dict.fromkeys(counts, 0), 0
    for filling, times in pack_lengths(counts, size):
        offset = 0
        for x in dict.fromkeys(filling):
            each = filling.count(x)
            spans.append((x, taken[x], each, sequences, offset))
            taken[x] += each * times
            offset += each * x
        sequences += times
    spans = np.array(sorted(spans), np.int64).reshape(-1, 5)
    keys = (spans[:, 0] << 48) + spans[:, 1]

    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        length, rank = length.to_numpy(), rank.to_numpy()
        _, first, each, sequence, offset = spans[
            np.searchsorted(keys, (length << 48) + rank, "right") - 1].T
        return pd.DataFrame({"sequence_id": sequence + (rank - first) // each,
                             "offset": offset + (rank - first) % each * length})

    before = Window.partitionBy("length").orderBy("task").rowsBetween(
        Window.unboundedPreceding, -1)
    firsts = by_task.select("task", "length",
                            F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    placed = F.pandas_udf(place, "sequence_id long, offset long")
    return (pieces.join(firsts, ["task", "length"])
            .withColumn("at", placed("length", F.col("before") + F.col("nth")))
            .select(*pieces.columns, "at.sequence_id", "at.offset").drop("task", "nth"))


def packed_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """All pieces with their tokens, the sequence each belongs to and its offset there."""
    return place_pieces(cut_documents(docs, tokenizer))


def run_packing(spark: SparkSession, root: str) -> DataFrame:
    """Every document's pieces with their place in sequences of 1,024 tokens."""
    pieces = cut_documents(read(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"))
    light = pieces.withColumn("ids_crc32", F.crc32("tokens")).drop("tokens")
    return place_pieces(light).select("doc_id", "piece", "start", "length", "ids_crc32",
                                      "sequence_id", "offset")
