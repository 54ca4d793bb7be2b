"""Near-duplicate documents: MinHash bands propose them, odd sketches sift them, and the
full sets of word shingles decide.

Two documents are linked if their sets of five-word shingles overlap by ``percent`` of
their union. A document's component is everything reachable over links.

1. Each document gets ``SAMPLES`` MinHash values. Bands of ``ROWS`` values bring similar
   documents into the same bucket. All values together are folded into an odd sketch: each
   toggles one of ``BITS`` bits. Values that two documents share cancel out when their
   sketches are XORed, so the bits left tell how many differ, most precisely for high
   similarities.
2. Documents with equal sets form a class, and only the class's smallest id goes on.
3. Within each bucket, documents whose sketches come near enough are joined to candidate
   clusters. Buckets with more than ``CROWD`` classes are joined whole, without a look.
4. Each cluster's full shingle sets meet, and links are decided on them. A search from
   document to document looks only at those not reached yet, so a cluster yields one link
   per document, not all pairs. Clusters too large for a task are dealt out as pairs of
   blocks, which together see every pair.

Words are runs of anything but ASCII white space, with A-Z in lower case. A document with
fewer than five words has its whole sequence as one shingle. NULL and texts without words
have no shingles and are linked with nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from ledgerline.llm.features import mixed, word_hashes
from ledgerline.llm.shingles import shingle_hashes
from ledgerline.llm.tables import read
from ledgerline.operators.components import components, staged

SAMPLES, BANDS, ROWS, BITS = 256, 20, 4, 1024
#: Sketches may understate a similarity; pairs this far below the limit still meet.
MARGIN = 0.1
CROWD = 2048
#: Documents and shingles that a task compares at a time, at most (twice that for blocks).
BLOCK_DOCS, BLOCK_SHINGLES = 4096, 4_000_000

_RANDOM = np.random.default_rng(991)
_FACTORS = _RANDOM.integers(0, 2**31, SAMPLES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _RANDOM.integers(0, 2**32, SAMPLES, dtype=np.uint32)


def shingle_sets(texts) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    words = word_hashes([(t or "").encode("utf-8", "replace").lower() for t in texts])
    hashes, offsets = shingle_hashes(*words)
    return [np.unique(hashes[a:b]) for a, b in zip(offsets, offsets[1:])]


def minhashes(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each of ``SAMPLES`` permutations."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(SAMPLES, 2**32 - 1, np.uint32)
    for a in range(0, len(low), 2048):
        values = _FACTORS[:, None] * low[None, a:a + 2048] + _SHIFTS[:, None]
        np.minimum(least, values.min(axis=1), out=least)
    return least


def odd_sketches(samples: np.ndarray) -> np.ndarray:
    """[documents, BITS / 8] bytes: a bit is set if an odd number of samples falls on it."""
    numbered = (np.arange(SAMPLES, dtype=np.uint64) << np.uint64(32)) | samples.astype(np.uint64)
    places = (mixed(numbered) % np.uint64(BITS)).astype(np.int64)
    places += np.arange(len(samples))[:, None] * BITS
    counts = np.bincount(places.ravel(), minlength=len(samples) * BITS)
    return np.packbits((counts & 1).astype(bool).reshape(len(samples), BITS), axis=1)


def bits_apart(similarity: float) -> float:
    """How many bits the sketches of two sets with this similarity differ in, on average."""
    return BITS / 2 * (1 - (1 - 2 / BITS) ** (2 * SAMPLES * (1 - similarity)))


def _signatures(texts: pd.Series) -> pd.DataFrame:
    rows = []
    for a in range(0, len(texts), 400):
        sets = shingle_sets(texts.iloc[a:a + 400])
        samples = np.stack([minhashes(s) for s in sets])
        number = np.arange(BANDS, dtype=np.uint64)
        bands = np.broadcast_to(number, (len(sets), BANDS)).copy()
        for row in range(ROWS):
            bands = mixed(bands * np.uint64(0x9E3779B97F4A7C15)
                          + samples[:, row:BANDS * ROWS:ROWS].astype(np.uint64))
        for s, band, sketch in zip(sets, bands.view(np.int64), odd_sketches(samples)):
            total, other = s.sum(dtype=np.uint64), mixed(s + np.uint64(1)).sum(dtype=np.uint64)
            rows.append((len(s), int(total.astype(np.int64)), int(other.astype(np.int64)),
                         band if len(s) else band[:0], sketch.tobytes()))
    return pd.DataFrame(rows, columns=["size", "sum1", "sum2", "bands", "sketch"])


def spanning_links(n: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """For each of ``n`` items the first item of its component.

    ``linked(i, others)`` says which of the others item i is linked with. It is asked only
    about items that were not reached yet.
    """
    first, left, todo = np.arange(n), np.arange(n), []
    while len(left):
        if not todo:
            todo, left = [left[0]], left[1:]
            continue
        i = todo.pop()
        hit = linked(i, left)
        first[left[hit]] = first[i]
        todo.extend(left[hit])
        left = left[~hit]
    return first


def _by_sketch(ids: list, sketches: list[bytes], most_apart: float) -> np.ndarray:
    bits = np.frombuffer(b"".join(sketches), np.uint64).reshape(len(ids), -1)
    return spanning_links(len(ids), lambda i, others: np.bitwise_count(
        bits[others] ^ bits[i]).sum(axis=1) <= most_apart)


def _by_overlap(ids: list, sets: list[bytes], percent: int) -> np.ndarray:
    found = [np.frombuffer(s, np.uint64) for s in sets]
    sizes = np.array([len(s) for s in found])
    owner = np.repeat(np.arange(len(ids)), sizes)
    _, term, spread = np.unique(np.concatenate(found), return_inverse=True, return_counts=True)
    holders = owner[np.argsort(term, kind="stable")]  # of each shingle in turn
    begin, bounds = np.cumsum(spread) - spread, np.concatenate(([0], np.cumsum(sizes)))

    def linked(i: int, others: np.ndarray) -> np.ndarray:
        own = term[bounds[i]:bounds[i + 1]]
        own = own[spread[own] > 1]
        counts = spread[own]
        at = np.arange(counts.sum()) + np.repeat(begin[own] - np.cumsum(counts) + counts, counts)
        shared = np.bincount(holders[at], minlength=len(ids))[others]
        return 100 * shared >= percent * (sizes[i] + sizes[others] - shared)

    return spanning_links(len(ids), linked)


def _linked_groups(rows: DataFrame, keys: list[str], value: str, id_type: str,
                   firsts: Callable[[list, list[bytes]], np.ndarray]) -> DataFrame:
    """Links (a, b) that ``firsts`` finds within the rows of each group, one per row at most.

    Groups must be small. They are read one after another from sorted partitions, which
    costs far less than a call of Python for each group.
    """
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, ids, values = None, [], []

        def links() -> list[tuple]:
            if len(ids) < 2:
                return []
            return [(ids[i], ids[j]) for i, j in enumerate(firsts(ids, values)) if i != j]

        for batch in batches:
            found = []
            for *group, own, content in batch.itertuples(index=False, name=None):
                if group != key:
                    found += links()
                    key, ids, values = group, [], []
                ids.append(own)
                values.append(content)
            yield pd.DataFrame(found, columns=["a", "b"])
        yield pd.DataFrame(links(), columns=["a", "b"])

    ordered = rows.select(*keys, "id", value).repartition(*keys).sortWithinPartitions(*keys, "id")
    return ordered.mapInPandas(search, f"a {id_type}, b {id_type}")


def _candidates(classes: DataFrame, id_type: str, percent: int) -> DataFrame:
    """Links between classes whose documents may be similar enough."""
    banded = classes.select("id", F.explode("bands").alias("band"))
    buckets = banded.groupBy("band").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("first"))
    shared = staged(banded.join(buckets.where("n > 1"), "band"), "buckets")
    most_apart = bits_apart(percent / 100 - MARGIN)
    near = _linked_groups(
        shared.where(f"n <= {CROWD}").join(classes.select("id", "sketch"), "id"), ["band"],
        "sketch", id_type, lambda ids, values: _by_sketch(ids, values, most_apart))
    crowded = shared.where(f"n > {CROWD}").select(F.col("id").alias("a"), F.col("first").alias("b"))
    return near.unionByName(crowded)


@F.pandas_udf(BinaryType())
def _packed_sets(texts: pd.Series) -> pd.Series:
    return pd.Series([s.tobytes() for a in range(0, len(texts), 400)
                      for s in shingle_sets(texts.iloc[a:a + 400])], dtype=object)


def near_duplicates(docs: DataFrame, percent: int = 80, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``n_shingles`` and ``component_id``, the smallest
    id that is reachable over links, its own included."""
    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    signature = F.pandas_udf(_signatures, "size long, sum1 long, sum2 long, bands array<long>, "
                                          "sketch binary").asNondeterministic()
    signed = staged(texts.select("id", signature("text").alias("s")).select("id", "s.*"), "signed")
    same = ["size", "sum1", "sum2"]
    classes = staged(signed.where("size > 0").groupBy(*same).agg(
        F.min_by(F.struct("bands", "sketch"), "id").alias("s"), F.min("id").alias("id"))
        .select(*same, "id", "s.*"), "classes")

    clusters = components(_candidates(classes, id_type, percent))
    sized = clusters.join(classes.select("id", "size"), "id")
    blocks = sized.groupBy("component").agg(F.greatest(
        F.ceil(F.count(F.lit(1)) / BLOCK_DOCS), F.ceil(F.sum("size") / BLOCK_SHINGLES)
    ).cast("int").alias("blocks"))
    placed = (clusters.join(blocks, "component")
              .withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("id", "component", F.least("own", "other").alias("block1"),
                      F.greatest("own", "other").alias("block2")))
    sets = (texts.join(clusters.select("id"), "id", "left_semi")
            .select("id", _packed_sets("text").alias("set")))
    linked = components(_linked_groups(
        placed.join(sets, "id"), ["component", "block1", "block2"], "set", id_type,
        lambda ids, values: _by_overlap(ids, values, percent)))

    found = classes.join(linked, "id", "left").select(
        *same, F.coalesce("component", "id").alias("component_id"))
    return (signed.select("id", *same).join(found, same, "left")
            .select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"),
                    F.coalesce("component_id", "id").alias("component_id")))


def run_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its component over links of 85 % overlap."""
    return (near_duplicates(read(spark, root, "documents"), 85)
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))
