"""Token ids of a corpus as Arrow files of equal-length sequences.

Documents follow each other in the order of their ids, each with an end token, and are
written through to sequences of ``LENGTH`` tokens. A file is in Arrow's random-access
format; a record batch has four columns:

* ``input_ids``: a fixed-size list of token ids; a training job maps the file into memory
  and uses row i without copying or decoding it,
* ``mask``: a fixed-size list that is true for tokens and false for padding, which only a
  file's last sequence has,
* ``ends``: a fixed-size list that is true for the last token of a document,
* ``doc_ids``: the ids of the documents that end in the sequence, in order.

Every batch but a file's last has ``ROWS`` sequences, so sequence i is in batch i // ROWS.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.tables import read
from ledgerline.llm.tokens import encoder, tokenizer_file
from ledgerline.operators.components import staged
from ledgerline.session import checkpoint_dir
from ledgerline.sources.paths import filesystem_for

LENGTH, ROWS = 2048, 256


def _fixed(values: np.ndarray, length: int) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(pa.array(values), length)


class _SequenceWriter:
    """Collects the ids of documents and writes them out one full batch at a time."""

    def __init__(self, sink, ids: np.dtype, key: pa.DataType, length: int):
        self.length, self.key = length, key
        boolean = pa.list_(pa.bool_(), length)
        self.schema = pa.schema([("input_ids", pa.list_(pa.from_numpy_dtype(ids), length)),
                                 ("mask", boolean), ("ends", boolean),
                                 ("doc_ids", pa.list_(key))])
        self.file = pa.ipc.new_file(sink, self.schema)
        self.ids, self.ends, self.keys = np.zeros(0, ids), np.zeros(0, np.int64), []
        self.tokens = 0

    def add(self, keys: list, ids: list[np.ndarray]) -> None:
        last = len(self.ids) + np.cumsum([len(x) for x in ids]) - 1
        self.ends = np.concatenate((self.ends, last))
        self.ids = np.concatenate((self.ids, *ids))
        self.keys += keys
        full = self.length * ROWS
        while len(self.ids) >= full:
            self._write(full)

    def _write(self, size: int) -> None:
        """Write the first ``size`` tokens, padded to whole sequences."""
        part, length = self.ids[:size], self.length
        padded = np.zeros(-(-size // length) * length, part.dtype)
        padded[:size] = part
        ends = np.zeros(len(padded), bool)
        done = int(np.searchsorted(self.ends, size))
        ends[self.ends[:done]] = True
        per_row = np.bincount(self.ends[:done] // length, minlength=len(padded) // length)
        offsets = pa.array(np.concatenate(([0], np.cumsum(per_row))), pa.int32())
        self.file.write_batch(pa.record_batch(
            [_fixed(padded, length), _fixed(np.arange(len(padded)) < size, length),
             _fixed(ends, length),
             pa.ListArray.from_arrays(offsets, pa.array(self.keys[:done], self.key))],
            schema=self.schema))
        self.tokens += size
        self.ids, self.ends, self.keys = self.ids[size:], self.ends[done:] - size, self.keys[done:]

    def close(self) -> None:
        if len(self.ids):
            self._write(len(self.ids))
        self.file.close()


def write_token_files(docs: DataFrame, tokenizer: str, out_dir: str, end_id: int = 2,
                      length: int = LENGTH, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Write the ids of all texts below ``out_dir``; one row per file with what it holds.

    The rows name each file's ``path``, its ``tokens`` and the number of tokens in the files
    before it (``start``). A task that runs twice writes two files, of which only one is
    listed. ``out_dir`` must be visible to all executors. NULL counts as the empty text; an
    empty table gives no files.
    """
    key = pa.string() if docs.schema[id_col].dataType.simpleString() == "string" else pa.int64()

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens, writer, path, part = encoder(tokenizer, end_id), None, "", 0
        filesystem, base = filesystem_for(out_dir)
        for batch in batches:
            for a in range(0, len(batch), 2000):
                rows = batch.iloc[a:a + 2000]
                if writer is None:
                    part, name = int(rows["part"].iloc[0]), uuid.uuid4().hex
                    path = f"part-{part:06d}-{name}.arrow"
                    filesystem.create_dir(base, recursive=True)
                    sink = filesystem.open_output_stream(f"{base}/{path}")
                    writer = _SequenceWriter(sink, tokens.dtype, key, length)
                writer.add(rows["id"].tolist(), [np.frombuffer(x, tokens.dtype) for x in
                                                 tokens.encode(rows["text"].tolist())])
        if writer is not None:
            writer.close()
            sink.close()
            yield pd.DataFrame({"part": [part], "path": [f"{out_dir}/{path}"],
                                "tokens": [writer.tokens]})

    ordered = (docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
               .repartitionByRange("id").sortWithinPartitions("id")
               .withColumn("part", F.spark_partition_id()))
    files = staged(ordered.mapInPandas(write, "part int, path string, tokens long"), "token-files")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row per file
    return files.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def open_token_file(path: str) -> pa.ipc.RecordBatchFileReader:
    """A file's batches, mapped into memory where the file is on a mounted disk."""
    filesystem, base = filesystem_for(path)
    local = filesystem.type_name == "local"
    return pa.ipc.open_file(pa.memory_map(base) if local else filesystem.open_input_file(base))


def _documents(path: str, start: int) -> Iterator[tuple]:
    """(id, start, number of tokens, checksum) of each document in a file, in order."""
    reader, crc, size = open_token_file(path), 0, 0
    for i in range(reader.num_record_batches):
        batch = reader.get_batch(i)
        ids = batch["input_ids"].flatten().to_numpy()
        used = int(np.count_nonzero(batch["mask"].flatten().to_numpy(zero_copy_only=False)))
        ends = np.flatnonzero(batch["ends"].flatten().to_numpy(zero_copy_only=False)) + 1
        data, at = memoryview(ids.astype("<u4").tobytes()), 0
        for key, end in zip(batch["doc_ids"].flatten().to_pylist(), ends.tolist()):
            crc, size = zlib.crc32(data[4 * at:4 * end], crc), size + end - at
            yield key, start, size, crc
            start, at, crc, size = start + size, end, 0, 0
        crc, size = zlib.crc32(data[4 * at:4 * used], crc), size + used - at


def read_token_files(files: DataFrame, id_type: str = "long") -> DataFrame:
    """What the listed files hold of each document: ``doc_id``, ``start`` (the number of
    tokens of all documents before it), ``n_tokens`` and ``ids_crc32``, the checksum of its
    ids as little-endian 32-bit numbers."""
    def load(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, start in zip(batch["path"], batch["start"]):
                yield pd.DataFrame(list(_documents(path, start)),
                                   columns=["doc_id", "start", "n_tokens", "ids_crc32"])

    # The list of files is tiny, so Spark would read all files in one task by itself.
    spread = files.select("path", "start").repartition(max(1, files.count()))
    return spread.mapInPandas(
        load, f"doc_id {id_type}, start long, n_tokens long, ids_crc32 long")


def run_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write the ids of all documents, then report each document as read from the files."""
    out_dir = f"{checkpoint_dir(spark)}/tokens-{uuid.uuid4().hex}"
    return read_token_files(write_token_files(read(spark, root, "documents"),
                                              tokenizer_file("word_bpe_49k.json"), out_dir))
