"""Token ids of a corpus as ORC files, in the order of the document ids.

Each row is a document with its ids as an array of whole numbers, which ORC stores in run-length encoding. Stripes are
read in parallel, and each holds the range of its document ids, a row index and Bloom filters on them, so that a
reader who asks for some documents skips the stripes and row groups that have none.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.common import table
from tidemark.llm.packing import word_encoder
from tidemark.llm.words import pieces
from tidemark.session import scratch_dir

#: ``slice`` numbers the files in the order of their documents; ``start`` counts the ids before a document in its slice.
ROW = "doc_id long, slice int, start long, n_tokens long, ids array<int>"
#: About 30,000 documents of usual length to a stripe and 1,000 to an index entry.
LAYOUT = {"orc.stripe.size": 64 << 20, "orc.row.index.stride": 1000, "orc.bloom.filter.columns": "doc_id", "orc.bloom.filter.fpp": 0.01, "compression": "zstd"}


def encoded(tokenizer: str, end_id: int):
    """A task that turns sorted documents into rows of token ids, each ended by ``end_id``."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, total, place = word_encoder(tokenizer), 0, TaskContext.get().partitionId()
        for batch in pieces(batches):
            ids, first = encoder.encode(batch.column("text"))
            whole = np.insert(ids.astype(np.int32), first[1:], end_id)
            ends = first + np.arange(len(first))
            lists = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(whole))
            columns = [batch.column("doc_id"), pa.array(np.full(len(batch), place, np.int32)), pa.array(total + ends[:-1]), pa.array(np.diff(ends)), lists]
            total += int(ends[-1])
            yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in ROW.split(", ")])

    return work


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = 1, **layout: object) -> None:
    """Write each row of ``docs`` (doc_id, text) with its ids by the ``tokenizer`` file and then ``end_id`` to new files at ``path``.

    Null and empty texts are ``end_id`` alone. Rows ascend by doc_id, null first; of repeated doc_ids by a hash of the text. No
    rows give files without rows. ``layout`` overrides the settings of LAYOUT; the tokenizer must not join characters across white space.
    """
    order = ["doc_id", F.xxhash64("text")]
    rows = docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
    rows.mapInArrow(encoded(tokenizer, end_id), ROW).write.options(**{k: str(v) for k, v in (LAYOUT | layout).items()}).orc(path)


def read_tokens(spark: SparkSession, path: str, doc_ids: Sequence[int] | None = None) -> DataFrame:
    """The documents at ``path``: doc_id, start (ids of all documents before it), n_tokens, ids. ``doc_ids`` names those wanted.

    Stripes and row groups without any of ``doc_ids`` are skipped; finding out where slices begin reads two narrow columns.
    """
    rows = spark.read.schema(ROW).orc(path)
    sizes = rows.groupBy("slice").agg(F.sum("n_tokens").alias("size"))  # one row for each file
    before = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    base = sizes.select("slice", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("base"))
    wanted = rows if doc_ids is None else rows.where(F.col("doc_id").isin(*doc_ids))
    return wanted.join(F.broadcast(base), "slice").select("doc_id", (F.col("base") + F.col("start")).alias("start"), "n_tokens", "ids")


def checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replaces ``ids`` by their CRC-32 as little-endian unsigned 32-bit numbers."""
    for batch in batches:
        ids = batch.column("ids")
        ends, data = ids.offsets.to_numpy(), memoryview(ids.values.to_numpy().astype("<u4").tobytes())
        sums = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])


def token_checksums(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Every document as read back from newly written token files; the tokenizer file lies in TOKENIZER_DIR unless given."""
    path = scratch_dir(spark, "token-files")
    write_tokens(table(spark, folder, "documents"), path, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return read_tokens(spark, path).mapInArrow(checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")
