"""Token ids in length-delimited binary record files, with a separate index for reads in any order.

A record is its payload's length (8 bytes), the masked CRC-32C of that length, the payload, and the
payload's masked CRC-32C (4 bytes each), all little-endian: the framing of TFRecord files. A payload
is the number of ids (4 bytes) and the ids, of 2 bytes each where all fit, else of 4.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayfarer.llm.batches import slices
from wayfarer.llm.crc32c import masked_crc32c
from wayfarer.llm.tokens import encoder
from wayfarer.session import checkpoint_root
from wayfarer.sources.tables import read_table

TEXT_RUN = 8_000_000
#: Bytes around a payload: in front of it, and in all.
FRONT, FRAME = 12, 16


def _located(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a location, also one written `file:/...`."""
    return fs.FileSystem.from_uri(uri.replace("file:/", "file:///", 1) if uri.startswith("file:/") and not uri.startswith("file://") else uri)


def framed(payloads: list[bytes]) -> list[bytes]:
    """Payloads as records."""
    lengths = [len(p).to_bytes(8, "little") for p in payloads]
    sums = [masked_crc32c(x).astype("<u4") for x in (lengths, payloads)]
    return [b"".join((n, a.tobytes(), p, b.tobytes())) for n, a, p, b in zip(lengths, sums[0], payloads, sums[1])]


def unframed(records: list[bytes]) -> list[bytes]:
    """Payloads of records; a wrong length or checksum is an error."""
    payloads = [r[FRONT:-4] for r in records]
    if framed(payloads) != records:
        raise ValueError("a record does not match its length or its checksums")
    return payloads


def write_records(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> DataFrame:
    """Writes the ids of every text, each followed by `end_id`, and returns the index that it stores beside them.

    Files `<folder>/part-*.tfrecord` follow one another in doc_id order, null first, and so do their records.
    The index (doc_id, file, offset, size, before, n_tokens; `before` counts the file's earlier ids) is a
    Parquet table, `<folder>/index`. A task that is run again writes a file of its own; only files that the
    index names count. Null texts count as empty and still give their end id; repeated rows are written each
    for itself; an empty table gives an empty index; other columns are ignored.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        name = f"{folder}/part-{task.partitionId():06d}-{task.taskAttemptId()}.tfrecord"
        coder, out, offset, before = encoder(tokenizer), None, 0, 0
        try:
            for rows in slices(batches, TEXT_RUN):
                if out is None:
                    store, path = _located(name)
                    store.create_dir(path.rpartition("/")[0])
                    out = store.open_output_stream(path)
                ids, counts = coder.encode(rows.column(1))
                ids = np.insert(ids, np.cumsum(counts), end_id)
                counts = counts + 1
                ends = np.cumsum(counts)
                kind = "<u2" if len(ids) and ids.max() < 1 << 16 else "<u4"
                payloads = [n.tobytes() + x.astype(kind).tobytes() for n, x in zip(counts.astype("<u4"), np.split(ids, ends[:-1]))]
                records = framed(payloads)
                sizes = np.array([len(r) for r in records])
                out.write(b"".join(records))
                yield pa.record_batch(
                    [rows.column(0), pa.array([name] * len(records)), *(pa.array(x, pa.int64()) for x in
                     (offset + np.cumsum(sizes) - sizes, sizes, before + ends - counts, counts))],
                    ["doc_id", "file", "offset", "size", "before", "n_tokens"],
                )
                offset, before = offset + int(sizes.sum()), before + int(ends[-1])
        finally:
            if out is not None:
                out.close()

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    rows = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    schema = "doc_id long, file string, offset long, size long, before long, n_tokens long"
    rows.mapInArrow(write, schema).write.parquet(f"{folder}/index")
    return docs.sparkSession.read.schema(schema).parquet(f"{folder}/index")


def read_records(index: DataFrame) -> DataFrame:
    """The columns of any rows of an index, in the order given, and their `ids` (little-endian unsigned 32-bit)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = source = None
        for rows in slices(batches, 20_000, "file"):
            records = []
            for file, offset, size in zip(*(rows.column(c).to_pylist() for c in ("file", "offset", "size"))):
                if file != name:
                    store, path = _located(file)
                    name, source = file, store.open_input_file(path)
                source.seek(offset)
                records.append(source.read(size))
            ids = []
            for payload in unframed(records):
                count = int.from_bytes(payload[:4], "little")
                ids.append(np.frombuffer(payload, f"<u{(len(payload) - 4) // count}", offset=4).astype("<u4").tobytes())
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(ids, pa.binary())], [*rows.schema.names, "ids"])

    return index.mapInArrow(read, index.select("*", F.lit(b"").alias("ids")).schema)


def stored_tokens(spark: SparkSession, tables_dir: str, tokenizer: str | None = None, folder: str | None = None) -> DataFrame:
    """Place, number and checksum of every document's token ids, read back from the record files.

    `tokenizer` is a tokenizers file, word_bpe_49k.json of the folder TOKENIZER_DIR unless given; `folder`
    is where the files go, a new one in the shared checkpoint folder unless given.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = folder or f"{checkpoint_root(spark)}/wayfarer-llm/records-{uuid.uuid4().hex}"
    index = write_records(read_table(spark, tables_dir, "documents"), folder, tokenizer, end_id=2)
    files = index.groupBy("file").agg(F.sum("n_tokens").alias("n"))
    files = files.select("file", (F.sum("n").over(Window.orderBy("file")) - F.col("n")).alias("earlier"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = read_records(index.repartition(parts, "file").sortWithinPartitions("file", "offset"))
    return rows.withColumn("ids_crc32", F.crc32("ids")).drop("ids").join(files, "file").select(
        "doc_id", (F.col("earlier") + F.col("before")).alias("start"), "n_tokens", "ids_crc32"
    )
