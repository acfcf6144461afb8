"""Token sequences in files of length-delimited records, with an index for shuffled reads.

A record is framed as in TensorFlow's record files: the length (64 bits), the masked CRC-32C
of the length, the data, and the masked CRC-32C of the data. The data are one byte for the
width of an id, one that says whether there is a document id, the document id (64 bits) and
the token ids, all little-endian. Files follow each other in order of the document id.

``<path>/data`` holds the files and ``<path>/index`` a table with the place of every record.
The index is committed by Spark after all files are written and names only the files of
tasks that succeeded, so what a lost executor leaves behind is never read.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vocabgraph.llm.common import text_of
from vocabgraph.llm.crc32c import crc32c, masked
from vocabgraph.llm.pretokens import encoder

_LEAD = "<BBq"
#: Texts encoded and bytes read at a time.
BATCH_TEXTS, READ_BYTES = 500, 8 << 20
_INDEX = "file string, part int, record long, id long, offset long, length long, tokens long"


def _frames(payloads: list[bytes]) -> list[bytes]:
    lengths = [struct.pack("<Q", len(p)) for p in payloads]
    length_sums = masked(crc32c(lengths)).astype("<u4")
    data_sums = masked(crc32c(payloads)).astype("<u4")
    return [b"".join((n, a.tobytes(), p, b.tobytes()))
            for n, a, p, b in zip(lengths, length_sums, payloads, data_sums, strict=True)]


def write_token_records(docs: DataFrame, path: str, tokenizer: str, end_id: int | None = 0,
                        id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text and write the ids, ``end_id`` appended, in ascending order of the id.

    ``tokenizer`` is the text of a tokenizer file; ids take two bytes if its vocabulary allows.
    ``path`` is a new folder that all executors reach. Null texts are empty, null ids come
    first, repeated rows are written as often as they occur, and other columns are left out.
    """
    end = b"" if end_id is None else struct.pack("<I", end_id)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        tool = encoder(tokenizer)
        width = 2 if max(tool.tokenizer.get_vocab_size(), (end_id or 0) + 1) <= 1 << 16 else 4
        task = TaskContext.get()
        name = f"records-{task.partitionId():06d}-{task.taskAttemptId()}.tfrecord"
        store, folder = fs.FileSystem.from_uri(f"{path}/data")
        out, offset, record = None, 0, 0
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH_TEXTS):
                part = batch.slice(at, BATCH_TEXTS)
                texts = [tool.pieces(t) for t in part.column("text").to_pylist()]
                known = tool.learn({p for t in texts for p in t})
                ids = [np.frombuffer(b"".join([*map(known.__getitem__, t), end]), "<u4") for t in texts]
                keys = part.column("id").to_pylist()
                frames = _frames([struct.pack(_LEAD, width, k is not None, k or 0) + x.astype(f"<u{width}").tobytes()
                                  for k, x in zip(keys, ids, strict=True)])
                if out is None:
                    store.create_dir(folder, recursive=True)
                    out = store.open_output_stream(f"{folder}/{name}")
                out.write(b"".join(frames))
                sizes = np.array([len(f) for f in frames])
                yield pa.record_batch([
                    pa.array([name] * len(ids)), pa.array([task.partitionId()] * len(ids), pa.int32()),
                    pa.array(np.arange(record, record + len(ids))), part.column("id"),
                    pa.array(offset + np.cumsum(sizes) - sizes), pa.array(sizes), pa.array([len(x) for x in ids], pa.int64()),
                ], names=["file", "part", "record", "id", "offset", "length", "tokens"])
                offset, record = offset + int(sizes.sum()), record + len(ids)
        if out is not None:
            out.close()

    texts = docs.select(F.col(id_col).cast("long").alias("id"), text_of(text_col).alias("text"))
    order = F.col("id").asc_nulls_first()
    texts.repartitionByRange(order).sortWithinPartitions(order).mapInArrow(write, _INDEX).write.parquet(f"{path}/index")


def _records(store: fs.FileSystem, name: str) -> Iterator[list[bytes]]:
    """The data of a file's records, some megabytes at a time, with all checksums compared."""
    with store.open_input_stream(name) as stream:
        rest = b""
        while chunk := stream.read(READ_BYTES):
            rest += chunk
            at, lengths, sums, found, data_sums = 0, [], [], [], []
            while len(rest) >= at + 12:
                (size,) = struct.unpack_from("<Q", rest, at)
                if len(rest) < at + 16 + size:
                    break
                lengths.append(rest[at:at + 8])
                sums.append(rest[at + 8:at + 12])
                found.append(rest[at + 12:at + 12 + size])
                data_sums.append(rest[at + 12 + size:at + 16 + size])
                at += 16 + size
            rest = rest[at:]
            for data, said in ((lengths, sums), (found, data_sums)):
                if not np.array_equal(masked(crc32c(data)), np.frombuffer(b"".join(said), "<u4")):
                    raise ValueError(f"a checksum in {name} does not match")
            if found:
                yield found
        if rest:
            raise ValueError(f"{name} ends within a record")


def read_token_records(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """Read the files back: the id, ``start`` (token ids of all records before), ``n_tokens`` and
    ``ids`` (little-endian 32-bit integers, for ``numpy.frombuffer``) of every record. Files are
    read side by side. A damaged or cut-off file raises an error."""
    files = spark.read.schema(_INDEX).parquet(f"{path}/index").groupBy("part", "file").agg(F.sum("tokens").alias("tokens"))
    before = F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens")  # a row per file
    files = files.select("file", before.alias("before"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = fs.FileSystem.from_uri(f"{path}/data")
        for batch in batches:
            for name, start in zip(batch.column("file").to_pylist(), batch.column("before").to_pylist(), strict=True):
                for found in _records(store, f"{folder}/{name}"):
                    leads = [struct.unpack_from(_LEAD, x) for x in found]
                    ids = [np.frombuffer(x, f"<u{lead[0]}", offset=struct.calcsize(_LEAD)) for lead, x in zip(leads, found, strict=True)]
                    sizes = np.array([len(x) for x in ids])
                    ends = start + np.cumsum(sizes)
                    start = int(ends[-1])
                    yield pa.record_batch([
                        pa.array([key if has else None for _, has, key in leads], pa.int64()), pa.array(ends - sizes),
                        pa.array(sizes), pa.array([x.astype("<u4").tobytes() for x in ids], pa.binary()),
                    ], names=["id", "start", "n_tokens", "ids"])

    count = max(1, files.count())
    return files.repartition(count).mapInArrow(read, "id long, start long, n_tokens long, ids binary").withColumnRenamed(
        "id", id_col)
