"""Web captures written as WARC files and assembled again from their records.

A capture is three records: the request, the response (or, for content stored already, a
revisit) and metadata. Each of the others names the response in WARC-Concurrent-To.

Every record is a gzip member of its own, as the format's guidelines ask, so that readers can
start at any record. ``<path>/data`` holds the files and ``<path>/index`` a table with the place
of every record. The index is committed by Spark after all files are written and names only the
files of tasks that succeeded, so what a lost executor leaves behind is never read.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vocabgraph.llm.common import stored, text_of

BREAK = "\r\n\r\n"
_BREAK = BREAK.encode()
#: Shorter payloads are stored again rather than referred to.
LEAST_REVISIT_BYTES = 1000
#: Bytes read from a file at a time, given to the decompressor at a time, and returned at a time.
READ_BYTES, MEMBER_BYTES, BATCH_BYTES = 4 << 20, 16 << 10, 16 << 20
_INDEX = "file string, offset long, length long, type string, record_id string"


def _record(kind: Column | str, record_id: Column, content_type: str, block: Column, *headers: Column) -> Column:
    """A record with its type and id. Headers that are null are left out."""
    kind = F.lit(kind) if isinstance(kind, str) else kind
    lines = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), kind), F.concat(F.lit("WARC-Record-ID: "), record_id),
        F.concat(F.lit("WARC-Date: "), F.col("date")), F.concat(F.lit("WARC-Target-URI: "), F.col("uri")), *headers,
        F.lit(f"Content-Type: {content_type}"), F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")))
    record = F.concat(lines, F.lit(BREAK), block, F.lit(BREAK)).cast("binary")
    return F.struct(kind.alias("type"), record_id.alias("record_id"), record.alias("record"))


def _urn(kind: str, key: Column) -> Column:
    """A record id that follows from the capture, so that a task run again writes the same."""
    digest = F.md5(F.concat_ws("/", F.lit(kind), key))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(digest, "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5"), F.lit(">"))


def write_warc(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> None:
    """Write every page as a capture into gzip-compressed WARC files in the new folder ``path``,
    which all executors reach.

    Of pages with equal content of ``LEAST_REVISIT_BYTES`` or more, the one with the largest id
    is the response and the others are revisits that refer to it. Null content is empty, a null
    url is left out, control characters and spaces are cut from urls, and repeated rows are
    written as often as they occur. Ids are text or integers; pages without one are responses.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        task = TaskContext.get()
        name = f"captures-{task.partitionId():06d}-{task.taskAttemptId()}.warc.gz"
        store, folder = fs.FileSystem.from_uri(f"{path}/data")
        out, offset = None, 0
        for batch in batches:
            if out is None:
                store.create_dir(folder, recursive=True)
                out = store.open_output_stream(f"{folder}/{name}", compression=None)
            sizes = np.zeros(batch.num_rows, np.int64)
            for i, record in enumerate(batch.column("record")):
                member = zlib.compress(record.as_buffer(), wbits=31)
                out.write(member)
                sizes[i] = len(member)
            yield pa.record_batch([pa.array([name] * len(sizes), pa.string()), pa.array(offset + np.cumsum(sizes) - sizes),
                                   pa.array(sizes), batch.column("type"), batch.column("record_id")],
                                  names=["file", "offset", "length", "type", "record_id"])
            offset += int(sizes.sum())
        if out is not None:
            out.close()

    key = F.col("id").cast("string")
    captures = pages.select(
        F.col(id_col).alias("id"), F.regexp_replace(F.col(url_col), r"[\x00-\x20\x7F]", "").alias("uri"),
        text_of(html_col).alias("html"),
    ).withColumns({"digest": F.sha1("html"), "size": F.octet_length("html")})
    repeated = stored(
        captures.where(F.col("size") >= LEAST_REVISIT_BYTES).groupBy("digest", "size")
        .agg(F.max("id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n"), "warc-repeats")
    again = F.col("first_id").isNotNull() & (F.col("first_id") != F.col("id"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("size").cast("string"), F.lit(BREAK))
    response = _urn("response", key)
    concurrent = F.concat(F.lit("WARC-Concurrent-To: "), response)
    records = F.array(
        _record("request", _urn("request", key), "application/http; msgtype=request",
                F.concat(F.lit("GET "), F.coalesce("uri", F.lit("/")), F.lit(" HTTP/1.1" + BREAK)), concurrent),
        _record(F.when(again, "revisit").otherwise("response"), response, "application/http; msgtype=response",
                F.when(again, http).otherwise(F.concat(http, "html")),
                F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
                F.when(again, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
                F.when(again, F.concat(F.lit("WARC-Refers-To: "), _urn("response", F.col("first_id").cast("string"))))),
        _record("metadata", _urn("metadata", key), "application/warc-fields", F.concat_ws(
            "\r\n", F.concat(F.lit("capture: "), key),
            F.when(again, F.concat(F.lit("stored-in: "), F.col("first_id").cast("string")))), concurrent),
    )
    dated = captures.join(repeated, ["digest", "size"], "left").withColumn(
        "date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'"))
    dated.select(F.inline(records)).mapInArrow(write, _INDEX).write.parquet(f"{path}/index")


def written_files(spark: SparkSession, path: str) -> DataFrame:
    """The column ``path`` with the files that ``write_warc`` wrote to a folder."""
    names = spark.read.schema(_INDEX).parquet(f"{path}/index").select("file").distinct()
    return names.select(F.concat(F.lit(f"{path}/data/"), "file").alias("path"))


def found_files(spark: SparkSession, path: str) -> DataFrame:
    """The column ``path`` with all files under a path or pattern, such as those of a crawler."""
    return spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path).select("path")


_FIELDS = {"type": "warc-type", "record_id": "warc-record-id", "concurrent_to": "warc-concurrent-to",
           "target_uri": "warc-target-uri", "refers_to": "warc-refers-to", "digest": "warc-payload-digest"}
_HEADER = re.compile(rb"^([^:\r\n]+):[ \t]*([^\r\n]*)", re.M)


def _headers(block: bytes) -> dict[str, str]:
    return {k.decode("latin-1").lower(): v.decode("utf-8", "replace") for k, v in _HEADER.findall(block)}


def _content(stream: pa.NativeFile) -> Iterator[bytes]:
    """What a file holds, some bytes at a time: as it stands, or out of its gzip members."""
    chunk = stream.read(READ_BYTES)
    packed, member = chunk[:2] == b"\x1f\x8b", zlib.decompressobj(31)
    while chunk:
        if not packed:
            yield chunk
        at = 0
        while packed and at < len(chunk):
            part = chunk[at:at + MEMBER_BYTES]
            yield member.decompress(part)
            at += len(part)
            if member.eof:
                at -= len(member.unused_data)
                member = zlib.decompressobj(31)
        chunk = stream.read(READ_BYTES)


def _parsed(stream: pa.NativeFile, name: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """The headers and the block of each record in a file."""
    parts, held, needed = [], 0, 1
    for part in _content(stream):
        parts.append(part)
        held += len(part)
        if held < needed:
            continue
        data, at = b"".join(parts), 0
        while (head := data.find(_BREAK, at) + len(_BREAK)) >= len(_BREAK):
            if not data.startswith(b"WARC/", at):
                raise ValueError(f"{name} has no WARC record where one should start")
            headers = _headers(data[at:head])
            end = head + int(headers["content-length"])
            if end + len(_BREAK) > len(data):
                needed = end + len(_BREAK) - at
                break
            yield headers, data[head:end]
            at = end + len(_BREAK)
        else:
            needed = len(data) - at + 1
        parts, held = [data[at:]], len(data) - at
    if held:
        raise ValueError(f"{name} ends within a record")


def read_records(files: DataFrame) -> DataFrame:
    """One row per record of the WARC files that the column ``path`` names, compressed by gzip or
    not: its main headers, ``fields`` (the block of a metadata record), ``length`` (the payload's
    length by the HTTP headers, which revisits have too) and ``payload`` (what follows the HTTP
    headers). Files are read side by side. A damaged or cut-off file raises an error."""
    names = [*_FIELDS, "fields", "length", "payload"]
    types = [pa.string()] * 7 + [pa.int64(), pa.binary()]

    def row(headers: dict[str, str], block: bytes) -> tuple:
        http, payload, kind = {}, None, headers["warc-type"]
        if kind in ("response", "revisit"):
            at = block.find(_BREAK) + len(_BREAK)
            http, payload = _headers(block[:at]), block[at:]
        return (*(headers.get(h) for h in _FIELDS.values()), block.decode("utf-8", "replace") if kind == "metadata" else None,
                int(http["content-length"]) if "content-length" in http else None, payload)

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names=names)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                store, name = fs.FileSystem.from_uri(path)
                with store.open_input_stream(name, compression=None) as stream:
                    rows, weight = [], 0
                    for headers, block in _parsed(stream, path):
                        rows.append(row(headers, block))
                        weight += len(block) + 1000
                        if weight > BATCH_BYTES:
                            yield batch_of(rows)
                            rows, weight = [], 0
                    yield batch_of(rows)

    schema = ", ".join(f"{n} string" for n in names[:-2]) + ", length long, payload binary"
    return files.select("path").repartition(max(1, files.count())).mapInArrow(read, schema)


def read_captures(files: DataFrame) -> DataFrame:
    """One nested row per capture in the WARC files that the column ``path`` names: ``response`` columns (``type``, ``record_id``, ``target_uri``,
    ``refers_to``, ``payload_bytes``, ``payload_digest``, ``payload``), and the structs
    ``request`` and ``metadata`` of the records concurrent to it, null where there is none.

    Length and digest are computed from the payload of a response and taken from the headers of
    a revisit. Captures that repeat a record id each come back once.
    """
    records = read_records(files)
    own = F.col("type") == "response"
    responses = records.where(F.col("type").isin("response", "revisit")).select(
        "type", "record_id", "target_uri", "refers_to",
        F.when(own, F.octet_length("payload").cast("long")).otherwise(F.col("length")).alias("payload_bytes"),
        F.when(own, F.sha1("payload")).otherwise(F.regexp_replace("digest", "^sha1:", "")).alias("payload_digest"), "payload")
    others = records.where(F.col("type").isin("request", "metadata")).groupBy(F.col("concurrent_to").alias("record_id")).agg(
        F.max(F.when(F.col("type") == "request", F.struct(F.col("record_id").alias("id"), "target_uri"))).alias("request"),
        F.max(F.when(F.col("type") == "metadata", F.struct(F.col("record_id").alias("id"), "fields"))).alias("metadata"))
    return responses.join(others, "record_id", "left")
