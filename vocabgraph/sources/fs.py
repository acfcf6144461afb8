"""Small-file helpers on the cluster file system (through Hadoop's FileSystem API, so the
same code works on local disk, HDFS or an object store): header lines, publish markers."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Create (or replace) one small UTF-8 file."""
    p, fs = _path(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text_file(spark: SparkSession, path: str) -> str:
    """The content of one small UTF-8 file."""
    p, fs = _path(spark, path)
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _path(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries of a folder; [] when it does not exist."""
    p, fs = _path(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p))


def list_data_files(spark: SparkSession, path: str) -> list[str]:
    """The data files of a path in name order: the path itself when it is a file, else the
    files in the folder whose names do not start with '_' or '.'."""
    p, fs = _path(spark, path)
    if not fs.exists(p):
        return []
    if fs.getFileStatus(p).isFile():
        return [path]
    names = [s.getPath().getName() for s in fs.listStatus(p) if s.isFile()]
    return [f"{path.rstrip('/')}/{n}" for n in sorted(names) if not n.startswith(("_", "."))]


def read_first_line(spark: SparkSession, path: str) -> str | None:
    """The first line of a text file without its line break, reading only that line."""
    p, fs = _path(spark, path)
    jvm = spark.sparkContext._jvm
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(p), "UTF-8"))
    try:
        return reader.readLine()
    finally:
        reader.close()
