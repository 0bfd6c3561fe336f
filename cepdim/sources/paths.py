"""Small file-system checks through Hadoop's FileSystem, so they work on any
store Spark can write (local, HDFS, object stores)."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Files a Spark writer leaves in an output folder besides its data parts.
_WRITER_FILES = ("_SUCCESS",)
_WRITER_PREFIXES = ("part-", "._SUCCESS", ".part-", "_temporary", "_committed", "_started")


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside a folder; [] when it is absent."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hpath)]


def check_replaceable(spark: SparkSession, folder: str) -> None:
    """Refuses to overwrite a folder that holds anything but a Spark writer's output.

    Output folders are replaced whole; this keeps a mistyped path from
    wiping unrelated files.
    """
    for name in child_names(spark, folder):
        if name in _WRITER_FILES or name.startswith(_WRITER_PREFIXES):
            continue
        raise FileExistsError(
            f"{folder} holds {name!r}, which no Spark writer made; refusing to replace it"
        )


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def read_text(spark: SparkSession, path: str) -> str:
    """The whole content of a small text file (a commit or progress record)."""
    fs, hpath = _fs_and_path(spark, path)
    stream = fs.open(hpath)
    try:
        jvm = spark.sparkContext._jvm
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def create_exclusive(spark: SparkSession, path: str, text: str, taken=None) -> None:
    """Writes a small text file that must not exist yet; it appears whole.

    The text goes to a hidden temporary file beside it first and is renamed
    into place. Fails when the file exists, or when ``taken()`` says another
    writer got there first.
    """
    fs, target = _fs_and_path(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(target.getParent(), f".tmp-{uuid.uuid4().hex}")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if fs.exists(target) or (taken is not None and taken()) or not fs.rename(tmp, target):
        raise FileExistsError(f"{path} was already written by another writer")


def join(base: str, *parts: str) -> str:
    return "/".join([base.rstrip("/"), *[p.strip("/") for p in parts]])
