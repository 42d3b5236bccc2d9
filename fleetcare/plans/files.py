"""Small control files (manifests, markers, boundary lists) through the
cluster's file system API, so they work on any Hadoop-compatible store."""

from __future__ import annotations

import json

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def create_new(spark: SparkSession, path: str, text: str) -> bool:
    """Write `text` to `path` only if no file is there yet; False if one is.
    Used as an atomic commit: two writers cannot both create one version."""
    fs, p = _fs(spark, path)
    try:
        out = fs.create(p, False)
    except Py4JJavaError:
        if fs.exists(p):
            return False
        raise
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    return True


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries of a folder; empty when it does not exist."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def list_files(spark: SparkSession, folder: str, suffix: str) -> list[str]:
    """Paths, relative to `folder`, of all files below it ending in `suffix`."""
    fs, p = _fs(spark, folder)
    root = str(fs.makeQualified(p).toString()).rstrip("/") + "/"
    it = fs.listFiles(p, True)
    out = []
    while it.hasNext():
        full = str(it.next().getPath().toString())
        if full.endswith(suffix):
            out.append(full[len(root):] if full.startswith(root) else full.rsplit("/", 1)[-1])
    return sorted(out)


def file_sizes(spark: SparkSession, folder: str) -> dict[str, int]:
    """Size in bytes of every file below `folder`, keyed by relative path."""
    fs, p = _fs(spark, folder)
    root = str(fs.makeQualified(p).toString()).rstrip("/") + "/"
    it = fs.listFiles(p, True)
    out = {}
    while it.hasNext():
        st = it.next()
        full = str(st.getPath().toString())
        if full.startswith(root):
            out[full[len(root):]] = int(st.getLen())
    return out


_MADE: set[str] = set()


def note_made(folder: str) -> None:
    """Remember that this run makes a folder, so that it may remove files there."""
    _MADE.add(folder)


def remove_made(spark: SparkSession, folder: str, names: list[str] | None = None) -> None:
    """Remove a folder that this run made, or only the named files below it."""
    if folder not in _MADE:
        raise PermissionError(f"{folder} was not made by this run")
    for path, whole in [(folder, True)] if names is None else [(f"{folder}/{name}", False) for name in names]:
        fs, p = _fs(spark, path)
        fs.delete(p, whole)


def made(folder: str) -> bool:
    return folder in _MADE


def write_json(spark: SparkSession, path: str, obj) -> bool:
    return create_new(spark, path, json.dumps(obj, sort_keys=True, default=str))


def read_json(spark: SparkSession, path: str):
    return json.loads(read_text(spark, path))
