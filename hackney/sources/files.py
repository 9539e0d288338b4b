"""Listing, reading and writing single files in whatever store a path names."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _store(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def data_files(spark: SparkSession, path: str) -> dict[str, list[int]]:
    """Size and modification time of every data file at or below ``path``, by name."""
    store, root = _store(spark, path)
    found, files = {}, store.listFiles(root, True)
    while files.hasNext():
        file = files.next()
        name = file.getPath().toString()
        if not file.getPath().getName().startswith(("_", ".")):
            found[name] = [file.getLen(), file.getModificationTime()]
    return found


def names_in(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder; none if it does not exist."""
    store, folder = _store(spark, path)
    return [s.getPath().getName() for s in store.listStatus(folder)] if store.exists(folder) else []


def read_text(spark: SparkSession, path: str) -> str:
    store, file = _store(spark, path)
    stream = store.open(file)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a new file that readers see whole or not at all; fails if it exists."""
    folder, name = path.rsplit("/", 1)
    store, unfinished = _store(spark, f"{folder}/.{name}")
    target = _store(spark, path)[1]
    stream = store.create(unfinished, True)
    stream.write(text.encode())
    stream.close()
    if store.exists(target) or not store.rename(unfinished, target):
        raise FileExistsError(path)
