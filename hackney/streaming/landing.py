"""Landing arriving Parquet files in one raw table although their columns and types change.

A file stream over Parquet needs one schema for all files, and would read a changed type
wrongly or fail. So the stream carries only the names of new files. Each micro-batch looks
up their schemas, reads every group of equal ones as it is, and appends the union.

The table is a set of folders and a log with one entry per micro-batch, written last. It
names the batch's folder, files and schemas. Readers see logged batches only, and a batch
that is replayed after a failure finds its entry and does nothing: each file lands once.
"""

from __future__ import annotations

import json
import re
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from hackney.sources.files import names_in, write_text
from hackney.sources.tables import file_schemas, fit_columns, unite_files

FILE_INFO = "path string, modificationTime timestamp, length long, content binary"
LOG_ENTRY = "folder string, file string, fields array<struct<name:string,type:string>>"


def file_name(path: str) -> str:
    """The monthly file's name, also where it was written as a folder of that name (or of ``key=name``)."""
    return re.search(r"[^/=]+\.parquet(?=/|$)", path).group()


def land_files(spark: SparkSession, files: list[str], table: str, expected: StructType, batch_id: int) -> None:
    """Append the files' rows as one batch. Expected columns take their expected types; new ones follow as they are."""
    entry = f"{batch_id:012d}.json"
    if entry in names_in(spark, f"{table}/log"):
        return
    schemas = file_schemas(spark, sorted(files, key=file_name))
    rows = unite_files(spark, schemas)
    target = reduce(lambda s, f: s.add(f), (f for f in rows.schema if f.name not in expected.names),
                    StructType(list(expected)))
    folder = f"batch-{batch_id}-{uuid.uuid4().hex}"
    fit_columns(rows, target).write.parquet(f"{table}/{folder}")
    write_text(spark, f"{table}/log/{entry}", "\n".join(json.dumps({
        "folder": folder, "file": file_name(file),
        "fields": [{"name": f.name, "type": f.dataType.simpleString()} for f in schema]})
        for file, schema in schemas.items()))


def start_landing(spark: SparkSession, source_path: str, table: str, expected: StructType, checkpoint_path: str,
                  max_files_per_trigger: int = 100, available_now: bool = True) -> StreamingQuery:
    """Start landing the Parquet files that arrive anywhere below ``source_path``."""
    # Only the path is read: the content column is pruned from the scan.
    arrivals = (spark.readStream.format("binaryFile").schema(FILE_INFO).option("recursiveFileLookup", True)
                .option("pathGlobFilter", "*.parquet").option("maxFilesPerTrigger", max_files_per_trigger)
                .load(source_path).select("path"))

    def process(batch: DataFrame, batch_id: int) -> None:
        files = [r.path for r in batch.collect()]
        if files:
            land_files(spark, files, table, expected, batch_id)

    writer = arrivals.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_path)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def _log(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(LOG_ENTRY).json(f"{table}/log")


def read_landing(spark: SparkSession, table: str, expected: StructType) -> DataFrame:
    """The landed rows with the expected columns."""
    folders = [f"{table}/{r.folder}" for r in _log(spark, table).select("folder").distinct().collect()]
    return spark.read.schema(expected).parquet(*folders)


def schema_history(spark: SparkSession, table: str) -> DataFrame:
    """What changed in the schema from each landed file to the next, in order of their names.

    Columns: source_file, schema_version (from 1, one more at each change), and the sorted
    names of columns added, removed and retyped. A file that arrives late takes its place
    in the order, so the history does not depend on when files came.
    """
    order = Window.orderBy("file", "folder")  # one row per file, not per trip
    names = lambda fields: F.transform(fields, lambda f: f["name"])
    before = F.coalesce(F.lag("fields").over(order), F.col("fields"))
    changed = names(F.array_except("fields", "before"))
    steps = _log(spark, table).withColumn("before", before).select(
        F.col("file").alias("source_file"), "folder",
        F.sort_array(F.array_except(names("fields"), names("before"))).alias("added"),
        F.sort_array(F.array_except(names("before"), names("fields"))).alias("removed"),
        F.sort_array(F.array_intersect(changed, names("before"))).alias("retyped"))
    differs = (F.size("added") + F.size("removed") + F.size("retyped") > 0).cast("int")
    version = (F.sum(differs).over(Window.orderBy("source_file", "folder")) + 1).cast("int")
    return steps.select("source_file", version.alias("schema_version"), "added", "removed", "retyped")
