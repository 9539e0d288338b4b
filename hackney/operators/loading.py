"""Writing partitioned tables, choosing what an incremental load takes, and merging in place.

Facts are stored as month tables (``hackney.operators.month_tables``). The merge here
serves small tables that one stream keeps current.
"""

from __future__ import annotations

import datetime
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hackney.functions.columns import ts

EMPTY_HIGH_WATER = "1900-01-01 00:00:00"


def write_partitioned(df: DataFrame, path: str, partition_cols: Sequence[str],
                      mode: str = "overwrite", overwrite: str = "static", arranged: bool = False, **options) -> None:
    """Write ``df`` partitioned by ``partition_cols``.

    Rows are rebalanced on the partition columns first, so each task writes
    few files; adaptive execution splits a month that is unusually large.
    ``arranged`` rows already lie together and are written where they are.
    ``overwrite="dynamic"`` replaces only the partitions present in ``df``. Further
    options go to the writer.
    """
    rows = df if arranged else df.hint("rebalance", *partition_cols)
    (rows.write.mode(mode)
     .option("partitionOverwriteMode", overwrite).options(**options)
     .partitionBy(*partition_cols).parquet(path))


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def remove_own_path(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this run created itself."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hadoop_path, True)


def mark(spark: SparkSession, path: str) -> None:
    """Create an empty file that records a step as done."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(hadoop_path, True).close()


def finish_swaps(spark: SparkSession, target_path: str) -> int:
    """Repeat swaps that an earlier run prepared but did not finish; returns how many."""
    swaps = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{target_path.rstrip('/')}.swaps")
    fs = swaps.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    finished = 0
    for swap in fs.listStatus(swaps) if fs.exists(swaps) else []:
        path = swap.getPath().toString()
        if not table_exists(spark, f"{path}/ready") or table_exists(spark, f"{path}/done"):
            continue
        for staged in fs.listStatus(swap.getPath()):
            if staged.isDirectory():
                partition_col = staged.getPath().getName()
                write_partitioned(spark.read.parquet(staged.getPath().toString()), target_path, [partition_col],
                                  overwrite="dynamic")
        mark(spark, f"{path}/done")
        finished += 1
    return finished


def high_water_mark(target: DataFrame | None, col: str = "pickup_datetime") -> datetime.datetime:
    """Latest loaded value of ``col``; 1900-01-01 when the target is empty or absent.

    Returned as a Python value so that later filters on it are literals the
    Parquet scan can use for pruning.
    """
    if target is None:
        return datetime.datetime(1900, 1, 1)
    return target.agg(F.coalesce(F.max(col), ts(EMPTY_HIGH_WATER))).first()[0]


def after_high_water(batch: DataFrame, high_water, col: str = "pickup_datetime") -> DataFrame:
    """Rows strictly after the high-water mark."""
    return batch.where(F.col(col) > F.lit(high_water).cast("timestamp_ntz"))


def exclude_loaded(batch: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Drop batch rows whose key is already in the target."""
    return batch.join(target.select(key), on=key, how="left_anti")


def merge_by_key(spark: SparkSession, batch: DataFrame, target_path: str, keys: Sequence[str],
                 partition_col: str, staging_root: str) -> list:
    """Upsert ``batch`` into a table partitioned by ``partition_col``, matching on ``keys``.

    A key must never change partition. Only the partitions present in the
    batch are touched. When none of the batch's keys is stored yet (the usual
    case, since a trip key contains its pickup time), the batch is appended
    as new files; the check reads only the key column of those partitions.
    Otherwise the merged partitions are first written beside the table, marked
    as ready, and then swapped in by dynamic partition overwrite. The overwrite
    removes old partitions before new ones arrive, so a run that dies in between
    leaves the table short; the next merge first repeats every swap that was
    ready but not finished. A replayed append finds its keys stored and merges
    them over themselves.
    """
    schema = batch.schema
    finish_swaps(spark, target_path)
    if not table_exists(spark, target_path):
        # Nothing stored yet: the batch becomes the table.
        write_partitioned(batch, target_path, [partition_col])
        return [r[0] for r in spark.read.schema(schema).parquet(target_path)
                .select(partition_col).distinct().collect()]
    staged_batch = f"{staging_root.rstrip('/')}/batch-{uuid.uuid4().hex}"
    # Materialise the batch once: it is read for the partition list, the checks and the write.
    write_partitioned(batch, staged_batch, [partition_col])
    batch = spark.read.schema(schema).parquet(staged_batch)
    parts = [r[0] for r in batch.select(partition_col).distinct().collect()]
    if not parts:
        remove_own_path(spark, staged_batch)
        return []
    columns = [c for c in batch.columns if c != partition_col]
    swap = None
    source, mode = batch, "overwrite"
    current = spark.read.schema(schema).parquet(target_path).where(F.col(partition_col).isin(parts))
    overlap = not current.select(*keys).join(batch.select(*keys), list(keys), "left_semi").isEmpty()
    if not overlap:
        mode = "append"
    else:
        kept = current.join(batch.select(*keys), list(keys), "left_anti")
        merged = kept.select(*columns, partition_col).unionByName(batch.select(*columns, partition_col))
        swap = f"{target_path.rstrip('/')}.swaps/{uuid.uuid4().hex}"
        write_partitioned(merged, f"{swap}/{partition_col}", [partition_col])
        source = spark.read.schema(schema).parquet(f"{swap}/{partition_col}")
        mark(spark, f"{swap}/ready")
    write_partitioned(source.select(*columns, partition_col), target_path, [partition_col], mode,
                      overwrite="dynamic")
    remove_own_path(spark, staged_batch)
    if swap:
        remove_own_path(spark, swap)
    return parts
