"""Continuous loads of newly arrived trip files into the facts.

Files are read as a Structured Streaming file source, so the checkpoint
records which files were processed: a restart resumes with the files not yet
committed and never loads a file twice. Each micro-batch runs the fact
rules file by file (a key repeated within one file is ambiguous and dropped;
no high-water filter, so late files load), keeps for each key the row of the
last file in name order, and merges the result into the fact by key. The
merge is idempotent, so a batch replayed after a failure gives the same fact.
A backlog is taken a bounded number of files at a time, in order of arrival.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from hackney.operators import staging
from hackney.operators.facts import build_fact, by_trip
from hackney.operators.month_tables import MONTH, MonthTable
from hackney.operators.rules import SERVICES


def latest_file_rows(fact_rows: DataFrame, key: str) -> DataFrame:
    """For each key, the row from the last source file in name order.

    Repeats within a file are already gone, so a key's window holds at most
    one row per file of the micro-batch.
    """
    later = F.lead(F.lit(True)).over(by_trip(fact_rows, key))
    return fact_rows.withColumn("_later", later).where("_later is null").drop("_later")


def load_batch(table: MonthTable, batch: DataFrame, service: str, as_of: str | None = None,
               quarantine_path: str | None = None, batch_id: int = 0) -> None:
    """Load one micro-batch of raw records into the fact."""
    svc = SERVICES[service]
    if service == "green":
        parsed = staging.stage_green_with_validity(batch)
        if quarantine_path:
            (parsed.where(~F.col("_valid")).select("source_file", "record")
             .write.mode("overwrite").parquet(f"{quarantine_path}/batch_id={batch_id}"))
        staged = parsed.where("_valid").drop("_valid", "record")
    else:
        staged = staging.stage_yellow(batch)
    rows = build_fact(staged, svc, as_of, scope=["source_file"], keep=["source_file", MONTH])
    latest = latest_file_rows(rows, svc.id_col).drop("source_file")
    stored, loaded = table.version(), table.build(latest, arranged=True)
    table.publish(table.merge(stored, loaded, svc.id_col)[0] if stored else loaded)


def start_fact_stream(table: MonthTable, source_path: str, schema: StructType, service: str, checkpoint_path: str,
                      as_of: str | None = None, quarantine_path: str | None = None,
                      max_files_per_trigger: int = 100, available_now: bool = True) -> StreamingQuery:
    """Start the continuous load of ``service`` files at ``source_path`` into the fact."""
    stream = (table.spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
              .parquet(source_path))

    def process(batch: DataFrame, batch_id: int) -> None:
        load_batch(table, batch, service, as_of, quarantine_path, batch_id)

    writer = (stream.writeStream.foreachBatch(process)
              .option("checkpointLocation", checkpoint_path)
              .queryName(f"{service}_fact_load_{uuid.uuid4().hex[:8]}"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def run_fact_stream(table: MonthTable, source_path: str, schema: StructType, service: str, checkpoint_path: str,
                    **options) -> None:
    """Load every file available now, then stop."""
    q = start_fact_stream(table, source_path, schema, service, checkpoint_path, **options)
    q.awaitTermination()
    if q.exception():
        raise q.exception()
