"""Streaming hourly volume of arriving trip records per service.

Both raw feeds are read as file streams, staged, and counted per (service,
pickup hour). There is no watermark: a late record still updates its hour,
and the state holds one row per service and hour, which grows with the
calendar, not with the data. Each micro-batch emits only the hours it
changed (update mode) and merges them into the output table by key, so the
table stays current as files arrive and a replayed batch writes the same
values again. The output holds one row per service and hour, so it is
partitioned by year: a merge rewrites at most a few small year folders.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from hackney.functions.columns import moment, ts
from hackney.operators import staging
from hackney.operators.loading import merge_by_key
from hackney.operators.rules import EARLIEST_PICKUP

KEYS = ["service", "hour_start"]


def hourly_rows(staged: DataFrame, service: str, start: str = EARLIEST_PICKUP,
                end: str | None = None) -> DataFrame:
    p = F.col("pickup_datetime")
    return (staged.where((p >= ts(start)) & (p < moment(end)))
            .select(F.lit(service).alias("service"), F.date_trunc("hour", p).cast("timestamp_ntz")
                    .alias("hour_start"), F.coalesce(F.col("total_amount"), F.lit(0.0)).alias("amount")))


def hourly_volume(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("records"),
                                   F.sum("amount").cast("double").alias("total_amount_sum"))


def start_hourly_stream(spark: SparkSession, yellow_path: str, yellow_schema: StructType,
                        green_path: str, green_schema: StructType, output_path: str,
                        checkpoint_path: str, staging_root: str,
                        available_now: bool = True, end: str | None = None) -> StreamingQuery:
    yellow = staging.stage_yellow(spark.readStream.schema(yellow_schema).parquet(yellow_path))
    green = staging.stage_green(spark.readStream.schema(green_schema).parquet(green_path))
    counts = hourly_volume(hourly_rows(yellow, "yellow", end=end).unionByName(hourly_rows(green, "green", end=end)))

    def process(batch: DataFrame, batch_id: int) -> None:
        merge_by_key(batch.sparkSession, batch.withColumn("hour_year", F.year("hour_start")),
                     output_path, KEYS, "hour_year", staging_root)

    writer = (counts.writeStream.outputMode("update").foreachBatch(process)
              .option("checkpointLocation", checkpoint_path)
              .queryName(f"hourly_volume_{uuid.uuid4().hex[:8]}"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def read_hourly(spark: SparkSession, output_path: str) -> DataFrame:
    return spark.read.parquet(output_path).select(*KEYS, "records", "total_amount_sum")
