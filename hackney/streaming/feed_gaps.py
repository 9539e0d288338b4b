"""Spells without records of a vendor, kept current while files arrive.

Records are reduced to the first and last pickup of each vendor in windows as long as the
silence that counts as a gap. Records in one window are closer than that, so gaps lie
between windows only, and the two times are all that a window's records can tell. This
state grows with the calendar, not with the number of records, and needs no watermark: a
record that comes years late still splits, shortens or closes the gap it falls into.

Every micro-batch stores all gaps anew in a folder of its own and then names that folder in
a log. Readers take the last one named, so they never see half a result or a gap twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hackney.functions.columns import moment, ts
from hackney.operators.loading import remove_own_path
from hackney.operators.rules import EARLIEST_PICKUP
from hackney.sources.files import names_in, read_text, write_text

VENDOR = ["service", "VendorID"]
HOURS = 6
KEPT_RESULTS = 10


def vendor_records(staged: DataFrame, service: str, end: str | None = None) -> DataFrame:
    """Pickup times of known vendors, without those that clock errors put in the far past or the future."""
    pickup = F.col("pickup_datetime")
    return (staged.where((pickup >= ts(EARLIEST_PICKUP)) & (pickup < moment(end)) & F.col("VendorID").isNotNull())
            .select(F.lit(service).alias("service"), "VendorID", "pickup_datetime"))


def presence(records: DataFrame, hours: int = HOURS) -> DataFrame:
    """First and last pickup of each vendor in every window that has any."""
    return (records.groupBy(*VENDOR, F.window("pickup_datetime", f"{hours} hours"))
            .agg(F.min("pickup_datetime").alias("first"), F.max("pickup_datetime").alias("last")))


def gaps_between(present: DataFrame, hours: int = HOURS) -> DataFrame:
    """Gaps of more than ``hours`` between one window's last pickup and the next one's first."""
    before = F.lag("last").over(Window.partitionBy(*VENDOR).orderBy("first"))
    length = F.timestamp_diff("MICROSECOND", F.col("gap_start"), F.col("gap_end")) / F.lit(3.6e9)
    return (present.select(*VENDOR, before.alias("gap_start"), F.col("first").alias("gap_end"))
            .withColumn("hours", length).where(F.col("hours") > hours))


def start_gap_stream(records: DataFrame, output_path: str, checkpoint_path: str, hours: int = HOURS,
                     available_now: bool = True) -> StreamingQuery:
    """Keep the gaps of a stream of ``vendor_records`` stored at ``output_path``."""
    spark, written = records.sparkSession, []

    def process(batch: DataFrame, batch_id: int) -> None:
        entry = f"{batch_id:012d}"
        if entry in names_in(spark, f"{output_path}/log"):  # replayed after a failure
            return
        folder = f"{output_path}/gaps-{batch_id}-{uuid.uuid4().hex}"
        gaps_between(batch, hours).coalesce(1).write.parquet(folder)
        write_text(spark, f"{output_path}/log/{entry}", folder)
        written.append(folder)
        if len(written) > KEPT_RESULTS:
            remove_own_path(spark, written.pop(0))

    writer = (presence(records, hours).writeStream.outputMode("complete").foreachBatch(process)
              .option("checkpointLocation", checkpoint_path))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def read_gaps(spark: SparkSession, output_path: str) -> DataFrame:
    """The gaps as of the last finished micro-batch."""
    return spark.read.parquet(read_text(spark, f"{output_path}/log/{max(names_in(spark, f'{output_path}/log'))}"))
