"""Changes in the mix of values between successive monthly files, to catch silent changes at the source."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

COLUMNS = ["VendorID", "RatecodeID", "payment_type_id", "passenger_count", "extra", "mta_tax", "improvement_surcharge",
           "congestion_surcharge", "cbd_congestion_fee"]


def file_value_shift(staged: DataFrame, columns: list[str]) -> DataFrame:
    """One row for each column and file but the first: column_name, source_file, shift, new_values, lost_values.

    ``shift`` is half the sum of the absolute changes in the values' shares, from 0 for
    equal mixes to 1 for nothing in common. NULL and NaN are values too. Records are read
    once and counted by value; each count then meets the file's own share and the next
    file's, without a join of files.
    """
    values = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns))
    counts = staged.select("source_file", F.inline(values)).groupBy("source_file", "column_name", "value").agg(
        F.count("*").alias("n")).checkpoint()
    in_order = Window.orderBy("source_file")  # one row a file
    files = counts.where(F.col("column_name") == columns[0]).groupBy("source_file").agg(F.sum("n").alias("rows"))
    files = files.select("source_file", "rows", F.row_number().over(in_order).alias("file"))
    shares = counts.join(F.broadcast(files), "source_file").withColumn("share", F.col("n") / F.col("rows"))
    here = shares.select("column_name", "value", "file", "share", F.lit(0.0).alias("before"))
    then = shares.select("column_name", "value", F.col("file") + 1, F.lit(0.0), "share")
    pairs = here.union(then).groupBy("column_name", "file", "value").agg(F.sum("share").alias("share"), F.sum("before").alias("before"))
    return (pairs.groupBy("column_name", "file").agg(
        (F.sum(F.abs(F.col("share") - F.col("before"))) / 2).alias("shift"), F.count_if(F.col("before") == 0).alias("new_values"),
        F.count_if(F.col("share") == 0).alias("lost_values"))
        .where("file > 1").join(F.broadcast(files), "file").select("column_name", "source_file", "shift", "new_values", "lost_values"))
