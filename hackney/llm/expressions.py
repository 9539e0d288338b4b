"""Column expressions that several text operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Space, and tab to carriage return.
BLANK = r"[ \t-\r]"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once per row, however often it is used."""
    return F.transform(F.array(value), use)[0]


def words(text: Column) -> Column:
    """The runs of characters between blanks; none for NULL."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), f"{BLANK}+"), lambda w: w != "")


def free_name(rows: DataFrame, name: str) -> str:
    """The name, lengthened until no column of the table has it."""
    while name in map(str.lower, rows.columns):
        name += "_"
    return name


def is_held_out(doc_id: Column) -> Column:
    """Whether a document is kept from learning: one in four, by its id's checksum."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def small(rows: DataFrame, most: int = 500_000) -> DataFrame:
    """The rows, marked for broadcasting if there are few; a longer table is joined by shuffling."""
    return F.broadcast(rows) if rows.count() <= most else rows


def stored(rows: DataFrame, per_partition: int = 100_000) -> DataFrame:
    """The rows, checkpointed, in no more partitions than their number needs.

    Loops that shuffle a shrinking table would otherwise leave thousands of tiny files.
    """
    rows = rows.checkpoint()
    return rows.coalesce(rows.count() // per_partition + 1)


def with_total(rows: DataFrame, group: str, value: str, name: str, salts: int = 64) -> DataFrame:
    """Every row with the sum of ``value`` over all rows of its group, as ``name``; NULL groups count as one.

    ``rows`` should be a stored table, as it is read twice. Totals of few groups are
    broadcast. Otherwise each total goes to ``salts`` places, so that the rows of a large
    group need not meet in one task.
    """
    totals = rows.groupBy(F.col(group).alias("_group")).agg(F.sum(value).alias(name))
    same = F.col(group).eqNullSafe(F.col("_group"))
    if totals.count() <= 500_000:
        return rows.join(F.broadcast(totals), same).drop("_group")
    totals = totals.withColumn("_place", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    rows = rows.withColumn("_salt", F.pmod(F.monotonically_increasing_id(), F.lit(salts)).cast("int"))
    return rows.join(totals, same & (F.col("_salt") == F.col("_place"))).drop("_group", "_place", "_salt")
