"""Facts kept file by file: loading the files that are still missing, and taking one back out.

Every stored trip names the files that brought it, in the order in which they were loaded.
The last one's values hold. So a load can tell which trips a file replaced, and a withdrawn file gives back the
values that it had replaced.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hackney.operators.facts import build_fact, by_trip, drop_ambiguous, passing_rows
from hackney.operators.month_tables import MONTH, MonthTable, Version
from hackney.operators.rules import SERVICES
from hackney.sources.landing import files_to_load

BROUGHT_BY = "source_files"


def rows_by_file(staged: DataFrame, service: str, as_of: str | None = None) -> DataFrame:
    """The fact of a batch in which every file passes the rules on its own and later files replace earlier ones."""
    key = SERVICES[service].id_col
    rows = build_fact(staged, service, as_of, scope=["source_file"], keep=["source_file", MONTH])
    all_files = by_trip(rows, key).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (rows.withColumn(BROUGHT_BY, F.collect_list("source_file").over(all_files))
            .where(F.col("source_file") == F.element_at(BROUGHT_BY, -1)).drop("source_file"))


def pending_files(listing: DataFrame, loaded: DataFrame, feed: str, stored: Version | None = None) -> dict[str, dict]:
    """Size and reason of every listed file of a feed that neither ``loaded`` nor the stored fact holds, by name."""
    files = (files_to_load(listing, loaded).where(F.col("file_name").startswith(f"{feed}_"))
             .groupBy("file_name").agg(F.min(F.struct("path", "size_bytes", "reason")).alias("f")).orderBy("file_name"))
    held = stored.sources if stored else {}
    return {r.file_name: {"size_bytes": r.f.size_bytes, "reason": r.f.reason} for r in files.collect()
            if held.get(r.file_name, {}).get("size_bytes") != r.f.size_bytes}


def load_files(table: MonthTable, stored: Version, raw: DataFrame, staged: DataFrame, service: str,
               files: dict[str, dict], as_of: str | None = None) -> Version:
    """The fact after loading ``files`` one after another in name order, in a single pass.

    ``sources`` of the result records every file with its size, its reason, and what it
    changed: its records, how many of them were kept, how many stored trips they replaced,
    and the fact's rows afterwards. Publishing the version records facts and files
    together, so no file is ever loaded twice or half. Nothing is written without files.
    """
    if not files:
        return stored
    svc, named = SERVICES[service], F.col("source_file").isin(list(files))
    added = table.build(rows_by_file(staged.where(named), service, as_of), arranged=True)
    # Only the stored trips that the files bring again matter below; they are looked up once.
    held = (table.read(stored, added.folders).select(MONTH, svc.id_col, F.col(BROUGHT_BY).alias("held"))
            .join(table.read(added).select(MONTH, svc.id_col), [MONTH, svc.id_col], "left_semi").persist())
    held.count()
    brought = table.read(added).select(MONTH, svc.id_col, F.posexplode(BROUGHT_BY).alias("place", "file"))
    kept = {r.file: r for r in brought.join(held, [MONTH, svc.id_col], "left").groupBy("file").agg(
        F.count("*").alias("kept"), F.count_if((F.col("place") > 0) | F.col("held").isNotNull()).alias("replaced")).collect()}
    records = dict(map(tuple, raw.where(named).groupBy("source_file").count().collect()))
    log, rows = {}, stored.total_rows
    for name in sorted(files):
        new, replaced = (kept[name].kept, kept[name].replaced) if name in kept else (0, 0)
        rows += new - replaced
        log[name] = {**files[name], "records": records.get(name, 0), "kept": new, "replaced": replaced, "fact_rows": rows}
    loaded = table.merge(stored, _with_earlier_files(table, added, held, svc.id_col), svc.id_col, log)[0]
    held.unpersist()
    return loaded


def _with_earlier_files(table: MonthTable, added: Version, held: DataFrame, key: str) -> Version:
    """The stored batch, its trips naming the files that had brought them before too."""
    again = table.read(added).join(held, [MONTH, key], "left")
    months = [r[0] for r in again.where("held is not null").select(F.col(MONTH).cast("string")).distinct().collect()]
    if not months:
        return added
    before = F.array_except(F.coalesce("held", F.array().cast("array<string>")), BROUGHT_BY)
    named = again.where(F.col(MONTH).cast("string").isin(months)).withColumn(BROUGHT_BY, F.concat(before, BROUGHT_BY))
    return table.replace_months(added, named.drop("held"), months)


def withdraw_file(table: MonthTable, stored: Version, staged: DataFrame, service: str, file: str,
                  as_of: str | None = None) -> Version:
    """The fact as if ``file`` had never been loaded; unchanged if it was not.

    Trips that only this file brought go. Where it had replaced another file's values, these
    return, from that file's records. Only months in which the file has trips are written.
    """
    svc = SERVICES[service]
    key = svc.id_col
    if file not in stored.sources:
        return stored
    touched = table.read(stored).where(F.array_contains(BROUGHT_BY, file))
    others = F.array_remove(BROUGHT_BY, file)
    months = [r[0] for r in touched.select(F.col(MONTH).cast("string")).distinct().collect()]
    rows = table.read(stored, months).withColumn("latest", F.element_at(BROUGHT_BY, -1) == file).withColumn(BROUGHT_BY, others)
    stay = rows.where(~F.col("latest")).drop("latest")
    lost = rows.where(F.col("latest") & (F.size(BROUGHT_BY) > 0)).select(
        MONTH, key, F.element_at(BROUGHT_BY, -1).alias("source_file"), BROUGHT_BY).persist()
    earlier = [r[0] for r in lost.select("source_file").distinct().collect()]
    in_months = F.trunc("pickup_datetime", "month").cast("string").isin(months)
    again = passing_rows(staged.where(F.col("source_file").isin(earlier) & in_months), svc, as_of)
    restored = drop_ambiguous(again.join(lost, [key, "source_file"]), [MONTH, key, "source_file"]).select(*stay.columns)
    sources = {name: entry for name, entry in stored.sources.items() if name != file}
    changed = table.replace_months(stored, stay.unionByName(restored), months, arranged=True) if months else stored
    lost.unpersist()
    return replace(changed, sources=sources)
