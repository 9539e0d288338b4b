"""Tables stored by month that outlive the session and can be extended while they are read.

Every build or load writes plain Parquet files to a folder of its own and changes no
other. A small record then names, for each month, the folders that hold it, together with
the inputs loaded so far. The record with the highest number is the table. So a load that
dies changes nothing, an input is recorded exactly when its rows are, and a reader keeps
the version with which it began.

Several names can share the folders of one table. A load can therefore start from another
name's version without copying it.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hackney.functions.columns import month_start
from hackney.operators.loading import write_partitioned
from hackney.sources.files import names_in, read_text, write_text

MONTH = "pickup_month"


@dataclass(frozen=True)
class Version:
    """What a table holds at one time.

    ``folders`` and ``rows`` are by month (YYYY-MM-DD). ``sources`` says what was loaded, as
    the caller describes it, and ``settings`` how.
    """

    schema: str
    folders: dict[str, list[str]] = field(default_factory=dict)
    rows: dict[str, int] = field(default_factory=dict)
    sources: dict = field(default_factory=dict)
    settings: dict = field(default_factory=dict)
    number: int = 0

    @property
    def total_rows(self) -> int:
        return sum(self.rows.values())


class MonthTable:
    """A table at ``path``, partitioned by the month of its ``time_column``. One writer at a time."""

    def __init__(self, spark: SparkSession, path: str, name: str = "current", time_column: str = "pickup_datetime"):
        self.spark, self.path, self.time_column = spark, path.rstrip("/"), time_column
        self.records = f"{self.path}/{name}"

    def version(self) -> Version | None:
        """The current version, or None before the first build."""
        numbers = [int(n) for n in names_in(self.spark, self.records) if n.isdigit()]
        return Version(**json.loads(read_text(self.spark, f"{self.records}/{max(numbers)}"))) if numbers else None

    def publish(self, version: Version) -> Version:
        """Make ``version`` the current one."""
        current = self.version()
        version = replace(version, number=(current.number if current else 0) + 1)
        write_text(self.spark, f"{self.records}/{version.number}", json.dumps(asdict(version)))
        return version

    def read(self, version: Version, months: Iterable[str] | None = None) -> DataFrame:
        """The rows of a version, or of some of its months, with ``pickup_month`` for pruning."""
        schema = StructType.fromJson(json.loads(version.schema)).add(MONTH, "date")
        months = version.folders if months is None else [m for m in months if m in version.folders]
        paths = [f"{self._folder(f)}/{MONTH}={m}" for m in months for f in version.folders[m]]
        if not paths:
            return self.spark.createDataFrame([], schema)
        stored = self.spark.read.schema(schema).option("basePath", f"{self.path}/data").parquet(*paths)
        return stored.drop("load")

    def build(self, rows: DataFrame, sources: dict | None = None, settings: dict | None = None,
              arranged: bool = False) -> Version:
        """A version that holds exactly ``rows``; ``arranged`` if each day's rows already lie together."""
        return replace(self._stored(rows, arranged), sources=sources or {}, settings=settings or {})

    @staticmethod
    def difference(old: dict[str, list[str]], new: dict[str, list[str]]) -> dict[str, list[str]]:
        """The folders by month that ``new`` has beyond ``old``."""
        extra = {m: [f for f in folders if f not in old.get(m, [])] for m, folders in new.items()}
        return {m: folders for m, folders in extra.items() if folders}

    def merge(self, version: Version, batch: DataFrame | Version, key: str, sources: dict | None = None) -> tuple[Version, int]:
        """``version`` with the batch's rows, which replace stored rows of equal key, and how many they replaced.

        The batch may have been stored already, by ``build``. A key never changes month.
        Months without replaced rows only gain files; in the others, the rows that stay are
        written anew.
        """
        added = batch if isinstance(batch, Version) else self._stored(batch)
        shared = [m for m in added.folders if m in version.folders]
        keys = self.read(added, shared).select(key, MONTH)
        # Kept with its true size, so that few replaced keys are sent to the stored rows and not the rows to them.
        gone = self.read(version, shared).select(key, MONTH).join(keys, [MONTH, key], "left_semi").persist()
        replaced = dict(map(tuple, gone.groupBy(F.col(MONTH).cast("string")).count().collect())) if shared else {}
        folders, rows = dict(version.folders), dict(version.rows)
        if replaced:
            stay = self.read(version, replaced).join(gone, [MONTH, key], "left_anti")
            folders |= {m: [] for m in replaced} | self._stored(stay).folders
        gone.unpersist()
        for month, n in added.rows.items():
            folders[month] = folders.get(month, []) + added.folders[month]
            rows[month] = rows.get(month, 0) - replaced.get(month, 0) + n
        sources = {**version.sources, **(sources or {})}
        return replace(version, folders=folders, rows=rows, sources=sources), sum(replaced.values())

    def replace_months(self, version: Version, rows: DataFrame, months: Sequence[str], arranged: bool = False) -> Version:
        """``version`` with the given months holding exactly ``rows``; the other months stay as they are."""
        new = self._stored(rows, arranged)
        beyond = set(new.folders) - set(months)
        if beyond:
            raise ValueError(f"rows of other months: {sorted(beyond)}")
        folders, counts = ({m: x for m, x in old.items() if m not in months} for old in (version.folders, version.rows))
        return replace(version, folders=folders | new.folders, rows=counts | new.rows)

    def take_months(self, version: Version, other: Version, months: Sequence[str]) -> Version:
        """``version`` with the given months as ``other`` has them, sharing its files."""
        folders, rows = ({m: x for m, x in own.items() if m not in months} | {m: x for m, x in theirs.items() if m in months}
                         for own, theirs in ((version.folders, other.folders), (version.rows, other.rows)))
        return replace(version, folders=folders, rows=rows)

    def _folder(self, name: str) -> str:
        return f"{self.path}/data/load={name}"

    def _stored(self, rows: DataFrame, arranged: bool = False) -> Version:
        """Write rows to a new folder; returns the version that it makes by itself."""
        name = f"n{uuid.uuid4().hex}"
        schema = StructType([f for f in rows.schema if f.name != MONTH])
        dated = rows if MONTH in rows.columns else rows.withColumn(MONTH, month_start(self.time_column))
        write_partitioned(dated, self._folder(name), [MONTH], arranged=arranged, compression="zstd")
        written = self.spark.read.schema(StructType(list(schema)).add(MONTH, "date")).parquet(self._folder(name))
        counts = dict(map(tuple, written.groupBy(F.col(MONTH).cast("string")).count().collect()))
        return Version(schema.json(), {m: [name] for m in counts}, counts)
