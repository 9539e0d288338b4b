"""Reading the landed tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

TRIP_TABLES = {"yellow": "yellow_trip_records", "green": "green_trip_records"}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_glob(data_dir: str, name: str) -> str:
    """A glob naming a table's files, usable as a file-stream source path."""
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one Parquet table; projections and filters reach the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def read_landed(spark: SparkSession, path: str, expected: StructType | None = None) -> DataFrame:
    """Read monthly files whose columns and types differ as one relation, losing no value.

    Files are grouped by schema and each group is read with its own. A column missing from
    a file is NULL in its rows; a column with several types takes the one that holds them
    all (double among numbers, else text). ``expected`` fixes the columns, their order and
    types; a column that no file has is then NULL throughout.
    """
    whole = spark.read.parquet(path)
    files = sorted(whole.inputFiles())
    read = unite_files(spark, file_schemas(spark, files)) if len(files) > 1 else whole
    return read if expected is None else fit_columns(read, expected)


def fit_columns(rows: DataFrame, expected: StructType) -> DataFrame:
    """The expected columns in their order and types, NULL where the rows lack one."""
    return rows.select(*((F.col(f"`{f.name}`") if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                         for f in expected))


def file_schemas(spark: SparkSession, files: list[str]) -> dict[str, StructType]:
    """Each Parquet file's own schema, from its footer."""
    with ThreadPoolExecutor(16) as pool:
        return dict(zip(files, pool.map(lambda f: spark.read.parquet(f).schema, files), strict=True))


def unite_files(spark: SparkSession, schemas: dict[str, StructType]) -> DataFrame:
    """All rows of the files: one scan for each distinct schema, columns in order of appearance."""
    groups: dict[tuple, list[str]] = {}
    kinds: dict[str, set[str]] = {}
    for file, schema in schemas.items():
        fields = tuple((f.name, f.dataType.simpleString()) for f in schema)
        groups.setdefault(tuple(sorted(fields)), []).append(file)
        for name, kind in fields:
            kinds.setdefault(name, set()).add(kind)
    parts = [spark.read.parquet(*own) for own in groups.values()]
    typed = [p.select(*(F.col(f"`{c}`").cast(_widest(kinds[c])).alias(c) for c in p.columns)) for p in parts]
    union = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), typed)
    return union.select(*(f"`{c}`" for c in kinds))


def _widest(kinds: set[str]) -> str:
    """The narrowest type that holds values of all the given types."""
    if len(kinds) == 1:
        return next(iter(kinds))
    if kinds <= {"tinyint", "smallint", "int", "bigint"}:
        return "bigint"
    return "double" if kinds <= {"tinyint", "smallint", "int", "bigint", "float", "double"} else "string"


def raw_trips(spark: SparkSession, data_dir: str, service: str) -> DataFrame:
    """A raw trip table, whatever the schemas of its monthly files."""
    return read_landed(spark, table_path(data_dir, TRIP_TABLES[service]))


ZONE_SEED_SCHEMA = "location_id int, borough string, zone string, service_zone string"


def load_zone_seed(spark: SparkSession, path: str) -> DataFrame:
    """Load the quoted CSV of zones with a fixed schema.

    Columns are taken by position whatever the header says. Only an empty
    field is NULL: text such as ``N/A`` is a value.
    """
    return (spark.read.option("header", True).option("quote", '"').option("escape", '"')
            .option("mode", "FAILFAST").schema(ZONE_SEED_SCHEMA).csv(path))
