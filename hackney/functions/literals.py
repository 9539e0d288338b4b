"""Small literal tables.

Built as SQL inline tables, so the plan holds them as local relations whose
exact size the planner knows: joins against them become broadcasts without a
hint and without a shuffle of the other side.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def sql_literal(value) -> str:
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "TRUE" if value else "FALSE"
    if isinstance(value, (int, float)):
        return repr(value)
    if isinstance(value, datetime.datetime):
        return f"TIMESTAMP_NTZ'{value.isoformat(sep=' ')}'"
    if isinstance(value, datetime.date):
        return f"DATE'{value.isoformat()}'"
    text = str(value).replace("\\", "\\\\").replace("'", "\\'")
    return f"'{text}'"


def inline_table(spark: SparkSession, rows: Sequence[Sequence], schema: str) -> DataFrame:
    """A literal relation of ``rows`` with the given DDL schema (``"a int, b string"``)."""
    struct = StructType.fromDDL(schema)
    names = [f.name for f in struct.fields]
    casts = ", ".join(f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
                      for f in struct.fields)
    if not rows:
        nulls = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in struct.fields)
        return spark.sql(f"SELECT {nulls}").limit(0)
    values = ", ".join("(" + ", ".join(sql_literal(v) for v in row) + ")" for row in rows)
    cols = ", ".join(f"`{n}`" for n in names)
    return spark.sql(f"SELECT {casts} FROM VALUES {values} AS t({cols})")
