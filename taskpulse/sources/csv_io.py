"""CSV export and re-import of the analytical dataset that keeps every value.

NULL is written as an unquoted empty field and an empty string as a quoted one, quotes
are escaped by doubling (as spreadsheet tools and pandas expect), and fields may span
lines.  Timestamps are written as UTC instants with an explicit offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Stands for a quoted empty field while reading, so it is not taken for NULL.  A text of NUL
# characters alone is written with one more, which tells it from the mark.
_EMPTY_MARK = "\u0000"
_ONLY_NUL = "^\\x00+$"

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "quoteAll": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}

READ_OPTIONS = {**CSV_OPTIONS, "multiLine": "true", "mode": "FAILFAST",
                "emptyValue": _EMPTY_MARK}


def _texts(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]


def write_csv(df: DataFrame, path: str) -> None:
    marked = df.withColumns({c: F.when(F.col(c).rlike(_ONLY_NUL), F.concat(F.col(c), F.lit(_EMPTY_MARK)))
                            .otherwise(F.col(c)) for c in _texts(df.schema)})
    marked.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    df = spark.read.options(**READ_OPTIONS).schema(schema).csv(path)
    return df.withColumns({c: F.when(F.col(c).rlike(_ONLY_NUL), F.substring(c, 2, 1 << 30))
                           .otherwise(F.col(c)) for c in _texts(schema)})
