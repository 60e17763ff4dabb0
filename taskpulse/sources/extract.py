"""Reading a raw extract: one folder holding one dataset per table.

`Extract.raw` returns a table as stored (repeats included); `Extract.current` returns it
reduced to one row per id, the form every report starts from.  Both project to the
requested columns so Parquet reads only those.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taskpulse.operators.dedupe import dedupe_copies, latest_by_key
from taskpulse.sources.schemas import SCHEMAS, key_column


class Extract:
    """A raw task-tracking extract stored as `<root>/<table>.<format>`."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet",
                 suffix: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt
        self.suffix = f".{fmt}" if suffix is None else suffix

    def path(self, table: str) -> str:
        return f"{self.root}/{table}{self.suffix}"

    def stored_columns(self, table: str) -> list[str]:
        """Every column of the table as stored, declared or not."""
        return self.spark.read.format(self.fmt).load(self.path(table)).columns

    def raw(self, table: str, columns: Sequence[str] | None = None) -> DataFrame:
        """The table as stored, with its declared columns (or the given subset)."""
        wanted = list(columns) if columns else SCHEMAS[table].fieldNames()
        df = self.spark.read.format(self.fmt).load(self.path(table))
        return df.select(*wanted)

    def version(self, tables: Sequence[str]) -> str | None:
        """A digest of the files behind these tables: paths, sizes and times of change.  None if the
        source can't tell."""
        files = None
        for table in tables:
            found = self.spark.read.format(self.fmt).load(self.path(table)).select(
                "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
            files = found if files is None else files.unionByName(found)
        each = F.xxhash64(*files.columns).cast("decimal(38,0)")
        row = files.agg(F.sum(each), F.count(F.lit(1))).first()
        return f"{row[0]}-{row[1]}"

    def current(self, table: str, columns: Sequence[str] | None = None) -> DataFrame:
        """One row per id.

        Tasks keep the version with the latest `updated_date` (NULL counts as oldest;
        versions tying on it are identical).  Every other table holds exact copies, so
        any copy is right.  Rows with a NULL id are dropped.
        """
        key = key_column(table)
        wanted = list(columns) if columns else SCHEMAS[table].fieldNames()
        if key not in wanted:
            wanted = [key] + wanted
        if table == "tasks_task":
            needed = wanted if "updated_date" in wanted else wanted + ["updated_date"]
            df = latest_by_key(self.raw(table, needed), key, "updated_date")
            return df.select(*wanted)
        return dedupe_copies(self.raw(table, wanted), [key])


# Reference SQL (DuckDB dialect) for the same reduction, used to test the reports: each
# `cur_*` relation holds one row per id, tasks keeping their latest version.
CURRENT_TABLES_SQL = """
cur_task AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_date DESC NULLS LAST) AS _rn
    FROM tasks_task WHERE id IS NOT NULL) WHERE _rn = 1),
cur_sub_task AS (SELECT DISTINCT ON (id) * FROM tasks_sub_task WHERE id IS NOT NULL),
cur_activity AS (SELECT DISTINCT ON (id) * FROM tasks_major_activity WHERE id IS NOT NULL),
cur_kpi AS (SELECT DISTINCT ON (id) * FROM tasks_kpi WHERE id IS NOT NULL),
cur_milestone AS (SELECT DISTINCT ON (id) * FROM tasks_milestone WHERE id IS NOT NULL),
cur_ksi AS (SELECT DISTINCT ON (id) * FROM tasks_ksi WHERE id IS NOT NULL),
cur_goal AS (SELECT DISTINCT ON (id) * FROM tasks_goal WHERE id IS NOT NULL),
cur_department AS (SELECT DISTINCT ON (id) * FROM basedata_department WHERE id IS NOT NULL),
cur_position AS (SELECT DISTINCT ON (id) * FROM basedata_position WHERE id IS NOT NULL),
cur_user AS (SELECT DISTINCT ON (id) * FROM users_user WHERE id IS NOT NULL)
"""


class JdbcExtract(Extract):
    """An extract read from a database over JDBC.

    Each table is read with `spark.read.jdbc`, selecting only the requested columns in the
    pushed-down query.  Large tables are split into parallel reads either by
    `predicates[table]` (a list of WHERE clauses, one per partition, e.g. date ranges)
    or by a numeric `partition_columns[table]` with bounds.
    """

    def __init__(self, spark: SparkSession, url: str, properties: dict[str, str],
                 predicates: dict[str, list[str]] | None = None,
                 partition_columns: dict[str, tuple[str, int, int, int]] | None = None):
        super().__init__(spark, url, fmt="jdbc", suffix="")
        self.url = url
        self.properties = dict(properties)
        self.predicates = predicates or {}
        self.partition_columns = partition_columns or {}

    def stored_columns(self, table: str) -> list[str]:
        return SCHEMAS[table].fieldNames()

    def version(self, tables: Sequence[str]) -> None:
        return None

    def raw(self, table: str, columns: Sequence[str] | None = None) -> DataFrame:
        wanted = list(columns) if columns else SCHEMAS[table].fieldNames()
        reader = self.spark.read
        if table in self.predicates:
            return reader.jdbc(self.url, table, predicates=self.predicates[table],
                               properties=self.properties).select(*wanted)
        if table in self.partition_columns:
            column, lower, upper, parts = self.partition_columns[table]
            return reader.jdbc(self.url, table, column=column, lowerBound=lower,
                               upperBound=upper, numPartitions=parts,
                               properties=self.properties).select(*wanted)
        return reader.jdbc(self.url, table, properties=self.properties).select(*wanted)


def as_extract(spark: SparkSession, source: str | Extract) -> Extract:
    """Accept a folder of Parquet tables or an already built extract (e.g. JDBC)."""
    return source if isinstance(source, Extract) else Extract(spark, source)
