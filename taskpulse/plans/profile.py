"""Profiling of the raw tables: row and key counts, clone detection, missing values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskpulse.functions import ratio_half_up
from taskpulse.operators.dedupe import dedupe_copies, latest_by_key
from taskpulse.sources.extract import Extract
from taskpulse.sources.schemas import ALL_TABLES, CLONE_CHECK_TABLES, MAIN_TABLES, key_column

# Flags in one 64-bit number, without its sign.
FLAGS = 63


def _stack(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def key_counts(extract: Extract, tables: Sequence[str] = MAIN_TABLES) -> DataFrame:
    """Per raw table: all rows and distinct non-NULL ids."""
    return _stack([
        extract.raw(t, ["id"]).agg(
            F.lit(t).alias("table_name"),
            F.count(F.lit(1)).alias("raw_rows"),
            F.count_distinct("id").alias("distinct_ids"))
        for t in tables])


def exact_duplicates(extract: Extract, tables: Sequence[str] = CLONE_CHECK_TABLES) -> DataFrame:
    """Per raw table: all rows and distinct whole rows (NULL equals NULL)."""
    frames = []
    for t in tables:
        df = extract.raw(t)
        frames.append(df.agg(
            F.lit(t).alias("table_name"),
            F.count(F.lit(1)).alias("raw_rows"),
            F.count_distinct(F.struct(*[F.col(c) for c in df.columns])).alias("distinct_rows")))
    return _stack(frames)


def null_flags(frame: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Only the columns `keep`, and which columns of `frame` are NULL: one bit for each, 63 to a
    number `_nulls<i>`."""
    bits = [F.shiftleft(F.col(f"`{c}`").isNull().cast("long"), i % FLAGS)
            for i, c in enumerate(frame.columns)]
    words = [sum(bits[i + 1:i + FLAGS], bits[i]) for i in range(0, len(bits), FLAGS)]
    return frame.select(*keep, *[w.alias(f"_nulls{i}") for i, w in enumerate(words)])


def columns_profile(extract: Extract, tables: Sequence[str] = MAIN_TABLES) -> DataFrame:
    """One row per column of each table reduced to one row per id: ordinal, type, rows, NULLs and
    percent missing.

    Values are replaced by NULL flags first, so the reduction exchanges no text.
    """
    frames = []
    for t in tables:
        stored = extract.raw(t, extract.stored_columns(t))
        key, fields = key_column(t), stored.schema.fields
        if t == "tasks_task":
            flags = latest_by_key(null_flags(stored, [key, "updated_date"]), key, "updated_date")
        else:
            flags = dedupe_copies(null_flags(stored, [key]), [key])
        counts = flags.agg(F.count(F.lit(1)).alias("_rows"), *[
            F.sum(F.shiftright(f"_nulls{i // FLAGS}", i % FLAGS).bitwiseAND(1)).alias(f"_n{i}")
            for i in range(len(fields))])
        per_column = F.explode(F.array(*[
            F.struct(F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("ordinal"),
                     F.lit(f.dataType.simpleString()).alias("data_type"),
                     F.coalesce(f"_n{i}", F.lit(0)).alias("null_count"))
            for i, f in enumerate(fields)]))
        frames.append(
            counts.select(F.col("_rows").alias("total_rows"), per_column.alias("c"))
            .select(F.lit(t).alias("table_name"), "c.column_name",
                    F.col("c.ordinal").cast("int").alias("ordinal"), "c.data_type",
                    F.col("total_rows").cast("long").alias("total_rows"),
                    F.col("c.null_count").cast("long").alias("null_count"))
            .withColumn("pct_missing", F.coalesce(
                ratio_half_up(F.col("null_count"), F.col("total_rows")), F.lit(0.0))))
    return _stack(frames)


def sparse_columns(profile: DataFrame, pct: float = 80.0) -> DataFrame:
    """Columns whose share of missing values is at least `pct` percent."""
    return (profile.filter(F.col("pct_missing") >= F.lit(float(pct)))
            .select("table_name", "column_name", "null_count", "total_rows", "pct_missing"))


def date_range(extract: Extract, tables: Sequence[str] = MAIN_TABLES) -> DataFrame:
    """Earliest and latest `created_date` of each raw table that has the column."""
    frames = []
    for t in tables:
        stored = extract.stored_columns(t)
        if "created_date" not in stored:
            continue
        frames.append(extract.raw(t, ["created_date"]).agg(
            F.lit(t).alias("table_name"),
            F.min("created_date").alias("min_created"),
            F.max("created_date").alias("max_created")))
    return _stack(frames)


def approx_key_counts(extract: Extract, tables: Sequence[str] = ALL_TABLES,
                      lg_entries: int = 14) -> DataFrame:
    """Per raw table: exact row count and an estimate of distinct keys, in one pass.

    A theta sketch of up to 2^`lg_entries` hashes merges across partitions; it counts exactly
    until it is full and is about 1% off beyond that.
    """
    return _stack([
        extract.raw(t, [key_column(t)]).agg(
            F.lit(t).alias("table_name"),
            F.count(F.lit(1)).alias("raw_rows"),
            F.theta_sketch_estimate(F.theta_sketch_agg(key_column(t), lg_entries))
            .cast("long").alias("approx_distinct_ids"))
        for t in tables])
