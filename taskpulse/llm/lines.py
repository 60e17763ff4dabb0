"""Removal of lines that many documents repeat, with DataFrame functions only.

Documents are handled in batches, those with the largest ids first. Sorted runs of line hashes
hold what earlier batches have kept. Each batch is merge-joined with the runs: lines found there
go, new ones stay in the batch's last document that has them, and their hashes become a run of
their own. Whenever a level has `FAN_OUT` runs they are merged into one of the next level, so
a batch meets few runs and each hash is rewritten once a level.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taskpulse.llm.text import documents, stored

BATCHES = 4
FAN_OUT = 2


def line_key(line: Column) -> Column:
    """What counts as the same line: ASCII white space at both ends and the case of A-Z don't
    matter."""
    return F.translate(F.btrim(line, F.lit(" \t\n\x0b\f\r")), string.ascii_uppercase, string.ascii_lowercase)


class LineRuns:
    """Hashes of the lines kept so far, in levels of sorted runs."""

    def __init__(self) -> None:
        self.levels: list[list[DataFrame]] = []

    def known(self, lines: DataFrame) -> DataFrame:
        """`lines` with a column `seen`: whether a run holds the line's hash."""
        runs = [run for level in self.levels for run in level]
        for run in runs:
            lines = lines.join(run.withColumn("found", F.lit(True)), "line", "left").withColumn(
                "seen", F.col("seen") | F.col("found").isNotNull()).drop("found")
        return lines

    def add(self, lines: DataFrame) -> None:
        """Add the hashes of a batch that no run holds yet, and merge levels that are full."""
        run, level = lines.select("line").distinct(), 0
        while True:
            run = stored(run.repartitionByRange("line").sortWithinPartitions("line"), f"lines-{level}")
            if len(self.levels) == level:
                self.levels.append([])
            self.levels[level].append(run)
            if len(self.levels[level]) < FAN_OUT:
                return
            run = self.levels[level][0]
            for other in self.levels[level][1:]:
                run = run.union(other)
            self.levels[level] = []
            level += 1


def repeated_lines(docs: DataFrame, min_chars: int, min_docs: int) -> DataFrame:
    """Positions of the lines to drop: (doc_id, text_id, dropped array of positions from 0)."""
    lines = docs.select("doc_id", "text_id", F.posexplode(F.split("text", "\n", -1)).alias("at", "line")) \
        .withColumn("line", line_key(F.col("line"))).where(F.char_length("line") >= min_chars) \
        .withColumn("line", F.xxhash64("line"))
    lines = stored(lines, "lines")
    often = lines.select("line", "doc_id").distinct().groupBy("line").count().where(F.col("count") >= min_docs)
    lines = stored(lines.join(often.select("line"), "line", "left_semi"), "lines")
    bounds = lines.select(F.percentile_approx(
        "doc_id", [i / BATCHES for i in range(1, BATCHES)], 1000)).first()[0] or []
    runs, dropped = LineRuns(), []
    edges = [None, *sorted(set(bounds), reverse=True), None]
    for above, below in zip(edges, edges[1:]):
        batch = lines
        if above is not None:
            batch = batch.where(F.col("doc_id") <= above)
        if below is not None:
            batch = batch.where(F.col("doc_id") > below)
        last = batch.groupBy("line").agg(F.max("doc_id").alias("keeper")).withColumn("seen", F.lit(False))
        last = stored(runs.known(last), "met")
        dropped.append(batch.join(last, "line").where(F.col("seen") | (F.col("doc_id") < F.col("keeper"))))
        runs.add(last.where(~F.col("seen")))
    out = dropped[0]
    for more in dropped[1:]:
        out = out.union(more)
    return out.groupBy("doc_id", "text_id").agg(F.collect_list("at").alias("dropped"))


def drop_repeated_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """Drop lines that at least `min_docs` documents hold, but for the one with the largest id.

    Lines shorter than `min_chars` code points (without white space at the ends) always stay.
    Returns a row for each row of `docs`: `row` (its columns, unchanged), `kept` (the other
    lines, joined), `n_lines` and `n_dropped`. A null or empty text is one empty line. Rows
    that repeat a doc_id count as one document; a null doc_id counts as the smallest.
    """
    rows = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"),
        F.coalesce("doc_id", F.lit(-(1 << 63))).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")) \
        .withColumn("text_id", F.xxhash64("text"))
    dropped = repeated_lines(rows.select("doc_id", "text_id", "text"), min_chars, min_docs)
    lines = F.split("text", "\n", -1)
    rest = F.transform(F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("dropped")),
                       lambda at: F.get(lines, at))
    return rows.drop("text").withColumn("text", F.coalesce("row.text", F.lit(""))).join(
        dropped, ["doc_id", "text_id"], "left").select(
        "row", F.when(F.col("dropped").isNull(), F.col("text")).otherwise(F.array_join(rest, "\n")).alias("kept"),
        F.size(lines).cast("long").alias("n_lines"),
        F.coalesce(F.size(F.array_distinct("dropped")), F.lit(0)).cast("long").alias("n_dropped"))


def line_report(spark: SparkSession, source: str) -> DataFrame:
    """Lines dropped from each of `documents`, with the SHA-256 of what stays."""
    return drop_repeated_lines(documents(spark, source)).select(
        "row.doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
