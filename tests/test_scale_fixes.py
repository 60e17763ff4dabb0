"""Results that must not depend on table layout, sampling or failed reads."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from taskpulse.jobs import streams
from taskpulse.jobs.snapshot import VersionedTable
from taskpulse.operators.metrics import average_precision, roc_auc
from taskpulse.operators.ordered import exact_quantiles
from taskpulse.plans.profile import approx_key_counts
from taskpulse.sources.extract import JdbcExtract


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_ranking_metrics_with_many_distinct_scores(spark, reuse):
    n = 50_000
    scored = spark.range(n).select(
        ((F.col("id") * 48271) % 2147483647 / 2147483647).alias("score"),
        (F.pmod(F.xxhash64("id"), F.lit(10)) < 3 + 4 * ((F.col("id") * 48271) % 2147483647 / 2147483647))
        .cast("int").alias("label"))
    rows = scored.toPandas().sort_values("score")
    label = rows["label"].to_numpy()
    rank = np.arange(1, n + 1)
    pos, neg = label.sum(), n - label.sum()
    auc = (rank[label == 1].sum() - pos * (pos + 1) / 2) / (pos * neg)
    down = label[::-1]
    ap = (np.cumsum(down) / rank)[down == 1].mean()
    old = spark.conf.get("spark.sql.exchange.reuse")
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        assert roc_auc(scored).first()["roc_auc"] == pytest.approx(auc, abs=1e-12)
        assert average_precision(scored).first()["average_precision"] == pytest.approx(ap, abs=1e-9)
        found = exact_quantiles(scored, "score", [0.25, 0.5, 0.75]).first()
        assert list(found) == pytest.approx(list(np.quantile(rows["score"], [0.25, 0.5, 0.75])))
    finally:
        spark.conf.set("spark.sql.exchange.reuse", old)


@pytest.mark.parametrize("table, job", [("tasks_task_history", streams.history_revision_stream),
                                        ("tasks_task", streams.task_state_stream)])
def test_streams_read_files_and_folders_alike(spark, data_root, scratch, table, job):
    source = f"{data_root}/sf0.001"
    spark.read.parquet(f"{source}/{table}.parquet").repartition(3).write.parquet(f"{scratch}/{table}.parquet")
    one, many = job(spark, source), job(spark, scratch)
    assert one.count() > 0
    assert one.exceptAll(many).isEmpty() and many.exceptAll(one).isEmpty()


def test_streams_fail_without_their_table(spark, scratch):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        streams.history_revision_stream(spark, scratch)


def test_unreadable_log_is_no_empty_table(spark, scratch):
    table = VersionedTable(spark, scratch)
    assert table.current_version() == 0
    with open(f"{scratch}/_log", "w", encoding="utf-8") as file:
        file.write("not a Parquet file, made up for this test")
    with pytest.raises(Exception):
        table.current_version()


def test_key_estimates_use_one_method_at_every_size(spark):
    class Source:
        def raw(self, table, columns):
            return spark.range({"few": 99, "some": 9_900, "many": 60_000}[table]).toDF(*columns).withColumn(
                columns[0], F.col(columns[0])).union(spark.range(5).toDF(*columns))

    from taskpulse.plans import profile
    original, profile.key_column = profile.key_column, lambda table: "id"
    try:
        found = {r[0]: r[2] for r in approx_key_counts(Source(), ["few", "some", "many"]).collect()}
    finally:
        profile.key_column = original
    assert found["few"] == 99
    assert abs(found["some"] - 9_900) <= 99 and abs(found["many"] - 60_000) <= 3_000


def test_jdbc_reads_split_by_columns_outside_the_selection():
    asked = []

    class Frame:
        def select(self, *columns):
            asked.append(columns)
            return self

    class Reader:
        def jdbc(self, url, table, **options):
            asked.append(table)
            return Frame()

    extract = object.__new__(JdbcExtract)
    extract.__dict__.update(spark=type("Session", (), {"read": Reader()})(), url="jdbc:none", properties={},
                            predicates={"tasks_task": ["id < 5", "id >= 5"]}, partition_columns={})
    extract.raw("tasks_task", ["status"])
    assert asked == ["tasks_task", ("status",)]
