"""Session helpers: building a session, the shared work folder and the evaluation date."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on.  AQE re-plans joins from runtime sizes (broadcasting a side
# only when its measured size is under the threshold) and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "taskpulse", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the recommended settings; `conf` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by `spark.checkpoint.dir`.

    Jobs write their tables and models below it, so executors on every host can read
    them back and a lost executor never loses a materialised result.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if path:
            spark.sparkContext.setCheckpointDir(path)
            path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a folder all executors can reach")
    return path.rstrip("/")


def output_path(spark: SparkSession, name: str, unique: bool = True) -> str:
    """A path for table `name` under the shared folder; unique per call by default."""
    suffix = f"-{uuid.uuid4().hex[:12]}" if unique else ""
    return f"{shared_dir(spark)}/taskpulse/{name}{suffix}"


def today_utc() -> dt.date:
    """The current calendar date in UTC, the default evaluation date."""
    return dt.datetime.now(dt.timezone.utc).date()


def resolve_as_of(as_of: dt.date | str | None) -> dt.date:
    """Normalise an evaluation date given as a date, an ISO string or None (today, UTC)."""
    if as_of is None:
        return today_utc()
    if isinstance(as_of, dt.datetime):
        return as_of.date()
    if isinstance(as_of, dt.date):
        return as_of
    return dt.date.fromisoformat(str(as_of))


__all__ = ["RECOMMENDED_CONF", "build_session", "shared_dir", "output_path", "today_utc",
           "resolve_as_of"]
