"""Session settings the job is tuned for."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the plans rely on: adaptive execution (coalesces small shuffle
# partitions, splits skewed join partitions at runtime), runtime bloom filters
# on the large side of selective joins, UTC dates.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Applies the runtime settings above to an existing session."""
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)
    return spark


def local_session(cores: int = 8, app: str = "duewatch", **conf: str) -> SparkSession:
    """A local session for development and tests (no web UI)."""
    b = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(cores))
    )
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        b = b.config(k, v)
    return b.getOrCreate()
