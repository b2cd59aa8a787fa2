"""Session settings the analyses are designed for."""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    # Dates carry no zone; keep every conversion in UTC.
    "spark.sql.session.timeZone": "UTC",
    # Re-plan at runtime: coalesce small shuffle partitions, split skewed join
    # partitions (a guest-checkout account can own a large share of orders),
    # and turn joins whose shuffled side proves small into broadcasts.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Exact arithmetic: overflow and division by zero raise instead of wrapping.
    "spark.sql.ansi.enabled": "true",
    # Remove reliable-checkpoint files (shared order summaries) once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def configure(builder: SparkSession.Builder) -> SparkSession.Builder:
    """Apply :data:`RECOMMENDED_CONF` to a session builder."""
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``).

    Jobs that cut lineage or keep streaming progress write below it.  It must
    be set by the cluster (or by a test); nothing falls back to a local folder.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return root.rstrip("/")
