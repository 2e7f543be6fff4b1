"""Session helpers for running the jobs outside a managed cluster.

On a cluster the platform provides the session; jobs only read settings from
it. For local runs and tests, :func:`local_session` builds one with adaptive
query execution on (runtime coalescing of shuffle partitions, skew-join
splitting and broadcast conversion from measured sizes) and the UI off.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def local_session(
    cores: int = 8,
    app_name: str = "crustflow",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """A local SparkSession tuned for small and medium inputs."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
    )
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    ``spark.checkpoint.dir`` is used as configured, so every session of a
    cluster resolves the same folder and streams resume across sessions. A
    folder set on the SparkContext is used next. When neither exists, it is a fixed
    folder under the catalog warehouse, on the same shared storage as the
    tables, so that later sessions find it again.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return f"{warehouse}/_checkpoints"
