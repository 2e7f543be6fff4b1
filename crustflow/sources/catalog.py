"""Writers for catalog tables.

Jobs that persist results write Parquet tables into one catalog namespace
(``pizza_runner`` unless the caller names another). A table is always
replaced as a whole, never appended to, so rerunning a job, or running it
again after it stopped midway, leaves exactly one copy of each table.

Tables live at ``<namespace location>/<table>``. The namespace location comes
from the catalog, which on a cluster points at shared storage. Writing through
an explicit path lets a new session replace a table that an earlier session
wrote, even when the session catalog does not remember it.
"""

from __future__ import annotations

import functools
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_NAMESPACE = "pizza_runner"


def quote(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def qualified(namespace: str, name: str) -> str:
    return f"{quote(namespace)}.{quote(name)}"


def ensure_namespace(spark: SparkSession, namespace: str = DEFAULT_NAMESPACE) -> str:
    """Create the namespace if absent and return its storage location."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(namespace)}")
    return spark.catalog.getDatabase(namespace).locationUri.rstrip("/")


def table_location(spark: SparkSession, name: str, namespace: str = DEFAULT_NAMESPACE) -> str:
    return f"{ensure_namespace(spark, namespace)}/{name}"


def replace_table(
    df: DataFrame,
    name: str,
    namespace: str = DEFAULT_NAMESPACE,
    partition_by: list[str] | None = None,
) -> DataFrame:
    """Write ``df`` as table ``namespace.name``, replacing any earlier contents.

    Returns the written table, read back from storage, so later steps start
    from the stored files rather than recomputing the plan.
    """
    spark = df.sparkSession
    location = table_location(spark, name, namespace)
    writer = df.write.mode("overwrite").format("parquet").option("path", location)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(qualified(namespace, name))
    return spark.table(qualified(namespace, name))


def replace_tables(
    frames: dict[str, Callable[[], DataFrame]],
    namespace: str = DEFAULT_NAMESPACE,
    parallelism: int = 8,
) -> dict[str, DataFrame]:
    """Write several independent tables at once, each replaced whole.

    Each table is its own Spark job, submitted from its own driver thread, so
    small writes overlap instead of queueing behind each other. Returns the
    written tables by name, in the order given.
    """
    if not frames:
        return {}

    def write(item: tuple[str, Callable[[], DataFrame]]) -> tuple[str, DataFrame]:
        name, build = item
        return name, replace_table(build(), name, namespace)

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        written = dict(pool.map(write, frames.items()))
    return {name: written[name] for name in frames}


def row_count_frame(tables: dict[str, DataFrame], label: str = "table_name") -> DataFrame:
    """One row per named DataFrame with its row count, computed lazily on the cluster."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias(label), F.col("row_count")
        )
        for name, df in tables.items()
    ]
    return functools.reduce(DataFrame.unionByName, parts)


def table_exists(spark: SparkSession, name: str, namespace: str = DEFAULT_NAMESPACE) -> bool:
    return spark.catalog.tableExists(f"{namespace}.{name}")


def publish_new_version(df: DataFrame, name: str, namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Write ``df`` to a fresh folder and point table ``namespace.name`` at it.

    Unlike :func:`replace_table`, the new contents may be computed from the
    table itself: the old files stay untouched until the table is switched
    to the new folder, so readers see either the old or the new version.
    """
    spark = df.sparkSession
    version = uuid.uuid4().hex
    location = f"{table_location(spark, name, namespace)}__v{version}"
    df.write.mode("errorifexists").parquet(location)
    fq = qualified(namespace, name)
    if table_exists(spark, name, namespace):
        spark.sql(f"ALTER TABLE {fq} SET LOCATION '{location}'")
        spark.catalog.refreshTable(fq)
    else:
        spark.sql(f"CREATE TABLE {fq} USING parquet LOCATION '{location}'")
    return spark.table(fq)


def append_rows(df: DataFrame, name: str, namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Append rows to an existing table, matching columns by name and casting to the table's types.

    Numbers and times given as text are converted. All values are checked
    before anything is written: one that cannot be converted raises
    ``ValueError`` and leaves the table as it was. Table columns missing from
    ``df`` are filled with NULL.
    """
    spark = df.sparkSession
    fq = qualified(namespace, name)
    target = spark.table(fq).schema
    have = set(df.columns)
    converted = [f for f in target.fields if f.name in have and df.schema[f.name].dataType != f.dataType]
    if converted:
        lost = {f.name: F.col(f.name).isNotNull() & F.col(f.name).try_cast(f.dataType).isNull() for f in converted}
        counts = df.agg(*[F.count_if(bad).alias(c) for c, bad in lost.items()]).first().asDict()
        problems = [f"{n} values of {c}" for c, n in counts.items() if n]
        if problems:
            raise ValueError(f"cannot append to {fq}: unreadable are " + ", ".join(problems))
    aligned = df.select(
        *[
            (F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in target.fields
        ]
    )
    aligned.write.insertInto(fq)
    return spark.table(fq)
