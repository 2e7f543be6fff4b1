"""Restart-safe sinks for ``foreachBatch`` streams.

Every micro-batch is written to its own ``batch_id=<n>`` folder with
overwrite semantics. Structured Streaming replays a batch whose commit was not
recorded with the same id and the same input, so a replay replaces the
folder instead of appending a second copy: the sink holds each input row once
however often the query is stopped and restarted.

Aggregating streams write the changed groups of each batch (update mode).
Reading the latest row per key across batches gives the current totals. Every
``SNAPSHOT_EVERY`` batches all totals are written instead of the changed ones,
so a read goes back to the last such batch and no further.
"""

from __future__ import annotations

import hashlib
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from crustflow.session import checkpoint_root
from crustflow.sources.catalog import table_location

BATCH_COLUMN = "batch_id"

#: Batches from one full set of totals to the next.
SNAPSHOT_EVERY = 50


def stream_id(job: str, *parts: str) -> str:
    """A stable name for one job over one source and sink, so unrelated streams never share state."""
    digest = hashlib.sha1("|".join(parts).encode("utf-8")).hexdigest()[:16]
    return f"{job}-{digest}"


def _sink_identity(spark: SparkSession, sink_root: str) -> str:
    """A random id stored with the sink when it is first used.

    If the sink is removed, the next run stores a new id and so starts a new
    checkpoint, instead of resuming a checkpoint whose output is gone.
    """
    marker = f"{sink_root}/_sink_id"
    try:
        return spark.read.text(marker).first()[0]
    except AnalysisException:
        new_id = uuid.uuid4().hex
        spark.createDataFrame([(new_id,)], "value string").coalesce(1).write.text(marker)
        return new_id


def stream_locations(spark: SparkSession, job: str, source: str, namespace: str) -> tuple[str, str]:
    """(checkpoint folder, sink root folder) for a job over a source.

    The sink lives under the namespace's storage; the checkpoint lives under
    the shared checkpoint folder and is keyed by the source and by the id
    stored with the sink, so a stream resumes exactly when both its input and
    its output are the same ones it ran with before.
    """
    sink_root = f"{table_location(spark, 'streams', namespace)}/{stream_id(job, source)}"
    sink_id = _sink_identity(spark, sink_root)
    checkpoint = f"{checkpoint_root(spark)}/crustflow-streams/{stream_id(job, source, sink_id)}"
    return checkpoint, sink_root


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Replace the folder of one micro-batch with its rows."""
    df.write.mode("overwrite").parquet(f"{path}/{BATCH_COLUMN}={batch_id}")


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows written by ``write_batch`` under ``path``, with their batch id."""
    full = T.StructType(list(schema.fields) + [T.StructField(BATCH_COLUMN, T.LongType())])
    return spark.read.schema(full).parquet(path)


def latest_per_key(changes: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """The row of the highest batch id for each key: the current state of an update-mode stream."""
    latest = F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("latest")
    return changes.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"latest.{v}").alias(v) for v in values])


def write_totals(changes: DataFrame, path: str, batch_id: int, keys: list[str]) -> None:
    """Write a batch's changed groups, or all current ones if it is the turn of a snapshot.

    A snapshot reads earlier batches only, so a replay writes the same again.
    """
    if batch_id and batch_id % SNAPSHOT_EVERY == 0:
        before = _since_snapshot(read_batches(changes.sparkSession, path, changes.schema), batch_id - 1)
        known = before.filter(F.col(BATCH_COLUMN) < batch_id)
        now = changes.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
        values = [c for c in changes.columns if c not in keys]
        changes = latest_per_key(known.unionByName(now), keys, values).select(*changes.columns)
    write_batch(changes, path, batch_id)


def read_totals(spark: SparkSession, path: str, schema: T.StructType, keys: list[str]) -> DataFrame:
    """The current totals of a stream written by ``write_totals``."""
    batches = read_batches(spark, path, schema)
    # the newest batch is known from the names of the folders; no file is opened for it
    written = [int(n) for f in batches.inputFiles() for n in re.findall(rf"/{BATCH_COLUMN}=(\d+)/", f)]
    recent = _since_snapshot(batches, max(written, default=0))
    return latest_per_key(recent, keys, [c for c in schema.names if c not in keys]).select(*schema.names)


def _since_snapshot(batches: DataFrame, newest: int) -> DataFrame:
    """Batches from the last snapshot up to ``newest`` on; the others are pruned by folder."""
    return batches.filter(F.col(BATCH_COLUMN) >= newest - newest % SNAPSHOT_EVERY)
