"""Stream sources and exactly-once micro-batch sinks."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from starloom.session import checkpoint_root
from starloom.sources.layers import Layer
from starloom.sources.local import rows_frame
from starloom.sources.readers import _csv_options
from starloom.sources.tables import SOURCES


def table_stream(spark: SparkSession, folder: str, name: str, fmt: str = "parquet",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream source ``name`` arriving in ``folder`` as ``<name>*.<fmt>``, files or folders of files, declared schema."""
    reader = spark.readStream.schema(SOURCES[name].schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if fmt == "csv":
        reader = reader.options(**_csv_options(False))
    return reader.format(fmt).load(f"{folder.rstrip('/')}/{name}*.{fmt}")


def csv_export_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream CSV export files arriving in ``folder`` with the declared all-text schema, values kept exactly."""
    reader = spark.readStream.schema(SOURCES[name].schema).options(**_csv_options(False))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.csv(folder)


def start_with_state_on_disk(writer: DataStreamWriter, spark: SparkSession) -> StreamingQuery:
    """Start a query whose state may outgrow the executors' memory: RocksDB keeps it on their disks.

    A query keeps the settings it was started with, and a restart those of its checkpoint.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key)
    spark.conf.set(key, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        return writer.start()
    finally:
        spark.conf.set(key, before)


def run_available(query: StreamingQuery) -> None:
    """Wait for a query started with ``trigger(availableNow=True)``; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


class BatchParts:
    """Append-only tables written once per micro-batch, safe against replays.

    A micro-batch writes each part to ``<root>/<part>/batch=<batch>-<attempt>``,
    so a part reads as one partitioned table. A replayed batch whose part
    already committed (``_SUCCESS``) is skipped, and a crashed attempt leaves
    only hidden temporary files, which readers ignore.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def committed(self, part: str, batch_id: int) -> bool:
        try:
            return self.spark.read.format("binaryFile").load(
                f"{self.root}/{part}/batch={batch_id}-*/_SUCCESS").limit(1).count() > 0
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return False
            raise

    def write(self, part: str, batch_id: int, df: DataFrame, partition_by: list[str] | None = None) -> None:
        if self.committed(part, batch_id):
            return
        w = df.write.mode("errorifexists").format("parquet")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.save(f"{self.root}/{part}/batch={batch_id}-{uuid.uuid4().hex[:8]}")

    def read(self, part: str, schema) -> DataFrame:
        """The part's rows from every committed batch, with ``schema``'s columns."""
        try:
            df = self.spark.read.parquet(f"{self.root}/{part}")
            return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        except Exception as exc:
            msg = str(exc)
            if "PATH_NOT_FOUND" in msg or "does not exist" in msg or "UNABLE_TO_INFER_SCHEMA" in msg:
                return rows_frame(self.spark, [], schema)
            raise


def upsert_published(layer: Layer, name: str, batch_id: int, changes: DataFrame, key: str,
                     merge: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
    """Merge a micro-batch's ``changes`` into table ``name`` unless this batch was already applied.

    ``merge(existing, changes)`` gets the table's rows in the buckets that the changes' keys fall into; only these are
    written anew.
    """
    cur = layer.current().get(name)
    if cur is not None and (cur.get("tag") or "").startswith("batch:") and int(cur["tag"].split(":")[1]) >= batch_id:
        return
    checkpoint_root(layer.spark)
    changes = changes.checkpoint()
    cur = cur or {"table_name": name, "path": "", "schema_json": changes.schema.json()}
    layer.publish([layer.upsert_version(cur, changes, key, merge)], tag=f"batch:{batch_id}")
