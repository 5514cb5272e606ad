"""Append-only audit log of extract, transform and load steps.

Audit rows are tiny metadata records made on the driver, buffered during a
phase and appended in one write, so a run costs a handful of writes rather
than one per step. The log is never rewritten.
"""

from __future__ import annotations

import datetime as dt
import threading
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from starloom.sources.local import rows_frame

AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("step", T.StringType()),
        T.StructField("process", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("error_msg", T.StringType()),
        T.StructField("etl_date", T.TimestampNTZType()),
        T.StructField("create_at", T.TimestampNTZType()),
    ]
)


class AuditLog:
    """Buffered writer of audit rows to a Parquet table at ``path`` (append only)."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._pending: list[tuple] = []
        self._lock = threading.Lock()

    def record(self, step, process, status, source, table_name, error_msg=None, started=None):
        now = dt.datetime.now()
        with self._lock:
            self._pending.append(
                (str(uuid.uuid4()), step, process, status, source, table_name, error_msg, started or now, now)
            )

    @contextmanager
    def step(self, step, process, source, table_name):
        """Audit a block: a success row when it finishes, a failed row with the error when it raises."""
        started = dt.datetime.now()
        try:
            yield
        except Exception as exc:
            self.record(step, process, "failed", source, table_name, f"{type(exc).__name__}: {exc}", started)
            self.flush()
            raise
        self.record(step, process, "success", source, table_name, None, started)

    def flush(self) -> None:
        with self._lock:
            if not self._pending:
                return
            rows, self._pending = self._pending, []
        rows_frame(self.spark, rows, AUDIT_SCHEMA).coalesce(1).write.mode("append").parquet(self.path)

    def read(self) -> DataFrame:
        self.flush()
        return self.spark.read.schema(AUDIT_SCHEMA).parquet(self.path)
