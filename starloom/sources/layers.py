"""Storage layers (staging, warehouse, raw lake) with atomic, versioned publishing.

A refresh never overwrites the folder a live reader is using. Each write goes
to a new version folder; only after the write job has committed is a row
appended to the layer's manifest naming that version. Readers resolve a table
through the latest manifest row, so they see either the old or the new table
and never a partial one. The manifest is itself an append-only table.

A version may share folders with earlier ones: appended rows are a folder of
their own, and an upsert writes only the buckets of keys that its changes touch.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.sources.local import rows_frame

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("version", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("schema_json", T.StringType()),
        T.StructField("published_at", T.TimestampNTZType()),
        T.StructField("tag", T.StringType()),
        T.StructField("parts", T.ArrayType(T.StringType())),
    ]
)

#: Buckets of an upserted table; each is one folder and is rewritten as a whole.
BUCKETS = 64


def _bucket_of(folder: str) -> int | None:
    """The bucket that a folder holds; None if it holds rows of any bucket."""
    _, found, bucket = folder.rpartition("/_bucket=")
    return int(bucket) if found else None


class Layer:
    """A named folder of published tables, e.g. staging or warehouse."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt
        self._written: set[str] = set()  # version folders that this object made

    @property
    def manifest_path(self) -> str:
        return f"{self.root}/_manifest"

    def _manifest(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(MANIFEST_SCHEMA).json(self.manifest_path)
        except Exception as exc:  # no manifest yet
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return None
            raise

    def current(self) -> dict[str, dict]:
        """Latest published version per table (a small metadata lookup)."""
        m = self._manifest()
        if m is None:
            return {}
        latest = m.groupBy("table_name").agg(
            F.max_by(F.struct("version", "path", "schema_json", "tag", "parts"), F.struct("published_at", "version")).alias("v")
        )
        return {r["table_name"]: {"table_name": r["table_name"], **r["v"].asDict()} for r in latest.collect()}

    def write_version(
        self, name: str, df: DataFrame, partition_by: list[str] | None = None, version: str | None = None
    ) -> dict:
        """Write ``df`` as a new, unpublished version of ``name``.

        ``version`` names the version (a unique suffix is always added, so a
        crashed attempt never collides with a later one).
        """
        stamp = dt.datetime.now().strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]
        version = f"{version}~{stamp}" if version else stamp
        path = f"{self.root}/{name}/v={version}"
        writer = df.write.mode("errorifexists").format(self.fmt)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        self._written.add(path)
        writer.save(path)
        return {"table_name": name, "version": version, "path": path, "schema_json": df.schema.json()}

    def derived_version(self, base: dict, name: str, sub_path: str, schema: T.StructType, empty: bool) -> dict:
        """A version of ``name`` that is one partition folder of an already written version."""
        return {
            "table_name": name,
            "version": base["version"],
            "path": "" if empty else f"{base['path']}/{sub_path}",
            "schema_json": schema.json(),
        }

    def publish(self, versions: list[dict], tag: str | None = None) -> None:
        """Make written versions current, all in one manifest append."""
        now = dt.datetime.now()
        rows = [(v["table_name"], v["version"], v["path"], v["schema_json"], now, tag, v.get("parts")) for v in versions]
        rows_frame(self.spark, rows, MANIFEST_SCHEMA).coalesce(1).write.mode("append").json(self.manifest_path)

    def replace(self, name: str, df: DataFrame, tag: str | None = None) -> dict:
        """Write and publish one table."""
        v = self.write_version(name, df)
        self.publish([v], tag)
        return v

    def read(self, name: str) -> DataFrame:
        cur = self.current()
        if name not in cur:
            raise KeyError(f"table {name!r} has not been published in {self.root}")
        return self.read_version(cur[name])

    def read_version(self, v: dict) -> DataFrame:
        """Read a written version (published or not) with its recorded schema."""
        return self._load(self.folders(v), T.StructType.fromJson(json.loads(v["schema_json"])))

    def _load(self, folders: list[str], schema: T.StructType) -> DataFrame:
        if not folders:
            return rows_frame(self.spark, [], schema)
        return self.spark.read.schema(schema).format(self.fmt).load(folders)

    @staticmethod
    def folders(v: dict) -> list[str]:
        """The folders that make up a version."""
        return v.get("parts") or ([v["path"]] if v["path"] else [])

    def append_version(self, v: dict, df: DataFrame) -> dict:
        """A version of the same table with the rows of ``df`` added; only these are written."""
        new = self.write_version(v["table_name"], df)
        return {**new, "schema_json": v["schema_json"], "parts": self.folders(v) + [new["path"]]}

    def upsert_version(self, v: dict, changes: DataFrame, key: str, merge: Callable[[DataFrame, DataFrame], DataFrame]) -> dict:
        """A version of the same table with ``changes`` merged in; buckets that hold none of their keys keep their folders.

        ``merge(existing, changes)`` gets the rows of all touched buckets and returns what replaces them, with the
        table's columns. Rows that are not in buckets yet are laid out on this occasion. ``changes`` is read twice.
        """
        schema = T.StructType.fromJson(json.loads(v["schema_json"]))
        bucket = F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int")
        touched = {r[0] for r in changes.select(bucket).distinct().collect()}  # at most BUCKETS numbers
        kept = [f for f in self.folders(v) if _bucket_of(f) is not None and _bucket_of(f) not in touched]
        existing = self._load([f for f in self.folders(v) if f not in kept], schema)
        merged = merge(existing, changes).select(*schema.names).withColumn("_bucket", bucket)
        new = self.write_version(v["table_name"], merged.repartition("_bucket"), partition_by=["_bucket"])
        written = self.spark.read.schema(merged.schema).format(self.fmt).load(new["path"]).select("_bucket").distinct().collect()
        parts = kept + sorted(f"{new['path']}/_bucket={r[0]}" for r in written)
        return {**new, "path": "", "schema_json": v["schema_json"], "parts": parts or None}

    def drop_earlier_copies(self, names: list[str]) -> list[str]:
        """Delete the folders of earlier versions of these tables that this object has written.

        Folders that a current version of any table uses stay. Returns the unused folders that other runs wrote: they stay
        too, and whoever keeps the layer has to delete them.
        """
        def version_folder(path: str) -> str:
            head, _, tail = path.partition("/v=")
            return f"{head}/v={tail.split('/', 1)[0]}"

        rows = self._manifest().where(F.col("table_name").isin(names)).select("path", "parts").collect()  # one row a version
        used = {version_folder(f) for v in self.current().values() for f in self.folders(v)}
        unused = {version_folder(f) for r in rows for f in self.folders(r.asDict())} - used
        left = []
        for folder in sorted(unused):
            path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
            files = path.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf())
            if folder in self._written:
                files.delete(path, True)
            elif files.exists(path):
                left.append(folder)
        return left

    def committed_versions(self, prefix: str) -> dict[str, str]:
        """Committed versions whose name starts with ``prefix``: ``{table@version-name: path}``.

        Candidate version folders are found from their visible data files; a
        folder counts as committed only when its write job left ``_SUCCESS``
        (read by explicit path, since listings skip such files). Versions of
        crashed attempts are ignored.
        """
        try:
            files = (self.spark.read.format("binaryFile").option("recursiveFileLookup", "true")
                     .load(f"{self.root}/*/*/v={prefix}*").select("path").collect())
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return {}
            raise
        folders = {r["path"].split("/v=", 1)[0] + "/v=" + r["path"].split("/v=", 1)[1].split("/", 1)[0] for r in files}
        out = {}
        for folder in sorted(folders):
            try:
                self.spark.read.text(f"{folder}/_SUCCESS").count()
            except Exception:
                continue
            table = "/".join(folder.split("/")[-3:-1])
            version = folder.rsplit("/v=", 1)[1].split("~", 1)[0]
            out[f"{table}@{version}"] = folder
        return out

    def tables(self) -> list[str]:
        return sorted(self.current())
