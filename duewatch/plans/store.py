"""Stage tables: write, replace, reuse after a restart, and register.

Every stage is a Parquet table under ``root/<stage>``. A small manifest table
(``root/_manifest/stage=<stage>``) records, per stage, the run that wrote it
and whether it is complete:

1. the entry is set to ``building``;
2. the stage is written with ``mode("overwrite")`` (Spark's committer makes
   the files visible only at job commit);
3. the table is registered in the catalog with its column statistics;
4. the entry is set to ``done``.

A run stopped anywhere leaves no stage marked ``done`` that is half written or
not registered. A new run rebuilds every stage. Only a run that is told to
resume takes over the finished stages of a run that was stopped, and only if
inputs, parameters and code are the same.

Downstream stages always read the written table back, which cuts the lineage
at each stage: a lost executor recomputes from the last written stage, not
from the raw inputs.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Manifest entry of the run as a whole.
RUN = "_run"
MANIFEST_SCHEMA = "stage string, fingerprint string, state string, schema_json string"


def stable_hash(text: str, n: int = 16) -> str:
    return hashlib.sha256(text.encode("utf-8")).hexdigest()[:n]


def shared_work_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    ``spark.checkpoint.dir`` (or a checkpoint folder already set on the
    context) is used as is. Only when neither is set does the session get one,
    under the SQL warehouse folder. On a cluster that folder must be shared
    storage: executors can't see one on the driver's machine.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return str(current).rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    local = spark.sparkContext.master.startswith("local") and not spark.sparkContext.master.startswith("local-cluster")
    if not local and (warehouse.startswith("file:") or "://" not in warehouse):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    path = f"{warehouse}/_checkpoints"
    spark.sparkContext.setCheckpointDir(path)
    return str(spark.sparkContext.getCheckpointDir() or path).rstrip("/")


def written(df: DataFrame) -> DataFrame:
    """The rows of ``df``, written once as a table in the shared folder and read back.

    Like a checkpoint this ends the lineage. Spark also knows the table's size
    then, so it can broadcast a small one and read few files with few tasks."""
    path = f"{shared_work_dir(df.sparkSession)}/duewatch/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread(df: DataFrame, partition_by: tuple[str, ...]) -> DataFrame:
    """Brings the rows of each partition value together before a write;
    adaptive execution sizes the files and splits large values over many."""
    return df.hint("rebalance", *partition_by)


@dataclass
class StageStore:
    """Stage tables of one data set under ``root``."""

    spark: SparkSession
    root: str
    database: str | None = None
    collect_stats: bool = True
    _manifest: dict | None = field(default=None, repr=False)

    def path(self, stage: str) -> str:
        return f"{self.root.rstrip('/')}/{stage}"

    def _manifest_path(self, stage: str | None = None) -> str:
        base = f"{self.root.rstrip('/')}/_manifest"
        return base if stage is None else f"{base}/stage={stage}"

    def manifest(self) -> dict[str, tuple[str, str, str]]:
        """``stage -> (fingerprint, state, schema_json)`` as last recorded."""
        if self._manifest is None:
            try:
                rows = (
                    self.spark.read.schema(MANIFEST_SCHEMA)
                    .parquet(self._manifest_path())
                    .collect()
                )
            except Exception as exc:  # no manifest yet: nothing was written
                if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                    raise
                rows = []
            self._manifest = {r.stage: (r.fingerprint, r.state, r.schema_json) for r in rows}
        return self._manifest

    def begin(self, stage: str, fingerprint: str, schema_json: str) -> None:
        """Marks ``stage`` as being written; until ``finish`` it is never reused."""
        self._record(stage, fingerprint, "building", schema_json)

    def finish(self, stage: str, fingerprint: str, schema_json: str) -> None:
        """Marks ``stage`` as completely written by the run ``fingerprint``."""
        self._record(stage, fingerprint, "done", schema_json)

    def _record(self, stage: str, fingerprint: str, state: str, schema_json: str) -> None:
        row = self.spark.createDataFrame(
            [(fingerprint, state, schema_json)], "fingerprint string, state string, schema_json string"
        )
        row.coalesce(1).write.mode("overwrite").parquet(self._manifest_path(stage))
        self.manifest()[stage] = (fingerprint, state, schema_json)

    def is_done(self, stage: str, fingerprint: str) -> bool:
        entry = self.manifest().get(stage)
        return entry is not None and entry[0] == fingerprint and entry[1] == "done"

    def is_written(self, stage: str) -> bool:
        """Whether a complete table, or run, is there, whoever wrote it."""
        return self.manifest().get(stage, ("", "building", ""))[1] != "building"

    def left_unfinished(self) -> list[str]:
        """Stages a stopped run left half written."""
        return sorted(s for s, (_, state, _) in self.manifest().items() if state == "building" and s != RUN)

    def read(self, stage: str) -> DataFrame:
        schema = StructType.fromJson(json.loads(self.manifest()[stage][2]))
        df = self.spark.read.schema(schema).parquet(self.path(stage))
        return df.select(schema.fieldNames())

    def write(
        self,
        stage: str,
        df: DataFrame,
        fingerprint: str,
        partition_by: tuple[str, ...] = (),
    ) -> DataFrame:
        """Writes ``df`` as the whole stage table, replacing any earlier one."""
        schema_json = df.schema.json()
        self.begin(stage, fingerprint, schema_json)
        if partition_by:
            df = spread(df, partition_by)
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(stage))
        self.register(stage, partition_by)
        self.finish(stage, fingerprint, schema_json)
        return self.read(stage)

    def replace_partitions(self, stage: str, df: DataFrame, partition_by: tuple[str, ...], values: list[tuple]) -> DataFrame:
        """Replaces the partitions of the given values by the rows of ``df``,
        which belong to these; values without rows end up empty, and all other
        partitions stay as they are. The table keeps the run that wrote it."""
        fingerprint, _, schema_json = self.manifest()[stage]
        self.begin(stage, f"{fingerprint}+", schema_json)  # stopped here, it is no longer that run's table
        df = df.checkpoint()
        spread(df, partition_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            *partition_by
        ).parquet(self.path(stage))
        filled = {tuple(row) for row in df.select(*partition_by).distinct().collect()}
        for value in values:
            if value not in filled:
                folder = "/".join(f"{c}={v}" for c, v in zip(partition_by, value, strict=True))
                df.limit(0).drop(*partition_by).write.mode("overwrite").parquet(f"{self.path(stage)}/{folder}")
        self.register(stage, partition_by)
        self.finish(stage, f"{fingerprint}+", schema_json)
        return self.read(stage)

    def register(self, stage: str, partition_by: tuple[str, ...] = ()) -> None:
        """Makes the stage a catalog table and collects its column statistics."""
        if not self.database:
            return
        name = f"`{self.database}`.`{stage}`"
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}`")
        self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        schema = self.read(stage).schema
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        part = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        self.spark.sql(
            f"CREATE TABLE {name} ({cols}) USING parquet{part} LOCATION '{self.path(stage)}'"
        )
        if partition_by:
            self.spark.sql(f"REPAIR TABLE {name}")
        if self.collect_stats:
            self.spark.sql(f"ANALYZE TABLE {name} COMPUTE STATISTICS FOR ALL COLUMNS")


def store_for(spark: SparkSession, folder: str, namespace: str = "run", collect_stats: bool = True) -> StageStore:
    """The stage store of a data set folder, under the shared work folder."""
    key = stable_hash(f"{folder.rstrip('/')}|{namespace}", 12)
    root = f"{shared_work_dir(spark)}/duewatch/{namespace}-{key}"
    return StageStore(spark, root, database=f"duewatch_{namespace.replace('-', '_')}_{key}",
                      collect_stats=collect_stats)
