"""Results kept exact while the delinquency history streams in.

History rows may arrive in any order and batching, earlier days after later
ones, and none may be dropped as late. Every result here is keyed by loan:
each join and grouping of the batch stages includes the loan id. So the
stream is split into ``buckets`` by a hash of the loan id, and

1. each micro-batch is appended to a landing table partitioned by bucket,
   written under its batch id so a replayed batch overwrites itself
   (idempotent, hence exactly-once with the stream's checkpoint);
2. the buckets the batch touched are recomputed from everything landed so
   far in those buckets (partition pruning reads only them);
3. the result table, also partitioned by bucket, has exactly those bucket
   partitions replaced, also where nothing is left for one. The first batch
   computes every bucket, so results that need no history are there, too.

A view of a data folder has a folder of its own under the shared work folder. A
later run goes on where the last one ended and leaves no copies. If other tables
that the result needs have changed since, it computes all buckets again. If a
history file already taken has changed or is gone, the view begins anew in a
folder beside the old one, which stays. The number of buckets follows the size
of the history when the view begins.

The cost of a micro-batch follows the buckets it touches; by default a batch
takes all files that are there. The state lives in shared storage, not in
executor memory.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from duewatch.plans.pipeline import code_version
from duewatch.plans.store import shared_work_dir, stable_hash
from duewatch.sources import INPUT_SCHEMAS

BUCKET = "loan_bucket"
# History rows per bucket that a view begins with, and its fewest buckets.
BUCKET_ROWS, FEWEST = 5_000_000, 16
# Most bytes of a history file that one task takes, if its row groups are no larger.
SPLIT_BYTES = "16m"
# Buckets that a task writes at once. It would hold and sort all its rows for one bucket
# after the other, and so does with those of further buckets.
OPEN_BUCKETS = 200


def bucket_of(loan_id: Column, buckets: int) -> Column:
    """Bucket of a loan id (NULL ids share one bucket)."""
    return F.pmod(F.xxhash64(loan_id), F.lit(buckets)).cast("int")


def history_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """The delinquency history of ``folder`` read as a file stream.

    The table may be a single Parquet file or a folder that new files land
    in; the one-name glob lets the file source accept either. A batch takes all
    new files, or ``files_per_batch`` of them. It is read in a session of its own,
    as what tasks take and how they write it are settings of the session.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", SPLIT_BYTES)
    session.conf.set("spark.sql.maxConcurrentOutputFileWriters", str(OPEN_BUCKETS))
    reader = session.readStream.schema(INPUT_SCHEMAS["delinquency_history"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder.rstrip('/')}/{{delinquency_history.parquet}}")


@dataclass
class BucketedView:
    """A result maintained per loan bucket.

    ``compute(history, buckets)`` returns the result rows of the given buckets
    from their landed history; they carry the loan id or a ``BUCKET`` column.
    ``finish(rows)`` turns the stored rows into the published result (by default
    it drops the bucket). ``tables`` are those of the ``source`` folder, beside the
    history, that the result depends on.
    """

    spark: SparkSession
    root: str
    buckets: int
    compute: Callable[[DataFrame, list[int]], DataFrame]
    finish: Callable[[DataFrame], DataFrame] | None = None
    source: str | None = None
    tables: tuple[str, ...] = ()
    _schema: object = None

    @property
    def landing(self) -> str:
        return f"{self.root}/landing"

    @property
    def result_path(self) -> str:
        return f"{self.root}/result"

    def landed(self, buckets: list[int]) -> DataFrame:
        df = self.spark.read.parquet(self.landing)
        return df.filter(F.col(BUCKET).isin(buckets)).drop("batch")

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn(BUCKET, bucket_of(F.col("loan_id"), self.buckets))
        rows.write.mode("overwrite").partitionBy(BUCKET).parquet(f"{self.landing}/batch={batch_id}")
        if batch_id == 0:
            touched = list(range(self.buckets))
        else:
            # At most ``buckets`` small integers come back to the driver.
            touched = sorted(r[0] for r in rows.select(BUCKET).distinct().collect())
        if touched:
            self.recompute(touched, first=batch_id == 0)

    def recompute(self, touched: list[int], first: bool = False) -> None:
        """Replaces the result of the given buckets by that of all landed history."""
        out = self.compute(self.landed(touched).drop(BUCKET), touched)
        if BUCKET not in out.columns:
            out = out.withColumn(BUCKET, bucket_of(F.col("loan_id"), self.buckets))
        seen = Observation()
        (
            out.observe(seen, F.collect_set(BUCKET).alias("buckets"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BUCKET)
            .parquet(self.result_path)
        )
        filled = set(seen.get["buckets"])
        for bucket in touched:
            if bucket not in filled and (not first or not filled):
                out.limit(0).drop(BUCKET).write.mode("overwrite").parquet(f"{self.result_path}/{BUCKET}={bucket}")

    def result(self) -> DataFrame:
        rows = self.spark.read.parquet(self.result_path)
        return self.finish(rows) if self.finish is not None else rows.drop(BUCKET)


def run_to_end(stream: DataFrame, view: BucketedView) -> DataFrame:
    """Processes every history row available now in micro-batches and
    returns the maintained result."""
    tables = _version(view.spark, view.source, view.tables) if view.tables else None
    query = (
        stream.writeStream.foreachBatch(view.process_batch)
        .option("checkpointLocation", f"{view.root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    if tables:
        _follow_tables(view, tables)
    if view.source:
        # Notes files that came after the view was made and were taken, too.
        _generation(view.spark, view.root.rpartition("/")[0], view.source)
    return view.result()


def new_view(
    spark: SparkSession,
    name: str,
    compute: Callable[[int], Callable[[DataFrame, list[int]], DataFrame]],
    source: str | None = None,
    buckets: int | None = None,
    finish: Callable[[DataFrame], DataFrame] | None = None,
    tables: tuple[str, ...] = (),
    settings: str = "",
) -> BucketedView:
    """A view with its own folder under the shared work folder.

    With a ``source`` folder the view is that folder's, and a later call goes on
    with it as long as the code and the ``settings`` are the same; without one it
    is new each time. ``compute`` is made for the number of buckets.
    """
    owner = stable_hash(f"{source}|{settings}|{code_version()}", 12) if source else uuid.uuid4().hex[:12]
    root = f"{shared_work_dir(spark)}/duewatch/stream-{name}-{owner}"
    if source:
        root = f"{root}/{_generation(spark, root, source)}"
    if source and not buckets:
        buckets = _settled_buckets(spark, root, source)
    buckets = buckets or FEWEST
    return BucketedView(spark, root, buckets, compute(buckets), finish, source, tables if source else ())


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """A table of the view's notes, if there is one yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _files(spark: SparkSession, source: str, tables: tuple[str, ...]) -> DataFrame:
    """Path, size and time of the files of some tables; contents are not read."""
    paths = [f"{source.rstrip('/')}/{name}.parquet" for name in tables]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    return files.select("path", "length", "modificationTime")


def _version(spark: SparkSession, source: str, tables: tuple[str, ...]) -> str:
    """Changes with any file of the tables."""
    row = _files(spark, source, tables).agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    return f"{row[0]}:{row[1]}"


def _follow_tables(view: BucketedView, version: str) -> None:
    """Computes all buckets again if the tables have changed since the last run."""
    path = f"{view.root}/tables"
    notes = _stored(view.spark, path, "run int, version string")
    last = notes.orderBy(F.desc("run")).first() if notes is not None else None
    if last and last.version == version:
        return
    if last:
        view.recompute(list(range(view.buckets)))
    row = [(last.run + 1 if last else 0, version)]
    view.spark.createDataFrame(row, "run int, version string").coalesce(1).write.mode("append").parquet(path)


def _generation(spark: SparkSession, root: str, source: str) -> int:
    """How often the view had to begin anew, as a history file taken had changed.

    Notes the files that are there now as taken."""
    path, columns = f"{root}/taken", ["path", "length", "modificationTime"]
    files, generation = _files(spark, source, ("delinquency_history",)), 0
    notes = _stored(spark, path, "generation int, path string, length long, modificationTime timestamp")
    if notes is not None:
        generation = notes.agg(F.max("generation")).first()[0]
        taken = notes.filter(F.col("generation") == generation).select(columns)
        if taken.join(files, columns, "left_anti").isEmpty():
            files = files.join(taken, columns, "left_anti")
        else:
            generation += 1
    if not files.isEmpty():
        files.select(F.lit(generation).alias("generation"), *columns).coalesce(1).write.mode("append").parquet(path)
    return generation


def _settled_buckets(spark: SparkSession, root: str, source: str) -> int:
    """The number of buckets the view began with, or a new one by the history's size."""
    path = f"{root}/buckets"
    if (stored := _stored(spark, path, "n int")) is not None:
        return stored.first()[0]
    rows = spark.read.parquet(f"{source.rstrip('/')}/delinquency_history.parquet").count()
    buckets = max(FEWEST, -(-rows // BUCKET_ROWS))
    spark.createDataFrame([(buckets,)], "n int").coalesce(1).write.parquet(path)
    return buckets
