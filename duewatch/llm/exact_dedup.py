"""Exact duplicates by sorting documents on their content.

Texts count as equal if they differ in the case of A-Z only. All texts are range
partitioned on their normalised bytes between sampled splitters and sorted
externally, so equal texts lie next to each other and each is compared in full
with its neighbour only. Of equal texts the document with the largest id stays.

The sort key is a text's first bytes, its digest and its id: splitters stay short
however long the texts are, and thousands of copies of one text spread over as
many tasks as they need. A group that crosses a task's border is put together
from one row for each of its parts.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duewatch.operators.lookups import bounded_broadcast
from duewatch.plans.store import shared_work_dir

# Bytes of a text that go into the sort key as they are.
HEAD_BYTES = 16
# Most groups that cross borders and are sent to all tasks; more are joined by shuffle.
MOST_BROADCAST = 100_000
GROUPS = pa.schema([
    ("doc_id", pa.int64()), ("keep_id", pa.int64()), ("group_size", pa.int64()), ("kept", pa.bool_()),
    ("digest", pa.binary()), ("at_border", pa.bool_()), ("leads", pa.bool_()),
])


def _normalised(batches):
    """doc_id, normalised text, its first bytes and its digest."""
    for batch in batches:
        texts = pc.ascii_lower(pc.fill_null(batch.column(1), "")).cast(pa.binary())
        digests = pa.array((hashlib.sha256(text.as_buffer()).digest() for text in texts), pa.binary())
        heads = pc.binary_slice(texts, 0, HEAD_BYTES)
        yield pa.RecordBatch.from_arrays([batch.column(0), texts, heads, digests], ["doc_id", "text", "head", "digest"])


def _runs(ids: pa.Array, starts: np.ndarray, digests: pa.Array, at_border: bool) -> pa.RecordBatch:
    """Rows of complete runs of equal texts; the first of each has the largest id."""
    sizes = np.diff(np.append(starts, len(ids)))
    leads = np.zeros(len(ids), bool)
    leads[starts] = True
    columns = [ids, ids.take(pa.array(np.repeat(starts, sizes))), pa.array(np.repeat(sizes, sizes)), pa.array(leads),
               digests, pa.array(np.full(len(ids), at_border)), pa.array(leads)]
    return pa.RecordBatch.from_arrays(columns, schema=GROUPS)


def _neighbours(batches):
    """Groups of equal texts in sorted rows; those at both ends may go on elsewhere."""
    last_text, last_id = None, None
    run: list[pa.Array] = []  # ids of the run that is still open
    digest, first_run = None, True

    def close(at_border: bool) -> pa.RecordBatch:
        ids = pa.concat_arrays(run)
        return _runs(ids, np.zeros(1, np.int64), pa.array([digest] * len(ids), pa.binary()), at_border)

    for batch in batches:
        if not batch.num_rows:
            continue
        ids, texts = batch.column(0), batch.column(1)
        same = np.empty(len(ids), bool)
        same[0] = last_text is not None and texts[0].as_py() == last_text
        same[1:] = pc.equal(texts[1:], texts[:-1]).to_numpy(zero_copy_only=False)
        # A row that repeats an id with its text is no further document.
        repeats = np.empty(len(ids), bool)
        repeats[0] = same[0] and last_id is not None and ids[0].as_py() == last_id
        repeats[1:] = same[1:] & pc.fill_null(pc.equal(ids[1:], ids[:-1]), False).to_numpy(zero_copy_only=False)
        last_text, last_id = texts[-1].as_py(), ids[-1].as_py()
        kept = pa.array(~repeats)
        ids, digests, same = ids.filter(kept), batch.column(2).filter(kept), same[~repeats]
        starts = np.flatnonzero(~same)
        if not len(starts):
            run.append(ids)
            continue
        if run:
            run.append(ids[: starts[0]])
            yield close(at_border=first_run)
            first_run = False
        if len(starts) > 1:
            whole = slice(starts[0], starts[-1])
            if first_run:  # the first run of all began and ended in this batch
                yield _runs(ids[whole.start : starts[1]], np.zeros(1, np.int64), digests[whole.start : starts[1]], True)
                first_run, whole, starts = False, slice(starts[1], whole.stop), starts[1:]
            if whole.stop > whole.start:
                yield _runs(ids[whole], starts[:-1] - whole.start, digests[whole], False)
        run, digest = [ids[starts[-1] :]], digests[int(starts[-1])].as_py()
    if run:
        yield close(at_border=True)


def exact_duplicates(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, keep_id (the document of its group that
    stays), group_size, kept and text_sha256 of the normalised text.

    Null texts count as empty, and empty texts are equal to each other. Rows that
    repeat an id with the same text count once. Rows without an id take part, but
    stay only if no equal text has an id; then one of them does.
    """
    shared_work_dir(documents.sparkSession)  # makes sure a checkpoint folder is set
    keyed = documents.select("doc_id", "text").mapInArrow(_normalised, "doc_id long, text binary, head binary, digest binary")
    order = [F.col("head"), F.col("digest"), F.col("doc_id").desc_nulls_last()]
    placed = keyed.repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "text", "digest")
    schema = "doc_id long, keep_id long, group_size long, kept boolean, digest binary, at_border boolean, leads boolean"
    groups = placed.mapInArrow(_neighbours, schema).checkpoint()

    # At most two parts of groups for each task.
    parts = groups.filter("at_border and leads").groupBy("digest")
    whole = parts.agg(F.max("keep_id").alias("_keep"), F.sum("group_size").alias("_size"), F.count(F.lit(1)).alias("_parts"))
    whole = bounded_broadcast(whole.filter("_parts > 1").drop("_parts"), MOST_BROADCAST)
    crossing = groups.filter("at_border").join(whole, "digest", "left").select(
        "doc_id", F.coalesce("_keep", "keep_id").alias("keep_id"), F.coalesce("_size", "group_size").alias("group_size"),
        (F.col("leads") & F.col("keep_id").eqNullSafe(F.coalesce("_keep", "keep_id"))).alias("kept"), "digest",
    )
    result = groups.filter("not at_border").select(crossing.columns).union(crossing)
    return result.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def without_exact_duplicates(documents: DataFrame) -> DataFrame:
    """The documents without those of which an equal text with a larger id stays."""
    dropped = exact_duplicates(documents).filter("not kept and doc_id is not null").select("doc_id")
    return documents.join(dropped, "doc_id", "left_anti").select(documents.columns)
