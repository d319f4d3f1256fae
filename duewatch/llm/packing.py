"""Packing of whole documents into training sequences of a fixed token length.

Documents are encoded and ended by one end id. Only those longer than a
sequence are cut, into full sequences and a rest. The pieces are then packed
by best-two-fit: a sequence starts with the longest piece left and takes, again
and again, the longest that still fits; when none does, its smallest piece is
exchanged for two pieces left over that fit the widened gap more tightly.

Only lengths matter to the packing, so a group of pieces is packed as counts
of pieces by length. Pieces are spread over groups at random, each holding
enough of them to leave only its last few sequences partly filled.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duewatch.llm.texts import text_chunks
from duewatch.llm.word_bpe import word_encoder
from duewatch.plans.store import shared_work_dir

SEQUENCE_TOKENS = 2048
GROUP_PIECES = 50_000
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def sequence_pieces(
    documents: DataFrame, tokenizer: bytes, tokens: int = SEQUENCE_TOKENS, end_id: int = 0, with_ids: bool = False
) -> DataFrame:
    """The pieces of every document: doc_id, piece (from 0), start, length and
    ids_crc32, and the ids themselves if asked for.

    A null text counts as empty; its only token is the end id.
    """
    names = ["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * with_ids]

    def run(batches):
        encoder, end = word_encoder(tokenizer), end_id.to_bytes(4, "little")
        for keys, texts in text_chunks(batches):
            rows = []
            for key, ids in zip(keys, encoder.encode(texts), strict=True):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * tokens)):
                    own = ids[at : at + 4 * tokens]
                    row = (key, piece, at // 4, len(own) // 4, zlib.crc32(own))
                    rows.append((*row, np.frombuffer(own, "<i4")) if with_ids else row)
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=False)]
            yield pa.RecordBatch.from_arrays(columns, names)

    return documents.select("doc_id", "text").mapInArrow(run, PIECES + ", ids array<int>" * with_ids)


def best_two_fit(counts: np.ndarray) -> list[list[int]]:
    """Packs pieces, given as their number by length, into sequences.

    ``counts[n]`` pieces have length n; the longest possible piece fills a
    sequence. Returns each sequence's lengths.
    """
    left, full = counts.copy(), len(counts) - 1
    fits = np.zeros(full + 1, np.int64)  # the longest length up to n with pieces left
    def renew(low: int = 0) -> None:
        np.maximum.accumulate(np.where(left[low:] > 0, np.arange(low, full + 1), fits[low - 1] if low else 0), out=fits[low:])

    renew()
    out = []

    def take(length: int) -> int:
        left[length] -= 1
        if not left[length]:
            renew(length)
        return length

    while longest := int(fits[full]):
        own, gap = [take(longest)], full - longest
        while gap and (length := int(fits[gap])):
            own.append(take(length))
            gap -= length
        smallest = own[-1]
        if gap and len(own) > 1 and fits[full]:
            room = gap + smallest
            first = np.flatnonzero(left[: room // 2 + 1])
            second = fits[room - first]
            second = np.where((second == first) & (left[first] < 2), fits[np.maximum(first - 1, 0)], second)
            sums = np.where(second > 0, first + second, 0)
            if len(sums) and (best := int(sums.argmax())) >= 0 and sums[best] > smallest:
                own.pop()
                own += [take(int(first[best])), take(int(second[best]))]
                left[smallest] += 1
                renew(smallest)
        out.append(own)
    return out


def pack(pieces: DataFrame, tokens: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Adds sequence_id and offset to pieces (doc_id, piece, length and more).

    The pieces' table is read twice: keep it cheap to read.
    """
    groups = max(1, round(pieces.count() / group_pieces))
    schema = pieces.schema.simpleString()[7:-1].replace(":", " ") + ", sequence_id long, offset long, _group long"

    def run(table: pa.Table) -> pa.Table:
        lengths = table["length"].to_numpy()
        sequences = best_two_fit(np.bincount(lengths, minlength=tokens + 1))
        sizes = np.fromiter(map(len, sequences), np.int64, len(sequences))
        placed = np.fromiter((n for own in sequences for n in own), np.int64, len(lengths))
        ends = np.cumsum(placed)
        starts = np.concatenate([[0], ends[:-1]])
        offsets = starts - np.repeat(starts[np.cumsum(sizes) - sizes], sizes)
        # The nth place for a length goes to the nth piece of that length.
        places, rows = np.argsort(placed, kind="stable"), np.argsort(lengths, kind="stable")
        sequence, offset = np.empty((2, len(lengths)), np.int64)
        group = table["_group"][0].as_py()
        sequence[rows] = np.repeat(np.arange(len(sequences)), sizes)[places] * groups + group
        offset[rows] = offsets[places]
        table = table.drop_columns("_group").append_column("sequence_id", pa.array(sequence))
        return table.append_column("offset", pa.array(offset)).append_column("_group", pa.array(np.full(len(lengths), group)))

    keyed = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    return keyed.groupBy("_group").applyInArrow(run, schema).drop("_group")


def pack_documents(documents: DataFrame, tokenizer: bytes, tokens: int = SEQUENCE_TOKENS, end_id: int = 0) -> DataFrame:
    """Where every piece of every document goes: one row per piece with its
    doc_id, piece, start, length, ids_crc32, sequence_id and offset."""
    shared_work_dir(documents.sparkSession)  # makes sure a checkpoint folder is set
    return pack(sequence_pieces(documents, tokenizer, tokens, end_id).checkpoint(), tokens)


def sequences(pieces: DataFrame) -> DataFrame:
    """The packed sequences themselves: sequence_id, doc_ids and ids, from
    packed pieces that carry their ids. A sequence is of bounded length."""
    own = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return pieces.groupBy("sequence_id").agg(own.alias("own")).select(
        "sequence_id", F.col("own.doc_id").alias("doc_ids"), F.flatten("own.ids").alias("ids")
    )
