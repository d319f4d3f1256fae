"""Byte-level BPE encoding and decoding of whole texts.

Each match of the split pattern is encoded on its own. New matches of a batch
are merged together: they are laid out by length in padded matrices of token
ids, one row a match, and in each step every row merges its leftmost pair of
minimum rank and closes the gap, so a matrix loses one column a step. Rows
without a pair left are finished and leave the matrix. Pairs are looked up in
a hash table held in arrays.

Matches that a worker has seen before come from a bounded memory of encoded
matches. Null texts count as empty and have no tokens. Texts of any length are
encoded whole; very long ones pass through in runs of matches.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from duewatch.llm.pair_merging import WIDTHS, PairMerger, by_width
from duewatch.llm.texts import CHUNK_CHARS, text_chunks

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

class ByteBpe:
    """Encoder and decoder of one rank file."""

    # Encoded matches kept by a worker; beyond that the memory starts anew.
    KEPT = 600_000

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN):
        lines = (line.split() for line in rank_file.splitlines() if line.strip())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.merger = PairMerger(*self.pairs())
        self.bytes_to_ids = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        self.split = regex.compile(pattern)
        self.known: dict[str, bytes] = {}

    def runs(self, text: str, run: int = 200_000) -> Iterator[list[str]]:
        """The matches of a very long text, learned run by run."""
        found = (m.group() for m in self.split.finditer(text))
        while part := list(islice(found, run)):
            self.learn(set(part))
            yield part

    def pairs(self) -> tuple[list[int], list[int], list[int]]:
        """All pairs of tokens that form another one: left, right and formed."""
        found = [
            (a, b, rank)
            for token, rank in self.ranks.items()
            for cut in range(1, len(token))
            if (a := self.ranks.get(token[:cut])) is not None and (b := self.ranks.get(token[cut:])) is not None
        ]
        return tuple(map(list, zip(*found, strict=True))) if found else ([], [], [])

    def encode(self, texts: list[str]) -> Iterator[Iterator[bytes]]:
        """For each text its token ids as little-endian unsigned 32-bit integers, in runs.

        New matches of all texts of ordinary length are merged together first.
        """
        short = [self.split.findall(text) if len(text) <= CHUNK_CHARS else None for text in texts]
        self.learn(set(chain.from_iterable(part for part in short if part)))
        for text, part in zip(texts, short, strict=True):
            yield map(self.joined, self.runs(text) if part is None else [part])

    def joined(self, matches: list[str]) -> bytes:
        return b"".join(map(self.known.__getitem__, matches))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def learn(self, matches: set[str]) -> None:
        """Makes sure that all these matches are in the memory."""
        if len(self.known) > self.KEPT:
            self.known = {m: ids for m in matches if (ids := self.known.get(m)) is not None}
        new = matches - self.known.keys()
        words: list[str] = []
        for match in new:
            raw = match.encode()
            if (rank := self.ranks.get(raw)) is not None:
                self.known[match] = rank.to_bytes(4, "little")
            elif len(raw) > WIDTHS[-1]:
                self.known[match] = self.merge_long(raw)
            else:
                words.append(match)
        for rows, padded, lengths in by_width(words):
            merged = self.merger.merge(self.bytes_to_ids[padded], lengths)
            self.known.update(zip(map(words.__getitem__, rows.tolist()), merged, strict=True))

    def merge_long(self, word: bytes) -> bytes:
        """Encodes one long word; same merges, with the next pair taken from a heap."""
        parts: list[bytes | None] = [word[i : i + 1] for i in range(len(word))]
        after, before = [*range(1, len(word)), -1], [-1, *range(len(word) - 1)]
        get = self.ranks.get
        heap = [(r, i) for i in range(len(word) - 1) if (r := get(word[i : i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            rank, i = heapq.heappop(heap)
            if parts[i] is None or (j := after[i]) < 0 or get(parts[i] + parts[j]) != rank:
                continue  # a neighbour has merged since
            parts[i], parts[j], after[i] = parts[i] + parts[j], None, after[j]
            if after[j] >= 0:
                before[after[j]] = i
                if (r := get(parts[i] + parts[after[j]])) is not None:
                    heapq.heappush(heap, (r, i))
            if (h := before[i]) >= 0 and (r := get(parts[h] + parts[i])) is not None:
                heapq.heappush(heap, (r, h))
        return np.array([self.ranks[p] for p in parts if p is not None], "<u4").tobytes()


@lru_cache(maxsize=2)
def encoder(rank_file: bytes) -> ByteBpe:
    """One encoder for each worker process and rank file."""
    return ByteBpe(rank_file)


def encode_texts(texts: DataFrame, rank_file: bytes) -> DataFrame:
    """Token ids of every text: (id, ids), for a table of (id long, text string)."""

    def run(batches):
        bpe = encoder(rank_file)
        for keys, chunk in text_chunks(batches):
            ids = [np.frombuffer(b"".join(runs), "<u4").astype(np.int32) for runs in bpe.encode(chunk)]
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(ids, pa.list_(pa.int32()))], ["id", "ids"])

    return texts.mapInArrow(run, "id long, ids array<int>")


def decode_ids(encoded: DataFrame, rank_file: bytes) -> DataFrame:
    """The bytes that token ids stand for: (id, bytes), for a table of (id long, ids array<int>)."""

    def run(batches):
        bpe = encoder(rank_file)
        for batch in batches:
            raw = [bpe.decode(np.array(ids or [], "<u4").tobytes()) for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(raw, pa.binary())], ["id", "bytes"])

    return encoded.mapInArrow(run, "id long, bytes binary")


def token_digests(documents: DataFrame, rank_file: bytes) -> DataFrame:
    """Encodes every text and decodes the ids again, keeping only digests.

    One row per document: doc_id, n_tokens, ids_sha256 (of the ids as
    little-endian unsigned 32-bit integers) and decoded_sha256 (of the decoded
    bytes; equal to the text's own digest). Nothing is shuffled.
    """

    def run(batches):
        bpe = encoder(rank_file)
        for keys, chunk in text_chunks(batches):
            rows = []
            for runs in bpe.encode(chunk):
                n, ids_digest, text_digest = 0, hashlib.sha256(), hashlib.sha256()
                for ids in runs:
                    n += len(ids) // 4
                    ids_digest.update(ids)
                    text_digest.update(bpe.decode(ids))
                rows.append((n, ids_digest.hexdigest(), text_digest.hexdigest()))
            n, ids_sha, text_sha = zip(*rows, strict=True)
            columns = [pa.array(keys, pa.int64()), pa.array(n, pa.int64()), pa.array(ids_sha), pa.array(text_sha)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return documents.select("doc_id", "text").mapInArrow(run, schema)
