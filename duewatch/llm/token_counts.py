"""Token counts of whole texts under a sentencepiece BPE vocabulary.

No piece of such a vocabulary has a space after another character, so merges
never cross the start of a word and a text has as many tokens as its words
have one by one. That is checked when a model is loaded. Most of the common
words are pieces themselves: which of them really encode alone as one token is
established once per model, by encoding the whole vocabulary. Those words
count as one without any merging; the library encodes only the others.

Null texts count as empty and have no tokens. Special strings inside a text
are ordinary text, as in the library. Texts are counted whole at any length.
"""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from duewatch.llm.texts import text_chunks

SPACE = "▁"


class TokenCounter:
    """Counts tokens of texts word by word."""

    # Merged words whose counts a worker remembers; beyond that it starts anew.
    KEPT = 400_000

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        if any(SPACE in piece.lstrip(SPACE) for piece in pieces):
            raise ValueError("this vocabulary has pieces that go beyond a word")
        words = [p[1:] for p in pieces if p.startswith(SPACE) and p.strip(SPACE) and p[1] != SPACE]
        encoded = self.model.encode(words, num_threads=1)
        self.whole = {word: 1 for word, ids in zip(words, encoded, strict=True) if len(ids) == 1}
        self.known = dict(self.whole)

    def count(self, texts: list[str]) -> list[int]:
        words = [self.words(text) for text in texts]
        self.learn(set().union(*words))
        get = self.known.__getitem__
        return [sum(map(get, part)) for part in words]

    @staticmethod
    def words(text: str) -> list[str]:
        """Words whose separate counts add up to the text's.

        Spaces beyond the first before a word belong to it; spaces at the end
        of a text are a word of their own. The vocabulary's sign for a space
        counts as one.
        """
        parts = text.replace(SPACE, " ").split(" ")
        if "" not in parts:
            return parts
        out, extra = [], 0
        for part in parts:
            if part:
                out.append(" " * extra + part)
                extra = 0
            else:
                extra += 1
        return out + [" " * extra] * (extra > 0 and len(text) > 0)

    def learn(self, words: set[str]) -> None:
        if len(self.known) > self.KEPT:
            self.known = self.whole | {w: n for w in words if (n := self.known.get(w)) is not None}
        new = list(words - self.known.keys())
        # The library puts a space before every text, which stands for a word's
        # own first space; words of spaces only already have all of theirs.
        encoded = self.model.encode([w if w.strip(" ") else w[1:] for w in new], num_threads=1)
        self.known.update(zip(new, map(len, encoded), strict=True))
        if " " in words:  # the empty text has no tokens, a last space has one
            self.known[" "] = 1


@lru_cache(maxsize=2)
def counter(model: bytes) -> TokenCounter:
    """One counter for each worker process and model."""
    return TokenCounter(model)


def count_tokens(documents: DataFrame, model: bytes, limit: int = 4096) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_tokens and over_limit. Nothing is shuffled."""

    def run(batches):
        tokens = counter(model)
        for keys, texts in text_chunks(batches):
            counts = pa.array(tokens.count(texts), pa.int64())
            sizes = pc.binary_length(pa.array(texts, pa.large_string())).cast(pa.int64())
            columns = [pa.array(keys, pa.int64()), sizes, counts, pc.greater(counts, limit)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return documents.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_bytes long, n_tokens long, over_limit boolean"
    )
