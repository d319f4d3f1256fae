"""Fast encoding with a lower-casing BPE tokenizer that never joins words.

The tokenizer drops white space and splits there before it merges, so a text's
ids are those of its words in a row. Words met before come from a bounded
memory. New words in plain Latin script are merged together in matrices; the
tokenizers library encodes all others.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import regex
from tokenizers import Tokenizer

from duewatch.llm.pair_merging import PairMerger, by_width

# Printable characters before the combining marks. They are in composed form
# and, apart from the left-out dotted capital I, lower-cased one by one. With at
# most 80 of them a word fits the widest matrix.
PLAIN = regex.compile(r"(?m)^[\x21-\x7e\xa1-\u012f\u0131-\u02ff]{1,80}$")
BREAK = b"\xff\xff\xff\xff"


class WordEncoder:
    """Encodes texts word by word."""

    KEPT = 800_000

    def __init__(self, tokenizer: bytes):
        self.tokenizer = Tokenizer.from_str(tokenizer.decode())
        settings = json.loads(tokenizer)
        model, self.known = settings["model"], {}
        self.special = [token["content"] for token in settings["added_tokens"]]
        self.split = regex.compile(settings["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"] + r"|\n")
        ids, end = model["vocab"], model["end_of_word_suffix"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        merged = [ids[a + b] for a, b in merges]
        if merged != sorted(merged):
            raise ValueError("the ids of this vocabulary are not in the order of its merges")
        self.merger = PairMerger([ids[a] for a, _ in merges], [ids[b] for _, b in merges], merged)
        signs = byte_signs()
        self.inner = np.array([ids[signs[b]] for b in range(256)], np.int32)
        self.last = np.array([ids[signs[b] + end] for b in range(256)], np.int32)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        parts = [text.replace("\n", " ").split(" ") for text in texts]
        self.learn(set().union(*parts))
        get = self.known.__getitem__
        return [b"".join(map(get, part)) for part in parts]

    def learn(self, words: set[str]) -> None:
        if len(self.known) > self.KEPT:
            self.known = {w: ids for w in words if (ids := self.known.get(w)) is not None}
        new = words - self.known.keys()
        plain = PLAIN.findall("\n".join(new))
        if any(sign in " ".join(plain) for sign in self.special):
            plain = [w for w in plain if not any(sign in w for sign in self.special)]
        if plain:
            # All words in one text; line ends, which no word has, part their ids.
            parts = self.split.findall("\n".join(plain).lower())
            merged = self.merge(set(parts) - {"\n"}) | {"\n": BREAK}
            self.known.update(zip(plain, b"".join(map(merged.__getitem__, parts)).split(BREAK), strict=True))
            new -= self.known.keys()
        rest = list(new)
        for word, encoded in zip(rest, self.tokenizer.encode_batch_fast(rest, add_special_tokens=False), strict=True):
            self.known[word] = np.array(encoded.ids, "<u4").tobytes()

    def merge(self, parts: set[str]) -> dict[str, bytes]:
        """Ids of parts of words, which are ended by last letters of their own."""
        out: dict[str, bytes] = {}
        words = list(parts)
        for rows, padded, lengths in by_width(words):
            ids, every = self.inner[padded], np.arange(len(rows))
            ids[every, lengths - 1] = self.last[padded[every, lengths - 1]]
            out.update(zip(map(words.__getitem__, rows.tolist()), self.merger.merge(ids, lengths), strict=True))
        return out


def byte_signs() -> list[str]:
    """The printable character that stands for each byte in byte-level
    vocabularies: its own where it has one, else the next from U+0100 on."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in own]
    return [chr(b) if b in own else chr(0x100 + others.index(b)) for b in range(256)]


@lru_cache(maxsize=2)
def word_encoder(tokenizer: bytes) -> WordEncoder:
    """One encoder for each worker process and tokenizer."""
    return WordEncoder(tokenizer)
