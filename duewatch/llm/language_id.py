"""Language identification by Kneser-Ney character models.

Each language has an interpolated Kneser-Ney model of four characters: a seen
run of characters is discounted, and what that frees is shared out by a shorter
model whose counts say in how many contexts a character appears. Texts are
reduced to their letters in lower case, with one space for all between them.

The runs of all languages share sorted arrays of hashes, with one column of log
probabilities a language, so a text is looked up once for all of them. The
language with the lowest cross-entropy per character wins. From labelled texts
kept apart, the model learns how sure that makes it, and from what cross-entropy
on a text is like none of the languages and is rejected.

The model is fitted on a bounded sample of labelled documents; its size does not
grow with the corpus.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duewatch.llm.shingles import mix
from duewatch.llm.texts import text_chunks

ORDER = 4
# Labelled documents per language that a model is fitted on, one in five of them
# to calibrate it.
SAMPLE_DOCUMENTS = 2_500
# More labels than this are no languages.
MAX_LANGUAGES = 1000
NO_LANGUAGE = "und"
_SPACE = 32


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def characters(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code points of the reduced texts, one after the other.

    Every text begins with spaces for the first letters' context and ends with
    one. Returns the code points, which of them count, and the texts' bounds.
    """
    lead = " " * (ORDER - 1)
    lowered = [f"{lead}{text.lower()} " for text in texts]
    codes = np.frombuffer("".join(lowered).encode("utf-32-le", "replace"), np.uint32)
    ends = np.cumsum(np.fromiter(map(len, lowered), np.int64, len(texts)))
    starts = ends - np.fromiter(map(len, lowered), np.int64, len(texts))
    space = ~_letters()[codes]
    kept = np.concatenate([[True], ~(space[1:] & space[:-1])])
    for i in range(ORDER - 1):
        kept[starts + i] = True
    # A text that starts with other signs has enough spaces already.
    after = starts + ORDER - 1
    kept[after[space[after]]] = False
    counts = np.ones(len(codes), bool)
    for i in range(ORDER - 1):
        counts[starts + i] = False
    places = np.concatenate([[0], np.cumsum(kept)])
    return np.where(space, _SPACE, codes)[kept], counts[kept], np.append(places[starts], places[-1])


def runs(codes: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """Hashes of the runs of ``length`` characters that end at the given places."""
    key = np.full(len(at), length, np.uint64)
    for i in range(length - 1, -1, -1):
        key = key * np.uint64(0x9E3779B97F4A7C15) + codes[at - i]
        key ^= key >> np.uint64(29)
    return mix(key)


@dataclass
class Level:
    """Runs of one length: sorted hashes, and a column of values a language."""

    keys: np.ndarray
    values: np.ndarray

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of the keys, and which of them exist."""
        if not len(self.keys):
            return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return at, self.keys[at] == keys


@dataclass
class LanguageModel:
    languages: list[str]
    probabilities: list[Level] = field(default_factory=list)  # by length, from 1
    shares: list[Level] = field(default_factory=list)  # left to the shorter model, by context
    unknown: float = -12.0
    sharpness: float = 10.0
    limit: float = 12.0  # highest cross-entropy accepted

    @classmethod
    def fit(cls, grams: np.ndarray, languages: np.ndarray, counts: np.ndarray) -> LanguageModel:
        """From runs of ORDER characters (one a row), their language and count."""
        names = sorted(set(languages.tolist()))
        column = np.searchsorted(names, languages)
        tables = []
        for length in range(ORDER, 0, -1):
            own, row = np.unique(grams, axis=0, return_inverse=True)
            table = np.zeros((len(own), len(names)))
            np.add.at(table, (row.ravel(), column), counts)
            tables.append((own, table))
            # The shorter model counts in how many contexts a run was seen.
            seen = np.argwhere(table > 0)
            grams, column, counts = own[seen[:, 0], 1:], seen[:, 1], np.ones(len(seen))
        model = cls(names)
        lower, lower_keys = np.full((1, len(names)), 1 / (len(tables[-1][0]) + 1)), None
        model.unknown = float(np.log(lower[0, 0]))
        for own, table in reversed(tables):
            length = own.shape[1]
            codes, ends = own.ravel().astype(np.uint64), np.arange(len(own)) * length + length - 1
            _, context = np.unique(own[:, :-1], axis=0, return_inverse=True) if length > 1 else (None, np.zeros(len(own), np.int64))
            context = context.ravel()
            once, twice = (table == 1).sum(axis=0), (table == 2).sum(axis=0)
            discount = np.clip(once / np.maximum(1, once + 2 * twice), 0.1, 0.9)
            total = np.zeros((context.max(initial=0) + 1, len(names)))
            kinds = np.zeros_like(total)
            np.add.at(total, context, table)
            np.add.at(kinds, context, table > 0)
            share = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1.0)
            below = lower if length == 1 else lower[np.searchsorted(lower_keys, runs(codes, ends, length - 1))]
            value = np.maximum(table - discount, 0) / np.maximum(total, 1)[context] + share[context] * below
            keys = runs(codes, ends, length)
            order = np.argsort(keys)
            lower, lower_keys = value[order], keys[order]
            model.probabilities.append(Level(lower_keys, np.log(lower).astype(np.float32)))
            first = np.unique(context, return_index=True)[1]
            context_keys = runs(codes, ends[first] - 1, length - 1)
            order = np.argsort(context_keys)
            model.shares.append(Level(context_keys[order], np.log(share[context[first]][order]).astype(np.float32)))
        return model

    def log_probabilities(self, codes: np.ndarray, at: np.ndarray, length: int = ORDER) -> np.ndarray:
        """Of the characters at the given places, one column a language."""
        if not length:
            return np.full((len(at), len(self.languages)), self.unknown, np.float32)
        place, there = self.probabilities[length - 1].find(runs(codes, at, length))
        out = self.probabilities[length - 1].values[place]
        if not there.all():
            missing = np.flatnonzero(~there)
            context, known = self.shares[length - 1].find(runs(codes, at[missing] - 1, length - 1))
            shares = np.where(known[:, None], self.shares[length - 1].values[context], 0)
            out[missing] = shares + self.log_probabilities(codes, at[missing], length - 1)
        return out

    def cross_entropies(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Per character, one column a language; and which texts have letters."""
        codes, counts, bounds = characters(texts)
        lettered = np.add.reduceat(codes != _SPACE, bounds[:-1]) > 0
        at = np.flatnonzero(counts)
        sums = np.concatenate([np.zeros((1, len(self.languages))), np.cumsum(self.log_probabilities(codes, at), axis=0, dtype=float)])
        ends = np.searchsorted(at, bounds)
        sizes = np.maximum(1, np.diff(ends))[:, None]
        return -(sums[ends[1:]] - sums[ends[:-1]]) / sizes, lettered

    def calibrate(self, entropies: np.ndarray, languages: list[str]) -> None:
        """Sets the limit and the sharpness by texts of known language."""
        right = np.searchsorted(self.languages, languages)
        own = entropies[np.arange(len(right)), right]
        self.limit = -self.unknown
        if len(own):
            # Far beyond the hardest real texts, some of which mix languages.
            middle, high = np.quantile(own, [0.5, 0.999])
            self.limit = high + 0.5 * max(high - middle, middle)
        if len(right):
            tried = [2.0**i for i in range(9)]
            self.sharpness = max(tried, key=lambda s: np.log(confidence(entropies, s)[np.arange(len(right)), right] + 1e-9).sum())

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, score from 0 to 1, and whether the text is accepted."""
        if not self.languages or not texts:
            return [NO_LANGUAGE] * len(texts), np.zeros(len(texts)), np.zeros(len(texts), bool)
        entropies, lettered = self.cross_entropies(texts)
        best = entropies.argmin(axis=1)
        every = np.arange(len(texts))
        score = np.where(lettered, confidence(entropies, self.sharpness)[every, best], 0.0)
        accepted = lettered & (entropies[every, best] <= self.limit)
        return [self.languages[b] if ok else NO_LANGUAGE for b, ok in zip(best.tolist(), lettered, strict=True)], score, accepted


def confidence(entropies: np.ndarray, sharpness: float) -> np.ndarray:
    weights = np.exp(-sharpness * (entropies - entropies.min(axis=1, keepdims=True)))
    return weights / weights.sum(axis=1, keepdims=True)


def fit(labelled: DataFrame, documents: int = SAMPLE_DOCUMENTS) -> LanguageModel:
    """Fits a model to (doc_id, text, lang), using about ``documents`` whole texts
    a language, chosen by a hash of their id. Rows with a null are left out. More than
    ``MAX_LANGUAGES`` different labels are an error."""
    labelled = labelled.select("doc_id", "text", "lang").dropna()
    sizes = {row.lang: row["count"] for row in labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()}
    if len(sizes) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values, so it can't name languages")
    if not sizes:
        return LanguageModel([])
    draw = F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1_000_000))
    share = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, min(1_000_000, 1_000_000 * documents // n))))
    sample = labelled.filter(draw < share[F.col("lang")])
    apart = F.pmod(F.xxhash64(F.lit("calibrate"), "doc_id"), F.lit(5)) == 0

    def count(batches):
        for batch in batches:
            names = np.array(batch.column(0).to_pylist())
            for name in np.unique(names).tolist():
                own = batch.filter(pa.array(names == name))
                for _, texts in text_chunks([own]):
                    codes, counts, _ = characters(texts)
                    at = np.flatnonzero(counts)
                    _, first, n = np.unique(runs(codes, at, ORDER), return_index=True, return_counts=True)
                    own_codes = [codes[at[first] - i].astype(np.int64) for i in range(ORDER)]
                    head, tail = own_codes[3] << 21 | own_codes[2], own_codes[1] << 21 | own_codes[0]
                    columns = [pa.array([name] * len(n)), pa.array(head), pa.array(tail), pa.array(n)]
                    yield pa.RecordBatch.from_arrays(columns, ["lang", "head", "tail", "n"])

    counted = sample.filter(~apart).select("lang", "text").mapInArrow(count, "lang string, head long, tail long, n long")
    table = counted.groupBy("lang", "head", "tail").agg(F.sum("n").alias("n")).toArrow()
    if not table.num_rows:
        return LanguageModel([])
    head, tail = table["head"].to_numpy(), table["tail"].to_numpy()
    grams = np.stack([head >> 21, head & 0x1FFFFF, tail >> 21, tail & 0x1FFFFF], axis=1)
    model = LanguageModel.fit(grams, np.array(table["lang"].to_pylist()), table["n"].to_numpy())

    def measure(batches):
        for batch in batches:
            for langs, texts in text_chunks([batch]):
                entropies, lettered = model.cross_entropies(texts)
                kept = [(lang, row) for lang, row, ok in zip(langs, entropies.tolist(), lettered, strict=True) if ok and lang in model.languages]
                yield pa.RecordBatch.from_arrays([pa.array([k[i] for k in kept], t) for i, t in enumerate((pa.string(), pa.list_(pa.float64())))], ["lang", "e"])

    known = sample.filter(apart).select("lang", "text").mapInArrow(measure, "lang string, e array<double>").toArrow()
    model.calibrate(np.array(known["e"].to_pylist()).reshape(-1, len(model.languages)), known["lang"].to_pylist())
    return model


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """One row per document: doc_id, lang_pred, score and accepted.

    A null text, or one without letters, has the language ``und``, the score 0
    and is not accepted. Nothing is shuffled.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for keys, texts in text_chunks(batches):
            langs, scores, accepted = shared.value.predict(texts)
            columns = [pa.array(keys, pa.int64()), pa.array(langs, pa.string()), pa.array(scores), pa.array(accepted)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score", "accepted"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double, accepted boolean")


def recognised(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """The documents, with all their columns, whose text is in one of the
    model's languages. Null texts, texts without letters and texts unlike every
    language are left out. A model without languages knows nothing to tell texts
    by, so it leaves out none."""
    if not model.languages:
        return documents
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in batches:
            places = pa.array(range(batch.num_rows), pa.int64())
            column = batch.column(batch.schema.get_field_index("text"))
            accepted = [shared.value.predict(texts)[2] for _, texts in text_chunks([pa.RecordBatch.from_arrays([places, column], ["id", "text"])])]
            if accepted:
                yield batch.filter(pa.array(np.concatenate(accepted)))

    return documents.mapInArrow(run, documents.schema)
