"""Document fingerprints that add up: a homomorphic multiset hash of paragraphs.

Every paragraph (a line of a text) is hashed to a wide vector and a document's
fingerprint is their sum, modulo powers of two. So the order of paragraphs does
not matter, and a paragraph is added or deleted by adding or subtracting its
vector, without the rest of the text.

A vector has two parts. Eight lanes of 32 bits are hashes of the paragraph as a
whole: equal sums mean equal paragraphs. 124 lanes of 16 bits count, over the
phrases of the paragraph, how often a given bit of the phrase's hash is set:
for documents with phrases in common these counts deviate from one half in the
same direction, so the cosine of two fingerprints estimates how alike they are
(with an error of about 0.09).

Everything is built from Spark's own functions. A null text counts as empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duewatch.plans.store import shared_work_dir

PHRASE_END = r"(?<=[.,;:!?]) "
# Sums of two lanes each, 31 bits apart, so that neither can reach the other.
_SHIFTS, _PAIR, _HASHES = 31, 1 | 1 << 31, 2
_WHOLE = 4
_LOW32, _LOW16 = 2**32 - 1, 2**16 - 1
LANES = 2 * _SHIFTS * _HASHES


def fingerprints(texts: DataFrame, *keys: str) -> DataFrame:
    """Adds up the text column ``text`` for each distinct combination of ``keys``.

    Returns the keys and ``print``, an array of longs: the number of phrases,
    four longs of whole-paragraph lanes and the phrase lanes, four to a long.
    """
    paragraphs = texts.select(*keys, F.explode(F.split(F.coalesce("text", F.lit("")), "\n")).alias("_paragraph"))
    phrases = paragraphs.select(*keys, "_paragraph", F.posexplode(F.split("_paragraph", PHRASE_END)).alias("_at", "_phrase"))
    hashed = phrases.select(
        *keys,
        # An empty paragraph adds nothing.
        F.when(F.col("_phrase") != "", 1).otherwise(0).alias("_n"),
        *(F.when((F.col("_at") == 0) & (F.col("_paragraph") != ""), F.xxhash64(F.lit(i), "_paragraph")).otherwise(0).alias(f"_w{i}") for i in range(_WHOLE)),
        *(F.when(F.col("_phrase") != "", F.xxhash64(F.lit(-i), "_phrase")).otherwise(0).alias(f"_p{i}") for i in range(_HASHES)),
    )
    sums = [F.sum("_n").alias("_n")]
    for i in range(_WHOLE):
        whole = F.col(f"_w{i}")
        sums += [F.sum(whole.bitwiseAND(_LOW32)).alias(f"_low{i}"), F.sum(F.shiftrightunsigned(whole, 32)).alias(f"_high{i}")]
    for i in range(_HASHES):
        sums += [F.sum(F.shiftrightunsigned(f"_p{i}", j).bitwiseAND(_PAIR)).alias(f"_s{i * _SHIFTS + j}") for j in range(_SHIFTS)]
    added = hashed.groupBy(*keys).agg(*sums)

    def lanes(a: Column, b: Column) -> Column:
        """Two sums of two lanes each as one long of four lanes modulo 2**16."""
        parts = [a, F.shiftrightunsigned(a, 31), b, F.shiftrightunsigned(b, 31)]
        packed = [F.shiftleft(part.bitwiseAND(_LOW16), 16 * k) for k, part in enumerate(parts)]
        return packed[0].bitwiseOR(packed[1]).bitwiseOR(packed[2]).bitwiseOR(packed[3])

    whole = [F.col(f"_low{i}").bitwiseAND(_LOW32).bitwiseOR(F.shiftleft(f"_high{i}", 32)) for i in range(_WHOLE)]
    counts = [lanes(F.col(f"_s{2 * i}"), F.col(f"_s{2 * i + 1}")) for i in range(_SHIFTS * _HASHES // 2)]
    return added.select(*keys, F.array("_n", *whole, *counts).alias("print"))


def plus(one: Column, other: Column, sign: int = 1) -> Column:
    """The fingerprint of both texts' paragraphs together; with sign -1, of
    those of the first without those of the second."""

    def add(bits: int, a: Column, b: Column) -> Column:
        parts = []
        for at in range(0, 64, bits):
            part = [F.shiftrightunsigned(x, at).bitwiseAND(2**bits - 1) for x in (a, b)]
            parts.append(F.shiftleft((part[0] + sign * part[1]).bitwiseAND(2**bits - 1), at))
        total = parts[0]
        for part in parts[1:]:
            total = total.bitwiseOR(part)
        return total

    whole = F.zip_with(F.slice(one, 2, _WHOLE), F.slice(other, 2, _WHOLE), lambda a, b: add(32, a, b))
    counts = F.zip_with(F.slice(one, _WHOLE + 2, 99), F.slice(other, _WHOLE + 2, 99), lambda a, b: add(16, a, b))
    return F.concat(F.array(one[0] + sign * other[0]), whole, counts)


def text_form(print_: Column) -> Column:
    """A fingerprint as text: its lanes in hexadecimal digits."""
    return F.array_join(F.transform(F.slice(print_, 2, 99), lambda x: F.lpad(F.hex(x), 16, "0")), "")


def deviations(print_: Column) -> Column:
    """How far each phrase lane is from one half of the phrases, twice over.

    Counts of 65,536 phrases or more have wrapped, but what they deviate by is
    known as long as it is below 32,768; only a few phrases repeated tens of
    thousands of times go beyond that."""

    def centred(x: Column) -> Column:
        plain = [2 * F.shiftrightunsigned(x, at).bitwiseAND(_LOW16) - print_[0] for at in range(0, 64, 16)]
        signed = [(lane + 2**15).bitwiseAND(_LOW16) - 2**15 for lane in plain]
        return F.when(print_[0] <= _LOW16, F.array(*plain)).otherwise(F.array(*signed))

    return F.flatten(F.transform(F.slice(print_, _WHOLE + 2, 99), centred)).cast("array<double>")


def likeness(one: Column, other: Column) -> Column:
    """Cosine of two arrays of deviations, from 0 to 1; 1 for equal ones, also without phrases."""

    def dot(a: Column, b: Column) -> Column:
        return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)

    lengths = F.sqrt(dot(one, one) * dot(other, other))
    return F.when(one == other, 1.0).when(lengths == 0, 0.0).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), dot(one, other) / lengths)))


def following(ids: DataFrame) -> DataFrame:
    """Adds ``next_id``, the next larger ``doc_id``; the last one's is the first.

    Ids are dealt out by range and numbered within each range, so a row finds
    the next one by its number; only the ends of ranges meet in one place.
    """
    shared_work_dir(ids.sparkSession)  # makes sure a checkpoint folder is set
    placed = ids.repartitionByRange("doc_id").sortWithinPartitions("doc_id").withColumn("_at", F.monotonically_increasing_id()).checkpoint()
    after = placed.select((F.col("_at") - 1).alias("_at"), F.col("doc_id").alias("_after"))
    ranges = placed.groupBy(F.shiftright("_at", 33).alias("_range")).agg(F.min("doc_id").alias("_first"), F.max("_at").alias("_at"))
    # One row a range: at most as many as there are shuffle partitions.
    ends = ranges.agg(F.sort_array(F.collect_list(F.struct("_range", "_first", "_at"))).alias("_all"))
    ends = ends.select("_all", F.posexplode("_all").alias("_i", "_end")).select(
        F.col("_end._at").alias("_at"), F.col("_all")[(F.col("_i") + 1) % F.size("_all")]["_first"].alias("_wrapped")
    )
    joined = placed.join(after, "_at", "left").join(ends, "_at", "left")
    return joined.withColumn("next_id", F.coalesce("_after", "_wrapped")).drop("_at", "_after", "_wrapped")


def edit_likeness(documents: DataFrame) -> DataFrame:
    """Fingerprints of every document and of an edited version of it.

    In the edited text the last half (rounded down) of the code points gives way
    to as many from the start of the next document by id, or all it has. One row
    per document: doc_id, n_chars, edited_sha256, both fingerprints, and the
    likeness of the document's to the edited one and to the next document's.
    Rows that repeat an id count as one document, that with the shortest text (of
    several, the first in order); rows without an id are left out.
    """
    shared_work_dir(documents.sparkSession)  # makes sure a checkpoint folder is set
    rows = documents.filter("doc_id is not null").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    sizes = rows.groupBy("doc_id").agg(F.min(F.char_length("text")).alias("_size"))
    texts = rows.groupBy("doc_id").agg(F.min(F.struct(F.char_length("text").alias("size"), "text")).alias("_least")).select("doc_id", "_least.text")
    order = following(sizes.withColumn("half", F.floor(F.col("_size") / 2).cast("int")).select("doc_id", "half"))
    # Both joins take the texts as they are, so these are shuffled only once.
    starts = order.alias("own").join(texts.alias("next"), F.col("next_id") == F.col("next.doc_id"))
    starts = starts.select("own.doc_id", "next_id", F.substring("text", F.lit(1), F.col("half")).alias("_start"))
    both = texts.join(starts, "doc_id").select(
        "doc_id", "next_id", "text", F.char_length("text").cast("long").alias("n_chars"), "_start"
    )
    kept = F.substring("text", F.lit(1), (F.col("n_chars") - F.floor(F.col("n_chars") / 2)).cast("int"))
    both = both.withColumn("_edited", F.concat(kept, "_start"))
    versions = both.select(
        "doc_id", "next_id", "n_chars", F.sha2("_edited", 256).alias("edited_sha256"),
        F.explode(F.array(
            F.struct(F.lit(False).alias("edited"), F.col("text")),
            F.struct(F.lit(True).alias("edited"), F.col("_edited").alias("text")),
        )).alias("_version"),
    )
    keys = ["doc_id", "next_id", "n_chars", "edited_sha256", "edited"]
    prints = fingerprints(versions.select(*keys[:-1], "_version.*"), *keys)
    row = prints.groupBy(*keys[:-1]).agg(
        F.max(F.when(~F.col("edited"), F.col("print"))).alias("_own"), F.max(F.when(F.col("edited"), F.col("print"))).alias("_new")
    ).checkpoint()
    next_ = row.select(F.col("doc_id").alias("next_id"), F.col("_own").alias("_next"))
    lanes = row.join(next_, "next_id").select("*", *(deviations(F.col(c)).alias(f"{c}_lanes") for c in ("_own", "_new", "_next")))
    return lanes.select(
        "doc_id", "n_chars", "edited_sha256", text_form(F.col("_own")).alias("fingerprint"), text_form(F.col("_new")).alias("edited_fingerprint"),
        likeness(F.col("_own_lanes"), F.col("_new_lanes")).alias("near_edited"), likeness(F.col("_own_lanes"), F.col("_next_lanes")).alias("near_next"),
    )
