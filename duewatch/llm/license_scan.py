"""Licence texts and notices in documents, by digests of their canonical form.

Licences are copied with other case, punctuation, line breaks, spellings and
copyright holders. In canonical form these differences are gone: copyright
statements and list numbers are dropped, letters are in lower case, everything but letters
and digits is a single space, and words with several spellings have one. What
is left of a text is hashed as a whole and joined with the digests of all known
licences. Each document is looked up as a whole and line by line, so a document
that is a licence is found as well as a notice inside another text.

Everything is built from Spark's own functions. The digests that the library knows
are a fixed list, so they are broadcast; documents are not shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duewatch.llm.license_texts import known_licenses

# What follows a copyright statement of any length, if not the end of its sentence or an empty line.
NEXT = (
    r"(?i:all\s+rights\s+reserved|copyright\b|©|\(c\)|permission\s+(?:is|to)\b|redistribution\s+and\s+use|everyone\s+is\s+permitted"
    r"|this\s+is\s+free\s+and\s+unencumbered|(?:licensed|released|distributed|available|published)\s+under|this\s+(?:work|software|project|file|document|text|program|library)\s+is)"
)
# Who holds the copyright, and since when. The word alone opens a statement only
# at the start of a line and before a name; "(c)" alone only before a year.
COPYRIGHT = (
    r"(?:(?i:(?:\(c\)\s*|©\s*)?\bcopyright[\s:]*(?:\(c\)|©|(?=[\[<{]?(?:\d{4}|yyyy|year)))|©|\(c\)(?=\s*\d{4}))"
    r"|(?m:^)[^\p{L}\p{N}\n]*Copyright\s+(?!(?i:licen[cs]e|notice|holder|owner|law|act\b))(?=[\[<{\p{Lu}]))"
    r"[\s\S]*?(?:(?<!\b\p{L})\.(?=\s+[^\p{Ll}\s]|\s*\z)|(?=\n[^\p{L}\p{N}\n]*\n)|(?=\b" + NEXT + r")|\z)"
    r"|(?i:\ball\s+rights\s+reserved\b)"
)
# The number of a list's item or heading.
LIST_NUMBER = r"\d(?<![\p{L}\p{N}.]\d)\d?[.)](?=\s+[\p{L}\"“'])"
# Spellings that mean the same, each with the one that stands for it.
SPELLINGS = [
    ("licence", "license"),
    ("acknowledgement", "acknowledgment"),
    ("favour", "favor"),
    ("merchantibility", "merchantability"),
    ("non infringement", "noninfringement"),
    ("sub license", "sublicense"),
    ("copyright owner", "copyright holder"),
    ("https", "http"),
]
# Up to this many digests are sent to every executor, about 10 MB.
BROADCAST_MAX_ROWS = 100_000


def canonical(text: Column) -> Column:
    """The text without what may differ between copies of a licence."""
    # Most lines have none of these words, and looking for them takes less time.
    lower = F.lower(text)
    states = lower.contains("copyright") | lower.contains("rights") | lower.contains("(c)") | lower.contains("©")
    words = F.when(states, F.regexp_replace(text, COPYRIGHT, " ")).otherwise(text)
    words = F.lower(F.regexp_replace(words, LIST_NUMBER, " "))
    words = F.trim(F.regexp_replace(words, r"[^\p{L}\p{N}]+", " "))
    for other, usual in SPELLINGS:
        words = F.replace(words, F.lit(other), F.lit(usual))
    return words


def license_digests(licenses: DataFrame) -> DataFrame:
    """license_id and digest of a table of (license_id, text)."""
    return licenses.select("license_id", F.sha2(canonical(F.col("text")), 256).alias("digest")).distinct()


def scan(documents: DataFrame, licenses: DataFrame | None = None) -> DataFrame:
    """The licences in each document, by default among those of ``license_texts``.

    One row per find: doc_id, license_id, line (from 1; 0 if the document as a
    whole is the licence) and digest. Documents without a licence, null and empty
    texts have no rows; repeated documents have theirs repeated. A document of
    one line is looked up as a whole only. A table of more than
    ``BROADCAST_MAX_ROWS`` licences is not broadcast but joined by a shuffle.
    """
    bounded = licenses is None
    if bounded:
        licenses = documents.sparkSession.createDataFrame(known_licenses(), "license_id string, text string")
    lines = F.split("text", "\n")
    units = F.when(F.size(lines) > 1, F.concat(F.array("text"), lines)).otherwise(F.array("text"))
    parts = documents.select("doc_id", F.posexplode(units).alias("line", "_part"))
    digests = parts.select("doc_id", "line", F.sha2(canonical(F.col("_part")), 256).alias("digest"))
    known = license_digests(licenses)
    if bounded or known.limit(BROADCAST_MAX_ROWS + 1).count() <= BROADCAST_MAX_ROWS:
        known = F.broadcast(known)
    else:  # lines without words are the most frequent ones and no licence
        digests = digests.where(F.col("digest") != F.sha2(F.lit("").cast("binary"), 256))
    return digests.join(known, "digest").select("doc_id", "license_id", "line", "digest")
