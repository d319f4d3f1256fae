import hashlib

from pyspark.sql import functions as F

from duewatch.llm.fingerprints import deviations, edit_likeness, fingerprints, likeness, plus, text_form

LINES = ["One line, with parts.", "Another one: longer, with more parts.", "", "A third."]


def prints(spark, texts):
    table = spark.createDataFrame(list(texts.items()), "name string, text string")
    return fingerprints(table, "name")


def test_order_does_not_matter_and_parts_add_up(spark):
    texts = {"all": "\n".join(LINES), "turned": "\n".join(reversed(LINES)), "head": LINES[0], "rest": "\n".join(LINES[1:]), "none": None}
    found = prints(spark, texts).groupBy().pivot("name", list(texts)).agg(F.first("print"))
    row = found.select("*", text_form(plus(F.col("head"), F.col("rest"))).alias("sum"), text_form(plus(F.col("all"), F.col("head"), -1)).alias("left"),
                       *(text_form(F.col(name)).alias(f"{name}_text") for name in texts)).first()
    assert row.all == row.turned != row["rest"]
    assert row["sum"] == row.all_text
    assert row.left == row.rest_text
    assert set(row.none_text) == {"0"}


def test_edits_against_plain_python(documents, odd_documents, no_documents):
    for table in (documents, odd_documents):
        texts = dict(sorted((row.doc_id, row.text or "") for row in table.collect()))
        following = [*list(texts.values())[1:], next(iter(texts.values()))]
        rows = {row.doc_id: row for row in edit_likeness(table).collect()}
        assert rows.keys() == texts.keys()
        by_text = {}
        for (doc_id, text), next_text in zip(texts.items(), following, strict=True):
            half = len(text) // 2
            edited = text[: len(text) - half] + next_text[:half]
            row = rows[doc_id]
            assert row.n_chars == len(text)
            assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
            assert by_text.setdefault(text, row.fingerprint) == row.fingerprint
            assert (row.near_edited == 1) or text != edited
            assert 0 <= row.near_edited <= 1 and 0 <= row.near_next <= 1
    assert edit_likeness(no_documents).count() == 0


def test_repeated_ids_count_once(spark):
    once = [(1, "One, two, three."), (2, "Four, five."), (3, "One, two, three."), (4, None)]
    again = [*once, once[0], (2, "Six, seven, eight, nine."), (2, "Zero, five."), (4, "")]
    first, second = (sorted(edit_likeness(spark.createDataFrame(rows, "doc_id long, text string")).collect()) for rows in (once, again))
    assert first == second


def test_likeness_of_texts_with_very_many_phrases(spark):
    texts = spark.range(1).select(*(
        F.expr(f"array_join(transform(sequence({first}, {first} + 79999), x -> concat('w', x)), ', ')").alias(name)
        for name, first in (("one", 0), ("half", 40000), ("other", 200000))
    ))
    rows = texts.select(F.explode(F.create_map(*(x for c in texts.columns for x in (F.lit(c), F.col(c))))).alias("name", "text"))
    found = fingerprints(rows, "name").select("name", deviations(F.col("print")).alias("lanes")).groupBy().pivot("name", texts.columns).agg(F.first("lanes"))
    near, far = found.select(likeness(F.col("one"), F.col("half")), likeness(F.col("one"), F.col("other"))).first()
    assert 0.25 < near < 0.75 and far < 0.3


def test_an_edited_half_is_nearer_than_the_next_text(documents):
    rows = edit_likeness(documents).collect()
    assert sum(row.near_edited > row.near_next for row in rows) > 0.9 * len(rows)
