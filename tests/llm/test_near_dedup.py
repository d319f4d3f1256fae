import random
import re
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from duewatch.llm.near_dedup import (
    near_duplicates, pairs_across, possible, rare_shingles, registers, shingle_sets, without_near_duplicates,
)
from duewatch.llm.shingles import mix, shingles, words


def shingle_set(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def groups(texts):
    """Smallest id reachable over similar pairs, by comparing all of them."""
    sets = {i: shingle_set(text) for i, text in texts.items()}
    group = {i: i for i in texts}
    for a, b in combinations(sorted(texts), 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return group, sets


def check(table):
    group, sets = groups({row.doc_id: row.text for row in table.collect()})
    rows = near_duplicates(table).collect()
    assert {r.doc_id: r.component_id for r in rows} == group and len(rows) == len(group)
    assert all(r.n_shingles == len(sets[r.doc_id]) and r.kept == (r.doc_id == r.component_id) for r in rows)


def test_groups_equal_those_of_all_pairs(documents, odd_documents):
    check(documents)
    check(odd_documents)


def test_chains_of_changed_copies(spark):
    """Invented texts, each with one more word changed than the last: the ends
    of the chain are unlike, but linked over those between."""
    draw = random.Random(3)
    text, rows = [f"w{draw.randrange(9999)}" for _ in range(60)], []
    for i in range(12):
        rows += [(100 * i, " ".join(text)), (100 * i + 1, " ".join(text).upper())]
        text[5 * i] = f"changed{i}"
    check(spark.createDataFrame(rows, "doc_id long, text string"))


def test_one_template_with_own_parts(spark):
    """Invented forms: most of each is the same, but no two are similar enough. They
    must not be compared with each other, except with their centres."""
    draw = random.Random(4)
    template = " ".join(f"line{i}" for i in range(80))
    rows = [(i, template + " " + " ".join(f"own{draw.randrange(10**6)}" for _ in range(18))) for i in range(300)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    sets = shingle_sets(table).withColumn("own", F.col("doc_id"))
    assert pairs_across(rare_shingles(sets, 75), 75).count() < 300
    check(table)


def test_copies_edited_one_by_one(spark):
    """Invented copies that are similar to their original, which has the largest id,
    but mostly not to each other."""
    draw = random.Random(6)
    text = [f"w{i}" for i in range(200)]
    rows = [(500, " ".join(text))]
    for i in range(150):
        copy = list(text)
        for at in draw.sample(range(0, 200, 10), 4):
            copy[at] = f"edit{i}"
        rows.append((i, " ".join(copy)))
    check(spark.createDataFrame(rows, "doc_id long, text string"))


def test_empty_table(no_documents):
    assert near_duplicates(no_documents).count() == 0


def test_one_of_each_group_stays_with_all_columns(odd_documents):
    kept = without_near_duplicates(odd_documents)
    assert kept.columns == odd_documents.columns
    assert {row.doc_id for row in odd_documents.collect()} - {row.doc_id for row in kept.collect()} == {6}  # "Word" repeats "word"


def test_sketches_merge_by_maximum_and_show_the_similarity():
    values = mix(np.arange(1, 4001, dtype=np.uint64))
    one, other = registers(values[:3000]), registers(values[1000:])
    assert (np.maximum(one, other) == registers(values)).all()
    assert abs((one == other).mean() - 0.5) < 0.2
    sizes = np.array([3000])
    assert not possible(one[None], other[None], sizes, sizes, 95)[0]
    assert possible(one[None], other[None], sizes, sizes, 50)[0]


def test_long_words_and_texts_hash_alike_in_all_batches():
    import pyarrow as pa

    text = "Some words of a text " * 120_000
    whole, short = words(pa.array([text, text[:21]]))
    assert len(whole[0]) == 600_000 and (whole[0][-5:] == short[0]).all()
    assert len(np.unique(shingles(whole[0]))) == 5
