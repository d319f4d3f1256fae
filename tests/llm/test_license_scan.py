from duewatch.llm import license_scan
from duewatch.llm.license_scan import scan
from duewatch.llm.license_texts import BSD_2, BSD_3, BSD_WARRANTY, MIT, UNLICENSE, long_texts


def test_copies_in_other_dress_are_found(spark, odd_documents, no_documents):
    # Invented documents around public licence texts.
    texts = [
        f"MIT Licence\n\nCopyright (c) 2020, 2021 Some Body\n\n{MIT.lower()}",
        "(C) 1999 Nobody. All rights reserved.\n" + " ".join((BSD_2 + BSD_WARRANTY).split()).replace('"', "''"),
        "A text.\n  *** Released under the MIT license ***\nIts end.",
        MIT.replace("free of charge", "for a fee"),
        "licensed UNDER the Apache License version 2.0",
        "The MIT License is short.",
    ]
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, digest string")
    found = {(r.doc_id, r.license_id, r.line) for r in scan(table).collect()}
    assert found - {(0, "MIT", 1)} == {(0, "MIT", 0), (1, "BSD-2-Clause", 0), (1, "BSD-2-Clause", 2), (2, "MIT", 2), (4, "Apache-2.0", 0)}
    assert scan(odd_documents).count() == scan(no_documents).count() == 0


def test_long_licenses_and_lists_with_bullets(spark):
    texts = [*long_texts(), ("Unlicense", UNLICENSE)]
    bullets = BSD_2 + BSD_3 + BSD_WARRANTY
    for number in "123":
        bullets = bullets.replace(f"{number}. ", "* ")
    texts.append(("BSD-3-Clause", bullets))
    assert {"Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-3.0", "MPL-2.0", "CC0-1.0"} <= {name for name, _ in texts}
    table = spark.createDataFrame([(i, text.upper()) for i, (_, text) in enumerate(texts)], "doc_id long, text string")
    found = {(r.doc_id, r.license_id) for r in scan(table).collect() if r.line == 0}
    assert found == {(i, name) for i, (name, _) in enumerate(texts)}


def test_only_the_copyright_statement_is_left_out(spark):
    # Invented holders around public licence texts.
    apache = next(text for name, text in long_texts() if name == "Apache-2.0")
    one_line = " ".join(MIT.split())
    texts = [
        ("MIT", "Copyright (c) 2020 Foo. Released under the MIT License."),
        ("MIT", f"MIT License Copyright (c) 2020 J. R. Foo {one_line}"),
        ("MIT", f"(c) 2019-2021 Foo Inc. All rights reserved. {one_line}"),
        ("MIT", f"Copyright The Foo Authors\n\n{MIT}"),
        ("MIT", f"Copyright 2020 The Foo of the\nUniversity of Bar. All rights reserved.\n\n{MIT}"),
        ("Apache-2.0", " ".join(apache.split())),
        ("Apache-2.0", apache.replace(" copyright license", "\ncopyright license").replace(" (c) You", "\n(c) You")),
    ]
    table = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(texts)], "doc_id long, text string")
    found = {(r.doc_id, r.license_id) for r in scan(table).collect() if r.line == 0}
    assert found == {(i, name) for i, (name, _) in enumerate(texts)}


def test_own_licenses(spark, odd_documents):
    own = spark.createDataFrame([("house", "A B, c: D!")], "license_id string, text string")
    assert [(r.doc_id, r.license_id) for r in scan(odd_documents, own).collect()] == [(7, "house")]


def test_copyright_statements_of_any_length(spark):
    # Invented holders above public licence texts.
    texts = []
    for size in (2, 20, 200, 20_000):
        names = [f"Holder Number{i}" for i in range(size)]
        texts += [f"Copyright (c) 2020 {', '.join(names)}\n\n{MIT}", f"Copyright (c) 2020 {', '.join(names)} {MIT}"]
        texts.append("\n".join(f"Copyright (c) 2020 {name}" for name in names) + f"\n{UNLICENSE}")
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r.doc_id, r.license_id) for r in scan(table).collect() if r.line == 0}
    assert found == {(i, "Unlicense" if i % 3 == 2 else "MIT") for i in range(len(texts))}


def test_many_own_licenses_are_not_broadcast(spark, odd_documents, monkeypatch):
    own = spark.createDataFrame([("house", "A B, c: D!"), ("other", "x y z"), ("empty", "...")], "license_id string, text string")
    few = scan(odd_documents, own).where("license_id != 'empty'").collect()
    monkeypatch.setattr(license_scan, "BROADCAST_MAX_ROWS", 1)
    assert sorted(scan(odd_documents, own).collect()) == sorted(few) != []
