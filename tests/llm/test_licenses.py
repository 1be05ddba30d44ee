import random

from pulsesync.llm import licenses


def found(spark, texts):
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return sorted((r["doc_id"], r["license"], r["first_word"], r["n_words"]) for r in licenses.license_passages(frame).collect())


def test_notices_are_found_in_long_texts(spark):
    rng = random.Random(1)
    filler = lambda n: " ".join(rng.choice(["the", "of", "license", "under", "tree", "rights", "copy"]) for _ in range(n))
    long_text = licenses.TEMPLATES[2][1]
    texts = [
        "word " * 500 + "\nReleased under the MIT License.\n" + "word " * 500,
        "x y. RELEASED under the\tMIT license! All rights reserved. z",
        "start " + long_text.replace("to deal", "to DEAL openly") + " end",
        "Licensed under CC BY-NC 4.0.",
        filler(3000),
        None,
        "",
        "license",
    ]
    out = found(spark, texts)
    assert [r[:2] for r in out if r[0] != 4] == [(0, "MIT"), (1, "MIT"), (1, "proprietary"), (2, "MIT"), (3, "CC-BY-NC-4.0")]
    assert out[0] == (0, "MIT", 500, 5)


def test_repeated_notices_and_empty_table(spark):
    assert len(found(spark, ["All rights reserved.\n" * 3])) == 3
    assert licenses.license_passages(spark.createDataFrame([], "doc_id long, text string, license string")).collect() == []


def test_sibling_licences_are_told_apart(spark):
    gnu = (
        "This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by the "
        "Free Software Foundation; either version {} of the License, or (at your option) any later version."
    )
    notices = {
        gnu.format("program", "General", "2"): "GPL-2.0",
        gnu.format("program", "General", "3"): "GPL-3.0",
        gnu.format("library", "Lesser General", "2.1"): "LGPL-2.1",
        gnu.format("program", "Lesser General", "3"): "LGPL-3.0",
        gnu.format("program", "Affero General", "3"): "AGPL-3.0",
        "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0",
        "Licensed under CC BY-ND 4.0.": "CC-BY-ND-4.0",
        "Licensed under CC BY-NC-SA 4.0.": "CC-BY-NC-SA-4.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivs 3.0 Unported License.": "CC-BY-NC-ND-3.0",
    }
    assert [r[1] for r in found(spark, [f"Some words. {notice} More words." for notice in notices])] == list(notices.values())
