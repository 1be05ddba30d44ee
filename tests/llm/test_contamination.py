import random
import re

from pulsesync.llm import contamination


def grams(text, width=5):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}


def n_words(text):
    return len(re.findall(r"[^\W_]+", (text or "").lower()))


def test_matches_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(8)
    vocabulary = [f"v{i}" for i in range(300)]
    passage = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    items = [passage(n) for n in (3, 5, 12, 30, 60, 200) for _ in range(4)]
    docs = []
    for item in items:
        for edits in (0, 1, 4):
            copy = list(item)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = "changed"
            docs.append(" ".join(passage(rng.choice([0, 20, 900])) + copy + passage(10)).replace(" v1", ", V1"))
    docs += [None, "", " .", " ".join(items[-1][:40]), " ".join(passage(20_000) + items[9])]
    tests = [(i, " ".join(t) + ".") for i, t in enumerate(items)] + [(50, None), (51, "?"), (3, " ".join(items[3]))]
    rows = list(enumerate(docs))
    found = contamination.benchmark_matches(
        spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(tests, "item_id long, text string")
    )
    expected = set()
    for i, doc in rows:
        for item, text in tests:
            if width := min(5, n_words(text)):
                own = grams(text, width)
                shared = len(own & grams(doc, width))
                if 100 * shared >= 80 * len(own):
                    expected.add((i, item, len(own), shared))
    got = [tuple(r)[:4] for r in found.collect()]
    assert len(got) == len(set(got)) and set(got) == expected


def test_empty_tables_and_clashing_columns(spark):
    text = "one two three four five six"
    docs = spark.createDataFrame([(None, text, 1), (2, text, 1), (2, text, 1)], "doc_id long, text string, item_id long")
    items = spark.createDataFrame([(None, text)], "item_id long, text string")
    assert sorted(map(str, (r[0] for r in contamination.benchmark_matches(docs, items).collect()))) == ["2", "2", "None"]
    assert contamination.benchmark_matches(docs.limit(0), items).collect() == []
    assert contamination.benchmark_matches(docs, items.limit(0)).collect() == []
