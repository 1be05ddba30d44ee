import random
import re

import numpy as np

from pulsesync.llm import near_duplicates, shingles

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def gram_set(text):
    words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows, percent):
    """Component and kept flag of every row by comparing all pairs."""
    sets = {i: gram_set(t) for i, t in rows}
    label = {i: i for i in sets}

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[k + 1 :]:
            both = len(sets[a] & sets[b])
            if sets[a] and sets[b] and 100 * both >= percent * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                label[y] = x
    return {i: (len(sets[i]), root(i), root(i) == i) for i in ids}


def made_up_corpus(seed=5):
    """Invented texts: one family of edited copies, exact copies and odd rows."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)] + ["Éa", "ÉA", "x y"]
    base = [rng.choice(vocabulary) for _ in range(150)]
    texts = []
    for edits in (0, 1, 1, 2, 2, 3, 3, 4, 5, 8) * 6:
        words = list(base)
        for _ in range(edits):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        texts.append(" ".join(words))
    texts += [" ".join(base).upper(), "\t".join(base), " ".join(base)]
    texts += [" ".join(rng.choice(vocabulary) for _ in range(rng.randrange(1, 60))) for _ in range(40)]
    texts += [None, "", " \n\t ", "one two three", "One  two three", "one two", "a", "a", "a b c d e", "a b c d e f"]
    texts.append(" ".join(rng.choice(vocabulary) for _ in range(30_000)))
    rng.shuffle(texts)
    return list(enumerate(texts))


def found(frame):
    return {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in frame.collect()}


def test_groups_equal_a_comparison_of_all_pairs(spark):
    rows = made_up_corpus()
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    for percent in (80, 85):
        assert found(near_duplicates.near_duplicates(docs, percent=percent)) == brute_force(rows, percent)


def test_odd_rows_and_clashing_columns(spark):
    text = "to be or not to be that is the question"
    rows = [(1, text, 7, "x"), (1, text, 7, "x"), (None, text, 1, None), (3, text + " ", None, "y"), (4, None, 2, "z"), (3, "not " + text, 1, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n long, component_id string")
    out = sorted(((r[0], r[1], r[2], r[3]) for r in near_duplicates.near_duplicates(docs).collect()), key=str)
    assert out == [(1, 6, 1, True), (1, 6, 1, True), (3, 6, 1, False), (3, 7, 1, False), (4, 0, 4, True), (None, 6, None, True)]


def test_one_large_group_of_near_copies(spark):
    """Invented copies of one text, some linked only through others, each row repeated."""
    rng = random.Random(8)
    base = [f"w{rng.randrange(3000)}" for _ in range(120)]
    rows = []
    for i in range(260):
        words = list(base)
        for _ in range(rng.choice((0, 1, 2, 3, 4, 6, 9))):
            words[rng.randrange(12) * 10] = f"v{rng.randrange(3)}"
        rows.append((i, " ".join(words)))
    docs = spark.createDataFrame(rows * 3, "doc_id long, text string")
    assert found(near_duplicates.near_duplicates(docs, percent=85)) == brute_force(rows, 85)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates.near_duplicates(docs).collect() == []


def test_odd_sketch_counts_differing_samples():
    rng = np.random.default_rng(3)
    values = np.unique(rng.integers(0, 1 << 63, 300, dtype=np.uint64) * np.uint64(2))
    a, b = near_duplicates.odd_sketch(values[:-6]), near_duplicates.odd_sketch(values[6:])
    differing = sum(bin(int(x) & (2**64 - 1)).count("1") for x in a ^ b)
    assert 4 <= differing <= 24
    assert not np.any(near_duplicates.odd_sketch(values) ^ near_duplicates.odd_sketch(values.copy()))


def test_parity_maps_rule_out_no_link(spark):
    """Pairs of number sets of many sizes and similarities, some right at the threshold."""
    rng = np.random.default_rng(4)
    rows = []
    for size in (1, 5, 40, 200, 3000):
        values = np.unique(rng.integers(0, 1 << 63, 2 * size, dtype=np.uint64) * np.uint64(2))
        for apart in range(0, size, max(1, size // 40)):
            a, b = values[: size - apart // 2], values[apart - apart // 2 : size]
            both = len(np.intersect1d(a, b))
            linked = 100 * both >= 80 * (len(a) + len(b) - both)
            rows.append((near_duplicates.parity_map(a).tolist(), near_duplicates.parity_map(b).tolist(), len(a), len(b), linked))
    frame = spark.createDataFrame(rows, "a array<bigint>, b array<bigint>, n_a long, n_b long, linked boolean")
    possible = frame.select("linked", "n_a", near_duplicates.within_reach("a", "b", "n_a", "n_b", 80).alias("possible")).collect()
    assert all(r["possible"] for r in possible if r["linked"])
    assert sum(not r["possible"] for r in possible if r["n_a"] <= 200) > 40


def test_shingle_sizes_match_the_text_rule():
    texts = ["a b c d e f", "A B c D e f", "", "a b", "a  b\x0b", "a b c d e a b c d e", "é ü x"]
    sets = shingles.shingle_sets([t.encode() for t in texts], 5)
    assert [len(s) for s in sets] == [len(gram_set(t)) for t in texts]
    assert np.array_equal(sets[0], sets[1]) and np.array_equal(sets[3], sets[4])
