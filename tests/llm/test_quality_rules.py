import random
import re

from pulsesync.llm import quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_measures(text):
    text = text or ""
    words, lines = WORD.findall(text), [s for s in text.split("\n") if WORD.search(s)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = {}
    for w in windows:
        counts[w] = counts.get(w, 0) + 1
    covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(8)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered), len(lines))


def texts():
    """Invented texts with repeated runs, lines and odd white space."""
    rng = random.Random(2)
    out = [None, "", "\n\n \t", "a", "é ü\x0b#|", "x " * 8, "x " * 9, "x " * 7, "a\r\na\r\nb", "a b c"]
    for _ in range(60):
        words = [rng.choice("ab") + rng.choice(["", "é", "|", "#x"]) for _ in range(rng.randrange(5, 90))]
        at = rng.randrange(len(words))
        words += words[at : at + rng.randrange(4, 20)]
        out.append("".join(w + rng.choice([" ", " ", "\n", "\t ", "\n\n"]) for w in words))
    out.append(" ".join(f"w{i % 9000}" for i in range(30_000)))
    return out


def test_measures_equal_a_plain_count(spark):
    rows = list(enumerate(texts()))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: tuple(r[m] for m in quality_rules.MEASURES) for r in quality_rules.measure(docs).collect()}
    assert got == {i: plain_measures(t) for i, t in rows}


def test_policies_and_rule_effects(spark):
    good = " ".join(f"word{i}" for i in range(40))
    symbols = good + " ####### ******"
    rows = [(1, good), (2, symbols), (3, "short | text"), (4, None), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    ledger = quality_rules.rule_ledger(docs)
    kept = {r["doc_id"]: (r["base"], r["strict"]) for r in ledger.select("doc_id", quality_rules.passes(ledger.failures, "base-1").alias("base"), quality_rules.passes(ledger.failures, "strict-1").alias("strict")).collect()}
    assert kept == {1: (True, True), 2: (True, False), 3: (False, False), 4: (False, False)}
    effects = {r["rule"]: (r["n_failed"], r["n_only_this"]) for r in quality_rules.rule_effects(ledger, "strict-1").collect()}
    assert effects["few_words"] == (3, 2)
    assert effects["many_symbols"] == (2, 1)
    assert effects["repeated_lines"] == (0, 0)


def test_empty_table_and_clashing_columns(spark):
    assert quality_rules.rule_ledger(spark.createDataFrame([], "doc_id long, text string")).collect() == []
    docs = spark.createDataFrame([(1, "a b", 5, "x")], "doc_id long, text string, n_words int, _text string")
    assert quality_rules.measure(docs).first()["n_words"] == 2
