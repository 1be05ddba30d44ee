import hashlib
import random
import re

from pyspark.sql import functions as F

from pulsesync.llm import exact_duplicates as ed

SCHEMA = "doc_id long, text string, name long, keep_id string"


def by_dictionary(rows):
    groups = {}
    for i, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(i)
    out = []
    for i, text in rows:
        clean = re.sub(r"[\x20\x09-\x0D]+", " ", text or "")
        keep = min((x for x in groups[clean] if x is not None), default=None)
        out.append((i, keep, len(groups[clean]), i == keep, hashlib.sha256(clean.encode()).hexdigest()))
    return sorted(out, key=str)


def found(spark, rows, **how):
    docs = spark.createDataFrame([(*r, 7, "x") for r in rows], SCHEMA).repartition(4)
    return sorted(map(tuple, ed.exact_duplicates(docs, **how).collect()), key=str)


def made_up_texts():
    """Invented texts of 0 to 11 blocks that share whole blocks, with odd rows."""
    rng = random.Random(2)
    blocks = ["ab cd é" * 3, "ab cd e" * 3, "\U0001f600 x y " * 3, "x" * 21]
    texts = ["".join(rng.choice(blocks) for _ in range(rng.choice((1, 2, 3, 5, 11)))) for _ in range(120)]
    texts += [None, "", " ", "\t\n", "a b", "a  b", "a b", " a b", "A b", "x" * 21, "x" * 42, "x" * 43, "a\tb"]
    texts += [blocks[0] * 9] * 40 + [blocks[0] * 8 + blocks[1]] * 3
    rows = list(enumerate(texts))
    return [*rows, rows[5], (rows[6][0], "another text"), (None, "a b"), (None, "nobody else's"), (None, "nobody else's")]


def test_groups_equal_a_dictionary_of_texts(spark, monkeypatch):
    monkeypatch.setattr(ed, "BLOCK", 21)
    rows = made_up_texts()
    assert found(spark, rows) == by_dictionary(rows)


def test_blocks_that_share_a_hash_are_hashed_anew(spark):
    weak = lambda block, seed: F.struct(F.length(block).alias("a")) if seed == 0 else F.struct(F.crc32(block.cast("binary")).alias("a"))
    rows = [(1, "ab"), (2, "cd"), (3, "ab")]
    assert found(spark, rows, hashed=weak) == by_dictionary(rows)


def test_empty_table(spark):
    assert found(spark, []) == []
