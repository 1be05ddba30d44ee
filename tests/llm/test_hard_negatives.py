import math
import random

from pyspark.sql import functions as F

from pulsesync.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int, id string, score int"


def brute_force(rows):
    """Every anchor against every row, by plain integers."""
    usable = [(i, [math.floor(256 * x) for x in v], c) for i, v, c in rows if c is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    dot = lambda a, b: sum(x * y for x, y in zip(a, b))
    out = set()
    for i, v, c in {r[0]: r for r in reversed(usable) if r[0] % 10 == 0}.values():
        scored = sorted((-dot(v, w), j, d) for j, w, d in usable if j != i)
        for ps, p, _ in [s for s in scored if s[2] == c][:5]:
            fits = [s for s in scored if s[2] != c and 30 * -ps <= 100 * -s[0] <= 90 * -ps]
            out |= {(i, p, k + 1, j, -ps, -s) for k, (s, j, _) in enumerate(fits[:10])}
    return out


def found(spark, rows):
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(3)
    result = [tuple(r) for r in hn.hard_negatives(docs, F.col("vec_id") % 10 == 0).collect()]
    assert len(set(result)) == len(result)
    return set(result)


def made_up_vectors(n, seed):
    """Invented vectors around a few directions, with ties, zeros and odd rows."""
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 1) for _ in range(8)] for _ in range(4)]
    rows = []
    for i in range(n):
        v = [x * rng.choice((0.1, 1, 3)) + rng.gauss(0, 0.4) for x in rng.choice(centres)]
        rows.append((i, [float(F32(x)) for x in v], rng.randrange(3)))
    same = rows[0][1]
    rows += [(n + k, same, k % 3) for k in range(40)]
    rows += [(n + 100, None, 1), (n + 101, same, None), (n + 102, [1.0, None] * 4, 1), (n + 103, [float("nan")] * 8, 1), (n + 104, [float("inf")] * 8, 1)]
    rows += [(n + 105, [0.0] * 8, 1), (n + 106, [0.5, -0.5], 2), (n + 110, [], 0)]
    return rows


def F32(x):
    import numpy as np

    return np.float32(x)


def test_equals_a_comparison_with_every_row(spark, monkeypatch):
    monkeypatch.setattr(hn, "PART_ROWS", 120)
    monkeypatch.setattr(hn, "STEP", 16)
    rows = made_up_vectors(400, 1)
    assert found(spark, rows) == brute_force(rows)


def test_few_rows_and_empty_tables(spark):
    assert found(spark, []) == set()
    assert found(spark, [(1, [1.0], 1)]) == set()
    rows = [(0, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (2, [0.5, 0.0], 0), (3, [-1.0, 0.0], 1)]
    assert found(spark, rows) == brute_force(rows) == {(0, 1, 1, 2, 65536, 32768)}
