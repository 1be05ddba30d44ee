import itertools
import random

from pulsesync.llm import resharding


def test_transfers_move_the_fewest_bytes():
    rng = random.Random(1)
    for _ in range(200):
        sizes = {s: rng.randrange(0, 6) for s in range(3)}
        total = sum(sizes.values())
        capacities = resharding.even_capacities(total, rng.choice([2, 3, 4]))
        flow = resharding.transfers(sizes, capacities)
        assert all(sum(n for old, _, n in flow if old == s) == size for s, size in sizes.items())
        assert all(sum(n for _, new, n in flow if new == s) == size for s, size in capacities.items())
        # brute force over how many bytes each shard may keep
        most = max(
            sum(kept)
            for kept in itertools.product(*[range(n + 1) for n in sizes.values()])
            if all(k <= capacities.get(s, 0) for s, k in zip(sizes, kept, strict=True))
        )
        assert sum(n for old, new, n in flow if old != new) == total - most


def test_shards_are_even_and_slots_gapless(spark, monkeypatch):
    monkeypatch.setattr(resharding, "BLOCK_ROWS", 40)
    rng = random.Random(3)
    rows = [(i, "é" * rng.randrange(0, 200), 0 if i % 3 else i % 7, "x") for i in range(900)]
    rows += [(None, None, None, None), (5, "same", 2, ""), (5, "same", 2, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, old int, slot string").withColumnRenamed("slot", "note")
    out = resharding.resharded(docs, "old", 4).collect()
    assert sorted(map(str, (tuple(r)[:4] for r in out))) == sorted(map(str, rows))
    total = sum(r["size"] for r in out)
    for shard in range(4):
        mine = [r for r in out if r["shard"] == shard]
        assert abs(sum(r["size"] for r in mine) - total / 4) <= 7 * 401
        assert sorted(r["slot"] for r in mine) == list(range(len(mine)))


def test_untouched_shards_and_empty_tables(spark):
    docs = spark.createDataFrame([(i, "abc", i % 2) for i in range(8)], "doc_id long, text string, old int")
    assert all(r["shard"] == r["old"] for r in resharding.resharded(docs, "old", 2).collect())
    assert resharding.resharded(docs.limit(0), "old", 2).collect() == []
