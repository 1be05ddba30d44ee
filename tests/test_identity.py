"""Identity groups equal connected components found by union-find."""

from collections import defaultdict

import duckdb
import pytest

from oracle import data_dir
from pulsesync.operators.components import component_labels
from pulsesync.plans import identity


def union_find_groups(source):
    acc = duckdb.sql(f"select id, email from '{source}/accounts.parquet'").fetchall()
    rec = duckdb.sql(f"select record_id, slack_id, email from '{source}/sync_records.parquet'").fetchall()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    def usable(s):
        return s is not None and s != ""

    for i, e in acc:
        union(("A", i), ("I", i))
        if usable(e):
            union(("A", i), ("E", e))
    for r, s, e in rec:
        find(("R", r))
        if usable(s):
            union(("R", r), ("I", s))
        if usable(e):
            union(("R", r), ("E", e))
    accounts, records, smallest = defaultdict(int), defaultdict(int), {}
    for i, _ in acc:
        root = find(("A", i))
        accounts[root] += 1
        smallest[root] = min(smallest.get(root, i), i)
    for r, _, _ in rec:
        records[find(("R", r))] += 1
    return {i: (smallest[find(("A", i))], accounts[find(("A", i))], records[find(("A", i))]) for i, _ in acc}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_groups_match_union_find(spark, scale):
    source = data_dir(scale)
    got = {r["id"]: (r["group_id"], r["group_accounts"], r["group_records"]) for r in identity.account_identity_groups(spark, source).collect()}
    assert got == union_find_groups(source)


def test_long_chain_is_one_component(spark):
    # a path 0-1-2-...-199 with node names out of order
    edges = [(f"n{(i * 7919) % 200:03d}", f"n{((i + 1) * 7919) % 200:03d}") for i in range(199)]
    df = spark.createDataFrame(edges, "u string, v string")
    labels = {r["node"]: r["label"] for r in component_labels(df).collect()}
    assert len(labels) == 200
    assert set(labels.values()) == {"n000"}


def test_separate_components_keep_their_minimum(spark):
    df = spark.createDataFrame([("b", "c"), ("c", "a"), ("x", "y"), ("z", "z")], "u string, v string")
    labels = {r["node"]: r["label"] for r in component_labels(df).collect()}
    assert labels == {"a": "a", "b": "a", "c": "a", "x": "x", "y": "x", "z": "z"}
