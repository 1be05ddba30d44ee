import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from pulsesync.llm import packing

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def made_up_docs():
    rng = random.Random(4)
    words = ["Hello", "it's", "ὈΔΥΣΣΕΎΣ", "naïve", "42", "a\x1cb", "x y", "<|endoftext|>", "ing", "é"]
    texts = [" ".join(rng.choice(words) for _ in range(rng.choice([0, 3, 40, 900]))) for _ in range(90)]
    rows = [(i, t, rng.choice(["big", "big", "big", "small", None])) for i, t in enumerate(texts)]
    return [*rows, (90, None, "big"), (91, "last " * 30_000, "small"), (92, " \n", "rare")]


def ids_of(text, tokenizer=Tokenizer.from_file(TOKENIZER)):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END]


@pytest.mark.parametrize("weights", [None, {"big": 3.0, "small": 1.0}])
def test_every_token_lies_in_one_piece_and_windows_are_full(spark, weights):
    rows = made_up_docs()
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(4)
    pieces = packing.packed_pieces(docs, TOKENIZER, weights=weights).collect()
    held = {i: 0 for i, _, _ in rows}
    tokens = {i: ids_of(t) for i, t, _ in rows}
    for p in sorted(pieces, key=lambda p: (p["doc_id"], p["start"])):
        ids = tokens[p["doc_id"]]
        assert p["start"] == held[p["doc_id"]] and p["doc_tokens"] == len(ids) and p["length"] > 0
        held[p["doc_id"]] += p["length"]
        assert p["ids_crc32"] == zlib.crc32(np.array(ids[p["start"] : p["start"] + p["length"]], dtype="<u4").tobytes())
    assert held == {i: len(t) for i, t in tokens.items()}

    windows = {}
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == windows.get(p["sequence_id"], 0)
        windows[p["sequence_id"]] = p["offset"] + p["length"]
    total = sum(map(len, tokens.values()))
    assert sorted(windows) == list(range(-(-total // 4096)))
    assert all(n == 4096 for w, n in windows.items() if w < len(windows) - 1)


def test_windows_follow_the_weights_until_a_queue_is_empty():
    mixture = packing.Mixture([50_000, 9_000, 400_000], [1.0, 2.0, 1.0])
    for window in range(4):
        counts = [mixture.served(q, (window + 1) * 4096) - mixture.served(q, window * 4096) for q in range(3)]
        assert sum(counts) == 4096
        assert window > 3 or abs(counts[1] - 2048) <= 1 and abs(counts[0] - 1024) <= 1
    assert [mixture.served(q, mixture.total) for q in range(3)] == [50_000, 9_000, 400_000]


@pytest.mark.parametrize("sizes", [[5_000] * 100, [300_000, *range(200, 6_000, 20)], [90] * 5_000, [2_000_000, 700, 5]])
def test_small_sources_keep_their_share(sizes):
    routes = packing.source_routes({str(k): n for k, n in enumerate(sizes)}, 4096)
    total, filled, cuts = sum(sizes), {}, 0
    for k, n in enumerate(sizes):
        served = 0
        for start, size, window, offset in packing.routed_pieces(routes[str(k)], 0, n):
            at = window * 4096 + offset
            assert start == served and size > 0
            assert abs(served - at * n / total) < 400  # never far from its share of what is packed so far
            filled[at] = size
            served += size
            cuts += 1
        assert served == n
    end = 0
    for at in sorted(filled):
        assert at == end
        end += filled[at]
    assert end == total and cuts < total / 16


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert packing.packed_pieces(docs, TOKENIZER).collect() == []
