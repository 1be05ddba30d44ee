"""Training sequences of fixed length with a controlled mixture of sources.

Every source is a queue of tokens.  Deficit round-robin serves the queues: each
window of ``length`` tokens owes every source its share, and what rounding
withholds is carried to the next window.  Because documents may be cut, the
debt after any number of windows has a closed form, so every task computes its
own pieces from a few totals, and a hot source needs no order across tasks.
Shares default to the sources' sizes, so that all queues end together; other
weights hold until a queue is empty, and its share then goes to the rest.

A source too small for a fair piece of every window shares a queue with others of
about its size.  They take turns inside it by the same rule, in groups of groups
if they are many, so that each keeps its share over a few windows.

Every token lands in exactly one piece.  Only the last sequence is padded.

Defined cases: a null text packs like an empty one, as its end token alone; a
null source is a queue of its own.  An empty table gives no pieces.
"""

from __future__ import annotations

import json
import os
import zlib
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsesync.llm import shingles
from pulsesync.llm.tables import written

LENGTH = 4096
END = 2
MAX_QUEUES = 64  # smaller sources share a queue
PLAIN = regex.compile("[ -~\u00a1-\u024f]+")  # words of Latin letters, on which all Unicode versions agree
TURN = 64  # tokens that the smallest member of a shared queue gets at a time
SLICE_BYTES = 8 << 20  # texts whose words are looked up together
MEMO_WORDS = 800_000  # words, and pieces of words, whose ids a worker remembers


class WordTokens:
    """Token ids of white-space separated words, remembered between texts.

    For byte-level tokenizers that drop white space and cut words by a pattern:
    the ids of a text are then those of its words in order, and a word's are those
    of its pieces.  Most new words consist of known pieces.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.cut = regex.compile(json.loads(self.tokenizer.to_str())["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"] + "| ")
        special = [regex.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = regex.compile("|".join(special) or "(?!)")  # tokens that no merge makes
        self.merger = Tokenizer(self.tokenizer.model)
        self.merger.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.words: dict[str, bytes] = {"": b""}
        self.pieces: dict[str, bytes] = {" ": b""}

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Little-endian 16-bit ids of every text."""
        words = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        known = list(map(self.words.get, distinct))
        new = [w for w, ids in zip(distinct, known) if ids is None]
        for k in range(0, len(new), 5000):
            self._learn(new[k : k + 5000])
        if new:
            known = list(map(self.words.__getitem__, distinct))
        ids = pa.array(known, pa.binary()).take(coded.indices)
        if len(self.words) > MEMO_WORDS:
            self.words = {"": b""}
        if len(self.pieces) > MEMO_WORDS:
            self.pieces = {" ": b""}
        # the words' ids lie one after another, so a text's are one slice of them
        _, ends, data = ids.buffers()
        if not len(ids) or data is None:
            return [b""] * len(texts)
        cuts = np.frombuffer(ends, np.int32)[np.asarray(words.offsets)].tolist()
        return [data[a:b].to_pybytes() for a, b in zip(cuts, cuts[1:])]

    def _learn(self, words: list[str]) -> None:
        plain = lambda text: PLAIN.fullmatch(text) and not self.special.search(text)
        if not plain(" ".join(words)):
            for word in words:
                if not plain(word):
                    self.words[word] = _packed(self.tokenizer.encode(word, add_special_tokens=False).ids)
            words = [w for w in words if w not in self.words]
        pieces = self.cut.findall(self.tokenizer.normalizer.normalize_str(" ".join(words)))
        new = list(set(pieces).difference(self.pieces))
        code = self.merger.encode(new, is_pretokenized=True, add_special_tokens=False)
        ends = (2 * np.searchsorted(np.array(code.word_ids, dtype=np.int64), np.arange(len(new)), side="right")).tolist()
        ids = _packed(code.ids)
        self.pieces.update(zip(new, (ids[a:b] for a, b in zip([0, *ends], ends)), strict=True))
        ids = [self.pieces[p] for p in pieces]
        ends = [k for k, p in enumerate(pieces) if p == " "] + [len(pieces)]
        self.words.update(zip(words, (b"".join(ids[a:b]) for a, b in zip([0, *ends], ends)), strict=True))


def _packed(ids: list[int]) -> bytes:
    return np.array(ids, dtype="<u2").tobytes()


@cache
def word_tokens(path: str) -> WordTokens:
    """One memory per Python worker, which serves all of its tasks."""
    return WordTokens(path)


class Mixture:
    """Which tokens of every queue the first ``g`` packed tokens hold."""

    def __init__(self, totals: list[int], weights: list[float] | None = None):
        weights = weights or [float(t) for t in totals]
        left, at, done = list(totals), 0, [0] * len(totals)
        self.starts, self.spans, self.below, self.rates = [], [], [], []
        while any(left):
            rounds = min(n / w for n, w in zip(left, weights, strict=True) if n)
            take = [min(n, n if n <= rounds * w else round(rounds * w)) for n, w in zip(left, weights, strict=True)]
            sums = lambda xs: [sum(xs[:k]) for k in range(len(xs) + 1)]
            self.starts.append(at)
            self.spans.append(sum(take))
            self.below.append(sums(done))
            self.rates.append(sums(take))
            at += sum(take)
            left = [n - t for n, t in zip(left, take, strict=True)]
            done = [n + t for n, t in zip(done, take, strict=True)]
        self.total = at

    def below_queue(self, queue: int, g: int) -> int:
        """Tokens of the queues before ``queue`` among the first ``g``."""
        g = min(g, self.total)
        k = bisect_right(self.starts, g) - 1
        return self.below[k][queue] + (g - self.starts[k]) * self.rates[k][queue] // self.spans[k]

    def served(self, queue: int, g: int) -> int:
        return self.below_queue(queue + 1, g) - self.below_queue(queue, g)

    def window_of(self, queue: int, position: int, length: int) -> int:
        """The window that holds a queue's token."""
        k = 0
        while k + 1 < len(self.starts) and self.below[k + 1][queue + 1] - self.below[k + 1][queue] <= position:
            k += 1
        done = self.below[k][queue + 1] - self.below[k][queue]
        rate = self.rates[k][queue + 1] - self.rates[k][queue]
        window = (self.starts[k] + (position - done) * self.spans[k] // rate) // length
        while window and self.served(queue, window * length) > position:
            window -= 1
        while self.served(queue, (window + 1) * length) <= position:
            window += 1
        return window

    def pieces(self, queue: int, position: int, n: int, length: int) -> Iterator[tuple[int, int, int, int]]:
        """(start, length, window, offset) of a document's pieces."""
        start, window = 0, self.window_of(queue, position, length)
        while start < n:
            first, last = self.served(queue, window * length), self.served(queue, (window + 1) * length)
            size = min(n - start, last - position - start)
            if size > 0:
                before = self.below_queue(queue, (window + 1) * length) - self.below_queue(queue, window * length)
                yield start, size, window, before + position + start - first
                start += size
            window += 1


Route = list[tuple[Mixture, int, int]]  # mixture, queue in it and its window's length, from the source's own queue up


def _grouped(sizes: list[tuple[str, int]]) -> list[list[tuple[str, int]]]:
    """Neighbours in groups with 1/MAX_QUEUES of the tokens each; the last may have fewer."""
    every, held, groups = sum(n for _, n in sizes), 0, [[]]
    for source, n in sizes:
        if held * MAX_QUEUES >= every:
            groups.append([])
            held = 0
        groups[-1].append((source, n))
        held += n
    return groups


def source_routes(sizes: dict[str, int], length: int, weights: dict[str, float] | None = None) -> dict[str, Route]:
    """How every source's tokens get into the windows."""
    tokens = lambda group: sum(n for _, n in group)
    ordered = sorted(sizes.items(), key=lambda s: (-s[1], s[0]))
    if weights:
        groups = [[(s, sizes[s])] if s in sizes else [] for s in weights] + [[s for s in ordered if s[0] not in weights]]
    else:
        groups = _grouped(ordered)
        if len(groups) > 1 and 1024 * tokens(groups[-1]) < tokens(ordered):
            groups[-2:] = [groups[-2] + groups[-1]]  # too little for a queue of its own
    routes: dict[str, Route] = {}
    waiting = [(groups, [*weights.values(), 1.0] if weights else None, length, [])]
    while waiting:
        groups, shares, window, above = waiting.pop()
        mixture = Mixture([tokens(group) for group in groups], shares)
        for queue, group in enumerate(groups):
            route = [(mixture, queue, window), *above]
            if len(group) == 1:
                routes[group[0][0]] = route
            elif group:
                inner = _grouped(group)
                waiting.append((inner, None, -(-TURN * tokens(group) // min(map(tokens, inner))), route))
    return routes


def routed_pieces(route: Route, position: int, n: int) -> list[tuple[int, int, int, int]]:
    """(start, length, window, offset) of the pieces of a source's document."""
    *inner, (mixture, queue, length) = route
    runs = [(0, position, n)]
    for turns, member, turn in inner:
        placed: list[tuple[int, int, int]] = []
        for start, at, size in runs:
            for first, part, window, offset in turns.pieces(member, at, size, turn):
                to = window * turn + offset
                if placed and placed[-1][1] + placed[-1][2] == to:
                    placed[-1] = (*placed[-1][:2], placed[-1][2] + part)
                else:
                    placed.append((start + first, to, part))
        runs = placed
    pieces: list[tuple[int, int, int, int]] = []
    for start, at, size in runs:
        pieces += [(start + first, *piece) for first, *piece in mixture.pieces(queue, at, size, length)]
    return pieces


def _token_batches(tokenizer: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokens(tokenizer)
        part = TaskContext.get().partitionId()
        before: dict[str, int] = defaultdict(int)
        for batch in batches:
            for a, b in shingles.slices(batch.column(1), SLICE_BYTES):
                rows = batch.slice(a, b - a)
                ids = [x + END.to_bytes(2, "little") for x in words.encode(rows.column(1))]
                sources, starts = rows.column(2).to_pylist(), []
                for source, x in zip(sources, ids, strict=True):
                    starts.append(before[source])
                    before[source] += len(x) // 2
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column(0),
                        rows.column(2),
                        pa.array([part] * len(ids), pa.int32()),
                        pa.array(starts, pa.int64()),
                        pa.array([len(x) // 2 for x in ids], pa.int64()),
                        pa.array(ids, pa.binary()),
                    ],
                    names=["id", "source", "part", "before", "n", "ids"],
                )

    return run


def _piece_batches(routes: dict[str, Route]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner, rows = [], []
            sources, positions, codes = (batch.column(k).to_pylist() for k in (1, 2, 3))
            for i, (source, position, code) in enumerate(zip(sources, positions, codes, strict=True)):
                ids = np.frombuffer(code, dtype="<u2")
                for start, size, window, offset in routed_pieces(routes[source], position, len(ids)):
                    crc = zlib.crc32(ids[start : start + size].astype("<u4").tobytes())
                    owner.append(i)
                    rows.append((start, size, crc, len(ids), window, offset))
            columns = np.array(rows, dtype=np.int64).reshape(-1, 6).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(owner, pa.int64())), *(pa.array(c) for c in columns)],
                names=["id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"],
            )

    return run


def packed_pieces(
    docs: DataFrame,
    tokenizer: str,
    length: int = LENGTH,
    weights: dict[str, float] | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """One row per piece: the document's id, ``start`` and ``length`` inside its
    tokens, their ``ids_crc32``, the document's token count, the sequence and
    the piece's ``offset`` there.

    ``tokenizer`` is the file of a tokenizer that drops white space and has up
    to 65,536 ids.  ``weights`` gives the token shares of named sources, each at
    least 1/1,024 of all; the sources it leaves out share one queue of weight 1.
    The driver and the tasks hold one entry per source.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("source"))
    if weights and (len(weights) > MAX_QUEUES or 1024 * min(weights.values()) < sum(weights.values()) + 1):
        raise ValueError("name at most 64 sources, each with 1/1024 of the weight or more")

    kind = dict(texts.dtypes)["id"]
    tokens = texts.select("id", "text", "source").mapInArrow(_token_batches(tokenizer), f"id {kind}, source string, part int, before bigint, n bigint, ids binary")
    tokens = written(tokens, "packing/tokens")
    held = tokens.groupBy("source", "part").agg(F.sum("n").alias("held"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = written(held.select("source", "part", "held", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("base")), "packing/bases")
    sizes = dict(map(tuple, bases.groupBy("source").agg(F.sum("held")).collect()))  # one row per source

    placed = tokens.join(bases.select("source", "part", "base"), ["source", "part"])
    return placed.select("id", "source", (F.col("base") + F.col("before")).alias("position"), "ids").mapInArrow(
        _piece_batches(source_routes(sizes, length, weights)),
        f"id {kind}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint",
    ).withColumnRenamed("id", id_col)


def packed_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of up to 4,096 tokens."""
    return packed_pieces(spark.read.parquet(f"{sf_dir}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
