"""Cheapest repair of conversations with lost, doubled or broken messages.

A sound conversation may start with a system message; then users and assistants
take turns, and an assistant has the last word.  Messages can be kept, given the
other role, deleted or inserted, each at a cost, and the job finds the cheapest
edits.  It needs only each message's role and fault, which is one of nine
symbols, so conversations become short strings that many of them share:

1. Re-Pair compresses a batch of such strings into a grammar: the most frequent
   pair of neighbours becomes a new symbol, again and again.
2. Every symbol gets one matrix: the least cost, and its edits, to get from each
   state of a conversation to each other one.  A rule's matrix is the min-plus
   product of its two parts', so each repeated passage is solved once.
3. A conversation is the product of the few symbols that are left of it.

The edits are spelled with one letter each, K(eep), R(erole), D(elete) and
I(nsert).  They are kept as ropes, pairs of shorter ropes, and written out only
to settle ties: equal costs go to the letters that sort first.

Messages are sorted and streamed, first without their texts to find the edits,
then with them to apply the edits.  A task never holds a conversation's texts.

Defined cases: a null role or text is an empty one, and an empty role is like an
unknown one: it cannot be kept.  Null turns come first; messages of one turn go
by role and the start of their text.  An empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from pulsesync.llm.tables import written

BATCH = 20_000  # conversations that share a grammar
GAP = 255  # separates conversations in a batch; no symbol
SPACES = " \t\n\x0b\x0c\r"

START, SYSTEM, USER, ASSISTANT = range(4)  # whose message came last
FOLLOWS = {("s", START): SYSTEM, ("u", START): USER, ("u", SYSTEM): USER, ("u", ASSISTANT): USER, ("a", USER): ASSISTANT}
NEXT_ROLE = ["user", "user", "assistant", "user"]
SOUND = {"su", "ua", "au"}
INITIALS = "suax"  # x: any other role
PLAN = ["id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]

Rope = str | tuple["Rope", "Rope"]
Matrix = list[list[tuple[int, Rope] | None]]


def spelled(rope: Rope) -> str:
    letters, waiting = [], [rope]
    while waiting:
        top = waiting.pop()
        if isinstance(top, str):
            letters.append(top)
        else:
            waiting += (top[1], top[0])
    return "".join(letters)


def product(a: Matrix, b: Matrix) -> Matrix:
    """Cheapest ways through ``a`` and then ``b``."""
    out: Matrix = []
    for row in a:
        cells = []
        for to in range(4):
            ways = [(x[0] + y[0], (x[1], y[1])) for x, y in ((row[k], b[k][to]) for k in range(4)) if x and y]
            least = min((cost for cost, _ in ways), default=0)
            ties = [rope for cost, rope in ways if cost == least]
            # of equal cost, none can be the beginning of another: it would have fewer inserts
            cells.append((least, ties[0] if len(ties) == 1 else min(map(spelled, ties))) if ties else None)
        out.append(cells)
    return out


def _inserts() -> Matrix:
    """Getting from state to state by inserted messages alone."""
    out: Matrix = [[(0, "") if a == b else None for b in range(4)] for a in range(4)]
    for a in range(4):
        at = a
        for k in (1, 2):
            at = FOLLOWS[NEXT_ROLE[at][0], at]
            out[a][at] = out[a][at] or (2 * k, "I" * k)
    return out


def _symbols() -> list[Matrix]:
    """Inserts and then one message, for each role's initial, whole and truncated, and for one to be deleted."""
    deleted: Matrix = [[(3, "D") if a == b else None for b in range(4)] for a in range(4)]
    out = []
    for initial in INITIALS:
        for truncated in (0, 1):
            edits = [list(row) for row in deleted]
            for state in range(4):
                edits[state][FOLLOWS[NEXT_ROLE[state][0], state]] = (2 + truncated, "R")
                if (initial, state) in FOLLOWS:
                    edits[state][FOLLOWS[initial, state]] = (truncated, "K")
            out.append(product(_inserts(), edits))
    return [*out, product(_inserts(), deleted)]


SYMBOLS = _symbols()
DELETED = len(SYMBOLS) - 1


def compressed(sequences: list[bytes]) -> tuple[list[bytes], dict[int, tuple[int, int]]]:
    """The sequences in terms of a shared grammar, and its rules (Re-Pair)."""
    text, rules = bytes([GAP]).join(sequences), {}
    for symbol in range(len(SYMBOLS), GAP):
        codes = np.frombuffer(text, np.uint8).astype(np.int64)
        inside = (codes[1:] != GAP) & (codes[:-1] != GAP)
        counts = np.bincount((codes[:-1] * 256 + codes[1:])[inside], minlength=1)
        pair = int(counts.argmax())
        if counts[pair] < 2:
            break
        rules[symbol] = divmod(pair, 256)
        text = text.replace(bytes(rules[symbol]), bytes([symbol]))
    return text.split(bytes([GAP])), rules


def cheapest_edits(sequences: list[bytes]) -> list[tuple[int, str]]:
    """Cost and edits of every sequence of symbols."""
    distinct = list(dict.fromkeys(sequences))
    short, rules = compressed(distinct)
    matrices = dict(enumerate(SYMBOLS))
    for symbol, (a, b) in rules.items():
        matrices[symbol] = product(matrices[a], matrices[b])
    found = {}
    for sequence, symbols in zip(distinct, short, strict=True):
        parts = [matrices[s] for s in symbols] + [_inserts()]
        while len(parts) > 1:
            parts = [product(*parts[k : k + 2]) if k + 1 < len(parts) else parts[k] for k in range(0, len(parts), 2)]
        ends = [parts[0][START][to] for to in (START, ASSISTANT) if parts[0][START][to]]
        found[sequence] = min((cost, spelled(rope)) for cost, rope in ends)
    return [found[s] for s in sequences]


def _stream(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    return chain.from_iterable(zip(*(c.to_pylist() for c in batch.columns), strict=True) for batch in batches)


def _examined(conversation: Iterable[tuple]) -> tuple[bytes, list[int]]:
    """A conversation's symbols, and how many turns are missing and messages are
    blank, duplicate, truncated or out of order."""
    symbols, seen, turns, before = bytearray(), set(), set(), ""
    counts = {"gaps": 0, "blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0}
    for _, turn, initial, digest, fault in conversation:
        turns.add(turn)
        if fault != "blank" and digest in seen:
            fault = "duplicate"
        seen.add(digest)
        if fault:
            counts[fault] += 1
        if before and before + initial not in SOUND:
            counts["illegal"] += 1
        before = initial
        symbols.append(DELETED if fault in ("blank", "duplicate") else 2 * INITIALS.index(initial) + (fault == "truncated"))
    turns.discard(None)
    if turns:
        counts["gaps"] = max(turns) - min(turns) + 1 - len(turns)
    return bytes(symbols), list(counts.values())


def _plan_batches(kind: pa.DataType):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversations = ((key, *_examined(rows)) for key, rows in groupby(_stream(batches), itemgetter(0)))
        while some := list(islice(conversations, BATCH)):
            keys, sequences, counts = zip(*some, strict=True)
            costs, audits = zip(*cheapest_edits(list(sequences)), strict=True)
            numbers = [pa.array(c, pa.int64()) for c in (*zip(*counts, strict=True), costs)]
            yield pa.RecordBatch.from_arrays([pa.array(keys, kind), *numbers, pa.array(audits, pa.string())], names=PLAN)

    return run


def _edited(conversation: Iterator[tuple]) -> Iterator[tuple]:
    """The repaired messages; the first row brings the edits, the others the messages."""
    key, _, audit = next(conversation)
    last, place = START, 0
    for edit in audit:
        _, role, text = (key, NEXT_ROLE[last], "") if edit == "I" else next(conversation)
        if edit != "D":
            role = NEXT_ROLE[last] if edit == "R" else role
            last = FOLLOWS[role[0], last]
            yield key, place, role, text
            place += 1


def _repair_batches(kind: pa.DataType):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(_edited(messages) for _, messages in groupby(_stream(batches), itemgetter(0)))
        while some := list(islice(rows, 256)):
            columns = zip(*some, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (kind, pa.int64(), pa.string(), pa.string()), strict=True)], names=["id", "place", "role", "text"])

    return run


def _hash_batches(kind: pa.DataType):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, messages in groupby(_stream(batches), itemgetter(0)):
            whole = hashlib.sha256()
            for _, place, role, text in messages:
                whole.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            yield pa.RecordBatch.from_arrays([pa.array([key], kind), pa.array([whole.hexdigest()])], names=["id", "repaired_sha256"])

    return run


def _messages(conversations: DataFrame, id_col: str) -> DataFrame:
    """Messages with what sorts them inside a turn."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    return conversations.select(F.col(id_col).alias("id"), "turn", role.alias("role"), text.alias("text"), F.substring(text, 1, 64).alias("start"), digest.alias("digest"))


def repair_plans(conversations: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """One row per conversation: how many turns are missing (``gaps``), messages
    with each fault and neighbours out of order (``illegal``), the least ``cost``
    of a repair and its edits (``audit``)."""
    messages = _messages(conversations, id_col)
    stripped = F.rtrim(F.col("text"), F.lit(SPACES))
    fault = F.when(stripped == "", "blank").when(~F.right(stripped, F.lit(1)).isin(".", "!", "?"), "truncated")
    initial = F.left("role", F.lit(1))
    initial = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    light = messages.select("id", "turn", initial.alias("initial"), "digest", fault.alias("fault"), "role", "start")
    ordered = light.repartition("id").sortWithinPartitions("id", "turn", "role", "start", "digest").drop("role", "start")
    kind = dict(light.dtypes)["id"]
    plans = ordered.mapInArrow(_plan_batches(to_arrow_type(light.schema["id"].dataType)), f"id {kind}, " + ", ".join(f"{c} bigint" for c in PLAN[1:-1]) + ", audit string")
    return written(plans, "conversation_repair/plans").withColumnRenamed("id", id_col)


def repaired_messages(conversations: DataFrame, plans: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """``id, place, role, text`` of the messages after the planned edits; those
    of a conversation follow each other."""
    messages = _messages(conversations, id_col).withColumn("edits", F.lit(False))
    edits = plans.select(F.col(id_col).alias("id"), F.col("audit").alias("text"), F.lit(True).alias("edits"))
    ordered = messages.unionByName(edits, allowMissingColumns=True).repartition("id").sortWithinPartitions("id", F.desc("edits"), "turn", "role", "start", "digest")
    kind = dict(messages.dtypes)["id"]
    return ordered.select("id", "role", "text").mapInArrow(_repair_batches(to_arrow_type(messages.schema["id"].dataType)), f"id {kind}, place bigint, role string, text string")


def repair_report(conversations: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """The plans, with the SHA-256 of each repaired conversation (``role:text``, one message a line)."""
    plans = repair_plans(conversations, id_col)
    repaired = repaired_messages(conversations, plans, id_col)
    kind = repaired.schema["id"].dataType
    hashes = repaired.mapInArrow(_hash_batches(to_arrow_type(kind)), f"id {kind.simpleString()}, repaired_sha256 string")
    nothing = hashlib.sha256().hexdigest()
    joined = plans.join(hashes, plans[id_col].eqNullSafe(hashes["id"]), "left").drop("id")
    return joined.withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.lit(nothing)))
