import hashlib
import heapq
import random
import re

import pytest

from pulsesync.llm import conversation_repair as cr

SCHEMA = "conv_id long, turn long, role string, text string, audit string, place int"


def cheapest(messages):
    """Cost and edits by a search over all edits in order of cost, then letters.

    ``messages`` are (role's initial, must be deleted, truncated)."""
    waiting, done = [(0, "", 0, "")], set()
    while waiting:
        cost, edits, k, last = heapq.heappop(waiting)
        if k == len(messages) and last in ("", "a"):
            return cost, edits
        if (k, last) in done:
            continue
        done.add((k, last))
        turn = "a" if last == "u" else "u"
        heapq.heappush(waiting, (cost + 2, edits + "I", k, turn))
        if k < len(messages):
            initial, lost, cut = messages[k]
            heapq.heappush(waiting, (cost + 3, edits + "D", k + 1, last))
            if not lost:
                heapq.heappush(waiting, (cost + 2 + cut, edits + "R", k + 1, turn))
                if initial == turn or (initial == "s" and last == ""):
                    heapq.heappush(waiting, (cost + cut, edits + "K", k + 1, initial))


def described(rows):
    """A conversation's report by the plain rules."""
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda m: (m[0] is not None, m[0] or 0, m[1].encode(), m[2].encode()))
    seen, faults = set(), []
    for _, role, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]", text)
        faults.append("blank" if not words else "duplicate" if (role, text) in seen else "" if words[-1] in ".!?" else "truncated")
        seen.add((role, text))
    initials = [r[:1] for _, r, _ in rows]
    turns = {t for t, _, _ in rows if t is not None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    cost, audit = cheapest([(i, f in ("blank", "duplicate"), f == "truncated") for i, f in zip(initials, faults)])
    out, left, last = [], iter(rows), ""
    for edit in audit:
        turn = "assistant" if last == "u" else "user"
        role, text = (turn, "") if edit == "I" else next(left)[1:]
        if edit != "D":
            role = turn if edit == "R" else role
            out.append(f"{role}:{text}")
            last = role[0]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    return (gaps, *map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost, audit, hashlib.sha256("\n".join(out).encode()).hexdigest())


def made_up_conversations(seed):
    """Invented chats with every fault, repeated rows, null cells and unknown roles."""
    rng = random.Random(seed)
    texts = ["Hello there.", "Why?", "So it is!", "and then", "", " \n", None, "Yes. ", "no", "ü."]
    rows = []
    for conv in range(150):
        for turn in range(rng.randrange(1, 9)):
            role = rng.choice(["user", "assistant"] * 6 + ["system", "tool", None, ""]) if rng.random() < 0.4 else ("user", "assistant")[turn % 2]
            row = (conv, rng.choice([turn] * 9 + [None, 3]), role, rng.choice(texts))
            rows += [row] * rng.choice((1, 1, 1, 2))
    return rows + [(900, k, ("user", "assistant")[k % 2], f"message {k}.") for k in range(700) if k % 97]


def test_reports_equal_a_search_over_all_edits(spark):
    rows = made_up_conversations(4)
    got = cr.repair_report(spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(5)).collect()
    expected = {}
    for conv, *row in rows:
        expected.setdefault(conv, []).append(row)
    assert {r[0]: tuple(r[1:]) for r in got} == {conv: described(messages) for conv, messages in expected.items()}


@pytest.mark.parametrize("length", [1, 4, 40])
def test_compressed_sequences_cost_what_plain_ones_do(length):
    rng = random.Random(length)
    sequences = [bytes(rng.randrange(9) for _ in range(rng.randrange(length + 1))) for _ in range(300)]
    plain = lambda s: [("suax"[min(k // 2, 3)], k == 8, k % 2) for k in s]
    assert cr.cheapest_edits(sequences) == [cheapest(plain(s)) for s in sequences]


def test_grammar_spells_the_sequences_out():
    sequences = [b"\x01\x02" * 50, b"\x01\x02\x03", b"", b"\x01" * 9]
    short, rules = cr.compressed(sequences)
    spell = lambda s: b"".join(spell(rules[x]) if x in rules else bytes([x]) for x in s)
    assert [spell(s) for s in short] == sequences and sum(map(len, short)) < 20


def test_empty_table(spark):
    assert cr.repair_report(spark.createDataFrame([], SCHEMA)).collect() == []
