import json
import random

import pytest
from pyspark.sql import functions as F

from pulsesync.llm import chat_format


def transcripts(spark, records):
    frame = spark.createDataFrame([(i, json.dumps(r)) for i, r in enumerate(records)], "id long, record string")
    return {r["id"]: r for r in chat_format.read_back(chat_format.formatted(frame, "id"), "id").collect()}


def test_layouts_become_the_same_turns(spark):
    """Made-up turns in six record layouts."""
    records = [
        {"messages": [{"role": "user", "content": "hi"}, {"role": "assistant", "content": "yo"}]},
        {"conversations": [{"from": "human", "value": "hi"}, {"value": "yo", "from": "gpt"}]},
        {"prompt": "hi", "response": "yo"},
        {"completion": "yo", "prompt": "hi"},
        {"instruction": "hi", "output": "yo"},
        {"instruction": "be brief", "input": "hi", "output": "yo"},
    ]
    out = transcripts(spark, records)
    for i in range(6):
        assert [tuple(t) for t in out[i]["turns"]][-2:] == [("user", "hi"), ("assistant", "yo")]
        assert out[i]["learned"] == "yo"
    assert len(out[5]["turns"]) == 3


def test_control_strings_survive_a_round_trip(spark):
    """Made-up texts built from template marks and backslashes."""
    rng = random.Random(9)
    marks = ["<|im_end|>", "<|im_start|>", "<|im_sep|>", "</s>", "[INST]", "[/INST]", "<", "\\", "|", "[", "\n", "é", "<\\|", "$1", "😀", "assistant"]
    texts = ["".join(rng.choice(marks) for _ in range(rng.randrange(0, 9))) for _ in range(300)]
    records = [{"messages": [{"role": r, "content": t} for r, t in zip(["user", "assistant", t[:3], "assistant"], [t, u, t, t], strict=True)]} for t, u in zip(texts, texts[1:] + [""], strict=True)]
    out = transcripts(spark, records)
    for i, record in enumerate(records):
        turns = [(m["role"], m["content"]) for m in record["messages"]]
        assert [tuple(t) for t in out[i]["turns"]] == turns
        assert out[i]["learned"] == "".join(t for r, t in turns if r == "assistant")
        assert out[i]["formatted"].count("<|") == 3 * len(turns) and "[INST]" not in out[i]["formatted"]


def test_unknown_layouts_stop_the_job(spark):
    with pytest.raises(Exception, match="no mapping for the layout"):
        transcripts(spark, [{"question": "hi", "reply": "yo"}])


@pytest.mark.parametrize("later", [{"role": "assistant", "value": "yo"}, {"role": "assistant", "content": None, "tool_calls": [{"name": "f"}]}, "yo"])
def test_other_fields_in_later_messages_stop_the_job(spark, later):
    """Made-up turns: the first message has a known layout, the last has not."""
    first = {"role": "user", "content": "hi"}
    with pytest.raises(Exception, match="no mapping for the layout"):
        transcripts(spark, [{"messages": [first, first, later]}])


def test_rows_by_turn_with_nulls_and_repeats(spark):
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", None), (1, 1, "assistant", "b"), (2, None, None, None)]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("formatted", F.lit("x"))
    out = {r["conv_id"]: r for r in chat_format.transcript_digests(frame).collect()}
    assert (out[1]["n_turns"], out[1]["loss_chars"], out[2]["n_turns"], out[2]["loss_chars"]) == (3, 2, 1, 0)
    assert chat_format.transcript_digests(frame.limit(0)).collect() == []
