"""Chat transcripts from records of many layouts.

A record is a JSON text.  The sorted paths of its fields, hashed, are the
fingerprint of its layout, and each known fingerprint selects a declarative
mapping to turns: where prompt, instruction, answer or message list lie.

Turns are written as ``<|im_start|>role<|im_sep|>text<|im_end|>``.  Inside roles
and texts, a backslash is doubled and every control string of common chat
templates gets one after its first character, so that no text can end a turn and
all of it can be restored.  ``loss`` holds the places of the assistant's texts.

Defined cases: null texts and roles are empty; a null list has no turns.  A
record of an unknown layout, or one that is not JSON, stops the job with its
fingerprint, because skipping it would lose data unseen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEP, STOP = "<|im_start|>", "<|im_sep|>", "<|im_end|>"

# what follows "<" or "[" in control strings of common chat templates
CONTROL = r"(?=\||/?s>|/?INST\]|</?SYS>>)"

# Each layout's field paths and its turns as (role, path of the text); a pair
# of a list and its fields maps to one turn per element.
LAYOUTS: dict[tuple[str, ...], tuple] = {
    ("messages", "messages.content", "messages.role"): ("messages", "role", "content"),
    ("conversations", "conversations.from", "conversations.value"): ("conversations", "from", "value"),
    ("prompt", "response"): (("user", "prompt"), ("assistant", "response")),
    ("completion", "prompt"): (("user", "prompt"), ("assistant", "completion")),
    ("instruction", "output"): (("user", "instruction"), ("assistant", "output")),
    ("input", "instruction", "output"): (("system", "instruction"), ("user", "input"), ("assistant", "output")),
}

ROLE_NAMES = {"human": "user", "gpt": "assistant", "bot": "assistant"}

TURNS = "array<struct<role:string,text:string>>"
LONG = {"maxStringLen": str(2**31 - 1)}  # texts may exceed the parser's 20 million characters


def fingerprint(paths: Column) -> Column:
    return F.xxhash64(F.array_join(F.array_sort(paths), "\n"))


def field_paths(record: Column) -> Column:
    """Names of a record's fields and, for a list of objects, of the fields of
    all of them.  Other elements between the objects count as a field ``[]``."""
    names = F.json_object_keys(record)

    def inner(name: Column) -> Column:
        items = F.filter(F.from_json(F.element_at(F.from_json(record, "map<string,string>", LONG), name), "array<string>", LONG), lambda x: x.isNotNull())
        keys = F.transform(items, lambda item: F.json_object_keys(item))
        other = F.when(F.exists(keys, lambda k: k.isNull()), F.array(F.lit("[]"))).otherwise(F.array().cast("array<string>"))
        fields = F.array_distinct(F.flatten(F.filter(keys, lambda k: k.isNotNull())))
        paths = F.when(F.size(fields) > 0, F.concat(fields, other))
        return F.transform(F.coalesce(paths, F.array().cast("array<string>")), lambda k: F.concat_ws(".", name, k))

    return F.concat(names, F.flatten(F.transform(names, inner)))


def _mapped(record: Column, layout: tuple) -> Column:
    if isinstance(layout[0], str):
        items, role, text = layout
        parsed = F.from_json(record, f"`{items}` array<struct<`{role}`:string,`{text}`:string>>", LONG)[items]
        return F.transform(parsed, lambda m: F.struct(m[role].alias("role"), m[text].alias("text")))
    parsed = F.from_json(record, ", ".join(f"`{path}` string" for _, path in layout), LONG)
    return F.array(*[F.struct(F.lit(role).alias("role"), parsed[path].alias("text")) for role, path in layout])


def turns(record: Column) -> Column:
    """A record's turns, by the mapping that its layout's fingerprint selects."""
    names = F.create_map(*[F.lit(x) for pair in ROLE_NAMES.items() for x in pair])

    def mapped(paths: Column) -> Column:
        layout = fingerprint(paths)
        found = F.coalesce(*[F.when(layout == fingerprint(F.array(*map(F.lit, known))), _mapped(record, how)) for known, how in LAYOUTS.items()])
        known = F.coalesce(*[F.when(layout == fingerprint(F.array(*map(F.lit, known))), True) for known in LAYOUTS], F.lit(False))
        unknown = F.raise_error(F.concat(F.lit("no mapping for the layout "), F.coalesce(F.array_join(paths, ", "), F.lit("(not an object)"))))
        clean = F.transform(
            F.coalesce(found, F.array().cast(TURNS)),
            lambda t: F.struct(F.coalesce(names[t["role"]], t["role"], F.lit("")).alias("role"), F.coalesce(t["text"], F.lit("")).alias("text")),
        )
        return F.when(known, clean).otherwise(unknown.cast(TURNS))

    # inside a list of one, so that the paths are found once a record
    return F.get(F.transform(F.array(field_paths(record)), mapped), F.lit(0))


def escaped(text: Column) -> Column:
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), rf"([<\[]){CONTROL}", r"$1\\")


def restored(text: Column) -> Column:
    return F.replace(F.regexp_replace(text, rf"([<\[])\\{CONTROL}", "$1"), F.lit("\\\\"), F.lit("\\"))


def formatted(records: DataFrame, id_col: str, record_col: str = "record") -> DataFrame:
    """Id, ``formatted`` transcript and ``loss``, the (start, length) in
    characters of every assistant text inside it."""
    parts = records.select(id_col, turns(F.col(record_col)).alias("turns"))
    coded = F.transform("turns", lambda t: F.struct(escaped(t["role"]).alias("role"), escaped(t["text"]).alias("text"), (t["role"] == "assistant").alias("learn")))
    parts = parts.select(id_col, coded.alias("turns"))
    whole = F.array_join(F.transform("turns", lambda t: F.concat(F.lit(START), t["role"], F.lit(SEP), t["text"], F.lit(STOP))), "")
    frame = len(START) + len(SEP) + len(STOP)
    nothing = F.array().cast("array<struct<start:int,length:int>>")

    def step(state: Column, t: Column) -> Column:
        span = F.struct((state["at"] + len(START) + F.length(t["role"]) + len(SEP)).alias("start"), F.length(t["text"]).alias("length"))
        at = state["at"] + frame + F.length(t["role"]) + F.length(t["text"])
        return F.struct(at.alias("at"), F.when(t["learn"], F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    spans = F.aggregate("turns", F.struct(F.lit(0).alias("at"), nothing.alias("spans")), step, lambda s: s["spans"])
    return parts.select(id_col, whole.alias("formatted"), spans.alias("loss"))


def read_back(transcripts: DataFrame, id_col: str) -> DataFrame:
    """Id, ``turns`` and ``learned`` text, both restored from the transcript."""
    pieces = F.filter(F.split("formatted", r"<\|im_start\|>"), lambda s: s != "")
    ends = F.lit(len(STOP))
    turn = lambda s: F.struct(
        restored(F.substring_index(s, SEP, 1)).alias("role"),
        restored(F.substring(s, F.length(F.substring_index(s, SEP, 1)) + len(SEP) + 1, F.length(s) - F.length(F.substring_index(s, SEP, 1)) - len(SEP) - ends)).alias("text"),
    )
    learned = F.array_join(F.transform("loss", lambda x: restored(F.substring(F.col("formatted"), x["start"] + 1, x["length"]))), "")
    return transcripts.select(id_col, F.transform(pieces, turn).alias("turns"), learned.alias("learned"), "formatted")


def transcript_digests(conversations: DataFrame) -> DataFrame:
    """Format all conversations, given as one row per turn, and describe each
    transcript by what can be read back from it."""
    ordered = F.array_sort(F.collect_list(F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("content"))))
    messages = F.transform("rows", lambda t: F.struct(t["role"].alias("role"), t["content"].alias("content")))
    records = conversations.groupBy("conv_id").agg(ordered.alias("rows")).select("conv_id", F.to_json(F.struct(messages.alias("messages"))).alias("record"))
    back = read_back(formatted(records, "conv_id"), "conv_id")
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(spoken, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
