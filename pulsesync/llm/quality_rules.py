"""Text quality rules as a ledger of failure bits.

Every rule is evaluated once per document.  The ledger stores the measurements
and one bit per failed rule, so that a policy, which is a named set of rules,
is applied later by one bitwise test, without reading a text again.  Counting
documents per bit pattern answers what each rule of a policy rejects, alone or
with others.

Words are runs of characters other than white space (space, tab to carriage
return).  Measurements per text:

* ``n_words``, and ``word_chars``, the characters inside words;
* ``n_symbols``: characters of ``#*$%&|<>``;
* ``n_lines``: lines with a word; ``n_dup_lines``: those equal to an earlier one;
* ``n_repeat_words``: words inside runs of eight words that occur twice or more.

Defined cases: a null text measures like an empty one, zero everywhere, and
fails ``few_words``.  Repeated rows give repeated ledger rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"
WINDOW = 8

# Rule number k owns bit k of ``failures``; append new rules, never reorder.
RULES: dict[str, str] = {
    "few_words": "n_words < 20",
    "repeated_words": "100 * n_repeat_words > 30 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "repeated_lines": "n_dup_lines >= 3 and 100 * n_dup_lines > 30 * n_lines",
    "word_length": "word_chars < 3 * n_words or word_chars > 12 * n_words",
}

# Published policies stay as they are; a change gets a new name.
POLICIES: dict[str, tuple[str, ...]] = {
    "base-1": ("few_words", "repeated_words"),
    "strict-1": ("few_words", "repeated_words", "many_symbols", "repeated_lines", "word_length"),
}

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")


def policy_mask(policy: str) -> int:
    """The bits of the rules that ``policy`` enforces."""
    return sum(1 << list(RULES).index(rule) for rule in POLICIES[policy])


def passes(failures: Column, policy: str) -> Column:
    return failures.bitwiseAND(F.lit(policy_mask(policy)).cast("long")) == 0


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often it is used."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """Words inside runs of WINDOW words that occur twice or more.

    Window hashes are sorted with their positions only in texts that repeat
    one; equal neighbours are the repeated windows, and the gaps between their
    positions give the number of covered words without double counting.
    """
    run = lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)])
    runs = F.when(F.size(words) >= WINDOW, F.transform(F.sequence(F.lit(0), F.size(words) - WINDOW), run))

    def covered(at: Column) -> Column:
        spans = F.transform(at, lambda p, k: F.least(F.lit(WINDOW), F.coalesce(F.get(at, k + 1) - p, F.lit(WINDOW))))
        return F.aggregate(spans, F.lit(0).cast("long"), lambda a, x: a + x)

    def repeated(pairs: Column) -> Column:
        same = lambda x, k: F.coalesce(F.get(pairs, k)["h"] == x["h"], F.lit(False))
        twins = F.filter(pairs, lambda x, k: same(x, k + 1) | (k > 0) & same(x, F.greatest(k - 1, F.lit(0))))
        return F.sort_array(F.transform(twins, lambda x: x["i"]))

    def count(hashes: Column) -> Column:
        pairs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        found = _let(pairs, lambda p: _let(repeated(p), covered))
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), found).otherwise(F.lit(0).cast("long"))

    return F.coalesce(_let(runs, count), F.lit(0).cast("long"))


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Id and measurements of every text."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda s: F.length(F.translate(s, " \t\x0b\x0c\r", "")) > 0)
    words = F.array_remove(F.split(text, SPACES), "")
    of_words = _let(words, lambda w: F.struct(F.size(w).cast("long").alias("n"), _repeated_words(w).alias("repeated")))
    of_lines = _let(lines, lambda x: F.struct(F.size(x).cast("long").alias("n"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("repeated")))
    measures = F.struct(
        of_words.alias("words"),
        F.length(F.translate(text, " \t\n\x0b\x0c\r", "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
        of_lines.alias("lines"),
    )
    # a generated row is measured before any later filter on it, so never twice
    out = docs.select(F.col(id_col), F.inline_outer(F.array(measures)))
    return out.select(
        id_col,
        F.col("words.n").alias("n_words"),
        "word_chars",
        "n_symbols",
        F.col("lines.repeated").alias("n_dup_lines"),
        F.col("words.repeated").alias("n_repeat_words"),
        F.col("lines.n").alias("n_lines"),
    )


def rule_ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Id, measurements and ``failures``, one bit per failed rule."""
    bits = [F.when(F.expr(rule), 1 << k).otherwise(0).cast("long") for k, rule in enumerate(RULES.values())]
    return measure(docs, id_col, text_col).withColumn("failures", sum(bits[1:], bits[0]))


def rule_effects(ledger: DataFrame, policy: str) -> DataFrame:
    """Per rule of ``policy``: documents it fails, and documents that only it
    rejects, which a policy without the rule would keep.

    The ledger is first reduced to one row per bit pattern.
    """
    mask = F.lit(policy_mask(policy)).cast("long")
    patterns = ledger.groupBy(F.col("failures").bitwiseAND(mask).alias("bits")).agg(F.count("*").alias("n"))
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << list(RULES).index(r)).cast("long").alias("bit")) for r in POLICIES[policy]]))
    each = patterns.select("bits", "n", rules.alias("r")).select("bits", "n", "r.rule", "r.bit")
    count = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0)).alias
    return each.groupBy("rule").agg(
        count(F.col("bits").bitwiseAND(F.col("bit")) != 0)("n_failed"),
        count(F.col("bits") == F.col("bit"))("n_only_this"),
    )


def judged_documents(spark: SparkSession, sf_dir: str, policy: str = "strict-1") -> DataFrame:
    """The ledger of all documents with the verdicts of the base rules and of ``policy``."""
    ledger = rule_ledger(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    base = passes(F.col("failures"), "base-1")
    return ledger.select(
        "doc_id",
        *MEASURES[:5],
        (~base).alias("base_failed"),
        (base & passes(F.col("failures"), policy)).alias("kept"),
        "failures",
        "n_lines",
    )
