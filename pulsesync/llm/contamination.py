"""Benchmark items inside training documents.

Documents are searched for test items by containment: the share of an item's
word shingles that a document also has.  A document may be thousands of times
longer than an item, so sketches of whole documents would say nothing.  The
search therefore samples the items only.  Under a random order of all shingles,
an item's smallest one lies in the document with a probability equal to the
containment, whatever the document's length.  Each item is known by its
``SAMPLES`` smallest shingles, and a document that holds any of them is a
candidate; an item contained by 80 percent is missed less than once in a
million.  Items are partitioned by size: those of up to
``SAMPLES`` shingles are sampled completely, and those under five words are
searched by shingles of their own width.  Candidates are then confirmed on all
shingles.

Words are lower-cased runs of letters and digits.  An item under five words is
one shingle, its whole word sequence.

Defined cases: null or wordless texts and items match nothing.  Repeated rows
and null ids are treated like any other row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsesync.llm.tables import written

WIDTH = 5
SAMPLES = 9


def _words(text: str) -> Column:
    return F.array_remove(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def _grams(words: Column, widths: list[int]) -> Column:
    """Distinct hashes of all runs of each width.

    ``words`` is bound by an outer lambda, so that it is split once per text
    wherever the optimizer moves the expression.
    """

    def runs(own: Column, width: int) -> Column:
        run = lambda i: F.xxhash64(*[F.get(own, i + k) for k in range(width)])
        starts = F.sequence(F.lit(0), F.size(own) - width)
        return F.when(F.size(own) >= width, F.transform(starts, run)).otherwise(F.array().cast("array<bigint>"))

    return F.transform(F.array(words), lambda own: F.array_distinct(F.concat(*[runs(own, w) for w in widths])))[0]


def benchmark_matches(
    docs: DataFrame,
    items: DataFrame,
    percent: int = 80,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """One row per document and item that it contains by ``percent`` or more:
    both ids, the item's shingle count, the shared count and ``text_key``, a
    hash of the document's text."""
    tests = items.select(F.col(item_id_col).alias("item_id"), _words(item_text_col).alias("words")).where(F.size("words") > 0).distinct()
    # at most WIDTH rows: the run lengths that the items need
    widths = sorted(r[0] for r in tests.select(F.least(F.size("words"), F.lit(WIDTH))).distinct().collect()) or [WIDTH]
    own = F.coalesce(*[F.when(F.least(F.size("words"), F.lit(WIDTH)) == w, _grams(F.col("words"), [w])) for w in widths])
    tests = tests.select("item_id", own.alias("item_grams")).withColumn("item", F.xxhash64("item_id", "item_grams"))
    smallest = F.slice(F.array_sort(F.transform("item_grams", lambda g: F.struct(F.xxhash64(g).alias("rank"), g.alias("gram")))), 1, SAMPLES)
    samples = tests.select("item", F.explode(smallest).alias("s")).select("item", "s.gram")

    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).withColumn("text_key", F.xxhash64("text"))
    # the outer form keeps Spark from filtering by the array first, which would build it twice
    seen = texts.select("text_key", F.explode_outer(_grams(_words("text"), widths)).alias("gram"))
    candidates = written(seen.join(samples, "gram").select("text_key", "item").distinct(), "contamination/candidates")

    both = F.size(F.array_intersect(F.col("grams"), F.col("item_grams")))
    found = texts.join(candidates, "text_key").select("doc_id", "text_key", "item", _grams(_words("text"), widths).alias("grams")).join(tests, "item")
    found = found.select("doc_id", "item_id", F.size("item_grams").cast("long").alias("n_item_shingles"), both.cast("long").alias("n_shared"), "text_key")
    return found.where(100 * F.col("n_shared") >= percent * F.col("n_item_shingles"))


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document of the corpus with the benchmark items inside it."""
    return benchmark_matches(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
