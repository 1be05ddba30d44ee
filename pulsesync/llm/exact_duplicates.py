"""Exact duplicate texts by naming blocks with integers.

Two texts are equal when they are identical after every run of white space
became one space.  Instead of comparing whole texts, the job gives them names:

1. Each text is cut into blocks of 4,096 characters.  The distinct blocks are
   sorted and numbered, so that equal blocks, and only those, share a number.
2. The numbers of neighbouring blocks are paired, and the distinct pairs are
   numbered in the same way.  This repeats until every text has one number.

Texts of the same number of rounds are equal exactly when their numbers are.
The number of rounds grows with the logarithm of the longest text.

Texts are shuffled once, for the sorting, after each task merged its repeated
blocks; so a text with a third of all rows costs no more than any other.
Documents find their blocks' numbers by a 128-bit hash.  The job checks that no
two different blocks share one, and hashes anew if they do.

Defined cases: a null text is an empty one.  Rows that share an id stay or go
together if their texts are equal.  A null id stays only if its whole group has
none.  An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsesync.llm.tables import written

BLOCK = 4096


def normalized(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _blocks(text: Column) -> Column:
    cut = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))
    return F.when(text == "", F.array(F.lit(""))).otherwise(cut)


def block_hash(block: Column, seed: int) -> Column:
    return F.struct(F.xxhash64(F.lit(seed), block).alias("a"), F.xxhash64(F.lit(seed), F.lit(seed), block).alias("b"))


def _numbered(things: DataFrame) -> DataFrame:
    """The distinct rows of ``things``, sorted in every partition, and their numbers."""
    return things.distinct().sortWithinPartitions(*things.columns).withColumn("name", F.monotonically_increasing_id())


def _named_blocks(texts: DataFrame, hashed: Callable[[Column, int], Column]) -> tuple[DataFrame, int]:
    """``hash, name`` of every distinct block, and the seed that told all blocks apart."""
    blocks = texts.select(F.explode(_blocks(F.col("text"))).alias("block"))
    for seed in count():
        names = written(_numbered(blocks).select(hashed(F.col("block"), seed).alias("hash"), "name"), "exact_duplicates/blocks")
        if names.groupBy("hash").count().where("count > 1").isEmpty():
            return names, seed


def _paired(pieces: DataFrame) -> DataFrame:
    """One number for every two neighbours; the last may have no partner."""
    of = lambda side: F.max(F.when(F.col("place") % 2 == side, F.col("name")))
    halved = pieces.groupBy("row", F.ceil(F.col("pieces") / 2).alias("pieces"), F.floor(F.col("place") / 2).alias("place"))
    pairs = written(halved.agg(of(0).alias("left"), F.coalesce(of(1), F.lit(-1)).alias("right")), "exact_duplicates/pairs")
    names = written(_numbered(pairs.select("left", "right")), "exact_duplicates/pair_names")
    return pairs.join(names, ["left", "right"]).select("row", "pieces", "place", "name")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", hashed: Callable[[Column, int], Column] = block_hash) -> DataFrame:
    """One row per document: id, ``keep_id`` (the smallest id with its text),
    ``group_size``, ``kept`` and ``text_sha256`` of the normalized text."""
    texts = docs.select(F.col(id_col).alias("id"), normalized(F.col(text_col)).alias("text"))
    names, seed = _named_blocks(texts, hashed)
    hashes = F.transform(_blocks(F.col("text")), lambda b: hashed(b, seed))
    rows = written(texts.select(F.monotonically_increasing_id().alias("row"), "id", F.sha2("text", 256).alias("text_sha256"), hashes.alias("hashes")), "exact_duplicates/rows")

    longest = rows.agg(F.max(F.size("hashes"))).first()[0] or 0
    pieces = rows.select("row", F.size("hashes").cast("bigint").alias("pieces"), F.posexplode("hashes").alias("place", "hash")).join(names, "hash")
    pieces = written(pieces.select("row", "pieces", F.col("place").cast("bigint").alias("place"), "name"), "exact_duplicates/names")
    rounds = (longest - 1).bit_length() if longest else 0
    whole = [pieces.where("pieces = 1").select("row", F.lit(0).alias("round"), "name")]
    for k in range(rounds):
        pieces = written(_paired(pieces.where("pieces > 1")), "exact_duplicates/names")
        whole.append(pieces.where("pieces = 1").select("row", F.lit(k + 1).alias("round"), "name"))
    identities = whole[0]
    for more in whole[1:]:
        identities = identities.unionByName(more)

    named = written(rows.drop("hashes").join(identities, "row"), "exact_duplicates/identities")
    # written, so that Spark can split the join of a group with very many rows
    groups = written(named.groupBy("round", "name").agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size")), "exact_duplicates/groups")
    return named.join(groups, ["round", "name"]).select(
        F.col("id").alias(id_col), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def distinct_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents, with the one that stays of each group of equal texts."""
    return exact_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
