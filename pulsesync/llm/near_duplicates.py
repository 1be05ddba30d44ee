"""Near-duplicate documents by banded MinHash and odd sketches.

Two documents are linked when the Jaccard similarity of their word-shingle
sets reaches a threshold; the groups are the connected components of the
links.  The job runs in these steps:

1. Each text becomes a MinHash signature, cut into bands, and an odd sketch:
   the smallest hash of each of 1,024 bins flips one bit of a 1,024-bit parity
   map.  Two maps' XOR counts the samples that only one text has, which
   estimates a high similarity closely from 128 bytes.  A second map takes every
   shingle: its XOR never counts more bits than the sets differ in shingles, so
   it rules out pairs of short texts exactly.
2. Texts with equal shingle sets collapse to one, so a group of exact copies
   costs one row from here on, however often its rows repeat.
3. Texts that share a band are candidates.  Each is compared with a few pivots
   of its band: the most connected member and some that a hash picks.  This
   takes a few pairs per row and joins nearly all of a large group.
4. In bands with members that are not in the main pivot's component, those
   members are compared with the rest of the band.  The parity maps rule out
   most pairs and full shingle sets decide, both inside the join, so that it
   gives new links only and no candidates.

A link is missed only if no band agrees (below one in a million at the
threshold).  Nothing caps bands, groups or partners, and no step gathers a
group in one task: Spark sorts, spills and splits the joins.

Defined cases: a null or blank text has no shingles and stays alone.  A null
id gets a null component and is kept.  Each row goes by its own text, also if it
shares its id with others.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsesync.llm import shingles
from pulsesync.llm.tables import written
from pulsesync.operators.components import component_labels

ROWS_PER_BAND = 5
SKETCH_BITS = 1024
PIVOTS = 4
MISS = 1e-6  # chance that two texts at the threshold share no band


def band_count(percent: int) -> int:
    """Bands needed so that a pair at the threshold is missed once in 1/MISS."""
    return math.ceil(math.log(MISS) / math.log1p(-((percent / 100) ** ROWS_PER_BAND)))


def _signatures(sets: list[np.ndarray], bands: int) -> np.ndarray:
    """One 64-bit key per set and band, from ROWS_PER_BAND smallest hashes."""
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    values = (np.concatenate(sets) >> np.uint64(17)).astype(np.uint32)
    rng = np.random.default_rng(1)
    factors = rng.integers(0, 1 << 31, bands * ROWS_PER_BAND, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    masks = rng.integers(0, 1 << 32, bands * ROWS_PER_BAND, dtype=np.uint32)
    keys = np.empty((len(sets), bands), dtype=np.uint64)
    for band in range(bands):
        key = np.full(len(sets), band, dtype=np.uint64)
        for k in range(band * ROWS_PER_BAND, (band + 1) * ROWS_PER_BAND):
            mixed = (values ^ masks[k]) * factors[k]
            mixed = (mixed ^ (mixed >> np.uint32(15))) * factors[k - 1]
            key = shingles.mix(key * np.uint64(31) + np.minimum.reduceat(mixed, starts))
        keys[:, band] = key
    return keys


def parity_map(values: np.ndarray) -> np.ndarray:
    """Bitmap in which every value flips one bit, as 64-bit words."""
    bits = np.bincount((shingles.mix(values) % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.int64)


def odd_sketch(values: np.ndarray) -> np.ndarray:
    """Parity map of the smallest hash of every bin."""
    bins = values >> np.uint64(54)
    return parity_map(values[np.concatenate([[True], bins[1:] != bins[:-1]])])


def _identity(grams: np.ndarray) -> bytes | None:
    return hashlib.blake2b(grams.tobytes(), digest_size=16).digest() if len(grams) else None


def _sketch_batches(width: int, bands: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in shingles.slices(batch.column(1)):
                texts = batch.column(1).slice(a, b - a).cast(pa.binary()).to_pylist()
                sets = shingles.shingle_sets([t or b"" for t in texts], width)
                full = [i for i, s in enumerate(sets) if len(s)]
                keys = [None] * len(sets)
                if full:
                    for i, row in zip(full, _signatures([sets[i] for i in full], bands).view(np.int64), strict=True):
                        keys[i] = row
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(a, b - a),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array(map(_identity, sets), pa.binary()),
                        pa.array(keys, pa.list_(pa.int64())),
                        pa.array([odd_sketch(s) if len(s) else None for s in sets], pa.list_(pa.int64())),
                        pa.array([parity_map(s) if len(s) else None for s in sets], pa.list_(pa.int64())),
                    ],
                    names=["id", "n", "same", "bands", "sketch", "parity"],
                )

    return run


def _set_batches(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in shingles.slices(batch.column(0)):
                texts = batch.column(0).slice(a, b - a).cast(pa.binary()).to_pylist()
                sets = shingles.shingle_sets([t or b"" for t in texts], width)
                arrays = pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([pa.array(map(_identity, sets), pa.binary()), arrays], names=["same", "grams"])

    return run


def _differing_bits(map_a: str, map_b: str) -> Column:
    return sum((F.bit_count(F.col(map_a)[i].bitwiseXOR(F.col(map_b)[i])) for i in range(SKETCH_BITS // 64)), F.lit(0))


def within_reach(map_a: str, map_b: str, n_a: str, n_b: str, percent: int) -> Column:
    """False only for sets that surely differ too much for ``percent``.

    At the threshold, two sets differ in (100 - percent) / (100 + percent) of
    their added sizes, and their parity maps in no more bits than that.
    """
    return (100 + percent) * _differing_bits(map_a, map_b) <= (100 - percent) * (F.col(n_a) + F.col(n_b))


def may_reach(sketch_a: str, sketch_b: str, n_a: str, n_b: str, percent: int) -> Column:
    """Whether two odd sketches leave a similarity of ``percent`` possible.

    The limit is the bit count expected at the threshold plus five standard
    deviations, so the filter loses no real link in practice.
    """
    apart = 1 - percent / 100
    union = (F.col(n_a) + F.col(n_b)) / (1 + percent / 100)
    used = F.lit(float(SKETCH_BITS)) * (1 - F.exp(-union / SKETCH_BITS))
    shared_bin = 1 - F.exp(-union / SKETCH_BITS)
    differing = used * apart * (1 + shared_bin)
    spread = 2 * F.sqrt(used * apart * shared_bin) + F.sqrt(differing * differing / SKETCH_BITS)
    limit = SKETCH_BITS / 2 * (1 - F.exp(-2 * differing / SKETCH_BITS)) + 5 * spread + 2
    sizes = 100 * F.least(n_a, n_b) >= percent * F.greatest(n_a, n_b)
    return sizes & (_differing_bits(sketch_a, sketch_b) <= limit)


def _linked(grams_a: str, grams_b: str, percent: int) -> Column:
    """Whether two full shingle sets reach the threshold."""
    both = F.size(F.array_intersect(grams_a, grams_b))
    return 100 * both >= percent * (F.size(grams_a) + F.size(grams_b) - both)


def _as(side: str, frame: DataFrame, *shared: str) -> DataFrame:
    """``frame`` with ``same`` named ``side`` and every other column marked by it."""
    return frame.select(*[F.col(c).alias(side if c == "same" else c if c in shared else f"{c}_{side}") for c in frame.columns])


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80, width: int = 5) -> DataFrame:
    """One row per document: id, ``n_shingles``, ``component_id`` (the smallest
    id it is linked with, directly or through others) and ``kept`` (true for
    that smallest document)."""
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = dict(texts.dtypes)["id"]
    sketched = written(
        texts.mapInArrow(_sketch_batches(width, band_count(percent)), f"id {kind}, n bigint, same binary, bands array<bigint>, sketch array<bigint>, parity array<bigint>"),
        "near_duplicates/sketches",
    )
    # the first id of each set brings its text along later
    firsts = sketched.where("id is not null and n > 0").groupBy("same").agg(F.min("id").alias("id"))
    distinct = written(sketched.join(firsts, ["id", "same"], "left_semi").dropDuplicates(["same"]).select("same", "id", "n", "bands", "sketch", "parity"), "near_duplicates/distinct")

    rows = distinct.select("same", F.explode("bands").alias("band"))
    sizes = rows.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    shared = written(rows.join(sizes, "band"), "near_duplicates/bands")
    heat = shared.groupBy("same").agg(F.sum("size").alias("heat"))
    picked = [F.max_by("same", F.xxhash64("band", "same", F.lit(k))) for k in range(1, PIVOTS)]
    pivots = shared.join(heat, "same").groupBy("band").agg(F.max_by("same", F.struct("heat", "same")).alias("main"), F.array(*picked).alias("others"))
    pivots = written(pivots.select("band", "main", F.array_distinct(F.concat(F.array("main"), "others")).alias("pivots")), "near_duplicates/pivots")
    sources = texts.join(distinct.join(heat, "same", "left_semi").select("id"), "id", "left_semi")
    sets = sources.select("text").mapInArrow(_set_batches(width), "same binary, grams array<bigint>")
    sets = written(sets.dropDuplicates(["same"]), "near_duplicates/sets")

    sketches = distinct.select("same", "n", "sketch", "parity")
    near = within_reach("parity_a", "parity_b", "n_a", "n_b", percent) & may_reach("sketch_a", "sketch_b", "n_a", "n_b", percent)
    linked = _linked("grams_a", "grams_b", percent)
    spokes = shared.join(pivots, "band").select(F.col("same").alias("a"), F.explode("pivots").alias("b")).where("a != b")
    spokes = spokes.distinct().join(_as("a", sketches), "a").join(_as("b", sketches), "b").where(near).select("a", "b")
    links = written(spokes.join(_as("a", sets), "a").join(_as("b", sets), "b").where(linked).select("a", "b"), "near_duplicates/first_links")
    labels = _labels(links)

    members = _open_members(shared, pivots, labels)
    details = members.select("same").distinct().join(distinct.select("same", "n", "sketch", "parity", "bands"), "same").join(sets, "same")
    members = written(members.join(details, "same"), "near_duplicates/members")
    once = ~F.col("outside_b") | (F.col("a") < F.col("b"))
    # a pair that shares several bands is decided in the first
    here = F.array_intersect("bands_a", "bands_b")[0] == F.col("band")
    new = (F.col("label_a") != F.col("label_b")) & once & near & here & linked
    more = _as("a", members.where("outside"), "band").join(_as("b", members, "band"), "band").where(new).select("a", "b")
    # the first components stand in for their links
    stars = labels.select(F.col("node").alias("a"), F.col("label").alias("b"))
    labels = _labels(written(more, "near_duplicates/more_links").unionByName(stars))

    grouped = distinct.select("same", "id").join(labels, F.col("same") == F.col("node"), "left").withColumn("label", F.coalesce("label", "same"))
    smallest = grouped.groupBy("label").agg(F.min("id").alias("component_id"))
    components = written(grouped.join(smallest, "label").select("same", "component_id"), "near_duplicates/components")
    out = sketched.select("id", "n", "same").join(components, "same", "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
    return out.select(
        F.col("id").alias(id_col),
        F.col("n").alias("n_shingles"),
        component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
    )


def _labels(links: DataFrame) -> DataFrame:
    return written(component_labels(links.select(F.col("a").alias("u"), F.col("b").alias("v"))), "near_duplicates/labels")


def _open_members(shared: DataFrame, pivots: DataFrame, labels: DataFrame) -> DataFrame:
    """``band, same, label, outside`` in bands where the pivots left a pair
    open: not every member was a pivot, and some are outside the main component."""
    members = shared.join(pivots, "band").where(F.col("size") > F.size("pivots") + 1)
    members = members.join(labels, F.col("same") == F.col("node"), "left").select("band", "same", "main", F.coalesce("label", "same").alias("label"))
    centre = labels.select(F.col("node").alias("main"), F.col("label").alias("centre"))
    members = members.join(centre, "main", "left").withColumn("outside", F.col("label") != F.coalesce("centre", "main"))
    members = written(members.select("band", "same", "label", "outside"), "near_duplicates/labelled")
    return members.join(members.where("outside").select("band").distinct(), "band", "left_semi")


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents whose five-word shingles agree by 85 percent."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"), percent=85)
