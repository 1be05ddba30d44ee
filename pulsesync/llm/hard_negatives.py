"""Exact hard negatives for embedding training, from lists shared by clusters.

For every anchor the job finds its positives, the best-scoring rows of its own
label, and for each of them the best rows of other labels whose score lies
between two shares of the positive's.  Scores are inner products of whole
numbers, so results do not depend on the order of additions.

The rows are dealt into parts of bounded size, and every part meets all anchors,
which arrive as a stream sorted by cluster.  Per cluster a part sorts its rows
once, by an upper bound of their score: the angle between two vectors is at
least the difference of their angles to the cluster's centre.  The cluster's
anchors walk that list together, and each stops as soon as the bound shows that
no later row can enter its result.  Clusters only decide how early walks end,
never what they find.  The parts' lists are merged in Spark.

Defined cases: rows without an id, label or vector, or with a missing, infinite
or not-a-number component, take no part.  A shorter vector counts as padded with
zeros.  An anchor given twice counts once; other repeated rows count each time,
but never as partners of their own id.  An empty table gives no rows.  Scores of
2^47 or more stop the job.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsesync.llm.tables import written

PART_ROWS = 8192  # rows that a task holds at a time
ANCHORS = 256  # anchors that walk a list together
STEP = 512  # rows of a list scored together
CLUSTERS = 16
LIMIT = 1 << 47  # of scores
NONE = -(1 << 62)  # sorts below every entry


class Part:
    """Some of the rows, with one sorted list per cluster."""

    def __init__(self, rows: pa.Table):
        ids = np.array(rows["id"].to_pylist())
        order = np.argsort(ids, kind="stable")
        self.ids, self.labels = ids[order], np.array(rows["label"].to_pylist())[order]
        self.vectors = _matrix(rows["vector"])[order]
        self.lengths = np.sqrt((self.vectors**2).sum(axis=1))
        self.lists: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def sorted_for(self, cluster: int, centre: np.ndarray, spread: float) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers and their bounds, best first: no anchor of the cluster
        scores more with a row than the bound times the anchor's length."""
        if cluster not in self.lists:
            apart = np.arccos(np.clip(self.vectors @ centre / np.maximum(self.lengths, 1), -1, 1))
            bounds = self.lengths * np.cos(np.maximum(apart - spread, 0))
            order = np.argsort(-bounds)
            self.lists[cluster] = order, bounds[order]
        return self.lists[cluster]

    def search(self, order: np.ndarray, bounds: np.ndarray, anchors: pa.RecordBatch, same: bool, n: int) -> Iterator[tuple[int, int, int, int]]:
        """(anchor's row, wish, row found, score) for the ``n`` best rows within
        the limits of every wish, among rows of the anchor's label or of others."""
        vectors = _matrix(anchors["vector"])
        lengths = np.sqrt((vectors**2).sum(axis=1))
        if len(lengths) * len(self.lengths) and lengths.max() * self.lengths.max() >= LIMIT:
            raise OverflowError("scores too large: scale the vectors down")
        ids, labels = (np.array(anchors[c].to_pylist())[:, None] for c in ("id", "label"))
        wishes = anchors["wishes"].to_pylist()
        limits = np.array([[(w["low"], w["high"]) for w in ws] + [(1, 0)] * (max(map(len, wishes)) - len(ws)) for ws in wishes])
        low, high = limits[:, :, 0], limits[:, :, 1]
        lowest = np.where(low > high, LIMIT, low)
        best = np.full((*low.shape, n), NONE)
        places = len(self.ids)
        walking = np.arange(len(vectors))
        for k in range(0, places, STEP):
            # rounding may lower a bound by far less than one
            reach = lengths[walking] * bounds[k] * (1 + 1e-9 * np.sign(bounds[k])) + 1
            walking = walking[reach >= np.maximum(lowest[walking], best[walking].min(axis=2) // places).min(axis=1)]
            if not len(walking):
                break
            rows = order[k : k + STEP]
            scores = (vectors[walking] @ self.vectors[rows].T).astype(np.int64)
            fits = (self.ids[rows] != ids[walking]) & ((self.labels[rows] == labels[walking]) == same)
            scores, fits = scores[:, None], fits[:, None] & (scores[:, None] >= low[walking][..., None]) & (scores[:, None] <= high[walking][..., None])
            # equal scores go by id, and the rows are numbered in its order
            entries = np.where(fits, scores * places + (places - 1 - rows), NONE)
            best[walking] = np.partition(np.concatenate([best[walking], entries], axis=2), -n, axis=2)[..., -n:]
        for anchor, wish, at in np.argwhere(best > NONE).tolist():
            score, place = divmod(int(best[anchor, wish, at]), places)
            yield anchor, wish, places - 1 - place, score


def _matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    flat = np.concatenate([np.asarray(c.flatten(), dtype=np.float64) for c in (vectors.chunks if isinstance(vectors, pa.ChunkedArray) else [vectors])])
    return flat.reshape(len(vectors), -1)


def _searches(centres: np.ndarray, spreads: dict[int, float], same: bool, n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, part, number = [], None, None
        for batch in batches:
            keys = np.stack([np.asarray(batch["part"]), np.asarray(batch["cluster"])])
            cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist(), batch.num_rows]
            for a, b in zip(cuts, cuts[1:]):
                at, cluster = keys[:, a].tolist() if b > a else (number, -1)
                if at != number:
                    pieces, part, number = [], None, at
                if cluster < 0:
                    pieces.append(batch.slice(a, b - a))
                    continue
                part = part or Part(pa.Table.from_batches(pieces))
                for k in range(a, b, ANCHORS):
                    anchors = batch.slice(k, min(ANCHORS, b - k))
                    found = list(part.search(*part.sorted_for(cluster, centres[cluster], spreads[cluster]), anchors, same, n))
                    who, wish, row, score = np.array(found, dtype=np.int64).reshape(-1, 4).T
                    names = pa.array(part.ids[row].tolist(), batch["id"].type)
                    yield pa.RecordBatch.from_arrays([anchors["id"].take(pa.array(who)), pa.array(wish), names, pa.array(score)], names=["anchor", "wish", "found", "score"])

    return run


def _best_partners(rows: DataFrame, anchors: DataFrame, parts: int, same: bool, n: int, model: tuple) -> DataFrame:
    """``anchor, wish, found, score, rank``: the ``n`` best rows per wish."""
    kind = dict(rows.dtypes)["id"]
    dealt = rows.select(F.pmod(F.monotonically_increasing_id(), F.lit(parts)).cast("int").alias("part"), F.lit(-1).alias("cluster"), "id", "label", "vector", F.lit(None).cast(dict(anchors.dtypes)["wishes"]).alias("wishes"))
    asked = anchors.select(F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), "cluster", "id", "label", "vector", "wishes")
    together = dealt.unionByName(asked).repartition(parts, "part").sortWithinPartitions("part", "cluster")
    found = together.mapInArrow(_searches(*model, same, n), f"anchor {kind}, wish bigint, found {kind}, score bigint")
    place = F.row_number().over(Window.partitionBy("anchor", "wish").orderBy(F.desc("score"), "found"))
    return found.withColumn("rank", place).where(F.col("rank") <= n)


def _clustered(anchors: DataFrame) -> tuple[DataFrame, tuple[np.ndarray, dict[int, float]]]:
    """Anchors with their cluster; the clusters' centres and widest angles."""
    dot = lambda a, b: F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)
    length = F.greatest(F.sqrt(dot(F.col("vector"), F.col("vector"))), F.lit(1.0))
    pointed = anchors.withColumn("unit", F.transform("vector", lambda x: x / length)).withColumn("direction", array_to_vector("unit"))
    model = KMeans(k=CLUSTERS, seed=1, maxIter=4, solver="row", featuresCol="direction", predictionCol="cluster").fit(pointed)
    centres = np.array([c / max(math.hypot(*c), 1e-9) for c in model.clusterCenters()])
    placed = model.transform(pointed).withColumn("angle", F.acos(F.least(F.lit(1.0), F.greatest(F.lit(-1.0), dot(F.col("unit"), F.get(F.lit(centres.tolist()), F.col("cluster")))))))
    placed = written(placed.select("id", "label", "vector", "cluster", "angle"), "hard_negatives/anchors")
    return placed, (centres, dict(map(tuple, placed.groupBy("cluster").agg(F.max("angle") + 1e-6).collect())))


def hard_negatives(
    vectors: DataFrame,
    anchors: Column,
    id_col: str = "vec_id",
    label_col: str = "label",
    vector_col: str = "embedding",
    scale: int = 256,
    positives: int = 5,
    negatives: int = 10,
    low: int = 30,
    high: int = 90,
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``: for every row that meets the condition ``anchors`` and each
    of its positives, the best negatives with ``low`` to ``high`` percent of the
    positive's score.  Components are multiplied by ``scale`` and rounded down."""
    named = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"), F.coalesce(anchors, F.lit(False)).alias("anchor"))
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("vector", lambda x: F.floor(x.cast("double") * scale))
    rows = written(named.where("id is not null and label is not null").where(usable).withColumn("vector", whole), "hard_negatives/rows")
    n_rows, width, n_anchors = rows.agg(F.count("*"), F.max(F.size("vector")), F.count_if("anchor")).first()
    spec = f"anchor_id {dict(rows.dtypes)['id']}, positive_id {dict(rows.dtypes)['id']}, rank int, negative_id {dict(rows.dtypes)['id']}, positive_score bigint, negative_score bigint"
    if not n_anchors or not width:
        return vectors.sparkSession.createDataFrame([], spec)

    padding = F.array_repeat(F.lit(0).cast("bigint"), F.lit(width) - F.size("vector"))
    rows = rows.withColumn("vector", F.concat("vector", padding))
    first = F.min(F.struct("label", "vector")).alias("first")
    asking, model = _clustered(rows.where("anchor").groupBy("id").agg(first).select("id", "first.*"))
    parts = -(-n_rows // PART_ROWS)

    wish = lambda score, least, most, name: F.struct(name.alias("name"), score.alias("score"), least.alias("low"), most.alias("high"))
    whatever = wish(F.lit(0).cast("bigint"), F.lit(-LIMIT), F.lit(LIMIT), F.col("id"))
    near = _best_partners(rows, asking.withColumn("wishes", F.array(whatever)), parts, True, positives, model)
    band = wish(F.col("score"), F.ceil(F.col("score") * low / 100), F.floor(F.col("score") * high / 100), F.col("found"))
    wishes = near.groupBy("anchor").agg(F.array_sort(F.collect_list(band)).alias("wishes")).withColumnRenamed("anchor", "id")
    asking = written(asking.join(wishes, "id"), "hard_negatives/wishes")

    far = _best_partners(rows, asking, parts, False, negatives, model)
    named = asking.select(F.col("id").alias("anchor"), F.posexplode("wishes").alias("wish", "positive"))
    return far.join(named, ["anchor", "wish"]).select(
        F.col("anchor").alias("anchor_id"),
        F.col("positive.name").alias("positive_id"),
        "rank",
        F.col("found").alias("negative_id"),
        F.col("positive.score").alias("positive_score"),
        F.col("score").alias("negative_score"),
    )
