"""Hard negatives for contrastive training, searched in an inverted multi-index."""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlake.llm.common import stored

#: Centroids of each half. A pair of them is a cell of the index; smaller cells than these take longer to visit than to score.
CODES = 6
#: Vectors that the codebooks are fitted on; every vector is indexed.
SAMPLE = 8192
#: Rows of one part of the index, and the most anchors that search it together.
PART_ROWS, BLOCK_ANCHORS = 1 << 15, 1 << 14


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    out = np.zeros((len(vectors), width), np.int64)
    for i, v in enumerate(vectors):
        out[i, : len(v)] = v
    return out


def _nearest(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((centroids ** 2).sum(1) - 2 * points @ centroids.T).argmin(1)


def codebook(points: np.ndarray, codes: int = CODES, steps: int = 12) -> np.ndarray:
    """Centroids by k-means, started from points far apart."""
    centroids = points[:1]
    gap = ((points - centroids[0]) ** 2).sum(1)
    while len(centroids) < codes and gap.max() > 0:
        centroids = np.vstack([centroids, points[gap.argmax()]])
        gap = np.minimum(gap, ((points - centroids[-1]) ** 2).sum(1))
    for _ in range(steps):
        own = _nearest(points, centroids)
        centroids = np.array([points[own == k].mean(0) if (own == k).any() else centroids[k] for k in range(len(centroids))])
    return centroids


@dataclass
class MultiIndex:
    """Vectors in cells, each cell a pair of centroids of the two halves."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    cells: dict[tuple[int, int], slice]
    halves: list[tuple[np.ndarray, np.ndarray, np.ndarray]]

    @classmethod
    def build(cls, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, books: list[np.ndarray]) -> MultiIndex:
        cut, codes, halves = books[0].shape[1], [], []
        for part, book in zip((vectors[:, :cut], vectors[:, cut:]), books):
            own = _nearest(part.astype(float), book)
            gap = np.sqrt(((part - book[own]) ** 2).sum(1))
            used = np.unique(own)
            halves.append((used, book[used], np.array([gap[own == k].max() for k in used])))
            codes.append(own)
        order = np.lexsort((ids, codes[1], codes[0]))
        a, b = codes[0][order], codes[1][order]
        starts = np.flatnonzero(np.r_[True, (a[1:] != a[:-1]) | (b[1:] != b[:-1])])
        cells = {(int(a[i]), int(b[i])): slice(i, j) for i, j in zip(starts, np.r_[starts[1:], len(a)])}
        exact = vectors.shape[1] * float(np.abs(vectors).max()) ** 2 < 2 ** 52
        return cls(ids[order], labels[order], vectors[order].astype(float) if exact else vectors[order], cells, halves)

    def visit(self, anchor: np.ndarray) -> Iterator[tuple[float, float, slice]]:
        """Cells by falling upper bound of their scores: ``(upper, lower, rows)``.

        A half's score differs from its centroid's by at most the anchor half's
        length times the centroid's radius. A heap merges the two sorted lists
        of half bounds without forming all their pairs.
        """
        cut, sides = self.halves[0][1].shape[1], []
        for part, (codes, centres, radii) in zip((anchor[:cut].astype(float), anchor[cut:].astype(float)), self.halves):
            middle, reach = centres @ part, np.sqrt(part @ part) * radii
            order = np.argsort(-(middle + reach), kind="stable")
            sides.append((codes[order].tolist(), (middle + reach)[order].tolist(), (middle - reach)[order].tolist()))
        (one, high1, low1), (two, high2, low2) = sides
        heap = [(-high1[0] - high2[0], 0, 0)]
        while heap:
            bound, i, j = heapq.heappop(heap)
            if j + 1 < len(two):
                heapq.heappush(heap, (-high1[i] - high2[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(one):
                heapq.heappush(heap, (-high1[i + 1] - high2[0], i + 1, 0))
            slack = 1e-9 * (abs(bound) + 1) + 1e-3  # scores are whole numbers, bounds are rounded
            yield -bound + slack, low1[i] + low2[j] - slack, self.cells.get((one[i], two[j]), slice(0, 0))

    def scores(self, anchor: np.ndarray, rows: slice) -> np.ndarray:
        return (self.vectors[rows] @ anchor.astype(self.vectors.dtype)).astype(np.int64)

    def best(self, anchor: np.ndarray, wanted: Callable[[np.ndarray], np.ndarray], windows: list[tuple[int, int]], k: int) -> list[list[tuple[int, int]]]:
        """For each window ``(low, high)`` of scores, the first ``k`` rows ``(-score, id)`` that are wanted.

        The visit ends once no cell left can hold a better row for any window.
        """
        found: list[list[tuple[int, int]]] = [[] for _ in windows]
        top = max(high for _, high in windows)
        for upper, lower, rows in self.visit(anchor):
            if all(upper < (-own[-1][0] if len(own) == k else low) for own, (low, _) in zip(found, windows)):
                break
            if rows.start == rows.stop or lower > top:
                continue
            least = [max(low, -own[-1][0]) if len(own) == k else low for own, (low, _) in zip(found, windows)]
            scores = self.scores(anchor, rows)
            near = np.flatnonzero(scores >= min(least))
            near = near[wanted(near + rows.start)]
            if not len(near):
                continue
            scores, ids = scores[near], self.ids[near + rows.start]
            for w, (_, high) in enumerate(windows):
                at = np.flatnonzero((scores >= least[w]) & (scores <= high))
                if len(at):
                    at = at[np.lexsort((ids[at], -scores[at]))[:k]]
                    found[w] = sorted([*found[w], *zip((-scores[at]).tolist(), ids[at].tolist())])[:k]
        return found


def _searched(rows: DataFrame, anchors: DataFrame, parts: int, blocks: int, width: int, books: list[np.ndarray],
              search: Callable[[MultiIndex, pd.DataFrame, np.ndarray], Iterator[tuple]], schema: str) -> DataFrame:
    """Let every block of anchors search every part of the index."""
    names = [c.split()[0] for c in schema.split(", ")]

    def run(part: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if part.empty or block.empty:
            return pd.DataFrame({n: np.empty(0, np.int64) for n in names})
        index = MultiIndex.build(part["id"].to_numpy(), part["label"].to_numpy(), _matrix(part["vector"], width), books)
        return pd.DataFrame(search(index, block, _matrix(block["vector"], width)), columns=names, dtype="int64")

    def dealt(df: DataFrame, own: str, own_count: int, other: str, other_count: int) -> DataFrame:
        return df.withColumns({own: F.pmod(F.xxhash64("id"), F.lit(own_count)).cast("int"),
                               other: F.explode(F.sequence(F.lit(0), F.lit(other_count - 1)))})

    return dealt(rows, "part", parts, "block", blocks).groupBy("part", "block").cogroup(
        dealt(anchors, "block", blocks, "part", parts).groupBy("part", "block")).applyInPandas(run, schema)


def hard_negatives(vectors: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                   scale: int = 256, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95) -> DataFrame:
    """Rows of other labels that score nearly as high with an anchor as its own positives do.

    A score is the inner product of vectors whose components are
    ``floor(scale * x)``; higher ones come first, then smaller ids. An anchor's
    positives are its first ``positives`` other rows of the same label. For
    each, the first ``negatives`` rows of another label are returned whose
    score is between ``low`` and ``high`` percent of the positive's, as
    ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``; fewer or none if there are no more.

    Rows with a NULL id, label or vector, or with a component that is NULL or
    not finite, take no part. Rows that repeat whole count once. Shorter vectors are filled up with
    zeros. Scores must fit in 64 bits. Other columns are not read.

    The codebooks are fitted on ``SAMPLE`` vectors; the index holds all. Its
    parts are dealt by id, so rows that are alike never crowd one task, and an
    anchor leaves a part as soon as the bounds of the cells left certify its windows.
    """
    spark = vectors.sparkSession
    x = F.col(vector_col)
    sound = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    whole = F.transform(x, lambda v: F.floor(v.cast("double") * scale).cast("bigint"))
    rows = stored(vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & x.isNotNull() & sound).select(
        F.col(id_col).cast("bigint").alias("id"), F.col(label_col).cast("bigint").alias("label"), whole.alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("anchor")).distinct(), "vectors")
    size = rows.agg(F.count(F.lit(1)).alias("rows"), F.count_if("anchor").alias("anchors"), F.max(F.size("vector")).alias("width")).first()
    schema = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
    if not size["anchors"] or not size["width"]:
        return spark.createDataFrame([], schema)
    parts, width = -(-size["rows"] // PART_ROWS), size["width"]
    blocks = max(-(-size["anchors"] // BLOCK_ANCHORS), -(-spark.sparkContext.defaultParallelism // parts))  # no core idles
    sample = _matrix(rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).toPandas()["vector"], width).astype(float)
    books = [codebook(half) for half in (sample[:, : width // 2], sample[:, width // 2:])]
    anchors = stored(rows.where("anchor").select("id", "label", "vector"), "anchors")
    everything = [(-(1 << 63), (1 << 63) - 1)]

    def nearest_same(index: MultiIndex, block: pd.DataFrame, queries: np.ndarray) -> Iterator[tuple]:
        for own, label, query in zip(block["id"], block["label"], queries):
            wanted = lambda r: (index.labels[r] == label) & (index.ids[r] != own)
            for score, other in index.best(query, wanted, everything, positives)[0]:
                yield own, label, other, -score

    def nearest_other(index: MultiIndex, block: pd.DataFrame, queries: np.ndarray) -> Iterator[tuple]:
        for own, label, scores, query in zip(block["id"], block["label"], block["scores"], queries):
            targets = sorted(set(map(int, scores)))
            windows = [(-(-low * s // 100), high * s // 100) for s in targets]
            for target, found in zip(targets, index.best(query, lambda r: index.labels[r] != label, windows, negatives)):
                for score, other in found:
                    yield own, label, target, other, -score

    def first(df: DataFrame, by: list[str], score: str, other: str, k: int) -> DataFrame:
        order = Window.partitionBy(*by).orderBy(F.desc(score), other)
        return df.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    same = _searched(rows, anchors, parts, blocks, width, books, nearest_same,
                     "anchor_id bigint, label bigint, positive_id bigint, positive_score bigint")
    pairs = stored(first(same, ["anchor_id", "label"], "positive_score", "positive_id", positives).drop("rank"), "positives")
    aims = pairs.groupBy(F.col("anchor_id").alias("id"), "label").agg(F.collect_set("positive_score").alias("scores"))
    aimed = stored(anchors.join(aims, ["id", "label"]), "aimed-anchors")
    other = _searched(rows, aimed, parts, blocks, width, books, nearest_other,
                      "anchor_id bigint, label bigint, positive_score bigint, negative_id bigint, negative_score bigint")
    return first(other, ["anchor_id", "label", "positive_score"], "negative_score", "negative_id", negatives).join(
        pairs, ["anchor_id", "label", "positive_score"]).select(*[c.split()[0] for c in schema.split(", ")])
