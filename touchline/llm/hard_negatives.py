"""Hard negatives of embedded anchors, found with Fagin's threshold algorithm.

Rows are dealt into blocks, anchors into groups, and every pair of a block and a
group is one task's work of bounded size. Within a block each dimension has a list
of the rows sorted by their component. An anchor reads all lists at once, from the
end where its own component's sign makes products large, and scores each row it
meets. No row further down can score above the threshold, the sum of the products
at the places reached; so reading stops once the threshold falls strictly below
the last score that is wanted. Scores are integers, and results are exact.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.storage import shared_dir

SCALE = 256
POSITIVES = 5
NEGATIVES = 3
#: A negative scores between these percentages of the positive.
SCORE_RANGE = (50, 95)
BLOCK_ROWS = 8192
ANCHOR_ROWS = 8192
FIRST_DEPTH = 64
MOST_TASKS = 20_000
#: Scaled components stay below this, so that scores fit 64 bits up to 2,048 dimensions.
LARGEST = 1 << 26
UNSEEN = np.iinfo(np.int64).min


class SortedLists:
    """The rows of a block with one sorted list for each dimension. Rows come in
    the order in which equal scores are wanted."""

    def __init__(self, vectors: np.ndarray):
        # Doubles multiply faster and are exact while no sum can pass 2**53.
        peak = max(1, int(np.abs(vectors).max(initial=0)))
        self.exact = np.float64 if vectors.shape[1] * peak < 2**53 // LARGEST else np.int64
        self.vectors = vectors.astype(self.exact)
        self.order = np.argsort(vectors.T, axis=1, kind="stable")
        self.sorted = np.take_along_axis(vectors.T, self.order, axis=1)

    def best(self, anchor: np.ndarray, eligible: np.ndarray, windows: Sequence[tuple[int, int]], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each (lowest, highest) window of scores, the first ``k`` eligible
        rows in it by descending score, and their scores."""
        n = len(self.vectors)
        scores = np.full(n, UNSEEN)
        unseen = np.ones(n, bool)
        rising, falling = np.flatnonzero(anchor < 0), np.flatnonzero(anchor > 0)
        depth, until, weights = 0, FIRST_DEPTH, anchor.astype(self.exact)
        open_windows = list(windows)
        while open_windows and unseen.any():
            until = min(n, until)
            left = unseen.copy()
            left[self.order[rising, depth:until]] = False
            left[self.order[falling, n - until:n - depth]] = False
            if until == n:
                left[:] = False
            met = np.flatnonzero(unseen & ~left)
            scores[met] = self.vectors[met] @ weights
            threshold = int(self.sorted[rising, until - 1] @ anchor[rising] + self.sorted[falling, n - until] @ anchor[falling])
            unseen, depth, until = left, until, 2 * until
            # Only these can end a search: scores that nothing unread can reach.
            above = scores[eligible & (scores > threshold)]
            while open_windows and (threshold < open_windows[-1][0] or self.fits(above, open_windows[-1]).sum() >= k):
                open_windows.pop()
        found = []
        for window in windows:
            rows = np.flatnonzero(eligible & ~unseen & self.fits(scores, window))
            rows = rows[np.argsort(-scores[rows], kind="stable")[:k]]
            found.append((rows, scores[rows]))
        return found

    @staticmethod
    def fits(scores: np.ndarray, window: tuple[int, int]) -> np.ndarray:
        return (scores >= window[0]) & (scores <= window[1])


def usable_rows(embeddings: DataFrame) -> DataFrame:
    """vec_id, label and scaled integer vector of the rows that take part: those
    without a null vec_id, label, vector or component and without a component
    that is not finite or whose scaled value passes 2**26. A repeated vec_id
    counts once, with its smallest label and vector."""
    scaled = embeddings.where("vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL").selectExpr(
        "CAST(vec_id AS LONG) AS vec_id", "CAST(label AS LONG) AS label", f"transform(embedding, x -> floor({SCALE} * CAST(x AS DOUBLE))) AS vector",
        # NaN is above every number.
        f"forall(embedding, x -> x IS NOT NULL AND abs({SCALE} * CAST(x AS DOUBLE)) < {LARGEST}) AS usable",
    )
    least = F.min(F.struct("label", "vector")).alias("least")
    return scaled.where("usable").groupBy("vec_id").agg(least).select("vec_id", "least.*")


def dealt(rows: DataFrame, size: int, name: str) -> tuple[DataFrame, int]:
    """Rows with the number of their part, and how many parts of about ``size`` rows there are."""
    parts = max(1, -(-rows.count() // size))
    return rows.withColumn(name, F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")), parts


def search(rows: DataFrame, anchors: DataFrame, same_label: bool, k: int) -> DataFrame:
    """anchor_id, positive_id, vec_id and score of the first ``k`` rows of each
    anchor and window of scores.

    ``anchors`` have vec_id, label, vector and windows, an array of structs
    (positive_id, low, high); rows of the anchor's own label are searched, or all
    others. An anchor never finds itself.
    """
    rows, blocks = dealt(rows, BLOCK_ROWS, "block")
    anchors, groups = dealt(anchors, ANCHOR_ROWS, "anchor_group")
    none = F.lit(None).cast(anchors.schema["windows"].dataType)
    cell = (F.col("block") * groups + F.col("anchor_group")).alias("cell")
    both = rows.withColumn("anchor_group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))).select(cell, "vec_id", "label", "vector", none.alias("windows")).union(
        anchors.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).select(cell, "vec_id", "label", "vector", "windows")
    )

    def searched(table: pa.Table) -> pa.Table:
        table = table.sort_by("vec_id")
        is_anchor = table["windows"].is_valid()
        held, asked = table.filter(pa.compute.invert(is_anchor)), table.filter(is_anchor)
        found = []
        if held.num_rows:
            ids, labels = held["vec_id"].to_numpy(), held["label"].to_numpy()
            vectors = held["vector"].to_pylist()
            width = max(map(len, vectors))
            lists = SortedLists(np.array([resized(v, width) for v in vectors], np.int64).reshape(len(vectors), width))
            for at in range(asked.num_rows):
                anchor = asked.slice(at, 1).to_pylist()[0]
                eligible = ((labels == anchor["label"]) == same_label) & (ids != anchor["vec_id"])
                windows = [(w["low"], w["high"]) for w in anchor["windows"]]
                best = lists.best(np.array(resized(anchor["vector"], width), np.int64), eligible, windows, k)
                for window, (places, scores) in zip(anchor["windows"], best):
                    found += [(anchor["vec_id"], window["positive_id"], i, s) for i, s in zip(ids[places].tolist(), scores.tolist())]
        columns = list(zip(*found)) or [()] * 4
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["anchor_id", "positive_id", "vec_id", "score"])

    # Cells are few and costly: a given number of partitions keeps them apart.
    cells = both.repartition(min(2 * blocks * groups, MOST_TASKS), "cell").groupBy("cell")
    return cells.applyInArrow(searched, "anchor_id long, positive_id long, vec_id long, score long")


def resized(vector: list[int], width: int) -> list[int]:
    """A shorter vector counts as followed by zeros; what exceeds the others' length meets only zeros."""
    return vector[:width] + [0] * (width - len(vector))


def first_by_score(found: DataFrame, keys: Sequence[str], k: int) -> DataFrame:
    """The first ``k`` rows of each key by descending score, then vec_id, with their rank."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(
    embeddings: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES, score_range: tuple[int, int] = SCORE_RANGE
) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    An anchor's positives are its best other rows of the same label. For each, the
    negatives are the best rows of other labels whose score lies between the two
    percentages of the positive's. Scores are inner products of the components in
    units of 1/256, rounded down; equal ones go to the smaller vec_id. ``is_anchor``
    is a condition on vec_id and label. ``usable_rows`` says which rows take part; an
    anchor without positives or a positive without negatives gives no row. Needs the
    columns vec_id, label and embedding; others are ignored.
    """
    shared_dir(embeddings.sparkSession)
    rows = usable_rows(embeddings).checkpoint()
    anchors = rows.where(is_anchor)
    anywhere = F.expr(f"array(named_struct('positive_id', CAST(NULL AS LONG), 'low', {UNSEEN + 1}L, 'high', {np.iinfo(np.int64).max}L))")
    best = first_by_score(search(rows, anchors.withColumn("windows", anywhere), True, positives), ["anchor_id"], positives)
    best = best.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")).checkpoint()
    low, high = score_range
    # The window in whole scores: rounded up from its lower end, down from its upper.
    window = F.struct(
        "positive_id", F.expr(f"-floor(CAST(-{low} * positive_score AS DECIMAL(38, 0)) / 100)").cast("long").alias("low"),
        F.expr(f"floor(CAST({high} * positive_score AS DECIMAL(38, 0)) / 100)").cast("long").alias("high"),
    )
    # A negative score has no value between half of itself and nearly itself from below.
    windows = best.where("positive_score >= 0").groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(window).alias("windows"))
    found = first_by_score(search(rows, anchors.join(windows, "vec_id"), False, negatives), ["anchor_id", "positive_id"], negatives)
    return found.join(best, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
