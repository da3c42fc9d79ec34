"""Hard negatives for contrastive training: close vectors of another label, found by anchor-clustered shared lists.

Anchors and candidates are dealt into packs of bounded size, and every pack of anchors meets
every pack of candidates in one task.  There the anchors are clustered by direction.  For each
cluster the candidates are sorted once, by an upper bound of the inner product that any member
can have with them: the angle between a member and a candidate is at least that between centre
and candidate less the widest angle inside the cluster.  All members walk this one list and
leave it as soon as the bound certifies that nothing further on can be among their best.

A first search among the anchors alone gives every anchor a score that its best candidates
reach at least.  With it, walks end early and a task reports few candidates, however many
packs there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aeroagg.llm.common import stored
from aeroagg.llm.vector_codes import fixed_point

# Rows of a pack, members that a cluster aims at, and candidates looked at in one step of a walk.
PACK_ROWS = 4096
MEMBERS = 64
STEP = 512
# Scores are whole numbers below this, which double precision holds exactly.
LARGEST = 1 << 53


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task function: all rows of the task as one row of lists."""
    rows = [b for b in batches if len(b)]
    if rows:
        table = pa.Table.from_batches(rows).combine_chunks()
        lists = [pa.ListArray.from_arrays(pa.array([0, len(table)], pa.int32()), c.combine_chunks()) for c in table.columns]
        yield pa.RecordBatch.from_arrays(lists, table.column_names)


def packed(df: DataFrame, name: str) -> tuple[DataFrame, int]:
    """``df`` in rows of about ``PACK_ROWS`` rows, numbered by the column ``name``; and how many packs there are."""
    packs = max(1, -(-df.count() // PACK_ROWS))
    schema = ", ".join(f"`{name}_{f.name}` array<{f.dataType.simpleString()}>" for f in df.schema)
    named = df.toDF(*[f"{name}_{c}" for c in df.columns])
    return stored(named.repartition(packs).mapInArrow(_pack, schema).withColumn(name, F.spark_partition_id()), f"packed-{name}"), packs


def _unit(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    size = np.sqrt((rows * rows).sum(axis=1))
    return rows / np.maximum(size, 1e-300)[:, None], size


def clusters(units: np.ndarray) -> list[np.ndarray]:
    """Places of the rows of ``units`` by the leader, one of ``MEMBERS`` rows, that each points most nearly to."""
    leaders = units[::MEMBERS]
    nearest = (units @ leaders.T).argmax(axis=1)
    return [at for k in range(len(leaders)) if len(at := np.flatnonzero(nearest == k))]


def bounds(members: np.ndarray, candidates: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each candidate, the largest inner product that a vector of length one in the cluster can have with it."""
    centre, _ = _unit(members.sum(axis=0, keepdims=True))
    angle = lambda units: np.arccos(np.clip(units @ centre[0], -1, 1))
    return sizes * np.cos(np.maximum(0, angle(candidates) - angle(members).max() - 1e-6))


def walk(members: np.ndarray, low: np.ndarray, high: np.ndarray, allowed, candidates: np.ndarray, bound: np.ndarray,
         ids: np.ndarray, keep: int) -> Iterator[tuple[np.ndarray, ...]]:
    """``member, window, score, id`` of the ``keep`` best candidates in every window of every member, ties by id.

    A window takes scores from ``low`` to ``high`` (member, window).  ``candidates`` come in
    descending order of ``bound``, and ``allowed(members, slice)`` says which may be taken.
    """
    size, windows = np.sqrt((members * members).sum(axis=1)), low.shape[1]
    least = np.where(low <= high, low, np.inf)
    best = np.full((*low.shape, keep), -np.inf)
    active, found = np.arange(len(members)), []
    for begin in range(0, len(candidates), STEP):
        # The bound is rounded; the room left for that never ends a walk early.
        reach = size * bound[begin]
        reach += abs(reach) * 1e-9 + 1e-6
        active = active[reach[active] >= least[active].min(axis=1)]
        if not len(active):
            break
        step = slice(begin, begin + STEP)
        scores, free = members[active] @ candidates[step].T, allowed(active, step)
        for w in range(windows):
            hit = free & (scores >= least[active, w, None]) & (scores <= high[active, w, None])
            i, j = np.nonzero(hit)
            found.append((active[i], np.full(len(i), w), scores[i, j], ids[step][j]))
            rows = np.unique(i)
            top = np.concatenate([best[active[rows], w], np.where(hit[rows], scores[rows], -np.inf)], axis=1)
            best[active[rows], w] = np.partition(top, -keep, axis=1)[:, -keep:]
            least[active, w] = np.maximum(least[active, w], best[active, w].min(axis=1))
    if found:
        member, window, score, id_ = (np.concatenate(x) for x in zip(*found))
        order = np.lexsort((id_, -score, window, member))
        member, window, score, id_ = member[order], window[order], score[order], id_[order]
        first = np.flatnonzero(np.concatenate([[True], (np.diff(member) != 0) | (np.diff(window) != 0)]))[:len(member)]
        rank = np.arange(len(member)) - np.repeat(first, np.diff([*first, len(member)]))
        best_ = rank < keep
        yield member[best_], window[best_], score[best_], id_[best_]


def _matrix(column: pa.Array) -> np.ndarray:
    rows = column.values
    return rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1).astype(float)


def _search(same_label: bool, keep: int):
    """Task function: the best candidates of a pack for the anchors of a pack."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(len(batch)):
                x = {name: batch.column(name)[at] for name in batch.schema.names}
                own, other = x["a_id"].values.to_numpy(), x["c_id"].values.to_numpy()
                key, label, kind = (x[k].values.to_numpy() for k in ("a_key", "a_label", "c_label"))
                anchors, candidates, low, high = (_matrix(x[k]) for k in ("a_vector", "c_vector", "a_low", "a_high"))
                if anchors.shape[1] != candidates.shape[1]:
                    raise ValueError("vectors must have one length")
                units, sizes = _unit(candidates)
                directions, lengths = _unit(anchors)
                if lengths.max() * sizes.max() >= LARGEST:
                    raise ValueError("inner products must stay below 2**53 in fixed point")
                for of in clusters(directions):
                    bound = bounds(directions[of], units, sizes)
                    order = np.argsort(-bound)
                    ids, kinds = other[order], kind[order]

                    def allowed(members, step):
                        same = label[of][members, None] == kinds[step]
                        return (same == same_label) & (own[of][members, None] != ids[step])

                    for member, window, score, id_ in walk(anchors[of], low[of], high[of], allowed, candidates[order], bound[order], ids, keep):
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(key[of][member]), pa.array(window.astype(np.int32)), pa.array(score.astype(np.int64)), pa.array(id_)],
                            ["key", "window", "score", "other"])

    return run


def _best(anchors: DataFrame, candidates: tuple[DataFrame, int], same_label: bool, keep: int, name: str) -> DataFrame:
    """``key, window, rank, score, other``: the ``keep`` best candidates for every window of every anchor."""
    (a, a_packs), (c, c_packs) = packed(anchors, "a"), candidates
    # Packs are small as files but large in memory, and each is copied to many cells: they are shuffled, never broadcast.
    copies = lambda packs, other, count: packs.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(count - 1)))).repartition(
        a_packs * c_packs, "a", "c")
    cells = copies(a, "c", c_packs).hint("merge").join(copies(c, "a", a_packs), ["a", "c"])
    found = cells.drop("a", "c").mapInArrow(_search(same_label, keep), "key long, window int, score long, other long")
    order = Window.partitionBy("key", "window").orderBy(F.col("score").desc(), "other")
    return stored(found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep), name)


def _search_all(anchors: DataFrame, every: tuple[DataFrame, int], few: tuple[DataFrame, int], same_label: bool, keep: int, name: str) -> DataFrame:
    """:func:`_best` over ``every`` candidate, with windows narrowed by what the ``few`` already offer."""
    sure = _best(anchors, few, same_label, keep, f"first-{name}").where(F.col("rank") == keep)
    sure = sure.groupBy("key").agg(F.map_from_entries(F.collect_list(F.struct("window", "score"))).alias("sure"))
    raised = F.transform("low", lambda x, i: F.greatest(x, F.coalesce(F.try_element_at("sure", i), x)))
    return _best(anchors.join(sure, "key", "left").withColumn("low", raised).drop("sure"), every, same_label, keep, name)


def hard_negatives(vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95,
                   scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``: what to train each anchor with.

    The score of a row is its inner product with the anchor, both in fixed point (components
    times ``scale``, rounded down).  Rows for which ``anchor`` holds are anchors.  Their
    positives are the ``positives`` best other rows of their label.  The negatives of a
    positive are the ``negatives`` best rows of other labels whose score is ``low`` to
    ``high`` per cent of the positive's: near enough to teach something, and not so near that
    the label is in doubt.  Ties go to the smaller id.

    Rows with a null id, label or vector, or a null or non-finite component, take no part.
    Equal anchor rows are one anchor; a row that bears the anchor's id is never its partner.
    An empty table, and an anchor without positives, gives no rows.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(F.col(label_col)).alias("label"),
                          fixed_point(F.col(vector_col), scale).alias("vector"), anchor.alias("anchor"),
                          F.col(label_col).isNotNull().alias("labelled"))
    rows = stored(rows.where("id is not null and labelled and vector is not null").drop("labelled"), "points")
    anchors = stored(rows.where("anchor").select(F.xxhash64("id", "label", "vector").alias("key"), "id", "label", "vector")
                     .dropDuplicates(["key"]), "anchors")
    every, few = packed(rows.drop("anchor"), "c"), packed(anchors.drop("key"), "c")

    whole = F.array(F.lit(-LARGEST).cast("long")), F.array(F.lit(LARGEST).cast("long"))
    near = _search_all(anchors.withColumns({"low": whole[0], "high": whole[1]}), every, few, True, positives, "positives")
    share = lambda score, percent: F.floor(score * percent / 100)
    # An anchor with fewer positives gets windows that take no score in place of the missing ones.
    filled = lambda values, empty: F.slice(F.concat(values, F.array_repeat(F.lit(empty).cast("long"), positives)), 1, positives)
    lists = near.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("rank", "score"))).alias("near")).select(
        "key", filled(F.transform("near", lambda x: -share(-x["score"], low)), 1).alias("low"),
        filled(F.transform("near", lambda x: share(x["score"], high)), 0).alias("high"))
    far = _search_all(anchors.join(lists, "key"), every, few, False, negatives, "negatives")
    pairs = far.join(near.select("key", (F.col("rank") - 1).alias("window"), F.col("other").alias("positive_id"),
                                 F.col("score").alias("positive_score")), ["key", "window"])
    return pairs.join(anchors.select("key", F.col("id").alias("anchor_id")), "key").select(
        "anchor_id", "positive_id", "rank", F.col("other").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
