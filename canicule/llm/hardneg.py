"""Hard negatives for contrastive training, by angular triangle filtering.

An anchor's positives are the closest rows of its own label. Its hard negatives are rows
of other labels that score nearly as high as a positive, but no higher.

The angle between two vectors is at least the difference, and at most the sum, of their
angles to any third direction. So every row stores its angles to a few reference
directions. Rows with similar angles lie side by side in windows, and for an anchor the
angles and norms of a window bound every score in it. Only windows whose bounds, widened
by more than any rounding, overlap the wanted scores are scored, and that in integers.

Rows are dealt to shards by their nearest reference direction. A shard travels once, as
one packed row, and blocks of anchors stream past it, so a task holds one shard and one
block whatever the size of the table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canicule.llm.storage import stored

#: Rows of a shard, anchors of a block and rows of a window, on average or at most.
SHARD_ROWS = 16_384
BLOCK_ROWS = 512
WINDOW = 64
#: Reference directions: this many rows, picked by a hash of their key.
REFERENCES = 16
SCALE = 256
POSITIVES = 5
NEGATIVES = 5
#: Negatives score at least this share of their positive, in percent.
LEAST_PERCENT = 80


def pack_rows(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, extra: np.ndarray) -> bytes:
    """Rows side by side: key, label, grid vector (two bytes a component where they suffice) and further numbers."""
    small = np.int16 if np.abs(vectors).max(initial=0) < 2**15 else np.float64
    head = np.array([*vectors.shape, np.dtype(small).itemsize, extra.shape[1]], np.int64)
    return b"".join(np.ascontiguousarray(a).tobytes() for a in (head, ids.astype(np.int64), labels.astype(np.int64), extra.astype(np.float64), vectors.astype(small)))


def unpack_rows(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Key, label, vector and further numbers of packed rows."""
    rows, size, width, more = np.frombuffer(data, np.int64, 4).tolist()
    ids, labels = np.frombuffer(data, np.int64, 2 * rows, 32).reshape(2, rows)
    extra = np.frombuffer(data, np.float64, rows * more, 32 + 16 * rows).reshape(rows, more)
    vectors = np.frombuffer(data, np.int16 if width == 2 else np.float64, rows * size, 32 + 16 * rows + 8 * rows * more)
    return ids, labels, vectors.reshape(rows, size).astype(np.float64), extra


def angles(vectors: np.ndarray, references: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Norms, and the angle to each reference direction; a zero vector is at a right angle to all."""
    norms = np.linalg.norm(vectors, axis=1)
    cosine = vectors @ references.T / np.where(norms > 0, norms, 1)[:, None]
    return norms, np.arccos(np.clip(cosine, -1, 1))


class Shard:
    """Rows in windows of similar angles, with each window's range of angles and norms."""

    def __init__(self, data: bytes, references: np.ndarray):
        ids, labels, vectors, _ = unpack_rows(data)
        norms, angle = angles(vectors, references)
        near = angle.argmin(axis=1)
        order = np.lexsort((angle[np.arange(len(ids)), near], near))
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.begin = np.arange(0, len(ids), WINDOW)
        over = lambda reduce, values: reduce.reduceat(values[order], self.begin, axis=0)
        self.angle = over(np.minimum, angle), over(np.maximum, angle)
        self.norm = over(np.minimum, norms), over(np.maximum, norms)

    def bounds(self, vectors: np.ndarray, references: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For every vector and window, what no score in it falls below and none exceeds."""
        norms, angle = angles(vectors, references)
        least, most = np.zeros((len(vectors), len(self.begin))), np.full((len(vectors), len(self.begin)), np.pi)
        for mine, low, high in zip(angle.T, self.angle[0].T, self.angle[1].T):
            mine = mine[:, None]
            least = np.maximum(least, np.maximum(mine - high, low - mine))
            most = np.minimum(most, np.minimum(mine + high, 2 * np.pi - mine - low))
        # cosines near 1 turn rounding of 1e-16 into angles of 1e-8, hence the slack
        close, far = np.cos(np.maximum(least - 1e-7, 0)), np.cos(np.minimum(most + 1e-7, np.pi))
        size = lambda cosine, up: norms[:, None] * np.where((cosine > 0) == up, self.norm[1], self.norm[0])
        slack = 1 + 1e-9 * norms[:, None] * self.norm[1]
        return size(far, False) * far - slack, size(close, True) * close + slack

    def scores(self, vectors: np.ndarray, open_: np.ndarray) -> Iterator[tuple[np.ndarray, slice, np.ndarray]]:
        """Vector numbers, rows and exact scores of every window that is open to some vector."""
        for number in np.flatnonzero(open_.any(axis=0)):
            who, rows = np.flatnonzero(open_[:, number]), slice(self.begin[number], self.begin[number] + WINDOW)
            yield who, rows, vectors[who] @ self.vectors[rows].T


def first_of_each(group: np.ndarray, score: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Rows of the ``count`` highest scores of each group, ties by smaller id; an id counts once."""
    order = np.lexsort((ids, -score, group))
    again = np.concatenate([[False], (np.diff(group[order]) == 0) & (np.diff(ids[order]) == 0) & (np.diff(score[order]) == 0)]) if len(order) else np.zeros(0, bool)
    order = order[~again]
    rank = np.arange(len(order)) - np.searchsorted(group[order], group[order])
    return order[rank < count]


def find_positives(shard: Shard, block: bytes, references: np.ndarray, count: int) -> tuple[np.ndarray, ...]:
    """Anchor, row and score of each anchor's best rows of its own label in a shard, if they reach its bar."""
    ids, labels, vectors, extra = unpack_rows(block)
    bar = extra[:, 0]
    _, high = shard.bounds(vectors, references)
    found = [np.zeros((3, 0))]
    for who, rows, score in shard.scores(vectors, high >= bar[:, None]):
        hit = (labels[who, None] == shard.labels[rows]) & (ids[who, None] != shard.ids[rows]) & (score >= bar[who, None])
        a, b = np.nonzero(hit)
        found.append(np.stack([who[a], b + rows.start, score[a, b]]))
    who, row, score = np.concatenate(found, axis=1)
    who, row = who.astype(np.int64), row.astype(np.int64)
    best = first_of_each(who, score, shard.ids[row], count)
    return ids[who[best]], shard.ids[row[best]], score[best].astype(np.int64)


def find_negatives(shard: Shard, block: bytes, references: np.ndarray, count: int, percent: int) -> tuple[np.ndarray, ...]:
    """Anchor, positive's place, row and score of the best rows of other labels below each of an anchor's positives."""
    ids, labels, vectors, positive = unpack_rows(block)
    low, high = shard.bounds(vectors, references)
    # a missing positive is NaN, which no score compares with
    wanted = np.zeros(low.shape, bool)
    for score in positive.T:
        wanted |= (100 * high >= percent * score[:, None]) & (low <= score[:, None])
    found = [np.zeros((4, 0))]
    for who, rows, score in shard.scores(vectors, wanted):
        other = labels[who, None] != shard.labels[rows]
        for k, bar in enumerate(positive[who].T):
            a, b = np.nonzero(other & (100 * score >= percent * bar[:, None]) & (score <= bar[:, None]))
            found.append(np.stack([who[a], np.full(len(a), k), b + rows.start, score[a, b]]))
    who, place, row, score = np.concatenate(found, axis=1)
    who, place, row = who.astype(np.int64), place.astype(np.int64), row.astype(np.int64)
    best = first_of_each(who * positive.shape[1] + place, score, shard.ids[row], count)
    return ids[who[best]], place[best], shard.ids[row[best]], score[best].astype(np.int64)


def packed(rows: DataFrame, group: str, extra: list[str]) -> DataFrame:
    """One packed row per group and vector length."""

    def pack(table: pa.Table) -> pa.Table:
        vectors = np.stack(table.column("v").to_numpy())
        more = np.array([table.column(c).to_numpy() for c in extra], np.float64).reshape(len(extra), len(vectors)).T
        data = pack_rows(table.column("id").to_numpy(), table.column("label").to_numpy(), vectors, more)
        return pa.table({group: table.column(group)[:1], "size": table.column("size")[:1], "data": pa.array([data], pa.binary())})

    return rows.groupBy(group, "size").applyInArrow(pack, f"{group} int, size int, data binary")


def stream_past(shards: DataFrame, blocks: DataFrame, references: dict[int, np.ndarray], find: Callable, names: list[str]) -> DataFrame:
    """``find(shard, block, references)`` for every block that is sent to a shard (``shard`` of ``blocks``)."""

    def run(batches):
        at, shard = None, None
        for batch in batches:
            for number, size, kind, data in zip(*(batch.column(c) for c in ("shard", "size", "kind", "data"))):
                if kind.as_py() == 0:
                    at, shard = (number.as_py(), size.as_py()), Shard(data.as_py(), references[size.as_py()])
                elif at == (number.as_py(), size.as_py()):
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in find(shard, data.as_py(), references[at[1]])], names)

    columns = ["shard", "size", "kind", "data"]
    both = shards.withColumn("kind", F.lit(0)).select(*columns).unionByName(blocks.withColumn("kind", F.lit(1)).select(*columns))
    # a shard comes before the blocks that were sent to it
    return both.repartition("shard", "size").sortWithinPartitions("shard", "size", "kind").mapInArrow(run, ", ".join(f"{n} long" for n in names))


def hard_negatives(
    vectors: DataFrame,
    anchors: DataFrame,
    *,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    least_percent: int = LEAST_PERCENT,
    scale: int = SCALE,
) -> DataFrame:
    """For every anchor and each of its positives, the best-scoring rows of other labels that score no higher.

    Components are floored to multiples of ``1 / scale`` and scored as integers (exact
    while scores stay below 2**53), so ties are real and go to the smaller key. Positives
    are the anchor's best other rows of its label; negatives score ``least_percent`` of
    the positive at least. Both lists are shorter where there are fewer rows. ``anchors``
    has the same columns and should be a part of ``vectors``.

    Rows with a null key or label, a null vector, or a null or non-finite component take
    no part. Vectors of different lengths never meet. A row that comes twice counts once;
    keys must be distinct otherwise. Other columns are ignored, and an empty table gives
    an empty result. Labels are integers.
    """
    fine = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    grid = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))

    def usable(df: DataFrame) -> DataFrame:
        known = F.col(key).isNotNull() & F.col(label).isNotNull() & (F.size(vector) > 0)
        return df.where(known & fine).select(F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), grid.alias("v"), F.size(vector).alias("size"))

    rows, asked = usable(vectors), usable(anchors).dropDuplicates(["id"])
    counts = {r["size"]: r["n"] for r in rows.groupBy("size").agg(F.count("*").alias("n")).collect()}  # one row per vector length
    hashed = Window.partitionBy("size").orderBy(F.xxhash64("id"), "id")
    picked = rows.where(F.exists("v", lambda x: x != 0)).withColumn("n", F.row_number().over(hashed)).where(F.col("n") <= REFERENCES)
    sample: dict[int, list] = {size: [] for size in counts}
    for row in picked.select("size", "v").collect():  # REFERENCES rows per vector length
        sample[row["size"]].append(row["v"])
    references = {size: np.array(v, float).reshape(-1, size) for size, v in sample.items()}
    references = {size: v / np.linalg.norm(v, axis=1, keepdims=True) for size, v in references.items()}

    def deal(batches):
        """The shard of each row: its nearest direction, and a hash of its key where many share one."""
        for batch in batches:
            shard = np.zeros(batch.num_rows, np.int64)
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes):
                at = np.flatnonzero(sizes == size)
                if len(references[size]):
                    shard[at] = angles(np.stack(batch.column("v").take(pa.array(at)).to_numpy(zero_copy_only=False)), references[size])[1].argmin(axis=1)
            yield batch.append_column("near", pa.array(shard))

    schema = "id long, label long, v array<double>, size int"
    dealt = rows.mapInArrow(deal, f"{schema}, near long")
    dealt = stored(dealt, "vector-directions")
    near = dealt.groupBy("size", "near").agg(F.ceil(F.count("*") / SHARD_ROWS).alias("parts"))
    first = Window.partitionBy(F.lit(0)).orderBy("size", "near").rowsBetween(Window.unboundedPreceding, -1)
    # REFERENCES rows per vector length
    near = F.broadcast(near.withColumn("first", F.coalesce(F.sum("parts").over(first), F.lit(0))))
    place = (F.col("first") + F.pmod(F.xxhash64("id"), F.col("parts"))).cast("int")
    shards = stored(packed(dealt.join(near, ["size", "near"]).withColumn("shard", place), "shard", []), "vector-shards")

    blocks = max(1, -(-asked.count() // BLOCK_ROWS))
    block = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks)).cast("int")
    numbers = shards.select("shard", "size")

    def sent(asking: DataFrame, extra: list[str], where: str) -> DataFrame:
        """Packed blocks of anchors, each once for every shard of its vector length for which ``where`` holds."""
        made = stored(packed(asking.withColumn("block", block), "block", extra), "anchor-blocks")
        return made.join(numbers, "size").where(where)

    # the k-th score that an anchor finds in one shard is what the others have to beat
    home = f"pmod(block, {max(shards.count(), 1)}) = shard"
    wanted = ["anchor_id", "positive_id", "positive_score"]
    best = lambda shard, data, refs: find_positives(shard, data, refs, positives)
    near_by = stored(stream_past(shards, sent(asked.withColumn("bar", F.lit(float("-inf"))), ["bar"], home), references, best, wanted), "positives-near")
    bars = near_by.groupBy(F.col("anchor_id").alias("id")).agg(F.when(F.count("*") >= positives, F.min("positive_score")).cast("double").alias("bar"))
    raised = asked.join(bars, "id", "left").withColumn("bar", F.coalesce("bar", F.lit(float("-inf"))))
    elsewhere = stream_past(shards, sent(raised, ["bar"], f"not ({home})"), references, best, wanted)
    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    ranked = near_by.unionByName(elsewhere).distinct().withColumn("place", F.row_number().over(order) - 1).where(F.col("place") < positives)
    found = stored(ranked, "positives")

    places = [f"p{i}" for i in range(positives)]
    held = found.groupBy(F.col("anchor_id").alias("id")).agg(
        *[F.coalesce(F.max(F.when(F.col("place") == i, F.col("positive_score"))).cast("double"), F.lit(float("nan"))).alias(p) for i, p in enumerate(places)]
    )
    below = lambda shard, data, refs: find_negatives(shard, data, refs, negatives, least_percent)
    near_misses = stream_past(shards, sent(asked.join(held, "id"), places, "true"), references, below, ["anchor_id", "place", "negative_id", "negative_score"])
    order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("negative_score"), "negative_id")
    return (
        near_misses.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= negatives)
        .join(found, ["anchor_id", "place"])
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    )
