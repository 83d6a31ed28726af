"""Groups of near-duplicate documents by a metric-space join on word shingles.

The Jaccard distance of shingle sets is a metric, so distances to a pivot document
say much about distances between others: documents within the radius of the pivot
form one group with it, those beyond twice the radius can't touch that group's core,
and only the ring between has to be compared with it. What lies outside is joined in
the same way around the next pivot, until nothing is left. No pair is missed.

Among unrelated documents that leads nowhere, as all of them are at distance 1 from
every pivot and no window would ever part them. So regions come first: under a random
order of all shingles, a document belongs to the cell of its first one, which it
shares with a close document as often as they are similar. Cells of three
such orders are combined, and documents that meet in any of many combinations belong
to one region. A pair at the threshold meets with a probability of 1 - 1e-7 at least.
Large regions, such as thousands of near copies, are joined in pairs of blocks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canicule.llm.components import components, local_roots
from canicule.llm.storage import stored
from canicule.llm.texthash import mix, prefix_sums, range_hash, text_bytes, word_bounds
from canicule.llm.workers import lean

SHINGLE = 5
THRESHOLD = 80
#: Orders that make up a cell, and combinations of them.
ORDERS, CELLS = 3, 24
#: Documents of a region, or of a block of a large region, on average at most.
BLOCK_DOCS = 1024
SLICE = 256
LOWER = np.arange(256, dtype=np.uint8) + 32 * ((np.arange(256) >= 65) & (np.arange(256) <= 90)).astype(np.uint8)


def shingle_sets(texts: pa.Array, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct word shingles of each row, side by side, and how many each row has."""
    data, offsets = text_bytes(texts)
    data = LOWER[data]
    start, end, first = word_bounds(data, offsets)
    words = prefix_sums(range_hash(prefix_sums(data), start, end))
    sets = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        at = np.arange(a, max(b - shingle + 1, min(a + 1, b)))
        sets.append(np.unique(range_hash(words, at, np.minimum(at + shingle, b))))
    return np.concatenate(sets) if sets else np.zeros(0, np.uint64), np.array([len(s) for s in sets], np.int64)


def cells(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One number per row and combination of orders, from the first shingle in each order; rows must not be empty."""
    factors = mix(np.arange(1, 1 + ORDERS * CELLS, dtype=np.uint64)) | np.uint64(1)
    begin = np.cumsum(sizes) - sizes
    first = np.stack([np.minimum.reduceat(shingles * f, begin) for f in factors]).reshape(CELLS, ORDERS, -1)
    out = np.repeat(np.arange(CELLS, dtype=np.uint64)[:, None], len(sizes), axis=1)
    for order in range(ORDERS):
        out = mix(out ^ first[:, order])
    return out.T


def signatures(docs: DataFrame, shingle: int) -> DataFrame:
    """Set size, a 128-bit digest of the set and the cells of each document; digest and cells are null for empty sets."""

    @lean
    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                rows = batch.slice(at, SLICE)
                shingles, sizes = shingle_sets(rows.column(1), shingle)
                some = np.flatnonzero(sizes)
                digests, found = np.zeros((len(sizes), 2), np.uint64), np.zeros((len(sizes), CELLS), np.uint64)
                if len(some):
                    begin = (np.cumsum(sizes) - sizes)[some]
                    digests[some, 0] = np.add.reduceat(mix(shingles), begin)
                    digests[some, 1] = np.add.reduceat(mix(shingles ^ np.uint64(0x5555555555555555)), begin)
                    found[some] = cells(shingles, sizes[some])
                none = sizes == 0
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column(0),
                        pa.array(sizes),
                        *(pa.array(np.ascontiguousarray(digests[:, i]).view(np.int64), mask=none) for i in range(2)),
                        pa.array([None if e else c for e, c in zip(none, found.view(np.int64))], pa.list_(pa.int64())),
                    ],
                    ["doc", "size", "d1", "d2", "cells"],
                )

    return docs.select("doc", "text").mapInArrow(run, "doc long, size long, d1 long, d2 long, cells array<long>")


def metric_join(shingles: np.ndarray, sizes: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links (by row number) that connect exactly the rows which chains of similar pairs connect."""
    begin = np.cumsum(sizes) - sizes
    _, number, held = np.unique(shingles, return_inverse=True, return_counts=True)
    # the rows that hold each shingle, side by side: a row meets only rows that share something with it
    holders = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)[np.argsort(number, kind="stable")]
    first = np.cumsum(held) - held
    radius, links = 1 - percent / 100 + 1e-9, []

    def common(row: int, rows: np.ndarray) -> np.ndarray:
        mine = number[begin[row] : begin[row] + sizes[row]]
        mine = mine[held[mine] > 1]
        count = held[mine]
        at = np.arange(count.sum()) + np.repeat(first[mine] - np.cumsum(count) + count, count)
        return np.bincount(holders[at], minlength=len(sizes))[rows]

    rest = np.arange(len(sizes))
    while len(rest) > 1:
        pivot, others = int(rest[0]), rest[1:]
        shared = common(pivot, others)
        union = sizes[pivot] + sizes[others] - shared
        near = 100 * shared >= percent * union
        distance = 1 - shared / union
        links += [(pivot, int(x)) for x in others[near]]
        core, reach = others[near], distance[near]
        for x, d in zip(others[~near], distance[~near]):
            if d > 2 * radius or not len(core):
                continue
            # the triangle inequality leaves only core documents far enough from the pivot
            close = core[reach >= d - radius]
            if len(close):
                both = common(int(x), close)
                hit = np.flatnonzero(100 * both >= percent * (sizes[x] + sizes[close] - both))
                if len(hit):
                    links.append((int(close[hit[0]]), int(x)))
        rest = others[~near]
    return links


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE, percent: int = THRESHOLD, block_docs: int = BLOCK_DOCS
) -> DataFrame:
    """``n_shingles`` and ``component_id`` of every document.

    Words are runs of anything but white space, with A to Z in lower case. Two
    documents link if their sets of ``shingle``-word shingles have a Jaccard similarity
    of ``percent`` / 100 or more, compared in whole numbers; a component is named by its
    smallest key. A document with fewer words has its whole sequence as its one
    shingle. Null, empty and blank texts have no shingle and link with nothing.
    Keys must be distinct. Columns besides key and text are ignored.
    """
    rows = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))
    signed = stored(signatures(rows, shingle), "signatures")
    same = ["size", "d1", "d2"]
    alike = signed.where("size > 0").groupBy(*same).agg(F.min("doc").alias("doc"))
    # equal sets take part once, through their smallest key
    placed = signed.join(alike.select("doc"), "doc", "left_semi").select("doc", F.explode("cells").alias("cell"))
    leaders = placed.groupBy("cell").agg(F.min("doc").alias("leader"), F.max("doc").alias("last")).where("leader < last")
    meetings = placed.join(leaders.select("cell", "leader"), "cell").where("doc > leader")
    regions = stored(components(meetings.select(F.col("doc").alias("a"), F.col("leader").alias("b")).distinct()), "regions")
    sizes = regions.groupBy("component").agg(F.ceil(F.count("*") / block_docs).cast("int").alias("blocks"))
    members = regions.join(sizes, "component").select(F.col("node").alias("doc"), F.col("component").alias("region"), "blocks")

    @lean
    def gather(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                part = batch.slice(at, SLICE)
                shingles, count = shingle_sets(part.column("text"), shingle)
                ends = np.cumsum(count)
                sets = [shingles[e - n : e].tobytes() for e, n in zip(ends, count)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc"), part.column("region"), part.column("blocks"), pa.array(sets, pa.binary())],
                    ["doc", "region", "blocks", "shingles"],
                )

    # shuffled at every size: the members' number grows with the corpus
    sets = rows.join(members.hint("merge"), "doc").select("doc", "region", "blocks", "text").mapInArrow(
        gather, "doc long, region long, blocks int, shingles binary"
    )
    # every two blocks of a region meet once
    own = F.pmod(F.xxhash64("doc"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = sets.withColumn("own", own).withColumn("other", other).select(
        "doc", "region", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"), "shingles"
    )

    @lean
    def join(group: pd.DataFrame) -> pd.DataFrame:
        parts = [np.frombuffer(s, np.uint64) for s in group["shingles"]]
        order = sorted(range(len(parts)), key=lambda i: group["doc"].iat[i])
        docs_ = group["doc"].to_numpy()[order]
        links = metric_join(np.concatenate([parts[i] for i in order]), np.array([len(parts[i]) for i in order]), percent)
        # each document hangs on the first of its group, so that most components are complete here
        roots = np.array(local_roots(len(docs_), links))
        tied = np.flatnonzero(roots != np.arange(len(roots)))
        return pd.DataFrame({"a": docs_[tied], "b": docs_[roots[tied]]})

    linked = components(dealt.groupBy("region", "a", "b").applyInPandas(join, "a long, b long"))
    named = alike.join(linked.withColumnRenamed("node", "doc"), "doc", "left").select(
        *same, F.coalesce("component", "doc").alias("component")
    )
    return signed.join(named, same, "left").select(
        F.col("doc").alias(key), F.col("size").alias("n_shingles"), F.coalesce("component", "doc").alias("component_id")
    )


def group_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents by four-word shingles at a similarity of 0.85."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"), shingle=4, percent=85)
