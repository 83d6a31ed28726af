"""Suffix-array dedup of exact byte strings, one suffix bucket at a time.

The suffixes of a corpus are dealt to buckets so that those which begin with the same
bytes meet, and each bucket is sorted for itself. Sorting compares machine words of a
few dozen bytes first. Suffixes that still tie are long repeats, and comparing them
byte by byte is what makes suffix sorting slow. Instead, a difference cover decides:
among any ``PERIOD`` neighbouring positions a small fixed sample is ranked beforehand,
and for every two positions there is a shift below ``PERIOD`` that takes both into the
sample, where their ranks tell the order. Memory is bounded by a bucket.

In the sorted bucket, equal strings are neighbours. All but the first of them in the
corpus mark their bytes as repeated.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canicule.llm.pieces import Pieces, repeated_stretches, spans
from canicule.llm.texthash import text_bytes

#: Length of a string that counts as a repeat, in bytes.
WINDOW = 100
#: Bytes of the grams that deal suffixes to buckets.
GRAM = 32
#: Period of the difference cover, and bytes compared directly.
PERIOD = 64


def difference_cover(period: int = PERIOD) -> np.ndarray:
    """Residues whose pairwise differences give every number modulo ``period``: a run of ones and a run of strides."""
    step = int(np.ceil(np.sqrt(period)))
    return np.unique(np.concatenate([np.arange(step), np.arange(step, period, step)]) % period)


def shift_table(cover: np.ndarray, period: int) -> np.ndarray:
    """For two residues, the smallest shift that takes both into the cover."""
    member = np.zeros(period, bool)
    member[cover] = True
    table = np.full((period, period), -1, np.int64)
    residues = np.arange(period)
    for shift in range(period):
        reached = member[(residues + shift) % period]
        both = reached[:, None] & reached[None, :] & (table < 0)
        table[both] = shift
    return table


def words(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number that sorts like them; zeros follow the end."""
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    return np.lib.stride_tricks.sliding_window_view(padded, 8)[: len(text)].copy().view(">u8").ravel().astype(np.uint64)


def refine(rank: np.ndarray, key) -> np.ndarray:
    """Split groups of equal rank by ``key(rows)``; a rank is the number of rows before its group."""
    order = np.argsort(rank, kind="stable")
    tied = np.zeros(len(rank), bool)
    same = rank[order][1:] == rank[order][:-1]
    tied[order[1:][same]] = tied[order[:-1][same]] = True
    rows = np.flatnonzero(tied)
    if not len(rows):
        return rank
    values = key(rows)
    order = np.lexsort((values, rank[rows]))
    group, values = rank[rows][order], values[order]
    at = np.arange(len(rows))
    first = np.concatenate([[True], group[1:] != group[:-1]])
    new = first | np.concatenate([[True], values[1:] != values[:-1]])
    begin = np.maximum.accumulate(np.where(first, at, 0))
    head = np.maximum.accumulate(np.where(new, at, 0))
    out = rank.copy()
    out[rows[order]] = group + head - begin
    return out


def sample_ranks(text: np.ndarray, word: np.ndarray, depth: int, cover: np.ndarray, period: int) -> np.ndarray:
    """Rank of every cover position's suffix by its first ``depth`` bytes at least; 0 for the others and beyond the end."""
    member = np.zeros(period, bool)
    member[cover] = True
    positions = np.flatnonzero(member[np.arange(len(text)) % period])
    at = lambda p: np.where(p < len(text), word[np.minimum(p, len(text) - 1)], np.uint64(0))
    rank = np.zeros(len(positions), np.int64)
    for step in range(0, period, 8):
        rank = refine(rank, lambda rows, step=step: at(positions[rows] + step))
    full = np.zeros(len(text) + 2 * max(depth, period) + period, np.int64)
    length = period
    while length < depth:
        # the position one length further on is in the sample too, so ranks of twice the length follow from these
        full[positions] = rank + 1
        rank = refine(rank, lambda rows, length=length: full[positions[rows] + length])
        length *= 2
    full[positions] = rank + 1
    return full


def sort_suffixes(text: np.ndarray, positions: np.ndarray, depth: int, period: int = PERIOD) -> tuple[np.ndarray, np.ndarray]:
    """``positions`` in the order of their suffixes, and the rank of each: equal if the first ``depth`` bytes and more are.

    Zero bytes stand for the end of the text.
    """
    word = words(text)
    at = lambda p: np.where(p < len(text), word[np.minimum(p, len(text) - 1)], np.uint64(0))
    rank = np.zeros(len(positions), np.int64)
    for step in range(0, period, 8):
        rank = refine(rank, lambda rows, step=step: at(positions[rows] + step))
    cover = difference_cover(period)
    ranks, shifts = sample_ranks(text, word, depth, cover, period), shift_table(cover, period)
    order = np.argsort(rank, kind="stable")
    # groups that still tie are split around a pivot each, all groups at once, until none is left
    size = np.bincount(rank, minlength=len(rank) + 1)
    open_ = np.flatnonzero(size[rank] > 1)
    while len(open_):
        open_ = open_[np.argsort(rank[open_], kind="stable")]
        group = rank[open_]
        heads = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
        count = np.diff(np.append(heads, len(open_)))
        pivot = np.repeat(positions[open_[heads + count // 2]], count)
        mine = positions[open_]
        shift = shifts[mine % period, pivot % period]
        side = np.sign(ranks[mine + shift] - ranks[pivot + shift])
        below, level = np.add.reduceat(side < 0, heads), np.add.reduceat(side == 0, heads)
        rank[open_] = group + np.where(side < 0, 0, np.where(side == 0, np.repeat(below, count), np.repeat(below + level, count)))
        # those level with their pivot are equal to it and done
        size = np.where(side < 0, np.repeat(below, count), np.repeat(count - below - level, count))
        open_ = open_[(side != 0) & (size > 1)]
        order = None
    if order is None:
        order = np.argsort(rank, kind="stable")
    return positions[order], rank[order]


def common_prefix(text: np.ndarray, a: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
    """Whether the texts from ``a`` and ``b`` on agree in their first ``length`` bytes, which lie within the text."""
    word = words(text)
    same = np.ones(len(a), bool)
    for step in [*range(0, length - 8, 8), length - 8]:
        left = np.flatnonzero(same)
        same[left] = word[a[left] + step] == word[b[left] + step]
    return same


def repeated_in_bucket(pieces: Pieces, _single: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stretches of the pieces that are covered by a string which also starts earlier in the corpus."""
    begin = np.cumsum(pieces.size) - pieces.size
    counts = pieces.size - window + 1
    positions = spans(begin, counts)
    piece = np.repeat(np.arange(len(counts)), counts)
    doc, start = pieces.doc[piece], pieces.start[piece] + positions - begin[piece]
    at = np.empty(len(pieces.symbols), np.int64)
    at[positions] = np.arange(len(positions))
    ordered, _ = sort_suffixes(pieces.symbols, positions, window)
    row = at[ordered]
    same = common_prefix(pieces.symbols, ordered[:-1], ordered[1:], window)
    group = np.cumsum(np.concatenate([[0], ~same]))
    order = np.lexsort((start[row], doc[row], group))
    later = np.concatenate([[False], group[order][1:] == group[order][:-1]])
    found = row[order[later]]
    return doc[found], start[found], start[found] + window


def repeated_bytes(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """``doc``, ``start`` and ``stop`` of the byte stretches that repeat earlier text; see ``remove_repeats``."""
    rows = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))
    return repeated_stretches(rows, text_bytes, window, min(GRAM, window // 2), True, repeated_in_bucket)


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW, *, as_text: bool = False) -> DataFrame:
    """Every document with the bytes left after removing those covered by a repeated string.

    A string of ``window`` bytes is a repeat if it also starts earlier: in a document
    with a smaller key, or further up in the same one. Strings are judged on the input
    and never reach over a document's end. Returns ``kept`` (binary, as a cut may fall
    inside a character), ``n_bytes``, ``n_removed`` and ``spans`` (start and stop of
    each removed stretch) beside all columns of the input but those of the same names.
    With ``as_text``, ``kept`` is a string, and what a cut leaves of a character goes too.
    A null text is empty; empty and short texts lose nothing. Rows with a null key stay
    whole and count as no earlier copy. Other keys must be distinct.
    """
    docs = docs.drop("kept", "n_bytes", "n_removed", "spans")
    found = repeated_bytes(docs, key, text, window)
    spans_ = found.groupBy(F.col("doc").alias("__doc")).agg(F.collect_list(F.struct("start", "stop")).alias("__found"))
    joined = docs.join(spans_, F.col(key).cast("long") == F.col("__doc"), "left")

    @F.pandas_udf(f"kept {'string' if as_text else 'binary'}, n_bytes long, n_removed long, spans array<struct<start: long, stop: long>>")
    def cut(texts, stretches):
        import pandas as pd

        rows = []
        for value, stretch in zip(texts, stretches):
            data = value.encode() if isinstance(value, str) else b""
            joined_, parts, at = [], [], 0
            for a, b in sorted((s["start"], s["stop"]) for s in (stretch if stretch is not None else ())):
                if joined_ and a <= joined_[-1][1]:
                    joined_[-1][1] = max(joined_[-1][1], b)
                else:
                    joined_.append([a, b])
            for a, b in joined_:
                parts.append(data[at:a])
                at = b
            kept = b"".join([*parts, data[at:]])
            whole = kept.decode("utf-8", "ignore") if as_text else kept
            rows.append((whole, len(data), len(data) - len(kept), [{"start": a, "stop": b} for a, b in joined_]))
        return pd.DataFrame(rows, columns=["kept", "n_bytes", "n_removed", "spans"])

    # one Python step however many of its columns are used, also in a later filter
    once = cut.asNondeterministic()
    return joined.withColumn("__cut", once(F.col(text), "__found")).select(*[F.col(f"`{c}`") for c in docs.columns], "__cut.*")


def dedup_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Size, removed bytes and digest of what stays of every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeats(docs).select(
        "doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )
