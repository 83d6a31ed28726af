"""Removing repeated passages with an FM-index per shard of the corpus.

An FM-index holds a text as its Burrows-Wheeler transform, the symbols that stand
before its sorted suffixes. Searching a pattern backwards, one symbol at a time, keeps
the interval of suffixes that begin with what was read so far, and each step only
counts symbols up to two places. A wavelet matrix answers these counts from one bit
row per bit of the alphabet, packed to a bit per symbol.

Texts stream through the index of the shard that their windows were dealt to. For every
place the search keeps the interval of the window that starts there: the interval's
width says how often the window occurs. To move on by one symbol, the window's last
symbol is given up first, which widens the interval to all suffixes that agree up to
there, and the new symbol in front narrows it again. Windows found more than once are
reported.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canicule.llm.pieces import Pieces, repeated_stretches, spans
from canicule.llm.texthash import prefix_sums, range_hash, text_bytes, word_bounds

#: Length of a repeated passage in words, and of the grams that deal windows to shards.
WINDOW = 35
GRAM = 8
WORDS = re.compile("[^ \t-\r]+")


class WaveletMatrix:
    """Counts of any symbol up to any place of a sequence, from packed bit rows."""

    def __init__(self, values: np.ndarray, alphabet: int):
        self.levels = max(1, int(alphabet - 1).bit_length())
        self.rows, self.before, self.zeros = [], [], []
        for level in reversed(range(self.levels)):
            bits = (values >> level) & 1
            packed = np.packbits(np.pad(bits.astype(np.uint8), (0, 64 + -len(bits) % 64)), bitorder="little").view(np.uint64)
            self.rows.append(packed)
            self.before.append(np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)]).astype(np.int32))
            self.zeros.append(len(bits) - int(bits.sum()))
            values = np.concatenate([values[bits == 0], values[bits == 1]])
        self.first = np.searchsorted(self.reversed_bits(values), self.reversed_bits(np.arange(alphabet)))

    def reversed_bits(self, values: np.ndarray) -> np.ndarray:
        """The order that the last level leaves the symbols in."""
        out = np.zeros(len(values), np.int64)
        for level in range(self.levels):
            out = (out << 1) | ((values >> level) & 1)
        return out

    def count(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before the given place."""
        for depth in range(self.levels):
            word = places >> 6
            ones = self.before[depth][word] + np.bitwise_count(
                self.rows[depth][word] & ((np.uint64(1) << (places & 63).astype(np.uint64)) - np.uint64(1))
            )
            bit = (symbols >> (self.levels - 1 - depth)) & 1
            places = np.where(bit == 1, self.zeros[depth] + ones, places - ones)
        return places - self.first[symbols]


def suffix_order(codes: np.ndarray, depth: int) -> np.ndarray:
    """All positions in the order of their suffixes, by ranks of doubling length; codes must differ within ``depth``."""
    _, rank = np.unique(codes, return_inverse=True)
    length = 1
    while length < depth:
        behind = np.zeros(len(rank), np.int64)
        behind[: len(rank) - length] = rank[length:] + 1
        both = rank * np.int64(len(rank) + 1) + behind
        order = np.argsort(both, kind="stable")
        new = np.concatenate([[0], both[order][1:] != both[order][:-1]])
        rank = np.empty(len(order), np.int64)
        rank[order] = np.cumsum(new)
        if rank[order[-1]] == len(order) - 1:
            return order
        length *= 2
    return np.argsort(rank, kind="stable")


class FMIndex:
    """Index over texts laid side by side (``sizes`` symbols each), for windows of a fixed length."""

    def __init__(self, symbols: np.ndarray, sizes: np.ndarray, window: int):
        self.window = window
        self.alphabet, codes = np.unique(symbols, return_inverse=True)
        ends = np.cumsum(sizes)
        # each text ends with a mark of its own, smaller than all symbols, so that no suffix runs into the next text
        marked = np.empty(len(symbols) + len(sizes), np.int64)
        self.start = ends - sizes + np.arange(len(sizes))
        marks = ends + np.arange(len(sizes))
        marked[marks] = np.arange(len(sizes))
        body = spans(self.start, sizes)
        marked[body] = codes + len(sizes)
        order = suffix_order(marked, int(sizes.max()) + 2)
        self.codes = np.zeros(len(marked), np.int64)
        self.codes[body] = codes + 1
        self.matrix = WaveletMatrix(self.codes[order - 1], len(self.alphabet) + 1)
        self.smaller = np.searchsorted(self.codes[order], np.arange(len(self.alphabet) + 2))
        # neighbours in suffix order that agree in all but the last symbol of a window
        sums = prefix_sums(self.codes)
        room = np.repeat(marks, sizes + 1)[order] - order >= window - 1
        stop = np.minimum(order + window - 1, len(marked))
        part = range_hash(sums, order, stop)
        new = np.concatenate([[True], (part[1:] != part[:-1]) | ~room[1:] | ~room[:-1]])
        heads = np.flatnonzero(new)
        group = np.cumsum(new) - 1
        self.low, self.high = heads[group], np.append(heads[1:], len(order))[group]

    def step(self, codes: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Intervals after reading one more symbol in front."""
        base = self.smaller[codes]
        both = self.matrix.count(np.concatenate([codes, codes]), np.concatenate([low, high]))
        return base + both[: len(codes)], base + both[len(codes) :]

    def occurrences(self, texts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(text, first symbol, count) of every window of the given indexed texts, all streamed at once from their ends."""
        found = []
        at = self.start[texts] + sizes
        low, high = np.zeros(len(texts), np.int64), np.full(len(texts), len(self.codes), np.int64)
        live = np.arange(len(texts))
        for read in range(1, int(sizes.max(initial=0)) + 1):
            live = live[sizes[live] >= read]
            if read > self.window:
                high[live], low[live] = self.high[low[live]], self.low[low[live]]
            low[live], high[live] = self.step(self.codes[at[live] - read], low[live], high[live])
            if read >= self.window:
                found.append((texts[live], sizes[live] - read, high[live] - low[live]))
        return tuple(np.concatenate(c) for c in zip(*found)) if found else (np.zeros(0, np.int64),) * 3


def repeated_in_shard(pieces: Pieces, single: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stretches of the pieces that stand once as a whole and hold windows that occur elsewhere in the shard."""
    index = FMIndex(pieces.symbols, pieces.size.astype(np.int64), window)
    asked = np.flatnonzero(single)
    text, first, count = index.occurrences(asked, pieces.size[asked].astype(np.int64))
    text, first = text[count > 1], first[count > 1]
    start = pieces.start[text] + first
    return pieces.doc[text], start, start + window


def word_symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for each word of a batch, and the rows' bounds among the words."""
    data, offsets = text_bytes(texts)
    start, end, first = word_bounds(data, offsets)
    return range_hash(prefix_sums(data), start, end), first


def remove_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """Every document with the words left after removing those in passages that stand elsewhere too.

    A passage is ``window`` neighbouring words of one document whose sequence also
    starts anywhere else, in the same document or another; all its copies go. Passages
    are judged on the input. Returns ``kept`` (words joined by a blank), ``n_words`` and
    ``n_removed`` beside all columns of the input but those of the same names. A null
    text has no words; short texts lose nothing. Rows with a null key keep all words and
    count as no copy. Other keys must be distinct.
    """
    docs = docs.drop("kept", "n_words", "n_removed")
    rows = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))
    found = repeated_stretches(rows, word_symbols, window, min(GRAM, window), False, repeated_in_shard)
    grouped = found.groupBy(F.col("doc").alias("__doc")).agg(F.collect_list(F.struct("start", "stop")).alias("__found"))
    joined = docs.join(grouped, F.col(key).cast("long") == F.col("__doc"), "left")

    @F.pandas_udf("kept string, n_words long, n_removed long")
    def cut(texts, stretches):
        import pandas as pd

        out = []
        for value, stretch in zip(texts, stretches):
            words = WORDS.findall(value) if isinstance(value, str) else []
            kept, at = [], 0
            for a, b in sorted((s["start"], s["stop"]) for s in (stretch if stretch is not None else ())):
                kept += words[at:a]
                at = max(at, b)
            kept += words[at:]
            out.append((" ".join(kept), len(words), len(words) - len(kept)))
        return pd.DataFrame(out, columns=["kept", "n_words", "n_removed"])

    return joined.withColumn("__cut", cut(F.col(text), "__found")).select(*[F.col(f"`{c}`") for c in docs.columns], "__cut.*")


def dedup_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Word counts and digest of what stays of every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return remove_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2(F.encode("kept", "UTF-8"), 256).alias("kept_sha256"))
