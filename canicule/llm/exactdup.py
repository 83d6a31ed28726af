"""Exact duplicates by an exchange of compressed fingerprints.

Grouping a corpus by its texts would send every text over the network, though most
have no copy. So fingerprints go first. Every task sorts those of its rows, splits
them by range among owners and sends each owner its part as a Golomb code of the
gaps, a few bits more than the logarithm of the mean gap each. An owner sees all
fingerprints of its range and answers with a bitmap of the places in it where two or
more fell. With the bitmaps, tasks tell suspects from texts that certainly have no
copy, and only suspects are shuffled and compared byte by byte.

A text that fills a third of the corpus costs two fingerprints a task in the exchange,
and one row a task in the comparison, as equal texts are counted before the shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canicule.llm.storage import stored

#: Fingerprints that a task sends at once, and that an owner gets on average at most.
SEND_ROWS = 1 << 20
OWNER_ROWS = 1 << 20
#: Bits of a fingerprint beyond those that number the rows: one text in a thousand is suspected for nothing.
SPARE_BITS = 10
#: Bits of all bitmaps together, a row and at most; 2**27 bits are 16 MB in every task's memory.
MARKS_PER_ROW = 8
MARK_BITS = 27

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def golomb_encode(values: np.ndarray) -> bytes:
    """Sorted unsigned numbers as a Golomb code of their gaps, with a power of two as its parameter.

    The quotients' unary code comes first, then all remainders with a fixed number of bits.
    """
    gaps = np.diff(values, prepend=np.uint64(0)).astype(np.uint64)
    mean = int(values[-1]) // len(values) if len(values) else 0
    width = max(0, int(mean * 0.69).bit_length() - 1)
    ends = np.cumsum((gaps >> np.uint64(width)).astype(np.int64) + 1)
    unary = np.zeros(int(ends[-1]) if len(ends) else 0, np.uint8)
    unary[ends - 1] = 1
    rest = (gaps[:, None] >> np.arange(width, dtype=np.uint64)) & np.uint64(1)
    head = np.array([len(values), width, len(unary)], np.int64)
    return head.tobytes() + np.packbits(unary).tobytes() + np.packbits(rest.astype(np.uint8).ravel()).tobytes()


def golomb_decode(code: bytes) -> np.ndarray:
    """The numbers behind ``golomb_encode``."""
    count, width, length = np.frombuffer(code, np.int64, 3).tolist()
    bits = np.frombuffer(code, np.uint8, offset=24)
    split = -(-length // 8)
    ends = np.flatnonzero(np.unpackbits(bits[:split], count=length))
    gaps = np.diff(ends, prepend=-1).astype(np.uint64) - np.uint64(1)
    gaps <<= np.uint64(width)
    if width:
        rest = np.unpackbits(bits[split:], count=count * width).reshape(count, width)
        gaps += (rest.astype(np.uint64) << np.arange(width, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
    return np.cumsum(gaps, dtype=np.uint64)


def duplicate_marks(hashes: DataFrame, rows: int, owner_rows: int = OWNER_ROWS) -> tuple[DataFrame, int, int]:
    """Bitmaps of where in the range of hashes two or more fell: ``owner`` and ``marks`` (its words of 64 bits).

    ``hashes`` has one column of 64-bit hashes and about ``rows`` rows. Also returns the
    leading bits of a hash that number its owner, and those that give its bit in all bitmaps.
    """
    size = max(rows, 1).bit_length()
    owner_bits = max(1, size - owner_rows.bit_length() + 1)
    mark_bits = max(owner_bits + 6, min(MARK_BITS, size + MARKS_PER_ROW.bit_length() - 1))
    bits = max(mark_bits, min(63, size + SPARE_BITS))
    inner, detail = np.uint64(bits - owner_bits), np.uint64(bits - mark_bits)

    def send(batches):
        """For each owner the code of its fingerprints; one that comes more often is sent twice."""

        def flush(parts):
            values = np.sort(np.concatenate(parts).view(np.uint64) >> np.uint64(64 - bits))
            third = np.zeros(len(values), bool)
            third[2:] = values[2:] == values[:-2]
            values = values[~third]
            owner = (values >> inner).astype(np.int32)
            numbers, begin = np.unique(owner, return_index=True)
            codes = [golomb_encode(part & ((np.uint64(1) << inner) - np.uint64(1))) for part in np.split(values, begin[1:])]
            return pa.RecordBatch.from_arrays([pa.array(numbers), pa.array(codes, pa.binary())], ["owner", "code"])

        parts, held = [], 0
        for batch in batches:
            parts.append(batch.column(0).to_numpy())
            held += batch.num_rows
            if held >= SEND_ROWS:
                yield flush(parts)
                parts, held = [], 0
        if held:
            yield flush(parts)

    def answer(table: pa.Table) -> pa.Table:
        values = np.sort(np.concatenate([golomb_decode(c) for c in table.column("code").to_pylist()]))
        again = np.unique(values[1:][values[1:] == values[:-1]] >> detail)
        marks = np.zeros(1 << (mark_bits - owner_bits), np.uint8)
        marks[again.astype(np.int64)] = 1
        words = np.packbits(marks, bitorder="little").view("<i8")
        some = 1 if len(again) else 0
        return pa.table({"owner": table.column("owner")[:some].cast(pa.int64()), "marks": pa.array([words] * some, pa.list_(pa.int64()))})

    sent = hashes.mapInArrow(send, "owner int, code binary")
    return sent.groupBy("owner").applyInArrow(answer, "owner long, marks array<long>"), owner_bits, mark_bits


def suspected(df: DataFrame, hashed: str, marks: DataFrame, owner_bits: int, mark_bits: int) -> DataFrame:
    """The rows whose hash lies where the bitmaps tell of two or more."""
    place = F.shiftrightunsigned(hashed, 64 - mark_bits).bitwiseAND((1 << (mark_bits - owner_bits)) - 1)
    word = F.get("marks", F.shiftright(place, 6).cast("int"))
    # the bitmaps have 2**MARK_BITS bits at most, however many rows there are
    met = df.withColumn("owner", F.shiftrightunsigned(hashed, 64 - owner_bits)).join(F.broadcast(marks), "owner")
    return met.where(F.getbit(word, place.bitwiseAND(63).cast("int")) == 1)


def folded(text: str) -> Column:
    """The text with A to Z in lower case and nothing else changed; null is an empty text."""
    return F.translate(F.coalesce(F.col(text), F.lit("")), UPPER, LOWER)


def exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For every row, which row of those with an equal text stays.

    Texts are equal if they are after lower-casing A to Z; a null text is an empty one.
    Returns the key, ``keep_id`` (largest key of the equal texts), ``group_size``,
    ``kept`` and ``text_sha256`` (of the text in lower case), whatever other columns the
    table has. Rows without a key lose to any with one; if no row of a group has one, all
    of them are kept. So are rows that repeat the key which stays. An empty table gives
    an empty result.
    """
    texts = docs.select(F.col(key).alias("key"), folded(text).alias("text"))
    # hashes and digests are a few percent of the texts, which are read only once more
    rows = stored(texts.select("key", F.xxhash64("text").alias("hash"), F.unhex(F.sha2("text", 256)).alias("digest")), "exact-hashes")
    marks, owner_bits, mark_bits = duplicate_marks(rows.select("hash"), rows.count())
    marks = stored(marks, "exact-marks")
    suspects = suspected(texts.withColumn("hash", F.xxhash64("text")), "hash", marks, owner_bits, mark_bits)
    groups = suspects.groupBy("text").agg(F.count("*").alias("n"), F.max("key").alias("last")).where("n > 1")
    copies = groups.select(F.unhex(F.sha2("text", 256)).alias("digest"), "n", "last")
    alone = F.col("n").isNull()
    keep = F.when(alone, F.col("key")).otherwise(F.col("last"))
    return rows.join(copies, "digest", "left").select(
        F.col("key").alias(key),
        keep.alias("keep_id"),
        F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
        F.col("key").eqNullSafe(keep).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def dedup_exact_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the one that stays of those with its text."""
    return exact_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
