"""Exact duplicates against plain grouping, and the code of their fingerprints."""

import collections
import hashlib

import numpy as np
import pytest

from canicule.llm import exactdup


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def plain_groups(rows):
    groups = collections.defaultdict(list)
    for key, text in rows:
        groups[lower(text)].append(key)
    out = []
    for text, keys in groups.items():
        last = max((k for k in keys if k is not None), default=None)
        out += [(k, last, len(keys), k == last, hashlib.sha256(text.encode()).hexdigest()) for k in keys]
    return sorted(out, key=str)


@pytest.mark.parametrize("count, below", [(0, 10), (1, 5), (1000, 100), (5000, 2**40), (3, 2**62)])
def test_golomb_code_round_trip(count, below):
    values = np.sort(np.random.default_rng(count).integers(0, below, count, dtype=np.uint64))
    code = exactdup.golomb_encode(values)
    assert (exactdup.golomb_decode(code) == values).all()
    if count == 5000:
        # about log2(mean gap) + 1.5 bits each
        assert len(code) < 24 + count * (np.log2(below / count) + 2) / 8


def test_groups_equal_plain_grouping(spark, monkeypatch):
    monkeypatch.setattr(exactdup, "SEND_ROWS", 7)
    r = np.random.default_rng(5)
    texts = ["", None, "Ä", "ä", "Word " * 300_000, "word " * 300_000, *(f"text {i}" for i in range(60)), *(f"TEXT {i}" for i in range(0, 60, 3))]
    rows = [(i, texts[j]) for i, j in enumerate(r.permutation(np.arange(300) % len(texts)))] + [(1000 + i, "Hot text") for i in range(200)]
    rows += [(None, "hot text"), (None, "nobody's"), (None, "nobody's"), (7, rows[7][1])]
    df = spark.createDataFrame([(*x, True, "x") for x in rows], "doc_id long, text string, kept boolean, hash string").repartition(5)
    assert sorted(map(tuple, exactdup.exact_duplicates(df).collect()), key=str) == plain_groups(rows)


def test_bitmaps_leave_most_texts_without_a_copy_out(spark):
    hashes = spark.range(20_000).selectExpr("xxhash64(if(id < 50, 0, id)) as hash")
    marks, owner_bits, mark_bits = exactdup.duplicate_marks(hashes, 20_000, owner_rows=1000)
    found = exactdup.suspected(hashes, "hash", marks, owner_bits, mark_bits).count()
    assert 50 <= found < 150


def test_empty_table(spark):
    assert exactdup.exact_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_documents(spark, small_dir):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()]
    found = exactdup.dedup_exact_documents(spark, small_dir)
    assert dict(found.dtypes) == {"doc_id": "bigint", "keep_id": "bigint", "group_size": "bigint", "kept": "boolean", "text_sha256": "string"}
    assert sorted(map(tuple, found.collect()), key=str) == plain_groups(rows)
