"""Repeat removal and near-duplicate groups against brute-force versions over small texts made up for the tests."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from canicule.llm import fmindex, jaccard, pieces, suffixes
from canicule.llm.components import components

SCHEMA = "doc_id long, text string, start string"


def texts(alphabet: str, seed: int) -> list[tuple]:
    """Documents that share passages, with null, empty, periodic and repeated ones among them."""
    r = random.Random(seed)
    base = [" ".join(r.choice(alphabet) * r.randrange(1, 4) for _ in range(120)) for _ in range(5)]
    rows = [" \t\n".join(r.choice(base)[r.randrange(200) :][: r.randrange(400)] for _ in range(r.randrange(4))) for _ in range(60)]
    rows += [None, "", " ", "x" * 500, "x " * 100, "ab" * 300, base[0], base[0], base[0] + " " + base[0]]
    return [(i, t, "clash") for i, t in enumerate(rows)]


@pytest.fixture(params=[(1 << 10, 1), (12 << 20, 1), (12 << 20, 2048)])
def group_bytes(request, monkeypatch):
    monkeypatch.setattr(pieces, "GROUP_BYTES", request.param[0])
    monkeypatch.setattr(pieces, "SAMPLED", request.param[1])


def test_suffix_order_matches_sorting():
    r = np.random.default_rng(0)
    for size, letters in ((1500, 2), (1500, 30), (800, 1)):
        text = r.integers(1, letters + 1, size).astype(np.uint8)
        text[400:600] = text[:200]
        data, at = text.tobytes(), np.arange(size - 100)
        found, _ = suffixes.sort_suffixes(text, at, 100)
        assert [data[i : i + 100] for i in found] == sorted(data[i : i + 100] for i in at)


def test_repeated_bytes_go(spark, group_bytes):
    rows = texts("abcdé", 1)
    seen, want = set(), {}
    for key, text, _ in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - 99):
            if (window := data[i : i + 100]) in seen:
                gone[i : i + 100] = True
            seen.add(window)
        want[key] = (len(data), int(gone.sum()), bytes(np.frombuffer(data, np.uint8)[~gone]))
    found = suffixes.remove_repeats(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, bytes(r.kept)) for r in found} == want
    assert all(r.start == "clash" for r in found)


def test_repeated_passages_go(spark, group_bytes):
    rows = texts("abcdé", 2)
    words = {key: re.findall("[^ \t-\r]+", text or "") for key, text, _ in rows}
    count = Counter(tuple(w[i : i + 35]) for w in words.values() for i in range(len(w) - 34))
    want = {}
    for key, w in words.items():
        gone = {j for i in range(len(w) - 34) if count[tuple(w[i : i + 35])] > 1 for j in range(i, i + 35)}
        want[key] = (len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone))
    found = fmindex.remove_passages(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in found} == want


@pytest.mark.parametrize("operator, removed", [(suffixes.remove_repeats, [0, 1]), (fmindex.remove_passages, [1, 1])])
def test_rows_without_a_key_leave_others_as_they_are(spark, operator, removed):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(None, text, ""), (1, text, ""), *((i, "", "") for i in range(10, 310)), (None, text, ""), (2, text, "")]
    found = operator(spark.createDataFrame(rows, SCHEMA).coalesce(1)).collect()
    assert sorted((r.doc_id or 0, int(r.n_removed > 0)) for r in found if (r.doc_id or 0) < 10) == [(0, 0), (0, 0), (1, removed[0]), (2, removed[1])]


def test_frequent_line_does_not_fill_one_group(spark, monkeypatch):
    monkeypatch.setattr(pieces, "GROUP_BYTES", 10_000)
    monkeypatch.setattr(pieces, "SAMPLED", 1, raising=False)
    r = random.Random(4)
    other = lambda: "".join(r.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(120))
    line = other()[:60]
    docs = spark.createDataFrame([(i, other() + line + other()) for i in range(3000)], "doc long, text string")

    def group_size(found, _single, _window):
        return np.zeros(1, np.int64), np.zeros(1, np.int64), np.array([len(found.symbols)])

    sizes = pieces.repeated_stretches(docs, suffixes.text_bytes, 100, 32, True, group_size)
    assert max((row.stop for row in sizes.collect()), default=0) < 60_000


@pytest.mark.parametrize("block_docs", [1024, 20])
def test_near_duplicates_match_all_pairs(spark, block_docs):
    r = random.Random(5)
    base = [[r.choice("abcdefghijklmnop") * r.randrange(1, 4) for _ in range(90)] for _ in range(4)]
    rows = []
    for i in range(80):
        w = list(r.choice(base))
        for _ in range(r.randrange(6)):
            w[r.randrange(90)] = f"Zz{r.randrange(99)}"
        rows.append((i, " ".join(w), ""))
    rows += [(100, None, ""), (101, "", ""), (102, " ", ""), (103, "One two", ""), (104, "one TWO", ""), (105, "x " * 500, "")]
    sets = {}
    for key, text, _ in rows:
        w = re.findall("[^ \t-\r]+", (text or "").lower())
        sets[key] = {tuple(w[i : i + 4]) for i in range(max(len(w) - 3, 1))} if w else set()
    group = {k: k for k in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    found = jaccard.near_duplicates(spark.createDataFrame(rows, SCHEMA), shingle=4, percent=85, block_docs=block_docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {k: (len(s), group[k]) for k, s in sets.items()}


@pytest.mark.parametrize("operator", [suffixes.remove_repeats, fmindex.remove_passages, jaccard.near_duplicates])
def test_empty_table_gives_empty_result(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).collect() == []


def test_components_follow_long_chains(spark):
    links = [(i, i + 1) for i in range(50)] + [(60, 61), (61, 60), (70, 70), (None, 3)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(51)} | {60: 60, 61: 60}
