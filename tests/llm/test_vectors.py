"""Vector search and vector near-duplicates against all pairs."""

import numpy as np
import pytest

from canicule.llm import neardup_vectors, topk

SCHEMA = "vec_id long, embedding array<float>, label int, id string"


@pytest.fixture(scope="module")
def rows():
    r = np.random.default_rng(3)
    centres = r.standard_normal((40, 16))
    found = [c + 0.03 * r.standard_normal(16) * (i % 3) for i, c in enumerate(np.repeat(centres, 8, axis=0))]
    out = [(i, [float(np.float32(x)) for x in v], None if i % 50 == 0 else i // 160, "") for i, v in enumerate(found)]
    odd = [None, [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [float("inf")] * 16]
    return out + [(1000 + i, v, 0, "") for i, v in enumerate(odd)]


def usable(rows):
    return [r for r in rows if r[1] is not None and all(x is not None and np.isfinite(x) for x in r[1])]


def test_search_equals_all_products(spark, rows, monkeypatch):
    monkeypatch.setattr(topk, "SHARD_ROWS", 60)
    monkeypatch.setattr(topk, "QUERY_ROWS", 10)
    df = spark.createDataFrame(rows, SCHEMA)
    found: dict[int, list] = {}
    for r in sorted(topk.top_k(df, df.where("vec_id % 5 = 0"), 7).collect(), key=lambda r: r["rank"]):
        found.setdefault(r.query_id, []).append((r.score, r.vec_id))
    grid = {r[0]: np.floor(64 * np.array(r[1], float)).astype(int) for r in usable(rows)}
    want = {q: sorted(((int(v @ w), i) for i, w in grid.items() if i != q), key=lambda x: (-x[0], x[1]))[:7] for q, v in grid.items() if q % 5 == 0}
    assert found == want


@pytest.mark.parametrize("cell_rows", [4096, 30])
def test_links_equal_all_cosines(spark, rows, cell_rows):
    found = neardup_vectors.link_vectors(spark.createDataFrame(rows, SCHEMA), cell_rows=cell_rows).collect()
    fine = [(i, np.array(v, float) / np.linalg.norm(v), label) for i, v, label, _ in usable(rows) if any(v) and label is not None]
    links, group = {r[0]: 0 for r in rows}, {r[0]: r[0] for r in rows}
    for i, v, a in fine:
        for j, w, b in fine:
            if i != j and a == b and v @ w >= 0.98:
                links[i] += 1
                low, high = sorted((group[i], group[j]))
                if low != high:
                    group = {k: low if g == high else g for k, g in group.items()}
    assert sum(links.values()) > 500
    # no false link ever; true ones may be missed with a small probability
    assert all(r.n_links <= links[r.vec_id] for r in found)
    assert sum(r.n_links for r in found) >= 0.98 * sum(links.values())
    assert {r.vec_id: r.component_id for r in found} == group
    assert all(r.kept == (r.component_id == r.vec_id) for r in found)


def test_vectors_without_a_key_have_no_links(spark):
    rows = [(None, [1.0, 0.0], 0, ""), (None, [1.0, 0.01], 0, ""), (1, [1.0, 0.02], 0, ""), (2, [1.0, 0.03], 0, "")]
    found = neardup_vectors.link_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, found), key=str) == [(1, 1, 1, True), (2, 1, 1, False), (None, 0, None, True), (None, 0, None, True)]


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert topk.top_k(none, none).collect() == []
    assert neardup_vectors.link_vectors(none).collect() == []
