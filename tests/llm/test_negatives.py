"""Hard negatives against all products, and the bounds that leave windows out."""

import numpy as np
import pytest

from canicule.llm import hardneg

SCHEMA = "vec_id long, embedding array<float>, label int, shard string"


def plain_negatives(rows, anchors):
    fine = {r[0]: (np.floor(256 * np.array(r[1], float)).astype(int), r[2]) for r in rows if r[0] is not None and r[2] is not None and r[1] and all(x is not None and np.isfinite(x) for x in r[1])}
    out = []
    for a in sorted(set(anchors) & set(fine)):
        mine, label = fine[a]
        scored = sorted((-int(v @ mine), i, same == label) for i, (v, same) in fine.items() if i != a and len(v) == len(mine))
        for score, positive, _ in [s for s in scored if s[2]][:5]:
            below = [(-s, i) for s, i, same in scored if not same and 80 * -score <= 100 * -s <= 100 * -score][:5]
            out += [(a, positive, k + 1, i, -score, s) for k, (s, i) in enumerate(below)]
    return sorted(out)


@pytest.mark.parametrize("shard_rows", [40, 16_384])
def test_negatives_equal_all_products(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(hardneg, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(hardneg, "BLOCK_ROWS", 5)
    monkeypatch.setattr(hardneg, "WINDOW", 8)
    r = np.random.default_rng(2)
    centres = r.standard_normal((12, 8))
    rows = [(i, [float(np.float32(x)) for x in centres[i % 12] + 0.4 * r.standard_normal(8)], None if i % 40 == 7 else (i % 12) // 3, "") for i in range(400)]
    rows += [(400 + i, rows[i][1], 3 - rows[i][2] if rows[i][2] is not None else 0, "") for i in range(40)]  # ties
    odd = [None, [], [0.0] * 8, [float("nan")] + [1.0] * 7, [None] + [1.0] * 7, [float("inf")] * 8, [1.0, 2.0], [2.0, 1.0], [2.0, 2.0]]
    rows += [(500 + i, v, i % 2, "") for i, v in enumerate(odd)] + [(None, [1.0] * 8, 0, ""), (600, [1000.0] * 8, 1, "")]
    df = spark.createDataFrame([*rows, rows[5], rows[20]], SCHEMA)  # two rows come twice
    want = plain_negatives(rows, [i for i in range(700) if i % 10 == 0 or i > 500])
    found = hardneg.hard_negatives(df, df.where("vec_id % 10 = 0 or vec_id > 500"))
    assert sorted(map(tuple, found.collect())) == want
    assert len(want) > 500


def test_bounds_hold_and_leave_windows_out():
    r = np.random.default_rng(4)
    centres = r.standard_normal((16, 32))
    vectors = np.floor(256 * (np.repeat(centres, 64, axis=0) + 0.1 * r.standard_normal((1024, 32))))
    references = centres / np.linalg.norm(centres, axis=1, keepdims=True)
    shard = hardneg.Shard(hardneg.pack_rows(np.arange(1024), np.zeros(1024), vectors, np.zeros((1024, 0))), references)
    low, high = shard.bounds(vectors, references)
    for who, rows, scores in shard.scores(vectors, np.ones(low.shape, bool)):
        number = rows.start // hardneg.WINDOW
        assert (low[:, number] <= scores.min(axis=1)).all() and (scores.max(axis=1) <= high[:, number]).all()
    # most windows can't hold a score near the best ones
    assert (high >= 0.8 * (vectors**2).sum(axis=1)[:, None]).mean() < 0.2


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    one = spark.createDataFrame([(1, [1.0], 1, "")], SCHEMA)
    assert hardneg.hard_negatives(none, none).collect() == []
    assert hardneg.hard_negatives(one, one).collect() == []
