"""The Merkle manifest against a tree built node by node."""

import collections
import hashlib

import pytest

from canicule.llm import merkle

FIELDS = ["doc_id", "source", "n", "text"]
SCHEMA = "doc_id long, source string, n int, text string, found string, path string, total string"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(nodes, arity):
    """The top, and for each leaf its siblings before and after it on every level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            first = i // arity * arity
            path.append((nodes[first:i], nodes[i + 1 : first + arity]))
        at = [i // arity for i in at]
        nodes = [sha(*nodes[i : i + arity]) for i in range(0, len(nodes), arity)]
    return nodes[0], paths


def plain_manifest(rows, arity):
    groups = collections.defaultdict(list)
    for row in rows:
        groups[row[1]].append((row[0] is not None, row[0] or 0, leaf(*row[:4]), leaf(*row[:3], row[4]), row[0]))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    tops = {n: tree([x[2] for x in sorted(groups[n])], arity) for n in names}
    root, upper = tree([tops[n][0] for n in names], arity)
    out = []
    for name, above in zip(names, upper):
        for (_, _, own, found, key), path in zip(sorted(groups[name]), tops[name][1]):
            folded = found
            for before, after in path + above:
                folded = sha(*before, folded, *after)
            siblings = [s for before, after in path + above for s in before + after]
            out.append((key, own, tops[name][0], root, sha(*siblings), folded, folded == root))
    return sorted(out, key=str)


@pytest.mark.parametrize("arity", [2, 16])
def test_manifest_equals_a_plain_tree(spark, monkeypatch, arity):
    monkeypatch.setattr(merkle, "ARITY", arity)
    monkeypatch.setattr(merkle, "BLOCK", arity * arity)
    monkeypatch.setattr(merkle, "PART_ROWS", 100)
    # group sizes around the bounds of runs and blocks
    sizes = {"large": 300, "b": 257, "é": 17, "z": 16, "": 5, None: 4, "one": 1}
    rows = []
    for name, size in sizes.items():
        for i in range(size):
            key = len(rows)
            text = None if i % 11 == 3 else "Ü" * (i % 3) + f"Text {i}"
            rows.append((key, name, None if i % 7 == 0 else -i, text, text.lower() if text and i % 5 == 0 else text, "x", "y"))
    rows += [(None, "b", 1, "no key", "no key", "x", "y"), (None, "b", 1, "no key", "no key", "x", "y"), (9, "b", 1, "key twice", "other", "x", "y")]
    df = spark.createDataFrame(rows, SCHEMA).repartition(4)
    found = merkle.manifest(df, FIELDS, found={"text": "found"})
    want = plain_manifest(rows, arity)
    assert sorted(map(tuple, found.collect()), key=str) == want
    assert 0 < sum(not w[-1] for w in want) < len(want) / 4


def test_untouched_rows_and_small_tables(spark):
    rows = [(1, "a", 1, "x" * 3_000_000, None, "", "")]
    df = spark.createDataFrame(rows, SCHEMA)
    own = leaf(*rows[0][:4])
    assert list(map(tuple, merkle.manifest(df, FIELDS).collect())) == [(1, own, own, own, sha(), own, True)]
    assert merkle.manifest(df.where("false"), FIELDS).collect() == []
