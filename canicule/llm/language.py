"""Language identification by rank-order profiles of letter n-grams.

A language's profile is its most frequent n-grams in order. A document gets the
same kind of list, and its distance to a profile is the sum over its own n-grams
of how far each is out of place; an n-gram that the profile lacks counts as the
full length of the profile. The nearest profile names the language.

Letters count in lower case, and every stretch of other characters is one word
boundary, so digits, punctuation and markup don't weigh in.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canicule.llm.workers import lean

#: N-grams kept of each language and each document.
PROFILE = 400
#: Letters are told apart by their code point modulo this prime, which keeps all alphabets of one text distinct.
LETTERS = 1021
UNKNOWN = "und"
#: Documents handled at once.
SLICE = 128


@lru_cache(maxsize=1)
def letter_codes() -> np.ndarray:
    """For each code point: 0 if it isn't a letter, else the code of its lower-case form."""
    out = np.zeros(0x110000, np.int64)
    for i in range(0x110000):
        if (c := chr(i)).isalpha():
            out[i] = ord(c.lower()[0]) % LETTERS + 1
    return out


def ranked_grams(texts: list[str | None], groups: np.ndarray | None = None):
    """Group, n-gram and count, in order of group, falling count and n-gram; a group is a text unless given."""
    joined = "\n".join(t or "" for t in texts)
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    lengths = np.array([len(t or "") for t in texts], np.int64) + 1
    owner = np.repeat(np.arange(len(texts)) if groups is None else groups, lengths)[: len(points)]
    codes = letter_codes()[points]
    keep = np.ones(len(codes), bool)
    keep[1:] = (codes[1:] > 0) | (codes[:-1] > 0)
    codes, owner = codes[keep], owner[keep]
    codes, owner = np.concatenate([[0], codes, [0]]), np.concatenate([owner[:1], owner, owner[-1:]])
    if len(codes) < 3:
        return (np.zeros(0, np.int64),) * 3
    middle = codes[1:-1]
    pairs = (1 << 30) | (codes[:-2] << 10) | middle
    triples = (2 << 30) | (codes[:-2] << 20) | (middle << 10) | codes[2:]
    own = owner[1:-1] << 32
    found = np.concatenate([(own | middle)[middle > 0], (own | pairs)[middle > 0], (own | triples)[middle > 0]])
    found.sort()
    heads = np.flatnonzero(np.concatenate([[True], found[1:] != found[:-1]])) if len(found) else np.zeros(0, np.int64)
    counts = np.diff(np.append(heads, len(found)))
    return found[heads] >> 32, found[heads] & 0xFFFFFFFF, counts


def learn_profiles(labelled: DataFrame, text: str = "text", lang: str = "lang", size: int = PROFILE) -> dict[str, list[int]]:
    """The n-grams of each language from most to least frequent, counted over all given rows.

    Rows without a text or language teach nothing. Only the profiles reach the
    driver: ``size`` numbers for each language.
    """

    @lean
    def count(batches):
        for batch in batches:
            langs, owner = np.unique(np.array(batch.column(1).to_pylist(), object).astype(str), return_inverse=True)
            totals: list[tuple] = []
            for at in range(0, batch.num_rows, SLICE):
                totals.append(ranked_grams(batch.column(0).slice(at, SLICE).to_pylist(), owner[at : at + SLICE]))
            keys = np.concatenate([(g << 32) | x for g, x, _ in totals] or [np.zeros(0, np.int64)])
            keys, back = np.unique(keys, return_inverse=True)
            sums = np.bincount(back, np.concatenate([n for _, _, n in totals] or [[]]), len(keys)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(langs[keys >> 32], pa.string()), pa.array(keys & 0xFFFFFFFF), pa.array(sums)], ["lang", "gram", "n"]
            )

    rows = labelled.select(F.col(text).alias("text"), F.col(lang).cast("string").alias("lang")).dropna()
    counted = rows.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = counted.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)
    profiles: dict[str, list[int]] = {}
    for row in top.orderBy("lang", "rank").collect():
        profiles.setdefault(row.lang, []).append(row.gram)
    return profiles


def nearest_profiles(texts: list[str | None], profiles: dict[str, list[int]]) -> tuple[list[str], np.ndarray]:
    """Language and score of each text; the score is 1 for a text whose n-grams are all in place, 0 for no match."""
    names = sorted(profiles)
    known = np.unique(np.concatenate([np.array(profiles[x], np.int64) for x in names])) if names else np.zeros(0, np.int64)
    places = np.full((len(names), len(known) + 1), -1, np.int64)
    for i, name in enumerate(names):
        places[i, np.searchsorted(known, profiles[name])] = np.arange(len(profiles[name]))
    owner, grams, counts = ranked_grams(texts)
    # one sort by text, falling count and n-gram
    order = np.argsort((owner << 21) | (0x1FFFFF - np.minimum(counts, 0x1FFFFF)), kind="stable")
    owner, grams = owner[order], grams[order]
    first = np.searchsorted(owner, np.arange(len(texts)))
    rank = np.arange(len(owner)) - first[owner]
    owner, grams, rank = (x[rank < PROFILE] for x in (owner, grams, rank))
    at = np.minimum(np.searchsorted(known, grams), max(len(known) - 1, 0))
    at = np.where(known[at] == grams, at, len(known)) if len(known) else np.zeros(len(grams), np.int64)
    distance = np.empty((len(names), len(texts)))
    for i in range(len(names)):
        place = places[i, at]
        off = np.where(place < 0, PROFILE, np.minimum(np.abs(place - rank), PROFILE))
        distance[i] = np.bincount(owner, off, len(texts))
    size = np.bincount(owner, minlength=len(texts))
    if not names:
        return [UNKNOWN] * len(texts), np.zeros(len(texts))
    best = distance.argmin(axis=0)
    score = np.where(size > 0, 1 - distance.min(axis=0) / np.maximum(size * PROFILE, 1), 0.0)
    return [names[b] if n else UNKNOWN for b, n in zip(best, size)], score


def identify(df: DataFrame, profiles: dict[str, list[int]], text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row, read from the whole text.

    A null text or one without letters is ``und`` with score 0. Ties go to the
    first language by name. Columns of the input named like the new ones are replaced.
    """
    df = df.drop("lang_pred", "score")

    @F.pandas_udf("lang_pred string, score double")
    @lean
    def predict(column):
        import pandas as pd

        names, scores = [], []
        for at in range(0, len(column), SLICE):
            part = [t if isinstance(t, str) else None for t in column.iloc[at : at + SLICE]]
            found = nearest_profiles(part, profiles)
            names += found[0]
            scores.append(found[1])
        return pd.DataFrame({"lang_pred": names, "score": np.concatenate(scores or [np.zeros(0)])})

    # a later filter must not have it done twice
    once = predict.asNondeterministic()
    return df.withColumn("__found", once(F.col(text))).select(*df.columns, "__found.lang_pred", "__found.score")


def held_out(key: str = "doc_id"):
    """A quarter of the rows, told by their key, that no profile is learnt from."""
    return F.crc32(F.encode(F.col(key).cast("string"), "UTF-8")) % 4 == 2


def identify_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, from profiles learnt on the documents that aren't held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    profiles = learn_profiles(docs.where(~held_out()))
    return identify(docs.select("doc_id", held_out().alias("held_out"), "text"), profiles).drop("text")
