"""Encoding, packing, sharding and language profiles on small texts made up for the tests."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from canicule.llm import bpe, language, packing, sharding

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ALPHABET = "abcdefgh'sS ÉéßİΣσ中文123.,!?|\n\t\x1c\x85́🎉  "


def odd_texts(count: int) -> list:
    r = random.Random(1)
    found = ["".join(r.choice(ALPHABET) for _ in range(r.randrange(60))) for _ in range(count)]
    return found + [None, "", " ", "a" * 300, "Hello  World's <|endoftext|> x<|startoftext|>", "word " * 3000]


def test_encoding_equals_the_tokenizers_library(spark):
    texts, plain = odd_texts(400), Tokenizer.from_file(WORDS)
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in bpe.encode_column(rows, WORDS).collect():
        ids = plain.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == ids
        assert row.decoded == plain.decode(ids, skip_special_tokens=False)


def test_packing_places_every_token_once(spark):
    texts, plain = odd_texts(400), Tokenizer.from_file(BYTES)
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 3}", 0) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, length int").repartition(5)
    found = sorted(packing.pack(docs, BYTES, sequence=64, quantum=16).collect(), key=lambda r: (r.sequence_id, r.offset))
    ids: dict[int, list] = {i: [] for i in range(len(texts))}
    at = 0
    for r in found:
        assert r.sequence_id * 64 + r.offset == at and r.offset + r.length <= 64
        assert zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32
        at += r.length
        ids[r.doc_id].append((r.start, r.ids))
    for i, text in enumerate(texts):
        joined = [x for start, part in sorted(ids[i]) for x in part]
        assert joined == [*plain.encode(text or "", add_special_tokens=False).ids, packing.END_ID]


def test_packing_takes_very_long_runs_of_blanks():
    text, plain = "a" + " " * 1_100_000 + "b", Tokenizer.from_file(BYTES)
    assert packing.encode(BYTES, text).tolist() == plain.encode(text, add_special_tokens=False).ids


def test_every_sequence_mixes_sources_of_a_sorted_table(spark):
    names = [None, *(f"src{i}" for i in range(30)), "openwebtext", "wiki"]
    rows = [(40 * i + j, "word " * 30, name) for i, name in enumerate(names) for j in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").coalesce(1)
    sources: dict[int, set] = {}
    for r in packing.pack(docs, BYTES, quantum=16).collect():
        sources.setdefault(r.sequence_id, set()).add(names[r.doc_id // 40])
    assert len(sources) > 10
    assert all(len(sources[i]) == len(names) for i in range(len(sources) - 1))


def test_every_sequence_has_a_turn_of_each_of_twenty_sources(spark):
    rows = [(200 * i + j, "word " * 100, f"src{i}") for i in range(20) for j in range(200)]
    sources: dict[int, set] = {}
    for r in packing.pack(spark.createDataFrame(rows, "doc_id long, text string, source string"), BYTES, keep_ids=False).collect():
        sources.setdefault(r.sequence_id, set()).add(r.doc_id // 200)
    assert all(len(sources[i]) == 20 for i in range(len(sources) - 1))


def test_sequences_hold_every_source_by_its_share():
    totals = np.array([6000, 3000, 0, 1000])
    mix = np.zeros((40, 4))
    for queue in (0, 1, 3):
        for _, length, place in zip(*packing.cut_document(queue, 0, int(totals[queue]), totals, 25, 250)):
            mix[place // 250, queue] += length
    assert (mix.sum(axis=1) == 250).all()
    assert np.abs(np.cumsum(mix, axis=0) - np.arange(1, 41)[:, None] * totals / 40).max() <= 2 * 25


@pytest.mark.parametrize("total", [1, 2, 3, 40, 1000, 4097])
def test_permutation_is_a_bijection(total):
    assert sorted(sharding.permute(np.arange(total), total)) == list(range(total))


def test_shards_are_even_and_slots_gapless(spark):
    rows = [(i, None if i % 5 == 0 else "t", "x") for i in range(203)] + [(7, "t", "x")] * 4
    df = spark.createDataFrame(rows, "id long, text string, shard string")
    found = sharding.shuffle_into_shards(df, 8).collect()
    slots: dict[int, list] = {}
    for r in found:
        slots.setdefault(r["shard"], []).append(r.slot)
    assert len(found) == 207 and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {len(s) for s in slots.values()} <= {25, 26}
    again = sharding.shuffle_into_shards(df.repartition(7), 8).collect()
    place = lambda rows: sorted((r.id, r.text or "", r["shard"], r.slot) for r in rows)
    assert place(found) == place(again)


def test_language_of_held_out_documents(spark, small_dir):
    found = language.identify_documents(spark, small_dir).join(
        spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "lang"), "doc_id"
    ).where("held_out and lang is not null").collect()
    assert np.mean([r.lang == r.lang_pred for r in found]) >= 0.95


def test_texts_without_letters_have_no_language(spark):
    rows = spark.createDataFrame([(1, None), (2, ""), (3, "12 + 3"), (4, "der die das")], "doc_id long, text string")
    profiles = language.learn_profiles(spark.createDataFrame([("der die das und", "de"), (None, "fr"), ("the", None)], "text string, lang string"))
    assert set(profiles) == {"de"}
    found = {r.doc_id: (r.lang_pred, r.score > 0) for r in language.identify(rows, profiles).collect()}
    assert found == {1: ("und", False), 2: ("und", False), 3: ("und", False), 4: ("de", True)}


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, source string")
    assert packing.pack(none, BYTES).collect() == []
    assert sharding.shuffle_into_shards(none).collect() == []
    assert bpe.encode_column(none, WORDS).collect() == []
    assert language.identify(none, {}).collect() == []
