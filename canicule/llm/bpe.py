"""Byte-pair encoding by dynamic programming over prefixes, and its decoding.

A merge list gives every string exactly one encoding, and every prefix of that
encoding is itself the encoding of the prefix it spells. So each prefix of a word
has one possible last token: the vocabulary entry that ends there and is
compatible with the last token of the prefix before it. An automaton over the
vocabulary yields the entries that end at each position; following the stored
last tokens back from the end of the word gives the ids, without running the
merge loop over the word.

Two neighbouring tokens are compatible if merging their joint string gives those
two tokens again. That test runs once per pair and is remembered.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import struct
import unicodedata
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

#: Entries that each memory of a worker holds. Frequent runs come early, so what comes later is worked out each time.
MEMORY = 500_000
#: Characters that Python counts as white space and the vocabulary's pattern doesn't.
CONTROL_SPACES = re.compile("[\x1c-\x1f]")
WHITE_SPACE = regex.compile(r"\p{White_Space}+")


def byte_characters() -> list[str]:
    """The printable character that stands for each byte value in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the others take the
    characters from U+0100 on, in order.
    """
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in shown else next(spare)) for b in range(256)]


class WordEncoder(dict):
    """Maps a run of non-blank text to its ids, as bytes of unsigned 32-bit numbers; computed on first use."""

    def __init__(self, path: str):
        super().__init__()
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        self.end = model["end_of_word_suffix"]
        self.vocabulary: dict[str, int] = model["vocab"]
        merges = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        self.rank = {tuple(m): i for i, m in enumerate(merges)}
        split = next(x for x in spec["pre_tokenizer"]["pretokenizers"] if x["type"] == "Split")
        self.words = regex.compile(split["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}"))
        self.special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        self.specials = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.tokens = {i: t for t, i in self.vocabulary.items()} | {i: t for t, i in self.special.items()}
        self.letters = byte_characters()
        self.pairs: dict[tuple[str, str], bool] = {}
        self.known: dict[str, list[int]] = {}
        self.automaton = ahocorasick.Automaton()
        for token in self.vocabulary:
            # an end-of-word mark is one symbol, so that it never matches inside a word
            self.automaton.add_word(token.removesuffix(self.end) + "\n" * token.endswith(self.end), token)
        self.automaton.make_automaton()

    def merged(self, symbols: list[str]) -> list[str]:
        """The plain merge loop: join the neighbours of lowest rank until none is left."""
        while len(symbols) > 1:
            rank, at = min((self.rank.get(p, len(self.rank)), i) for i, p in enumerate(zip(symbols, symbols[1:])))
            if rank == len(self.rank):
                break
            symbols = [*symbols[:at], symbols[at] + symbols[at + 1], *symbols[at + 2 :]]
        return symbols

    def symbols(self, token: str) -> list[str]:
        body = token.removesuffix(self.end)
        return [*body[:-1], token[len(body) - 1 :]]

    def compatible(self, left: str, right: str) -> bool:
        known = self.pairs.get((left, right))
        if known is None:
            known = self.merged(self.symbols(left) + self.symbols(right)) == [left, right]
            if len(self.pairs) < MEMORY:
                self.pairs[left, right] = known
        return known

    def encode_word(self, word: str) -> list[int]:
        """Ids of one word, given in byte characters without its end mark."""
        last: list[str | None] = [None] * (len(word) + 1)
        for end, token in self.automaton.iter(word + "\n"):
            closing = end == len(word)
            stop = end if closing else end + 1
            start = stop - len(token) + len(self.end) * closing
            if last[stop] is not None and not closing:
                continue
            if closing and last[stop] is not None and last[stop].endswith(self.end):
                continue
            if start == 0 or (last[start] is not None and self.compatible(last[start], token)):
                last[stop] = token
        ids, at = [], len(word)
        while at:
            token = last[at]
            ids.append(self.vocabulary[token])
            at -= len(token) - (len(self.end) if at == len(word) else 0)
        return ids[::-1]

    def __missing__(self, run: str) -> bytes:
        ids: list[int] = []
        for part in self.specials.split(run):
            if part in self.special:
                ids.append(self.special[part])
                continue
            # lower case letter by letter: no special form for a final sigma
            plain = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            for word in self.words.findall(plain):
                found = self.known.get(word)
                if found is None:
                    found = self.encode_word("".join(map(self.letters.__getitem__, word.encode())))
                    if len(self.known) < MEMORY:
                        self.known[word] = found
                ids += found
        out = struct.pack(f"<{len(ids)}I", *ids)
        if len(self) < MEMORY:
            self[run] = out
        return out

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a whole text; no token reaches across white space, so runs are looked up one by one."""
        text = text or ""
        runs = text.split() if not CONTROL_SPACES.search(text) else filter(None, WHITE_SPACE.split(text))
        return np.frombuffer(b"".join(map(self.__getitem__, runs)), "<u4")

    def decode(self, ids: np.ndarray) -> str:
        """The vocabulary has no decoding rule of its own: tokens as they stand, one blank between them."""
        return " ".join(map(self.tokens.__getitem__, ids.tolist()))


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """One encoder per worker and vocabulary."""
    return WordEncoder(path)


def encode_column(df: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Key, ids and decoded text of every row of ``df``, whole texts included however long.

    A null or blank text has no ids and decodes to an empty string. Repeated rows
    stay repeated, other columns are ignored.
    """

    def run(batches):
        coder = encoder(vocabulary)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                ids = [coder.encode(t) for t in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        pa.array([x.astype(np.int32) for x in ids], pa.list_(pa.int32())),
                        pa.array([coder.decode(x) for x in ids], pa.string()),
                    ],
                    [key, "ids", "decoded"],
                )

    kind = df.schema[key].dataType.simpleString()
    return df.select(key, text).mapInArrow(run, f"`{key}` {kind}, ids array<int>, decoded string")


def encode_digests(spark: SparkSession, sf_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Token count and digests of ids and decoded text for every document.

    The digests are taken beside the encoder, so ids and decoded texts, several
    times as large as the documents, never leave the task that made them.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

    def run(batches):
        coder = encoder(path)
        digest = lambda data: hashlib.sha256(data).hexdigest()
        for batch in batches:
            rows: tuple[list, list, list] = ([], [], [])
            for at in range(0, batch.num_rows, 256):
                for text in batch.column(1).slice(at, 256).to_pylist():
                    ids = coder.encode(text)
                    for column, value in zip(rows, (len(ids), digest(ids), digest(coder.decode(ids).encode()))):
                        column.append(value)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(rows[0], pa.int64()), pa.array(rows[1], pa.string()), pa.array(rows[2], pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return docs.mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
