"""Packing documents into fixed-length token sequences at the corpus's own source mixture.

Each source is a queue of tokens. Queues take turns: a turn sends one quantum of
tokens, and the next turn belongs to the queue that is owed most, measured by its
share of all tokens. What a queue is owed carries over from turn to turn, through
sequence ends and partition ends alike, so every sequence holds each source's
share up to one quantum, and all queues run dry together.

Turn j of a queue with n turns is due at time (2j + 1) / 2n. That makes the place of
any turn in the whole order a sum over the sources, which a task works out for
its own documents alone: no task sees a whole queue, and neither texts nor
tokens are shuffled. Only token counts per stored part and source are.
"""

from __future__ import annotations

import json
import os
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from canicule.llm.bpe import byte_characters
from canicule.llm.storage import stored
from canicule.llm.workers import lean

SEQUENCE = 2048
#: Tokens of a turn, at least and at most.
SHORT_TURN, LONG_TURN = 64, 256
END_ID = 1
#: Sources that have a queue of their own at most, the largest ones; the others share further queues by hash.
OWN_QUEUES, SHARED_QUEUES = 256, 64
QUEUES = OWN_QUEUES + SHARED_QUEUES
#: Most rows (stored parts times queues) that are sent to every executor.
BROADCAST_ROWS = 500_000
#: How byte-level vocabularies of this kind split text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def tokenizer(path: str) -> tiktoken.Encoding:
    """One encoder per worker and vocabulary file.

    A byte-level vocabulary lists its merges in the order of their ids, so the ids
    serve as merge ranks, and the encoder gives the same ids as the file's own library
    in a fraction of its time.
    """
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    byte = {c: i for i, c in enumerate(byte_characters())}
    ranks = {bytes(byte[c] for c in token): number for token, number in spec["model"]["vocab"].items()}
    special = {x["content"]: x["id"] for x in spec["added_tokens"]}
    for token in special:
        ranks.pop(token.encode(), None)
    return tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(maxsize=2)
def patient_tokenizer(path: str) -> Tokenizer:
    """The vocabulary file's own library, which is slower but takes any text."""
    return Tokenizer.from_file(path)


def encode(path: str, text: str) -> np.ndarray:
    """Ids of a text, whatever it holds."""
    try:
        return tokenizer(path).encode_to_numpy(text, allowed_special="all")
    except ValueError:  # about a million blanks or line ends in a row are too many for the fast encoder's pattern
        return np.array(patient_tokenizer(path).encode(text, add_special_tokens=False).ids, np.uint32)


def assign_queues(docs: DataFrame) -> DataFrame:
    """Add each document's ``queue``: one for each of the largest ``source`` values, of which null is one."""
    sizes = docs.groupBy("source").agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1).alias("bytes"))
    largest = sizes.orderBy(F.desc("bytes"), "source").limit(OWN_QUEUES).collect()
    kind = docs.schema["source"].dataType.simpleString()
    own = docs.sparkSession.createDataFrame([(row.source, i) for i, row in enumerate(largest)], f"own_source {kind}, own int")
    shared = OWN_QUEUES + F.pmod(F.xxhash64("source"), F.lit(SHARED_QUEUES))
    joined = docs.join(F.broadcast(own), F.col("source").eqNullSafe(F.col("own_source")), "left")
    return joined.select("doc", F.coalesce("own", shared).cast("int").alias("queue"), "text")


def tokenize_queues(docs: DataFrame, vocabulary: str, end: int) -> DataFrame:
    """Ids of every document with its queue and its place among the queue's tokens in the same partition."""

    @lean
    def run(batches):
        part, sent = TaskContext.get().partitionId(), np.zeros(QUEUES, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = batch.slice(at, 256)
                ids = [np.append(encode(vocabulary, t or ""), np.uint32(end)) for t in rows.column("text").to_pylist()]
                queues, starts = rows.column("queue").to_pylist(), []
                for q, x in zip(queues, ids):
                    starts.append(sent[q])
                    sent[q] += len(x)
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column("doc"),
                        pa.array(queues, pa.int32()),
                        pa.array([part] * len(ids), pa.int32()),
                        pa.array(starts, pa.int64()),
                        pa.array([len(x) for x in ids], pa.int64()),
                        # half the bytes where every id of the text allows it
                        pa.array([(x.astype("<u2") if x.max() < 65536 else x).tobytes() for x in ids], pa.binary()),
                    ],
                    ["doc", "queue", "part", "start", "tokens", "ids"],
                )

    kind = docs.schema["doc"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc {kind}, queue int, part int, start long, tokens long, ids binary")


def fair_quantum(totals: np.ndarray, sequence: int) -> int:
    """Tokens of a turn, so short that every sequence has one of each source.

    Sources with less than a short turn's share of a sequence don't count: they have
    a turn in every few sequences.
    """
    room = totals * (sequence / max(int(totals.sum()), 1))
    least = room[room >= SHORT_TURN].min(initial=LONG_TURN) if (room >= SHORT_TURN).any() else SHORT_TURN
    return min(int(least), sequence)


def turn_places(queue: int, turns: np.ndarray, totals: np.ndarray, quantum: int) -> np.ndarray:
    """Tokens that all queues have sent before the given turns of one queue.

    Ties in due time go to the lower queue number. Integer arithmetic keeps the
    order exact; Python integers take over where 64 bits don't suffice.
    """
    sizes = -(-totals // quantum)
    exact = object if int(sizes.max()) ** 2 >= 2**61 else np.int64
    others = np.flatnonzero((sizes > 0) & (np.arange(len(sizes)) != queue))
    mine, n = int(sizes[queue]), sizes[others].astype(exact)
    # turns i of another queue with (2i + 1) / 2n before the due time, or tied and of a lower number
    tied = 2 * mine - (others > queue)
    due = (2 * turns.astype(exact)[:, None] + 1) * n
    sent = np.clip((due - mine + tied) // (2 * mine), 0, n).astype(np.int64)
    return turns * quantum + np.minimum(sent * quantum, totals[others]).sum(axis=1)


def cut_document(queue: int, start: int, length: int, totals: np.ndarray, quantum: int, sequence: int):
    """Pieces (first token, length, place in the packed stream) of a document that lies at ``start`` in its queue."""
    turns = np.arange(start // quantum, (start + length - 1) // quantum + 1)
    lo = np.maximum(turns * quantum, start)
    hi = np.minimum((turns + 1) * quantum, start + length)
    place = turn_places(queue, turns, totals, quantum) + lo - turns * quantum
    # a turn that reaches over the end of a sequence is cut there; a quantum is shorter than a sequence
    room = sequence - place % sequence
    first = np.minimum(hi - lo, room)
    rest = hi - lo - first
    starts = np.concatenate([lo, (lo + first)[rest > 0]]) - start
    lengths = np.concatenate([first, rest[rest > 0]])
    places = np.concatenate([place, (place + first)[rest > 0]])
    order = np.argsort(starts, kind="stable")
    starts, lengths, places = starts[order], lengths[order], places[order]
    # neighbours that also follow each other in the stream are one piece
    joined = (places[1:] == places[:-1] + lengths[:-1]) & (places[1:] % sequence != 0)
    heads = np.flatnonzero(np.concatenate([[True], ~joined]))
    return starts[heads], np.add.reduceat(lengths, heads), places[heads]


def pack(
    docs: DataFrame,
    vocabulary: str,
    *,
    key: str = "doc_id",
    source: str = "source",
    text: str = "text",
    end: int = END_ID,
    sequence: int = SEQUENCE,
    quantum: int | None = None,
    keep_ids: bool = True,
) -> DataFrame:
    """One row per piece of a document: where it starts, where it lies in which sequence, and (``keep_ids``) its ids.

    Every token of every document lies in exactly one piece. All sequences are full
    but the last. A null or empty text is a document of the end id alone; a null
    source is a source of its own; an empty table gives an empty result. Repeated
    rows are packed as often as they come. Other columns are ignored. Without a
    ``quantum``, the length of a turn follows from the sources' shares.
    """
    if quantum is not None and quantum > sequence:
        raise ValueError("a turn must not be longer than a sequence")
    queued = assign_queues(docs.select(F.col(key).alias("doc"), F.col(source).alias("source"), F.col(text).alias("text")))
    tokens = stored(tokenize_queues(queued, vocabulary, end), "packing-tokens")
    parts = tokens.groupBy("queue", "part").agg(F.sum("tokens").alias("sent"))
    earlier = Window.partitionBy("queue").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("queue", "part", F.coalesce(F.sum("sent").over(earlier), F.lit(0)).alias("offset"))
    totals, rows = np.zeros(QUEUES, np.int64), 0
    for row in parts.groupBy("queue").agg(F.sum("sent").alias("sent"), F.count("*").alias("parts")).collect():  # one per queue
        totals[row.queue] = row.sent
        rows += row.parts
    quantum = quantum or fair_quantum(totals, sequence)
    if rows <= BROADCAST_ROWS:
        offsets = F.broadcast(offsets)  # the tokens then stay where they are stored

    @lean
    def run(batches):
        for batch in batches:
            columns = [batch.column(n).to_pylist() for n in ("queue", "start", "offset", "tokens", "ids")]
            rows, out, kept = [], [], []
            for i, (queue, start, offset, tokens, ids) in enumerate(zip(*columns)):
                values = np.frombuffer(ids, "<u2" if len(ids) == 2 * tokens else "<u4").astype("<u4")
                for a, n, place in zip(*cut_document(queue, start + offset, tokens, totals, quantum, sequence)):
                    rows.append(i)
                    out.append((a, n, zlib.crc32(values[a : a + n]), tokens, place // sequence, place % sequence))
                    if keep_ids:
                        kept.append(values[a : a + n].astype(np.int32))
            names = ["start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
            pieces = np.array(out, np.int64).reshape(-1, len(names)).T
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc").take(pa.array(rows, pa.int32()))]
                + [pa.array(np.ascontiguousarray(c)) for c in pieces]
                + [pa.array(kept, pa.list_(pa.int32()))] * keep_ids,
                [key, *names, *["ids"] * keep_ids],
            )

    kind = docs.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    schema += ", ids array<int>" * keep_ids
    return tokens.join(offsets, ["queue", "part"]).mapInArrow(run, schema)


def pack_documents(spark: SparkSession, sf_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Pieces of all documents in sequences of 2048 tokens."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(spark.read.parquet(f"{sf_dir}/documents.parquet"), path, keep_ids=False)
