"""Bringing equal windows of long texts together without a row per window.

A window is a fixed number of neighbouring symbols (bytes or words) of one row.
Every window is filed under the smallest hash of the short grams inside it, which
depends on its content alone, so equal windows are filed alike wherever they stand.
Neighbouring windows mostly share that gram: a run of them with their joint text is
one piece, and a whole corpus becomes a few pieces per window length.

Pieces are dealt to groups by their gram, first as hashes. A task sends each distinct
piece of its rows once, with its first place; where it meets the same piece again, all
windows there repeat already. So even a passage that stands in a third of all rows
reaches its group as one piece per block of rows. Only pieces that share a gram but
differ have their symbols fetched and compared, which is a few percent of a text.

A line that is shorter than a window and stands in many rows, each time with other text
around it, would file a different piece of every such row under one gram. So grams that
are frequent in a sample of the corpus come after all others: they file only windows
that hold nothing rarer, and those are mostly equal. The sample affects the sizes of
groups alone, as any order of grams brings equal windows together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canicule.llm.storage import stored
from canicule.llm.texthash import prefix_sums, range_hash, sliding_min
from canicule.llm.workers import lean

#: Rows that a task handles at once, and symbols; longer texts are cut in overlapping blocks.
SLICE = 256
BLOCK = 1 << 20
#: Bits that tell the places of grams within a block.
PLACE_BITS = np.uint64(22)
PLACE = (np.uint64(1) << PLACE_BITS) - np.uint64(1)
#: Text bytes behind one group of pieces.
GROUP_BYTES = 12 << 20
#: The sample that tells frequent grams: one in SAMPLED stretches of STRETCH characters, in which they occur SEEN times.
STRETCH, SAMPLED, SEEN = 1024, 2048, 16
#: Leading bits of its hash that mark a gram as frequent; rarer ones that share them are marked too.
MARK_BITS = 22
FOUND = "doc long, start long, stop long"


@dataclass
class Pieces:
    """Pieces side by side: filing hash, content hash, first place (row key and symbol), size, and joint symbols."""

    file: np.ndarray
    content: np.ndarray
    doc: np.ndarray
    start: np.ndarray
    size: np.ndarray
    symbols: np.ndarray | None

    def take(self, rows: np.ndarray) -> Pieces:
        begin = np.cumsum(self.size) - self.size
        return Pieces(
            *(x[rows] for x in (self.file, self.content, self.doc, self.start, self.size)),
            None if self.symbols is None else self.symbols[spans(begin[rows], self.size[rows])],
        )

    def pack(self) -> bytes:
        symbols = np.zeros(0, np.uint8) if self.symbols is None else self.symbols
        head = np.array([len(self.file), len(symbols), symbols.itemsize], np.int64)
        arrays = (self.file, self.content, self.doc, self.start.astype(np.int64), self.size.astype(np.int32), symbols)
        return zstandard.ZstdCompressor(level=1).compress(head.tobytes() + b"".join(np.ascontiguousarray(a).tobytes() for a in arrays))

    @staticmethod
    def unpack(packed: list[bytes]) -> Pieces:
        columns: list[list[np.ndarray]] = [[] for _ in range(6)]
        for item in packed:
            data = zstandard.ZstdDecompressor().decompress(item)
            n, length, width = np.frombuffer(data, np.int64, 3).tolist()
            at = 24
            kinds = ((np.uint64, n), (np.uint64, n), (np.int64, n), (np.int64, n), (np.int32, n), (np.dtype(f"u{width}"), length))
            for column, (kind, count) in zip(columns, kinds):
                column.append(np.frombuffer(data, kind, count, at))
                at += column[-1].nbytes
        return Pieces(*(np.concatenate(c) for c in columns))


def spans(begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All indices of the stretches that start at ``begin``, one stretch after the other."""
    ends = np.cumsum(size)
    step = np.ones(int(ends[-1]) if len(ends) else 0, np.int64)
    some = size > 0
    first, begin, size = (ends - size)[some], begin[some], size[some]
    if len(first):
        step[first[0]] = begin[0]
        step[first[1:]] = begin[1:] - (begin[:-1] + size[:-1] - 1)
    return np.cumsum(step)


def frequent_grams(docs: DataFrame, symbols: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]], gram: int) -> np.ndarray:
    """Leading hash bits of the grams that are frequent in a sample of all texts."""

    def hashes(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                data, offsets = symbols(batch.column(0).slice(at, SLICE))
                start = np.arange(max(len(data) - gram + 1, 0))
                row = np.searchsorted(offsets, start, side="right")
                start = start[start + gram <= offsets[row]] if len(start) else start
                found = range_hash(prefix_sums(data), start, start + gram)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64))], ["gram"])

    stretches = F.sequence(F.lit(0), F.floor(F.octet_length("text") / STRETCH).cast("int"))
    picked = F.filter(stretches, lambda i: F.pmod(F.xxhash64("doc", i), F.lit(SAMPLED)) == 0)
    sample = docs.select("text", F.explode(picked).alias("i")).select(F.substring("text", F.col("i") * STRETCH + 1, F.lit(STRETCH)).alias("text"))
    counted = sample.mapInArrow(hashes, "gram long").groupBy("gram").count().where(F.col("count") >= SEEN)
    marks = counted.select(F.shiftrightunsigned("gram", 64 - MARK_BITS).alias("mark")).distinct()
    return marks.toArrow().column("mark").to_numpy().astype(np.int32)


def cut(symbols: np.ndarray, offsets: np.ndarray, keys: np.ndarray, window: int, gram: int, frequent: np.ndarray | None = None) -> Iterator[Pieces]:
    """The pieces of a batch of rows, block by block; ``offsets`` are the rows' bounds among the symbols.

    ``frequent`` tells for each value of a hash's leading bits whether its grams come last.
    """
    for low in range(0, max(len(symbols) - window + 1, 0), BLOCK):
        part = symbols[low : low + BLOCK + window - 1]
        sums = prefix_sums(part)
        at = np.arange(len(part) - gram + 1)
        order = range_hash(sums, at, at + gram)
        if frequent is not None:
            order = (order >> np.uint64(1)) | (frequent[order >> np.uint64(64 - MARK_BITS)].astype(np.uint64) << np.uint64(63))
        # smallest hash, then leftmost: the low bits hold the gram's place, the high bits what windows are filed under
        least = sliding_min((order & ~PLACE) | at.astype(np.uint64), window - gram + 1)
        ends = offsets[(offsets > low) & (offsets < low + len(part))] - low
        # no window reaches over the end of a row
        closed = np.zeros(len(least) + 1, np.int64)
        np.add.at(closed, np.minimum(np.maximum(ends - window + 1, 0), len(least)), 1)
        np.add.at(closed, np.minimum(ends, len(least)), -1)
        inside = np.cumsum(closed)[:-1] == 0
        begin = np.flatnonzero(inside)
        if not len(begin):
            continue
        filed = least[begin]
        new = np.concatenate([[True], (filed[1:] != filed[:-1]) | (begin[1:] != begin[:-1] + 1)])
        heads = np.flatnonzero(new)
        first, last = begin[heads], begin[np.append(heads[1:], len(begin)) - 1]
        row = np.searchsorted(offsets, first + low, side="right") - 1
        size = last - first + window
        yield Pieces(
            filed[heads] >> PLACE_BITS, range_hash(sums, first, last + window), keys[row], first + low - offsets[row], size, part[spans(first, size)]
        )


def distinct(pieces: Pieces) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of the first occurrence of each distinct piece, of all others, and how often each distinct one occurs."""
    order = np.lexsort((pieces.start, pieces.doc, pieces.content))
    content = pieces.content[order]
    first = np.ones(len(order), bool)
    first[1:] = content[1:] != content[:-1]
    heads = np.flatnonzero(first)
    return order[first], order[~first], np.diff(np.append(heads, len(order)))


def join_stretches(doc: np.ndarray, start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping or touching stretches of the same row as one."""
    order = np.lexsort((start, doc))
    doc, start, stop = doc[order], start[order], stop[order]
    if not len(doc):
        return doc, start, stop
    # the furthest end so far within each row, by a running maximum over row-wise shifted ends
    row = np.cumsum(np.concatenate([[0], doc[1:] != doc[:-1]]))
    shift = row * (int(stop.max()) + 2)
    reach = np.maximum.accumulate(stop + shift)
    new = np.concatenate([[True], (start + shift)[1:] > reach[:-1]])
    heads = np.flatnonzero(new)
    return doc[heads], start[heads], (reach - shift)[np.append(heads[1:], len(doc)) - 1]


def by_group(pieces: Pieces, groups: int) -> tuple[list[int], list[bytes]]:
    """The numbers of the groups that the pieces are filed under, and each one's pieces."""
    group = (pieces.file % np.uint64(groups)).astype(np.int64)
    order = np.argsort(group, kind="stable")
    sent, bounds = pieces.take(order), np.searchsorted(group[order], np.arange(groups + 1))
    ends = np.concatenate([[0], np.cumsum(sent.size)])
    numbers = np.flatnonzero(np.diff(bounds)).tolist()
    packed = []
    for a, b in ((bounds[g], bounds[g + 1]) for g in numbers):
        fields = (sent.file, sent.content, sent.doc, sent.start, sent.size)
        packed.append(Pieces(*(f[a:b] for f in fields), None if sent.symbols is None else sent.symbols[ends[a] : ends[b]]).pack())
    return numbers, packed


def repeated_stretches(
    docs: DataFrame,
    symbols: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]],
    window: int,
    gram: int,
    keep_first: bool,
    search: Callable[[Pieces, np.ndarray, int], tuple[np.ndarray, np.ndarray, np.ndarray]],
) -> DataFrame:
    """Stretches (doc, start, stop) of symbols that lie in repeated windows.

    ``docs`` has ``doc`` (long) and ``text``; rows without a ``doc`` take no part. With ``keep_first`` the first occurrence of a
    window doesn't count as repeated. ``search`` gets the distinct pieces of a group
    that share their filing gram with another one, a mask of those not yet known to be
    repeated as a whole, and the window, and returns the stretches of the pieces' first
    occurrences that repeat in some other piece.
    """
    docs = docs.where(F.col("doc").isNotNull())
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = int(max(1, -(-total // GROUP_BYTES)))
    marks = frequent_grams(docs, symbols, gram)

    @lean
    def deal(batches):
        """Hashes and places of the distinct pieces, for each group; what repeats within the block is settled."""
        frequent = None
        if len(marks):
            frequent = np.zeros(1 << MARK_BITS, bool)
            frequent[marks] = True
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                rows = batch.slice(at, SLICE)
                keys = rows.column(0).to_numpy(zero_copy_only=False)
                for pieces in cut(*symbols(rows.column(1)), keys, window, gram, frequent):
                    one, more, times = distinct(pieces)
                    again = more if keep_first else np.concatenate([more, one[times > 1]])
                    settled = join_stretches(pieces.doc[again], pieces.start[again], pieces.start[again] + pieces.size[again])
                    numbers, packed = by_group(replace(pieces, symbols=None).take(one), groups)
                    # settled stretches go along to any group
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([*numbers, int(pieces.content[0] % np.uint64(groups))], pa.int32()),
                            pa.array([*packed, None], pa.binary()),
                            pa.array([*[None] * len(packed), np.stack(settled).astype(np.int64).tobytes()], pa.binary()),
                        ],
                        ["grp", "packed", "settled"],
                    )

    @lean
    def compare(table: pa.Table) -> pa.Table:
        """Stretches of pieces that stand elsewhere as a whole, and the pieces whose symbols have to be compared."""
        found = [np.frombuffer(s, np.int64).reshape(3, -1) for s in table.column("settled").to_pylist() if s]
        asked = [np.zeros(0, np.int64)] * 5
        if packed := [p for p in table.column("packed").to_pylist() if p]:
            pieces = Pieces.unpack(packed)
            one, more, times = distinct(pieces)
            again = more if keep_first else np.concatenate([more, one[times > 1]])
            found.append(np.stack([pieces.doc[again], pieces.start[again], pieces.start[again] + pieces.size[again]]))
            # only pieces that are filed under the same gram can share a window
            _, back, count = np.unique(pieces.file[one], return_inverse=True, return_counts=True)
            rows = one[count[back] > 1]
            asked = [pieces.doc[rows], pieces.start[rows], pieces.start[rows] + pieces.size[rows], pieces.file[rows].astype(np.int64), times[count[back] > 1]]
        doc, start, stop = join_stretches(*np.concatenate(found, axis=1)) if found else [np.zeros(0, np.int64)] * 3
        none = np.zeros(len(doc), np.int64)
        columns = [np.concatenate(c).astype(np.int64) for c in zip((doc, start, stop, none, none), asked)]
        return pa.table(dict(zip(("doc", "start", "stop", "file", "times"), columns)))

    @lean
    def fetch(batches):
        """The symbols of the asked pieces, packed for each group."""
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                rows = batch.slice(at, SLICE)
                text, offsets = symbols(rows.column("text"))
                asked = rows.column("asked")
                item = asked.flatten()
                start, stop, file, times = (item.field(i).to_numpy() for i in range(4))
                row = np.repeat(np.arange(len(rows)), asked.value_lengths().to_numpy(zero_copy_only=False))
                keys = rows.column("doc").to_numpy(zero_copy_only=False)[row]
                begin = offsets[row] + start
                pieces = Pieces(file.astype(np.uint64), times.astype(np.uint64), keys, start, stop - start, text[spans(begin, stop - start)])
                numbers, packed = by_group(pieces, groups)
                yield pa.RecordBatch.from_arrays([pa.array(numbers, pa.int32()), pa.array(packed, pa.binary())], ["grp", "packed"])

    @lean
    def resolve(table: pa.Table) -> pa.Table:
        pieces = Pieces.unpack(table.column("packed").to_pylist())
        columns = join_stretches(*search(pieces, pieces.content == 1, window))
        return pa.table(dict(zip(("doc", "start", "stop"), (c.astype(np.int64) for c in columns))))

    dealt = docs.select("doc", "text").mapInArrow(deal, "grp int, packed binary, settled binary")
    first = stored(dealt.groupBy("grp").applyInArrow(compare, f"{FOUND}, file long, times long"), "pieces")
    asked = first.where("times > 0").groupBy("doc").agg(F.collect_list(F.struct("start", "stop", "file", "times")).alias("asked"))
    fetched = docs.join(asked, "doc").select("doc", "text", "asked").mapInArrow(fetch, "grp int, packed binary")
    return first.where("times = 0").select("doc", "start", "stop").unionByName(fetched.groupBy("grp").applyInArrow(resolve, FOUND))
