"""Removing long strings of bytes that stand more than once in the corpus, with suffix arrays.

Every window of ``length`` bytes has a core: the run of half that many bytes in
it whose hash is smallest. Equal windows have equal cores, so texts that share
a core meet in one suffix array, and no other texts need to. Neighbouring
windows with the same core travel together as one stretch. Stretches whose core
stands nowhere else end there; of wholly equal stretches one is sorted. In the
suffix array the core is a single letter, so it costs no more than the bytes
around it. A window stands elsewhere if it agrees with a neighbour in the
array over its whole length.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import chain, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retestlens.llm.batches import mixed, pieces
from retestlens.llm.suffixsort import suffix_order
from retestlens.sources.lineage import cut_lineage

PIECE = 1 << 20
CROWD = 4096  # stretches of one core that are sorted together, about 200 MB; the windows of larger crowds are dealt out one by one
KEY = ["doc", "copy"]
STRETCH = "core long, content long, doc long, copy long, start int, count int, inset int, known boolean"
ODD = 0x9E3779B97F4A7C15
# Letters that no UTF-8 text holds: one for the core, one in place of zero, which ends a text.
CORE, ZERO = b"\xff", b"\xf5"


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    with np.errstate(over="ignore"):
        return tuple(np.cumprod(np.full(size, x, np.uint64)) for x in (ODD, pow(ODD, -1, 1 << 64)))


class Hashes:
    """Hashes of any run of ``letters``, the same wherever it stands."""

    VALUES = mixed(np.arange(1, 257, dtype=np.uint64))

    def __init__(self, letters: np.ndarray):
        power, self.back = _powers(max(PIECE, 1 << len(letters).bit_length()) + 1)
        self.total = np.zeros(len(letters) + 1, np.uint64)
        np.cumsum(self.VALUES[letters] * power[: len(letters)], out=self.total[1:])

    def runs(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.total[end] - self.total[start]) * self.back[start])

    def every_run(self, size: int) -> np.ndarray:
        """One number for each run of ``size`` letters; only its upper half is well spread."""
        return (self.total[size:] - self.total[:-size]) * self.back[: len(self.total) - size]


def stretches(hashes: Hashes, begin: np.ndarray, size: np.ndarray, length: int, core: int):
    """Start, number of windows and core of each stretch of the texts that ``begin`` there and have that ``size``.

    The core of a window is its run of least hash, the leftmost of equals.
    """
    n = len(hashes.total) - 1
    if n < length:
        return (np.zeros(0, np.int64),) * 3
    least = hashes.every_run(core) & np.uint64(0xFFFFFFFF00000000) | np.arange(n - core + 1, dtype=np.uint64)
    width, wanted = 1, length - core + 1
    while width < wanted:
        step = min(width, wanted - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    long = size >= length
    edge = np.bincount(begin[long], minlength=n + 1) - np.bincount((begin + size - length + 1)[long], minlength=n + 1)
    windows = np.nonzero(np.cumsum(edge))[0]
    place = (least[windows] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    head = np.nonzero(np.diff(place, prepend=-1))[0]
    return windows[head], np.diff(np.append(head, len(windows))), place[head]


def _rows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Each text with its id, null as the smallest, and its hash, which tells texts of one id apart."""
    return docs.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63))).alias("doc"),
        F.xxhash64(text_col).alias("copy"),
        F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")).alias("text"),
    )


def _table(names: str, *columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names=names.split())


def _letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All bytes, and where each text begins and its size."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    letters = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
    return letters, offsets[:-1] - offsets[0], np.diff(offsets)


def _cut(length: int, core: int):
    """Texts to their stretches."""

    def cut(batches):
        for piece in pieces(batches, "text", PIECE):
            letters, begin, size = _letters(piece.column(2))
            hashes = Hashes(letters)
            start, count, place = stretches(hashes, begin, size, length, core)
            if len(start):
                own = np.searchsorted(begin + size, start, "right")
                doc, copy = (piece.column(k).to_numpy()[own] for k in (0, 1))
                content = hashes.runs(start, start + count + length - 1)
                places = [x.astype(np.int32) for x in (start - begin[own], count, place - start)]
                # All but two of equal stretches are known copies, which need not meet the others.
                order = np.argsort(content, kind="stable")
                same = content[order]
                two = np.logical_or.reduce([x[order][1:-1] != x[order][:-2] for x in (doc, copy, places[0])])
                known = np.zeros(len(order), bool)
                known[order[2:]] = (same[2:] == same[:-2]) & two
                names = (hashes.runs(place, place + core), content)
                yield _table("core content doc copy start count inset known", *(x.view(np.int64) for x in names), doc, copy, *places, known)

    return cut


def _spans(piece: pa.RecordBatch):
    """Of texts with lists of stretches: the row and the fields of each stretch."""
    lists = piece.column(3)
    own = np.repeat(np.arange(piece.num_rows), pc.fill_null(pc.list_value_length(lists), 0).to_numpy())
    return own, [x.to_numpy().astype(np.int64) for x in lists.flatten().flatten()]


def _meet(batches):
    """Of stretches in order of core, content and place, those whose core occurs again.

    ``repeated`` says whether the whole stretch stands elsewhere, ``first``
    marks one of each content. Works on one batch at a time, with the last
    judged row and the one after it carried over.
    """
    held, judged = None, 0
    for batch in chain(batches, [None]):
        if batch is not None and not batch.num_rows:
            continue
        rows = [b for b in (held, batch) if b is not None]
        if not rows:
            return
        rows = pa.Table.from_batches(rows).combine_chunks().to_batches()[0]
        core, content, doc, copy, start, count, inset, known = (c.to_numpy(zero_copy_only=False) for c in rows.columns)
        equal = lambda *columns: np.concatenate([[False], np.logical_and.reduce([x[1:] == x[:-1] for x in columns])])
        follows = lambda x: np.append(x[1:], False)
        same_core, same = equal(core), equal(core, content)
        again = equal(core, content, doc, copy, start)  # the same row of the input once more
        repeated = known | (same & ~again) | follows(same & ~again)
        pick = (same_core | follows(same_core) | known) & ~again
        end = len(core) - (batch is not None)
        pick[:judged], pick[end:] = False, False
        columns = (core, doc, copy, start, count, inset, ~known & ~same, repeated)
        yield _table("core doc copy start count inset first repeated", *(x[pick] for x in columns))
        judged = int(end > 0)
        held = rows.slice(max(end - 1, 0))


def _take_letters(length: int, core: int):
    """The bytes of the listed stretches of each text, the core as one letter.

    Stretches of a crowd come as single windows instead, each its own core and without letters.
    """
    names = "core doc copy start count letters"

    def take(batches):
        for piece in pieces(batches, "text", PIECE):
            # A row that repeats in the input brings the same stretches again; next to each other one is enough.
            keys = [piece.column(k).to_numpy() for k in (0, 1)]
            piece = piece.filter(pa.array(np.logical_or.reduce([np.append(True, x[1:] != x[:-1]) for x in keys])))
            letters, begin, _ = _letters(piece.column(2))
            own, (name, start, count, inset, crowded) = _spans(piece)
            doc, copy = (piece.column(k).to_numpy()[own] for k in (0, 1))
            alone = crowded == 0
            data, first = letters.tobytes(), begin[own] + start
            places = zip(*(x[alone].tolist() for x in (first, first + inset, first + count + length - 1)))
            texts = [b"".join([data[a:at], CORE, data[at + core : end]]).replace(b"\0", ZERO) for a, at, end in places]
            numbers = (x[alone].astype(np.int32) for x in (start, count))
            yield _table(names, name[alone], doc[alone], copy[alone], *numbers, pa.array(texts, pa.binary()))
            rows = np.flatnonzero(~alone)
            hashes = Hashes(letters) if len(rows) else None
            for some in np.array_split(rows, len(rows) // (1 << 13) + 1) if len(rows) else []:
                row = np.repeat(some, count[some])
                step = np.arange(len(row)) - np.repeat(np.cumsum(count[some]) - count[some], count[some])
                window = hashes.runs(first[row] + step, first[row] + step + length)
                yield _table(names, window.view(np.int64), doc[row], copy[row], (start[row] + step).astype(np.int32), np.ones(len(row), np.int32), pa.nulls(len(row), pa.binary()))

    return take


def repeated_windows(texts: list[bytes], counts: list[int], width: int) -> list[list[int]]:
    """For each text, which of its first windows of ``width`` letters, ``counts`` of them, stand elsewhere in the texts."""
    joined = b"\0" + b"\0".join(texts) + b"\0"
    order = suffix_order(joined)
    found = bytearray(len(joined))
    last, before = order[0], b""
    for i in order:
        window = joined[i : i + width]
        if window == before and len(window) == width:
            found[i] = found[last] = 1
        last, before = i, window
    out, begin = [], 1
    for text, count in zip(texts, counts):
        out.append([k for k in range(count) if found[begin + k]])
        begin += len(text) + 1
    return out


def _elsewhere(rows, width: int):
    """Of stretches in order of core, letters and place, the windows that stand elsewhere, as ranges (doc, copy, start, count)."""
    for (_, single), group in groupby(rows, lambda row: (row[0], row[5] is None)):
        if single:
            # Any number of equal windows: all of them count once there are two.
            places = (place for place, _ in groupby(group, itemgetter(1, 2, 3, 4)))
            two = list(islice(places, 2))
            if len(two) == 2:
                yield from chain(two, places)
            continue
        _, doc, copy, start, count, texts = zip(*set(group))
        for d, c, s, found in zip(doc, copy, start, repeated_windows(texts, count, width)):
            for _, run in groupby(enumerate(found), lambda x: x[1] - x[0]):
                run = [place for _, place in run]
                yield d, c, s + run[0], len(run)


def _search(width: int):
    def search(batches):
        found = _elsewhere((row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns))), width)
        while some := list(islice(found, 1 << 14)):
            types = (pa.int64(), pa.int64(), pa.int32(), pa.int32())
            yield _table("doc copy start count", *(pa.array(c, t) for c, t in zip(zip(*some), types)))

    return search


def _strip(length: int):
    """Texts and ranges of windows to what is left without the bytes of these."""

    def strip(batches):
        for piece in pieces(batches, "text", PIECE):
            letters, begin, size = _letters(piece.column(2))
            own, (start, count) = _spans(piece)
            first = begin[own] + start
            edge = np.bincount(first, minlength=len(letters) + 1) - np.bincount(first + count + length - 1, minlength=len(letters) + 1)
            keep = np.cumsum(edge[:-1]) == 0
            kept = np.concatenate([[0], np.cumsum(keep)])
            ends = np.append(kept[begin], kept[-1])
            # A removed run begins at a removed byte that follows a kept one or begins its text.
            opens = ~keep
            opens[1:] &= keep[:-1]
            opens[begin[size > 0]] = ~keep[begin[size > 0]]
            spans = np.concatenate([[0], np.cumsum(opens)])
            left = pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(letters[keep].tobytes())])
            n_left = np.diff(ends)
            yield _table("doc n_bytes n_removed n_spans kept", piece.column(0), size, size - n_left, spans[begin + size] - spans[begin], left)

    return strip


def drop_repeated_strings(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 200, crowd: int = CROWD
) -> DataFrame:
    """One row per input row: its id, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and ``kept``, the bytes left.

    A byte of the text's UTF-8 form is removed if a string of ``length`` bytes
    around it also starts anywhere else, in another text or further on in the
    same one. All is judged on the input. What is left may begin or end inside
    a character, so it is binary. Null texts are empty. Ids are whole numbers
    or null. Texts that share an id count as different ones; rows that repeat
    both as one text, whose result each of them gets. Other columns are ignored.
    Where more than ``crowd`` different stretches share a core, their windows
    are compared one by one, spread over tasks.
    """
    if length < 2:
        raise ValueError("length must be at least 2 bytes")
    core = length // 2
    rows = _rows(docs, id_col, text_col)
    # Known copies are dealt out by their own place, so that they do not pile up in one task.
    deal = F.when(F.col("known"), F.xxhash64("doc", "copy", "start")).otherwise(F.col("core"))
    shared = cut_lineage(
        rows.mapInArrow(_cut(length, core), STRETCH)
        .repartition(deal)
        .sortWithinPartitions("core", "known", "content", "doc", "copy", "start")
        .mapInArrow(_meet, "core long, doc long, copy long, start int, count int, inset int, first boolean, repeated boolean")
    )
    different = shared.where("first").drop("first", "repeated")
    crowds = different.groupBy("core").agg(F.count("*").alias("n")).where("n > 1")
    crowded = (F.col("n") > crowd).cast("int").alias("crowded")
    listed = different.join(crowds, "core").groupBy(*KEY).agg(F.collect_list(F.struct("core", "start", "count", "inset", crowded)).alias("spans"))
    found = (
        rows.join(listed, KEY)
        .select(*KEY, "text", "spans")
        .mapInArrow(_take_letters(length, core), "core long, doc long, copy long, start int, count int, letters binary")
        .repartition("core")
        .sortWithinPartitions("core", "letters", *KEY, "start")
        .mapInArrow(_search(length - core + 1), "doc long, copy long, start int, count int")
    )
    ranges = shared.where("repeated").select(*KEY, "start", "count").unionByName(found)
    listed = ranges.groupBy(*KEY).agg(F.collect_list(F.struct("start", "count")).alias("ranges"))
    left = rows.join(listed, KEY, "left").select(*KEY, "text", "ranges")
    left = left.mapInArrow(_strip(length), "doc long, n_bytes long, n_removed long, n_spans long, kept binary")
    own_id = F.when(F.col("doc") != -(1 << 63), F.col("doc")).cast(docs.schema[id_col].dataType)
    return left.select(own_id.alias(id_col), "n_bytes", "n_removed", "n_spans", "kept")
