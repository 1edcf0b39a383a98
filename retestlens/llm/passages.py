"""Removing passages that stand earlier in the corpus, with a compressed FM-index per shard.

Every window of ``length`` words has an anchor: the run of ``GRAM`` words in it
whose hash is smallest. Equal windows have equal anchors, so windows are dealt
over shards by anchor and each shard is searched alone. Neighbouring windows
with the same anchor travel together as one stretch of words; stretches whose
anchor stands nowhere else end there, and of equal stretches only the first is
indexed, however many copies there are. The shard's index then tells for each
window which others are equal, and all but the first go.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retestlens.llm.batches import hash_words, mixed, pieces, word_codes, words_of
from retestlens.llm.fmindex import PassageIndex
from retestlens.sources.lineage import cut_lineage

GRAM = 8
INDEX_WORDS = 1 << 20  # words in one index, more only where they share an anchor
ODD = np.uint64(0x9E3779B97F4A7C15)
KEY = ["doc", "copy"]
# Stretches are many and small, so two columns hold two numbers each: ``anchor`` the upper 48 bits
# of the anchor's hash and the count (16), ``place`` the start (32) and whether the stretch is a
# known copy (32). Anchors that agree by chance only share an index. With ``place`` in front and
# ``doc`` at the end, the zeros of neighbouring rows meet and compress well.
STRETCH = "place long, anchor long, content long, copy long, doc long"
MAX_LENGTH = (1 << 16) - 1


def stretches(hashes: np.ndarray, doc: np.ndarray, length: int):
    """Start, number of windows, anchor and content hash of each stretch; ``doc`` numbers the text of each word."""
    gram = min(GRAM, length)
    size = len(hashes)
    none = np.zeros(0, np.int64)
    if size < length:
        return none, none, none, none
    with np.errstate(over="ignore"):
        powers = np.cumprod(np.full(size + 1, ODD))
        inverse = np.cumprod(np.full(size + 1, np.uint64(pow(int(ODD), -1, 1 << 64))))
        total = np.concatenate([[np.uint64(0)], np.cumsum(hashes * powers[:-1])])
        content = lambda start, end: mixed((total[end] - total[start]) * inverse[start])
        at = np.arange(size - gram + 1)
        grams = content(at, at + gram)
    n = size - length + 1
    best, where = grams[:n].copy(), np.zeros(n, np.int64)
    for k in range(1, length - gram + 1):
        less = grams[k : k + n] < best
        best = np.where(less, grams[k : k + n], best)
        where[less] = k
    windows = np.nonzero(doc[:n] == doc[length - 1 :])[0]
    place = (np.arange(n) + where)[windows]
    first = np.nonzero(np.diff(place, prepend=-1))[0]
    start, count = windows[first], np.diff(np.append(first, len(windows)))
    return start, count, best[start], content(start, start + count + length - 1)


def _rows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The key of each text: its id, null as the smallest, and the 64-bit hash of the text, which tells texts of one id apart."""
    return docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63))).alias("doc"), F.xxhash64(text_col).alias("copy"), F.col(text_col).alias("text"))


def _word_hashes(texts: pa.Array):
    counts, words = words_of(texts)
    codes, distinct = word_codes(words)
    return counts, hash_words(distinct)[codes] if len(words) else np.zeros(0, np.uint64)


def _table(names: str, *columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names=names.split())


def _cut(length: int):
    """Texts to their stretches.

    A stretch that follows an equal one in the same piece is known to be
    copied, so it need not meet its anchor's others: it is dealt out by its own
    place, which keeps endlessly repeated words from piling up in one task.
    """

    def cut(batches):
        for piece in pieces(batches, "text"):
            counts, hashes = _word_hashes(piece.column(2))
            begin = np.cumsum(counts) - counts
            start, count, anchor, content = stretches(hashes, np.repeat(np.arange(len(counts)), counts), length)
            if len(start):
                own = np.searchsorted(begin + counts, start, "right")
                doc, copy = (piece.column(k).to_numpy()[own] for k in (0, 1))
                place = (start - begin[own]) << 32
                order = np.lexsort((place, copy, doc, content))
                new = np.concatenate([[True], content[order][1:] != content[order][:-1]])
                first = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
                copied = np.zeros(len(order), bool)
                copied[order] = np.logical_or.reduce([x[order] != x[first] for x in (doc, copy, place)])
                anchor = anchor.view(np.int64) & ~MAX_LENGTH | count
                yield _table("place anchor content copy doc", place | copied, anchor, content.view(np.int64), copy, doc)

    return cut


def _shared(batches):
    """Of stretches in order of anchor, content and place, those whose anchor occurs again; ``first`` marks the first of each content.

    Works on one batch at a time, with the last judged row and the one after it carried over.
    """
    held, judged = None, 0
    for batch in chain(batches, [None]):
        if batch is not None and not batch.num_rows:
            continue
        rows = pa.Table.from_batches([b for b in (held, batch) if b is not None]) if batch is not None or held is not None else None
        if rows is None:
            return
        rows = rows.combine_chunks().to_batches()[0]
        place, anchor, content, copy, doc = (c.to_numpy() for c in rows.columns)
        anchor, count = anchor & ~MAX_LENGTH, (anchor & MAX_LENGTH).astype(np.int32)
        known = place & 1 == 1
        equal = lambda x: np.concatenate([[False], x[1:] == x[:-1]])
        same = equal(anchor)
        copied = same & equal(content)
        again = copied & equal(doc) & equal(copy) & equal(place >> 32)
        copied |= known
        pick = (same | np.append(same[1:], False) | known) & ~again
        end = len(anchor) - (batch is not None)
        pick[:judged], pick[end:] = False, False
        start = (place >> 32).astype(np.int32)
        yield _table("anchor doc copy start count first", *(x[pick] for x in (anchor, doc, copy, start, count, ~copied)))
        judged = int(end > 0)
        held = rows.slice(max(end - 1, 0))


def _take_words(batches):
    """The words, hashed, of the listed stretches of each text."""
    for piece in pieces(batches, "text"):
        counts, hashes = _word_hashes(piece.column(2))
        lists = piece.column(3)
        own = np.repeat(np.arange(piece.num_rows), pc.list_value_length(lists).to_numpy())
        anchor, start, count, size = (x.to_numpy() for x in lists.flatten().flatten())
        begin = (np.cumsum(counts) - counts)[own] + start
        words = [hashes[a : a + n].tobytes() for a, n in zip(begin.tolist(), size.tolist())]
        keys = [piece.column(k).to_numpy()[own] for k in (0, 1)]
        yield _table("anchor doc copy start count words", anchor, *keys, start, count, pa.array(words, pa.binary()))


def _search(length: int, index_words: int):
    """Stretches in order of anchor to the windows that stand earlier, as ranges."""

    def later(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(held).sort_by([(k, "ascending") for k in (*KEY, "start")])
        # Rows that repeat in the input bring the same stretches; one of each is enough.
        places = [rows.column(k).to_numpy() for k in (*KEY, "start")]
        rows = rows.filter(pa.array(np.logical_or.reduce([np.append(True, x[1:] != x[:-1]) for x in places])))
        doc, copy, start, count = (rows.column(k).to_numpy() for k in (*KEY, "start", "count"))
        size = count + length - 1
        hashes = np.frombuffer(b"".join(rows.column("words").to_pylist()), np.uint64)
        codes = np.unique(hashes, return_inverse=True)[1] + 1
        at = np.cumsum(size + 1) - size - 1
        text = np.zeros(int(size.sum()) + len(size), np.int64)
        text[np.arange(len(codes)) + np.repeat(np.arange(len(size)), size)] = codes
        place, passage = PassageIndex(text, length).passages(text, at, count)
        first = np.full(len(text), len(text))
        np.minimum.at(first, passage, place)
        place = np.sort(place[first[passage] < place])
        head = np.nonzero(np.diff(place, prepend=-2) != 1)[0]
        row = np.searchsorted(at, place[head], "right") - 1
        run = np.diff(np.append(head, len(place)))
        return _table("doc copy start count", doc[row], copy[row], (start[row] + place[head] - at[row]).astype(np.int32), run.astype(np.int32))

    def search(batches):
        held, words = [], 0
        for batch in batches:
            if not batch.num_rows:
                continue
            if words >= index_words:
                # An anchor's stretches stay together: go on up to where the next anchor begins.
                last = held[-1].column(0)[-1]
                more = pc.sum(pc.equal(batch.column(0), last)).as_py()
                held.append(batch.slice(0, more))
                if more == batch.num_rows:
                    continue
                yield later(held)
                held, words, batch = [], 0, batch.slice(more)
            held.append(batch)
            words += pc.sum(batch.column(4)).as_py() + batch.num_rows * length
        if held:
            yield later(held)

    return search


def _strip(length: int, schema: T.StructType):
    """Texts and the ranges of windows that stand earlier to what is left of them."""

    def strip(batches):
        for piece in pieces(batches, "text"):
            counts, words = words_of(piece.column(2))
            if not len(words):
                yield _table(" ".join(schema.names), piece.column(0), counts, counts, pa.array([""] * len(counts)))
                continue
            begin = np.cumsum(counts) - counts
            lists = piece.column(3)
            own = np.repeat(np.arange(piece.num_rows), pc.fill_null(pc.list_value_length(lists), 0).to_numpy())
            start, count = (x.to_numpy().astype(np.int64) for x in lists.flatten().flatten())
            from_ = begin[own] + start
            edge = np.bincount(from_, minlength=len(words) + 1) - np.bincount(from_ + count + length - 1, minlength=len(words) + 1)
            keep = np.cumsum(edge[:-1]) == 0
            kept = np.concatenate([[0], np.cumsum(keep)])
            cuts = np.append(kept[begin], kept[-1]).astype(np.int32)
            left = pc.binary_join(pa.ListArray.from_arrays(pa.array(cuts), words.filter(pa.array(keep))), " ")
            yield _table(" ".join(schema.names), piece.column(0), counts, counts - np.diff(cuts), left)

    return strip


def drop_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 20, index_words: int = INDEX_WORDS
) -> DataFrame:
    """One row per input row: its id, ``n_words``, ``n_removed`` and ``kept_text``, the words left, joined by single spaces.

    A word is removed if a window of ``length`` words around it also starts
    earlier: in a text of smaller id, or further up in the same text. All is
    judged on the input. Words are runs other than white space, compared as
    they are; null and empty texts have none. Ids are whole numbers, null is
    the smallest. Texts that share an id count as different ones in a fixed
    order, and rows that repeat both as one text, whose result each of them gets. Other
    columns are ignored. An index holds about ``index_words`` words, which does not change results.
    """
    if not 0 < length <= MAX_LENGTH:
        raise ValueError(f"length must be from 1 to {MAX_LENGTH} words")
    rows = _rows(docs, id_col, text_col)
    cut = rows.mapInArrow(_cut(length), STRETCH)
    known_copy = F.col("place").bitwiseAND(F.lit(1)) == 1
    deal = F.when(known_copy, F.xxhash64("content", "doc", "copy", "place")).otherwise(F.shiftright("anchor", 16))
    shared = cut_lineage(
        cut.repartition(deal)
        .sortWithinPartitions("anchor", "content", "doc", "copy", "place")
        .mapInArrow(_shared, "anchor long, doc long, copy long, start int, count int, first boolean")
    )
    size = (F.col("count") + (length - 1)).alias("size")
    to_index = shared.where("first").groupBy(*KEY).agg(F.collect_list(F.struct("anchor", "start", "count", size)).alias("spans"))
    indexed = (
        rows.join(to_index, KEY)
        .select(*KEY, "text", "spans")
        .mapInArrow(_take_words, "anchor long, doc long, copy long, start int, count int, words binary")
    )
    later = (
        indexed.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_search(length, index_words), "doc long, copy long, start int, count int")
    )
    ranges = (
        shared.where("not first").select(*KEY, "start", "count").unionByName(later)
        .groupBy(*KEY).agg(F.collect_list(F.struct("start", "count")).alias("ranges"))
    )
    schema = T.StructType(
        [T.StructField("doc", T.LongType()), T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()), T.StructField("kept_text", T.StringType())]
    )
    left = rows.join(ranges, KEY, "left").select(*KEY, "text", "ranges").mapInArrow(_strip(length, schema), schema)
    own_id = F.when(F.col("doc") != -(1 << 63), F.col("doc")).cast(docs.schema[id_col].dataType)
    return left.select(own_id.alias(id_col), "n_words", "n_removed", "kept_text")
