"""Finding test items inside training texts, with BM25 and block-max WAND.

The items are the index, every passage of every text is a query. An item's
BM25 weights are scaled so that they sum to one; a passage's score is then the
weighted share of the item's words that it holds. Most passages are dismissed
unscored: frequent words alone cannot reach the threshold, so only passages
with enough rare ones count, and for those the largest weight of each word in a
block of items bounds what any item of the block can score. Retrieved items are
then compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retestlens.llm.batches import pieces, words_of
from retestlens.sources.lineage import cut_lineage

K1, B = 1.2, 0.75
BLOCK = 16  # items per block of the index
SHINGLE = 5
INDEX_BYTES = 8 << 20  # item text per index; more items take another pass over the texts


def _words(text: str | None) -> list[str]:
    return [w.decode() for w in (text or "").encode().lower().split()]


def _shingles(words: list, size: int = SHINGLE) -> set:
    size = min(size, len(words))
    return {tuple(words[k : k + size]) for k in range(len(words) - size + 1)} if size else set()


def _spread(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of all ranges in order, and for each the number of its range."""
    size = ends - starts
    owner = np.repeat(np.arange(len(size)), size)
    return np.arange(len(owner)) + np.repeat(starts - (np.cumsum(size) - size), size), owner


class Totals(NamedTuple):
    """Measures of all items together, so that a score does not depend on how many share an index."""

    items: int
    mean_words: float
    most_words: int


class ItemIndex:
    """Inverted index for scores of ``threshold`` or more.

    Its items are (id, question, answer, how many of all items hold each word).
    """

    def __init__(self, items: list[tuple], totals: Totals, threshold: float):
        self.threshold = threshold
        # Items of like length share blocks, which keeps the blocks' bounds close to their items' scores.
        parts = sorted(((k, _words(q), _words(a)) for k, q, a, _ in items), key=lambda x: len(x[1]) + len(x[2]))
        parts = [p for p in parts if p[1] or p[2]]
        self.ids = [p[0] for p in parts]
        vocabulary: dict[str, int] = {}
        code = lambda words: [vocabulary.setdefault(w, len(vocabulary)) for w in words]
        self.parts = [(code(q), code(a)) for _, q, a in parts]
        lengths = np.array([len(q) + len(a) for q, a in self.parts] or [0])
        self.stride = totals.most_words
        term, item, tf = [], [], []
        for i, (q, a) in enumerate(self.parts):
            t, n = np.unique(q + a, return_counts=True)
            term.append(t), item.append(np.full(len(t), i)), tf.append(n)
        cat = lambda x: np.concatenate(x) if x else np.zeros(0, np.int64)
        term, item, tf = map(cat, (term, item, tf))
        size = len(vocabulary)
        holders = {w: n for *_, counts in items for w, n in counts.items()}
        df = np.array([holders[w] for w in vocabulary] or [], np.int64)
        idf = np.log1p((totals.items - df + 0.5) / (df + 0.5))
        weight = idf[term] * tf * (K1 + 1) / (tf + K1 * (1 - B + B * lengths[item] / totals.mean_words))
        weight /= np.bincount(item, weight)[item]
        order = np.lexsort((item, term))
        self.item, self.weight = item[order], weight[order]
        self.at = np.searchsorted(term[order], np.arange(size + 1))
        # Frequent words stay out of the first look as long as no item gets near the threshold from them alone.
        self.rare = np.ones(size, bool)
        common = np.zeros(max(len(parts), 1))
        for t in np.argsort(-df, kind="stable"):
            own = slice(self.at[t], self.at[t + 1])
            common[self.item[own]] += self.weight[own]
            if common[self.item[own]].max() > 0.85 * threshold:
                common[self.item[own]] -= self.weight[own]
            else:
                self.rare[t] = False
        key = term[order] * (len(parts) // BLOCK + 1) + self.item // BLOCK
        first = np.nonzero(np.diff(key, prepend=-1))[0]
        self.block, self.block_max = self.item[first] // BLOCK, np.maximum.reduceat(self.weight, first) if len(first) else self.weight
        self.block_at = np.searchsorted(first, self.at)
        self.rest = np.zeros(len(parts) // BLOCK + 1)
        np.maximum.at(self.rest, np.arange(len(common)) // BLOCK, common)
        self.vocabulary = pa.array(list(vocabulary), pa.string())

    def search(self, texts: pa.Array) -> Iterator[tuple[int, int, float, float, float]]:
        """Text number, item number, score and the shares of question and answer found, once per text and item and passage."""
        counts, words = words_of(pc.ascii_lower(texts))
        if not len(words) or not self.ids:
            return
        terms = pc.fill_null(pc.index_in(words, value_set=self.vocabulary), -1).to_numpy()
        begin = np.cumsum(counts) - counts
        # Passages are two strides long and begin at every stride, so each item lies within one.
        passages = counts // self.stride + 1
        base = np.cumsum(passages) - passages
        at = np.nonzero((terms >= 0) & self.rare[terms])[0]
        text = np.searchsorted(begin + counts, at, "right")
        step = (at - begin[text]) // self.stride
        passage = np.concatenate([base[text] + step, (base[text] + step - 1)[step > 0]])
        term = np.concatenate([terms[at], terms[at][step > 0]]).astype(np.int64)
        seen = np.unique(passage * len(self.vocabulary) + term)
        passage, term = np.divmod(seen, len(self.vocabulary))
        place, owner = _spread(self.block_at[term], self.block_at[term + 1])
        key, which = np.unique(passage[owner] * len(self.rest) + self.block[place], return_inverse=True)
        bound = np.bincount(which, self.block_max[place], len(key)) + self.rest[key % len(self.rest)]
        near = key[bound >= self.threshold - 1e-9]
        for p in np.unique(near // len(self.rest)).tolist():
            i = int(np.searchsorted(base, p, "right")) - 1
            start = begin[i] + (p - base[i]) * self.stride
            passage = terms[start : min(start + 2 * self.stride, begin[i] + counts[i])]
            own = np.unique(passage[passage >= 0])
            place, _ = _spread(self.at[own], self.at[own + 1])
            blocks = near[near // len(self.rest) == p] % len(self.rest)
            place = place[np.isin(self.item[place] // BLOCK, blocks)]
            score = np.bincount(self.item[place], self.weight[place], len(self.ids))
            for item in np.nonzero(score >= self.threshold - 1e-9)[0].tolist():
                yield i, item, min(1.0, float(score[item])), *self._overlap(passage.tolist(), item)

    def _overlap(self, passage: list[int], item: int) -> tuple[float, float]:
        """The shares of the question's and the answer's five-word shingles in the passage; an empty part is all there."""
        shares = []
        for part in self.parts[item]:
            own = _shingles(part)
            shares.append(len(own & _shingles(passage, min(SHINGLE, len(part)))) / len(own) if own else 1.0)
        return tuple(shares)


def _counted(items: DataFrame, id_col: str, question_col: str, answer_col: str | None) -> tuple[DataFrame, Totals]:
    """All different items with words, each with the number of items that hold each of its words."""
    answer = F.col(answer_col) if answer_col else F.lit(None).cast("string")
    rows = items.select(F.col(id_col).alias("id"), F.col(question_col).alias("question"), answer.alias("answer")).distinct()
    lower = F.translate(F.concat_ws(" ", "question", "answer"), ascii_uppercase, ascii_lowercase)
    rows = rows.withColumn("words", F.filter(F.split(lower, r"[ \t-\r]+"), lambda w: w != "")).where(F.size("words") > 0)
    rows = cut_lineage(rows.withColumn("row", F.monotonically_increasing_id()))
    held = rows.select("row", F.explode(F.array_distinct("words")).alias("word"))
    holders = held.groupBy("word").agg(F.count("*").alias("n"))
    counts = held.join(holders, "word").groupBy("row").agg(F.map_from_entries(F.collect_list(F.struct("word", "n"))).alias("holders"))
    total = rows.agg(F.count("*"), F.coalesce(F.avg(F.size("words")), F.lit(1.0)), F.coalesce(F.max(F.size("words")), F.lit(1))).first()
    return rows.join(counts, "row").select("id", "question", "answer", "holders"), Totals(*total)


def item_indexes(items: DataFrame, id_col: str, question_col: str, answer_col: str | None, threshold: float, limit: int):
    """Indexes of all items, each of at most ``limit`` bytes of text or one item."""
    rows, totals = _counted(items, id_col, question_col, answer_col)
    held, size = [], 0
    for row in rows.toLocalIterator():
        own = len(row.question or "") + len(row.answer or "")
        if held and size + own > limit:
            yield ItemIndex(held, totals, threshold)
            held, size = [], 0
        held.append(tuple(row))
        size += own
    if held:
        yield ItemIndex(held, totals, threshold)


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    question_col: str = "text",
    answer_col: str | None = None,
    threshold: float = 0.7,
    min_overlap: float = 0.8,
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """A row for each text and item found in it: both ids, ``score``, ``question_overlap`` and ``answer_overlap``.

    An item is found where a passage scores ``threshold`` or more and holds
    ``min_overlap`` of the five-word shingles of its question and of its answer
    (of the whole part, where that is shorter); items need no answer. A-Z count as a-z. Null and
    empty texts and items match nothing; rows that repeat are searched one by one,
    repeated items once; texts of any length are read whole, other columns are ignored.
    Results do not depend on ``index_bytes``, the item text that is searched for in one pass.
    """
    rows = docs.select(id_col, text_col)
    item_field = T.StructField(item_col, items.schema[item_col].dataType)
    measures = [T.StructField(n, T.DoubleType()) for n in ("score", "question_overlap", "answer_overlap")]
    schema = T.StructType([rows.schema[0], item_field, *measures])
    found = docs.sparkSession.createDataFrame([], schema)
    for index in item_indexes(items, item_col, question_col, answer_col, threshold, index_bytes):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def search(batches, shared=shared):
            index = shared.value
            for piece in pieces(batches, text_col):
                best: dict[tuple, tuple] = {}
                for i, item, *told in index.search(piece.column(1)):
                    if min(told[1:]) >= min_overlap:
                        best[i, item] = max(best.get((i, item), ()), tuple(told))
                if best:
                    keys = piece.column(0).take(pa.array([i for i, _ in best]))
                    names = pa.array([index.ids[k] for _, k in best])
                    yield pa.RecordBatch.from_arrays([keys, names, *map(pa.array, zip(*best.values()))], names=schema.names)

        found = found.unionByName(rows.mapInArrow(search, schema))
    return found


def drop_leaked(
    docs: DataFrame,
    items: DataFrame,
    text_col: str = "text",
    item_col: str = "item_id",
    question_col: str = "text",
    answer_col: str | None = None,
    threshold: float = 0.7,
    min_overlap: float = 0.8,
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """The rows, all columns unchanged, in which :func:`find_leaks` finds no item."""
    for index in item_indexes(items, item_col, question_col, answer_col, threshold, index_bytes):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def clean(batches, shared=shared):
            for piece in pieces(batches, text_col):
                keep = np.ones(piece.num_rows, bool)
                keep[[i for i, _, _, *shares in shared.value.search(piece.column(text_col)) if min(shares) >= min_overlap]] = False
                yield piece.filter(pa.array(keep))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs
