"""Quality classifier: ordinal regression of graded ratings on hashed text.

A cumulative-link model gives a text one score from shared weights; ordered
thresholds cut the score into grades. That yields the expected grade and the
probability of the top grade, by which texts are selected.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh3_64_intdigest

from retestlens.llm.batches import pieces, word_codes, words_of

WORD_SLOTS = 1 << 18
SHAPES = (r"[#*$%&|]", r"^[^\p{Ll}]*\p{Lu}[^\p{Ll}]*\p{Lu}[^\p{Ll}]*$", r"[0-9]")  # signs inside, capitals only, digits
N_SHARES = len(SHAPES) + 1
MIN_STEPS = 4000  # gradient steps, however few texts are labelled
MIN_TEXTS = 5  # labelled texts that a word must occur in to get a weight
WORD_VALUE = 0.3  # what a word that occurs counts, next to shares of up to 5


class Model(NamedTuple):
    """Weights of hashed words, then of the shares of words by shape; the score at which each next grade begins."""

    weights: np.ndarray
    cuts: np.ndarray

    def above(self, score: np.ndarray) -> np.ndarray:
        """The probability of a grade over k, for each text and cut k."""
        return 1 / (1 + np.exp(np.clip(self.cuts[None, :] - score[:, None], -40, 40)))


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text numbers and slots of the words that each text holds, and its shares of words by shape and of repeated words."""
    counts, words = words_of(texts)
    codes, distinct = word_codes(words)
    text = np.repeat(np.arange(len(texts)), counts)
    plain = pc.replace_substring_regex(pc.utf8_lower(distinct), r"[^\p{L}\p{N}]+", "")
    slots = np.fromiter((xxh3_64_intdigest(w) for w in plain.to_pylist()), np.uint64, len(plain)) % np.uint64(WORD_SLOTS)
    shares = np.zeros((len(texts), N_SHARES))
    for k, shape in enumerate(SHAPES):
        hit = pc.match_substring_regex(distinct, shape).to_numpy(zero_copy_only=False)
        shares[:, k] = np.bincount(text, hit[codes], len(texts))
    again = (codes[1:] == codes[:-1]) & (text[1:] == text[:-1])
    shares[:, -1] = np.bincount(text[1:], again, len(texts))
    shares /= np.maximum(counts, 1)[:, None]
    pairs = np.unique(text * WORD_SLOTS + slots[codes].astype(np.int64)) if len(words) else np.zeros(0, np.int64)
    return pairs // WORD_SLOTS, pairs % WORD_SLOTS, shares


def fit(slots: list[np.ndarray], shares: np.ndarray, grades: np.ndarray, rounds: int = 12, rate: float = 0.2, seed: int = 7) -> Model:
    """Maximum likelihood by adaptive gradient steps over small sets of texts; words in few texts keep weight zero."""
    levels = int(grades.max()) if len(grades) else 1
    spread = np.bincount(np.concatenate(slots), minlength=WORD_SLOTS) if slots else np.zeros(WORD_SLOTS, np.int64)
    usable = np.concatenate([spread >= MIN_TEXTS, np.ones(N_SHARES, bool)])
    weights, past = np.zeros(WORD_SLOTS + N_SHARES), np.full(WORD_SLOTS + N_SHARES, 1e-6)
    cuts, cut_past = np.linspace(-2, -1, levels) if levels > 1 else np.full(1, -1.0), np.full(levels, 1e-6)
    dense = np.arange(WORD_SLOTS, WORD_SLOTS + N_SHARES)
    order = np.random.default_rng(seed)
    slots = [s[usable[s]] for s in slots]
    parts = max(1, len(slots) // 64)
    for _ in range(max(rounds, MIN_STEPS // parts) if len(slots) else 0):
        for some in np.array_split(order.permutation(len(slots)), parts):
            where = np.concatenate([np.concatenate([slots[i], dense]) for i in some])
            size = np.array([len(slots[i]) + N_SHARES for i in some])
            value = np.concatenate([np.concatenate([np.full(len(slots[i]), WORD_VALUE), 5 * shares[i]]) for i in some])
            owner = np.repeat(np.arange(len(some)), size)
            score = np.bincount(owner, weights[where] * value, len(some))
            above = Model(weights, cuts).above(score)
            above = np.concatenate([np.ones((len(some), 1)), above, np.zeros((len(some), 1))], axis=1)
            at = grades[some]
            low, high = above[np.arange(len(some)), at], above[np.arange(len(some)), at + 1]
            chance = np.maximum(low - high, 1e-9)
            d_low, d_high = low * (1 - low) / chance, high * (1 - high) / chance
            slope = np.bincount(where, (d_low - d_high)[owner] * value, len(weights)) / len(some) - 1e-5 * weights
            past += slope**2
            weights += rate * slope / np.sqrt(past)
            d_cut = (np.bincount(at, -d_low, levels + 1)[1:] + np.bincount(at, d_high, levels + 1)[:-1]) / len(some)
            cut_past += d_cut**2
            cuts = np.sort(cuts + rate * d_cut / np.sqrt(cut_past))
    return Model(weights, cuts)


def train(
    docs: DataFrame, grades: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_labelled: int = 20_000
) -> Model:
    """A model from texts and their ``grade`` (0 to the top grade) in ``grades``.

    At most ``max_labelled`` labelled ids are used, picked by a hash of the id.
    Null grades are left out; an id with several grades has the lowest.
    """
    known = grades.where(F.col("grade").isNotNull() & F.col(id_col).isNotNull()).groupBy(id_col).agg(F.min("grade").alias("grade"))
    some = known.orderBy(F.xxhash64(id_col), id_col).limit(max_labelled)
    rows = docs.select(F.col(id_col), F.col(text_col).alias("_text")).join(F.broadcast(some), id_col).select("grade", "_text")

    def extract(batches):
        for piece in pieces(batches, "_text"):
            text, slot, shares = features(piece.column(1))
            cuts = np.searchsorted(text, np.arange(piece.num_rows + 1)).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(cuts), pa.array(slot.astype(np.int32)))
            flat = pa.ListArray.from_arrays(pa.array(np.arange(piece.num_rows + 1, dtype=np.int32) * N_SHARES), pa.array(shares.ravel()))
            grade = piece.column(0).cast(pa.int32())
            yield pa.RecordBatch.from_arrays([grade, lists, flat], names=["grade", "slots", "shares"])

    table = rows.mapInArrow(extract, "grade int, slots array<int>, shares array<double>").toArrow().combine_chunks()
    slots = [np.asarray(s.values) for s in table.column("slots").combine_chunks()] if len(table) else []
    shares = np.array(table.column("shares").to_pylist()).reshape(-1, N_SHARES)
    return fit(slots, shares, table.column("grade").to_numpy().astype(np.int64))


def grade_texts(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text", min_top: float = 0.55) -> DataFrame:
    """One row per input row: its id, ``expected_grade``, ``top_probability`` and ``kept``.

    A text is kept if its probability of the top grade is ``min_top`` or more.
    Null and empty texts are graded as texts without words; repeated rows are
    graded one by one, texts of any length whole; other columns are ignored.
    """
    rows = docs.select(id_col, text_col)
    measures = [("expected_grade", T.DoubleType()), ("top_probability", T.DoubleType()), ("kept", T.BooleanType())]
    schema = T.StructType([rows.schema[0], *[T.StructField(*m) for m in measures]])
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def grade(batches):
        model = shared.value
        for piece in pieces(batches, text_col):
            text, slot, shares = features(piece.column(1))
            score = np.bincount(text, WORD_VALUE * model.weights[slot], piece.num_rows) + 5 * shares @ model.weights[WORD_SLOTS:]
            above = model.above(score)
            out = [above.sum(1), above[:, -1], above[:, -1] >= min_top]
            yield pa.RecordBatch.from_arrays([piece.column(0), *map(pa.array, out)], names=schema.names)

    return rows.mapInArrow(grade, schema)
