"""Quality rules on repetition inside a text, found with suffix arrays.

The letters of the suffix array are a text's five-word windows, so a common
prefix of L letters is a repeated passage of L + 4 words and passages shorter
than a window never enter the sort. Neighbouring suffixes give, for each
position, the longest passage from there that stands in the text again; the
union of those passages is the repeated part of the text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from retestlens.llm.batches import pieces, word_codes, words_of

WINDOW = 5  # words in a letter of the suffix array
SYMBOLS = b"#*$%&|<>"
COMPARED = 1 << 16  # letters compared at once

MEASURES = T.StructType(
    [
        T.StructField("n_words", T.LongType()),
        T.StructField("word_chars", T.LongType()),
        T.StructField("n_symbols", T.LongType()),
        T.StructField("n_dup_lines", T.LongType()),
        T.StructField("n_repeat_words", T.LongType()),
        T.StructField("repeated_share", T.DoubleType()),
        T.StructField("longest_repeat", T.LongType()),
        T.StructField("base_failed", T.BooleanType()),
        T.StructField("kept", T.BooleanType()),
    ]
)


def _window_keys(codes: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """A 64-bit key for the five words from each position and their text; positions without five words have keys of their own."""
    mix = codes.astype(np.uint64) + np.uint64(1)
    mix *= np.uint64(0x9E3779B97F4A7C15)
    mix ^= mix >> np.uint64(31)
    key = (doc.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    n = len(codes) - WINDOW + 1
    for k in range(WINDOW):
        key[:n] = (key[:n] ^ mix[k : k + n]) * np.uint64(0xBF58476D1CE4E5B9)
        key[:n] ^= key[:n] >> np.uint64(29)
    return key


def _agreement(letters: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many letters from each of ``a`` on equal those from ``b`` on; the last letter occurs once, so no match runs past it."""
    length, left, width = np.zeros(len(a), np.int64), np.arange(len(a)), 8
    while len(left):
        on = []
        for part in np.array_split(left, 1 + len(left) * width // COMPARED):
            ahead = length[part, None] + np.arange(width)
            same = letters.take(a[part, None] + ahead, mode="clip") == letters.take(b[part, None] + ahead, mode="clip")
            whole = same.all(1)
            length[part] += np.where(whole, width, same.argmin(1))
            on.append(part[whole])
        left, width = np.concatenate(on), min(2 * width, COMPARED)
    return length


def common_prefixes(letters: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Letters that each of the ordered ``suffixes`` shares with the next one.

    If equal letters stand before both, the suffixes from there are neighbours
    too and share one letter more. So only pairs without are compared, which
    takes few steps however long the repeats are.
    """
    by_place = np.argsort(suffixes[1:])
    a, b = suffixes[:-1][by_place], suffixes[1:][by_place]
    place = np.arange(len(b))
    heads = np.nonzero(letters[a - 1] != letters[b - 1])[0]
    head = np.zeros(len(b), np.int64)
    head[heads] = heads
    head = np.maximum.accumulate(head)
    length = np.zeros(len(b), np.int64)
    length[heads] = _agreement(letters, a[heads], b[heads])
    common = np.empty(len(b), np.int64)
    common[by_place] = length[head] - (place - head)
    return common


def _ordered_repeats(at: np.ndarray, key: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """A name for the letter at each of ``size`` places, and the places of repeated letters in the order of their suffixes.

    Places outside ``at`` have names of their own.
    """
    order = np.argsort(key)
    placed = key[order]
    first = np.concatenate([[True], placed[1:] != placed[:-1]])
    # rank[p] names the letters from p on; equal ranks are equal letters.
    rank = np.arange(size, 2 * size, dtype=np.int64)
    rank[at[order]] = np.maximum.accumulate(np.where(first, np.arange(len(at)), 0))
    letters = rank.copy()
    again = ~first
    again[:-1] |= ~first[1:]
    active = repeated = at[order[again]]
    del key, order, placed, first, again
    step = 1
    while len(active):
        # Prefix doubling over the suffixes that are still tied: order them by what follows.
        pair = rank[active] * (2 * size) + rank[active + step]
        by = np.argsort(pair, kind="stable")
        pair, active = pair[by], active[by]
        new = np.concatenate([[True], pair[1:] != pair[:-1]])
        del pair, by
        own = rank[active]
        head = np.concatenate([[True], own[1:] != own[:-1]])
        place = np.arange(len(active))
        own += np.maximum.accumulate(place * new)
        own -= np.maximum.accumulate(place * head)
        rank[active] = own
        step *= 2
        tied = ~new
        tied[:-1] |= ~new[1:]
        active = active[tied]
    return letters, repeated[np.argsort(rank[repeated])]


def longest_repeats(codes: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """For each word position, the length in words of the longest passage from it that occurs again in the same text, else 0.

    Passages under five words count as none. ``codes`` are word numbers and
    ``doc`` the number of each word's text, in order. Memory grows with the
    number of words only, however much of them is repeated.
    """
    size = len(codes)
    out = np.zeros(size, np.int64)
    if size < WINDOW:
        return out
    at = np.nonzero(doc[: size - WINDOW + 1] == doc[WINDOW - 1 :])[0]
    if not len(at):
        return out
    letters, suffixes = _ordered_repeats(at, _window_keys(codes, doc)[at], size)
    if len(suffixes):
        common = common_prefixes(letters, suffixes)
        best = np.maximum(np.concatenate([[0], common]), np.concatenate([common, [0]]))
        out[suffixes] = np.where(best > 0, best + WINDOW - 1, 0)
    return out


def covered(starts: np.ndarray, lengths: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` positions lie in the union of the spans."""
    edge = np.bincount(starts, minlength=size + 1) - np.bincount(starts + lengths, minlength=size + 1)
    return np.cumsum(edge[:size]) > 0


def _by_text(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    ends = np.cumsum(counts)
    return total[ends] - total[ends - counts]


def _symbols(texts: pa.Array) -> np.ndarray:
    _, offsets, data = texts.buffers()
    if data is None:
        return np.zeros(len(texts), np.int64)
    offsets = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    table = np.zeros(256, np.uint8)
    table[list(SYMBOLS)] = 1
    return _by_text(table[np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]], np.diff(offsets))


def _repeated_lines(texts: pa.Array) -> np.ndarray:
    split = pc.split_pattern(texts, "\n")
    lines = split.flatten()
    doc = np.repeat(np.arange(len(texts)), pc.list_value_length(split).to_numpy())
    full = pc.greater(pc.binary_length(pc.ascii_trim_whitespace(lines)), 0).to_numpy(zero_copy_only=False)
    codes = lines.dictionary_encode().indices.to_numpy().astype(np.int64)[full]
    own = doc[full]
    distinct = np.unique(own * (len(lines) + 1) + codes) // (len(lines) + 1)
    return np.bincount(own, minlength=len(texts)) - np.bincount(distinct.astype(np.int64), minlength=len(texts))


def measure(texts: pa.Array, min_repeat: int, max_share: float, max_repeat: int) -> list[np.ndarray]:
    """The columns of ``MEASURES`` for each text."""
    texts = pc.fill_null(texts.cast(pa.string()), "")
    counts, words = words_of(texts)
    codes, _ = word_codes(words)
    doc = np.repeat(np.arange(len(texts)), counts)
    longest = longest_repeats(codes, doc)
    chars = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    some, far = np.nonzero(longest)[0], np.nonzero(longest >= min_repeat)[0]
    n_repeat = _by_text(covered(some, longest[some], len(codes)), counts)
    word_chars = _by_text(chars, counts)
    share = _by_text(covered(far, longest[far], len(codes)) * chars, counts) / np.maximum(word_chars, 1)
    top = np.zeros(len(texts), np.int64)
    np.maximum.at(top, doc[some], longest[some])
    failed = (counts < 10) | (100 * n_repeat > 20 * counts)
    kept = ~failed & (share <= max_share) & (top <= max_repeat)
    return [counts, word_chars, _symbols(texts), _repeated_lines(texts), n_repeat, share, top, failed, kept]


def quality_rules(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_repeat: int = 10,
    max_share: float = 0.2,
    max_repeat: int = 100,
) -> DataFrame:
    """One row per input row: its id and ``MEASURES``.

    ``n_repeat_words`` are words in five-word windows that stand in the text
    more than once. A text fails the base rule with under ten words or over a
    fifth of its words in such windows. It is kept if it passes, passages of
    ``min_repeat`` or more words that occur again cover at most ``max_share`` of
    its word characters, and the longest has at most ``max_repeat`` words.
    Null and empty texts have no words and fail; repeated rows are judged one by
    one, texts of any length whole; other columns are ignored.
    """
    rows = docs.select(id_col, text_col)
    schema = T.StructType([rows.schema[0], *MEASURES])

    def judge(batches):
        for piece in pieces(batches, text_col):
            out = measure(piece.column(1), min_repeat, max_share, max_repeat)
            yield pa.RecordBatch.from_arrays([piece.column(0), *map(pa.array, out)], names=schema.names)

    return rows.mapInArrow(judge, schema)


def keep_good_texts(docs: DataFrame, text_col: str = "text", min_repeat: int = 10, max_share: float = 0.2, max_repeat: int = 100) -> DataFrame:
    """The rows, all columns unchanged, whose texts :func:`quality_rules` keeps."""

    def keep(batches):
        for piece in pieces(batches, text_col):
            yield piece.filter(pa.array(measure(piece.column(text_col), min_repeat, max_share, max_repeat)[-1]))

    return docs.mapInArrow(keep, docs.schema)
