"""Arrow batches of texts, cut into pieces of bounded size, with their words as arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text worked on at once; a longer single text is a piece of its own.
PIECE_BYTES = 4 << 20


def pieces(batches: Iterator[pa.RecordBatch], column: str, limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches, in order, with at most ``limit`` bytes in ``column`` or one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total, start = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]), 0
        while start < batch.num_rows:
            end = max(start + 1, int(np.searchsorted(total, total[start] + limit, "right")) - 1)
            yield batch.slice(start, end - start)
            start = end


def words_of(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Word counts per text and all words in order, words being runs other than space and \\t to \\r; null has none."""
    split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    flat, offsets = split.flatten(), split.offsets.to_numpy().astype(np.int64)
    offsets = offsets - offsets[0]
    full = pc.greater(pc.binary_length(flat), 0)  # white space at either end leaves an empty word
    seen = np.concatenate([[0], np.cumsum(full.to_numpy(zero_copy_only=False), dtype=np.int64)])
    return np.diff(seen[offsets]), flat.filter(full)


def word_codes(words: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Each word as its place among the distinct words, and those."""
    coded = words.dictionary_encode()
    return coded.indices.to_numpy(), coded.dictionary


def mixed(x: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit numbers scrambled one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hash_words(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word's bytes, the same in every piece and task; no word may be empty."""
    if not len(words):
        return np.zeros(0, np.uint64)
    _, offsets, data = words.buffers()
    offsets = np.frombuffer(offsets, np.int32)[words.offset : words.offset + len(words) + 1].astype(np.int64)
    size = np.diff(offsets)
    letters = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]].astype(np.uint64)
    starts = offsets[:-1] - offsets[0]
    place = (np.arange(len(letters)) - np.repeat(starts, size)).astype(np.uint64)
    return mixed(np.add.reduceat(mixed((place << np.uint64(8)) + letters + np.uint64(1)), starts))
