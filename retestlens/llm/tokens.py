"""Byte-level BPE token ids of many texts at once.

Words repeat, so each distinct word of a piece of texts is encoded once and its
ids are copied to every place. A space followed by a letter, digit or sign
always begins a new unit of this vocabulary's split pattern, which makes that
exact; texts with runs of white space, where it does not hold, are encoded whole.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: The vocabulary's rule for splitting text into units, within which bytes are merged.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"

#: White space on both sides of a cut, white space beyond ASCII, or a special token.
IRREGULAR = r"[\s\x0B\x1C-\x1F][ ]|[ ][\s\x0B\x1C-\x1F]|^[ ]|[ ]$|[\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]|<\|endoftext\|>"


@lru_cache(maxsize=2)
def encoding(folder: str):
    """The encoder of ``byte_bpe_50k.tiktoken`` in ``folder`` and the length in bytes of each id's text."""
    import tiktoken

    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(text): int(rank) for text, rank in map(bytes.split, lines)}
    size = np.zeros(len(ranks) + 1, np.int64)
    for text, rank in ranks.items():
        size[rank] = len(text)
    special = {END_OF_TEXT: len(ranks)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special), size


def encode_all(texts: pa.Array, folder: str) -> tuple[np.ndarray, np.ndarray]:
    """How many ids each text has, and the ids of all texts in order; null is empty."""
    encoder, size = encoding(folder)
    texts = pc.fill_null(texts, "")
    odd = pc.match_substring_regex(texts, IRREGULAR).to_numpy(zero_copy_only=False)
    plain = pc.if_else(pa.array(odd), "", texts)
    split = pc.split_pattern(plain, " ")
    words = split.flatten()
    per_text = pc.list_value_length(split).to_numpy().astype(np.int64)
    first = np.cumsum(per_text) - per_text
    # A text's first word has no space before it, so it is another entry than the same word elsewhere.
    coded = words.dictionary_encode()
    codes = coded.indices.to_numpy().astype(np.int64)
    n = len(coded.dictionary)
    heads, head_codes = np.unique(codes[first], return_inverse=True)
    codes[first] = n + head_codes
    spaced = " " + pc.binary_join(pa.ListArray.from_arrays(pa.array([0, n], pa.int32()), coded.dictionary), " ")[0].as_py() if n else ""
    ids = encoder.encode_to_numpy(spaced, disallowed_special=()).astype(np.uint32)
    ends = np.cumsum(pc.binary_length(coded.dictionary).to_numpy().astype(np.int64) + 1)
    cuts = np.searchsorted(np.cumsum(size[ids]), ends, "left") + 1
    lengths = np.diff(cuts, prepend=0)
    own = [encoder.encode_ordinary(w) for w in coded.dictionary.take(pa.array(heads)).to_pylist()]
    lengths = np.concatenate([lengths, np.array([len(x) for x in own], np.int64)])
    table = np.concatenate([ids, *[np.array(x, np.uint32) for x in own]])
    starts = np.cumsum(lengths) - lengths
    # Copy each word's ids to its place.
    took = lengths[codes]
    place = np.cumsum(took) - took
    flat = table[np.arange(int(took.sum()), dtype=np.int32) + np.repeat((starts[codes] - place).astype(np.int32), took)]
    total = np.concatenate([[0], np.cumsum(took)])
    counts = total[first + per_text] - total[first]
    if not odd.any():
        return counts, flat
    parts, at = [], 0
    cut = np.concatenate([[0], np.cumsum(counts)])
    for i in np.nonzero(odd)[0]:
        ids = encoder.encode_to_numpy(texts[i].as_py(), allowed_special="all").astype(np.uint32)
        parts += [flat[at : cut[i]], ids]
        at, counts[i] = cut[i], len(ids)
    return counts, np.concatenate([*parts, flat[at:]])
