"""Packing of tokenised documents into sequences of fixed length.

Documents are dealt into random groups. Within a group each document is cut into
full sequences and a rest, and the rests are packed first-fit decreasing: the
longest first, each into the first sequence that still has room. A tournament
tree over the sequences' free room finds that one in logarithmic time.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retestlens.llm.batches import pieces
from retestlens.llm.tokens import encode_all

ENCODE_BYTES = 8 << 20  # text encoded at once: more repeats its words more often, and takes more memory


def first_fit_decreasing(sizes: np.ndarray, room: int) -> np.ndarray:
    """The number of the sequence (from 0) that each item goes to; items are taken from the largest, ties in given order."""
    n = len(sizes)
    leaves = 1 << max(0, n - 1).bit_length()
    free = [room] * (2 * leaves)  # free[k] is the most room of any sequence below node k
    out = np.zeros(n, np.int64)
    for i in np.argsort(-sizes, kind="stable").tolist():
        size, k = int(sizes[i]), 1
        while k < leaves:
            k *= 2
            if free[k] < size:
                k += 1
        out[i] = k - leaves
        free[k] -= size
        while k > 1:
            k //= 2
            free[k] = max(free[2 * k], free[2 * k + 1])
    return out


def pack_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    tokenizer_dir: str | None = None,
    sequence_tokens: int = 1024,
    end_id: int = 0,
    group_docs: int = 4096,
    partitions: int | None = None,
) -> DataFrame:
    """One row per piece of a document, with its ids and its place in a sequence.

    A document's tokens are its text's, then ``end_id``; null text is empty.
    ``start`` and ``length`` say which of its ``doc_tokens`` the piece holds,
    ``ids`` has them as little-endian unsigned 32-bit numbers, ``sequence_id`` and
    ``offset`` where they go. Pieces fill a sequence without gaps from 0.

    The texts are shuffled once, by a hash of id and text; a task keeps only the
    rests of ``group_docs`` documents at a time. Rows that repeat are packed as
    often as they occur; texts of any length are cut, never shortened; other
    columns are ignored.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    rows = docs.select(F.col(id_col), F.col(text_col).alias("_text"), F.xxhash64(id_col, text_col).alias("_deal"))
    rows = rows.repartition(partitions, "_deal") if partitions else rows.repartition("_deal")
    # In one order, so that a task that runs again after a loss deals and numbers alike.
    rows = rows.sortWithinPartitions("_deal", id_col).select(id_col, "_text")
    schema = T.StructType(
        [
            rows.schema[0],
            T.StructField("start", T.LongType()),
            T.StructField("length", T.LongType()),
            T.StructField("ids", T.BinaryType()),
            T.StructField("doc_tokens", T.LongType()),
            T.StructField("sequence_id", T.LongType()),
            T.StructField("offset", T.LongType()),
        ]
    )

    def pack(batches):
        next_id = TaskContext.get().partitionId() << 40
        rests: list[tuple] = []
        for piece in pieces(batches, "_text", ENCODE_BYTES):
            counts, ids = encode_all(piece.column(1), folder)
            out, at = [], 0
            for key, n in zip(piece.column(0).to_pylist(), counts.tolist()):
                own = np.append(ids[at : at + n], np.uint32(end_id)).astype("<u4")
                at += n
                full = len(own) // sequence_tokens * sequence_tokens
                for start in range(0, full, sequence_tokens):
                    out.append((key, start, sequence_tokens, own[start : start + sequence_tokens].tobytes(), n + 1, next_id, 0))
                    next_id += 1
                if full < n + 1:
                    rests.append((key, full, n + 1 - full, own[full:].tobytes(), n + 1))
            if out:
                yield _batch(out, schema)
            if len(rests) >= group_docs:
                yield _batch(_packed(rests, sequence_tokens, next_id), schema)
                next_id, rests = next_id + len(rests), []
        if rests:
            yield _batch(_packed(rests, sequence_tokens, next_id), schema)

    return rows.mapInArrow(pack, schema)


def _packed(rests: list[tuple], room: int, first_id: int) -> list[tuple]:
    """The rests with their sequence and offset."""
    bins = first_fit_decreasing(np.array([r[2] for r in rests]), room)
    filled: dict[int, int] = {}
    out = []
    for rest, k in zip(rests, bins.tolist()):
        offset = filled.get(k, 0)
        out.append((*rest, first_id + k, offset))
        filled[k] = offset + rest[2]
    return out


def _batch(rows: list[tuple], schema: T.StructType) -> pa.RecordBatch:
    kinds = {T.BinaryType(): pa.binary(), T.LongType(): pa.int64(), T.IntegerType(): pa.int32()}
    columns = [pa.array(c, kinds.get(f.dataType)) for c, f in zip(zip(*rows), schema)]
    return pa.RecordBatch.from_arrays(columns, names=schema.names)
