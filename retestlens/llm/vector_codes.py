"""Vectors as short codes: each part of a vector is replaced by its nearest entry of a learnt codebook.

All arithmetic is on integers, so results do not depend on how rows are dealt
over tasks. Distances are looked up: for every dimension, the distinct values of
a batch are listed once with their squared differences to all entries, and a
part's distances are gathered from these tables and added.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retestlens.sources.lineage import cut_lineage

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024  # steps that a component of 1.0 is divided into
LARGEST = 1 << 26  # of a scaled component; squared differences of long vectors then still fit 64 bits
BLOCK = 1024  # rows whose distances are held at once


def usable(vectors: DataFrame, vector_col: str) -> DataFrame:
    """Rows whose vector is there and has only finite components."""
    finite = F.forall(vector_col, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return vectors.where(F.col(vector_col).isNotNull() & finite)


def whole_numbers(vectors: pa.Array, scale: int) -> np.ndarray:
    """One row of scaled components, rounded down, per vector."""
    parts = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    if len(parts) and np.abs(parts).max() > LARGEST:
        raise ValueError(f"vector components must lie within {LARGEST // scale} of zero")
    sizes = np.unique(np.diff(vectors.offsets.to_numpy()))
    if len(sizes) > 1:
        raise ValueError(f"vectors differ in length: {sizes.tolist()}")
    return parts.astype(np.int64).reshape(len(vectors), -1)


def nearest(rows: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of ``book`` for each row, the first of equally near ones, and its squared distance."""
    widest = 2 * int(max(np.abs(rows).max(initial=0), np.abs(book).max(initial=0)))
    number = np.int32 if widest**2 * max(rows.shape[1], 1) < 1 << 31 else np.int64
    tables, codes = [], []
    for values, levels in zip(rows.T, book.T):
        distinct, code = np.unique(values, return_inverse=True)
        tables.append(((distinct[:, None] - levels) ** 2).astype(number))
        codes.append(code)
    entry, far = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
    for k in range(0, len(rows), BLOCK):
        total = np.zeros((len(rows[k : k + BLOCK]), len(book)), number)
        for table, code in zip(tables, codes):
            total += table.take(code[k : k + BLOCK], axis=0)
        entry[k : k + BLOCK] = best = total.argmin(1)
        far[k : k + BLOCK] = total[np.arange(len(total)), best]
    return entry, far


def learn_codebooks(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
    parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE,
) -> np.ndarray:
    """Whole-number codebooks as an array (part, entry, position), learnt from all rows.

    They start as the parts of the vectors of smallest id (null is the largest;
    of equal ids the smaller vector comes first). Each round moves every entry to
    the mean, rounded down, of the parts that are nearest to it; an entry
    without any stays. Only sums per entry leave the tasks. With fewer vectors
    than entries the books are smaller; without any they are empty.
    """
    known = usable(vectors, vector_col).select(F.col(id_col).alias("id"), F.col(vector_col).alias("v"))
    first = [r.v for r in known.orderBy(F.asc_nulls_last("id"), "v").limit(entries).collect()]
    if not first:
        return np.zeros((parts, 0, 0), np.int64)
    start = whole_numbers(pa.array(first, pa.list_(pa.float64())), scale)
    if start.shape[1] % parts:
        raise ValueError(f"vectors of length {start.shape[1]} have no {parts} equal parts")
    books = np.stack(np.split(start, parts, axis=1))

    for _ in range(rounds):
        def sums(batches, books=books):
            total = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
            for batch in batches:
                rows = whole_numbers(batch.column(0), scale)
                for part, own in enumerate(np.split(rows, parts, axis=1) if len(rows) else []):
                    entry, _ = nearest(own, books[part])
                    order = np.argsort(entry, kind="stable")
                    used, head = np.unique(entry[order], return_index=True)
                    total[part, used, :-1] += np.add.reduceat(own[order], head)
                    total[part, used, -1] += np.diff(np.append(head, len(own)))
            place = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(total.ravel()[place])], names=["place", "total"])

        found = known.select("v").mapInArrow(sums, "place long, total long").groupBy("place").agg(F.sum("total").alias("total"))
        total = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
        for place, value in found.collect():
            total.ravel()[place] = value
        count = total[..., -1:]
        books = np.where(count > 0, total[..., :-1] // np.maximum(count, 1), books)
    return books


def encode_vectors(vectors: DataFrame, books: np.ndarray, vector_col: str = "embedding", scale: int = SCALE) -> DataFrame:
    """The usable rows with ``code``, two hex digits for each part's entry, and ``error``, the squared distance to these entries.

    Other columns stay, but for the vector and any that are named ``code`` or ``error``.
    """
    rest = [c for c in vectors.columns if c not in (vector_col, "code", "error")]
    rows = usable(vectors, vector_col).select(*rest, vector_col)
    schema = T.StructType([*rows.schema[:-1], T.StructField("code", T.StringType()), T.StructField("error", T.LongType())])

    def encode(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            numbers = whole_numbers(batch.column(len(rest)), scale)
            found = [nearest(own, book) for own, book in zip(np.split(numbers, len(books), axis=1), books)]
            digits = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8).tobytes().hex()
            width = 2 * len(books)
            codes = [digits[k : k + width] for k in range(0, len(digits), width)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(codes), pa.array(sum(far for _, far in found))], names=schema.names)

    return rows.mapInArrow(encode, schema)


def with_label_error(codes: DataFrame, label_col: str = "label") -> DataFrame:
    """The rows with ``label_error``, the sum of ``error`` over all rows of equal label; nulls are equal.

    Labels with over a thousandth of all rows, of which there are under a
    thousand, are broadcast; only rows of other labels are shuffled.
    """
    codes = cut_lineage(codes)
    totals = codes.groupBy(F.col(label_col).alias("_of")).agg(F.sum("error").alias("label_error"), F.count("*").alias("_rows"))
    share = codes.count() / 1000
    frequent = F.broadcast(totals.where(F.col("_rows") > share))
    same = codes[label_col].eqNullSafe(F.col("_of"))
    return (
        codes.join(frequent, same)
        .unionByName(codes.join(frequent, same, "left_anti").join(totals.where(F.col("_rows") <= share), same))
        .drop("_of", "_rows")
    )


def codebooks_digest(books: np.ndarray) -> str:
    """SHA-256 of all components as decimal numbers by part, entry and position, joined by commas."""
    return sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
