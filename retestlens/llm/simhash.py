"""Near-duplicate documents by SimHash fingerprints, paired through vantage-point trees.

Two fingerprints within ``max_bits`` differing bits differ by few bits in at
least one of three bands of bits. Per band, a vantage-point tree splits the
fingerprints by their Hamming distance to chosen points. By the triangle
inequality, partners lie at most the band's allowed difference apart in that
distance, so only fingerprints that close to a boundary are placed on both
sides, and every pair meets in some leaf. The top of each tree deals the
fingerprints over tasks; each task goes on splitting its own share.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from retestlens.llm.batches import pieces
from retestlens.llm.components import connected_components
from retestlens.sources.lineage import cut_lineage

SEED = 42
BANDS = 3
LEAF = 256  # fingerprints compared with each other directly
SAMPLE = 8192  # fingerprints that the top of each tree is chosen from
SHARD = 1 << 15  # fingerprints a task is meant to hold


def fingerprint(text: bytes, shingle: int) -> int:
    """Each bit says whether over half of the shingles' hashes have it set; A-Z count as a-z; no word gives 0."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle:
        return xxh64_intdigest(joined, SEED)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-shingle] + 1]).tolist()
    parts = [joined[a:b] for a, b in zip(starts, ends[shingle - 1 :].tolist())]
    hashes = np.fromiter(map(xxh64_intdigest, parts, repeat(SEED)), np.uint64, len(parts))
    ones = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[k : k + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def bands(max_bits: int) -> list[tuple[np.uint64, int]]:
    """Bit masks and the differing bits allowed in each: two fingerprints too far apart in every band differ by over ``max_bits``."""
    cuts = [64 * k // BANDS for k in range(BANDS + 1)]
    allowed = [(max_bits + 1 + k) // BANDS - 1 for k in range(BANDS)]
    masks = [np.uint64((1 << b) - (1 << a)) for a, b in zip(cuts, cuts[1:])]
    return [(m, r) for m, r in zip(masks, allowed) if r >= 0]


def _split(points: np.ndarray, mask: np.uint64, allowed: int):
    """A vantage point and the distance to cut at; None where every cut leaves all points on one side.

    Of all distances the one with the least expected work below is taken,
    points near the boundary counting on both sides.
    """
    point = points[len(points) // 2]
    within = np.cumsum(np.bincount(np.bitwise_count((points ^ point) & mask), minlength=65 + allowed))
    inner, outer = within[allowed:], len(points) - within[: len(within) - allowed]
    work = np.where(np.maximum(inner, outer) < len(points), inner**1.3 + outer**1.3, np.inf)
    limit = int(work.argmin())
    return (point, limit) if np.isfinite(work[limit]) else None


def grow(points: np.ndarray, mask: np.uint64, allowed: int, leaf: float):
    """A vantage-point tree with at most ``leaf`` of ``points`` in each part, as nested (point, limit, inner, outer); None is a leaf."""
    if len(points) <= max(leaf, 1) or (found := _split(points, mask, allowed)) is None:
        return None
    point, limit = found
    far = np.bitwise_count((points ^ point) & mask)
    return point, limit, *(grow(points[side], mask, allowed, leaf) for side in (far <= limit + allowed, far > limit))


def deal(tree, points: np.ndarray, mask: np.uint64, allowed: int):
    """The points that belong to each leaf, in the tree's order; those just outside a boundary are on both sides."""
    if tree is None:
        yield points
        return
    point, limit, inner, outer = tree
    far = np.bitwise_count((points ^ point) & mask)
    yield from deal(inner, points[far <= limit + allowed], mask, allowed)
    yield from deal(outer, points[far > limit], mask, allowed)


def close_pairs(points: np.ndarray, mask: np.uint64, allowed: int, max_bits: int):
    """Arrays (a, b) of fingerprints within ``max_bits``, enough of them to connect all that such pairs connect."""
    work = [points]
    while work:
        points = work.pop()
        if len(points) <= LEAF:
            a, b = np.nonzero(np.triu(np.bitwise_count(points[:, None] ^ points[None, :]) <= max_bits, 1))
            if len(a):
                yield points[a], points[b]
        elif (found := _split(points, mask, allowed)) is None:
            yield from _spread(points, max_bits)
        else:
            far = np.bitwise_count((points ^ found[0]) & mask)
            work += [points[far <= found[1] + allowed], points[far > found[1]]]


def _spread(points: np.ndarray, max_bits: int):
    """Pairs in a crowd that no distance separates: what is reached leaves the rest, so a dense crowd is soon done."""
    rest = points
    while len(rest):
        front, rest = rest[:1], rest[1:]
        while len(front) and len(rest):
            reached = np.full(len(rest), -1)
            for k, point in enumerate(front[:64]):
                reached[(reached < 0) & (np.bitwise_count(rest ^ point) <= max_bits)] = k
            hit = reached >= 0
            if hit.any():
                yield front[reached[hit]], rest[hit]
            front, rest = np.concatenate([front[64:], rest[hit]]), rest[~hit]


def spanning_links(points: np.ndarray, mask: np.uint64, allowed: int, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Each linked fingerprint with the smallest that it is connected to among ``points``."""
    points = np.unique(points)
    root = np.arange(len(points))
    held: list = []

    def merge():
        a, b = (np.searchsorted(points, np.concatenate(x)) for x in zip(*held))
        while True:
            low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
            if (low == high).all():
                return held.clear()
            np.minimum.at(root, high, low)
            while (root[root] != root).any():
                root[:] = root[root]

    size = 0
    for pair in close_pairs(points, mask, allowed, max_bits):
        held.append(pair)
        size += len(pair[0])
        if size > 1 << 20:
            merge()
            size = 0
    if held:
        merge()
    linked = root != np.arange(len(points))
    return points[linked], points[root[linked]]


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle: int) -> DataFrame:
    """The id, ``copy``, a hash that tells texts of one id apart, and ``fp``, the fingerprint as a signed number, of each row."""
    rows = docs.select(F.col(id_col), F.xxhash64(text_col).alias("copy"), F.col(text_col).cast("binary").alias("_text"))
    schema = T.StructType([rows.schema[0], T.StructField("copy", T.LongType()), T.StructField("fp", T.LongType())])

    def hash_texts(batches):
        for piece in pieces(batches, "_text"):
            out = np.array([fingerprint(t or b"", shingle) for t in piece.column(2).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([piece.column(0), piece.column(1), pa.array(out.view(np.int64))], names=schema.names)

    return rows.mapInArrow(hash_texts, schema)


def _row_key(id_: Column, copy: Column) -> Column:
    """A row's id and text as one value; null ids come last."""
    return F.struct(id_.isNull().alias("no_id"), id_.alias("id"), copy.alias("copy"))


def fingerprint_links(distinct: DataFrame, max_bits: int, shard: int = SHARD) -> DataFrame:
    """Links (a, b) between the fingerprints ``fp`` that connect all pairs within ``max_bits`` bits."""
    count = distinct.count()
    share = min(1.0, 1.2 * SAMPLE / max(count, 1))
    sample = distinct.select("fp").sample(share, seed=SEED).limit(SAMPLE).toPandas()["fp"].to_numpy(np.int64).view(np.uint64)
    trees = [(grow(sample, mask, allowed, len(sample) * shard / max(count, 1)), mask, allowed) for mask, allowed in bands(max_bits)]

    def place(batches):
        for batch in batches:
            points = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for band, (tree, mask, allowed) in enumerate(trees):
                for leaf, own in enumerate(deal(tree, points, mask, allowed)):
                    where = pa.array(np.full(len(own), leaf * BANDS + band, np.int64))
                    yield pa.RecordBatch.from_arrays([where, pa.array(own.view(np.int64))], names=["leaf", "fp"])

    def pair(key, table):
        _, mask, allowed = trees[key[0].as_py() % BANDS]
        points = table.column("fp").to_numpy().view(np.uint64)
        a, b = spanning_links(points, mask, allowed, max_bits)
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    dealt = distinct.select("fp").mapInArrow(place, "leaf long, fp long")
    return dealt.groupBy("leaf").applyInArrow(pair, "a long, b long")


def _group_firsts(prints: DataFrame, id_col: str, max_bits: int, shard: int) -> DataFrame:
    """``fp`` and ``first``, the smallest row key of its group, for each distinct fingerprint."""
    distinct = prints.groupBy("fp").agg(F.min(_row_key(F.col(id_col), F.col("copy"))).alias("own"))
    roots = connected_components(fingerprint_links(distinct, max_bits, shard))
    labelled = distinct.join(roots.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "own", F.coalesce("component", "fp").alias("root")
    )
    return labelled.join(labelled.groupBy("root").agg(F.min("own").alias("first")), "root").select("fp", "first")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4, max_bits: int = 4, shard: int = SHARD
) -> DataFrame:
    """One row per input row: its id, ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents are linked where their fingerprints differ in at most ``max_bits``
    bits; ``component_id`` is the smallest id reachable over such links, the
    document's own included. Texts without a word, null ones too, have
    fingerprint zero and are linked like any others. Equal fingerprints are
    joined first, so a text copied any number of times enters the search once.
    Rows may repeat; other columns are ignored.
    """
    prints = cut_lineage(fingerprints(docs, id_col, text_col, shingle))
    return prints.join(_group_firsts(prints, id_col, max_bits, shard), "fp").select(
        id_col, F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), F.col("first.id").alias("component_id")
    )


def keep_first_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4, max_bits: int = 4, shard: int = SHARD
) -> DataFrame:
    """One row, its columns unchanged, of each group of near duplicates: the one of smallest id.

    Where texts of one group share that id, or all its ids are null, one of them
    stays; of rows that repeat both id and text, any one stays.
    """
    prints = cut_lineage(fingerprints(docs, id_col, text_col, shingle))
    first = _group_firsts(prints, id_col, max_bits, shard).select(F.col("first").alias("key")).distinct()
    # Repeated rows are combined before they are shuffled, and the join then finds them where they are.
    rows = docs.select(_row_key(F.col(id_col), F.xxhash64(text_col)).alias("key"), F.struct("*").alias("row"))
    return rows.groupBy("key").agg(F.first("row").alias("row")).join(first, "key", "left_semi").select("row.*")
