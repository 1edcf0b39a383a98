"""The passage index against plain comparison, on texts made up here."""

import random

import numpy as np
import pytest

from retestlens.llm import passages
from retestlens.llm.fmindex import PassageIndex


@pytest.mark.parametrize("length", [1, 2, 3, 5, 8, 20])
def test_equal_passages_share_a_number(length):
    r = random.Random(length)
    for _ in range(60):
        parts = [[r.randint(1, r.choice([1, 2, 9])) for _ in range(r.randint(length, length + 25))] for _ in range(r.randint(1, 6))]
        text = np.array([x for p in parts for x in (*p, 0)])
        count = np.array([len(p) - length + 1 for p in parts])
        start = np.cumsum([0, *[len(p) + 1 for p in parts[:-1]]])
        place, number = PassageIndex(text, length).passages(text, start, count)
        assert sorted(place.tolist()) == [a + k for a, n in zip(start.tolist(), count.tolist()) for k in range(n)]
        seen = {}
        for a, n in zip(place.tolist(), number.tolist()):
            assert seen.setdefault(n, tuple(text[a : a + length])) == tuple(text[a : a + length])
        assert len(seen) == len({tuple(text[a : a + length]) for a in place.tolist()})


def test_several_indexes_and_batches(spark):
    r = random.Random(2)
    shared = [f"s{k}" for k in range(60)]
    texts = [" ".join(shared[(a := r.randint(0, 40)) : a + r.randint(5, 20)] + r.choices("abcdefghij", k=r.randint(0, 30))) for _ in range(300)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    whole = sorted(map(tuple, passages.drop_repeated_passages(rows, length=6).collect()))
    limit = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        small = sorted(map(tuple, passages.drop_repeated_passages(rows, length=6, index_words=40).collect()))
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", limit)
    assert small == whole and sum(r[2] for r in whole) > 0
