"""Suffix sorting and removal of repeated strings against brute-force versions, on texts made up here."""

import random

import pytest

from retestlens.llm.repeats import drop_repeated_strings, repeated_windows
from retestlens.llm.suffixsort import suffix_order


def test_suffixes_in_order():
    r = random.Random(1)
    for _ in range(2000):
        letters = r.choice([1, 2, 3, 250])
        parts = [bytes(r.randint(1, letters) for _ in range(r.randint(0, 15))) for _ in range(r.randint(1, 5))]
        text = b"\0" + b"\0".join(parts) + b"\0"
        ends = [text.index(0, i) for i in range(len(text))]
        assert suffix_order(text) == sorted(range(len(text)), key=lambda i: (text[i : ends[i]] + b"\0", ends[i]))


def test_long_runs_take_linear_time():
    n = 200_000
    assert suffix_order(b"\0" + b"a" * n + b"\0") == [0, n + 1, *range(n, 0, -1)]


def test_windows_that_stand_elsewhere():
    assert repeated_windows([b"xabcdy", b"zabcd"], [4, 3], 3) == [[1, 2], [1, 2]]


def brute(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = {}
    for d in data:
        for i in range(len(d) - length + 1):
            seen[d[i : i + length]] = seen.get(d[i : i + length], 0) + 1
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        yield len(d), sum(gone), runs, bytes(b for b, g in zip(d, gone) if not g)


def texts_with_repeats(seed, n):
    r = random.Random(seed)
    shared = "".join(r.choice("abcdefgh é\0") for _ in range(400))
    out = [None, "", "a", "a" * 90, "ab" * 70, "b" * 21, "xyz" * 40 + "é" * 50]
    for _ in range(n):
        text = ""
        for _ in range(r.randint(0, 4)):
            at = r.randint(0, 300)
            text += shared[at : at + r.randint(5, 120)] if r.random() < 0.6 else "".join(r.choices("ab", k=r.randint(0, 40)))
        out.append(text)
    return out + out[8:14]


@pytest.mark.parametrize("length, crowd", [(20, 1024), (21, 1024), (20, 3), (2, 2), (33, 1)])
def test_repeated_strings_equal_brute_force(spark, length, crowd):
    texts = texts_with_repeats(length + crowd, 120)
    docs = spark.createDataFrame([(i, t, "c", 1, "x") for i, t in enumerate(texts)], "doc_id int, text string, core string, start int, copy string")
    got = {r.doc_id: tuple(r)[1:] for r in drop_repeated_strings(docs.repartition(5), length=length, crowd=crowd).collect()}
    assert got == {i: (n, gone, runs, bytearray(left)) for i, (n, gone, runs, left) in enumerate(brute(texts, length))}


def test_repeated_rows_and_null_ids(spark):
    r = random.Random(5)
    one, two, own = ("".join(r.choices("abcdefgh", k=300)) for _ in range(3))
    rows = [(1, own)] * 3 + [(None, one + "1"), (None, one + "2"), (4, two), (4, two[:250])]
    got = sorted(map(tuple, drop_repeated_strings(spark.createDataFrame(rows, "doc_id long, text string")).drop("kept").collect()), key=str)
    assert got == sorted([(1, 300, 0, 0)] * 3 + [(None, 301, 300, 1)] * 2 + [(4, 300, 250, 1), (4, 250, 250, 1)], key=str)


def test_no_rows(spark):
    assert drop_repeated_strings(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_very_long_text(spark):
    r = random.Random(6)
    text = "".join(r.choices("abcdefghijklmnop ", k=3_000_000))
    docs = spark.createDataFrame([(1, text), (2, "x" + text[2_000_000:2_000_500] + "y")], "doc_id long, text string")
    got = {r.doc_id: (r.n_removed, r.n_spans) for r in drop_repeated_strings(docs).collect()}
    assert got == {1: (500, 1), 2: (500, 1)}
