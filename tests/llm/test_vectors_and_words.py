"""Vector codes and spelling variants against brute-force versions, on rows made up here."""

import hashlib
import math
import random

import numpy as np
import pytest

from retestlens.llm import spelling, vector_codes

VECTORS = "vec_id long, embedding array<float>, label int, error string, place string"


def plain_codes(rows, entries, parts=4, rounds=4):
    kept = sorted((i, [math.floor(1024 * x) for x in v], label) for i, v, label in rows if v is not None and all(x is not None and math.isfinite(x) for x in v))
    size = len(kept[0][1]) // parts
    cut = [[v[p * size : (p + 1) * size] for p in range(parts)] for _, v, _ in kept]
    books = [[c[p] for c in cut[:entries]] for p in range(parts)]

    def assign():
        out = []
        for c in cut:
            far = [[sum((a - b) ** 2 for a, b in zip(c[p], e)) for e in books[p]] for p in range(parts)]
            out.append([(f.index(min(f)), min(f)) for f in far])
        return out

    for _ in range(rounds):
        found = assign()
        for p in range(parts):
            for e in range(len(books[p])):
                own = [c[p] for c, f in zip(cut, found) if f[p][0] == e]
                if own:
                    books[p][e] = [sum(x) // len(own) for x in zip(*own)]
    found = assign()
    error = {i: sum(far for _, far in f) for (i, _, _), f in zip(kept, found)}
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    total = {}
    for i, _, label in kept:
        total[label] = total.get(label, 0) + error[i]
    return {i: ("".join(f"{e:02x}" for e, _ in f), error[i], total[label]) for (i, _, label), f in zip(kept, found)}, digest


@pytest.mark.parametrize("entries, n", [(16, 300), (256, 100), (3, 1500)])
def test_vector_codes_equal_plain_version(spark, entries, n):
    r = random.Random(entries)
    rows = [(i, [float(np.float32(r.choice([r.gauss(0, 0.3), 0.25, -0.5]))) for _ in range(8)], r.choice([None, 1, 1, 1, i])) for i in range(n)]
    rows += [(n + k, [rows[0][1], None, [None] * 8, [math.nan] * 8, [math.inf] * 8, [-math.inf, *[0.0] * 7]][k], 1) for k in range(6)]
    r.shuffle(rows)
    table = spark.createDataFrame([(*row, "e", "p") for row in rows], VECTORS).repartition(5)
    books = vector_codes.learn_codebooks(table, entries=entries)
    got = vector_codes.with_label_error(vector_codes.encode_vectors(table, books))
    want, digest = plain_codes(rows, entries)
    assert {x.vec_id: (x.code, x.error, x.label_error) for x in got.collect()} == want
    assert vector_codes.codebooks_digest(books) == digest


def test_no_vectors(spark):
    table = spark.createDataFrame([(1, None, 1, "e", "p")], VECTORS)
    books = vector_codes.learn_codebooks(table)
    assert vector_codes.with_label_error(vector_codes.encode_vectors(table, books)).count() == 0


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    k = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[k + 1 :] == b[k + 1 :] if len(a) == len(b) else a[k:] == b[k + 1 :])


def some_words(seed, n, letters):
    r = random.Random(seed)
    words = set()
    while len(words) < n:
        word = "".join(r.choices(letters, k=r.randint(7, 11)))
        for _ in range(r.randint(1, 6)):
            k = r.randrange(len(word))
            word = r.choice([word[:k] + word[k + 1 :], word[:k] + r.choice(letters) + word[k:], word[:k] + r.choice(letters) + word[k + 1 :]])
            if len(word) >= 7:
                words.add(word)
    return sorted(words)


def test_composition_finds_each_pair_once():
    for seed in range(20):
        words = some_words(seed, 60, "abÀ")
        got = sorted(tuple(sorted(p)) for p in spelling.Acceptor(words).one_edit_pairs(99))
        assert got == [(a, b) for k, a in enumerate(words) for b in words[k + 1 :] if one_edit(a, b)]


@pytest.mark.parametrize("crowd", [20_000, 8])
def test_variants_equal_brute_force(spark, crowd):
    r = random.Random(3)
    words = {w: r.choice([2, 2, 3, 25, 300, 3000, 30000]) for w in some_words(1, 400, "abcé") + ["a" * 7, "a" * 8, "a" * 3000, "a" * 3001]}
    got = {x.word: x for x in spelling.group_variants(spark.createDataFrame(list(words.items()), "word string, n long"), crowd=crowd).collect()}
    assert got.keys() == words.keys()
    form = {}
    for word, n in words.items():
        near = [w for w in words if abs(len(w) - len(word)) < 2 and one_edit(w, word)]
        best = min(near, key=lambda w: (-words[w], w), default=None)
        form[word] = best if near and words[best] >= 10 * n else None
        assert (got[word].n_near, got[word].form, got[word].form_n) == (len(near), form[word], form[word] and words[best])
    for word in words:
        root = word
        while form[root]:
            root = form[root]
        assert got[word].root == root


def test_word_counts(spark):
    texts = [None, "", "Absolute absolute ABSOLUTE short", "ÀBSOLUTÉ àbsolutÉ x×letters", "x×letters", "abso-lutely absolutely1", "absolutely" * 50_000]
    rows = spark.createDataFrame([(i, t, "w") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    assert dict(map(tuple, spelling.count_words(rows).collect())) == {"absolute": 3, "x×letters": 2}
    assert spelling.group_variants(spelling.count_words(rows.limit(0))).count() == 0
