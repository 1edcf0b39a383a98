"""Grouping spelling variants: words one edit apart, found by composing automata.

The vocabulary is an acceptor without equal states. Composed with a transducer
that makes one edit, and with the acceptor again, it accepts pairs of words: both
walk the same arcs, part at the edit, and then accept the same ending. The
composition is enumerated in partitions, each of which starts in the state that
some letters at the front or back of the words lead to.
"""

from __future__ import annotations

import re
from collections import Counter
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retestlens.llm.batches import pieces
from retestlens.sources.lineage import cut_lineage

LETTERS = "A-Za-zÀ-ÿ"
CROWD = 20_000  # words in one partition of the composition; larger ones are split


def count_words(docs: DataFrame, text_col: str = "text", letters: str = LETTERS, min_length: int = 7, min_count: int = 2) -> DataFrame:
    """``word`` and its number of occurrences ``n`` over all texts, A-Z counting as a-z.

    Words are maximal runs of ``letters`` with at least ``min_length`` code
    points and ``min_count`` occurrences. Null and empty texts have none.
    """
    run = re.compile(f"[{letters}]{{{max(min_length, 1)},}}")

    def count(batches):
        for piece in pieces(batches, text_col):
            found = Counter(run.findall("\n".join(pc.ascii_lower(piece.column(0).drop_null()).to_pylist())))
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], names=["word", "n"])

    found = docs.select(text_col).mapInArrow(count, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


class Acceptor:
    """The smallest deterministic automaton that accepts just these words, given in ascending order.

    ``arcs[state]`` leads from letters to states, ``final`` holds the accepting states.
    """

    def __init__(self, words: list[str]):
        self.arcs: list[dict[str, int]] = []
        self.final: set[int] = set()
        self._known: dict[tuple, int] = {}
        path: list[tuple[dict[str, int], list[bool]]] = [({}, [False])]
        last = ""
        for word in words:
            same = next((k for k, (a, b) in enumerate(zip(last, word)) if a != b), min(len(last), len(word)))
            self._close(path, last, same)
            path += [({}, [False]) for _ in word[same:]]
            path[-1][1][0] = True
            last = word
        self._close(path, last, 0)
        self.start = self._state(*path[0])

    def _close(self, path, word: str, depth: int) -> None:
        while len(path) > depth + 1:
            state = self._state(*path.pop())
            path[-1][0][word[len(path) - 1]] = state

    def _state(self, arcs: dict[str, int], accepts: list[bool]) -> int:
        key = (accepts[0], *arcs.items())
        if key not in self._known:
            self._known[key] = len(self.arcs)
            self.arcs.append(arcs)
            if accepts[0]:
                self.final.add(self._known[key])
        return self._known[key]

    def common_endings(self, a: int, b: int, not_first: str = ""):
        """Strings that lead from both states to accepting ones; none that begins with ``not_first``."""
        ending: list[str] = []
        todo = [(a, b, 0, "")]
        while todo:
            a, b, depth, letter = todo.pop()
            ending[max(depth - 1, 0) :] = letter
            if a in self.final and b in self.final:
                yield "".join(ending)
            for letter in self.arcs[a].keys() & self.arcs[b].keys():
                if depth or letter != not_first:
                    todo.append((self.arcs[a][letter], self.arcs[b][letter], depth + 1, letter))

    def one_edit_pairs(self, reach: int):
        """Pairs of accepted words that differ by one edit after at most ``reach`` common letters; of two lengths, the shorter first.

        The edit stands where the words part, so each pair comes once.
        """
        front: list[str] = []
        todo = [(self.start, 0, "")]
        while todo:
            state, depth, letter = todo.pop()
            front[max(depth - 1, 0) :] = letter
            begin, arcs = "".join(front), sorted(self.arcs[state].items())
            for k, (a, after_a) in enumerate(arcs):
                for ending in self.common_endings(state, after_a, a):
                    yield begin + ending, begin + a + ending
                for b, after_b in arcs[k + 1 :]:
                    for ending in self.common_endings(after_a, after_b):
                        yield begin + a + ending, begin + b + ending
                if depth < reach:
                    todo.append((after_a, depth + 1, a))


def _deal(words: DataFrame) -> DataFrame:
    """Each word once for each partition that it can find a partner in.

    A partition holds the words of ``size`` letters and one more that share
    ``front`` letters at the front and ``back`` ones at the back, for edits in
    between. One edit leaves one half of a word as it is.
    """
    half = F.floor(F.col("size") / 2).cast("int")
    sizes = words.select("word", "n", F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("size"))
    ends = F.array(F.struct(half.alias("front"), F.lit(0).alias("back")), F.struct(F.lit(0).alias("front"), (F.col("size") - half).alias("back")))
    return _keyed(sizes.withColumn("end", F.explode(ends)).select("word", "n", "size", "end.front", "end.back"))


def _split(dealt: DataFrame) -> DataFrame:
    """The same with partitions of half the room for edits."""
    room = F.col("size") - F.col("front") - F.col("back")
    more = F.ceil(room / 2).cast("int")
    ends = F.array(
        F.struct((F.col("front") + more).alias("front"), F.col("back").alias("back")),
        F.struct(F.col("front").alias("front"), (F.col("back") + room - more).alias("back")),
    )
    return _keyed(dealt.withColumn("end", F.explode(ends)).select("word", "n", "size", "end.front", "end.back"))


def _keyed(dealt: DataFrame) -> DataFrame:
    """``shared``: the letters that a partition's words have in common."""
    start: Column = F.length("word") - F.col("back") + 1
    return dealt.withColumn(
        "shared", F.concat(F.col("word").substr(F.lit(1), F.col("front")), F.lit(" "), F.col("word").substr(start, F.col("back")))
    )


PARTITION = ["size", "front", "back", "shared"]


def _pair(batches):
    """Words in order of partition and word to their near words, both ways."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    out: list[tuple] = []
    for (size, front, back, _), group in groupby(rows, itemgetter(0, 1, 2, 3)):
        counts = {row[4]: row[5] for row in group}
        if len(counts) < 2:
            continue
        begin = next(iter(counts))[:front]
        # Edits behind the last letter that may change belong to another partition, but for additions at the very end.
        reach = size - front - back - (back > 0)
        for a, b in Acceptor([word[front:] for word in counts]).one_edit_pairs(reach):
            if min(len(a), len(b)) + front == size:
                a, b = begin + a, begin + b
                out += [(a, b, counts[b]), (b, a, counts[a])]
        if len(out) > 1 << 14:
            yield _near(out)
            out = []
    if out:
        yield _near(out)


def _near(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["word", "near", "near_n"])


def near_words(words: DataFrame, crowd: int = CROWD) -> DataFrame:
    """``word``, ``near`` and its count ``near_n`` for all pairs of different ``word`` that are one inserted, deleted or replaced letter apart.

    Partitions of more than ``crowd`` words are split until none is left that can be.
    """
    dealt, parts = _deal(words), []
    while True:
        large = cut_lineage(dealt.groupBy(*PARTITION).agg(F.count("*").alias("words")).where((F.col("words") > crowd) & (F.col("size") - F.col("front") - F.col("back") > 1)))
        if large.isEmpty():
            break
        parts.append(dealt.join(large, PARTITION, "left_anti"))
        dealt = _split(dealt.join(large, PARTITION, "left_semi"))
    for part in parts:
        dealt = dealt.unionByName(part)
    return (
        dealt.select(*PARTITION, "word", "n")
        .repartition(*PARTITION)
        .sortWithinPartitions(*PARTITION, "word")
        .mapInArrow(_pair, "word string, near string, near_n long")
    )


def group_variants(words: DataFrame, factor: int = 10, crowd: int = CROWD) -> DataFrame:
    """Each row of ``words`` (word, n) with its standard spelling.

    ``form`` is the most frequent near word, the first in code-point order of
    equals, if it is at least ``factor`` times as frequent, else null; ``form_n``
    is its count. ``root`` is reached by following forms to the last. ``n_near``
    counts the near words. Words are distinct and not null.
    """
    if factor < 2:
        raise ValueError("a form must be at least twice as frequent, or forms could go round in circles")
    words = cut_lineage(words.select("word", "n"))
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))
    near = near_words(words, crowd).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    standard = -F.col("best.n") >= factor * F.col("n")
    found = cut_lineage(
        words.join(near, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(standard, F.col("best.word")).alias("form"), F.when(standard, -F.col("best.n")).alias("form_n"),
        )
    )
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    # Every step doubles how far a root lies, and each form is more frequent than the last, so few are needed.
    while True:
        on = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = cut_lineage(roots.join(on, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if roots.where("moved").isEmpty():
            break
        roots = roots.drop("moved")
    return found.join(roots, "word", "left").select("word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))
