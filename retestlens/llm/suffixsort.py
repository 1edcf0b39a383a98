"""Sorting the suffixes of a text in linear time, by the Lyndon words that they begin with."""

from __future__ import annotations


class Groups:
    """Suffixes by the longest Lyndon word that each begins with, these words in ascending order.

    The text is cut into parts by zeros and has one at either end. At first the
    groups are the first letters. They are then taken in descending order, so a
    group is final when its turn comes. Each of its suffixes follows its
    ``previous`` smaller one, whose word it completes: that suffix leaves its
    group for a new one just above it, further up the more suffixes of the
    group follow it in a row.
    """

    def __init__(self, text: bytes):
        n = len(text)
        self.order = sorted(range(n), key=text.__getitem__)
        self.place, self.group, self.size = [0] * n, [0] * n, [0] * n
        self.previous = list(range(-1, n - 1))
        head = 0
        for k, i in enumerate(self.order):
            if text[i] != text[self.order[head]]:
                head = k
            self.place[i], self.group[i] = k, head
            self.size[head] += 1
        self.zeros = top = self.size[0]
        top = n
        while top > self.zeros:
            head = self.group[self.order[top - 1]]
            self._complete(head, top)
            top = head

    def _complete(self, head: int, top: int) -> None:
        """Hand the words of the group from ``head`` up to ``top`` to the suffixes before them."""
        group, previous = self.group, self.previous
        followers: dict[int, int] = {}
        for i in self.order[head:top]:
            p = previous[i]
            while group[p] >= head:
                p = previous[p]
            previous[i] = p
            followers[p] = followers.get(p, 0) + 1
        if len(followers) == 1:
            if group[p]:
                self._raise([p], group[p])
            return
        leaving: dict[tuple[int, int], list[int]] = {}
        for p, times in followers.items():
            if group[p]:
                leaving.setdefault((times, group[p]), []).append(p)
        for times, old in sorted(leaving, reverse=True):
            self._raise(leaving[times, old], old)

    def _raise(self, suffixes: list[int], old: int) -> None:
        """Move suffixes of the group ``old`` to a new group just above the rest of it."""
        order, place = self.order, self.place
        end = old + self.size[old]
        for p in suffixes:
            end -= 1
            at, other = place[p], order[end]
            order[at], place[other] = other, at
            order[end], place[p] = p, end
        self.size[old] = end - old
        self.size[end] = len(suffixes)
        for p in suffixes:
            self.group[p] = end


def suffix_order(text: bytes) -> list[int]:
    """Starts of all suffixes of ``text`` in ascending order; it begins and ends with a zero.

    Zeros end a suffix: of two that are equal up to theirs, the one whose zero
    comes first is the smaller.

    Every suffix is its Lyndon word and then the next smaller suffix. Read in
    ascending order, each suffix therefore brings those that end on it, and
    they fill their groups from the front.
    """
    groups = Groups(text)
    group, previous = groups.group, groups.previous
    out = sorted(groups.order[: groups.zeros]) + [0] * (len(text) - groups.zeros)
    free = list(range(len(text)))
    done = [not letter for letter in text]
    for k in range(len(text)):
        i = out[k] - 1
        while not done[i]:
            head = group[i]
            out[free[head]] = i
            free[head] += 1
            done[i] = True
            i = previous[i]
    return out
