"""A minimised finite-state acceptor of a word list, and its composition with a one-edit transducer."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_LETTER_BITS = 21  # a code point
_FINAL, _STEP, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0xD6E8FEB86659FD93)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(29))


def spread(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For rows that each stand for ``counts`` items: every item's row, and its number within the row."""
    row = np.repeat(np.arange(len(counts)), counts)
    return row, np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)


class Acceptor:
    """Accepts the given distinct words, which must be sorted by code point.

    First a tree of all prefixes is built, level by level. Nodes after which the same endings
    may follow are then one state. Each transition knows how many accepted words come before
    those that take it, so a path's sum is the number of its word.
    """

    def __init__(self, words: list[str]):
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        letters = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.int64)
        starts = np.cumsum(lengths) - lengths
        node = np.zeros(len(words), np.int64)
        levels, count, alive, depth = [(np.zeros(1, np.int64), np.zeros(1, np.int64), np.zeros(1, np.int64))], 1, np.arange(len(words)), 0
        while len(alive := alive[lengths[alive] > depth]):
            letter, parent = letters[starts[alive] + depth], node[alive]
            new = np.ones(len(alive), bool)
            new[1:] = (parent[1:] != parent[:-1]) | (letter[1:] != letter[:-1])
            node[alive] = count + np.cumsum(new) - 1
            levels.append((parent[new], letter[new], alive[new]))
            count += int(new.sum())
            depth += 1
        parent, letter, self.first_word = (np.concatenate(x) for x in zip(*levels))
        final = np.zeros(count, bool)
        final[node] = True
        children = np.bincount(parent[1:], minlength=count)
        first_child = 1 + np.cumsum(children) - children  # nodes are numbered level by level, in the order of their parents

        endings = np.where(final, _FINAL, np.uint64(1))
        lengths_left = final.astype(np.uint64)  # bit n: words end after n more letters (modulo 64)
        end = count
        for level in reversed(levels[1:]):
            own = slice(end - len(level[0]), end)
            end = own.start
            runs = np.flatnonzero(np.concatenate(([True], level[0][1:] != level[0][:-1])))
            above = level[0][runs]
            endings[above] += np.add.reduceat(_mix(endings[own] + letter[own].astype(np.uint64) * _STEP), runs)
            below = lengths_left[own]
            lengths_left[above] |= np.bitwise_or.reduceat((below << np.uint64(1)) | (below >> np.uint64(63)), runs)

        _, model, self.state_of = np.unique(endings, return_index=True, return_inverse=True)
        self.final, self.lengths_left = final[model], lengths_left[model]
        self.count = children[model]
        self.start = np.cumsum(self.count) - self.count
        self.source, within = spread(self.count)
        child = first_child[model][self.source] + within
        self.letter, self.target = letter[child], self.state_of[child]
        self.before = self.first_word[child] - self.first_word[model][self.source]
        self.key = (self.source << _LETTER_BITS) | self.letter


def _possible(a: Acceptor, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Whether endings of equal length may follow two states."""
    return (a.lengths_left[x] & a.lengths_left[y]) != 0


def _edits(a: Acceptor) -> tuple[np.ndarray, ...]:
    """The steps in which two words part: from one state, either by two letters or by one letter more on the left.

    ``state, left, right, barred, left_before, right_before``. After a letter more, the right
    word may not go on with that letter (``barred``): the same pair would part later too.
    """
    size = len(a.letter)
    t, within = spread((a.start + a.count)[a.source] - np.arange(size) - 1)
    u = t + within + 1
    every = np.arange(size)
    return tuple(np.concatenate(x) for x in (
        (a.source[t], a.source), (a.target[t], a.target), (a.target[u], a.source), (np.full(len(t), -1), a.letter),
        (a.before[t], a.before[every]), (a.before[u], np.zeros(size, np.int64))))


def _follow(a: Acceptor, x: np.ndarray, y: np.ndarray, barred: np.ndarray) -> tuple[np.ndarray, ...]:
    """Letters that both states of a pair take: the pair's number and the two transitions."""
    row, within = spread(a.count[x])
    t = a.start[x][row] + within
    ok = a.letter[t] != barred[row]
    row, t = row[ok], t[ok]
    wanted = (y[row] << _LETTER_BITS) | a.letter[t]
    u = np.minimum(np.searchsorted(a.key, wanted), len(a.key) - 1)
    ok = a.key[u] == wanted
    row, t, u = row[ok], t[ok], u[ok]
    ok = _possible(a, a.target[t], a.target[u])
    return row[ok], t[ok], u[ok]


def one_edit_pairs(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Numbers of all words that differ by exactly one inserted, deleted or replaced code point, each pair once.

    Composes the acceptor of ``words`` (distinct and sorted) with the one-edit transducer and the
    acceptor again. A state of the composition after the edit is a pair of the acceptor's states;
    equal pairs are followed once, whatever led to them. Pairs from which no end can be reached
    are taken out, then all accepted paths are listed.
    """
    a = Acceptor(words)
    if not len(a.key):
        return
    state, left, right, barred, left_before, right_before = _edits(a)
    ok = _possible(a, left, right)
    state, left, right, barred, left_before, right_before = (v[ok] for v in (state, left, right, barred, left_before, right_before))
    pairs, place = np.unique(np.stack([left, right, barred]), axis=1, return_inverse=True)
    place = place.ravel()
    x, y, no = pairs
    layers = []
    while len(x):
        row, t, u = _follow(a, x, y, no)
        key, to = np.unique(a.target[t] * len(a.count) + a.target[u], return_inverse=True)
        layers.append((a.final[x] & a.final[y], row, to, a.before[t], a.before[u]))
        x, y = np.divmod(key, len(a.count))
        no = np.full(len(x), -1)

    alive = np.zeros(0, bool)
    arcs = []
    for ends, row, to, i, j in reversed(layers):
        ok = alive[to] if len(to) else np.zeros(0, bool)
        row, to, i, j = row[ok], to[ok], i[ok], j[ok]
        alive = ends.copy()
        alive[row] = True
        counts = np.bincount(row, minlength=len(ends))
        arcs.append((ends, np.cumsum(counts) - counts, counts, to, i, j))  # rows are in order already

    ok = alive[place] if len(place) else np.zeros(0, bool)
    order = np.flatnonzero(ok)[np.argsort(state[ok], kind="stable")]
    counts = np.bincount(state[order], minlength=len(a.count))
    starts = np.cumsum(counts) - counts
    for at in range(0, len(a.state_of), 1 << 16):  # prefixes of the words, some at a time
        own = a.state_of[at:at + (1 << 16)]
        row, within = spread(counts[own])
        edit = order[starts[own][row] + within]
        base = a.first_word[at:at + (1 << 16)][row]
        pair, i, j = place[edit], base + left_before[edit], base + right_before[edit]
        for ends, start, count, to, more_i, more_j in reversed(arcs):
            done = ends[pair]
            if done.any():
                yield i[done], j[done]
            row, within = spread(count[pair])
            if not len(row):
                break
            arc = start[pair][row] + within
            pair, i, j = to[arc], i[row] + more_i[arc], j[row] + more_j[arc]
