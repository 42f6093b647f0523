"""Suffix arrays of many short strings at once, by induced sorting on whole arrays."""

from __future__ import annotations

import numpy as np

END, BREAK, SYMBOLS = 0, 1, 258


def _by_symbol(positions: np.ndarray, text: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """``positions`` split by their symbol, each part in the given order."""
    if not len(positions):
        return []
    symbols = text[positions]
    order = np.argsort(symbols, kind="stable")
    cuts = np.flatnonzero(np.diff(symbols[order])) + 1
    return [(int(text[part[0]]), part) for part in np.split(positions[order], cuts)]


def _induce(text: np.ndarray, smaller: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Order all suffixes from ``seeds``, the sorted leftmost-smaller ones.

    A suffix's place follows from the suffix one to its right. Going up through the symbols orders the
    suffixes larger than their right neighbor, going down the smaller ones; all suffixes of one symbol
    that are known at a time move in one step.
    """
    seeded = dict(_by_symbol(seeds, text))
    up: list[list[np.ndarray]] = [[] for _ in range(SYMBOLS)]
    down: list[list[np.ndarray]] = [[] for _ in range(SYMBOLS)]

    def push(known: np.ndarray, symbol: int, lists: list, kind: bool) -> np.ndarray:
        left = known[known > 0] - 1
        left = left[smaller[left] == kind]
        same = left[:0]
        for found, part in _by_symbol(left, text):
            if found == symbol:
                same = part
            else:
                lists[found].append(part)
        return same

    def settle(symbol: int, lists: list, kind: bool) -> None:
        now, done = np.concatenate(lists[symbol]) if lists[symbol] else seeds[:0], []
        while len(now):
            done.append(now)
            now = push(now, symbol, lists, kind)
        lists[symbol] = [np.concatenate(done)] if done else []

    for symbol in range(SYMBOLS):
        settle(symbol, up, False)
        if symbol in seeded:
            push(seeded[symbol], symbol, up, False)
    down[END] = [np.array([len(text) - 1])]
    for symbol in range(SYMBOLS - 1, -1, -1):
        settle(symbol, down, True)
        if up[symbol]:
            push(up[symbol][0][::-1], symbol, down, True)
    return np.concatenate([part for symbol in range(SYMBOLS) for part in (*up[symbol], *(d[::-1] for d in down[symbol]))])


def _ranked(names: np.ndarray) -> np.ndarray:
    """Order of the suffixes of a sequence of names, by doubling the compared length."""
    rank, step, n = names.astype(np.int64), 1, len(names)
    while True:
        following = np.zeros(n, np.int64)
        following[:max(0, n - step)] = rank[step:] + 1
        key = rank * (n + 2) + following
        order = np.argsort(key, kind="stable")
        new = np.empty(n, np.int64)
        new[order] = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
        if new[order[-1]] == n - 1:
            return order
        rank, step = new, 2 * step


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in sorted order; ``text`` holds symbols below ``SYMBOLS`` and ends with its only ``END``."""
    n = len(text)
    if n == 1:
        return np.zeros(1, np.int64)
    # A suffix is smaller than the next one if its first differing symbol is.
    change = np.diff(text.astype(np.int32))
    where = np.where(change != 0, np.arange(n - 1), n)
    nearest = np.minimum.accumulate(where[::-1])[::-1]
    smaller = np.append(change[np.minimum(nearest, n - 2)] > 0, True)
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1

    rough = _induce(text, smaller, leftmost)
    is_leftmost = np.zeros(n, bool)
    is_leftmost[leftmost] = True
    order = rough[is_leftmost[rough]]
    # Name the pieces between leftmost-smaller positions; equal neighbors in this order are equal pieces.
    length = np.zeros(n, np.int64)
    length[leftmost] = np.append(np.diff(leftmost), 0) + 1
    a, b = order[:-1], order[1:]
    equal = length[a] == length[b]
    live, at = np.flatnonzero(equal), 0
    while len(live):
        same = text[a[live] + at] == text[b[live] + at]
        equal[live[~same]] = False
        at += 1
        live = live[same & (length[a[live]] > at)]
    names = np.zeros(n, np.int64)
    names[order] = np.concatenate([[0], np.cumsum(~equal)])
    if names[order[-1]] < len(order) - 1:
        order = leftmost[_ranked(names[leftmost])]
    return _induce(text, smaller, order)


def repeated_windows(strings: list[bytes], length: int) -> list[np.ndarray]:
    """For each string, the starts of its ``length``-byte windows that occur anywhere else in ``strings``.

    Suffixes that share a window are neighbors in the suffix array, so each is compared with the one
    before it only. The answers are kept in text order.
    """
    if length < 8:
        raise ValueError("windows are at least 8 bytes long")
    joined = np.frombuffer(b"\0".join(strings) + b"\0" * 9, np.uint8)
    ends = np.cumsum([len(s) + 1 for s in strings]) - 1
    text = joined[:ends[-1] + 2].astype(np.uint16) + 2
    text[ends], text[-1] = BREAK, END
    room = np.zeros(len(text), bool)
    starts = np.concatenate([[0], ends[:-1] + 1])
    for a, b in zip(starts, ends):
        room[a:max(a, b - length + 1)] = True
    order = suffix_array(text)
    a, b = order[:-1], order[1:]
    both = room[a] & room[b]
    a, b = a[both], b[both]
    words = np.ndarray(len(joined) - 7, "<u8", joined, strides=(1,))
    for at in [*range(0, length - 8, 8), length - 8]:
        same = words[a + at] == words[b + at]
        a, b = a[same], b[same]
    repeated = np.zeros(len(text), bool)
    repeated[a] = repeated[b] = True
    return [np.flatnonzero(repeated[x:y]) for x, y in zip(starts, ends)]
