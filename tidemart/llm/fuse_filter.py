"""Binary fuse filters: static sets of 64-bit keys in about nine bits a key (Graf and Lemire, 2022)."""

from __future__ import annotations

import numpy as np

_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def _mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    h = keys + np.uint64(seed * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
    h = (h ^ (h >> np.uint64(30))) * _MIX[0]
    h = (h ^ (h >> np.uint64(27))) * _MIX[1]
    return h ^ (h >> np.uint64(31))


def _layout(n: int) -> tuple[int, int]:
    """Length of a segment and number of cells for ``n`` keys."""
    segment = 1 << min(18, int(np.log(max(n, 2)) / np.log(3.33) + 2.25))
    factor = max(1.125, 0.875 + 0.25 * np.log(1e6) / np.log(max(n, 2)))
    segments = max(1, -(-int(n * factor) // segment))
    return segment, (segments + 2) * segment


def _places(hashes: np.ndarray, segment: int, cells: int) -> np.ndarray:
    """Three cells for each hash, in three neighbouring segments."""
    starts = np.uint64(cells // segment - 2)
    first = ((hashes >> np.uint64(32)) * starts) >> np.uint64(32)
    within = np.uint64(segment - 1)
    return np.stack([(first + np.uint64(i)) * np.uint64(segment) + ((hashes >> np.uint64(18 * i)) & within)
                     for i in range(3)]).astype(np.int64)


def _fingerprints(hashes: np.ndarray) -> np.ndarray:
    return ((hashes ^ (hashes >> np.uint64(56))) & np.uint64(255)).astype(np.uint8)


def build_filter(keys: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Seed, number of keys and cells of a filter that holds all ``keys`` (unsigned 64-bit).

    Keys are peeled in rounds: all cells that only one key still uses are taken at once. The
    cells are then set in the reverse order, so that a key's three cells xor to its fingerprint.
    """
    keys = np.unique(keys)
    segment, cells = _layout(len(keys))
    for seed in range(1, 1000):
        hashes = _mixed(keys, seed)
        places = _places(hashes, segment, cells)
        used = np.bincount(places.ravel(), minlength=cells)
        owners = np.zeros(cells, np.int64)
        for row in places:
            np.bitwise_xor.at(owners, row, np.arange(len(keys)))
        left = np.ones(len(keys), bool)
        rounds = []
        single = np.flatnonzero(used == 1)
        while len(single):
            taken, at = np.unique(owners[single], return_index=True)
            rounds.append((taken, single[at]))
            left[taken] = False
            touched = places[:, taken]
            for row in touched:
                np.subtract.at(used, row, 1)
                np.bitwise_xor.at(owners, row, taken)
            touched = np.unique(touched)
            single = touched[used[touched] == 1]
        if not left.any():
            table = np.zeros(cells, np.uint8)
            prints = _fingerprints(hashes)
            for taken, own in reversed(rounds):
                others = table[places[:, taken]]
                table[own] = prints[taken] ^ others[0] ^ others[1] ^ others[2]
            return seed, len(keys), table
    raise RuntimeError("no seed gives a filter for these keys")


def contains(keys: np.ndarray, seed: int, size: int, table: np.ndarray) -> np.ndarray:
    """Whether each key may be in the filter: always for its own keys, for about 1 in 256 others."""
    if not size:
        return np.zeros(len(keys), bool)
    segment, cells = _layout(size)
    hashes = _mixed(keys, seed)
    a, b, c = table[_places(hashes, segment, cells)]
    return a ^ b ^ c == _fingerprints(hashes)
