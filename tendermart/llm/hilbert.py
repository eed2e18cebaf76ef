"""Hilbert-curve positions of many points at once."""

from __future__ import annotations

import numpy as np


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position of each grid cell along the Hilbert curve.

    `cells` is (points, dims) of integers in [0, 2**bits), dims * bits at most
    63; the result is one int64 per point. Cells next to each other on the
    curve are next to each other in the grid. The walk goes from the largest
    cubes to the smallest: at each level the cube a point lies in gives one
    digit, and the axes are then swapped or mirrored so that the curve inside
    that cube joins its neighbours.
    """
    x = cells.astype(np.int64).T.copy()
    dims = len(x)
    top = 1 << (bits - 1)
    level = top
    while level > 1:
        below = level - 1
        for axis in range(dims):
            upper = (x[axis] & level) != 0
            swap = np.where(upper, 0, (x[0] ^ x[axis]) & below)
            x[0] ^= np.where(upper, below, swap)
            if axis:
                x[axis] ^= swap
        level >>= 1
    for axis in range(1, dims):
        x[axis] ^= x[axis - 1]
    flip = np.zeros_like(x[0])
    level = top
    while level > 1:
        flip ^= np.where((x[dims - 1] & level) != 0, level - 1, 0)
        level >>= 1
    x ^= flip
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in range(dims):
            key = (key << 1) | ((x[axis] >> bit) & 1)
    return key
