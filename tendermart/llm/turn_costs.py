"""Cheapest edits that bring the turns of a conversation into order, by tables of blocks.

A conversation in order has the role initials `(s?(ua)+)?`. Going through its turns from the
last to the first gives, after each turn, what the rest costs from each of four states. These
four costs, less the smallest, are one of few vectors. So tables can say for each vector and
each possible block of turns which vector comes before the block, and what it adds to the
cost (the method of the Four Russians). Edits are read off from the first turn to the last.
Each block is expanded to the vectors inside it, and these say which edits keep to the
smallest cost; of those, the first in the alphabet is taken.
"""

from __future__ import annotations

from functools import cache
from typing import NamedTuple

import numpy as np

# States: the initial of the turn before; nothing yet, s, u or a.
OPEN, SYSTEM, USER, ASSISTANT = range(4)
# The state after an inserted turn, or after one that is given a new role.
THEN = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
KEPT = {(OPEN, "s"): SYSTEM, (OPEN, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}

RENAME, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3

# A turn's symbol is 3 * its initial's place in INITIALS + its fault.
INITIALS = "sua?"
SOUND, CUT, UNUSABLE = range(3)
SYMBOLS = 3 * len(INITIALS)

# Turns in a block; the tables have SYMBOLS ** BLOCK entries per vector.
BLOCK = 3

# What is still to pay after the last turn: a missing answer, or a whole exchange.
END = (0, 2 * INSERT, INSERT, 0)


def _ways(symbol: int, state: int, after: tuple[int, ...]):
    """Edits that use up a turn, with their cost up to the end and the next state."""
    initial, fault = INITIALS[symbol // 3], symbol % 3
    yield "D", DELETE + after[state], state
    if fault != UNUSABLE:
        extra = TRUNCATED if fault == CUT else 0
        if (state, initial) in KEPT:
            yield "K", extra + after[KEPT[state, initial]], KEPT[state, initial]
        yield "R", RENAME + extra + after[THEN[state]], THEN[state]


def _before(symbol: int, after: tuple[int, ...]) -> tuple[int, ...]:
    costs = [min(cost for _, cost, _ in _ways(symbol, state, after)) for state in range(4)]
    for _ in range(4):  # turns inserted before this one, one more each time
        costs = [min(cost, INSERT + costs[THEN[state]]) for state, cost in enumerate(costs)]
    return tuple(costs)


def _edits(symbol: int, state: int, after: tuple[int, ...]) -> tuple[str, int]:
    """The edits of a turn that come first in the alphabet among the cheapest, and the next state."""
    costs, edits = _before(symbol, after), ""
    while True:
        ways = [*_ways(symbol, state, after), ("I", INSERT + costs[THEN[state]], None)]
        edit, _, then = min(way for way in ways if way[1] == costs[state])
        edits += edit
        if then is not None:
            return edits, then
        state = THEN[state]


class Tables(NamedTuple):
    """All vectors that occur, and what comes before each turn and each block: `to` is the
    number of the vector there, `adds` the cost that was taken off. `edits` and `then` go by
    vector after the turn, symbol and state before it."""

    vectors: np.ndarray
    to: np.ndarray
    adds: np.ndarray
    block_to: np.ndarray
    block_adds: np.ndarray
    edits: list[list[list[str]]]
    then: np.ndarray


@cache
def tables() -> Tables:
    vectors, number, steps, edits = [END], {END: 0}, [], []
    for after in vectors:  # grows while new vectors turn up
        befores = [_before(symbol, after) for symbol in range(SYMBOLS)]
        step = []
        for before in befores:
            least = min(before)
            before = tuple(cost - least for cost in before)
            if before not in number:
                number[before] = len(vectors)
                vectors.append(before)
            step.append((number[before], least))
        steps.append(step)
        edits.append([[_edits(symbol, state, after) for state in range(4)] for symbol in range(SYMBOLS)])
    to, adds = np.moveaxis(np.array(steps), 2, 0)
    block_to, block_adds = to, adds
    for _ in range(BLOCK - 1):  # one more turn in front
        block_adds = (block_adds[:, None, :] + adds[block_to].transpose(0, 2, 1)).reshape(len(to), -1)
        block_to = to[block_to].transpose(0, 2, 1).reshape(len(to), -1)
    return Tables(np.array(vectors), to, adds, block_to, block_adds,
                  [[[text for text, _ in states] for states in turns] for turns in edits],
                  np.array([[[then for _, then in states] for states in turns] for turns in edits]))


def _blocks(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the whole blocks, and the symbols left over at the end."""
    whole = len(symbols) // BLOCK * BLOCK
    return symbols[:whole].reshape(-1, BLOCK) @ SYMBOLS ** np.arange(BLOCK - 1, -1, -1), symbols[whole:]


def _boundaries(symbols: np.ndarray, vectors: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """For each of some vectors after the turns: the vector after each block and before the first
    one, and the cost taken off on the way."""
    t = tables()
    blocks, rest = _blocks(symbols)
    cost = np.zeros(len(vectors), np.int64)
    for symbol in rest[::-1]:
        cost, vectors = cost + t.adds[vectors, symbol], t.to[vectors, symbol]
    found = [vectors]
    for block in blocks[::-1]:
        cost, vectors = cost + t.block_adds[vectors, block], t.block_to[vectors, block]
        found.append(vectors)
    return found[::-1], cost


def _inside(symbols: np.ndarray, after: np.ndarray) -> list[np.ndarray]:
    """The vectors after each of a few turns, from those after the last."""
    found = [after]
    for symbol in symbols[:0:-1]:
        found.append(tables().to[found[-1], symbol])
    return found[::-1]


def _expanded(symbols: np.ndarray, vectors: np.ndarray):
    """Each turn's symbol with the vectors after it, block by block."""
    bounds, _ = _boundaries(symbols, vectors)
    for i in range(0, len(symbols), BLOCK):
        block = symbols[i:i + BLOCK]
        yield from zip(block, _inside(block, bounds[i // BLOCK + 1] if len(block) == BLOCK else vectors))


def segment_map(symbols: np.ndarray) -> np.ndarray:
    """What a stretch of turns does, for each vector after it: a row with the vector before it, the
    cost taken off, and the state at its end for each state at its start. Stretches can be
    worked out apart from each other, and their maps applied one after the other."""
    t = tables()
    every = np.arange(len(t.vectors))
    bounds, cost = _boundaries(symbols, every)
    states = np.tile(np.arange(4), (len(every), 1))
    for symbol, after in _expanded(symbols, every):
        states = t.then[after[:, None], symbol, states]
    return np.column_stack([bounds[0], cost, states])


def trace(symbols: np.ndarray, after: int, state: int) -> tuple[list[str], list[int]]:
    """The edits of each turn, and the state before it."""
    t = tables()
    edits, states = [], []
    for symbol, (vector,) in _expanded(symbols, np.array([after])):
        edits.append(t.edits[vector][symbol][state])
        states.append(state)
        state = int(t.then[vector, symbol, state])
    return edits, states
