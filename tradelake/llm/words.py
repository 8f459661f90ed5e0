"""Hashes of all words of a text at once, and of runs of words."""

from functools import lru_cache

import numpy as np

_STEP = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_STEP_BACK = pow(_STEP, -1, 2**64)
#: By byte: spaces and the controls 9 to 13; all ASCII but digits and small letters.
IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
NO_LETTER = np.array([byte < 128 and not chr(byte).isdigit() and not chr(byte).islower() for byte in range(256)])
_BYTE = np.random.default_rng(11).integers(0, 2**63, 256, dtype=np.uint64)
_LONGEST = 1 << 18


@lru_cache(maxsize=2)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    steps = np.full((2, length), [[_STEP], [_STEP_BACK]], np.uint64)
    steps[:, 0] = 1
    return tuple(np.multiply.accumulate(steps, axis=1))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64-bit values, one to one."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_spans(data: bytes, parting: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """First and past-the-last byte of each word; ``parting`` tells of each byte whether it parts words."""
    space = np.ones(len(data) + 2, bool)
    space[1:-1] = parting[np.frombuffer(data, np.uint8)]
    edges = np.flatnonzero(space[1:] != space[:-1])
    return edges[::2], edges[1::2]


def span_hashes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each word."""
    return part_hashes(data, [(starts, ends)])[0]


def part_hashes(data: bytes, parts: list[tuple[np.ndarray, np.ndarray]]) -> list[np.ndarray]:
    """Hashes for several lists of starts and ends, each with one span inside every word of ``data``, in order."""
    count = len(parts[0][0])
    if len(data) > _LONGEST and count > 1:
        half, at = count // 2, parts[0][0][count // 2]
        left = part_hashes(data[:at], [(starts[:half], ends[:half]) for starts, ends in parts])
        right = part_hashes(data[at:], [(starts[half:] - at, ends[half:] - at) for starts, ends in parts])
        return [np.concatenate(pair) for pair in zip(left, right, strict=True)]
    power, back = _powers(_LONGEST if len(data) <= _LONGEST else len(data))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[np.frombuffer(data, np.uint8)] * power[: len(data)], out=total[1:])
    return [mixed((total[ends] - total[starts]) * back[starts] + (ends - starts).astype(np.uint64)) for starts, ends in parts]


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every run of ``length`` consecutive words."""
    count = len(words) - length + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for k in range(length):
        total = mixed(total * np.uint64(_STEP) + words[k : k + count])
    return total
