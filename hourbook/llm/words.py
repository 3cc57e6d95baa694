"""Words of many texts at once, as 64-bit hashes in numpy arrays.

A word is a run of UTF-8 bytes of one class, with ``A-Z`` folded to lower case.
Two classes are in use: everything but ASCII white space, and letters and digits
(every byte above ASCII counts as a letter). Hashes do not depend on the process,
so they can be compared between tasks and runs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

_BYTES = np.arange(256)
_WHITE = np.isin(_BYTES, [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
#: Bytes of words split at ASCII white space only.
SPACED = ~_WHITE
#: Bytes of words made of ASCII letters, digits and all characters above ASCII.
ALPHANUMERIC = (
    (_BYTES >= 0x80)
    | ((_BYTES >= 0x30) & (_BYTES <= 0x39))
    | ((_BYTES >= 0x41) & (_BYTES <= 0x5A))
    | ((_BYTES >= 0x61) & (_BYTES <= 0x7A))
)

_BASE = np.uint64(0x9E3779B97F4A7C13)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
#: Texts are handled in groups of about this many bytes, which keeps the arrays small.
GROUP_BYTES = 1 << 18


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _letter_values() -> np.ndarray:
    folded = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES)
    return mix((folded + 1).astype(np.uint64) * np.uint64(0xD1342543DE82EF95))


_LETTERS = _letter_values()
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        size = max(n, GROUP_BYTES + (GROUP_BYTES >> 2))
        both = []
        for base in (_BASE, _BASE_INVERSE):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            both.append(np.multiply.accumulate(steps))
        _powers = (both[0], both[1])
    return _powers


@dataclass
class Words:
    """Words of a group of texts: ``hashes[bounds[i]:bounds[i + 1]]`` are those of text ``first + i``.

    ``starts`` and ``ends`` are byte positions in ``data``.
    """

    first: int
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    data: bytes


def _group(encoded: list[bytes], first: int, word_bytes: np.ndarray) -> Words:
    data = b"\n".join(encoded) + b"\n"
    raw = np.frombuffer(data, np.uint8)
    inside = word_bytes[raw]
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    power, inverse = _powers_to(len(raw) + 1)
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_LETTERS[raw] * power[: len(raw)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * inverse[starts])
    text_ends = np.cumsum([len(x) + 1 for x in encoded])
    bounds = np.concatenate([[0], np.searchsorted(starts, text_ends)])
    return Words(first, hashes, starts, ends, bounds, data)


def word_groups(texts: Sequence[str | None], word_bytes: np.ndarray = SPACED) -> Iterator[Words]:
    """The words of every text, a group of texts at a time. A null text has no words."""
    encoded: list[bytes] = []
    size = first = 0
    for i, text in enumerate(texts):
        encoded.append((text or "").encode("utf-8", "surrogatepass"))
        size += len(encoded[-1])
        if size >= GROUP_BYTES:
            yield _group(encoded, first, word_bytes)
            encoded, size, first = [], 0, i + 1
    if encoded:
        yield _group(encoded, first, word_bytes)


def runs_of(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` neighbouring words, in order."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.full(n, np.uint64(length))
    for j in range(length):
        total = total * _BASE + hashes[j : j + n]
    return mix(total)


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values, sorted."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


def shingles(words: Words, length: int) -> Iterator[np.ndarray]:
    """For every text its distinct runs of ``length`` words, sorted.

    A text with fewer words, but not none, has one run that holds them all.
    """
    all_runs = runs_of(words.hashes, length)
    for a, b in zip(words.bounds[:-1], words.bounds[1:], strict=True):
        if b - a >= length:
            yield distinct(all_runs[a : b - length + 1])
        else:
            yield runs_of(words.hashes[a:b], max(1, b - a)) if b > a else np.empty(0, np.uint64)
