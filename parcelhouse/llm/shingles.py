"""Hashes of words and word shingles, computed for whole texts at once with numpy."""

from __future__ import annotations

import numpy as np

_CHUNK = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def byte_table(kept: str, lower: str = "ABCDEFGHIJKLMNOPQRSTUVWXYZ") -> bytes:
    """A translation that lower-cases A-Z and turns every ASCII byte outside `kept` into a space."""
    table = bytearray(range(256))
    for code in range(128):
        table[code] = ord(chr(code).lower() if chr(code) in lower else chr(code)) if chr(code) in kept else 32
    return bytes(table)


#: Words of letters and digits; all characters beyond ASCII count as letters.
LETTERS_AND_DIGITS = byte_table("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789")
#: Words of everything but ASCII white space.
NOT_SPACE = byte_table("".join(chr(c) for c in range(128) if c != 32 and not 9 <= c <= 13))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash's base and of its inverse, modulo 2**64."""
    if len(_POWERS[0]) < n:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            steps = np.full(max(n, _CHUNK), base, np.uint64)
            steps[0] = 1
            _POWERS[i] = np.multiply.accumulate(steps)
    return _POWERS[0][:n], _POWERS[1][:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole hash."""
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ x >> np.uint64(29)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(32)


def word_hashes(text: str, table: bytes = NOT_SPACE) -> np.ndarray:
    """A 64-bit hash of each word of the text, in order."""
    data = text.encode("utf-8", "surrogatepass").translate(table)
    found, at = [], 0
    while at < len(data):  # in parts that end between words, so that memory stays bounded
        end = data.find(b" ", at + _CHUNK)
        end = len(data) if end < 0 else end
        part = np.frombuffer(data, np.uint8, end - at, at)
        inside = np.zeros(len(part) + 2, np.int8)
        inside[1:-1] = part != 32
        edges = np.flatnonzero(np.diff(inside))
        starts, ends = edges[::2], edges[1::2]
        up, down = powers(len(part) + 1)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((part + np.uint64(1)) * up[:-1], out=sums[1:])
        found.append(mixed((sums[ends] - sums[starts]) * down[starts]))
        at = end
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of each run of `width` words; a shorter text is one run of all its words."""
    n = len(words) - width + 1
    if n < 1:
        n, width = min(1, len(words)), len(words)
    value = np.full(n, width, np.uint64)
    for i in range(width):
        value = (value ^ words[i:i + n]) * np.uint64(0x9FB21C651E98DF25)
        value ^= value >> np.uint64(31)
    return value


def shingle_set(text: str, width: int, table: bytes = NOT_SPACE) -> np.ndarray:
    """The distinct shingles of a text, sorted by hash; empty for a text without words."""
    return np.unique(shingle_hashes(word_hashes(text, table), width))
