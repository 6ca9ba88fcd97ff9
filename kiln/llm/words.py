"""Vectorised splitting and hashing of texts in numpy: many texts at once, without a Python step per word."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np

# Characters that are worked on at once; a longer text is worked on alone.
CHUNK_CHARS = 1 << 20
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2^64


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (the splitmix64 finaliser)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@cache
def alphanumeric() -> np.ndarray:
    """For every code point, whether it belongs to a word."""
    return np.fromiter((chr(c).isalnum() for c in range(0x110000)), bool, 0x110000)


def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of the hash base and of its inverse."""
    up = np.full(count, _BASE, np.uint64)
    down = np.full(count, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


@cache
def _chunk_powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers for a chunk of texts; those for a longer text are not kept after it."""
    return _powers(CHUNK_CHARS + 1024)


def chunks(texts: Sequence[str], chars: int = CHUNK_CHARS) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of texts of about ``chars`` characters; every text is in one range."""
    first = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > chars:
            yield first, i
            first, size = i, 0
        size += len(text) + 1
    if first < len(texts):
        yield first, len(texts)


def code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all texts in lower case, a line break after each, and where each text starts."""
    lowered = [t.lower() for t in texts]
    codes = np.frombuffer(("\n".join(lowered) + "\n").encode("utf-32-le", "surrogatepass"), np.uint32)
    starts = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(t) + 1 for t in lowered], out=starts[1:])
    return codes, starts


def word_bounds(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of letters and digits."""
    inside = alphanumeric()[codes]
    edges = np.flatnonzero(np.diff(inside.view(np.int8), prepend=0, append=0))
    return edges[::2], edges[1::2]


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span's characters, the same wherever the span stands."""
    up, down = _chunk_powers() if len(codes) <= CHUNK_CHARS + 1024 else _powers(len(codes))
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * up[: len(codes)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts])


def shingles(texts: Sequence[str], words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of so many words, and the number of the text that each is from.

    A text with fewer words, but at least one, gives a single run of all its words.
    """
    codes, text_starts = code_points(texts)
    starts, ends = word_bounds(codes)
    hashes = span_hashes(codes, starts, ends)
    owner = np.searchsorted(text_starts, starts, "right") - 1
    count = np.bincount(owner, minlength=len(texts))
    padded = np.concatenate([hashes, np.zeros(words, np.uint64)])
    own = np.concatenate([owner, np.full(words, -1)])
    n = len(hashes)
    total = np.zeros(n, np.uint64)
    for k in range(words):
        total += np.where(own[k : k + n] == owner, padded[k : k + n], 0).astype(np.uint64) * np.uint64(2 * k * k + 6 * k + 1)
        total = mixed(total) if k == words - 2 else total
    first = np.cumsum(count) - count
    place = np.arange(n) - first[owner]
    whole = place <= np.maximum(count[owner] - words, 0)
    return mixed(total[whole]), owner[whole]


# For each byte of UTF-8 text: digits and letters as they are but in lower case, parts of other characters as they are, a space for the rest.
_FOLDED = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))


def folded_words(text: bytes) -> list[bytes]:
    """Runs of ASCII letters, ASCII digits and non-ASCII characters in UTF-8 text; only A to Z are put in lower case."""
    return text.translate(_FOLDED).split()
