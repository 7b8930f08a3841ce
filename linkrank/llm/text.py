"""Words and word hashes of UTF-8 texts, vectorised with numpy for use inside Spark tasks.

Texts travel as bytes, straight from the Arrow buffers.  Two kinds of word are used:

* *blank words*: what stands between ASCII white space, with A-Z lower-cased;
* *plain words*: runs of ASCII letters, digits and non-ASCII bytes, with A-Z lower-cased.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_KEPT = set(b"0123456789abcdefghijklmnopqrstuvwxyz") | set(range(128, 256))
# Lower-cases A-Z and turns every other ASCII byte that is not a letter or digit into a space.
PLAIN = bytes(c if c in _KEPT else 32 for c in bytes(range(256)).lower())
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_CHUNK = 1 << 20
_powers: tuple[np.ndarray, np.ndarray] = (np.ones(0, np.uint64), np.ones(0, np.uint64))


def texts(column: pa.Array | pa.ChunkedArray) -> list[bytes | None]:
    """The strings of an Arrow column as UTF-8 bytes."""
    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    return column.cast(kind).to_pylist()


def plain(text: bytes) -> bytes:
    """``text`` with plain words between spaces."""
    return text.translate(PLAIN)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        def table(base: int) -> np.ndarray:
            out = np.full(n, base, np.uint64)
            out[0] = 1
            return np.multiply.accumulate(out)
        _powers = (table(_BASE), table(_INVERSE))
    return _powers


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word of ``text`` (split at ASCII white space), in order.

    The hash of a word depends on its bytes alone, so equal words agree across tasks.  Long
    texts are hashed in pieces cut at white space, which bounds the memory of the tables.
    """
    parts, at = [], 0
    while at < len(text):
        end = len(text)
        if end - at > _CHUNK:
            end = at + _CHUNK
            while end < len(text) and not _SPACE[text[end]]:
                end += 1
        parts.append(_hash_piece(np.frombuffer(text, np.uint8, end - at, at)))
        at = end
    return parts[0] if len(parts) == 1 else np.concatenate([np.zeros(0, np.uint64), *parts])


def _hash_piece(a: np.ndarray) -> np.ndarray:
    n = len(a)
    power, inverse = _power_tables(max(n, 1 << 14))
    blank = np.ones(n + 2, bool)
    blank[1:-1] = _SPACE[a]
    edges = np.flatnonzero(blank[1:] != blank[:-1])
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE[a] * power[:n], out=total[1:])
    starts, ends = edges[0::2], edges[1::2]
    return mix((total[ends] - total[starts]) * inverse[starts])


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every ``size`` consecutive words; of the whole sequence if it is shorter."""
    if len(words) == 0:
        return words
    size = min(size, len(words))
    n = len(words) - size + 1
    out = np.full(n, size, np.uint64)
    for k in range(size):
        out = out * np.uint64(_BASE) + words[k:k + n]
    return mix(out)


def running_fingerprints(words: np.ndarray, size: int) -> np.ndarray:
    """Karp-Rabin fingerprints of every window of ``size`` words, from running sums."""
    power, inverse = _power_tables(max(len(words), 1 << 14))
    total = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * power[:len(words)], out=total[1:])
    n = max(0, len(words) - size + 1)
    return (total[size:] - total[:n]) * inverse[:n] if n else total[:0]
