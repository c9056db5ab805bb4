"""Words and word hashes of whole texts, taken in bulk with numpy.

Texts travel as UTF-8 bytes. Every non-ASCII code point consists of bytes from
0x80 up, so a rule on ASCII characters is a rule on single bytes, and one
256-entry table both lower-cases A-Z and marks what separates words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Work on about this much text at a time, whatever the size of an Arrow batch.
SLICE_BYTES = 2 << 20


def _table(is_word) -> bytes:
    """Byte to lower-cased byte, or to a space where the byte separates words."""
    return bytes(b + 32 if 65 <= b <= 90 else b if is_word(b) else 32 for b in range(256))


#: Words of ASCII letters, digits and all non-ASCII characters.
ALNUM = _table(lambda b: b >= 128 or chr(b).isalnum())
#: Words of everything but ASCII white space.
SPACED = _table(lambda b: b != 32 and not 9 <= b <= 13)

_RANDOM = np.random.default_rng(20_240_117)
BYTE_CODE = _RANDOM.integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
STEP = 0x9E3779B97F4A7C15
STEP_INVERSE = pow(STEP, -1, 2**64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int, cache: dict = {}) -> np.ndarray:
    have = cache.get(base)
    if have is None or len(have) < n:
        size = max(n, SLICE_BYTES + 1024)
        have = np.full(size, base, np.uint64)
        have[0] = 1
        cache[base] = have = np.cumprod(have, dtype=np.uint64)
    return have[:n]


def texts_as_bytes(column: pa.Array) -> list[bytes]:
    """The column's texts as UTF-8; a null is an empty text."""
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def slices(
    batches: Iterator[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The batches cut so that a slice holds about ``size`` bytes of text; a
    longer single text is a slice of its own."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        ends = np.cumsum(lengths.to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(at, to - at)
            at = to


def words(text: bytes, table: bytes) -> list[bytes]:
    """The lower-cased words of a text in order."""
    return text.translate(table).split()


def word_hashes(texts: list[bytes], table: bytes) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of the texts in order, and for each text the
    index of its first word, with the total at the end."""
    joined = b" ".join(texts).translate(table) + b" "
    data = np.frombuffer(joined, np.uint8)
    inside = data != 32
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_CODE[data] * powers(STEP, len(data)), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * powers(STEP_INVERSE, len(data))[starts])
    text_at = np.cumsum([0] + [len(t) + 1 for t in texts])
    return hashes, np.searchsorted(starts, text_at)


def span_hashes(text: bytes, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of the bytes from each start to its end."""
    data = np.frombuffer(text, np.uint8)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_CODE[data] * powers(STEP, len(data)), out=sums[1:])
    return mix((sums[end] - sums[start]) * powers(STEP_INVERSE, len(data))[start])


def shingle_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words of one text; of a shorter text, the
    hash of the whole sequence; of no words, nothing."""
    n = min(size, len(hashes))
    if n == 0:
        return hashes
    last = len(hashes) - n + 1
    out = hashes[:last]
    for i in range(1, n):
        out = mix(out) + hashes[i : i + last]
    return mix(out + np.uint64(n))


def same_text(text: bytes, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Whether the ``length`` bytes from a and from b on are equal, for many
    places at once. Eight bytes must follow the last place."""
    eight = np.ndarray(len(text) - 7, "<u8", text, strides=(1,))
    same = np.ones(len(a), bool)
    open_, done = np.flatnonzero(length > 0), 0
    while len(open_):
        unread = np.uint64(64) - np.uint64(8) * np.minimum(length[open_] - done, 8).astype(np.uint64)
        fits = (eight[a[open_] + done] ^ eight[b[open_] + done]) << unread == 0
        same[open_[~fits]] = False
        done += 8
        open_ = open_[fits & (length[open_] > done)]
    return same
