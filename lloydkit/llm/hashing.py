"""Hashes of words and character n-grams, for whole batches of texts at once in NumPy."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Characters hashed at once; bounds the arrays of a batch.
PIECE = 1 << 18
_BASE = 0x9E3779B97F4A7C15


def _powers(base: int) -> np.ndarray:
    """1, base, base squared and so on, modulo 2^64, for every byte of a piece."""
    factors = np.full(6 * PIECE, base, dtype=np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


_POWERS, _INVERSES = _powers(_BASE), _powers(pow(_BASE, -1, 2**64))

#: Bytes that words are made of: all but ASCII white space and control characters.
UNSPACED = np.arange(256) > 32
#: The same without ASCII punctuation.
ALPHANUMERIC = np.array([b > 127 or chr(b).isalnum() for b in range(256)])


def pieces(texts: Iterable[str | None], size: int = PIECE) -> Iterator[tuple[list[int], list[str]]]:
    """The texts' places and lower-cased contents in lots of at most ``size`` characters.

    A longer text goes over several lots, cut at white space where there is some. Null is empty.
    """
    places, lot, total = [], [], 0
    for i, text in enumerate(texts):
        text = (text or "").lower()
        while text:
            if total + len(text) > size and lot:
                yield places, lot
                places, lot, total = [], [], 0
            cut = len(text)
            if cut > size:
                cut = max(text.rfind(" ", 1, size), text.rfind("\n", 1, size))
                cut = cut if cut > 0 else size
            places.append(i)
            lot.append(text[:cut])
            total, text = total + cut, text[cut:]
    if lot:
        yield places, lot


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads differences of 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def word_hashes(lot: list[str], inside: np.ndarray, prefixes: Iterable[int] = ()) -> tuple[np.ndarray, list[np.ndarray]]:
    """Hashes of all words of a lot: each one's text in the lot, and hashes of the words.

    Further arrays have the hashes of the words' first bytes, for each length in ``prefixes``, or
    0 for words that are not longer. All come from running sums over the bytes: no loop over words.
    """
    data = [t.encode("utf-8", "surrogatepass") for t in lot]
    starts = np.cumsum([0] + [len(d) + 1 for d in data[:-1]])
    values = np.frombuffer(b"\n".join(data), dtype=np.uint8)
    edges = np.flatnonzero(np.diff(np.concatenate(([False], inside[values], [False])).astype(np.int8)))
    first, last = edges[0::2], edges[1::2]
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * _POWERS[:len(values)], out=sums[1:])
    back = _INVERSES[first]
    found = [mixed((sums[last] - sums[first]) * back)]
    for n in prefixes:
        end = np.minimum(first + n, len(values))
        found.append(np.where(first + n < last, mixed((sums[end] - sums[first]) * back + np.uint64(n)), np.uint64(0)))
    return np.searchsorted(starts, first, side="right") - 1, found


def hash_sample(rows: DataFrame, id_col: str, bound: int) -> DataFrame:
    """About ``bound`` rows at most, chosen by a hash of their id; all of them if there are fewer."""
    n = rows.count()
    if n <= bound:
        return rows
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), F.col(id_col).cast("string")), F.lit(1 << 30)) < int((1 << 30) * bound / n))
