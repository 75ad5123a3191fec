"""Document fingerprints that stay alike when a part of the text changes (context-triggered piecewise hashing).

A hash rolling over the last few bytes decides where a text is cut, so a cut
depends only on what stands around it and an edit moves no other cut. Each piece
between two cuts gives one character of the signature. How rare a cut is, is the
block size: a fingerprint uses the smallest power of two that leaves at most
PIECES pieces, and adds the signatures of the next block sizes, so that texts
whose sizes differ by a step or two can still be compared. Likeness is one less the
edit distance of two signatures of one block size over the longer one's length.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

PIECES = 64  # a signature fits the bits of one machine word
SIZES = 3  # signatures of a fingerprint, each at twice the block size of the one before
WINDOW = 5  # bytes that decide on a cut
RUN = 4  # signatures without so many equal neighbouring characters in common are unlike
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
ONE = np.uint64(1)


def cut_ranks(data: bytes) -> np.ndarray:
    """For each byte, the largest k such that a text cut at block size 2**k is cut behind it."""
    window = np.zeros(len(data), dtype=np.uint64)
    values = np.frombuffer(data, np.uint8).astype(np.uint64) + ONE
    for k in range(min(WINDOW, len(data))):
        window[k:] += values[:len(data) - k] << np.uint64(9 * k)
    window *= np.uint64(0x9E3779B97F4A7C15)
    window ^= window >> np.uint64(32)
    window |= np.uint64(1 << 62)
    return np.bitwise_count((window & -window) - ONE)  # trailing zeros


def _signature(data: bytes, ends: np.ndarray) -> str:
    ends = ends.tolist()
    if not ends or ends[-1] != len(data):
        ends.append(len(data))
    return "".join([ALPHABET[xxhash.xxh64_intdigest(data[a:b]) & 63] for a, b in zip([0, *ends], ends)])


def fingerprint(text: str | None) -> str:
    """The block size and SIZES signatures, joined by colons; the signatures of a null or empty text are empty."""
    data = (text or "").encode()
    if not data:
        return "1" + ":" * SIZES
    ranks = cut_ranks(data)
    behind = np.bincount(ranks[:-1], minlength=64)[::-1].cumsum()[::-1]  # inner cuts at each block size
    size = int(np.argmax(behind < PIECES))
    ends = np.flatnonzero(ranks >= size) + 1
    return ":".join([str(1 << size), *(_signature(data, ends[ranks[ends - 1] >= size + k]) for k in range(SIZES))])


def _characters(signatures: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Signatures as rows of bytes, filled up by 0, and their lengths."""
    rows = np.array([s.encode() for s in signatures], dtype=f"S{PIECES}")
    return rows.view(np.uint8).reshape(len(signatures), PIECES), np.array([len(s) for s in signatures])


def signature_likeness(left: Sequence[str], right: Sequence[str]) -> np.ndarray:
    """Likeness of each pair of non-empty signatures; bits of one word per pair hold a column of its distance table."""
    (a, n), (b, m) = _characters(left), _characters(right)
    up, down = np.full(len(n), ~np.uint64(0)), np.zeros(len(n), dtype=np.uint64)
    distance, last = n.copy(), (n - 1).astype(np.uint64)
    runs = np.zeros((RUN, len(n)), dtype=np.uint64)
    needed = np.minimum(RUN, np.minimum(n, m))
    shared = np.zeros(len(n), dtype=bool)
    for k in range(int(m.max(initial=0))):
        live = k < m
        equal = np.packbits(a == b[:, k:k + 1], axis=1, bitorder="little").view(np.uint64)[:, 0]
        equal[~live] = 0
        runs[1:] = (runs[:-1] << ONE) & equal
        runs[0] = equal
        shared |= runs[needed - 1, np.arange(len(n))] != 0
        diagonal = (((equal & up) + up) ^ up) | equal | down
        rise, fall = down | ~(diagonal | up), up & diagonal
        distance += np.where(live, ((rise >> last) & ONE).astype(int) - ((fall >> last) & ONE).astype(int), 0)
        rise = (rise << ONE) | ONE
        up, down = (fall << ONE) | ~(diagonal | rise), rise & diagonal
    return np.where(shared, 1 - distance / np.maximum(n, m), 0.0)


def likeness(left: Sequence[str], right: Sequence[str]) -> np.ndarray:
    """Likeness of fingerprints, from 0 to 1: 1 for equal ones, 0 where no block size is common."""
    result = np.array([float(a == b) for a, b in zip(left, right)])
    rows, ours, theirs = [], [], []
    for k in np.flatnonzero(result == 0):
        (size, *mine), (other, *its) = left[k].split(":"), right[k].split(":")
        mine = {int(size) << i: s for i, s in enumerate(mine) if s}
        its = {int(other) << i: s for i, s in enumerate(its) if s}
        for common in mine.keys() & its.keys():
            rows.append(k)
            ours.append(mine[common])
            theirs.append(its[common])
    if rows:
        np.maximum.at(result, rows, signature_likeness(ours, theirs))
    return result


def fingerprint_of(text: str | Column) -> Column:
    """Fingerprint of a text column; never null."""
    @F.pandas_udf("string")
    def of(texts: pd.Series) -> pd.Series:
        return texts.map(fingerprint, na_action=None).astype(object)

    return of(text)


def likeness_of(left: str | Column, right: str | Column) -> Column:
    """Likeness of two fingerprint columns, from 0 to 1; null where either is null."""
    @F.pandas_udf("double")
    def of(a: pd.Series, b: pd.Series) -> pd.Series:
        known = (a.notna() & b.notna()).to_numpy()
        result = pd.Series(np.nan, index=a.index)
        result[known] = likeness(a[known].tolist(), b[known].tolist())
        return result.astype(object).where(known, None)

    return of(left, right)
