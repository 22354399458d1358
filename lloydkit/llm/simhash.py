"""Near-duplicate documents by SimHash fingerprints and covering locality-sensitive hashing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lloydkit.llm.components import connected_components
from lloydkit.llm.storage import saved
from lloydkit.session import ship_package

#: Buckets above this size are divided by further masks before their members are compared.
COMPARED_AT_ONCE = 4096


def fingerprint(text: str | None, words: int = 4) -> int:
    """The 64-bit SimHash of a text's shingles of ``words`` words, repeats included.

    A-Z are lower-cased, words end at ASCII white space, and a shorter text is one shingle. A bit
    is set if it is set in over half of the shingles' XXH64 values (seed 42). No words give 0.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return 0
    shingles = zip(*(found[i:] for i in range(words))) if len(found) >= words else [found]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(s, 42) for s in map(b" ".join, shingles)], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), 65_536):
        bits = np.unpackbits(hashes[i:i + 65_536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def covering_masks(radius: int, seed: int = 0) -> np.ndarray:
    """``2^(radius+1) - 1`` masks, one of which misses all differing bits of any close pair.

    Every bit position gets a vector of ``radius + 1`` bits, and every non-zero vector ``v`` gives
    the mask of the positions whose vector has an odd overlap with ``v``. At most ``radius``
    differing positions cannot span the whole space, so some ``v`` is orthogonal to all of them:
    under its mask the two fingerprints are equal.
    """
    width = radius + 1
    vectors = np.random.default_rng(seed).permutation(np.arange(64) % (2**width - 1)) + 1
    odd = np.bitwise_count(np.arange(1, 2**width)[:, None] & vectors[None, :]) & 1
    return np.packbits(odd.astype(np.uint8), axis=1, bitorder="little").view("<u8").ravel()


def _flood(fps: np.ndarray, radius: int) -> tuple[list, list]:
    """Links that connect the same fingerprints as all close pairs do, one per newly reached one."""
    left, right, rest = [], [], fps
    while len(rest) > 1:
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            near = np.bitwise_count(rest ^ queue[-1]) <= radius
            centre = queue.pop()
            if near.any():
                left.append(np.full(near.sum(), centre))
                right.append(rest[near])
                queue.extend(rest[near])
                rest = rest[~near]
    return left, right


def bucket_links(fps: np.ndarray, radius: int, depth: int = 1) -> tuple[list, list]:
    """As ``_flood``; a large bucket is first divided by another family of covering masks."""
    if len(fps) <= COMPARED_AT_ONCE or depth > 6:
        return _flood(fps, radius)
    left, right = [], []
    for mask in covering_masks(radius, seed=depth):
        order = np.argsort(fps & mask, kind="stable")
        groups = np.split(fps[order], np.flatnonzero(np.diff((fps & mask)[order])) + 1)
        for group in groups:
            if len(group) > 1:
                a, b = bucket_links(group, radius, depth + 1) if len(group) < len(fps) else _flood(group, radius)
                left += a
                right += b
    return left, right


def _links_of_runs(bucket: np.ndarray, fps: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within every run of equal ``bucket`` values."""
    starts = np.flatnonzero(np.concatenate(([True], bucket[1:] != bucket[:-1])))
    sizes = np.diff(np.append(starts, len(bucket)))
    left, right = [fps[:0]], [fps[:0]]
    first = np.repeat(starts, sizes)
    small = np.repeat(sizes, sizes) <= 16
    for k in range(1, min(16, int(sizes.max()))):
        i = np.flatnonzero(small[:-k] & (first[k:] == first[:-k]))
        i = i[np.bitwise_count(fps[i] ^ fps[i + k]) <= radius]
        left.append(fps[i])
        right.append(fps[i + k])
    for r in np.flatnonzero(sizes > 16):
        a, b = bucket_links(fps[starts[r]:starts[r] + sizes[r]], radius)
        left += a
        right += b
    return np.concatenate(left), np.concatenate(right)


def _linker(radius: int):
    """Turns rows sorted by bucket into links; a bucket may span several batches."""

    def frame(parts: list[tuple[np.ndarray, np.ndarray]]) -> pd.DataFrame:
        bucket, fps = (np.concatenate(x) for x in zip(*parts))
        a, b = _links_of_runs(bucket, fps, radius)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)}).drop_duplicates()

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            bucket, fps = batch["bucket"].to_numpy(), batch["fp"].to_numpy().view(np.uint64)
            if not len(bucket):
                continue
            open_at = int(np.argmax(bucket == bucket[-1]))
            if open_at or (parts and parts[-1][0][-1] != bucket[0]):
                yield frame([*parts, (bucket[:open_at], fps[:open_at])])
                parts = []
            parts.append((bucket[open_at:], fps[open_at:]))
        if parts:
            yield frame(parts)

    return link


def close_fingerprints(fps: DataFrame, radius: int) -> DataFrame:
    """Links ``a, b`` that connect all distinct values of ``fp`` at most ``radius`` bits apart."""
    masks = F.array(*[F.lit(int(m)) for m in covering_masks(radius).view(np.int64)])
    keys = fps.select("fp").distinct().select("fp", F.posexplode(masks).alias("i", "mask"))
    keys = keys.select(F.xxhash64("i", F.col("fp").bitwiseAND(F.col("mask"))).alias("bucket"), "fp")
    ordered = keys.repartition("bucket").sortWithinPartitions("bucket")
    return ordered.mapInPandas(_linker(radius), "a long, b long").distinct()


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 4,
                   radius: int = 4) -> DataFrame:
    """Every row's fingerprint and near-duplicate group.

    Two documents are linked if their fingerprints differ in at most ``radius`` bits; a group is
    everything linked directly or over others. Returns ``id, fp long, component_id``, one row per
    input row, where ``component_id`` is the smallest id of the group.

    Equal fingerprints are combined first, so copies cost one entry however many there are. Null
    and empty texts have fingerprint 0 and are linked like any other; rows with a null id keep
    their group, and a group without ids has a null ``component_id``. An empty table gives none.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        values = np.fromiter((fingerprint(t, words) for t in texts), dtype=np.uint64, count=len(texts))
        return pd.Series(values.view(np.int64))

    prints = saved(docs.select(F.col(id_col).alias("id"), hashed(F.col(text_col)).alias("fp")), "fingerprints")
    firsts = prints.groupBy("fp").agg(F.min("id").alias("first"))
    roots = connected_components(close_fingerprints(prints, radius)).withColumnRenamed("node", "fp")
    members = saved(firsts.join(roots, "fp", "left").select("fp", F.coalesce("root", "fp").alias("root"), "first"), "members")
    groups = members.groupBy("root").agg(F.min("first").alias("component_id"))
    return prints.join(members.join(groups, "root").select("fp", "component_id"), "fp").select("id", "fp", "component_id")


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 4,
                       radius: int = 4) -> DataFrame:
    """``docs`` without near duplicates: of every group, the row with the smallest id stays.

    Rows that repeat this id stay with it, whatever group their own texts are in, and so do rows
    without an id.
    """
    groups = simhash_groups(docs, id_col, text_col, words, radius)
    gone = groups.groupBy("id").agg(F.max(F.col("id") == F.col("component_id")).alias("stays")).where("not stays").select(F.col("id").alias(id_col))
    return docs.join(gone, id_col, "left_anti")
