"""Exact duplicates by sorting the texts themselves."""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lloydkit.llm.storage import saved
from lloydkit.session import ship_package

#: Stands for a missing id while rows are sorted.
NO_ID = -(2**63)


def normalised(text: Column) -> Column:
    """The text with A-Z in lower case and nothing else changed; null is the empty text."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def _runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Marks runs of equal neighbouring texts in one sorted partition.

    Every row gets its run's number, size and least and greatest id. The first row of the first
    run and of the last run also carry the text, for the comparison across partitions. Of an
    open run only the ids are held.
    """
    part, run = TaskContext.get().partitionId(), 0
    text, digest, held = None, "", []

    def closed(last: bool) -> pd.DataFrame:
        ids = np.concatenate(held)
        known = ids[ids != NO_ID]
        low, high = (known[0], known[-1]) if len(known) else (NO_ID, NO_ID)
        out = pd.DataFrame({"id": ids, "text_sha256": digest, "part": part, "run": run, "n": len(ids), "low": low,
                            "high": high, "text": None})
        if last or not run:
            out.loc[0, "text"] = text
        return out

    for batch in batches:
        texts, ids, digests = batch["text"].tolist(), batch["id"].to_numpy(), batch["text_sha256"].tolist()
        if not texts:
            continue
        new = np.flatnonzero([a != b for a, b in zip(texts, [text, *texts[:-1]])])
        edges = np.append(new, len(texts))
        if len(new) == 0:
            held.append(ids)
            continue
        held.append(ids[:new[0]])
        if text is not None:
            yield closed(last=False)
            run += 1
        if len(new) > 1:
            sizes = np.diff(edges[:-1])
            start = new[:-1]
            inner = slice(int(new[0]), int(new[-1]))
            own = ids[inner]
            known = np.where(own == NO_ID, 2**63 - 1, own)
            low = np.minimum.reduceat(known, start - new[0])
            out = pd.DataFrame({
                "id": own, "text_sha256": digests[inner], "part": part, "run": np.repeat(run + np.arange(len(sizes)), sizes),
                "n": np.repeat(sizes, sizes), "low": np.repeat(np.where(low == 2**63 - 1, NO_ID, low), sizes),
                "high": np.repeat(np.maximum.reduceat(own, start - new[0]), sizes), "text": None})
            if not run:
                out.loc[0, "text"] = texts[inner.start]
            yield out
            run += len(sizes)
        text, digest, held = texts[new[-1]], digests[new[-1]], [ids[new[-1]:]]
    if text is not None:
        yield closed(last=True)


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest") -> DataFrame:
    """Groups rows whose whole normalised texts are equal.

    Returns one row per input row: ``id, keep_id, group_size, kept, text_sha256``. ``keep`` says
    which id of a group stays, ``smallest`` or ``largest``.

    Sampled splitters deal the texts out over sorted ranges, Spark's external sort brings equal
    texts together, and neighbours are compared in full. The splitters compare the first 16
    characters, then the digest, then the id: a sample of whole texts would not fit the driver,
    and a text with very many copies spreads over several ranges. At most two runs of each range
    can go on in another one; these are compared and added up across ranges.

    Null texts count as empty ones. Rows without an id take part, and have a null ``keep_id`` only
    if no row of their group has an id. Rows that repeat the id that stays are all marked as kept.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep must be 'smallest' or 'largest'")
    ship_package(docs.sparkSession)
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"), normalised(F.col(text_col)).alias("text"))
    texts = texts.withColumn("text_sha256", F.sha2("text", 256)).withColumn("start", F.substring("text", 1, 16))
    ordered = (texts.repartitionByRange("start", "text_sha256", "id").sortWithinPartitions("start", "text_sha256", "text", "id")
               .select("id", "text", "text_sha256"))
    runs = saved(ordered.mapInPandas(
        _runs, "id long, text_sha256 string, part int, run long, n long, low long, high long, text string"), "copies")

    ends = runs.where("text is not null")
    along = Window.orderBy("part", "run")
    joined = ends.withColumn("new", F.coalesce(F.lag("text").over(along) != F.col("text"), F.lit(True)).cast("int"))
    joined = joined.withColumn("g", F.sum("new").over(along.rowsBetween(Window.unboundedPreceding, 0)))
    real = F.when(F.col("low") != NO_ID, F.col("low"))
    whole = joined.groupBy("g").agg(F.sum("n").alias("all_n"), F.min(real).alias("all_low"), F.max("high").alias("all_high"))
    border = joined.join(whole, "g").select("part", "run", "all_n", "all_low", "all_high")

    side = "low" if keep == "smallest" else "high"
    best = F.coalesce(f"all_{side}", side)

    def id_of(c: Column) -> Column:
        return F.when(c != NO_ID, c)

    return runs.join(F.broadcast(border), ["part", "run"], "left").select(
        id_of(F.col("id")).alias("id"), id_of(best).alias("keep_id"), F.coalesce("all_n", "n").alias("group_size"),
        (F.col("id") == best).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest") -> DataFrame:
    """``docs`` with one row for each distinct normalised text.

    A row goes by its id and text, so another text under the same id stays. Rows without an id stay
    beside those with one, once for each text.
    """
    copies = exact_copies(docs, id_col, text_col, keep)
    mark = "__text_digest"
    gone = copies.where("not kept and id is not null").select(F.col("id").alias(id_col), F.col("text_sha256").alias(mark)).distinct()
    once = docs.withColumn(mark, F.sha2(normalised(F.col(text_col)), 256)).join(gone, [id_col, mark], "left_anti")
    return once.dropDuplicates([id_col, mark]).select(*docs.columns)
