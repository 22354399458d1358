"""Mixes the sources of a corpus to target weights by temperature."""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lloydkit.llm.storage import saved

#: Blocks that each source is divided into: what a permutation moves and a window holds at once.
BLOCKS = 4096


def estimated_tokens(text: Column) -> Column:
    """One token for every four bytes of UTF-8, and one at least."""
    return F.greatest(F.lit(1), F.ceil(F.octet_length(F.coalesce(text, F.lit(""))) / 4)).cast("long")


def temperature(sources: DataFrame, max_epochs: float | None = None, entropy: float | None = None) -> float:
    """The exponent between 0 and 1 for the token shares of ``sources`` (column ``tokens``).

    With ``max_epochs``, the smallest exponent at which no source is read more than that many
    times as often as another; with ``entropy`` (nats), the largest at which the weights have at
    least that entropy. Bisects by 15 inner points at a time: one aggregation per step, however
    many sources there are.
    """
    if (max_epochs is None) == (entropy is None):
        raise ValueError("give either max_epochs or entropy")
    if max_epochs is not None and max_epochs < 1:
        raise ValueError("max_epochs must be 1 or more")
    share = F.log(F.col("tokens").cast("double")) - F.lit(sources.agg(F.log(F.sum("tokens").cast("double"))).first()[0] or 0.0)
    low, high = 0.0, 1.0
    for _ in range(8):
        tries = [low + (high - low) * i / 16 for i in range(17)]
        row = sources.agg(F.max(share), F.min(share), *[
            x for a in tries for x in (F.sum(F.exp(a * share)), F.sum(F.exp(a * share) * a * share))]).first()
        if row[0] is None:
            return 1.0
        if max_epochs is not None:
            right = [(1 - a) * (row[0] - row[1]) <= log(max_epochs) + 1e-12 for a in tries]
            at = right.index(True)
            low, high = tries[max(at - 1, 0)], tries[at]
        else:
            h = [log(row[2 + 2 * i]) - row[3 + 2 * i] / row[2 + 2 * i] for i in range(17)]
            at = max([i for i, x in enumerate(h) if x >= entropy], default=0)
            low, high = tries[at], tries[min(at + 1, 16)]
    return high if max_epochs is not None else low


def mix_sources(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
                max_epochs: float | None = 1.5, entropy: float | None = None, budget: int | None = None,
                seed: int = 0) -> DataFrame:
    """``docs`` repeated as the mixture asks for, with ``tokens, epoch, position`` added.

    A source with token share ``p`` gets the weight ``p ** a``, normalised, with ``a`` from
    ``temperature``. ``budget`` is the number of tokens to realise; without one it is the
    smallest at which every source is read in full at least once, so that no document is lost.

    In each epoch a source's blocks come in a new random order. Whole epochs take every block;
    the last one ends where the source's tokens are used up, inside a block in hash order of the
    ids. ``position`` (0 to 1) is the place in the mixture: sorting by it interleaves all sources
    by their weights.

    Null and empty source names are one source; null and empty texts count one token. Rows that
    repeat an id are taken or left together. Existing columns of the added names are replaced.
    """
    spot = F.xxhash64(F.lit(seed), F.col(id_col).cast("string"))
    mark = {"__source": F.coalesce(F.col(source_col).cast("string"), F.lit("")), "__spot": spot,
            "__block": F.pmod(spot, F.lit(BLOCKS)).cast("int"), "tokens": estimated_tokens(F.col(text_col))}
    marked = docs.drop("tokens", "epoch", "position").withColumns(mark)
    rows = saved(marked.select("__source", "__block", "__spot", "tokens"), "mix-rows")
    blocks = saved(rows.groupBy("__source", "__block").agg(F.sum("tokens").alias("block_tokens")), "mix-blocks")
    sources = blocks.groupBy("__source").agg(F.sum("block_tokens").alias("tokens"))
    power = temperature(sources, max_epochs, entropy)
    weight = F.pow(F.col("tokens").cast("double"), F.lit(power))
    total, fewest = sources.agg(F.sum(weight), F.max(F.col("tokens") / weight)).first()
    total, fewest = total or 1.0, fewest or 1.0
    factor = budget / total if budget is not None else fewest
    reads = sources.select("__source", F.col("tokens").alias("all_tokens"), F.round(weight * factor).cast("long").alias("goal"))

    epochs = F.sequence(F.lit(1), F.ceil(F.col("goal") / F.col("all_tokens")).cast("int"))
    plan = blocks.join(reads.where("goal > 0"), "__source").withColumn("epoch", F.explode(epochs))
    order = Window.partitionBy("__source", "epoch").orderBy(F.xxhash64(F.lit(seed), "epoch", "__block"), "__block")
    end = (F.col("epoch") - 1) * F.col("all_tokens") + F.sum("block_tokens").over(order.rowsBetween(Window.unboundedPreceding, 0))
    plan = plan.withColumn("start", end - F.col("block_tokens")).where("start < goal")
    plan = saved(plan.withColumn("room", F.when(F.col("start") + F.col("block_tokens") > F.col("goal"), F.col("goal") - F.col("start"))), "mix-plan")

    last = rows.join(plan.where("room is not null").select("__source", "__block", "room"), ["__source", "__block"])
    so_far = F.sum("tokens").over(Window.partitionBy("__source").orderBy("__spot"))
    cuts = last.withColumn("sum", so_far).where("sum <= room").groupBy("__source").agg(F.max("__spot").alias("cut"))
    plan = plan.join(cuts, "__source", "left").select(
        "__source", "__block", "epoch", (F.col("start") / F.col("goal")).alias("position"), F.col("room").isNotNull().alias("__part"), "cut")
    taken = marked.join(plan, ["__source", "__block"]).where("not __part or __spot <= cut")
    return taken.select(*[c for c in docs.columns if c not in ("tokens", "epoch", "position")], "tokens", "epoch", "position")
