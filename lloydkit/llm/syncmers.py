"""Document fingerprints from closed syncmers, with Spark's own functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lloydkit.llm.columns import bound
from lloydkit.llm.storage import saved

#: Ids that share a block: what a window holds at once.
BLOCK_BITS = 10
#: Characters of scripts that put no spaces between words (Thai, Lao, Burmese, Khmer, Japanese, Chinese): each is a word.
UNSPACED = r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u4DBF\u4E00-\u9FFF\x{20000}-\x{3FFFF}]"


def syncmers(text: Column) -> Column:
    """The closed syncmers of a text: an array with, at the place of each one's first word, its hash.

    A substring of four words is chosen if, of its three inner substrings of two words, the one
    with the least hash is the first or the last. Whether it is chosen depends on its own words
    only, so a passage has the same anchors wherever it stands. The other places are null.
    """

    def choose(inner: Column) -> Column:
        def anchor(first: Column, i: Column) -> Column:
            last = F.get(inner, i + 2)
            return F.when(last.isNotNull() & (F.least(first, last) <= F.get(inner, i + 1)), F.xxhash64(first, last))

        return F.transform(inner, anchor)

    def pairs(words: Column) -> Column:
        return F.transform(words, lambda word, i: F.xxhash64(word, F.get(words, i + 1)))

    apart = F.when(text.rlike(UNSPACED), F.regexp_replace(text, UNSPACED, " $0 ")).otherwise(text)
    hashes = F.transform(F.split(apart, r"[\x20\x09-\x0D]+"), lambda word: F.xxhash64(word))
    return bound(bound(hashes, pairs), choose)


def sketch(text: Column) -> Column:
    """All syncmers of a text in their order, an array of 64-bit numbers.

    The high 32 bits of each are its hash, the low 32 bits the place of its first word. A text
    without any, as one of fewer than four words, has the hash of the whole text at place 0.
    """
    def placed(found: Column) -> Column:
        return F.array_compact(F.transform(found, lambda a, i: a.bitwiseAND(F.lit(-1 << 32)).bitwiseOR(i.cast("long"))))

    whole = F.array(F.xxhash64(text).bitwiseAND(F.lit(-1 << 32)))
    return bound(bound(syncmers(text), placed), lambda a: F.when(F.size(a) > 0, a).otherwise(whole))


def marks(sketched: Column) -> Column:
    """What two sketches are compared by: every syncmer's hash, and each with the next and their distance."""
    def of(found: Column) -> Column:
        def step(here: Column, i: Column) -> Column:
            after, place = F.get(found, i + 1), F.lit((1 << 32) - 1)
            apart = after.bitwiseAND(place) - here.bitwiseAND(place)
            return F.when(after.isNull(), F.shiftright(here, 32)).otherwise(F.xxhash64(F.shiftright(here, 32), F.shiftright(after, 32), apart))

        return F.concat(F.transform(found, lambda here: F.shiftright(here, 32)), F.transform(found, step))

    return bound(sketched, of)


def likeness(a: Column, b: Column) -> Column:
    """The share of two sketches' marks that both texts have, 0 to 1.

    All syncmers of both texts count. Those that follow each other at the same distance in both
    count for more than the same ones scattered, wherever the passage stands.
    """
    def share(both: Column) -> Column:
        one, other = F.get(both, F.lit(0)), F.get(both, F.lit(1))
        shared = F.size(F.array_intersect(one, other))
        return shared / F.size(F.array_union(one, other))

    return bound(F.array(marks(a), marks(b)), share)


def as_text(found: Column) -> Column:
    """A sketch as a string of 16 hex digits for each syncmer: 8 of its hash, 8 of its place."""
    return F.array_join(F.transform(found, lambda a: F.lpad(F.lower(F.hex(a)), 16, "0")), "")


def following(keys: DataFrame) -> DataFrame:
    """For distinct integers (column ``key``), each with the next larger one, the largest with the least.

    Works on blocks of nearby values, and in the same way on the blocks, so that no window holds
    more than one block. Returns ``key, next``.
    """
    keys = saved(keys, "keys")
    low, high = keys.agg(F.min("key"), F.max("key")).first()
    if low is None or high - low < 1 << BLOCK_BITS:
        return keys.select("key", F.coalesce(F.lead("key").over(Window.orderBy("key")), F.lit(low)).alias("next"))
    blocked = keys.withColumn("block", F.shiftright("key", BLOCK_BITS))
    heads = blocked.groupBy("block").agg(F.min("key").alias("head"))
    after = following(heads.select(F.col("block").alias("key"))).toDF("block", "next_block")
    heads = after.join(heads.toDF("next_block", "head"), "next_block").select("block", "head")
    inner = F.lead("key").over(Window.partitionBy("block").orderBy("key"))
    return blocked.withColumn("inner", inner).join(heads, "block").select("key", F.coalesce("inner", "head").alias("next"))


def with_next_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, text, next_text``: every document with the one that follows by id, the last with the first.

    Texts move once, in blocks of nearby ids; only a block's last document looks elsewhere, among
    the blocks' first ones. Rows that repeat an id follow each other in the order of their texts.
    Rows without an id have no next text. Null texts are empty ones.
    """
    id = F.col(id_col).cast("long")
    texts = docs.select(id.alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).withColumn(
        "block", F.coalesce(F.shiftright("id", BLOCK_BITS), F.pmod(F.xxhash64("text"), F.lit(4096)) - 2**62))
    ids = docs.select(id.alias("id")).where("id is not null")
    heads = saved(ids.groupBy(F.shiftright("id", BLOCK_BITS).alias("next_block")).agg(F.min("id").alias("id")), "heads")
    firsts = texts.join(heads, "id").groupBy("next_block").agg(F.min("text").alias("first_text"))
    after = following(heads.select(F.col("next_block").alias("key"))).toDF("block", "next_block")
    firsts = after.join(firsts, "next_block").select("block", "first_text")
    lead = F.lead("text").over(Window.partitionBy("block").orderBy("id", "text"))
    joined = texts.withColumn("lead", lead).join(firsts, "block", "left")
    return joined.select("id", "text", F.when(F.col("id").isNotNull(), F.coalesce("lead", "first_text")).alias("next_text"))
