"""Finds passwords, keys and other secrets in texts, with Spark's own functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lloydkit.llm.columns import bound

#: Kinds of spans in the order in which ties are listed: pattern, group that must be long, least length.
KINDS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
#: Symbols that entropy is counted over; a candidate is a long run of them.
SYMBOLS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
WINDOW = 20
CANDIDATE = rf"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{{{WINDOW},}}+"
#: Least bits per symbol of a window, by the class of characters of the candidate.
HEX_BITS, MIXED_BITS = 3.0, 3.7
#: Candidates that are no secrets: no digit or no letter, counters and alphabets, placeholders, words with dashes.
ALLOWED = (
    r"^[^0-9]*$|^[^A-Za-z]*$|(?i)0123456789|abcdefgh|example|placeholder|your[_-]|x{6}"
    r"|^[a-z0-9]{1,12}+(?:[-_/=+][a-z0-9]{0,12}+)++$"
)

#: Matches whose places are added up in one array.
LOT = 256

_FOUND = "array<struct<start:int,end:int,value:string>>"


def matches(text: Column, pattern: str, group: int = 0) -> Column:
    """All matches of ``pattern``, leftmost first: start and end in code points, and the text of ``group``.

    What lies between the matches and the matches themselves make up the text, so adding up
    their lengths gives the places. This is done in lots of ``LOT`` matches, each from where the
    one before it ended: an array that grows match by match would take quadratic time.
    """
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), whole.alias("whole"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"))
    nothing = F.array().cast(_FOUND)

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.length(part["whole"])
        found = F.struct(start.alias("start"), end.alias("end"), part["value"].alias("value"))
        return F.when(part["whole"].isNull(), state).otherwise(
            F.struct(end.alias("at"), F.concat(state["found"], F.array(found)).cast(_FOUND).alias("found")))

    def lots(parts: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.floor((F.size(parts) - 1) / LOT).cast("int")), lambda i: F.slice(parts, i * LOT + 1, LOT))

    def ends(lot: Column) -> Column:
        return F.aggregate(lot, F.lit(0), lambda n, part: n + F.length(part["gap"]) + F.coalesce(F.length(part["whole"]), F.lit(0)))

    def with_starts(lots: Column) -> Column:
        starts = F.aggregate(lots, F.array(F.lit(0)), lambda a, lot: F.concat(a, F.array(F.element_at(a, -1) + ends(lot))))
        return bound(starts, lambda at: F.flatten(F.transform(lots, lambda lot, i: F.aggregate(
            lot, F.struct(F.get(at, i).alias("at"), nothing.alias("found")), step)["found"])))

    return F.when(text.rlike(pattern), bound(bound(parts, lots), with_starts)).otherwise(nothing)


def entropy_span(value: Column) -> Column:
    """From the first to the last window of ``value`` that is as random as a key, or null.

    The windows' Shannon entropy is ``log2(w) - sum(n * log2(n)) / w`` over the counts ``n`` of
    their symbols. As the window moves on, two counts change, and the sum with them.
    """
    least = F.when(value.rlike("^([0-9a-f]+|[0-9A-F]+)$"), F.lit(HEX_BITS)).otherwise(F.lit(MIXED_BITS))
    most = (F.log2(F.lit(float(WINDOW))) - least) * WINDOW + 1e-9

    def weight(n: Column) -> Column:
        return F.when(n > 1, n * F.log2(n.cast("double"))).otherwise(F.lit(0.0))

    def windows(places: Column) -> Column:
        def step(state: Column, i: Column) -> Column:
            new = F.get(places, i)
            old = F.when(i >= WINDOW, F.get(places, i - WINDOW)).otherwise(F.lit(-1))
            n_new, n_old = F.get(state["n"], new), F.coalesce(F.get(state["n"], old), F.lit(0))
            total = state["total"] + F.when(new == old, F.lit(0.0)).otherwise(
                weight(n_new + 1) - weight(n_new) + F.when(old >= 0, weight(n_old - 1) - weight(n_old)).otherwise(F.lit(0.0)))
            n = F.transform(state["n"], lambda x, j: x + (j == new).cast("int") - (j == old).cast("int"))
            random = (i >= WINDOW - 1) & (total <= most)
            return F.struct(
                n.alias("n"), total.alias("total"),
                F.when(random & (state["start"] < 0), i - (WINDOW - 1)).otherwise(state["start"]).alias("start"),
                F.when(random, i + 1).otherwise(state["end"]).alias("end"))

        zero = F.struct(F.array_repeat(F.lit(0), len(SYMBOLS)).alias("n"), F.lit(0.0).alias("total"),
                        F.lit(-1).alias("start"), F.lit(-1).alias("end"))
        return F.aggregate(F.sequence(F.lit(0), F.size(places) - 1), zero, step, lambda s: F.struct(s["start"], s["end"]))

    places = F.transform(F.split(value, ""), lambda c: F.instr(F.lit(SYMBOLS), c) - 1)
    return bound(places, windows)


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", allowed: str = ALLOWED) -> DataFrame:
    """Every row's secrets: ``id`` and ``spans``, an array of ``kind, start, end`` in text order.

    Assignments to names like ``password`` or ``api_key``, access keys and long hex strings are
    found by pattern. Any other long run of key-like characters is a candidate: it gives an
    ``entropy`` span where a sliding window is as random as a key, unless ``allowed`` matches it.
    Starts and ends count code points, the end exclusive.

    Null and empty texts have no spans. Rows are read one by one, so repeated rows and null ids
    come out as they went in.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))

    def spans(order: int, kind: str, found: Column) -> Column:
        return F.transform(found, lambda m: F.struct(
            m["start"].alias("start"), F.lit(order).alias("order"), m["end"].alias("end"), F.lit(kind).alias("kind")))

    def long_enough(found: Column, least: int) -> Column:
        return F.filter(found, lambda m: F.length(m["value"]) >= least)

    every = [spans(i, kind, long_enough(matches(text, pattern, group), least))
             for i, (kind, (pattern, group, least)) in enumerate(KINDS.items())]
    candidates = F.filter(matches(text, CANDIDATE), lambda m: ~m["value"].rlike(allowed))
    random = F.transform(candidates, lambda m: bound(entropy_span(m["value"]), lambda s: F.struct(
        (m["start"] + s["start"]).alias("start"), (m["start"] + s["end"]).alias("end"), s["end"].alias("length"))))
    every.append(spans(len(KINDS), "entropy", F.filter(random, lambda m: m["length"] > 0)))
    ordered = F.array_sort(F.concat(*every))
    return docs.select(F.col(id_col).alias("id"), F.transform(
        ordered, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("spans"))


def of_kinds(spans: Column, *kinds: str) -> Column:
    """The spans of the given kinds."""
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def span_list(spans: Column) -> Column:
    """The spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
