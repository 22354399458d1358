"""What a column of JSON texts holds: kinds of texts, names of properties, their types and values."""

from __future__ import annotations

import decimal
import hashlib
import json
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lloydkit.session import ship_package

_EXACT = decimal.Context(prec=decimal.MAX_PREC, Emax=decimal.MAX_EMAX, Emin=decimal.MIN_EMIN)
TYPES = {bool: "boolean", type(None): "null", decimal.Decimal: "number", str: "string", list: "array", tuple: "object"}


def _number(text: str) -> decimal.Decimal:
    """The exact value, written in one way: 1, 1.0 and 10e-1 are the same."""
    return decimal.Decimal(text).normalize(_EXACT) or decimal.Decimal(0)


def _not_json(text: str):
    raise ValueError(f"{text} is not JSON")


def _object(pairs: list) -> tuple:
    """An object as its sorted properties; of a repeated name, the last one counts."""
    return tuple(sorted(dict(pairs).items(), key=lambda p: p[0]))


def read_json(text: str):
    """The value of a JSON text with objects as tuples, so that equal values look the same."""
    return json.loads(text, parse_float=_number, parse_int=_number, parse_constant=_not_json, object_pairs_hook=_object)


def findings(text: str | None) -> Iterator[tuple]:
    """``kind, property, type, value`` for a text and for every property at its top level.

    ``value`` is a digest, null for null. A text nested deeper than Python reads is called broken.
    """
    if text is None:
        yield "missing", None, None, None
        return
    try:
        value = read_json(text)
    except (ValueError, ArithmeticError, RecursionError):
        yield "broken", None, None, None
        return
    if not isinstance(value, tuple):
        yield "other", None, None, None
        return
    for name, x in value:
        digest = None if x is None else hashlib.sha256(repr(x).encode("utf-8", "surrogatepass")).hexdigest()[:32]
        yield "property", name, TYPES[type(x)], digest


def property_profile(rows: DataFrame, text_col: str) -> DataFrame:
    """One row per property found at the top level of the JSON objects in ``text_col``, and one for
    each kind of text that is no object: ``missing``, ``broken`` and ``other``.

    Returns ``kind, property, events, fill_rate, types, distinct_values``. Numbers are equal by
    value, arrays and objects whatever their white space and order of names. Equal findings are
    counted within each batch before anything is shuffled, so a very common property or value
    doesn't gather in one task.
    """
    ship_package(rows.sparkSession)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = Counter(x for text in batch["text"] for x in findings(text))
            yield pd.DataFrame([(*x, n) for x, n in found.items()], columns=["kind", "property", "type", "value", "events"])

    total = rows.count()
    each = rows.select(F.col(text_col).alias("text")).mapInPandas(count, "kind string, property string, type string, value string, events long")
    values = each.groupBy("kind", "property", "type", "value").agg(F.sum("events").alias("events"))
    types = values.groupBy("kind", "property", "type").agg(F.sum("events").alias("events"), F.count("value").alias("values"))
    is_property = F.col("kind") == "property"
    return types.groupBy("kind", "property").agg(
        F.sum("events").alias("events"), F.array_sort(F.collect_list("type")).alias("types"), F.sum("values").alias("distinct_values")
    ).select("kind", "property", "events", (F.col("events") / total).alias("fill_rate"),
             F.when(is_property, F.col("types")).alias("types"), F.when(is_property, F.col("distinct_values")).alias("distinct_values"))
