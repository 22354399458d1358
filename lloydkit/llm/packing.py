"""Packs tokenised examples into training sequences."""

from __future__ import annotations

import base64
import functools
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lloydkit.session import ship_package

#: How the vocabulary's words are split before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The text that the vocabulary reserves, and its id.
RESERVED = {"<|endoftext|>": 50256}
#: Id that ends every example.
END = 1
#: Examples from which the next one of a sequence is chosen.
POOL = 512

#: Tokens of closed sequences that a task holds before it hands them on.
HELD = 1 << 20

PIECES = ("id string, start long, length long, token_ids array<int>, doc_tokens long, sequence_id long, offset long, "
          "loss_tokens long")


whole_encoder = functools.cache(tokenizers.Tokenizer.from_file)


@functools.cache
def encoder(path: str | None = None) -> Callable[[str], np.ndarray]:
    """Encodes text with the byte-level vocabulary at ``path``, a file of ranks.

    By default the file is ``byte_bpe_50k.tiktoken`` in the folder that ``TOKENIZER_DIR`` names
    on each machine. The ids are those of the same vocabulary's ``tokenizers`` file, in a fifth of
    the time. That file, of the same name with the ending ``json``, encodes texts that the faster
    reader refuses, as with a million spaces in a row.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=RESERVED)

    def encode(text: str) -> np.ndarray:
        try:
            ids = encoding.encode(text, allowed_special="all")
        except ValueError:
            ids = whole_encoder(os.path.splitext(path)[0] + ".json").encode(text, add_special_tokens=False).ids
        return np.array(ids, dtype=np.int32)

    return encode


class Packer:
    """Fills sequences from a pool of examples under limits on tokens, segments and loss tokens.

    An example is ``(id, ids, start, prompt, whole)``: the ids still to be placed, how many came
    before them, how many of these come before the loss-bearing part, and the document's length.
    """

    def __init__(self, limits: tuple[int, int, int], first: int) -> None:
        self.limits = np.array(limits, dtype=np.int64)
        self.pool: list[tuple] = []
        self.sizes = np.empty((0, 3), dtype=np.int64)
        self.fresh: list[tuple] = []
        self.sequence = first
        self.rows: list[tuple] = []
        self.held = 0

    def add(self, doc, ids: np.ndarray, prompt: int) -> None:
        whole, start, most = len(ids), 0, int(self.limits[0])
        while len(ids) - start >= most and max(0, start + most - max(start, prompt)) <= self.limits[2]:
            self.write([(doc, ids[start:start + most], start, prompt, whole)])
            start += most
        if start < whole:
            self.fresh.append((doc, ids[start:], start, prompt, whole))

    @staticmethod
    def size(item: tuple) -> tuple[int, int, int]:
        _, ids, start, prompt, _ = item
        return len(ids), 1, len(ids) - min(len(ids), max(0, prompt - start))

    def write(self, parts: list[tuple]) -> None:
        """One sequence; if it is short, sequences of 1024, 512, ... tokens, which need no padding."""
        total, most = sum(len(p[1]) for p in parts), int(self.limits[0])
        while total:
            room = min(most, 1 << (total.bit_length() - 1)) if total != most else most
            total, offset = total - room, 0
            while room:
                doc, ids, start, prompt, whole = item = parts.pop(0)
                if len(ids) > room:
                    parts.insert(0, (doc, ids[room:], start + room, prompt, whole))
                    item = (doc, ids[:room], start, prompt, whole)
                n = len(item[1])
                self.rows.append((doc, start, n, item[1], whole, self.sequence, offset, self.size(item)[2]))
                offset, room, self.held = offset + n, room - n, self.held + n
            self.sequence += 1

    def fill(self, until: int) -> None:
        """Closes sequences while more than ``until`` examples wait."""
        if self.fresh:
            self.pool += self.fresh
            self.sizes = np.concatenate([self.sizes, [self.size(x) for x in self.fresh]])
            self.fresh = []
        while len(self.pool) > until:
            left, parts = self.limits.copy(), []
            while self.pool and left.min() > 0:
                score = (self.sizes / self.limits) @ (left / self.limits)
                fits = (self.sizes <= left).all(axis=1)
                best = int(np.argmax(np.where(fits, score, -1.0))) if fits.any() else int(np.argmax(score))
                item = self.pool[best]
                if fits[best]:
                    last = self.pool.pop()
                    if best < len(self.pool):
                        self.pool[best] = last
                        self.sizes[best] = self.sizes[-1]
                    self.sizes = self.sizes[:-1]
                else:
                    doc, ids, start, prompt, whole = item
                    n = int(min(left[0], max(0, prompt - start) + left[2]))
                    self.pool[best] = (doc, ids[n:], start + n, prompt, whole)
                    self.sizes[best] = self.size(self.pool[best])
                    item = (doc, ids[:n], start, prompt, whole)
                parts.append(item)
                left -= self.size(item)
            self.write(parts)

    def taken(self) -> pa.RecordBatch:
        """The pieces written since the last call."""
        rows, self.rows, self.held = self.rows, [], 0
        names = [c.split()[0] for c in PIECES.split(", ")]
        columns = dict(zip(names, zip(*rows))) if rows else dict.fromkeys(names, ())
        lists = columns["token_ids"]
        ends = np.cumsum([0, *map(len, lists)], dtype=np.int32)
        tokens = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, dtype=np.int32), *lists])))
        kinds = {"id": pa.string()}
        arrays = [tokens if name == "token_ids" else pa.array(columns[name], kinds.get(name, pa.int64())) for name in names]
        return pa.RecordBatch.from_arrays(arrays, names=names)


def pack_examples(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", prompt_col: str | None = None,
                  max_tokens: int = 2048, max_segments: int = 256, max_loss_tokens: int | None = None,
                  tokenizer: str | None = None) -> DataFrame:
    """Packs every row's text into sequences of at most ``max_tokens`` tokens.

    Vector bin packing: of the examples that fit the room left under all three limits, the next
    is the one with the largest dot product of its sizes and that room. If none fits, the best is
    cut to fill it. ``prompt_col`` names text that comes first and bears no loss.

    Returns one row per piece: ``id, start`` (the document's tokens before it), ``length,
    token_ids, doc_tokens, sequence_id, offset`` (in the sequence) and ``loss_tokens``. A sequence
    is the ``token_ids`` of its pieces in the order of ``offset``. Each input partition is packed by itself, without a
    shuffle and with a bounded pool; what is left at its end, or a sequence that is full of
    segments, is divided into powers of two, so that no sequence is padded.

    Null texts are empty ones: one end token. Repeated rows are packed again each time; rows
    without an id keep a null id. An empty table gives no rows.
    """
    ship_package(docs.sparkSession)
    limits = (max_tokens, max_segments, max_loss_tokens or max_tokens)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, encode = Packer(limits, TaskContext.get().partitionId() << 40), encoder(tokenizer)
        for batch in batches:
            for doc, prompt, text in zip(*(batch[name].to_pylist() for name in ("id", "prompt", "text"))):
                before = encode(prompt) if prompt else np.empty(0, dtype=np.int32)
                packer.add(doc, np.concatenate([before, encode(text), [END]]).astype(np.int32), len(before))
                if len(packer.fresh) >= POOL:
                    packer.fill(until=POOL)
                if len(packer.rows) >= 10_000 or packer.held >= HELD:
                    yield packer.taken()
        packer.fill(until=0)
        yield packer.taken()

    prompt = F.coalesce(F.col(prompt_col), F.lit("")) if prompt_col else F.lit("")
    rows = docs.select(F.col(id_col).cast("string").alias("id"), prompt.alias("prompt"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return rows.mapInArrow(pack, PIECES).withColumn("id", F.col("id").cast(docs.schema[id_col].dataType))
