"""Packing of tokenized documents into training sequences of a fixed length."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from claimlake.llm.bpe_transducer import PIECES, _byte_letters
from claimlake.session import new_run_dir

#: Tokens that are packed together at the lowest level; bounds the memory of a task.
BLOCK = 1 << 22
#: White-space characters in a row from which a text takes the slower encoder.
LONG_BLANK = 1 << 19
#: Sequence ids from here on are those packed from underfull ones.
REPACKED = 1 << 62
#: A sequence filled to this share isn't offered to others again.
NEARLY_FULL = 0.99


@lru_cache(maxsize=2)
def encoding(path: str) -> tiktoken.Encoding:
    """A byte-level BPE vocabulary file, with the ids that the file gives."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    added = {t["content"]: t["id"] for t in spec["added_tokens"]}
    letters = _byte_letters()
    ranks = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in added}
    return tiktoken.Encoding(path, pat_str=PIECES.pattern, mergeable_ranks=ranks, special_tokens=added)


def best_fit(sizes: list[int], capacity: int) -> tuple[list[int], list[int], list[int]]:
    """Put items, largest first, each into the fullest bin that has room for it.

    Returns the bin and the place in it for each item, and how full each bin is.
    At most one bin ends up no more than half full.
    """
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set if some bin has room for exactly r more
    bins, places, filled = [0] * len(sizes), [0] * len(sizes), []
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        size = sizes[i]
        if fitting := rooms >> size:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen = capacity, len(filled)
            filled.append(0)
        bins[i], places[i] = chosen, filled[chosen]
        filled[chosen] += size
        if left := room - size:
            by_room[left].append(chosen)
            rooms |= 1 << left
    return bins, places, filled


def token_ids(text: str, fast: tiktoken.Encoding, tokenizer_path: str) -> np.ndarray:
    """The ids of a text. The fast encoder gives up on white space of about a million characters; such texts take the slower one."""
    if len(text) >= LONG_BLANK and re.search(rf"\s{{{LONG_BLANK}}}", text):
        return np.array(Tokenizer.from_file(tokenizer_path).encode(text, add_special_tokens=False).ids)
    return fast.encode_to_numpy(text, allowed_special="all")


def cut(length: int, capacity: int) -> list[tuple[int, int]]:
    """Start and length of each piece; all but the first are full."""
    first = length % capacity or min(length, capacity)
    return [(0, first), *((at, capacity) for at in range(first, length, capacity))]


def _packed_blocks(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int, id_type: str) -> DataFrame:
    columns = (f"id {id_type}, piece int, start bigint, length bigint, ids binary, sequence_id bigint, offset bigint, "
               "filled int, run int, open boolean")

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer, run, bins_before = encoding(tokenizer_path), TaskContext.get().partitionId(), 0
        rows: list[tuple] = []

        def packed() -> pd.DataFrame:
            nonlocal bins_before
            bins, places, filled = best_fit([r[3] for r in rows], capacity)
            out = pd.DataFrame(rows, columns=["id", "piece", "start", "length", "ids"])
            out["sequence_id"] = (run << 33) + bins_before + np.array(bins, np.int64)
            out["offset"], out["filled"], out["run"] = places, np.array(filled, np.int32)[bins], run
            out["open"] = out["filled"] < NEARLY_FULL * capacity
            bins_before += len(filled)
            return out

        held = 0
        for batch in batches:
            for key, text in zip(batch["id"], batch["text"]):
                ids = np.append(token_ids(text, tokenizer, tokenizer_path), end_id).astype("<u4")
                rows += [(key, k, at, n, ids[at: at + n].tobytes()) for k, (at, n) in enumerate(cut(len(ids), capacity))]
                held += len(ids)
                if held >= BLOCK:
                    yield packed()
                    rows, held = [], 0
        if rows:
            yield packed()

    return docs.mapInPandas(pack, columns)


def best_fit_counts(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """What ``best_fit`` does, for any number of items given as a count of each size.

    Returns rows of size, first item, number of items, first bin and place:
    items of a size, numbered from 0, go one each into bins that follow each other.
    """
    by_room: dict[int, list[tuple[int, int]]] = {}
    rows, bins = [], 0
    for size in sorted(counts, reverse=True):
        item, left = 0, counts[size]
        while left:
            room = min((r for r in by_room if r >= size), default=capacity)
            each = room // size
            if room in by_room:
                first, n = by_room[room].pop()
                if not by_room[room]:
                    del by_room[room]
            else:
                first, n = bins, -(-left // each)
                bins += n
            alike = min(n, left // each)
            for some, inside in ((alike, each), (min(n - alike, 1), left - alike * each)):
                if some and inside:
                    for k in range(inside):
                        rows.append((size, item, some, first, capacity - room + k * size))
                        item += some
                    if rest := room - inside * size:
                        by_room.setdefault(rest, []).append((first, some))
                    first, n, left = first + some, n - some, left - some * inside
            if n:
                by_room.setdefault(room, []).append((first, n))
    return rows


def pack_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Pack documents into as few sequences of at most ``capacity`` tokens as best fit finds.

    Returns one row per piece of a document: ``id``, ``piece`` (from 0),
    ``start`` (its document's tokens before it), ``length``, ``ids`` (binary,
    little-endian unsigned 32-bit), ``sequence_id`` and ``offset``. A document
    is its token ids and then ``end_id``, so an empty or NULL text is one token.
    Only documents over ``capacity`` are cut. Repeated rows and NULL ids are
    packed like any other row; other columns are not read.

    Each task packs its documents block by block. Sequences that it fills
    nearly are final; all others are packed by best fit again, together, as
    items of their size. That needs only how many there are of each size, at
    most ``capacity`` numbers, however large the table is.
    """
    folder = new_run_dir(docs.sparkSession, "packed")
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    id_type = docs.schema[id_col].dataType.simpleString()
    (_packed_blocks(texts, tokenizer_path, capacity, end_id, id_type)
     .write.partitionBy("open").option("compression", "zstd").parquet(f"{folder}/pieces"))
    pieces = docs.sparkSession.read.schema(
        f"id {id_type}, piece int, start bigint, length bigint, ids binary, sequence_id bigint, offset bigint, "
        "filled int, run int, open boolean").parquet(f"{folder}/pieces")
    underfull = pieces.where("open and offset = 0").select("run", "filled", "sequence_id")
    sizes = underfull.groupBy("run", "filled").agg(F.count(F.lit(1)).alias("n"))
    plan = docs.sparkSession.createDataFrame(best_fit_counts({r["filled"]: r["n"] for r in sizes.groupBy("filled").agg(
        F.sum("n").alias("n")).collect()}, capacity), "filled int, _item bigint, _n bigint, _bin bigint, _base bigint")
    before = sizes.select("run", "filled", (F.sum("n").over(Window.partitionBy("filled").orderBy("run")) - F.col("n")).alias("_before"))
    numbered = underfull.withColumn("_at", F.row_number().over(Window.partitionBy("run", "filled").orderBy("sequence_id")) - 1).join(
        before, ["run", "filled"]).withColumn("_at", F.col("_at") + F.col("_before"))
    moved = numbered.join(F.broadcast(plan), "filled").where("_at >= _item and _at < _item + _n").select(
        "sequence_id", (F.col("_at") - F.col("_item") + F.col("_bin") + REPACKED).alias("_to"), "_base")
    columns = ["id", "piece", "start", "length", "ids", "sequence_id", "offset"]
    reopened = pieces.where("open").join(moved, "sequence_id").withColumns({
        "sequence_id": F.col("_to"), "offset": F.col("offset") + F.col("_base")})
    return pieces.where("not open").select(columns).union(reopened.select(columns))
