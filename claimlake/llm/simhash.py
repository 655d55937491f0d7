"""Near-duplicate texts by SimHash, joined with the general pigeonhole principle."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.llm.common import stored
from claimlake.operators.components import connected_components

BITS = 64
#: Shingles whose bits are counted at a time, so that a very long text needs little memory.
SLICE = 1 << 16
#: Fingerprints in a bucket from which it is divided once more.
LARGE_BUCKET = 4096
#: Pairs that are compared in the time that it takes to shuffle one row.
PAIRS_PER_ROW = 100


def fingerprint(text: str | None, shingle: int = 4, seed: int = 42) -> int:
    """The 64-bit SimHash of a text's word shingles, as a signed integer.

    A-Z are lower-cased and words are runs of anything but ASCII white space. A
    text with fewer words than a shingle is one shingle; without words the
    fingerprint is 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words]) - 1
    n = max(1, len(words) - shingle + 1)
    starts = [0, *(ends[: n - 1] + 1).tolist()]
    stops = ends[min(shingle, len(words)) - 1:].tolist()
    total = np.zeros(BITS, np.int64)
    for at in range(0, n, SLICE):
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], seed) for a, b in zip(
            starts[at: at + SLICE], stops[at: at + SLICE])], "<u8")
        total += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * total > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle: int) -> DataFrame:
    """``(id, fingerprint)`` for every row."""
    @F.pandas_udf("bigint")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return docs.select(F.col(id_col).alias("id"), of(F.col(text_col)).alias("fingerprint"))


def _unpacked(values: np.ndarray) -> np.ndarray:
    return np.unpackbits(values.astype("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def bit_agreement(prints: DataFrame) -> np.ndarray:
    """How many fingerprints have both bits of each pair set; the diagonal counts single bits."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((BITS, BITS), np.int64)
        for batch in batches:
            bits = _unpacked(batch["fingerprint"].to_numpy()).astype(np.float32)
            total += (bits.T @ bits).astype(np.int64)
        yield pd.DataFrame({"cell": np.arange(BITS * BITS), "n": total.ravel()})

    out = np.zeros(BITS * BITS)
    for cell, n in prints.select("fingerprint").mapInPandas(count, "cell int, n bigint").groupBy("cell").sum("n").collect():
        out[cell] = n
    return out.reshape(BITS, BITS)


def correlated_groups(both: np.ndarray, n: int, parts: int) -> list[list[int]]:
    """Deal the bits into groups of near-equal size, correlated bits together."""
    p = np.diag(both) / max(n, 1)
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-9))
    link = np.abs(both / max(n, 1) - np.outer(p, p)) / np.outer(spread, spread)
    left, groups = set(range(BITS)), []
    for k in range(parts):
        size = len(left) // (parts - k)
        group = [min(left, key=lambda b: (-link[b, list(left)].sum(), b))]
        left.discard(group[0])
        while len(group) < size:
            group.append(max(left, key=lambda b: (link[b, group].sum(), -b)))
            left.discard(group[-1])
        groups.append(sorted(group))
    return groups


def _estimates(p: np.ndarray, n: int, group: list[int], most: int) -> list[tuple[float, float]]:
    """For 0, 1.. differing bits within a group: signature rows, and pairs that they would bring together."""
    apart = np.array([1.0])
    for b in group:
        d = 2 * p[b] * (1 - p[b])
        apart = np.convolve(apart, [1 - d, d])
    ball = np.cumsum([float(np.prod([(len(group) - i) / (i + 1) for i in range(k)])) for k in range(most + 1)])
    return [(n * ball[k], n * n / 2 * apart[: k + 1].sum() * ball[k]) for k in range(most + 1)]


def allocate(both: np.ndarray, n: int, distance: int) -> list[tuple[list[int], int]]:
    """Bit groups, and the number of differing bits up to which each is searched.

    If two fingerprints differ in at most ``distance`` bits, then for shares
    that add up to ``distance`` + 1 some group differs in fewer bits than its
    share. Dynamic programming finds the shares with the least expected work,
    for each number of groups; a group with share 0 is not searched.
    """
    p, best = np.diag(both) / max(n, 1), None
    for parts in range(2, min(distance + 1, BITS) + 1) if distance else [1]:
        groups = correlated_groups(both, n, parts)
        plans = {0: (0.0, ())}
        for group in groups:
            cost = [0.0, *(PAIRS_PER_ROW * rows + pairs for rows, pairs in _estimates(p, n, group, min(distance, 3)))]
            plans = {total: min((plans[total - share][0] + cost[share], (*plans[total - share][1], share))
                                for share in range(min(total, len(cost) - 1) + 1) if total - share in plans)
                     for total in range(distance + 2) if any(total - s in plans for s in range(min(total, len(cost) - 1) + 1))}
        if distance + 1 in plans and (best is None or plans[distance + 1][0] < best[0]):
            best = (plans[distance + 1][0], [(g, s - 1) for g, s in zip(groups, plans[distance + 1][1]) if s])
    return best[1]


def _mask(bits: list[int]) -> np.uint64:
    return np.uint64(sum(1 << b for b in bits))


def _flips(group: list[int], most: int) -> list[np.uint64]:
    """Every way to change up to ``most`` bits of a group."""
    found = level = {0}
    for _ in range(most):
        level = {x | 1 << b for x in level for b in group if not x >> b & 1}
        found = found | level
    return [np.uint64(x) for x in sorted(found)]


def _mixed(values: np.ndarray, salt: int) -> np.ndarray:
    """Spread keys over 64 bits; one to one for a given salt."""
    x = values ^ np.uint64((salt + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def signatures(prints: DataFrame, plan: list[tuple[list[int], int]]) -> DataFrame:
    """``(key, fingerprint)``: near fingerprints meet under at least one key."""
    probes = [(i, _mask(group), _flips(group, most)) for i, (group, most) in enumerate(plan)]

    def make(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = batch["fingerprint"].to_numpy()
            for i, mask, flips in probes:
                part = own.view(np.uint64) & mask
                for flip in flips:
                    yield pd.DataFrame({"key": _mixed(part ^ flip, i).view(np.int64), "fingerprint": own})

    return prints.select("fingerprint").mapInPandas(make, "key bigint, fingerprint bigint")


def divide_large(keyed: DataFrame, distance: int, limit: int = LARGE_BUCKET) -> DataFrame:
    """Deal each bucket over ``limit`` rows out again, by ``distance`` + 1 groups of bits of which a near pair shares one."""
    large = keyed.groupBy("key").count().where(F.col("count") > limit).select("key", F.lit(True).alias("large"))
    masks = [_mask(list(range(i, BITS, distance + 1))) for i in range(distance + 1)]

    def make(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            again = batch["large"].to_numpy(bool)
            yield batch.loc[~again, ["key", "fingerprint"]]
            own, key = batch["fingerprint"].to_numpy()[again], batch["key"].to_numpy()[again]
            for i, mask in enumerate(masks if len(own) else []):
                sub = _mixed(_mixed(own.view(np.uint64) & mask, i + 64) ^ key.view(np.uint64), i)
                yield pd.DataFrame({"key": sub.view(np.int64), "fingerprint": own})

    return keyed.join(large, "key", "left").withColumn("large", F.coalesce("large", F.lit(False))).mapInPandas(make, "key bigint, fingerprint bigint")


def spanning_links(values: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links from each value to the smallest that the pairs (a, b) of positions connect it with."""
    lead = np.arange(len(values))
    while len(a):
        low, high = np.minimum(lead[a], lead[b]), np.maximum(lead[a], lead[b])
        apart = low != high
        a, b = a[apart], b[apart]
        np.minimum.at(lead, high[apart], low[apart])
        while (lead[lead] != lead).any():
            lead = lead[lead]
    moved = np.flatnonzero(lead != np.arange(len(values)))
    return values[moved], values[lead[moved]]


def _near_in_buckets(key: np.ndarray, own: np.ndarray, distance: int) -> pd.DataFrame:
    """Compare all fingerprints under one key, rows sorted by key, and return links that connect what is near."""
    values, place = np.unique(own, return_inverse=True)
    bits, at, step = own.view(np.uint64), np.arange(len(own) - 1), 1
    found: list[tuple[np.ndarray, np.ndarray]] = []
    while len(at):
        at = at[at + step < len(own)]
        at = at[key[at] == key[at + step]]
        near = at[np.bitwise_count(bits[at] ^ bits[at + step]) <= distance]
        if len(near):
            found.append((place[near], place[near + step]))
        step += 1
        if sum(len(x) for x, _ in found[-64:]) > 1 << 22:  # keep what connects them, not all pairs
            found = [tuple(np.searchsorted(values, x) for x in spanning_links(values, *map(np.concatenate, zip(*found))))]
    a, b = spanning_links(values, *map(np.concatenate, zip(*found))) if found else (own[:0], own[:0])
    return pd.DataFrame({"a": a, "b": b})


def near_links(keyed: DataFrame, distance: int) -> DataFrame:
    """Links that connect all fingerprints within ``distance`` bits of each other under a shared key."""
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, own = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            key = np.concatenate([key, batch["key"].to_numpy()])
            own = np.concatenate([own, batch["fingerprint"].to_numpy()])
            cut = np.searchsorted(key, key[-1]) if len(key) else 0  # the last bucket may go on
            if cut:
                yield _near_in_buckets(key[:cut], own[:cut], distance)
                key, own = key[cut:], own[cut:]
        if len(key):
            yield _near_in_buckets(key, own, distance)

    return keyed.repartition("key").sortWithinPartitions("key", "fingerprint").mapInPandas(compare, "a bigint, b bigint")


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4,
                   distance: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``distance`` bits.

    Returns one row per document: ``id``, ``fingerprint`` (bigint) and
    ``component_id``, the smallest id of the group. NULL and empty texts have
    the fingerprint 0 and form a group like any other; rows without an id get
    the component of their fingerprint, NULL if no member has an id. Repeated
    rows stay. Other columns are not read.

    Equal fingerprints are one node however many documents share them. The
    others meet under signatures of correlated bit groups, whose thresholds are
    allotted by expected work, and are verified by the full bit distance; a
    task hands on only as many links as connect what it found.
    """
    prints = stored(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    nodes = stored(prints.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "fingerprint-nodes")
    plan = allocate(bit_agreement(nodes), nodes.count(), distance)
    keyed = divide_large(signatures(nodes, plan), distance)
    found = connected_components(near_links(keyed, distance), "near-links").select(
        F.col("node").alias("fingerprint"), "component")
    member = nodes.join(found, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    first = member.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = member.join(first, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("id", "fingerprint", "component_id")


def without_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings) -> DataFrame:
    """The documents with one of each group of near copies; of rows equal in id and text, one stays."""
    keyed = docs.select(F.struct(*docs.columns).alias("doc"), F.xxhash64(id_col, text_col).alias("row"), F.col(text_col).alias("text"))
    groups = simhash_groups(keyed, "row", "text", **settings)
    first = groups.where("id = component_id").select(F.col("id").alias("row")).distinct()
    return keyed.join(first, "row", "left_semi").dropDuplicates(["row"]).select("doc.*")
