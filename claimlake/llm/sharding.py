"""Sharding along a Hilbert curve, so that rows close in several attributes share files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlake.llm.common import stored


def _as_number(df: DataFrame, name: str) -> Column:
    """A number in the order of the column; text is ordered by its first seven bytes."""
    if dict(df.dtypes)[name] != "string":
        return F.col(name).cast("double")
    head = F.substring(F.col(name).cast("binary"), 1, 7)
    return F.conv(F.rpad(F.hex(head), 14, "0"), 16, 10).cast("double")


def _cuts_below(name: str, cuts: list[float] | None) -> Column:
    """How many of the cuts lie below the value: the number of its range."""
    return F.size(F.filter(F.array(*[F.lit(c) for c in cuts]), lambda cut: cut < F.col(name))) if cuts else F.lit(0)


def hilbert_index(coordinates: list[Column], bits: int) -> Column:
    """Position along the Hilbert curve of a cell given by integer coordinates below 2**bits.

    Works through the coordinate bits from the highest: where a bit is set, the
    lower bits of the first coordinate are inverted; where it isn't, they change
    places with those of the coordinate at hand. The Gray code of what remains,
    read bit by bit across the dimensions, is the position.
    """
    n = len(coordinates)
    at = lambda a, i: F.get(a, i)
    steps = F.array(*[F.struct(F.lit(1 << b).alias("bit"), F.lit(d).alias("dim"))
                      for b in range(bits - 1, 0, -1) for d in range(n)])

    def turn(point: Column, step: Column) -> Column:
        bit, dim = step["bit"], step["dim"]
        low = bit - 1
        swap = (at(point, F.lit(0)).bitwiseXOR(at(point, dim))).bitwiseAND(low)
        set_here = at(point, dim).bitwiseAND(bit) != 0
        return F.transform(point, lambda x, i: F.when(set_here, F.when(i == 0, x.bitwiseXOR(low)).otherwise(x))
                           .otherwise(F.when((i == 0) | (i == dim), x.bitwiseXOR(swap)).otherwise(x)))

    turned = F.aggregate(steps, F.array(*[c.cast("int") for c in coordinates]), turn)
    # Gray code: each coordinate takes in the one before it, then all of them the parity of the last one's higher bits.
    gray = F.aggregate(F.sequence(F.lit(1), F.lit(n - 1)), turned, lambda p, i: F.transform(
        p, lambda x, j: F.when(j == i, x.bitwiseXOR(at(p, i - 1))).otherwise(x))) if n > 1 else turned
    parity = lambda p: F.aggregate(F.array(*[F.lit(1 << b) for b in range(bits - 1, 0, -1)]), F.lit(0), lambda t, b: F.when(
        at(p, F.lit(n - 1)).bitwiseAND(b) != 0, t.bitwiseXOR(b - 1)).otherwise(t)) if bits > 1 else F.lit(0)
    flipped = F.get(F.transform(F.array(gray), lambda p: F.transform(
        F.array(parity(p)), lambda t: F.transform(p, lambda x: x.bitwiseXOR(t)))[0]), F.lit(0))
    order = F.array(*[F.struct(F.lit(1 << b).alias("bit"), F.lit(d).alias("dim"))
                      for b in range(bits - 1, -1, -1) for d in range(n)])
    return F.get(F.transform(F.array(flipped), lambda p: F.aggregate(order, F.lit(0).cast("bigint"), lambda total, s: (
        total * 2 + F.when(at(p, s["dim"]).bitwiseAND(s["bit"]) != 0, 1).otherwise(0)).cast("bigint"))), F.lit(0))


def hilbert_shards(df: DataFrame, dimensions: list[str], ties: list[str], shards: int = 16, bits: int = 4,
                   accuracy: int = 1000) -> DataFrame:
    """Deal rows into ``shards`` runs along a Hilbert curve over ``dimensions``.

    Returns the input with ``shard`` and ``slot``, the row's place in its shard
    from 0. Shard sizes differ by one row at most. Each dimension is cut into
    ``2**bits`` ranges of about equally many rows; a NULL lies in the lowest.
    Rows of one cell follow in the order of the dimensions and then ``ties``,
    so equal rows stay together and any number of them can share a cell. Rows
    equal in all of these take any order. Input columns named ``shard`` or
    ``slot`` are replaced. An empty table gives an empty result.

    The ranges come from mergeable sketches. One range-partitioned sort orders
    the rows; each partition numbers its own, and only the partitions' row
    counts are added up, so no task sees more than its share.
    """
    df = df.drop("shard", "slot")
    cells = 1 << bits
    names = [f"_c{i}" for i in range(len(dimensions))]
    df = df.withColumns({n: _as_number(df, d) for n, d in zip(names, dimensions)})
    at = [i / cells for i in range(1, cells)]
    cuts = df.agg(*[F.percentile_approx(n, at, accuracy).alias(n) for n in names]).first()
    coordinates = [_cuts_below(n, cuts[n]) for n in names]
    order = ["_curve", *dimensions, *ties]
    placed = (df.withColumn("_curve", hilbert_index(coordinates, bits)).drop(*names)
              .repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("_at", F.monotonically_increasing_id()).drop("_curve"))
    placed = stored(placed, "hilbert-order").withColumns({
        "_part": F.shiftright("_at", 33), "_at": F.col("_at").bitwiseAND((1 << 33) - 1)})
    counts = sorted((r["_part"], r["count"]) for r in placed.groupBy("_part").count().collect())
    starts, total = [], 0
    for part, count in counts:
        starts.append((part, total))
        total += count
    small, larger = divmod(total, shards)
    first = placed.sparkSession.createDataFrame(starts, "_part bigint, _start bigint")
    rank, edge = F.col("_start") + F.col("_at"), larger * (small + 1)
    shard = F.when(rank < edge, F.floor(rank / (small + 1))).otherwise(
        larger + F.floor((rank - edge) / max(small, 1))).cast("int")
    begin = F.col("shard") * small + F.least(F.col("shard"), F.lit(larger))
    return (placed.join(F.broadcast(first), "_part").withColumn("_rank", rank).withColumn("shard", shard)
            .withColumn("slot", F.col("_rank") - begin).drop("_part", "_at", "_start", "_rank"))


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write each shard as one folder of files, rows in slot order."""
    (sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(folder))
