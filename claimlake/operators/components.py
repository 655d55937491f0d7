"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.operators.joins import shuffled
from claimlake.session import new_run_dir, write_and_free


def _stored(links: DataFrame, folder: str) -> tuple[DataFrame, tuple]:
    """The links written out, which also cuts their lineage, and a fingerprint of the whole set."""
    stored = write_and_free(links, folder)
    mark = stored.agg(F.count(F.lit(1)), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
    return stored, tuple(mark)


def connected_components(links: DataFrame, label: str = "components") -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` has two columns, the ends of each link, of one orderable type;
    rows with a NULL end and links of a node to itself are ignored. Returns
    ``(node, component)`` with one row per node that is not itself the
    smallest of its component.

    Alternates two steps until nothing changes: first every node hands its
    smallest neighbour to its larger neighbours, then to its smaller ones. The
    number of rounds grows with the logarithm of the longest chain, and no
    round gathers a node's neighbours in one place.
    """
    a, b = links.columns
    run = new_run_dir(links.sparkSession, label)
    links = links.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("hi") != F.col("lo"))).distinct()
    current, mark = _stored(links, f"{run}/0")
    step = 0
    while mark[0]:
        step += 1
        both = current.union(current.select("lo", "hi")).toDF("node", "next")
        least = both.groupBy("node").agg(F.least(F.min("next"), F.col("node")).alias("least"))
        spread = both.where("next > node").join(shuffled(least), "node").select(
            F.col("next").alias("hi"), F.col("least").alias("lo")).distinct()
        floor = spread.groupBy("hi").agg(F.min("lo").alias("floor"))
        pulled = spread.join(shuffled(floor), "hi").where("lo > floor").select(
            F.col("lo").alias("hi"), F.col("floor").alias("lo"))
        following, new_mark = _stored(pulled.union(floor).distinct(), f"{run}/{step}")
        if new_mark == mark:
            break
        current, mark = following, new_mark
    return current.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
