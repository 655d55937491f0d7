"""Mixing a corpus to target shares of several attributes at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlake.llm.common import stored

#: Topics told by marks in the text, the first that fits.
TOPIC_MARKS = {
    "legal": r"(?i)\b(licen[sc]ed? under|copyright|all rights reserved|warranty)\b",
    "table": r" \| .* \| ",
    "contact": r"[A-Za-z0-9]@[A-Za-z0-9]|\+[0-9]{1,3} ?[(0-9]",
}


def topic(text: Column) -> Column:
    """A coarse topic of a text; "general" if no mark is found."""
    out = F.lit("general")
    for name, mark in reversed(TOPIC_MARKS.items()):
        out = F.when(text.rlike(mark), F.lit(name)).otherwise(out)
    return F.coalesce(out, F.lit("general"))


def _targets(cells: DataFrame, name: str, given: dict[str, float] | None, tempering: float) -> DataFrame:
    """The share of each value: as given, or its own share raised to a power below one and scaled to 1."""
    if given is not None:
        total = sum(given.values())
        return cells.sparkSession.createDataFrame([(k, v / total) for k, v in given.items()], f"{name} string, _share double")
    sizes = cells.groupBy(name).agg(F.pow(F.sum("_tokens"), F.lit(tempering)).alias("_power"))
    return sizes.join(F.broadcast(sizes.agg(F.sum("_power").alias("_all")))).select(name, (F.col("_power") / F.col("_all")).alias("_share"))


def rake(cells: DataFrame, names: list[str], targets: dict[str, dict[str, float] | None], budget: float,
         tempering: float, tolerance: float) -> DataFrame:
    """Fit cell weights to every attribute's target shares in turn until they settle.

    ``cells`` has one row per combination of attribute values, with its tokens.
    Adds ``_weight``, the tokens to take from the cell, never more than it has.
    """
    wanted = cells.agg(F.sum("_tokens")).first()[0] or 0.0
    fitted = cells.withColumn("_weight", F.col("_tokens") * budget)
    for name in names:
        fitted = fitted.join(_targets(cells, name, targets.get(name), tempering).withColumnRenamed("_share", f"_share{name}"), name, "left")
    fitted, change = stored(fitted, "mix-targets"), None
    while change is None or change > tolerance:
        step = fitted.withColumn("_before", F.col("_weight"))
        for name in names:
            now = F.sum("_weight").over(Window.partitionBy(name))
            step = step.withColumn("_now", now).withColumn("_weight", F.least("_tokens", F.when(
                F.col("_now") > 0, F.col("_weight") * (F.coalesce(f"_share{name}", F.lit(0.0)) * budget * wanted / F.col("_now"))).otherwise(0.0)))
        step = stored(step.drop("_now"), "mix-weights")
        change = step.agg(F.max(F.abs(F.col("_weight") - F.col("_before")) / F.greatest("_tokens", F.lit(1.0)))).first()[0] or 0.0
        fitted = step.drop("_before")
    return fitted.select(*cells.columns, "_weight")


def mixed(docs: DataFrame, attributes: dict[str, Column], id_col: str = "doc_id", text_col: str = "text",
          carry: list[str] | None = None, targets: dict[str, dict[str, float] | None] | None = None, budget: float = 0.5,
          tempering: float = 0.7, tolerance: float = 1e-3, tokens: Column | None = None, seed: int = 42) -> DataFrame:
    """Sample documents so that their tokens meet target shares of each attribute.

    Returns the columns named in ``carry`` (default: all) and ``mix``, a struct
    of the attributes, ``tokens``, ``probability`` and ``kept``; an input column
    of that name is replaced. ``targets`` gives shares by attribute and value;
    an attribute without any has its own shares tempered, so that small groups
    gain. About ``budget`` of all tokens are kept, less where a target asks for
    more than there is. A value without a target share is dropped.

    A NULL attribute counts as the empty string. ``tokens`` gives each document's
    tokens where they have been counted; without it they are estimated as a
    quarter of the text's bytes. None or fewer count as one. Whether a document
    stays depends on its id, text and ``seed`` alone, so repeated rows share
    their fate and a second run keeps the same rows.

    Documents are summed by combination of attributes before anything is
    shuffled; the fit runs on those sums.
    """
    carry = [c for c in (docs.columns if carry is None else carry) if c != "mix"]
    names = [f"_mix_{n}" for n in attributes]
    tokens = F.ceil(F.octet_length(text_col) / 4) if tokens is None else tokens
    size = F.greatest(F.coalesce(tokens, F.lit(1)), F.lit(1)).cast("double")
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)), F.lit(1 << 53)) / float(1 << 53)
    rows = docs.select(F.struct(*carry).alias("doc"), size.alias("_size"), draw.alias("_draw"), *[
        F.coalesce(c.cast("string"), F.lit("")).alias(n) for n, c in zip(names, attributes.values())])
    cells = stored(rows.groupBy(*names).agg(F.sum("_size").alias("_tokens")), "mix-cells")
    asked = {f"_mix_{n}": t for n, t in (targets or {}).items()}
    fitted = rake(cells, names, asked, budget, tempering, tolerance)
    chance = fitted.select(*names, (F.col("_weight") / F.col("_tokens")).alias("_chance"))
    return rows.join(chance, names).select("doc.*", F.struct(
        *[F.col(n).alias(a) for n, a in zip(names, attributes)], F.col("_size").cast("bigint").alias("tokens"),
        F.col("_chance").alias("probability"), (F.col("_draw") < F.col("_chance")).alias("kept")).alias("mix"))
