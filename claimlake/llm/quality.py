"""Quality rules whose cutoffs follow from each language's and source's own distribution."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlake.llm.common import SPACE, stored

SYMBOLS = r"[#*$%&|<>]"
#: What the adaptive rules look at: the sides on which a document stands out, the quantile from which it does (for the lower
#: side, its complement), how many times its distance from the median may be added to it, and the least such distance.
RULES = {"symbols_per_word": ("high", 0.75, 8, 0.02), "word_length": ("both", 0.75, 12, 0.05),
         "repeated_share": ("high", 0.99, 3, 0.01), "repeated_lines_share": ("high", 0.99, 3, 0.05)}


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _repeated_window_words(words: Column, width: int = 3) -> Column:
    """Words that lie in windows of ``width`` words which the text has at least twice."""
    windows = _let(words, lambda w: F.sort_array(F.transform(
        F.sequence(F.lit(0), F.size(w) - width),
        lambda i: F.struct(F.xxhash64(*[F.get(w, i + k) for k in range(width)]).alias("hash"), i.alias("at")))))
    same = lambda s, i, j: F.get(s, i)["hash"] == F.get(s, j)["hash"]  # NULL beyond either end
    repeated = _let(windows, lambda s: F.sort_array(F.transform(F.filter(
        F.sequence(F.lit(0), F.size(s) - 1), lambda i: same(s, i, i - 1) | same(s, i, i + 1)),
        lambda i: F.get(s, i)["at"])))
    covered = F.aggregate(repeated, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), lambda a, at: F.struct(
        (a["n"] + at + width - F.greatest(at, a["end"])).alias("n"), (at + width).alias("end")), lambda a: a["n"])
    return F.when(F.size(words) > width, covered).otherwise(0)


def measures(docs: DataFrame, text_col: str, carry: dict[str, Column]) -> DataFrame:
    """The carried values and ``measured``, a struct of counts over the words and lines of the text."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(SPACE.replace("[", "[^", 1)))
    with_words = docs.select(*[c.alias(n) for n, c in carry.items()], text.alias("_text"), F.array_remove(F.split(text, f"{SPACE}+"), "").alias("_words"),
                             lines.alias("_lines"))
    long = lambda c: c.cast("bigint")
    return with_words.select(*carry, F.struct(
        long(F.size("_words")).alias("n_words"), long(F.length(F.array_join("_words", ""))).alias("word_chars"),
        long(F.regexp_count("_text", F.lit(SYMBOLS))).alias("n_symbols"),
        long(F.size("_lines") - F.size(F.array_distinct("_lines"))).alias("n_dup_lines"), long(F.size("_lines")).alias("n_lines"),
        long(_repeated_window_words(F.col("_words"))).alias("n_repeat_words")).alias("measured"))


def _ratios(measured: Column) -> dict[str, Column]:
    words = F.greatest(measured["n_words"], F.lit(1))
    return {"symbols_per_word": measured["n_symbols"] / words, "word_length": measured["word_chars"] / words,
            "repeated_share": measured["n_repeat_words"] / words,
            "repeated_lines_share": measured["n_dup_lines"] / F.greatest(measured["n_lines"], F.lit(1))}


def cutoffs(rated: DataFrame, lang_col: str, source_col: str, prior_rows: int) -> DataFrame:
    """Bounds for each language and source, from quantile sketches that merge.

    A source's own bounds are averaged with those of the merged sketch of its
    language, which weighs as much as ``prior_rows`` documents: the fewer
    documents a source has, the more it is judged like its language.
    """
    names = list(RULES)
    own = rated.groupBy(lang_col, source_col).agg(F.count(F.lit(1)).alias("_n"), *[
        F.kll_sketch_agg_double(n).alias(n) for n in names])
    language = own.groupBy(F.col(lang_col).alias("_lang")).agg(*[F.kll_merge_agg_double(n).alias(f"_{n}") for n in names])
    both = own.join(language, F.col(lang_col).eqNullSafe(F.col("_lang")))

    def bounds(name: str) -> Column:
        sides, quantile, times, least = RULES[name]

        def bound(sketch: str, q: float, sign: int) -> Column:
            edge, mid = (F.kll_sketch_get_quantile_double(sketch, F.lit(x)) for x in (q, 0.5))
            return edge + sign * times * F.greatest(sign * (edge - mid), F.lit(least))

        def blended(q: float, sign: int) -> Column:
            return (F.col("_n") * bound(name, q, sign) + prior_rows * bound(f"_{name}", q, sign)) / (F.col("_n") + prior_rows)

        low = blended(1 - quantile, -1) if sides == "both" else F.lit(float("-inf"))
        return F.struct(low.alias("low"), blended(quantile, 1).alias("high")).alias(f"_cut_{name}")

    return both.select(F.col(lang_col).alias("_lang"), F.col(source_col).alias("_source"), *map(bounds, names))


def quality_verdicts(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
                     carry: list[str] | None = None, least_words: int = 50, most_repeated: float = 0.5,
                     prior_rows: int = 200) -> DataFrame:
    """Measure every text and decide whether its document is worth keeping.

    Returns the columns named in ``carry`` (default: all) and ``quality``, a
    struct of the measures, ``base_failed`` and ``kept``; an input column of
    that name is replaced. A document fails the base rule with fewer than
    ``least_words`` words, or when more than ``most_repeated`` of them lie in
    repeated three-word windows. Of those that pass, one is dropped if a ratio
    of its measures lies far outside the upper quantiles (``RULES``) of its own
    language and source. A NULL text has no
    words and fails; NULL languages and sources are groups of their own.
    Repeated rows get the same verdict; an empty table gives an empty result.

    Measures are written once; sketches, one per group, are small and are
    joined back to the rows.
    """
    carry = [c for c in (docs.columns if carry is None else carry) if c != "quality"]
    table = stored(measures(docs, text_col, {"doc": F.struct(*carry), "lang": F.col(lang_col), "source": F.col(source_col)}), "quality-measures")
    m = F.col("measured")
    failed = (m["n_words"] < least_words) | (m["n_repeat_words"] > most_repeated * m["n_words"])
    rated = table.where(~failed).select("lang", "source", *[
        c.alias(n) for n, c in _ratios(m).items()])
    cuts = cutoffs(rated, "lang", "source", prior_rows)
    judged = table.join(cuts, table["lang"].eqNullSafe(cuts["_lang"]) & table["source"].eqNullSafe(cuts["_source"]), "left")
    within = F.lit(True)
    for name, ratio in _ratios(m).items():
        within &= F.coalesce(ratio.between(F.col(f"_cut_{name}")["low"], F.col(f"_cut_{name}")["high"]), F.lit(True))
    return judged.select("doc.*", F.struct("measured.*", failed.alias("base_failed"), (~failed & within).alias("kept")).alias("quality"))
