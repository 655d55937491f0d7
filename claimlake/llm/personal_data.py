"""Personal data in texts: generous candidate patterns, sorted out by boosted trees."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlake.llm.common import stored

#: Kinds with a format that can be verified, in the order in which spans that start together are listed.
KINDS = ("email", "ip", "card", "phone")
#: Candidates of each kind. Possessive repeats and the look-behinds keep the search linear in the length of a text.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9]){13,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    "number": r"(?<![0-9A-Za-z.+-])[(0-9][0-9 ().-]{6,24}[0-9](?![0-9A-Za-z])",
    "secret": r"(?<![A-Za-z0-9_/+=-])(?=[A-Za-z_/+=-]*[0-9])[A-Za-z0-9_/+=-]{16,}+",
}
#: A cheap sign that a text may hold a candidate of the kind.
SIGNS = {"email": "@", "phone": "+"}
OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
#: Words before a span that tell what it is.
CONTEXT = {"said_secret": r"(?i)(token|key|secret|passw(or)?d|credential|auth)\W*$",
           "said_phone": r"(?i)(phone|tel|mobile|cell|fax|call|whatsapp)\W*$",
           "said_account": r"(?i)(card|visa|iban|account|acct|ssn|social security|passport)\W*(no|number|nr)?\W*$"}
AROUND = 32


def _found(text: Column, kind: str) -> Column:
    """An array with one entry per match: its text, the length of the gap before it and what stands around it."""
    pattern = F.lit(PATTERNS[kind])
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    spans = F.get(F.transform(F.array(F.split(text, PATTERNS[kind], -1)), lambda gaps: F.transform(matches, lambda m, i: F.struct(
        F.lit(kind).alias("kind"), i.alias("i"), F.length(F.get(gaps, i)).alias("gap"), m.alias("match"),
        F.right(F.get(gaps, i), F.lit(AROUND)).alias("before"), F.left(F.get(gaps, i + 1), F.lit(2)).alias("after")))), F.lit(0))
    possible = text.contains(SIGNS[kind]) if kind in SIGNS else text.rlike(PATTERNS[kind])
    return F.when(possible, spans)


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether a digit string has the check digit of payment cards."""
    total = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda s, i: s + F.get(F.transform(
        F.array(F.substring(digits, F.length(digits) - i + 1, F.lit(1)).cast("int") * (2 - i % 2)), lambda d: d - F.when(
            d > 9, 9).otherwise(0)), F.lit(0)))
    return total % 10 == 0


def _certain(kind: Column, match: Column) -> Column:
    """Whether a candidate of a verifiable kind passes the checks of its format."""
    count = F.length(_digits(match))
    return (F.when(kind == "email", True).when(kind == "ip", match.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$"))
            .when((kind == "card") & count.between(14, 19), luhn(_digits(match)))
            .when(kind == "phone", count.between(10, 15)).otherwise(False))


def candidates(docs: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, DataFrame]:
    """All rows with their ids, and one row per candidate span with its place in the text."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = [F.coalesce(_found(text, kind), F.array()) for kind in PATTERNS]
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                              F.concat(*found).alias("found")), "personal-data")
    spans = rows.where(F.size("found") > 0).select("row", F.explode("found").alias("f")).select("row", "f.*")
    size = F.length("match")
    so_far = Window.partitionBy("row", "kind").orderBy("i")
    end = F.sum(F.col("gap") + size).over(so_far)
    return rows, spans.withColumn("end", end).withColumn("start", F.col("end") - size).withColumn(
        "certain", _certain(F.col("kind"), F.col("match")))


def features(spans: DataFrame) -> DataFrame:
    """Format and context of each candidate as numbers; what the labels follow from, the kind and the cue words, is left out."""
    m, size = F.col("match"), F.length("match").cast("double")
    share = lambda pattern: F.regexp_count(m, F.lit(pattern)) / size
    flags = {"assigned": F.col("before").rlike(r"[=:]\s*[\"']?$"), "quoted": F.col("after").rlike("^[\"']"),
             "checksum": (F.length(_digits(m)).between(13, 19)) & luhn(_digits(F.left(m, F.lit(40)))),
             "international": m.startswith("+"), "area_code": m.rlike(r"\([0-9]{2,5}\)"), "dotted": m.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$")}
    numbers = {"size": size, "digits": share("[0-9]"), "upper": share("[A-Z]"), "hex": share("[0-9a-fA-F]"),
               "marks": share("[^0-9A-Za-z]"), "groups": F.regexp_count(m, F.lit("[0-9A-Za-z]+")).cast("double")}
    numbers |= {n: F.coalesce(c, F.lit(False)).cast("double") for n, c in flags.items()}
    return VectorAssembler(inputCols=[f"f_{n}" for n in numbers], outputCol="features").transform(
        spans.withColumns({f"f_{n}": c for n, c in numbers.items()})).drop(*[f"f_{n}" for n in numbers])


def _seed_label() -> Column:
    """Candidates known to be personal data without a model: verified formats, and values that the text itself names."""
    named = lambda c: F.col("before").rlike(CONTEXT[c])
    return (F.col("certain") | ((F.col("kind") == "secret") & named("said_secret"))
            | ((F.col("kind") == "number") & (named("said_phone") | named("said_account")))).cast("double")


def _with_expected_truth(scored: DataFrame) -> DataFrame:
    """Replaces the label of unlabelled candidates by the chance that they are personal data all the same.

    ``p`` is the chance of being labelled. Its mean over labelled candidates
    estimates how often personal data gets a label at all (Elkan and Noto).
    """
    often = min(scored.where("label = 1").agg(F.avg("p")).first()[0], 1 - 1e-6)
    missed = (1 - often) / often * F.col("p") / F.greatest(1 - F.col("p"), F.lit(1e-6))
    return scored.withColumn("label", F.when(F.col("label") == 1, 1.0).otherwise(F.least(missed, F.lit(1.0))))


def _threshold(scored: DataFrame, precision: float) -> float | None:
    """The lowest probability from which the share of true spans is at least ``precision``."""
    steps = scored.groupBy(F.floor(F.col("p") * 100).alias("step")).agg(F.sum("label").alias("true"), F.count(F.lit(1)).alias("n"))
    true = total = 0.0
    best = None
    for r in sorted(steps.collect(), key=lambda r: -r["step"]):
        true, total = true + r["true"], total + r["n"]
        if true >= precision * total:
            best = r["step"] / 100
    return best


def personal_data_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", precision: float = 0.98) -> DataFrame:
    """Find personal data in every whole text.

    Returns one row per row of ``docs``: ``id`` and ``spans``, an array of
    ``start``, ``end`` (code points, exclusive), ``kind``, ``certain`` and
    ``match``, in the order of the text. E-mail and IP addresses, card and
    phone numbers that pass the checks of their format are certain. Of the
    other candidates (unverified numbers, long mixed strings) boosted trees
    select those that look like personal data by format and context; one that
    overlaps a certain span or begins inside an earlier one is left out. A NULL
    or empty text has no spans; repeated rows have the same ones. Other columns
    are not read.

    The trees learn from all candidates. The format or the words before them tell of some that they are personal
    data; the others are unlabelled, not false. A third is held back to set the
    threshold, so that an expected ``precision`` of what is selected is true.
    If the candidates are all of one sort, only certain spans are returned.
    """
    rows, spans = candidates(docs, id_col, text_col)
    same_place = Window.partitionBy("row", "start", "end")  # several patterns may find one value
    spans = stored(features(spans).withColumn("label", F.max(_seed_label()).over(same_place)), "personal-data-spans")
    known = spans.select("features", "label", (F.pmod(F.xxhash64("match"), F.lit(3)) == 0).alias("held"))
    classes = {(r["held"], r["label"]) for r in known.select("held", "label").distinct().collect()}
    chosen = F.col("certain")
    if {(False, 0.0), (False, 1.0), (True, 1.0)} <= classes:
        model = GBTClassifier(maxIter=10, maxDepth=4, seed=42).fit(known.where("not held").select("features", "label"))
        chance = lambda df: model.transform(df).withColumn("p", vector_to_array("probability")[1]).drop(
            "rawPrediction", "probability", "prediction")
        limit = _threshold(_with_expected_truth(chance(known.where("held"))), precision)
        spans = chance(spans)
        chosen = chosen | (F.col("p") >= limit if limit is not None else F.lit(False))
    order = reduce(lambda c, k: c.when(F.col("kind") == k[1], k[0]), enumerate(PATTERNS), F.when(F.lit(False), -1))
    before = Window.partitionBy("row").orderBy("start", "order").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy("row").orderBy("start", "order").rowsBetween(1, Window.unboundedFollowing)
    free = (F.coalesce(F.max("end").over(before), F.lit(0)) <= F.col("start")) & (
        F.coalesce(F.min(F.when(F.col("certain"), F.col("start"))).over(after), F.col("end")) >= F.col("end"))
    kept = spans.where(chosen).withColumn("order", order).withColumn("free", free).where("certain or free")
    listed = kept.groupBy("row").agg(F.sort_array(F.collect_list(F.struct(
        "start", "order", "end", "kind", "certain", "match"))).alias("spans"))
    return rows.select("row", "id").join(listed, "row", "left").select("id", F.coalesce(F.transform(
        "spans", lambda s: F.struct(*[s[c].alias(c) for c in ("start", "end", "kind", "certain", "match")])),
        F.array().cast("array<struct<start:bigint,end:bigint,kind:string,certain:boolean,match:string>>")).alias("spans"))
