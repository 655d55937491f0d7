"""Token counts of whole texts, by chunks that can be counted apart."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache, reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.llm.bpe_transducer import SEPARATORS, CountingTransducer

#: Characters in a chunk. Only longer texts are divided.
CHUNK = 1 << 18
#: The end of a word before white space: what stands on either side is tokenized alike with or without the other.
WORD_END = re.compile(rf"[^\s{SEPARATORS}](?=[^\S{SEPARATORS}])")

Summary = tuple[str, int, str | None]


@lru_cache(maxsize=2)
def transducer(path: str) -> CountingTransducer:
    """One compiled vocabulary per Python worker, which keeps what it learns between tasks."""
    return CountingTransducer(path)


def summarise(counter: CountingTransducer, chunk: str) -> Summary:
    """What a chunk does from any state in which it may be entered.

    The text up to its first word end depends on what came before, and the text
    from its last word end on what follows; between them the count is certain.
    Without a word end the whole chunk stays open and the last part is None.
    """
    ends = [m.end() for m in WORD_END.finditer(chunk)]
    if not ends:
        return chunk, 0, None
    return chunk[:ends[0]], counter.count(chunk[ends[0]:ends[-1]]), chunk[ends[-1]:]


def compose(counter: CountingTransducer, left: Summary, right: Summary) -> Summary:
    """The summary of two chunks in a row; associative, so that any grouping gives the same."""
    if left[2] is None:
        return left[0] + right[0], right[1], right[2]
    if right[2] is None:
        return left[0], left[1], left[2] + right[0]
    return left[0], left[1] + counter.count(left[2] + right[0]) + right[1], right[2]


def total(counter: CountingTransducer, whole: Summary) -> int:
    return counter.count(whole[0]) + whole[1] + counter.count(whole[2] or "")


def count_tokens(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                 chunk: int = CHUNK) -> DataFrame:
    """Count the tokens of every text as a byte-level BPE vocabulary gives them.

    Returns one row per row of ``docs``: ``id``, ``n_bytes`` (UTF-8) and
    ``n_tokens``. A NULL text counts as empty, with 0 tokens; rows with a NULL
    or repeated id are counted like any other. Other columns are not read.

    A text over ``chunk`` characters is counted in chunks by different tasks.
    Each gives a summary that holds for any text before and after it, and the
    summaries of a text are composed pairwise, level by level.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    text = F.col("text")
    parts = F.when(F.length(text) > chunk, F.regexp_extract_all(text, F.lit(f"(?s).{{1,{chunk}}}"), F.lit(0))).otherwise(
        F.array(text))
    chunks = rows.withColumn("texts", parts).select(
        "row", "id", F.octet_length(text).cast("bigint").alias("n_bytes"), F.size("texts").alias("parts"),
        F.posexplode("texts").alias("part", "chunk"))
    id_type = docs.schema[id_col].dataType.simpleString()

    def summaries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = transducer(tokenizer_path)
        for batch in batches:
            found = [("", counter.count(c), "") if n == 1 else summarise(counter, c)
                     for c, n in zip(batch["chunk"], batch["parts"])]
            yield pd.concat([batch.drop(columns="chunk"),
                             pd.DataFrame(found, columns=["head", "inner", "tail"], index=batch.index)], axis=1)

    @F.pandas_udf("bigint")
    def composed(rows: pd.Series) -> pd.Series:
        counter = transducer(tokenizer_path)

        def of(items: list) -> int:
            level = [(x["head"], x["inner"], x["tail"]) for x in items]
            while len(level) > 1:
                level = [reduce(lambda a, b: compose(counter, a, b), level[i: i + 2]) for i in range(0, len(level), 2)]
            return total(counter, level[0])

        return rows.map(of)

    columns = f"row bigint, id {id_type}, n_bytes bigint, parts int, part int, head string, inner bigint, tail string"
    return (chunks.mapInPandas(summaries, columns).groupBy("row").agg(
        F.first("id").alias("id"), F.first("n_bytes").alias("n_bytes"),
        F.sort_array(F.collect_list(F.struct("part", "head", "inner", "tail"))).alias("summaries"))
        .select("id", "n_bytes", composed("summaries").alias("n_tokens")))
