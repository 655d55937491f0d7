"""Phrases whose words occur together far more often than apart, counted with an FM-index over word ids."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlake.llm.common import stored

#: Characters that end a piece of text; no phrase goes across them.
BREAKS = b".,;:!?\n\x0b\x0c\r"
#: Words and breaks of an index, unless one text has more.
INDEX_WORDS = 1 << 20
#: Texts that are read at a time.
TEXTS_AT_ONCE = 1000
#: Indexes that are stored in one block of a file, and so read together.
BLOCK_INDEXES = 2
#: Phrases that an index writes out at a time.
SLICE = 1 << 17
#: Bits of the table that tells an index which shorter phrases are frequent: 8 MB at any size of the corpus.
FILTER_BITS = 1 << 26
#: Bits of it that one task puts together.
FILTER_PART = 1 << 20

_TO_BREAK = bytes.maketrans(BREAKS + b"\t", b"." * len(BREAKS) + b" ")


class _WordIds(dict):
    """Numbers words from 1 in the order in which they are first asked for; a break is 0."""

    def __init__(self):
        super().__init__({b".": 0})

    def __missing__(self, word: bytes) -> int:
        self[word] = value = len(self)
        return value


def _indexed_texts(docs: DataFrame, lang_col: str, text_col: str) -> DataFrame:
    """``(lang, words, counts, ids)``: texts as word ids, so many of one language together as make an index.

    ``words`` has the words of the ids from 1 on, separated by spaces.
    """
    def make(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        open_: dict[str, tuple[_WordIds, list[np.ndarray]]] = {}
        held = 0

        def closed() -> Iterator[pd.DataFrame]:
            for lang, (known, texts) in open_.items():
                ids = np.concatenate(texts)
                counts = np.bincount(ids, minlength=len(known))[1:]
                yield pd.DataFrame({"lang": [lang], "words": [b" ".join([*known][1:]).decode("utf-8", "surrogatepass")],
                                    "counts": [counts], "ids": [ids.tobytes()]})

        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                tokens = (text or "").encode("utf-8", "surrogatepass").lower().translate(_TO_BREAK).replace(b".", b" . ").split()
                if not tokens:
                    continue
                known, texts = open_.setdefault(lang, (_WordIds(), []))
                texts.append(np.fromiter(map(known.__getitem__, [*tokens, b"."]), np.int32, len(tokens) + 1))
                held += len(tokens)
                if held >= INDEX_WORDS:
                    yield from closed()
                    open_, held = {}, 0
        yield from closed()

    return docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).alias("text")).mapInPandas(
        make, "lang string, words string, counts array<bigint>, ids binary")


@dataclass
class Phrases:
    """Phrases of one length: their word ids, counts, and where their interval starts in either direction."""

    words: np.ndarray
    size: np.ndarray
    forward: np.ndarray
    backward: np.ndarray

    def where(self, keep: np.ndarray | slice) -> Phrases:
        return Phrases(self.words[keep], self.size[keep], self.forward[keep], self.backward[keep])


class PhraseIndex:
    """A bidirectional FM-index whose suffixes are sorted by their first ``depth`` words only.

    That is enough to extend phrases of up to ``depth`` words to either side.
    """

    def __init__(self, ids: np.ndarray, vocabulary: int, depth: int):
        ids = np.r_[0, ids, np.zeros(depth, np.int64)].astype(np.int64)
        self.vocabulary = vocabulary
        self.sides = [self._transformed(side, depth) for side in (ids, ids[::-1])]

    def _transformed(self, ids: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """The word before each suffix in sorted order, and these words with their places, sorted."""
        key = ids
        for k in range(1, depth):
            if k > 1:
                key = np.unique(key, return_inverse=True)[1]
            key = key * self.vocabulary + np.roll(ids, -k)
        before = np.roll(ids, 1)[np.argsort(key, kind="stable")]
        return before, np.sort(before << 32 | np.arange(len(before)))

    def words(self) -> Phrases:
        count = np.bincount(self.sides[0][0], minlength=self.vocabulary)
        start = np.cumsum(count) - count
        own = np.flatnonzero(count[1:]) + 1
        return Phrases(own[:, None], count[own], start[own], start[own])

    def _extended(self, own: np.ndarray, other: np.ndarray, size: np.ndarray, side: int) -> tuple[np.ndarray, ...]:
        """All words next to each interval: ``(interval, word, count, start, start in the other direction)``."""
        before, places = self.sides[side]
        base = np.cumsum(size) - size
        owner = np.repeat(np.arange(len(size)), size)
        rows = np.arange(len(owner)) - base[owner] + own[owner]
        key, count = np.unique(owner * self.vocabulary + before[rows], return_counts=True)
        owner, word = np.divmod(key, self.vocabulary)
        smaller = np.cumsum(count) - count - base[owner]
        real = word > 0
        owner, word, count, smaller = owner[real], word[real], count[real], smaller[real]
        return owner, word, count, np.searchsorted(places, word << 32 | own[owner]), other[owner] + smaller

    def extended(self, phrases: Phrases) -> Phrases:
        """Phrases one word longer, whose first words and whose last words are both among ``phrases``."""
        owner, word, count, forward, backward = self._extended(phrases.forward, phrases.backward, phrases.size, 0)
        to_right = self._extended(phrases.backward, phrases.forward, phrases.size, 1)[4]
        return Phrases(np.column_stack([word, phrases.words[owner]]), count, forward, backward).where(np.isin(forward, to_right))


def _hashed(words: np.ndarray, lang: str) -> np.ndarray:
    """A hash of each row of word hashes, for a language."""
    out = np.full(len(words), xxhash.xxh64_intdigest(lang.encode()), np.uint64)
    for column in words.T:
        out = (out ^ column) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out % np.uint64(FILTER_BITS)


def _word_hashes(words) -> np.ndarray:
    return np.fromiter((xxhash.xxh64_intdigest(w.encode("utf-8", "surrogatepass")) for w in words), np.uint64, len(words))


def _filter_of(frequent: DataFrame) -> np.ndarray:
    """A bit for the hash of each phrase. Others may share one, which only adds work."""
    @F.pandas_udf("bigint")
    def place(langs: pd.Series, phrases: pd.Series) -> pd.Series:
        return pd.Series([int(_hashed(_word_hashes(p.split(" "))[None, :], lang)[0]) for lang, p in zip(langs, phrases)], dtype="int64")

    def bits(cells: pd.DataFrame) -> pd.DataFrame:
        flags = np.zeros(FILTER_PART, bool)
        flags[cells["at"].to_numpy() % FILTER_PART] = True
        return pd.DataFrame({"part": [cells["at"].iloc[0] // FILTER_PART], "bits": [np.packbits(flags, bitorder="little").tobytes()]})

    parts = frequent.select(place("lang", "phrase").alias("at")).distinct().groupBy(F.floor(F.col("at") / FILTER_PART)).applyInPandas(
        bits, "part int, bits binary")
    out = np.zeros((FILTER_BITS // FILTER_PART, FILTER_PART // 8), np.uint8)
    for part, row in parts.collect():
        out[part] = np.frombuffer(row, np.uint8)
    return out.ravel()


def _counted(texts: DataFrame, filters: list, least: int) -> DataFrame:
    """``(lang, phrase, n)`` for the frequent phrases with one word more than there are filters of shorter ones."""
    def make(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, words, ids in zip(batch["lang"], batch["words"], batch["ids"]):
                names = np.array(["", *words.split(" ")], object)
                hashes = _word_hashes(names)
                index = PhraseIndex(np.frombuffer(ids, np.int32), len(names), len(filters))
                phrases = index.words()
                for bits in filters:
                    at = _hashed(hashes[phrases.words], lang)
                    phrases = index.extended(phrases.where(bits.value[at >> np.uint64(3)] >> (at % np.uint64(8)).astype(np.uint8) & 1 == 1))
                del index
                for at in range(0, len(phrases.size), SLICE):
                    part = phrases.where(slice(at, at + SLICE))
                    yield pd.DataFrame({"lang": lang, "phrase": list(map(" ".join, zip(*[names[w].tolist() for w in part.words.T]))), "n": part.size})

    return _frequent(texts.mapInPandas(make, "lang string, phrase string, n bigint"), least)


def _frequent(counts: DataFrame, least: int) -> DataFrame:
    return counts.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _joined(words: Column, start, length) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def _scored(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Each phrase with its lowest-scoring cut: ``a`` for the phrase, ``l`` and ``r`` for its two parts."""
    words = F.split("phrase", " ", -1)
    cuts = phrases.select("lang", "phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.size(words) - 1)).alias("cut"))
    parts = cuts.withColumns({"first": _joined(words, F.lit(1), F.col("cut")), "rest": _joined(words, F.col("cut") + 1, F.size(words))})
    both = parts.join(counts.toDF("lang", "first", "l"), ["lang", "first"]).join(counts.toDF("lang", "rest", "r"), ["lang", "rest"])
    score = F.expr("(1000000 * (cast(a as decimal(19, 0)) * cast(a as decimal(19, 0)))) div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))")
    return both.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best")).select(
        "lang", "phrase", "a", "best.l", "best.r", "best.score")


def _covered(phrases: DataFrame) -> DataFrame:
    """``(lang, phrase, longer)``: the count of the most frequent longer phrase around each shorter one."""
    words = F.split("phrase", " ", -1)
    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.size(words) - 1), lambda k: F.transform(
        F.sequence(F.lit(1), F.size(words) - k + 1), lambda at: F.array_join(F.slice(words, at, k), " "))))
    return phrases.where(F.size(words) > 2).select("lang", F.explode(inner).alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("longer"))


def collocations(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", longest: int = 3, least: int = 10,
                 covered_percent: int = 50, top: int = 2000) -> DataFrame:
    """The phrases of each language whose words attract each other most.

    A-Z are lower-cased, texts are cut at ``BREAKS`` into pieces and those at
    spaces and tabs into words. Phrases have 2 to ``longest`` words and occur at
    least ``least`` times, overlaps included. Of the ways to cut one in two the
    weakest counts, with the score ``1000000 * a * a / (l * r)`` rounded down.
    Phrases inside a longer one that makes up ``covered_percent`` of their
    occurrences are left out. Returns the first ``top`` of each language as
    ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the language) and ``score``.

    A NULL language counts as ``und``; NULL and empty texts have no words.
    Repeated rows count as often as they occur. Other columns are not read.

    Texts are dealt into indexes of bounded size, of which a task holds one at a time; their counts are summed. Each
    length is counted in a pass of its own, which extends only phrases whose
    shorter parts are frequent in the whole corpus.
    """
    spark = docs.sparkSession
    texts = stored(_indexed_texts(docs, lang_col, text_col), "word-ids", python_rows=TEXTS_AT_ONCE,
                   **{"parquet.block.row.count.limit": BLOCK_INDEXES})
    counted = texts.select("lang", F.explode(F.arrays_zip(F.split("words", " ", -1).alias("words"), "counts")).alias("w")).select(
        "lang", F.col("w.words").alias("phrase"), F.col("w.counts").alias("n"))
    levels, filters = [stored(_frequent(counted, least), "phrases-1")], []
    for size in range(2, longest + 1):
        filters.append(spark.sparkContext.broadcast(_filter_of(levels[-1])))
        levels.append(stored(_counted(texts, filters, least), f"phrases-{size}", python_rows=1))
    phrases, counts = levels[1], levels[0]
    for level in levels[2:]:
        phrases = phrases.unionByName(level)
    for level in levels[1:-1]:
        counts = counts.unionByName(level)
    total = texts.groupBy("lang").agg(F.sum(F.aggregate("counts", F.lit(0).cast("bigint"), lambda a, b: a + b)).alias("n"))
    free = _scored(phrases, counts).join(_covered(phrases), ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < covered_percent * F.col("a")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return free.withColumn("rank", F.row_number().over(order).cast("bigint")).where(F.col("rank") <= top).join(total, "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")
