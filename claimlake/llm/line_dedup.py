"""Removal of lines that repeat, exactly or nearly, anywhere in a corpus."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlake.llm.common import scratch, stored
from claimlake.operators.components import connected_components

#: Random buckets of a line, by the neighbouring words that each stands for. Of lines with an edit similarity of 0.8, some 95% share at least one.
BUCKETS = {3: 9, 4: 12}
#: Words from which a line is long. Unrelated long lines often have three common words in a row alike, but seldom four.
LONG_LINE = 25
#: Numbers of 64 bits that tell which words of a line are odd in number.
PARITIES = 4
#: What separates words: anything but letters, digits and the marks on them. ASCII letters fail the first, cheap test.
NO_WORD = r"(?:[\W_&&[^\p{L}\p{N}\p{M}]]\p{M}*+)++|^\p{M}++"
#: A character, with its marks, of a script that puts no spaces between words.
UNSPACED = (r"([\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}\p{IsTibetan}"
            r"&&[\p{L}\p{N}]]\p{M}*+)")
#: A quick first test for ``UNSPACED``: everything from Thai on but the blocks of Latin, Greek, punctuation and symbols.
MAYBE_UNSPACED = r"[\x{0E00}-\x{1DFF}\x{2E80}-\x{10FFFF}]"
#: The characters that stand for words: those of two bytes in UTF-8.
SIGNS = "".join(map(chr, range(0x80, 0x800)))
#: How many characters the words of two lines are compared by: those of two bytes in UTF-16, from the first beyond ASCII on.
WORD_SIGNS = 0xD800 - 0x80
#: Rows of one or two numbers that are sent to all executors, at most some 150 MB; more are matched by a shuffle.
SMALL_SET = 2_000_000


def _word_hashes(line: Column) -> Column:
    """A hash of each lower-cased word; in scripts without spaces each character is one."""
    lower = F.lower(line)
    text = F.when(line.rlike(MAYBE_UNSPACED), F.regexp_replace(lower, UNSPACED, " $1 ")).otherwise(lower)
    # Lines of ASCII characters alone, which take a byte each, need no table of letters.
    words = F.when(F.octet_length(line) == F.length(line), F.regexp_extract_all(lower, F.lit("[a-z0-9]+"), F.lit(0))).otherwise(
        F.array_remove(F.split(text, NO_WORD), ""))
    return F.transform(words, lambda w: F.xxhash64(w))


def signed_lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(id, row, line, key, signs)`` for every line.

    ``key`` is a hash of the line's lower-cased words, NULL if it has none. In
    scripts without spaces each character is a word. ``signs`` writes each word as one of 1,920 characters, so
    that the edit distance of two such strings counts words. Different words
    may have the same sign, so it is never more than the real distance.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(id_col, text_col).alias("row"),
                       F.split(F.coalesce(F.col(text_col), F.lit("")), "\n").alias("lines"))
    hashed = rows.select("id", "row", F.posexplode("lines").alias("line", "text")).select(
        "id", "row", "line", _word_hashes(F.col("text")).alias("hashes"))
    signs = F.array(*map(F.lit, SIGNS))
    return hashed.select(
        "id", "row", "line", F.when(F.size("hashes") > 0, F.xxhash64("hashes")).alias("key"),
        F.array_join(F.transform("hashes", lambda h: F.get(signs, F.pmod(h, F.lit(len(SIGNS))).cast("int"))), "").alias("signs"))


def editable_lines(lines: DataFrame, similarity: float, least_words: int) -> DataFrame:
    """The lines of ``least_words`` that are long enough for an edit."""
    size = F.length("signs")
    return lines.where(F.col("key").isNotNull() & (size >= least_words) & (size * (1 - similarity) >= similarity - 1e-9))


def line_buckets(lines: DataFrame, similarity: float) -> DataFrame:
    """``(key, bucket)``: the hashes under which near copies of each line are looked for.

    Where one edit is the most, the line without each of its words in turn
    gives the buckets, which finds all copies. For longer lines a bucket stands
    for the three neighbouring words, four in long lines, that come first in a
    random order (MinHash): lines with a share ``j`` of these in common agree
    in it with probability ``j``. Lines just long enough get buckets of both
    kinds, so that they meet shorter copies too.
    """
    size = F.length("signs")
    one_edit, more_edits = size * (1 - similarity) < 2 - 1e-9, (size + 2) * (1 - similarity) >= 2 - 1e-9
    framed, none = F.concat(F.lit("^"), "signs", F.lit("$")), F.array().cast("array<string>")
    runs = [F.when(where, F.regexp_extract_all(framed, F.lit(f"(?s)(?=(.{{{n}}}))."), F.lit(1))).otherwise(none) for n, where in (
        (3, size * similarity < LONG_LINE), (4, size >= LONG_LINE))]
    hashes = lines.where(more_edits).select("key", F.explode(F.concat(*runs)).alias("run")).select(
        "key", F.length("run").alias("n"), F.xxhash64("run").alias("run"))
    most = max(BUCKETS.values())
    least = hashes.groupBy("key", "n").agg(*[F.min(F.xxhash64("run", F.lit(i))).alias(f"h{i}") for i in range(most)])
    own = F.slice(F.array(*[F.xxhash64(F.lit(i), f"h{i}") for i in range(most)]), 1, F.when(F.col("n") == 3, BUCKETS[3]).otherwise(BUCKETS[4]))
    random = least.select("key", F.explode(own).alias("bucket"))
    shorter = F.transform(F.sequence(F.lit(0), size), lambda i: F.xxhash64(F.concat(
        F.substring("signs", F.lit(1), i), F.substring("signs", i + 2, size))))
    return random.union(lines.where(one_edit).select("key", F.explode(shorter).alias("bucket")).distinct())


def _spread(keys: DataFrame) -> DataFrame:
    """A stored table of one or two numbers a row, marked for broadcast where its size allows."""
    return F.broadcast(keys) if keys.count() <= SMALL_SET else keys


def _most_edits(a: Column | str, b: Column | str, similarity: float) -> Column:
    """The edits that lines of ``a`` and ``b`` words may be apart."""
    return F.floor(F.greatest(a, b) * (1 - similarity) + 1e-9).cast("int")


def _within(a: Column | str, b: Column | str, most: Column | str) -> Column:
    return F.call_function("levenshtein", *[F.col(c) if isinstance(c, str) else c for c in (a, b, most)]) >= 0


def _code(number: Column) -> Column:
    """The character that stands for a number, as four hexadecimal digits of UTF-16."""
    return F.lpad(F.hex(F.pmod(number, F.lit(WORD_SIGNS)) + 0x80), 4, "0")


def _spelled(codes: Column) -> Column:
    return F.decode(F.unhex(F.array_join(codes, "")), "UTF-16BE")


def _parity(signs: str) -> Column:
    """Bits that each tell whether the words that fall on it are odd in number. One edit changes at most two of them."""
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    codes = F.transform(F.split(signs, ""), lambda s: F.ascii(s))

    def part(i: int) -> Column:
        own = F.filter(codes, lambda c: F.shiftright(c, 6) % PARITIES == i)
        return F.aggregate(own, none, lambda bits, c: bits.bitwiseXOR(F.call_function("shiftleft", one, c)))
    return F.struct(*[part(i).alias(f"p{i}") for i in range(PARITIES)])


def _odd_apart(a: str, b: str) -> Column:
    """The bits in which two parities differ."""
    return sum((F.bit_count(F.col(f"{a}.p{i}").bitwiseXOR(F.col(f"{b}.p{i}"))) for i in range(1, PARITIES)),
               F.bit_count(F.col(f"{a}.p0").bitwiseXOR(F.col(f"{b}.p0"))))


def _words_of(keys: DataFrame, texts: DataFrame, docs: DataFrame, store: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """``(key, hashes)``: the words of some lines, read from one document that holds each."""
    places = store(texts.join(_spread(keys), "key").select("key", "place.*"), "line-places")
    rows = store(places.select("row").distinct(), "line-rows")
    lines = docs.join(_spread(rows), "row").dropDuplicates(["row"]).select("row", F.posexplode(F.split("text", "\n")).alias("line", "text"))
    return store(lines.join(places, ["row", "line"]).select("key", _word_hashes(F.col("text")).alias("hashes")), "line-words")


def verified(pairs: DataFrame, texts: DataFrame, docs: DataFrame, similarity: float) -> DataFrame:
    """Those pairs of line keys ``(a, b)`` whose words have the edit similarity asked for.

    The signs rule out most pairs. The others are compared by the hashes of
    their words, written as one of 55,168 characters each. Where two words of a
    pair share a character, those that both lines have get characters of their own.
    """
    with scratch(pairs.sparkSession) as store:
        return stored(_verified(pairs, texts, docs, similarity, store), "line-links")


def _verified(pairs: DataFrame, texts: DataFrame, docs: DataFrame, similarity: float, store: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    pairs = store(pairs.distinct(), "line-pairs")
    keys = store(pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct(), "line-keys")
    signs = store(texts.select("key", "signs").join(_spread(keys), "key"), "line-signs")
    both = pairs.join(signs.toDF("a", "left"), "a").join(signs.toDF("b", "right"), "b")
    most = _most_edits(F.length("left"), F.length("right"), similarity)
    likely = store(both.where((F.abs(F.length("left") - F.length("right")) <= most) & _within(
        F.col("left"), F.col("right"), most)).select("a", "b", most.alias("most")), "line-likely")
    words = _words_of(store(likely.select(F.explode(F.array("a", "b")).alias("key")).distinct(), "line-keys"), texts, docs, store).withColumn(
        "written", _spelled(F.transform("hashes", _code)))
    both = likely.join(words.toDF("a", "left", "left_written"), "a").join(words.toDF("b", "right", "right_written"), "b")
    told_apart = F.size(F.array_union("left", "right")) == F.size(F.array_distinct(F.split(F.concat("left_written", "right_written"), "")))

    def near(shared: Column) -> Column:
        def spelled(side: str, other: str) -> Column:
            at = lambda w: F.array_position(shared, w).cast("int")
            return _spelled(F.transform(side, lambda w: F.when(at(w) == 0, F.lit(other)).otherwise(_code(at(w)))))
        return _within(spelled("left", "0061"), spelled("right", "0062"), F.col("most"))

    # As the variable of a function the shared words are found once a pair; as a column, again for every word.
    return both.where(_within("left_written", "right_written", "most") & (
        told_apart | F.exists(F.array(F.array_intersect("left", "right")), near))).select("a", "b")


def near_line_groups(lines: DataFrame, docs: DataFrame, similarity: float, least_words: int) -> DataFrame:
    """``(key, component)`` for the distinct lines that near copies connect with a smaller key.

    First each line is compared with the smallest of each of its buckets only,
    which joins large families of copies without comparing their members with
    each other. Then the lines outside the smallest one's group are compared
    with the bucket's other groups. So any two lines that share a bucket end up
    compared or in one group, whatever else the table holds. Pairs whose words
    differ too much are dropped while a bucket is read, before they are stored.
    ``docs`` has the ``row`` and ``text`` of the documents that the lines are from.
    """
    with scratch(lines.sparkSession) as store:
        with scratch(lines.sparkSession) as store_first:  # what is not needed once the lines are placed
            lines = editable_lines(lines, similarity, least_words)
            bucket = Window.partitionBy("bucket")
            met = store_first(line_buckets(lines, similarity).withColumns({"lead": F.min("key").over(bucket), "last": F.max("key").over(bucket)}).where(
                "lead < last").drop("last"), "line-buckets")
            wanted = _spread(store_first(met.select("key").distinct(), "line-keys"))
            texts = store(lines.join(wanted, "key", "left_semi").groupBy("key").agg(
                F.first("signs").alias("signs"), F.first(F.struct("row", "line")).alias("place")), "line-texts")
            first = verified(met.where("key <> lead").select(F.col("lead").alias("a"), F.col("key").alias("b")), texts, docs, similarity)
            groups = connected_components(first, "line-groups").withColumnRenamed("node", "key")
            placed = store_first(met.join(groups, "key", "left").withColumnRenamed("component", "own").join(
                groups.toDF("lead", "lead_group"), "lead", "left").select(
                "bucket", "key", F.coalesce("own", "key").alias("group"), F.coalesce("lead_group", "lead").alias("home")), "line-placed")
            mixed = placed.where("group <> home").select("bucket").distinct()
            open_rows = store(placed.join(mixed, "bucket", "left_semi").join(texts.select(
                "key", F.length("signs").alias("words"), _parity("signs").alias("parity")), "key"), "line-open")
        other = open_rows.select("bucket", *[F.col(c).alias(f"other_{c}") for c in ("key", "words", "parity", "group")])
        most = _most_edits("words", "other_words", similarity)
        pairs = open_rows.where("group <> home").join(other, "bucket").where(
            ((F.col("other_group") == F.col("home")) | (F.col("group") < F.col("other_group"))) & (
                F.abs(F.col("words") - F.col("other_words")) <= most) & (_odd_apart("parity", "other_parity") <= 2 * most)).select(
            F.least("key", "other_key").alias("a"), F.greatest("key", "other_key").alias("b"))
        return connected_components(first.union(verified(pairs, texts, docs, similarity)), "line-groups").withColumnRenamed("node", "key")


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = 0.8,
                   least_words: int = 3) -> DataFrame:
    """Find every line's group of copies and the one occurrence that stays.

    Returns one row per line: ``id``, ``row`` (a hash of id and text), ``line``
    (from 0), ``group_id``, ``group_size`` and ``kept``. Lines are equal when
    their lower-cased letters and digits are; distinct ones are linked when
    their edit similarity, counted in words, is at least ``similarity``; links
    are taken transitively. Candidates for lines of ten words or more come
    from random buckets, which miss about one in twenty of the pairs at 0.8 and
    fewer of closer ones.
    The occurrence with the smallest id, then the earliest line, stays. Lines
    of fewer than ``least_words`` words are linked to equal ones only. Lines
    without a letter or digit always stay and have no group. A NULL text is one empty line. Rows equal in id and text count
    as one document and share their verdicts. Other columns are not read.
    """
    lines = stored(signed_lines(docs, id_col, text_col), "lines")
    texts = docs.select(F.xxhash64(id_col, text_col).alias("row"), F.col(text_col).alias("text"))
    groups = near_line_groups(lines, texts, similarity, least_words)
    found = stored(lines.select("id", "row", "line", "key").join(groups, "key", "left").select(
        "id", "row", "line", F.coalesce("component", "key").alias("group_id")), "line-groups")
    here = F.struct(F.col("id").isNull().alias("no_id"), "id", "row", "line")
    stays = found.where("group_id is not null").groupBy("group_id").agg(
        F.min(here).alias("first"), F.count(F.lit(1)).alias("group_size")).where("group_size > 1")
    return found.join(stays, "group_id", "left").select(
        "id", "row", "line", "group_id", F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (F.col("first").isNull() | (F.col("first") == here)).alias("kept"))


def without_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings) -> DataFrame:
    """The documents with only those lines that stay; a text that loses all of them is empty."""
    gone = repeated_lines(docs, id_col, text_col, **settings).where(~F.col("kept")).groupBy("row").agg(
        F.collect_set("line").alias("gone"))
    marked = docs.select(F.struct(*docs.columns).alias("doc"), F.xxhash64(id_col, text_col).alias("row")).join(gone, "row", "left")
    text = F.col("doc")[text_col]
    left = F.array_join(F.filter(F.transform(F.split(text, "\n"), lambda line, i: F.when(
        ~F.array_contains("gone", i), line)), lambda line: line.isNotNull()), "\n")
    cleaned = F.when(F.col("gone").isNull(), text).otherwise(left)
    return marked.select(*[(cleaned if c == text_col else F.col("doc")[c]).alias(c) for c in docs.columns])
