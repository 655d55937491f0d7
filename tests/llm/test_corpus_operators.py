"""Corpus operators on small made-up tables: odd rows, and results worked out another way."""


import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from claimlake.llm import jobs, line_dedup, mixing, personal_data
from claimlake.llm.bpe_transducer import CountingTransducer
from claimlake.llm.exact_dedup import exact_duplicates
from claimlake.llm.line_dedup import repeated_lines, signed_lines, without_repeated_lines
from claimlake.llm.mixing import mixed
from claimlake.llm.packing import best_fit, best_fit_counts, encoding, pack_documents, token_ids
from claimlake.llm.personal_data import personal_data_spans
from claimlake.llm.quality import quality_verdicts
from claimlake.llm.sharding import hilbert_index, hilbert_shards
from claimlake.llm.simhash import fingerprint, simhash_groups, without_near_copies
from claimlake.llm.token_counts import compose, count_tokens, summarise, total
from claimlake.llm.toxicity import toxicity_scores
from claimlake.session import new_run_dir, shared_root, write_and_free
from claimlake.sources.storage import child_names

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, kept string, shard int, row string"
WORDS = "river stone garden window market winter doctor letter summer bridge forest engine kitchen paper silver".split()


def _prose(seed: int, n: int) -> str:
    draw = np.random.default_rng(seed)
    return " ".join(draw.choice(WORDS) + str(draw.integers(99)) for _ in range(n))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Made up for the tests: NULLs in every column, repeated rows, an empty and a long text, columns that clash."""
    long = "\n".join(_prose(i, 30) for i in range(150))
    rows = [(1, "Same text here", "en", "a"), (2, "sAME TEXT here", "en", "a"), (3, None, None, None), (4, "", "en", "b"),
            (None, "no id at all", "en", "a"), (5, long, "de", "b"), (6, long + " end", "de", "b"), (7, " \n\t ", "en", "b"),
            (8, _prose(8, 80), "en", "a"), (8, _prose(8, 80), "en", "a"), (9, "é" * 50 + "<|endoftext|>😀", "fr", "c")]
    return spark.createDataFrame([(*r, 1, "clash", 3, "clash") for r in rows], SCHEMA).cache()


@pytest.fixture(scope="module")
def vocabulary():
    return jobs.vocabulary_path()


def test_exact_duplicates(odd_docs):
    found = exact_duplicates(odd_docs.repartition(5)).collect()
    assert len(found) == 11 and sum(r.kept for r in found) == 8
    by_id = {r.id: r for r in found}
    assert (by_id[1].keep_id, by_id[2].keep_id, by_id[1].group_size, by_id[1].kept) == (2, 2, 2, False)
    assert by_id[3].keep_id == by_id[4].keep_id == 4 and by_id[None].kept
    assert {r.keep_id for r in exact_duplicates(odd_docs, keep="smallest").where("id in (1, 2)").collect()} == {1}


def test_simhash_groups(odd_docs):
    found = {r.id: r for r in simhash_groups(odd_docs).collect()}
    assert found[3].fingerprint == found[4].fingerprint == found[7].fingerprint == 0 and found[7].component_id == 3
    assert found[1].component_id == found[2].component_id == 1
    assert fingerprint("a B c") == fingerprint("A b\tC") != 0
    assert without_near_copies(odd_docs).columns == odd_docs.columns


def test_token_counts_equal_the_tokenizer(odd_docs, vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    size = lambda text: len(tokenizer.encode(text or "", add_special_tokens=False).ids)
    want = sorted(size(r.text) for r in odd_docs.collect())
    assert sorted(r.n_tokens for r in count_tokens(odd_docs, vocabulary, chunk=700).collect()) == want
    counter, draw = CountingTransducer(vocabulary), np.random.default_rng(1)
    parts = ["a", "the", " ", "  ", "\n", "'s", "!", "é", "日本", " ", "\x1c", "<|endoftext|>", "12", "½", "😀", "ing"]
    for _ in range(200):
        text = "".join(draw.choice(parts, 40))
        assert counter.count(text) == size(text)
        level = [summarise(counter, text[i: i + 9]) for i in range(0, len(text), 9)]
        while len(level) > 1:
            level = [compose(counter, *level[:2]), *level[2:]]
        assert total(counter, level[0]) == size(text)


def test_packing_is_complete_and_dense(odd_docs, vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    rows = pack_documents(odd_docs.repartition(4), vocabulary, capacity=64).toPandas()
    want = sum(len(tokenizer.encode(r.text or "", add_special_tokens=False).ids) + 1 for r in odd_docs.collect())
    assert rows["length"].sum() == want == sum(len(b) // 4 for b in rows["ids"])
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        assert sequence["offset"].tolist() == [0, *sequence["length"].cumsum()[:-1]] and sequence["length"].sum() <= 64
    assert rows["sequence_id"].nunique() <= 1.02 * want / 64 + 2
    assert best_fit([5, 5, 3, 7], 10)[2] == [10, 10]


def test_packing_joins_unlike_lengths_from_distant_partitions(spark, vocabulary):
    docs = spark.range(0, 40, 1, 40).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 20, F.repeat(F.lit(" the"), F.lit(39)))
                                            .otherwise(F.repeat(F.lit(" the"), F.lit(23))).alias("text"))
    rows = pack_documents(docs, vocabulary, capacity=64).toPandas()
    assert rows["length"].sum() == 20 * 64 and rows["sequence_id"].nunique() == 20
    assert (rows.groupby("sequence_id")["offset"].max() < 64).all() and not rows.duplicated(["sequence_id", "offset"]).any()


def test_best_fit_by_counts_equals_best_fit():
    draw = np.random.default_rng(2)
    for n in (0, 1, 50, 3000):
        sizes = draw.integers(1, 60, n).tolist()
        filled: dict[int, list] = {}
        for size, _, some, first, place in best_fit_counts({s: sizes.count(s) for s in set(sizes)}, 64):
            for b in range(first, first + some):
                filled.setdefault(b, []).append((place, size))
        assert sorted(s for held in filled.values() for _, s in held) == sorted(sizes)
        assert all(a + s == b for held in filled.values() for (a, s), (b, _) in zip(sorted(held), sorted(held)[1:]))
        assert sorted(sum(s for _, s in held) for held in filled.values()) == sorted(best_fit(sizes, 64)[2])


def test_shards_are_even_and_follow_the_curve(spark, odd_docs):
    rows = hilbert_shards(odd_docs.withColumn("size", F.length("text")), ["source", "size"], ["doc_id"], shards=4).toPandas()
    sizes = rows.groupby("shard")["slot"].agg(["count", "max"])
    assert len(rows) == 11 and sizes["count"].max() - sizes["count"].min() <= 1 and (sizes["max"] + 1 == sizes["count"]).all()
    grid = spark.range(64).select((F.col("id") % 8).alias("x"), F.floor(F.col("id") / 8).alias("y"))
    walk = grid.withColumn("at", hilbert_index([F.col("x"), F.col("y")], 3)).orderBy("at").toPandas()
    assert walk["at"].tolist() == list(range(64)) and (walk[["x", "y"]].diff().abs().sum(axis=1)[1:] == 1).all()


def test_quality_measures(odd_docs):
    judged = {r.doc_id: r.quality for r in quality_verdicts(odd_docs).collect()}
    assert judged[3].n_words == 0 and judged[3].base_failed and not judged[4].kept and judged[8].kept
    twice = odd_docs.limit(1).withColumn("text", F.lit("a b c x a b c\n# y\n# y\n \n"))
    q = quality_verdicts(twice).first().quality
    assert (q.n_words, q.word_chars, q.n_symbols, q.n_dup_lines, q.n_repeat_words) == (11, 11, 2, 1, 6)


def test_quality_cutoffs_follow_the_source(spark):
    """Made-up sources: long words are usual in one and stand out in the other; a text of repeated lines stands out in both."""
    def text(i, ending):
        return "\n".join(" ".join(w + ending for w in _prose(100 * i + k, 6).split()) for k in range(10))

    rows = [(i, text(i, "ungsheit" if i % 2 else ""), "de", "long" if i % 2 else "short") for i in range(400)]
    line = _prose(1, 2)
    repeated = "\n".join([_prose(5, 60), _prose(6, 60), *[line] * 9])
    rows += [(400, text(1, "ungsheit"), "de", "short"), (401, repeated, "de", "short"), (402, repeated, "de", "long")]
    judged = quality_verdicts(spark.createDataFrame(rows, "doc_id int, text string, lang string, source string"), prior_rows=0)
    assert {r.doc_id for r in judged.where("not quality.kept").collect()} == {400, 401, 402}
    assert judged.where("quality.base_failed").count() == 0


def test_columns_of_any_name_pass_through(spark):
    extra = ["_row", "_gone", "_text", "_words", "_lines", "measured", "_size", "_draw", "_chance", "doc", "row", "gone", "_lang"]
    docs = spark.createDataFrame([(1, _prose(1, 60), "en", "a")], "doc_id int, text string, lang string, source string").select(
        "*", *[F.lit(f"own {c}").alias(c) for c in extra])
    want = docs.collect()
    assert quality_verdicts(docs).drop("quality").collect() == want
    assert mixed(docs, {"source": F.col("source")}).drop("mix").collect() == want
    assert without_repeated_lines(docs).collect() == want
    assert without_near_copies(docs).collect() == want


def test_secrets_without_a_cue_word(spark):
    """Made-up keys: most texts say what they are, some do not; plain numbers of the same length are no secrets."""
    draw = np.random.default_rng(7)
    rows = []
    for i in range(300):
        key, number = "".join(draw.choice(list("0123456789abcdef"), 40)), "".join(draw.choice(list("0123456789"), 26))
        name = "thing" if i % 10 == 0 else "token"
        rows.append((i, f'{_prose(i, 8)} {name} = "{key}" and then {number} {_prose(i + 1, 5)}'))
    found = {r.id: [s.match for s in r.spans] for r in personal_data_spans(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert all(found[i] == [text.split('"')[1]] for i, text in rows)


def test_lines(spark):
    base = _prose(1, 60)
    near = base[:-1] + ("1" if base[-1] != "1" else "2")
    docs = spark.createDataFrame([(1, f"{base}\nonly here once though"), (2, f"Own words stay in place\n{base.upper()}!\n\nyes"),
                                  (3, None), (4, "yes"), (None, base), (5, near)], "doc_id int, text string")
    rows = repeated_lines(docs).collect()
    assert len(rows) == 10 and {(r.id, r.line) for r in rows if not r.kept} == {(2, 1), (4, 0), (None, 0), (5, 0)}
    texts = {r.doc_id: r.text for r in without_repeated_lines(docs).collect()}
    assert texts[2] == "Own words stay in place\n\nyes" and texts[3] is None and texts[None] == texts[4] == ""


def _with_edits(words: list[str], edits: int, draw: np.random.Generator) -> list[str]:
    out = list(words)
    for at in draw.choice(len(words), edits, replace=False):
        out[at] = f"edit{draw.integers(10**9)}"
    return out


def test_most_near_copies_of_lines_are_found_in_small_and_large_tables(spark):
    draw, rows = np.random.default_rng(5), []
    for i in range(600):  # made up: each even id has a copy with as many words changed as 0.8 allows
        words = [f"{w}{draw.integers(999)}" for w in draw.choice(WORDS, 5 + i % 56)]
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join(_with_edits(words, len(words) // 5, draw)))]
    copies = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = {r.id for r in repeated_lines(copies).where("not kept").collect()}
    assert len(found) >= 0.9 * 600 and all(i % 2 for i in found)
    others = spark.range(10_000, 40_000).select(F.col("id").alias("doc_id"), F.concat_ws(" ", *[
        F.hash("id", F.lit(k)).cast("string") for k in range(8)]).alias("text"))
    assert {r.id for r in repeated_lines(copies.union(others)).where("not kept").collect()} == found


def test_unrelated_long_lines_seldom_share_a_bucket(spark):
    """Made-up lines of words as frequent as in prose, where a few words make up most pairs of neighbours."""
    draw = np.random.default_rng(5)
    lines = [" ".join(f"w{n}" for n in draw.zipf(1.3, 80)) for _ in range(400)]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id bigint, text string")
    buckets = line_dedup.line_buckets(signed_lines(docs, "doc_id", "text"), 0.8)
    assert buckets.groupBy("bucket").agg(F.countDistinct("key").alias("n")).agg(F.sum(F.col("n") * (F.col("n") - 1) / 2)).first()[0] < 1500


def test_different_lines_with_a_shared_passage_are_not_listed_as_pairs(spark, monkeypatch):
    listed, verify = [], line_dedup.verified

    def counting(pairs, *others):
        listed.append(pairs.distinct().count())
        return verify(pairs, *others)

    monkeypatch.setattr(line_dedup, "verified", counting)
    passage = _prose(0, 20)
    docs = spark.createDataFrame([(i, f"{passage} {_prose(i, 30)}") for i in range(1, 401)], "doc_id int, text string")
    assert repeated_lines(docs).where("kept").count() == 400
    assert sum(listed) < 12 * 400  # each with the first of its 12 buckets at most, not all with all


def test_personal_data_is_learned_from_all_candidates(spark, monkeypatch):
    """The numbers and keys are made up for the test."""
    class Learned(Exception):
        pass

    class Trees:
        def __init__(self, **_):
            pass

        def fit(self, rows):
            raise Learned(rows.count())

    monkeypatch.setattr(personal_data, "GBTClassifier", Trees)
    docs = spark.range(33_000).selectExpr("id AS doc_id", "concat(if(id % 2 = 0, 'token = ', 'part '), 'k', md5(string(id))) AS text")
    with pytest.raises(Learned) as rows:
        personal_data_spans(docs)
    assert 21_000 < rows.value.args[0] < 23_000  # two thirds; the others set the threshold


def test_line_dedup_leaves_no_steps_and_no_shuffles_on_disk(spark):
    def shuffles():
        files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().mkString(" ")
        return {f for f in files.split() if "/shuffle_" in f and f.endswith(".data")}

    docs = spark.createDataFrame([(i, f"one two three four five six {i % 3}") for i in range(60)], "doc_id int, text string")
    files, folders = shuffles(), set(child_names(spark, shared_root(spark)))
    write_and_free(docs.repartition(3, "text"), new_run_dir(spark, "dealt"))
    assert shuffles() <= files
    rows = repeated_lines(docs)
    left = {n.rsplit("-", 1)[0] for n in set(child_names(spark, shared_root(spark))) - folders}
    assert left == {"dealt", "lines", "line-links", "line-groups"}
    assert rows.where("kept").count() == 1


def test_short_lines_and_scripts_without_spaces_repeat(spark):
    lines = ["Yes", "read more", "今天天气很好我们去公园", "วันนี้อากาศดีมาก", "no", "read less", "今天天气很好我们去学校了吗", "***", "❤️", ""]
    docs = spark.createDataFrame([(1, "\n".join(lines)), (2, "\n".join(lines[:4] + lines[7:]).upper())], "doc_id int, text string")
    rows = repeated_lines(docs).collect()
    assert {(r.id, r.line) for r in rows if not r.kept} == {(2, i) for i in range(4)}
    near = spark.createDataFrame([(1, "今天天气很好我们去公园"), (2, "今天天气真好我们去公园")], "doc_id int, text string")
    assert len({r.key for r in signed_lines(near, "doc_id", "text").collect()}) == 2
    assert [r.kept for r in repeated_lines(near).orderBy("id").collect()] == [True, False]


def test_different_short_lines_all_stay(spark):
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.format_string("Invoice %d paid", "id").alias("text"))
    assert repeated_lines(docs).where("kept").count() == 6000


def test_line_signs_stand_for_words(spark):
    docs = spark.createDataFrame([(1, "Été, the RIVER_stone—and 12 more\n...\n"), (2, "été the river stone and 12 more"),
                                  (3, "été the river stone or 12 more")], "doc_id int, text string")
    lines = {(r.id, r.line): r for r in signed_lines(docs, "doc_id", "text").collect()}
    first, same, other = lines[1, 0], lines[2, 0], lines[3, 0]
    assert first.key == same.key != other.key and first.signs == same.signs and len(first.signs) == 7
    assert [a == b for a, b in zip(first.signs, other.signs)] == [True] * 4 + [False] + [True] * 2
    assert lines[1, 1].key is None and lines[1, 1].signs == lines[1, 2].signs == ""


def test_mix_meets_given_shares(spark, odd_docs):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("x" * 40).alias("text"), F.when(
        F.col("id") % 10 < 7, "big").otherwise("small").alias("source"), F.when(F.col("id") % 2 == 0, "en").alias("lang"))
    rows = mixed(docs, {"source": F.col("source"), "lang": F.col("lang")}, budget=0.4,
                 targets={"source": {"big": 0.5, "small": 0.5}, "lang": {"en": 0.6, "": 0.4}}).select("mix.*").toPandas()
    kept = rows[rows["kept"]]
    assert abs((kept["source"] == "big").mean() - 0.5) < 0.05 and abs((kept["lang"] == "en").mean() - 0.6) < 0.05
    assert abs(len(kept) / 4000 - 0.4) < 0.04
    assert mixed(odd_docs, {"source": F.col("source")}).count() == 11


def test_rounds_of_the_mix_send_no_tables_to_all_tasks(odd_docs, monkeypatch):
    plans, keep = [], mixing.stored

    def noted(df, label):
        if label == "mix-weights":
            plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return keep(df, label)

    monkeypatch.setattr(mixing, "stored", noted)
    mixed(odd_docs, {"lang": F.col("lang"), "source": F.col("source")})
    assert plans and not any("Join" in plan for plan in plans)


def test_personal_data(spark, odd_docs):
    # Made-up addresses and numbers.
    text = "é😀 a.b@c.de, 10.0.0.300 or 10.0.0.30; card 4111 1111 1111 1111, not 4111 1111 1111 1112; +49 (30) 1234567."
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame([(20, text)], "doc_id bigint, text string"))
    found = {r.id: r.spans for r in personal_data_spans(docs).collect()}
    certain = [(s.kind, text[s.start: s.end]) for s in found[20] if s.certain]
    assert certain == [("email", "a.b@c.de"), ("ip", "10.0.0.30"), ("card", "4111 1111 1111 1111"), ("phone", "+49 (30) 1234567")]
    assert found[3] == found[4] == []


def test_toxicity_learns_words_that_no_list_has(spark):
    draw = np.random.default_rng(3)
    rows = []
    for i in range(600):  # made up: "zorgl.." marks toxic texts
        toxic = i % 5 == 0
        rows.append((i, _prose(i, 40) + (f" zorgl{draw.choice(list('abc'))}!" if toxic else ""), int(toxic)))
    docs = spark.createDataFrame(rows + [(None, None, None)], "doc_id int, text string, toxic int")
    scores = {r.id: r.score for r in toxicity_scores(docs, docs.where("doc_id < 400").select("doc_id", "toxic")).collect()}
    assert all((scores[i] >= 0.3) == (i % 5 == 0) for i in range(400, 600)) and scores[None] < 0.3
    alone = toxicity_scores(spark.createDataFrame([(1, "you idiot, you moron"), (2, "good day")], "doc_id int, text string"),
                            docs.limit(0)).collect()
    assert alone[0].score > 0.5 > alone[1].score


@pytest.mark.parametrize("operator", [
    exact_duplicates, simhash_groups, quality_verdicts, repeated_lines, personal_data_spans,
    lambda d: mixed(d, {"source": F.col("source")}), lambda d: count_tokens(d, jobs.vocabulary_path()),
    lambda d: pack_documents(d, jobs.vocabulary_path()), lambda d: hilbert_shards(d, ["source"], ["doc_id"]),
    lambda d: toxicity_scores(d, d.select("doc_id", F.lit(1).alias("toxic")))])
def test_empty_tables_give_empty_results(odd_docs, operator):
    assert operator(odd_docs.limit(0)).count() == 0


def test_rare_capitals_are_not_lowered(spark):
    """Capitals that newer Unicode versions added, made up into texts for the test."""
    docs = spark.createDataFrame([(1, "\u2c2f x A"), (2, "\u2c5f x a"), (3, "\u2c2f X a"), (4, "É b"), (5, "é b")], "doc_id bigint, text string")
    assert {r.id: r.keep_id for r in exact_duplicates(docs).collect()} == {1: 3, 2: 2, 3: 3, 4: 4, 5: 5}


def test_long_white_space_is_encoded(vocabulary):
    fast, slow = encoding(vocabulary), Tokenizer.from_file(vocabulary)
    for text in ("a" + " " * 1_200_000 + "b", "\n" * 1_100_000, "word " * 200_000):
        assert token_ids(text, fast, vocabulary).tolist() == slow.encode(text, add_special_tokens=False).ids
