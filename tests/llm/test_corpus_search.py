"""Near duplicates, collocations and hard negatives against plain versions that compare everything with everything."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimlake.llm.collocations import PhraseIndex, collocations
from claimlake.llm.common import stored
from claimlake.llm.hard_negatives import hard_negatives

WORDS = "river stone garden window market winter doctor letter summer bridge forest engine kitchen paper silver".split()
DOC_SCHEMA = "doc_id bigint, text string, lang string, node string, n int, key string, phrase string, set binary"


def _docs(spark, rows):
    return spark.createDataFrame([(i, text, lang, "clash", 1, "clash", "clash", b"clash") for i, text, lang in rows], DOC_SCHEMA)


@pytest.fixture(scope="module")
def edited(spark):
    """Made up for the tests: families of texts with 0 to 30 changed words, and odd rows."""
    draw = np.random.default_rng(5)
    rows = []
    for family in range(6):
        base = [f"{w}{draw.integers(40)}" for w in draw.choice(WORDS, 30 + 40 * family)]
        for _ in range(25):
            text = list(base)
            for at in draw.integers(0, len(text), draw.integers(0, 1 + len(text) // 8)):
                text[at] = f"new{draw.integers(10 ** 6)}"
            rows.append((len(rows) + 10, " ".join(text), "en"))
    long = " ".join(f"{w}{i // 3}" for i, w in enumerate(draw.choice(WORDS, 30000)))
    rows += [(1, None, None), (2, "", "en"), (3, " \t\n", "en"), (4, "One", "en"), (5, "oNE", "en"), (6, "one two", "en"), (7, "one\ttwo", None),
             (8, long, "en"), (9, long + " end", "en"), (None, "no id", "en"), (900, "no id", "en"), (901, "É x É x", "fr"), (902, "é x é x", "fr"), rows[0]]
    return rows


def _sets(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return set(zip(words, words[1:])) if len(words) > 1 else set(words)


def _plain_collocations(rows, longest, least, top):
    counts, total = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts[lang].update(tuple(words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    for lang, count in counts.items():
        phrases = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        covered = {p[i:i + k] for p, a in phrases.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
                   if 2 * a >= phrases[p[i:i + k]]}
        scored = []
        for p in phrases.keys() - covered:
            score, cut = min((10 ** 6 * count[p] ** 2 // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -count[p], " ".join(p).encode(), count[p[:cut]], count[p[cut:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            yield lang, rank, phrase.decode(), -a, left, right, total[lang], -score


@pytest.mark.parametrize("longest", [2, 3, 4])
def test_collocations(spark, longest):
    """Made-up sentences with fixed expressions, breaks, ties and odd rows."""
    draw = np.random.default_rng(longest)
    fixed = ["as a matter of fact", "New York", "red tape", "tape"]
    rows = [(i, "".join(draw.choice([*WORDS[:5], *fixed]) + draw.choice([" ", " ", " ", "\t", ". ", "\n", " "]) for _ in range(40)),
             draw.choice(["en", "de"])) for i in range(60)]
    rows += [(98, None, "en"), (99, "", None), (None, "a b " * 300, None), (97, " .. ", "fr"), rows[0]]
    found = collocations(_docs(spark, [(i, t, None if lang is None else str(lang)) for i, t, lang in rows]).repartition(3),
                         longest=longest, least=4, top=50)
    assert sorted(map(tuple, found.collect())) == sorted(_plain_collocations(rows, longest, 4, 50))
    assert collocations(_docs(spark, rows[-3:-2]).where("false")).collect() == []


def test_phrase_index_extends_to_both_sides():
    ids = np.random.default_rng(3).integers(0, 6, 500).astype(np.int32)
    index = PhraseIndex(ids, 6, 3)
    phrases, text = index.words(), ids.tolist()
    for size in (2, 3, 4):
        phrases = index.extended(phrases)
        found = {tuple(w): n for w, n in zip(phrases.words.tolist(), phrases.size.tolist())}
        assert found == Counter(w for i in range(501 - size) if 0 not in (w := tuple(text[i:i + size])))


def test_hard_negatives(spark):
    """Made-up vectors near four centres, with repeated and unusable rows, ties and vectors of other lengths."""
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(4, 12))
    rows = [(i, (centres[i % 4] + 0.5 * draw.normal(size=12)).tolist(), int(i % 4 if i % 5 else draw.integers(4)), "clash") for i in range(600)]
    rows += [(600 + i, rows[i][1], rows[i][2], "clash") for i in range(0, 40, 3)] + [rows[7]]
    rows += [(701, None, 1, "x"), (702, [float("nan")] * 12, 1, "x"), (703, [None] + [1.0] * 11, 1, "x"), (704, [float("inf")] * 12, 1, "x"),
             (705, [1.0] * 12, None, "x"), (None, [1.0] * 12, 1, "x"), (706, [1.0, 2.0], 2, "x"), (707, [], 2, "x")]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int, part string")
    found = hard_negatives(vectors, F.col("vec_id") % 20 == 0)
    usable = {r[0]: r for r in rows if r[0] is not None and r[0] not in range(701, 706)}
    ids = np.array(sorted(usable))
    matrix = np.array([np.r_[np.floor(np.array(usable[i][1]) * 256), np.zeros(12 - len(usable[i][1]))] for i in ids]).astype(int)
    labels, want = np.array([usable[i][2] for i in ids]), set()
    for at in np.flatnonzero(ids % 20 == 0):
        scores = matrix @ matrix[at]
        order = [i for i in np.lexsort((ids, -scores)) if i != at]
        for p in [i for i in order if labels[i] == labels[at]][:5]:
            near = [i for i in order if labels[i] != labels[at] and 50 * scores[p] <= 100 * scores[i] <= 95 * scores[p]][:3]
            want |= {(ids[at], ids[p], rank, ids[i], scores[p], scores[i]) for rank, i in enumerate(near, 1)}
    assert len(want) > 100 and sorted(map(tuple, found.collect())) == sorted(want)
    assert hard_negatives(vectors.where("false"), F.lit(True)).collect() == []


def test_python_functions_get_a_bounded_number_of_large_rows(spark):
    sizes = stored(spark.range(0, 10, 1, 1).mapInPandas(lambda batches: (b.assign(id=len(b)) for b in batches), "id bigint"), "sizes", python_rows=3)
    assert sorted(r.id for r in sizes.collect()) == [1, *[3] * 9]
