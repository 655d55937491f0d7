"""Toxicity scores from weak supervision: many noisy voters, one label model, one linear classifier."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.llm.common import stored

#: Common English insults; each is a voter of its own.
INSULTS = ("bastard clown coward creep crybaby degenerate disgusting dumb dumbass fool freak garbage idiot imbecile jerk "
           "loser lowlife maggot moron parasite pathetic pervert psycho scum scumbag stupid trash vermin worthless").split()
WORD = re.compile(r"[^\W\d_]+")
#: Lengths of word beginnings that may become pattern voters.
STEMS = range(4, 11)


def _stems(text: str) -> set[str]:
    words = set(WORD.findall(text.lower()))
    return {w[:n] for n in STEMS for w in words if len(w) >= n}


def pattern_voters(sample: DataFrame, least: int, precision: float) -> list[str]:
    """Beginnings of words that occur almost only in texts labelled toxic."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        toxic, clean = Counter(), Counter()
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"]):
                (toxic if label else clean).update(_stems(text))
        for counts, label in ((toxic, 1), (clean, 0)):
            found = list(counts.items())
            for at in range(0, len(found), 10_000):
                yield pd.DataFrame(found[at: at + 10_000], columns=["stem", "n"]).astype({"stem": object}).assign(label=label)

    counts = sample.mapInPandas(count, "stem string, n bigint, label int").groupBy("stem").agg(
        F.sum(F.col("n") * F.col("label")).alias("toxic"), F.sum("n").alias("all"))
    return [r["stem"] for r in counts.where((F.col("toxic") >= least) & (F.col("toxic") >= precision * F.col("all")))
            .select("stem").orderBy("stem").collect()]


class Votes:
    """Finds which voters a text sets off: those whose pattern begins one of its words."""

    def __init__(self, voters: list[str]) -> None:
        self.automaton = ahocorasick.Automaton()
        for i, voter in enumerate(voters):
            self.automaton.add_word(voter, (i, len(voter)))
        self.automaton.make_automaton()

    def of(self, text: str) -> list[int]:
        text = text.lower()
        return sorted({i for end, (i, n) in self.automaton.iter(text) if end < n or not text[end - n].isalpha()})


def label_model(votes: np.ndarray, labels: np.ndarray, weights: np.ndarray, rounds: int = 20) -> tuple[np.ndarray, np.ndarray]:
    """The probability that each text is toxic, and the same for a text that sets off one voter alone.

    A generative model of votes and given labels: expectation maximisation
    estimates how often each voter speaks up in either class, and the share of
    given labels that are right. Voters that agree beyond what the class
    explains share their weight; silence says nothing.
    """
    toxic = np.where(labels == 1, 0.95, 0.05)
    squash = lambda logit: 1 / (1 + np.exp(-np.clip(logit, -9, 9)))
    for _ in range(rounds):
        a, b = weights * toxic, weights * (1 - toxic)
        prior = np.log(a.sum() / b.sum())
        in_toxic, in_clean = (a @ votes + 1) / (a.sum() + 2), (b @ votes + 1) / (b.sum() + 2)
        rest = (votes - np.outer(toxic, in_toxic) - np.outer(1 - toxic, in_clean)) * np.sqrt(weights / weights.sum())[:, None]
        spread = np.sqrt((rest ** 2).sum(0)) + 1e-9
        share = 1 / np.maximum(np.clip(rest.T @ rest / np.outer(spread, spread), 0, 1).sum(0), 1)
        right = np.clip((weights * np.where(labels == 1, toxic, 1 - toxic)).sum() / weights.sum(), 0.6, 0.99)
        says = np.log(in_toxic / in_clean)
        toxic = squash(prior + np.where(labels == 1, 1, -1) * np.log(right / (1 - right)) + votes @ (share * says))
    return toxic, squash(prior + says)


def fit_linear(features: np.ndarray, target: np.ndarray, weights: np.ndarray, ridge: float = 1e-3, rounds: int = 30) -> np.ndarray:
    """Logistic regression on soft labels by Newton's method; the last coefficient is the intercept."""
    x = np.hstack([features, np.ones((len(features), 1))])
    w, share = np.zeros(x.shape[1]), weights / weights.sum()
    penalty = np.append(np.full(features.shape[1], ridge), 1e-6)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (share * p * (1 - p))[:, None]).T @ x + np.diag(penalty), x.T @ (share * (p - target)) + penalty * w)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return w


def _sample(labels: DataFrame, size: int) -> tuple[DataFrame, dict[int, float]]:
    """Up to ``size`` labelled ids of each class, and how many rows each of them stands for."""
    known = labels.where(F.col("id").isNotNull() & F.col("label").isNotNull()).groupBy("id").agg(F.max("label").alias("label"))
    counts = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    parts = [known.where(F.col("label") == v).orderBy(F.xxhash64("id"), "id").limit(size) for v in (0, 1)]
    return parts[0].union(parts[1]), {v: max(1.0, n / size) for v, n in counts.items()}


def toxicity_scores(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    label_col: str = "toxic", sample_size: int = 5000, precision: float = 0.85) -> DataFrame:
    """Score every whole text for toxicity.

    Returns one row per row of ``docs``: ``id``, ``score`` (0 to 1) and
    ``votes``, the patterns found. ``labels`` holds the rows to learn from, by
    ``id_col``; at most ``sample_size`` of each class are used, chosen by a hash
    of the id. A NULL or empty text sets off no voter and gets the score of
    such texts. Without labels of both classes, the score follows from the
    number of insults alone. Repeated rows get equal scores; other columns of
    ``docs`` are not read.

    Voters are common insults and beginnings of words that mark toxic texts of
    the sample, also in languages without a word list. A label model weighs
    them and the given labels into probabilities, on which a linear classifier
    is trained, along with one made-up text per voter that sets off only this
    one, since short texts do. Only the coefficients go to the executors.
    """
    chosen, stands_for = _sample(labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")), sample_size)
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    voters, weights = list(INSULTS), np.append(np.full(len(INSULTS), 2.0), -3.0)
    if len(stands_for) == 2:
        sample = stored(texts.join(F.broadcast(chosen), "id").select("text", "label"), "toxicity-sample")
        toxic = sample.where("label = 1").count()
        voters += [v for v in pattern_voters(sample, max(3, toxic // 80), precision) if v not in voters]
        known = voters

        def vote(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            finder = Votes(known)
            for batch in batches:
                yield pd.DataFrame({"votes": [finder.of(t) for t in batch["text"]], "label": batch["label"]})

        rows = sample.mapInPandas(vote, "votes array<int>, label int").toPandas()
        matrix = np.zeros((len(rows), len(voters)), np.float32)
        for i, found in enumerate(rows["votes"]):
            matrix[i, found] = 1
        given = rows["label"].to_numpy()
        if len(set(given)) == 2:
            each = np.where(given == 1, stands_for[1], stands_for[0])
            toxic_texts, alone = label_model(matrix, given, each)
            single = np.full(len(voters), each.sum() / len(voters) / 10)
            weights = fit_linear(np.vstack([matrix, np.eye(len(voters))]), np.append(toxic_texts, alone), np.append(each, single))

    final, coefficients = voters, weights

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        finder = Votes(final)
        for batch in batches:
            found = [finder.of(t) for t in batch["text"]]
            logit = np.array([coefficients[-1] + coefficients[f].sum() for f in found], float)
            yield pd.DataFrame({"id": batch["id"], "score": 1 / (1 + np.exp(-np.clip(logit, -30, 30))),
                                "votes": [[final[i] for i in f] for f in found]})

    return texts.mapInPandas(score, f"id {docs.schema[id_col].dataType.simpleString()}, score double, votes array<string>")
