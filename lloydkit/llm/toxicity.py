"""Toxicity scores learned by weak supervision."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lloydkit.llm.hashing import ALPHANUMERIC, hash_sample, pieces, word_hashes
from lloydkit.llm.storage import saved
from lloydkit.session import ship_package

#: Lengths in bytes of the word beginnings that patterns ask for.
BEGINNINGS = (3, 4, 5, 6, 7, 8)
MOST_VOTERS = 512
#: Toxic texts that a pattern must be found in, however many there are.
LEAST_TEXTS = 3
#: Least share of toxic texts that the annotator is taken to have marked.
ANNOTATED = 0.95


def patterns(texts: list[str | None], among: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs of a text's place and a pattern found in it: a word, or how a word begins.

    ``among``, sorted, restricts the patterns; the second array then has places in it.
    """
    coarse = None
    if among is not None:
        coarse = np.zeros(1 << 20, dtype=bool)
        coarse[among >> np.uint64(44)] = True
    found: list[tuple[np.ndarray, np.ndarray]] = [(np.empty(0, dtype=np.int64), np.empty(0, dtype=np.uint64))]
    for places, lot in pieces(texts):
        place, hashes = word_hashes(lot, ALPHANUMERIC, BEGINNINGS)
        text = np.asarray(places, dtype=np.int64)[place]
        for h in hashes:
            use = h != 0 if coarse is None else coarse[h >> np.uint64(44)]
            found.append((text[use], h[use]))
    text, value = (np.concatenate(x) for x in zip(*found))
    if among is not None:
        spot = np.minimum(np.searchsorted(among, value), max(0, len(among) - 1))
        hit = among[spot] == value if len(among) else np.zeros(len(value), dtype=bool)
        text, value = text[hit], spot[hit]
    order = np.lexsort((value, text))
    text, value = text[order], value[order]
    new = np.ones(len(text), dtype=bool)
    new[1:] = (text[1:] != text[:-1]) | (value[1:] != value[:-1])
    return text[new], value[new]


def _frequencies(rows: DataFrame, among: np.ndarray | None = None) -> DataFrame:
    """``pattern, n``: in how many rows' texts each pattern is found."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            value, n = np.unique(patterns(batch["text"].tolist(), among)[1], return_counts=True)
            value = among[value] if among is not None else value
            yield pd.DataFrame({"pattern": value.view(np.int64), "n": n})

    return rows.mapInPandas(count, "pattern long, n long").groupBy("pattern").agg(F.sum("n").alias("n"))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def posterior_labels(votes: np.ndarray, marks: np.ndarray, weight: np.ndarray, rounds: int = 20) -> np.ndarray:
    """Each text's probability of being toxic under a generative model of the votes.

    Every voter has a rate of voting for toxic texts and one for others, and abstains where its
    pattern is not found. The annotator, whose ``marks`` are given, votes on every text. Expectation-
    maximisation estimates all rates. What voters have in common beyond the class is their
    correlation: the more of it a pattern has, the less its vote counts, so that ten patterns of one
    insult count as one. Rows count ``weight`` times.
    """
    every = np.column_stack([votes, marks]).astype(float)
    toxic = np.where(marks > 0, 0.95, 0.05)
    for _ in range(rounds):
        a, b = weight * toxic, weight * (1 - toxic)
        yes = (a @ every + 0.5) / (a.sum() + 1)
        no = (b @ every + 0.5) / (b.sum() + 1)
        yes[-1] = max(yes[-1], ANNOTATED)
        rest = every - np.outer(toxic, yes) - np.outer(1 - toxic, no)
        common = (rest * weight[:, None]).T @ rest
        scale = np.sqrt(np.diag(common)) + 1e-9
        alone = 1 / np.maximum(1, np.clip(common / np.outer(scale, scale), 0, 1)[:, :-1].sum(axis=1))
        alone[-1] = 1
        silent = (1 - marks) * np.log((1 - yes[-1]) / (1 - no[-1]))
        toxic = _sigmoid(np.log(a.sum() + 1) - np.log(b.sum() + 1) + every @ (alone * np.log(yes / no)) + silent)
    return toxic


def fit_linear(votes: np.ndarray, labels: np.ndarray, weight: np.ndarray, penalty: float = 0.1) -> np.ndarray:
    """Logistic regression on soft labels by Newton's method; the last coefficient is the constant.

    The penalty is light, so that a text with a single insult can score as toxic: few texts have
    just one, and a heavier penalty leaves the patterns' weights too small for them.
    """
    x = np.column_stack([votes, np.ones(len(votes))]).astype(float)
    beta, ridge = np.zeros(x.shape[1]), np.full(x.shape[1], penalty)
    ridge[-1] = 1e-6
    for _ in range(25):
        p = _sigmoid(x @ beta)
        slope = x.T @ (weight * (labels - p)) - ridge * beta
        step = np.linalg.solve((x * (weight * p * (1 - p) + 1e-9)[:, None]).T @ x + np.diag(ridge), slope)
        beta += step * min(1.0, 5 / (np.abs(step).max() + 1e-9))
        if np.abs(step).max() < 1e-6:
            break
    return beta


@dataclass
class ToxicityModel:
    """Patterns (sorted hashes) with their weights, and a constant."""

    patterns: np.ndarray
    weights: np.ndarray
    constant: float

    def score(self, texts: list[str | None]) -> np.ndarray:
        text, pattern = patterns(texts, self.patterns)
        return _sigmoid(np.bincount(text, self.weights[pattern], minlength=len(texts)) + self.constant)


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       label_col: str = "toxic", most_rows: int = 20_000) -> ToxicityModel:
    """Learns from about ``most_rows`` labelled documents, whole texts.

    The voters are words and word beginnings that at least ``LEAST_TEXTS`` of the texts marked as
    toxic have, and far more of them than chance would give; the ``MOST_VOTERS`` clearest vote. A label model turns
    their votes and the marks into posterior labels, and a linear classifier is trained on these.
    Labels other than 0 and 1 and labels without a document are left out. Without any toxic
    label, every text scores 0.
    """
    ship_package(docs.sparkSession)
    marks = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()).groupBy(id_col).agg(F.max(label_col).alias("mark"))
    marks = hash_sample(marks, id_col, most_rows).select(F.col(id_col).alias("id"), "mark")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = saved(texts.join(F.broadcast(marks), "id").select("text", "mark"), "labelled")
    sizes = {r["mark"]: r["count"] for r in rows.groupBy("mark").count().collect()}
    n_toxic, n_clean = sizes.get(1, 0), sizes.get(0, 0)
    nothing = ToxicityModel(np.empty(0, dtype=np.uint64), np.empty(0), -30.0)
    if not n_toxic:
        return nothing

    often = _frequencies(rows.where("mark = 1")).where(F.col("n") >= LEAST_TEXTS).toPandas()
    often["pattern"] = often["pattern"].to_numpy().view(np.uint64)
    often = often.sort_values("pattern")
    known = often["pattern"].to_numpy()
    clean = _frequencies(rows.where("mark = 0"), known).toPandas()
    n = often["n"].to_numpy() + np.zeros(len(often))
    n_other = np.zeros(len(often))
    n_other[np.searchsorted(known, clean["pattern"].to_numpy().view(np.uint64))] = clean["n"]
    rate = n_toxic / (n_toxic + n_clean + 1)
    excess = (n - (n + n_other) * rate) / np.sqrt((n + n_other) * rate * (1 - rate))
    best = np.argsort(-excess, kind="stable")[:MOST_VOTERS]
    voters = np.sort(known[best[excess[best] >= 6]])
    if not len(voters):
        return nothing

    def vote(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            text, pattern = patterns(batch["text"].tolist(), voters)
            lists = np.split(pattern, np.searchsorted(text, np.arange(1, len(batch))))
            yield pd.DataFrame({"mark": batch["mark"], "votes": [x.tolist() for x in lists]})

    cast = rows.mapInPandas(vote, "mark int, votes array<int>").groupBy("mark", "votes").count().toPandas()
    votes = np.zeros((len(cast), len(voters)))
    for i, found in enumerate(cast["votes"]):
        votes[i, np.asarray(found, dtype=int)] = 1
    weight = cast["count"].to_numpy(dtype=float)
    labels_now = posterior_labels(votes, cast["mark"].to_numpy(), weight)
    beta = fit_linear(votes, labels_now, weight)
    return ToxicityModel(voters, beta[:-1], float(beta[-1]))


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's ``id`` and toxicity ``score`` (0 to 1); only its text is looked at.

    Null and empty texts score as texts without any pattern do.
    """
    return docs.select(F.col(id_col).alias("id"), toxicity(docs, model)(F.col(text_col)).alias("score"))


def toxicity(docs: DataFrame, model: ToxicityModel):
    """A function of a text column that gives the model's scores."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.score(texts.tolist()))

    return score
