"""Toxicity scores from weak supervision: voters, a label model and a linear classifier."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.checkpoints import staged
from encore.functions import ship_package_to_workers

#: Labelled documents that a model is fitted on at most, chosen by a hash of their ids.
MAX_LABELLED = 16_000
TERMS, LEXICONS = 384, 24
#: Standard errors by which a term must be commoner in toxic texts to join a lexicon.
LEAD = 6
#: Ways of writing that often go with insults, in any topic.
PATTERNS = {
    "threat": r"(?i)\b(?:kill|hurt|hunt|burn) (?:you|yourself|them|him|her)\b",
    "address": r"(?i)\byou(?:'re| are) (?:an? |such an? |so |all )?(?:\w+ )?(?:idiot|moron|loser|stupid|pathetic|worthless)",
    "shouting": r"(?:\b[A-Z]{3,}\b\W+){4}",
    "marks": r"[!?]{3,}",
    "masked": r"\b[a-zA-Z]+[*#@$]{2,}[a-zA-Z]*\b",
}
WORD = re.compile(r"\w+")
ABSTAIN, CLEAN, TOXIC = 0, 1, 2


def terms_of(text: str | None) -> set[str]:
    """Different words of a whole text in lower case, and beginnings of longer words (marked with *)."""
    words = set(WORD.findall((text or "").lower()))
    return words.union(*({w[:n] + "*" for w in words if len(w) > n} for n in (4, 5)))


@dataclass
class ToxicityModel:
    """Weights of terms whose presence makes a text more or less likely to be toxic."""

    bias: float
    weights: dict[str, float] = field(default_factory=dict)

    def scores(self, texts) -> np.ndarray:
        told: dict[str, tuple[str, ...]] = {}
        sums = []
        for text in texts:
            found: set[str] = set()
            for word in set(WORD.findall((text or "").lower())):
                known = told.get(word)
                if known is None:
                    known = tuple(t for t in (word, word[:4] + "*" * (len(word) > 4), word[:5] + "*" * (len(word) > 5))
                                  if t in self.weights)
                    if len(told) < 300_000:
                        told[word] = known
                if known:
                    found.update(known)
            sums.append(self.bias + sum(self.weights[t] for t in sorted(found)))
        return 1 / (1 + np.exp(-np.clip(np.array(sums, dtype=float), -50, 50)))


def score(docs: DataFrame, model: ToxicityModel, text: str = "text", name: str = "score") -> DataFrame:
    """`docs` with `name`: how likely each whole text is toxic, 0 to 1. Null counts as empty."""
    ship_package_to_workers()
    return docs.withColumn(name, F.pandas_udf(lambda texts: pd.Series(model.scores(texts)), "double")(F.col(text)))


def fit(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic",
        max_labelled: int = MAX_LABELLED) -> ToxicityModel:
    """A model fitted on at most `max_labelled` of the documents that `labels` (doc_id, toxic 0/1) names.

    Terms that toxic documents share form many small lexicons. Each lexicon and each pattern is a voter, and
    so is the human label. The label model weighs the votes, and the classifier learns its verdicts. Without toxic labels every text gets the same low score.
    """
    ship_package_to_workers()
    chosen = labels.where(F.col(label).isin(0, 1) & F.col(doc_id).isNotNull()).groupBy(
        F.col(doc_id).alias("__id")).agg(F.max(F.col(label).cast("int")).alias("__toxic"))
    chosen = staged(chosen.orderBy(F.xxhash64("__id"), "__id").limit(max_labelled), "labelled")
    texts = staged(docs.join(chosen, F.col(doc_id) == F.col("__id")).select(
        F.col("__id").alias("id"), F.col(text).alias("text"), F.col("__toxic").alias("toxic")), "labelled_texts")

    def count(batches):
        for batch in batches:
            seen = [Counter(), Counter()]
            for t, toxic in zip(batch["text"], batch["toxic"]):
                seen[toxic].update(terms_of(t))
            yield pd.DataFrame([(t, seen[1][t], seen[0][t]) for t in seen[0] | seen[1]], columns=["term", "toxic", "clean"])

    totals = texts.agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic")).first()
    n, toxic = totals["n"], totals["toxic"] or 0
    if not toxic or toxic == n:
        return ToxicityModel(bias=6.0 if toxic else -6.0)
    # Clean documents count in every batch, also where no toxic one holds the term. Only terms of toxic documents can join a lexicon.
    common = texts.mapInPandas(count, "term string, toxic long, clean long").groupBy("term").agg(
        F.sum("toxic").alias("in_toxic"), F.sum("clean").alias("in_clean")).where("in_toxic >= 3")
    # How far the share among toxic texts lies above the share among clean ones, in standard errors.
    share, all_share = F.col("in_toxic") / toxic - F.col("in_clean") / (n - toxic), (F.col("in_toxic") + F.col("in_clean")) / n
    lead = share / F.sqrt(all_share * (1 - all_share) * (1 / toxic + 1 / (n - toxic)) + 1e-12)
    ranked = common.withColumn("lead", lead).where(F.col("lead") > LEAD).orderBy(F.desc("lead"), "term")
    terms = [r["term"] for r in ranked.limit(TERMS).select("term").collect()]
    place = {t: i for i, t in enumerate(terms)}

    def look(batches):
        rules = [re.compile(p) for p in PATTERNS.values()]
        for batch in batches:
            yield pd.DataFrame({
                "id": batch["id"], "toxic": batch["toxic"],
                "terms": [sorted(place[t] for t in terms_of(x) if t in place) for x in batch["text"]],
                "patterns": [[bool(r.search(x or "")) for r in rules] for x in batch["text"]]})

    seen = texts.mapInPandas(look, "id long, toxic int, terms array<int>, patterns array<boolean>").toPandas()
    seen = seen.sort_values("id")  # at most max_labelled short rows
    has = np.zeros((len(seen), len(terms)), np.float32)
    for row, found in enumerate(seen["terms"]):
        has[row, found] = 1
    votes = [np.where(has[:, i::LEXICONS].any(1), TOXIC, ABSTAIN) for i in range(min(LEXICONS, len(terms)))]
    votes += list(np.where(np.stack(seen["patterns"].to_numpy()), TOXIC, ABSTAIN).T)
    votes += [np.where(has.any(1), ABSTAIN, CLEAN), np.where(seen["toxic"] == 1, TOXIC, CLEAN)]
    belief = label_model(np.stack(votes, axis=1), start=seen["toxic"].to_numpy(float))
    bias, weights = logistic(has, belief)
    return ToxicityModel(bias, {t: float(w) for t, w in zip(terms, weights)})


def label_model(votes: np.ndarray, start: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Probability that each row is toxic, given its voters' votes.

    Expectation maximisation estimates how often each voter casts each vote on toxic and on clean rows.
    A voter that abstains says nothing about the row.
    Voters that agree more than the verdicts explain share their say: each counts as one over one plus
    its correlations with the others. Only the last voter, a human who does not read the lexicons, keeps
    a full say. The share of toxic rows stays that of `start`.
    """
    cast = np.stack([votes == v for v in (CLEAN, TOXIC)], axis=2).astype(float)
    lean = cast[:, :, 1] - cast[:, :, 0]
    belief, say, share = np.clip(start, 0.02, 0.98), np.ones(votes.shape[1]), np.clip(start.mean(), 0.001, 0.999)
    for _ in range(rounds):
        odds, residual = np.full(len(votes), np.log(share / (1 - share))), lean.copy()
        for sign, side in ((-1, 1 - belief), (1, belief)):
            rates = (np.einsum("n,nvk->vk", side, cast) + 0.5) / (side.sum() + 1.5)
            odds += sign * np.einsum("nvk,vk,v->n", cast, np.log(rates), say)
            residual -= side[:, None] * (side @ lean / max(side.sum(), 1e-9))
        spread = residual.std(0)
        together = np.cov(residual.T) / np.maximum(np.outer(spread, spread), 1e-4)
        say = 1 / (1 + np.clip(together - np.diag(np.diag(together)), 0, 1).sum(1))
        say[-1] = 1.0
        new = 1 / (1 + np.exp(-np.clip(odds, -50, 50)))
        if np.abs(new - belief).max() < 1e-6:
            return new
        belief = new
    return belief


def logistic(x: np.ndarray, y: np.ndarray, penalty: float = 0.3, rounds: int = 60) -> tuple[float, np.ndarray]:
    """Bias and weights of a ridge logistic regression on soft labels, by Newton steps."""
    x = np.hstack([np.ones((len(x), 1), np.float32), x])
    w = np.zeros(x.shape[1])
    ridge = np.full(len(w), penalty)
    ridge[0] = 1e-3
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        spread = (p * (1 - p) + 1e-6).astype(np.float32)
        step = np.linalg.solve((x * spread[:, None]).T @ x + np.diag(ridge), x.T @ (y - p) - ridge * w)
        w += step / max(1.0, np.abs(step).max())  # a full step can overshoot where terms decide alone
        if np.abs(step).max() < 1e-4:
            break
    return float(w[0]), w[1:]
