"""Toxic spans and document scores from a linear-chain conditional random field.

Words of labelled documents are labelled first: a word is toxic if it stands in a
toxic document and itself, or its beginning, is typical of toxic ones. The field
learns from these how toxic each such feature is and how toxic words follow each
other. Forward-backward gives every word's marginal probability; a document's
score is a logistic function of its expected number of toxic words and of its
most toxic one.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.tables import read_table

WORDS = re.compile(r"\w+")
#: Labelled documents that the field is fitted on, taken by hash of their id.
TRAINING_DOCS = 5_000
#: Lengths of the word beginnings that count as features beside whole words.
STEMS = range(5, 9)
#: A feature is typical if its log-likelihood ratio and its odds are this high.
LEAST_RATIO, LEAST_ODDS, MOST_FEATURES = 12.0, 20.0, 20_000
#: Words in one chain: a longer line starts a new one.
CHAIN_WORDS = 256
STEPS, RATE, DECAY = 150, 0.2, 1e-4


def lowered(text: str) -> str:
    """Lower case with every character in its place."""
    low = text.lower()
    return low if len(low) == len(text) else "".join(c.lower() if len(c.lower()) == 1 else c for c in text)


def features(word: str) -> list[str]:
    return [word, *(f"{word[:n]}*" for n in STEMS if len(word) > n)]


def typical_features(texts: list[str], toxic: list[int]) -> dict[str, int]:
    """Features that tell toxic documents from others, numbered."""
    sizes, seen = Counter(toxic), {0: Counter(), 1: Counter()}
    for text, label in zip(texts, toxic):
        seen[label].update({f for w in set(WORDS.findall(lowered(text))) for f in features(w)})
    base = sizes[1] / max(len(texts), 1)
    scored = []
    for feature, hits in seen[1].items():
        n = hits + seen[0][feature]
        share = hits / n
        ratio = 2 * n * (share * math.log(share / base)
                         + (1 - share and (1 - share) * math.log((1 - share) / (1 - base))))
        odds = (hits + 0.5) / (n - hits + 0.5) * (sizes[0] + 1) / (sizes[1] + 1)
        if ratio >= LEAST_RATIO and odds >= LEAST_ODDS:
            scored.append((-ratio, feature))
    return {feature: i for i, (_, feature) in enumerate(sorted(scored)[:MOST_FEATURES])}


def forward_backward(emission: np.ndarray, lengths: np.ndarray, transition: np.ndarray):
    """Marginals of being toxic, and of each pair of states, for chains side by side.

    ``emission`` (words, chains) scores each word as toxic against not.
    Returns arrays of shape (words, chains) and (words, chains, 2, 2); in the
    latter, entry t pairs words t - 1 and t. Both are 0 past a chain's end.
    """
    steps, chains = emission.shape
    move = np.exp(transition)
    local = np.stack([np.ones_like(emission), np.exp(np.clip(emission, -30, 30))], -1)
    ahead = np.empty((steps, chains, 2))
    now = local[0]
    for t in range(steps):
        if t:
            now = (now @ move) * local[t]
        now = now / now.sum(1, keepdims=True)
        ahead[t] = now
    marginal = np.zeros((steps, chains))
    pairs = np.zeros((steps, chains, 2, 2))
    back = np.ones((chains, 2))
    for t in range(steps - 1, -1, -1):
        inside = (t < lengths)[:, None]
        both = ahead[t] * back
        marginal[t] = (both[:, 1] / both.sum(1)) * inside[:, 0]
        if t:
            weighed = local[t] * back
            joint = ahead[t - 1][:, :, None] * move * weighed[:, None, :]
            pairs[t] = joint / joint.sum((1, 2), keepdims=True) * inside[:, :, None]
            behind = weighed @ move.T
            back = np.where(inside, behind / behind.sum(1, keepdims=True), 1.0)
    return marginal, pairs


class ToxicityModel:
    """The fitted field and the logistic function of its marginals."""

    def __init__(self, texts: list[str], toxic: list[int]):
        self.numbers = typical_features(texts, toxic) if 0 < sum(toxic) < len(toxic) else {}
        self.weights = np.zeros(len(self.numbers))
        self.bias, self.transition = -4.0, np.zeros((2, 2))
        if self.numbers:
            self._fit_field(texts, toxic)
        self._fit_scores([self.spans(text)[:2] for text in texts], np.array(toxic, float))

    def _features(self, word: str) -> list[int]:
        return [self.numbers[f] for f in features(word) if f in self.numbers]

    def _chains(self, text: str) -> Iterator[list[tuple[int, int, list[int]]]]:
        """Lines with a typical feature, as (start, end, features) of their words."""
        if not hasattr(self, "finder"):
            self.finder = ahocorasick.Automaton()
            for feature in self.numbers:
                self.finder.add_word(feature.rstrip("*"), len(feature))
            if self.numbers:
                self.finder.make_automaton()
        low = lowered(text)
        done = 0
        for at, _ in self.finder.iter(low) if self.numbers else ():
            if at < done:
                continue
            start, end = low.rfind("\n", 0, at + 1) + 1, low.find("\n", at)
            done = end if end >= 0 else len(low)
            words = [(m.start(), m.end(), self._features(m[0])) for m in WORDS.finditer(low, start, done)]
            for first in range(0, len(words), CHAIN_WORDS):
                chain = words[first:first + CHAIN_WORDS]
                if any(w[2] for w in chain):
                    yield chain

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "finder"}

    def _emission(self, chains: list) -> tuple[np.ndarray, np.ndarray]:
        lengths = np.array([len(c) for c in chains])
        scores = np.full((lengths.max(), len(chains)), self.bias)
        for column, chain in enumerate(chains):
            for row, (_, _, found) in enumerate(chain):
                if found:
                    scores[row, column] += self.weights[found].sum()
        return scores, lengths

    def _fit_field(self, texts: list[str], toxic: list[int]) -> None:
        """Gradient ascent on the likelihood of the word labels."""
        chains, labels = [], []
        for text, label in zip(texts, toxic):
            for chain in self._chains(text):
                chains.append(chain)
                labels.append(label)
        _, lengths = self._emission(chains)
        truth = np.zeros((lengths.max(), len(chains)))
        at = []  # (word, chain, feature)
        for column, (chain, label) in enumerate(zip(chains, labels)):
            for row, (_, _, found) in enumerate(chain):
                truth[row, column] = bool(found) and label
                at += [(row, column, f) for f in found]
        rows, columns, found = np.array(at).T
        inside = np.arange(len(truth))[:, None] < lengths
        pair = (truth[:-1] * 2 + truth[1:]).astype(int)[inside[1:]]
        true_pairs = np.bincount(pair, minlength=4).reshape(2, 2)
        speed = [np.zeros_like(self.weights), 0.0, np.zeros((2, 2))]
        for _ in range(STEPS):
            emission = np.full(truth.shape, self.bias)
            np.add.at(emission, (rows, columns), self.weights[found])
            marginal, pairs = forward_backward(emission, lengths, self.transition)
            gap = truth - marginal
            slopes = [np.bincount(found, gap[rows, columns], len(self.weights)) - 0.05 * self.weights,
                      gap[inside].sum(), true_pairs - pairs.sum((0, 1))]
            values = [self.weights, self.bias, self.transition]
            for k, slope in enumerate(slopes):
                speed[k] = 0.9 * speed[k] + 0.1 * slope**2
                values[k] = values[k] + RATE * slope / (np.sqrt(speed[k]) + 1e-3)
            self.weights, self.bias, self.transition = values

    def spans(self, text: str) -> tuple[float, float, list[tuple[int, int]]]:
        """Expected toxic words, the highest marginal, and offsets of runs of toxic words."""
        chains = list(self._chains(text))
        if not chains:
            return 0.0, 0.0, []
        marginal, _ = forward_backward(*self._emission(chains), self.transition)
        runs: list[tuple[int, int]] = []
        for column, chain in enumerate(chains):
            last = None
            for row in np.flatnonzero(marginal[:len(chain), column] >= 0.5).tolist():
                start, end, _ = chain[row]
                if last == row - 1:
                    start = runs.pop()[0]
                runs.append((start, end))
                last = row
        known = [marginal[row, column] for column, chain in enumerate(chains)
                 for row, word in enumerate(chain) if word[2]]
        return float(sum(known)), float(max(known)), runs

    def _fit_scores(self, found: list[tuple[float, float]], toxic: np.ndarray) -> None:
        """Logistic regression by Newton's method with a light penalty.

        Without any label, every text counts as clean.
        """
        if not found:
            self.logit = np.array([-5.0, 0.0, 0.0])
            return
        x = np.array([[1.0, math.log1p(n), top] for n, top in found])
        self.logit = np.zeros(3)
        for _ in range(30):
            p = 1 / (1 + np.exp(-x @ self.logit))
            slope = x.T @ (toxic - p) - 0.1 * self.logit
            self.logit += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(3), slope)

    def score(self, expected: float, top: float) -> float:
        return float(1 / (1 + np.exp(-self.logit @ [1.0, math.log1p(expected), top])))


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_docs: int = TRAINING_DOCS) -> ToxicityModel:
    """Fit on at most ``max_docs`` labelled documents; null labels are left out.

    The sample follows a hash of the ids, so reruns take the same rows. It alone
    goes to the driver.
    """
    chosen = (labels.where("doc_id is not null and toxic is not null").groupBy("doc_id")
              .agg(F.max("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_docs))
    rows = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "toxic").collect())
    rows.sort(key=lambda r: (r["doc_id"], r["text"]))
    return ToxicityModel([r["text"] for r in rows], [r["toxic"] for r in rows])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Each row's ``doc_id``, ``score`` (0 to 1), ``predicted`` (1 from 0.5 on) and toxic ``spans``.

    Spans are character offsets, end exclusive. Whole texts are read; a null
    text counts as empty, which like any text without typical words gets the
    base score. Other columns are ignored; repeated rows are scored each.
    """
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [model.spans(text) for text in batch["text"]]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "score": [model.score(n, top) for n, top, _ in found],
                "spans": [[{"start": a, "end": b} for a, b in runs] for _, _, runs in found]})

    # Ids travel as text: a missing one would turn its batch's numbers into doubles.
    rows = docs.select(F.col("doc_id").cast("string"), F.coalesce("text", F.lit("")).alias("text"))
    scored = rows.mapInPandas(score, "doc_id string, score double, spans array<struct<start:int,end:int>>")
    return scored.select(F.col("doc_id").cast("long"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")


def keep_clean(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` without the rows that score 0.5 or more, all columns as they were."""
    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score(*model.spans(text.as_py() or "")[:2]) for text in batch["text"]]
            yield batch.filter(pa.array([score < 0.5 for score in scores], pa.bool_()))

    return docs.mapInArrow(clean, docs.schema)


def held_out() -> Column:
    """Rows whose labels are never learned from: one in five, by a checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def toxicity_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every row of ``documents``, learned from the labels that aren't held out."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit_toxicity(docs, read_table(spark, tables_dir, "labels").where(~held_out()))
    return score_toxicity(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted", "spans")
