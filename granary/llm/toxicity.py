"""Tags toxic words with a linear-chain conditional random field and scores documents.

Labels exist for documents only. From a bounded sample, the word beginnings
that set toxic documents apart are picked one after the other, each for the
documents that the earlier ones leave unexplained; their words in toxic
documents are the labelled tokens. The field is fitted to these. A document's
score rests on the expected number of toxic words, by forward-backward.
"""

from __future__ import annotations

import functools
import pickle
import re
import sys
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORDS = re.compile(r"[^\W_]+")
# Labelled documents, at about most, that the model is fitted to.
TRAINING_DOCUMENTS = 8_000
FIT_DOCUMENTS = 1_500  # of these, for the weights of the field
STEMS = (4, 5, 6)  # lengths of word beginnings, besides whole words
MIN_DOCUMENTS = 4  # toxic documents that a picked beginning must explain
MIN_LOG_ODDS = 2.0
EXPLAINED = 3  # picked beginnings after which a toxic document counts as explained
CACHED_WORDS = 400_000


@functools.lru_cache(maxsize=50_000)
def beginnings(word: str) -> list[str]:
    """What a word is known by, longest first: the word itself and its stems."""
    word = word.lower()
    return [f"{word}$", *(word[:n] for n in reversed(STEMS) if len(word) >= n)]


def marginals(weights: np.ndarray, first: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Probability that each word is toxic, with the forward and backward log-odds.

    ``weights`` has the log-odds of each word by itself, ``first`` marks the
    first word of each document, and ``pairs[a, b]`` weighs state b after a.
    Each log-odds depends on its neighbour's; all are updated until none changes.
    """

    def passed(to_next: np.ndarray, odds: np.ndarray) -> np.ndarray:
        x = np.exp(np.minimum(odds, 500))
        return np.log(to_next[0, 1] + to_next[1, 1] * x) - np.log(to_next[0, 0] + to_next[1, 0] * x)

    def swept(own: np.ndarray, start: np.ndarray, to_next: np.ndarray) -> np.ndarray:
        """What each word hears from the words before it."""
        heard = np.where(start, 0.0, np.log(to_next[0, 1] / to_next[0, 0]))
        todo = np.flatnonzero(~start)
        while len(todo):
            new = passed(to_next, own[todo - 1] + heard[todo - 1])
            moved = np.abs(new - heard[todo]) > 1e-9
            heard[todo] = new
            todo = todo[moved] + 1
            todo = todo[todo < len(own)]
            todo = todo[~start[todo]]
        return heard

    forward = weights + swept(weights, first, pairs)
    last = np.append(first[1:], True)[: len(first)]
    backward = swept(weights[::-1], last[::-1], pairs.T)[::-1]
    return 1 / (1 + np.exp(-np.clip(forward + backward, -500, 500))), forward, backward


@dataclass
class ToxicityModel:
    """Weights by word beginning, pair weights, and the curve from expected toxic words to a score."""

    weights: dict[str, float] = field(default_factory=dict)
    other: float = -10.0
    pairs: np.ndarray = field(default_factory=lambda: np.ones((2, 2)))
    slope: float = 0.0
    level: float = 0.0

    def weight(self, word: str) -> float:
        return next((self.weights[b] for b in beginnings(word) if b in self.weights), self.other)

    def score(self, expected: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.slope * np.log(expected + 1e-3) + self.level)))


class WordWeights(dict):
    def __init__(self, model: ToxicityModel):
        super().__init__()
        self._model = model

    def __missing__(self, word: str) -> float:
        if len(self) > CACHED_WORDS:
            self.clear()
        weight = self[word] = self._model.weight(word)
        return weight


def distinguishing(documents: list[set[str]], toxic: np.ndarray) -> list[str]:
    """Word beginnings that set toxic documents apart, each for documents not yet explained."""
    clean, open_, holders = {}, {}, {}
    for i in np.flatnonzero(toxic).tolist():
        for b in {b for w in documents[i] for b in beginnings(w)}:
            open_[b] = open_.get(b, 0) + 1
            holders.setdefault(b, []).append(i)
    for i in np.flatnonzero(toxic == 0).tolist():
        for b in {b for w in documents[i] for b in beginnings(w) if b in open_}:
            clean[b] = clean.get(b, 0) + 1
    n_toxic, n_clean = toxic.sum(), len(toxic) - toxic.sum()
    odds = {b: np.log((len(h) + 0.5) / (n_toxic + 1)) - np.log((clean.get(b, 0) + 0.5) / (n_clean + 1)) for b, h in holders.items() if len(h) >= MIN_DOCUMENTS}
    odds = {b: x for b, x in odds.items() if x >= MIN_LOG_ODDS}
    times = np.zeros(len(toxic), dtype=int)
    picked = []
    while odds:
        best = max(odds, key=lambda b: (open_[b] * odds[b], b))
        if open_[best] < MIN_DOCUMENTS:
            break
        picked.append(best)
        times[holders[best]] += 1
        for i in (i for i in holders[best] if times[i] == EXPLAINED):
            for b in {b for w in documents[i] for b in beginnings(w)}:
                open_[b] -= 1
        # Longer and shorter beginnings of the same words add nothing.
        stem = best.rstrip("$")
        odds = {b: x for b, x in odds.items() if not (b.startswith(stem) or stem.startswith(b.rstrip("$")))}
    return picked


def fit(texts: list[str], toxic: np.ndarray) -> ToxicityModel:
    """Fit the model to labelled texts. Without labels of both kinds every score is the same, and low without any."""
    rate = (toxic.sum() + 0.5) / (len(toxic) + 2)
    model = ToxicityModel(level=float(np.log(rate / (1 - rate))))
    if not 0 < toxic.sum() < len(toxic):
        return model
    words = [list(map(sys.intern, WORDS.findall(text))) for text in texts]
    picked = distinguishing([set(w) for w in words], toxic)
    number = {b: i for i, b in enumerate(picked, 1)}
    known: dict[str, int] = {}
    for w in {w for ws in words for w in ws}:
        known[w] = next((number[b] for b in beginnings(w) if b in number), 0)

    def chain(chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        kinds = np.array([known[w] for i in chosen for w in words[i]], dtype=np.int64)
        n = np.array([len(words[i]) for i in chosen])
        doc = np.repeat(np.arange(len(chosen)), n)
        return kinds, doc, np.diff(doc, prepend=-1) > 0

    order = np.random.default_rng(0).permutation(len(texts))
    order = order[np.array([len(words[i]) > 0 for i in order])]
    chosen = np.concatenate([order[toxic[order] == 1][: FIT_DOCUMENTS // 2], order[toxic[order] == 0][: FIT_DOCUMENTS // 2]])
    kinds, doc, first = chain(chosen)
    truth = ((kinds > 0) & (toxic[chosen][doc] == 1)).astype(np.float64)
    joined = np.flatnonzero(~first)
    seen = np.bincount((truth[joined - 1] * 2 + truth[joined]).astype(int), minlength=4).reshape(2, 2)

    # Gradient ascent on the likelihood of the labels, with Adam's step sizes.
    theta = np.zeros(len(picked) + 1 + 4)
    theta[0] = -4
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, 41):
        pairs = np.exp(theta[-4:].reshape(2, 2))
        own = theta[:-4][kinds]
        p, forward, backward = marginals(own, first, pairs)
        before, after = np.exp(np.clip(forward[joined - 1], -50, 50)), np.exp(np.clip(own[joined] + backward[joined], -50, 50))
        both = np.stack([pairs[0, 0] + 0 * before, pairs[0, 1] * after, pairs[1, 0] * before, pairs[1, 1] * before * after])
        slope = np.concatenate([np.bincount(kinds, truth - p, len(picked) + 1), seen.ravel() - (both / both.sum(0)).sum(1)])
        slope = slope / len(chosen) - 1e-4 * theta
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        theta += 0.3 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    model.weights = {b: float(theta[i]) for b, i in number.items()}
    model.other, model.pairs = float(theta[0]), np.exp(theta[-4:].reshape(2, 2))

    # The curve from expected toxic words to a score: logistic regression by Newton's method.
    shown = order[:FIT_DOCUMENTS]
    kinds, doc, first = chain(shown)
    expected = np.bincount(doc, marginals(theta[:-4][kinds], first, model.pairs)[0], len(shown))
    x = np.stack([np.log(expected + 1e-3), np.ones(len(shown))])
    curve = np.array([0.0, model.level])
    for _ in range(25):
        p = 1 / (1 + np.exp(-(curve @ x)))
        curve += np.linalg.solve((x * (p * (1 - p))) @ x.T + 0.1 * np.eye(2), x @ (toxic[shown] - p) - 0.1 * curve)
    model.slope, model.level = float(max(curve[0], 0)), float(curve[1])
    return model


def train_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit to a sample of about TRAINING_DOCUMENTS labelled documents, taken by a hash of their ids.

    ``labels`` has doc_id and toxic (0 or 1; rows without either are left out). A
    document with both labels counts as toxic.
    """
    labels = labels.select(F.col("doc_id").cast("long"), F.col("toxic").cast("int")).where("toxic IN (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = min(1.0, TRAINING_DOCUMENTS / max(1, labels.count()))
    sample = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(sample, "doc_id").select("doc_id", "text", "toxic")

    def fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        table = pa.Table.from_batches(held).sort_by("doc_id") if held else None
        texts, toxic = ([t or "" for t in table["text"].to_pylist()], table["toxic"].to_numpy()) if held else ([], np.zeros(0))
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(fit(texts, toxic.astype(np.int64)))], pa.binary())], ["model"])

    # The sample is bounded, so one task can fit the model and spare the driver its texts.
    model = rows.repartition(1).mapInArrow(fitted, "model binary").first()
    return pickle.loads(model[0]) if model else fit([], np.zeros(0, dtype=np.int64))


def word_marginals(texts: list[str], weight: WordWeights, model: ToxicityModel) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Chance that each word is toxic, the text it is in, and the words of each text."""
    own: list[float] = []
    ends = np.zeros(len(texts), dtype=np.int64)
    for i, text in enumerate(texts):
        own.extend(map(weight.__getitem__, WORDS.findall(text)))
        ends[i] = len(own)
    n = np.diff(ends, prepend=0)
    doc = np.repeat(np.arange(len(texts)), n)
    return marginals(np.array(own), np.diff(doc, prepend=-1) > 0, model.pairs)[0], doc, n


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, score (0 to 1) and the character spans of toxic words.

    A null text is an empty one; both have the score of a text without toxic words.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight = WordWeights(model)
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            p, doc, n = word_marginals(texts, weight, model)
            begin = np.cumsum(n) - n
            starts, stops = [[] for _ in texts], [[] for _ in texts]
            toxic = np.flatnonzero(p > 0.5)
            for i in np.unique(doc[toxic]):
                spans = [m.span() for m in WORDS.finditer(texts[i])]
                for at in toxic[doc[toxic] == i] - begin[i]:
                    starts[i].append(spans[at][0])
                    stops[i].append(spans[at][1])
            scores = model.score(np.bincount(doc, p, len(texts)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores), pa.array(starts, pa.list_(pa.int32())), pa.array(stops, pa.list_(pa.int32()))], ["doc_id", "score", "starts", "ends"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(score, "doc_id long, score double, starts array<int>, ends array<int>")


def without_toxic(docs: DataFrame, model: ToxicityModel, limit: float = 0.5) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose score is under ``limit``."""
    at = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight = WordWeights(model)
        for batch in batches:
            texts = [t or "" for t in batch.column(at).to_pylist()]
            p, doc, _ = word_marginals(texts, weight, model)
            yield batch.filter(pa.array(model.score(np.bincount(doc, p, len(texts))) < limit))

    return docs.mapInArrow(keep, docs.schema)
