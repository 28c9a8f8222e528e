"""A quality classifier that weighs the passages of a document by attention.

A document is labelled as a whole, though a poor passage may decide the label.
Every passage is encoded on its own; gated attention, learned from the
documents' labels alone, weighs the encodings, and the weighted mean is scored.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars.llm.texts import map_rows, word_hashes, words

PASSAGE_WORDS = 64
# Bytes are told apart by kind: lower case, upper case, digits, other letters, each mark.
MARKS = b".,!?;:#*$%&|<>-_'\"()/\\@=+"
KINDS = 4 + len(MARKS)
# Words are counted by a hash into this many columns, each word with a sign so that others cancel out.
WORD_COLUMNS = 64
FEATURES = KINDS + WORD_COLUMNS + 3


@lru_cache(1)
def byte_kinds() -> np.ndarray:
    kinds = np.full(256, KINDS, np.int64)  # white space and control characters
    kinds[ord("a") : ord("z") + 1] = 0
    kinds[ord("A") : ord("Z") + 1] = 1
    kinds[ord("0") : ord("9") + 1] = 2
    kinds[128:] = 3
    kinds[np.frombuffer(MARKS, np.uint8)] = 4 + np.arange(len(MARKS))
    return kinds


def passage_features(text: str | None) -> np.ndarray:
    """One row per passage of 64 words; a text without words has one passage of zeros.

    A row holds how often each kind of byte occurs per word, hashed counts of the
    words themselves, and which shares of the passage's words and word pairs have
    occurred before in the text.
    """
    found = words(text)
    count = max(1, -(-len(found) // PASSAGE_WORDS))
    if not found:
        return np.zeros((1, FEATURES), np.float32)
    sizes = np.bincount(np.arange(len(found)) // PASSAGE_WORDS)
    lengths = np.fromiter(map(len, found), np.int64, len(found))
    owner = np.repeat(np.arange(len(found)) // PASSAGE_WORDS, lengths)
    kinds = byte_kinds()[np.frombuffer(b"".join(found), np.uint8)]
    table = np.bincount(owner * (KINDS + 1) + kinds, minlength=count * (KINDS + 1)).reshape(count, -1)
    hashes = word_hashes(found)
    column = np.arange(len(found)) // PASSAGE_WORDS * WORD_COLUMNS + (hashes % np.uint64(WORD_COLUMNS)).astype(np.int64)
    signs = np.where(hashes >> np.uint64(63), 1.0, -1.0)
    named = np.bincount(column, signs, minlength=count * WORD_COLUMNS).reshape(count, -1) / sizes[:, None]
    pairs = hashes ^ np.roll(hashes, 1) * np.uint64(0x9E3779B97F4A7C15)
    repeats = []
    for keys in (hashes, pairs):
        again = np.ones(len(keys), bool)
        again[np.unique(keys, return_index=True)[1]] = False
        repeats.append(np.bincount(np.arange(len(found)) // PASSAGE_WORDS, again, minlength=count) / sizes)
    features = [np.log1p(table[:, :KINDS] / sizes[:, None]), named, *(r[:, None] for r in repeats)]
    return np.hstack([*features, np.log(sizes)[:, None] / 4]).astype(np.float32)


@dataclass
class AttentionModel:
    """Gated attention over passage encodings, with its weights."""

    weights: dict[str, np.ndarray]

    @classmethod
    def fresh(cls, size: int = 16, seed: int = 3) -> AttentionModel:
        random = np.random.default_rng(seed)
        shapes = {"encode": (FEATURES + 1, size), "gate": (size, size), "value": (size, size), "attend": (size, 1)}
        found = {k: random.standard_normal(s) / np.sqrt(s[0]) for k, s in shapes.items()}
        return cls(found | {"score": np.zeros((size + 1, 1))})

    def forward(self, rows: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        """Scores of documents whose passages are ``rows``, each document from its start on."""
        w = self.weights
        sizes = np.diff(np.append(starts, len(rows)))
        inputs = np.hstack([rows, np.ones((len(rows), 1))])
        hidden = np.tanh(inputs @ w["encode"])
        value, gate = np.tanh(hidden @ w["value"]), 1 / (1 + np.exp(-hidden @ w["gate"]))
        attention = (value * gate) @ w["attend"]
        raised = np.exp(attention - np.repeat(np.maximum.reduceat(attention, starts), sizes, axis=0))
        share = raised / np.repeat(np.add.reduceat(raised, starts), sizes, axis=0)
        pooled = np.hstack([np.add.reduceat(share * hidden, starts), np.ones((len(starts), 1))])
        score = 1 / (1 + np.exp(-np.clip(pooled @ w["score"], -30, 30)))
        return {
            "inputs": inputs,
            "hidden": hidden,
            "value": value,
            "gate": gate,
            "share": share,
            "pooled": pooled,
            "score": score[:, 0],
            "sizes": sizes,
        }

    def gradients(self, rows: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Slopes of the mean logistic loss."""
        w, x = self.weights, self.forward(rows, starts)
        wrong = ((x["score"] - labels) / len(labels))[:, None]
        pooled = np.repeat(wrong @ w["score"][:-1].T, x["sizes"], axis=0)
        along = (pooled * x["hidden"]).sum(axis=1, keepdims=True)
        mean = np.repeat(np.add.reduceat(x["share"] * along, starts), x["sizes"], axis=0)
        attention = x["share"] * (along - mean)
        gated = attention @ w["attend"].T
        value = gated * x["gate"] * (1 - x["value"] ** 2)
        gate = gated * x["value"] * x["gate"] * (1 - x["gate"])
        hidden = x["share"] * pooled + value @ w["value"].T + gate @ w["gate"].T
        return {
            "score": x["pooled"].T @ wrong,
            "attend": (x["value"] * x["gate"]).T @ attention,
            "value": x["hidden"].T @ value,
            "gate": x["hidden"].T @ gate,
            "encode": x["inputs"].T @ (hidden * (1 - x["hidden"] ** 2)),
        }

    def fit(self, bags: list[np.ndarray], labels: np.ndarray, rounds: int = 30, seed: int = 5) -> None:
        """Adam over small groups of documents."""
        random, step = np.random.default_rng(seed), 0
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for _ in range(rounds):
            order = random.permutation(len(bags))
            for at in range(0, len(order), 64):
                chosen, step = order[at : at + 64], step + 1
                group = [bags[i] for i in chosen]
                starts = np.cumsum([0, *map(len, group[:-1])])
                for k, slope in self.gradients(np.vstack(group), starts, labels[chosen]).items():
                    first[k] = 0.9 * first[k] + 0.1 * slope
                    second[k] = 0.999 * second[k] + 0.001 * slope**2
                    move = (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
                    self.weights[k] -= 0.01 * move

    def score(self, text: str | None) -> float:
        """The probability that a document is good."""
        return float(self.forward(passage_features(text), np.zeros(1, np.int64))["score"][0])


def learn_quality(docs: DataFrame, labels: DataFrame, most_labels: int = 6_000) -> AttentionModel:
    """Fit on at most ``most_labels`` labelled documents, chosen by a hash of their ids.

    ``labels`` holds ``doc_id, quality``. Without labels every score is one half.
    """
    chosen = (
        labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
        .select("doc_id", "quality")
        .orderBy(F.xxhash64("doc_id"))
        .limit(most_labels)
    )

    def start():
        return lambda quality, text: [(quality, passage_features(text).tobytes())]

    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("quality", "text")
    rows = map_rows(sample, start, "quality int, features binary").collect()
    model = AttentionModel.fresh()
    if rows:
        bags = [np.frombuffer(r.features, np.float32).reshape(-1, FEATURES) for r in rows]
        model.fit(bags, np.array([float(r.quality) for r in rows]))
    return model


def score_quality(docs: DataFrame, model: AttentionModel) -> DataFrame:
    """``doc_id, score`` of every whole text; null and empty texts are scored too."""

    def start():
        return lambda doc_id, text: [(doc_id, model.score(text))]

    return map_rows(docs.select("doc_id", "text"), start, "doc_id long, score double")
