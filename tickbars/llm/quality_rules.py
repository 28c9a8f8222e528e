"""Quality rules learned as a decision list over text statistics.

Sequential covering: a rule is grown from threshold conditions that best
separate poor from good documents, pruned on documents it has not seen, and
kept if it is precise; the documents it covers are set aside and the
next rule is grown. The list is short, readable and runs as one Spark
conditional expression.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbars.llm.texts import annotate, stored, words

SYMBOLS = "#*$%&|<>"
WHITE = " \t\n\x0b\f\r"
COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
MORE_COUNTS = "n_lines long, n_capital_words long, n_marks long, n_distinct_words long"
# Words in a window of this many that occurs more than once are repeated.
WINDOW = 3


def count_text(text: str | None) -> tuple[int, ...]:
    """The columns of ``COUNTS`` and ``MORE_COUNTS``; a null text counts as empty."""
    text = text or ""
    found = words(text)
    symbols = sum(map(text.count, SYMBOLS))
    lines = [line for line in text.split("\n") if line.strip(WHITE)]
    windows = list(zip(*(found[k:] for k in range(WINDOW))))
    repeated = 0
    if len(set(windows)) < len(windows):
        counts, covered = Counter(windows), 0
        for at, window in enumerate(windows):
            if counts[window] > 1:
                repeated += at + WINDOW - max(covered, at)
                covered = at + WINDOW
    return (
        len(found),
        len(text) - sum(map(text.count, WHITE)),
        symbols,
        len(lines) - len(set(lines)),
        repeated,
        len(lines),
        sum(word.isupper() for word in found),
        sum(map(text.count, "!?")),
        len(set(found)),
    )


def with_statistics(docs: DataFrame, name: str = "counts") -> DataFrame:
    """Add the counts of every text as a struct."""
    return annotate(docs, lambda: lambda texts: list(map(count_text, texts)), name, f"{COUNTS}, {MORE_COUNTS}")


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the counts of every document."""
    return with_statistics(docs.select("doc_id", "text")).select("doc_id", "counts.*")


def shares() -> dict[str, Column]:
    """The statistics that rules test, as expressions over the counts."""
    per_word = F.greatest("n_words", F.lit(1))
    return {
        "word_length": F.col("word_chars") / per_word,
        "symbols": F.col("n_symbols") / per_word,
        "marks": F.col("n_marks") / per_word,
        "capitals": F.col("n_capital_words") / per_word,
        "distinct": F.col("n_distinct_words") / F.sqrt(per_word),
        "repeated": F.col("n_repeat_words") / per_word,
        "repeated_lines": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
    }


def fails_base() -> Column:
    """Too short, or more than half of its words in repeated windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


@dataclass(frozen=True)
class Condition:
    name: str
    at_least: bool
    threshold: float

    def covers(self, values: pd.DataFrame) -> np.ndarray:
        column = values[self.name].to_numpy()
        return column >= self.threshold if self.at_least else column <= self.threshold

    def expression(self, columns: dict[str, Column]) -> Column:
        column = columns[self.name]
        return column >= self.threshold if self.at_least else column <= self.threshold


Rule = tuple[Condition, ...]


def covered(rule: Rule, values: pd.DataFrame) -> np.ndarray:
    """Which rows meet all conditions."""
    return np.logical_and.reduce([np.ones(len(values), bool), *(c.covers(values) for c in rule)])


def grow(values: pd.DataFrame, poor: np.ndarray, steps: int = 48) -> Rule:
    """Add the condition of greatest information gain until only poor rows are covered."""
    rule: Rule = ()
    inside = np.ones(len(values), bool)
    while (inside & ~poor).any() and len(rule) < 4:
        before = math.log2((inside & poor).sum() / inside.sum())
        best, gain = None, 1e-9
        for name in values:
            levels = np.unique(np.quantile(values[name][inside], np.linspace(0, 1, steps)))
            for threshold in (levels[:-1] + levels[1:]) / 2:
                for at_least in (True, False):
                    condition = Condition(name, at_least, float(threshold))
                    both = inside & condition.covers(values)
                    hits = (both & poor).sum()
                    if hits and hits * (math.log2(hits / both.sum()) - before) > gain:
                        best, gain = condition, hits * (math.log2(hits / both.sum()) - before)
        if best is None:
            break
        rule += (best,)
        inside &= best.covers(values)
    return rule


def worth(rule: Rule, values: pd.DataFrame, poor: np.ndarray) -> float:
    """The share of poor rows among those covered, drawn towards a half by few rows."""
    inside = covered(rule, values)
    return ((inside & poor).sum() + 1) / (inside.sum() + 2)


def learn_rules(values: pd.DataFrame, poor: np.ndarray, least_precision: float = 0.8) -> list[Rule]:
    """An ordered list of rules for poor documents.

    Every third row is kept for pruning. Learning stops at a rule of which fewer
    than ``least_precision`` of the covered documents are poor. Without poor or good rows the list is empty.
    """
    rules: list[Rule] = []
    held = np.arange(len(values)) % 3 == 2
    left = np.ones(len(values), bool)
    while (left & poor & ~held).any() and (left & ~poor & ~held).any():
        growing, pruning = left & ~held, left & held
        rule = grow(values[growing], poor[growing])
        if not rule:
            break
        cuts = [rule[:n] for n in range(len(rule), 0, -1)]
        rule = max(cuts, key=lambda r: worth(r, values[pruning], poor[pruning]))
        if worth(rule, values[left], poor[left]) < least_precision:
            break
        rules.append(rule)
        left &= ~covered(rule, values)
    return rules


def verdict(rules: list[Rule]) -> Column:
    """True for documents that no rule rejects, as one ordered conditional."""
    columns, found = shares(), F.when(F.lit(False), F.lit(False))
    for rule in rules:
        test = F.lit(True)
        for condition in rule:
            test = test & condition.expression(columns)
        found = found.when(test, F.lit(False))
    return found.otherwise(F.lit(True))


def learn_verdict(stats: DataFrame, labels: DataFrame, most_labels: int = 20_000) -> Column:
    """Whether a document is kept, as an expression over the counts.

    The rules are learned from labelled documents that pass the base test, at
    most ``most_labels`` of them, chosen by a hash of their ids. ``labels`` holds
    ``doc_id, quality``; rows without a quality are left out.
    """
    known = labels.where(F.col("quality").isNotNull()).select("doc_id", "quality")
    labelled = stats.where(~fails_base()).join(known, "doc_id").select(
        "quality", F.xxhash64("doc_id").alias("order"), *(c.alias(n) for n, c in shares().items())
    )
    labelled = stored(labelled, "labelled")
    found = labelled.count()
    if found > most_labels:
        # The share of hashes that gives a tenth less, so that chance does not exceed the limit.
        share = int(0.9 * most_labels / found * (1 << 53))
        labelled = labelled.where(F.shiftrightunsigned("order", 11) < share)
    sample = labelled.toPandas().sort_values("order", ignore_index=True).drop(columns="order")
    rules = learn_rules(sample.drop(columns="quality"), (sample["quality"] == 0).to_numpy())
    return ~fails_base() & verdict(rules)
