"""Document quality from a linear-chain conditional random field over lines.

Every line is labelled good or bad, from features of its own and of the lines around it and
from the labels next to it.  A document's quality is the mean probability of its lines to
be good, by length.  Only documents are labelled; in training each line takes the label of
its document, and the chain finds which lines deserve it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import log1p
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.llm.text import hashed_sample

UPPER = bytes(range(65, 91))
LOWER = bytes(range(97, 123))
DIGITS = bytes(range(48, 58))
STOPS = b" .,;:'\"-()\n\t"
BARS = b"|"
SYMBOLS = bytes(c for c in range(33, 127) if c not in UPPER + LOWER + DIGITS + STOPS + BARS)
FEATURES = 10
TOGETHER = 64  # documents of like length whose chains run at once, ...
CELLS = 100_000  # ... if the longest has no more lines than this over their number


def line_features(lines: list[str]) -> np.ndarray:
    """One row per line: shape, character classes and repetition."""
    seen: set[str] = set()
    rows = []
    for line in lines:
        data, words = line.encode(), line.split()
        size = len(data) or 1

        def share(kind: bytes, data: bytes = data, size: int = size) -> float:
            return (len(data) - len(data.translate(None, kind))) / size

        upper, lower = share(UPPER), share(LOWER)
        rows.append((
            1.0,
            log1p(len(data)) / 8,
            upper / (upper + lower + 0.01),
            min(1.0, 10 * share(DIGITS)),
            min(1.0, 10 * share(SYMBOLS)),
            min(1.0, 10 * share(BARS)),
            len(set(words)) / (len(words) or 1),
            sum(map(eq, words, words[1:])) / (len(words) or 1),
            min(1.0, size / (len(words) or 1) / 20),
            float(line in seen),
        ))
        seen.add(line)
    return np.array(rows, "f8")


def with_neighbours(rows: np.ndarray) -> np.ndarray:
    """Each line's features, then those of the line before and after (zeros at the ends)."""
    edge = np.zeros((1, rows.shape[1]))
    return np.concatenate([rows, np.concatenate([edge, rows[:-1]]), np.concatenate([rows[1:], edge])], axis=1)


@dataclass
class LineModel:
    """``lines`` (features x 2) scores labels, ``pairs`` (2 x 2) scores neighbouring ones; 1 is good."""

    lines: np.ndarray
    pairs: np.ndarray

    def marginals(self, chains: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Forward-backward over padded chains: label odds (chain, line, 2) and summed pair odds."""
        sizes = np.array([len(c) for c in chains])
        longest = sizes.max()
        scores = np.zeros((len(chains), longest, 2))
        for n, chain in enumerate(chains):
            scores[n, : len(chain)] = chain @ self.lines
        emit = np.exp(scores - scores.max(axis=2, keepdims=True))
        step = np.exp(self.pairs - self.pairs.max())
        inside = np.arange(longest) < sizes[:, None]
        ahead, behind = np.empty_like(emit), np.ones_like(emit)
        ahead[:, 0] = emit[:, 0] / emit[:, 0].sum(axis=1, keepdims=True)
        for t in range(1, longest):
            ahead[:, t] = (ahead[:, t - 1] @ step) * emit[:, t]
            ahead[:, t] /= ahead[:, t].sum(axis=1, keepdims=True)
        for t in range(longest - 2, -1, -1):
            back = (behind[:, t + 1] * emit[:, t + 1]) @ step.T
            behind[:, t] = np.where(inside[:, t + 1, None], back / back.sum(axis=1, keepdims=True), 1.0)
        odds = ahead * behind
        odds /= odds.sum(axis=2, keepdims=True)
        both = ahead[:, :-1, :, None] * step * (emit * behind)[:, 1:, None, :]
        both /= both.sum(axis=(2, 3), keepdims=True)
        return odds * inside[:, :, None], (both * inside[:, 1:, None, None]).sum(axis=(0, 1))

    def score(self, texts: Iterable[str | None]) -> list[float]:
        """The length-weighted share of good lines in each text."""
        split = [(t or "").split("\n") for t in texts]
        chains = [with_neighbours(line_features(lines)) for lines in split]
        found = [0.0] * len(chains)
        order = sorted(range(len(chains)), key=lambda n: -len(chains[n]))
        while order:
            together = min(TOGETHER, 1 + CELLS // len(chains[order[0]]))
            some, order = order[:together], order[together:]
            odds, _ = self.marginals([chains[n] for n in some])
            for n, good in zip(some, odds[:, :, 1], strict=True):
                weights = np.array([len(line) + 1 for line in split[n]])
                found[n] = float(np.clip(good[: len(weights)] @ weights / weights.sum(), 0, 1))
        return found


def train(texts: list[tuple[str, int]], rounds: int = 600, rate: float = 0.1, shrink: float = 1e-4) -> LineModel:
    """Maximum likelihood by Adam on batches of documents of like length; repeatable."""
    model = LineModel(np.zeros((3 * FEATURES, 2)), np.zeros((2, 2)))
    chains = sorted(((with_neighbours(line_features(t.split("\n"))), y) for t, y in texts), key=lambda c: len(c[0]))
    batches = [chains[i : i + TOGETHER] for i in range(0, len(chains), TOGETHER)]
    rng = np.random.default_rng(3)
    first, second = [np.zeros_like(model.lines), np.zeros_like(model.pairs)], [np.zeros_like(model.lines), np.zeros_like(model.pairs)]
    for step in range(1, rounds + 1 if batches else 1):
        batch = batches[rng.integers(len(batches))]
        odds, both = model.marginals([c for c, _ in batch])
        lines, pairs, total = np.zeros_like(model.lines), both, sum(len(c) for c, _ in batch)
        for n, (chain, label) in enumerate(batch):
            error = odds[n, : len(chain)].copy()
            error[:, label] -= 1
            lines += chain.T @ error
            pairs[label, label] -= len(chain) - 1
        for k, (weights, g) in enumerate(((model.lines, lines / total), (model.pairs, pairs / total))):
            g = g + shrink * weights
            first[k] += 0.1 * (g - first[k])
            second[k] += 0.01 * (g * g - second[k])
            weights -= rate * (1 - step / (rounds + 1)) * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
    return model


def fit_quality(labelled: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", sample_rows: int = 4000, sample_chars: int = 20_000) -> LineModel:
    """Train on at most ``sample_rows`` whole texts of up to ``sample_chars`` characters, chosen by a hash of the id.

    ``label_col`` is 1 for good documents and 0 for bad ones; rows without it are left out.
    """
    known = labelled.where(F.col(label_col).isin(0, 1) & (F.length(text_col) <= sample_chars))
    rows = known.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("label"))
    return train([(r["text"], r["label"]) for r in hashed_sample(rows, "id", sample_rows).collect()])


def quality_column(text: Column, model: LineModel) -> Column:
    """Quality from 0 to 1 of whole texts.  NULL counts as one empty line."""

    def each(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            found = [s for at in range(0, len(texts), 500) for s in model.score(texts[at : at + 500])]
            yield pd.Series(found, dtype="float64")

    return F.pandas_udf(each, "double")(text)
