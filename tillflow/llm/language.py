"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads each word forwards and backwards and gives every byte a probability for
each language; a document's probabilities are the means over all its bytes.  It is trained
in numpy by backpropagation through time on a bounded sample of labelled documents.  Words
repeat, so a task runs the network once per distinct word and adds up the results.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.llm.text import hashed_sample

LONGEST = 24  # bytes read in one go; longer words go in consecutive pieces
KNOWN_WORDS = 300_000  # results a task keeps at a time
TOGETHER = 250  # texts whose new words a task reads at once
UNKNOWN = "und"


def pieces(text: str) -> list[bytes]:
    """The words of ``text`` in lower case as UTF-8, cut where they are longer than ``LONGEST``."""
    words = text.lower().encode().split()
    if max(map(len, words), default=0) <= LONGEST:
        return words
    return [w[i : i + LONGEST] for w in words for i in range(0, len(w), LONGEST)]


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


@dataclass
class ByteNetwork:
    """Weights by name; ``*0`` read forwards and ``*1`` backwards."""

    languages: list[str]
    weights: dict[str, np.ndarray]

    @classmethod
    def fresh(cls, languages: list[str], hidden: int, seed: int) -> ByteNetwork:
        rng = np.random.default_rng(seed)
        shapes = {"in0": (256, 3 * hidden), "in1": (256, 3 * hidden), "re0": (hidden, 3 * hidden), "re1": (hidden, 3 * hidden), "out": (2 * hidden, len(languages))}
        weights = {k: rng.normal(0, 0.3, s).astype("f4") for k, s in shapes.items()}
        return cls(languages, weights | {"bias": np.zeros(len(languages), "f4")})

    def read(self, data: np.ndarray, way: int) -> tuple[np.ndarray, list[tuple]]:
        """States after each byte (``words, bytes, hidden``), and what training needs of each step."""
        inputs, recurrent = self.weights[f"in{way}"], self.weights[f"re{way}"]
        n, length, size = *data.shape, recurrent.shape[0]
        state, states, steps = np.zeros((n, size), "f4"), np.empty((n, length, size), "f4"), []
        for t in range(length)[:: -1 if way else 1]:
            x, h = inputs[data[:, t]], state @ recurrent
            gates = sigmoid(x[:, : 2 * size] + h[:, : 2 * size])
            keep, reset = gates[:, :size], gates[:, size:]
            new = np.tanh(x[:, 2 * size :] + reset * h[:, 2 * size :])
            steps.append((t, state, keep, reset, h[:, 2 * size :], new))
            state = states[:, t] = new + keep * (state - new)
        return states, steps

    def probabilities(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, list]:
        read = [self.read(data, way) for way in (0, 1)]
        states = np.concatenate([read[0][0], read[1][0]], axis=2)
        scores = states @ self.weights["out"] + self.weights["bias"]
        odds = np.exp(scores - scores.max(axis=2, keepdims=True))
        return odds / odds.sum(axis=2, keepdims=True), states, [r[1] for r in read]

    def gradients(self, data: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross-entropy over all bytes, by backpropagation through time."""
        odds, states, steps = self.probabilities(data)
        odds[np.arange(len(data)), :, labels] -= 1
        error = odds / (data.shape[0] * data.shape[1])
        found = {"out": np.einsum("nth,ntk->hk", states, error), "bias": error.sum(axis=(0, 1))}
        back = error @ self.weights["out"].T
        size = back.shape[2] // 2
        for way in (0, 1):
            recurrent = self.weights[f"re{way}"]
            d_in, d_re = np.zeros_like(self.weights[f"in{way}"]), np.zeros_like(recurrent)
            d_state = np.zeros((len(data), size), "f4")
            for t, state, keep, reset, h_new, new in reversed(steps[way]):
                d_state = d_state + back[:, t, way * size : (way + 1) * size]
                d_new = d_state * (1 - keep) * (1 - new**2)
                d_keep = d_state * (state - new) * keep * (1 - keep)
                d_reset = d_new * h_new * reset * (1 - reset)
                np.add.at(d_in, data[:, t], np.concatenate([d_keep, d_reset, d_new], axis=1))
                d_h = np.concatenate([d_keep, d_reset, d_new * reset], axis=1)
                d_re += state.T @ d_h
                d_state = d_state * keep + d_h @ recurrent.T
            found |= {f"in{way}": d_in, f"re{way}": d_re}
        return found

    def score_words(self, words: list[bytes]) -> np.ndarray:
        """For each word the sums of its bytes' probabilities, and its length."""
        result = np.empty((len(words), len(self.languages) + 1), "f4")
        by_length = defaultdict(list)
        for n, word in enumerate(words):
            by_length[len(word)].append(n)
        for length, at in by_length.items():
            for i in range(0, len(at), 4096):
                some = at[i : i + 4096]
                data = np.frombuffer(b"".join(words[n] for n in some), np.uint8).reshape(-1, length)
                result[some, :-1] = self.probabilities(data)[0].sum(axis=1)
                result[some, -1] = length
        return result

    def pool(self, words: np.ndarray) -> tuple[str, float]:
        """Language and probability of a text from the scores of its words."""
        if not len(words) or not self.languages:
            return UNKNOWN, 0.0
        *odds, size = words.sum(axis=0, dtype="f8")
        best = int(np.argmax(odds))
        return self.languages[best], min(1.0, odds[best] / size)


def train(texts: Iterable[tuple[str, str]], hidden: int = 8, steps: int = 800, batch: int = 256, seed: int = 7) -> ByteNetwork:
    """Fit a network to ``(text, language)`` pairs; the same pairs give the same network."""
    counts = Counter((len(w), w, language) for text, language in texts for w in pieces(text))
    languages = sorted({language for _, _, language in counts})
    network = ByteNetwork.fresh(languages, hidden, seed)
    by_length: dict[int, list] = defaultdict(list)
    for (length, word, language), n in sorted(counts.items()):
        by_length[length].append((word, languages.index(language), n))
    if len(languages) < 2:
        return network
    groups = {k: (np.frombuffer(b"".join(w for w, _, _ in v), np.uint8).reshape(-1, k), np.array([c for _, c, _ in v]), np.array([float(n) for *_, n in v])) for k, v in by_length.items()}
    # Languages weigh alike, however many sample words each has.
    share = np.bincount(np.concatenate([g[1] for g in groups.values()]), np.concatenate([g[2] for g in groups.values()]))
    for _, labels, weights in groups.values():
        weights /= share[labels]
    lengths = sorted(groups)
    odds = np.array([groups[k][2].sum() for k in lengths])
    chances = {k: groups[k][2] / groups[k][2].sum() for k in lengths}
    rng = np.random.default_rng(seed)
    first, second = ({k: np.zeros_like(w) for k, w in network.weights.items()} for _ in range(2))
    for step in range(1, steps + 1):
        k = lengths[rng.choice(len(lengths), p=odds / odds.sum())]
        at = rng.choice(len(chances[k]), batch, p=chances[k])
        rate = 0.02 * (1 - step / (steps + 1))
        for name, g in network.gradients(groups[k][0][at], groups[k][1][at]).items():  # Adam
            first[name] += 0.1 * (g - first[name])
            second[name] += 0.01 * (g * g - second[name])
            network.weights[name] -= (rate * (first[name] / (1 - 0.9**step)) / (np.sqrt(second[name] / (1 - 0.99**step)) + 1e-8)).astype("f4")
    return network


def fit_languages(labelled: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", language_col: str = "lang", sample_rows: int = 2000, sample_chars: int = 20_000) -> ByteNetwork:
    """Train on at most ``sample_rows`` whole texts of up to ``sample_chars`` characters, chosen by a hash of the id."""
    known = labelled.where(F.col(language_col).isNotNull() & (F.length(text_col) <= sample_chars))
    rows = known.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(language_col).alias("language"))
    return train([(r["text"], r["language"]) for r in hashed_sample(rows, "id", sample_rows).collect()])


def language_column(text: Column, network: ByteNetwork) -> Column:
    """``language`` and ``score`` (0 to 1) of whole texts.

    ``und`` with score 0 stands for NULL and for texts without any letter, and for all texts
    if the network has learned no language.
    """

    def each(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known: dict[bytes, int] = {}
        scores = np.empty((0, len(network.languages) + 1), "f4")
        for texts in batches:
            found: list[tuple[str, float]] = []
            for at in range(0, len(texts), TOGETHER):
                words = [pieces(t) if network.languages and has_letter(t) else [] for t in texts[at : at + TOGETHER]]
                new = dict.fromkeys(w for some in words for w in some if w not in known)
                if len(known) + len(new) > KNOWN_WORDS:
                    known, scores, new = {}, scores[:0], dict.fromkeys(w for some in words for w in some)
                known.update(zip(new, range(len(known), len(known) + len(new)), strict=True))
                scores = np.concatenate([scores, network.score_words([*new])])
                found += [network.pool(scores[[known[w] for w in some]]) for some in words]
            yield pd.DataFrame(found, columns=["language", "score"])

    return F.pandas_udf(each, "language string, score double")(text)


def identify_languages(documents: DataFrame, network: ByteNetwork, *, text_col: str = "text") -> DataFrame:
    """``documents`` with ``language``, the struct of :func:`language_column`; an old one is replaced."""
    return documents.withColumn("language", language_column(F.col(text_col), network))
