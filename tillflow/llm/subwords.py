"""Subword encoding for SentencePiece vocabularies of merge type (BPE).

A word starts as its characters.  Of all neighbours that together are a piece, the pair whose
piece has the best score is joined, and so on until no pair is left.  Words repeat, so a task
keeps the ids of those it knows.  The new words of each Arrow batch are joined in rounds, in each
of which every word joins its best pair.  They are encoded by the sentencepiece library too, and
a difference stops the job, so no wrong id is ever written.
"""

from __future__ import annotations

import re
import sys
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain, pairwise
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

SPACE = "▁"  # what the library puts in place of a space
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")  # spaces go with the word after them
OTHER = r"\x00-@\[-`{-\xA9\xAB-\xB4\xB6-\xB9\xBB-\xBF\u2000-\u206F\u3000-\u3003\u3008-\u3011\uFF01-\uFF20"  # digits, punctuation and controls
PART = re.compile(f"{SPACE}*(?:[^{OTHER}{SPACE}]+|[{OTHER}]+)|{SPACE}+")  # letters and other characters apart
GAP = "\uE000"  # for private use, so that no piece has it
KNOWN_WORDS = 400_000  # words or parts of words a task keeps the ids of
LONGEST_KNOWN = 64  # longer words are joined on their own and not kept
TOGETHER = 1_000_000  # characters encoded and checked at once
CHECKED = 64  # words that go to the library as one text
GROUP = 4_096  # words joined at once, few enough for a processor's cache
NONE, NEVER = -1, 2**63 - 1
TOKENS = "struct<ids:array<int>,decoded:string>"


class PieceEncoder:
    """A vocabulary in the library's own file format (``model`` is the file's content)."""

    def __init__(self, model: bytes):
        self.library = library = SentencePieceProcessor(model_proto=model)
        normal = [i for i in range(library.vocab_size()) if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i))]
        self.ids = {library.id_to_piece(i): i for i in normal}
        self.scores = {piece: -library.get_score(i) for piece, i in self.ids.items()}  # the best is the smallest
        self.bytes = [library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if not library.is_byte(self.bytes[0]):
            raise ValueError("the vocabulary has no pieces for single bytes")
        # Where a pattern cuts no piece in two, no pair across its cuts is ever joined.
        if not all(WORD.fullmatch(piece) for piece in self.ids):
            raise ValueError("the vocabulary has pieces that go on after a word's end")
        self.cut = (PART if all(PART.fullmatch(piece) for piece in self.ids) else WORD).findall
        self.known: dict[str, bytes] = {}  # ids of four bytes each
        self.known_part = self.known.__getitem__
        self.tabulate_pairs()

    def tabulate_pairs(self) -> None:
        """Arrays of all pairs that make a piece, in order of their two symbols.

        The symbol of a piece is its id; a character that is no piece has one after all ids.
        """
        self.after_ids = self.library.vocab_size()
        self.symbols = np.arange(self.after_ids, self.after_ids + sys.maxunicode + 1)
        for piece, i in self.ids.items():
            if len(piece) == 1:
                self.symbols[ord(piece)] = i
        symbol = {chr(c): int(self.symbols[c]) for c in {ord(c) for piece in self.ids for c in piece}} | self.ids
        halves = ((piece[:n], piece[n:], piece) for piece in self.ids for n in range(1, len(piece)))
        pairs = sorted((symbol[a] << 32 | symbol[b], self.scores[both], self.ids[both]) for a, b, both in halves if a in symbol and b in symbol)
        self.pairs = np.array([*(pair for pair, _, _ in pairs), NEVER])
        # A pair's turn is the rank of its score, with room for a position below it.
        self.turns = np.append(np.unique([score for _, score, _ in pairs], return_inverse=True)[1] << 32, NEVER)
        self.joined = np.array([*(i for _, _, i in pairs), -1])

    def find_pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Where each pair stands in the arrays of pairs; the last place if it makes no piece."""
        wanted = left << 32 | right
        found = np.searchsorted(self.pairs, wanted)
        return np.where(self.pairs[found] == wanted, found, len(self.pairs) - 1)

    def merge_together(self, words: list[str]) -> list[bytes]:
        """Ids of each word, as ``merge`` gives them; a round joins the best pair of every word."""
        sizes = np.array([*map(len, words)])
        ends = np.cumsum(sizes + 1)  # a place before the first word and one after each belong to none
        symbols = self.symbols[np.frombuffer("\0".join(["", *words, ""]).encode("utf-32-le"), "u4")]
        symbols[0] = symbols[ends] = NONE
        places = np.arange(len(symbols))
        before, after = places - 1, places + 1
        pairs = np.append(self.find_pairs(symbols[:-1], symbols[1:]), len(self.pairs) - 1)
        turns = self.turns[pairs] | places
        while len(left := (best := np.minimum.reduceat(turns, ends - sizes))[best < NEVER] & 0xFFFFFFFF):
            right, previous = after[left], before[left]
            following = after[right]
            symbols[left], symbols[right] = self.joined[pairs[left]], NONE
            turns[right] = NEVER
            after[left], before[following] = following, left
            changed = np.concatenate([previous, left])
            pairs[changed] = found = self.find_pairs(symbols[changed], symbols[np.concatenate([left, following])])
            turns[changed] = self.turns[found] | changed
        stay = symbols != NONE
        ids, cuts = symbols[stay], np.append(0, np.cumsum(stay)[ends])
        flat = ids.astype("i4").tobytes()
        found = [flat[start:end] for start, end in pairwise((4 * cuts).tolist())]
        for n in set((np.searchsorted(cuts, np.flatnonzero(ids >= self.after_ids), "right") - 1).tolist()):
            found[n] = self.with_bytes(ids[cuts[n] : cuts[n + 1]].tolist())
        return found

    def with_bytes(self, symbols: list[int]) -> bytes:
        """Ids of ``symbols``; characters that are no piece go in as bytes."""
        return np.array([i for s in symbols for i in ([s] if s < self.after_ids else [self.bytes[b] for b in chr(s - self.after_ids).encode()])], "i4").tobytes()

    def merge(self, word: str) -> bytes:
        """Ids of one word of any length, from an agenda of pairs; of equal scores the leftmost goes first."""
        parts, size, score = list(word), len(word), self.scores.get
        before, after = list(range(-1, size - 1)), list(range(1, size + 1))
        agenda = [(s, left, both) for left, both in enumerate(map(add, parts, parts[1:])) if (s := score(both)) is not None]
        heapify(agenda)
        while agenda:
            _, left, both = heappop(agenda)
            right = after[left]
            if right == size or parts[left] + parts[right] != both:
                continue  # one of the two has been joined to another since
            parts[left], parts[right] = both, ""
            following = after[left] = after[right]
            after[right] = size
            if following < size:
                before[following] = left
                longer = both + parts[following]
                if (s := score(longer)) is not None:
                    heappush(agenda, (s, left, longer))
            if left:
                longer = parts[before[left]] + both
                if (s := score(longer)) is not None:
                    heappush(agenda, (s, before[left], longer))
        return self.with_bytes([self.ids[part] if part in self.ids else self.after_ids + ord(part) for part in parts if part])

    def learn(self, words: set[str]) -> None:
        """Adds the ids of ``words``, after a check against the library."""
        new = sorted([word for word in words if word not in self.known], key=len)
        short = bisect_right(new, LONGEST_KNOWN, key=len)
        for some in (new[n : min(n + GROUP, short)] for n in range(0, short, GROUP)):
            self.known.update(zip(some, self.merge_together(some), strict=True))
        self.known.update((word, self.merge(word)) for word in new[short:])
        # Between gaps, every word stands in the library's text as it does in its own.
        start = self.library.encode_as_numpy(GAP).astype("i4").tobytes()
        gap = self.with_bytes([self.after_ids + ord(GAP)])
        for some in (new[n : n + CHECKED] for n in range(0, len(new), CHECKED)):
            theirs = self.library.encode_as_numpy(GAP + GAP.join(some)).astype("i4").tobytes()
            if start + gap.join(map(bytes, map(self.known_part, some))) != theirs:
                self.known.clear()  # a rerun has to check them again
                raise ValueError(f"the sentencepiece library encodes one of these words differently: {' '.join(some)[:2000]!r}")

    def forget(self, words: set[str]) -> None:
        """Keeps the latest ``words`` alone once too many are known, and no long ones."""
        if len(self.known) > KNOWN_WORDS:
            latest = {word: self.known[word] for word in words}
            self.known.clear()
            self.known.update(latest)
        for word in words:
            if len(word) > LONGEST_KNOWN:
                del self.known[word]

    def encode_batch(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each whole text and the end id."""
        cut = [self.cut(self.library.normalize(text)) for text in texts]
        words = set(chain.from_iterable(cut))
        self.learn(words)
        end = np.array([self.library.eos_id()], "i4").tobytes()
        found = [np.frombuffer(b"".join([*map(self.known_part, some), end]), "i4") for some in cut]
        self.forget(words)
        return found


@lru_cache(maxsize=2)
def encoder(model: bytes) -> PieceEncoder:
    """One encoder per worker and vocabulary, which keeps the words it knows between tasks."""
    return PieceEncoder(model)


def slices(sizes: np.ndarray, most: int) -> Iterator[slice]:
    """Consecutive slices whose sizes add up to ``most`` at most; a larger item is alone."""
    start = total = 0
    for n, size in enumerate(sizes.tolist()):
        if n > start and total + size > most:
            yield slice(start, n)
            start, total = n, 0
        total += size
    if start < len(sizes):
        yield slice(start, len(sizes))


def encode_texts(documents: DataFrame, model: bytes, *, text_col: str = "text") -> DataFrame:
    """``documents`` with ``tokens``: the ``ids`` of each whole text and the text ``decoded`` from them.

    The ids are those of the sentencepiece library with an end id and without sampling.
    ``model`` is the content of a vocabulary file, so executors need no access to it.  Such a
    vocabulary must be of merge type with pieces for single bytes, and without symbols of the
    user's own; for others the job stops.

    NULL and empty texts have the end id alone and decode to an empty text.  Repeated rows are
    treated alike.  All columns stay; a column already named ``tokens`` is replaced.
    """

    def each(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = encoder(model)
        for batch in batches:
            texts = [t or "" for t in batch.to_pylist()]
            sizes, ids, decoded = [np.zeros(1, "i8")], [np.empty(0, "i4")], []
            for part in slices(np.array([*map(len, texts)], "i8"), TOGETHER):
                found = pieces.encode_batch(texts[part])
                decoded += pieces.library.decode([some.tolist() for some in found], num_threads=1)
                sizes.append(np.array([*map(len, found)], "i8"))
                ids += found
            offsets = pa.array(np.cumsum(np.concatenate(sizes)), pa.int32())
            yield pa.StructArray.from_arrays([pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(ids))), pa.array(decoded, pa.string())], ["ids", "decoded"])

    return documents.withColumn("tokens", F.arrow_udf(each, TOKENS)(F.col(text_col)))
