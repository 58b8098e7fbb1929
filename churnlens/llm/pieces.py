"""Encoding texts into SentencePiece tokens and back, in numpy batches.

Words of equal length advance together.  Every substring of the batch's words is
hashed and looked up in the sorted hashes of the model's pieces.  A unigram
model's words are cut by the Viterbi algorithm: position by position the best
score over all pieces that end there is taken, and its piece kept as
backpointer.  A BPE model defines its tokens by merges instead, which the best
total score does not give; there the same lookups find all neighbours that can be
joined, and each round joins the best pair of every word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.hashing import mix

SPACE = "▁"
#: Characters of the words that each Python worker remembers.
_REMEMBERED = 4_000_000
#: Texts encoded at once, so that few token lists are held as Python numbers.
_TOGETHER = 500
#: Words longer than this are cut one by one, in time nearly proportional to their length.
_LONG = 40
#: A word with the blanks in front of it; no piece reaches from a word into the next blank.
_UNIT = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


@dataclass
class Pieces:
    """A SentencePiece vocabulary.

    ``scores`` are those of the model; ``bytes_at`` is the id of the piece for byte
    0, with those for the other bytes behind it, or None if the model has none.
    """

    pieces: Sequence[str]
    scores: np.ndarray
    usable: np.ndarray
    unknown: int = 0
    bytes_at: int | None = None
    merges: bool = True
    known: dict[str, tuple[int, ...]] = field(default_factory=dict, repr=False)
    remembered: int = 0

    def __post_init__(self):
        ids = np.flatnonzero(self.usable)
        self.ids_of = {self.pieces[i]: int(i) for i in ids}
        if any(SPACE in p.lstrip(SPACE) for p in self.ids_of):
            raise ValueError("pieces that reach from a word into the next blank are not supported")
        self.longest = max(map(len, self.ids_of), default=1)
        self.spelt = [p.encode("utf-8", "surrogatepass") for p in self.pieces]
        if self.bytes_at is not None:
            self.spelt[self.bytes_at : self.bytes_at + 256] = [bytes([b]) for b in range(256)]
        hashes = np.array([_text_hash(self.pieces[i]) for i in ids], np.uint64)
        order = np.argsort(hashes)
        self.hashes, self.ids = hashes[order], ids[order]
        if (self.hashes[1:] == self.hashes[:-1]).any():
            raise ValueError("two pieces have the same hash")

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """Piece ids of hashes, -1 where there is no such piece."""
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, self.ids[at], -1)

    def encode(self, text: str) -> list[int]:
        return self.encode_all([text])[0]

    def encode_all(self, texts: Sequence[str]) -> list[list[int]]:
        """Token ids of each text, as the model's own library gives them for an identity normaliser."""
        units = [_UNIT.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        if self.remembered > _REMEMBERED:
            self.known.clear()
            self.remembered = 0
        new: dict[int, list[str]] = {}
        for word in {w for own in units for w in own if w not in self.known}:
            new.setdefault(len(word), []).append(word)
        for size, words in new.items():
            for start in range(0, len(words), 4096):
                part = words[start : start + 4096]
                if size > _LONG:
                    cut = [tuple(self._cut_long(w)) for w in part]
                elif self.merges:
                    cut = self._merge(part, size)
                else:
                    cut = self._viterbi(part, size)
                self.known.update(zip(part, cut, strict=True))
                self.remembered += size * len(part)
        return [self._joined(list(chain.from_iterable(map(self.known.__getitem__, own)))) for own in units]

    def decode(self, ids: Sequence[int]) -> str:
        """The text that ``ids`` stand for."""
        data = b"".join(map(self.spelt.__getitem__, ids))
        return data.decode("utf-8", "replace").replace(SPACE, " ").removeprefix(" ")

    def _joined(self, ids: list[int]) -> list[int]:
        """Neighbouring unknown characters are one unknown token, as in the library."""
        if self.bytes_at is not None or self.unknown not in ids:
            return ids
        return [i for k, i in enumerate(ids) if i != self.unknown or not k or ids[k - 1] != self.unknown]

    def _single(self, character: str) -> list[int]:
        """Tokens of a character that is no piece."""
        if self.bytes_at is None:
            return [self.unknown]
        return [self.bytes_at + b for b in character.encode("utf-8", "surrogatepass")]

    def _tokens(self, word: str, bounds: Sequence[int]) -> list[int]:
        out: list[int] = []
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            piece = self.ids_of.get(word[a:b])
            out += self._single(word[a:b]) if piece is None else [piece]
        return out

    def _prefixes(self, words: list[str], size: int) -> np.ndarray:
        """Sums of which the hash of any substring of the words can be taken."""
        codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(-1, size)
        sums = np.zeros((len(words), size + 1), np.uint64)
        np.cumsum(mix(codes.astype(np.uint64) + np.uint64(1)) * _UP[:size], axis=1, out=sums[:, 1:])
        return sums

    def _viterbi(self, words: list[str], size: int) -> list[tuple[int, ...]]:
        sums, rows = self._prefixes(words, size), np.arange(len(words))
        best = np.full((len(words), size + 1), -np.inf)
        best[:, 0] = 0
        back = np.zeros((len(words), size + 1), int)
        worst = float(self.scores.min()) - 10  # an unknown character costs more than any piece
        for end in range(1, size + 1):
            starts = np.arange(max(0, end - self.longest), end)
            ids = self.look_up(_span(sums[:, end, None], sums[:, starts], starts, end))
            scores = np.where(ids >= 0, self.scores[ids], -np.inf)
            scores[:, -1] = np.where(ids[:, -1] >= 0, scores[:, -1], worst)
            total = best[:, starts] + scores
            choice = total.argmax(axis=1)
            best[:, end], back[:, end] = total[rows, choice], starts[choice]
        cut = []
        for word, own in zip(words, back, strict=True):
            bounds = [size]
            while bounds[-1]:
                bounds.append(int(own[bounds[-1]]))
            cut.append(tuple(self._tokens(word, bounds[::-1])))
        return cut

    def _merge(self, words: list[str], size: int) -> list[tuple[int, ...]]:
        sums = self._prefixes(words, size)

        def joined(rows: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
            return self.look_up(_span(sums[rows, end], sums[rows, first], first, end))

        def worth(ids: np.ndarray) -> np.ndarray:
            return np.where(ids >= 0, self.scores[ids], -np.inf)

        # Ends of the parts that words consist of so far, and what joining two neighbours is worth.
        left, done = np.arange(len(words)), [()] * len(words)
        bounds = np.tile(np.arange(size + 1), (len(words), 1))
        scores = worth(joined(left[:, None], bounds[:, :-2], bounds[:, 2:]))
        while True:
            choice = scores.argmax(axis=1) if scores.shape[1] else np.zeros(len(left), int)
            stuck = np.isneginf(scores[np.arange(len(left)), choice]) if scores.shape[1] else np.ones(len(left), bool)
            if stuck.any():
                parts = bounds[stuck]
                ids = joined(left[stuck][:, None], parts[:, :-1], parts[:, 1:])
                for i, own, ends in zip(left[stuck].tolist(), ids.tolist(), parts.tolist(), strict=True):
                    done[i] = tuple(own) if min(own) >= 0 else tuple(self._tokens(words[i], ends))
                left, bounds, scores, choice = left[~stuck], bounds[~stuck], scores[~stuck], choice[~stuck]
            if not len(left):
                return done
            # Each round joins the best pair of every word; only the pairs beside it change.
            count = bounds.shape[1] - 1
            bounds = bounds[np.arange(count + 1) != choice[:, None] + 1].reshape(len(left), count)
            scores = scores[np.arange(count - 1) != choice[:, None]].reshape(len(left), count - 2)
            for at in (choice - 1, choice):
                rows = np.flatnonzero((at >= 0) & (at < count - 2))
                at = at[rows]
                scores[rows, at] = worth(joined(left[rows], bounds[rows, at], bounds[rows, at + 2]))

    def _cut_long(self, word: str) -> list[int]:
        """One long word: the same merges or the same best cut, without rounds over the whole word."""
        return self._tokens(word, _merge_one(word, self) if self.merges else _viterbi_one(word, self))


def _merge_one(word: str, model: Pieces) -> list[int]:
    import heapq

    size = len(word)
    after, before, alive = list(range(1, size + 1)), list(range(-1, size)), [True] * size
    heap: list[tuple[float, int, int, int]] = []

    def offer(start: int) -> None:
        middle = after[start]
        if middle < size and after[middle] - start <= model.longest:
            piece = model.ids_of.get(word[start : after[middle]])
            if piece is not None:
                heapq.heappush(heap, (-model.scores[piece], start, middle, after[middle]))

    for start in range(size):
        offer(start)
    while heap:
        _, start, middle, end = heapq.heappop(heap)
        if not alive[start] or after[start] != middle or middle >= size or not alive[middle] or after[middle] != end:
            continue
        alive[middle] = False
        after[start] = end
        if end < size:
            before[end] = start
        offer(start)
        if before[start] >= 0:
            offer(before[start])
    return [i for i in range(size) if alive[i]] + [size]


def _viterbi_one(word: str, model: Pieces) -> list[int]:
    best, back = [0.0], [0]
    worst = float(model.scores.min()) - 10
    for end in range(1, len(word) + 1):
        choices = []
        for start in range(max(0, end - model.longest), end):
            piece = model.ids_of.get(word[start:end])
            if piece is not None or start == end - 1:
                choices.append((best[start] + (worst if piece is None else model.scores[piece]), -start))
        score, start = max(choices)
        best.append(score)
        back.append(-start)
    bounds = [len(word)]
    while bounds[-1]:
        bounds.append(back[bounds[-1]])
    return bounds[::-1]


_BASE = 0xD6E8FEB86659FD93
_UP = np.array([pow(_BASE, i, 2**64) for i in range(_LONG + 1)], np.uint64)
_DOWN = np.array([pow(_BASE, -i, 2**64) for i in range(_LONG + 1)], np.uint64)


def _span(to: np.ndarray, start: np.ndarray, first: np.ndarray, end) -> np.ndarray:
    return mix((to - start) * _DOWN[first] + (end - first).astype(np.uint64))


def _text_hash(piece: str) -> int:
    codes = np.frombuffer(piece.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    total = (mix(codes + np.uint64(1)) * _UP[: len(codes)]).sum(dtype=np.uint64)
    return int(mix(np.array([total + np.uint64(len(codes))], np.uint64))[0])


def load_pieces(model_file: str) -> Pieces:
    """The vocabulary of a SentencePiece ``.model`` file with an identity normaliser."""
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2

    with open(model_file, "rb") as file:
        proto = sentencepiece_model_pb2.ModelProto.FromString(file.read())
    if proto.normalizer_spec.name != "identity" or proto.normalizer_spec.remove_extra_whitespaces:
        raise ValueError("only models that keep texts as they are can be used")
    model = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
    kinds = np.array([p.type for p in proto.pieces])
    byte = np.flatnonzero(kinds == proto.SentencePiece.BYTE)
    return Pieces(
        [p.piece for p in proto.pieces],
        np.array([p.score for p in proto.pieces]),
        (kinds == proto.SentencePiece.NORMAL) | (kinds == proto.SentencePiece.USER_DEFINED),
        model.unk_id(),
        int(byte[0]) if len(byte) else None,
        proto.trainer_spec.model_type == proto.trainer_spec.BPE,
    )


def encode(docs: DataFrame, model: Pieces) -> DataFrame:
    """``docs`` with ``token_ids``, the tokens of the whole ``text``; none for a null or empty text.

    Every row is encoded by itself, so repeated rows and ids don't matter.  A column
    that is already called ``token_ids`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def tokens(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            for start in range(0, len(batch), _TOGETHER):
                part = batch.iloc[start : start + _TOGETHER].fillna("").tolist()
                yield pd.Series([np.array(ids, np.int32) for ids in shared.value.encode_all(part)], dtype=object)

    return docs.withColumn("token_ids", F.pandas_udf(tokens, "array<int>")(F.col("text").cast("string")))


def encode_checked(docs: DataFrame, model: Pieces) -> DataFrame:
    """``docs`` with ``token_ids`` as from :func:`encode`, and ``restored``: whether decoding them gives the text back.

    Both are done in one step over the same batch, so texts are sent to Python once and never back.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def coded(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            for start in range(0, len(batch), _TOGETHER):
                part = batch.iloc[start : start + _TOGETHER].fillna("").tolist()
                tokens = shared.value.encode_all(part)
                restored = [shared.value.decode(ids) == text for ids, text in zip(tokens, part, strict=True)]
                yield pd.DataFrame({"token_ids": [np.array(ids, np.int32) for ids in tokens], "restored": restored})

    code = F.pandas_udf(coded, "token_ids array<int>, restored boolean")
    return docs.drop("token_ids", "restored").withColumn("coded", code(F.col("text").cast("string"))).select(
        *[c for c in docs.columns if c not in ("token_ids", "restored", "coded")], "coded.token_ids", "coded.restored")


def decode(encoded: DataFrame, model: Pieces) -> DataFrame:
    """``encoded`` with ``text`` made from ``token_ids``; an empty text for none or null."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([shared.value.decode([] if ids is None else ids.tolist()) for ids in batch], dtype=object)

    return encoded.withColumn("text", F.pandas_udf(texts, "string")(F.col("token_ids")))
