"""Encode and decode texts with a SentencePiece vocabulary of merge type, exactly as its merges would.

Merging joins, again and again, the two neighbours whose joined piece scores highest. The result is the
one sequence of pieces in which every two neighbours, merged anew from their characters, come out as
themselves. So it can be found from left to right: take the longest piece that starts here, go on to a
shorter one if it doesn't fit its left neighbour, and step back where nothing fits. Positions from which
no sequence led on are marked and never tried again, so the work stays linear in the text.
"""

from __future__ import annotations

import codecs
import re
import sys
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from flightops.llm.tokens import PieceCache, with_ids, with_ids_and_text, with_text

SPACE = "▁"  # stands for a space inside pieces
NO_PIECE = float("-inf")
# Pairs of neighbours that a task remembers before it starts anew.
MAX_PAIRS = 500_000

# Every byte that is no valid UTF-8 becomes a replacement character of its own.
codecs.register_error("each-byte", lambda error: ("�", error.start + 1))


class PieceVocabulary:
    """The pieces of a model file. Texts must not be normalised by the model, and all characters of a
    piece must be pieces too; other models are refused."""

    def __init__(self, model: bytes):
        own = sentencepiece.SentencePieceProcessor(model_proto=model)
        every = range(own.vocab_size())
        self.pieces = [own.id_to_piece(i) for i in every]
        plain = [i for i in every if not (own.is_control(i) or own.is_unknown(i) or own.is_byte(i) or own.is_unused(i))]
        self.score = {self.pieces[i]: own.get_score(i) for i in plain}
        self.ids = {self.pieces[i]: i for i in plain}
        characters = {p for p in self.ids if len(p) == 1}
        if own.normalize(" A  ÅＡ ") != f"{SPACE}{SPACE}A{SPACE}{SPACE}ÅＡ{SPACE}":
            raise ValueError("the model changes texts before it splits them")
        if not characters.issuperset("".join(self.ids)):
            raise ValueError("the model has pieces with characters that are no pieces")
        self.of_byte = [own.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.unknown = own.unk_id()
        self.has_bytes = all(own.is_byte(i) for i in self.of_byte)

        self.lengths = [len(p) for p in self.pieces]
        self.length = np.array(self.lengths)
        self.gap = next(c for c in map(chr, range(sys.maxunicode)) if c not in characters)
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            self.automaton.add_word(piece, i)
        self.automaton.make_automaton()
        # The longest piece that a piece begins with, apart from itself.
        self.shorter = [-1] * len(self.pieces)
        for piece, i in self.ids.items():
            self.shorter[i] = next((self.ids[piece[:k]] for k in range(len(piece) - 1, 0, -1) if piece[:k] in self.ids), -1)
        self.fits: dict[tuple[int, int], bool] = {}

        self.bytes_of = [p.replace(SPACE, " ").encode() for p in self.pieces]
        for i in every:
            if own.is_control(i):
                self.bytes_of[i] = b""
        self.bytes_of[self.unknown] = " ⁇ ".encode()
        if self.has_bytes:
            for b, i in enumerate(self.of_byte):
                self.bytes_of[i] = bytes([b])
        self.tokens = pa.array(self.bytes_of, pa.large_binary())
        self.silent = np.array([own.is_control(i) for i in every])
        self.cache = PieceCache(self.cuts(characters).findall, self.learn)

    def cuts(self, characters: set[str]) -> re.Pattern:
        """The parts of a text that no piece links: runs of characters outside the vocabulary, and words
        with the spaces before them, if spaces stand only at the start of pieces. A word also ends before
        a character that follows a letter in no piece. Spaces are still plain ones here."""
        known = re.escape("".join(sorted(characters | {" "})))
        if any(SPACE in p.lstrip(SPACE) for p in self.ids):
            return re.compile(f"[{known}]+|[^{known}]+")
        letters = {c for c in characters if c.isalpha()}
        after = {b for p in self.ids for a, b in zip(p, p[1:]) if a in letters}
        word, closing, inner = (
            re.escape("".join(sorted(x))) for x in (letters, characters - after - letters - {SPACE}, characters - {SPACE})
        )
        ends = f"[ {SPACE}]*[{word}]++(?=[{closing}])|" if closing else ""
        return re.compile(f"{ends}[ {SPACE}]*[{inner}]+|[ {SPACE}]+|[^ {SPACE}{inner}]+")

    def merge(self, text: str) -> list[str]:
        """The pieces of a short text by merging the highest-scoring neighbours, the leftmost on a tie."""
        parts, score = list(text), self.score.get
        pairs = [score(a + b, NO_PIECE) for a, b in zip(parts, parts[1:])]
        while pairs and (best := max(pairs)) > NO_PIECE:
            k = pairs.index(best)
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
            del pairs[k]
            if k:
                pairs[k - 1] = score(parts[k - 1] + parts[k], NO_PIECE)
            if k < len(pairs):
                pairs[k] = score(parts[k] + parts[k + 1], NO_PIECE)
        return parts

    def pair_fits(self, left: int, right: int) -> bool:
        """Whether two pieces stay as they are when their characters are merged anew."""
        fits = self.fits.get((left, right))
        if fits is None:
            if len(self.fits) >= MAX_PAIRS:
                self.fits.clear()
            pair = [self.pieces[left], self.pieces[right]]
            fits = self.fits[left, right] = self.merge("".join(pair)) == pair
        return fits

    def longest_matches(self, text: str) -> list[int]:
        """The longest piece that starts at each position, -1 where none does."""
        matches = np.fromiter(chain.from_iterable(self.automaton.iter(text)), np.int64).reshape(-1, 2)
        longest = np.full(len(text) + 1, -1)
        # At one position a longer match ends later, so it replaces the shorter ones.
        longest[matches[:, 0] - self.length[matches[:, 1]] + 1] = matches[:, 1]
        return longest.tolist()

    def split_known(self, texts: list[str]) -> Iterator[list[int]]:
        """The ids of each text; all characters must be in the vocabulary."""
        longest = self.longest_matches(self.gap.join(texts))
        length, shorter, fits = self.lengths, self.shorter, self.fits
        failed = bytearray(len(longest) // 8 + 1)  # a bit for every position
        start = 0
        for text in texts:
            found: list[int] = []
            at, stop = start, start + len(text)
            piece = longest[at]
            while at < stop:
                while piece >= 0:
                    end = at + length[piece]
                    if not failed[end >> 3] >> (end & 7) & 1:
                        if not found or fits.get((found[-1], piece)) or self.pair_fits(found[-1], piece):
                            break
                    piece = shorter[piece]
                if piece >= 0:
                    found.append(piece)
                    at, piece = end, longest[end]
                else:
                    failed[at >> 3] |= 1 << (at & 7)
                    last = found.pop()
                    at, piece = at - length[last], shorter[last]
            yield found
            start = stop + 1

    def learn(self, pieces: list[str]) -> Iterator[tuple[str, bytes]]:
        known = [p for p in pieces if p[0] == " " or p[0] in self.ids]
        for piece, ids in zip(known, self.split_known([p.replace(" ", SPACE) for p in known])):
            yield piece, array("i", ids).tobytes()
        for piece in set(pieces).difference(known):
            ids = [self.of_byte[b] for b in piece.encode()] if self.has_bytes else [self.unknown] * len(piece)
            yield piece, array("i", ids).tobytes()

    def encode_column(self, texts: pa.Array) -> pa.ListArray:
        # The model puts a space before every text that is not empty.
        spaced = pc.binary_join_element_wise(pc.if_else(pc.equal(texts, ""), "", " "), texts, "")
        return self.cache.encode_column(spaced)

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids, without the space that encoding puts in front."""
        silent = self.silent[ids]
        if silent.any():  # marks have no text, and bytes on both sides of one make no character
            parts = [p[~self.silent[p]] for p in np.split(ids, np.flatnonzero(silent))]
        else:
            parts = [ids]
        text = "".join(map(self.joined, parts))
        spaced = next((self.pieces[i].startswith(SPACE) for i in ids if not self.silent[i]), False)
        return text[spaced:]

    def joined(self, ids: np.ndarray) -> str:
        data = self.tokens.take(pa.array(ids)).buffers()[2] if len(ids) else None
        return data.to_pybytes().decode("utf-8", "each-byte") if data else ""


@lru_cache(maxsize=2)
def vocabulary(model: bytes) -> PieceVocabulary:
    return PieceVocabulary(model)


def reader(docs: DataFrame, path: str) -> Callable[[], PieceVocabulary]:
    """Gives tasks the vocabulary of a model file. The file is broadcast, so executors need no copy."""
    with open(path, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())
    return lambda: vocabulary(model.value)


def encode_texts(docs: DataFrame, model_path: str) -> DataFrame:
    """Add ``token_ids`` to every row: the ids of the whole ``text``, none for a null or empty text.

    The ids are those of the model's own library without begin or end marks; the names of such marks
    inside a text are ordinary text. Characters outside the vocabulary become one id for each byte, or
    the unknown id if the model has no bytes. Repeated rows and rows without an id are encoded like all
    others. An own column ``token_ids`` is replaced.
    """
    return with_ids(docs, reader(docs, model_path))


def decode_ids(encoded: DataFrame, model_path: str) -> DataFrame:
    """Add ``decoded``, the text of ``token_ids``; null ids give an empty text."""
    return with_text(encoded, reader(encoded, model_path))


def round_trip(docs: DataFrame, model_path: str) -> DataFrame:
    """Replace ``text`` by ``token_ids`` and ``decoded``, as the two functions above make them."""
    return with_ids_and_text(docs, reader(docs, model_path))
