"""Encode and decode texts with a byte-pair vocabulary, cut at boundaries that no token crosses.

A pair of neighbouring bytes that stands inside no token of the vocabulary can't be merged, so a text
may be cut there and the pieces encoded on their own. Pieces repeat a lot, so each distinct one is
encoded once in a task and its ids are reused.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from flightops.llm.tokens import PieceCache, with_ids, with_ids_and_text, with_text

WHITE_SPACE = "".join(chr(c) for c in range(0x3001) if chr(c).isspace())


def byte_symbols() -> dict[str, int]:
    """The printable character that byte-level vocabularies write for each byte, and the byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


class Vocabulary:
    """A tokenizer file (byte-level BPE) with its certain cuts and the bytes of every token."""

    def __init__(self, content: str):
        self.tokenizer = Tokenizer.from_str(content)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        spec = json.loads(content)
        special = {t["id"]: t["content"].encode() for t in spec["added_tokens"]}
        symbols = byte_symbols()
        tokens = {i: bytes(symbols[c] for c in t) for t, i in spec["model"]["vocab"].items() if i not in special}
        self.inside = np.zeros((256, 256), bool)
        for token in [*tokens.values(), *special.values()]:
            pair = np.frombuffer(token, np.uint8)
            self.inside[pair[:-1], pair[1:]] = True
        every = tokens | special
        self.bytes_of = [every.get(i, b"") for i in range(max(every) + 1)]
        self.length = np.array([len(t) for t in self.bytes_of])
        self.tokens = pa.array(self.bytes_of, pa.large_binary())
        self.piece = re.compile(self.piece_pattern())
        self.certain = {c for c in " \t\n\r\f\v" if len(self.piece.findall(f"a{c}a")) == 2}
        self.cache = PieceCache(self.piece.findall, self.learn)

    def piece_pattern(self) -> str:
        """A pattern for the pieces between certain cuts.

        Cuts are made only before a run of white space, because how such a run is split into words
        depends on all of it and on what follows. If some token has the run's first byte after a byte
        of a visible character, or the run begins with white space beyond ASCII, the piece goes on.
        """
        certain = [c for c in WHITE_SPACE if c < "\x80" and not self.inside[33:127, ord(c)].any()]
        crossed = re.compile(rf"[^\s\ufffd][{re.escape(''.join(certain))}]|^\ufffd\s")
        texts = (t.decode("utf-8", "replace") for t in self.bytes_of if len(t) > 1)
        certain = [] if any(crossed.search(t) for t in texts) else certain
        joined = "".join(c for c in WHITE_SPACE if c not in certain)
        return rf"\s*\S+(?:[{re.escape(joined)}]\s*\S*)*|\s+"

    def learn(self, pieces: list[str]) -> Iterator[tuple[str, bytes]]:
        """Encode pieces not seen before.

        Pieces that begin with white space and end without can stand in one text, as every border
        between them is a certain cut. The lengths of the tokens tell where each piece's ids end.
        """
        inner = [p for p in pieces if p[0] in self.certain and not p[-1].isspace()]
        rest = list(set(pieces).difference(inner))
        encoded = self.tokenizer.encode_batch_fast(["".join(inner), *rest], add_special_tokens=False)
        ids = np.array(encoded[0].ids, np.int32)
        ends = np.cumsum([len(p.encode()) for p in inner])
        cuts = np.searchsorted(np.cumsum(self.length[ids]), ends) + 1 if inner else []
        data, at = ids.tobytes(), 0
        for piece, cut in zip(inner, (4 * np.asarray(cuts, int)).tolist()):
            yield piece, data[at:cut]
            at = cut
        for piece, e in zip(rest, encoded[1:]):
            yield piece, array("i", e.ids).tobytes()

    def encode_column(self, texts: pa.Array) -> pa.ListArray:
        return self.cache.encode_column(texts)

    def decode(self, ids: np.ndarray) -> str:
        data = self.tokens.take(pa.array(ids)).buffers()[2]
        return data.to_pybytes().decode("utf-8", "replace") if data else ""


@lru_cache(maxsize=2)
def vocabulary(content: str) -> Vocabulary:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task for each core
    return Vocabulary(content)


def reader(docs: DataFrame, path: str) -> Callable[[], Vocabulary]:
    """Gives tasks the vocabulary of a tokenizer file. The file is broadcast, so executors need no copy."""
    with open(path, encoding="utf-8") as f:
        content = docs.sparkSession.sparkContext.broadcast(f.read())
    return lambda: vocabulary(content.value)


def encode_texts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``token_ids`` to every row: the ids of the whole ``text``, empty for a null text.

    The ids are those the tokenizer gives for the text in one piece without adding special tokens;
    the string of a special token inside a text becomes that token.
    """
    return with_ids(docs, reader(docs, tokenizer_path))


def decode_ids(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``decoded``, the text of ``token_ids``; null ids give an empty text.

    Bytes that are no valid UTF-8 are read as replacement characters.
    """
    return with_text(encoded, reader(encoded, tokenizer_path))


def round_trip(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Replace ``text`` by ``token_ids`` and ``decoded``, as the two functions above make them."""
    return with_ids_and_text(docs, reader(docs, tokenizer_path))
