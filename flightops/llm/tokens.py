"""What the tokenizers share: encoding texts piece by piece, each distinct piece once in a task."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Distinct pieces that a task remembers before it drops those not used lately.
MAX_PIECES = 400_000
# Texts that are encoded together.
TEXTS = 100


class PieceCache:
    """Token ids of texts that may be cut into pieces and encoded piece by piece.

    ``split`` cuts a text; ``learn`` returns new pieces with their ids as 32-bit integers. Pieces in
    use stay in memory when older ones are dropped.
    """

    def __init__(
        self,
        split: Callable[[str], list[str]],
        learn: Callable[[list[str]], Iterable[tuple[str, bytes]]],
        limit: int = MAX_PIECES,
    ):
        self.split, self.learn, self.limit = split, learn, limit
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as 32-bit integers."""
        split = [self.split(text) for text in texts]
        new = set().union(*split).difference(self.known)
        if len(self.known) + len(new) > self.limit:  # keep what was used since the last time
            self.older, self.known = self.known, {}
            new = set().union(*split)
        used = new.intersection(self.older)
        self.known.update((p, self.older[p]) for p in used)
        if len(used) < len(new):
            self.known.update(self.learn(list(new - used)))
        return [b"".join(map(self.known.__getitem__, pieces)) for pieces in split]

    def encode_column(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each row of a string column; none for a null."""
        parts = (texts[at : at + TEXTS] for at in range(0, len(texts), TEXTS))
        ids = [x for part in parts for x in self.encode([t.as_py() or "" for t in part])]
        bounds = np.cumsum([0, *map(len, ids)]) // 4
        return pa.ListArray.from_arrays(
            pa.array(bounds, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32))
        )


def rows_of_ids(column: pa.ListArray) -> Iterable[np.ndarray]:
    """The ids of each row of a list column; none for a null."""
    column = column.fill_null([]) if column.null_count else column
    values, bounds = column.values.to_numpy(), column.offsets.to_numpy()
    return (values[a:b] for a, b in zip(bounds[:-1], bounds[1:]))


# ``words`` below gives a task its vocabulary, which has ``encode_column`` and ``decode``. Encoding is
# marked as not deterministic, or Spark would encode again for every later use of the ids.


def with_ids(docs: DataFrame, words: Callable) -> DataFrame:
    """Add ``token_ids``, the ids of ``text``."""
    encode = F.arrow_udf(lambda texts: words().encode_column(texts), "array<int>").asNondeterministic()
    return docs.withColumn("token_ids", encode("text"))


def decoded(ids: pa.ListArray, words) -> pa.Array:
    return pa.array([words.decode(row) for row in rows_of_ids(ids)], pa.string())


def with_text(encoded: DataFrame, words: Callable) -> DataFrame:
    """Add ``decoded``, the text of ``token_ids``."""
    return encoded.withColumn("decoded", F.arrow_udf(lambda ids: decoded(ids, words()), "string")("token_ids"))


def with_ids_and_text(docs: DataFrame, words: Callable) -> DataFrame:
    """Replace ``text`` by its ``token_ids`` and by ``decoded``, what they say, in one pass of one worker."""

    def both(texts: pa.Array) -> pa.Array:
        ids = words().encode_column(texts)
        return pa.StructArray.from_arrays([ids, decoded(ids, words())], ["token_ids", "decoded"])

    coded = F.arrow_udf(both, "struct<token_ids:array<int>,decoded:string>").asNondeterministic()
    rest = [F.col(c) for c in docs.columns if c not in ("text", "token_ids", "decoded")]
    return docs.select(*rest, coded("text").alias("token_ids")).select(*rest, "token_ids.token_ids", "token_ids.decoded")
