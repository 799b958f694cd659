"""Byte-level BPE by dynamic programming over prefixes.

Of all tokens that end a byte string, exactly one ends its BPE encoding. That
token is stored for every prefix. It is the one whose neighbour, the stored last
token of the bytes before it, would stay apart from it if the two were merged by
rank. So bytes can be appended without looking at earlier ones again, and after
an edit only the prefixes near it are worked out anew.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Pieces of text whose ids a worker remembers (half of them from a while ago), the
# longest piece worth it, and pairs of tokens known to stay apart or not.
REMEMBERED_PIECES = 300_000
REMEMBERED_LENGTH = 64
REMEMBERED_PAIRS = 400_000


class Ranks:
    """A vocabulary of byte strings with their ranks, which are also their ids.

    Merging has reached a rank when every merge of a lower one is done. A token
    of a trained vocabulary has a higher rank than its parts, so merges happen in
    order of rank.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ids = ranks
        self.tokens = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, i in ranks.items():
            self.tokens[i] = token
        self.longest = max(map(len, ranks), default=1)
        ends: dict[bytes, set[int]] = {}
        for token in ranks:
            if len(token) > 2:
                ends.setdefault(token[-3:], {1, 2}).add(len(token))
        #: Lengths of the tokens that end in these three bytes, longest first; then two bytes and one.
        self.lengths = {end: sorted(sizes, reverse=True) for end, sizes in ends.items()}
        self._edges: dict[int, tuple[list, list]] = {}
        #: Answers of ``stay_apart`` so far.
        self.known_apart: dict[int, bool] = {}

    @classmethod
    def parse(cls, lines: Iterable[str]) -> Ranks:
        """From the lines of a rank file: a base64 token and its rank each."""
        return cls({base64.b64decode(a): int(b) for a, b in (line.split() for line in lines if line.strip())})

    def edges(self, token: int) -> tuple[list, list]:
        """The parts that stand at a token's left and right edge while it is merged.

        Each is a list of (part, rank at which a larger part replaces it),
        smallest part first; the token itself is never replaced.
        """
        if token not in self._edges:
            whole, never = self.tokens[token], len(self.tokens)
            parts, left, right = [whole[i:i + 1] for i in range(len(whole))], [], []
            while len(parts) > 1:
                rank, i = min((self.ids.get(a + b, never), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
                if rank == never:
                    raise ValueError(f"merging never gives the token {whole!r}")
                if i == 0:
                    left.append((parts[0], rank))
                if i == len(parts) - 2:
                    right.append((parts[-1], rank))
                parts[i:i + 2] = [parts[i] + parts[i + 1]]
            self._edges[token] = [*left, (whole, never)], [*right, (whole, never)]
        return self._edges[token]

    def _meet(self, left: int, right: int) -> bool:
        """Whether merging joins any part of one token with a part of the next."""
        ours, theirs = self.edges(left)[1], self.edges(right)[0]
        i = j = 0
        while True:
            (a, a_until), (b, b_until) = ours[i], theirs[j]
            joined = self.ids.get(a + b)
            # Of merges with one rank the leftmost is done first.
            if joined is not None and joined < a_until and joined <= b_until:
                return True
            if a_until == b_until == len(self.tokens):
                return False
            if a_until <= b_until:
                i += 1
            else:
                j += 1

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether two tokens side by side are the encoding of their joined bytes."""
        key = left * len(self.tokens) + right
        if key not in self.known_apart:
            if len(self.known_apart) > REMEMBERED_PAIRS:
                self.known_apart.clear()
            self.known_apart[key] = not self._meet(left, right)
        return self.known_apart[key]


class PrefixEncoding:
    """A byte string with the last token of every prefix's encoding."""

    def __init__(self, ranks: Ranks, data: bytes = b""):
        self._ranks = ranks
        self.data = bytearray()
        self.last: list[int] = []
        self.append(data)

    def append(self, data: bytes) -> None:
        """Add bytes at the end; earlier prefixes keep their tokens."""
        ranks, last = self._ranks, self.last
        ids, lengths, apart, size = ranks.ids.get, ranks.lengths.get, ranks.known_apart.get, len(ranks.tokens)
        near = bytes(self.data[-ranks.longest:])
        before = len(last) - len(near)
        near += data
        for end in range(len(last) - before + 1, len(near) + 1):
            for length in lengths(near[end - 3:end], (2, 1)) if end > 2 else (2, 1):
                start = end - length
                if start < 0 or (token := ids(near[start:end])) is None:
                    continue
                if start + before == 0:
                    break
                left = last[start + before - 1]
                free = apart(left * size + token)
                if ranks.stay_apart(left, token) if free is None else free:
                    break
            last.append(token)
        self.data += data

    def replace(self, start: int, end: int, data: bytes) -> int:
        """Put ``data`` in place of bytes ``start`` to ``end``; returns how many prefixes were worked out.

        After the edit, once as many prefixes in a row as the longest token has
        bytes end as they did before, so do all later ones.
        """
        tail, old = bytes(self.data[end:]), self.last[end:]
        del self.data[start:], self.last[start:]
        self.append(data)
        worked, same = len(data), 0
        for i, byte in enumerate(tail):
            if same >= self._ranks.longest:
                self.data += tail[i:]
                self.last += old[i:]
                break
            self.append(bytes([byte]))
            worked += 1
            same = same + 1 if self.last[-1] == old[i] else 0
        return worked

    def ids(self) -> list[int]:
        """The encoding of the whole string."""
        found, end = [], len(self.last)
        while end:
            token = self.last[end - 1]
            found.append(token)
            end -= len(self._ranks.tokens[token])
        return found[::-1]


class _Pieces(dict):
    """Ids of pieces of text, worked out when first asked for; of older ones, those still in use stay."""

    def __init__(self, ranks: Ranks):
        super().__init__()
        self._ranks = ranks
        self._older: dict[str, bytes] = {}

    def __missing__(self, piece: str) -> bytes:
        ids = self._older.pop(piece, None)
        if ids is None:
            ids = np.array(PrefixEncoding(self._ranks, piece.encode()).ids(), "<u4").tobytes()
        if len(piece) <= REMEMBERED_LENGTH:
            self[piece] = ids
        return ids

    def forget_unused(self) -> None:
        """Let go of pieces that weren't asked for since the last call."""
        self._older = dict(self)
        self.clear()


class TextEncoder:
    """Encodes texts piece by piece as a split pattern cuts them, each common piece once."""

    _loaded: dict[str, TextEncoder] = {}

    def __init__(self, ranks: Ranks, pattern: str):
        import regex

        self.ranks = ranks
        self._cut = regex.compile(pattern).findall
        self._pieces = _Pieces(ranks)

    @classmethod
    def load(cls, key: str, lines: Iterable[str], pattern: str) -> TextEncoder:
        """The encoder of this Python worker, which keeps its pieces from task to task."""
        if key not in cls._loaded:
            cls._loaded[key] = cls(Ranks.parse(lines), pattern)
        return cls._loaded[key]

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian 32-bit integers."""
        if len(self._pieces) > REMEMBERED_PIECES // 2:
            self._pieces.forget_unused()
        return b"".join(map(self._pieces.__getitem__, self._cut(text)))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.ranks.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encode_documents(spark: SparkSession, docs: DataFrame, rank_file: str, pattern: str) -> DataFrame:
    """Encode ``docs`` (doc_id, text): doc_id and ``ids``, little-endian 32-bit token ids as binary.

    NULL texts are empty and have no ids. Repeated rows stay repeated. The rank
    file is read by the driver and sent to the workers once (about a megabyte).
    """
    return _per_document(spark, docs, rank_file, pattern, "doc_id long, ids binary",
                         lambda encoder, text: (encoder.encode(text),))


def round_trip_digests(spark: SparkSession, docs: DataFrame, rank_file: str, pattern: str) -> DataFrame:
    """Encode each text of ``docs`` and decode the ids again.

    Returns doc_id, n_tokens, ids_sha256 (of the ids as little-endian 32-bit
    integers) and decoded_sha256 (of the decoded bytes), without moving texts or
    ids between tasks.
    """
    def digests(encoder: TextEncoder, text: str) -> tuple:
        ids = encoder.encode(text)
        return len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(encoder.decode(ids)).hexdigest()

    return _per_document(spark, docs, rank_file, pattern,
                         "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string", digests)


def _per_document(spark, docs, rank_file, pattern, schema, work) -> DataFrame:
    with open(rank_file) as f:
        ranks = spark.sparkContext.broadcast(f.read())
    fields = [part.split() for part in schema.split(", ")]
    types = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder.load(f"{rank_file} {pattern}", ranks.value.splitlines(), pattern)
        for batch in batches:
            for part in (batch.slice(i, 512) for i in range(0, batch.num_rows, 512)):
                rows = [work(encoder, text.as_py() or "") for text in part.column(1)]
                columns = [pa.array(c, types[kind]) for c, (_, kind) in zip(zip(*rows), fields[1:])]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], names=[name for name, _ in fields])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, schema)
