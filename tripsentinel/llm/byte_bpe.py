"""Byte-level BPE by prefix dynamic programming.

A BPE encoding has the property that the tokens of a byte prefix are those of
a shorter prefix plus one last token. So one number per prefix, its *last
token*, stores the encodings of all prefixes at once. The last token of a
prefix is the only vocabulary entry that ends it and stays unmerged beside
the last token of what comes before. Appending bytes only adds entries, and
after an edit the entries agree with the old ones again within a few bytes.

Rank files hold one base64 token and its rank per line. Python tasks receive
the vocabulary as a broadcast; its size is that of the rank file, not of the
data.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from array import array

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripsentinel.sources.tables import read_table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Most entries of each cache of a Python worker. Frequent words come early, so full caches keep what they have.
CACHE_SIZE = 200_000
LONG_PIECE = 200
NEVER = 1 << 60

_SPLIT = regex.compile(SPLIT_PATTERN)
_PUNCTUATION = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
_SPACE_BEFORE_SPACE = re.compile(r" (?:\s|\Z)")


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a rank file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}


class PrefixTable:
    """Last tokens of every prefix of one piece of bytes."""

    def __init__(self, encoder: ByteBpe, piece: bytes = b""):
        self._encoder = encoder
        self.piece = piece
        self.last = encoder.extend(piece, [-1])

    def append(self, more: bytes) -> None:
        """Extend the piece; entries of earlier prefixes stay as they are."""
        self.piece += more
        self._encoder.extend(self.piece, self.last)

    def replace(self, start: int, end: int, new: bytes) -> None:
        """Replace bytes ``start:end``. Entries before the edit are kept; after
        it they are computed until as many as the longest token agree with the
        old ones, from where on all others agree too."""
        old_last, shift, longest = self.last, len(new) - (end - start), self._encoder.longest
        self.piece = self.piece[:start] + new + self.piece[end:]
        self.last = old_last[: start + 1]
        at = start + len(new)
        while len(self.last) <= len(self.piece):
            at = min(at + longest, len(self.piece))
            self._encoder.extend(self.piece[:at], self.last)
            if at - shift >= end + longest and self.last[-longest:] == old_last[at - shift + 1 - longest : at - shift + 1]:
                self.last += old_last[at - shift + 1 :]

    def tokens(self) -> list[int]:
        """The encoding of the whole piece, read from its end."""
        found, end = [], len(self.piece)
        while end:
            token = self.last[end]
            found.append(token)
            end -= self._encoder.length[token]
        return found[::-1]


class ByteBpe:
    """Encoder and decoder for one vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.token_bytes = {rank: token for token, rank in ranks.items()}
        self.length = {rank: len(token) for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        self._reach: dict[bytes, int] = {}  # by last three bytes: the most bytes that an entry with them has
        for token in ranks:
            if len(token) > self._reach.get(token[-3:], 2):
                self._reach[token[-3:]] = len(token)
        self._ends = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self._ends.add_word(token.decode("latin-1"), (rank, len(token)))
        self._ends.make_automaton()
        self._grown: dict[int, tuple[list, list]] = {}
        self._unmerged: dict[tuple[int, int], bool] = {}
        self._last: dict[bytes, int] = {b"": -1}
        self._chunks: dict[str, bytes] = {}

    def _edges(self, token: int) -> tuple[list, list]:
        """How a token grows by BPE's definition, merging the adjacent pair of
        lowest rank: its leftmost and its rightmost parts, each as (bytes, rank
        of the merge that made it, rank of the merge that uses it up). Both are
        empty for an entry that its own bytes don't merge to."""
        known = self._grown.get(token)
        if known is None:
            own, find = self.token_bytes[token], self.ranks.get
            parts, left, right = [own[i : i + 1] for i in range(len(own))], [], []
            made_left = made_right = -1
            while len(parts) > 1:
                pairs = [find(a + b, NEVER) for a, b in zip(parts, parts[1:])]
                rank = min(pairs)
                if rank == NEVER:
                    break
                at = pairs.index(rank)
                if at == 0:
                    left.append((parts[0], made_left, rank))
                    made_left = rank
                if at == len(parts) - 2:
                    right.append((parts[-1], made_right, rank))
                    made_right = rank
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            whole = len(parts) == 1
            known = ([*left, (own, made_left, NEVER)], [*right, (own, made_right, NEVER)]) if whole else ([], [])
            self._grown[token] = known
        return known

    def _stays_beside(self, left: int, right: int) -> bool:
        """Whether ``right`` stays a token of its own after ``left`` (-1: at
        the start of a piece): no merge across the border comes before those
        that use up the parts beside it. Of equal merges the left one is first."""
        heads = self._edges(right)[0]
        stays = bool(heads)
        if left >= 0:
            find = self.ranks.get
            for tail, tail_made, tail_used in self._edges(left)[1]:
                for head, head_made, head_used in heads:
                    if tail_made < head_used and head_made < tail_used:
                        rank = find(tail + head)
                        if rank is not None and rank < tail_used and rank <= head_used:
                            stays = False
        if len(self._unmerged) < CACHE_SIZE:
            self._unmerged[left, right] = stays
        return stays

    def extend(self, piece: bytes, last: list[int]) -> list[int]:
        """Add the last tokens of those prefixes of ``piece`` that ``last`` lacks.

        The automaton names the vocabulary entries that end at each byte,
        longest first; the first that stays unmerged is the one.
        """
        done = len(last) - 1
        start = max(0, done + 1 - self.longest)
        known = self._unmerged
        for at, (token, length) in self._ends.iter(piece[start:].decode("latin-1")):
            end = start + at + 1
            if end == len(last) and end - length >= 0:
                left = last[end - length]
                stays = known.get((left, token))
                if self._stays_beside(left, token) if stays is None else stays:
                    last.append(token)
        if len(last) <= len(piece):
            raise ValueError(f"the vocabulary lacks byte {piece[len(last) - 1]}")
        return last

    def last_token(self, prefix: bytes) -> int:
        """The last token of one prefix. Words share their beginnings, so each
        prefix is worked out once for all pieces that start with it."""
        known = self._last.get(prefix)
        if known is None:
            find, end = self.ranks.get, len(prefix)
            for start in range(max(0, end - self._reach.get(prefix[-3:], 2)), end):
                known = find(prefix[start:])
                if known is not None:
                    left = self.last_token(prefix[:start])
                    stays = self._unmerged.get((left, known))
                    if self._stays_beside(left, known) if stays is None else stays:
                        break
            else:
                raise ValueError(f"the vocabulary lacks byte {prefix[-1]}")
            if len(self._last) < CACHE_SIZE:
                self._last[prefix] = known
        return known

    def encode_piece(self, piece: bytes) -> list[int]:
        """Tokens of one match of the split pattern. A piece that is itself in
        the vocabulary is one token. Long pieces, which hardly repeat, get a
        table of their own."""
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        if len(piece) > LONG_PIECE:
            return PrefixTable(self, piece).tokens()
        found = []
        while piece:
            found.append(self.last_token(piece))
            piece = piece[: -self.length[found[-1]]]
        return found[::-1]

    def _packed(self, text: str) -> bytes:
        """Ids of a text as 32-bit numbers, by the matches of the split pattern."""
        return array("i", [t for piece in _SPLIT.findall(text) for t in self.encode_piece(piece.encode())]).tobytes()

    def _chunk(self, chunk: str) -> bytes:
        """Ids of a space and the characters up to the next one. A word and the
        punctuation after it are separate matches of the split pattern."""
        ids = self._chunks.get(chunk)
        if ids is None:
            word = chunk.rstrip(_PUNCTUATION)
            if not word.isalpha():
                ids = self._packed(" " + chunk)
            elif word != chunk:
                ids = self._chunk(word) + self._packed(chunk[len(word) :])
            else:
                ids = array("i", self.encode_piece(b" " + chunk.encode())).tobytes()
            if len(self._chunks) < CACHE_SIZE:
                self._chunks[chunk] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text."""
        return np.frombuffer(self.pack(text), np.int32)

    def pack(self, text: str) -> bytes:
        """Token ids of a text as 32-bit numbers.

        A space before a character that is no space always starts a match of
        the split pattern, so the text is cut at its spaces and repeated
        chunks are looked up. Texts with other runs of white space take the
        pattern as a whole.
        """
        if _SPACE_BEFORE_SPACE.search(text):
            return self._packed(text)
        first, *chunks = text.split(" ")
        found = list(map(self._chunks.get, chunks))
        if None in found:
            for at, ids in enumerate(found):
                if ids is None:
                    found[at] = self._chunk(chunks[at])
        return self._packed(first) + b"".join(found)

    def decode(self, tokens: list[int]) -> bytes:
        """Bytes of a sequence of token ids."""
        return b"".join(map(self.token_bytes.__getitem__, tokens))


_ENCODERS: dict[str, ByteBpe] = {}


def _encoder(digest: str, shared) -> ByteBpe:
    """One encoder for each Python worker and vocabulary. Workers outlive a
    job, so the vocabulary's digest is the key, not the job's own broadcast."""
    if digest not in _ENCODERS:
        _ENCODERS[digest] = ByteBpe(shared.value)
    return _ENCODERS[digest]


class Tokenizer:
    """Column expressions that encode and decode with one rank file."""

    def __init__(self, spark: SparkSession, rank_file: str):
        shared = spark.sparkContext.broadcast(read_ranks(rank_file))
        with open(rank_file, "rb") as file:
            digest = hashlib.file_digest(file, "sha256").hexdigest()

        def lists(ids: bytearray, ends: list[int]) -> pa.Array:
            numbers = pa.Array.from_buffers(pa.int32(), len(ids) // 4, [None, pa.py_buffer(ids)])
            return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), numbers)

        @F.arrow_udf("array<int>")
        def encode(texts: pa.Array) -> pa.Array:
            encoder, ids, ends = _encoder(digest, shared), bytearray(), [0]
            for text in texts:
                ids += encoder.pack(text.as_py() or "")
                ends.append(len(ids) // 4)
            return lists(ids, ends)

        @F.arrow_udf("struct<tokens:array<int>,decoded_sha256:string>")
        def round_trip(texts: pa.Array) -> pa.Array:
            encoder, ids, ends, decoded = _encoder(digest, shared), bytearray(), [0], []
            for text in texts:
                packed = encoder.pack(text.as_py() or "")
                decoded.append(hashlib.sha256(encoder.decode(np.frombuffer(packed, np.int32).tolist())).hexdigest())
                ids += packed
                ends.append(len(ids) // 4)
            return pa.StructArray.from_arrays([lists(ids, ends), pa.array(decoded, pa.string())], names=["tokens", "decoded_sha256"])

        @F.arrow_udf("binary")
        def decode(tokens: pa.Array) -> pa.Array:
            encoder, ids = _encoder(digest, shared), np.asarray(tokens.values)
            bounds = zip(tokens.offsets.to_pylist(), tokens.value_lengths().fill_null(0).to_pylist())
            return pa.array([encoder.decode(ids[at : at + n].tolist()) for at, n in bounds], pa.binary())

        self._encode, self._decode, self._round_trip = encode, decode, round_trip

    def encode(self, text: Column) -> Column:
        """Token ids (array of int) of a text column; null and empty texts have none."""
        return self._encode(text)

    def decode(self, tokens: Column) -> Column:
        """Bytes of a column of token ids; null gives no bytes."""
        return self._decode(tokens)

    def round_trip(self, text: Column) -> Column:
        """Struct of a text's ``tokens`` and the SHA-256 of the bytes they decode
        to. Spark would encode twice if ``decode`` took the result of ``encode``."""
        return self._round_trip(text)


def rank_file(folder: str | None = None) -> str:
    """Path of the multilingual vocabulary in ``folder`` (default: the folder
    in the environment variable TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)


def token_digests(spark: SparkSession, docs: DataFrame, ranks: str | None = None) -> DataFrame:
    """Per document the number of its tokens, the SHA-256 of their decimal ids
    joined by commas, and the SHA-256 of the bytes they decode to. Null and
    empty texts have no tokens; other columns of ``docs`` aren't read."""
    tokenizer = Tokenizer(spark, ranks or rank_file())
    encoded = docs.select("doc_id", tokenizer.round_trip(F.col("text")).alias("found")).select("doc_id", "found.*")
    return encoded.select(
        "doc_id",
        F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), ","), 256).alias("ids_sha256"),
        "decoded_sha256",
    )


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document of the corpus; see ``token_digests``."""
    return token_digests(spark, read_table(spark, tables_dir, "documents"))
