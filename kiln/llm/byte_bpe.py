"""Byte-level BPE encoding and decoding by dynamic programming over prefixes.

Every prefix of a byte string has exactly one valid last token: the last token of that prefix's own BPE
encoding. The table of last tokens therefore encodes the string, and all its prefixes. Bytes can be
appended by extending the table, and after an edit only the entries around it are computed anew.

Two neighbouring tokens are valid if merging their joined bytes gives the same two tokens again. A whole
sequence is the BPE encoding exactly if all its neighbours are valid, so a table entry needs
only the entry before its token.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.sources.tables import read_table

# Splits a text into pieces that are encoded separately; public pattern of the rank files.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# Pieces and token pairs that a Python worker remembers before it starts over; some 100 MB.
REMEMBERED = 400_000
# Texts whose ids are handed on together.
ROWS_AT_ONCE = 500


def parse_ranks(lines: bytes) -> dict[bytes, int]:
    """Token bytes and ids of a rank file: base64 text and a number on each line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}


def merged(data: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """Plain BPE: join the neighbours with the lowest joined rank, leftmost first, while there are any."""
    parts = [data[i : i + 1] for i in range(len(data))]
    none = len(ranks)
    while len(parts) > 1:
        joined = [ranks.get(a + b, none) for a, b in zip(parts, parts[1:])]
        best = min(joined)
        if best == none:
            break
        at = joined.index(best)
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return parts


class PrefixEncoder:
    """Encodes byte strings with the ranks of one vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.by_id = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        self.valid: dict[tuple[bytes, bytes], bool] = {}
        self.pieces: dict[str, bytes] = {}

    def follows(self, before: bytes, token: bytes) -> bool:
        """Whether BPE keeps the two tokens as they are; an empty ``before`` asks for the token alone."""
        pair = (before, token)
        known = self.valid.get(pair)
        if known is None:
            if len(self.valid) >= REMEMBERED:
                self.valid.clear()
            known = merged(before + token, self.ranks) == ([before, token] if before else [token])
            self.valid[pair] = known
        return known

    def extend(self, data: bytes, last: list[bytes]) -> list[bytes]:
        """Complete the table ``last``, which holds the last token of each of the first prefixes of ``data``."""
        ranks, longest, valid = self.ranks, self.longest, self.valid
        for end in range(len(last) + 1, len(data) + 1):
            for start in range(end - 1, end - longest - 1 if end > longest else -1, -1):
                token = data[start:end]
                if token in ranks:
                    before = last[start - 1] if start else b""
                    fits = valid.get((before, token))
                    if self.follows(before, token) if fits is None else fits:
                        last.append(token)
                        break
            else:
                raise ValueError("the vocabulary lacks a single byte")
        return last

    def edit(self, data: bytes, last: list[bytes], start: int, end: int, new: bytes) -> tuple[bytes, list[bytes]]:
        """Replace ``data[start:end]`` by ``new`` and repair the table.

        Entries before the edit stay. Behind it the table is computed until as many entries in a row as the
        longest token has bytes are the old ones; from there on, all are.
        """
        changed = data[:start] + new + data[end:]
        shift = len(new) - (end - start)
        table, same = last[:start], 0
        for at in range(start, len(changed)):
            self.extend(changed[: at + 1], table)
            within = at < start + len(new)
            same = 0 if within or table[at] != last[at - shift] else same + 1
            if same == self.longest:
                return changed, table + last[at + 1 - shift :]
        return changed, table

    def tokens(self, last: list[bytes]) -> list[bytes]:
        """The encoding that a table stands for, read from its end."""
        found, at = [], len(last)
        while at:
            found.append(last[at - 1])
            at -= len(last[at - 1])
        return found[::-1]

    def encode_piece(self, piece: str) -> bytes:
        """Packed ids of one piece; a piece that is itself a token is that token."""
        data = piece.encode()
        tokens = [data] if data in self.ranks else self.tokens(self.extend(data, []))
        return np.array([self.ranks[t] for t in tokens], "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """Packed ids (little-endian, 4 bytes each) of a text."""
        known, found = self.pieces, regex.findall(PIECES, text)
        try:
            return b"".join([known[p] for p in found])
        except KeyError:
            if len(known) >= REMEMBERED:
                known.clear()
            for p in found:
                if p not in known:
                    known[p] = self.encode_piece(p)
            return b"".join([known[p] for p in found])

    def decode(self, ids: bytes) -> bytes:
        """The bytes that packed ids stand for."""
        return b"".join([self.by_id[i] for i in np.frombuffer(ids, "<u4").tolist()])


_ENCODERS: dict[int, PrefixEncoder] = {}


def _encoder(key: int, lines: bytes) -> PrefixEncoder:
    """One encoder for each vocabulary and Python worker, so that later tasks find its pieces again."""
    if key not in _ENCODERS:
        _ENCODERS[key] = PrefixEncoder(parse_ranks(lines))
    return _ENCODERS[key]


def rank_lines(path: str | None = None) -> bytes:
    """Content of a rank file; without a path, that of the default file in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as file:
        return file.read()


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("t"))


def encode_texts(
    docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text", decoded: bool = False
) -> DataFrame:
    """Encode every whole text; returns the id and ``ids``, the token ids packed as little-endian 32-bit numbers.

    With ``decoded``, the bytes that the ids stand for are added, to check the round trip. Null and empty texts
    give no ids. ``ranks`` is the content of a rank file.
    """
    held = docs.sparkSession.sparkContext.broadcast(ranks)  # under 1 MB

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(hash(held.value), held.value)
        for batch in batches:
            for at in range(0, len(batch), ROWS_AT_ONCE):
                part = batch.iloc[at : at + ROWS_AT_ONCE]
                found = pd.DataFrame({"id": part["id"], "ids": [encoder.encode(t) for t in part["t"]]})
                yield found.assign(decoded=found["ids"].map(encoder.decode)) if decoded else found

    rows = _texts(docs, id_col, text_col)
    schema = f"id {rows.schema['id'].dataType.simpleString()}, ids binary" + ", decoded binary" * decoded
    return rows.mapInPandas(encode, schema).withColumnRenamed("id", id_col)


def decode_ids(encoded: DataFrame, ranks: bytes, ids_col: str = "ids") -> DataFrame:
    """Add ``decoded``, the bytes that the packed ids in ``ids_col`` stand for."""
    held = encoded.sparkSession.sparkContext.broadcast(ranks)

    @F.pandas_udf("binary")
    def decode(column: pd.Series) -> pd.Series:
        return column.map(_encoder(hash(held.value), held.value).decode)

    return encoded.withColumn("decoded", decode(ids_col))


def token_digests(encoded: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes."""
    return encoded.select(id_col, F.floor(F.octet_length("ids") / 4).alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents, decode them again and return the digests of both."""
    ranks = rank_lines()
    return token_digests(encode_texts(read_table(spark, folder, "documents"), ranks, decoded=True))
