"""Byte-level BPE: texts to token ids and back, by recursive SQL in each task.

A text is split into pieces (a word with the space before it, a number, signs,
blank space), and each piece is encoded by itself.  Every task keeps the merge
table in an in-process DuckDB.  A recursive query places the tokens of each
piece, joins neighbouring tokens to the merge table, and contracts the
leftmost pair of least rank, until no piece has a pair left.  Decoding joins
token positions to the vocabulary and aggregates the bytes in order.

Pieces repeat, so a task encodes each once and keeps the outcome while there is
room.  The recursion takes time by the square of a piece's length, so the rare
piece of over ``LONG_PIECE`` bytes is merged with a heap instead, and isn't kept.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtally.llm.common import read_table

# The split pattern that belongs to the vocabulary.
PIECE = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
RANKS_FILE = "byte_bpe_50k.tiktoken"
LONG_PIECE = 1000
# Pieces that one query encodes or decodes.
QUERY_PIECES = 50_000
# Memory, in bytes, for pieces that a task remembers before it starts anew, and what each takes besides its characters.
REMEMBERED_BYTES, ENTRY_BYTES = 128 << 20, 250
# Characters of text that are cut up at once; a longer text is cut up alone.
SLICE_CHARACTERS = 3_000_000

# The rank of a pair that never merges.
NO_PAIR = 2**31 - 1

# ranks[i] is the rank of the pair of tokens i and i + 1; a merge changes the pairs on its two sides only.
ENCODE = f"""
    WITH RECURSIVE step AS (
        SELECT piece, tokens, ranks, list_min(ranks) AS least FROM pieces
        UNION ALL (
            WITH found AS (
                SELECT piece, tokens, ranks, least, list_position(ranks, least) AS place FROM step WHERE least < {NO_PAIR}
            ), merged AS (
                SELECT piece, tokens[:place - 1] || [least] || tokens[place + 2:] AS tokens,
                       ranks[:greatest(place - 2, 0)]
                       || CASE WHEN place > 1 THEN [coalesce(l.rank, {NO_PAIR})] ELSE [] END
                       || CASE WHEN place < len(ranks) THEN [coalesce(r.rank, {NO_PAIR})] ELSE [] END
                       || ranks[place + 2:] AS ranks
                FROM found
                LEFT JOIN merges l ON l.pair = tokens[place - 1]::BIGINT << 20 | least
                LEFT JOIN merges r ON r.pair = least::BIGINT << 20 | tokens[place + 2]
            )
            SELECT piece, tokens, ranks, list_min(ranks) FROM merged
        )
    )
    SELECT tokens FROM step WHERE coalesce(least, {NO_PAIR}) = {NO_PAIR} ORDER BY piece
"""
# The bytes of all tokens in their order, which are then cut up at the ends of pieces.
DECODE = "SELECT string_agg(bytes, '' ORDER BY place) AS bytes FROM encoded JOIN vocabulary USING (id)"


def read_ranks(folder: str | None = None) -> dict[bytes, int]:
    """Tokens and their ranks, from the folder that TOKENIZER_DIR names unless another is given."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge_long(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The tokens of one long piece, by a heap of its pairs."""
    start, after, before = list(range(len(piece))), list(range(1, len(piece) + 1)), list(range(-1, len(piece) - 1))
    alive, heap = [True] * len(piece), []

    def offer(i: int) -> None:
        if i >= 0 and after[i] < len(piece):
            token = piece[start[i] : after[after[i]]]
            if token in ranks:
                heapq.heappush(heap, (ranks[token], i, after[after[i]]))

    for i in start:
        offer(i)
    while heap:
        _, i, end = heapq.heappop(heap)
        if not alive[i] or after[i] >= len(piece) or after[after[i]] != end:
            continue
        alive[after[i]], after[i] = False, end
        if end < len(piece):
            before[end] = i
        offer(i)
        offer(before[i])
    return [ranks[piece[i : after[i]]] for i in start if alive[i]]


class Codec:
    """Merge table and vocabulary in a DuckDB of its own, with the tokens of pieces seen before and the bytes that they decode to."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.known, self.known_bytes = ranks, {}, 0
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.db = duckdb.connect(config={"threads": 1})
        splits = ((t[:i], t[i:], rank) for t, rank in ranks.items() for i in range(1, len(t)))
        merges = np.array([(ranks[a] << 20 | ranks[b], rank) for a, b, rank in splits if a in ranks and b in ranks], np.int64)
        self._table("merges", pair=merges[:, 0], rank=merges[:, 1].astype(np.int32))
        self.first = np.full((256, 256), NO_PAIR, np.int32)
        for token, rank in ranks.items():
            if len(token) == 2:
                self.first[token[0], token[1]] = rank
        # Bytes as the characters of equal number, since only text can be aggregated.
        self._table("vocabulary", id=np.fromiter(ranks.values(), np.int32), bytes=[t.decode("latin-1") for t in ranks])
        self.lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        self.lengths[list(ranks.values())] = [len(t) for t in ranks]

    def _table(self, name: str, **columns) -> None:
        self.db.register("given", pa.table(columns))
        self.db.execute(f"CREATE TABLE {name} AS FROM given")
        self.db.unregister("given")

    def _query(self, sql: str, name: str, **columns) -> pa.Table:
        self.db.register(name, pa.table(columns))
        found = self.db.sql(sql).to_arrow_table()
        self.db.unregister(name)
        return found

    def _encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        """Token ids of each piece as little-endian 32-bit numbers."""
        data = np.frombuffer(b"".join(pieces), np.uint8)
        ends = np.cumsum([0, *map(len, pieces)]).astype(np.int32)
        pairs = np.delete(self.first[data[:-1], data[1:]], ends[1:-1] - 1)
        number = np.arange(len(pieces), dtype=np.int32)
        tokens = pa.ListArray.from_arrays(pa.array(ends), pa.array(self.bytes[data]))
        ranks = pa.ListArray.from_arrays(pa.array(ends - np.arange(len(ends), dtype=np.int32).clip(max=len(pieces))), pa.array(pairs))
        found = self._query(ENCODE, "pieces", piece=number, tokens=tokens, ranks=ranks)["tokens"].combine_chunks()
        data, offsets = found.values.to_numpy().astype("<u4").tobytes(), (found.offsets.to_numpy() * 4).tolist()
        return [data[a:b] for a, b in zip(offsets, offsets[1:])]

    def _outcomes(self, pieces: list[str]) -> dict[str, tuple[bytes, bytes]]:
        """Token ids of each piece, and the bytes that they decode to."""
        data = [p.encode() for p in pieces]
        ids = {p: np.array(merge_long(d, self.ranks), "<u4").tobytes() for p, d in zip(pieces, data) if len(d) > LONG_PIECE}
        if short := [(p, d) for p, d in zip(pieces, data) if len(d) <= LONG_PIECE]:
            ids.update(zip([p for p, _ in short], self._encode_pieces([d for _, d in short])))
        return dict(zip(ids, zip(ids.values(), self.decode(list(ids.values())))))

    def decode(self, encoded: list[bytes]) -> list[bytes]:
        """The bytes that each list of token ids (little-endian 32-bit numbers) stands for."""
        ids = np.frombuffer(b"".join(encoded), "<u4").astype(np.int32)
        if not len(ids):
            return [b""] * len(encoded)
        data = self._query(DECODE, "encoded", id=ids, place=np.arange(len(ids)))["bytes"][0].as_py().encode("latin-1")
        ends = np.concatenate([[0], np.cumsum(self.lengths[ids])])[np.cumsum([0, *(len(e) // 4 for e in encoded)])].tolist()
        return [data[a:b] for a, b in zip(ends, ends[1:])]

    def round_trip(self, texts: list[str]) -> list[tuple[bytes, bytes]]:
        """For each text its token ids (little-endian 32-bit numbers), and the bytes that these decode to."""
        split = [PIECE.findall(t) for t in texts]
        if self.known_bytes > REMEMBERED_BYTES:
            self.known, self.known_bytes = {}, 0
        new = list(set().union(*split) - self.known.keys())
        for at in range(0, len(new), QUERY_PIECES):
            self.known.update(self._outcomes(new[at : at + QUERY_PIECES]))
        found = []
        for pieces in split:
            outcomes = list(map(self.known.__getitem__, pieces))
            found.append((b"".join([ids for ids, _ in outcomes]), b"".join([data for _, data in outcomes])))
        for piece in new:
            if len(piece) > LONG_PIECE:
                del self.known[piece]
            else:
                self.known_bytes += ENTRY_BYTES + 6 * len(piece)
        return found


def text_slices(texts: list[str]) -> Iterator[slice]:
    """Consecutive stretches of ``texts`` with at most ``SLICE_CHARACTERS`` characters, or one longer text."""
    start = size = 0
    for i, text in enumerate(texts):
        if i > start and size + len(text) > SLICE_CHARACTERS:
            yield slice(start, i)
            start, size = i, 0
        size += len(text)
    yield slice(start, len(texts))


def encode_documents(documents: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Each row's ``doc_id``, its whole text's token ``ids`` (binary, little-endian 32-bit numbers), and ``decoded``, the bytes they stand for.

    A null text is an empty one.
    """

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = Codec(ranks)
        for batch in batches:
            texts = [t or "" for t in batch.text]
            for part in text_slices(texts):
                found = codec.round_trip(texts[part])
                yield pd.DataFrame({"doc_id": batch.doc_id.iloc[part].array, "ids": [f[0] for f in found], "decoded": [f[1] for f in found]})

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInPandas(encode, f"doc_id {kind}, ids binary, decoded binary")


def decode_documents(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``doc_id`` and ``decoded``, the bytes that the token ids of each row of ``encoded`` (doc_id, ids) stand for."""

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = Codec(ranks)
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch.doc_id, "decoded": codec.decode([i or b"" for i in batch.ids])})

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInPandas(decode, f"doc_id {kind}, decoded binary")


def encode_and_decode(documents: DataFrame, folder: str | None = None) -> DataFrame:
    """Per row of ``documents``: doc_id, number of tokens, and digests of its ids and of the text they decode to."""
    return encode_documents(documents, read_ranks(folder)).select(
        "doc_id", F.floor(F.octet_length("ids") / 4).alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_tokens(spark, data_dir: str) -> DataFrame:
    """Token counts and digests of every document."""
    return encode_and_decode(read_table(spark, data_dir, "documents"))
