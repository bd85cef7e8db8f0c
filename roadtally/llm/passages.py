"""Removal of repeated byte passages by prefix-free parsing.

The texts are parsed into overlapping phrases.  The rolling hash of 24 bytes
that is least within a 50-byte string is the string's trigger, and a phrase
joins neighbouring strings of the same trigger.  Equal strings have equal
triggers, so a string can occur only in phrases of its own trigger, wherever
it stands in the corpus.  Phrases form the dictionary, and the sequence of
phrases of each document the parse.

First the dictionary is grouped by trigger and hash of the phrase, and each
phrase gets its first document in corpus order: in any later document the whole
phrase is repeated.  A phrase's first document can still repeat parts of it from
another phrase of the same trigger.  Only where such phrases differ, their text
is sent as well, and each of their 50-byte strings gets its first document.
That text takes less room than the hashes of its strings would.
Strings of equal 64-bit hash count as equal; their bytes are not compared.

Documents are packed into chunks.  Triggers are long enough to be rare outside
repeated text, so that few phrases differ, however large the corpus is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtally.llm.common import read_table, stored

# Length of the strings that count as repeated, and of those that trigger phrases.
PASSAGE, TRIGGER = 50, 24
# Strings in a phrase at most: its first and last then cover it, and a bit for each fits a number.
PHRASE = 48
# Bytes of text in a chunk, and for each bucket of hashes.
CHUNK_BYTES, BUCKET_BYTES = 1 << 21, 1 << 24
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
REPEATED, DISPUTED = 1, 2
# Marks all strings of a phrase as repeated.
ALL = np.uint64(2**64 - 1)
# Strings that are sorted at once, about.
STRINGS = 1 << 21
# Stands for a missing doc_id: greater than all others.
NO_ID = 2**63 - 1
ENTRIES = "chunk long, bucket long, numbers binary"
ANSWERS = "chunk long, bucket long, marks binary"


def _mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    x = (a ^ (a >> np.uint64(29))) * MULTIPLIER + b
    x = (x ^ (x >> np.uint64(32))) * MULTIPLIER
    return x ^ (x >> np.uint64(31))


def _rolling(data: np.ndarray) -> np.ndarray:
    """Hash of the 24 bytes from each place of ``data`` on, as far as they are there."""
    words = np.ndarray(max(0, len(data) - 7), "<u8", np.ascontiguousarray(data), strides=(1,)).copy()
    return _mixed(_mixed(words[:-16], words[8:-8]), words[16:])


def _strings(rolling: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Hashes of the 50-byte strings at ``places``."""
    return _mixed(_mixed(rolling[places], rolling[places + TRIGGER]), rolling[places + PASSAGE - TRIGGER])


def _planes(*columns: np.ndarray) -> bytes:
    """Columns of numbers byte by byte, all lowest bytes first, which compresses well."""
    return zstandard.compress(b"".join(c.view(np.uint8).reshape(-1, c.itemsize).T.tobytes() for c in columns))


def _from_planes(data: bytes, *kinds: type) -> list[np.ndarray]:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(sum(np.dtype(k).itemsize for k in kinds), -1)
    ends = np.cumsum([np.dtype(k).itemsize for k in kinds])
    return [np.ascontiguousarray(p.T).view(k).ravel() for p, k in zip(np.split(planes, ends[:-1]), kinds)]


def _ranges(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """All places of the stretches."""
    return np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())


def _groups(*keys: np.ndarray) -> np.ndarray:
    """Where sorted rows differ from the one before."""
    new = np.ones(len(keys[0]), bool)
    new[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    return new


def repeated_strings(data: np.ndarray, start: np.ndarray, count: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """For each phrase, a bit for each string that a phrase of a smaller doc_id has too."""
    sizes = count + PASSAGE - 1
    rolling = _rolling(data[_ranges(start, sizes)])
    values = _strings(rolling, _ranges(np.cumsum(sizes) - sizes, count))
    of = np.repeat(np.arange(len(count)), count)
    # Phrases in order of their documents, so that a stable sort puts the first document first.
    order = np.argsort(values, kind="stable")
    new = _groups(values[order])
    least = np.empty(len(order), np.int64)
    least[order] = owners[of[order[new]]][np.cumsum(new) - 1]
    bits = (least < owners[of]).astype(np.uint64) << _ranges(np.zeros_like(count), count).astype(np.uint64)
    return np.bitwise_or.reduceat(bits, np.cumsum(count) - count)


def settle_phrases(rows: pd.DataFrame) -> pd.DataFrame:
    """Marks each phrase of one bucket REPEATED if a smaller doc_id has it, else DISPUTED if its trigger has others too."""
    parts = [_from_planes(d, np.uint32, np.uint64, np.int64) for d in rows.numbers]
    triggers, values, owners = (np.concatenate(c) for c in zip(*parts))
    order = np.lexsort((owners, values, triggers))
    t, v, o = triggers[order], values[order], owners[order]
    new_t, new_v = _groups(t), _groups(t, v)
    least = o[new_v][np.cumsum(new_v) - 1]
    # Phrases of one trigger are disputed if their first documents differ.
    starts = np.flatnonzero(new_t)
    disputed = (np.minimum.reduceat(least, starts) != np.maximum.reduceat(least, starts))[np.cumsum(new_t) - 1]
    marks = np.empty(len(order), np.uint8)
    marks[order] = np.where(least < o, REPEATED, np.where(disputed, DISPUTED, 0))
    return _answers(rows, marks, parts)


def settle_strings(rows: pd.DataFrame) -> pd.DataFrame:
    """For each disputed phrase of one bucket, a bit for each string that a smaller doc_id has too."""
    parts = [_from_planes(d, np.uint32, np.uint8, np.int64) for d in rows.numbers]
    triggers, count, owners = (np.concatenate(c) for c in zip(*parts))
    count = count.astype(np.int64)
    data = np.frombuffer(b"".join(zstandard.decompress(t) for t in rows.texts), np.uint8)
    start = np.cumsum(count + PASSAGE - 1) - count - PASSAGE + 1
    order = np.lexsort((owners, triggers))
    # Whole triggers at a time.
    new = _groups(triggers[order])
    batch = (np.cumsum(count[order]) // STRINGS)[new][np.cumsum(new) - 1]
    marks = np.empty(len(order), np.uint64)
    for chosen in np.split(order, np.flatnonzero(np.diff(batch)) + 1):
        chosen = chosen[np.argsort(owners[chosen], kind="stable")]
        marks[chosen] = repeated_strings(data, start[chosen], count[chosen], owners[chosen])
    return _answers(rows, marks, parts)


def _answers(rows: pd.DataFrame, marks: np.ndarray, parts: list) -> pd.DataFrame:
    ends = np.cumsum([len(p[0]) for p in parts])
    return pd.DataFrame({"chunk": rows.chunk, "bucket": rows.bucket, "marks": [_planes(m) for m in np.split(marks, ends[:-1])]})


class Chunk:
    """The phrases of some documents."""

    def __init__(self, row, buckets: int):
        self.number = row.chunk
        self.ids, self.ends = np.frombuffer(row.ids, np.int64), np.frombuffer(row.ends, np.int64)
        self.text = zstandard.decompress(row.data) if self.ends[-1] else b""
        size = len(self.text)
        rolling = _rolling(np.frombuffer(self.text + bytes(PASSAGE + TRIGGER), np.uint8))
        least = rolling
        for step in (1, 2, 4, 8, PASSAGE - TRIGGER + 1 - 16):
            least = np.minimum(least[:-step], least[step:])
        # Strings that end within their document.
        sizes = np.diff(self.ends, prepend=0)
        doc = np.repeat(np.arange(len(sizes)), sizes)
        places = np.flatnonzero(np.arange(size) + PASSAGE <= self.ends[doc])
        trigger = least[places]
        cut = np.ones(len(places), bool)
        cut[1:] = (trigger[1:] != trigger[:-1]) | (np.diff(places) != 1)
        since = np.arange(len(places))
        since -= np.maximum.accumulate(np.where(cut, since, 0))
        starts = np.flatnonzero(since % PHRASE == 0)
        self.start, self.count = places[starts], np.diff(starts, append=len(places))
        self.owner = self.ids[doc[self.start]]
        whole = _mixed(_strings(rolling, self.start), _strings(rolling, self.start + self.count - 1) + self.count.astype(np.uint64))

        # Different phrases by bucket and trigger, each with the smallest doc_id that has it here.
        trigger = trigger[starts]
        key = (trigger >> np.uint64(32)) % np.uint64(buckets) << np.uint64(32) | trigger & np.uint64(2**32 - 1)
        order = np.lexsort((self.owner, whole, key))
        new = _groups(key[order], whole[order])
        self.first, self.key, self.values = order[new], key[order[new]], whole[order[new]]
        self.of = np.empty(len(order), np.int64)
        self.of[order] = np.cumsum(new) - 1

    def _messages(self, chosen: np.ndarray, columns: list[np.ndarray], texts: list[bytes] | None = None) -> pd.DataFrame:
        """The chosen phrases for each bucket."""
        bucket = (self.key[chosen] >> np.uint64(32)).astype(np.int64)
        begins = np.flatnonzero(_groups(bucket))
        parts = [slice(a, b) for a, b in zip(begins, [*begins[1:], len(bucket)])]
        columns = [self.key[chosen].astype(np.uint32), *columns, self.owner[self.first[chosen]]]
        out = pd.DataFrame({"chunk": self.number, "bucket": bucket[begins], "numbers": [_planes(*(c[p] for c in columns)) for p in parts]})
        return out if texts is None else out.assign(texts=[zstandard.compress(b"".join(texts[p])) for p in parts])

    def phrases(self) -> pd.DataFrame:
        """The hashes of all different phrases."""
        return self._messages(np.arange(len(self.first)), [self.values])

    def disputed(self, answers: list | None) -> pd.DataFrame:
        """The text of those that share their trigger with others."""
        chosen = np.flatnonzero(_joined(answers, np.uint8) == DISPUTED)
        start, count = self.start[self.first[chosen]], self.count[self.first[chosen]]
        texts = [self.text[a:b] for a, b in zip(start.tolist(), (start + count + PASSAGE - 1).tolist())]
        return self._messages(chosen, [count.astype(np.uint8)], texts)

    def kept(self, answers: list | None, about_strings: list | None) -> pd.DataFrame:
        """Each document without the strings that an earlier one has."""
        found = _joined(answers, np.uint8)
        marks = np.where(found == REPEATED, ALL, np.uint64(0))
        marks[found == DISPUTED] = _joined(about_strings, np.uint64)
        marks = np.where(self.owner[self.first][self.of] < self.owner, ALL, marks[self.of])
        some = np.flatnonzero(marks)
        start, count = self.start[some], self.count[some]
        places, within = _ranges(start, count), _ranges(np.zeros_like(count), count).astype(np.uint64)
        places = places[(np.repeat(marks[some], count) >> within & np.uint64(1)).astype(bool)]
        data = np.frombuffer(self.text, np.uint8)
        change = np.zeros(len(data) + PASSAGE + 1, np.int32)
        change[places] += 1
        change[places + PASSAGE] -= 1
        gone = np.cumsum(change)[: len(data)] > 0
        rows = []
        for doc_id, a, b in zip(self.ids, [0, *self.ends], self.ends):
            removed = gone[a:b]
            rows.append((doc_id, b - a, removed.sum(), (np.diff(removed, prepend=False) & removed).sum(), data[a:b][~removed].tobytes()))
        return pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def _joined(answers: list | None, kind: type) -> np.ndarray:
    """Marks of a chunk's phrases in the order in which they were sent, from (bucket, marks) answers."""
    marks = [_from_planes(a["marks"], kind)[0] for a in sorted([] if answers is None else answers, key=lambda a: a["bucket"])]
    return np.concatenate([np.empty(0, kind), *marks])


def _packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Documents in chunks of about ``CHUNK_BYTES`` bytes of text; a longer one has a chunk to itself."""

    def chunk(ids: list, texts: list) -> pd.DataFrame:
        ends = np.cumsum([len(t) for t in texts]).astype(np.int64)
        data = zstandard.compress(b"".join(texts))
        return pd.DataFrame({"ids": [np.array(ids, np.int64).tobytes()], "ends": [ends.tobytes()], "data": [data], "size": [ends[-1]]})

    ids, texts, size = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.doc_id, batch.text):
            data = (text or "").encode()
            if ids and size + len(data) > CHUNK_BYTES:
                yield chunk(ids, texts)
                ids, texts, size = [], [], 0
            ids.append(doc_id)
            texts.append(data)
            size += len(data)
    if ids:
        yield chunk(ids, texts)


def drop_repeated_passages(documents: DataFrame) -> DataFrame:
    """Each row of ``documents`` (doc_id long, text) without the bytes of 50-byte strings that begin in a smaller doc_id too.

    Returns doc_id, n_bytes, n_removed, n_spans (maximal removed stretches)
    and kept (binary; a cut can fall inside a character).  Strings are judged
    on the input.  A null text is empty.  Rows of equal doc_id do not affect
    each other.  Rows without one come after all others, and count as equal.
    """
    packed = documents.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), "text").mapInPandas(_packed, "ids binary, ends binary, data binary, size long")
    chunks = stored(packed.withColumn("chunk", F.monotonically_increasing_id()), "text-chunks")
    total = chunks.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    buckets = max(1, -(-total // BUCKET_BYTES))

    def phrases(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in (r for batch in batches for r in batch.itertuples()):
            yield Chunk(row, buckets).phrases()

    def disputed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in (r for batch in batches for r in batch.itertuples()):
            yield Chunk(row, buckets).disputed(row.phrases)

    def kept(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in (r for batch in batches for r in batch.itertuples()):
            yield Chunk(row, buckets).kept(row.phrases, row.strings)

    def answers(entries: DataFrame, settle: Callable[[pd.DataFrame], pd.DataFrame], name: str) -> DataFrame:
        settled = entries.groupBy("bucket").applyInPandas(settle, ANSWERS)
        return stored(settled.groupBy("chunk").agg(F.collect_list(F.struct("bucket", "marks")).alias(name)), name)

    first = chunks.join(answers(chunks.mapInPandas(phrases, ENTRIES), settle_phrases, "phrases"), "chunk", "left")
    both = first.join(answers(first.mapInPandas(disputed, f"{ENTRIES}, texts binary"), settle_strings, "strings"), "chunk", "left")
    cleaned = both.mapInPandas(kept, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return cleaned.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))


def deduplicated_passages(spark, data_dir: str) -> DataFrame:
    """Per document: its bytes, those removed as repeated passages, and a digest of the rest."""
    return drop_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
