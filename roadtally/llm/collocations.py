"""Phrases whose words occur together more often than apart, counted exactly.

Only frequent words can form a frequent phrase, so these get numbers first.
Each task then counts the phrases of its texts in counting quotient filters.
A phrase's packed word numbers are permuted invertibly.  The leading bits, the
quotient, say which slot the phrase has, and the filter keeps the other bits
whole, so two phrases never share a counter and each can be read back.  A filter
is sorted, and about as large as the remainders and counts alone.

Filters of different tasks are merged slot by slot.  In each round a group of
filters is cut up by further bits of the quotient, and parts of equal bits are
merged, so the number of messages grows with the texts and not with its square.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadtally.llm.common import read_table, stored, with_row_numbers

LONGEST = 4
LEAST_COUNT, LISTED = 30, 2000
# A phrase gives way to a longer one that has this share of its occurrences, in percent.
CONTAINED = 80
# Bytes of text that a task counts at once, phrases in a merged filter, and bits by which a round of merging cuts filters up.
CHUNK_BYTES, FILTER_PHRASES, ROUND_BITS = 16 << 20, 2 << 20, 8
# A word, or a character that ends a piece of text.
WORD = re.compile(rb"[.,;:!?\n-\r]|[^ \t.,;:!?\n-\r]+")
BREAKS = [bytes([b]) for b in b".,;:!?\n\x0b\x0c\r"]
END_OF_PIECE = re.compile(rb"[.,;:!?\n-\r]")
COLUMNS = ["size", "shard", "part", "filter"]
FILTER = "size int, shard long, part long, filter binary"


class Numbering(NamedTuple):
    """Phrases of ``size`` words, whose numbers have ``bits`` bits (even), as two halves that are permuted by a Feistel network."""

    size: int
    bits: int

    @property
    def half(self) -> int:
        """Bits in each half of a phrase."""
        return self.size * self.bits // 2

    def packed(self, words: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Both halves of phrases, from the numbers of their first words, second words and so on."""
        step = np.uint64(self.bits // 2)
        pieces = [piece for word in words for piece in (word >> step, word & np.uint64((1 << int(step)) - 1))]
        return tuple(reduce(lambda packed, piece: packed << step | piece, part) for part in (pieces[: self.size], pieces[self.size :]))

    def words(self, left: np.ndarray, right: np.ndarray) -> list[np.ndarray]:
        """The numbers that ``packed`` has put together."""
        step = self.bits // 2
        pieces = [part >> np.uint64(at * step) & np.uint64((1 << step) - 1) for part in (left, right) for at in reversed(range(self.size))]
        return [a << np.uint64(step) | b for a, b in zip(pieces[::2], pieces[1::2])]

    def _mixed(self, half: np.ndarray, turn: int) -> np.ndarray:
        x = (half + np.uint64(turn + 1)) * np.uint64(0x9E3779B97F4A7C15)
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return (x ^ (x >> np.uint64(32))) & np.uint64((1 << self.half) - 1)

    def permuted(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        for turn in range(4):
            left, right = right, left ^ self._mixed(right, turn)
        return left, right

    def restored(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        for turn in reversed(range(4)):
            left, right = right ^ self._mixed(left, turn), left
        return left, right


def _planes(values: np.ndarray, bits: int) -> bytes:
    """The ``bits`` low bits of numbers byte by byte, all lowest bytes first."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8).T[: -(-bits // 8)].tobytes()


def _from_planes(data: memoryview, n: int, bits: int) -> tuple[np.ndarray, memoryview]:
    size = -(-bits // 8)
    wide = np.zeros((n, 8), np.uint8)
    wide[:, :size] = np.frombuffer(data, np.uint8, n * size).reshape(size, n).T
    return wide.view("<u8").ravel(), data[n * size :]


class QuotientFilter(NamedTuple):
    """Sorted distinct phrases as permuted halves, with their counts."""

    left: np.ndarray
    right: np.ndarray
    count: np.ndarray

    @classmethod
    def summed(cls, left: np.ndarray, right: np.ndarray, count: np.ndarray) -> QuotientFilter:
        """A filter of phrases that may repeat."""
        order = np.lexsort((right, left))
        left, right = left[order], right[order]
        new = np.ones(len(order), bool)
        new[1:] = (left[1:] != left[:-1]) | (right[1:] != right[:-1])
        starts = np.flatnonzero(new)
        return cls(left[starts], right[starts], np.add.reduceat(count[order], starts) if len(starts) else count)

    def parts(self, part_bits: int, half_bits: int) -> Iterator[tuple[int, QuotientFilter]]:
        """The filter cut up by the first ``part_bits`` bits."""
        part = self.left >> np.uint64(half_bits - part_bits)
        starts = np.flatnonzero(np.diff(part, prepend=part[:1] + np.uint64(1)))
        for a, b in zip(starts, [*starts[1:], len(part)]):
            yield int(part[a]), QuotientFilter(*(column[a:b] for column in self))

    def packed(self, part: int, part_bits: int, half_bits: int) -> bytes:
        """How many phrases each slot holds, then all remainders and counts; ``part`` are bits that all share."""
        slot_bits = min(max(len(self.left).bit_length() - 3, 0), half_bits - part_bits)
        rest = half_bits - part_bits - slot_bits
        slots = (self.left >> np.uint64(rest)).astype(np.int64) - (part << slot_bits)
        held = np.bincount(slots, minlength=1 << slot_bits).astype(np.uint64)
        sizes = np.array([len(self.left), slot_bits, int(held.max()).bit_length(), int(self.count.max()).bit_length()], "<i8")
        remainders = [(self.left & np.uint64((1 << rest) - 1), rest), (self.right, half_bits)]
        if rest + half_bits <= 64:
            remainders = [(remainders[0][0] << np.uint64(half_bits) | self.right, rest + half_bits)]
        columns = (held, sizes[2]), *remainders, (self.count, sizes[3])
        return sizes.tobytes() + b"".join(_planes(values, int(bits)) for values, bits in columns)

    @classmethod
    def unpacked(cls, data: bytes, part: int, part_bits: int, half_bits: int) -> QuotientFilter:
        n, slot_bits, held_bits, count_bits = np.frombuffer(data, "<i8", 4).tolist()
        rest = half_bits - part_bits - slot_bits
        held, more = _from_planes(memoryview(data)[32:], 1 << slot_bits, held_bits)
        if rest + half_bits <= 64:
            both, more = _from_planes(more, n, rest + half_bits)
            remainder, right = both >> np.uint64(half_bits), both & np.uint64((1 << half_bits) - 1)
        else:
            remainder, more = _from_planes(more, n, rest)
            right, more = _from_planes(more, n, half_bits)
        slot = np.repeat(np.arange(1 << slot_bits, dtype=np.uint64), held.astype(np.int64)) + np.uint64(part << slot_bits)
        return cls(slot << np.uint64(rest) | remainder, right, _from_planes(more, n, count_bits)[0])


def _text_pieces(text: bytes) -> Iterator[bytes]:
    """A text whole, or cut at ends of pieces if it is longer than a chunk."""
    start = 0
    while len(text) - start > CHUNK_BYTES and (end := END_OF_PIECE.search(text, start + CHUNK_BYTES)):
        yield text[start : end.end()]
        start = end.end()
    yield text[start:]


def _chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Texts as numbers of the words of their chunk, from 1; 0 ends a piece."""

    def chunk(lang: str, texts: list[bytes]) -> dict:
        # Only ASCII letters have another form in bytes.lower.
        found = WORD.findall(b"\n".join(texts).lower())
        codes, words = pd.factorize(np.array([*BREAKS, *found], object))
        codes = np.maximum(codes[len(BREAKS) :] - len(BREAKS) + 1, 0).astype("<u4")
        counts = np.bincount(codes, minlength=len(words) - len(BREAKS) + 1)[1:]
        return {"lang": lang, "words": [w.decode() for w in words[len(BREAKS) :]], "counts": counts, "codes": zstandard.compress(codes.tobytes())}

    texts, size = {}, 0
    for batch in batches:
        for lang, text in zip(batch.lang, batch.text):
            for piece in _text_pieces(text.encode()):
                texts.setdefault(lang, []).append(piece)
                size += len(piece)
                if size >= CHUNK_BYTES:
                    yield pd.DataFrame([chunk(*item) for item in texts.items()])
                    texts, size = {}, 0
    if texts:
        yield pd.DataFrame([chunk(*item) for item in texts.items()])


def _counted(codes: np.ndarray, bits: int) -> Iterator[tuple[int, QuotientFilter]]:
    """The phrases of each size from two words in a sequence of word numbers, where 0 is no frequent word."""
    codes = np.concatenate([codes, np.zeros(LONGEST, codes.dtype)])
    places = np.flatnonzero(codes)
    for size in range(2, LONGEST + 1):
        places = places[codes[places + size - 1] > 0]
        numbering = Numbering(size, bits)
        halves = numbering.permuted(*numbering.packed([codes[places + i] for i in range(size)]))
        yield size, QuotientFilter.summed(*halves, np.ones(len(places), np.uint64))


def count_phrases(chunks: DataFrame, words: int, phrases: int, least: int, filter_phrases: int = FILTER_PHRASES) -> DataFrame:
    """``ids`` (array of word numbers) and ``a``, the count of each phrase that occurs ``least`` times or more.

    ``chunks`` have ``codes``, and ``numbers`` with the number of each frequent
    word (its place in the chunk in the upper half).  ``words`` is the greatest
    number, and ``phrases`` about how many phrases of each size there are to count.
    """
    total_bits = (phrases // filter_phrases).bit_length()
    bits = max(words.bit_length(), total_bits, 2)
    bits += bits % 2

    def rows(counted: QuotientFilter, size: int, shard: int, part_bits: int) -> list[tuple]:
        half = Numbering(size, bits).half
        return [(size, shard, part, piece.packed(part, part_bits, half)) for part, piece in counted.parts(part_bits, half)]

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in (r for batch in batches for r in batch.itertuples()):
            codes = np.frombuffer(zstandard.decompress(row.codes), "<u4")
            number = np.zeros(int(codes.max(initial=0)) + 1, np.uint64)
            if row.numbers is not None:
                number[row.numbers >> 32] = row.numbers & 0xFFFFFFFF
            for size, counted in _counted(number[codes], bits):
                yield pd.DataFrame(rows(counted, size, row.chunk, min(ROUND_BITS, total_bits)), columns=COLUMNS)

    def merged(group: pd.DataFrame, part_bits: int) -> QuotientFilter:
        half = Numbering(int(group["size"][0]), bits).half
        filters = [QuotientFilter.unpacked(f, part, part_bits, half) for part, f in zip(group.part, group["filter"])]
        return QuotientFilter.summed(*map(np.concatenate, zip(*filters)))

    def merge_round(filters: DataFrame, part_bits: int) -> DataFrame:
        """Merges parts of equal ``part_bits`` within groups of filters, and cuts them up for the next round."""

        def merge(group: pd.DataFrame) -> pd.DataFrame:
            cut = min(part_bits + ROUND_BITS, total_bits)
            return pd.DataFrame(rows(merged(group, part_bits), int(group["size"][0]), group.shard[0], cut), columns=COLUMNS)

        grouped = filters.withColumn("shard", F.pmod(F.xxhash64("shard"), F.lit(1 << total_bits - part_bits)))
        return grouped.groupBy("size", "shard", "part").applyInPandas(merge, FILTER)

    def frequent(group: pd.DataFrame) -> pd.DataFrame:
        numbering, sums = Numbering(int(group["size"][0]), bits), merged(group, total_bits)
        kept = sums.count >= least
        ids = np.stack(numbering.words(*numbering.restored(sums.left[kept], sums.right[kept])), axis=1).astype(np.int64)
        return pd.DataFrame({"ids": pd.Series(list(ids), dtype=object), "a": sums.count[kept].astype(np.int64)})

    filters = chunks.select("chunk", "codes", "numbers").mapInPandas(count, FILTER)
    for part_bits in range(ROUND_BITS, total_bits, ROUND_BITS):
        filters = merge_round(filters, part_bits)
    return filters.groupBy("size", "part").applyInPandas(frequent, "ids array<long>, a long")


def _score(a: str, left: Column, right: Column) -> Column:
    """``floor(2000000 * a / (left + right))``, exactly."""
    wide = "decimal(25,0)"
    return F.call_function("div", F.lit(2_000_000).cast("decimal(7,0)") * F.col(a).cast(wide), left.cast(wide) + right.cast(wide))


def _scored(counts: DataFrame) -> DataFrame:
    """Each phrase of ``counts`` (ids, a) that no longer one stands for, with its weakest cut: l, r and score."""
    phrases = counts.where(F.size("ids") > 1)
    # A longer phrase that holds this one holds one that is a word longer, no rarer itself.
    inner = F.explode(F.array(F.expr("slice(ids, 1, size(ids) - 1)"), F.expr("slice(ids, 2, size(ids) - 1)")))
    longer = phrases.where(F.size("ids") > 2).select(inner.alias("ids"), "a").groupBy("ids").agg(F.max("a").alias("longer"))
    kept = phrases.join(longer, "ids", "left").where(F.coalesce(F.col("longer") * 100 < F.col("a") * CONTAINED, F.lit(True)))
    cuts = kept.select("ids", "a", F.explode(F.sequence(F.lit(1), F.size("ids") - 1)).alias("k"))
    left = counts.select(F.col("ids").alias("first"), F.col("a").alias("l"))
    right = counts.select(F.col("ids").alias("rest"), F.col("a").alias("r"))
    both = cuts.withColumn("first", F.expr("slice(ids, 1, k)")).withColumn("rest", F.expr("slice(ids, k + 1, size(ids))"))
    weakest = F.min(F.struct(_score("a", F.col("l"), F.col("r")).alias("score"), "k", "l", "r"))
    return both.join(left, "first").join(right, "rest").groupBy("ids", "a").agg(weakest.alias("cut")).select("ids", "a", "cut.l", "cut.r", "cut.score")


def phrase_collocations(documents: DataFrame, least: int = LEAST_COUNT, listed: int = LISTED, filter_phrases: int = FILTER_PHRASES) -> DataFrame:
    """The ``listed`` most cohesive phrases of two to four words in each lang of ``documents`` (lang, text).

    Returns lang, rank, phrase, a (occurrences of the phrase), l and r (of its
    two parts at the weakest cut), n (words of the lang) and score, which is
    2,000,000 * a / (l + r) rounded down.  Phrases occur ``least`` times or
    more, and don't reach over punctuation or line ends.

    A null text has no words, and a null lang is ``und``.
    """
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    chunked = texts.mapInPandas(_chunks, "lang string, words array<string>, counts array<long>, codes binary")
    chunks = stored(chunked.withColumn("chunk", F.monotonically_increasing_id()), "phrase-chunks")

    used = chunks.select("chunk", "lang", F.posexplode(F.arrays_zip("words", "counts")).alias("place", "used"))
    used = used.select("chunk", "lang", F.col("used.words").alias("word"), (F.col("place") + 1).cast("long").alias("place"), F.col("used.counts").alias("count"))
    frequent = used.groupBy("lang", "word").agg(F.sum("count").alias("a")).where(F.col("a") >= least)
    words = stored(with_row_numbers(frequent, ["lang", "word"], "id").withColumn("id", F.col("id") + 1), "phrase-words")
    number = F.shiftleft("place", 32).bitwiseOR(F.col("id"))
    numbers = used.join(words, ["lang", "word"]).groupBy("chunk").agg(F.collect_list(number).alias("numbers"))
    totals = words.agg(F.count(F.lit(1)), F.coalesce(F.sum("a"), F.lit(0))).first()

    # Each place of a frequent word starts one phrase of each size at most.
    phrases = count_phrases(chunks.join(numbers, "chunk", "left"), totals[0], totals[1], least, filter_phrases)
    counts = stored(phrases.unionByName(words.select(F.array("id").alias("ids"), "a")), "phrase-counts")

    placed = _scored(counts).select("*", F.posexplode("ids").alias("place", "id")).join(words.select("id", "lang", "word"), "id")
    spelled = placed.groupBy("ids", "a", "l", "r", "score", "lang").agg(F.sort_array(F.collect_list(F.struct("place", "word"))).alias("words"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = spelled.withColumn("phrase", F.array_join("words.word", " ")).withColumn("rank", F.row_number().over(best).cast("long"))
    sizes = chunks.groupBy("lang").agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda total, c: total + c)).alias("n"))
    return ranked.where(F.col("rank") <= listed).join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark, data_dir: str) -> DataFrame:
    """The most cohesive phrases of each lang in all documents."""
    return phrase_collocations(read_table(spark, data_dir, "documents"))
