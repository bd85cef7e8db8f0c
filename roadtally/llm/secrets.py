"""Secrets in texts: known formats by pattern, unknown ones by character Markov models.

Three patterns find assignments to secret-sounding names, access keys and long
hexadecimal strings.  Other long unbroken strings are scored by two Markov
models over pairs of characters, one of random strings and one of ordinary
identifiers and words.  Where the log-likelihood ratio favours the random
model, the string is reported as kind ``random``.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from roadtally.llm.common import read_table

ASSIGN = re.compile(r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
SECRET_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
WORD = re.compile(r"[A-Za-z0-9+/_=-]{4,}")
# Least lengths of an assigned value and of the other kinds of string.
ASSIGNED, ACCESS_KEY, HEX_STRING, UNBROKEN = 6, 20, 24, 20
KINDS = ("assign", "access", "hex", "random")
# Characters of unbroken strings; the models number them in this order.
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
# Each byte as "a" if an unbroken string can hold it, else as a space.
UNBROKEN_BYTES = bytes(97 if chr(b) in ALPHABET else 32 for b in range(256))
NUMBERS = np.full(256, 0)
NUMBERS[list(ALPHABET.encode())] = np.arange(len(ALPHABET))
# Mean log-likelihood ratio of a pair of characters from which a string counts as random.
LEAST_RATIO = 1.5
# Documents whose strings train the models, about.
TRAINING_DOCUMENTS = 20_000


def unbroken_strings(text: str) -> Iterator[tuple[int, str]]:
    """Start and text of every string of at least ``UNBROKEN`` characters of the alphabet."""
    data = text.encode()
    mask = data.translate(UNBROKEN_BYTES) + b" "
    at = mask.find(b"a" * UNBROKEN)
    chars = before = 0
    while at >= 0:
        end = mask.find(b" ", at)
        chars, before = chars + len(data[before:at].decode()), at
        yield chars, data[at:end].decode()
        at = mask.find(b"a" * UNBROKEN, end)


def known_secrets(text: str, strings: list[tuple[int, str]]) -> list[tuple[int, int, int]]:
    """(start, kind, end) of pattern matches, leftmost and not overlapping within a kind."""
    found = []
    lower = text.lower()
    if any(name in lower for name in SECRET_NAMES):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= ASSIGNED]
    for kind, pattern, least in ((1, ACCESS, ACCESS_KEY), (2, HEX, HEX_STRING)):
        # Both are made of the alphabet of unbroken strings and are no shorter, so they lie within one.
        found += [(at + m.start(), kind, at + m.end()) for at, s in strings for m in pattern.finditer(s) if len(m[0]) >= least]
    return found


def pair_numbers(string: str) -> np.ndarray:
    """Each pair of neighbouring characters as one number."""
    codes = NUMBERS[np.frombuffer(string.encode(), np.uint8)]
    return codes[:-1] * len(ALPHABET) + codes[1:]


def log_ratios(random: np.ndarray, ordinary: np.ndarray) -> np.ndarray:
    """Log-likelihood ratio of the second character of each pair, given the first, from counts of pairs.

    Every pair counts once more than seen, so an unseen class is uniform.
    """
    logs = []
    for counts in (random, ordinary):
        counts = np.reshape(counts, (len(ALPHABET), -1)) + 1.0
        logs.append(np.log(counts / counts.sum(axis=1, keepdims=True)).ravel())
    return logs[0] - logs[1]


def train(documents: DataFrame) -> np.ndarray:
    """Log ratios from labelled strings of ``documents`` (doc_id, text).

    Labels come from the patterns: values of found secrets are random
    strings, words outside them are ordinary.  About ``TRAINING_DOCUMENTS``
    documents, chosen by a hash of doc_id, are enough for the few thousand
    pairs; each task returns counts.
    """
    share = min(1.0, TRAINING_DOCUMENTS / max(documents.count(), 1))
    chosen = documents.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros((2, len(ALPHABET) ** 2), np.int64)
        for batch in batches:
            for text in filter(None, batch.text):
                ordinary, last = [], 0
                for start, kind, end in sorted(known_secrets(text, list(unbroken_strings(text)))):
                    value = ASSIGN.match(text, start)[2] if kind == 0 else text[start:end]
                    np.add.at(counts[0], pair_numbers(value.replace(".", "")), 1)
                    ordinary.append(text[last:start])
                    last = max(last, end)
                words = Counter(w for part in [*ordinary, text[last:]] for w in WORD.findall(part))
                for word, n in words.items():
                    np.add.at(counts[1], pair_numbers(word), n)
        labels, pairs = np.nonzero(counts)
        yield pd.DataFrame({"label": labels, "pair": pairs, "n": counts[labels, pairs]})

    counts = np.zeros((2, len(ALPHABET) ** 2))
    rows = chosen.select("text").mapInPandas(count, "label long, pair long, n long").groupBy("label", "pair").agg(F.sum("n"))
    for label, pair, n in rows.collect():
        counts[label, pair] = n
    return log_ratios(*counts)


def uncovered(start: int, end: int, spans: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """Stretches of at least ``UNBROKEN`` characters from ``start`` to ``end`` outside the sorted ``spans``."""
    for a, b in [*spans, (end, end)]:
        if min(a, end) - start >= UNBROKEN:
            yield start, min(a, end)
        start = max(start, b)


def find_secrets(text: str | None, ratios: np.ndarray) -> list[str]:
    """``kind:start:end`` of every secret in a whole text, by start and kind; code points, end exclusive."""
    text = text or ""
    strings = list(unbroken_strings(text))
    found = known_secrets(text, strings)
    taken = sorted((start, end) for start, _, end in found)
    for at, string in strings:
        for start, end in uncovered(at, at + len(string), taken):
            if ratios[pair_numbers(string[start - at : end - at])].mean() >= LEAST_RATIO:
                found.append((start, 3, end))
    return [f"{KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(found)]


def secret_spans(documents: DataFrame, ratios: np.ndarray) -> DataFrame:
    """``doc_id`` and ``spans`` (array of ``kind:start:end``) of every row of ``documents``; a null text has none."""

    @F.pandas_udf(ArrayType(StringType()))
    def spans(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: find_secrets(text, ratios))

    return documents.select("doc_id", spans("text").alias("spans"))


def document_secrets(spark, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by known kind, a digest of their spans, and all spans."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = secret_spans(documents, train(documents))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s.startswith(f"{kind}:"))).cast("long")

    known = F.filter("spans", lambda s: ~s.startswith("random:"))
    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in KINDS[:3]],
        F.sha2(F.array_join(known, ","), 256).alias("base_sha256"), F.array_join("spans", ",").alias("spans"),
    )
