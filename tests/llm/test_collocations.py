"""All texts here are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from roadtally.llm.collocations import Numbering, QuotientFilter, phrase_collocations

SCHEMA = "doc_id long, text string, lang string, ids string, score string"


def direct(rows, least, listed):
    """The same phrases by counting all of them in one dictionary."""
    counts, sizes = Counter(), Counter()
    for _, text, lang, *_ in rows:
        lang = lang or "und"
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            sizes[lang] += len(words)
            for size in range(1, 5):
                counts.update((lang, *words[i : i + size]) for i in range(len(words) - size + 1))
    candidates = {k: a for k, a in counts.items() if len(k) > 2 and a >= least}
    found = []
    for (lang, *words), a in candidates.items():
        longer = [b for (other, *more), b in candidates.items() if other == lang and len(more) > len(words)
                  and any(more[i : i + len(words)] == words for i in range(len(more)))]
        if any(100 * b >= 80 * a for b in longer):
            continue
        cuts = [(counts[lang, *words[:k]], counts[lang, *words[k:]]) for k in range(1, len(words))]
        score, k = min((2_000_000 * a // (left + right), k) for k, (left, right) in enumerate(cuts))
        found.append((lang, -score, -a, " ".join(words).encode(), *cuts[k]))
    ranks, out = Counter(), []
    for lang, score, a, phrase, left, right in sorted(found):
        ranks[lang] += 1
        if ranks[lang] <= listed:
            out.append((lang, ranks[lang], phrase.decode(), -a, left, right, sizes[lang], -score))
    return out


@pytest.mark.parametrize("filter_phrases", [1 << 20, 3])
def test_phrases_match_direct_counts(spark, filter_phrases):
    draw = random.Random(3)
    vocabulary = ["New", "york", "city", "the", "ÉTÉ", "été", "a\xa0b", "\U0001f600", "x", "￮"]
    rows = [
        (i, "".join(draw.choice(vocabulary) + draw.choice([" ", " ", "\t ", "  ", ", ", ".", "\n"]) for _ in range(draw.randint(0, 60))), draw.choice(["en", "fr", None]), "x", None)
        for i in range(400)
    ]
    rows += [(500, None, "en", None, None), (501, "", None, None, None), (502, "new york city " * 2000, "en", None, None), (502, "one two", "de", None, None)]
    found = phrase_collocations(spark.createDataFrame(rows, SCHEMA).repartition(5), least=20, listed=60, filter_phrases=filter_phrases)
    assert sorted(map(tuple, found.collect())) == sorted(direct(rows, 20, 60))


@pytest.mark.parametrize(("size", "bits"), [(2, 14), (3, 14), (4, 14), (4, 30)])
def test_filters_are_lossless(size, bits):
    draw, numbering = np.random.default_rng(1), Numbering(size, bits)
    words = [draw.integers(0, 1 << bits, 5000, np.uint64) for _ in range(size)]
    halves = numbering.packed(words)
    mixed = numbering.permuted(*halves)
    assert all((a == b).all() for a, b in zip(numbering.words(*numbering.restored(*mixed)), words))
    whole = QuotientFilter.summed(*map(np.concatenate, zip((*mixed, np.ones(5000, np.uint64)), (*mixed, np.full(5000, 300, np.uint64)))))
    assert (whole.count == 301).all()
    for part, piece in whole.parts(5, numbering.half):
        again = QuotientFilter.unpacked(piece.packed(part, 5, numbering.half), part, 5, numbering.half)
        assert all((a == b).all() for a, b in zip(again, piece))


def test_empty_table(spark):
    assert phrase_collocations(spark.createDataFrame([], SCHEMA)).count() == 0
