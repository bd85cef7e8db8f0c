from __future__ import annotations

import random

from roadtally.llm import passages


def brute_force(texts):
    first, out = {}, []
    for doc, text in enumerate(texts):
        data, gone = (text or "").encode(), set()
        for i in range(len(data) - 49):
            if first.setdefault(data[i : i + 50], doc) < doc:
                gone.update(range(i, i + 50))
        spans = sum(i - 1 not in gone for i in gone)
        out.append((len(data), len(gone), spans, bytes(b for i, b in enumerate(data) if i not in gone)))
    return out


def test_equals_brute_force(documents, monkeypatch):
    monkeypatch.setattr(passages, "CHUNK_BYTES", 3000)
    monkeypatch.setattr(passages, "BUCKET_BYTES", 5000)
    rng = random.Random(3)
    words = ["to", "thé", "and", "of the", "re", "x" * 60, "\n"]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randint(0, 200))) for _ in range(40)]
    texts += [t[rng.randint(0, 50) :] + "!" + u[:150] for t, u in zip(texts, reversed(texts))]
    texts += [None, "", "a" * 5000, "a" * 49, "a" * 50, "ab" * 300, "ba" * 300, texts[0]]
    got = passages.drop_repeated_passages(documents(texts)).orderBy("doc_id").collect()
    assert [(r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got] == brute_force(texts)


def test_rows_of_equal_id_do_not_affect_each_other(documents):
    text = "some words that go on for more than fifty bytes, and then some"
    got = passages.drop_repeated_passages(documents([text, text, text], [1, 1, 2])).collect()
    assert sorted(r.n_removed for r in got) == [0, 0, len(text)]


def test_rows_without_an_id_come_last(documents):
    text = "some words that go on for more than fifty bytes, and then some"
    got = passages.drop_repeated_passages(documents([text, text + "!", text[1:]], [None, 7, None])).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in got) == [(0, len(text) - 1), (0, len(text)), (7, 0)]


def test_empty_table(documents):
    assert passages.drop_repeated_passages(documents([])).count() == 0


def test_common_words_alone_send_no_text(documents, monkeypatch):
    # Few words in any order, made up for the test: every 16 bytes recur, but hardly any 50.
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghij", k=7)) for _ in range(60)]
    texts = [" ".join(rng.choices(words, k=400)) for _ in range(60)]
    written = {}
    stored = passages.stored
    monkeypatch.setattr(passages, "stored", lambda df, name: written.setdefault(name, stored(df, name)))
    monkeypatch.setattr(passages, "CHUNK_BYTES", 20000)
    assert [r.n_removed for r in passages.drop_repeated_passages(documents(texts)).orderBy("doc_id").collect()] == [r[1] for r in brute_force(texts)]
    answered = sum(len(a.marks) for r in written["strings"].collect() for a in r.strings)
    assert answered < sum(map(len, texts)) / 100
