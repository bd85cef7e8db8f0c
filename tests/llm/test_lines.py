from __future__ import annotations

import random

import pytest

from roadtally.llm.lines import drop_repeated_runs


def brute_force(texts, min_lines, run_words):
    seen, out = {}, []
    for doc, text in enumerate(texts):
        lines = text.split("\n") if text is not None else []
        copies = set()
        for size in (1, min_lines):
            for i in range(len(lines) - size + 1):
                run = tuple(lines[i : i + size])
                if seen.setdefault((size, run), (doc, i)) != (doc, i) and (size == min_lines or len(run[0].split()) >= run_words):
                    copies.update(range(i, i + size))
        gone, run = set(), []
        for i in range(len(lines) + 1):
            if i in copies:
                run.append(i)
            else:
                gone.update(run if sum(len(lines[j].split()) for j in run) >= run_words else [])
                run = []
        out.append((None if text is None else "\n".join(s for i, s in enumerate(lines) if i not in gone), len(gone)))
    return out


@pytest.mark.parametrize(("min_lines", "run_words"), [(1, 1), (2, 4), (2, 9), (3, 5), (6, 0)])
def test_equals_brute_force(documents, min_lines, run_words):
    rng = random.Random(min_lines)
    texts = ["\n".join(rng.choice(["a", "b b", "c", "d e f g h", "é"]) for _ in range(rng.randint(1, 30))) for _ in range(60)]
    texts += [None, "", "", "x\nx\nx\nx\nx\nx\nx\nx", texts[0], "\n\n", "only"]
    got = drop_repeated_runs(documents(texts), min_lines, run_words).orderBy("doc_id").collect()
    assert [(r.text, r.removed_lines) for r in got] == brute_force(texts, min_lines, run_words)
    assert got[0].shard == "src"


NOTICES = ["This work is licensed under the GNU General Public License, version 3.", "本作品采用知识共享署名相同方式共享许可协议进行许可，转载时请注明作者与出处并保留本声明全文"]


@pytest.mark.parametrize("notice", NOTICES)
def test_a_notice_between_differing_lines_goes(documents, notice):
    texts = [f"first {i}\n{notice}\nlast {i}" for i in range(4)]
    got = drop_repeated_runs(documents(texts)).orderBy("doc_id").collect()
    assert [r.text for r in got] == [texts[0], *[f"first {i}\nlast {i}" for i in range(1, 4)]]


def test_ordinary_lines_stay(documents):
    texts = [f"import numpy as np\n\ndef f{i}(x):\n    if x > {i}:\n        return x\n    }} else {{\n\n    }}\n}}\n# {i}\nAll rights reserved.\n{i}" for i in range(1, 4)]
    assert [r.text for r in drop_repeated_runs(documents(texts)).orderBy("doc_id").collect()] == texts


def test_columns_may_have_any_names(spark):
    names = ["gone", "lines", "edges", "version", "own", "row", "_lines"]
    rows = [(i, f"{i}\n{NOTICES[0]}", *names) for i in range(2)]
    got = drop_repeated_runs(spark.createDataFrame(rows, ["doc_id", "text", *names])).orderBy("doc_id").collect()
    assert [tuple(r) for r in got] == [(*rows[0], 0), (1, "1", *names, 1)]


def test_rows_of_equal_id_and_text_fare_alike(documents):
    got = drop_repeated_runs(documents(["a\nb", "a\nb", "a\nb\nc"], [1, 1, 2]), 2, 2).orderBy("doc_id").collect()
    assert [r.text for r in got] == ["a\nb", "a\nb", "c"]


def test_empty_table(documents):
    assert drop_repeated_runs(documents([])).count() == 0
