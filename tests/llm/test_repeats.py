import random
import re

import numpy as np
import pytest
from corpora import documents, odd_rows, prose

from scholarisk.llm.byte_repeats import remove_repeated_bytes
from scholarisk.llm.exchange import pack
from scholarisk.llm.suffix_sort import deep_shallow_sort
from scholarisk.llm.word_repeats import remove_repeated_words, repeated_halves


def bytes_by_hand(rows, size=100):
    seen, out = set(), {}
    for doc, text in sorted(rows):
        data = (text or "").encode()
        gone = [False] * len(data)
        for at in range(len(data) - size + 1):
            window = data[at:at + size]
            if window in seen:
                gone[at:at + size] = [True] * size
            seen.add(window)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out[doc] = (len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g))
    return out


def words_by_hand(rows, size=13):
    seen, out = set(), {}
    for doc, text in sorted(rows):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[i:i + size]) for i in range(len(words) - size + 1)]
        gone = [False] * len(words)
        for at, window in enumerate(windows):
            if window in seen:
                gone[at:at + size] = [True] * size
        seen.update(windows)
        out[doc] = (len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g))
    return out


@pytest.mark.parametrize("most_kinds", [1 << 15, 2])
def test_bytes_match_brute_force(spark, most_kinds):
    rows = odd_rows(random.Random(1))
    found = remove_repeated_bytes(documents(spark, rows), most_kinds=most_kinds).collect()
    assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in found} == bytes_by_hand(rows)


def test_words_match_brute_force(spark):
    rows = odd_rows(random.Random(2))
    found = remove_repeated_words(documents(spark, rows)).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept"]) for r in found} == words_by_hand(rows)


def test_only_repeated_halves_are_doubled(spark):
    rng = random.Random(4)
    rows = [(i, prose(rng, 300)) for i in range(20)]
    answers = repeated_halves(pack(documents(spark, rows)), 13, 8).collect()
    assert answers and not any(any(r["answer"]) for r in answers)
    answers = repeated_halves(pack(documents(spark, [*rows, (99, rows[0][1][:200])])), 13, 8).collect()
    assert 0 < sum(sum(r["answer"]) for r in answers) < 60


def test_rows_without_id_come_last(spark):
    text = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen " * 2
    docs = documents(spark, [(None, text), (7, text)])
    assert {r["doc_id"]: r["n_removed"] for r in remove_repeated_words(docs).collect()} == {7: 0, None: 32}
    left = {r["doc_id"]: len(r["kept"]) for r in remove_repeated_bytes(docs).collect()}
    assert left[None] == 0 and left[7] > 0


def test_no_rows(spark):
    docs = documents(spark, [(1, "a")]).where("doc_id > 5")
    assert remove_repeated_bytes(docs).count() == 0
    assert remove_repeated_words(docs).count() == 0


@pytest.mark.parametrize("letters, shallow", [(2, 8), (2, 48), (200, 8)])
def test_deep_shallow_order_is_byte_order(letters, shallow):
    rng = np.random.default_rng(letters)
    rows = rng.integers(0, letters, (300, 70), dtype=np.uint8)
    rows[50:200, :60] = rows[50, :60]
    rows[250:] = rows[:50]
    order, shared = deep_shallow_sort(rows, shallow)
    texts = [rows[i].tobytes() for i in order]
    assert sorted(order) == list(range(300)) and texts == sorted(texts)
    for before, after, n in zip(texts, texts[1:], shared[1:]):
        assert before[:min(n, 70)] == after[:min(n, 70)] and (n >= 70 or before[n] != after[n])
