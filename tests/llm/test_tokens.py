import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from corpora import documents, odd_rows
from hypothesis import given, settings
from hypothesis import strategies as st

from scholarisk.llm.alignment import ALIGNED_BYTES, align_texts, align_tokenizers, byte_model_path, load_bytes, with_link_counts
from scholarisk.llm.pieces import decode_pieces, encode_pieces, load, model_path, read_model


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=model_path())


@settings(max_examples=400, deadline=None)
@given(st.text(st.one_of(st.characters(codec="utf-8"), st.sampled_from(" ▁\n\tabetrns.,0<>/s\x00")), max_size=60))
def test_ids_are_those_of_the_library(library, text):
    model, ids = load(read_model(model_path())), library.encode(text)
    assert np.frombuffer(model.encode(text), "<u4").tolist() == ids
    assert model.decode(pa.array([model.encode(text)])).to_pylist() == [library.decode(ids)]


def test_bytes_that_are_no_text_decode_like_the_library(library):
    model = load(read_model(model_path()))
    for ids in ([3 + 0xE2, 3 + 0x82], [3 + 0x41, 3 + 0xFF, 3 + 0xF0, 3 + 0x9F, 261], []):
        packed = np.array(ids, "<u4").tobytes()
        assert model.decode(pa.array([packed])).to_pylist() == [library.decode(ids)]


@pytest.mark.parametrize("text", ["x" * 200_000, "ab" * 100_000, " " * 200_000 + "x", "\n " * 100_000])
def test_very_long_runs(library, text):
    bytewise = load_bytes(read_model(byte_model_path()))
    model = load(read_model(model_path()))
    assert np.frombuffer(model.encode(text), "<u4").tolist() == library.encode(text)
    assert b"".join(bytewise.surfaces[int(i)].as_py() for i in bytewise.encode(text)) == text.encode()


def test_pieces_of_odd_rows(spark, library):
    rows = [*odd_rows(random.Random(5)), (None, "no id"), (7, "twice"), (7, "twice")]
    decoded = decode_pieces(encode_pieces(documents(spark, rows), model_path()), model_path()).collect()
    found = sorted((str(r["doc_id"]), np.frombuffer(r["tokens"], "<u4").tolist(), r["text"]) for r in decoded)
    assert found == sorted((str(i), library.encode(t or "", add_bos=True, add_eos=True), t or "") for i, t in rows)
    assert encode_pieces(documents(spark, rows).where("false"), model_path()).count() == 0


def _links(text, slow, library, surfaces):
    """Linked id pairs and groups of a text, by comparing the byte ranges of all tokens."""
    ids = (slow.encode(" " + text, add_special_tokens=False).ids, library.encode(text)) if text else ((), ())
    spans = []
    for each, of in zip(ids, surfaces):
        ends = np.cumsum([0, *[len(of[i].as_py()) for i in each]]).tolist()
        spans.append(list(zip(each, ends, ends[1:])))
        if text and b"".join(of[i].as_py() for i in each) != (" " + text).encode():
            return [], ""
    cuts = sorted({e for *_, e in spans[0]} & {e for *_, e in spans[1]})
    groups = ["|".join(",".join(str(i) for i, _, e in side if a < e <= b) for side in spans) for a, b in zip([0, *cuts], cuts)]
    return [(a, b) for a, s, e in spans[0] for b, u, v in spans[1] if s < v and u < e], ";".join(groups)


def test_alignment_against_byte_ranges(spark, library):
    slow = tokenizers.Tokenizer.from_file(byte_model_path())
    slow.encode_special_tokens = True
    surfaces = load_bytes(read_model(byte_model_path())).surfaces, load(read_model(model_path())).surfaces
    rng = random.Random(11)
    texts = ["".join(rng.choices(" \n\tabcdeinothsér.,0193ß😀한<>|/'", k=rng.randint(1, 700))) for _ in range(60)]
    rows = list(enumerate([None, "", " ", "a ▁ b", "<|endoftext|></s>", *texts, texts[0]]))
    aligned = align_tokenizers(documents(spark, rows), byte_model_path(), model_path())
    judged = {r["doc_id"]: r for r in with_link_counts(aligned).collect()}
    want = {i: _links(t, slow, library, surfaces) for i, t in rows}
    every = [pair for links, _ in want.values() for pair in links]
    counts = {pair: every.count(pair) for pair in set(every)}
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(best.get(b, 0), n)
    for i, (links, groups) in want.items():
        row = judged[i]
        assert row["groups"] == groups and row["n_links"] == len(links)
        assert row["n_best"] == sum(counts[p] == best[p[1]] for p in links) and row["count_sum"] == sum(counts[p] for p in links)
    assert with_link_counts(aligned.where("false")).count() == 0


def test_aligning_takes_little_memory_at_once():
    words = "the river ran past a quiet mill and on to the grey sea ".split(" ")
    text = " ".join(random.Random(1).choices(words, k=2_000))
    texts = [text] * (ALIGNED_BYTES // len(text))
    bytewise, pieces = load_bytes(read_model(byte_model_path())), load(read_model(model_path()))
    tracemalloc.start()
    align_texts(texts, bytewise, pieces)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 150 << 20
