"""Encode texts as SentencePiece ids and decode them again, as Spark jobs.

The model merges neighbouring symbols, best piece first.  The same ids are found here
without replaying the merges of a whole text: an Aho-Corasick automaton gives the
longest piece that starts at each position, a piece may follow another only if merging
the characters of both again gives just these two, and where no piece fits, the search
steps back and marks the position as failed.  A list of pieces whose neighbours all fit
is the one that merging gives, and every prefix has only one such list, so a position
never has to be tried twice.
"""

from __future__ import annotations

import codecs
import functools
import os
import re
from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scholarisk.llm.words import slices

SPACE = "▁"  # stands for a space inside pieces
KEPT_WORDS = 400_000  # encoded words, and pairs of pieces, that a worker remembers
KEPT_LENGTH = 64  # longest word that it remembers


def model_path(folder: str | None = None) -> str:
    """The model file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class PieceModel(dict):
    """Merge-type SentencePiece model; as a dict, the packed ids of the words encoded so far."""

    def __init__(self, content: bytes):
        super().__init__()
        model = sentencepiece.SentencePieceProcessor(model_proto=content)
        size = model.get_piece_size()
        self.begin, self.end = model.bos_id(), model.eos_id()
        names = [model.id_to_piece(i) for i in range(size)]
        byte_ids = [i for i in range(size) if model.is_byte(i)]
        self.byte_ids = {int(names[i][1:-1], 16): i for i in byte_ids}
        silent = {i for i in range(size) if model.is_control(i) or model.is_unknown(i)}
        self.ids = {names[i]: i for i in range(size) if i not in silent and not model.is_byte(i)}
        self.scores = {name: model.get_score(i) for name, i in self.ids.items()}
        self.surfaces = pa.array([b"" if i in silent else bytes([int(names[i][1:-1], 16)]) if model.is_byte(i)
                                  else names[i].replace(SPACE, " ").encode() for i in range(size)], pa.large_binary())
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for name in self.ids:
            self.automaton.add_word(name)
        self.automaton.make_automaton()
        self.shorter = {name: next((n for n in range(len(name) - 1, 0, -1) if name[:n] in self.ids or n == 1), 0)
                        for name in self.ids}  # length of the next shorter piece that each begins with
        self.fitting: dict[tuple[str, str], bool] = {}
        # Characters that no longer piece holds stand alone, and if no piece runs on from a
        # word into the next space, every word is encoded on its own.
        apart = not any(SPACE in name.lstrip(SPACE) for name in self.ids)
        alone = {n for n in self.ids if len(n) == 1} - {c for n in self.ids if len(n) > 1 for c in n}
        alone = "".join(map(re.escape, sorted(c for c in alone if c.isascii())))
        self.words = re.compile(f"[{alone}]|{SPACE}*[^{SPACE}{alone}]+|{SPACE}+" if apart and alone else r"(?s:.+)")

    def merge(self, text: str) -> list[str]:
        """The pieces of a short text by the model's rule: the best neighbours merge first, then the leftmost."""
        parts = list(text)
        while len(parts) > 1:
            scores = [self.scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(scores)
            if best == -np.inf:
                break
            at = scores.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def fits(self, pair: tuple[str, str]) -> bool:
        """Whether merging the characters of two pieces gives these pieces; the first is empty at the start."""
        if len(self.fitting) > KEPT_WORDS:
            self.fitting.clear()
        fits = self.fitting[pair] = self.merge(pair[0] + pair[1]) == [p for p in pair if p]
        return fits

    def search(self, text: str) -> list[str]:
        """The pieces of ``text``, by longest matches and steps back."""
        size, shorter, known = len(text), self.shorter.get, self.fitting.get
        longest = [1] * size
        for last, length in self.automaton.iter(text):
            longest[last - length + 1] = length
        failed = bytearray(size // 8 + 1)  # one bit for each position
        pieces, before, at, length = [], "", 0, longest[0]
        while True:
            while length:
                to = at + length
                piece = text[at:to]
                fits = known((before, piece))
                if fits is None:
                    fits = self.fits((before, piece))
                if fits and not failed[to >> 3] >> (to & 7) & 1:
                    break
                length = shorter(piece, 0)
            if length:
                pieces.append(piece)
                if to == size:
                    return pieces
                before, at, length = piece, to, longest[to]
            else:
                failed[at >> 3] |= 1 << (at & 7)
                piece = pieces.pop()
                at -= len(piece)
                length = shorter(piece, 0)
                before = pieces[-1] if pieces else ""

    def __missing__(self, word: str) -> bytes:
        pieces = self.search(word)
        try:
            packed = array("I", map(self.ids.__getitem__, pieces)).tobytes()
        except KeyError:  # characters without a piece are written as bytes
            packed = np.array([i for p in pieces for i in ([self.ids[p]] if p in self.ids else map(self.byte_ids.get, p.encode()))], "<u4").tobytes()
        if len(word) <= KEPT_LENGTH:
            if len(self) > KEPT_WORDS:
                self.clear()
            self[word] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """The ids of a text, packed as little-endian 32-bit integers; an empty text has none."""
        return b"".join(map(self.__getitem__, self.words.findall(SPACE + text.replace(" ", SPACE)))) if text else b""

    def decode(self, tokens: pa.Array) -> pa.Array:
        """The text of each row of packed ids; bytes that are no UTF-8 become U+FFFD one by one."""
        rows = [np.frombuffer(t.as_buffer(), "<u4") if t.is_valid else np.zeros(0, "<u4") for t in tokens]
        firsts = np.concatenate(([0], np.cumsum([len(r) for r in rows]))).astype(np.int64)
        joined = self.surfaces.take(pa.array(np.concatenate([*rows, np.zeros(0, "<u4")])))
        _, offsets, data = joined.buffers()
        bounds = np.frombuffer(offsets, np.int64)[firsts] if len(joined) else firsts
        data = memoryview(data) if data else b""
        texts = [bytes(data[a:b]).removeprefix(b" ") for a, b in zip(bounds, bounds[1:])]
        return pa.array([t.decode(errors="bytewise") for t in texts], pa.string())


codecs.register_error("bytewise", lambda error: ("\ufffd", error.start + 1))


@functools.lru_cache(maxsize=2)
def load(content: bytes) -> PieceModel:
    """The model of a file's content, once in each process."""
    return PieceModel(content)


def read_model(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def encode_pieces(docs: DataFrame, path: str) -> DataFrame:
    """``doc_id, tokens`` for every row of ``docs(doc_id, text, ...)``: its ids with the begin and end ids.

    ``tokens`` packs the ids as little-endian unsigned 32-bit integers, the form in
    which training reads them.  Null and empty texts have the begin and end ids only.
    Repeated rows each get their row; other columns are ignored.  ``path`` is read on
    the driver.
    """
    content = read_model(path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load(content)
        begin, end = (np.array([i], "<u4").tobytes() for i in (model.begin, model.end))
        for batch in batches:
            for part in slices(batch):
                tokens = [begin + model.encode(t.as_py() or "") + end for t in part.column("text")]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(tokens, pa.binary())], ["doc_id", "tokens"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, tokens binary")


def decode_pieces(encoded: DataFrame, path: str) -> DataFrame:
    """``doc_id, tokens, text`` for every row of ``encoded(doc_id, tokens, ...)``; null tokens give an empty text."""
    content = read_model(path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load(content)
        for batch in batches:
            for part in slices(batch, "tokens"):
                yield pa.RecordBatch.from_arrays([*part.columns, model.decode(part.column("tokens"))], ["doc_id", "tokens", "text"])

    return encoded.select("doc_id", "tokens").mapInArrow(run, "doc_id long, tokens binary, text string")
