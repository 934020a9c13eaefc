"""Exact encoding with a SentencePiece merge-type (BPE) vocabulary by backtracking, and decoding.

Merging the best-scoring pair again and again gives one token sequence.  That
sequence is the only one in which every two neighbours, joined and merged again,
come out as the same two tokens.  So the encoder walks the text once: an
Aho-Corasick automaton lists the tokens that start at each position, the longest
is tried first, and a token that does not fit its left neighbour gives way to a
shorter one.  Positions from which no fitting continuation exists are marked in
a bit field and never tried again.

Spaces start words, and no token crosses from a word into the next one, so words
are encoded apart and each worker remembers those it has seen.  Where the vocabulary
has no token that joins letters to other characters, words also end there.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from tickwise.llm.batches import release_memory, sliced

SPACE = "▁"
WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
REMEMBERED_WORDS = 250_000
REMEMBERED_PAIRS = 300_000
REMEMBERED_CHARS = 64
NONE = float("-inf")


def word_pattern(pieces: Iterable[str]) -> re.Pattern[str]:
    """Splits a text into parts that no token crosses: runs of letters and runs of other characters where possible, or words.

    A few letter-like characters, such as raised digits, may occur in tokens of other characters and then count as such.
    """
    letter, other = r"[^\W\d_]", r"[\W\d_]"
    mixed = re.compile(f"{letter}(?={other})|(?<={other}){letter}")
    pieces = [piece.lstrip(SPACE) for piece in pieces]
    joined = re.escape("".join(sorted({char for piece in pieces for char in mixed.findall(piece)})))
    letter, other = rf"[^\W\d_{joined}]", rf"(?:[^\w{SPACE}]|[\d_{joined}])"
    crossing = re.compile(f"{letter}{other}|{other}{letter}")
    if any(map(crossing.search, pieces)):
        return WORDS
    return re.compile(f"{SPACE}*{letter}+|{SPACE}*{other}+|{SPACE}+")


class RememberedWords(dict[str, tuple[int, ...]]):
    """Token ids by word, worked out when a word is first looked up; long words are not kept."""

    def __init__(self, encode: Callable[[str], tuple[int, ...]]) -> None:
        self.encode = encode

    def __missing__(self, word: str) -> tuple[int, ...]:
        ids = self.encode(word)
        if len(word) <= REMEMBERED_CHARS:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = ids
        return ids


class PieceEncoder:
    """Encodes and decodes texts as the vocabulary's own library does, without sampling or control ids."""

    def __init__(self, model: bytes) -> None:
        table = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.pieces = [table.id_to_piece(i) for i in range(table.get_piece_size())]
        self.ids: dict[str, int] = {}
        self.scores: dict[str, float] = {}
        self.bytes: dict[int, int] = {}
        self.byte_ids = [0] * 256
        for i, piece in enumerate(self.pieces):
            if table.is_byte(i):
                value = int(piece[3:5], 16)
                self.bytes[i], self.byte_ids[value] = value, i
            elif not (table.is_control(i) or table.is_unknown(i) or table.is_unused(i)):
                self.ids[piece], self.scores[piece] = i, table.get_score(i)
        if any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self.ids):
            raise ValueError("the vocabulary has tokens that cross word boundaries")
        #: What a token adds to the text; a byte from 0x80 up depends on its neighbours and is not here.
        self.plain = [chr(self.bytes[i]) if i in self.bytes else piece for i, piece in enumerate(self.pieces)]
        self.high_bytes = {i for i, value in self.bytes.items() if value >= 0x80}
        self.sizes = [len(piece) for piece in self.pieces]
        self.automaton = ahocorasick.Automaton()
        reachable = {piece for piece in self.ids if self._merged(piece, 0)}
        for piece in reachable:
            if len(piece) > 1:  # single characters match wherever they are
                self.automaton.add_word(piece, self.ids[piece])
        self.automaton.make_automaton()
        #: For each token the next shorter one that starts it, or -1.
        self.shorter = [-1] * len(self.pieces)
        for piece in reachable:
            self.shorter[self.ids[piece]] = next((self.ids[piece[:n]] for n in range(len(piece) - 1, 0, -1) if piece[:n] in reachable), -1)
        self.fits: dict[int, int] = {}
        self.words = word_pattern(self.ids)
        self.known = RememberedWords(self._word)

    def _merged(self, text: str, border: int) -> bool:
        """Merge a text by score, best pair first, leftmost among equals.

        True when it ends as one token, or as two that meet at ``border``.
        """
        score = self.scores.get
        parts = list(text)
        scores = [score(a + b, NONE) for a, b in zip(parts, parts[1:], strict=False)]
        while scores:
            best = max(scores)
            if best == NONE:
                break
            at = scores.index(best)
            if at == border - 1:
                return False
            border -= at < border
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del scores[at]
            if at:
                scores[at - 1] = score(parts[at - 1] + parts[at], NONE)
            if at < len(scores):
                scores[at] = score(parts[at] + parts[at + 1], NONE)
        return len(parts) == 1 + (border > 0)

    def _fitting(self, last: int, token: int) -> int:
        """The longest token, from ``token`` down, that survives merging its text with the one before it again; or -1."""
        if len(self.fits) >= REMEMBERED_PAIRS:
            self.fits.clear()
        before = self.pieces[last]
        tried = []
        while token >= 0:
            pair = last * len(self.pieces) + token
            if pair in self.fits:
                token = self.fits[pair]
                break
            tried.append(pair)
            if self._merged(before + self.pieces[token], len(before)):
                break
            token = self.shorter[token]
        self.fits.update(dict.fromkeys(tried, token))
        return token

    def _known_run(self, run: str) -> list[int]:
        """Ids of a run whose characters are all in the vocabulary."""
        sizes, shorter, fits, n = self.sizes, self.shorter, self.fits, len(self.pieces)
        longest = list(map(self.ids.__getitem__, run))
        for end, token in self.automaton.iter(run):
            longest[end - sizes[token] + 1] = token
        failed = bytearray(len(run) // 8 + 1)
        tokens: list[int] = []
        at, token = 0, longest[0]
        while True:
            while token >= 0:
                if tokens:
                    pair = tokens[-1] * n + token
                    token = fits[pair] if pair in fits else self._fitting(tokens[-1], token)
                    if token < 0:
                        break
                end = at + sizes[token]
                if not failed[end >> 3] >> (end & 7) & 1:
                    break
                token = shorter[token]
            if token < 0:
                failed[at >> 3] |= 1 << (at & 7)
                last = tokens.pop()
                at -= sizes[last]
                token = shorter[last]
                continue
            tokens.append(token)
            if end == len(run):
                return tokens
            at, token = end, longest[end]

    def forget(self) -> None:
        """Drop the remembered words, so that an idle worker holds the vocabulary and the pairs of tokens only."""
        self.known = RememberedWords(self._word)

    def _word(self, word: str) -> tuple[int, ...]:
        if all(map(self.ids.__contains__, word)):
            return tuple(self._known_run(word))
        out: list[int] = []
        start = 0
        for i, char in enumerate(word):
            if char not in self.ids:
                if start < i:
                    out += self._known_run(word[start:i])
                out += [self.byte_ids[b] for b in char.encode("utf-8", "replace")]
                start = i + 1
        if start < len(word):
            out += self._known_run(word[start:])
        return tuple(out)

    def encode(self, text: str) -> list[int]:
        """Token ids of ``text``; an empty text has none."""
        if not text:
            return []
        words = self.words.findall(SPACE + text.replace(" ", SPACE))
        return list(chain.from_iterable(map(self.known.__getitem__, words)))

    def count(self, text: str) -> int:
        """Number of token ids of ``text``."""
        return len(self.encode(text))

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``: spaces restored, the one put before the text removed, bytes read as UTF-8."""
        if self.high_bytes.isdisjoint(ids):
            return "".join(map(self.plain.__getitem__, ids)).removeprefix(SPACE).replace(SPACE, " ")
        out: list[str] = []
        run = bytearray()
        for i in ids:
            value = self.bytes.get(i)
            if value is not None:
                run.append(value)
                continue
            if run:
                out.append(_characters(run))
                run = bytearray()
            out.append(self.pieces[i])
        if run:
            out.append(_characters(run))
        return "".join(out).removeprefix(SPACE).replace(SPACE, " ")


def _characters(run: bytearray) -> str:
    """UTF-8 characters of a run of byte tokens; each byte that belongs to none gives U+FFFD."""
    try:
        return run.decode()
    except UnicodeDecodeError:
        out, i = [], 0
        while i < len(run):
            for n in (1, 2, 3, 4):
                try:
                    out.append(run[i : i + n].decode())
                    i += n
                    break
                except UnicodeDecodeError:
                    continue
            else:
                out.append("�")
                i += 1
        return "".join(out)


@lru_cache(maxsize=2)
def encoder(model: bytes) -> PieceEncoder:
    """One encoder per worker process and vocabulary, with its remembered words."""
    return PieceEncoder(model)


def model_bytes(model_path: str) -> bytes:
    with open(model_path, "rb") as file:
        return file.read()


def encode_documents(docs: DataFrame, model_path: str, decoded: bool = False) -> DataFrame:
    """``doc_id`` and ``ids``, the token ids of the whole text; null and empty texts have none.

    With ``decoded`` also the ``text`` that the ids decode to, as :func:`decode_documents` gives it.  Each input row gives one output row.  The vocabulary file is read where this
    is called and travels with the tasks.
    """
    model = model_bytes(model_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = encoder(model)
        for batch in sliced(batches):
            flat: list[int] = []
            ends, texts = [0], []
            for text in batch.column("text").to_pylist():
                ids = pieces.encode(text or "")
                flat += ids
                ends.append(len(flat))
                if decoded:
                    texts.append(pieces.decode(ids))
            columns = {"doc_id": batch.column("doc_id")}
            columns["ids"] = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.array(flat, np.int32)))
            if decoded:
                columns["text"] = pa.array(texts, pa.string())
            yield pa.record_batch(list(columns.values()), names=list(columns))
        pieces.forget()
        release_memory()

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids array<int>" + ", text string" * decoded)


def decode_documents(encoded: DataFrame, model_path: str) -> DataFrame:
    """``doc_id``, ``ids`` and the decoded ``text`` of each row of ids; no ids give an empty text."""
    model = model_bytes(model_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = encoder(model).decode
        for batch in sliced(batches):
            texts = [decode(ids or []) for ids in batch.column("ids").to_pylist()]
            yield pa.record_batch(
                [batch.column("doc_id"), batch.column("ids"), pa.array(texts, pa.string())],
                names=["doc_id", "ids", "text"],
            )

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(run, f"doc_id {kind}, ids array<int>, text string")
