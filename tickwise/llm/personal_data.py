"""Personal data in texts: fixed patterns, and a character network that finds what they miss.

The network is a bidirectional LSTM over characters with a linear-chain CRF on
top, trained here in numpy on spans that the patterns have labelled.  Texts are
read in overlapping windows, thousands at a time.  Each window is decoded as a
whole; of two windows that overlap, each decides on its half of the overlap, and
the labels of the whole text are then joined into spans.  Every kind of personal
data sought has a digit or an @, so a window goes through the network when it or
a neighbour has one.

The fit uses about ``FIT_DOCS`` documents, of which only the training windows reach
the driver; every text is scanned in full.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.batches import sliced
from tickwise.llm.samples import hashed_part

KINDS = ("email", "ip", "card", "phone")
#: What may stand before the @ of an email address.
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
PATTERNS = {
    # A match that starts inside a run of digits would also start with the run.
    "ip": re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
FIT_DOCS = 1500
#: Spans of each document that the network is trained on.
SPANS_USED = 20
#: What documents to train on have: the beginnings of an address or number that the patterns look for.
TELLING = r"@[A-Za-z0-9-]+\.|\+[0-9]|(?<![0-9.])[0-9]{1,3}(\.[0-9]{1,3}){3}|[0-9]([\x20-]?[0-9]){15}"
HIDDEN = 12
WINDOW = 128
OVERLAP = 32
BATCH = 2048
STEPS = 160
N_TAGS = len(KINDS) + 1
_TELLING = np.isin(np.arange(256), [ord(c) for c in "0123456789@"])
FLOOR = np.float32(-1e4)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost non-overlapping addresses: each @ with a domain takes all that may stand before it."""
    free = 0
    for domain in DOMAIN.finditer(text):
        before = text[free : domain.start()]
        start = free + len(before.rstrip(LOCAL))
        if start < domain.start():
            yield start, domain.end()
            free = domain.end()
        else:
            free = domain.start() + 1


def _valid(kind: str, found: str) -> bool:
    if kind == "ip":
        return all(len(p := part.lstrip("0")) <= 3 and int(p or 0) <= 255 for part in found.split("."))
    digits = re.sub("[^0-9]", "", found)
    if kind == "phone":
        return 8 <= len(digits) <= 15
    if not 16 <= len(digits) <= 19:
        return False
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of the valid matches of each pattern, in order of kind and start."""
    out = [(0, *span) for span in _emails(text)]
    for kind, pattern in PATTERNS.items():
        if kind == "phone" and "+" not in text:
            continue
        k = KINDS.index(kind)
        out += [(k, m.start(), m.end()) for m in pattern.finditer(text) if _valid(kind, m[0])]
    return out


def character_classes(text: str) -> np.ndarray:
    """ASCII characters as they are, letters beyond as one class, all else as another; 0 pads."""
    points = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    return np.where(points < 127, np.maximum(points, 1), np.where(points < 0x2000, 127, 1)).astype(np.uint8)


class Tagger:
    """Character LSTM in both directions with a CRF over ``O`` and the kinds."""

    def __init__(self, seed: int = 3) -> None:
        rng = np.random.default_rng(seed)
        h = HIDDEN
        self.weights: dict[str, np.ndarray] = {"link": np.zeros((N_TAGS, N_TAGS)), "bias": np.zeros((N_TAGS, 1))}
        for side in "fb":
            read = rng.normal(0, 0.2, (4 * h, 128))
            read[h : 2 * h] += 1
            self.weights |= {
                f"read_{side}": read,
                f"back_{side}": rng.normal(0, 0.3, (4 * h, h)),
                f"tags_{side}": rng.normal(0, 0.3, (N_TAGS, h)),
            }
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}
        #: Kinds are entered from and left to O only.
        self.allowed = np.eye(N_TAGS, dtype=bool)
        self.allowed[0] = self.allowed[:, 0] = True

    def _run(self, x: np.ndarray, side: str, keep: bool) -> tuple[np.ndarray, list]:
        """Hidden states [time, hidden, window] of one direction, and what its gradient needs."""
        h = HIDDEN
        read, back = self.weights[f"read_{side}"], self.weights[f"back_{side}"]
        length, n = x.shape
        states = np.empty((length, h, n), np.float32)
        state, cell = np.zeros((h, n), np.float32), np.zeros((h, n), np.float32)
        tape = []
        for t in range(length) if side == "f" else range(length - 1, -1, -1):
            z = read.take(x[t], axis=1)
            z += back @ state
            z[: 3 * h] *= 0.5
            np.tanh(z, out=z)
            gates = 0.5 * z[: 3 * h] + 0.5
            new = z[3 * h :]
            before = cell
            cell = gates[h : 2 * h] * cell
            cell += gates[:h] * new
            squashed = np.tanh(cell)
            if keep:
                tape.append((t, gates, new, before, squashed, state))
            state = np.multiply(gates[2 * h :], squashed, out=states[t])
        return states, tape

    def emissions(self, x: np.ndarray, keep: bool = False) -> tuple[np.ndarray, dict]:
        """Tag scores [time, tag, window] of windows [time, window]."""
        held = {side: self._run(x, side, keep) for side in "fb"}
        w = self.weights
        return w["tags_f"] @ held["f"][0] + w["tags_b"] @ held["b"][0] + w["bias"], held

    def decode(self, x: np.ndarray) -> np.ndarray:
        """Best tag path of each window, [time, window]."""
        scores, _ = self.emissions(x)
        link = self.weights["link"]
        best = scores[0]
        came = np.zeros(scores.shape, np.uint8)
        for t in range(1, len(x)):
            step = scores[t]
            top, who = best[0] + link[0, 0], came[t, 0]
            for k in range(1, N_TAGS):
                stay, enter = best[k] + link[k, k], best[0] + link[0, k]
                came[t, k] = np.where(stay >= enter, k, 0)
                step[k] += np.maximum(stay, enter)
                leave = best[k] + link[k, 0]
                who[leave > top] = k
                np.maximum(top, leave, out=top)
            step[0] += top
            best = step
        path = np.empty(x.shape, np.uint8)
        path[-1] = best.argmax(0)
        every = np.arange(x.shape[1])
        for t in range(len(x) - 1, 0, -1):
            path[t - 1] = came[t, path[t], every]
        return path

    def _gradient(self, x: np.ndarray, y: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log-likelihood of the tag paths ``y`` and its gradient."""
        scores, held = self.emissions(x, keep=True)
        link = np.where(self.allowed, self.weights["link"], FLOOR)
        length, n = x.shape
        total = lambda a, axis: (m := a.max(axis)) + np.log(np.exp(a - np.expand_dims(m, axis)).sum(axis))
        ahead = np.empty_like(scores)
        behind = np.zeros_like(scores)
        ahead[0] = scores[0]
        for t in range(1, length):
            ahead[t] = scores[t] + total(ahead[t - 1][:, None] + link[:, :, None], 0)
        for t in range(length - 2, -1, -1):
            behind[t] = total(link[:, :, None] + (scores[t + 1] + behind[t + 1])[None], 1)
        norm = total(ahead[-1], 0)
        slope = np.exp(ahead + behind - norm)
        moves = np.exp(ahead[:-1, :, None] + link[None, :, :, None] + (scores[1:] + behind[1:])[:, None] - norm).sum((0, 3))
        at, every = np.arange(length)[:, None], np.arange(n)
        loss = float((norm - scores[at, y, every].sum(0) - link[y[:-1], y[1:]].sum(0)).mean())
        slope[at, y, every] -= 1
        np.subtract.at(moves, (y[:-1], y[1:]), 1)
        slope /= n
        out = {"link": np.where(self.allowed, moves / n, 0), "bias": slope.sum((0, 2))[:, None]}
        for side in "fb":
            out |= self._back(x, side, held[side], slope)
        return loss, out

    def _back(self, x: np.ndarray, side: str, held: tuple[np.ndarray, list], slope: np.ndarray) -> dict[str, np.ndarray]:
        h = HIDDEN
        states, tape = held
        back, tags = self.weights[f"back_{side}"], self.weights[f"tags_{side}"]
        read_slope, back_slope = np.zeros((128, 4 * h), np.float32), np.zeros_like(back)
        to_states = np.einsum("kh,tkn->thn", tags, slope)
        d_state, d_cell = np.zeros_like(states[0]), np.zeros_like(states[0])
        for t, gates, new, before, squashed, state in reversed(tape):
            d_state = d_state + to_states[t]
            d_cell = d_cell + d_state * gates[2 * h :] * (1 - squashed**2)
            dz = np.concatenate([d_cell * new, d_cell * before, d_state * squashed, d_cell * gates[:h]])
            dz[: 3 * h] *= gates * (1 - gates)
            dz[3 * h :] *= 1 - new**2
            np.add.at(read_slope, x[t], dz.T)
            back_slope += dz @ state.T
            d_state = back.T @ dz
            d_cell = d_cell * gates[h : 2 * h]
        return {f"read_{side}": read_slope.T, f"back_{side}": back_slope, f"tags_{side}": np.einsum("tkn,thn->kh", slope, states)}

    def fit(self, x: np.ndarray, y: np.ndarray, steps: int = STEPS, size: int = 192, rate: float = 0.02) -> list[float]:
        """Train on windows [window, time] by Adam; returns the loss of each step."""
        rng = np.random.default_rng(5)
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        losses = []
        for step in range(1, steps + 1):
            pick = rng.integers(0, len(x), min(size, len(x)))
            loss, slopes = self._gradient(x[pick].T, y[pick].T)
            losses.append(loss)
            norm = np.sqrt(sum(float((g**2).sum()) for g in slopes.values()))
            pace = rate * min(1.0, 2 * (1 - step / (steps + 1)))
            for k, g in slopes.items():
                g = g * min(1.0, 5 / (norm + 1e-9))
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.01 * (g**2 - second[k])
                change = pace * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
                self.weights[k] = (self.weights[k] - change).astype(np.float32)
        return losses


def _windows(length: int) -> np.ndarray:
    """Starts of the windows over ``length`` characters."""
    step = WINDOW - OVERLAP
    return np.arange(0, max(1, length - OVERLAP), step)


def tag_texts(model: Tagger, texts: list[str]) -> list[np.ndarray]:
    """The tag of every character of each text."""
    classes = [character_classes(text) for text in texts]
    flat = np.concatenate([*classes, np.zeros(WINDOW, np.uint8)])
    ends = np.cumsum([len(c) for c in classes])
    begin = ends - [len(c) for c in classes]
    starts = [_windows(len(c)) for c in classes]
    owner = np.repeat(np.arange(len(texts)), [len(s) for s in starts])
    at = begin[owner] + np.concatenate(starts)
    tags = np.zeros(len(flat), np.uint8)
    span = np.arange(WINDOW)
    half = OVERLAP // 2
    telling = np.cumsum(np.concatenate([[0], _TELLING[flat]]))
    busy = telling[np.minimum(at + WINDOW, ends[owner])] > telling[at]
    near = busy.copy()
    near[1:] |= busy[:-1] & (owner[1:] == owner[:-1])
    near[:-1] |= busy[1:] & (owner[1:] == owner[:-1])
    at, owner = at[near], owner[near]
    for i in range(0, len(at), BATCH):
        where, of = at[i : i + BATCH], owner[i : i + BATCH]
        inside = where + span[:, None]
        real = inside < ends[of]
        path = model.decode(np.where(real, flat[np.minimum(inside, len(flat) - 1)], 0))
        # Each window decides on its middle, and the first and last also on their outer edge.
        own = real & ((span[:, None] >= half) | (where == begin[of])) & ((span[:, None] < WINDOW - half) | (where + WINDOW >= ends[of]))
        tags[inside[own]] = path[own]
    return [tags[a:b] for a, b in zip(begin, ends, strict=True)]


def labelled_windows(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Training windows around and between the spans that the patterns find, the same for a text wherever it is."""
    xs, ys = [], []
    for text in texts:
        rng = np.random.default_rng(crc32(text.encode("utf-8", "replace")))
        spans = pattern_spans(text)
        x = np.concatenate([character_classes(text), np.zeros(WINDOW, np.uint8)])
        y = np.zeros(len(x), np.uint8)
        for kind, start, end in spans:
            y[start:end][y[start:end] == 0] = kind + 1
        starts = [max(0, start - int(rng.integers(8, WINDOW - 24))) for _, start, _ in spans[: SPANS_USED]]
        starts += rng.integers(0, max(1, len(text) - WINDOW), 1).tolist()
        for start in starts:
            xs.append(x[start : start + WINDOW])
            ys.append(y[start : start + WINDOW])
    return np.array(xs), np.array(ys)


def fit_tagger(docs: DataFrame, fit_docs: int = FIT_DOCS) -> Tagger | None:
    """A tagger trained on about ``fit_docs`` of the documents that seem to hold personal data; None when there are none.

    They are chosen by a hash of id and text, so they come from the whole table.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            if batch.num_rows:
                windows = labelled_windows(batch.column("text").to_pylist())
                yield pa.record_batch([pa.array([row.tobytes() for row in part], pa.binary()) for part in windows], names=["x", "y"])

    chosen = hashed_part(docs.select("doc_id", "text").where(F.col("text").rlike(TELLING)), fit_docs, "doc_id", "text")
    most = 2 * fit_docs * (SPANS_USED + 1)
    rows = sorted(tuple(map(bytes, row)) for row in chosen.mapInArrow(cut, "x binary, y binary").limit(most).collect())
    if not rows:
        return None
    model = Tagger()
    model.fit(*(np.frombuffer(b"".join(part), np.uint8).reshape(-1, WINDOW) for part in zip(*rows, strict=True)))
    return model


def _plausible(kind: int, found: str) -> bool:
    """Whether a span that only the network sees has the makings of its kind."""
    digits = sum("0" <= c <= "9" for c in found)
    return "@" in found[1:-1] and "." in found if kind == 0 else digits >= (4, 12, 8)[kind - 1]


def all_spans(model: Tagger | None, texts: list[str]) -> list[list[tuple[int, int, int, bool]]]:
    """(kind, start, end, from_pattern) of each text; the network adds spans that touch no pattern's."""
    tags = tag_texts(model, texts) if model and texts else [np.zeros(len(text), np.uint8) for text in texts]
    out = []
    for text, tag in zip(texts, tags, strict=True):
        found = [(*span, True) for span in pattern_spans(text)]
        if tag.any():
            edges = np.flatnonzero(np.diff(tag, prepend=0, append=0))
            taken = np.zeros(len(text) + 1, bool)
            for _, start, end, _ in found:
                taken[start:end] = True
            for start, end in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
                kind = int(tag[start]) - 1
                if kind >= 0 and not taken[start:end].any() and _plausible(kind, text[start:end]):
                    found.append((kind, start, end, False))
        out.append(sorted(found))
    return out


def find_personal_data(docs: DataFrame, model: Tagger | None) -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end, from_pattern) of every document row, by kind and start.

    Positions are code points of the whole text, end exclusive.  A null text counts as empty.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("from_pattern", pa.bool_())])
        for batch in sliced(batches):
            spans = all_spans(model, [text or "" for text in batch.column("text").to_pylist()])
            rows = [[dict(zip(("kind", "start", "end", "from_pattern"), (KINDS[k], *x), strict=True)) for k, *x in found] for found in spans]
            yield pa.record_batch([batch.column("doc_id"), pa.array(rows, pa.list_(span))], names=["doc_id", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, spans array<struct<kind: string, start: long, end: long, from_pattern: boolean>>"
    )
