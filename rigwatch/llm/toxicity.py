"""Toxicity of documents from a small recurrent network over their words.

Every word enters as numbers learned from a labelled sample: how much more often the
word itself, and the character sequences in it, occur in toxic documents. A gated
recurrent network reads each window of WINDOW words in both directions, attention
pools its states, and the pooled state gives the window's score. Windows overlap by
half and cover the whole text; a document scores as its highest window.

The network is trained in numpy on a bounded sample. There, a document's own label is
taken out of the counts behind its words' numbers, so the network learns how far to
trust them on new text. Only the highest window of a document is corrected in a step.

Null or empty texts get the score of an empty window. Without labels of both kinds,
every score is 0. Repeated rows get equal scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigwatch.llm.samples import Ascent, training_sample
from rigwatch.llm.tables import map_arrow, read
from rigwatch.llm.text import held_out
from rigwatch.llm.words import LOWER, Words, find_words, hashed, text_chunks

#: bounds of the training sample: documents of each label, and bytes of both
SAMPLE_DOCUMENTS, SAMPLE_BYTES = 1500, 6 << 20
WINDOW, HIDDEN, INPUTS = 64, 8, 3
_GRAM, _BITS = 5, 18
_PRIOR = 2.0
_EPOCHS, _STEPS = 5, 40
_CODE = hashed(256, 8).astype(np.uint32)[LOWER]


def _slots(data: np.ndarray, bounds: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Table slots of words, of their character sequences, and the word each sequence is in.

    A sequence is _GRAM bytes long and may take in one byte of white space at either end
    of the word, so the beginnings and ends of words are sequences of their own.
    """
    padded = np.full(len(data) + 2, _CODE[32])
    padded[1:-1] = _CODE[data]
    size = words.end - words.start
    count = np.maximum(size + 3 - _GRAM, 0)
    owner = np.repeat(np.arange(len(size)), count)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    at = words.start[owner] + place
    gram = np.zeros(len(at), np.uint32)
    for k in range(_GRAM):
        edge = (place + k == 0) | (place + k == size[owner] + 1)
        gram = gram * np.uint32(0x01000193) ^ np.where(edge, _CODE[32], padded[at + k])
    gram = (gram * np.uint32(0x9E3779B1)) >> np.uint32(32 - _BITS)
    return (words.hash >> np.uint64(64 - _BITS)).astype(np.int64), gram.astype(np.int64), owner


def _excess(toxic: np.ndarray, clean: np.ndarray, totals: tuple[int, int]) -> np.ndarray:
    """Log of how much more often something occurs in toxic documents; 0 when never seen."""
    share = totals[0] / sum(totals)
    a = (toxic + _PRIOR * share) / max(totals[0], 1)
    b = (clean + _PRIOR * (1 - share)) / max(totals[1], 1)
    return np.log(a / b).astype(np.float32)


def _inputs(word: np.ndarray, gram: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Per word: its own excess, and the largest and the mean of its sequences."""
    out = np.zeros((len(word), INPUTS), np.float32)
    out[:, 0] = word
    if len(owner):
        first = np.flatnonzero(np.diff(owner, prepend=-1))
        out[owner[first], 1] = np.maximum.reduceat(gram, first)
        out[owner[first], 2] = np.add.reduceat(gram, first) / np.diff(np.append(first, len(gram)))
    return out


def windows(first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping windows of every text: word indexes (WINDOW, windows), which exist, and the text."""
    counts, hop = np.diff(first), WINDOW // 2
    n = np.maximum(-(-counts // hop) - 1, 1)
    text = np.repeat(np.arange(len(counts)), n)
    number = np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n)
    index = first[text] + number * hop + np.arange(WINDOW)[:, None]
    return index, index < first[text + 1], text


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _start(seed: int = 0) -> list[np.ndarray]:
    """Input, recurrent and bias weights of both directions; attention, output and its bias."""
    draw = np.random.default_rng(seed)
    one = lambda: [draw.normal(0, 0.4, (INPUTS, 3 * HIDDEN)), draw.normal(0, 0.3, (HIDDEN, 3 * HIDDEN)), np.zeros(3 * HIDDEN)]
    return [*one(), *one(), draw.normal(0, 0.3, 2 * HIDDEN), draw.normal(0, 0.3, 2 * HIDDEN), np.array(-2.0)]


def _read(x: np.ndarray, w: np.ndarray, u: np.ndarray, b: np.ndarray, trace: list | None = None) -> np.ndarray:
    """States of a gated recurrent layer at every place of x (places, inputs, windows)."""
    fed = w.T @ x + b[:, None]
    h, states = np.zeros((HIDDEN, x.shape[2]), x.dtype), np.empty((len(x), HIDDEN, x.shape[2]), x.dtype)
    for t in range(len(x)):
        own = u.T @ h
        gates = _sigmoid(fed[t, : 2 * HIDDEN] + own[: 2 * HIDDEN])
        keep, reset = gates[:HIDDEN], gates[HIDDEN:]
        new = np.tanh(fed[t, 2 * HIDDEN :] + reset * own[2 * HIDDEN :])
        if trace is not None:
            trace.append((h, keep, reset, new, own[2 * HIDDEN :]))
        h = new + keep * (h - new)
        states[t] = h
    return states


def _read_back(x: np.ndarray, u: np.ndarray, trace: list, slope: np.ndarray) -> list[np.ndarray]:
    """Slopes of a layer's weights, given those of its states."""
    fed, du, dh = np.empty((len(x), 3 * HIDDEN, x.shape[2]), x.dtype), np.zeros_like(u), 0.0
    for t in range(len(x) - 1, -1, -1):
        h, keep, reset, new, own = trace[t]
        dh = dh + slope[t]
        d_new = dh * (1 - keep) * (1 - new**2)
        d_keep = dh * (h - new) * keep * (1 - keep)
        d_reset = d_new * own * reset * (1 - reset)
        fed[t] = np.concatenate([d_keep, d_reset, d_new])
        d_own = np.concatenate([d_keep, d_reset, d_new * reset])
        du += h @ d_own.T
        dh = dh * keep + u @ d_own
    return [(x @ fed.transpose(0, 2, 1)).sum(axis=0), du, fed.sum(axis=(0, 2))]


def window_scores(weights: list[np.ndarray], x: np.ndarray, real: np.ndarray, truth: np.ndarray | None = None):
    """Logits of windows; with ``truth`` (labels and weights) the likelihood's slopes instead."""
    ahead, back = ([], []) if truth is not None else (None, None)
    # windows come last, so that numpy's inner loops run over many windows, not a few states
    x = np.ascontiguousarray(x.transpose(0, 2, 1))
    states = np.concatenate(
        [_read(x, *weights[:3], ahead), _read(x[::-1], *weights[3:6], back)[::-1]], axis=1
    )
    attention, output, bias = weights[6:]
    focus = np.where(real, attention @ states, -30)
    focus = np.exp(focus - focus.max(axis=0)) * real
    focus = focus / np.maximum(focus.sum(axis=0), 1e-9)
    value = output @ states
    logit = (focus * value).sum(axis=0)
    if truth is None:
        return logit + bias
    label, weight = truth
    error = (label - _sigmoid(logit + bias)) * weight / weight.sum()
    d_value, d_focus = error * focus, error * focus * (value - logit)
    slope = d_value[:, None] * output[:, None] + d_focus[:, None] * attention[:, None]
    return [
        *_read_back(x, weights[1], ahead, slope[:, :HIDDEN]),
        *_read_back(x[::-1], weights[4], back, slope[::-1, HIDDEN:]),
        (states @ d_focus[..., None]).sum(axis=0)[:, 0],
        (states @ d_value[..., None]).sum(axis=0)[:, 0],
        error.sum(),
    ]


def _brief(weights: list[np.ndarray]) -> list[np.ndarray]:
    """Weights in single precision, as the inputs are."""
    return [w.astype(np.float32) for w in weights]


def _heights(weights: list[np.ndarray], x: np.ndarray, real: np.ndarray) -> np.ndarray:
    """Logits of any number of windows, some thousands at a time."""
    brief = _brief(weights)
    return np.concatenate(
        [window_scores(brief, x[:, lo : lo + 4096], real[:, lo : lo + 4096]) for lo in range(0, x.shape[1], 4096)]
    )


@dataclass
class ToxicityModel:
    """Excess of words and of character sequences in toxic text, and the network's weights."""

    words: np.ndarray
    grams: np.ndarray
    weights: list[np.ndarray] = field(default_factory=_start)

    def scores(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The highest window score of each text."""
        words = find_words(data, bounds)
        word, gram, owner = _slots(data, bounds, words)
        inputs = np.concatenate([_inputs(self.words[word], self.grams[gram], owner), np.zeros((1, INPUTS), np.float32)])
        index, real, text = windows(words.first)
        x = inputs[np.where(real, index, len(word))]
        logit = _heights(self.weights, x, real)
        return _sigmoid(np.maximum.reduceat(logit, np.flatnonzero(np.diff(text, prepend=-1))).astype(np.float64))


def train(texts: list[str], toxic: list[int]) -> ToxicityModel:
    """Fit a model to texts labelled 0 or 1; both labels must occur."""
    toxic = np.array(toxic)
    totals = (int(toxic.sum()), int((1 - toxic).sum()))
    counts = np.zeros((2, 2, 1 << _BITS))  # words or sequences, by label
    parts = []
    for rows, data, bounds in text_chunks(pa.array(texts, pa.large_string())):
        words = find_words(data, bounds)
        word, gram, owner = _slots(data, bounds, words)
        document = np.repeat(np.arange(rows.stop - rows.start), words.counts)
        for kind, slot, holder in ((0, word, document), (1, gram, document[owner])):
            once = np.unique(holder << _BITS | slot)
            label = toxic[rows][once >> _BITS]
            for y in (0, 1):
                counts[kind, y] += np.bincount(once[label == y] & (1 << _BITS) - 1, minlength=1 << _BITS)
        parts.append((rows, words.first, word, gram.astype(np.int32), owner.astype(np.int32), document))
    xs, reals, owners = [], [], []
    for rows, first, word, gram, owner, document in parts:
        own = toxic[rows][document]
        known = []
        for kind, slot, label in ((0, word, own), (1, gram, own[owner])):
            known.append(_excess(counts[kind, 1][slot] - label, counts[kind, 0][slot] - (1 - label), totals))
        inputs = np.concatenate([_inputs(*known, owner), np.zeros((1, INPUTS), np.float32)])
        index, real, text = windows(first)
        xs.append(inputs[np.where(real, index, len(word))])
        reals.append(real)
        owners.append(text + rows.start)
    x, real, owner = np.concatenate(xs, axis=1), np.concatenate(reals, axis=1), np.concatenate(owners)
    first = np.flatnonzero(np.diff(owner, prepend=-1))
    truth = (toxic.astype(np.float32), np.where(toxic == 1, 0.5 / totals[0], 0.5 / totals[1]).astype(np.float32))
    model = ToxicityModel(*(_excess(c[1], c[0], totals) for c in counts))
    ascent, height = Ascent(model.weights, 0.02), x[..., :2].max(axis=(0, 2))
    for _ in range(_EPOCHS):
        # the highest window of each document, by the network as it is now
        order = np.lexsort((-height, owner))
        top = order[first]
        x_top, real_top = x[:, top], real[:, top]
        for _ in range(_STEPS):
            ascent.step(window_scores(_brief(ascent.values), x_top, real_top, truth))
        height = _heights(ascent.values, x, real)
    model.weights = ascent.values
    return model


def learn(docs: DataFrame, labels: DataFrame) -> ToxicityModel | None:
    """A model of ``labels.toxic``, from documents outside the held-out fold."""
    marked = labels.where(F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("label"))
    sizes = docs.select("doc_id", F.octet_length("text").alias("size"))
    sample = training_sample(docs, sizes.join(marked, "doc_id"), SAMPLE_DOCUMENTS, SAMPLE_BYTES)
    if len({r.label for r in sample}) < 2:
        return None
    return train([r.text for r in sample], [r.label for r in sample])


def score(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """doc_id and score (0 to 1) of every document."""
    if model is None:
        return docs.select("doc_id", F.lit(0.0).alias("score"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, bounds in text_chunks(batch.column("text")):
                found = pa.array(model.scores(data, bounds))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[rows], found], ["doc_id", "score"])

    return map_arrow(docs.select("doc_id", "text"), run, "doc_id long, score double")


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity score of every document."""
    docs = read(spark, data_dir, "documents")
    found = score(docs, learn(docs, read(spark, data_dir, "labels")))
    return found.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
