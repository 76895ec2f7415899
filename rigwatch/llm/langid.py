"""Language of documents from a linear-chain conditional random field over their words.

Every word gets a score per language from three groups of features: affixes (its first
and last three bytes), n-grams (all byte trigrams, with the white space around the
word) and the lexicon (the word itself). Learned transitions say how readily the
language changes from a word to the next. Forward-backward then gives each word's
language probabilities, so single foreign words and code-switched passages are
labelled in their context. The document's language has the largest mean probability
over all its words.

The features' weights are smoothed log counts over one half of a bounded training
sample; how much each group counts, and the transitions, maximise the conditional
likelihood of the other half. Chains are cut every SPAN words.

A text that is null or has no letter is ``und`` with score 0, as is every text when
nothing labelled was there to learn from. Repeated rows get equal results. Columns to
carry along are named by the caller, and prediction columns replace any of their name.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rigwatch.llm.samples import Ascent, training_sample
from rigwatch.llm.tables import map_arrow, read
from rigwatch.llm.text import held_out
from rigwatch.llm.words import IS_WHITE, LOWER, Words, find_words, text_chunks

UNKNOWN = "und"
#: bounds of the training sample: documents of each language, and bytes of all
SAMPLE_DOCUMENTS, SAMPLE_BYTES = 800, 8 << 20
SPAN = 64
_NGRAM_BITS, _WORD_BITS = 16, 17
_STEPS = 60
_FIT_SPANS = 1500

_CODE = LOWER.astype(np.uint32)
_CODE[IS_WHITE] = 32


def _grams(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    mixed = (a * np.uint32(0x10001) + b * np.uint32(0x101) + c + np.uint32(7)) * np.uint32(0x9E3779B1)
    return (mixed >> np.uint32(32 - _NGRAM_BITS)).astype(np.int64)


def features(data: np.ndarray, bounds: np.ndarray, words: Words) -> tuple[np.ndarray, ...]:
    """(trigrams, each word's first trigram), prefixes, suffixes and lexicon slots of a chunk's words."""
    here = _CODE[data]
    before, after = np.full_like(here, 32), np.full_like(here, 32)
    before[1:], after[:-1] = here[:-1], here[1:]
    before[bounds[:-1][bounds[:-1] < len(here)]] = 32
    after[bounds[1:][bounds[1:] > 0] - 1] = 32
    inside = ~IS_WHITE[data]
    trigrams = _grams(before, here, after)[inside]
    size = words.end - words.start
    first = np.cumsum(size) - size
    start, last = words.start, words.end - 1
    prefix = _grams(here[start], here[np.minimum(start + 1, last)], here[np.minimum(start + 2, last)])
    suffix = _grams(here[last], here[np.maximum(last - 1, start)], here[np.maximum(last - 2, start)])
    lexicon = (words.hash >> np.uint64(64 - _WORD_BITS)).astype(np.int64)
    return trigrams, first, prefix, suffix, lexicon


def _padded(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cut texts into spans: the words' indexes as (SPAN, spans), and which of them exist."""
    counts = np.diff(first)
    spans = -(-counts // SPAN)
    ends = np.repeat(first[1:], spans)
    number = np.arange(spans.sum()) - np.repeat(np.cumsum(spans) - spans, spans)
    index = np.repeat(first[:-1], spans) + number * SPAN + np.arange(SPAN)[:, None]
    return np.minimum(index, np.maximum(ends - 1, 0)), index < ends


@dataclass
class LanguageModel:
    """Weights per language: tables of features, a scale per group, and transitions."""

    languages: list[str]
    affixes: np.ndarray
    ngrams: np.ndarray
    lexicon: np.ndarray
    scales: np.ndarray
    transitions: np.ndarray  # log potentials

    def groups(self, data: np.ndarray, bounds: np.ndarray, words: Words) -> np.ndarray:
        """Scores by feature group, word and language, before scaling."""
        trigrams, first, prefix, suffix, lexicon = features(data, bounds, words)
        return np.stack(
            [
                self.affixes[prefix] + self.affixes[suffix],
                np.add.reduceat(self.ngrams[trigrams], first, axis=0),
                self.lexicon[lexicon],
            ]
        )

    def label(self, emission: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Forward-backward over spans: word probabilities, and the messages they come from.

        ``emission`` holds scores by place, span and language.
        """
        step = np.exp(self.transitions).astype(np.float32)
        local = np.exp(emission - emission.max(axis=2, keepdims=True))
        forward, backward = np.empty_like(local), np.ones_like(local)
        state = local[0]
        for t in range(len(local)):
            if t:
                state = (state @ step) * local[t]
            state = state / state.sum(axis=1, keepdims=True)
            forward[t] = state
        state = backward[-1]
        for t in range(len(local) - 1, 0, -1):
            state = (state * local[t]) @ step.T
            state = np.where(real[t][:, None], state / state.sum(axis=1, keepdims=True), 1)
            backward[t - 1] = state
        both = forward * backward
        return both / both.sum(axis=2, keepdims=True), local, backward

    def shares(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Mean language probabilities of each text's words; zeros for a text without words."""
        words = find_words(data, bounds)
        out = np.zeros((len(bounds) - 1, len(self.languages)))
        if not len(words.hash):
            return out
        scores = np.tensordot(self.scales.astype(np.float32), self.groups(data, bounds, words), 1)
        index, real = _padded(words.first)
        found = np.empty_like(scores)
        found[index[real]] = self.label(scores[index], real)[0][real]
        full = np.flatnonzero(words.counts)
        out[full] = np.add.reduceat(found, words.first[full], axis=0, dtype=np.float64) / words.counts[full, None]
        return out


def _chunks(texts: list[str]) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    return text_chunks(pa.array(texts, pa.large_string()))


def _log_weights(counts: np.ndarray) -> np.ndarray:
    """Smoothed log probabilities of features by language, less their mean."""
    rate = np.log((counts + 0.5) / (counts.sum(axis=0) + 0.5 * len(counts)))
    seen = counts.sum(axis=1, keepdims=True) > 0
    return np.where(seen, rate - rate.mean(axis=1, keepdims=True), 0).astype(np.float32)


def train(texts: list[str], labels: list[str]) -> LanguageModel:
    """Fit a model to texts and their languages."""
    languages = sorted(set(labels))
    k, known = len(languages), np.array([languages.index(x) for x in labels], np.int64)
    tables = [np.zeros((1 << bits, k)) for bits in (_NGRAM_BITS, _NGRAM_BITS, _WORD_BITS)]
    half = slice(0, None, 2) if len(texts) > 20 else slice(None)
    rest = slice(1, None, 2) if len(texts) > 20 else slice(None)
    for rows, data, bounds in _chunks(texts[half]):
        words = find_words(data, bounds)
        if not len(words.hash):
            continue
        text = np.repeat(np.arange(len(words.counts)), words.counts)
        trigrams, first, prefix, suffix, lexicon = features(data, bounds, words)
        by_byte = np.repeat(text, words.end - words.start)
        for table, slots, own in (
            (tables[0], prefix, text),
            (tables[0], suffix, text),
            (tables[1], trigrams, by_byte),
            (tables[2], lexicon, text),
        ):
            once = np.unique(own * len(table) + slots)  # a text that repeats itself counts once
            slots, language = once % len(table), known[half][rows][once // len(table)]
            table += np.bincount(slots * k + language, minlength=table.size).reshape(table.shape)
    start = np.where(np.eye(k), 0.0, -3.0)
    model = LanguageModel(languages, *map(_log_weights, tables), np.array([0.3, 0.3, 0.3]), start)
    groups, truth = [], []
    for rows, data, bounds in _chunks(texts[rest]):
        words = find_words(data, bounds)
        if not len(words.hash):
            continue
        index, real = _padded(words.first)
        whole = np.flatnonzero(real.all(axis=0))
        groups.append(model.groups(data, bounds, words)[:, index[:, whole]])
        truth.append(np.repeat(known[rest][rows], words.counts)[index[0, whole]])
    if groups and sum(map(len, truth)):
        _fit_chain(model, np.concatenate(groups, axis=2), np.concatenate(truth))
    return model


def _fit_chain(model: LanguageModel, groups: np.ndarray, truth: np.ndarray) -> None:
    """Gradient ascent on the conditional log-likelihood of spans whose words share a known language."""
    chosen = np.linspace(0, len(truth) - 1, min(len(truth), _FIT_SPANS)).astype(int)
    groups, truth = groups[:, :, chosen], truth[chosen]
    k, places, real = len(model.languages), len(groups[0]), np.ones(groups.shape[1:3], bool)
    right = np.eye(k)[truth]
    stay = np.diag(right.sum(axis=0)) * (places - 1)
    size = places * len(truth)
    ascent = Ascent([model.scales, model.transitions], 0.03)
    for _ in range(_STEPS):
        emission = np.tensordot(model.scales.astype(np.float32), groups, 1)
        found, local, backward = model.label(emission, real)
        scale_slope = ((right - found) * groups).sum(axis=(1, 2, 3)) / size - 0.01 * model.scales
        # expected moves from each language to each other one
        ahead = (local * backward)[1:]
        behind = found[:-1] / np.maximum(backward[:-1], 1e-30)
        pairs = behind[..., :, None] * np.exp(model.transitions) * ahead[..., None, :]
        pairs /= pairs.sum(axis=(2, 3), keepdims=True)
        move_slope = (stay - pairs.sum(axis=(0, 1))) / size - 0.001 * model.transitions
        model.scales, model.transitions = ascent.step([scale_slope, move_slope])


def learn(docs: DataFrame) -> LanguageModel | None:
    """A model of the languages in ``lang``, from documents outside the held-out fold."""
    labelled = docs.select("doc_id", F.col("lang").alias("label"), F.octet_length("text").alias("size"))
    sample = training_sample(docs, labelled, SAMPLE_DOCUMENTS, SAMPLE_BYTES)
    return train([r.text for r in sample], [r.label for r in sample]) if sample else None


def has_letters() -> Column:
    """Whether the column ``text`` holds a letter of any script."""
    return F.coalesce(F.regexp_like("text", F.lit(r"\p{L}")), F.lit(False))


def identify(docs: DataFrame, model: LanguageModel | None, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` columns of every document with lang_pred and score (0 to 1)."""
    keep = tuple(name for name in keep if name not in ("lang_pred", "score"))
    none = F.lit(None).cast("string")
    if model is None:
        return docs.select(*keep, F.coalesce(none, F.lit(UNKNOWN)).alias("lang_pred"), F.lit(0.0).alias("score"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array(model.languages)
        for batch in batches:
            for rows, data, bounds in text_chunks(batch.column("_text")):
                shares = model.shares(data, bounds)
                kept = [batch.column(k)[rows] for k in (*keep, "_letters")]
                yield pa.RecordBatch.from_arrays(
                    [*kept, pa.array(names[shares.argmax(axis=1)]), pa.array(np.clip(shares.max(axis=1), 0, 1))],
                    [*keep, "_letters", "lang_pred", "score"],
                )

    chosen = docs.select(*keep, has_letters().alias("_letters"), F.col("text").alias("_text"))
    schema = [f"`{f.name}` {f.dataType.simpleString()}" for f in chosen.drop("_text").schema]
    found = map_arrow(chosen, run, ", ".join([*schema, "lang_pred string", "score double"]))
    return found.select(
        *keep,
        F.when(F.col("_letters"), F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(F.col("_letters"), F.col("score")).otherwise(0.0).alias("score"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document."""
    docs = read(spark, data_dir, "documents")
    return identify(docs, learn(docs)).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
