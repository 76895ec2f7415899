"""Removal of repeated strings against brute force. All texts here are made up for the tests."""

import random

import numpy as np

from rigwatch.llm import suffixes


def brute_force(texts: dict[int, str]) -> dict[int, tuple]:
    """(n_bytes, n_removed, n_spans, kept) by a table of all strings."""
    size, first, out = suffixes.LENGTH, {}, {}
    for doc in sorted(texts):
        data = (texts[doc] or "").encode()
        strings = [data[i : i + size] for i in range(len(data) - size + 1)]
        gone = np.zeros(len(data) + 1, bool)
        for i, s in enumerate(strings):
            if first.get(s, doc) < doc:
                gone[i : i + size] = True
        for s in strings:
            first.setdefault(s, doc)
        gone[-1] = False
        spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        out[doc] = (len(data), int(gone.sum()), spans, bytes(b for b, g in zip(data, gone) if not g))
    return out


def made_up_texts(seed: int, n: int) -> dict[int, str]:
    """Texts put together from shared parts of all lengths, cut at random, with runs of one letter."""
    draw = random.Random(seed)
    parts = ["".join(draw.choices("abcdé ", k=draw.choice([30, 48, 49, 50, 51, 70, 300]))) for _ in range(12)]
    parts += ["x" * 120, "ab" * 60]
    texts = {}
    for doc in range(n):
        text = ""
        for _ in range(draw.randint(0, 5)):
            part = draw.choice(parts)
            text += part[draw.randint(0, 3) :] + "".join(draw.choices("abcdefgh", k=draw.choice([0, 1, 40])))
        texts[doc] = text
    return texts


def as_rows(frame) -> dict:
    return {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in frame.collect()}


def test_removal_equals_brute_force(spark):
    texts = made_up_texts(1, 300) | {300: None, 301: "", 302: "x" * 20000, 303: "y" * 49, 304: "y" * 50, 305: "y" * 51}
    rows = [(doc, text, "a", 1) for doc, text in texts.items()]
    random.Random(2).shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string, anchor string, rank int").repartition(6)
    assert as_rows(suffixes.remove_repeated(docs)) == brute_force(texts)
    assert suffixes.remove_repeated(docs.limit(0)).count() == 0


def test_rows_without_or_with_the_same_id(spark):
    one, two = "".join(map(str, range(60))), "".join(map(str, range(200, 260)))
    rows = [(1, one), (2, one + two), (2, two + one), (None, "-" + two), (None, two)]
    got = suffixes.remove_repeated(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    found = sorted((r.doc_id or 0, r.n_removed, bytes(r.kept).decode()) for r in got)
    assert found == sorted([(1, 0, one), (2, len(one), two), (2, len(one), two), (0, len(two), "-"), (0, len(two), "")])


def test_suffixes_sort_like_their_text():
    draw = np.random.default_rng(3)
    data = draw.integers(97, 99, 5000).astype(np.uint8)
    at = draw.integers(0, 4950, 700)
    group = np.sort(draw.integers(0, 9, 700))
    size = draw.integers(1, 51, 700)
    order = suffixes.Suffixes(data, at, size, 1).sort(group)
    text = [(int(group[i]), data[at[i] : at[i] + size[i]].tobytes()) for i in range(700)]
    assert [text[i] for i in order] == sorted(text) and sorted(order) == list(range(700))


def test_only_anchors_of_common_strings_are_shared(spark):
    draw = random.Random(4)
    phrase, passage = ("".join(draw.choices("abcdefgh", k=k)) for k in (20, 90))
    noise = ["".join(draw.choices("abcdefgh", k=120)) for _ in range(80)]
    # a short phrase in every text, a long passage in two
    texts = [noise[2 * i] + phrase + noise[2 * i + 1] + (passage if i in (3, 30) else "") for i in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "rank long, text string")
    found = suffixes.shared_anchors(suffixes.anchor_rows(docs)).collect()
    assert {(r.rank, r.owner) for r in found} >= {(3, 3), (30, 3)}
    assert len({r.rank for r in found} - {3, 30}) <= 2
