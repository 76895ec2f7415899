"""Corpus operators against brute force, reference SQL and exact round trips.

All texts, labels and vectors here are made up for the tests.
"""

import os
import random

import duckdb
import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from rigwatch.llm import bpe, exact, langid, lines, mixing, near, neighbours, passages, shards, toxicity

SCHEMA = "doc_id long, text string, source string, lang string, score string"
WORDS = [f"w{i}" for i in range(3000)]


def prose(seed: int, n: int) -> list[str]:
    return random.Random(seed).choices(WORDS, k=n)


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, a shared passage, odd rows, and a column named like a result."""
    base, shared = prose(1, 200), prose(2, 80)
    near_copy = base[:100] + ["changed"] + base[101:]
    texts = {
        1: " ".join(base), 2: "  ".join(base), 3: " ".join(near_copy), 4: None, 5: "", 6: " \n\t",
        7: " ".join(prose(3, 60) + shared + prose(4, 60)), 8: " ".join(prose(5, 90) + shared), 9: "one two",
        10: "ONE two", 11: " ".join(prose(6, 4000)), 12: "\n".join(["x" * 50, "short", "x" * 50]),
    }
    texts |= {i: "X" * 50 + "\nown line " + str(i) for i in range(13, 20)}
    rows = [(i, t, None if i % 5 == 0 else f"s{i % 3}", "en", "x") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA)


def by_id(frame, key="doc_id"):
    return {row[key]: row for row in frame.collect()}


def same_as_sql(spark, job, sql, folder, tmp_path, frame=None):
    if frame is not None:
        folder = str(tmp_path)
        frame.coalesce(1).write.mode("overwrite").parquet(f"{folder}/documents.parquet")
    path = f"{folder}/documents.parquet"
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{path + '/*.parquet' if os.path.isdir(path) else path}'")
    want = con.execute(sql).df().sort_values("doc_id").reset_index(drop=True)
    got = job(spark, folder).toPandas().sort_values("doc_id").reset_index(drop=True)
    assert len(want) and (want.astype(str) == got[want.columns].astype(str)).all().all()


def test_exact_duplicates_match_reference_sql(spark, odd):
    same_as_sql(spark, exact.exact_duplicates, exact.EXACT_DUPLICATES_SQL, odd, None)


def test_repeated_lines_match_reference_sql(spark, odd):
    same_as_sql(spark, lines.repeated_lines, lines.REPEATED_LINES_SQL, odd, None)


def test_digest_index_remembers_earlier_batches(spark, docs, tmp_path):
    index = exact.DigestIndex(spark, str(tmp_path / "index"), 4)
    first = by_id(index.deduplicate(docs.where("doc_id <= 2")))
    assert (first[1].kept, first[2].kept) == (False, True)  # the longer original stays
    assert not by_id(index.deduplicate(docs.where("doc_id = 1")))[1].kept
    assert index.deduplicate(docs.limit(0)).count() == 0


def test_line_store_counts_batches_once_and_merges_full_levels(spark, tmp_path):
    draw, store, seen = random.Random(9), lines.LineStore(spark, str(tmp_path / "lines"), 4, fanout=2), {}
    assert store.repeated().count() == 0
    for batch in range(5):
        rows = [(10 * batch + doc, line) for doc in range(4) for line in draw.sample(range(12 + 3 * batch), 6)]
        for doc, line in rows:
            seen.setdefault(line, []).append(doc)
        frame = spark.createDataFrame([(doc, bytearray([line])) for doc, line in rows], "doc_id long, line binary")
        for _ in range(2):  # a batch that is run again changes nothing
            store.add(frame, f"batch {batch}")
        want = {line: max(docs) for line, docs in seen.items() if len(docs) >= lines.MIN_DOCUMENTS}
        assert {r.line[0]: r.last_doc for r in store.repeated().collect()} == want
    assert [run.level for run in store.contents().runs] == [0, 2]
    stored = [r.line[0] for run in store.contents().runs for r in spark.read.parquet(f"{store.path}/{run.name}").collect()]
    assert sorted(stored) == sorted(seen)  # every line is in one run


def test_runs_are_joined_without_a_shuffle(spark, tmp_path):
    store = lines.LineStore(spark, str(tmp_path / "lines"), 4)
    store.add(spark.createDataFrame([(1, bytearray(b"a"))], "doc_id long, line binary"), "one")
    run = store._run(store.contents().runs[0].name).hint("merge")
    plan = run.join(run.select("line"), "line", "left_anti")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_near_duplicates_and_odd_rows(docs):
    got = by_id(near.near_duplicates(docs))
    assert len(got) == docs.count()
    assert [got[i].component_id for i in (1, 2, 3)] == [1, 1, 1]
    assert [got[i].n_shingles for i in (4, 5, 6, 9)] == [0, 0, 0, 1]
    assert (got[4].component_id, got[5].component_id, got[10].component_id) == (4, 5, 9)


def test_long_texts_that_differ_in_one_word_are_linked(spark):
    rows = []
    for i in range(0, 80, 2):
        words = prose(100 + i, 1000 + 50 * i)
        rows += [(i, " ".join(words)), (i + 1, " ".join(words[:500] + ["changed"] + words[501:]))]
    got = by_id(near.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")))
    assert [got[i].component_id for i in range(80)] == [i - i % 2 for i in range(80)]


@pytest.mark.parametrize("threshold", [near.THRESHOLD, near.STRICT_THRESHOLD])
def test_components_near_the_threshold_equal_brute_force(spark, threshold):
    draw, texts = random.Random(12), {}
    for i in range(0, 600, 3):
        words = prose(50000 + i, draw.randint(60, 300))
        for k in range(3):  # up to one word in forty is replaced: similarities from 0.6 to 1
            copy = list(words)
            for at in draw.sample(range(len(copy)), draw.randint(0, len(copy) // 40)):
                copy[at] = f"edit{draw.random()}"
            texts[i + k] = copy
    sets = {i: {tuple(t[k : k + 5]) for k in range(len(t) - 4)} for i, t in texts.items()}
    component, close = {i: i for i in texts}, 0
    for i in sorted(texts):
        for j in range(i - i % 3, i):
            shared, union = len(sets[i] & sets[j]), len(sets[i] | sets[j])
            close += abs(100 * shared / union - threshold) < 5
            if 100 * shared >= threshold * union:
                low, high = sorted((component[i], component[j]))
                component = {d: low if c == high else c for d, c in component.items()}
    assert close > 50
    rows = [(i, " ".join(t)) for i, t in texts.items()]
    got = by_id(near.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), threshold))
    assert {i: row.component_id for i, row in got.items()} == component
    assert all(row.n_shingles == len(sets[i]) for i, row in got.items())


def test_shared_passage_is_found_and_clean_text_is_not(docs):
    got = {(r.doc_id, r.other_id): r for r in passages.repeated_passages(docs).collect()}
    found = got[8, 7]
    assert (found.first_word, found.n_words, found.other_first_word) == (90, 80, 60)
    assert set(got) == {(8, 7), (2, 1), (3, 1)}


def test_all_passages_of_a_chain_are_found(spark):
    rows, want = [], set()
    for i, (one, gap, two) in enumerate([(80, 40, 80), (80, 100, 80), (30, 40, 200), (55, 30, 55)]):
        first, second = prose(300 + i, one), prose(400 + i, two)
        for side in (0, 1):
            text = prose(500 + 2 * i + side, 20) + first + prose(600 + 2 * i + side, gap) + second
            rows.append((2 * i + side, " ".join(text)))
        want |= {(2 * i + 1, at, n) for at, n in ((20, one), (20 + one + gap, two)) if n >= 50}
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.first_word, r.n_words) for r in found} == want and len(found) == len(want)


def test_most_edited_passages_are_found_end_to_end(spark):
    draw, rows = random.Random(8), []
    for i in range(300):
        shared = prose(7000 + i, (60, 80, 120)[i % 3])
        edited = list(shared)
        for at in draw.sample(range(len(shared)), len(shared) // 5):  # one word in five is replaced
            edited[at] = f"edit{draw.random()}"
        for side, passage in enumerate((shared, edited)):
            text = prose(8000 + 2 * i + side, 50) + passage + prose(9000 + 2 * i + side, 50)
            rows.append((2 * i + side, " ".join(text)))
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all(r.other_id == r.doc_id - 1 and r.identity >= passages.IDENTITY for r in found)
    assert len({r.doc_id for r in found}) >= 0.9 * 300


def test_passage_is_found_though_earlier_documents_hold_its_halves(spark):
    rows, want = [], set()
    for i in range(0, 160, 4):
        shared = prose(10000 + i, 80)
        halves = (shared[:45], shared[35:], shared, shared)
        rows += [(i + k, " ".join(prose(11000 + 4 * i + k, 40) + h + prose(20000 + 4 * i + k, 40))) for k, h in enumerate(halves)]
        want.add((i + 3, i + 2))
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(want & {(r.doc_id, r.other_id) for r in found}) >= 0.9 * len(want)


def test_text_that_repeats_one_word_is_a_passage_too(spark):
    rows = []
    for i in range(60):
        junk = [f"junk{i}"] * 70
        rows += [(2 * i + side, " ".join(prose(40000 + 2 * i + side, 60) + junk)) for side in (0, 1)]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.other_id) for r in found} == {(2 * i + 1, 2 * i) for i in range(60)}


def test_passage_with_edits_is_one_alignment():
    a = np.arange(100)
    b = np.concatenate([a[:30], [900], a[31:60], a[63:]])
    assert passages.follow(a, b) == (100, 97, 96)


def test_sources_reach_their_targets(docs):
    rows = mixing.mixed_sizes(docs).toPandas()
    assert len(rows) == docs.count() and (rows.taken <= 3 * rows["size"]).all()
    for _, part in rows.groupby("source_size"):
        assert abs(part.taken.sum() - part.target.iloc[0]) <= 1
    assert mixing.mixed_sizes(docs.limit(0)).count() == 0


def test_targets_equal_repeated_resharing(spark):
    sizes = {"a": 1000, "b": 10, "c": 500, "d": 40, "é": 3000, None: 7}
    weights = dict(zip(sizes, [1, 2, 3, 1, 2, 3]))
    want, left, todo = {}, float(sum(sizes.values())), set(sizes)
    while todo:  # fill up every source whose share is too large, and share the rest again
        level = left / sum(weights[s] for s in todo)
        full = {s for s in todo if weights[s] * level > 3 * sizes[s]}
        want |= {s: 3.0 * sizes[s] if s in full else weights[s] * level for s in full or todo}
        left, todo = left - sum(3 * sizes[s] for s in full), todo - full if full else set()
    rows = [(i, " ".join(["w"] * (n // 2 if half else n - n // 2)), s) for i, (s, n) in enumerate(sizes.items()) for half in (0, 1)]
    got = mixing.mixed_sizes(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    names = list(sizes)
    assert len(got) == len(rows) and all(r.target == pytest.approx(want[names[r.doc_id]]) for r in got)
    for i, name in enumerate(names):
        assert abs(sum(r.taken for r in got if r.doc_id == i) - want[name]) <= 1


def test_shards_fit_their_limit(docs):
    rows = shards.assign_shards(docs, limit=3000).toPandas()
    sizes = rows.groupby("shard").bytes.agg(["sum", "count"])
    assert len(rows) == docs.count() and ((sizes["sum"] <= 3000) | (sizes["count"] == 1)).all()
    names = list(sizes.index)
    assert not any(a != b and b.startswith(a) for a in names for b in names)
    for name in filter(None, names):  # only what was too large has been split
        assert rows.bytes[rows["shard"].str.startswith(name[:-1])].sum() > 3000
    assert shards.assign_shards(docs.limit(0)).count() == 0


def test_vectors_link_by_cosine(spark):
    draw = np.random.default_rng(0)
    x = draw.normal(size=(300, 16))
    x[100:140] = x[0] + draw.normal(size=(40, 16)) * 0.15
    x[200] = x[201]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16)]
    got = by_id(neighbours.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")), "vec_id")
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    assert [got[i].n_links for i in range(300)] == links.tolist()
    assert all(got[i].n_links == 0 and got[i].component_id == i for i in (900, 901, 902))


def test_groups_beyond_full_neighbour_lists_are_linked(spark):
    draw = np.random.default_rng(1)
    x = draw.normal(size=(60, 64))
    x[:30] = np.linalg.qr(draw.normal(size=(64, 33)))[0].T[3:] * 0.02**0.5
    centre = np.linalg.qr(np.vstack([x[:30], draw.normal(size=(3, 64))]).T)[0].T[30:]
    x[:30] += centre[0] * 0.92**0.5
    x[:15] += centre[1] * 0.06**0.5
    x[15:30] += centre[2] * 0.06**0.5
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    got = by_id(neighbours.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")), "vec_id")
    assert [(got[i].n_links, got[i].component_id) for i in range(30)] == [(29, 0)] * 30


def test_search_goes_on_with_longer_lists_when_the_audit_fails(spark, monkeypatch):
    draw, audits, measure = np.random.default_rng(2), [], neighbours.audit
    x = np.repeat(draw.normal(size=(500, 12)), 2, axis=0)
    x[1::2] += draw.normal(size=(500, 12)) * 0.25
    monkeypatch.setattr(neighbours, "NEIGHBOURS", 1)
    # the first audit counts as failed
    monkeypatch.setattr(neighbours, "audit", lambda *given: audits.append(measure(*given)) or audits[-1] * (len(audits) > 1))
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    got = by_id(neighbours.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")), "vec_id")
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    assert len(audits) >= 2 and audits[-1] >= neighbours.RECALL
    assert sum(got[i].n_links for i in range(1000)) >= 0.98 * links.sum() > 0


def test_tokens_equal_tiktoken_and_decode_exactly(spark, docs):
    ranks = bpe.default_ranks()
    pairs = bpe.vocabulary(ranks)
    known = tiktoken.Encoding("own", pat_str=bpe.PATTERN.replace(r"\p{White_Space}", r"\s").replace(r"\P{White_Space}", r"\S"),
                              mergeable_ranks=pairs.ranks, special_tokens={})
    draw = random.Random(3)
    parts = ["a", "the", "ing", " ", "  ", "\n", "'s", "é", "漢", "🙂", "12", "!!", "\x85", "\x1c", "\xa0", "\x00"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 15))) for _ in range(2000)]
    coded = bpe.TextEncoder(pairs).encode(texts)
    assert [np.frombuffer(c, np.int32).tolist() for c in coded] == [known.encode_ordinary(t) for t in texts]
    for row in bpe.decode_documents(bpe.encode_documents(docs, ranks, ("doc_id", "text")), ranks).collect():
        assert bytes(row.decoded).decode() == (row.text or "")


def test_long_texts_without_spaces_are_encoded_and_not_remembered():
    pairs, draw = bpe.vocabulary(bpe.default_ranks()), random.Random(5)
    known = tiktoken.Encoding("own", pat_str=r"\p{L}+|[^\p{L}]+", mergeable_ranks=pairs.ranks, special_tokens={})
    texts = ["".join(draw.choices("漢字仮名交文", k=900)) for _ in range(40)] + ["".join(draw.choices("abcdeiorst", k=20000)), "x" * 3000]
    texts += ["a " + texts[0] + " b " + texts[1] + " c"]
    encoder = bpe.TextEncoder(pairs)
    coded = [np.frombuffer(c, np.int32).tolist() for c in encoder.encode(texts)]
    assert coded[:-1] == [known.encode_ordinary(t) for t in texts[:-1]]
    parts = ["a", " " + texts[0], " b", " " + texts[1], " c"]
    assert coded[-1] == [i for p in parts for i in pairs.encode(p.encode())]
    assert max(map(len, encoder.known)) <= 64 and encoder.remembered < 10_000


def test_prefix_table_survives_appends_and_edits():
    pairs, draw = bpe.vocabulary(bpe.default_ranks()), random.Random(4)
    for _ in range(300):
        data = bytes(draw.choices(b"abcdeth in", k=30))
        last = pairs.last_tokens(data[:17])
        assert pairs.last_tokens(data, last) == pairs.last_tokens(data)
        fresh, edited = pairs.edited(data, pairs.last_tokens(data), 5, 9, b"the")
        assert edited == pairs.last_tokens(fresh)


def test_language_of_held_out_documents(spark, sf_mid, docs):
    got = langid.document_languages(spark, sf_mid).where("held_out").join(
        spark.read.parquet(f"{sf_mid}/documents.parquet"), "doc_id")
    right, n = got.agg(F.count_if(F.col("lang") == F.col("lang_pred")), F.count("*")).first()
    assert right >= 0.97 * n
    odd_rows = by_id(langid.identify(docs, langid.learn(docs)))
    assert [odd_rows[i].lang_pred for i in (4, 5, 6, 9)] == ["und", "und", "und", "en"]


def test_texts_are_kept_when_no_language_can_be_learned(spark, docs):
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.keep_known_languages(spark, unlabelled, "")
    assert {r.doc_id for r in kept.collect()} == set(range(1, 20)) - {4, 5, 6}


def test_deduplication_stages_decide_per_row(spark):
    base = prose(50, 200)
    near_copy = " ".join(base[:100] + ["changed"] + base[101:])
    rows = [(1, " ".join(base)), (2, " ".join(base)), (2, "other text"), (3, near_copy), (3, near_copy), (None, "no id"), (None, "nor here"), (4, None), (5, "")]
    docs = spark.createDataFrame([(i, t, "k") for i, t in rows], "doc_id long, text string, digest string")
    exact_kept = corpus_pipeline.drop_exact_copies(spark, docs, "")
    want = [(1, rows[0][1]), (2, "other text"), (3, near_copy), (4, None), (None, "no id"), (None, "nor here")]
    as_text = lambda found: sorted(map(str, found))
    assert as_text((r.doc_id, r.text) for r in exact_kept.collect()) == as_text(want) and exact_kept.columns == docs.columns
    near_kept = corpus_pipeline.drop_near_copies(spark, exact_kept, "")
    assert as_text((r.doc_id, r.text) for r in near_kept.collect()) == as_text(w for w in want if w[0] != 3)
    for stage in (corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies, corpus_pipeline.mix_sources):
        assert stage(spark, docs.withColumn("source", F.lit("s")).limit(0), "").count() == 0


def test_toxicity_of_held_out_documents():
    def text(seed: int, bad: bool) -> str:
        words = prose(seed, 150)
        return " ".join(words[:70] + ["grumblefoo" + "aeiou"[seed % 5]] * bad + words[70:])

    model = toxicity.train([text(i, i % 3 == 0) for i in range(150)], [int(i % 3 == 0) for i in range(150)])
    data = [text(i, i % 2 == 0) for i in range(1000, 1040)] + [""]
    bounds = np.cumsum([0, *map(len, data)])
    scores = model.scores(np.frombuffer("".join(data).encode(), np.uint8), bounds)
    assert ((scores[:40] >= 0.5) == (np.arange(40) % 2 == 0)).mean() >= 0.95 and 0 <= scores[40] < 0.5
