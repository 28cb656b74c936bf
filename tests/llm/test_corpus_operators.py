"""Corpus operators on small made-up tables: odd rows, exact results, round trips."""

from __future__ import annotations

import os
import random
import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from podiumkit.llm import (
    decontamination, exact_dedup, language_id, line_dedup, near_dedup, pieces, quality, repeated_passages, toxicity,
    url_filters,
)
from podiumkit.llm.tables import small_side

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(count)]


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Made-up documents: NULLs, empty texts, repeated rows, one long text, near and exact copies."""
    base = words(1, 120)
    near = base[:60] + ["changed"] + base[61:]
    texts = [None, "", "  \n\t", "one two", "one two", " ".join(base), " ".join(near), " ".join(base), " ".join(words(2, 60_000))]
    rows = [(i, t, None if i % 2 else "en", None if i == 3 else "site", None) for i, t in enumerate(texts)]
    rows += [rows[5], (None, "text without an id", None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).withColumn("component", F.lit("x")).withColumn("score", F.lit(7))


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_copies_share_a_component(odd_docs, no_docs):
    got = {r.doc_id: r for r in near_dedup.near_duplicates(odd_docs).collect()}
    assert {i: got[i].component_id for i in range(9)} == {0: 0, 1: 1, 2: 2, 3: 3, 4: 3, 5: 5, 6: 5, 7: 5, 8: 8}
    assert got[0].n_shingles == 0 and got[0].kept and got[3].n_shingles == 1 and not got[7].kept and got[None].kept
    assert near_dedup.near_duplicates(no_docs).count() == 0


def test_near_dedup_hands_few_texts_to_python_at_once(spark, monkeypatch):
    """The session's own batch size holds again afterwards."""
    docs = spark.range(20).selectExpr("id AS doc_id", "'some words' AS text")
    seen = []
    keep = near_dedup.stored
    monkeypatch.setattr(near_dedup, "stored", lambda df, name: (
        seen.append((name, spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch"))), keep(df, name))[1])
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert near_dedup.near_duplicates(docs).filter("kept").count() == 1
    assert {rows for name, rows in seen if name in ("near-sketches", "near-likely", "near-open-sets", "near-sets", "near-links")} == {"1000"}
    assert spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == before


@pytest.mark.parametrize("step, most_mb", [(language_id._counts, 60), (near_dedup._sketches, 12), (near_dedup._shingle_lists, 12)])
def test_python_works_on_little_text_at_once(step, most_mb):
    """What a step needs at its peak stays with the worker, which later steps use again."""
    text = " ".join(words(4, 30) * 50)
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(200)), "text": [text] * 200, "lang": ["en"] * 200})
    list(step(iter([batch.slice(0, 1)])))
    tracemalloc.start()
    try:
        for _ in step(iter([batch])):
            pass
        assert tracemalloc.get_traced_memory()[1] < most_mb << 20
    finally:
        tracemalloc.stop()


def test_only_lower_cased_text_goes_to_python_for_its_language(spark, odd_docs, no_docs):
    """Other columns and the original text would take memory twice over."""
    found = language_id.identify(odd_docs, language_id.fit(no_docs))
    assert "MapInArrow" not in found._jdf.queryExecution().executedPlan().toString()


def test_near_duplicates_match_all_pairs(spark):
    rng, texts = random.Random(3), []
    for group in range(12):
        base = words(group, 80)
        texts += [" ".join(rng.choice(base) if rng.random() < rate else w for w in base) for rate in (0, 0.01, 0.02, 0.04, 0.08)]
    sets = [{tuple(t.split()[i : i + 5]) for i in range(76)} for t in texts]
    label = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((label[a], label[b]))
                label = [low if x == high else x for x in label]
    got = near_dedup.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == dict(enumerate(label))


def test_only_the_first_document_keeps_a_passage(spark, odd_docs, no_docs):
    passage = words(9, 70)
    texts = [" ".join([*words(10 + i, 20 * i), *passage, *words(20 + i, 5)]) for i in range(4)] + [" ".join(passage[:49])]
    got = repeated_passages.remove_repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: (r.n_words, r.n_removed) for r in got.collect()} == {0: (75, 0), 1: (95, 70), 2: (115, 70), 3: (135, 70), 4: (49, 0)}
    odd = repeated_passages.remove_repeated_passages(odd_docs).filter("n_removed > 0").collect()
    assert {(r.doc_id, r.n_removed) for r in odd} == {(6, 119), (7, 120)}
    assert repeated_passages.remove_repeated_passages(no_docs).count() == 0


@pytest.mark.parametrize("digest", [exact_dedup.sha256, lambda text: F.lit("same")])
def test_exact_copies_even_if_all_digests_collide(spark, tmp_path, digest):
    rows = [(5, "a b"), (3, "ab"), (4, "a\nb "), (7, None), (6, " "), (8, "b a"), (9, "é")]
    path = str(tmp_path / "docs")
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(path)
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_dedup.exact_duplicates(spark, path, digest).collect()}
    assert got == {5: (4, 3, False), 3: (4, 3, False), 4: (4, 3, True), 7: (6, 2, False), 6: (6, 2, True), 8: (8, 1, True), 9: (9, 1, True)}


def test_the_digest_index_recognises_copies_of_earlier_runs(spark, tmp_path):
    landing, index, checkpoint = (str(tmp_path / name) for name in ("landing", "index", "checkpoint"))
    for doc in (2, 1):
        spark.createDataFrame([(doc, "same text")], "doc_id long, text string").write.mode("append").parquet(landing)
        exact_dedup.update_index(exact_dedup.document_stream(spark, landing), index, checkpoint)
    assert [(r.keep_id, r.group_size) for r in exact_dedup.read_index(spark, index).collect()] == [(1, 2)]


def test_language_backs_off_to_character_sequences(spark, odd_docs, no_docs):
    train = spark.createDataFrame(
        [(1, "the cat and the dog and the thing", "en"), (2, "der hund und die katze und das ding", "de"), (3, None, "en"), (4, "x", None)],
        "doc_id long, text string, lang string",
    )
    model = language_id.fit(train, entries=1000)
    ask = spark.createDataFrame([(1, "and the cat"), (2, "hunde katzen"), (3, "12 !?"), (4, None), (5, "")], "doc_id long, text string")
    got = {r.doc_id: r.lang_pred for r in language_id.identify(ask, model).collect()}
    assert got == {1: "en", 2: "de", 3: "und", 4: "und", 5: "und"}
    assert language_id.identify(odd_docs, language_id.fit(no_docs)).filter("lang_pred != 'und'").count() == 0


def test_gapped_insults_are_found(spark, no_docs):
    # Made-up sentences; "stupid" and "moron" stand for insults.
    rng, rows = random.Random(5), []
    for i in range(300):
        text = rng.sample(words(30, 300), 12)
        toxic = i % 3 == 0
        rows.append((i, " ".join(text[:6] + ([rng.choice(["stupid", "moron"])] if toxic else []) + text[6:]), int(toxic)))
    model = toxicity.fit(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    ask = ["you Stupid thing", "you stu*pid thing", "you m o r o n", "quite a nice day", "", None]
    scored = toxicity.score(spark.createDataFrame(list(enumerate(ask)), "doc_id long, text string"), model)
    got = [r.score for r in scored.orderBy("doc_id").collect()]
    assert min(got[:3]) > max(got[3:]) and all(0 <= s <= 1 for s in got)
    nobody = toxicity.fit(no_docs.withColumn("toxic", F.lit(1)))
    assert toxicity.score(no_docs, nobody).count() == 0


def test_expected_grade_follows_the_ratings(spark, odd_docs, no_docs):
    # Made-up ratings: the word in the middle decides.
    rows = [(i, f"w{i} {('bad', 'fair', 'good')[i % 3]} x{i}", i % 3) for i in range(150)] + [(999, None, 1)]
    model = quality.fit(spark.createDataFrame(rows, "doc_id long, text string, grade int"))
    ask = spark.createDataFrame([(0, "a bad b"), (1, "a fair b"), (2, "a good b")], "doc_id long, text string")
    got = quality.grade(ask, model).orderBy("doc_id").collect()
    assert got[0].expected_grade < got[1].expected_grade < got[2].expected_grade
    assert all(r.at_least[0] >= r.at_least[1] for r in got)
    assert quality.grade(odd_docs, quality.fit(no_docs.withColumn("grade", F.lit(1)))).count() == 11


def test_lines_common_to_a_site_go(spark, no_docs):
    rows = [(i, f"Menu\n\nown line {i}\nMenu ", "a") for i in range(20)] + [(20 + i, f"Menu\nother {i}", "b") for i in range(3)]
    rows += [(30, None, "a"), (31, "Menu", None)]
    got = {r.doc_id: (r.text, r.removed_lines) for r in line_dedup.drop_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert got[4] == ("\nown line 4", 2) and got[21] == ("other 1", 1) and got[30] == (None, 0) and got[31] == ("Menu", 0)
    assert line_dedup.drop_boilerplate(no_docs).count() == 0


def test_urls_are_judged_by_the_list_of_their_day(spark):
    changes = spark.createDataFrame(
        [("Spam.example", True, "2024-01-10"), ("spam.example", False, "2024-02-10"), ("ok.example/ads", True, "2024-01-01"), (None, True, "2024-01-01")],
        "entry string, listed boolean, changed_at string",
    ).withColumn("changed_at", F.to_timestamp("changed_at"))
    asked = [
        ("https://www.spam.example/x?y", "2024-01-10", "spam.example"), ("http://spam.example:80", "2024-02-10", None),
        ("http://spam.example", "2024-01-09", None), ("http://ok.example/ads/1.html#a", "2024-05-01", "ok.example/ads"),
        ("http://ok.example/adsense", "2024-05-01", None), (None, "2024-01-10", None), ("", "2024-01-10", None), ("http://spam.example", None, None),
    ]
    captures = spark.createDataFrame(asked, "url string, fetched_at string, expected string").withColumn("fetched_at", F.to_timestamp("fetched_at"))
    got = url_filters.judge_captures(captures, changes).collect()
    assert len(got) == len(asked) and all(r.blocked_by == r.expected and r.blocked == (r.expected is not None) for r in got)


def test_benchmark_items_are_found_and_clean_texts_left_alone(spark, odd_docs, no_docs):
    item = words(40, 40)
    edited = item[:20] + ["other"] + item[21:]
    texts = [words(41, 300) + item + words(42, 9), edited, words(43, 400), item[:15] + words(44, 50), None]
    docs = spark.createDataFrame([(i, " ".join(t) if t else None) for i, t in enumerate(texts)], "doc_id long, text string")
    items = spark.createDataFrame([(1, " ".join(item).upper()), (2, "too short"), (None, "x"), (3, None)], "item_id long, text string")
    got = {(r.doc_id, r.item_id): (r.start, r.words, round(r.similarity, 2)) for r in decontamination.leaks(docs, items).collect()}
    assert got[0, 1] == (300, 40, 1.0) and set(got) == {(0, 1), (1, 1)} and got[1, 1][2] >= 0.75
    assert decontamination.leaks(odd_docs, items).count() == 0 and decontamination.leaks(no_docs, items).count() == 0


def test_benchmark_items_with_distant_fingerprints_are_found(spark):
    # One edited word of 40 leaves a similarity of 0.76; these items' fingerprints then differ in 16 to 19 bits.
    items = {i: words(i, 40) for i in (1030, 1032, 1037, 1043, 1127)}
    table = lambda name, texts: spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], f"{name} long, text string")
    edited = {i: item[:20] + ["other"] + item[21:] for i, item in items.items()}
    found = decontamination.leaks(table("doc_id", edited), table("item_id", items)).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, i) for i in items}


@pytest.mark.skipif(not os.path.exists(MODEL), reason="needs a SentencePiece model in TOKENIZER_DIR")
def test_pieces_decode_exactly_and_repeat(spark, odd_docs, no_docs):
    import sentencepiece

    texts = ["Hello  world\n\n tabs\tand ▁ marks ", "日本語 🙂 é", " ", "", None, "a" * 3000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").unionByName(odd_docs.select("doc_id", "text"))
    runs = [pieces.decode(pieces.encode(docs.repartition(n), MODEL), MODEL).collect() for n in (1, 5)]
    assert all(r.decoded == r.text for r in runs[0])
    first, second = ({(r.doc_id, r.text): r.pieces for r in run} for run in runs)
    assert first == second
    model = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    assert model.decode(first[1, texts[1]]) == texts[1]
    assert pieces.encode(no_docs, MODEL).count() == 0


def test_the_pipeline_keeps_clean_documents(spark, tmp_path):
    common = words(50, 12)
    rows = [(i, " ".join(["the", *common, *words(60 + i, 80)]), "en", "s", 1) for i in range(12)]
    rows += [(20, rows[0][1] + " end", "en", "s", 1), (21, "123 456", "en", "s", 1), (22, None, "en", "s", None)]
    folder = str(tmp_path)
    docs = spark.createDataFrame(rows, SCHEMA)
    spark.createDataFrame([(1, " ".join(rows[3][1].split()[20:60]))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == SCHEMA_COLUMNS, name
    assert sorted(r.doc_id for r in docs.collect()) == [i for i in range(12) if i != 3]


def test_a_document_copied_all_over_a_site_is_not_lost(spark, tmp_path):
    rows = [(i, "copied line one\ncopied line two", "en", "s", 1) for i in range(15)] + [(20 + i, f"page {i}", "en", "s", 1) for i in range(5)]
    kept = corpus_pipeline.without_boilerplate(spark, spark.createDataFrame(rows, SCHEMA), str(tmp_path))
    assert {r.doc_id: r.text for r in kept.collect()} == {i: text for i, text, *_ in rows}


def test_edited_copies_of_an_article_leave_one_whole_copy(spark, tmp_path):
    article = [" ".join(words(100 + k, 12)) for k in range(20)]
    page = lambda i: "\n".join(["Home About Contact", *(" ".join(words(200 + 9 * i + k, 12)) for k in range(4))])
    copy = lambda i: "\n".join(["Home About Contact", *article[: i % 20], " ".join(words(5000 + i, 12)), *article[i % 20 + 1 :]])
    rows = [(i, copy(i) if i < 12 else page(i), "en", "s", 1) for i in range(200)]
    docs = corpus_pipeline.without_boilerplate(spark, spark.createDataFrame(rows, SCHEMA), str(tmp_path))
    got = {r.doc_id: r.text for r in corpus_pipeline.one_of_each(spark, docs, str(tmp_path)).collect()}
    assert got == {i: text.removeprefix("Home About Contact\n") for i, text, *_ in rows if i == 0 or i >= 12}


def test_short_texts_in_a_long_frame_are_no_copies(spark, tmp_path):
    frame = [" ".join(words(300 + k, 12)) for k in range(20)]
    own = {i: " ".join(words(400 + i, 12)) for i in range(30)}
    rows = [(i, "\n".join([*frame, text]), "en", "s", 1) for i, text in own.items()]
    docs = corpus_pipeline.without_boilerplate(spark, spark.createDataFrame(rows, SCHEMA), str(tmp_path))
    got = {r.doc_id: r.text for r in corpus_pipeline.one_of_each(spark, docs, str(tmp_path)).collect()}
    assert got == own | {0: rows[0][1]}


def test_columns_named_like_results_are_replaced_and_kept_by_the_pipeline(spark, tmp_path):
    docs = spark.createDataFrame([(i, f"the cat {i} sat\non the mat", "en", "s", 1) for i in range(4)], SCHEMA)
    clashing = docs
    for name in ("score", "predicted", "lang_pred", "removed_lines", "expected_grade", "at_least", "pieces", "decoded", "component"):
        clashing = clashing.withColumn(name, F.lit(7))
    model = language_id.fit(clashing)
    assert {r.lang_pred for r in language_id.identify(clashing, model).collect()} == {"en"}
    assert line_dedup.drop_boilerplate(clashing).agg(F.sum("removed_lines")).first()[0] == 4
    nobody = toxicity.fit(clashing.limit(0).withColumn("toxic", F.lit(1)))
    assert toxicity.score(clashing, nobody).filter("score BETWEEN 0 AND 1").count() == 4
    grades = quality.fit(clashing.limit(0).withColumn("grade", F.lit(1)))
    assert quality.grade(clashing, grades).filter("expected_grade = 7").count() == 0
    kept = corpus_pipeline.known_language(spark, clashing, str(tmp_path))
    assert kept.columns == clashing.columns and kept.filter("score = 7").count() == 4
    captures = spark.createDataFrame([("http://a.example", 1, 2)], "url string, blocked int, blocked_by int").withColumn("fetched_at", F.current_timestamp())
    none = spark.createDataFrame([], "entry string, listed boolean, changed_at timestamp")
    assert [r.blocked for r in url_filters.judge_captures(captures, none).collect()] == [False]


def test_without_any_known_language_all_documents_stay(spark, tmp_path):
    docs = spark.createDataFrame([(i, f"some text {i}", None, "s", 1) for i in range(5)], SCHEMA)
    assert corpus_pipeline.known_language(spark, docs, str(tmp_path)).count() == 5


def test_a_repeated_word_is_no_benchmark_item(spark):
    item = ["no"] * 20 + words(70, 20)
    docs = spark.createDataFrame([(1, " ".join(["no"] * 60)), (2, " ".join(item))], "doc_id long, text string")
    items = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    assert [(r.doc_id, r.similarity) for r in decontamination.leaks(docs, items).collect()] == [(2, 1.0)]


@pytest.mark.parametrize("group_words", [repeated_passages.GROUP_WORDS, 2000, 60])
def test_removed_passages_equal_brute_force(spark, group_words):
    rng, passages = random.Random(6), [words(80 + k, 90) for k in range(4)]
    texts = []
    for i in range(40):
        parts = [words(600 + i, rng.randint(0, 30))]
        for passage in rng.sample(passages, 2):
            start = rng.randint(0, 40)
            parts += [passage[start : start + rng.randint(30, 90)], words(700 + 7 * i, rng.randint(0, 5))]
        texts.append([w for part in parts for w in part])
    first: dict[tuple, int] = {}
    for i, text in enumerate(texts):
        for at in range(len(text) - 49):
            first.setdefault(tuple(text[at : at + 50]), i)
    kept = {}
    for i, text in enumerate(texts):
        covered = {k for at in range(len(text) - 49) if first[tuple(text[at : at + 50])] < i for k in range(at, at + 50)}
        kept[i] = " ".join(w for k, w in enumerate(text) if k not in covered)
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string").repartition(4)
    assert {r.doc_id: r.kept_text for r in repeated_passages.remove_repeated_passages(docs, group_words).collect()} == kept


def test_exact_groups_equal_brute_force(spark, tmp_path):
    rng = random.Random(9)
    texts = ["".join(rng.choice("ab \n\u00a0") for _ in range(rng.randint(0, 6))) for _ in range(200)]
    groups: dict[str, list[int]] = {}
    for i, text in enumerate(texts):
        groups.setdefault("".join(c for c in text if c not in " \t\n\x0b\x0c\r"), []).append(i)
    want = {i: (max(g, key=lambda k: (len(texts[k]), -k)), len(g)) for g in groups.values() for i in g}
    path = str(tmp_path / "docs")
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3).write.parquet(path)
    assert {r.doc_id: (r.keep_id, r.group_size) for r in exact_dedup.exact_duplicates(spark, path).collect()} == want


def test_long_lists_are_not_broadcast(spark):
    lists = spark.createDataFrame([(1, list(range(8))), (2, None), (3, [])], "site long, lines array<long>")
    plan = lambda most: small_side(lists, most)._jdf.queryExecution().analyzed().toString()
    assert "broadcast" in plan(11) and "broadcast" not in plan(10)


def test_boilerplate_equals_brute_force(spark):
    rng = random.Random(10)
    pages = [(i, "\n".join(rng.choice("abcdefghij") * 3 for _ in range(rng.randint(1, 4))), f"s{i % 3}") for i in range(90)]
    got = {r.doc_id: r.text for r in line_dedup.drop_boilerplate(spark.createDataFrame(pages, "doc_id long, text string, source string"), max_ratio=0.3).collect()}
    for i, text, site in pages:
        own = [set(t.split("\n")) for _, t, s in pages if s == site]
        assert got[i] == "\n".join(line for line in text.split("\n") if sum(line in p for p in own) <= 0.3 * len(own))


SCHEMA_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
