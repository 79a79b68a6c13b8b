"""Every document operator against a plain version of it, on odd rows, on an empty table and on generated documents."""

import os
import random
from collections import Counter

import brute
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from trailsight.llm import (decontaminate, language, language_model, line_dedup, near_duplicates, packing, quality, queries,
                            repeats, toxicity, warc)
from trailsight.llm.columns import id_remainder
from trailsight.llm.exchange import range_bounds

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def rows(df):
    return Counter(map(tuple, df.collect()))


@pytest.fixture(scope="module")
def corpus(spark, sf0001):
    return [tuple(r) for r in queries.table(spark, sf0001, "documents").select("doc_id", "text").collect()]


def test_shared_lines(odd_frame, odd_docs):
    out = line_dedup.drop_common_lines(odd_frame)
    assert out.columns == [*odd_frame.columns, "n_lines_", "n_dropped"]
    assert rows(out.select("doc_id", "n_lines_", "n_dropped", F.sha2("text", 256))) == Counter(brute.without_shared_lines(odd_docs))


def test_near_duplicates(odd_frame, odd_docs):
    assert rows(near_duplicates.group_near_duplicates(odd_frame)) == Counter(brute.near_duplicates(odd_docs))


def test_near_duplicates_of_many_copies_stay_one_group(spark):
    words = [f"word{i}" for i in range(60)]
    docs = [(i, " ".join(words[:i % 50] + [f"own{i}"] + words[i % 50 + 1:])) for i in range(300)]
    groups = near_duplicates.group_near_duplicates(spark.createDataFrame(docs, "doc_id long, text string"))
    assert rows(groups) == Counter(brute.near_duplicates(docs))


def test_near_duplicates_meet_across_partitions(spark):
    parts = spark.conf.get("spark.sql.shuffle.partitions")
    words = [f"word{i}" for i in range(60)]
    docs = [(1, " ".join(words)), (2, " ".join(words[:-1]))]
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        groups = rows(near_duplicates.group_near_duplicates(spark.createDataFrame(docs, "doc_id long, text string")))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", parts)
    assert groups == Counter(brute.near_duplicates(docs))


def test_near_duplicates_behind_look_alikes_are_found(spark):
    draw, template = random.Random(3), [f"word{i}" for i in range(200)]
    docs = []
    for i in range(400):  # made-up variants of one text; most pairs are just too different to be linked
        words = list(template)
        for k in draw.sample(range(200), draw.randint(4, 7)):
            words[k] = f"own{i}"
        docs.append((i, " ".join(words)))
    groups = near_duplicates.group_near_duplicates(spark.createDataFrame(docs, "doc_id long, text string"))
    assert rows(groups) == Counter(brute.near_duplicates(docs))


def test_look_alikes_that_meet_several_times_are_compared_once():
    marks = np.random.default_rng(1).integers(0, 256, (3, near_duplicates.VALUES)).astype(np.uint8)
    near = marks[0].copy()
    near[:18] += 1  # three quarters are left
    signature = {1: marks[0], 2: near, 3: marks[1], 4: marks[2]}
    cells = [(10, 1), (10, 2), (10, 3), (20, 1), (20, 2), (20, 4), (30, 3), (30, 4)]
    batch = pa.RecordBatch.from_pylist([{"doc": d, "label": d, "marks": signature[d].tobytes(), "cell": c} for c, d in cells])
    met = [(r["doc"], r["label"], r["cell"]) for out in near_duplicates._alike_in_cells(75)([batch]) for r in out.to_pylist()]
    assert sorted(d for d, _, _ in met) == [1, 1, 2, 2] and len({c for _, _, c in met}) == 1


def test_one_row_of_each_group_stays(spark):
    text = " ".join(f"word{i}" for i in range(30))
    docs = spark.createDataFrame([(None, text), (4, text), (3, text), (3, text), (3, "another text"), (None, "third"), (None, "third")], "doc_id long, text string")
    assert rows(near_duplicates.drop_near_duplicates(docs)) == Counter([(3, text), (3, "another text"), (None, "third")])


def test_connected_follows_chains(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(90, 80)], "a long, b long")
    assert rows(near_duplicates.connected(links)) == Counter([(i, 1) for i in range(2, 41)] + [(90, 80)])


def test_repeated_passages(odd_frame, odd_docs):
    for batch_bytes in (1 << 30, 20_000):  # one batch, and several that have to ask each other
        out = repeats.remove_repeats(odd_frame, batch_bytes=batch_bytes).select(
            "doc_id", "n_bytes", F.col("n_bytes") - F.length("kept"), F.size("removed"), F.sha2("kept", 256))
        assert rows(out) == Counter(brute.without_repeats(odd_docs))


def test_chosen_suffixes_fall_evenly_into_the_ranges():
    letters = np.random.default_rng(1).integers(97, 123, 200_000, np.uint8).tobytes().decode()  # made up for the test
    question = repeats._examine(pa.table({"doc_id": [1], "text": [letters]}), [], 50)
    sizes = np.diff(range_bounds(question.hashes, 50))
    assert sizes.max() < 2 * sizes.mean()


@pytest.mark.parametrize("block_bytes", [1 << 30, 300])
def test_benchmark_passages(spark, odd_frame, odd_docs, block_bytes):
    quick = odd_docs[6][1]
    items = [("1", quick), ("2", "two words"), ("3", "One"), ("3", "liquid"), ("4", ""), ("5", None), ("6", " ".join(quick.split()[2:16])),
             ("7", "nowhere to be found")]
    marked, name = decontaminate.match_benchmark(odd_frame, spark.createDataFrame(items, "item_id string, text string"), block_bytes=block_bytes)
    found = F.col(name)
    names = F.array_sort(F.array_distinct(found["matches"]["item_id"]))
    out = marked.select("doc_id", found["n_words"], decontaminate.words_hit(found["matches"]), F.size(names),
                        F.sha2(F.array_join(names, ","), 256), decontaminate.is_contaminated(found))
    assert rows(out) == Counter(brute.contamination(odd_docs, [i for i in items if i[1]]))


def test_longest_match_spans_several_windows(spark):
    words = " ".join(f"w{i}" for i in range(40))
    marked, name = decontaminate.match_benchmark(spark.createDataFrame([(1, "before it " + words + " after")], "doc_id long, text string"),
                                                 spark.createDataFrame([("a", words)], "item_id string, text string"))
    assert [tuple(m) for m in marked.first()[name]["matches"]] == [("a", 0, 2, 40)]


def test_quality_counts(odd_frame, odd_docs):
    judged = quality.judge_quality(odd_frame)
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assert rows(judged.select("doc_id", *counts)) == Counter((d, *brute.quality_counts(t)) for d, t in odd_docs)
    assert not judged.where("base_failed and kept").count()


def test_quality_drops_what_is_unusual_for_its_source(spark):
    # made up: ordinary prose, and one text full of signs
    docs = [(i, " ".join(f"word{(i * j) % 991}" for j in range(1, 40)), "en", "a") for i in range(1, 200)] + [
        (0, " ".join(f"word{j}###" for j in range(40)), "en", "a")]
    judged = quality.judge_quality(spark.createDataFrame(docs, "doc_id long, text string, lang string, source string"))
    assert [r["doc_id"] for r in judged.where("not base_failed and not kept").collect()] == [0]


def test_token_probabilities(odd_frame, odd_docs):
    for batch_bytes in (1 << 30, 20_000):
        held_out = id_remainder(F.col("doc_id"), 7) == 2
        out = language_model.score_texts(odd_frame, ~held_out, batch_bytes=batch_bytes).select(
            "doc_id", held_out, "n_tokens", "n_known", "train_tokens", F.round("base_score", 4))
        assert rows(out) == Counter((*r[:5], round(r[5], 4)) for r in brute.token_scores(odd_docs))


@pytest.mark.parametrize("order", [2, 3, 4])
def test_scores_are_those_of_a_backoff_automaton(spark, order):
    random.seed(order)
    docs = [(i, " ".join(random.choices("a b c d e F G".split(), k=random.randrange(30)))) for i in range(60)] + [
        (60, None), (61, ""), (62, "new words only"), (63, "a b new c d e"), (64, "a b c " * 500)]
    learn = {d for d, _ in docs if d % 3}
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    for batch_bytes in (1 << 30, 500):
        scored = language_model.score_texts(frame, F.col("doc_id") % 3 != 0, order=order, batch_bytes=batch_bytes)
        assert {r["doc_id"]: r["score"] for r in scored.collect()} == pytest.approx(brute.automaton_scores(docs, learn, order, 20.0))


def test_longer_ngrams_raise_the_score_of_seen_phrases(spark):
    docs = [(i, f"red balloon {i} blue kite {i}") for i in range(50)] + [(100, "red balloon"), (101, "red kite")]
    score = {r["doc_id"]: r for r in language_model.score_texts(spark.createDataFrame(docs, "doc_id long, text string"), F.col("doc_id") < 100).collect()}
    assert score[100]["base_score"] == pytest.approx(score[101]["base_score"])
    assert score[101]["score"] < score[100]["score"] < 0


def test_packing_is_lossless(odd_frame, odd_docs):
    tokenizer = Tokenizer.from_file(VOCABULARY)
    expected = Counter(tuple([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0]) for _, t in odd_docs)
    packed = sorted(packing.pack_documents(odd_frame, VOCABULARY, length=64).collect(), key=lambda r: (r["sequence_id"], r["offset"]))
    place, texts = 0, []
    for r in packed:
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert r["sequence_id"] * 64 + r["offset"] == place and len(ids) == r["length"] <= 64 - r["offset"]
        texts = [*texts, ids] if r["start"] == 0 else [*texts[:-1], texts[-1] + ids]
        assert len(texts[-1]) == r["start"] + r["length"]
        place += r["length"]
    assert Counter(map(tuple, texts)) == expected


def test_hilbert_curve_moves_one_cell_at_a_time():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    path = cells[np.argsort(packing.hilbert_keys(cells, 3))]
    assert (np.abs(np.diff(path, axis=0)).sum(1) == 1).all()


def test_archives_round_trip(spark, tmp_path):
    pages = [(1, "http://a.example/", "<p>x</p>"), (2, None, "<p>x</p>"), (3, "http://b.example/ü \n", ""), (4, "u", None), (5, "u", "é" * 90_000),
             (None, "u", "<p>x</p>")]
    archives = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"file://{tmp_path}")
    records = warc.read_archives(spark, archives)
    out = records.select(warc.page_number(F.col("record_id")), "payload_bytes", "payload_digest", "record_type", warc.page_number(F.col("refers_to")), "error")
    assert rows(out) == Counter(brute.archived([(p, h) for p, _, h in pages]))
    assert {r["payload"].decode() for r in records.where("record_type = 'response'").collect()} == {"<p>x</p>", "", "é" * 90_000}


def test_damaged_records_are_reported():
    # made up: a good record, then one cut short and one with another payload
    good = warc._record(1, "http://a.example/", b"hello", None, "2026-01-01T00:00:00Z")
    assert warc.parse_record(good)["error"] is None
    assert "not as long" in warc.parse_record(good[:-6])["error"]
    assert "digest" in warc.parse_record(good.replace(b"hello", b"jello"))["error"]


def test_languages_of_held_out_documents(spark, sf0001, odd_frame):
    docs = queries.table(spark, sf0001, "documents").join(queries.language_of_documents(spark, sf0001), "doc_id")
    right, n = docs.where("held_out and lang is not null").agg(F.count_if(F.col("lang") == F.col("lang_pred")), F.count("*")).first()
    assert right >= 0.95 * n
    unknown = odd_frame.select("text", language.predict_language(spark, language.learn_languages(odd_frame), F.col("text")).alias("p")).collect()
    assert all((r["p"]["lang"] == "und") == (not any(c.isalpha() for c in r["text"] or "")) for r in unknown)


def test_obfuscated_words_are_restored(spark):
    # made up: mild insults, plain and in disguise
    plain = [(i, f"you are right and a number of trains said to be late on day {i} run", 0) for i in range(80)]
    rude = [(100 + i, f"you are an idiot and a moron said number {i}", 1) for i in range(40)]
    model = toxicity.learn_toxicity(spark.createDataFrame(plain + rude, "doc_id long, text string, toxic int"))
    texts = ["such an 1d10t", "i d i o t", "what a mooooron", "M0R0N", "a fine day", "", None]
    scored = spark.createDataFrame([(t,) for t in texts], "text string").select("text", toxicity.toxicity(spark, model, F.col("text")).alias("s")).collect()
    assert [r["s"] >= 0.5 for r in scored] == [True] * 4 + [False] * 3


def test_toxicity_is_learned_from_every_text(spark):
    # made up: 20,000 clean texts, and one mild insult that is in 40 of 10,000 rude ones
    i = F.col("id")
    docs = spark.range(30_000).select(i.alias("doc_id"), F.concat(F.when(i < 20_000, "fine day ").when(i < 20_040, "nitwit ").otherwise("moron "), i).alias("text"))
    labels = docs.select("doc_id", (F.col("doc_id") >= 20_000).cast("int").alias("toxic"))
    model = toxicity.learn_toxicity(docs.union(docs), labels)
    assert (model.letters["day"], model.letters["  n"], model.letters["  m"]) == (20_000, 40, 9_960)
    assert model.score("what a nitwit") > 0.9 and model.score("a fine day") < 0.1


def test_markers_are_those_of_a_one_by_one_choice(spark):
    rng = random.Random(1)
    texts = [{f"w{min(rng.randrange(60), rng.randrange(60)):02}" for _ in range(rng.randrange(4))} for _ in range(600)]
    strong, left, chosen = Counter(c for t in texts for c in t), list(texts), set()
    while counts := Counter(c for t in left for c in t):
        best = max(counts, key=lambda c: (counts[c], c))
        if counts[best] < 5:
            break
        chosen.add(best)
        left = [t for t in left if best not in t]
    found = spark.createDataFrame([(sorted(t), 1) for t in texts], "found array<string>, n long")
    # with so many texts in all, none of the candidates is common enough to be chosen beforehand
    assert set(toxicity._choose_markers(found, 1_000_000, strong, 5)) == chosen and len(chosen) > 20


def test_empty_tables(spark, odd_frame, tmp_path):
    none = odd_frame.limit(0)
    items = spark.createDataFrame([], "item_id string, text string")
    assert language.learn_languages(none) is None
    assert toxicity.learn_toxicity(none.withColumn("toxic", F.lit(1))).score("text") == 0
    for out in (line_dedup.drop_common_lines(none), near_duplicates.drop_near_duplicates(none), decontaminate.drop_contaminated(none, items),
                quality.judge_quality(none), repeats.remove_repeats(none), packing.pack_documents(none, VOCABULARY),
                language_model.score_texts(none, F.lit(True))):
        assert out.count() == 0
    assert decontaminate.drop_contaminated(odd_frame, items).count() == odd_frame.count()


def test_whole_tables(spark, sf0001, corpus):
    assert rows(queries.near_duplicate_groups(spark, sf0001)) == Counter(brute.near_duplicates(corpus))
    assert rows(queries.repeated_passages(spark, sf0001)) == Counter(brute.without_repeats(corpus))
    assert rows(queries.shared_line_removal(spark, sf0001)) == Counter(brute.without_shared_lines(corpus))


def test_columns_named_like_helpers_survive_decontamination(spark):
    docs = spark.createDataFrame([(1, "a text", "mine")], "doc_id long, text string, benchmark_matches0 string")
    items = spark.createDataFrame([("i", "another text")], "item_id string, text string")
    assert [tuple(r) for r in decontaminate.drop_contaminated(docs, items).collect()] == [(1, "a text", "mine")]


def test_one_more_document_hardly_moves_a_limit(spark):
    # made-up ratios: a language with 500 ordinary documents, and a source that has 99 or 100 with many signs
    def limit(n):
        rows = [("en", "web", 1000, i % 5, 5000, 0, 10) for i in range(500)] + [("en", "code", 1000, 300 + i % 50, 5000, 0, 10) for i in range(n)]
        measured = spark.createDataFrame(rows, "lang string, source string, n_words long, n_symbols long, word_chars long, n_dup_lines long, n_lines long")
        return quality.adaptive_limits(measured).where("source = 'code'").first()["limits"]["symbol_ratio_limit"]

    assert abs(limit(99) - limit(100)) < 0.01 and 0.1 < limit(99) < limit(400)
