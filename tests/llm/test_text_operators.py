"""Operators on text corpora, against libraries, brute force and small cases with a known answer."""

import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from basketry.llm import contamination, language_model, near_duplicates, personal_data, piece_encoding, quality_rules, token_counting, tool_calls, toxicity
from basketry.llm.quality_scores import isotonic

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# All texts are made up for these tests.
ODD_TEXTS = [
    "", " ", "\n\n a  b", "<s> </s> <0x41>", "日本語 \U0001f600\U0001f600é", "ab" * 700, "▁a ▁", "tab\tand\r\nlines",
    "one two three four five six seven eight nine " * 4, "#a $b %c | d", None,
]
LONG = " ".join(f"word{i % 97}x{i % 89}" for i in range(300))


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i, t, "kept") for i, t in enumerate(ODD_TEXTS)] + [(3, ODD_TEXTS[3], "kept"), (None, "no id", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, id string")


def test_encoder_and_counter_match_the_library():
    encoder = piece_encoding.PieceEncoder(piece_encoding.model_path())
    counter = token_counting.CountingTransducer(piece_encoding.model_path())
    library = encoder.vocabulary.processor
    texts = [t for t in ODD_TEXTS if t is not None] + [LONG]
    for text, count in zip(texts, counter.count(texts), strict=True):
        ids = np.frombuffer(encoder.encode(text), np.int32)
        assert ids.tolist() == library.encode(text)
        assert count == len(ids)
        assert encoder.decode(ids, np.array([0, len(ids)]))[0].decode() == library.decode(ids.tolist())


def test_encoding_keeps_every_row(odd_docs):
    rows = piece_encoding.encode_texts(odd_docs, piece_encoding.model_path()).collect()
    assert Counter(r.doc_id for r in rows) == Counter(r.doc_id for r in odd_docs.collect())
    assert all(r.decoded == "" for r in rows if r.doc_id in (0, len(ODD_TEXTS) - 1))


def test_statistics_match_brute_force(odd_docs):
    texts = {r.doc_id: r.text or "" for r in odd_docs.collect()}
    for row in quality_rules.text_statistics(odd_docs, keep=("doc_id",)).collect():
        words = WORD.findall(texts[row.doc_id])
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        often = Counter(windows)
        repeated = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 8)}
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", texts[row.doc_id]))


def test_rules_drop_noise_and_keep_clean_texts(spark):
    clean = [(i, " ".join(f"w{(i * 7 + k) % 61}" for k in range(40)), 1) for i in range(60)]
    noise = [(100 + i, " ".join(f"w{(i * 5 + k) % 61}&&" for k in range(40)), 0) for i in range(40)]
    docs = spark.createDataFrame(clean + noise, "doc_id long, text string, quality int")
    labels = docs.drop("text")
    kept = quality_rules.keep_good_documents(docs.withColumn("a.b", F.lit(1)).withColumn("label", F.lit("x")), labels)
    assert kept.columns == ["doc_id", "text", "quality", "a.b", "label"]
    assert {r.doc_id for r in kept.collect()} == set(range(60))
    assert quality_rules.keep_good_documents(docs.limit(0), labels).count() == 0


def test_leaks_in_long_texts_are_found_and_others_left(spark):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu"
    docs = spark.createDataFrame([(1, f"{LONG} {item.upper()}. {LONG}"), (2, LONG), (3, None), (4, item[:30])], "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in contamination.find_leaks(docs, items).collect()] == [(1, 7)]
    assert {r.doc_id for r in contamination.drop_leaked(docs, items).collect()} == {2, 3, 4}
    assert contamination.find_leaks(docs, items.limit(0)).count() == 0


def test_near_copies_share_a_class(spark):
    near = LONG.replace("word5x5 ", "other ", 1)
    rows = [(5, LONG), (6, LONG), (7, near), (8, "short text"), (9, "short text"), (10, None), (11, " ".join(reversed(LONG.split())))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert found == {5: 5, 6: 5, 7: 5, 8: 8, 9: 8, 10: 10, 11: 11}
    kept = near_duplicates.drop_near_duplicates(docs.union(docs).selectExpr("*", "'own' AS node", "1 AS `a.b`"))
    assert kept.columns == ["doc_id", "text", "node", "a.b"]
    assert sorted((r.doc_id, r.node) for r in kept.collect()) == [(5, "own"), (8, "own"), (10, "own"), (11, "own")]
    assert near_duplicates.drop_near_duplicates(docs.limit(0)).count() == near_duplicates.near_duplicate_classes(docs.limit(0)).count() == 0


def test_texts_without_own_id_stay(spark):
    rows = [(None, "one text"), (None, "another text"), (None, "another text"), (1, "a third text"), (1, "text number four"), (None, "a third text")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [(r.doc_id, r.text) for r in near_duplicates.drop_near_duplicates(docs).collect()]
    assert Counter(kept) == Counter([(None, "one text"), (None, "another text"), (1, "a third text"), (1, "text number four")])
    assert near_duplicates.near_duplicate_classes(docs).select("component").distinct().count() == 4


def test_all_links_of_near_copies_are_counted(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_BLOCK", 15)
    words = LONG.split()
    texts = [" ".join(f"new{i}" if i * 6 <= k <= i * 6 + i % 10 * 4 else w for k, w in enumerate(words)) for i in range(40)]
    shingles = [{tuple(t.split()[k : k + 5]) for k in range(len(words) - 4)} for t in texts]
    links = [sum(len(a & b) >= 0.8 * len(a | b) for b in shingles) - 1 for a in shingles]
    assert 0 < min(links) < max(links)
    docs = spark.createDataFrame([*enumerate(texts), (40, "a pair"), (41, "a pair")], "doc_id long, text string")
    found = {r.doc_id: r.n_links for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert found == dict(enumerate(links)) | {40: 1, 41: 1}


def test_copies_of_a_similar_text_are_links_too(spark):
    near = LONG.replace("word5x5 ", "other ", 1)
    docs = spark.createDataFrame([(0, near), *[(i, LONG) for i in range(1, 4)]], "doc_id long, text string")
    assert {r.n_links for r in near_duplicates.near_duplicate_classes(docs).collect()} == {3}


def test_marks_hold_all_keys_and_few_others(spark):
    rows = spark.range(-3000, 3000).select(F.xxhash64("id").alias("node"), "id", F.lit("own").alias("a.b"))
    marked = near_duplicates._marked(rows, F.col("node"), rows.where("id % 10 = 0").select("node"), "marked")
    assert marked.columns == ["node", "id", "a.b", "marked"] and marked.count() == 6000
    assert marked.where("id % 10 = 0 and marked").count() == 600
    assert marked.where("id % 10 != 0 and marked").count() < 5


def test_personal_data_is_found_and_replaced():
    text = "Mail a.b@example.com or +1 (202) 555-0143, host 10.0.0.300, card 4111 1111 1111 1111, password=abcdefgh1"
    spans = personal_data.find_spans(text)
    assert [text[a:b] for _, a, b in spans] == ["a.b@example.com", "4111 1111 1111 1111", "+1 (202) 555-0143", "abcdefgh1"]
    assert personal_data.redact(text, spans) == "Mail <EMAIL> or <PHONE>, host 10.0.0.300, card <CARD>, password=<SECRET>"
    assert personal_data.find_spans(None) == personal_data.find_spans("") == []


def test_tool_calls_are_ordered_and_validated(spark):
    messages = [
        (1, 1, "tool_call", '{"id":"b","name":"add","arguments":{"y":"2","x":1},"after":"a"}'),
        (1, 2, "tool_call", '{"id":"a","name":"add","arguments":{"x":1}}'),
        (1, 3, "tool_result", '{"id":"b","content":3}'),
        (1, None, "tool_call", "no JSON"),
        (None, 1, None, None),
    ]
    schema = {"add": {"x": ("integer", True), "y": ("integer", False)}}
    found = tool_calls.link_tool_calls(spark.createDataFrame(messages, "conv_id long, turn long, role string, text string"), schema)
    first, second = found.orderBy("depth").collect()
    assert (first.id, first.errors) == ("a", [])
    assert (second.id, second.errors) == ("b", ["y is no integer"])
    assert second.json == '{"arguments":{"x":1,"y":"2"},"content":3,"id":"b","name":"add"}'


def test_repeated_calls_and_results_without_a_call_are_rows(spark):
    # Made up for this test.
    messages = [
        (1, 0, "tool_result", '{"id":"lost","content":"no one asked"}'),
        (1, 1, "tool_call", '{"id":"a","name":"add","arguments":{"x":1}}'),
        (1, 1, "tool_call", '{"id":"a","name":"add","arguments":{"x":1}}'),
        (1, 2, "tool_result", '{"id":"a","content":10}'),
        (1, 3, "tool_call", '{"id":"a","name":"add","arguments":{"x":2},"after":"a"}'),
        (1, 4, "tool_result", '{"id":"a","content":20}'),
        (1, 5, "tool_result", '{"id":"a","content":30}'),
        (1, 6, "tool_call", '{"id":"c","name":"add","arguments":{"x":3},"after":"c"}'),
    ]
    docs = spark.createDataFrame(messages, "conv_id long, turn long, role string, text string")
    found = tool_calls.link_tool_calls(docs, {"add": {"x": ("integer", True)}}).orderBy("turn").collect()
    assert [(r.turn, r.depth, r.id, r.errors, r.json) for r in found] == [
        (0, None, "lost", ["no call"], '{"arguments":null,"content":"no one asked","id":"lost","name":null}'),
        (1, 0, "a", ["id is repeated"], '{"arguments":{"x":1},"content":10,"id":"a","name":"add"}'),
        (3, 1, "a", ["id is repeated"], '{"arguments":{"x":2},"content":20,"id":"a","name":"add"}'),
        (5, None, "a", ["no call", "id is repeated"], '{"arguments":null,"content":30,"id":"a","name":null}'),
        (6, None, "c", ["waits for itself"], '{"arguments":{"x":3},"content":null,"id":"c","name":"add"}'),
    ]


def test_grammar_marks_clauses():
    count = toxicity.ToxicityModel(frozenset(["blorg*"])).counter()
    assert count("the blorgish day") == [1, 0, 0, 0, 0]
    assert count("you idiot") == [1, 1, 0, 0, 0]
    assert count("he said. not an idiot") == [1, 0, 1, 0, 0]
    assert count(None) == count("clean words") == [0] * 5


def test_isotonic_steps_never_fall():
    _, chances = isotonic(np.array([1.0, 2, 3, 4]), np.array([0.0, 3, 1, 4]), np.array([4.0, 4, 4, 4]))
    assert chances.tolist() == [0.0, 0.5, 1.0]


def test_model_probabilities_sum_to_one():
    model = language_model.LogBilinearModel.fresh(np.full(10, 0.1))
    table = model.log_probabilities(np.array([1, 3]), np.array([1, 1]))
    assert np.allclose(np.exp(table).sum(1), 1, atol=1e-5)


def test_language_model_scores_odd_texts(odd_docs):
    rows = language_model.score_texts(odd_docs, odd_docs.where("doc_id = 8")).collect()
    assert len(rows) == odd_docs.count()
    empty = [r for r in rows if r.doc_id in (0, len(ODD_TEXTS) - 1)]
    assert [(r.n_tokens, r.n_known, r.train_tokens) for r in empty] == [(1, 1, 37)] * 2
    assert all(r.score < 0 and r.base_score < 0 for r in rows)


def test_word_hashes_respect_text_bounds():
    from basketry.llm.text_blocks import Words

    found = Words(pa.array(["ab", None, "cd ab", " "]))
    assert found.bounds.tolist() == [0, 1, 1, 3, 3]
    assert found.hashes[0] == found.hashes[2] != found.hashes[1]


def test_model_folder_is_given():
    assert os.path.exists(piece_encoding.model_path())
