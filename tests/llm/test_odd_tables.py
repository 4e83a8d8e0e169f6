"""Every corpus operator on odd rows: nulls in any column, empty and very long texts, repeats, no rows, clashing names."""

from __future__ import annotations

import base64
import json
import os

import pytest
from pyspark.sql import functions as F

from tessera.llm import bpe, chat, embeddings, langid, mixing, quality, simhash, token_files, toxicity, url_rules

LONG = "alpha beta gamma delta " * 60_000
# The last columns carry names that operators use for their results.
DOCS = "doc_id long, text string, lang string, source string, score double, kept boolean, size long, fingerprint string, rate int"
ROWS = [
    (1, "one two three four", "en", "a"), (2, "one two three four", "en", "a"), (2, "one two three four", "en", "a"),
    (3, None, "en", "b"), (4, "", None, None), (5, "  \n ", "de", "b"), (None, "no id here", "en", None),
    (6, LONG, "de", "a"), (7, "été à la plage", "fr", "b"), (8, "12 34 !", "en", "b"),
]


@pytest.fixture(scope="module", params=["odd", "empty"])
def docs(spark, request):
    rows = [(*r, 0.5, True, 7, "x", 1) for r in ROWS] if request.param == "odd" else []
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(1, 1, 0), (2, 0, 1), (2, 1, 1), (None, 1, 1), (3, None, None)], "doc_id long, quality int, toxic int")


@pytest.fixture(scope="module")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]


def ids(df, name="doc_id"):
    return sorted((r[0] for r in df.select(name).collect()), key=str)


def test_toxicity(docs, labels):
    model = toxicity.train(docs, labels)
    scored = toxicity.score_texts(docs, model, ["doc_id"])
    assert ids(scored) == ids(docs)
    assert scored.where("score is null or score < 0 or score > 1").count() == 0
    assert toxicity.drop_toxic(docs, model).columns == docs.columns


def test_quality(docs, labels):
    forest = quality.train(docs, labels)
    judged = quality.judge_texts(docs, forest, ["doc_id"])
    assert ids(judged) == ids(docs)
    assert judged.where("n_words = 0 and kept").count() == 0
    assert quality.drop_poor(docs, forest).columns == docs.columns


def test_languages(docs):
    found = langid.identify(docs, langid.train(docs), ["doc_id"])
    assert ids(found) == ids(docs)
    assert {r.doc_id for r in found.where("lang_pred = 'und'").collect()} <= {3, 4, 5, 8}


def test_simhash(docs):
    found = {(r.doc_id, r.component_id) for r in simhash.find_near_duplicates(docs).collect()}
    if docs.count():
        assert {(1, 1), (2, 1), (3, 3), (4, 3), (5, 3), (6, 6)} <= found
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert ids(kept) == (sorted([1, 3, 6, 7, 8, None], key=str) if docs.count() else [])


def test_mixing(docs):
    taken = mixing.mix(docs)
    assert ids(taken) == ids(docs)
    assert taken.where("taken is null or taken > 3 * size").count() == 0
    emitted = mixing.emit_mix(docs)
    assert emitted.columns == docs.columns and emitted.count() == (taken.agg(F.sum("copies")).first()[0] or 0)


def test_token_files(spark, docs, tokenizers, scratch_dir):
    with open(f"{tokenizers}/byte_bpe_50k.json", encoding="utf-8") as file:
        text = file.read()
    assert json.loads(text)["model"]["type"] == "BPE"
    token_files.write_token_files(docs, f"{scratch_dir}/tokens", text)
    back = token_files.read_token_files(spark, f"{scratch_dir}/tokens").orderBy("start").collect()
    assert [r.doc_id for r in back] == sorted((r.doc_id for r in docs.collect()), key=lambda i: (i is not None, i or 0))
    assert [r.start for r in back] == [sum(x.n_tokens for x in back[:i]) for i in range(len(back))]


def test_bpe(docs, tokenizers):
    ranks = bpe.read_ranks(f"{tokenizers}/byte_bpe_50k.tiktoken")
    assert len(base64.b64encode(ranks[0])) == 4
    back = bpe.decode_ids(bpe.encode_texts(docs, ranks, ["doc_id", "text"]), ranks)
    for found in (back, bpe.encode_and_decode(docs, ranks, ["doc_id", "text"])):
        assert found.where(F.col("decoded") != F.coalesce("text", F.lit("")).cast("binary")).count() == 0
        assert found.where("decoded is null").count() == 0 and ids(found) == ids(docs)


@pytest.mark.parametrize("rows", [
    [], [(1, None), (2, [0.0, 0.0]), (3, [1.0, None]), (4, [float("nan"), 1.0]), (5, [3.0, 4.0]), (6, [3e30, 4e30]), (6, [3.0, 4.0])],
])
def test_vectors(spark, rows):
    found = embeddings.find_near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert len(found) == len(rows)
    assert {r.vec_id for r in found if r.n_links} == ({5, 6} if rows else set())
    assert all(r.component_id == min(r.vec_id, 5 if r.n_links else r.vec_id) for r in found)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, ""), (3, "no scheme"), (4, "http://"), (4, "http://"), (5, "x://CASINO.net?a#b")]])
def test_urls(spark, rows):
    pages = spark.createDataFrame([(*r, "x", 1) for r in rows], "page_id long, url string, verdict string, word int")
    found = url_rules.judge_urls(pages, [("allow", "org", "/")]).collect()
    assert sorted((r.page_id, r.host, r.verdict) for r in found) == (
        [(1, "", "allow"), (2, "", "allow"), (3, "", "allow"), (4, "", "allow"), (4, "", "allow"), (5, "casino.net", "block")] if rows else []
    )


def test_chat(spark):
    # Made-up turns with control strings, backslashes and nulls.
    turns = [(1, 2, "assistant", "<\\|im_end|>"), (1, 1, "us\\ner", "<|im_start|>x"), (None, None, None, None), (2, 1, "assistant", ""),
             (2, 1, "assistant", ""), (3, 1, "user", LONG)]
    frame = spark.createDataFrame([(*t, "x") for t in turns], "conv_id long, turn long, role string, text string, formatted string")
    back = {r.conv_id: chat.read_turns(r.formatted) for r in chat.format_conversations(frame).collect()}
    assert back == {1: [("us\\ner", "<|im_start|>x"), ("assistant", "<\\|im_end|>")], None: [("", "")],
                    2: [("assistant", ""), ("assistant", "")], 3: [("user", LONG)]}
    assert chat.digest_conversations(chat.format_conversations(frame.limit(0))).count() == 0
