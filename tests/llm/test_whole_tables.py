"""The corpus jobs over the smallest test tables, against plain statements of what they return."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

import corpus_pipeline
from tessera.llm import bpe, jobs

WORD = r"[^\x20\x09-\x0D]+"
RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"), ("allow", "com", "/fr/"), ("block", "com", "/de/")]


@pytest.fixture(scope="module")
def texts(spark, sf001):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()}


def held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


@pytest.mark.parametrize("job", [jobs.toxicity_scores, jobs.languages])
def test_predictions_name_the_held_out_documents(spark, sf001, texts, job):
    got = {r.doc_id: r for r in job(spark, sf001).collect()}
    assert got.keys() == texts.keys()
    assert all(r.held_out == held_out(i) and 0 <= r.score <= 1 for i, r in got.items())
    if job is jobs.toxicity_scores:
        assert all(r.predicted == (r.score >= 0.3) for r in got.values())


def plain_counts(text):
    words = re.findall(WORD, text)
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_quality_counts(spark, sf001, texts):
    got = {r.doc_id: r for r in jobs.quality_verdicts(spark, sf001).collect()}
    assert {i: tuple(r[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) for i, r in got.items()} == {
        i: plain_counts(t) for i, t in texts.items()
    }
    assert all(r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words) for r in got.values())
    assert not any(r.kept and r.base_failed for r in got.values()) and any(r.kept for r in got.values())


def test_urls_follow_the_longest_site_rule(spark, sf001):
    pages = {r.page_id: r.url for r in spark.read.parquet(f"{sf001}/pages.parquet").select("page_id", "url").collect()}
    for r in jobs.url_verdicts(spark, sf001).collect():
        found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", pages[r.page_id] or "")
        host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), found[1]), found[2]) if found else ("", "")
        fits = [(len(h) + len(p), v, h + p) for v, h, p in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
        assert (r.host, r.path, r.rule) == (host, path, max(fits)[2] if fits else None)
        assert r.verdict == max(fits)[1] if fits else r.verdict in ("allow", "block")


def test_token_files_hold_the_tokenizers_ids(spark, sf001, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    start, expected = 0, {}
    for i in sorted(texts):
        ids = [*tokenizer.encode(texts[i], add_special_tokens=False).ids, 2]
        expected[i] = (start, len(ids), zlib.crc32(np.array(ids, dtype="<u4").tobytes()))
        start += len(ids)
    assert {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in jobs.token_file_index(spark, sf001).collect()} == expected


def test_byte_level_bpe_digests(spark, sf001, texts):
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoding = tiktoken.Encoding("plain", pat_str=bpe.PATTERN, mergeable_ranks={t: i for i, t in enumerate(ranks)}, special_tokens={})
    expected = {}
    for i, text in texts.items():
        ids = encoding.encode_ordinary(text)
        digests = [hashlib.sha256(x).hexdigest() for x in (" ".join(map(str, ids)).encode(), text.encode())]
        expected[i] = (len(ids), *digests)
    assert {r.doc_id: (r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in jobs.bpe_round_trip(spark, sf001).collect()} == expected


def test_copies_of_a_vector_link_to_each_other(spark, tmp_path):
    rows = [(i, [1.0, 0.0] if i < 3000 else [0.0, float(i % 2)]) for i in range(3010)] + [(5000, [1.0, 0.01]), (5001, [-1.0, 0.0])]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    got = {r.vec_id: (r.n_links, r.component_id) for r in jobs.near_vectors(spark, str(tmp_path)).collect()}
    expected = {i: (3000, 0) for i in [*range(3000), 5000]} | {i: (4, 3001) if i % 2 else (0, i) for i in range(3000, 3010)} | {5001: (0, 5001)}
    assert got == expected


def test_every_stage_of_the_pipeline_passes_documents_on(spark, sf001, texts):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    columns, left = docs.columns, len(texts)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.saved(stage(spark, docs, sf001), "stage")
        assert docs.columns == columns
        kept = docs.select("doc_id").distinct().count()
        assert 0 < kept <= left
        left = kept
    tokenised = corpus_pipeline.STAGES[-1][1](spark, docs, sf001)
    assert tokenised.count() == docs.count() and tokenised.where("not exact").count() == 0
