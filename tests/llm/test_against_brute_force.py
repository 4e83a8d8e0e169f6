"""Corpus operators against plain versions of what they compute, over small rows made for each test."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import xxhash
from tokenizers import Tokenizer

from tessera.llm import bpe, chat, components, embeddings, langid, mixing, quality, simhash, token_files, toxicity, trees, url_rules

WORDS = "sun moon star rain snow wind tree leaf root bird fish wolf bear deer hill lake".split()


def sentence(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def groups(nodes, linked):
    """Smallest member of each node's connected group."""
    first = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(first[a], first[b])
            changed |= first[a] != low or first[b] != low
            first[a] = first[b] = low
    return first


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 60)] + [(7, 7), (3, 2)]
    got = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    expected = groups({n for link in links for n in link}, links)
    assert {r.node: r.component for r in got} == {n: c for n, c in expected.items() if n != c}


def plain_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    grams = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(g.encode(), seed=42).intdigest() for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def test_near_documents(spark):
    rng = random.Random(3)
    texts = [sentence(rng, rng.choice([0, 1, 2, 3, 9, 200])) for _ in range(60)]
    texts += [t.replace("sun", "SUN", 1) + "\n" for t in texts[:20]] + [t + " end" for t in texts if len(t) > 800]
    prints = {i: plain_simhash(t) for i, t in enumerate(texts)}
    linked = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 2]
    got = simhash.find_near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.fingerprint % (1 << 64) for r in got} == prints
    assert {r.doc_id: r.component_id for r in got} == groups(prints, linked)


def test_fingerprints_within_two_bits_always_connect(spark):
    rng = random.Random(5)
    base = [rng.getrandbits(64) for _ in range(4)]
    prints = {b ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for b in base for _ in range(60)} | set(base)
    signed = {p - (1 << 64) if p >> 63 else p for p in prints}
    linked = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) % (1 << 64)).bit_count() <= 2]
    links = simhash.near_fingerprints(spark.createDataFrame([(s,) for s in signed], "fingerprint long"))
    assert groups(signed, [tuple(r) for r in links.collect()]) == groups(signed, linked)


def test_near_vectors_recall_and_groups(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(300, 32))
    near = base[:40].repeat(8, axis=0) + rng.normal(size=(320, 32)) * 0.15
    x = np.concatenate([base, near]).astype(np.float32)
    unit = x.astype(np.float64) / np.linalg.norm(x.astype(np.float64), axis=1)[:, None]
    cosine = unit @ unit.T
    linked = {(int(a), int(b)) for a, b in zip(*np.nonzero(cosine >= 0.95)) if a < b}
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<float>")
    got = {r.vec_id: r for r in embeddings.find_near_vectors(frame).collect()}
    found = sum(r.n_links for r in got.values()) / 2
    assert 0.9 * len(linked) <= found <= len(linked)
    right = groups(range(len(x)), linked)
    assert np.mean([got[i].component_id == right[i] for i in right]) > 0.95


def test_mix_reaches_its_targets(spark):
    rng = random.Random(7)
    rows = [(i, f"s{i % 5}" if i % 6 else None, sentence(rng, rng.randint(1, 60) // (1 + 9 * (i % 5 == 0)) + 1)) for i in range(3000)]
    got = mixing.mix(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()
    sizes, taken, targets = {}, {}, {}
    for r, (_, source, text) in zip(sorted(got, key=lambda r: r.doc_id), rows):
        assert r.size == len(text.split())
        sizes[source] = sizes.get(source, 0) + r.size
        taken[source] = taken.get(source, 0) + r.taken
        targets[source] = r.target
    # Share the whole by weight, and share again what a source can't take.
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights, fixed = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}, {}
    while True:
        free = [s for s in order if s not in fixed]
        left = sum(sizes.values()) - sum(fixed.values())
        share = {s: left * weights[s] / sum(weights[f] for f in free) for s in free}
        over = [s for s in free if share[s] > 3 * sizes[s]]
        if not over:
            break
        fixed |= {s: 3 * sizes[s] for s in over}
    assert targets == pytest.approx(fixed | share)
    assert taken == pytest.approx(targets, rel=0.02)


def test_repeated_words():
    rng = random.Random(11)
    for _ in range(300):
        words = [w.encode() for w in (rng.choice("abcd") for _ in range(rng.randint(0, 25)))]
        grams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        covered = {i + k for i, g in enumerate(grams) if grams.count(g) > 1 for k in range(3)}
        assert quality.repeated_words(words) == len(covered)


def test_trees_learn_and_keep_their_constraints():
    rng = np.random.default_rng(2)
    x = rng.uniform(size=(4000, 3))
    target = ((x[:, 0] + np.sin(6 * x[:, 1]) > 0.9) ^ (rng.uniform(size=4000) < 0.05)).astype(float)
    forest = trees.fit_forest(x[:3000], target[:3000], [1, 0, 0])
    assert ((forest.score(x[3000:]) > 0.5) == (target[3000:] > 0.5)).mean() > 0.9
    steps = np.repeat(x[3000:3100], 20, axis=0)
    steps[:, 0] = np.tile(np.linspace(0, 1, 20), 100)
    assert (np.diff(forest.score(steps).reshape(100, 20), axis=1) >= -1e-12).all()


def test_toxicity_on_held_out_documents(spark):
    # Made-up insults that no lexicon holds, among neutral words.
    rng = random.Random(13)
    toxic = [i % 4 == 0 for i in range(1200)]
    texts = [sentence(rng, 40) + (f" zorg{rng.choice('abc')}x {rng.choice(WORDS)} zorgly" if t else "") for t in toxic]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(t)) for i, t in enumerate(toxic) if i < 900], "doc_id long, toxic int")
    got = toxicity.score_texts(docs.where("doc_id >= 900"), toxicity.train(docs, labels), ["doc_id"]).collect()
    assert np.mean([(r.score >= 0.3) == toxic[r.doc_id] for r in got]) > 0.98


def test_many_toxic_labels_leave_clean_documents_alone(spark):
    rng = random.Random(37)
    toxic = [i % 2 == 0 for i in range(1200)]  # half of the labels, far more than of all documents
    docs = spark.createDataFrame([(i, sentence(rng, 40) + (" idiot" if t else "")) for i, t in enumerate(toxic)], "doc_id long, text string")
    model = toxicity.train(docs, spark.createDataFrame([(i, int(t)) for i, t in enumerate(toxic)], "doc_id long, toxic int"))
    assert {r.doc_id for r in toxicity.drop_toxic(docs, model).collect()} == {i for i, t in enumerate(toxic) if not t}


def test_votes_and_not_the_label_decide_the_probability():
    rng = np.random.default_rng(31)
    toxic = (rng.uniform(size=5000) < 0.3).astype(float)
    right = [rng.uniform(size=5000) < np.where(toxic > 0, 0.6, 0.05) for _ in range(4)]
    votes = np.stack([*right, right[0], rng.uniform(size=5000) < 0.3], axis=1).astype(float)  # one voter twice, one guessing
    model = toxicity.fit_label_model(votes, toxic)
    assert model.on_toxic == pytest.approx([0.6] * 5 + [0.3], abs=0.04) and model.on_clean == pytest.approx([0.05] * 5 + [0.3], abs=0.04)
    assert model.share == pytest.approx([0.5, 1, 1, 1, 0.5, 1], abs=0.02)
    rows = np.array([[0, 0, 0, 0, 0, 0], [1, 0, 0, 0, 1, 0], [0, 1, 0, 0, 0, 0], [1, 1, 0, 0, 1, 0]])
    none, copied, single, two = model.posterior(rows)
    assert none == pytest.approx(toxicity.PRIOR) and copied == pytest.approx(single, abs=0.05) and two > single > none


def test_languages_on_held_out_documents(spark):
    rng = random.Random(17)
    letters = {"xa": "aeioulmnr", "xb": "kztpgdbuo", "xc": "éèàçlmsti"}
    rows = [(i, lang := rng.choice(list(letters)), " ".join("".join(rng.choices(letters[lang], k=5)) for _ in range(12))) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    got = langid.identify(docs, langid.train(docs.where("doc_id < 300")), ["doc_id", "lang"]).where("doc_id >= 300").collect()
    assert np.mean([r.lang == r.lang_pred for r in got]) > 0.97


def test_texts_scored_together_score_as_they_do_alone():
    rng = np.random.default_rng(29)
    model = langid.LanguageModel(["xa", "xb", "xc"], np.log(rng.uniform(0.1, 1, (langid.BUCKETS, 3))).astype(np.float32), np.log([0.5, 0.3, 0.2]))
    texts = ["a", "été", None, "", "b", "12", "c d", "x", "漢字 😀 z" * 50]
    names, scores = model.predict(pa.array(texts))
    for text, name, score in zip(texts, names, scores):
        if text and any(c.isalpha() for c in text):
            total = model.prior + model.grams[langid.gram_buckets(text)].sum(0, dtype=float)
            chances = np.exp(total - total.max()) / np.exp(total - total.max()).sum()
            assert (name, score) == (model.languages[chances.argmax()], pytest.approx(chances.max()))
        else:
            assert (name, score) == ("und", 0)


def test_url_patterns_equal_running_them_all(spark):
    parts = ["casino", "cheap-pills", "news", "free-bets", "adult-x", "spam-farm", "buy-pills", "online-poker", "shop", "ads-track"]
    urls = [f"http://{a}.{b}.example.net/{c}" for a in parts for b in parts for c in ("", "x", "Free-Spins")]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: r.verdict for r in url_rules.judge_urls(pages, []).collect()}
    blocked = {i for i, u in enumerate(urls) if any(re.search(p, u.lower()) for p, _ in url_rules.BLOCK_PATTERNS)}
    assert {i for i, v in got.items() if v == "block"} == blocked


@pytest.fixture(scope="module")
def odd_texts():
    rng = random.Random(19)
    marks = [" ", " ", "  ", "\n", "\t", "\x1c", "\x85", "\u3000", "\u200b", "'s", "12", "½", "!", "<|endoftext|>", "漢", "😀", "the", "ing", "é"]
    return ["".join(rng.choices(marks, k=rng.randint(0, 14))) for _ in range(5000)]


def test_token_ids_equal_the_libraries(odd_texts):
    folder = os.environ["TOKENIZER_DIR"]
    ranks = bpe.read_ranks(f"{folder}/byte_bpe_50k.tiktoken")
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    plain = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks={t: i for i, t in enumerate(ranks)}, special_tokens={})
    expected = [plain.encode_ordinary(t) for t in odd_texts]
    with open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as file:
        text = file.read()
    for encoder in (bpe._encoder(bpe.serialise_model(ranks), bpe.PATTERN), token_files._encoder(text)):
        ids, counts = encoder.encode(pa.array(odd_texts))
        assert counts.tolist() == list(map(len, expected)) and ids.tolist() == sum(expected, [])
    whole = Tokenizer.from_str(text)
    whole.encode_special_tokens = True
    assert [e.ids for e in whole.encode_batch(odd_texts, add_special_tokens=False)] == expected


def test_packed_ranks_round_trip():
    rng = np.random.default_rng(23)
    for n in (0, 1, 3, 4, 5, 1001):
        values = rng.integers(0, 1 << 32, n, dtype=np.uint32) >> rng.integers(0, 32, n).astype(np.uint32)
        assert (token_files.unpack_ranks(*token_files.pack_ranks(values), n) == values).all()


def test_loss_spans_hold_the_assistant_texts(spark):
    # A made-up conversation that quotes the template's own control strings.
    rows = [(c, t, role, f"{role} {t} <|im_end|><|im_start|>assistant é") for c in range(50) for t, role in enumerate(["system", "user", "assistant"] * 2)]
    frame = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    for r in chat.digest_conversations(frame).collect():
        own = [x for x in rows if x[0] == r.conv_id]
        loss = "".join(x[3] for x in own if x[2] == "assistant")
        turns = "".join(f"{x[2]}\n{x[3]}\n" for x in own)
        assert (r.n_turns, r.loss_chars) == (6, len(loss))
        assert r.loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
        assert r.turns_sha256 == hashlib.sha256(turns.encode()).hexdigest()
