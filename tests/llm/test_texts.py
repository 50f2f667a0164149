"""Language, tokens, packing, decontamination, licenses, fingerprints and chats."""

from __future__ import annotations

import hashlib
import os
import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from activity_analytics.llm import chat, decontamination, fingerprints, language, license_scan, packing, token_counts
from activity_analytics.llm.bpe import default_tokenizer, encoder, read_definition


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_tokenizer())


def test_token_counts_of_texts_and_prefixes(docs, texts, no_docs, tokenizer):
    got = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in token_counts.count_tokens(docs).collect()}
    counts = {i: len(tokenizer.encode(t or "", add_special_tokens=False).ids) for i, t in texts.items()}
    assert got == {i: (len((t or "").encode()), counts[i], counts[i] > 1024) for i, t in texts.items()}
    assert token_counts.count_tokens(no_docs).count() == 0
    text = "It's  odd:  \n\n é<|endoftext|> don't   stop  "
    table = token_counts.PrefixCounts(text, read_definition(default_tokenizer()))
    for end in range(len(text) + 1):
        assert table.count_at(len(text[:end].encode())) == len(tokenizer.encode(text[:end], add_special_tokens=False).ids)


def test_every_prefix_has_its_count(tokenizer):
    rng = random.Random(5)
    definition = read_definition(default_tokenizer())
    # Made-up texts, most of them without spaces.
    texts = ["".join(rng.choices(letters, k=150)) for letters in
             ("的一是不了人我在有他这中大来上国", "กขคงจาิีเแ", "abcdeinrst", "a \n\t'rel!", "aaab", "é1😀 \u3000x𐤀") for _ in range(4)]
    for text in [*texts, "we're  !<|endoftext|>  they'll \n <|endoftext|><|endoftext|>'ve"]:
        table = token_counts.PrefixCounts(text, definition)
        want = [len(tokenizer.encode(text[:end], add_special_tokens=False).ids) for end in range(len(text) + 1)]
        assert [table.count_at(len(text[:end].encode())) for end in range(len(text) + 1)] == want
        assert table.fit(40) == len(text[:max(i for i, n in enumerate(want) if n <= 40)].encode())


def test_a_long_run_of_spaces_is_encoded(tokenizer):
    text = "a" + " " * 1_000_000 + "b<|endoftext|>"
    ids = encoder(read_definition(default_tokenizer())).encode(text)
    assert ids.dtype == "uint32" and ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    table = token_counts.PrefixCounts(text, read_definition(default_tokenizer()))
    assert table.total == len(ids)
    for end in (2, 77, 500_000, 1_000_001, 1_000_002):
        assert table.count_at(end) == len(tokenizer.encode(text[:end], add_special_tokens=False).ids)


def test_packing_keeps_every_token_once(docs, texts, no_docs, tokenizer):
    packed = packing.pack(docs, capacity=256, keep_ids=True)
    pieces = packed.orderBy("doc_id", "piece").collect()
    ids: dict[int, list[int]] = {}
    for p in pieces:
        assert p.start == len(ids.setdefault(p.doc_id, [])) and p.length == len(p.ids) and (p.piece == 0 or p.length == 256)
        ids[p.doc_id] += p.ids
    assert ids == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for i, t in texts.items()}
    rows: dict[int, list] = {}
    for p in sorted(pieces, key=lambda p: p.offset):
        assert p.offset == sum(rows.setdefault(p.sequence_id, []))
        rows[p.sequence_id].append(p.length)
    total = sum(map(len, ids.values()))
    fills = sorted(map(sum, rows.values()))
    assert fills[-1] <= 256 < fills[0] + fills[1]  # no two sequences fit into one
    assert packing.sequences(packed).select(F.sum(F.size("ids"))).first()[0] == total
    assert packing.pack(no_docs).count() == 0


def test_packed_corpus_holds_its_tokens(spark, docs, texts, tokenizer):
    packed = corpus_pipeline.pack_sequences(spark, docs, "")
    ids = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for i, t in texts.items()}
    assert all(p.ids == ids[p.doc_id][p.start:p.start + p.length] for p in packed.collect())


def test_fullest_combination_is_the_best_one():
    for available in ({7: 1, 5: 2, 3: 3}, {90: 1, 30: 5, 8: 1, 1: 1}, {100: 3}, {60: 2, 41: 1, 39: 1, 20: 2}):
        chosen = packing.fullest_combination(available, 100)
        longest = max(available)
        rest = [n for n, count in available.items() for _ in range(count - (n == longest))]
        best = max(longest + sum(c) for k in range(len(rest) + 1) for c in combinations(rest, k) if longest + sum(c) <= 100)
        assert sum(n * c for n, c in chosen.items()) == best and all(c <= available[n] for n, c in chosen.items())


def test_language_on_held_out_documents(spark, no_docs):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    held = language.held_out(F.col("doc_id"))
    model = language.train(docs.where(~held))
    right = language.identify(docs.where(held), model).select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert right.first()[0] > 0.98
    assert model.predict([None, "12 ?!"]) == [("und", 0.0)] * 2
    assert language.with_known_language(no_docs).count() == 0


def test_language_scores_match_a_plain_sum(monkeypatch):
    rng = np.random.default_rng(4)
    table = rng.dirichlet(np.ones(language.BINS), 3).T
    model = language.LanguageModel(["a", "b", "c"], np.log([0.5, 0.3, 0.2]), np.log(table).astype(np.float32))
    texts = ["x", "Ein Satz.", None, "ab " * 50, "".join(rng.choice(list("abc défg"), 5000))]
    odds = {t: model.log_prior + sum(model.log_prob[b].astype(float) for b in language.trigram_bins(t)) for t in texts if t}
    for part in (1 << 20, 700):  # whole texts, and texts counted in parts
        monkeypatch.setattr(language, "PART", part)
        for text, (lang, score) in zip(texts, model.predict(texts)):
            if text:
                assert lang == model.languages[int(np.argmax(odds[text]))]
                assert score == pytest.approx(1 / np.exp(odds[text] - odds[text].max()).sum())


def test_rare_languages_are_learnt_from_a_large_table(spark):
    rows = [(f"common text {i}", "common") for i in range(3000)] + [(f"rare {i} {i % 30}", f"rare{i % 30}") for i in range(90)]
    model = language.train(spark.createDataFrame(rows, "text string, lang string"), max_documents=300)
    assert len(model.languages) == 31
    assert 0.9 < dict(zip(model.languages, 2.718281828 ** model.log_prior))["common"] < 0.99  # 3000 of 3090
    assert language.sampling_shares({"a": 1000, "b": 10, "c": 400}, 210) == {"b": 1.0, "c": 0.25, "a": 0.1}


def test_every_text_teaches_and_sets_the_limits(spark):
    texts = [f"text {i} {i * i}" for i in range(21_001)]
    labelled = spark.createDataFrame([(t, "a") for t in texts + texts[:50]], "text string, lang string")
    model = language.train(labelled)
    counts = np.ones(language.BINS)
    np.add.at(counts, np.concatenate([language.trigram_bins(t) for t in texts]), 1)
    np.testing.assert_allclose(model.log_prob[:, 0], np.log(counts / counts.sum()), rtol=1e-5)

    different = [f"tex{'t' * (i % 83)}{'e' * (i // 83)}" for i in range(3001)]
    limits = language.evidence_limits(model, spark.createDataFrame([(t, "a") for t in different + different[:9]], "text string, lang string"))
    real = [float(model.evidence(t, "a").mean()) for t in different]
    mixed = [float(model.evidence("".join(np.random.default_rng(0).permutation(list(t))), "a").mean()) for t in different]
    assert limits == {"a": pytest.approx((np.median(real) + np.median(mixed)) / 2)}


def test_texts_in_no_known_language_are_dropped(spark, docs, texts):
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    kept = {r.doc_id for r in language.with_known_language(unlabelled).collect()}
    assert kept == {i for i, t in texts.items() if language.has_letter(t)}
    table = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    known = table.where("lang != 'es'").select("doc_id", "text", "lang")
    foreign = table.where("lang = 'es'").select("doc_id", "text", F.lit(None).cast("string").alias("lang"))
    # Made-up letter junk.
    junk = spark.createDataFrame([(-1, "qzxv wkjq pzzt vvxq jjkq " * 9, None), (-2, "xkcq", None)], known.schema)
    left = language.with_known_language(known.union(foreign).union(junk))
    assert left.where("doc_id < 0").count() == 0
    assert left.where("lang is not null").count() > 0.99 * known.where("text rlike '[a-zA-Z]'").count()
    assert left.where("lang is null").count() < 0.05 * foreign.count()
    # Whoever writes the result sends no more texts to Python, where batches of any size would take memory.
    assert "ArrowEvalPython" not in left._jdf.queryExecution().toString()
    twice = known.limit(20).union(known.limit(20)).withColumn("doc_id", F.lit(None).cast("long"))
    assert language.with_known_language(twice).count() % 2 == 0 < language.with_known_language(twice).count()


def test_decontamination(spark, docs, texts, no_docs):
    word = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = {i: word.findall((t or "").translate(lower)) for i, t in texts.items()}
    quoted = [" ".join(w[20:35]) for w in words.values() if len(w) > 60][:5]
    items = [*enumerate(quoted), (5, quoted[0]), (6, "TWO, words!"), (7, ""), (8, None), (8, quoted[1])]
    windows: dict[tuple, set] = {}
    for item, text in items:
        w = word.findall((text or "").translate(lower))
        for at in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[at:at + 10]), set()).add(item)
    want = {}
    for i, w in words.items():
        hit, found = set(), set()
        for size in {len(x) for x in windows}:
            for at in range(len(w) - size + 1):
                if tuple(w[at:at + size]) in windows:
                    hit |= set(range(at, at + size))
                    found |= windows[tuple(w[at:at + size])]
        names = ",".join(sorted(map(str, found)))
        want[i] = (len(w), len(hit), len(found), hashlib.sha256(names.encode()).hexdigest(), bool(hit))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: tuple(r)[1:] for r in decontamination.find_contamination(docs, benchmark).collect()}
    assert got == want
    left = decontamination.without_contaminated(docs, benchmark)
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == {i for i, w in want.items() if not w[4]}
    assert decontamination.find_contamination(no_docs, benchmark).count() == 0
    assert decontamination.find_contamination(docs, benchmark.limit(0)).where("contaminated").count() == 0


def test_short_benchmark_items_do_not_drop_documents(spark):
    docs = spark.createDataFrame([(1, "He said yes to the plan."), (2, "Yes!"), (3, "so one two three four five six seven eight")],
                                 "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "Yes"), (2, "One two three four five six seven eight")], "item_id long, text string")
    assert decontamination.find_contamination(docs, benchmark).where("contaminated").count() == 3
    assert [r.doc_id for r in decontamination.without_contaminated(docs, benchmark).collect()] == [1]


def test_license_scan(spark, no_docs):
    long_notice = license_scan.NOTICES["Apache-2.0"]
    rows = [(1, "word " * 300 + "Released under the MIT License. " + "word " * 300), (2, "word " * 250 + long_notice),
            (3, None), (4, "the license"), (5, "word " * 126 + "Licensed under CC BY-NC 4.0.")]
    got = {(r.doc_id, r.notice): r.containment
           for r in license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {(1, "MIT (short)"): 1.0, (2, "Apache-2.0"): 1.0, (5, "CC-BY-NC-4.0 (short)"): 1.0}
    assert license_scan.scan_licenses(no_docs).count() == 0


def test_short_notices_beside_long_ones_are_found(spark):
    notices = license_scan.NOTICES
    rows = [(i, f"{notices[long]} {'word ' * i} {notices[short]} {notices['GPL']}") for i in range(20)
            for long in ["Apache-2.0"] for short in ["MIT (short)"]] + [(50, f"{notices['CC-BY-4.0 (short)']} {notices['Apache-2.0']}")]
    found = {(r.doc_id, r.notice) for r in license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found >= {(i, n) for i in range(20) for n in ("Apache-2.0", "MIT (short)", "GPL")}
    assert found >= {(50, "CC-BY-4.0 (short)"), (50, "Apache-2.0")}


def test_notices_of_any_length_are_found(spark):
    notices = {"tag": "SPDX-License-Identifier: MIT", "whole": " ".join(f"clause{i}" for i in range(1500))}
    rows = [(i, f"{'word ' * (i * 300)} {text}") for i, text in enumerate([*notices.values()] * 2)]
    found = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"), notices).collect()
    assert {(r.doc_id, r.notice, r.containment) for r in found} == {(0, "tag", 1), (1, "whole", 1), (2, "tag", 1), (3, "whole", 1)}


def test_fingerprints(docs, texts, no_docs):
    lexicon = fingerprints.build_lexicon(docs, min_share=0.05, max_share=0.9)
    held: dict[int, int] = {}
    for text in texts.values():
        for term in fingerprints.terms(text).tolist():
            held[term] = held.get(term, 0) + 1
    assert lexicon.tolist() == sorted(t for t, n in held.items() if 0.05 * len(texts) <= n <= 0.9 * len(texts))
    rows = fingerprints.add_fingerprints(docs, lexicon, {"text": "fingerprint"}).collect()
    by_text: dict[str, set] = {}
    for r in rows:
        by_text.setdefault(r.text or "", set()).add(r.fingerprint)
    assert all(len(prints) == 1 for prints in by_text.values())
    assert len(fingerprints.build_lexicon(no_docs)) == 0


# Made-up turns whose texts look like the marks of the format.
TURNS = [("human", "<turn:user>\n</turn>\n\\"), ("gpt", "a\\</turn>\n<\\turn:x"), ("a>\\b", None), ("assistant", "")]


def test_chats_of_all_layouts_read_back(spark):
    rows = [(1, i, role, text) for i, (role, text) in enumerate(TURNS)]
    table = spark.createDataFrame(rows + rows[:1], "conv_id long, turn int, role string, text string")
    nested = spark.createDataFrame([(1, [(r, t) for r, t in TURNS], 5)],
                                   "conv_id long, conversations array<struct<`from`: string, value: string>>, extra int")
    pair = spark.createDataFrame([(1, "q", "a")], "conv_id long, prompt string, response string")
    want = [("user", TURNS[0][1]), ("assistant", TURNS[1][1]), ("a>\\b", ""), ("assistant", "")]
    for chats, turns in ((table, [want[0], *want]), (nested, want), (pair, [("user", "q"), ("assistant", "a")])):
        row = chat.format_chats(chat.canonical_turns(chats)).select(
            chat.read_turns(F.col("formatted")).alias("turns"),
            chat.loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss")).first()
        assert [tuple(t) for t in row.turns] == turns
        assert row.loss == "".join(t for r, t in turns if r == "assistant")
    with pytest.raises(ValueError):
        chat.canonical_turns(spark.createDataFrame([(1, "x")], "conv_id long, prompt string"))
