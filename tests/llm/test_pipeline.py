"""The corpus pipeline from start to end on a small made-up corpus."""

from __future__ import annotations

import random

from tokenizers import Tokenizer

import corpus_pipeline
from activity_analytics.llm.bpe import default_tokenizer


def test_each_stage_takes_effect(spark, tmp_path):
    rng = random.Random(11)
    vocabulary = ["".join(rng.choices("abdegilmnorstu", k=rng.randint(3, 8))) for _ in range(500)]

    def words(n: int) -> list[str]:
        return rng.choices(vocabulary, k=n)

    clean = {i: " ".join(words(120)) for i in range(60)}
    phrase, question = " ".join(words(30)), " ".join(words(25))
    texts = clean | {
        100: clean[3], 101: clean[4] + " end",               # an exact and a near copy
        102: " ".join(words(60)) + " " + phrase, 103: phrase + " " + " ".join(words(60)),
        104: " ".join(words(50)) + " " + question + " " + " ".join(words(50)),
        105: "12 34 !?", 106: None, 107: ""}
    lang = {i: "xx" for i in clean}
    docs = spark.createDataFrame([(i, t, lang.get(i), "made up", len(t or "")) for i, t in texts.items()],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, question), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    ids: dict[int, list[int]] = {}
    for p in sorted(corpus_pipeline.run(spark, str(tmp_path)).collect(), key=lambda p: (p.doc_id, p.start)):
        ids.setdefault(p.doc_id, []).extend(p.ids)
    tokenizer = Tokenizer.from_file(default_tokenizer())
    want = clean | {102: texts[102], 103: texts[103].removeprefix(phrase + " ")}
    assert ids == {i: [*tokenizer.encode(t, add_special_tokens=False).ids, 0] for i, t in want.items()}
