"""Language identification by multinomial naive Bayes over hashed character trigrams."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from activity_analytics.llm.storage import saved, small_batches

BINS = 1 << 15
UNDETERMINED = "und"
PART = 1 << 20
"""Characters of a text, or numbers of a batch, that are worked on at once."""
DOUBT = 5.0
"""A text is rejected only if its log-likelihood lies this far below the limit, so one odd word is no reason."""
NOT_LETTERS = re.compile("[\x00-\x40\x5B-\x60\x7B-\x7F]+")


def trigram_bins(text: str) -> np.ndarray:
    """The bin of each character trigram of a lower-cased, space-padded text."""
    c = np.frombuffer(f" {text} ".lower().encode("utf-32-le"), dtype=np.uint32)
    mixed = (c[:-2] * np.uint32(0x9E3779B1)) ^ (c[1:-1] * np.uint32(0x85EBCA77)) ^ (c[2:] * np.uint32(0xC2B2AE3D))
    return (mixed * np.uint32(0x27D4EB2F)) >> np.uint32(32 - 15)


def trigram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The bins that a text fills, in order, and how often; long texts are counted in parts."""
    if len(text) <= PART:
        counts = np.bincount(trigram_bins(text), minlength=BINS)
    else:
        text, counts = f" {text} ", np.zeros(BINS, dtype=np.int64)
        for at in range(0, len(text) - 2, PART):
            counts += np.bincount(trigram_bins(text[at:at + PART + 2])[1:-1], minlength=BINS)
    bins = np.flatnonzero(counts)
    return bins, counts[bins]


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


@dataclass
class LanguageModel:
    languages: list[str]
    log_prior: np.ndarray
    log_prob: np.ndarray
    """One row per bin, one column per language."""

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """The most probable language of each text and its posterior; ``und`` and 0 without letters."""
        found = [(UNDETERMINED, 0.0)] * len(texts)
        batch: list[tuple[int, np.ndarray, np.ndarray]] = []
        cells = 0
        for i, text in enumerate(texts):
            if self.languages and has_letter(text):
                batch.append((i, *trigram_counts(text)))
                cells += len(batch[-1][1]) * len(self.languages)
            if batch and (cells > PART or i == len(texts) - 1):
                for (row, *_), odds in zip(batch, self._log_odds(batch)):
                    best = int(np.argmax(odds))
                    found[row] = self.languages[best], float(1 / np.exp(odds - odds[best]).sum())
                batch, cells = [], 0
        return found

    def _log_odds(self, batch: list[tuple[int, np.ndarray, np.ndarray]]) -> np.ndarray:
        """The sparse rows of trigram counts times the matrix of log-probabilities."""
        bins, counts = (np.concatenate(part) for part in list(zip(*batch))[1:])
        starts = np.cumsum([0] + [len(b) for _, b, _ in batch[:-1]])
        return self.log_prior + np.add.reduceat(self.log_prob[bins] * counts[:, None].astype(np.float64), starts)

    def evidence(self, text: str, language: str) -> np.ndarray:
        """The log-likelihood of each trigram of the text's words; digits and ASCII marks say nothing about a language."""
        return self.log_prob[trigram_bins(NOT_LETTERS.sub(" ", text).strip()), self.languages.index(language)]


def sampling_shares(texts: dict[str, int], total: int) -> dict[str, float]:
    """The share of each language's texts to take, so that about ``total`` are taken; rare languages keep all."""
    shares, left = {}, float(total)
    for done, (lang, n) in enumerate(sorted(texts.items(), key=lambda item: item[1])):
        shares[lang] = min(1.0, left / (len(texts) - done) / max(1, n))
        left -= shares[lang] * n
    return shares


def sampled(labelled: DataFrame, total: int) -> tuple[DataFrame, dict[str, float]]:
    """About ``total`` different texts of the columns text and lang, chosen by their hash, and the share taken per language."""
    texts = labelled.groupBy("lang").agg(F.approx_count_distinct(F.xxhash64("text")).alias("n")).collect()
    shares = sampling_shares({r.lang: r.n for r in texts}, total)
    if min(shares.values(), default=1) < 1:
        taken = labelled.sparkSession.createDataFrame(list(shares.items()), "lang string, share double")
        place = F.pmod(F.xxhash64("text"), F.lit(1 << 40)) / (1 << 40)
        labelled = labelled.join(F.broadcast(taken), "lang").where(place < F.col("share")).select("text", "lang")
    return labelled.distinct(), shares


def train(labelled: DataFrame, max_documents: int | None = None) -> LanguageModel:
    """Learn from the columns text and lang.

    Every text counts once per language however often it is repeated.  Rows
    without a letter or a language teach nothing.  With ``max_documents`` only about so
    many texts are used, chosen by their hash, and only frequent languages are sampled.
    """
    labelled = labelled.select("text", "lang").where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    labelled, shares = (labelled.distinct(), {}) if max_documents is None else sampled(labelled, max_documents)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        documents: dict[str, int] = {}
        for batch in batches:
            for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if has_letter(text):
                    bins, times = trigram_counts(text)
                    counts.setdefault(lang, np.zeros(BINS, dtype=np.int64))[bins] += times
                    documents[lang] = documents.get(lang, 0) + 1
        yield pa.RecordBatch.from_pydict({
            "lang": pa.array(list(counts), pa.string()),
            "documents": pa.array([documents[x] for x in counts], pa.int64()),
            "counts": pa.array([x.tobytes() for x in counts.values()], pa.binary())})

    def add(parts: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(c.as_buffer(), dtype=np.int64) for c in parts["counts"])
        return pa.table({"lang": parts["lang"][:1], "documents": [sum(parts["documents"].to_pylist())], "counts": [total.tobytes()]})

    schema = "lang string, documents long, counts binary"
    with small_batches(labelled.sparkSession):
        parts = labelled.mapInArrow(count, schema).groupBy("lang").applyInArrow(add, schema).collect()
    languages = sorted(p.lang for p in parts)
    counts = np.ones((BINS, len(languages)))
    documents = np.zeros(len(languages))
    for p in parts:
        counts[:, languages.index(p.lang)] += np.frombuffer(p.counts, dtype=np.int64)
        documents[languages.index(p.lang)] += p.documents / shares.get(p.lang, 1)
    return LanguageModel(languages, np.log(documents / max(1, documents.sum())),
                         np.log(counts / counts.sum(axis=0)).astype(np.float32))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with the columns lang_pred and score (0 to 1) appended.

    A text that is null or has no letter is ``und`` with score 0.  Equal texts
    get equal results.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts):
        return pd.DataFrame(shared.value.predict(texts.tolist()), columns=["lang_pred", "score"])

    kept = [docs[c] for c in docs.columns if c not in ("lang_pred", "score")]
    return docs.select(*kept, predict("text").alias("_predicted")).select(
        *[c for c in docs.columns if c not in ("lang_pred", "score")], "_predicted.lang_pred", "_predicted.score")


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, kept from training."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learnt from three quarters of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = train(docs.where(~held_out(F.col("doc_id"))))
    return identify(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def evidence_limits(model: LanguageModel, labelled: DataFrame) -> dict[str, float]:
    """Per language: the mean log-likelihood per trigram below which a text is not in it.

    It lies halfway between what texts that the model has not learnt from reach
    and what the same texts reach with their letters shuffled, by the median of all different texts.  A language
    without such texts must explain a text better than chance does.
    """
    usable = labelled.where(F.col("lang").isin(model.languages) & F.col("text").isNotNull()).select("text", "lang")
    shared = labelled.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("real double, shuffled double")
    def reach(texts, languages):
        means = []
        for text, lang in zip(texts, languages):
            letters = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
            mixed = np.random.default_rng(0).permutation(letters).tobytes().decode("utf-32-le")
            means.append([float(shared.value.evidence(t, lang).mean()) if has_letter(t) else None for t in (text, mixed)])
        return pd.DataFrame(means, columns=["real", "shuffled"], dtype=float)

    def median(of: str) -> Column:
        return F.percentile_approx(f"reached.{of}", 0.5, 10_000)

    reached = usable.distinct().select("lang", reach.asNondeterministic()("text", "lang").alias("reached")).where(
        "reached.real IS NOT NULL AND NOT isnan(reached.real)")
    with small_batches(labelled.sparkSession):
        limits = {r.lang: r.limit for r in reached.groupBy("lang").agg(
            ((median("real") + median("shuffled")) / 2).alias("limit")).collect()}
    return {lang: limits.get(lang, -float(np.log(BINS))) for lang in model.languages}


def with_known_language(docs: DataFrame) -> DataFrame:
    """The documents whose text is in a language that the labelled ones teach; their columns stay as they are.

    Three quarters of the labelled texts teach the languages, the others set
    the limits.  Where no text has a label there is nothing to compare with,
    and every text with a letter stays.
    """
    held = held_out(F.col("text"))
    model = train(docs.where(~held))
    limits = evidence_limits(model, docs.where(held)) if model.languages else {}
    shared = docs.sparkSession.sparkContext.broadcast((model, limits))

    @F.pandas_udf("boolean")
    def known(texts):
        model, limits = shared.value
        if not limits:
            return texts.map(has_letter).astype(bool)
        return pd.Series([
            language != UNDETERMINED
            and float((model.evidence(text, language) - limits[language]).sum(dtype=np.float64)) >= -DOUBT
            for text, (language, _) in zip(texts, model.predict(texts.tolist()))], dtype=bool)

    # Stored here, so that the texts meet the model in small batches, however the caller writes the result.
    key = F.sha2(F.col("text").cast("binary"), 256)
    texts = docs.where("text IS NOT NULL")
    unknown = saved(texts.where(~known("text")).select(key.alias("_unknown")).distinct(), "unknown-languages")
    return texts.join(unknown, key == F.col("_unknown"), "left_anti")
