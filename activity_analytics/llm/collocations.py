"""Mines word collocations: phrases of two or three words that occur together more often than their parts suggest.

A phrase is kept as an entry of a stripe: its words but the last are the
prefix, which keys a counter of next words.  The prefix of a single word is empty, so
the same stripes hold the frequencies of phrases, of their parts and of longer phrases.

1. Blocks of text of one language ask the shards of hashed phrases which of
   them are frequent over all blocks.  Hashes that collide let a phrase too
   many pass, never one too few.
2. The blocks send stripes of the frequent phrases, which are merged by adding
   their counters.  The counters of a common prefix are split by next word.
3. Every cut of a phrase finds the frequencies of both parts in the merged stripes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from activity_analytics.llm.blocks import judge_keys, read_flags
from activity_analytics.llm.hashing import BASE, mix, word_hashes
from activity_analytics.llm.storage import saved, shuffle_partitions

BLOCK_BYTES, HELD_BYTES = 1 << 22, 1 << 24
BREAK = b"\xff"
"""Stands between pieces; no UTF-8 text holds this byte."""
NORMAL = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + BREAK * 10)


def language_blocks(docs: DataFrame) -> DataFrame:
    """The texts as rows (block, lang, n_words, data), each of one language, in lower case with marked breaks."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        held: dict[str, list[bytes]] = {}
        sizes: dict[str, int] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                rest = (text.as_py() or "").encode().translate(NORMAL)
                while rest:  # a text longer than a block is cut at a break, or else passes whole
                    cut = rest.find(BREAK, BLOCK_BYTES) if len(rest) > BLOCK_BYTES else -1
                    part, rest = (rest, b"") if cut < 0 else (rest[:cut], rest[cut + 1:])
                    held.setdefault(lang, []).append(part)
                    sizes[lang] = sizes.get(lang, 0) + len(part)
                    if sizes[lang] >= BLOCK_BYTES or sum(sizes.values()) >= HELD_BYTES:
                        largest = max(sizes, key=sizes.__getitem__)
                        yield packed(number, largest, held.pop(largest))
                        number += 1
                        del sizes[largest]
        for lang, parts in held.items():
            yield packed(number, lang, parts)
            number += 1

    def packed(number: int, lang: str, parts: list[bytes]) -> pa.RecordBatch:
        text = BREAK.join(parts).replace(BREAK, b" " + BREAK + b" ")
        return pa.RecordBatch.from_pydict({
            "block": pa.array([number], pa.int64()), "lang": pa.array([lang], pa.string()),
            "n_words": pa.array([len(text.split()) - text.count(BREAK)], pa.int64()),
            "data": pa.array([zstandard.compress(text)], pa.binary())})

    return saved(docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").mapInArrow(
        build, "block long, lang string, n_words long, data binary"), "language-blocks")


def distinct_rows(columns: list[np.ndarray], limit: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct rows of columns of numbers below ``limit``, in order, and how often each occurs."""
    bits = limit.bit_length()
    if bits * len(columns) > 63:
        return np.unique(np.stack(columns, axis=1), axis=0, return_counts=True)
    codes = columns[0]
    for column in columns[1:]:
        codes = codes << bits | column
    codes, counts = np.unique(codes, return_counts=True)
    return codes[:, None] >> bits * np.arange(len(columns) - 1, -1, -1) & (1 << bits) - 1, counts


class Phrases:
    """The distinct words and phrases of a block, each with a hash, its word numbers and its count."""

    def __init__(self, row: dict, longest: int):
        # The break has number 0.
        words = pa.array([BREAK, *zstandard.decompress(row["data"]).split()], pa.binary()).dictionary_encode()
        numbers, self.words = words.indices.to_numpy().astype(np.int64), words.dictionary.to_numpy(zero_copy_only=False)
        hashes = word_hashes(list(self.words))
        self.by_length: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
        whole = np.ones(len(numbers), dtype=bool)
        for n in range(1, longest + 1):
            whole = whole[:max(0, len(numbers) - n + 1)] & (numbers[n - 1:] > 0)
            places, counts = distinct_rows([numbers[i:][:len(whole)][whole] for i in range(n)], len(self.words))
            key = np.full(len(places), np.uint64(n) + word_hashes([row["lang"].encode()])[0])
            for place in places.T:
                key = key * BASE + hashes[place]
            self.by_length[n] = mix(key), places, counts

    def phrase_keys(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The distinct keys of phrases with their counts, and for each phrase the place of its key.

        48 bits of the hash are enough to rule out nearly all rare phrases.
        """
        keys = np.concatenate([self.by_length[n][0] for n in self.by_length if n > 1]) & ~np.uint64(0xFFFF)
        counts = np.concatenate([self.by_length[n][2] for n in self.by_length if n > 1])
        distinct, place = np.unique(keys, return_inverse=True)
        return distinct, np.bincount(place, counts, len(distinct)).astype(np.int64), place


def merged_stripes(blocks: DataFrame, longest: int, min_count: int) -> DataFrame:
    """Rows (lang, prefix, next, n): how often ``next`` follows ``prefix``, for phrases and words of ``min_count`` or more."""

    def is_frequent(starts: np.ndarray, times: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return np.repeat(np.add.reduceat(counts, starts) >= min_count, times)

    shards = shuffle_partitions(blocks.sparkSession)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            phrases = Phrases(row, longest)
            frequent = read_flags(row["flags"])[phrases.phrase_keys()[2]]
            for n, (keys, places, counts) in phrases.by_length.items():
                if n > 1:
                    mine, frequent = frequent[:len(keys)], frequent[len(keys):]
                    keys, places, counts = keys[mine], places[mine], counts[mine]
                shard = (keys % np.uint64(shards)).astype(np.int32)
                order = np.argsort(shard, kind="stable")  # within a shard, the phrases of a prefix stay together
                bounds = np.searchsorted(shard[order], np.arange(shards + 1))
                parts = [(s, order[i:j]) for s, (i, j) in enumerate(zip(bounds, bounds[1:])) if i < j]
                yield pa.RecordBatch.from_pydict({
                    "lang": pa.array([row["lang"]] * len(parts), pa.string()), "shard": pa.array([s for s, _ in parts], pa.int32()),
                    "stripes": pa.array([packed(phrases.words, places[p], counts[p]) for _, p in parts], pa.list_(pa.binary()))})

    def packed(words: np.ndarray, places: np.ndarray, counts: np.ndarray) -> list[bytes]:
        """Stripes as their prefixes, the number of next words of each, these words and their counts."""
        new = np.ones(len(places), dtype=bool)
        new[1:] = (places[1:, :-1] != places[:-1, :-1]).any(axis=1)
        starts = np.flatnonzero(new)
        prefixes = b"\n".join(map(b" ".join, words[places[starts, :-1]]))
        sizes = np.diff(np.append(starts, len(places)))
        return [zstandard.compress(part) for part in (
            prefixes, sizes.astype(np.uint32).tobytes(), b"\n".join(words[places[:, -1]]), counts.astype(np.uint32).tobytes())]

    def merge(key: tuple, rows: pa.Table) -> pa.Table:
        parts = [[zstandard.decompress(part.as_buffer()) for part in row] for row in rows["stripes"]]
        prefix, following = (pa.array([w for part in parts for w in part[i].split(b"\n")], pa.binary()) for i in (0, 2))
        sizes, counts = (np.frombuffer(b"".join(part[i] for part in parts), np.uint32) for i in (1, 3))
        merged = pa.table({"prefix": prefix.take(pa.array(np.repeat(np.arange(len(sizes)), sizes))), "next": following,
                           "n": counts.astype(np.int64)}).group_by(["prefix", "next"]).aggregate([("n", "sum")])
        merged = merged.filter(pc.greater_equal(merged["n_sum"], min_count))
        return pa.table({"lang": pa.array([key[0].as_py()] * len(merged), pa.string()),
                         "prefix": merged["prefix"].cast(pa.string()), "next": merged["next"].cast(pa.string()),
                         "n": merged["n_sum"]})

    flags = judge_keys(blocks, lambda row: Phrases(row, longest).phrase_keys()[:2], is_frequent)
    stripes = blocks.join(flags, "block", "left").mapInArrow(
        send, "lang string, shard int, stripes array<binary>")
    return saved(stripes.groupBy("lang", "shard").applyInArrow(
        merge, "lang string, prefix string, next string, n long"), "stripes")


def _joined(*words: Column) -> Column:
    return F.concat_ws(" ", *words)


def collocations(docs: DataFrame, longest: int = 3, min_count: int = 10, hidden_percent: int = 50,
                 top: int = 2000) -> DataFrame:
    """Per language, the ``top`` phrases whose words hold together best: lang, rank, phrase, a, l, r, n, score.

    ``a`` is how often the phrase occurs, at least ``min_count`` times.  It is cut
    into two parts where they fit together worst; ``l`` and ``r`` are the frequencies of the
    parts and ``score`` is floor(1000000 * a * a / (l * r)).  ``n`` is the number of words of the
    language.  A phrase goes if a longer one of up to ``longest`` words that contains it
    occurs at least ``hidden_percent`` % as often.  Ties are ranked by higher ``a``, then by phrase.

    A null language is ``und``.  Null and empty texts have no words.  Repeated rows count each time.
    """
    blocks = language_blocks(docs)
    words = blocks.groupBy("lang").agg(F.sum("n_words").alias("n"))
    stripes = merged_stripes(blocks, longest, min_count)
    phrase = F.when(F.col("prefix") == "", F.col("next")).otherwise(_joined(F.col("prefix"), F.col("next")))
    counted = stripes.select("lang", phrase.alias("phrase"), "n")
    found = stripes.where("prefix != ''").select("lang", phrase.alias("phrase"), F.col("n").alias("a")).withColumn(
        "words", F.split("phrase", " ", -1))

    def part(first: Column, size: Column) -> Column:
        return F.array_join(F.slice("words", first, size), " ")

    size = F.size("words")
    cuts = found.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), size - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("first"), part(F.col("k") + 1, size - F.col("k")).alias("rest"))
    cuts = cuts.join(counted.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"]).join(
        counted.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
    exact = {c: F.col(c).cast("decimal(16,0)") for c in "alr"}
    score = F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * exact["a"] * exact["a"], exact["l"] * exact["r"])
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda n: F.transform(
        F.sequence(F.lit(1), size - n + 1), lambda first: part(first, n))))
    longer = found.where(size > 2).select("lang", "a", F.explode(inner).alias("phrase")).groupBy("lang", "phrase").agg(
        F.max("a").alias("longer"))
    left = scored.join(longer, ["lang", "phrase"], "left").where(
        F.coalesce(100 * F.col("longer") < hidden_percent * F.col("a"), F.lit(True)))

    # Ranks within parts first, so that no task orders all phrases of a language.
    left = left.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    parts = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(shuffle_partitions(docs.sparkSession)))).orderBy(*order)
    best = left.withColumn("rank", F.row_number().over(parts)).where(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return ranked.where(F.col("rank") <= top).join(words, "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of each language of the documents."""
    return collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))
