"""Finds benchmark passages in training documents.

The benchmark's word windows are hashed into a small table that is broadcast
while its measured size allows it.  Every window of every document is looked
up there, and a second, independent hash verifies each hit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from activity_analytics.llm.native_words import plain_words, shingle_starts
from activity_analytics.llm.storage import saved

WINDOW = 10
DISTINCTIVE_WORDS = 8
"""Shorter benchmark items, such as a plain 'Yes', also stand in texts that have nothing to do with the benchmark."""
BROADCAST_WINDOWS = 2_000_000
"""Up to so many benchmark windows (some 100 MB) are broadcast; more are joined by a shuffle."""


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Distinct windows: words, size, key (a hash of the words) and the items holding them.

    An item of fewer than ``window`` words is one window; one without words has none.
    """
    words = benchmark.select("item_id", plain_words(F.col("text")).alias("words")).where(F.size("words") > 0)
    size = F.least(F.size("words"), F.lit(window))
    pieces = words.select("item_id", F.explode(F.transform(
        F.sequence(F.lit(0), F.size("words") - size), lambda i: F.slice("words", i + 1, size))).alias("words"))
    return pieces.groupBy("words").agg(F.collect_set("item_id").alias("items")).withColumn("size", F.size("words"))


def window_keys(hashes: Column, sizes: list[int], with_start: bool = False) -> Column:
    """The keys (size and two 64-bit hashes) of all windows of the given sizes over an array of word hashes.

    Different windows have equal keys only where two different words share a 64-bit hash.
    """
    def key(start: Column, size: int) -> Column:
        run = [F.get(hashes, start + j) for j in range(size)]
        value = F.struct(F.lit(size).alias("size"), F.xxhash64(*run).alias("a"), F.xxhash64(F.lit(1), *run).alias("b"))
        return F.struct(start.alias("start"), value.alias("key")) if with_start else value

    def keys(size: int) -> Column:
        return F.transform(shingle_starts(hashes, size), lambda start: key(start, size))

    return F.concat(*map(keys, sizes or [WINDOW]))


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document: doc_id, n_words, n_hit, n_items, items_sha256, contaminated.

    ``n_hit`` counts the words inside any occurrence of a benchmark window,
    ``n_items`` the items with such a window.  Null and empty texts have no
    words and are clean.  doc_id must be unique; item ids and texts may repeat.
    """
    return _contamination(docs, benchmark, window).drop("longest_hit")


def _contamination(docs: DataFrame, benchmark: DataFrame, window: int) -> DataFrame:
    """The columns of ``find_contamination`` and longest_hit, the words of the longest window found."""
    windows = saved(benchmark_windows(benchmark, window), "benchmark-windows")
    sizes = sorted(r.size for r in windows.select("size").distinct().collect())  # at most ``window`` numbers
    wanted = windows.select("items", "size", F.transform("words", lambda w: F.xxhash64(w)).alias("hashes")).select(
        "items", "size", F.explode(window_keys(F.col("hashes"), sizes)).alias("key")).where(
        "size = key.size").select("key", "items")
    if windows.count() <= BROADCAST_WINDOWS:
        wanted = F.broadcast(wanted)

    words = docs.select("doc_id", plain_words(F.col("text")).alias("words"))
    hashes = words.select("doc_id", F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    hits = hashes.select("doc_id", F.explode(window_keys(F.col("hashes"), sizes, with_start=True)).alias("found")).select(
        "doc_id", "found.start", "found.key").join(wanted, "key")
    covered = F.array_distinct(F.flatten(F.collect_list(F.sequence("start", F.col("start") + F.col("key.size") - 1))))
    items = F.array_sort(F.transform(F.array_distinct(F.flatten(F.collect_set("items"))), lambda i: i.cast("string")))
    found = hits.groupBy("doc_id").agg(
        covered.alias("hit_words"), items.alias("items"), F.max("key.size").alias("longest_hit"))
    none = F.array().cast("array<string>")
    return words.select("doc_id", F.size("words").cast("long").alias("n_words")).join(found, "doc_id", "left").select(
        "doc_id", "n_words", F.size(F.coalesce("hit_words", F.array().cast("array<int>"))).cast("long").alias("n_hit"),
        F.size(F.coalesce("items", none)).cast("long").alias("n_items"),
        F.sha2(F.array_join(F.coalesce("items", none), ",").cast("binary"), 256).alias("items_sha256"),
        F.col("hit_words").isNotNull().alias("contaminated"), "longest_hit")


def without_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents that do not quote the benchmark; their columns stay as they are.

    An item of fewer than ``DISTINCTIVE_WORDS`` words is no quotation inside
    other text.  It counts only where benchmark text makes up the whole document.
    """
    quotes = (F.col("longest_hit") >= min(window, DISTINCTIVE_WORDS)) | (F.col("n_hit") == F.col("n_words"))
    bad = _contamination(docs, benchmark, window).where(F.col("contaminated") & quotes).select("doc_id")
    return docs.join(saved(bad, "contaminated"), "doc_id", "left_anti").select(docs.columns)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document also stands in the benchmark."""
    return find_contamination(spark.read.parquet(f"{data_dir}/documents.parquet"),
                              spark.read.parquet(f"{data_dir}/benchmark.parquet"))
