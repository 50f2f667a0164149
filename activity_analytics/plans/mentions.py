"""Activities that name a contact in their subject or notes, linked or not.

Names and texts are compared by their phrase keys.  A name is looked up by its first
words, so each text is held only against names that begin with words it has, and then
searched for the whole name.  A bitmap of bounded size tells beforehand which phrases begin
no name, so that few phrases are joined.  No text meets all contacts, and no step needs all names in one place.
"""

from __future__ import annotations

import sys
import unicodedata

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from activity_analytics.functions.text import phrase_key
from activity_analytics.operators.sizes import fits_broadcast
from activity_analytics.session import checkpoint_root

# Ship these helpers to Python workers by value, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WORD = r"[\p{L}\p{Nd}]+"
MAX_BROADCAST_NAMES = 200_000
"""Names of some dozen characters each: about 20 MB on each executor."""
MAX_BITS = 28
"""A bitmap of 2 to this power bits takes 32 MB."""
SLOT_SHIFTS = (0, 12, 24, 36)
"""A hash sets one bit for each of these shifts."""
PART = 1 << 20
"""Characters that are split into words at once, whole texts aside."""


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def is_wordy(codes: np.ndarray) -> np.ndarray:
    """Which code points are letters or decimal digits."""
    different, places = np.unique(codes, return_inverse=True)
    kinds = [unicodedata.category(chr(c)) for c in different]
    return np.array([k[0] == "L" or k == "Nd" for k in kinds], dtype=bool)[places]


def phrase_hashes(texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
    """For one, two and three consecutive words: the text that each such phrase is in, and its hash, in order."""
    codes = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    wordy = np.zeros(len(codes) + 1, dtype=bool)
    ascii_wordy = np.array([chr(c).isalnum() for c in range(128)])
    plain = codes < 128
    wordy[:-1] = ascii_wordy[np.where(plain, codes, 0)]
    wordy[:-1][~plain] = is_wordy(codes[~plain])
    edges = np.flatnonzero(np.diff(wordy, prepend=False))
    starts, sizes = edges[::2], edges[1::2] - edges[::2]
    if not len(starts):
        return [(np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64))] * 3
    letters = np.flatnonzero(wordy)
    places = (letters - np.repeat(starts, sizes)).astype(np.uint64)
    words = mixed(np.add.reduceat(mixed(codes[letters] + (places << np.uint64(32)) + np.uint64(1)), np.cumsum(sizes) - sizes))
    text = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), starts, side="right")
    found, phrases = [(text, words)], words
    for ahead in (1, 2):
        phrases = mixed(phrases[:-1] * np.uint64(3) + words[ahead:])
        whole = text[:-ahead] == text[ahead:]
        found.append((text[:-ahead][whole], phrases[whole]))
    return found


@F.pandas_udf(LongType())
def opening(names: pd.Series) -> pd.Series:
    """The hash of the first three words of each name, or of all if there are fewer."""
    hashes = np.zeros(len(names), dtype=np.uint64)
    for text, phrases in phrase_hashes(names.tolist()):
        first = np.flatnonzero(np.diff(text, prepend=-1))
        hashes[text[first]] = phrases[first]
    return pd.Series(hashes.view(np.int64))


def name_bitmap(names: DataFrame) -> np.ndarray:
    """Bits, a power of two of them, that are set at the slots of the names' openings."""
    bits = min(MAX_BITS, max(15, (32 * names.count()).bit_length()))
    slots = F.explode(F.array(*[F.shiftrightunsigned("opening", s).bitwiseAND(F.lit((1 << bits) - 1)) + 1 for s in SLOT_SHIFTS]))
    bitmap = np.zeros((1 << bits - 15, 1 << 12), dtype=np.uint8)
    for part in names.select(slots.alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("part")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")).toLocalIterator():
        bitmap[part.part - 1] = np.frombuffer(part.bits, dtype=np.uint8)
    return bitmap.reshape(-1)


def likely_openings(texts: list[str], bitmap: np.ndarray) -> list[np.ndarray]:
    """Per text the different hashes of its phrases that, by the bitmap, may begin a name."""
    text, phrases = [], []
    for at, hashes in phrase_hashes(texts):
        for shift in SLOT_SHIFTS:
            slots = (hashes >> np.uint64(shift)) & np.uint64(8 * len(bitmap) - 1)
            held = bitmap[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8) & 1 > 0
            at, hashes = at[held], hashes[held]
        text.append(at)
        phrases.append(hashes)
    text, phrases = np.concatenate(text), np.concatenate(phrases).view(np.int64)
    order = np.argsort(text, kind="stable")
    return [np.unique(p) for p in np.split(phrases[order], np.searchsorted(text[order], np.arange(1, len(texts))))]


def with_openings(texts: DataFrame, names: DataFrame) -> DataFrame:
    """``texts`` that may mention a name, with the openings to look up."""
    shared = texts.sparkSession.sparkContext.broadcast(name_bitmap(names))

    @F.pandas_udf("array<long>")
    def openings(texts: pd.Series) -> pd.Series:
        parts = (texts.str.len().cumsum() // PART).to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(parts)) + 1), len(texts)]
        values = texts.tolist()
        return pd.Series([o for a, b in zip(cuts, cuts[1:]) if a < b for o in likely_openings(values[a:b], shared.value)], dtype=object)

    # Nondeterministic, so that the filter below does not make it run twice.
    return texts.withColumn("openings", openings.asNondeterministic()("text")).where("size(openings) > 0")


def names_phrase(text: Column, name: Column) -> Column:
    """Whether ``name`` occurs in ``text`` with no letter or digit directly before or after."""
    quoted = F.concat(F.lit(r"\Q"), F.replace(name, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    return F.contains(text, name) & F.rlike(text, F.concat(F.lit(r"(?<![\p{L}\p{Nd}])"), quoted, F.lit(r"(?![\p{L}\p{Nd}])")))


def contact_mentions(activity: DataFrame, links: DataFrame, contact: DataFrame) -> DataFrame:
    """One row per activity and contact whose display name its subject or details mention.

    Case, accents and the kind of white space don't matter.  Names without a letter or digit are never mentioned.
    All activities and contacts count.  ``linked`` tells whether the contact takes part in the activity in any role.
    """
    checkpoint_root(activity.sparkSession)
    people = contact.select(F.col("id").alias("contact_id"), phrase_key(F.col("display_name")).alias("name"))
    names = people.where(F.rlike("name", F.lit(WORD))).select("name").distinct().withColumn("opening", opening("name")).checkpoint()
    # Stored once, as folding is the slow part and the texts are read twice.
    texts = with_openings(activity.select("id", F.explode(F.array(
        F.struct(F.lit(True).alias("is_subject"), phrase_key(F.col("subject")).alias("text")),
        F.struct(F.lit(False).alias("is_subject"), phrase_key(F.col("details")).alias("text")))).alias("t")).select(
        F.col("id").alias("activity_id"), "t.*").where("text != ''"), names).checkpoint()
    found = texts.select("activity_id", "is_subject", F.explode("openings").alias("opening")).join(
        F.broadcast(names) if fits_broadcast(names, MAX_BROADCAST_NAMES) else names, "opening")
    mentioned = found.drop("opening").join(texts.drop("openings"), ["activity_id", "is_subject"]).where(names_phrase(F.col("text"), F.col("name")))
    by_name = mentioned.groupBy("activity_id", "name").agg(
        F.bool_or("is_subject").alias("in_subject"), F.bool_or(~F.col("is_subject")).alias("in_details"))
    linked = links.select("activity_id", "contact_id").distinct().withColumn("linked", F.lit(True))
    return by_name.join(people, "name").join(linked, ["activity_id", "contact_id"], "left").select(
        "activity_id", "contact_id", "in_subject", "in_details", F.coalesce("linked", F.lit(False)).alias("linked"))
