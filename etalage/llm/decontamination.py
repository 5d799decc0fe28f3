"""Passages of benchmark items inside training documents, by winnowing.

Each run of words is hashed in short grams, and of every few neighbouring grams the
smallest hash is kept. Two texts that share a passage as long as a window keep the
same gram somewhere inside it. So joining the kept grams finds every shared window;
each hit is then extended word by word along the item, which also drops chance
matches of hashes.

Everything runs as Spark SQL expressions.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from etalage.llm.storage import stored

WINDOW = 10
GRAM = 5
# Everything in ASCII but digits and letters separates words; capitals are lowered before.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_POSITION_BITS = 31


def words(text: Column) -> Column:
    """Words of a text, with A-Z lowered; a null text has none."""
    lowered = F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)
    return F.array_remove(F.split(lowered, SEPARATORS), "")


def _from_zero(count: Column) -> Column:
    """0, 1, ... count - 1; empty unless count is positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>"))


def _grams(of: str, window: int) -> Column:
    """Hash and position of each gram, packed into one number that sorts by hash."""
    gram = min(GRAM, window)
    return F.transform(_from_zero(F.size(of) - (gram - 1)), lambda i: F.shiftleft(
        F.hash(F.lit(window), *[F.get(F.col(of), i + j) for j in range(gram)]).cast("bigint"), _POSITION_BITS)
        .bitwiseOR(i.cast("bigint")))


def _winnowed(of: str, window: int) -> Column:
    """The smallest packed gram among those that fit each window, each once."""
    near = window - min(GRAM, window) + 1
    if near == 1:
        return F.col(of)
    return F.array_distinct(F.transform(_from_zero(F.size(of) - (near - 1)),
                                        lambda i: F.least(*[F.get(F.col(of), i + j) for j in range(near)])))


def _kept_grams(rows: DataFrame, id_column: str, windows: list[int]) -> DataFrame:
    """(id, gram hash, position) of the winnowed grams for each window length; rows has the column _words."""
    rows = rows.select(id_column, "_words", *[_grams("_words", w).alias(f"_grams{w}") for w in windows])
    rows = rows.select(id_column, F.explode(F.concat(*[_winnowed(f"_grams{w}", w) for w in windows])).alias("packed"))
    return rows.select(id_column, F.shiftright("packed", _POSITION_BITS).cast("int").alias("gram"),
                       F.col("packed").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1)).cast("int").alias("position"))


def mark_passages(documents: DataFrame, items: DataFrame, window: int = WINDOW, into: str = "passages") -> DataFrame:
    """Add to each document what it shares with the items, as column `into`.

    A window is `window` consecutive words of an item, or the whole item if that is
    shorter. The new column is struct<n_words, hits, items>: the number of words,
    the positions of all words inside an occurrence of a window, ascending, and the
    ids of the items with such windows, as sorted strings. documents needs doc_id and
    text, items item_id and text; other columns are kept, one named like `into` is
    replaced. Null texts and empty items have no words, and items without an id are
    left out.
    """
    item_words = stored(items.where("item_id IS NOT NULL")
                        .select(F.col("item_id").cast("string").alias("item"), words(F.col("text")).alias("_words"))
                        .where(F.size("_words") > 0).distinct(), "benchmark_words")
    length = F.least(F.size("_words"), F.lit(window))
    lengths = sorted(r[0] for r in item_words.select(length).distinct().collect())      # at most `window` values
    kept = [c for c in documents.columns if c != into]
    nothing = "array<struct<item:string,words:array<string>,shift:int>>"
    if not lengths:
        found = documents.select(F.col("doc_id").alias("_doc"), F.array().cast(nothing).alias("_shared")).limit(0)
    else:
        # Written out, so that Spark knows its size and broadcasts it only if it is small.
        item_grams = stored(_kept_grams(item_words, "item", lengths).withColumnRenamed("position", "item_position"),
                            "benchmark_grams")
        own = documents.select(F.col("doc_id").alias("_doc"), words(F.col("text")).alias("_words"))
        shared = (_kept_grams(own, "_doc", lengths).join(item_grams, "gram")
                  .select("_doc", "item", (F.col("position") - F.col("item_position")).alias("shift")).distinct())
        found = (shared.join(item_words.withColumnRenamed("_words", "words"), "item")
                 .groupBy("_doc").agg(F.collect_list(F.struct("item", "words", "shift")).alias("_shared")))

    def windows_of(shared: Column) -> Column:
        """Where, in the document, windows of an item occur at a given shift."""
        size = F.least(F.size(shared["words"]), F.lit(window))
        return F.filter(_from_zero(F.size(shared["words"]) - size + 1), lambda q: (
            (q + shared["shift"] >= 0) & (F.slice(shared["words"], q + 1, size) == F.slice(
                F.col("_words"), F.greatest(q + shared["shift"], F.lit(0)) + 1, size))))

    def hit_positions(shared: Column) -> Column:
        size = F.least(F.size(shared["words"]), F.lit(window))
        return F.flatten(F.transform(windows_of(shared), lambda q: F.sequence(
            q + shared["shift"], q + shared["shift"] + size - 1)))

    joined = (documents.select(*kept, words(F.col("text")).alias("_words"))
              .join(found, F.col("doc_id").eqNullSafe(F.col("_doc")), "left"))
    hits = F.transform("_shared", lambda s: F.struct(s["item"].alias("item"), hit_positions(s).alias("at")))
    joined = joined.select(*kept, F.size("_words").alias("_n"), F.when(F.col("_shared").isNotNull(), F.filter(
        hits, lambda h: F.size(h["at"]) > 0)).otherwise(F.array().cast("array<struct<item:string,at:array<int>>>")).alias("_hits"))
    return joined.select(*kept, F.struct(
        F.col("_n").cast("bigint").alias("n_words"),
        F.array_sort(F.array_distinct(F.flatten("_hits.at"))).alias("hits"),
        F.array_sort(F.array_distinct("_hits.item")).alias("items")).alias(into))
