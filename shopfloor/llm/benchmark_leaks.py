"""Benchmark questions inside documents, also with other numbers, names or units.

Both sides are turned into templates: numbers, names and units of measure
become typed placeholders ("slots"), everything else stays as lower-case words.
Windows of eight template words are joined by hash, and so are windows of the
plain words: names are told by their capital letter, so a copy in other case
gives other templates but the same plain words.  Matching windows of a
document and a question are then lined up, and count only if the slots agree:
wherever the question repeats a value, the document must repeat its own.  A
document holds a question if enough of the question's windows are found.

A question of fewer than eight words is one window of its own length, and has to
stand in the document with its own words and values.

Everything is built from Spark's own functions, so no text leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm.columns import unused_name
from shopfloor.session import stage_table
from shopfloor.sources.tables import table_path

WINDOW_WORDS = 8
# Windows that a document must share with a question, if it has that many.
LEAST_WINDOWS = 6
# Windows with fewer plain words count only if their slots hold the question's own values.
LEAST_PLAIN_WORDS = 4
# Windows of questions up to this many are sent to all tasks; more are joined by a shuffle.
BROADCAST_WINDOWS = 2_000_000

UNITS = (
    "mm", "cm", "m", "km", "in", "inch", "inches", "ft", "feet", "yd", "yards", "mi", "miles", "mg", "g", "kg", "oz",
    "lb", "lbs", "pounds", "tons", "ml", "l", "liters", "litres", "gallons", "s", "sec", "seconds", "min", "minutes",
    "h", "hours", "days", "weeks", "months", "years", "mph", "kmh", "dollars", "euros", "cents", "percent", "degrees",
    "meters", "metres", "kilometers", "kilometres", "grams", "kilograms", "watts", "volts", "joules", "newtons",
)
# Private-use characters mark typed words and separators inside a number.
_UNIT, _NAME, _POINT = "\ue001", "\ue002", "\ue003"


def marked_words(text: Column) -> Column:
    """Lower-case words of a text; names and units begin with a mark.

    A number with separators (1,250.5) is one word.  A name is a capitalised
    word inside a sentence; a unit follows a number.
    """
    text = F.coalesce(text, F.lit(""))
    numbers = F.regexp_replace(text, r"[.,:/](?<=[0-9].)(?=[0-9])", _POINT)
    units = F.regexp_replace(numbers, r"(?i)(?<=[0-9]) ?(%s)(?![\p{L}\p{N}])" % "|".join(UNITS), " " + _UNIT + "$1")
    marked = F.when(text.rlike("[0-9]"), units).otherwise(text)
    names = F.regexp_replace(marked, r"\p{Lu}(?<=[\p{Ll}\p{N},;:]\s.)(?=\p{Ll})", _NAME + "$0")
    return F.split(F.trim(F.regexp_replace(F.lower(names), rf"[^\p{{L}}\p{{M}}\p{{N}}{_UNIT}{_NAME}{_POINT}]+", " ")), " ")


def _is_slot(word: Column) -> Column:
    """Whether a marked word is a number, unit or name, by its first character."""
    return (word < ":") | word.between(_UNIT, _POINT)


def template_words(words: Column) -> Column:
    """Marked words with every number, name and unit replaced by its type."""
    typed = F.transform(words, lambda w: F.when(w < ":", F.lit("0")).when(
        _is_slot(w), F.substring(w, 1, 1)).otherwise(w))
    return F.when(F.exists(words, _is_slot), typed).otherwise(words)


def _bare(word: Column) -> Column:
    """A marked word without its mark."""
    return F.translate(word, _UNIT + _NAME, "")


def plain_words(words: Column) -> Column:
    """Marked words as they stand in the text, in lower case."""
    return F.when(F.exists(words, lambda w: w.between(_UNIT, _POINT)), F.transform(words, _bare)).otherwise(words)


def _windows(texts: DataFrame, keys: list[str], short_sizes: list[int]) -> DataFrame:
    """``keys, at, words, window`` for every run of WINDOW_WORDS words, as template and plain.

    Runs of ``short_sizes`` words are added as plain words only.
    """
    words = texts.select(*keys, marked_words(F.col("text")).alias("words"))
    words = words.withColumns({"template": template_words(F.col("words")), "plain": plain_words(F.col("words"))})
    windows = F.size("words") - (min([WINDOW_WORDS, *short_sizes]) - 1)
    placed = words.select(*keys, "words", "template", "plain", F.explode(
        F.when(windows > 0, F.sequence(F.lit(1), windows))).alias("at"))

    def window(column: str, size: int) -> Column:
        return F.when(F.col("at") + (size - 1) <= F.size("words"), F.xxhash64(F.slice(column, F.col("at"), size)))
    hashed = placed.select(*keys, "at", "words", window("template", WINDOW_WORDS).alias("typed"), window("plain", WINDOW_WORDS).alias("as_is"),
                           *(window("plain", n).alias(f"short_{n}") for n in short_sizes))
    # Without names, numbers and units both are the same.
    as_is = F.when(F.col("as_is") != F.col("typed"), F.col("as_is"))
    return hashed.select(*keys, "at", "words", F.explode(F.array(
        "typed", as_is, *(f"short_{n}" for n in short_sizes))).alias("window")).where("window is not null")


def _short_items(benchmark: DataFrame) -> DataFrame:
    """Items of fewer than WINDOW_WORDS words, each as one window of plain words."""
    items = benchmark.select("item_id", marked_words(F.col("text")).alias("item_words"))
    return items.where((F.size("item_words") < WINDOW_WORDS) & (F.col("item_words")[0] != "")).select(
        "item_id", F.lit(1).alias("item_at"), F.xxhash64(plain_words(F.col("item_words"))).alias("window"), "item_words")


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item that it holds.

    ``doc_id, text_hash, item_id``, the item's windows found and in all, and
    whether any slot holds another value than in the item.  Null and empty
    texts hold nothing, and no text holds a null or empty item; repeated rows are reported once; documents with a
    null id are reported under it, told apart by ``text_hash``.
    """
    benchmark = benchmark.select("item_id", "text").distinct()
    items = _windows(benchmark, ["item_id"], []).select("item_id", F.col("at").alias("item_at"), "window", F.slice(
        "words", F.col("at"), WINDOW_WORDS).alias("item_words"))
    items = stage_table(items.unionByName(_short_items(benchmark)), "benchmark")
    sizes = items.select(F.size("item_words").alias("size")).where(F.col("size") < WINDOW_WORDS).distinct()
    found = _windows(documents.select("doc_id", F.xxhash64("text").alias("text_hash"), "text"), ["doc_id", "text_hash"],
                     sorted(r["size"] for r in sizes.collect()))
    if items.count() <= BROADCAST_WINDOWS:
        # The words stay in the row they came from until a window matches.
        matched = found.join(F.broadcast(items), "window").withColumn("own", F.slice("words", F.col("at"), WINDOW_WORDS))
    else:
        matched = found.withColumn("own", F.slice("words", F.col("at"), WINDOW_WORDS)).drop("words").join(items, "window")
    matched = matched.select("doc_id", "text_hash", "item_id", "item_at", (F.col("at") - F.col("item_at")).alias("shift"),
                             F.arrays_zip(F.col("item_words").alias("asked"), F.col("own").alias("given")).alias("words"))
    # A word can be marked on one side only, for its capital letter.
    slots = F.transform(F.filter("words", lambda w: _is_slot(w["asked"])),
                        lambda w: F.struct(w["asked"].alias("asked"), _bare(w["given"]).alias("given")))
    changed = F.exists(slots, lambda w: _bare(w["asked"]) != w["given"])
    matched = matched.select("doc_id", "text_hash", "item_id", "item_at", "shift", slots.alias("slots"), changed.alias("changed"))
    telling = ~F.col("changed") | (F.size("slots") <= WINDOW_WORDS - LEAST_PLAIN_WORDS)
    # A group here is one place of one item in one text: no more rows than the item has windows.
    lined_up = matched.groupBy("doc_id", "text_hash", "item_id", "shift").agg(
        F.collect_set(F.when(telling, F.col("item_at"))).alias("places"),
        F.collect_set(F.when(~F.col("changed"), F.col("item_at"))).alias("unchanged"), F.array_distinct(F.flatten(F.collect_set("slots"))).alias("slots"),
        F.max("changed").alias("changed"))
    asked = F.array_distinct(F.transform("slots", lambda s: s["asked"]))
    consistent = F.size(asked) == F.size("slots")
    # Where a slot holds several values, only the windows that hold the item's own still count.
    shared = (lined_up.select("doc_id", "text_hash", "item_id", (F.col("changed") & consistent).alias("changed"),
                              F.explode(F.when(consistent, F.col("places")).otherwise(F.col("unchanged"))).alias("place"))
              .groupBy("doc_id", "text_hash", "item_id")
              .agg(F.count_distinct("place").alias("windows_found"), F.max("changed").alias("slots_changed")))
    sizes = items.groupBy("item_id").agg(F.count_distinct("item_at").alias("item_windows"))
    return (shared.join(sizes, "item_id").where(F.col("windows_found") >= F.least(F.lit(LEAST_WINDOWS), F.col("item_windows")))
            .select("doc_id", "text_hash", "item_id", "windows_found", "item_windows", "slots_changed"))


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    return benchmark_leaks(spark.read.parquet(table_path(folder, "documents")),
                           spark.read.parquet(table_path(folder, "benchmark"))).drop("text_hash")


def documents_without_leaks(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """The documents that hold no benchmark item; all columns stay."""
    leaks = benchmark_leaks(documents, spark.read.parquet(table_path(folder, "benchmark")))
    # Written first: Spark then knows its size, and broadcasts it only if that is small.
    leak_id, leak_hash = (unused_name(documents, n) for n in ("leak_id", "leak_hash"))
    leaks = stage_table(leaks.select(F.col("doc_id").alias(leak_id), F.col("text_hash").alias(leak_hash)).distinct(), "leaks")
    return documents.join(leaks, F.col("doc_id").eqNullSafe(F.col(leak_id)) & (F.xxhash64("text") == F.col(leak_hash)), "left_anti")
