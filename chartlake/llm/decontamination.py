"""Finding and removing benchmark passages in training texts.

The benchmark's n-grams of words are a small set that every executor can hold.
A window of n words holds a whole block of n / 2 words wherever it starts, so it
is enough to look up every text's blocks, one after the other, among all runs
of that length in the benchmark. Only texts with a match have all their windows
probed; matches are verified word by word, and the words they cover are
counted or cut out. Everything runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.llm.rows import column, row_key

#: Everything that is not a word: ASCII but for digits and letters.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WITH_GAP = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*"
#: Benchmark n-grams up to this many are broadcast; larger sets are joined by shuffle.
BROADCAST_UP_TO = 500_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """The words of a text in their own case; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BETWEEN_WORDS), "")


def grams(found: Column, length: int) -> Column:
    """Every run of ``length`` words with its position from 0, as ``start, length, gram``."""
    starts = F.when(F.size(found) >= length, F.sequence(F.lit(0), F.size(found) - length)).otherwise(F.array().cast("array<int>"))
    return F.transform(
        starts, lambda i: F.struct(i.alias("start"), F.lit(length).alias("length"), F.array_join(F.slice(found, i + 1, length), " ").alias("gram"))
    )


def benchmark_grams(benchmark: DataFrame, window: int, id_col: str, text_col: str) -> DataFrame:
    """``item, length, exact, loose``: the items' windows, A-Z in lower case and all in lower case."""
    items = benchmark.select(column(id_col).cast("string").alias("item"), words(column(text_col)).alias("words"))
    whole = F.array(F.struct(F.lit(0).alias("start"), F.size("words").alias("length"), F.array_join("words", " ").alias("gram")))
    each = items.where(F.size("words") > 0).select(
        "item", F.explode(F.when(F.size("words") >= window, grams(F.col("words"), window)).otherwise(whole)).alias("g")
    )
    exact = F.translate("g.gram", _UPPER, _LOWER)
    return each.select("item", "g.length", exact.alias("exact"), F.lower(exact).alias("loose")).distinct()


def with_any_block(docs: DataFrame, wanted: DataFrame, shortest: int, id_col: str, text_col: str) -> DataFrame:
    """Keys ``doc`` of the rows that may hold a window: those that share an aligned block with one."""
    block = (shortest + 1) // 2
    # Lower case can depend on what follows a letter, so each word is lowered on its own on both sides.
    runs = F.transform(grams(F.transform(F.split("exact", " "), F.lower), block), lambda gram: gram["gram"])
    blocks = wanted.select(F.explode(runs).alias("block")).distinct()
    blocks = F.broadcast(blocks) if blocks.limit(BROADCAST_UP_TO + 1).count() <= BROADCAST_UP_TO else blocks
    found = F.transform(words(column(text_col)), F.lower)
    starts = F.when(F.size("words") >= block, F.sequence(F.lit(1), F.size("words") - block + 1, F.lit(block)))
    each = F.transform(starts, lambda at: F.array_join(F.slice("words", at, F.lit(block)), " "))
    aligned = docs.select(row_key(id_col, text_col).alias("doc"), found.alias("words")).select("doc", F.explode(each).alias("block"))
    return aligned.join(blocks, "block").select("doc").distinct()


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int, id_col: str, text_col: str, item_col: str, item_text_col: str) -> DataFrame:
    """``doc, hits, items`` for each row with benchmark windows: word positions covered, and the items."""
    wanted = benchmark_grams(benchmark, window, item_col, item_text_col)
    size = wanted.limit(BROADCAST_UP_TO + 1).count()
    lengths = [row.length for row in wanted.select("length").distinct().collect()] or [window]  # at most `window` values
    likely = with_any_block(docs, wanted, min(lengths), id_col, text_col)
    texts = docs.select(row_key(id_col, text_col).alias("doc"), column(text_col).alias("text")).join(likely, "doc", "left_semi")
    found = texts.select("doc", words(F.col("text")).alias("words"))
    every = F.concat(*[grams(F.col("words"), length) for length in sorted(lengths)]) if len(lengths) > 1 else grams(F.col("words"), lengths[0])
    probes = found.select("doc", F.explode(every).alias("g")).select("doc", "g.start", "g.gram", F.lower("g.gram").alias("loose"))
    # Lower case of every script finds all matches and perhaps more; the exact rule decides.
    matched = probes.join(F.broadcast(wanted) if size <= BROADCAST_UP_TO else wanted, "loose").where(
        F.translate("gram", _UPPER, _LOWER) == F.col("exact")
    )
    covered = F.array_distinct(F.flatten(F.collect_set(F.sequence("start", F.col("start") + F.col("length") - 1))))
    return matched.groupBy("doc").agg(covered.alias("hits"), F.collect_set("item").alias("items"))


def mark_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """``doc, n_words, hits, items`` for every row of ``docs``.

    A window is ``window`` consecutive words of a benchmark item, or a whole
    shorter item; an item without words matches nothing. ``hits`` lists the
    positions of words inside matched windows, ``items`` the items found, as
    sorted text; items without an id count for hits only. Null texts have no words.
    ``doc`` is the row's key: its id and text hash.
    """
    hits = benchmark_hits(docs, benchmark, window, id_col, text_col, item_col, item_text_col)
    every = docs.select(row_key(id_col, text_col).alias("doc"), F.size(words(column(text_col))).cast("long").alias("n_words"))
    return every.join(hits, "doc", "left").select(
        "doc", "n_words",
        F.coalesce("hits", F.array().cast("array<int>")).alias("hits"),
        F.array_sort(F.coalesce("items", F.array().cast("array<string>"))).alias("items"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the rows that hold any benchmark window."""
    hits = benchmark_hits(docs, benchmark, window, id_col, text_col, "item_id", "text").select("doc")
    names = [column(name) for name in docs.columns]
    keyed = docs.select(F.struct(*names).alias("row"), row_key(id_col, text_col).alias("doc"))
    return keyed.join(hits, "doc", "left_anti").select(*[F.col("row").getField(name).alias(name) for name in docs.columns])


def cut_benchmark_spans(docs: DataFrame, benchmark: DataFrame, window: int = 10, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the words of benchmark windows, and the gaps after them, cut from the texts."""
    hits = benchmark_hits(docs, benchmark, window, id_col, text_col, "item_id", "text").select("doc", "hits")
    names = [column(name) for name in docs.columns]
    keyed = docs.select(F.struct(*names).alias("row"), row_key(id_col, text_col).alias("doc"))
    text = F.col("row").getField(text_col)
    pieces = F.regexp_extract_all(text, F.lit(WITH_GAP), F.lit(0))
    lead = F.regexp_extract(text, "^" + BETWEEN_WORDS, 0)
    rest = F.concat(lead, F.array_join(F.filter(pieces, lambda _, i: ~F.array_contains("hits", i)), ""))
    cut = F.when(F.col("hits").isNull(), text).otherwise(rest)
    return keyed.join(hits, "doc", "left").select(
        *[cut.alias(name) if name == text_col else F.col("row").getField(name).alias(name) for name in docs.columns]
    )
