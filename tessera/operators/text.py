"""Text operators: tokens, word counts, line matching, top words.

Counting is a hash aggregation with a map-side partial step, so a very common
word is reduced inside each task before the shuffle and never concentrates
rows in one task.  Line matching computes every needle in one scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.tokens import MODES, tokens
from tessera.operators.ordering import with_position


def explode_tokens(
    df: DataFrame, text_col: str = "line", mode: str = "whitespace", keep: list[str] | None = None,
    token_col: str = "token", position_col: str | None = None,
) -> DataFrame:
    """One row per token of ``text_col``; ``keep`` columns are carried along.

    With ``position_col`` the token's 0-based index in its line is added.
    """
    keep = list(keep or [])
    arr = tokens(F.col(text_col), mode)
    if position_col:
        return df.select(*keep, F.posexplode(arr).alias(position_col, token_col)).withColumn(
            position_col, F.col(position_col).cast("int")
        )
    return df.select(*keep, F.explode(arr).alias(token_col))


def tokenize_all_modes(df: DataFrame, text_col: str = "line", keep: list[str] | None = None) -> DataFrame:
    """Tokens of every line in each mode: ``keep..., mode, position, token``.

    The line is read once; the three token arrays are built side by side and
    exploded together, so there is no union of three scans.
    """
    keep = list(keep or [])
    per_mode = F.array(
        *[F.struct(F.lit(m).alias("mode"), tokens(F.col(text_col), m).alias("toks")) for m in MODES]
    )
    by_mode = df.select(*keep, F.explode(per_mode).alias("_m"))
    return by_mode.select(
        *keep,
        F.col("_m.mode").alias("mode"),
        F.posexplode(F.col("_m.toks")).alias("position", "token"),
    ).withColumn("position", F.col("position").cast("int"))


def word_counts(df: DataFrame, text_col: str = "line", mode: str = "whitespace") -> DataFrame:
    """``word, count`` with one row per distinct token."""
    words = df.select(F.explode(tokens(F.col(text_col), mode)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def inverted_index(df: DataFrame, text_col: str = "line", mode: str = "whitespace") -> DataFrame:
    """``word, file_path, count, first_offset``: where each word occurs, how often, and on which line first."""
    words = df.select("file_path", "line_offset", F.explode(tokens(F.col(text_col), mode)).alias("word"))
    return words.groupBy("word", "file_path").agg(
        F.count(F.lit(1)).alias("count"), F.min("line_offset").alias("first_offset")
    )


def batch_word_counts(df: DataFrame, batch_col: str, text_col: str = "line", mode: str = "space") -> DataFrame:
    """``batch, word, count``: counts within each batch, nothing carried over."""
    words = df.select(F.col(batch_col), F.explode(tokens(F.col(text_col), mode)).alias("word"))
    return words.groupBy(batch_col, "word").agg(F.count(F.lit(1)).alias("count"))


def contains_literal(c: Column, needle: str) -> Column:
    """Case-sensitive literal substring test."""
    return c.contains(F.lit(needle))


def filter_contains(df: DataFrame, needle: str, text_col: str = "line") -> DataFrame:
    """Rows whose ``text_col`` contains ``needle`` literally."""
    return df.where(contains_literal(F.col(text_col), needle))


def count_lines_containing(df: DataFrame, needles: list[str], text_col: str = "line") -> DataFrame:
    """``needle, lines``: rows containing each needle, all needles in one scan."""
    if not needles:
        raise ValueError("at least one needle is required")
    aggs = [F.count_if(contains_literal(F.col(text_col), n)).alias(f"_n{i}") for i, n in enumerate(needles)]
    wide = df.agg(*aggs)
    pairs = F.array(*[F.struct(F.lit(n).alias("needle"), F.col(f"_n{i}").alias("lines")) for i, n in enumerate(needles)])
    return wide.select(F.inline(pairs))


def line_match_counts(df: DataFrame, needles: dict[str, str], text_col: str = "line") -> DataFrame:
    """One row with a column per entry of ``needles`` (column name -> needle)."""
    return df.agg(*[F.count_if(contains_literal(F.col(text_col), n)).alias(name) for name, n in needles.items()])


def sorted_word_counts(counts: DataFrame) -> DataFrame:
    """Word counts numbered by ``pos`` in ascending byte order of the word."""
    return with_position(counts, [F.col("word").asc()], "pos").select("pos", "word", "count")


def top_words(counts: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent words, ties by byte order: ``rank, word, count``.

    ``orderBy().limit()`` runs as a per-task top-k followed by a merge of at
    most ``k`` rows per task, so no task sees more than its own input.
    """
    top = counts.orderBy(F.col("count").desc(), F.col("word").asc()).limit(k)
    # At most k rows reach this window.
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("count").desc(), F.col("word").asc())).cast("int")
    )
    return ranked.select("rank", "word", "count")


def approx_distinct_words(df: DataFrame, text_col: str = "line", mode: str = "whitespace", rsd: float = 0.01) -> DataFrame:
    """``distinct_words``: a HyperLogLog++ estimate of distinct tokens.

    Each task builds a sketch of its own tokens; only sketches are shuffled.
    """
    words = df.select(F.explode(tokens(F.col(text_col), mode)).alias("word"))
    return words.agg(F.approx_count_distinct("word", rsd).cast("double").alias("distinct_words"))


def search_files(lines: DataFrame, requests: DataFrame, k: int, k1: float = 1.2, b: float = 0.75) -> DataFrame:
    """``request_id, rank, file_path, score``: the ``k`` best files for the ``words`` of every request, by BM25.

    Words are separated by white space and compared exactly; a word repeated
    in a request counts once.  Scores have nine decimals; equal ones stand in
    byte order of the path.  Only words that some request holds are shuffled.
    """
    found = lines.select("file_path", tokens(F.col("line"), "whitespace").alias("found"))
    lengths = found.groupBy("file_path").agg(F.sum(F.size("found")).alias("length"))
    files = lengths.agg(F.count(F.lit(1)).alias("n"), F.avg("length").alias("length")).first()
    asked = requests.select("request_id", F.explode(tokens(F.col("words"), "whitespace")).alias("word")).distinct()
    wanted = found.select("file_path", F.explode("found").alias("word")).join(asked.select("word").distinct(), "word", "left_semi")
    counts = wanted.groupBy("file_path", "word").agg(F.count(F.lit(1)).alias("tf"))
    holding = counts.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    rarity = F.log(1 + (files["n"] - F.col("df") + 0.5) / (F.col("df") + 0.5))
    damped = F.col("tf") + k1 * (1 - b + b * F.col("length") / F.lit(files["length"]))
    parts = counts.join(holding, "word").join(lengths, "file_path").select("file_path", "word", (rarity * (k1 + 1) * F.col("tf") / damped).alias("part"))
    scores = asked.join(parts, "word").groupBy("request_id", "file_path").agg(F.round(F.sum("part"), 9).alias("score"))
    order = Window.partitionBy("request_id").orderBy(F.desc("score"), "file_path")
    return scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("request_id", "rank", "file_path", "score")
