"""Jobs over lines of text files (table ``text_lines``: file_path, line_offset, line)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import text as textops
from tessera.operators.ordering import running_totals
from tessera.session import new_folder
from tessera.sources.tables import read_table
from tessera.sources.text import read_lines, read_lines_with_offsets, write_kv_lines, write_line_files

BLOCK_BYTES = 134_217_728


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_lines")


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``word, count`` of whitespace-separated words over all lines."""
    return textops.word_counts(_lines(spark, data_dir), "line", "whitespace")


def word_count_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens split at every single space and write them as ``word: count``
    lines to a new folder; returns the written lines read back as ``word, count``."""
    counts = textops.word_counts(_lines(spark, data_dir), "line", "space")
    folder = new_folder(spark, "word-count-lines")
    counts.select(F.format_string("%s: %d", "word", "count").alias("value")).write.mode("errorifexists").text(folder)
    back = spark.read.option("lineSep", "\n").text(folder)
    return back.select(
        # A token holds no space, so the first colon before a space ends it.
        F.substring_index("value", ": ", 1).alias("word"),
        F.substring_index("value", ": ", -1).cast("long").alias("count"),
    )


def line_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines containing ``a`` and lines containing ``b``, in one pass."""
    return textops.line_match_counts(_lines(spark, data_dir), {"lines_with_a": "a", "lines_with_b": "b"})


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line's tokens in each tokenising mode, numbered from 0."""
    return textops.tokenize_all_modes(_lines(spark, data_dir), "line", keep=["file_path", "line_offset"])


def filter_contains(spark: SparkSession, data_dir: str, needle: str = "spark") -> DataFrame:
    """Lines containing ``needle`` literally and case-sensitively."""
    return textops.filter_contains(_lines(spark, data_dir), needle).select("file_path", "line_offset", "line")


# The needles counted by count_matching: a, b, spark and U+00E9 (e with acute).
COUNT_MATCHING_NEEDLES = ["a", "b", "spark", "é"]


def count_matching(spark: SparkSession, data_dir: str, needles: list[str] | None = None) -> DataFrame:
    """``needle, lines`` for several literal needles, in one scan."""
    return textops.count_lines_containing(_lines(spark, data_dir), needles or COUNT_MATCHING_NEEDLES)


def sort_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts in ascending byte order of the word, numbered by ``pos``."""
    return textops.sorted_word_counts(word_counts(spark, data_dir))


def top_words(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent whitespace-separated words: ``rank, word, count``."""
    return textops.top_words(word_counts(spark, data_dir), k)


def inverted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search index over all files, saved in order of the word so that a lookup reads few row groups."""
    folder = new_folder(spark, "word-index")
    index = textops.inverted_index(_lines(spark, data_dir))
    # The file is part of the range, so a word found in very many files is spread over tasks.
    index.repartitionByRange("word", "file_path").sortWithinPartitions("word", "file_path").write.parquet(folder)
    return spark.read.parquet(folder)


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct whitespace-separated words."""
    return textops.approx_distinct_words(_lines(spark, data_dir))


def file_write_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every file of ``text_lines`` under a new folder and read it back
    as ``file_path, line_offset, line`` (offsets recomputed from the bytes)."""
    root = new_folder(spark, "text-files")
    write_line_files(_lines(spark, data_dir), root)
    return read_lines_with_offsets(spark, f"{root}/", root=root)


def word_count_files(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Count whitespace words over all text files below ``input_dir`` and write
    ``word<TAB>count`` lines, in byte order of the word, to ``output_dir``.

    Fails without writing if ``output_dir`` exists.  Returns the written
    counts read back as ``word, count``.
    """
    lines = read_lines(spark, f"{input_dir.rstrip('/')}/", root=input_dir)
    counts = textops.word_counts(lines, "line", "whitespace")
    write_kv_lines(counts, "word", "count", output_dir)
    back = spark.read.option("lineSep", "\n").text(output_dir)
    return back.select(
        F.substring_index("value", "\t", 1).alias("word"),
        F.substring_index("value", "\t", -1).cast("long").alias("count"),
    )


def text_scan(spark: SparkSession, root: str, glob: str) -> DataFrame:
    """``file_path, line`` of the files below ``root`` matching ``glob``
    (``*`` matches within one path segment); paths are relative to ``root``."""
    return read_lines(spark, f"{root.rstrip('/')}{glob}", root=root)


def text_scan_offsets(spark: SparkSession, root: str) -> DataFrame:
    """``file_path, line_offset, line`` for every file below ``root``."""
    return read_lines_with_offsets(spark, f"{root.rstrip('/')}/", root=root)


def merge_small_files(spark: SparkSession, data_dir: str, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Lay all files end to end in merged files of about one storage block, and return the index that finds each again.

    A file belongs to the block in which it starts, so none is cut.
    """
    lines = _lines(spark, data_dir)
    sizes = lines.groupBy("file_path").agg(F.sum(F.octet_length("line") + 1).alias("bytes"))
    ends = running_totals(sizes.withColumn("all", F.lit(0)), "all", ["file_path"], "bytes", "end")
    starts = ends.select("file_path", "bytes", (F.col("end") - F.col("bytes")).alias("start"))
    starts = starts.withColumn("merged_no", F.expr(f"start div {block_bytes}"))
    first = starts.groupBy("merged_no").agg(F.min("start").alias("first"))
    index = starts.join(first, "merged_no").select("file_path", "merged_no", (F.col("start") - F.col("first")).alias("start_offset"), "bytes")
    folder = new_folder(spark, "merged-index")
    index.write.parquet(folder)
    index = spark.read.parquet(folder)
    placed = lines.join(index, "file_path").select(
        F.format_string("/merged-%08d", "merged_no").alias("file_path"), (F.col("start_offset") + F.col("line_offset")).alias("line_offset"), "line"
    )
    write_line_files(placed, new_folder(spark, "merged-files"))
    return index


def search_files(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` files that match the words of each search request best (BM25)."""
    return textops.search_files(_lines(spark, data_dir), read_table(spark, data_dir, "lookup_requests"), k)


# ---- DuckDB SQL stating each result (tables registered as views under their names) ----

# Whitespace words: runs of characters other than space, TAB, LF, CR and FF.
WORD_COUNT_SQL = r"""
SELECT word, count(*)::BIGINT AS count
FROM (SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM text_lines)
GROUP BY word
"""

# Tokens split at every space, trailing empty tokens dropped.
SPACE_WORD_COUNT_SQL = r"""
SELECT word, count(*)::BIGINT AS count
FROM (
  SELECT unnest(CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(line, ' '), ' ') END) AS word
  FROM text_lines)
GROUP BY word
"""

LINE_MATCH_COUNTS_SQL = r"""
SELECT count(*) FILTER (WHERE contains(line, 'a'))::BIGINT AS lines_with_a,
       count(*) FILTER (WHERE contains(line, 'b'))::BIGINT AS lines_with_b
FROM text_lines
"""

TOKENIZE_SQL = r"""
WITH arrays AS (
  SELECT file_path, line_offset, 'whitespace' AS mode, regexp_extract_all(line, '[^ \t\n\r\f]+') AS toks FROM text_lines
  UNION ALL
  SELECT file_path, line_offset, 'space', CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[]
                                               ELSE string_split(rtrim(line, ' '), ' ') END FROM text_lines
  UNION ALL
  SELECT file_path, line_offset, 'space_nonempty', list_filter(string_split(line, ' '), lambda x: x <> '') FROM text_lines)
SELECT file_path, line_offset, mode, (i - 1)::INTEGER AS position, toks[i] AS token
FROM (SELECT *, unnest(range(1, len(toks) + 1)) AS i FROM arrays)
"""

FILTER_CONTAINS_SQL = r"""
SELECT file_path, line_offset, line FROM text_lines WHERE contains(line, 'spark')
"""

COUNT_MATCHING_SQL = r"""
SELECT n.needle, (SELECT count(*) FROM text_lines t WHERE contains(t.line, n.needle))::BIGINT AS lines
FROM (VALUES ('a'), ('b'), ('spark'), ('é')) AS n(needle)
"""

SORT_BY_KEY_SQL = r"""
SELECT row_number() OVER (ORDER BY encode(word))::BIGINT AS pos, word, count
FROM (""" + WORD_COUNT_SQL + r""")
"""

INVERTED_INDEX_SQL = r"""
SELECT word, file_path, count(*)::BIGINT AS count, min(line_offset) AS first_offset
FROM (SELECT file_path, line_offset, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM text_lines)
GROUP BY word, file_path
"""

TOP_WORDS_SQL = r"""
SELECT row_number() OVER (ORDER BY count DESC, encode(word))::INTEGER AS rank, word, count
FROM (""" + WORD_COUNT_SQL + r""")
ORDER BY count DESC, encode(word) LIMIT 20
"""

FILE_WRITE_READ_SQL = r"""
SELECT file_path, line_offset, line FROM text_lines
"""

MERGE_SMALL_FILES_SQL = r"""
WITH sizes AS (SELECT file_path, sum(octet_length(encode(line)) + 1)::BIGINT AS bytes FROM text_lines GROUP BY 1),
starts AS (SELECT *, (sum(bytes) OVER (ORDER BY encode(file_path)) - bytes)::BIGINT AS start FROM sizes)
SELECT file_path, start // 134217728 AS merged_no, start - min(start) OVER (PARTITION BY start // 134217728) AS start_offset, bytes
FROM starts
"""

SEARCH_FILES_SQL = r"""
WITH files AS (
  SELECT file_path, flatten(list(regexp_extract_all(line, '[^ \t\n\r\f]+'))) AS words FROM text_lines GROUP BY 1),
n AS (SELECT count(*) AS n, avg(len(words)) AS avg_len FROM files),
tf AS (SELECT file_path, len(words) AS len, unnest(words) AS word FROM files),
tfs AS (SELECT file_path, any_value(len) AS len, word, count(*) AS tf FROM tf GROUP BY file_path, word),
df AS (SELECT word, count(*) AS df FROM tfs GROUP BY word),
asked AS (SELECT DISTINCT request_id, unnest(regexp_extract_all(words, '[^ \t\n\r\f]+')) AS word FROM lookup_requests),
scored AS (
  SELECT request_id, file_path,
         round(sum(ln(1 + (n - df + 0.5) / (df + 0.5)) * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * len / avg_len))), 9) AS score
  FROM asked JOIN tfs USING (word) JOIN df USING (word), n GROUP BY 1, 2)
SELECT * FROM (
  SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY score DESC, encode(file_path))::INTEGER AS rank, file_path, score
  FROM scored) WHERE rank <= 10
"""
