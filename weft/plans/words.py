"""Word counts and per-key line lists over text lines and documents.

Two tokenisations are offered because text jobs disagree on what a word is:

* *space split*: cut at every single space; inner and leading empty pieces
  are counted as the empty word, trailing ones are dropped;
* *whitespace tokens*: maximal runs of characters other than space, tab,
  LF, CR and form feed; there are no empty words.

All counts are BIGINT partial-then-final aggregates. Jobs that write files
use a fresh folder below the session's work folder when given no ``output``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.functions.text import first_field, join_fields, render_pair, split_fields, tokenize
from weft.operators.aggregates import collect_by_key, count_words, render_key_list
from weft.session import new_work_path, output_path, table
from weft.sinks import files

SPACE_SPLIT_WORD_COUNT_SQL = """
SELECT word, count(*)::BIGINT AS n, '(' || word || ',' || count(*)::BIGINT || ')' AS line
FROM (
  SELECT unnest(CASE WHEN value = '' THEN ['']
                     WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(value, ' '), ' ') END) AS word
  FROM text_lines)
GROUP BY word
"""

SPACE_SPLIT_WORD_COUNT_CSV_SQL = """
SELECT word, count(*)::BIGINT AS n, word || ',' || count(*)::BIGINT AS line
FROM (
  SELECT unnest(CASE WHEN value = '' THEN ['']
                     WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(value, ' '), ' ') END) AS word
  FROM text_lines)
GROUP BY word
"""

WHITESPACE_WORD_COUNT_TSV_SQL = """
SELECT word, count(*)::BIGINT AS n, word || chr(9) || count(*)::BIGINT AS line
FROM (SELECT unnest(regexp_split_to_array(value, '[ \\t\\n\\r\\f]+')) AS word FROM text_lines)
WHERE word <> ''
GROUP BY word
"""

DOCUMENT_WORD_COUNT_SQL = """
SELECT word, count(*)::BIGINT AS n
FROM (SELECT unnest(regexp_split_to_array(text, '[ \\t\\n\\r\\f]+')) AS word
      FROM documents WHERE text IS NOT NULL)
WHERE word <> ''
GROUP BY word
"""

LINES_BY_FIRST_FIELD_SQL = """
SELECT key, list(value ORDER BY value) AS lines,
       '(' || key || ',[' || array_to_string(list(value ORDER BY value), ', ') || '])' AS rendered
FROM (SELECT split_part(value, ',', 1) AS key, value FROM country_city_lines)
GROUP BY key
"""


def space_split_counts(lines: DataFrame, column: str = "value") -> DataFrame:
    """``(word, n)`` for words cut at single spaces."""
    return count_words(lines.select(column), split_fields(column, " "))


def whitespace_counts(lines: DataFrame, column: str = "value") -> DataFrame:
    """``(word, n)`` for whitespace-separated words; null text yields nothing."""
    text = lines.where(F.col(column).isNotNull()).select(column)
    return count_words(text, tokenize(column))


def word_count_space_tuples(spark: SparkSession, base_dir: str, output: str | None = None,
                            num_files: int | None = None) -> DataFrame:
    """Count space-split words of ``text_lines``; each result line is ``(word,n)``.

    The lines are written as text files to ``output``, spread over
    ``num_files`` files when given (no repartition otherwise).
    """
    counts = space_split_counts(table(spark, base_dir, "text_lines"))
    result = counts.withColumn("line", render_pair("word", "n"))
    return files.save_with_lines(result, "line", output, "word-count", num_files)


def word_count_combine_by_key(spark: SparkSession, base_dir: str, output: str | None = None,
                              num_files: int | None = None) -> DataFrame:
    """Space-split word count computed as per-task partial counts merged per word.

    The partial step is the map-side half of Spark's hash aggregate: each
    task keeps one running count per word (create = 1, merge value = +1) and
    the shuffle merges those counts (merge combiners = +). The result does
    not depend on the number of tasks and equals
    :func:`word_count_space_tuples`.
    """
    lines = table(spark, base_dir, "text_lines").select("value")
    words = lines.select(F.explode(split_fields("value", " ")).alias("word"))
    counts = words.groupBy("word").agg(F.sum(F.lit(1).cast("bigint")).alias("n"))
    result = counts.withColumn("line", render_pair("word", "n"))
    return files.save_with_lines(result, "line", output, "word-count", num_files)


def word_count_space_csv(spark: SparkSession, base_dir: str, output: str | None = None,
                         num_files: int | None = None) -> DataFrame:
    """Space-split word count written as ``word,n`` lines, no header and no quoting."""
    counts = space_split_counts(table(spark, base_dir, "text_lines"))
    result = counts.withColumn("line", join_fields(",", "word", "n"))
    return files.save_with_lines(result, "line", output, "word-count", num_files)


def word_count_whitespace_tsv(spark: SparkSession, base_dir: str, output: str | None = None,
                              num_files: int | None = None) -> DataFrame:
    """Whitespace word count written as ``word<TAB>n``.

    Written files are hash-partitioned by word, so each word is in exactly
    one file, and each file is sorted by the word's bytes.
    """
    counts = whitespace_counts(table(spark, base_dir, "text_lines"))
    result = counts.withColumn("line", join_fields("\t", "word", "n"))
    result = files.save(result, new_work_path(spark, "word-count-rows"))
    files.write_sorted_lines(result, "word", "line", output_path(spark, output, "word-count"),
                             num_files=num_files, unique_keys=True)
    return result


def document_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whitespace word count over the text of every document."""
    return whitespace_counts(table(spark, base_dir, "documents").select("text"), "text")


def collect_lines_by_key(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Group ``country_city_lines`` by their first comma field and list whole lines.

    ``rendered`` is ``(key,[line, line, ...])``; one rendered line per key is
    written as text to ``output``.
    """
    lines = table(spark, base_dir, "country_city_lines")
    grouped = collect_by_key(lines, first_field("value"), F.col("value"), "key", "lines")
    result = grouped.withColumn("rendered", render_key_list("key", "lines"))
    return files.save_with_lines(result, "rendered", output, "lines-by-key")
