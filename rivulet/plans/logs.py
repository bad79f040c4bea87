"""Log triage over application log lines: word counts, level counts, missing files, important lines.

A log row is one line of a daily file (``yyyyMMdd.log``) on a host, meant as
``[level]<TAB>method<TAB>content``. Nothing is trimmed or case-folded: ' [warn]' and '[WARN]' are
not '[warn]'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.columns import with_columns_once
from rivulet.functions.text import jvm_split, jvm_trim
from rivulet.operators.relational import all_values
from rivulet.operators.words import word_counts
from rivulet.sources.tables import read_table

TABLE = "app_logs"
IMPORTANT_LEVELS = ("[error]", "[warn]")


def log_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, TABLE, spread=True)


def log_word_count(spark: SparkSession, base: str) -> DataFrame:
    """Occurrences of each space-separated word over all lines, case-sensitive."""
    return word_counts(log_lines(spark, base), "line")


def log_level_counts(spark: SparkSession, base: str) -> DataFrame:
    """Lines per (host, file, raw level field): the text before the first tab, as written."""
    lines = log_lines(spark, base).withColumn("log_level", F.substring_index("line", "\t", 1))
    return lines.groupBy("host", "file_name", "log_level").agg(F.count("*").alias("cnt"))


def log_file_gaps(spark: SparkSession, base: str) -> DataFrame:
    """(host, file) pairs, over all known hosts and known daily files, with no line.

    Each host is expanded against the names of all daily files; an anti-join removes the pairs that
    exist.
    """
    lines = log_lines(spark, base).select("host", "file_name")
    hosts = lines.select("host").distinct().withColumn("files", all_values(lines, "file_name"))
    grid = hosts.select("host", F.explode("files").alias("file_name"))
    return grid.join(lines.distinct(), ["host", "file_name"], "left_anti")


def parsed_logs(spark: SparkSession, base: str) -> DataFrame:
    """Lines split on tab (trailing empty fields dropped) into level, method and content."""
    return parse_log_lines(log_lines(spark, base))


def parse_log_lines(lines: DataFrame) -> DataFrame:
    """Add status, log_level, method and content parsed from ``line``."""
    lines = with_columns_once(lines, {"_f": jvm_split("line", "\t")})
    ok = F.size("_f") >= 3
    return (lines.withColumn("status", F.when(ok, "ok").otherwise("too_few_fields"))
            .withColumn("log_level", F.when(ok, F.get("_f", 0)))
            .withColumn("method", F.when(ok, F.get("_f", 1)))
            .withColumn("content", F.when(ok, F.get("_f", 2)))
            .drop("_f"))


def log_triage(spark: SparkSession, base: str) -> DataFrame:
    """Lines whose level is exactly '[error]' or '[warn]', with their parsed fields."""
    return important_lines(parsed_logs(spark, base))


def important_lines(parsed: DataFrame) -> DataFrame:
    p = parsed.filter(F.col("log_level").isin(*IMPORTANT_LEVELS))
    return p.select("host", "file_name", "line_no", "log_level", "method", "content")


def log_problem_summary(spark: SparkSession, base: str) -> DataFrame:
    """Recurring problems: warning and error lines that differ only in their numbers, with when and where they occur.

    Lines of files not named ``yyyyMMdd.log`` count, but have no day.
    """
    name = F.regexp_extract("file_name", "\\A([0-9]{8})\\.log\\z", 1)
    day = F.try_to_date(name, "yyyyMMdd")
    problem = jvm_trim(F.regexp_replace("content", "[0-9]+", "#"))
    lines = important_lines(parsed_logs(spark, base)).select("log_level", "method", problem.alias("problem"), "host", day.alias("day"))
    return lines.groupBy("log_level", "method", "problem").agg(
        F.count("*").alias("lines"), F.count_distinct("host").alias("hosts"), F.min("day").alias("first_day"),
        F.max("day").alias("last_day"))


def log_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Lines with fewer than three fields; they go to a reject output and do not stop the job."""
    return parsed_logs(spark, base).filter(F.col("status") != "ok").select("host", "file_name", "line_no", "line")
