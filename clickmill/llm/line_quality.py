"""Clean documents line by line, then reject those that lose too much text.

Everything runs as built-in Spark functions on whole texts, without a shuffle:
each document is cleaned inside the row it arrives in.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE_CLASS = r"[\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"
REPEAT_WINDOW = 5

#: Separators between the links of a menu or breadcrumb.
NAVIGATION = r"\s[|»›·•>]+\s"
#: Five or more lines in a row of one to four words that no mark closes: a menu with an entry on each line.
#: Blank lines may lie between.  Longer runs than 200 match piece by piece.
MENU = (
    r"(?m)^(?:(?=[^\n]{1,40}(?:\n|\z))(?:[^\S\n]*+\S++){1,4}+(?<![.!?…:;,\"”’)\]。！？；，、।؟])"
    r"[^\S\n]*+(?:\n\s*+|\z)){5,200}+"
)
#: Runs of marks that prose does not use.
SHOUTED_MARKS = r"[!?]{2,}|[#*$%&<>=~_]{3,}"
#: Phrases of page furniture; they count against short lines only.
BOILERPLATE = (
    r"(?i)\b(all rights reserved|cookie policy|privacy policy|terms of (use|service)|accept cookies"
    r"|enable javascript|subscribe to our|sign in|log in|click here|read more|share this|back to top)\b"
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, with ``value`` computed once however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def word_array(text: Column) -> Column:
    return F.array_remove(F.split(text, f"{SPACE_CLASS}+"), "")


def repeated_words(words: Column, window: int = REPEAT_WINDOW) -> Column:
    """How many words lie in a ``window``-word run that occurs at least twice in the text."""

    def covered(starts: Column) -> Column:
        steps = F.transform(
            starts, lambda s, k: F.least(F.lit(window), F.coalesce(F.get(starts, k + 1) - s, F.lit(window)))
        )
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def repeated(runs: Column) -> Column:
        """Starts of the runs whose neighbour in hash order is equal."""
        def twin(run: Column, k: Column) -> Column:
            before, after = F.get(runs, k - 1), F.get(runs, k + 1)
            same = F.coalesce(before["h"] == run["h"], F.lit(False)) | F.coalesce(after["h"] == run["h"], F.lit(False))
            return same

        return F.sort_array(F.transform(F.filter(runs, twin), lambda run: run["at"]))

    def runs(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(hashes) - window)
        return F.sort_array(F.transform(starts, lambda i: F.struct(
            F.xxhash64(*[F.get(hashes, i + j) for j in range(window)]).alias("h"), i.alias("at"))))

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    counted = let(let(let(hashes, runs), repeated), covered)
    return F.when(F.size(words) >= window, counted).otherwise(F.lit(0))


def line_fails(line: Column) -> Column:
    """True for a line that is a menu, page furniture or has marks instead of prose."""
    words = F.size(F.split(F.trim(line), f"{SPACE_CLASS}+"))
    links = F.regexp_count(line, F.lit(NAVIGATION))
    marks = F.regexp_count(line, F.lit(SHOUTED_MARKS))
    return (
        ((links >= 2) & (links * 5 >= words))
        | ((marks >= 2) & (marks * 5 >= words))
        | ((words <= 15) & line.rlike(BOILERPLATE))
    )


def clean_lines(
    docs: DataFrame, text: str = "text", max_loss: float = 0.5, min_words: int = 10, max_repeat: float = 0.2
) -> DataFrame:
    """Add line statistics, the cleaned text and a verdict to each document.

    Lines that fail a rule and menus of bare short lines are removed; a document is kept if at most
    ``max_loss`` of its non-space characters went with them.  ``base_failed``
    marks documents with fewer than ``min_words`` words or with more than
    ``max_repeat`` of their words in repeated five-word runs; these are never
    kept.  A null or empty text has no words and fails.  Repeated rows each get
    their own verdict, and an empty table gives an empty one.  Added columns replace input columns of the same name:
    n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, clean_text,
    base_failed, kept.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    worded = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    prose = F.split(F.regexp_replace(body, MENU, ""), "\n")
    word_stats = max(docs.columns, key=len) + "_"  # longer than the name of any input column
    measured = docs.withColumns({
        "clean_text": F.array_join(F.filter(prose, lambda line: ~line_fails(line)), "\n"),
        "n_symbols": F.regexp_count(body, F.lit(SYMBOLS)).cast("bigint"),
        "n_dup_lines": let(worded, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))).cast("bigint"),
        word_stats: let(word_array(body), lambda words: F.struct(
            F.size(words).cast("bigint").alias("n_words"),
            F.char_length(F.array_join(words, "")).cast("bigint").alias("word_chars"),
            repeated_words(words).cast("bigint").alias("n_repeat_words"),
        )),
    })
    stats = {name: F.col(word_stats)[name] for name in ("n_words", "word_chars", "n_repeat_words")}
    kept_chars = F.char_length(F.regexp_replace("clean_text", f"{SPACE_CLASS}+", ""))
    return (
        measured.withColumns(stats)
        .withColumn("base_failed", (F.col("n_words") < min_words)
                    | (F.col("n_repeat_words") * 100 > F.col("n_words") * round(100 * max_repeat)))
        .withColumn("kept", ~F.col("base_failed") & (kept_chars >= F.col("word_chars") * (1 - max_loss)))
        .drop(word_stats)
    )


def document_line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: word, symbol and repetition counts and whether line cleaning keeps it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return clean_lines(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
