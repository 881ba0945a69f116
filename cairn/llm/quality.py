"""Line-first cleaning: failing lines go, and texts that lose too much of themselves with them.

Everything is a column expression.  Words are runs of characters other than space and
\\x09-\\x0D, in the case they are written in.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WORD_CHAR = r"[^ \t-\r]"
_SYMBOL = r"[#*$%&|<>]"
#: Marks between the entries of a menu or a trail of links.
_SEPARATOR = r"[|»›·•]"
_SENTENCE_ENDS = list(".!?…:;。！？")
#: What may follow the end of a sentence: closing marks, then blanks.
_CLOSING, _BLANKS = "\"'”’»)]", " \t\n\x0b\f\r"
#: Phrases of notices that sites repeat on every page.
_NOTICES = (
    "javascript", "cookie", "terms of use", "terms of service", "privacy policy", "all rights reserved",
    "subscribe to", "newsletter", "click here", "log in", "sign up", "lorem ipsum",
)


def _names_notice(lower: Column) -> Column:
    found = F.lit(False)
    for phrase in _NOTICES:
        found = found | F.contains(lower, F.lit(phrase))
    return found


def _ends_sentence(line: Column) -> Column:
    return F.substring(F.rtrim(F.rtrim(line, F.lit(_BLANKS)), F.lit(_CLOSING)), -1, 1).isin(_SENTENCE_ENDS)


def line_fails(line: Column, notices: Column) -> Column:
    """Whether a line reads like markup, a menu, shouting or a notice rather than prose.

    A line fails with a symbol for every second word or more, with menu marks for
    every fifth word (three at least), with ``!!`` for every third word, as a line of
    under eight words that doesn't end like a sentence, or as a notice of up to 25 words.
    ``notices`` tells whether the text has any notice, so that most texts aren't searched
    line by line.
    """
    # words are counted only in lines that the cheaper tests leave in doubt
    words = F.regexp_count(line, F.lit(_WORD_CHAR + "+"))
    count = lambda pattern: F.regexp_count(line, F.lit(pattern))
    marked = line.rlike(r"[#*$%&|<>»›·•!]") & (
        (2 * count(_SYMBOL) >= words) | ((count(_SEPARATOR) >= 3) & (5 * count(_SEPARATOR) >= words)) | (3 * count("!!") >= words)
    )
    return marked | (~_ends_sentence(line) & (words < 8)) | (notices & _names_notice(F.lower(line)) & (words <= 25))


def _once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is computed once a row, however often later expressions use it."""
    return df.select("*", F.explode(F.array(value)).alias(name))


def assess(docs: DataFrame, keep: Sequence[str] = ("doc_id",), most_lost: float = 0.5, least_words: int = 50, most_repeated: float = 0.5) -> DataFrame:
    """Statistics, verdict and cleaned text of each row of ``docs``; ``row`` holds its columns ``keep``.

    ``n_dup_lines`` counts lines with a word that equal an earlier line;
    ``n_repeat_words`` the words inside three-word windows that occur more than once.
    A text fails outright with fewer than ``least_words`` words or more than
    ``most_repeated`` of them repeated.  It is also rejected if failing lines hold more
    than ``most_lost`` of its word characters.  ``clean_text`` is what remains of it;
    blank lines stay.  A missing text is an empty one.
    """
    own = F.struct(*keep).alias("row")  # apart, so that no name clashes
    lines = _once(docs.select(own, F.coalesce("text", F.lit("")).alias("text")), "lines", F.split("text", "\n", -1))
    lines = _once(lines, "lower", F.lower("text")).withColumn("notices", _names_notice(F.col("lower"))).drop("lower")
    lines = lines.withColumn("written", F.filter("lines", lambda line: line.rlike(_WORD_CHAR)))
    lines = _once(lines, "good_lines", F.filter("lines", lambda line: ~(line.rlike(_WORD_CHAR) & line_fails(line, F.col("notices")))))
    measured = lines.select(
        "row",
        F.array_join("good_lines", "\n").alias("clean_text"),
        F.length(F.regexp_replace(F.array_join("good_lines", ""), r"[ \t-\r]+", "")).alias("good_chars"),
        F.regexp_count("text", F.lit(_SYMBOL)).cast("long").alias("n_symbols"),
        (F.size("written") - F.size(F.array_distinct("written"))).cast("long").alias("n_dup_lines"),
        F.array_remove(F.split("text", r"[ \t-\r]+", -1), "").alias("split_words"),
    )
    words = _once(measured, "words", F.col("split_words")).drop("split_words")
    counts = {"n_words": F.size("words").cast("long"), "word_chars": F.length(F.array_join("words", "")).cast("long")}
    hashed = F.transform(F.slice("words", F.lit(1), F.greatest(F.size("words") - 2, F.lit(0))), lambda word, i: F.xxhash64(word, F.get("words", i + 1), F.get("words", i + 2)))
    hashes = _once(words.withColumns(counts), "hashes", hashed).drop("words")
    with_places = F.sort_array(F.transform("hashes", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    any_again = F.size(F.array_distinct("hashes")) < F.size("hashes")
    sorted_windows = _once(hashes, "windows", F.when(any_again, with_places)).drop("hashes")
    hash_at = lambda i: F.get("windows", i)["h"]
    again = F.filter("windows", lambda w, i: F.coalesce(w["h"] == hash_at(i + 1), F.lit(False)) | ((i > 0) & F.coalesce(w["h"] == hash_at(F.greatest(i - 1, F.lit(0))), F.lit(False))))
    places = _once(sorted_windows, "places", F.sort_array(F.transform(again, lambda w: w["i"]))).drop("windows")
    # each repeated window adds the words up to the next one, and at most its own three
    covered = F.aggregate(F.transform("places", lambda at, i: F.least(F.lit(3), F.coalesce(F.get("places", i + 1) - at, F.lit(3)))), F.lit(0), lambda a, b: a + b)
    result = places.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("places")
    failed = (F.col("n_words") < least_words) | (F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    verdict = ~F.col("base_failed") & (F.col("good_chars") >= (1 - most_lost) * F.col("word_chars"))
    return result.withColumn("base_failed", failed).withColumn("kept", verdict)
