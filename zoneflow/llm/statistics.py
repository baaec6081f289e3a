"""Text statistics as Spark columns, the inputs of the quality rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_BREAK = r"[\x20\x09-\x0D]+"


def text_statistics(text: Column) -> dict[str, Column]:
    """Named statistics of a whole text; each is 0 where the text is NULL or has nothing to measure."""
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, WORD_BREAK), lambda w: w != "")
    lines = F.split(text, "\n")
    chars = F.greatest(F.length(text), F.lit(1))
    n_words = F.greatest(F.size(words), F.lit(1))
    share = lambda pattern: F.regexp_count(text, F.lit(pattern)) / chars
    return {
        "log_chars": F.log1p(F.length(text)),
        "word_length": F.length(text) / n_words,
        "distinct_words": F.size(F.array_distinct(words)) / F.sqrt(n_words),
        "distinct_share": F.size(F.array_distinct(words)) / n_words,
        "distinct_lines": F.size(F.array_distinct(lines)) / F.size(lines),
        "line_length": F.length(text) / F.size(lines),
        "upper_share": share(r"\p{Lu}"),
        "digit_share": share("[0-9]"),
        "symbol_share": share(r"[^\p{L}\p{N}\s.,]"),
        "stop_share": share("[.,]"),
    }
