"""Language identification by words first, and by shorter and shorter character n-grams for unseen words."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zoneflow.llm.tables import sample_by

UNDETERMINED = "und"
LONGEST_GRAM = 4
BACKOFF = math.log(0.4)
CACHED_WORDS = 500_000
LETTERS = r"\p{L}+"
WORD = re.compile(r"[^\W\d_]+")  # faster, but takes number signs such as \u00bd for letters


def _grams(word: str, size: int) -> list[str]:
    marked = f" {word} "
    return [marked[i : i + size] for i in range(len(marked) - size + 1)]


@dataclass(frozen=True)
class LanguageModel:
    """Log frequencies by language: of words, and of n-grams for each size."""

    languages: tuple[str, ...]
    words: dict[str, np.ndarray]
    grams: dict[str, np.ndarray]

    def word_scores(self, word: str) -> np.ndarray:
        """Log likelihood of one lower-case word in each language; 0 for each where no part of it is known."""
        if word in self.words:
            return self.words[word]
        for step, size in enumerate(range(LONGEST_GRAM, 0, -1), start=1):
            known = [self.grams[g] for g in _grams(word, size) if g in self.grams and g != " "]
            if known:
                return step * BACKOFF + np.mean(known, axis=0)
        return np.zeros(len(self.languages))

    def predict(self, text: str | None, known: dict[str, np.ndarray]) -> tuple[str, float]:
        """The likeliest language and its probability; ``known`` remembers the scores of words."""
        text = (text or "").lower()
        words = Counter(WORD.findall(text))
        if not all(map(str.isalpha, words)):
            words = Counter(regex.findall(LETTERS, text))
        if not words or not self.languages:
            return UNDETERMINED, 0.0
        total = np.zeros(len(self.languages))
        for word, times in words.items():
            scores = known.get(word)
            if scores is None:
                scores = known[word] = self.word_scores(word)
            total += times * scores
        odds = np.exp(total - total.max())
        best = int(total.argmax())
        return self.languages[best], float(odds[best] / odds.sum())


def _log_frequencies(counts: pd.DataFrame, languages: tuple[str, ...]) -> dict[str, np.ndarray]:
    """Smoothed log frequency of each ``token`` in each language.

    An unseen token has the same frequency in all languages, so one with little text gains nothing from it.
    """
    if counts.empty:
        return {}
    table = counts.pivot_table(index="token", columns="lang", values="n", aggfunc="sum", fill_value=0).reindex(columns=languages, fill_value=0)
    totals = np.maximum(table.to_numpy(float).sum(axis=0), 1)
    logs = np.log(table.to_numpy(float) / totals + 0.5 / totals.max())
    return dict(zip(table.index, logs))


def fit_languages(labelled: DataFrame, max_rows: int = 20_000, min_count: int = 3, max_words: int = 50_000) -> LanguageModel:
    """Learn from rows with ``doc_id``, ``text`` and ``lang``; rows without a language are left out.

    At most about ``max_rows`` documents, chosen by a hash of their id, and the
    ``max_words`` most frequent words are counted. Both limits are shared out evenly
    by language, so a rare one is learnt too. The n-grams come from all these
    words; those seen at least ``min_count`` times are also known as words.
    """
    rows = sample_by(labelled.where("lang IS NOT NULL AND text IS NOT NULL"), "lang", "doc_id", max_rows)
    words = rows.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(LETTERS), F.lit(0))).alias("token"))
    counts = words.groupBy("lang", "token").agg(F.count("*").alias("n"))
    ranks = counts.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "token")))
    learnt = max(rows.select("lang").distinct().count(), 1)
    counts = ranks.where(F.col("rank") <= max(max_words // learnt, 1)).drop("rank").toPandas()
    languages = tuple(sorted(counts["lang"].unique()))
    if not languages:
        return LanguageModel((), {}, {})
    grams: dict[str, np.ndarray] = {}
    for size in range(1, LONGEST_GRAM + 1):
        cut = counts.assign(token=[_grams(w, size) for w in counts["token"]]).explode("token").dropna(subset="token")
        grams |= _log_frequencies(cut, languages)
    return LanguageModel(languages, _log_frequencies(counts[counts["n"] >= min_count], languages), grams)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) for every row of ``docs``, from its whole text.

    A NULL text or one without a letter is ``und`` with score 0, and so is every
    text when the model has learnt no language. Ties go to the first language
    by name. Other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[str, np.ndarray] = {}
        for batch in batches:
            found = [shared.value.predict(text, known) for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "lang_pred": [f[0] for f in found], "score": [f[1] for f in found]})
            if len(known) > CACHED_WORDS:
                known.clear()

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(predict, "doc_id long, lang_pred string, score double")
