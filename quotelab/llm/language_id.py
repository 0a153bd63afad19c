"""Language identification by known words, then by ever shorter n-grams.

A model holds how often words and character n-grams occur in each language. A
word that the model knows counts with its log frequency per language. Any other
word is judged by its longest n-grams that the model knows: four characters,
then three, two and one, edges of the word included.

Words are runs of letters, in lower case. A text without letters, empty or null
is `und` with score 0. A text of unknown letters gets the commonest language.
Ties go to the first language in alphabetical order.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Labelled documents of each language that the model is fitted on, and entries
#: it keeps: the commonest of all, and the commonest of each language.
SAMPLE_ROWS = 8_000
WORDS = 50_000
GRAMS = 50_000
OWN_TERMS = 500
LONGEST_GRAM = 4
SMOOTHING = 0.5
UNKNOWN = "und"
#: Words remembered per worker before the memory starts afresh.
REMEMBERED = 200_000

_letters = regex.compile(r"\p{L}+").findall


def grams(word: str, size: int) -> list[str]:
    """The n-grams of a word; its edges are marked and count as characters."""
    marked = f"^{word}$" if size > 1 else word
    return [marked[i : i + size] for i in range(len(marked) - size + 1)]


@dataclass(frozen=True)
class LanguageModel:
    """languages: names and log shares. words, grams: log frequencies by language."""

    languages: tuple[str, ...]
    shares: tuple[float, ...]
    words: dict[str, tuple[float, ...]]
    grams: dict[str, tuple[float, ...]]

    def of_word(self, word: str) -> tuple[float, ...] | None:
        """Log frequencies of one word, or None if nothing in it is known."""
        if word in self.words:
            return self.words[word]
        for size in range(LONGEST_GRAM, 0, -1):
            known = [self.grams[gram] for gram in grams(word, size) if gram in self.grams]
            if known:
                return tuple(sum(column) / len(known) for column in zip(*known))
        return None

    def predict(self, text: Column | str) -> Column:
        """Struct of lang and score, the probability of that language."""
        model = self

        @F.arrow_udf("struct<lang:string,score:double>")
        def predicted(texts: pa.Array) -> pa.Array:
            reader = _Reader(model)
            langs, scores = zip(*(reader.read(text.as_py()) for text in texts)) if len(texts) else ((), ())
            return pa.StructArray.from_arrays(
                [pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"]
            )

        return predicted(text)


class _Reader(dict):
    """Reads texts; the mapping gives each word its row in `table`."""

    def __init__(self, model: LanguageModel):
        super().__init__()
        self.model = model
        self.table = np.zeros((REMEMBERED, len(model.languages)))

    def __missing__(self, word: str) -> int:
        row = self[word] = len(self)
        self.table[row] = self.model.of_word(word) or 0
        return row

    def read(self, text: str | None) -> tuple[str, float]:
        words = _letters((text or "").lower())
        if not words or not self.model.languages:
            return UNKNOWN, 0.0
        total = np.array(self.model.shares)
        for i in range(0, len(words), REMEMBERED // 4):
            part = words[i : i + REMEMBERED // 4]
            if len(self) + len(part) > REMEMBERED:
                self.clear()
            counts = np.bincount([self[word] for word in part])
            seen = np.flatnonzero(counts)
            total = total + counts[seen] @ self.table[seen]
        odds = np.exp(total - total.max())
        best = int(odds.argmax())
        return self.model.languages[best], float(odds[best] / odds.sum())


def _frequencies(counts: DataFrame, most: int, languages: tuple[str, ...]) -> dict[str, tuple[float, ...]]:
    """Log frequencies of the `most` commonest terms and of the `OWN_TERMS`
    commonest of each language, from rows (lang, term, n)."""
    totals = dict(counts.groupBy("lang").agg(F.sum("n")).collect())
    # Counts are scaled to the largest language, so that a term not seen in a
    # language is as unlikely in a small one as in a large one.
    largest = max(totals.values(), default=0)
    per_lang = F.map_from_entries(F.collect_list(F.struct("lang", "n")))  # one entry per language
    rows = counts.groupBy("term").agg(F.sum("n").alias("n"), per_lang.alias("by"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "term"))
    own = counts.withColumn("rank", rank).where(F.col("rank") <= OWN_TERMS).select("term").distinct()
    kept = rows.orderBy(F.desc("n"), "term").limit(most).toArrow().to_pylist()
    kept += rows.join(own, "term", "left_semi").toArrow().to_pylist()

    def of(row: dict) -> tuple[float, ...]:
        seen = {lang: n * largest / totals[lang] for lang, n in dict(row["by"]).items()}
        return tuple(log((seen.get(lang, 0) + SMOOTHING) / (largest + SMOOTHING * most)) for lang in languages)

    return {row["term"]: of(row) for row in kept}


def fit(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    sample_rows: int = SAMPLE_ROWS,
) -> LanguageModel:
    """Fit on documents whose language is given: all of a language that has up
    to `sample_rows`, else about so many, chosen by id. Whole texts each."""
    named = docs.where(F.col(lang_col).isNotNull() & F.col(id_col).isNotNull()).select(
        F.col(lang_col).alias("lang"),
        F.lower(F.coalesce(text_col, F.lit(""))).alias("text"),
        (F.pmod(F.xxhash64(id_col), F.lit(2**32)) / 2**32).alias("draw"),
    )
    sizes = named.groupBy("lang").agg(F.count("*").alias("n"))
    shares = sorted(sizes.collect())
    rows = named.join(F.broadcast(sizes), "lang").where(F.col("draw") * F.col("n") < sample_rows).select("lang", "text")
    languages = tuple(lang for lang, _ in shares)
    total = sum(n for _, n in shares)
    words = (
        rows.select("lang", F.explode(F.regexp_extract_all("text", F.lit(r"\p{L}+"), F.lit(0))).alias("term"))
        .groupBy("lang", "term")
        .agg(F.count("*").alias("n"))
        .cache()
    )

    @F.arrow_udf("array<string>")
    def all_grams(terms: pa.Array) -> pa.Array:
        found = [[g for size in range(1, LONGEST_GRAM + 1) for g in grams(t.as_py(), size)] for t in terms]
        return pa.array(found, pa.list_(pa.string()))

    parts = words.select("lang", "n", F.explode(all_grams("term")).alias("term"))
    parts = parts.groupBy("lang", "term").agg(F.sum("n").alias("n")).cache()
    model = LanguageModel(
        languages,
        tuple(log(n / total) for _, n in shares),
        _frequencies(words, WORDS, languages),
        _frequencies(parts, GRAMS, languages),
    )
    words.unpersist()
    parts.unpersist()
    return model
