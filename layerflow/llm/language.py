"""Identifies the language of texts by words first, and by parts of words for unseen words.

Training counts words for each language and keeps the most frequent, with the n-grams
of their letters.  A known word adds its log frequency in each language.  A word that
was never seen backs off to its longest n-grams (five letters), then to shorter ones, until
some are known; their average counts.  The language with the largest sum wins, and
the score is its share among all languages after exponentiation.

Texts that are NULL or have no letters, and all texts if nothing was learned, are ``und``
with score 0.  Equal sums go to the language that comes first in the alphabet.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layerflow.sources.tables import read_table
from layerflow.workspace import SavedTable, ship_library

LONGEST = 5
WORD = regex.compile(r"\p{L}+")


class Model:
    """Log frequencies by language for words and n-grams."""

    def __init__(self, languages: list[str], words: dict[str, np.ndarray], grams: dict[str, np.ndarray]):
        self.languages, self.words, self.grams = languages, words, grams
        self.forget()

    def forget(self) -> None:
        """Clears the scores of the words met so far."""
        self.rows: dict[str, int] = {}
        self.scores = np.zeros((1024, len(self.languages)))

    def row_of(self, word: str) -> int:
        """Adds a word to ``scores``; returns its row."""
        row = self.rows[word] = len(self.rows)
        if row == len(self.scores):
            self.scores = np.concatenate([self.scores, np.zeros_like(self.scores)])
        self.scores[row] = self.of_word(word)
        return row

    def of_word(self, word: str) -> np.ndarray:
        if word in self.words:
            return self.words[word]
        marked = f"^{word}$"
        for n in range(LONGEST, 0, -1):
            found = [self.grams[g] for g in (marked[i : i + n] for i in range(len(marked) - n + 1)) if g in self.grams]
            if found:
                return np.mean(found, axis=0)
        return np.zeros(len(self.languages))

    def predict(self, text: str | None) -> tuple[str, float]:
        counts = Counter(WORD.findall((text or "").lower()))
        if not counts or not self.languages:
            return "und", 0.0
        if len(self.rows) > 500_000:
            self.forget()
        rows = [self.rows[w] if w in self.rows else self.row_of(w) for w in counts]
        # Summed row by row, so that languages with equal scores have equal sums.
        total = (self.scores[rows] * np.fromiter(counts.values(), float)[:, None]).sum(axis=0)
        share = np.exp(total - total.max())
        return self.languages[int(total.argmax())], float(1 / share.sum())


def train(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", max_texts: int = 20_000, max_entries: int = 200_000
) -> Model:
    """Learns from labelled texts.  Beyond ``max_texts`` of them, about that many are drawn by a
    hash of the text; the model keeps the ``max_entries`` most frequent words and as many n-grams."""
    labelled = docs.select(docs[text_col].alias("text"), docs[lang_col].alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")
    share = min(1.0, max_texts / max(1, labelled.count()))
    drawn = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000))
    word = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), 1)).alias("entry")
    words = SavedTable(drawn.select("lang", word).groupBy("lang", "entry").agg(F.count(F.lit(1)).alias("n")), "words").df
    marked = F.concat(F.lit("^"), "entry", F.lit("$"))
    cut = lambda n: F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(marked) - n + 1, F.lit(1))), lambda i: F.substring(marked, i, F.lit(n))
    )
    grams = words.select("lang", "n", F.explode(F.concat(*[cut(n) for n in range(1, LONGEST + 1)])).alias("entry"))
    totals = {r.lang: r.n for r in words.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    languages = sorted(totals)

    def frequencies(counts: DataFrame) -> dict[str, np.ndarray]:
        by_entry = counts.groupBy("lang", "entry").agg(F.sum("n").alias("n")).groupBy("entry").agg(
            F.sum("n").alias("all"), F.map_from_entries(F.collect_list(F.struct("lang", "n"))).alias("by_lang")
        )
        top = by_entry.where("all > 1").orderBy(F.desc("all"), "entry").limit(max_entries).collect()
        sums = Counter()
        for r in top:
            sums.update(r.by_lang)
        base = np.log([sums[x] + 0.5 * len(top) for x in languages])
        return {r.entry: np.log([r.by_lang.get(x, 0) + 0.5 for x in languages]) - base for r in top}

    return Model(languages, frequencies(words), frequencies(grams))


def identify(spark: SparkSession, text: Column | str, model: Model) -> Column:
    """A struct of the language (``lang``) and the score of each text."""
    ship_library(spark)
    shared = spark.sparkContext.broadcast((model.languages, model.words, model.grams))

    def each(columns):
        own = Model(*shared.value)
        for texts in columns:
            yield pd.DataFrame([own.predict(t) for t in texts], columns=["lang", "score"])

    from collections.abc import Iterator

    each.__annotations__ = {"columns": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    return F.pandas_udf(each, "lang string, score double")(text)


def language_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicts the language of every document.  A third of the documents, by a checksum of the id, is
    held out of training to measure accuracy on."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = train(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), identify(spark, "text", model).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")
    )
