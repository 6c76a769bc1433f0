"""Groups the spelling variants of a corpus's words around their most frequent form.

Words are near if one inserted, deleted or replaced character tells them apart.  Near words are
found by walking all words through a trie of themselves, level by level.  The trie is a table: for each
prefix, the letters that follow it, each with the letters that can come after.  The frontier is a table
too, of words that have spent their one edit, with the prefix they have reached.  Every level
joins the two, moves each state one letter on, drops those whose next letter can't follow, and
adds the words that are edited here, from the prefix they have by themselves.  A state that ends on a
whole word has found a near one.

Each pair is searched from one side only: from the longer word by leaving a letter out, or from the word with
the smaller letter by replacing it.  Inserting, which would have to try all letters, is never needed.

Levels end at ``TRIE_LENGTH`` letters.  Longer words, which are rare, share their first or their last half with
a near word; they are joined on those halves and compared.

NULL words and words that are too short or too rare are left out, of a table without words nothing is left.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerflow.workspace import SavedTable

# What lies between words: everything but A-Z, a-z and U+00C0 to U+00FF.  A pattern of what is left out would be slow.
BETWEEN = r"[\x00-@\[-`{-\u00BF\u0100-\x{10FFFF}]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
END = "\x00"  # follows the last letter, so that the end of a word is one more letter
TRIE_LENGTH = 48
SMALL_LEVEL = 100_000  # trie levels with at most so many prefixes are broadcast


def words_of(text: Column) -> Column:
    """All runs of Latin letters of a text."""
    return F.array_remove(F.split(text, BETWEEN), "")


def lower_ascii(word: Column) -> Column:
    """A word with A to Z in lower case and other letters as they are."""
    return F.when(word.rlike("[A-Z]"), F.translate(word, UPPER, LOWER)).otherwise(word)


def count_words(words: DataFrame, shortest: int = 5, least: int = 3) -> DataFrame:
    """(word, n): how often each word occurs in ``words``, which has a row for each occurrence."""
    return words.where(F.length("word") >= shortest).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least)


def trie(words: DataFrame) -> DataFrame:
    """(node, letters, nexts): for each prefix its next letters, and for each of them the letters that can follow it."""
    ended = words.select(F.concat("word", F.lit(END)).alias("w"))
    steps = ended.select("w", F.explode(F.sequence(F.lit(0), F.length("w") - 1)).alias("at"))
    after = steps.select(F.expr("left(w, at)").alias("prefix"), F.expr("substring(w, at + 1, 1)").alias("letter")).groupBy("prefix").agg(
        F.array_join(F.collect_set("letter"), "").alias("next")
    )
    inner = after.where("prefix <> ''").select(
        F.expr("left(prefix, length(prefix) - 1)").alias("node"), F.struct(F.expr("right(prefix, 1)").alias("letter"), "next").alias("child")
    )
    children = inner.groupBy("node").agg(F.collect_list("child").alias("children"))
    return children.select("node", F.array_join("children.letter", "").alias("letters"), F.col("children.next").alias("nexts"))


def _step(words: DataFrame, frontier: DataFrame, own_nodes: DataFrame, nodes: DataFrame, level: int) -> DataFrame:
    """(word, node): the edited words after one more letter."""
    own, following = (F.substring(F.concat("word", F.lit(END)), level + i, 1) for i in (1, 2))
    letters = {"own": own, "following": following}
    at = F.expr("instr(letters, own)")
    kept = frontier.withColumns(letters).where(F.col("own") != END).join(nodes, "node").where(
        (at > 0) & F.contains(F.get("nexts", at - 1), F.col("following"))
    ).select("word", F.concat("node", "own").alias("node"))
    here = words.where(F.length("word") > level).select("word", F.left("word", F.lit(level)).alias("node")).withColumns(letters).join(own_nodes, "node")
    replaced = here.select("word", "node", "own", "following", "letters", F.posexplode("nexts").alias("at", "next")).withColumn(
        "letter", F.expr("substring(letters, at + 1, 1)")
    ).where((F.col("letter") > F.col("own")) & F.contains("next", "following")).select("word", F.concat("node", "letter").alias("node"))
    left_out = here.where((F.col("following") == END) | F.contains("letters", "following")).select("word", "node")
    return kept.union(replaced).union(left_out)


def near_in_trie(words: DataFrame) -> DataFrame:
    """(a, b): each pair of near words of up to ``TRIE_LENGTH`` letters, once."""
    longest = words.agg(F.max(F.length("word"))).first()[0] or 0
    nodes = SavedTable(trie(words).withColumn("depth", F.length("node")), "trie").df
    sizes = dict(nodes.groupBy("depth").count().collect())

    def around(*depths: int) -> DataFrame:
        some = nodes.where(F.col("depth").isin(*depths)).drop("depth")
        return F.broadcast(some) if sum(sizes.get(d, 0) for d in depths) <= SMALL_LEVEL else some

    frontier = words.select("word", F.lit("").alias("node")).limit(0)
    found = []
    for level in range(longest):
        # A word that has left out a letter is one letter behind.
        frontier = SavedTable(_step(words, frontier, around(level), around(level - 1, level), level), "trie-frontier").df
        found.append(frontier.where(F.length("word") == level + 1).select(F.col("word").alias("a"), F.col("node").alias("b")))
    ends = reduce(DataFrame.union, found, words.select(F.col("word").alias("a"), F.col("word").alias("b")).limit(0))
    return ends.distinct().join(words.select(F.col("word").alias("b")), "b", "left_semi").select("a", "b")


def near_by_halves(words: DataFrame) -> DataFrame:
    """(a, b): each pair of near words with over ``TRIE_LENGTH`` letters in the longer one, once."""
    rows = words.where(F.length("word") >= TRIE_LENGTH).select("word", F.length("word").alias("size"))
    half = F.explode(F.array_distinct(F.array(F.floor(F.col("size") / 2), F.floor((F.col("size") - 1) / 2)))).alias("half")
    ends = rows.select("word", "size", half).select(
        "word", "size", "half", F.explode(F.array(F.expr("xxhash64('first', left(word, half))"), F.expr("xxhash64('last', right(word, half))"))).alias("key")
    )
    a, b = ends.alias("a"), ends.alias("b")
    pairs = a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.half") == F.col("b.half")) & (F.col("a.word") < F.col("b.word"))
                   & (F.abs(F.col("a.size") - F.col("b.size")) <= 1) & (F.greatest("a.size", "b.size") > TRIE_LENGTH))
    return pairs.where("levenshtein(a.word, b.word, 1) = 1").select(F.col("a.word").alias("a"), F.col("b.word").alias("b")).distinct()


def near_words(words: DataFrame) -> DataFrame:
    """(word, near): every two near words, both ways."""
    short = words.where(F.length("word") <= TRIE_LENGTH).select("word")
    pairs = SavedTable(near_in_trie(short).union(near_by_halves(words)), "near-words").df
    return pairs.select(F.col("a").alias("word"), F.col("b").alias("near")).union(pairs.select("b", "a"))


def roots(forms: DataFrame) -> DataFrame:
    """(word, root) from (word, form): the end of each word's chain of forms.  A form is more frequent than its word, so
    chains end; each round doubles the steps taken."""
    chain = SavedTable(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        next_step = chain.df.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = SavedTable(
            chain.df.join(next_step, "root", "left").select(
                "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")
            ), "word-roots",
        )
        moved = not longer.df.where("moved").isEmpty()
        chain.discard()
        chain = longer
        if not moved:
            return chain.df.select("word", "root")


def spelling_variants(words: DataFrame, ratio: float = 2, shortest: int = 5, least: int = 3) -> DataFrame:
    """For each frequent word of ``words`` (a row for each occurrence, column ``word``): ``form``, the most frequent near
    word (the first in code-point order if several are) if it occurs at least ``ratio`` times as often; ``root``, where
    following forms ends, which is the word itself without a form; ``n``, ``n_near`` (near words) and ``form_n``."""
    counted = SavedTable(count_words(words.select("word"), shortest, least), "word-counts").df
    near = near_words(counted).join(counted.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    likely = -F.col("best.less") >= ratio * F.col("n")
    named = SavedTable(
        counted.join(best, "word", "left").select(
            "word", F.when(likely, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(likely, -F.col("best.less")).alias("form_n"),
        ), "word-forms",
    ).df
    ends = roots(named.where("form IS NOT NULL"))
    return named.join(ends, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
