"""Groups spelling variants of words that differ by one character, through numbered trie nodes.

Every beginning of a word is a node of the trie of all words, and every ending a
node of the trie of the reversed words.  Both are numbered.  A word that is left
out one character, or cut between two, is then a pair of numbers: the node before
the gap and the node after it.  Two words with the same pair around a skipped
character differ in that character.  A word whose pair around a skipped character
is another word's pair at a cut has one character more.  So joins on pairs of
numbers find exactly the words one edit apart, without comparing any two words.
At most one word per letter shares such a pair, however frequent words are.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podiumkit.llm.tables import stored

WORD = re.compile("[a-zÀ-ÿ]+")
MIN_LENGTH = 6
MIN_COUNT = 5
# A word is a variant of a near word that is at least this many times as frequent.
MIN_RATIO = 5
# Words that a task counts before it passes its counts on.
COUNTED_WORDS = 200_000


def fold_case(text: str) -> str:
    """Lower-cases A-Z only."""
    return text.encode().lower().decode()


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[str] = Counter()
    flush = lambda: pa.RecordBatch.from_pydict({"word": list(counts), "n": pa.array(counts.values(), pa.int64())})
    for batch in batches:
        for text in batch["text"]:
            if text.is_valid:
                counts.update(WORD.findall(fold_case(text.as_py())))
            if len(counts) >= COUNTED_WORDS:
                yield flush()
                counts.clear()
    if counts:
        yield flush()


def count_words(docs: DataFrame) -> DataFrame:
    """(word, n): runs of Latin letters in ``text``, lower-cased for A-Z, and how often they occur."""
    found = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(_counted, "word string, n bigint")
    return found.groupBy("word").agg(F.sum("n").alias("n"))


def _with_node(places: DataFrame, part: Column, name: str) -> DataFrame:
    """Adds the number of the trie node that ``part`` of a word leads to; the root, nothing, has number -1."""
    nodes = places.select(part.alias("part")).filter("part != ''").distinct()
    numbered = stored(nodes.withColumn(name, F.monotonically_increasing_id()), f"variant-{name}")
    return places.withColumn("part", part).join(numbered, "part", "left").drop("part").fillna(-1, [name])


def near_words(words: DataFrame) -> DataFrame:
    """(word, near): all pairs of distinct words one inserted, deleted or replaced character apart, both ways."""
    at = F.explode(F.sequence(F.lit(0), F.length("word"))).alias("at")
    places = words.select("word", at)
    heads = stored(_with_node(places, F.substr("word", F.lit(1), F.col("at")), "head"), "variant-heads")
    tails = stored(_with_node(places, F.substr("word", F.col("at") + 1), "tail"), "variant-tails")
    cut = heads.join(tails, ["word", "at"]).select("head", "tail", F.col("word").alias("near"))
    after = tails.select("word", (F.col("at") - 1).alias("at"), "tail")
    skipped = stored(heads.join(after, ["word", "at"]).select("head", "tail", "word"), "variant-gaps")
    replaced = skipped.join(skipped.withColumnRenamed("word", "near"), ["head", "tail"]).filter("word != near").select("word", "near")
    shortened = stored(skipped.join(cut, ["head", "tail"]).select("word", "near"), "variant-shortened")
    lengthened = shortened.select(F.col("near").alias("word"), F.col("word").alias("near"))
    return replaced.unionByName(shortened).unionByName(lengthened).distinct()


def group_variants(
    counts: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT, min_ratio: int = MIN_RATIO
) -> DataFrame:
    """One row per word of enough characters and occurrences: word, form, root, n, n_near, form_n.

    Takes ``word`` and ``n``; rows with a NULL are ignored, and counts of repeated
    words are added up.  ``form`` is the most frequent of the words one edit away
    (of equally frequent ones the first by code point) if it is at least
    ``min_ratio`` times as frequent, else NULL; ``form_n`` is its count.  ``root``
    is where following the forms ends, the word itself if it has none.  ``n_near``
    is the number of words one edit away.  An empty table gives an empty result.
    """
    if min_ratio < 2:
        raise ValueError("min_ratio must be 2 or more, so that forms lead to ever more frequent words")
    totals = counts.filter("word IS NOT NULL AND n IS NOT NULL").groupBy("word").agg(F.sum("n").alias("n"))
    words = stored(totals.filter((F.length("word") >= min_length) & (F.col("n") >= min_count)), "variant-words")
    pairs = near_words(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    first = F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("first")
    most = pairs.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), first)
    is_form = -F.col("first.order") >= min_ratio * F.col("n")
    found = stored(
        words.join(most, "word", "left").select(
            "word", F.when(is_form, F.col("first.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
            F.when(is_form, -F.col("first.order")).alias("form_n"),
        ),
        "variant-forms",
    )
    return found.join(_roots(found.select("word", "form").filter("form IS NOT NULL")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) by doubling: each turn goes on from a word's root so far to that word's root so far."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "variant-roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = stored(roots.join(onward, "root", "left"), "variant-onward")
        if not further.filter("next IS NOT NULL").take(1):
            return roots
        roots = stored(further.select("word", F.coalesce("next", "root").alias("root")), "variant-roots")


def spelling_variants(docs: DataFrame) -> DataFrame:
    """The words of all texts with their more frequent spellings; NULL and empty texts have no words."""
    return group_variants(count_words(docs))
