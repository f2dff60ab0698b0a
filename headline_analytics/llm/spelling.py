"""Grouping the spelling variants of a vocabulary around their commonest forms.

One inserted, deleted or replaced letter changes the multiset of a word's letters in at most two
places. Multisets are therefore compared as binary vectors by PartEnum (Arasu, Ganti and Kaushik,
2006): their places are dealt to a few parts, and two vectors that differ in at most two places
agree wherever the right two parts are left out. Each choice of two parts gives an exact signature,
and equal signatures meet in a join. Words with the same letters share one vector, so that they
meet others only once, and the edit distance of the words themselves decides.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headline_analytics.llm.stages import stored

RUN = "[A-Za-zÀ-ÿ]+"  # Latin letters with those of Latin-1
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
PARTS = 6


def count_words(docs: DataFrame, least_length: int = 5, least_count: int = 3) -> DataFrame:
    """`word` and `n` of the letter runs of all texts, with only A to Z in lower case.

    Shorter and rarer words are left out; NULL texts have none. Runs are counted as they stand in
    the tasks that read the texts, and only then put in lower case, so a frequent word costs no
    more than a rare one.
    """
    run = F.explode(F.regexp_extract_all("text", F.lit(RUN), F.lit(0)))
    runs = docs.select(run.alias("run")).where(F.length("run") >= least_length).groupBy("run").agg(F.count(F.lit(1)).alias("n"))
    return (runs.groupBy(F.translate("run", CAPITALS, CAPITALS.lower()).alias("word")).agg(F.sum("n").alias("n"))
            .where(F.col("n") >= least_count))


def _signatures(letters: Column) -> Column:
    """One signature for each choice of two parts to leave out, from the sorted letters of a word."""
    chars = F.split(letters, "")
    # Each letter with the number of its occurrence: 'aab' has the places a1, a2 and b1.
    places = F.transform(chars, lambda c, i: F.struct(c.alias("c"), (i - F.array_position(chars, c)).alias("i")))
    dealt = F.transform(places, lambda p: F.struct(F.pmod(F.xxhash64(p["c"], p["i"]), F.lit(PARTS)).alias("part"), p["c"].alias("c")))

    def without(a: int, b: int) -> Column:
        return F.concat(F.lit(f"{a}{b}"), F.array_join(F.filter(dealt, lambda p: ~p["part"].isin(a, b))["c"], ""))

    return F.array(*[without(a, b) for a, b in combinations(range(PARTS), 2)])


def near_words(words: DataFrame, work: str) -> DataFrame:
    """All ordered pairs `word`, `near` of `words` (each once) that one edit of one letter turns into each other."""
    spelled = stored(words.select("word", F.array_join(F.array_sort(F.split("word", "")), "").alias("letters")), f"{work}/spelled")
    signed = spelled.select("letters").distinct().select("letters", F.explode(_signatures(F.col("letters"))).alias("signature"))
    a, b = signed.alias("a"), signed.alias("b")
    # Letters in sorted order are at most two edits apart if their multisets differ in two places.
    close = (a.join(b, (F.col("a.signature") == F.col("b.signature")) & (F.col("a.letters") < F.col("b.letters"))
                    & (F.levenshtein("a.letters", "b.letters", 2) >= 0))
             .select(F.col("a.letters").alias("letters"), F.col("b.letters").alias("others")).distinct())
    pairs = (close.join(spelled, "letters")
             .join(spelled.select(F.col("letters").alias("others"), F.col("word").alias("near")), "others")
             .where(F.levenshtein("word", "near", 1) == 1).select("word", "near"))
    pairs = stored(pairs, f"{work}/pairs")
    return pairs.union(pairs.select("near", "word"))


def spelling_variants(words: DataFrame, work: str, ratio: float = 2.0) -> DataFrame:
    """Add `form`, `form_n`, `n_near` and `root` to a vocabulary of `word` (each once) and `n`.

    Near words differ by one inserted, deleted or replaced letter; `n_near` counts them. A word's
    form is its commonest near word, the first in code-point order of equally common ones, if that
    is at least `ratio` times (above 1) as common as the word. `root` is where following the forms
    ends, the word itself if it has none. A number of near words is bounded by the alphabet and
    the length of a word, so no group can grow with the table. Intermediate tables go to `work`.
    """
    words = stored(words.select("word", "n"), f"{work}/words")
    near = near_words(words, work).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"),
                                    F.min(F.struct((-F.col("near_n")).alias("rank"), F.col("near"))).alias("best"))
    is_form = -F.col("best.rank") >= ratio * F.col("n")
    forms = stored(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("best.near")).alias("form"),
        F.when(is_form, -F.col("best.rank")).alias("form_n")), f"{work}/forms")
    return forms.join(_roots(forms, work), "word", "left").withColumn("root", F.coalesce("root", "word"))


def _roots(forms: DataFrame, work: str) -> DataFrame:
    """`word` and `root` of all words with a form. Each step doubles the forms that a word has followed."""
    ahead = stored(forms.where("form IS NOT NULL").select("word", F.col("form").alias("root")), f"{work}/roots-0")
    step = 0
    while True:
        onward = ahead.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step += 1
        moved = stored(ahead.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                 F.col("next").isNotNull().alias("moved")), f"{work}/roots-{step}")
        ahead = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return ahead
