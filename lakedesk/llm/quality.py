"""Quality verdicts by weak supervision: rules vote on each text, and their agreement tells how far to trust them.

Demanding that a text pass every rule throws away good texts that one rule misjudges. Here each rule votes good
(1) or bad (-1), or abstains (0). Expectation-maximisation, without labels, estimates how often each rule is
right on good and on bad texts, and how many texts are good; a text's posterior probability of being good decides.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakedesk.session import checkpoint_dir

SPACE = r"\x20\x09-\x0D"
SYMBOLS = "[#*$%&|<>]"
#: Too short, or repetitive beyond this share of words: no vote can save such a text.
LEAST_WORDS = 50
MOST_REPEATED = 0.5
KEPT_FROM = 0.5
#: Where the estimates start and between which bounds they stay: the share of good texts, and how often a rule that
#: votes is right on good and on bad ones. A rule seldom condemns a good text, but sees only some kinds of bad ones.
SHARE, SHARE_BOUNDS = 0.7, (0.01, 0.99)
RIGHT_IF_GOOD, GOOD_BOUNDS = 0.99, (0.8, 0.999)
RIGHT_IF_BAD, BAD_BOUNDS = 0.3, (0.05, 0.95)
ROUNDS = 50


def measures(docs: DataFrame) -> DataFrame:
    """What the rules look at, over each whole ``text``: ``doc_id`` and counts; all 0 for null and empty texts.

    Words are runs of other characters than ASCII white space. ``n_repeat_words`` counts the words that lie in
    a window of three words found twice or more in the text.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    split = docs.select(
        F.col("doc_id").cast("long"),
        F.array_remove(F.split(text, f"[{SPACE}]+"), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACE}]")).alias("lines"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit(rf"{SYMBOLS}[^{SPACE}]*")).cast("long").alias("n_marked_words"),
        F.regexp_count(text, F.lit(rf"[^\p{{L}}{SPACE}]")).cast("long").alias("n_other_chars"))
    size = F.size("words")
    following = F.arrays_zip(F.slice("words", 1, F.greatest(size - 2, F.lit(0))).alias("a"), F.slice("words", 2, F.greatest(size - 2, F.lit(0))).alias("b"), F.slice("words", 3, F.greatest(size - 2, F.lit(0))).alias("c"))
    hashed = split.select(
        "doc_id", "n_symbols", "n_marked_words", "n_other_chars", size.cast("long").alias("n_words"), F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.size("lines").cast("long").alias("n_lines"), F.size(F.array_distinct(F.transform("lines", lambda line: F.xxhash64(line)))).alias("n_own_lines"),
        F.size(F.filter("lines", lambda line: line.rlike(rf"[.!?:;…]['\")\]]*[{SPACE}]*$"))).cast("long").alias("n_closed_lines"),
        F.size(F.array_distinct(F.transform("words", lambda word: F.xxhash64(word)))).cast("long").alias("n_own_words"),
        F.transform(following, lambda x: F.xxhash64(x["a"], x["b"], x["c"])).alias("windows"))
    ranked = F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    sorted_ = hashed.withColumn("ranked", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), ranked))
    pairs = F.arrays_zip(F.slice("ranked", 1, F.size("ranked") - 1).alias("x"), F.slice("ranked", 2, F.size("ranked") - 1).alias("y"))
    equal = F.filter(pairs, lambda p: p["x"]["h"] == p["y"]["h"])
    covered = F.array_distinct(F.flatten(F.transform(equal, lambda p: F.flatten(F.array(*(F.array(p[k]["i"], p[k]["i"] + 1, p[k]["i"] + 2) for k in "xy"))))))
    return sorted_.select("doc_id", "n_words", "word_chars", "n_symbols", (F.col("n_lines") - F.col("n_own_lines")).alias("n_dup_lines"),
                          F.when(F.col("ranked").isNotNull(), F.size(covered)).otherwise(0).cast("long").alias("n_repeat_words"), "n_lines", "n_closed_lines", "n_own_words", "n_marked_words", "n_other_chars")


def vote(good: Column, bad: Column) -> Column:
    """A vote by two conditions; null conditions abstain."""
    return F.when(bad, -1).when(good, 1).otherwise(0)


def rules() -> dict[str, Column]:
    words, lines = F.col("n_words"), F.col("n_lines")
    return {
        "length": vote(words >= 100, words < LEAST_WORDS),
        "word_length": vote(F.col("word_chars").between(3 * words, 9 * words), ~F.col("word_chars").between(2 * words, 14 * words)),
        "symbols": vote(F.col("n_symbols") * 50 <= words, F.col("n_symbols") * 5 > words),
        "marked_words": vote(F.col("n_marked_words") * 50 <= words, F.col("n_marked_words") * 5 > words),
        "letters": vote(F.col("n_other_chars") * 10 <= F.col("word_chars"), F.col("n_other_chars") * 5 > F.col("word_chars")),
        "repeated_lines": vote((lines >= 3) & (F.col("n_dup_lines") == 0), F.col("n_dup_lines") * 4 > lines),
        "repeated_words": vote(F.col("n_repeat_words") * 20 <= words, F.col("n_repeat_words") * 5 > words),
        "own_words": vote(F.col("n_own_words") * 3 >= words, F.col("n_own_words") * 10 < words),
        "closed_lines": vote((lines > 0) & (F.col("n_closed_lines") * 4 >= 3 * lines), F.col("n_closed_lines") * 4 < lines),
    }


def estimate(patterns: DataFrame, n_rules: int) -> tuple[float, list[tuple[float, float]]]:
    """The share of good texts and each rule's accuracies on good and on bad ones, from ``votes`` and their ``count``.

    There are at most 3 ** n_rules patterns, however many texts; every round is one aggregation over them.
    """
    share, right = SHARE, [(RIGHT_IF_GOOD, RIGHT_IF_BAD)] * n_rules
    good = F.col("count") * F.col("good")
    bad = F.col("count") - good
    sums = [F.sum(good), F.sum("count")]
    for i in range(n_rules):
        own = F.col("votes")[i]
        sums += [F.sum(F.when(own == 1, good)), F.sum(F.when(own != 0, good)), F.sum(F.when(own == -1, bad)), F.sum(F.when(own != 0, bad))]
    for _ in range(ROUNDS):
        found = patterns.withColumn("good", posterior(share, right)).agg(*(value.alias(f"s{i}") for i, value in enumerate(sums))).first()
        before = share, right
        share = within(found[0], found[1], SHARE_BOUNDS, share)
        right = [(within(found[i], found[i + 1], GOOD_BOUNDS, old[0]), within(found[i + 2], found[i + 3], BAD_BOUNDS, old[1])) for i, old in zip(range(2, 4 * n_rules + 2, 4), right)]
        if max(abs(x - y) for x, y in zip([before[0], *sum(before[1], ())], [share, *sum(right, ())])) < 1e-3:
            break
    return share, right


def within(part: float | None, whole: float | None, bounds: tuple[float, float], otherwise: float) -> float:
    """The quotient, kept within the bounds; ``otherwise`` if nothing was counted."""
    return min(bounds[1], max(bounds[0], (part or 0) / whole)) if whole else otherwise


def posterior(share: float, right: list[tuple[float, float]]) -> Column:
    """The probability that a text with these ``votes`` is good."""
    odds = F.lit(math.log(share / (1 - share)))
    for i, (if_good, if_bad) in enumerate(right):
        own = F.col("votes")[i]
        odds += F.when(own == 1, math.log(if_good / (1 - if_bad))).when(own == -1, math.log((1 - if_good) / if_bad)).otherwise(0.0)
    return 1 / (1 + F.exp(-odds))


def judge(docs: DataFrame) -> DataFrame:
    """Each document's measures, ``base_failed``, ``votes``, ``quality`` (the posterior) and ``kept``; one row per row of ``docs``.

    A text below the base limits is never kept. The verdict of one text depends on all others only through the
    rules' accuracies.
    """
    checkpoint_dir(docs.sparkSession)
    by_rule = rules()
    voted = measures(docs).withColumn("votes", F.array(*by_rule.values())).checkpoint()
    patterns = voted.groupBy("votes").count().checkpoint()
    share, right = estimate(patterns, len(by_rule))
    failed = (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return voted.withColumn("base_failed", failed).withColumn("quality", posterior(share, right)).withColumn("kept", ~failed & (F.col("quality") >= KEPT_FROM))


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality verdict on every document, with the measures behind it."""
    return judge(spark.read.parquet(f"{tables_dir}/documents.parquet"))
