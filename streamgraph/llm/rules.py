"""Filter documents by rules that vote, weighted by how far each rule can be trusted.

Every rule calls a document good (1), bad (-1) or abstains (0). Nobody knows beforehand
how accurate a rule is; expectation-maximisation estimates it from how the rules agree
over all documents, and each document gets the probability that it is good given all its
votes. One odd measurement no longer removes a document that looks sound otherwise.

All measurements are SQL expressions over one row, so a text is read once and never
shuffled. The estimation sees only how often each combination of votes occurs, at most
``3 ** len(RULES)`` rows whatever the corpus holds.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamgraph.llm.tables import read_columns, stored, whole_text

SPACE = r"[ \t-\r]+"
WINDOW_WORDS = 5
METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _share(part: str, whole: str, good_up_to: float, bad_from: float) -> Column:
    """Vote on a count per unit: good up to one limit, bad from another, no vote between them."""
    return F.when(F.col(part) <= good_up_to * F.col(whole), 1).when(F.col(part) >= bad_from * F.col(whole), -1).otherwise(0)


def _votes() -> dict[str, Column]:
    mean_length = F.col("word_chars") / F.greatest(F.col("n_words"), F.lit(1))
    return {
        "long_enough": F.when(F.col("n_words") >= 50, 1).when(F.col("n_words") < 10, -1).otherwise(0),
        "usual_word_length": F.when(mean_length.between(3, 10), 1).otherwise(-1),
        "few_symbols": _share("n_symbols", "n_words", 0.02, 0.1),
        "no_repeated_lines": _share("n_dup_lines", "n_lines", 0.0, 0.3),
        "no_repeated_phrases": _share("n_repeat_words", "n_words", 0.02, 0.1),
        "usual_case": _share("n_capitals", "word_chars", 0.1, 0.3),
        "mostly_alphanumeric": _share("n_marks", "word_chars", 0.07, 0.12),
        "has_sentences": F.when(F.col("n_stops") >= 0.02 * F.col("n_words"), 1).when(F.col("n_words") >= 50, -1).otherwise(0),
    }


RULES = (
    "long_enough",
    "usual_word_length",
    "few_symbols",
    "no_repeated_lines",
    "no_repeated_phrases",
    "usual_case",
    "mostly_alphanumeric",
    "has_sentences",
)


def _occurrences(text: Column, char: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(char), F.lit("")))


def measure(docs: DataFrame) -> DataFrame:
    """The counts that the rules vote on, one row per row of ``docs(doc_id, text)``.

    Words are separated by ASCII white space; a null text has none. ``n_repeat_words``
    counts words inside five-word windows that the text holds at least twice.
    """
    text = F.col("text")
    cut = docs.select("doc_id", whole_text().alias("text")).select(
        "doc_id",
        "text",
        F.array_remove(F.split("text", SPACE), "").alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^ \t-\r]")).alias("lines"),
    )
    n = F.size("words")
    window = lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(WINDOW_WORDS)])
    windows = F.when(n > WINDOW_WORDS, F.transform(F.sequence(F.lit(0), n - WINDOW_WORDS), window))
    counted = cut.select(
        "doc_id",
        n.cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.length(F.regexp_replace(text, r"[^A-Z]+", "")).cast("long").alias("n_capitals"),
        F.length(F.regexp_replace(text, r"[\p{L}\p{N} \t-\r]+", "")).cast("long").alias("n_marks"),
        _occurrences(text, ".").cast("long").alias("n_stops"),
        windows.alias("windows"),
    )
    # Most texts repeat no window; only those that do have their windows sorted.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    numbered = F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("at")))
    ordered = counted.withColumn("windows", F.when(repeats, F.array_sort(numbered)))
    twice = lambda w, i: (w["h"] == F.get("windows", i - 1)["h"]) | (w["h"] == F.get("windows", i + 1)["h"])
    placed = ordered.withColumn("windows", F.array_sort(F.transform(F.filter("windows", twice), lambda w: w["at"])))
    # Each window adds the words up to the next one, at most its own length.
    reach = lambda at, i: F.least(F.lit(WINDOW_WORDS), F.coalesce(F.get("windows", i + 1) - at, F.lit(WINDOW_WORDS)))
    covered = F.aggregate(F.transform("windows", reach), F.lit(0), lambda total, words: total + words)
    return placed.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("windows")


def estimate_accuracies(patterns: list[tuple[tuple[int, ...], int]]) -> tuple[float, list[tuple[float, float]]]:
    """Fit a two-class model to vote combinations and their frequencies.

    Returns the share of good documents and, for each rule, the chance that it votes good
    on a good document and bad on a bad one, when it votes. A bad document shows some
    faults and not others, so the search starts from several guesses at how many, and the
    fit under which the votes are likeliest is taken.
    """
    return max((_maximise(patterns, faults) for faults in (0.2, 0.3, 0.5, 0.8)), key=lambda fit: fit[0])[1:]


def _maximise(patterns: list[tuple[tuple[int, ...], int]], faults: float, rounds: int = 100) -> tuple[float, float, list[tuple[float, float]]]:
    """Expectation-maximisation from one guess; returns the log-likelihood with the estimates.

    Estimates are smoothed towards the guess with the weight of a thousandth of the
    documents, which also keeps the two classes from changing places.
    """
    rules = len(patterns[0][0]) if patterns else len(RULES)
    start = (0.9, faults)
    prior, accuracies, likelihood = 0.9, [start] * rules, 0.0
    total = sum(n for _, n in patterns)
    weight = 1 + 0.001 * total
    for _ in range(rounds if total else 0):
        right, cast = [[p * weight for p in start] for _ in range(rules)], [[weight, weight] for _ in range(rules)]
        good_total = likelihood = 0.0
        for votes, n in patterns:
            given_good, given_bad = prior, 1 - prior
            for (on_good, on_bad), vote in zip(accuracies, votes, strict=True):
                if vote:
                    given_good *= on_good if vote > 0 else 1 - on_good
                    given_bad *= on_bad if vote < 0 else 1 - on_bad
            good = n * given_good / (given_good + given_bad)
            likelihood += n * math.log(given_good + given_bad)
            good_total += good
            for r, vote in enumerate(votes):
                if vote:
                    right[r][vote < 0] += good if vote > 0 else n - good
                    cast[r][0] += good
                    cast[r][1] += n - good
        prior = (good_total + 0.9 * weight) / (total + weight)
        accuracies = [(a / b, c / d) for (a, c), (b, d) in zip(right, cast, strict=True)]
    return likelihood, prior, accuracies


def vote_weights(accuracy: tuple[float, float]) -> tuple[float, float]:
    """Evidence for a good document in a good and in a bad vote of one rule."""
    on_good, on_bad = (min(max(a, 1e-6), 1 - 1e-6) for a in accuracy)
    return math.log(on_good / (1 - on_bad)), math.log((1 - on_good) / on_bad)


def log_odds(prior: float, accuracies: list[tuple[float, float]], votes: tuple[int, ...]) -> float:
    weights = (vote_weights(a)[vote < 0] for a, vote in zip(accuracies, votes, strict=True) if vote)
    return math.log(prior / (1 - prior)) + sum(weights)


def judge(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Measure, vote and decide on every row of ``docs(doc_id, text)``; other columns are ignored.

    Returns the measurements with ``base_failed`` (under ten words, or over a fifth of them
    in repeated phrases), ``quality`` (the probability of a good document) and ``kept``.
    Null and empty texts fail the base rule; repeated rows are judged one by one.
    """
    base_failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    voted = stored(measure(docs).withColumn("base_failed", base_failed).withColumns(_votes()), "rule-votes")
    patterns = [(tuple(row[:-1]), row[-1]) for row in voted.groupBy(*RULES).count().collect()]
    prior, accuracies = estimate_accuracies(sorted(patterns))
    evidence = F.lit(math.log(prior / (1 - prior)))
    for rule, accuracy in zip(RULES, accuracies, strict=True):
        for_good, for_bad = vote_weights(accuracy)
        evidence += F.when(F.col(rule) == 1, for_good).when(F.col(rule) == -1, for_bad).otherwise(0.0)
    return voted.withColumn("quality", 1 / (1 + F.exp(-evidence))).withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= threshold)
    )


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict of the quality rules on every document of ``folder``."""
    judged = judge(read_columns(spark, folder, "documents", "doc_id", "text"))
    return judged.select("doc_id", *METRICS, "base_failed", "kept", "quality")
