"""Document quality by weak supervision: rules vote or abstain, and the votes are weighed by learned accuracy.

Filters that drop a document as soon as one rule objects lose good text to bad rules.
Here each rule says "poor", "fine" or nothing.  Expectation-maximisation over the vote
patterns of all documents estimates how often each rule says what about poor and about
good documents, without any labels, and every document gets the posterior probability
of being good.

Measures, votes and posteriors are built-in column expressions.  The only rows that the
driver sees are counts by vote pattern, at most 3 to the power of the number of rules.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowvalue.llm.storage import written

POOR, ABSTAIN, FINE = -1, 0, 1

#: Column expressions of a document's measures; words are runs of characters other than blank and 09 to 0D.
MEASURES = {
    "n_symbols": "regexp_count(text, '[#*$%&|<>]')",
    "n_capitals": "regexp_count(text, '[A-Z]')",
    "n_exclamations": "regexp_count(text, '!')",
    "n_plain_words": "regexp_count(text, '(?<![^ \\\\x09-\\\\x0D])\\\\p{L}++[.,]?+(?![^ \\\\x09-\\\\x0D])')",
}

#: What brings equal three-word windows together, starting at word i; no count depends on how well it tells others apart.
WINDOW_HASH = "xxhash64(words[int(i)], words[int(i) + 1], words[int(i) + 2])"

#: Name: (SQL of "poor", SQL of "fine"); where neither holds, the rule abstains.  Rules that look for one
#: defect have no opinion on texts without it.
RULES = {
    "prose": ("n_plain_words < 0.6 * n_words", "n_plain_words > 0.9 * n_words"),
    "symbols": ("n_symbols > 0.2 * n_words", "false"),
    "repeated_words": ("n_repeat_words > 0.3 * n_words", "n_repeat_words < 0.1 * n_words"),
    "repeated_lines": ("n_dup_lines > 0.5 * n_lines", "false"),
    "capitals": ("n_capitals > 0.5 * word_chars", "false"),
    "exclamations": ("n_exclamations > 0.2 * n_words", "false"),
    "word_length": ("word_chars > 15 * n_words or word_chars < 2 * n_words", "word_chars between 3 * n_words and 9 * n_words"),
    "variety": ("n_distinct_words < 0.15 * n_words and n_distinct_words < 200", "n_distinct_words > 0.4 * n_words"),
}

#: Expected shares of votes (poor, none, fine) on poor and on good documents, and the part of all documents
#: that these expectations weigh as much as.
PRIOR_POOR, PRIOR_GOOD, PRIOR_WEIGHT = (0.3, 0.4, 0.3), (0.01, 0.39, 0.6), 0.05
PRIOR_SHARE_POOR = 0.1


def measured(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the measures of every whole text; a null text has no words.

    ``n_repeat_words`` counts the words inside three-word windows that occur more than once.  Each window's
    hash shares a 64-bit key with its position; after sorting, windows with equal hashes are neighbours.  These
    few are sorted again by their words, so that only equal windows count.
    """
    def beside_equal(items: str, same: str, place: str) -> str:
        """SQL of the places of all ``items`` that are the same as a neighbour; ``place`` is of an item ``x``."""
        pairs = f"slice({items}, 1, size({items}) - 1), slice({items}, 2, size({items}) - 1)"
        each = [f"array_compact(zip_with({pairs}, (a, b) -> if({same}, {place.replace('x', side)}, null)))" for side in "ab"]
        return f"if(size({items}) < 2, cast(array() as array<bigint>), array_union({', '.join(each)}))"

    text = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    words = text.select(
        "doc_id",
        *[F.expr(sql).cast("long").alias(name) for name, sql in MEASURES.items()],
        F.expr("length(text) - regexp_count(text, '[ \\\\x09-\\\\x0D]')").cast("long").alias("word_chars"),
        F.expr("filter(split(text, '\\n'), line -> line rlike '[^ \\\\x09-\\\\x0D]')").alias("lines"),
        F.expr("split(regexp_replace(text, '^[ \\\\x09-\\\\x0D]+|[ \\\\x09-\\\\x0D]+$', ''), '[ \\\\x09-\\\\x0D]+')").alias("words"),
    )
    kept = ["doc_id", *MEASURES, "word_chars"]
    counted = words.select(
        *kept, "words",
        F.expr("if(word_chars = 0, 0L, cast(size(words) as long))").alias("n_words"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.array_distinct("words")).cast("long").alias("n_distinct_words"),
        F.expr("length(bin(size(words)))").alias("bits"),
    )
    kept += ["n_words", "n_lines", "n_dup_lines", "n_distinct_words", "bits"]
    keyed = counted.select(*kept, "words", F.expr(f"""
        sort_array(if(n_words < 3, cast(array() as array<bigint>), transform(
            sequence(0L, n_words - 3),
            i -> shiftleft({WINDOW_HASH}, bits) | i)))
    """).alias("keys"))
    same = "shiftrightunsigned(a, bits) = shiftrightunsigned(b, bits)"
    alike = keyed.select(*kept, "words", F.expr(beside_equal("keys", same, "x & (shiftleft(1L, bits) - 1)")).alias("alike"))
    windows = alike.select(*kept, F.expr("""
        sort_array(transform(alike, i -> struct(words[int(i)] as first, words[int(i) + 1] as second, words[int(i) + 2] as third, i as place)))
    """).alias("windows"))
    equal = "a.first = b.first and a.second = b.second and a.third = b.third"
    twice = windows.select(*kept, F.expr(beside_equal("windows", equal, "x.place")).alias("found"))
    places = twice.select(*kept, F.sort_array("found").alias("found"))
    covered = F.expr("""
        if(size(found) = 0, 0L, 3L + aggregate(
            zip_with(slice(found, 1, size(found) - 1), slice(found, 2, size(found) - 1), (a, b) -> least(b - a, 3L)),
            0L, (total, x) -> total + x))
    """)
    return places.select(*[c for c in kept if c != "bits"], covered.alias("n_repeat_words"))


def votes(measures: DataFrame) -> DataFrame:
    """The measures with one column per rule: -1 for poor, 0 for no opinion, 1 for fine; without words all abstain."""
    return measures.select("*", *[
        F.expr(f"case when n_words = 0 then {ABSTAIN} when {poor} then {POOR} when {fine} then {FINE} else {ABSTAIN} end").alias(rule)
        for rule, (poor, fine) in RULES.items()
    ])


def accuracies(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 50) -> tuple[float, list[dict[int, float]]]:
    """Expectation-maximisation over vote patterns and their counts.

    Returns the log-odds of a good document before any vote, and for each rule the log of how much likelier
    each of its votes is on a good document than on a poor one.
    """
    rules = len(RULES)
    def ratios(good, poor):
        return [{v: math.log(g[v] / p[v]) for v in g} for g, p in zip(good, poor)]

    prior = {True: dict(zip((POOR, ABSTAIN, FINE), PRIOR_GOOD)), False: dict(zip((POOR, ABSTAIN, FINE), PRIOR_POOR))}
    odds = math.log((1 - PRIOR_SHARE_POOR) / PRIOR_SHARE_POOR)
    weights = ratios([prior[True]] * rules, [prior[False]] * rules)
    weight = 1 + PRIOR_WEIGHT * sum(count for _, count in patterns)
    for _ in range(rounds):
        seen = {g: [{v: weight * s for v, s in prior[g].items()} for _ in range(rules)] for g in prior}
        total = {True: weight * (1 - PRIOR_SHARE_POOR), False: weight * PRIOR_SHARE_POOR}
        for pattern, count in patterns:
            good = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds + sum(w[v] for w, v in zip(weights, pattern))))))
            for g, share in ((True, good * count), (False, (1 - good) * count)):
                total[g] += share
                for rule, vote in enumerate(pattern):
                    seen[g][rule][vote] += share
        shares = {g: [{v: n / sum(row.values()) for v, n in row.items()} for row in seen[g]] for g in seen}
        before, odds = odds, math.log(total[True] / total[False])
        weights = ratios(shares[True], shares[False])
        if abs(odds - before) < 1e-9:
            break
    return odds, weights


def posterior(odds: float, weights: list[dict[int, float]]) -> Column:
    """Probability of good quality from a row's votes."""
    evidence = F.lit(odds)
    for rule, weight in zip(RULES, weights):
        vote = F.col(rule)
        evidence += F.when(vote == POOR, weight[POOR]).when(vote == FINE, weight[FINE]).otherwise(weight[ABSTAIN])
    return 1 / (1 + F.exp(-evidence))


def judge(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """Measures, votes, ``quality`` and ``kept`` of every row of ``docs`` (``doc_id, text``).

    ``base_failed`` marks texts with under 50 words or with more than half of them in repeated three-word windows;
    they are never kept.  Others are kept if their posterior probability of good quality reaches ``least``.
    A null or empty text has no words and fails.  Other columns are left out.
    """
    voted = written(votes(measured(docs)), "quality-votes")
    counts = voted.where("n_words > 0").groupBy(*RULES).count().collect()
    odds, weights = accuracies([(tuple(row[:-1]), row[-1]) for row in sorted(counts)])
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    quality = posterior(odds, weights)
    return voted.select("*", quality.alias("quality"), failed.alias("base_failed"), (~failed & (quality >= least)).alias("kept"))
