"""Quality rules whose cutoffs provably reject few good documents.

Each rule is a share per thousand that junk has much of: symbols, repeated lines, repeated words,
capitals. Its cutoff is set for each stratum (language) from documents with a good label.
Going from lenient to strict, a cutoff is accepted while an exact binomial bound says that it
rejects at most its part of ``risk`` of all good documents. ``doubt`` is the chance that any bound of any
rule and stratum is wrong, so each gets an equal part of it. A stratum with too few good labels for
that rejects nothing.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mobiflow.session import checkpoint_root
from mobiflow.sources.tables import read_table

RISK, DOUBT = 0.01, 0.05
BLANK = r"[ \t-\r]+"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: What is counted, and per what.
RULES = {"symbols": ("n_symbols", "word_chars"), "dup_lines": ("n_dup_lines", "n_lines"),
         "repeats": ("n_repeat_words", "n_words"), "capitals": ("n_capitals", "word_chars")}


def text_counts(documents: DataFrame) -> DataFrame:
    """(doc_id, lang) and the counts of each row of ``documents`` (doc_id, text, lang); null texts are empty.

    A word counts as repeated if it lies in a window of three words that the text has twice or more.
    Windows are compared by hashes: sorted together with their places, equal ones are neighbours.
    The result is checkpointed, so that no later filter makes Spark count again.
    """
    checkpoint_root(documents.sparkSession)
    count = lambda chars: F.regexp_count("text", F.lit(f"[{chars}]")).cast("long")
    read = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("lang", F.lit("")).alias("lang"),
                            F.coalesce("text", F.lit("")).alias("text"))
    words = F.array_remove(F.split("text", BLANK), "")
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    # Spark works out an expression that a select repeats only once, but one inside a lambda function
    # for each element: what those refer to are columns.
    split = read.select(
        "doc_id", "lang", F.size(words).cast("long").alias("n_words"), F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        count("#*$%&|<>").alias("n_symbols"), (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        F.size(lines).cast("long").alias("n_lines"), count("A-Z").alias("n_capitals"),
        F.length(F.bin(F.size(words))).alias("bits"), words.alias("words"))
    window = lambda word, at: F.xxhash64(word, F.get("words", at + 1), F.get("words", at + 2))
    hashed = split.select(*[c for c in split.columns if c != "words"], F.transform(
        F.slice("words", F.lit(1), F.greatest(F.size("words") - 2, F.lit(0))), window).alias("hashes"))
    # Where any are equal: each hash, moved up by as many bits as a place in the text takes, with its place.
    placed = F.sort_array(F.transform("hashes", lambda x, at: F.call_function("shiftleft", x, F.col("bits")).bitwiseOR(at.cast("long"))))
    sorted_ = hashed.select(*[c for c in hashed.columns if c != "hashes"], F.when(
        F.size(F.array_distinct("hashes")) < F.size("hashes"), placed).otherwise(F.array().cast("array<long>")).alias("windows"))
    equal = lambda x, at: F.call_function("shiftrightunsigned", x.bitwiseXOR(F.get("windows", at)), F.col("bits")) == 0
    repeated = F.filter("windows", lambda x, at: F.coalesce(equal(x, at + 1), F.lit(False)) | F.coalesce(equal(x, at - 1), F.lit(False)))
    place = lambda x: x.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bits")) - 1)
    covered = F.aggregate(
        F.sort_array(F.transform(repeated, place)), F.struct(F.lit(-3).cast("long").alias("last"), F.lit(0).cast("long").alias("n")),
        lambda a, at: F.struct(at.alias("last"), (a["n"] + F.least(F.lit(3).cast("long"), at - a["last"])).alias("n")))
    return sorted_.select("doc_id", "lang", *[covered["n"].alias(c) if c == "n_repeat_words" else c for c in COUNTS],
                          "n_lines", "n_capitals").checkpoint()


def share(rule: str) -> Column:
    """A rule's share per thousand, rounded down."""
    part, whole = RULES[rule]
    return F.floor(1000 * F.col(part) / F.greatest(F.col(whole), F.lit(1)))


def most_rejected(n: int, risk: float, doubt: float) -> int:
    """The most of ``n`` good documents that may be rejected to show, but for ``doubt``, a rate of at most ``risk``; or -1.

    That is the largest k with P(X <= k) <= doubt for a binomial X of n trials at ``risk``.
    """
    def below(k: int) -> float:
        log = math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1) + k * math.log(risk) + (n - k) * math.log1p(-risk)
        term = total = math.exp(log)
        while k > 0 and term > 1e-17 * total:
            term *= k * (1 - risk) / ((n - k + 1) * risk)
            total += term
            k -= 1
        return total
    low, high = -1, int(n * risk)
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if below(middle) <= doubt else (low, middle - 1)
    return low


def cutoffs(counts: DataFrame, labels: DataFrame, risk: float = RISK, doubt: float = DOUBT) -> dict[str, dict[str, int]]:
    """Per rule and stratum, the largest share that stays, from rows of ``labels`` (doc_id, quality) with quality 1.

    The driver gets the number of good documents by stratum, rule and share per thousand.
    """
    good = labels.groupBy(F.col("doc_id").alias("labelled")).agg(F.min("quality").alias("quality")).where("quality = 1")
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.least(share(r), F.lit(10_000)).alias("share")) for r in RULES]))
    rows = (counts.join(good, F.col("doc_id") == F.col("labelled")).select("lang", rules.alias("r"))
            .groupBy("lang", "r.rule", "r.share").count().collect())
    seen: dict[tuple[str, str], list[tuple[int, int]]] = {}
    for row in rows:
        seen.setdefault((row.rule, row.lang), []).append((row.share, row["count"]))
    out: dict[str, dict[str, int]] = {rule: {} for rule in RULES}
    for (rule, stratum), found in seen.items():
        left = most_rejected(sum(n for _, n in found), risk / len(RULES), doubt / len(seen))
        if left < 0:
            continue
        for value, n in sorted(found, reverse=True):
            if n > left:
                out[rule][stratum] = value
                break
            left -= n
    return out


def judge_quality(documents: DataFrame, labels: DataFrame, risk: float = RISK, doubt: float = DOUBT) -> DataFrame:
    """The counts of each row of ``documents`` (doc_id, text, lang) and whether it is kept.

    ``base_failed`` marks texts of fewer than 50 words and those of which over half is repeated. Of the
    others, those above a cutoff aren't kept either. Rows that repeat a doc_id are judged one by one.
    """
    counts = text_counts(documents)
    above = F.lit(False)
    for rule, strata in cutoffs(counts, labels, risk, doubt).items():
        for stratum, most in strata.items():
            above = above | ((F.col("lang") == stratum) & (share(rule) > most))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return counts.select("doc_id", *COUNTS, failed.alias("base_failed"), (~failed & ~above).alias("kept"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict for every document, with cutoffs from the quality labels."""
    return judge_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
