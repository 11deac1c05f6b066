"""Removing lines that an earlier line, of any document, repeats almost word for word.

Two lines match when their sets of words have a Jaccard similarity of ``LEAST`` or more. A line goes
if and only if it matches an earlier line of the input, whether that one stays or not.

1. Lines with the same words are reduced to the first of them. Each is described by its length, a
   64-bit sketch and its rarest words, so that later steps needn't carry whole lines.
2. Large groups of near copies go without comparing their members with each other: each line is
   compared with the first of the lines that agree with it on two words, for several choices of two.
3. The lines left are joined with all lines by their rarest words, of which two matching lines
   must share one. Lengths, the shared word's places and the sketches rule out most pairs.

Pairs found in steps 2 and 3 are compared by all their rare words, and what is left of them in
full, word by word. Only the lines of those pairs are read again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mobiflow.session import scratch_path
from mobiflow.sources.tables import read_table

LEAST = 0.8
#: Words are counted in so many buckets. Only their order depends on it, not the result.
BUCKET_BITS = 16
BUCKETS = 1 << BUCKET_BITS
#: Where each choice of two words starts among a line's words in the order of their hashes, negative from the end.
CHOICES = (1, 3, -2, -4)
#: What tells a line from all others, also where rows repeat a doc_id: its document, its place there and a hash of its text.
LINE = ["doc", "at", "mark"]
SECOND = ["doc2", "at2", "mark2"]
#: What candidates go by. Hashes don't compress, so the joins' many rows leave out the one in ``LINE``.
PLACE, SECOND_PLACE = LINE[:2], SECOND[:2]


def lines_of(documents: DataFrame) -> DataFrame:
    """(doc, at, line, mark): the lines with words of all ``documents`` (doc_id, text)."""
    texts = documents.select(F.col("doc_id").cast("long").alias("doc"), "text").where("doc is not null and text is not null")
    lines = texts.select("doc", F.posexplode(F.split("text", "\n")).alias("at", "line")).where(F.col("line").rlike(r"[^ \t-\r]"))
    return lines.withColumn("mark", F.xxhash64("line"))


def parts_of(line: Column) -> Column:
    """A line's words in their order, with an empty one wherever white space follows white space."""
    # Splitting at a single character is several times faster than at a pattern.
    other_space = reduce(Column.__or__, [F.contains(line, F.lit(c)) for c in "\t\v\f\r"])
    return F.when(other_space, F.split(line, r"[ \t-\r]")).otherwise(F.split(line, " "))


def hashed_words(line: Column) -> Column:
    """The 64-bit hashes of a line's words."""
    return F.array_remove(F.transform(parts_of(line), lambda w: F.xxhash64(w)), F.xxhash64(F.lit("")))


def store(frame: DataFrame, label: str) -> DataFrame:
    """``frame``, written to the shared work folder and read again, so that its size is known and no work is repeated."""
    path = scratch_path(frame.sparkSession, label)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def rarity(lines: DataFrame) -> Column:
    """An array with the rank of each bucket of words, the rarest first, as the highest bits of a number."""
    # The driver gets one count for each bucket.
    words = lines.select(F.explode(parts_of(F.col("line"))).alias("word")).where("word <> ''")
    counted = words.groupBy(F.xxhash64("word").bitwiseAND(BUCKETS - 1).alias("bucket")).count().collect()
    counts = {r.bucket: r["count"] for r in counted}
    order = {bucket: i for i, bucket in enumerate(sorted(counts, key=lambda b: (counts[b], b)))}
    # Half the ranks are negative, as the highest bit is the sign.
    ranks = ((order.get(b, 0) - BUCKETS // 2) << 64 - BUCKET_BITS for b in range(BUCKETS))
    return F.split(F.lit(",".join(map(str, ranks))), ",").cast("array<long>")


def distinct_lines(lines: DataFrame) -> DataFrame:
    """The first line with each set of words, and what the joins need to know of it."""
    rank = rarity(lines)
    # A word's bucket is its lowest bits, so the rank can replace them and all words stay apart.
    ranked = F.transform("hashes", lambda w: F.get(rank, w.bitwiseAND(BUCKETS - 1).cast("int")).bitwiseOR(
        F.shiftrightunsigned(w, BUCKET_BITS)))
    groups = F.array(*[F.hash(F.slice("hashes", start, 2), F.lit(start)) for start in CHOICES])
    words = (lines.select(*LINE, F.sort_array(hashed_words(F.col("line"))).alias("hashes"))
             .select(*LINE, groups.alias("groups"), F.sort_array(F.array_distinct(ranked)).alias("words")))
    size = F.size("words")
    # Each word flips one bit, so two sketches differ in no more bits than their lines do in words.
    sketch = F.aggregate("words", F.lit(0).cast("long"), lambda a, w: a.bitwiseXOR(
        F.call_function("shiftleft", F.lit(1).cast("long"), w.bitwiseAND(63).cast("int"))))
    rarest = F.slice("words", F.lit(1), size - F.ceil(size * F.lit(LEAST) - 1e-9).cast("int") + 1)
    described = words.select(
        F.xxhash64("words").alias("key"), *LINE, "groups", size.alias("size"), sketch.alias("sketch"),
        F.transform(rarest, lambda w: F.shiftright(w, 32).cast("int")).alias("rarest"))
    first = F.min(F.struct(*LINE, "size", "sketch", "groups", "rarest")).alias("first")
    return described.groupBy("key").agg(first).select("first.*")


def may_match(a: str, b: str) -> Column:
    """Whether line ``b`` is earlier than ``a``, and their lengths and sketches allow a match."""
    c = lambda side, name: F.col(f"{side}.{name}")
    total = c(a, "size") + c(b, "size")
    earlier = (c(b, "doc") < c(a, "doc")) | ((c(b, "doc") == c(a, "doc")) & (c(b, "at") < c(a, "at")))
    return (earlier & (F.least(c(a, "size"), c(b, "size")) >= F.greatest(c(a, "size"), c(b, "size")) * LEAST - 1e-9)
            & (F.bit_count(c(a, "sketch").bitwiseXOR(c(b, "sketch"))) <= total - 2 * shared(total)))


def shared(total: Column) -> Column:
    """How many words two matching lines of ``total`` words share at least."""
    return total * LEAST / (1 + LEAST) - 1e-9


def pair() -> list[Column]:
    """The columns that name the places of a pair's lines."""
    return [F.col(f"a.{name}") for name in PLACE] + [F.col(f"b.{name}").alias(name2) for name, name2 in zip(PLACE, SECOND_PLACE)]


#: Shorter lines only match lines with the same words.
SHORTEST = LEAST / (1 - LEAST) - 1e-9


def pairs_with_heads(sets: DataFrame) -> DataFrame:
    """Pairs of a line and the first line of one of its groups."""
    rows = sets.where(F.col("size") >= SHORTEST).select(*PLACE, "size", "sketch", F.explode("groups").alias("group"))
    heads = rows.groupBy("group").agg(F.min(F.struct(*PLACE, "size", "sketch")).alias("head"), F.count("*").alias("members"))
    heads = store(heads.where("members > 1").select("group", "head.*"), "heads")
    return rows.alias("a").join(heads.alias("b"), (F.col("a.group") == F.col("b.group")) & may_match("a", "b")).select(pair()).distinct()


def pairs_by_rare_words(left: DataFrame, others: DataFrame) -> DataFrame:
    """Pairs of a line of ``left`` and an earlier one, of ``left`` or ``others``, that may match."""
    rows = lambda sets: sets.where(F.col("size") >= SHORTEST).select(
        *PLACE, "size", "sketch", F.posexplode("rarest").alias("place", "word"))
    # Of the words that two lines share, the rarest has no shared one before it.
    after = F.least(F.col("a.size") - F.col("a.place"), F.col("b.size") - F.col("b.place"))
    condition = (F.col("a.word") == F.col("b.word")) & may_match("a", "b") & (after >= shared(F.col("a.size") + F.col("b.size")))
    found = [rows(left).alias("a").join(rows(b).alias("b"), condition).select(pair()) for b in (left, others)]
    return found[0].unionByName(found[1]).distinct()


def likely(sets: DataFrame, pairs: DataFrame) -> DataFrame:
    """The lines at the places in ``pairs`` whose rare words don't rule out a match, and how many of those words only one has."""
    known = sets.select(*LINE, "size", "rarest")
    both = pairs.join(known, PLACE).join(known.toDF(*SECOND, "size2", "rarest2"), SECOND_PLACE)
    # Below this word, the lists hold all words of their lines.
    end = F.least(F.element_at("rarest", -1), F.element_at("rarest2", -1))
    a, b = (F.array_distinct(F.filter(c, lambda w: w < end)) for c in ("rarest", "rarest2"))
    different = F.size(a) + F.size(b) - 2 * F.size(F.array_intersect(a, b))
    total = F.col("size") + F.col("size2")
    return both.where(different <= total - 2 * shared(total)).select(*LINE, different.alias("different"), *SECOND)


def matches(lines: DataFrame, sets: DataFrame, pairs: DataFrame) -> DataFrame:
    """The first line of each pair whose words match the second's."""
    pairs = store(likely(sets, store(pairs, "pairs")), "likely")
    wanted = pairs.select(LINE).union(pairs.select(SECOND)).distinct()
    words = store(lines.join(wanted, LINE, "left_semi").dropDuplicates(LINE)
                  .select(*LINE, F.array_distinct(hashed_words(F.col("line"))).alias("words")), "words")

    def confirmed(some: DataFrame) -> DataFrame:
        both = F.size(F.array_intersect("words", "words2"))
        alike = both >= F.lit(LEAST) * (F.size("words") + F.size("words2") - both) - 1e-9
        return some.join(words, LINE).join(words.toDF(*SECOND, "words2"), SECOND).where(alike).select(LINE).distinct()

    # One match is enough, so each line meets its likeliest partner first, and the others only if that one fails.
    likeliest = pairs.groupBy(LINE).agg(F.min(F.struct("different", *SECOND)).alias("second")).select(*LINE, "second.*")
    found = store(confirmed(likeliest), "copies")
    return found.unionByName(confirmed(pairs.join(found, LINE, "left_anti")))


def lasting_lines(documents: DataFrame) -> DataFrame:
    """(doc, lines): the places of the lines with words that stay of each doc_id, ascending from 0.

    Lines of ``documents`` (doc_id, text) are earlier by doc_id, then by place. Words are split at white
    space and compared by 64-bit hashes. Null doc_ids, and documents that keep no such line, are left
    out. Where rows repeat a doc_id, lines at the same place aren't compared, and a place stays if any
    row's line there does.
    """
    lines = lines_of(documents)
    sets = store(distinct_lines(lines), "lines")
    copies = store(matches(lines, sets, pairs_with_heads(sets)), "copies")
    left, others = (sets.join(copies, LINE, how) for how in ("left_anti", "left_semi"))
    gone = matches(lines, sets, pairs_by_rare_words(left, others))
    stay = left.select(LINE).join(gone, LINE, "left_anti")
    return stay.groupBy("doc").agg(F.array_sort(F.collect_set("at")).alias("lines"))


def remove_repeated_lines(documents: DataFrame) -> DataFrame:
    """``documents`` without the repeated lines of ``text``; other columns, blank lines, nulls and all rows stay."""
    lasting = lasting_lines(documents)
    # One byte for each place up to the last that stays.
    gap = lambda at, i: F.concat(F.repeat(F.lit("0"), at - F.coalesce(F.get("lines", i - 1), F.lit(-1)) - 1), F.lit("1"))
    flags = lasting.select(F.col("doc").alias("__doc"), F.array_join(F.transform("lines", gap), "").cast("binary").alias("__flags"))
    lines = F.filter(F.split("text", "\n"), lambda line, at: F.coalesce(
        F.substring("__flags", at + 1, F.lit(1)) == F.lit("1").cast("binary"), F.lit(False)) | ~line.rlike(r"[^ \t-\r]"))
    cleaned = F.when(F.col("doc_id").isNull(), F.col("text")).otherwise(F.array_join(lines, "\n"))
    joined = documents.join(flags, F.col("doc_id") == F.col("__doc"), "left")
    return joined.select(*[cleaned.alias(c) if c == "text" else F.col(f"`{c}`") for c in documents.columns])


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how many of its lines with words stay, and their places."""
    documents = read_table(spark, data_dir, "documents")
    found = documents.select("doc_id").join(lasting_lines(documents), F.col("doc_id") == F.col("doc"), "left")
    lines = F.coalesce("lines", F.array().cast("array<int>"))
    return found.select("doc_id", F.size(lines).alias("n_lines"), lines.alias("lines"))
