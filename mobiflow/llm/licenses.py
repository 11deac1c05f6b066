"""License notices in texts, also misspelt ones.

Short phrases are looked for word by word. Longer notices may differ from their wording by a
bounded number of characters. Cut into one more part than that number, a notice has a part that
stands in the text unchanged, so one pass over the text for all parts finds every candidate. The
candidates are then matched with that bound by the regex library, which gives the errors and the span.
Licenses may differ by less than the bound. So a match is dropped if its text is closer to the same
notice with another version, or none, or with a word that names another license.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mobiflow.sources.tables import read_table

PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Notices by the words they are known for.
NOTICES = {
    "licensed under the apache license version 2 0": "apache-2.0",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms with or without modification": "bsd",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
    "licensed under the gnu general public license version 3": "gpl-3.0",
    "under the terms of the gnu general public license": "gpl",
    "under the terms of the gnu lesser general public license": "lgpl",
    "subject to the terms of the mozilla public license": "mpl",
    "released into the public domain": "public-domain",
    "licensed under a creative commons attribution": "cc-by",
    "licensed under cc by nc 4 0": "cc-by-nc-4.0",
    "licensed under cc by sa 4 0": "cc-by-sa-4.0",
}
#: Words that tell licenses apart, with those that other licenses have in their place.
TELLING = {"nc": "nc|sa|nd", "sa": "nc|sa|nd", "mozilla": "mozilla|eclipse|nokia|zimbra|zope"}
#: One error is allowed for each of so many characters of a notice.
PER_ERROR = 10
#: a-z, 0-9 and all beyond ASCII make words; A-Z count as a-z and the rest divides words.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def plain_words(text: str) -> str:
    """The words of a text, each followed by one space, after a space."""
    words = text.encode().translate(FOLD).split(b" ")
    return " " + b" ".join(filter(None, words)).decode() + " "


def count_words(words: str) -> int:
    return words.count(" ") - 1 if len(words) > 2 else 0


def any_license(notice: str) -> str | None:
    """A pattern of the notice with any version and telling words, or None if it has neither."""
    words = notice.split(" ")
    version = len(words) - len(notice.rstrip(" 0123456789").split(" "))
    common = " ".join(f"(?:{TELLING[w]})" if w in TELLING else w for w in words[:len(words) - version])
    if version:
        return rf"{common}(?:(?: [0-9]+){{{version}}})?"
    return common if common != notice else None


class Notices:
    """Bounded-error search for all notices at once."""

    def __init__(self) -> None:
        parts: dict[str, list[tuple[int, int]]] = {}
        self.wanted, self.others = [], []
        for number, (notice, label) in enumerate(NOTICES.items()):
            errors = len(notice) // PER_ERROR
            self.wanted.append((label, len(notice), errors, regex.compile(
                rf"(?b)(?<= )(?:{regex.escape(notice, literal_spaces=True)}){{e<={errors}}}(?= )")))
            other = any_license(notice)
            self.others.append(other and regex.compile(rf"(?b)(?:{other}){{e<={errors}}}"))
            cuts = [i * len(notice) // (errors + 1) for i in range(errors + 2)]
            for a, b in zip(cuts, cuts[1:]):
                parts.setdefault(notice[a:b], []).append((number, a))
        self.automaton = ahocorasick.Automaton()
        for part, places in parts.items():
            self.automaton.add_word(part, (len(part), places))
        self.automaton.make_automaton()

    def search(self, words: str) -> list[tuple[int, int, int, int]]:
        """(start, end, number of the notice, errors) of each match, without overlaps of one notice."""
        windows: dict[int, list[list[int]]] = {}
        for last, (length, places) in self.automaton.iter(words):
            for number, into in places:
                _, size, errors, _ = self.wanted[number]
                start = max(0, last + 1 - length - into - errors - 1)
                stop = last + 1 - length - into + size + errors + 1
                held = windows.setdefault(number, [])
                if held and start <= held[-1][1]:
                    held[-1][1] = max(stop, held[-1][1])
                    held[-1][2] += 1
                else:
                    held.append([start, stop, 1])
        found = []
        for number, held in windows.items():
            _, size, errors, pattern = self.wanted[number]
            for start, stop, _ in held:
                for m in pattern.finditer(words, start, min(stop, len(words))):
                    if not self.is_other(number, m[0], sum(m.fuzzy_counts)):
                        found.append((m.start(), m.end(), number, sum(m.fuzzy_counts)))
        return sorted(found)

    def is_other(self, number: int, text: str, errors: int) -> bool:
        """Whether a text that matches a notice with so many errors is closer to another license's."""
        if not errors or not self.others[number]:
            return False
        other = self.others[number].fullmatch(text)
        return other is not None and sum(other.fuzzy_counts) < errors


@cache
def notices() -> Notices:
    """One automaton for each worker process."""
    return Notices()


def scan(text: str) -> dict:
    """Words, places of phrases and notices of one text, in words from 0."""
    words = plain_words(text)
    phrases, spans = [], []
    for phrase, label in PHRASES.items():
        at = words.find(f" {phrase} ")
        while at >= 0:
            phrases.append({"label": label, "start": words.count(" ", 0, at)})
            at = words.find(f" {phrase} ", at + 1)
    for start, end, number, errors in notices().search(words):
        label, size, _, _ = notices().wanted[number]
        first = words.count(" ", 0, start) - 1
        spans.append({"label": label, "start": first, "end": first + 1 + words.count(" ", start, end),
                      "errors": errors, "score": 1 - errors / size})
    return {"n_words": count_words(words), "phrases": sorted(phrases, key=lambda p: p["start"]), "notices": spans}


_PHRASE = pa.struct([("label", pa.string()), ("start", pa.int64())])
_NOTICE = pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("errors", pa.int32()), ("score", pa.float64())])
FOUND = ("doc_id long, n_words long, phrases array<struct<label:string,start:long>>, "
         "notices array<struct<label:string,start:long,end:long,errors:int,score:double>>")


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [scan(text.as_py() or "") for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array([x["n_words"] for x in found], pa.int64()),
             pa.array([x["phrases"] for x in found], pa.list_(_PHRASE)),
             pa.array([x["notices"] for x in found], pa.list_(_NOTICE))], ["doc_id", "n_words", "phrases", "notices"])


def find_licenses(documents: DataFrame) -> DataFrame:
    """Phrases and notices of each row of ``documents`` (doc_id, text), with their places in words.

    Null and empty texts have none.
    """
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_scan, FOUND)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License labels of every document.

    ``base_labels`` come from exact phrases, ``labels`` from notices too. ``score`` is 1 for an exact
    phrase, otherwise the share of the best notice's characters that are right, and 0 without any.
    """
    found = find_licenses(read_table(spark, data_dir, "documents"))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    exact, fuzzy, places = F.col("phrases.label"), F.col("notices.label"), F.col("phrases.start")
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"), F.array_min(places).alias("first_word"),
        F.array_max(places).alias("last_word"), joined(exact).alias("base_labels"),
        joined(F.concat(exact, fuzzy)).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max("notices.score"), F.lit(0.0))).alias("score"),
        "notices")
