import random
import re
from math import comb

from mobiflow.llm.quality_rules import COUNTS, judge_quality, most_rejected, text_counts


def expected(text):
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^ \t-\r]", x)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    covered = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_counts_equal_a_plain_count(documents, empty_documents):
    rng = random.Random(1)
    words = ["a", "b", "é#", "$x|", "日本", "c\x0b", "d\r", "\n", "\n \n", "E!"]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randrange(60))) for _ in range(150)]
    texts += [None, "", " ", "a", "a b", "a b c", "a a a a", "\n\n", "x\nx\nx", "𝒳 𝒳 𝒳 𝒳", "w " * 5000, "    a"]
    rows = list(enumerate(texts)) + [(0, "again")]
    found = text_counts(documents(rows).selectExpr("*", "1 as words", "2 as windows", "3 as bits"))
    assert sorted((r.doc_id, *(r[c] for c in COUNTS)) for r in found.collect()) == sorted((i, *expected(t)) for i, t in rows)
    assert text_counts(empty_documents).count() == 0


def test_bound_is_the_exact_binomial_one():
    for n, risk, doubt in ((50, 0.1, 0.05), (300, 0.02, 0.01), (1000, 0.01, 0.001), (10, 0.01, 0.05)):
        chance = lambda k: sum(comb(n, i) * risk ** i * (1 - risk) ** (n - i) for i in range(k + 1))
        assert most_rejected(n, risk, doubt) == max([k for k in range(n) if chance(k) <= doubt], default=-1)
    assert 1_999_000 > most_rejected(10 ** 9, 0.002, 0.01) > 1_990_000


def test_junk_goes_good_documents_stay_and_small_strata_reject_nothing(spark, documents):
    rng = random.Random(4)
    prose = lambda: " ".join(f"w{rng.randrange(10 ** 6)}" for _ in range(60))
    rows = [(i, prose(), "en" if i < 4000 else "xx") for i in range(4050)]
    rows += [(5000 + i, re.sub(" ", "*** ", prose()), lang) for i in range(30) for lang in ("en", "xx")]
    frame = spark.createDataFrame(rows + [(9999, None, None)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i < 5000)) for i in range(5030)] + [(None, None)], "doc_id long, quality int")
    found = judge_quality(frame.withColumn("quality", frame.lang), labels, risk=0.02).collect()
    kept = {(r.doc_id, r.n_symbols > 0): r.kept for r in found if r.doc_id < 5000}
    assert sum(not k for k in kept.values()) <= 0.02 * 4050
    junk = [r.kept for r in found if 5000 <= r.doc_id < 9999]
    assert len(junk) == 60 and sum(junk) == 30
    assert all(r.base_failed and not r.kept for r in found if r.doc_id == 9999)
