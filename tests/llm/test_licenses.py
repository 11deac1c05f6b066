import random
import re

from mobiflow.llm.licenses import NOTICES, PHRASES, find_licenses, notices, plain_words, scan


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_phrases_equal_a_word_by_word_search(documents, empty_documents):
    rng = random.Random(3)
    parts = ["cc", "by", "CC BY", "cc-by", "all", "rights", "Reserved.", "ALL rights\nreserved", "é", "general", "public", "license",
             "General Public License", "cc by cc by", "{}", "x_y", "日本"]
    rows = [(i, " ".join(rng.choice(parts) for _ in range(rng.randrange(20)))) for i in range(200)] + [(900, None), (901, "..."), (901, "cc by")]
    found = sorted((r.doc_id, r.n_words, tuple((p.start, p.label) for p in r.phrases))
                   for r in find_licenses(documents(rows).selectExpr("*", "1 as phrases")).collect())
    wanted = []
    for doc, text in rows:
        words = words_of(text)
        places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words))
                  if words[i:i + len(phrase.split())] == phrase.split()]
        wanted.append((doc, len(words), tuple(sorted(places))))
    assert found == sorted(wanted)
    assert find_licenses(empty_documents).count() == 0


def test_misspelt_notices_are_found_up_to_the_bound():
    rng = random.Random(5)
    for number, notice in enumerate(NOTICES):
        errors = notices().wanted[number][2]
        for _ in range(20):
            text = list(notice)
            for at in rng.sample(range(1, len(text) - 1), rng.randrange(errors + 1)):
                text[at] = rng.choice("abcdexyz")
            found = scan("Some words. " + "".join(text) + " and more words")["notices"]
            mine = [x for x in found if x["label"] == NOTICES[notice]]
            assert mine and min(abs(x["start"] - 2) for x in mine) <= 1
    assert not scan("an apache of the licence said version two is under the river " * 20)["notices"]


def test_span_of_an_exact_notice():
    text = "Note: Licensed under the Apache License, Version 2.0."
    notice = scan(text)["notices"][0]
    assert plain_words(text).split()[notice["start"]:notice["end"]] == "licensed under the apache license version 2 0".split()
    assert notice["errors"] == 0


def test_notices_of_neighbouring_licenses_keep_apart():
    labels = lambda text: {x["label"] for x in scan(f"Some words. {text} and more words")["notices"]}
    for notice, label in NOTICES.items():
        assert labels(notice) == {label}
    for text in ("Licensed under the Apache License, Version 1.1", "Licensed under the Apache License, Version 1",
                 "Licensed under the GNU General Public License version 2", "licensed under the gnu general public license version 12",
                 "licensed under CC BY-ND 4.0", "licensed under CC BY-NC 3.0", "licensed under CC BY-SA 2.5", "licenced under CC BY-SA 3.0",
                 "subject to the terms of the Zimbra Public License"):
        assert labels(text) == set(), text
    assert labels("Licenced under the Apache Licence, Version 2.0") == labels("Licensed under the Apache License, Version 2") == {"apache-2.0"}
    assert labels("licenced under CC BY-SA 4.0") == {"cc-by-sa-4.0"}
    assert labels("licensed under the gnu genral public licence version 3") == {"gpl-3.0"}
