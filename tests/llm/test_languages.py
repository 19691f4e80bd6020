"""Language identification on made-up languages and odd texts."""

import random
import zlib

from indexflow.llm import languages

SCHEMA = "doc_id long, text string, lang string, id string, p string, score string"
SYLLABLES = {"aa": ["ka", "mo", "ti", "shu", "ra"], "bb": ["gren", "ost", "wi", "ack", "el"], "cc": ["é", "ça", "mo", "eau", "ti"]}


def made_up(rng, lang, words):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.choice([1, 2, 3]))) for _ in range(words))


def test_languages_are_learnt(spark):
    rng = random.Random(4)
    rows = [(i, made_up(rng, lang, rng.choice([5, 30, 300])), lang, "x", "x", "x") for i in range(900) for lang in [rng.choice(["aa", "aa", "bb", "cc"])]]
    # Rows without a language, text or id, or without letters, and a rare language of one document.
    odd = [(None, "mokati", "aa"), (901, None, "aa"), (902, "12 !?", "aa"), (903, "", None), (904, "eauça éti", None), (905, "zz", "zz"), (900, "kaka", "aa")]
    docs = spark.createDataFrame(rows + [(*r, None, None, None) for r in odd], SCHEMA)
    model = languages.learn_languages(docs)
    got = languages.identify_languages(docs, model).collect()
    assert len(got) == len(rows) + len(odd)
    found = {r.doc_id: r for r in got}
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 3 == 1) for i, r in found.items() if i is not None)
    tests = [(i, lang) for i, _, lang, *_ in rows if found[i].held_out]
    assert sum(found[i].lang_pred == lang for i, lang in tests) > 0.97 * len(tests)
    assert sum(found[i].accepted for i, _ in tests) > 0.9 * len(tests)
    assert all((found[i].lang_pred, found[i].score, found[i].accepted) == ("und", 0.0, False) for i in (901, 902, 903))
    assert found[904].lang_pred == "cc" and all(0 <= r.score <= 1 for r in got)
    again = languages.identify_languages(docs.repartition(5), languages.learn_languages(docs.repartition(5)))
    assert {r.doc_id: r for r in again.collect()} == found


def test_what_is_no_text_of_a_known_language_is_rejected(spark):
    rng = random.Random(5)
    model = languages.fit([made_up(rng, lang, 50) for _ in range(200) for lang in SYLLABLES], [lang for _ in range(200) for lang in SYLLABLES])
    strange = ["".join(rng.choices("xqzjvyñ ", k=200)) for _ in range(50)]
    assert sum(model.predict(t)[1] < model.threshold for t in strange) > 45


def test_without_labels(spark):
    docs = spark.createDataFrame([(1, "word", None)], "doc_id long, text string, lang string")
    [row] = languages.identify_languages(docs, languages.learn_languages(docs)).collect()
    assert (row.lang_pred, row.score) == ("und", 0.0)
    assert languages.identify_languages(docs.limit(0), languages.learn_languages(docs)).count() == 0
