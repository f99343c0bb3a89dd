"""Language identification on invented languages, with held-out accuracy and odd rows."""

from __future__ import annotations

import random

from stockflow.llm import language

SYLLABLES = {"xx": "ka lo mi ten ruk sha vor ped".split(), "yy": "ull ga nesh ti bro quin ze wad".split()}


def text(lang, seed, n=80):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(n))


def test_held_out_accuracy_and_filter(spark):
    rows = [(i, text(lang, i), lang) for i in range(300) for lang in SYLLABLES]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    learned = language.learn(docs.where("doc_id < 200"))
    assert set(learned) == set(SYLLABLES)
    test = docs.where("doc_id >= 200")
    got = language.predict(test.selectExpr("lang as doc_id", "text"), learned).collect()
    assert sum(r.key == r.lang_pred for r in got) / len(got) > 0.97
    assert all(0 <= r.score <= 1 for r in got)
    assert language.keep_identified(test, learned).count() > 0.95 * test.count()


def test_odd_rows(spark):
    rows = [(1, text("xx", 1), "xx"), (1, text("xx", 1), "xx"), (2, None, "yy"), (3, text("yy", 3), None), (4, "12 !?\n", "xx")]
    rows += [(None, "", "yy"), (5, text("yy", 5), "yy"), (6, text("yy", 6, 50_000), "yy")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumnRenamed("lang", "score")
    learned = language.learn(docs, lang_column="score")
    got = {r.key: r for r in language.predict(docs, learned).collect()}
    assert [got[k].lang_pred for k in (2, 4, None)] == ["und"] * 3
    assert got[6].lang_pred == "yy" and got[1].lang_pred == "xx"
    kept = language.keep_identified(docs, learned)
    assert kept.schema == docs.schema
    assert sorted(r.doc_id for r in kept.collect()) == [1, 1, 3, 5, 6]


def test_copies_do_not_crowd_out_other_texts(spark):
    rows = spark.range(200_000).selectExpr("if(id < 10, concat('word', char(97 + id)), 'copy') as text", "'xx' as lang")
    assert set(language.learn(rows)["xx"].split()) == {b"copy", *(b"word%c" % (97 + i) for i in range(10))}


def test_learns_from_whole_texts_and_needs_letters(spark):
    long = "start " * 2000 + "middle " * 2000 + "ending " * 2000
    learned = language.learn(spark.createDataFrame([(long, "xx")], "text string, lang string"))
    assert {b"start", b"middle", b"ending"} <= set(learned["xx"].split()) and len(learned["xx"]) < 1600
    assert [language.decide(t, ["xx"], (b"abc",))[0] for t in ("½ ² ①", "12 é", "字")] == ["und", "xx", "xx"]


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some words", None)], "doc_id long, text string, lang string")
    assert language.learn(docs) == {}
    assert language.predict(docs, {}).collect()[0].lang_pred == "und"
    assert language.keep_identified(docs.limit(0), {}).count() == 0
