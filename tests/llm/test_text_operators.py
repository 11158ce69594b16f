"""Small documents, made up for the tests, with null, empty, repeated and very long texts among them."""

import math
import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from courtline.llm import language, line_dedup, mixing, near_dup, ppm, quality

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
WORDS = [a + b for a in ("ba", "ke", "lo", "mi", "nu", "sta", "tri") for b in ("ra", "den", "fo", "gil", "mpe", "s", "t")]


def prose(seed, words=120):
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + "." * (i % 9 == 8) for i in range(words))


def table(spark, texts):
    return spark.createDataFrame([(i, t, "xx", "a" if i % 3 else None, 0) for i, t in enumerate(texts)], SCHEMA)


def escape_chain(counts, context, byte):
    """Probability of a byte after a context by its definition: exclude what longer contexts had, escape by method D."""
    p, ruled = 1.0, set()
    for n in range(ppm.ORDER, -1, -1):
        seen = {b: c for b, c in counts[context[len(context) - n :]].items() if b not in ruled}
        total = sum(seen.values())
        if byte in seen:
            return p * (seen[byte] - 0.5) / total
        if total:
            p *= len(seen) / (2 * total)
        ruled |= set(seen)
    return p / (256 - len(counts[b""]))


def test_scores_equal_a_plain_model(spark):
    texts = [prose(1, 30), None, "", "Same same SAME.", "Same same SAME.", "ünïcode\x00 zero", prose(2, 25)]
    got = {r["doc_id"]: r for r in ppm.score_documents(table(spark, texts), "doc_id = 6", block_documents=2).collect()}
    coded = ["".join(c.lower() if c < "\x80" else c for c in t or "").encode() for t in texts]
    counts, words = defaultdict(Counter), Counter()
    for text in coded[:6]:
        words.update(text.split() + [None])
        framed = bytes(ppm.ORDER) + text + b"\0"
        for i in range(ppm.ORDER, len(framed)):
            for n in range(ppm.ORDER + 1):
                counts[framed[i - n : i]][framed[i]] += 1
    for i, text in enumerate(coded):
        framed, tokens = bytes(ppm.ORDER) + text + b"\0", text.split() + [None]
        score = sum(math.log10(escape_chain(counts, framed[k - ppm.ORDER : k], framed[k])) for k in range(ppm.ORDER, len(framed)))
        base = sum(math.log10((words[t] + 1) / (sum(words.values()) + len(words) + 1)) for t in tokens)
        assert got[i]["score"] == pytest.approx(score) and got[i]["base_score"] == pytest.approx(base)
        assert (got[i]["n_tokens"], got[i]["n_known"], got[i]["held_out"]) == (len(tokens), sum(t in words for t in tokens), i == 6)


def test_repetitions_follow_the_rates(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("text").alias("text"), F.when(F.col("id") % 4 > 0, "big").alias("source"), F.lit(1).alias("copy_of"))
    mixed = mixing.mix_sources(docs, mixing.repetition_rates(docs)).groupBy("doc_id", "source").count().collect()
    rates = {r["source"]: r["rate"] for r in mixing.repetition_rates(docs).collect()}
    for source, size in ((None, 1000), ("big", 3000)):
        times = [r["count"] for r in mixed if r["source"] == source] + [0] * (size - sum(r["source"] == source for r in mixed))
        mean = sum(times) / size
        assert mean == pytest.approx(rates[source], abs=4 * math.sqrt(rates[source] / size))
        assert times.count(0) / size == pytest.approx(math.exp(-rates[source]), abs=0.05)
    none = docs.limit(0)
    assert mixing.mix_sources(none, mixing.repetition_rates(none)).count() == 0


def test_shared_passage_is_cut_from_later_documents(spark):
    passage = prose("shared", 80).capitalize()
    texts = [f"{prose(i, 40)} {passage} {prose(i + 50, 40)}" for i in range(6)] + [prose(99), None, "", prose(7, 20_000)]
    got = {r["doc_id"]: r for r in line_dedup.remove_repeated_passages(table(spark, texts)).collect()}
    assert [got[i]["text"] for i in (0, 6, 7, 8, 9)] == [texts[i] for i in (0, 6, 7, 8, 9)]
    for i in range(1, 6):
        assert len(got[i]["text"].split()) < 80 + 25 and got[i]["text"].startswith(prose(i, 40)[:-30])


def without_repeats(spark, texts):
    """The words left of each text."""
    return [r["text"].split() for r in line_dedup.remove_repeated_passages(table(spark, texts)).orderBy("doc_id").collect()]


def plain(seed, words):
    """Distinct words in one line without sentences."""
    return [f"{seed}{i}" for i in range(words)]


def test_passage_of_copied_documents_is_cut_from_a_third(spark):
    copied = [prose(i, 200) for i in range(20)]
    quoting = [[*plain(f"a{i}x", 30), *text.split()[70:125], *plain(f"b{i}x", 30)] for i, text in enumerate(copied)]
    got = without_repeats(spark, [*copied, *copied, *map(" ".join, quoting)])
    assert got[:20] == [text.split() for text in copied] and not any(got[20:40])
    assert got[40:] == [[*words[:30], *words[-30:]] for words in quoting]


def test_passage_of_fifty_words_inside_a_line_is_found(spark):
    passages = [plain(f"p{i}x", 50) for i in range(20)]
    texts = [[*plain(f"{side}{i}x", 40), *passage, *plain(f"{side}{i}y", 40)] for side in "ab" for i, passage in enumerate(passages)]
    got = without_repeats(spark, map(" ".join, texts))
    assert got == texts[:20] + [[*words[:40], *words[-40:]] for words in texts[20:]]


def test_long_passage_goes_to_its_last_word(spark):
    passage = [*plain("long", 150), *prose("middle", 60).split(), *plain("end", 150)]
    texts = [[*plain(f"a{i}x", 40), *passage, *plain(f"b{i}x", 40)] for i in range(3)]
    assert without_repeats(spark, map(" ".join, texts)) == [texts[0], *([*words[:40], *words[-40:]] for words in texts[1:])]


def test_passage_around_a_frequent_line_is_found(spark):
    line = "\nAll rights reserved by the owners of this page.\n"
    alone = [" ".join(plain(f"a{i}x", 30)) + line + " ".join(plain(f"b{i}x", 30)) for i in range(10)]
    shared = " ".join(plain("c", 15)) + line + " ".join(plain("d", 15))
    texts = [*alone, *(f"{' '.join(plain(f'e{i}x', 30))} {shared} {' '.join(plain(f'f{i}x', 30))}" for i in range(2))]
    got = without_repeats(spark, texts)
    assert got[:11] == [text.split() for text in texts[:11]] and got[11] == [*plain("e1x", 30), *plain("f1x", 30)]


def test_passages_go_where_a_search_for_all_runs_finds_them(spark):
    pick = random.Random(5)
    passages = [prose(f"passage {i}", pick.randrange(10, 90)) for i in range(30)]
    texts = [" ".join(x for k in range(4) for x in (prose(f"{i} {k}", pick.randrange(1, 60)), pick.choice(passages))) for i in range(60)]
    texts += [texts[3], texts[3].replace(" ", " \n"), texts[4].replace("a ", "a\n"), "again and again " * 100, *(prose(f"own {i}", 90) for i in range(10))]

    def runs(words, size):
        return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}

    seen_short, seen_long = set(), set()
    lefts = without_repeats(spark, texts)
    assert lefts[60:63] == [[], [], []]
    for text, left in zip(texts, lefts, strict=True):
        words = text.split()
        short = runs(words, 25)
        if not short & seen_short and len(short) == len(words) - 24:
            assert left == words
        assert not runs(left, 50) & seen_long
        seen_short |= short
        seen_long |= runs(left, 50)


def test_passages_with_a_column_named_key(spark):
    docs = table(spark, [prose(1, 60), prose(1, 60), None]).withColumns({"KEY": F.lit(1), "doc_key": F.lit(2)})
    got = line_dedup.remove_repeated_passages(docs).orderBy("doc_id").collect()
    assert [(r["text"], r["KEY"], r["doc_key"], r["removed_passages"]) for r in got] == [(prose(1, 60), 1, 2, 0), ("", 1, 2, 1), (None, 1, 2, 0)]
    assert line_dedup.remove_repeated_passages(docs.limit(0)).count() == 0


def test_near_duplicates_share_a_class(spark):
    base = prose(1, 300).split()
    copies = [" ".join(base[:k] + ["edited"] + base[k + 1 :]) for k in range(10, 290, 7)]
    texts = [" ".join(base), *copies, prose(2, 300), prose(2, 300), None, "", "two words", "two words", prose(3, 300)]
    got = {r["doc_id"]: r for r in near_dup.near_duplicate_classes(table(spark, texts)).collect()}
    n = len(copies) + 1
    assert [got[i]["class_id"] for i in range(len(texts))] == [0] * n + [n, n, n + 2, n + 2, n + 4, n + 4, n + 6]
    kept = near_dup.drop_near_duplicates(table(spark, texts + texts[-1:]).withColumns({"_id": F.lit(1), "_KEY": F.lit(2)}))
    assert sorted((r["doc_id"], r["_id"], r["_KEY"]) for r in kept.collect()) == [(i, 1, 2) for i in (0, n, n + 2, n + 4, n + 6)]


def test_chain_of_near_duplicates_is_one_class(spark):
    def edited(words, places):
        return [f"edit{i}" if i in places else w for i, w in enumerate(words)]

    base = prose(4, 300).split()
    middle = edited(base, range(10, 130, 20))
    end = edited(middle, range(150, 270, 20))
    texts = [base, *(edited(base, [k]) for k in range(5, 295, 15)), middle, end]
    got = near_dup.near_duplicate_classes(table(spark, [" ".join(words) for words in texts]))
    assert {r["class_id"] for r in got.collect()} == {0}


def test_many_groups_of_copies_on_one_template(spark):
    template, texts = plain("form", 300), []
    for group in range(1000):
        filled = [f"entry{group}x{i}" if i % 37 == 18 else word for i, word in enumerate(template)]
        texts += [" ".join(filled), " ".join([*filled[:150], f"edit{group}", *filled[151:]])]
    got = near_dup.near_duplicate_classes(table(spark, texts)).collect()
    assert {r["doc_id"]: r["class_id"] for r in got} == {i: i - i % 2 for i in range(len(texts))}


def test_texts_that_share_too_little_are_not_compared(spark, monkeypatch):
    form, pick, compared, linked = plain("form", 300), random.Random(3), [], near_dup._linked
    monkeypatch.setattr(near_dup, "_linked", lambda pairs, *rest: compared.append(pairs.count()) or linked(pairs, *rest))
    texts = []
    for text in range(210):
        places = {10 * x + 5 for x in pick.sample(range(29), 6 if text < 10 else 8)}
        texts.append(" ".join(f"entry{text}x{i}" if i in places else word for i, word in enumerate(form)))
    near_dup.near_duplicate_classes(table(spark, texts))
    assert sum(compared[1:]) <= 10 * 9 / 2


def test_languages_of_held_out_documents(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = language.train_language_model(docs.where("doc_id % 4 <> 2"))
    found = language.predict_language(docs.where("doc_id % 4 = 2"), model)
    assert found.where("lang = lang_pred AND accepted").count() >= 0.98 * found.count()
    odd = language.predict_language(table(spark, [None, "", "12 !?", "the and of"]), model).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in odd[:3]] == ["und"] * 3 and not any(r["accepted"] for r in odd[:3])


def test_quality_of_held_out_documents(spark, sf_dir):
    measured = quality.document_statistics(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    rows = measured.join(spark.read.parquet(f"{sf_dir}/labels.parquet").withColumnRenamed("quality", "label"), "doc_id")
    model = quality.fit_quality_model(rows.where("doc_id % 5 > 0"))
    scored = quality.score_quality(rows.where("doc_id % 5 = 0"), model).join(rows.select("doc_id", "label"), "doc_id").collect()
    assert sum((r["score"] >= 0.5) == (r["label"] == 1) for r in scored) >= 0.93 * len(scored)
    odd = quality.score_quality(quality.document_statistics(table(spark, [None, "", "x" * 100_000])), model).collect()
    assert all(0 <= r["score"] <= 1 for r in odd)


def test_pipeline_stages_keep_columns_and_take_any_rows(spark, data_root):
    odd = spark.read.parquet(f"{data_root}/odd/documents.parquet")
    clashing = odd.limit(40).withColumns({"score": F.lit("x"), "start": F.lit(1), "copy": F.lit(2)})
    for docs in (clashing.unionByName(clashing.limit(5)), odd.limit(0)):
        for name, stage in corpus_pipeline.STAGES:
            out = stage(spark, docs, "")
            assert name == "packing" or out.columns == docs.columns
            assert out.count() > 0 or docs.isEmpty()


def test_packing_stage_returns_training_tokens(spark):
    _, pack = corpus_pipeline.STAGES[-1]
    rows = pack(spark, table(spark, [prose(i, 700) for i in range(12)] * 2), "").orderBy("sequence_id").collect()
    assert [r["sequence_id"] for r in rows] == list(range(len(rows))) and len(rows) > 1
    assert all(len(r["ids"]) == 2048 for r in rows) and sum(r["ids"].count(1) for r in rows) == 24


def test_statistics_do_not_depend_on_other_documents(spark):
    """The last word and sentence of a text are the same whatever text lies behind it."""
    texts = ["One word here. Stop", "Stop again. End.", " Stop", "", "end. end"]
    there, back = (quality.document_statistics(table(spark, order).repartition(1)).join(table(spark, order), "doc_id").select("text", "x").collect() for order in (texts, texts[::-1]))
    assert {r.text: r.x for r in there} == {r.text: r.x for r in back}
