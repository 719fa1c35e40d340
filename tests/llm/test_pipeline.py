"""The corpus pipeline and its stages on small made-up tables with odd rows."""

import random

import pytest

import corpus_pipeline
from callsift.llm.mixing import mixed
from callsift.llm.ngram_jaccard import one_of_each
from callsift.llm.secrets import without_secrets
from callsift.llm.toxicity import without_toxic

# The last five columns share names with columns that the stages compute.
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, copies int, findings string, blob string, class_id long, score string"
EXTRA = (7, "f", "b", 8, "s")


def text(i):
    draw = random.Random(i)
    return " ".join("".join(draw.choices(["ta", "ri", "mo", "sel", "nu", "gu", "ro", "bo", "zi", "ik", "an", "ob"], k=3)) for _ in range(40))


@pytest.fixture
def docs(spark):
    # The credentials are invented.
    rows = [(1, text(1), "en", "a"), (2, text(1), "en", "a"), (3, f"{text(3)} token=abcdef123", None, "b"), (3, f"{text(3)} token=abcdef123", None, "b"),
            (4, None, None, None), (5, "", "en", "b"), (6, text(6), "en", None), (6, f"secret: zyxwvu987 {text(7)}", "en", None),
            (None, f"{text(8)} passwd=qwerty99", "en", "a"), (None, text(9), None, None)]
    return spark.createDataFrame([(*row, len(row[1] or ""), *EXTRA) for row in rows], COLUMNS)


def test_one_document_of_each_class_stays(spark, docs):
    kept = one_of_each(spark, docs, "")
    assert kept.schema == docs.schema
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == sorted([
        (0, f"{text(8)} passwd=qwerty99"), (0, text(9)), (1, text(1)), (3, f"{text(3)} token=abcdef123"), (4, ""), (6, text(6)),
        (6, f"secret: zyxwvu987 {text(7)}")])


def test_each_row_is_masked_by_its_own_text(spark, docs):
    rows = without_secrets(spark, docs, "").collect()
    told = sorted((r.doc_id or 0, r.text or "") for r in rows)
    assert told == sorted([(1, text(1)), (2, text(1)), (3, f"{text(3)} [secret]"), (3, f"{text(3)} [secret]"), (4, ""), (5, ""), (6, text(6)),
                           (6, f"[secret] {text(7)}"), (0, f"{text(8)} [secret]"), (0, text(9))])
    assert all(r.n_chars == (None if r.text is None else len(r.text)) and tuple(r)[5:] == EXTRA for r in rows)


def test_mix_keeps_rows_whole(spark, docs):
    kept = mixed(spark, docs, "")
    assert kept.columns == docs.columns
    given = {tuple(r) for r in docs.collect()}
    assert {tuple(r) for r in kept.collect()} <= given
    assert kept.where("source is null and doc_id is not null").count() > 0


def test_empty_tables_pass_all_filters(spark, docs, tmp_path):
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    for stage in without_toxic, one_of_each, without_secrets, mixed:
        assert stage(spark, docs.where("false"), str(tmp_path)).count() == 0


def test_pipeline_rejects_toxic_documents_and_copies(spark, tmp_path):
    # An invented insult marks the toxic documents.
    rows = [(i, f"{text(i)} grobzik {text(i + 500)}" if i % 4 == 0 else text(i), "en", "ab"[i % 2], 0) for i in range(200)]
    rows += [(1000 + i, text(1), "en", "b", 0) for i in range(20)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(200)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    ids = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert ids and all(i % 4 and i < 200 for i in ids)
