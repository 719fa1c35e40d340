import pyarrow as pa
from pyspark.sql import functions as F

from callsift.operators import grams as G
from callsift.operators.payload import char_grams

# Made up for the test: short texts, characters beyond 16 bits, a byte order mark and a null character.
TEXTS = [["abab"], ["a"], ["\U0001f600x\ufeffy\x00"], ["\ufeff"], ["aba", "bab"], ["naïve"], ["%_/"]]


def texts_of(spark, texts):
    rows = [(i, "S", "1", "9", f"p{i % 2}", t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "uid long, sw_id string, cx_id string, call_stack_id string, agg_path string, texts array<string>")


def test_numbers_count_what_texts_count(spark, to_rows):
    texts = texts_of(spark, TEXTS * 3)
    plain = char_grams(texts).groupBy("agg_path", "size", "gram").agg(F.count(F.lit(1)).alias("n"))
    cols = ["agg_path", "size", "gram", "n"]
    assert to_rows(G.counted(texts), *cols) == to_rows(plain, *cols)


def test_grams_keep_number_and_order(spark):
    grams = char_grams(texts_of(spark, TEXTS)).select("size", "gram").distinct().withColumn("number", G.gram_number(F.col("gram"), F.col("size")))
    rows = grams.withColumns({"back": G.gram_text(F.col("number")), "sized": G.gram_size(F.col("number"))}).collect()
    assert all((r.back, r.sized) == (r.gram, r.size) for r in rows)
    assert [r.gram for r in sorted(rows, key=lambda r: (r.size, r.number))] == [r.gram for r in sorted(rows, key=lambda r: (r.size, r.gram))]
    _, cut = G.cut(pa.array(TEXTS))
    assert {r.number for r in rows} == set(cut.tolist())


def test_common_grams_are_not_looked_up_for_every_text(spark, monkeypatch):
    texts = G.with_place(texts_of(spark, [["aaaa"]] * 40 + [["aaab"]] * 2))
    counts = G.numbered(G.counted(texts).withColumnRenamed("n", "_gn"))
    monkeypatch.setattr(G, "COMMON", 8)
    common = G.most_common(counts)
    assert 0 < len(common) <= 8 < counts.count()
    found = {}
    for r in G.candidates(texts, common).withColumn("gram", G.gram_text(F.col("number"))).collect():
        found.setdefault(r.uid, set()).add(r.gram)
    assert found[0] == {"a", "aa"}
    assert found[40] == {"b", "aab", "ab"}
