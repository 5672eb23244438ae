"""The pipeline on a small made-up corpus with odd rows."""

import corpus_pipeline


def test_stages(spark, tmp_path):
    text = lambda i, n=30: " ".join(f"word{chr(97 + (i * 7 + j * (i + 3)) % 26)}{chr(97 + (i + j) % 26)}" for j in range(n)) + "."
    rows = [(i, text(i), "en", f"s{i % 3}") for i in range(20)]
    rows += [(30, text(1), "en", "s0"), (31, None, "en", None), (32, "12 34", None, "s1"), (3, text(3), "en", "s0"), (33, text(50), None, None), (34, text(47), "en", "s1")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, text(47, 12))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    kept, counts = docs, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns
        counts[name] = sorted(r["doc_id"] for r in kept.select("doc_id").collect())
    assert counts["language"] == sorted(r[0] for r in rows if r[0] not in (31, 32))
    assert counts["near duplicates"] == [*range(20), 33, 34]
    assert counts["benchmark"] == [*range(20), 33]
    assert set(counts["mix"]) <= set(counts["benchmark"]) and len(counts["mix"]) > 25
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == len(counts["mix"])


def test_texts_without_or_with_a_shared_id(spark):
    text = lambda i: " ".join(f"w{i}x{j}" for j in range(30))
    rows = [(None, text(1)), (None, text(2)), (None, text(2)), (7, text(3)), (7, text(4)), (7, text(4)), (None, text(5)), (8, text(5)), (None, None)]
    docs = spark.createDataFrame([(i, t, "en", "s0") for i, t in rows], "doc_id long, text string, lang string, source string")
    kept = corpus_pipeline.distinct(spark, docs, "")
    key = lambda row: (str(row[0]), str(row[1]))
    assert sorted(((r["doc_id"], r["text"]) for r in kept.collect()), key=key) == sorted(
        [(None, text(1)), (None, text(2)), (7, text(3)), (7, text(4)), (8, text(5)), (None, None)], key=key
    )
    mixed = [(r["doc_id"], r["text"]) for r in corpus_pipeline.mixed(spark, kept.where("text is not null"), "").collect()]
    assert set(mixed) == {(None, text(1)), (None, text(2)), (7, text(3)), (7, text(4)), (8, text(5))}
    assert len(mixed) in (7, 8)
