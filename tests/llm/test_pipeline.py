"""The stages from raw documents to clean ones, on small made-up tables."""

from __future__ import annotations

from tokenizers import Tokenizer

import corpus_pipeline
from peakflow.llm import queries


def test_unclear_languages_stay(spark):
    # The same word in three languages, so none of them is likely.
    rows = [(i, ("en", "de", "fr")[i % 3], "hotel") for i in range(90)] + [(100, None, "hotel")]
    docs = spark.createDataFrame([*rows, (101, "en", "12 !"), (102, "en", None)], "doc_id long, lang string, text string")
    kept = {r.doc_id: r.lang for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()}
    assert kept == {i: lang for i, lang, _ in rows}


def test_rows_without_an_id_of_their_own(spark, scratch):
    passage, *texts = (" ".join(f"{name}{i}" for i in range(60)) for name in "pabcd")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = [(None, passage), (None, texts[0]), (None, texts[0]), (7, texts[1]), (7, texts[2]), (7, passage), (8, texts[2]), (None, texts[1]), (9, texts[3]), (9, texts[3])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    single = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, scratch)
    clean = [(None, texts[0]), (7, texts[1]), (7, texts[2]), (9, texts[3])]
    assert sorted(map(str, single.collect())) == sorted(map(str, spark.createDataFrame([*clean, (7, passage)], docs.schema).collect()))
    found = corpus_pipeline.drop_benchmark_passages(spark, docs, scratch)
    assert sorted(map(str, found.collect())) == sorted(str(r) for r in docs.collect() if r.text != passage)


def test_all_stages_without_languages(spark, scratch):
    # Made-up words, none of them with a language.
    passage, other, *texts = (" ".join(f"{name}{i}" for i in range(60)) for name in "pqabcde")
    docs = [(1, texts[0]), (2, texts[1]), (3, texts[0]), (4, None), (5, ""), (6, "12 + 3"), (7, f"{texts[2]} {passage}"), (8, "Ä"), (9, texts[3])]
    frame = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("doc_id", "text", "cast(null as string) lang", "'s' source", "length(text) n_chars")
    library = Tokenizer.from_file(queries.tokenizer("word_bpe_49k.json"))
    kept = corpus_pipeline.keep_known_languages(spark, frame, scratch)
    assert kept.columns == frame.columns and {r.doc_id for r in kept.collect()} == {1, 2, 3, 7, 8, 9}
    for benchmark in ([(1, passage), (2, other)], []):
        folder = f"{scratch}/{len(benchmark)}"
        spark.createDataFrame(benchmark, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
        frame.write.parquet(f"{folder}/documents.parquet")
        found = {r.doc_id: r.decoded for r in corpus_pipeline.run(spark, folder).collect()}
        assert set(found) == {1, 2, 8, 9} | (set() if benchmark else {7})
        for i, decoded in found.items():
            assert decoded == library.decode(library.encode(dict(docs)[i], add_special_tokens=False).ids, skip_special_tokens=False)
    frame.limit(0).write.mode("overwrite").parquet(f"{folder}/documents.parquet")
    spark.catalog.refreshByPath(folder)
    assert corpus_pipeline.run(spark, folder).count() == 0
