"""The stages from documents to packed sequences, each on odd rows and on columns named like its own."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline


@pytest.fixture(scope="module")
def tables(spark, corpus, tmp_path_factory):
    """Invented documents; the toxic word, the address and the shouting are made up too."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = list(corpus) + [corpus[5], (None, corpus[6][1])]
    rows += [(1000 + i, f"{text} grobnik") for i, text in corpus[:60]] + [(2000 + i, text.upper() + "!!") for i, text in corpus[:60]]
    rows += [(3000 + i, f"{text} mail a.b@example.org") for i, text in corpus[60:70]]
    docs = spark.createDataFrame([(*row, "xx", None, 0, i, "s", None) for i, row in enumerate(rows)],
                                 "doc_id long, text string, lang string, source string, n_chars long, _score int, _kept string, _turn int")
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = docs.select("doc_id", F.when(F.col("doc_id").between(2000, 2999), 0).otherwise(1).alias("quality"),
                         F.when(F.col("doc_id").between(1000, 1999), 1).otherwise(0).alias("toxic"))
    labels.write.parquet(f"{folder}/labels.parquet")
    return docs, folder


@pytest.mark.parametrize("name, stage", pipeline.STAGES[:-1])
def test_stages_keep_columns_and_clean_documents(spark, tables, name, stage):
    docs, folder = tables
    kept = stage(spark, docs, folder)
    assert kept.columns == docs.columns and stage(spark, docs.limit(0), folder).count() == 0
    ids, all_ids = {row.doc_id for row in kept.collect()}, {row.doc_id for row in docs.collect()}
    toxic, poor = ({i for i in all_ids if i is not None and start <= i < start + 1000} for start in (1000, 2000))
    if name == "toxicity":
        assert not ids & toxic and len(all_ids - toxic - ids) <= 2
    elif name == "quality":
        assert len(ids & poor) <= 3 and len(all_ids - poor - ids) <= 12
    elif name == "near duplicates":
        assert {3} < ids and not ids & {120, 121, 122} and kept.where("doc_id = 5").count() == 1
    else:
        texts = {row.doc_id: row.text for row in kept.collect()}
        assert ids == all_ids and all(texts[i].endswith("mail [email]") for i in range(3060, 3070))
        assert kept.where("n_chars <> length(text)").count() == 0


def test_whole_run(spark, tables):
    packed = pipeline.run(spark, tables[1])
    assert packed.columns == ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    assert packed.count() > 100 and packed.groupBy("sequence_id").agg(F.sum("length").alias("size")).where("size > 1024").count() == 0
