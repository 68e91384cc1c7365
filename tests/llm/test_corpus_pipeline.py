"""Stages of the corpus pipeline on rows with null and repeated ids."""

import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from shoreline.llm import packing
from shoreline.llm.mixing import mix_sources
from shoreline.llm.storage import materialise

SCHEMA = "doc_id long, text string, source string"
LONG = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen"
NEAR = " ".join(f"w{i}" for i in range(100))


def table(spark, rows, schema=SCHEMA):
    """Rows as the Parquet table that a stage reads."""
    return materialise(spark.createDataFrame(rows, schema).repartition(3), "docs")


def ids_and_texts(rows):
    return Counter((r.doc_id, r.text) for r in rows.collect())


def test_good_documents_stay_whatever_their_id(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    texts = lambda rows: Counter(r.text for r in rows.collect())
    kept = texts(pipeline.keep_good(spark, docs, ""))
    assert 0 < kept.total() < docs.count()
    for other in (F.lit(None), F.lit(1)):
        assert texts(pipeline.keep_good(spark, docs.withColumn("doc_id", other.cast("long")), "")) == kept


def test_one_document_of_each_group_stays(spark):
    rows = [(2, LONG, "a"), (1, LONG, "a"), (1, LONG, "a"), (None, LONG, "a"), (None, "x", "a"), (None, "x", "b"),
            (1, "other", "a"), (None, None, "a"), (None, "", "a")]
    docs = table(spark, rows)
    for stage in (pipeline.drop_copies, pipeline.drop_near_copies):
        got = Counter((r.doc_id, r.text or "") for r in stage(spark, materialise(docs.where("text != ''"), "docs"), "").collect())
        assert got == Counter([(1, LONG), (None, "x"), (1, "other")]), stage.__name__
    assert pipeline.drop_copies(spark, docs, "").count() == 4
    near = [(None, NEAR, "a"), (5, NEAR + " end", "a"), (5, NEAR + " end", "a"), (7, "start " + NEAR, "a"), (7, "else", "a")]
    got = pipeline.drop_near_copies(spark, table(spark, near), "")
    assert ids_and_texts(got) == Counter([(5, NEAR + " end"), (7, "else")])


def test_mix_takes_repeated_rows_as_often_as_planned(spark):
    rows = [(1, LONG, "a")] * 5 + [(None, LONG, "b")] * 5 + [(i, LONG, "c") for i in range(10, 20)]
    docs = table(spark, rows)
    planned = mix_sources(docs).agg(F.sum("copies")).first()[0]
    got = pipeline.mix(spark, docs, "")
    assert got.columns == docs.columns and got.count() == planned
    assert got.where("doc_id is null").count() > 0


def test_training_order_reaches_the_sequences(spark, monkeypatch):
    monkeypatch.setattr(packing, "PIECES_PER_SHARD", 300)
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choices(LONG.split(), k=rng.randint(1, 900))), "abc"[i % 3], -i, "x") for i in range(3000)]
    docs = table(spark, rows, SCHEMA + ", position int, row string")
    mixed = materialise(pipeline.mix(spark, docs, ""), "mixed")
    assert mixed.columns == docs.columns
    when = defaultdict(list)
    names = mixed.select("doc_id", "_metadata.file_name", "_metadata.row_index").orderBy("file_name", "row_index").collect()
    for i, r in enumerate(names):
        when[r.doc_id].append(i / len(names))
    once = {d: w[0] for d, w in when.items() if len(w) == 1}
    pieces = pipeline.pack(spark, mixed, "").collect()
    bins = sorted({r.bin_id for r in pieces})
    turn = {b: i / len(bins) for i, b in enumerate(bins)}
    far = [abs(turn[r.bin_id] - once[r.doc_id]) for r in pieces if r.doc_id in once]
    assert len(far) > 100 and max(far) < 0.2


def test_stages_on_an_empty_table(spark):
    docs = table(spark, [])
    for _, stage in pipeline.STAGES:
        docs = materialise(stage(spark, docs, ""), "stage")
        assert docs.count() == 0


def test_whole_pipeline_with_null_and_repeated_ids(spark, small_dir, tmp_path):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    usual = pipeline.run(spark, small_dir).count()
    docs.withColumn("doc_id", F.lit(None).cast("long")).union(docs.limit(20)).write.parquet(f"{tmp_path}/documents.parquet")
    pieces = pipeline.run(spark, str(tmp_path)).count()
    assert 0.9 * usual <= pieces <= 1.1 * usual
