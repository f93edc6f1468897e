"""The stages of the corpus pipeline, chained over regular and odd documents."""

import collections

from pyspark.sql import functions as F

import corpus_pipeline
from tests.conftest import data_dir

COLUMNS = ["doc_id", "text", "lang", "source"]


def test_stages_chained_over_odd_documents(spark, scratch):
    docs = spark.read.parquet(data_dir("sf0.001") + "/documents.parquet").select(*COLUMNS)
    benchmark = spark.read.parquet(data_dir("sf0.001") + "/benchmark.parquet")
    benchmark.write.parquet(scratch + "/benchmark.parquet")
    first = docs.where(F.length("text") > 300).orderBy("doc_id").first()
    leaked = benchmark.where("text is not null").orderBy(F.length("text").desc()).first().text
    # Made-up rows: texts without words, a row delivered twice, a copy, a leaked item.
    odd = [(900_001, None, None, None), (900_002, "", "en", None), (900_003, "12 34 !", "en", "web"),
           tuple(first), (900_004, first.text, None, "web"), (900_005, leaked, "en", "web"),
           (None, None, None, None)]
    table = docs.unionByName(spark.createDataFrame(odd, docs.schema)).withColumn("shard", F.lit("clash"))
    table.write.parquet(scratch + "/documents.parquet")
    got = corpus_pipeline.run(spark, scratch)
    assert got.columns == [*COLUMNS, "size", "text_crc32", "shard", "slot"]
    rows = got.collect()
    given = {tuple(r) for r in table.select(*COLUMNS).collect()}
    assert rows and all(tuple(r[c] for c in COLUMNS) in given for r in rows)
    ids = collections.Counter(r.doc_id for r in rows)
    assert not ids.keys() & {None, 900_001, 900_002, 900_003, 900_005}
    assert len({r.doc_id for r in rows if r.text == first.text}) <= 1
    assert max(ids.values()) <= 2
    slots = collections.defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_empty_documents_give_no_rows(spark, scratch):
    for name in ("documents", "benchmark"):
        spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet").limit(0).write.parquet(
            f"{scratch}/{name}.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
