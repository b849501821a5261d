"""All stages of the corpus pipeline in a row, with odd rows made up for the test."""

from pyspark.sql import functions as F

import corpus_pipeline
from homesift.session import materialize


def test_stages_act_on_what_the_one_before_kept(spark, data_dir, tmp_path):
    tables = f"{data_dir}/sf0.001"
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{tables}/{name}.parquet").write.parquet(str(tmp_path / f"{name}.parquet"))
    given = spark.read.parquet(f"{tables}/documents.parquet")
    item = spark.read.parquet(f"{tables}/benchmark.parquet").orderBy(F.desc(F.length("text"))).first().text
    story = " ".join(f"word{k} follows" for k in range(60))
    odd = [(9001, story), (9002, story), (9003, item), (9004, "Write to jo.do@example.com today"), (9005, None), (9006, ""), (9007, "x" * 200_000), (None, "nameless"), (9008, "twice"), (9008, "twice")]
    docs = given.unionByName(spark.createDataFrame(odd, "doc_id long, text string"), allowMissingColumns=True).withColumn("kept", F.lit("clash")).withColumn("score", F.lit(None).cast("int"))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    kept, ids = spark.read.parquet(str(tmp_path / "documents.parquet")), []
    for name, stage in corpus_pipeline.STAGES:
        columns, kept = kept.columns, materialize(stage(spark, kept, str(tmp_path)), "stage")
        if name != "packing":
            assert kept.columns == columns
        if name == "personal data":
            assert "jo.do@example.com" not in kept.where("doc_id = 9004").first().text
        ids.append({r.doc_id for r in kept.select("doc_id").distinct().collect()})
    toxic, near, contaminated, personal, packed = ids
    assert None not in toxic and {9001, 9002, 9005, 9006, 9007, 9008} <= toxic
    assert 9001 in near and 9002 not in near and 9003 in near
    assert near - contaminated >= {9003} and contaminated == personal == packed
    assert {9004, 9005, 9006, 9007, 9008} <= packed
    nothing = docs.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, nothing, str(tmp_path)).count() == 0
