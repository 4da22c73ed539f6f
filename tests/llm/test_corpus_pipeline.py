"""The pipeline's stages: columns stay, clean documents stay, each decision takes effect."""

import corpus_pipeline
from tickstar.sources.tables import read_table


def test_stages_keep_columns_and_drop_only_what_they_should(spark, small_dir):
    docs = read_table(spark, small_dir, "documents")
    good = {r["doc_id"] for r in read_table(spark, small_dir, "labels").where("quality = 1").collect()}
    sizes = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, small_dir), "stage-test")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
        sizes.append(docs.count())
        if name == "quality rules":
            assert len(good - {r["doc_id"] for r in docs.collect()}) <= 0.1 * len(good)
    assert sizes[0] > sizes[1] == sizes[2] >= sizes[3] == sizes[4] > 0
    places = corpus_pipeline.STAGES[-1][1](spark, docs, small_dir)
    assert places.where("piece = 0").count() == sizes[-1]
