"""Every stage on its own input, then the packed result."""

import os

import pytest

import corpus_pipeline


@pytest.fixture(scope="module")
def stages(spark, data_dir, tmp_path_factory):
    """The documents before the first and after every stage, each written and read again."""
    root, folder = os.path.join(data_dir, "sf0.01"), tmp_path_factory.mktemp("stages")
    out = {"documents": spark.read.parquet(f"{root}/documents.parquet")}
    docs = out["documents"]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = out[name] = spark.read.parquet(f"{folder}/{name}")
    return out


def test_all_stages_but_the_last_return_documents(stages):
    kinds = stages["documents"].dtypes
    assert all(stages[name].dtypes == kinds for name, _ in corpus_pipeline.STAGES[:-1])


def test_decisions_take_effect(stages):
    ids = {name: {r[0] for r in df.select("doc_id").collect()} for name, df in stages.items()}
    assert ids["documents"] > ids["quality"] > ids["near_duplicates"] == ids["secrets"]
    assert len(ids["quality"]) > 0.7 * len(ids["documents"])
    before, after = (stages[n].where("text rlike '[0-9a-f]{24}'").count() for n in ("near_duplicates", "secrets"))
    assert before > 0 == after
    assert ids["packing"] == ids["mixing"] <= ids["secrets"]
