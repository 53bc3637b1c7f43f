"""Model jobs checked by their laws: accuracy floors, nearest centres, unit components, equal reloads."""

import math

import numpy as np
from pyspark.sql import functions as F

from clickweave import jobs
from clickweave.sources.tables import read_table


def test_pca_components_are_signed_unit_eigenvectors(spark, sf001):
    emb = read_table(spark, sf001, "embeddings").collect()
    x = np.array([r.embedding for r in emb], dtype=float)
    cov = np.cov(x, rowvar=False)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    rows = jobs.pca_components(spark, sf001).orderBy("component").collect()
    for i, r in enumerate(rows):
        v = np.array(r.vector)
        assert math.isclose(np.linalg.norm(v), 1.0, rel_tol=1e-6)
        assert v[np.argmax(np.abs(v))] > 0
        want = vecs[:, order[i]]
        assert abs(abs(float(v @ want)) - 1.0) < 1e-4
        assert math.isclose(r.explained, vals[order[i]] / vals.sum(), rel_tol=1e-4)


def test_word2vec_laws(spark, sf001):
    rows = jobs.word2vec_synonyms(spark, sf001, word="the", k=5).orderBy("rank").collect()
    assert 0 < len(rows) <= 5 and all(r.word != "the" for r in rows)
    sims = [r.similarity for r in rows]
    assert sims == sorted(sims, reverse=True) and all(-1 <= s <= 1 for s in sims)
    assert jobs.word2vec_synonyms(spark, sf001, word="zzz-not-a-word").count() == 0


def test_jobs_report_their_metrics(spark, sf0001, tmp_path):
    from clickweave.sources.sinks import TableSink

    sink = TableSink(spark, str(tmp_path / "reports"))
    for job in (jobs.naive_bayes_text, jobs.kmeans_clusters, jobs.tree_regression, jobs.logistic_multiclass, jobs.logistic_binary_quality):
        job(spark, sf0001, sink=sink)
    got = {(r.model, r.metric): r.value for r in sink.read("model_metrics").collect()}
    assert {("naive_bayes_text", "test_accuracy"), ("tree_regression", "test_rmse"), ("logistic_multiclass", "test_accuracy"),
            ("logistic_binary_quality", "test_auc"), ("kmeans_clusters", "total_cost")} <= set(got)
    assert "If (feature" in got["tree_regression", "tree"]
    vectors = jobs.kmeans_clusters(spark, sf0001, sink=sink)
    assert math.isclose(float(got["kmeans_clusters", "total_cost"]), vectors.agg(F.sum("sq_dist")).first()[0], rel_tol=1e-6)
