"""Genre features equal Spark ML's CountVectorizer, IDF and Normalizer."""


import pytest
from pyspark.ml.feature import IDF, CountVectorizer, Normalizer

from reelrank.operators import features as fe
from reelrank.sources import tables


def test_features_match_spark_ml(spark, sf001):
    clean = fe.clean_catalogue(tables.movies(spark, sf001))
    cv = CountVectorizer(inputCol="genres", outputCol="tf", minDF=1.0, minTF=1.0).fit(clean)
    counted = cv.transform(clean)
    weighted = IDF(inputCol="tf", outputCol="tfidf").fit(counted).transform(counted)
    normed = Normalizer(inputCol="tfidf", outputCol="unit", p=2.0).transform(weighted)
    vocab = cv.vocabulary

    def as_rows(col):
        out = {}
        for r in normed.select("movieId", col).collect():
            v = r[col]
            for i, x in zip(v.indices, v.values):
                if x != 0.0:
                    out[(r.movieId, vocab[i])] = float(x)
        return out

    ml_tf, ml_w, ml_u = as_rows("tf"), as_rows("tfidf"), as_rows("unit")
    ours_tf = {(r.movieId, r.genre): float(r.tf) for r in fe.term_counts(clean).collect()}
    ours_w = {(r.movieId, r.genre): r.weight for r in fe.tfidf_weights(clean).collect() if r.weight != 0.0}
    ours_u = {(r.movieId, r.genre): r.weight for r in fe.unit_features(clean).collect()}
    assert ours_tf == ml_tf
    assert ours_w.keys() == ml_w.keys()
    assert all(ours_w[k] == pytest.approx(ml_w[k], rel=1e-12) for k in ml_w)
    assert ours_u.keys() == ml_u.keys()
    assert all(ours_u[k] == pytest.approx(ml_u[k], rel=1e-12) for k in ml_u)
