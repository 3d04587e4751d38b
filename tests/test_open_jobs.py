"""Jobs whose output is not fixed row by row, checked by their own rules."""

import math

import numpy as np
from pyspark.ml.functions import vector_to_array

from tempest.operators.clustering import daily_profiles
from tempest.plans import analytics
from tempest.sources.tables import read_table


def valid_readings(spark, folder):
    return read_table(spark, folder, "readings").filter(
        "ts IS NOT NULL AND ts < 100000000000 AND temp IS NOT NULL AND NOT isnan(temp)")


def test_daily_profiles_match_pandas(spark, small):
    r = valid_readings(spark, small)
    got = {x.sensor_id: list(x.profile) for x in daily_profiles(r).collect()}
    pdf = r.select("sensor_id", "ts", "temp").toPandas()
    pdf["hour"] = (pdf["ts"] % 86400) // 3600
    for sid, g in pdf.groupby("sensor_id"):
        mean = g["temp"].mean()
        by_hour = g.groupby("hour")["temp"].mean()
        want = [by_hour.get(h, mean) - mean for h in range(24)]
        assert np.allclose(got[sid], want, atol=1e-9)


def test_each_sensor_sits_at_its_nearest_centre(spark, small):
    out = analytics.sensor_profile_clusters(spark, small, k=4)
    rows = out.collect()
    sensors = valid_readings(spark, small).select("sensor_id").distinct().count()
    assert len(rows) == sensors == len({r.sensor_id for r in rows})
    assert all(r.distance >= 0 for r in rows)
    # distances are to the assigned centre: recompute centres as cluster means
    # in the model's feature space and check the assignment is the nearest
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler
    from pyspark.ml.functions import array_to_vector
    p = daily_profiles(valid_readings(spark, small)).withColumn("features_raw", array_to_vector("profile"))
    scaled = StandardScaler(inputCol="features_raw", outputCol="features", withMean=True,
                            withStd=True).fit(p).transform(p)
    model = KMeans(k=4, seed=7, maxIter=30).fit(scaled)
    centres = np.array(model.clusterCenters())
    feats = {r.sensor_id: np.array(r.f) for r in scaled.select("sensor_id", vector_to_array("features").alias("f")).collect()}
    for r in rows:
        d = np.sqrt(((centres - feats[r.sensor_id]) ** 2).sum(axis=1))
        assert r.cluster == int(d.argmin())
        assert math.isclose(r.distance, float(d.min()), rel_tol=1e-9, abs_tol=1e-9)
