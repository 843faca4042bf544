from storelens import jobs

def test_kmeans_is_converged(spark, sf_mid):
    rows = jobs.segment_kmeans(spark, sf_mid).collect()
    assert rows
    centroids = sorted({r["centroid"] for r in rows})
    assert len(centroids) == min(5, len({r["score"] for r in rows}))
    for r in rows:
        best = min(centroids, key=lambda c: (abs(r["score"] - c), c))
        assert abs(abs(r["score"] - best) - abs(r["score"] - r["centroid"])) < 1e-12
    for c in centroids:
        members = [r["score"] for r in rows if r["centroid"] == c]
        assert members and abs(sum(members) / len(members) - c) < 1e-9
    tags = ["frequent_buyer", "discount_seeker", "new_user", "at_risk", "loyal_customer"]
    by_centroid = {r["centroid"]: r["segment_tag"] for r in rows}
    assert [by_centroid[c] for c in centroids] == tags[: len(centroids)]
