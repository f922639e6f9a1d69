"""Vector operators against plain Python. The vectors are made up for the tests, odd ones among them."""

import hashlib
import math
import random

import pytest

from kalends.llm import vector_clusters, vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, vector string, kept0 string"
NAN, INF = float("nan"), float("inf")


def vectors(count, seed):
    rng = random.Random(seed)
    rows = [[rng.choice((-1, 1)) * rng.random() ** 3 for _ in range(64)] for _ in range(count)]
    rows[5:9] = [rows[4]] * 4
    rows[10] = [0.0] * 64
    rows[11] = [-100.0] * 64
    return rows


def frame(spark, rows):
    odd = [None, [], [0.5] * 63, [0.5] * 65, [None] + [0.5] * 63, [NAN] + [0.5] * 63, [0.5] * 63 + [-INF], [1e30] * 64]
    data = [(i, v, i % 3 or None, "x", "y") for i, v in enumerate(rows)]
    return spark.createDataFrame(data + [(-1 - i, v, 1, "x", "y") for i, v in enumerate(odd)], SCHEMA).repartition(5)


def whole(rows, spark):
    stored = spark.createDataFrame([(i, v) for i, v in enumerate(rows)], "i long, v array<float>").collect()
    return [[math.floor(1024 * x) for x in r.v] for r in stored]


def nearest(point, entries):
    return min((sum((a - b) ** 2 for a, b in zip(point, e, strict=True)), i) for i, e in enumerate(entries))


def k_means(points, entries, rounds):
    for _ in range(rounds):
        groups = {}
        for p in points:
            groups.setdefault(nearest(p, entries)[1], []).append(p)
        entries = [[sum(c) // len(groups[i]) for c in zip(*groups[i], strict=True)] if i in groups else e
                   for i, e in enumerate(entries)]
    return entries


@pytest.mark.parametrize("entries", [70, 3])
def test_codes_equal_a_plain_search(spark, entries):
    rows = vectors(90, 1)
    points = whole(rows, spark)
    df = frame(spark, rows)
    books = vector_codes.learn_codebooks(df, "vec_id", "embedding", 64, entries=entries, rounds=2)
    want = [k_means([p[i:i + 16] for p in points], [p[i:i + 16] for p in points[:entries]], 2) for i in (0, 16, 32, 48)]
    assert books.tolist() == want
    got = vector_codes.encode_vectors(df, "embedding", books, ["vec_id", "vector", "kept0"]).collect()
    assert len(got) == len(rows) and {(r.vector, r.kept0) for r in got} == {("x", "y")}
    for r in got:
        found = [nearest(points[r.vec_id][16 * i:16 * i + 16], book) for i, book in enumerate(want)]
        assert (r.code, r.error) == ("".join(f"{e:02x}" for _, e in found), sum(d for d, _ in found))


def test_clusters_equal_a_plain_search(spark):
    rows = vectors(60, 2)
    points = whole(rows, spark)
    df = frame(spark, rows)
    centroids = vector_clusters.learn_centroids(df, "embedding", "-vec_id", 8, 3)
    want = k_means(points, points[:-9:-1], 3)
    assert centroids.tolist() == want
    got = vector_clusters.assign_clusters(df, "embedding", centroids, ["vec_id", "vector", "kept0"]).collect()
    assert {r.vec_id: (r.distance, r.cluster) for r in got} == {i: nearest(p, want) for i, p in enumerate(points)}


def test_embedding_tables(spark, tmp_path):
    rows = vectors(40, 3)
    points = whole(rows, spark)
    frame(spark, rows).write.parquet(str(tmp_path / "embeddings.parquet"))
    starts = sorted(range(40), key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:8]
    centroids = k_means(points, [points[i] for i in starts], 10)
    found = [nearest(p, centroids) for p in points]
    for r in vector_clusters.embedding_clusters(spark, str(tmp_path)).collect():
        distance, cluster = found[r.vec_id]
        digest = hashlib.sha256(",".join(map(str, centroids[cluster])).encode()).hexdigest()
        assert r[1:] == (cluster, distance, sum(d for d, c in found if c == cluster), sum(d for d, _ in found), digest)
    codes = vector_codes.embedding_codes(spark, str(tmp_path)).collect()
    labels = {i: i % 3 or None for i in range(40)}
    for r in codes:
        assert r.label_error == sum(c.error for c in codes if labels[c.vec_id] == labels[r.vec_id])
    assert len(codes) == 40 and len({r.codebooks_sha256 for r in codes}) == 1


def test_tables_without_a_usable_vector(spark, tmp_path):
    frame(spark, []).write.parquet(str(tmp_path / "embeddings.parquet"))
    assert vector_codes.embedding_codes(spark, str(tmp_path)).isEmpty()
    assert vector_clusters.embedding_clusters(spark, str(tmp_path)).isEmpty()
