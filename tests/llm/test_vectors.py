"""Vector compression and clustering against plain loops over all entries and centroids."""

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from logyard.llm import centroids, vector_codes
from logyard.llm.vectors import squared_distances, whole_numbers

SCHEMA = "vec_id long, embedding array<float>, label int, near string, rest double, v string, code string"


def assigned(x, centres):
    squares = ((x[:, None, :] - centres[None]) ** 2).sum(axis=2)
    return squares.argmin(axis=1), squares.min(axis=1)


def trained(x, start, rounds):
    """Every vector compared with every centre, in each round."""
    centres = start.copy()
    for _ in range(rounds):
        nearest, _ = assigned(x, centres)
        for c in range(len(centres)):
            if (nearest == c).any():
                centres[c] = x[nearest == c].sum(axis=0) // (nearest == c).sum()
    return centres, *assigned(x, centres)


@pytest.fixture(scope="module")
def rows():
    """Made-up vectors in loose groups, with ties, repeated rows, hot values and unusable vectors."""
    random = np.random.default_rng(3)
    middles = random.normal(0, 0.2, (30, 64))
    x = middles[random.integers(0, 30, 900)] + random.normal(0, 0.05, (900, 64))
    x[100:300] = x[100]
    x[300:400] = np.round(x[300:400], 1)
    rows = [(i * 2, v.tolist(), None if i % 9 == 0 else i % 3, "n", 0.5, "v", "c") for i, v in enumerate(x)]
    broken = [math.nan, math.inf, -math.inf, None]
    rows += [(5000 + i, [0.1] * 63 + [b], 1, None, None, None, None) for i, b in enumerate(broken)]
    return rows + rows[:5] + [(6000, None, None, None, None, None, None), (None, [0.25] * 64, 7, None, None, None, None)]


@pytest.fixture(scope="module")
def tables(spark, rows, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("vectors"))
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{folder}/embeddings.parquet")
    return folder


def usable(rows):
    kept = [r for r in rows if r[1] and all(c is not None and math.isfinite(c) for c in r[1])]
    kept.sort(key=lambda r: (r[0] is None, r[0]))
    return kept, np.floor(1024 * np.array([r[1] for r in kept], np.float32).astype(float)).astype(np.int64)


def digest(values):
    return hashlib.sha256(",".join(map(str, np.ravel(values).tolist())).encode()).hexdigest()


def test_codes_equal_full_comparison(spark, rows, tables):
    kept, x = usable(rows)
    books, codes, error = [], [], 0
    for part in np.split(x, 4, axis=1):
        book, code, squares = trained(part, part[:256], 4)
        books.append(book)
        codes.append(code)
        error = error + squares
    of_label = {label: sum(e for r, e in zip(kept, error.tolist()) if r[2] == label) for label in {r[2] for r in kept}}
    want = [(r[0], "".join(f"{c:02x}" for c in code), e, of_label[r[2]], digest(books)) for r, code, e in zip(kept, zip(*codes), error.tolist())]
    got = vector_codes.run_vector_codes(spark, tables)
    assert got.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


def test_clusters_equal_full_comparison(spark, rows, tables):
    kept, x = usable(rows)
    order = sorted(range(len(kept)), key=lambda i: "~" if kept[i][0] is None else hashlib.sha256(f"3:{kept[i][0]}".encode()).hexdigest())
    centres, nearest, squares = trained(x, x[order[:8]], 10)
    of_cluster = np.bincount(nearest, squares, 8).astype(int).tolist()
    want = [(r[0], c, d, of_cluster[c], int(squares.sum()), digest(centres[c])) for r, c, d in zip(kept, nearest.tolist(), squares.tolist())]
    assert sorted(map(tuple, centroids.run_centroids(spark, tables).collect()), key=str) == sorted(want, key=str)


@pytest.mark.parametrize("closest", [1, 4, 16, 64])
def test_bounds_never_change_the_codes(spark, rows, closest):
    _, x = usable(rows)
    df = spark.createDataFrame([(i, v, "kept") for i, v in enumerate(x.tolist())], "vec_id long, v array<int>, near string")
    coded, books = vector_codes.compress(df, parts=2, entries=40, rounds=6, closest=closest)
    codes = np.array([list(r["code"]) for r in coded.orderBy("vec_id").collect()])
    for p, part in enumerate(np.split(x, 2, axis=1)):
        book, code, _ = trained(part, part[:40], 6)
        assert (books[p] == book).all() and (codes[:, p] == code).all()
    assert coded.columns == ["vec_id", "near", "code", "error"]


def test_few_and_no_vectors(spark):
    none = spark.createDataFrame([(1, None)], "vec_id long, v array<int>")
    two = spark.createDataFrame([(1, [4, 0, 0, 0]), (2, [0, 0, 0, 4])], "vec_id long, v array<int>")
    assert vector_codes.compress(none)[0].count() == centroids.cluster(none)[0].count() == 0
    assert [r["error"] for r in vector_codes.compress(two)[0].collect()] == [0, 0]
    assert {r["cluster"] for r in centroids.cluster(two)[0].collect()} == {0, 1}
    assert centroids.cluster(two.limit(1))[0].collect()[0]["distance"] == 0
    with pytest.raises(ValueError, match="one length"):
        vector_codes.compress(two.union(spark.createDataFrame([(3, [1, 2])], two.schema)))


def test_large_components_stay_exact(spark):
    a = np.array([[1 << 25, 3], [-(1 << 25), 0]])
    assert squared_distances(a, a)[0, 1] == (1 << 52) + 9
    huge = spark.createDataFrame([([1e6],)], "e array<float>").select(whole_numbers(F.col("e")))
    with pytest.raises(Exception, match="too large"):
        huge.collect()
