"""Vector codes against a plain recomputation with Python integers."""

import hashlib
import math
import random

import pytest

from streamgraph.llm.vector_codes import compress, compressed_embeddings, learn_codebooks, usable, whole_components


def plain_codes(rows, entries=256, rounds=4):
    """Codes and errors of usable ``(vec_id, vector)`` rows, part by part, and the codebooks."""
    whole = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    width = len(whole[0][1]) // 4
    result, books = {i: ["", 0] for i, _ in whole}, []
    for at in range(0, 4 * width, width):
        parts = {i: tuple(v[at : at + width]) for i, v in whole}
        book = [parts[i] for i in sorted(parts)[:entries]]
        far = lambda part, entry: sum((a - b) ** 2 for a, b in zip(part, entry, strict=True))
        for step in range(rounds + 1):
            nearest = {i: min((far(part, entry), e) for e, entry in enumerate(book)) for i, part in parts.items()}
            if step == rounds:
                break
            for e in range(len(book)):
                mine = [parts[i] for i, (_, best) in nearest.items() if best == e]
                if mine:
                    book[e] = tuple(sum(column) // len(mine) for column in zip(*mine, strict=True))
        for i, (error, best) in nearest.items():
            result[i][0] += f"{best:02x}"
            result[i][1] += error
        books += [x for entry in book for x in entry]
    return result, hashlib.sha256(",".join(map(str, books)).encode()).hexdigest()


def test_equals_plain_recomputation(spark, small_dir):
    rows = spark.read.parquet(f"{small_dir}/embeddings.parquet").collect()
    expected, books = plain_codes([(r.vec_id, r.embedding) for r in rows])
    found = compressed_embeddings(spark, small_dir).collect()
    assert {r.vec_id: [r.code, r.error] for r in found} == expected
    labels = {r.vec_id: r.label for r in rows}
    for r in found:
        assert r.label_error == sum(error for i, (_, error) in expected.items() if labels[i] == labels[r.vec_id])
        assert r.codebooks_sha256 == books


def test_odd_rows(spark):
    rng = random.Random(4)
    nan, inf = float("nan"), float("inf")
    rows = [(i, [rng.choice([-1.5, 0.0, 0.25, 3.0]) for _ in range(8)]) for i in range(60)]
    rows += [(100, None), (101, [nan] * 8), (102, [0.0] * 7 + [None]), (103, [inf] * 8), (104, [-1000.0] * 8)]
    docs = spark.createDataFrame([(*r, "x", 5) for r in rows], "vec_id long, embedding array<double>, code string, part int").repartition(4)
    kept = usable(docs)
    found = compress(kept, learn_codebooks(kept, entries=9))
    assert {r.vec_id: [r.code, r.error] for r in found.collect()} == plain_codes(rows, entries=9)[0]
    assert found.columns == ["vec_id", "part", "code", "error"]
    # Repeated rows and rows without an id are kept; an empty table has no codes.
    odd = kept.unionByName(kept.filter("vec_id < 3")).unionByName(kept.filter("vec_id = 5").selectExpr("cast(null as long) vec_id", "embedding", "code", "part"))
    assert compress(odd, learn_codebooks(odd)).count() == 65
    assert compress(kept.limit(0), learn_codebooks(kept.limit(0))).count() == 0


def test_vectors_must_have_one_length(spark):
    uneven = spark.createDataFrame([(1, [1.0] * 4), (2, [1.0] * 8)], "vec_id long, embedding array<double>")
    with pytest.raises(ValueError, match="one length"):
        whole_components(uneven.toArrow()["embedding"].combine_chunks())
