"""Every document operator on nulls, empty and very long texts, repeated rows and empty tables."""

import pytest

from streamgraph.llm.decontamination import find_items
from streamgraph.llm.licenses import find_licenses
from streamgraph.llm.near_duplicates import near_duplicates
from streamgraph.llm.packing import pack
from streamgraph.llm.quality import fit, quality_score
from streamgraph.llm.rules import judge
from streamgraph.llm.sharding import shard
from streamgraph.llm.tokens import count_tokens

# Made up; the last columns have names that the operators use themselves.
SCHEMA = "doc_id long, text string, word string, member long, size int, shard string"
LONG = "the quick brown fox jumps over a lazy dog . " * 20_000
ROWS = [
    (1, None, "a", 1, 1, "x"),
    (2, "", "a", 1, 1, "x"),
    (3, " \n\t ", None, None, None, None),
    (4, "one", "a", 1, 1, "x"),
    (5, "same words in both of these rows", "a", 1, 1, "x"),
    (5, "same words in both of these rows", "a", 1, 1, "x"),
    (6, LONG, "a", 1, 1, "x"),
    (None, "a text without an id", "a", 1, 1, "x"),
]


def score(docs):
    labels = docs.sparkSession.createDataFrame([(4, 0), (5, 1), (6, None), (None, 1)], "doc_id long, quality int")
    return docs.select("doc_id", quality_score(fit(docs, labels), docs.sparkSession).alias("score"))


def search(docs):
    items = docs.sparkSession.createDataFrame([(1, None), (2, ""), (3, "nowhere to be found"), (None, "nor this")], "item_id long, text string")
    return find_items(docs, items)


ONE_ROW_EACH = {"tokens": count_tokens, "shard": lambda d: shard(d, 3, slots=16), "rules": judge, "near": near_duplicates, "score": score}


@pytest.mark.parametrize("name", ONE_ROW_EACH)
def test_one_result_per_row(spark, name):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    result = ONE_ROW_EACH[name](docs).collect()
    assert sorted(str(r.doc_id) for r in result) == sorted(str(r[0]) for r in ROWS)
    assert ONE_ROW_EACH[name](docs.limit(0)).count() == 0


def test_every_token_is_packed(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    packed = pack(docs).groupBy("doc_id").sum("length").collect()
    counted = count_tokens(docs).selectExpr("doc_id", "n_tokens + 1 as n").groupBy("doc_id").sum("n").collect()
    assert sorted(map(str, (tuple(r) for r in packed))) == sorted(map(str, (tuple(r) for r in counted)))
    assert pack(docs.limit(0)).count() == 0


def test_nothing_found_in_odd_rows(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    for find in (search, find_licenses):
        assert find(docs).count() == 0
        assert find(docs.limit(0)).count() == 0
