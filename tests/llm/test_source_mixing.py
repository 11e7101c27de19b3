from collections import Counter

from clickmill.llm.source_mixing import mix_sources

SCHEMA = "doc_id bigint, text string, source string, mean int, times int, copy string"


def test_sources_reach_their_weights(spark):
    # Made-up documents of one length: 4000 of a large source, 1000 of a small one, some without a source.
    rows = [(i, "abcd", "big" if i < 4000 else "small", 1, 2, "x") for i in range(5000)]
    rows += [(5000 + i, "abcd", None, 1, 2, "x") for i in range(50)]
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = mix_sources(docs, {"big": 0.5, "small": 0.5}).collect()
    counts = Counter(row.source for row in mixed)
    assert set(counts) == {"big", "small"}
    for source in counts:
        assert abs(counts[source] - 2525) < 250
    copies = Counter(row.doc_id for row in mixed if row.source == "small")
    # A mean of 2.5 repetitions leaves out exp(-2.5) of the documents.
    assert abs(1000 - len(copies) - 82) < 40
    assert mixed[0].mean == 1 and mixed[0].times == 2
    assert [row.doc_id for row in mixed] != sorted(row.doc_id for row in mixed)


def test_large_means_and_null_sources(spark):
    rows = [(0, "a", None, 1, 2, "x")] + [(i, "a", "s", 1, 2, "x") for i in range(1, 2001)]
    counts = Counter(row.source for row in mix_sources(spark.createDataFrame(rows, SCHEMA), flatten=0.0).collect())
    assert abs(counts[None] - 1000) < 160 and abs(counts["s"] - 1000) < 160


def test_empty_table(spark):
    assert mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0
