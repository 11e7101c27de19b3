"""Near-duplicates among many documents that share one template."""

import random

from pyspark.sql import functions as F

from clickmill.llm import near_duplicates


def test_links_within_a_large_template_group(spark, monkeypatch):
    """Made-up pages of one 80-word template; words are the shingles, so similarities are exact."""
    monkeypatch.setattr(near_duplicates, "NODE_DOCUMENTS", 100)
    template, own = [f"form{i}" for i in range(80)], 0
    pages, expected = [], {}

    def page(group, shared, fresh):
        nonlocal own
        words = template + shared + [f"own{own + i}" for i in range(fresh)]
        own += fresh
        random.Random(len(pages)).shuffle(words)
        expected[len(pages)] = group
        pages.append((len(pages), " ".join(words)))

    for _ in range(1000):  # 89 of 111 words are common to a pair, 80 of 120 to others
        first, shared = len(pages), [f"own{own + i}" for i in range(9)]
        own += 9
        page(first, shared, 11)
        page(first, shared, 11)
    first = len(pages)
    for fresh in [2] * 300 + [12] * 100:  # the last are similar to the 300 only, not to each other
        page(first, [], fresh)
    docs = spark.createDataFrame(pages, "doc_id bigint, text string").repartition(8)
    found = near_duplicates.group_near_duplicates(docs, words=1, percent=80)
    assert {row.doc_id: row.component_id for row in found.collect()} == expected


def test_near_copies_of_one_page_cost_no_more_than_their_number(spark, monkeypatch):
    """Made-up copies of one page, each with one word of its own."""
    monkeypatch.setattr(near_duplicates, "NODE_DOCUMENTS", 100)
    links, sent = near_duplicates._links, []

    def counted(docs, leaves, words, percent):
        sent[-1] += leaves.count()
        return links(docs, leaves, words, percent)

    monkeypatch.setattr(near_duplicates, "_links", counted)
    page = F.concat_ws(" ", F.transform(F.sequence(F.lit(1), F.lit(100)), lambda i: F.when(
        i == 1 + F.pmod(F.hash("id"), F.lit(100)), F.concat(F.lit("own"), F.col("id"))).otherwise(
        F.concat(F.lit("word"), i))))
    for copies in (500, 2000):
        sent.append(0)
        found = near_duplicates.group_near_duplicates(spark.range(copies).select(F.col("id").alias("doc_id"), page.alias("text")))
        assert found.filter("component_id = 0").count() == copies
    assert sent[1] < 5 * sent[0]
