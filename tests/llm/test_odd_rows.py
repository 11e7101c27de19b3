"""Menus, repeated keys, clashing column names and empty tables; all rows are made up."""

from clickmill.llm import line_quality, near_duplicates, repeated_passages

MENU = "Home\nAbout us\nContact\nOur products\nNews\n\nCareers\nSupport\nFind a shop\nDownloads\nPress"


def test_a_page_of_bare_menu_lines_is_rejected(spark):
    prose = "The mill stands by the river and still grinds flour.\nVisitors may watch the stones turn on Sundays."
    poem = "The wheel turns on,\nslow and grey;\nwater sings.\nStones reply.\nNight falls,\nthe mill sleeps."
    rows = [(1, MENU), (2, prose), (3, f"{MENU}\n{prose}\n{prose[::-1]}"), (4, poem), (5, "Words\n" * 50_000)]
    docs = spark.createDataFrame(rows, "doc_id int, text string").selectExpr("*", "7 AS word_stats", "8 AS n_words_")
    found = {row.doc_id: row for row in line_quality.clean_lines(docs).collect()}
    assert {doc: row.kept for doc, row in found.items()} == {1: False, 2: True, 3: True, 4: True, 5: False}
    assert found[3].clean_text == f"{prose}\n{prose[::-1]}" and found[2].clean_text == prose
    assert found[1].word_stats == 7 and found[1].n_words_ == 8


def test_texts_that_share_a_key_are_one_document(spark):
    def words(name, count=60):
        return " ".join(f"{name}{i}" for i in range(count))

    rows = [(1, words("a")), (2, words("a")), (2, words("b")), (2, words("b")), (3, words("c") + " " + words("b")),
            (3, words("a")), (3, words("d"))]
    docs = spark.createDataFrame(rows, "doc_id int, text string").selectExpr("*", "1 AS doc", "2 AS mark", "3 AS runs")
    found = sorted((r.doc_id, r.n_words, r.n_removed, r.kept_text) for r in repeated_passages.remove_repeats(docs).collect())
    assert found == sorted([
        (1, 60, 0, words("a")), (2, 60, 60, ""), (2, 60, 0, words("b")), (2, 60, 0, words("b")),
        (3, 120, 60, words("c")), (3, 60, 60, ""), (3, 60, 0, words("d"))])


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    for job in (line_quality.clean_lines, repeated_passages.remove_repeats, near_duplicates.group_near_duplicates):
        assert job(docs).count() == 0
