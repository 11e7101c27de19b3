import itertools
import random

from pyspark.sql import functions as F

from clickmill.llm.line_dedup import drop_lines, mark_repeated_lines, repeated_lines


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def edited(line, count, rng):
    for _ in range(count):
        at = rng.randrange(len(line))
        line = rng.choice([line[:at] + line[at + 1:], line[:at] + "q" + line[at:], line[:at] + "é" + line[at + 1:]])
    return line


def test_every_line_within_two_edits_is_found(spark):
    rng = random.Random(5)
    bases = ["".join(rng.choice("abc de") for _ in range(rng.randrange(20, 40))) for _ in range(25)]
    lines = {edited(base, rng.randrange(5), rng) for base in bases for _ in range(8)}
    lines = sorted(line for line in lines if len(line) >= 20 and line.strip())
    rng.shuffle(lines)
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id bigint, text string")
    found = {row.line for row in repeated_lines(docs).collect()}
    expected = {b for a, b in itertools.combinations(lines, 2) if distance(a, b) <= 2}
    assert expected and found == expected


def test_places_of_repeated_lines(spark):
    line = "A line that is long enough to be compared."
    rows = [
        (1, f"{line}\n\n{line}\nshort"),
        (2, f"short\n{line[:-1]}!\n\n"),
        (3, None), (4, ""), (5, "shore"),
    ]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "1 AS line", "2 AS doc")
    found = {row.doc_id: (row.n_lines, row.equal_lines, row.near_lines) for row in mark_repeated_lines(docs).collect()}
    assert found == {1: (4, [2], []), 2: (4, [0], [1]), 3: (0, [], []), 4: (1, [], []), 5: (1, [], [])}
    kept = docs.select(drop_lines(docs.text, F.array(F.lit(0)))).first()[0]
    assert kept == f"\n{line}\nshort"


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert mark_repeated_lines(docs).count() == 0
