"""Synthetic text, and documents whose extra columns collide with operators' internal columns."""

import re
import string

import pyarrow as pa
import pyarrow.parquet as pq

from hiremill.sources.tables import table_path

COLLIDING_COLUMNS = (
    *(
        "doc",
        "row",
        "line",
        "place",
        "removed",
        "set",
        "size",
        "label",
        "string",
        "cut",
        "origin",
    ),
    *("copies", "words", "lower", "file", "quality", "x", "stretches", "a.b"),
)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_prose(random, n_words):
    """Generate ``n_words`` random words, punctuated as sentences."""
    words = []
    for _ in range(n_words):
        word = "".join(
            random.choices(string.ascii_lowercase + "éñ", k=random.randint(2, 9))
        )
        word = word.capitalize() if not words or words[-1].endswith(".") else word
        words.append(word + random.choices(["", ",", "."], [10, 1, 1])[0])
    return " ".join(words)


def apply_random_edits(random, text, n_edits):
    """Return the text with up to ``n_edits`` random word replacements, deletions or insertions."""
    words = text.split(" ")
    for _ in range(n_edits):
        index = random.randrange(len(words))
        words[index : index + random.randint(0, 1)] = random_prose(
            random, random.randint(0, 1)
        ).split()
    return " ".join(words)


def documents(spark, rows, *string_columns):
    """Build a DataFrame with ``doc_id``, ``text``, ``string_columns`` and ``COLLIDING_COLUMNS``."""
    schema = pa.schema(
        {"doc_id": pa.int64(), **dict.fromkeys(("text", *string_columns), pa.string())}
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    extra_exprs = (f"'{name}' AS `{name}`" for name in COLLIDING_COLUMNS)
    return spark.createDataFrame(table).repartition(3).selectExpr("*", *extra_exprs)


def assert_extra_columns_preserved(rows):
    assert all(row[name] == name for row in rows for name in COLLIDING_COLUMNS)


def read_table_rows(folder, table_name, *columns):
    table = pq.read_table(table_path(folder, table_name), columns=list(columns))
    return list(zip(*table.to_pydict().values()))
