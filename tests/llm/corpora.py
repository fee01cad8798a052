"""Small test corpora. All words, texts and addresses in these tests are synthetic."""

from collections import Counter
from random import Random

import duckdb

_SYLLABLES = "ka lo mi nu pe ra si tü vé wo xa ze".split()

# Nulls, empty texts, duplicate rows and a duplicate id.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n"),
    (9004, "one"),
    (9005, "The same row twice, word for word"),
    (9005, "The same row twice, word for word"),
    (9005, "another text under the same id"),
    (None, "the SAME row twice,\tword for word"),
    (None, None),
]


class TextGenerator(Random):
    """Seeded generator of synthetic text in which short words are common and long words are rare."""

    def words(self, count):
        lengths = self.choices([1, 2, 3, 4], [3, 3, 2, 2], k=count)
        return ["".join(self.choices(_SYLLABLES, k=length)) for length in lengths]

    def text(self, count):
        return " ".join(self.words(count))

    def edited(self, text, num_edits):
        """Return the text after ``num_edits`` random word substitutions, insertions or deletions."""
        words = text.split(" ")
        for _ in range(num_edits):
            i = self.randrange(len(words))
            num_deleted, num_inserted = self.choice(
                [(1, 1), (0, 1), (len(words) > 1, 0)]
            )
            words[i : i + num_deleted] = self.words(num_inserted)
        return " ".join(words)

    def families(self, sizes, lengths, max_edits):
        """Return shuffled texts from clusters in which each new text is an edit of an earlier one."""
        texts = []
        for size in sizes:
            cluster = [self.text(self.choice(lengths))]
            while len(cluster) < size:
                cluster.append(
                    self.edited(self.choice(cluster), self.randint(0, max_edits))
                )
            texts += cluster
        self.shuffle(texts)
        return texts


def make_documents_df(spark, rows, clashing=()):
    """Build a DataFrame from (id, text) rows, adding ``clashing`` columns to test name collisions."""
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(3)
    return docs.selectExpr("*", *(f"'extra' AS {name}" for name in clashing))


def rows_equal_unordered(actual, expected):
    return Counter(map(tuple, actual)) == Counter(map(tuple, expected))


def run_duckdb_query(source, table, sql):
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW {table} AS FROM '{source}/{table}.parquet'")
    return connection.sql(sql).fetchall()
