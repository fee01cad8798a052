"""Tests for substring search with the name index. All names are synthetic."""

from random import Random

from chalkline.operators import name_index
from chalkline.operators.name_index import NameIndex
from chalkline.plans.searches import name_search_index, find_names_containing
from chalkline.sources.stored import StoredTable
from tests.support.compare import to_multiset
from tests.support.stops import stopped_after
from tests.support.tables import write_export
from tests.support.work import rows_scanned

NAMES = [
    "第六中学",
    "100% City",
    "a_b",
    "ÉCOLE",
    "école",
    "",
    " ",
    None,
    "İz🙂　x",
    "abcXbcd",
]
SEARCH_TERMS = [
    "",
    " ",
    None,
    "a",
    "中",
    "中学",
    "六中学",
    "%",
    "_",
    "école",
    "́",
    "🙂",
    "abcd",
    "İ",
    "zzzz",
]


def test_index_matches_brute_force_search(spark, no_broadcast, tmp_path):
    rng = Random(1)
    names = [*NAMES, "ab" * 1200 + "c"]
    names += ["".join(rng.choices("abC 岚_", k=rng.randint(1, 9))) for _ in range(300)]
    terms = [
        *SEARCH_TERMS,
        *SEARCH_TERMS,
        "ba" * 1100,
        *(name[1:6].upper() for name in names[-150:]),
    ]
    rows = [
        ("odd" if i % 2 else "even", i // 2, name) for i, name in enumerate(names * 2)
    ]
    searches = [(kind, term) for kind in ("odd", "even", "other") for term in terms]
    index = NameIndex(spark, str(tmp_path))
    index.write(spark.createDataFrame(rows, "kind string, id long, name string"))

    matches = index.search(spark.createDataFrame(searches, "kind string, text string"))

    assert sorted(matches.collect()) == sorted(
        (kind, term, key, name)
        for kind, term in searches
        for row_kind, key, name in rows
        if kind == row_kind
        and None not in (term, name)
        and term.lower() in name.lower()
    )


def test_selective_search_scans_few_postings_and_names(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(name_index, "_GROUP_ROWS", 1000)
    name_expr = (
        "if(id = 777, 'Middle School of Quixara', concat('Middle School ', id)) AS name"
    )
    index, reads = NameIndex(spark, str(tmp_path)), []
    index.write(spark.range(20_000).selectExpr("'schools' AS kind", "id", name_expr))
    original_part = index._part
    monkeypatch.setattr(
        index, "_part", lambda *args: reads.append(original_part(*args)) or reads[-1]
    )

    matches = index.search(
        spark.sql("SELECT 'schools' AS kind, 'school of QUIX' AS text")
    )

    assert [row.id for row in matches.collect()] == [777]
    _, postings_scanned, names_scanned = map(rows_scanned, reads)
    assert postings_scanned <= 3000 and names_scanned <= 1000


def test_rerun_replaces_index_atomically(spark, edge, tmp_path):
    updated_source = write_export(tmp_path / "export", schools=[(1, "Omega School")])

    def search_schools():
        return to_multiset(
            find_names_containing(spark, str(tmp_path), "schools", "A SCH")
        )

    name_search_index(spark, edge, str(tmp_path))
    with stopped_after(0):
        name_search_index(spark, updated_source, str(tmp_path))
    assert set(search_schools()) == {
        (1, "Alpha School"),
        (2, "Beta School"),
        (3, "Gamma School"),
    }

    name_search_index(spark, updated_source, str(tmp_path))
    assert search_schools() == {(1, "Omega School"): 1}


def test_update_appends_changed_names_until_rebuild_threshold(spark, tmp_path):
    index = NameIndex(spark, str(tmp_path))
    terms = ["", "pupil 1", "岚", "quix", "L 2"]
    searches = spark.createDataFrame(
        [("users", term) for term in terms], ["kind", "text"]
    )
    names_v1 = {key: f"Pupil {key}" for key in range(40)}
    names_v2 = names_v1 | {1: "Quixara 岚", 2: None, 12: "Pupil 21", 40: "Pupil 100"}
    names_v3 = names_v2 | {1: "Pupil 1", 2: "岚"}

    def update_index(names):
        rows = [("users", *entry) for entry in names.items()]
        index.update(
            spark.createDataFrame(rows, "kind string, id long, name string").coalesce(1)
        )
        return StoredTable(spark, str(tmp_path))

    def assert_search_matches(names):
        assert sorted(index.search(searches).collect()) == sorted(
            ("users", term, key, name)
            for term in terms
            for key, name in names.items()
            if name is not None and term.lower() in name.lower()
        )

    base_files = set(update_index(names_v1).read().inputFiles())
    with stopped_after(0):
        update_index(names_v2)
    assert update_index(names_v2).version == update_index(names_v2).version == 2
    assert_search_matches(names_v2)

    updated_table = update_index(names_v3)
    assert_search_matches(names_v3)
    assert base_files < set(updated_table.read().inputFiles())
    assert updated_table.read().filter("revision > 0").count() == 4 + 2

    rebuilt_table = update_index({key: f"Teacher {key}" for key in names_v1})
    assert base_files.isdisjoint(rebuilt_table.read().inputFiles())
