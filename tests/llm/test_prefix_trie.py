"""Tests trie construction against brute-force prefix enumeration. All chat turns are synthetic."""

from hashlib import sha256

import pytest

from chalkline.llm import prefix_trie as module
from chalkline.llm.prefix_trie import build_prefix_trie, with_end_digests
from tests.llm import brute_force
from tests.llm.corpora import TextGenerator, rows_equal_unordered

COLUMNS = (
    "conv_id depth parent_conv_id n_convs n_children n_leaves saved_tokens ends_sha256"
)


def make_turns_df(spark, rows):
    turns_df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    return turns_df.selectExpr(
        "*", *(f"'extra' AS {name}" for name in ("depth", "path", "count"))
    )


def to_turn_rows(conversations):
    return [
        (conv_id, i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]


def assert_trie_matches_brute_force(trie, conversations):
    expected = [
        (*node, sha256(",".join(map(str, ending_conv_ids)).encode()).hexdigest())
        for *node, ending_conv_ids in brute_force.prefix_trie(conversations)
    ]
    assert rows_equal_unordered(
        with_end_digests(trie).select(*COLUMNS.split()).collect(), expected
    )


@pytest.fixture
def largest_subtrees(monkeypatch):
    """Record the row count of the largest subtree sent to a task in each pass."""
    sizes, original_map_groups = [], module.map_groups

    def map_groups_spy(df, keys, *args):
        sizes.append(df.groupBy(*keys).count().agg({"count": "max"}).first()[0])
        return original_map_groups(df, keys, *args)

    monkeypatch.setattr(module, "map_groups", map_groups_spy)
    return sizes


def test_shared_prefix_and_duplicate_conversations_do_not_cause_skew(
    spark, no_broadcast, largest_subtrees
):
    generator = TextGenerator(1)
    system_turn = ("system", "Answer in 🙂 only.")
    turn_lists = [[system_turn, ("user", "hello")]] * 400
    turn_lists += [[system_turn, ("user", f"question {i}")] for i in range(400)]
    for _ in range(400):
        prefix = generator.choice(turn_lists[700:])[: generator.randint(0, 6)]
        turn_lists.append(
            prefix
            + [("user", generator.text(1)) for _ in range(generator.randint(1, 2))]
        )
    conversations = dict(
        zip(generator.sample(range(-(10**5), 10**5), len(turn_lists)), turn_lists)
    )

    trie = build_prefix_trie(make_turns_df(spark, to_turn_rows(conversations)))

    assert_trie_matches_brute_force(trie, conversations)
    assert max(largest_subtrees) <= 128


def test_long_conversations_take_few_passes(spark, largest_subtrees):
    shared_turns = [("user", f"turn {i % 5}") for i in range(300)]
    conversations = {
        i: shared_turns[: 20 * i] + [("user", "other")] * i for i in range(1, 16)
    }

    trie = build_prefix_trie(
        make_turns_df(spark, to_turn_rows(conversations)), subtree_turns=2000
    )

    assert_trie_matches_brute_force(trie, conversations)
    assert 1 < len(largest_subtrees) < 6


def test_conversation_exceeding_subtree_limit_takes_one_pass(spark, largest_subtrees):
    turns_df = make_turns_df(spark, [(1, i, "user", "again") for i in range(20_000)])

    nodes_df = build_prefix_trie(turns_df, subtree_turns=100).nodes

    assert nodes_df.filter("n_convs = 1 AND n_leaves = 1").count() == 20_001
    assert largest_subtrees == [1]


def test_nulls_ties_duplicates_and_empty_conversations(spark):
    long_text = "é" * 300_000
    rows = [
        (1, 5, "b", "x"),
        (1, None, None, None),
        (1, 5, "a", long_text),
        (1, 5, "a", "y"),
    ]
    rows += [
        (2, 0, "", ""),
        (2, 1, "a", "y"),
        (2, 2, "a", long_text),
        (None, 0, "a", "lost"),
    ]
    rows += [(3, 0, "ab", "c"), (3, 0, "ab", "c"), (4, 0, "a", "bc")]
    conv_ids_df = spark.createDataFrame([(1,), (7,), (7,), (None,)], "conv_id int")

    trie = build_prefix_trie(make_turns_df(spark, rows), conv_ids_df)

    prefix = [("", ""), ("a", "y"), ("a", long_text)]
    assert_trie_matches_brute_force(
        trie,
        {
            1: [*prefix, ("b", "x")],
            2: prefix,
            3: [("ab", "c")] * 2,
            4: [("a", "bc")],
            7: [],
        },
    )
    terminal_nodes_df = trie.ends.join(trie.nodes.drop("conv_id"), "node_id")
    assert rows_equal_unordered(
        terminal_nodes_df.select("conv_id", "depth", "n_ends").collect(),
        [(1, 4, 1), (2, 3, 1), (3, 2, 1), (4, 1, 1), (7, 0, 1)],
    )


def test_empty_input(spark):
    assert_trie_matches_brute_force(build_prefix_trie(make_turns_df(spark, [])), {})
