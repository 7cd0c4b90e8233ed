from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from musterkit.llm import signature_tree
from musterkit.llm.components import connected_components
from musterkit.llm.jaccard_cells import CellJoin
from musterkit.llm.jaccard_join import (
    JoinSettings,
    drop_near_duplicates,
    find_similar_pairs,
    find_similarity_groups,
)
from musterkit.storage import Scratch
from tests.helpers import assert_rows, make_df
from tests.llm.corpus import (
    ascii_words,
    make_docs_df,
    apply_random_edits,
    generate_prose,
    shingles,
)


def is_similar(left, right, threshold=Fraction(3, 4)):
    return bool(left) and len(left & right) >= threshold * len(left | right)


def brute_force_groups(texts, width=5, threshold=Fraction(3, 4)):
    shingle_sets = [shingles(ascii_words(text), width) for text in texts]
    component_ids, n_links = list(range(len(shingle_sets))), [0] * len(shingle_sets)
    for i, j in combinations(range(len(shingle_sets)), 2):
        if is_similar(shingle_sets[i], shingle_sets[j], threshold):
            n_links[i], n_links[j] = n_links[i] + 1, n_links[j] + 1
            min_id, max_id = sorted((component_ids[i], component_ids[j]))
            component_ids = [
                min_id if label == max_id else label for label in component_ids
            ]
    return [
        (
            i,
            len(doc_shingles),
            component_ids[i],
            shingle_sets.index(doc_shingles) if doc_shingles else i,
            1,
            n_links[i],
        )
        for i, doc_shingles in enumerate(shingle_sets)
    ]


@pytest.fixture(scope="module")
def texts():
    rng = Random(1)
    common_text = generate_prose(rng, 80)
    shared_prefix = generate_prose(rng, 60)
    long_text = generate_prose(rng, 30_000)
    edit_chain = [generate_prose(rng, 100)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    texts = [
        *edit_chain,
        *[common_text] * 20,
        *(" ".join(common_text.split()[:n_words]) for n_words in range(40, 80, 3)),
        *(apply_random_edits(rng, common_text, rng.randint(1, 4)) for _ in range(80)),
        *(
            f"{shared_prefix} {generate_prose(rng, rng.randint(1, 60))}"
            for _ in range(60)
        ),
        *(generate_prose(rng, rng.randint(1, 40)) for _ in range(40)),
        *(
            long_text,
            apply_random_edits(rng, long_text, 300),
            long_text[: len(long_text) // 2],
        ),
        *("a b c d e f g", "a b c d e f g h", "a b c d e f g h i j"),
        *(None, None, "", " \t\n", "A\tb", "a  B\r\n", "É", "é", "a\xa0b"),
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "settings",
    [
        JoinSettings(),
        JoinSettings(block_load=1_500),
        JoinSettings(shingle_words=2, threshold=0.4),
    ],
    ids=["usual", "small blocks", "loose"],
)
def test_groups_and_link_counts_match_brute_force(spark, texts, settings):
    expected = brute_force_groups(texts, settings.shingle_words, settings.share)
    docs_df = make_docs_df(spark, texts)
    assert_rows(
        find_similarity_groups(docs_df, settings=settings, count_links=True), expected
    )
    assert_rows(
        find_similarity_groups(docs_df, settings=settings),
        [row[:-1] for row in expected],
    )


def test_overlapping_groups_with_many_hubs_match_brute_force(spark):
    rng = Random(5)
    letters = "abcdefghijklmnopqrst"
    texts = [" ".join(rng.sample(letters, rng.randint(5, 14))) for _ in range(900)]
    groups_df = find_similarity_groups(
        make_docs_df(spark, texts), settings=JoinSettings(1, block_load=4_000)
    )
    expected = brute_force_groups(texts, width=1)
    assert 300 < len({row[2] for row in expected}) < 850
    assert_rows(groups_df, [row[:-1] for row in expected])


def test_cell_assignments_scale_linearly_with_near_duplicate_group_size(
    spark, monkeypatch
):
    """The group spans about 50 blocks, but each text is assigned to only about one cell."""
    rng = Random(6)
    assignment_counts = []
    original_filled = CellJoin._filled

    def filled_spy(cell_join, assignments_df):
        assignment_counts.append(assignments_df.count())
        return original_filled(cell_join, assignments_df)

    monkeypatch.setattr(CellJoin, "_filled", filled_spy)
    base_text = generate_prose(rng, 150)
    texts = [
        base_text,
        *(apply_random_edits(rng, base_text, rng.randint(1, 8)) for _ in range(2_000)),
    ]
    # Excerpts contain only the group's most frequent shingles, but would be poor choices as hubs.
    texts += [" ".join(base_text.split()[start : start + 60]) for start in (0, 45, 90)]
    groups_df = find_similarity_groups(
        make_docs_df(spark, texts), settings=JoinSettings(block_load=8_000)
    )
    assert 1_000 < groups_df.filter("component_id = 0").count() < 1_800
    assert sum(assignment_counts) < 1.5 * len(texts)


def test_returns_each_similar_class_pair_once(spark, texts):
    pairs_df, classes_df = find_similar_pairs(
        make_docs_df(spark, texts), settings=JoinSettings(block_load=3_000)
    )
    shingle_sets = {
        i: shingles(ascii_words(texts[i]))
        for i in sorted({c for _, c in classes_df.collect()})
    }
    expected = [
        (
            i,
            j,
            len(shingle_sets[i] & shingle_sets[j]),
            len(shingle_sets[i] & shingle_sets[j])
            / len(shingle_sets[i] | shingle_sets[j]),
        )
        for i, j in combinations(shingle_sets, 2)
        if is_similar(shingle_sets[i], shingle_sets[j])
    ]
    assert 0.75 in [pair[-1] for pair in expected]
    assert_rows(pairs_df, expected)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (4, "x y"),
        (2, "X y"),
        (2, "X y"),
        (None, "x y"),
        (5, None),
        (6, None),
        (7, "z"),
    ]
    docs_df = make_docs_df(spark, rows).toDF("key", "body")
    docs_df = docs_df.withColumns(
        {name: lit(1) for name in ("doc_id", "row", "text", "n_rows")}
    )
    deduplicated_df = drop_near_duplicates(docs_df, "key", "body")
    assert deduplicated_df.columns == docs_df.columns
    assert_rows(deduplicated_df.select("key", "body"), rows[2:])


def test_rows_with_duplicate_id_count_as_one_document(spark):
    docs_df = make_docs_df(spark, [(1, "a"), (1, "b"), (None, "a")])
    assert_rows(find_similarity_groups(docs_df), [(1, 1, 1, 1, 2)])
    assert_rows(find_similarity_groups(docs_df, count_links=True), [(1, 1, 1, 1, 2, 0)])


def test_deduplication_keeps_compared_text_for_duplicate_id(spark):
    """Keeping the other text would leave a duplicate of document 0. Row order must not matter."""
    rows = [
        (0, "copied"),
        *((i, text) for i in range(1, 30) for text in ("copied", f"own {i}")),
    ]
    forward_result, reversed_result = (
        sorted(drop_near_duplicates(make_docs_df(spark, input_rows)).collect())
        for input_rows in (
            [*rows, (30, "x"), (30, "X")],
            [(30, "X"), (30, "x"), *rows[::-1]],
        )
    )
    assert [row.doc_id for row in forward_result if row.text == "copied"] == [0]
    assert len(forward_result) > 2 and forward_result == reversed_result


def test_deduplication_handles_empty_input(spark):
    assert drop_near_duplicates(make_docs_df(spark, [])).collect() == []


@pytest.mark.parametrize("threshold", [0, 1.5])
def test_out_of_range_threshold_raises(spark, threshold):
    with pytest.raises(ValueError, match="threshold"):
        find_similarity_groups(
            make_docs_df(spark, []), settings=JoinSettings(threshold=threshold)
        )


def join_sets(token_sets, block_ids):
    lengths = np.array([len(token_set) for token_set in token_sets])
    tokens = np.concatenate([sorted(token_set) for token_set in token_sets])
    matches = signature_tree.join_blocks(
        tokens, lengths, lengths, np.array(block_ids), Fraction(3, 4)
    )
    return sorted(
        tuple(sorted(pair))
        for pair in zip(matches.left.tolist(), matches.right.tolist())
    )


@pytest.mark.parametrize("n_blocks", [1, 2])
def test_signature_tree_join_matches_brute_force(n_blocks):
    rng = Random(n_blocks)
    for n_sets in (2, 5, 17, 150):
        token_sets = [
            set(rng.sample(range(9), rng.randint(1, 9))) for _ in range(n_sets)
        ]
        block_ids = [i % n_blocks for i in range(n_sets)]
        assert join_sets(token_sets, block_ids) == [
            (i, j)
            for i, j in combinations(range(n_sets), 2)
            if is_similar(token_sets[i], token_sets[j])
            and (n_blocks == 1 or block_ids[i] != block_ids[j])
        ]


def test_traversal_prunes_unrelated_subtrees(monkeypatch):
    comparison_counts = []
    original_common_bits = signature_tree._common_bits

    def common_bits_spy(left_signatures, right_signatures, left, right):
        comparison_counts.append(len(left))
        return original_common_bits(left_signatures, right_signatures, left, right)

    monkeypatch.setattr(signature_tree, "_common_bits", common_bits_spy)
    near_duplicate_sets = [
        set(range(20 * (i // 2), 20 * (i // 2) + 20 - i % 2)) for i in range(1_000)
    ]
    assert len(join_sets(near_duplicate_sets, [0] * 1_000)) == 500
    assert sum(comparison_counts) < 3_000


def test_connected_components_of_path_and_star_graphs(spark):
    path_nodes = Random(2).sample(range(300), 300)
    star_edges = [(2_000, leaf) for leaf in range(1_000, 1_200)]
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *star_edges,
        *star_edges,
        (5_000, 5_000),
        (5_001, None),
    ]
    with Scratch(spark) as scratch:
        components_df = connected_components(
            make_df(spark, "a long, b long", edges), scratch
        )
        expected = [(node, 1_000) for node in (*range(1_001, 1_200), 2_000)]
        assert_rows(components_df, expected + [(node, 0) for node in range(1, 300)])
