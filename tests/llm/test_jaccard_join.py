from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from reelwire.llm.chosen_paths import JoinSettings
from reelwire.llm.cliques import find_central_clique
from reelwire.llm.jaccard_join import (
    drop_near_duplicates,
    find_similar_pairs,
    cluster_near_duplicates,
)
from reelwire.llm.queries import near_duplicate_classes
from reelwire.llm.tiles import PartitionLayout
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    collect_column,
    documents,
    generate_text,
    with_conflicting_columns,
    create_df_with_ids,
    words_of,
)
from tests.support import assert_same_rows, read_records, to_tuples


def brute_force_links(texts: dict[int, str | None]) -> list[tuple[int, int, float]]:
    shingles, inverted_index = {}, defaultdict(list)
    for doc_id, words in sorted(
        (doc_id, words_of(text)) for doc_id, text in texts.items()
    ):
        shingles[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))
        } - {()}
        for shingle in shingles[doc_id]:
            inverted_index[shingle].append(doc_id)
    intersection_sizes = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    pairs = (
        (a, b, n / (len(shingles[a]) + len(shingles[b]) - n))
        for (a, b), n in intersection_sizes.items()
    )
    return [pair for pair in pairs if pair[2] >= 0.8]


def brute_force_classes(texts: dict[int, str | None]) -> list[tuple[int, int, int]]:
    clusters, n_links = {doc_id: {doc_id} for doc_id in texts}, Counter()
    for a, b, _ in brute_force_links(texts):
        n_links.update([a, b])
        if clusters[a] is not clusters[b]:
            merged = clusters[a] | clusters[b]
            clusters |= dict.fromkeys(merged, merged)
    return [(doc_id, min(clusters[doc_id]), n_links[doc_id]) for doc_id in texts]


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"w{rng.getrandbits(30)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def tangled() -> list[str | None]:
    """Return edge cases, a cluster of exact and near duplicates, a chain of overlaps, and texts sharing a passage."""
    rng = random.Random(22)
    base_text = generate_text(rng, 200)
    chain_words = generate_text(rng, 500).split()
    shared_passage = generate_text(rng, 60)
    long_text = generate_text(rng, 60_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Short one!",
        "short, ONE",
        long_text,
        apply_random_edits(rng, long_text, 300),
        *30 * [base_text],
    ]
    texts += [apply_random_edits(rng, base_text, rng.randint(1, 4)) for _ in range(120)]
    texts += [" ".join(chain_words[start : start + 200]) for start in range(0, 300, 15)]
    texts += [f"{generate_text(rng, 25)} {shared_passage}" for _ in range(80)]
    rng.shuffle(texts)
    return texts


@pytest.fixture
def n_tiles(monkeypatch) -> list[int]:
    """Record the tile counts before and after dense cluster cores are split out. Populated when a join runs."""
    counts = []
    original_with_cores = PartitionLayout.with_cores

    def with_cores_spy(layout: PartitionLayout, components) -> PartitionLayout:
        split_layout = original_with_cores(layout, components)
        counts.extend([layout.tiles().count(), split_layout.tiles().count()])
        return split_layout

    monkeypatch.setattr(PartitionLayout, "with_cores", with_cores_spy)
    return counts


def test_clusters_match_brute_force_when_groups_exceed_bucket_and_cell_limits(
    spark, tangled, many_partitions
):
    actual = cluster_near_duplicates(
        documents(spark, tangled), JoinSettings(bucket_size=30, cell_shingles=20_000)
    )
    assert_same_rows(actual, brute_force_classes(dict(enumerate(tangled))))


def test_deduplication_prunes_dense_cluster_tiles_and_matches_brute_force(
    spark, tangled, n_tiles
):
    rng = random.Random(26)
    base_text = generate_text(rng, 150)
    texts = [*tangled, *(apply_random_edits(rng, base_text, 1) for _ in range(400))]
    deduplicated = drop_near_duplicates(
        documents(spark, texts), JoinSettings(bucket_size=30, cell_shingles=3000)
    )
    expected_clusters = brute_force_classes(dict(enumerate(texts)))
    assert collect_column(deduplicated, "doc_id") == sorted(
        {class_id for _, class_id, _ in expected_clusters}
    )
    assert n_tiles[1] < 0.7 * n_tiles[0]


def test_link_counts_are_exact_when_dense_cluster_tiles_are_pruned(spark, n_tiles):
    rng = random.Random(27)
    base_text = generate_text(rng, 150)
    texts = [
        apply_random_edits(rng, base_text, n_edits)
        for n_edits in 400 * [1] + 4 * [2, 3, 4]
    ]
    texts += [*texts[:30], *texts[-5:], *EDGE_CASE_TEXTS]
    actual = cluster_near_duplicates(
        documents(spark, texts), JoinSettings(bucket_size=30, cell_shingles=10_000)
    )
    assert_same_rows(actual, brute_force_classes(dict(enumerate(texts))))
    assert n_tiles[1] < 0.2 * n_tiles[0]


@given(
    st.lists(st.sets(st.integers(1, 30), max_size=5), min_size=1),
    st.sampled_from([0.5, 0.8, 1.0]),
)
def test_clique_members_are_pairwise_similar(diffs, threshold):
    shingle_sets = [set(range(20)) ^ diff for diff in diffs]
    _, member_mask = find_central_clique(
        [np.array(list(shingles), np.uint64) for shingles in shingle_sets], threshold
    )
    members = [
        shingles for shingles, is_member in zip(shingle_sets, member_mask) if is_member
    ]
    assert all(
        len(a & b) / len(a | b) >= threshold for a, b in combinations(members, 2)
    )


def test_includes_pairs_at_threshold_and_excludes_pairs_below(spark):
    rng, texts = random.Random(23), []
    for _ in range(400):
        words = [f"w{rng.getrandbits(40)}" for _ in range(54)]
        texts += [" ".join(words), " ".join(words[:44]), " ".join(words[11:])]
    actual = set(to_tuples(find_similar_pairs(documents(spark, [*texts, texts[0]]))))
    expected = {(n, n + 1, 0.8) for n in range(0, 1200, 3)} | {(0, 1200, 1.0)}
    assert actual <= expected and (0, 1200, 1.0) in actual
    assert len(actual) >= 0.99 * len(expected)


def test_recall_increases_with_run_count_and_decreases_with_depth():
    settings = JoinSettings()
    recalls = [
        settings.recall_after(depths) for depths in ([], [16], [4], 25 * [16], 25 * [4])
    ]
    assert (
        recalls == sorted(set(recalls))
        and recalls[0] == 0
        and recalls[3] >= settings.recall
    )
    with pytest.raises(ValueError, match="recall"):
        JoinSettings(recall=1.0)


def test_keeps_one_row_per_cluster(spark):
    rng = random.Random(24)
    text_a, text_b, text_c = (generate_text(rng, 100) for _ in range(3))
    rows = [
        (1, text_a),
        (1, text_a),
        (2, apply_random_edits(rng, text_a, 1)),
        (3, text_b),
        (4, text_b),
        (4, text_b),
        (5, None),
    ]
    rows += [
        (6, None),
        (7, text_c),
        (7, "another text under the same id"),
        (None, text_a),
        (None, text_a),
    ]
    docs = with_conflicting_columns(
        create_df_with_ids(spark, rows), "id", "_id", "class_id", "text_hash"
    )
    deduplicated = collect_sorted_by_id(drop_near_duplicates(docs))
    assert [row["doc_id"] for row in deduplicated] == [1, 3, 5, 6, 7, None, None]
    assert all(row in collect_sorted_by_id(docs) for row in deduplicated)


def test_empty_input(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_records(sample_dir, "documents")
    }
    assert_same_rows(
        near_duplicate_classes(spark, sample_dir), brute_force_classes(texts)
    )
