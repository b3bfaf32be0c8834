import random

import numpy as np
import pytest

from callaudit.llm import jaccard_join, queries
from callaudit.llm.arrays import sizes_to_offsets
from callaudit.llm.divide_skip import InvertedIndex
from tests.helpers import assert_same_rows, values
from tests.llm import brute_force
from tests.llm.made_up import TextGenerator, documents


@pytest.mark.parametrize("seed", range(20))
def test_divide_skip_returns_exactly_the_candidates_meeting_min_overlap(seed):
    rng = random.Random(seed)
    sets = [
        set(
            rng.choices(
                range(400), [1 / (n + 1) for n in range(400)], k=rng.randint(1, 900)
            )
        )
        for _ in range(40)
    ]
    index = InvertedIndex(
        np.array([token for tokens in sets for token in tokens]),
        sizes_to_offsets([len(tokens) for tokens in sets]),
    )
    step = rng.choice([1, 3])
    for query_id, tokens in enumerate(sets):
        min_overlap = rng.randint(1, len(tokens))
        matches = index.search(
            query_id,
            min_overlap,
            lambda set_id: min(-(-set_id // step) * step, len(sets)),
        )
        assert list(matches) == [
            (i, len(tokens & sets[i]))
            for i in range(0, 40, step)
            if len(tokens & sets[i]) >= min_overlap
        ]


def test_clusters_match_all_pairs_comparison(spark, corpus):
    rows, data_dir = corpus
    assert_same_rows(
        queries.similar_documents(spark, data_dir),
        brute_force.find_near_duplicate_groups(rows, 4, 85),
    )


def test_chains_and_large_clusters_stay_connected_across_small_blocks(
    spark, monkeypatch
):
    generator = TextGenerator(2)
    chain = [generator.prose(200)]
    for _ in range(40):
        chain.append(generator.edit(chain[-1], 2))
    base_text = generator.prose(120)
    # These texts share a small vocabulary, so some are assigned to a hub they have no similarity edge to.
    vocabulary = [f"word{i}" for i in range(22)]
    overlapping_texts = [
        " ".join(generator.sample(vocabulary, generator.randint(11, 13)))
        for _ in range(250)
    ]
    threshold_texts = [
        " ".join(f"n{i}" for i in range(count)) for count in (100, 80, 63)
    ]
    rows = list(
        enumerate(
            [
                *chain,
                *(
                    generator.edit(base_text, generator.randint(1, 16))
                    for _ in range(80)
                ),
                *overlapping_texts,
                *threshold_texts,
            ]
        )
    )

    edge_dfs = []
    original_search = jaccard_join._search
    monkeypatch.setattr(
        jaccard_join,
        "_search",
        lambda *args: edge_dfs.append(original_search(*args)) or edge_dfs[-1],
    )
    clusters_df = jaccard_join.cluster_near_duplicates(
        documents(spark, rows), width=1, percent=80, block_shingles=100
    )
    assert_same_rows(
        clusters_df.drop("key", "is_first"),
        brute_force.find_near_duplicate_groups(rows, 1, 80),
    )
    assert values(clusters_df.filter("is_first"), "doc_id") == sorted(
        set(values(clusters_df, "component_id"))
    )
    assert edge_dfs[1].count() > 0
