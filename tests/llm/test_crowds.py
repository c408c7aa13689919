import random
from collections import defaultdict
from itertools import combinations

from climbout.llm.crowds import split_oversized_group


def circles_of(spark, sets, components=None):
    components = components or range(len(sets))
    rows = [
        (node, components[node], len(node_elements), element)
        for node, node_elements in enumerate(sets)
        for element in node_elements
    ]
    elements_df = spark.createDataFrame(
        rows, "node long, component long, size long, element long"
    )
    subgroups = defaultdict(set)
    for pivot, node, _ in split_oversized_group(elements_df, (3, 4)).collect():
        subgroups[pivot] |= {pivot, node}
    return subgroups


def test_similar_pairs_across_components_share_a_subgroup(large):
    rng = random.Random(0)
    sets = [set(rng.sample(range(14), rng.randrange(1, 11))) for _ in range(400)]
    components = [rng.randrange(40) for _ in sets]
    similar_pairs = {
        (left, right)
        for left, right in combinations(range(len(sets)), 2)
        if components[left] != components[right]
        and 4 * len(sets[left] & sets[right]) >= 3 * len(sets[left] | sets[right])
    }
    subgroups = circles_of(large, sets, components).values()
    assert len(similar_pairs) > 50 and similar_pairs <= {
        pair for subgroup in subgroups for pair in combinations(sorted(subgroup), 2)
    }


def test_templated_pages_are_grouped_only_if_similar_to_smallest_page(spark):
    sets = [
        {*range(60), *range(1_000 * num_unique, 1_001 * num_unique)}
        for num_unique in range(8, 60)
    ]
    # With 8 and 12 unique elements, pages 0 and 4 are exactly at the Jaccard similarity threshold.
    assert circles_of(spark, sets) == {0: {0, 1, 2, 3, 4}}
