import random

from ledgerfold.llm.components import find_component_roots
from tests.llm.support import reference_connected_components
from tests.support import assert_same_rows, create_df


def test_component_root_is_smallest_node_in_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    chain = rng.sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((399, leaf) for leaf in range(200, 399)),
        (7, 7),
        (399, 200),
    ]
    edges += [(rng.randrange(400, 700), rng.randrange(400, 700)) for _ in range(200)]
    expected = [
        pair
        for pair in reference_connected_components(range(700), edges).items()
        if pair[0] != pair[1]
    ]
    assert_same_rows(
        find_component_roots(create_df(spark, "a long, b long", edges)), expected
    )
