import random
from collections import defaultdict
from itertools import pairwise

from millrace.operators.components import connected_components
from tests.support import collect_normalized_rows, make_dataframe


def compute_components(spark, edges) -> set[frozenset]:
    labels_df = connected_components(
        make_dataframe(spark, "node string, other string", edges)
    )
    nodes_by_component = defaultdict(set)
    for node, component in collect_normalized_rows(labels_df):
        nodes_by_component[component].add(node)
    assert all(component in nodes for component, nodes in nodes_by_component.items())
    return set(map(frozenset, nodes_by_component.values()))


def test_finds_components_of_long_chains_stars_and_cycles(spark, set_conf):
    # Use small Arrow batches so that no single task can resolve a whole chain locally.
    set_conf({"spark.sql.execution.arrow.maxRecordsPerBatch": "16"})
    chain, star, cycle = ([f"{prefix}{n}" for n in range(400)] for prefix in "csr")
    random.Random(3).shuffle(chain)
    edges = [
        *pairwise(chain),
        *((star[0], node) for node in star),
        *pairwise(cycle * 2),
    ]
    assert compute_components(spark, edges) == set(map(frozenset, [chain, star, cycle]))


def test_ignores_self_loops(spark):
    assert compute_components(spark, [("a", "a")]) == set()
