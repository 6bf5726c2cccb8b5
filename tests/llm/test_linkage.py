import random
from itertools import pairwise

from halfstar.llm.linkage import find_connected_components
from tests.llm.support import PYTHON_PLAN_NODES, smallest_linked
from tests.support import assert_same_rows, executed_plans


def test_connected_components_of_small_graph_use_joins_without_python_udfs(
    spark, table
):
    nodes = random.Random(0).sample(range(-(2**61), 2**61), 300)
    edges = [
        *pairwise(nodes[:30]),
        *((nodes[30], node) for node in nodes[30:299]),
        (nodes[299], nodes[299]),
    ] * 2
    with executed_plans(spark) as plans:
        components = find_connected_components(table(edges, "a bigint, b bigint"))
        assert_same_rows(components, smallest_linked(nodes, edges).items())
    assert plans and not [
        node for node in PYTHON_PLAN_NODES for plan in plans if node in plan
    ]
