import pyarrow as pa

from runlens.llm.components import label_components_by_min_id
from tests.llm.brute_force import index_by_first_column, table

EDGE_SCHEMA = pa.schema([("source", pa.int64()), ("target", pa.int64())])


def test_chain_and_star_each_form_one_component_across_partitions(spark):
    chain = [(node, node + 1) for node in range(3000)]
    star = [(-1, leaf) for leaf in range(-300, 0)]
    edges = table(spark, EDGE_SCHEMA, [*chain, *star, *star, (5000, 5000)]).repartition(
        4
    )
    expected = {node: (0 if node >= 0 else -300,) for node in range(-300, 3001)} | {
        5000: (5000,)
    }
    assert (
        index_by_first_column(label_components_by_min_id(edges, at_once=500))
        == expected
    )
