"""A map-side union-find combiner for connected components, implemented as a `mapInArrow` function.

It holds a bounded number of nodes at a time, so its memory use does not depend on the size of the graph.
The module is pickled by value, so executors do not need the package installed.
"""

import sys
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def nominate_leaders(
    batches: Iterable[pa.RecordBatch], max_nodes: int
) -> Iterator[pa.RecordBatch]:
    """Map each node to the lowest-ranked node in its local component, given edges as (rank, node, rank, node).

    When a batch leaves more than `max_nodes` nodes in memory, they are flushed and the state is reset.
    """
    parents: dict[tuple, tuple] = {}
    for batch in batches:
        for edge in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            low_root, high_root = sorted(
                (_find_root(parents, edge[:2]), _find_root(parents, edge[2:]))
            )
            parents[high_root] = low_root
        if len(parents) > max_nodes:
            yield _build_candidate_batch(parents)
            parents = {}
    if parents:
        yield _build_candidate_batch(parents)


def _build_candidate_batch(parents: dict[tuple, tuple]) -> pa.RecordBatch:
    columns = zip(
        *(
            (ranked_node[1], *_find_root(parents, ranked_node))
            for ranked_node in parents
        ),
        strict=True,
    )
    return pa.record_batch(
        list(map(pa.array, columns)), names=["node", "rank", "candidate"]
    )


def _find_root(parents: dict[tuple, tuple], node: tuple) -> tuple:
    while (parent := parents.setdefault(node, node)) != node:
        parents[node] = parents[parent]
        node = parent
    return node
