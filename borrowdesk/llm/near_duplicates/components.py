"""Connected components over verified near-duplicate pairs."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from borrowdesk.operators.graphs import connected_components

_LINKS_PER_TASK = 1_000_000


def link_components(
    edges: DataFrame, links_per_task: int = _LINKS_PER_TASK
) -> DataFrame:
    """Return the ``component`` of each ``node`` in a materialised table of edges ``a``, ``b``.

    Each task first contracts a bounded partition of the edges to star graphs, avoiding most distributed iterations.
    """
    partitioned_edges = edges.select("a", "b").repartition(
        edges.count() // links_per_task + 1
    )
    return connected_components(
        partitioned_edges.mapInArrow(_contract_to_stars, "a long, b long")
    )


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edge_arrays = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if not edge_arrays:
        return
    nodes, endpoints = np.unique(np.hstack(edge_arrays), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    yield pa.record_batch({"a": nodes[roots], "b": nodes})
