"""Vector links against all pairs of small made-up vectors."""

import numpy as np
import pytest

from featloom.llm.components import connected_components
from featloom.llm.vector_links import link_vectors


@pytest.mark.parametrize("size", [1, 2, 16, 64])
def test_links_equal_all_pairs(spark, size):
    draw = np.random.default_rng(size)
    centres = draw.standard_normal((8, size))
    near = centres[draw.integers(0, 8, 120)] + 0.25 * draw.standard_normal((120, size))
    vectors = [(k, v.tolist(), "x") for k, v in enumerate(near)] + [(200 + k, near[0].tolist(), "x") for k in range(5)]
    odd = [(300, None, "x"), (301, [], "x"), (302, [0.0] * size, "x"), (303, [float("nan")] * size, "x"),
           (304, [None] * size, "x"), (305, [1.0] * (size + 1), "x")]
    ids, values = [v[0] for v in vectors], np.array([v[1] for v in vectors])
    unit = values / np.linalg.norm(values, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    reach = linked.copy()
    for _ in range(8):
        reach = reach @ reach
    expected = {i: (int(linked[k].sum()) - 1, ids[int(reach[k].argmax())]) for k, i in enumerate(ids)}
    expected |= {i: (0, i) for i, *_ in odd}
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>, node string")
    assert {r.vec_id: (r.n_links, r.component_id) for r in link_vectors(table).collect()} == expected


@pytest.mark.parametrize("scale", [1e-200, 1e200])
def test_extreme_lengths_are_linked(spark, scale):
    vectors = [(1, [3 * scale, 4 * scale]), (2, [3.3 * scale, 4 * scale]), (3, [-4.0, 3.0]), (4, [3.0, 4.0])]
    found = link_vectors(spark.createDataFrame(vectors, "vec_id long, embedding array<double>")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {1: (2, 1), 2: (2, 1), 3: (0, 3), 4: (2, 1)}
    assert link_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>")).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 140)] + [(7, 7), (None, 3)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {k: 0 for k in range(41)} | {k: 100 for k in range(100, 140)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
