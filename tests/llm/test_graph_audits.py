"""Rare links between shards of clustered vectors."""

import numpy as np

from cabmeter.llm import graphs


def unit(rows):
    return rows / np.linalg.norm(rows, axis=1)[:, None]


def test_rare_links_between_shards_are_all_found():
    draw = np.random.default_rng(8)
    centres = draw.normal(size=(30, 32))
    left = unit(centres[draw.integers(0, 15, 3000)] + 0.6 * draw.normal(size=(3000, 32)))
    right = unit(centres[draw.integers(15, 30, 900)] + 0.6 * draw.normal(size=(900, 32)))
    right[::90] = unit(left[::300] + 0.01 * draw.normal(size=(10, 32)))
    want = set(zip(*np.nonzero(left @ right.T >= 0.93), strict=True))
    shards = [(x, graphs.build_graph(x.astype(np.float32))) for x in (left, right)]
    assert len(want) >= 10
    assert set(zip(*graphs.audited_pairs(*shards, 0.93), strict=True)) == want


def test_searches_that_disagree_widen_and_end_in_a_full_comparison(monkeypatch):
    rows = unit(np.random.default_rng(9).normal(size=(400, 8)))
    shard, other = ((x, graphs.build_graph(x.astype(np.float32))) for x in (rows, rows[::-1].copy()))
    beams, nothing = [], np.zeros(0, int)

    def one_sided(vectors, layers, queries, threshold, beam):
        beams.append(beam)
        return (np.arange(2), 399 - np.arange(2)) if len(beams) % 2 else (nothing, nothing)

    monkeypatch.setattr(graphs, "close_pairs", one_sided)
    a, b = graphs.audited_pairs(shard, other, 0.999)
    assert max(beams) == graphs.WIDEST and set(zip(a, b, strict=True)) >= {(k, 399 - k) for k in range(400)}


def test_counts_and_components_over_many_shards(spark, monkeypatch):
    monkeypatch.setattr(graphs, "SHARD_ROWS", 150)
    draw = np.random.default_rng(10)
    base = unit(draw.normal(size=(300, 16)))
    rows = np.concatenate([base, unit(base[:200] + 0.03 * draw.normal(size=(200, 16))), base[:100]])
    linked = unit(rows) @ unit(rows).T >= 0.93
    np.fill_diagonal(linked, False)
    frame = spark.createDataFrame([(k, r.tolist(), "x") for k, r in enumerate(rows)],
                                  "vec_id long, embedding array<double>, label string")
    found = {r.vec_id: r for r in graphs.near_duplicate_vectors(frame).collect()}
    assert [found[k].n_links for k in range(600)] == linked.sum(1).tolist()
    root = np.arange(600)
    for _ in range(600):
        lower = np.minimum(root, np.where(linked, root, 600).min(1))
        if (lower == root).all():
            break
        root = lower
    assert [found[k].component_id for k in range(600)] == root.tolist()
