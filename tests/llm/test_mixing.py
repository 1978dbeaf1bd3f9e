"""The mix of sources against plain counting and numeric integration."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickwatch.llm import mixing

DOCS = "doc_id long, source string, text string"


def plain_targets(sizes, weights, budget, repeats):
    """Share by weight, cut what is above a source's limit and share it again until nothing is."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full, left = {}, budget * sum(sizes.values())
    while True:
        open_ = [s for s in names if s not in full]
        share = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        above = [s for s in open_ if share[s] > repeats * sizes[s]]
        if not above:
            return full | share
        full |= {s: repeats * sizes[s] for s in above}
        left -= sum(repeats * sizes[s] for s in above)


def made_up_documents():
    rng = np.random.default_rng(5)
    rows = []
    for i in range(900):
        source = [None, "", "a", "B", "ü", "c", "tiny"][min(int(rng.exponential(1.5)), 6)]
        words = int(rng.integers(0, 40)) if i % 100 else 3000
        rows.append((i, source, rng.choice([" ", "\n", "\t ", "  "]).join(["é" * 3] * words) if words else [None, "", " \n"][i % 3]))
    return rows + [rows[5], (None, "a", "one two"), (7, "only blanks", " ")]


def test_every_source_supplies_its_target(spark, monkeypatch):
    monkeypatch.setattr(mixing, "DOCS_EACH", 100)
    rows = made_up_documents()
    docs = spark.createDataFrame([(*r, 3) for r in rows], DOCS + ", size int").repartition(5)
    found = mixing.mix_sources(docs).collect()
    count = lambda text: len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    assert sorted((str(r.doc_id), r.size) for r in found) == sorted((str(i), count(t)) for i, _, t in rows)
    sizes = {}
    for _, source, text in rows:
        sizes[source] = sizes.get(source, 0) + count(text)
    targets = plain_targets(sizes, [3, 1, 2], 1.5, 2)
    taken = dict.fromkeys(sizes, 0)
    for r in found:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(targets[r.source])
        words = sum(u.words for u in r.uses)
        assert words <= 2 * r.size and len(r.uses) <= 2
        taken[r.source] += words
    assert all(abs(taken[s] - targets[s]) <= 1 for s in sizes)
    again = mixing.mix_sources(docs.repartition(3)).collect()
    assert sorted(map(str, again)) == sorted(map(str, found))


@pytest.mark.parametrize("weights", [(1, 1), (0, 1, 2), (3, 2, 1), (4, 0), (0, 5), (1, 0, 0, 2), (2, 7, 1, 1)])
def test_moments_invert_the_schedule(spark, weights):
    shares = np.linspace(0.001, 0.999, 50)
    df = spark.createDataFrame([(float(s),) for s in shares], "share double")
    moments = np.array([r[0] for r in df.select(mixing.due(F.col("share"), F.lit(0), [weights])).collect()])
    time = np.linspace(0, 1, 200_001)
    rate = np.interp(time, np.linspace(0, 1, len(weights)), weights)
    supplied = np.concatenate(([0], np.cumsum((rate[1:] + rate[:-1]) / 2)))
    assert np.abs(np.interp(moments, time, supplied / supplied[-1]) - shares).max() < 1e-4


def test_sources_fade_in_and_out(spark):
    docs = spark.createDataFrame([(i, "abc"[i % 3], "w " * 10) for i in range(600)], DOCS)
    order = mixing.training_order(mixing.mix_sources(docs, repeats=3)).collect()
    assert [r.moment for r in order] == sorted(r.moment for r in order)
    half = len(order) // 2
    share = lambda rows, source: sum(r.words for r in rows if r.source == source) / sum(r.words for r in rows)
    assert share(order[:half], "b") < share(order[half:], "b") / 2
    assert share(order[:half], "c") > share(order[half:], "c") * 1.3


def test_nothing_to_mix(spark):
    assert mixing.mix_sources(spark.createDataFrame([], DOCS)).count() == 0
    found = mixing.mix_sources(spark.createDataFrame([(1, None, None), (2, "a", "")], DOCS)).collect()
    assert [(r.size, r.target, r.uses) for r in found] == [(0, 0.0, [])] * 2
