"""Reply trees, nearest neighbours, components and the hash index."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickwatch.llm import chat, nearest
from tickwatch.llm.components import connected_components
from tickwatch.llm.token_files import PerfectHash

MESSAGES = "id long, parent long, tree long, role string, text string, score double"


@pytest.mark.parametrize("text", ["", "\\", "</turn>\n", "<turn user>\\</turn>", "\\### Assistant: </turn> ok", "<\\turn \\\\t"])
def test_turns_are_read_back_as_written(text):
    turns = [("user", text), ("a>b<%3E", text + text), ("assistant", text)]
    formatted, spans = chat.write_turns(turns)
    assert chat.read_turns(formatted) == turns
    assert [chat.unescape(formatted[a:b]) for a, b in spans] == [text]


def test_paths_of_random_trees(spark):
    random.seed(4)
    rows, parents = [], {}
    for i in range(300):
        parents[i] = None if i % 60 == 0 else random.choice([i - 1, i - 1, i - 1, i // 60 * 60 + random.randrange(i % 60)])
        rows.append((i, parents[i], i // 60, "user", f"t{i}", float(i % 7)))
    rows += [(900, 901, 9, "user", "circle", 0.0), (901, 900, 9, "user", "circle", 0.0), (950, 12345, 8, None, None, None)]
    parents[950] = None
    messages = spark.createDataFrame(rows, MESSAGES)
    found = {}
    for r in chat.reply_paths(messages).collect():
        found.setdefault(r.leaf, []).append((tuple(r.place), r.id))
    expected = {}
    for leaf in set(parents) - set(parents.values()):
        path, at = [], leaf
        while at is not None:
            path.append(at)
            at = parents[at]
        expected[leaf] = path[::-1]
    assert {leaf: [i for _, i in sorted(path)] for leaf, path in found.items()} == expected
    best = {r.leaf for r in chat.reply_paths(messages, best=1).select("leaf").distinct().collect()}
    mean = lambda leaf: np.mean([i % 7 for i in expected[leaf]])
    for tree in range(5):
        leaves = [leaf for leaf in expected if leaf // 60 == tree and leaf < 300]
        assert max(leaves, key=lambda leaf: (round(mean(leaf), 9), -leaf)) in best


def test_neighbours_equal_brute_force(spark):
    generator = np.random.default_rng(1)
    vectors = {i: generator.normal(0, 0.2, 16).round(1).tolist() for i in range(200)}  # rounding makes ties
    rows = [*vectors.items(), (7, vectors[7]), (300, None), (301, [None] * 16), (302, [float("nan")] * 16), (303, [float("inf")]), (None, [1.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("score", F.lit(1))
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in nearest.nearest(frame, F.col("vec_id") % 20 == 0, k=5).collect()}
    whole = {i: np.floor(np.array(v) * 256).astype(int) for i, v in vectors.items()}
    expected = {}
    for q in range(0, 200, 20):
        scores = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        expected |= {(q, k + 1): (i, -s) for k, (s, i) in enumerate(scores)}
    assert found == expected
    assert nearest.nearest(frame.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 130)] + [(5, 5)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(1, 41), 1), **dict.fromkeys(range(100, 130), 100)}


def test_perfect_hash_numbers_each_key_once():
    keys = np.unique(np.random.default_rng(3).integers(0, 1 << 63, 5000).astype(np.uint64))
    assert sorted(PerfectHash.of(keys).numbers(keys).tolist()) == list(range(len(keys)))


def test_large_components_take_part(spark):
    rows = [(0, [300000.0, 1.0]), (1, [300000.0, 2.0]), (2, [1.0, 1.0]), (3, [1e30, -1e30]), (4, [None, 1.0]), (5, [float("inf"), 1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in nearest.nearest(vectors, F.col("vec_id") == 0).collect()}
    exact = lambda a, b: sum(int(x * 256) * int(y * 256) for x, y in zip(rows[a][1], rows[b][1], strict=True))
    assert found == {(0, 1): (3, (1 << 63) - 1), (0, 2): (1, exact(0, 1)), (0, 3): (2, exact(0, 2))}


def test_equal_keys_share_a_number():
    keys = np.array([5, 7, 5, 9], np.uint64)
    numbers = PerfectHash.of(keys).numbers(keys)
    assert numbers[0] == numbers[2] and sorted(set(numbers.tolist())) == [0, 1, 2]
