"""Near-duplicate documents and vectors, their components and the source mix, against plain Python."""

import random
import re
from itertools import count

import numpy as np
from pyspark.sql import functions as F

from regiostat.llm import components, mixing
from regiostat.llm.components import connected_components
from regiostat.llm.jaccard import drop_similar, similar_groups
from regiostat.llm.mixing import mix, share_targets, take_copies, word_count
from regiostat.llm.vectors import Forest, Split, grow, link_vectors, split_large
from tests.llm.conftest import frame, made_up_text


def lowest(count, links, ids):
    """For each of ``count`` things, the smallest id of those it is connected to."""
    group = list(range(count))
    for a, b in links:
        old, new = group[a], group[b]
        group = [new if g == old else g for g in group]
    known = [[i for i, g in zip(ids, group) if g == own and i is not None] for own in group]
    return [min(found) if found else None for found in known]


def similar_by_hand(rows):
    sets = []
    for _, text, _ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    links = [(i, j) for i in range(len(sets)) for j in range(i) if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    return list(zip([row[0] for row in rows], map(len, sets), lowest(len(rows), links, [row[0] for row in rows])))


def edited(text, changes, rng):
    words = text.split(" ")
    for _ in range(changes):
        words[rng.randrange(len(words))] = "new" + str(rng.random())
    return " ".join(words)


def test_groups_match_all_pairs(spark, odd_rows, no_docs, monkeypatch):
    monkeypatch.setattr(components, "MAX_BLOCK", 7)
    rng, rows = random.Random(3), list(odd_rows)
    for base in range(6):
        text = made_up_text(100 + base, rng.choice([6, 30, 200]))
        rows += [(100 * base + n, edited(text, rng.randrange(5), rng), "a") for n in range(12)]
    passage = made_up_text(99, 60)
    rows += [(1000 + n, made_up_text(200 + n, 80) + " " + passage, "a") for n in range(15)]
    got = [(r.doc_id, r.n_shingles, r.component_id) for r in similar_groups(frame(spark, rows).repartition(4)).collect()]
    assert sorted(got, key=repr) == sorted(similar_by_hand(rows), key=repr)
    assert similar_groups(no_docs).count() == 0


def test_one_row_of_each_group_stays(odd_docs, odd_rows):
    kept = drop_similar(odd_docs)
    assert kept.columns == odd_docs.columns
    got = kept.select("doc_id", "text").collect()
    # the repeated row 4, its copy in capitals and the longer one share a group with it; the other row 4 does not
    assert len(got) == len(odd_rows) - 4
    assert sorted(r.doc_id for r in got if r.doc_id is not None) == [1, 2, 3, 4, 6, 7, 8, 10, 11] or len({r.text for r in got}) >= 8


def test_components_of_paths_and_stars(spark):
    edges = [(i + 1, i) for i in range(0, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 201), (201, 200)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long").repartition(5)).collect()}
    assert got == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 130)} | {201: 200}


def test_vector_links_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(components, "MAX_BLOCK", 20)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(60, 16))
    vectors = [(centres[i % 60] + rng.normal(size=16) * 0.08 * (i % 4)).tolist() for i in range(600)]
    vectors += [vectors[0], [2 * x for x in vectors[0]], [0.0] * 16, None, [], [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [float("inf")] + [1.0] * 15]
    rows = [(i if i != 5 else None, v, "x") for i, v in enumerate(vectors)]
    got = {r.vec_id: (r.n_links, r.component_id) for r in link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, node string"), forest=Forest(leaf_rows=60)).collect()}
    fine = [i for i in range(602)]
    unit = np.array([vectors[i] for i in fine])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    close = unit @ unit.T >= 0.9
    np.fill_diagonal(close, False)
    want = dict(zip([None if i == 5 else i for i in fine], close.sum(1).tolist()))
    assert all(got[i][0] <= want[i] for i in want)
    assert sum(got[i][0] for i in want) >= 0.95 * sum(want.values())
    assert all(got[i] == (0, i) for i in range(602, 608))
    assert got[600][1] == got[601][1] == got[0][1]
    assert link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def unit_rows(vectors):
    return vectors / np.linalg.norm(vectors, axis=1)[:, None]


def test_similar_vectors_are_not_split_without_end(spark):
    # pairs have cosines of about 0.9: many are linked, many are not
    rng = np.random.default_rng(8)
    vectors = unit_rows(np.append(np.full((500, 1), 3.0), rng.normal(size=(500, 32)) / 32**0.5, axis=1))

    def leaves(tree):
        return leaves(tree.left) + leaves(tree.right) if isinstance(tree, Split) else 1

    forest = Forest(leaf_rows=100)
    assert sum(map(leaves, grow(vectors, 1.0, 0.9, forest, count()))) <= 40
    got = {r.vec_id: r.n_links for r in link_vectors(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>"), forest=forest).collect()}
    assert got == dict(enumerate((vectors @ vectors.T >= 0.9).sum(1) - 1))


def test_leaves_stay_small_however_many_vectors_there_are(spark):
    random = np.random.default_rng(5)
    close = random.normal(size=16) + 0.001 * random.normal(size=(500, 16))
    forest = Forest(leaf_rows=50, sample_rows=300, leaf_sample=400)
    for count in (1500, 6000):
        vectors = np.vstack([random.normal(size=(count, 16)), close])
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        nodes = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "node long, vector array<double>")
        whole = nodes.select(F.lit(7).cast("long").alias("block"), "node", F.array(F.lit(7).cast("long")).alias("leaves"))
        rows = split_large(whole, nodes, 0.9, forest).collect()
        leaves = {}
        for r in rows:
            leaves.setdefault(r.block, set()).add(r.node)
            assert r.block in r.leaves
        assert set().union(*leaves.values()) == set(range(len(vectors)))
        # vectors too close to part stay together
        spread = [len(leaf) for leaf in leaves.values() if sum(node >= count for node in leaf) < 100]
        assert max(spread) <= 4 * forest.leaf_rows
        assert max(map(len, leaves.values())) >= 500


def test_links_are_found_below_later_splits(spark):
    random = np.random.default_rng(6)
    base = random.normal(size=(1500, 24))
    vectors = np.vstack([base, base + 0.3 * random.normal(size=base.shape)])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = vectors @ vectors.T >= 0.9
    np.fill_diagonal(linked, False)
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = {r.vec_id: r.n_links for r in link_vectors(rows, forest=Forest(leaf_rows=60, sample_rows=100, leaf_sample=500)).collect()}
    wanted = linked.sum(1)
    assert all(got[i] <= wanted[i] for i in got) and sum(got.values()) >= 0.95 * wanted.sum() > 1000


def test_vectors_of_every_length_are_linked(spark):
    rng = np.random.default_rng(9)
    long, short = rng.normal(size=(30, 12)), rng.normal(size=(5, 7))
    vectors = [*long, *short, *(short * 2), short[0] + 0.01, [3.0]]
    got = {r.vec_id: (r.n_links, r.component_id) for r in link_vectors(spark.createDataFrame([(i, list(map(float, v))) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")).collect()}
    assert got[30] == got[35] == got[40] == (2, 30)
    assert all(got[i] == got[i + 5] == (1, i) for i in range(31, 35)) and got[41] == (0, 41)


def test_mix_meets_its_targets(spark, odd_rows, no_docs):
    rng = random.Random(5)
    rows = odd_rows[:5] + [(100 + n, "w " * int(rng.lognormvariate(4, 1)), rng.choice(["a", "b", "b", "b", None])) for n in range(600)]
    docs = frame(spark, rows)
    size = word_count(docs["text"])
    sources = docs.groupBy("source").agg(F.sum(size).alias("source_size")).withColumn("weight", F.when(F.col("source") == "a", 3).otherwise(1))
    targets = share_targets(sources, 1.5)
    aims = {r.source: r for r in targets.collect()}
    total = sum(r.source_size for r in aims.values())
    assert abs(sum(r.target for r in aims.values()) - 1.5 * total) < 1e-6 * total
    assert aims["a"].target == 2 * aims["a"].source_size
    mixed = mix(docs, targets, size=size, source=docs["source"], key=docs["doc_id"])
    taken = {r.source: r.taken for r in mixed.groupBy("source").agg(F.sum(F.col("copies") * F.col("size")).alias("taken")).collect()}
    assert all(abs(taken[name] - aim.target) <= max(5, 0.01 * aim.target) for name, aim in aims.items())
    assert {r.copies for r in mixed.collect()} <= {0, 1, 2}
    again = take_copies(mixed)
    assert again.columns == docs.columns and again.count() == mixed.agg(F.sum("copies")).first()[0]
    none = no_docs.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("weight", F.lit(1))
    assert mix(no_docs, share_targets(none, 1.5), size=word_count(no_docs["text"]), source=no_docs["source"], key=no_docs["doc_id"]).count() == 0


def test_large_groups_of_one_size_meet_the_target_exactly(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_RANKED", 50)
    rows = [(None, "w w w w", "a")] * 400 + [(7, f"w w w {n}", "a") for n in range(300)] + [(n, "w w w w", "b") for n in range(501)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    targets = spark.createDataFrame([("a", 2800, 4200.0), ("b", 2004, 1000.0)], "source string, source_size long, target double")
    mixed = mix(docs, targets, size=word_count(docs["text"]), source=docs["source"], key=docs["doc_id"]).collect()
    assert sorted((r.row.doc_id or 0, r.row.text, r.source) for r in mixed) == sorted((i or 0, text, source) for i, text, source in rows)
    assert {name: sum(r.copies * r.size for r in mixed if r.source == name) for name in "ab"} == {"a": 4200, "b": 1000}
