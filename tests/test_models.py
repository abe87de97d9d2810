import pytest

from vectorloom.operators import classify as cl
from vectorloom.operators import clustering as km


def test_error_sums_worked_example(spark):
    pts = spark.createDataFrame([(i, v) for i, v in enumerate([[0.0, 0.0], [0.0, 4.0], [10.0, 0.0], [10.0, 4.0]])],
                                "line_no bigint, vector array<double>")
    assigned = km.assign_nearest(pts, [[0.0, 2.0], [10.0, 2.0]])
    row = km.error_sums(assigned).first()
    assert row.sum_distance == pytest.approx(8.0) and row.sum_squared_distance == pytest.approx(16.0)
    assert [r.cluster for r in assigned.orderBy("line_no").collect()] == [0, 0, 1, 1]


def test_ties_go_to_the_lowest_centre(spark):
    pts = spark.createDataFrame([(0, [5.0, 0.0])], "line_no bigint, vector array<double>")
    assert km.assign_nearest(pts, [[10.0, 0.0], [0.0, 0.0]]).first().cluster == 0


def test_label_index_most_frequent_first(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",)], "species string")
    got = {r.species: r.label for r in cl.index_labels(df).collect()}
    assert got == {"c": 0.0, "a": 1.0, "b": 2.0}


def test_flower_reasons(spark):
    rows = [(1, 5.0, 3.0, 1.0, 0.2, " Alba "), (2, None, 3.0, 1.0, 0.2, "alba"), (3, 5.0, 0.0, 1.0, 0.2, "alba"),
            (4, 5.0, 3.0, 1.0, 0.2, None), (5, 5.0, 3.0, 1.0, 0.2, "rosa"), (6, 50.0, 3.0, 1.0, 0.2, "BOREALIS"),
            (1, 5.0, 3.0, 1.0, 0.2, " Alba ")]
    df = spark.createDataFrame(rows, "sample_id bigint, sepal_length double, sepal_width double, "
                                     "petal_length double, petal_width double, species string")
    got = {r.sample_id: (r.species, r.is_valid, r.reason) for r in cl.load_flower_samples(df).collect()}
    assert got == {1: ("alba", True, None), 2: ("alba", False, "missing_measure"),
                   3: ("alba", False, "non_positive"), 4: (None, False, "no_label"),
                   5: ("rosa", False, "unknown_species"), 6: ("borealis", True, None)}


def test_classifiers_recover_separable_species(spark):
    import random
    rnd = random.Random(3)
    rows = []
    for i in range(300):
        sp = ["alba", "borealis", "caerulea"][i % 3]
        base = {"alba": 1.0, "borealis": 4.0, "caerulea": 7.0}[sp]
        rows.append((i, base + rnd.random(), 3.0 + rnd.random(), base + rnd.random(), 0.5 + rnd.random(), sp))
    df = spark.createDataFrame(rows, "sample_id bigint, sepal_length double, sepal_width double, "
                                     "petal_length double, petal_width double, species string")
    valid = cl.load_flower_samples(df).where("is_valid")
    data = cl.labelled(valid, cl.index_labels(valid))
    for kind in ("logistic", "forest"):
        scored = cl.score(cl.fit_classifier(data, kind), data).collect()
        assert sum(r.label == r.prediction for r in scored) / len(scored) > 0.95
        assert all(abs(sum(r.probability) - 1.0) < 1e-9 for r in scored)


def test_exported_coefficients_reproduce_predictions(spark):
    import math
    import random
    rnd = random.Random(5)
    rows = []
    for i in range(150):
        sp = ["alba", "borealis", "caerulea"][i % 3]
        base = {"alba": 1.0, "borealis": 4.0, "caerulea": 7.0}[sp]
        rows.append((i, base + rnd.random(), 3.0 + rnd.random(), base + rnd.random(), 0.5 + rnd.random(), sp))
    df = spark.createDataFrame(rows, "sample_id bigint, sepal_length double, sepal_width double, "
                                     "petal_length double, petal_width double, species string")
    valid = cl.load_flower_samples(df).where("is_valid")
    data = cl.labelled(valid, cl.index_labels(valid))
    model = cl.fit_classifier(data, "logistic")
    table = cl.logistic_coefficients(model)
    by_label = {}
    for label, term, value in table:
        by_label.setdefault(label, {})[term] = value
    for r in cl.score(model, data).join(data.select("sample_id", *cl.FEATURES), "sample_id").collect():
        scores = {lab: t["intercept"] + sum(t[f] * r[f] for f in cl.FEATURES) for lab, t in by_label.items()}
        assert max(scores, key=scores.get) == r.prediction
        assert not math.isnan(sum(scores.values()))


def test_forest_nodes_reproduce_tree_votes(spark, scratch):
    import random
    rnd = random.Random(9)
    rows = []
    for i in range(120):
        sp = ["alba", "borealis", "caerulea"][i % 3]
        base = {"alba": 1.0, "borealis": 4.0, "caerulea": 7.0}[sp]
        rows.append((i, base + rnd.random(), 3.0 + rnd.random(), base + rnd.random(), 0.5 + rnd.random(), sp))
    df = spark.createDataFrame(rows, "sample_id bigint, sepal_length double, sepal_width double, "
                                     "petal_length double, petal_width double, species string")
    valid = cl.load_flower_samples(df).where("is_valid")
    data = cl.labelled(valid, cl.index_labels(valid))
    model = cl.fit_classifier(data, "forest")
    model.write().save(scratch + "/forest")
    nodes = {}
    for r in cl.forest_nodes(spark, scratch + "/forest").collect():
        nodes[(r.tree, r.node)] = r
    trees = sorted({t for t, _ in nodes})
    assert len(trees) == cl.FOREST_TREES
    for r in cl.score(model, data).join(data.select("sample_id", *cl.FEATURES), "sample_id").limit(20).collect():
        shares = []
        for t in trees:
            node = nodes[(t, 0)]
            while node.feature is not None:
                node = nodes[(t, node.left_node if r[node.feature] <= node.threshold else node.right_node)]
            shares.append(node.shares)
        mean = [sum(s) / len(trees) for s in zip(*shares)]
        assert r.prediction == mean.index(max(mean))
