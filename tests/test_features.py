import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from flightlab.operators import features
from flightlab.plans import queries

# Made-up category values: c is most frequent, a and b tie and go by code point.
CODES = ["b", "b", "a", "a", "c", "c", "c"]


def test_vocabulary_order_and_ties(spark):
    df = spark.createDataFrame([(c, c.upper(), c) for c in CODES], "UniqueCarrier string, Origin string, Dest string")
    vocab = features.category_vocabulary(df)
    got = {(r["column"], r["value"]): (r["rows"], r["idx"]) for r in vocab.collect()}
    assert got[("UniqueCarrier", "c")] == (3, 0)
    assert got[("UniqueCarrier", "a")] == (2, 1)
    assert got[("UniqueCarrier", "b")] == (2, 2)
    single = features.learn_vocabulary(df, single_pass=True)
    per_column = features.learn_vocabulary(df, single_pass=False)
    assert single == per_column
    assert single.labels["UniqueCarrier"] == ["c", "a", "b"]


def test_code_point_ties_are_exact_text(spark):
    # Made-up codes differing only in case and trailing blanks.
    df = spark.createDataFrame([(c,) for c in ["k3", "K3", "G7L ", "G7L"]], "UniqueCarrier string")
    vocab = features.learn_vocabulary(df, columns=["UniqueCarrier"])
    assert vocab.labels["UniqueCarrier"] == ["G7L", "G7L ", "K3", "k3"]


def _one_row_pipeline(spark):
    train = spark.createDataFrame([(c, c, c, -3) for c in CODES], "UniqueCarrier string, Origin string, Dest string, x int")
    vocab = features.learn_vocabulary(train)
    model = features.feature_pipeline(vocab, numeric=["x"]).fit(train.limit(0))
    return train, vocab, model


def test_one_hot_assemble_normalize(spark):
    train, vocab, model = _one_row_pipeline(spark)
    row = model.transform(train.where("UniqueCarrier = 'b'")).select(
        vector_to_array("UniqueCarrierVec").alias("v"),
        vector_to_array("features").alias("f"),
        vector_to_array("normFeatures").alias("n"),
    ).first()
    assert row["v"] == [0.0, 0.0, 1.0]
    assert row["f"] == [0.0, 0.0, 1.0] * 3 + [-3.0]
    assert row["n"] == pytest.approx([0.0, 0.0, 1 / 6] * 3 + [-0.5])
    assert sum(abs(x) for x in row["n"]) == pytest.approx(1.0)


def test_unseen_code_is_an_error(spark):
    _, _, model = _one_row_pipeline(spark)
    unseen = spark.createDataFrame([("z", "a", "a", 1)], "UniqueCarrier string, Origin string, Dest string, x int")
    with pytest.raises(Exception):
        model.transform(unseen).select("features").collect()


def test_slot_names_and_width(spark):
    vocab = features.Vocabulary({"UniqueCarrier": ["x", "y"], "Origin": ["NA"], "Dest": ["d"]})
    slots = vocab.slots()
    assert [s[0] for s in slots] == list(range(vocab.width()))
    assert slots[0] == (0, "UniqueCarrier", "UniqueCarrier=x")
    assert slots[2] == (2, "Origin", "Origin=NA")
    assert slots[4][2] == "Year"
    widths = {c: len(codes) for c, codes in vocab.labels.items()} | dict.fromkeys(features.NUMERIC_FEATURES, 1)
    rows = features.feature_width_check(spark, widths).collect()
    assert rows[0]["width"] == 2 and rows[3]["first_slot"] == 4 and rows[0]["within_limit"]
    wide = features.Vocabulary({"UniqueCarrier": [str(i) for i in range(5000)], "Origin": ["a"], "Dest": ["b"]})
    with pytest.raises(ValueError, match="UniqueCarrier"):
        features.check_width(wide)


def test_split_is_repeatable_and_keeps_copies_together(spark, medium_dir):
    from flightlab.plans.flights import clean_table

    clean = clean_table(spark, medium_dir)
    a = features.train_test_split(clean).select("src_file", "src_line", "split")
    b = features.train_test_split(clean.repartition(7)).select("src_file", "src_line", "split")
    assert a.exceptAll(b).count() == 0
    mixed = a.groupBy("src_file", "src_line").agg(F.countDistinct("split").alias("k")).where("k > 1")
    assert mixed.count() == 0
    share = a.where("split = 'train'").count() / a.count()
    assert abs(share - 0.7) <= 0.01


def test_inspect_matches_dense_vectors(spark):
    # Made-up flights: three codes per column, numbers with zeros and negatives.
    from flightlab.sources.schema import NUMERIC_FEATURES

    rows = []
    for i in range(12):
        nums = [(i * (k + 3)) % 7 - 2 for k in range(len(NUMERIC_FEATURES))]
        rows.append(("f", i, "ABC"[i % 3], "XY"[i % 2], "PQR"[i % 3], *nums))
    schema = "src_file string, src_line long, UniqueCarrier string, Origin string, Dest string, " + ", ".join(
        f"{c} int" for c in NUMERIC_FEATURES
    )
    df = spark.createDataFrame(rows, schema)
    vocab = features.learn_vocabulary(df)
    model = features.fit_feature_model(df, vocab)
    encoded = model.transform(df)
    names = [n for _, _, n in vocab.slots()]
    want = []
    for r in encoded.select("src_line", vector_to_array("features").alias("f"), vector_to_array("normFeatures").alias("n")).collect():
        want += [(r["src_line"], i, names[i], r["f"][i], r["n"][i]) for i in range(len(names)) if r["f"][i] != 0]
    got = [
        (r["src_line"], r["slot"], r["name"], r["raw"], r["normalized"])
        for r in features.inspect_features(encoded, vocab).collect()
    ]
    assert sorted(got) == sorted(want)


def test_slot_names_read_the_counted_codes(spark, small_dir):
    # The names come in several parts; none of them reads the flights again.
    files = queries.feature_slot_names(spark, small_dir).inputFiles()
    assert files and all("/vocabulary/" in f for f in files)
