"""Tables that grow, deliveries that are odd or repeated, and files without line numbers."""

import pytest
from pyspark.sql import functions as F

from flightlab.operators import cleaning, evaluation, features, upsert
from flightlab.plans import flights, queries
from flightlab.sources.schema import RAW_COLUMNS
from flightlab.sources.tables import read_csv_extract


@pytest.fixture(scope="module")
def clean(spark, small_dir):
    rows = flights.clean_table(spark, small_dir).persist()
    yield rows
    rows.unpersist()


def test_results_follow_a_rewritten_table(spark, small_dir, tmp_path):
    raw = spark.read.parquet(f"{small_dir}/flight_records.parquet")
    for part in (raw.where("src_line % 2 = 0"), raw):
        part.write.mode("overwrite").parquet(f"{tmp_path}/flight_records.parquet")
        wanted = queries.cleaning_row_counts(spark, str(tmp_path)).first()["clean_rows"]
        assert queries.train_test_split(spark, str(tmp_path)).count() == wanted


def test_from_csv_files_to_the_model_summary(spark, small_dir, tmp_path):
    raw = spark.read.parquet(f"{small_dir}/flight_records.parquet").select(*RAW_COLUMNS)
    raw.repartition(3).write.csv(f"{tmp_path}/extract")
    rows = flights.split_rows(flights.build_features(cleaning.clean_flights(read_csv_extract(spark, f"{tmp_path}/extract/*.csv"))))
    models = flights.fit_delay_models(flights.train_of(rows))
    summary = evaluation.model_summary(evaluation.metrics_by_split(models.score(rows))).collect()
    assert [r["Algorithm"] for r in summary] == [name for name, _ in evaluation.ALGORITHMS]
    assert rows.groupBy(*[c for c in rows.columns if c not in ("split", "normFeatures")]).agg(F.count_distinct("split").alias("n")).where("n > 1").count() == 0


def test_more_codes_than_the_linear_solver_takes(spark, clean):
    row = clean.limit(1).drop("Origin")
    wide = row.crossJoin(spark.range(5000).select(F.concat(F.lit("made-up-"), "id").alias("Origin")))
    found = flights.build_features(wide)
    vocabulary = features.category_vocabulary(wide)
    assert found.rows.select("normFeatures").where("normFeatures is not null").count() == 5000
    assert not features.feature_width_check(spark, features.source_widths(vocabulary)).first()["within_limit"]
    assert features.slots_of_vocabulary(vocabulary).agg(F.count_distinct("slot"), F.max("slot") + 1).first() == (found.vocab.width(),) * 2


def test_only_the_glm_refuses_wide_vectors(spark, small_dir, tmp_path):
    raw = spark.read.parquet(f"{small_dir}/flight_records.parquet")
    code = F.when(F.col("Origin").isNotNull(), F.concat(F.lit("made-up-"), F.xxhash64("src_file", "src_line") % 5000))
    again = [raw.withColumn("src_line", F.col("src_line") + n * 1_000_000) for n in range(3)]
    wide = again[0].unionByName(again[1]).unionByName(again[2]).withColumn("Origin", code)
    wide.write.parquet(f"{tmp_path}/flight_records.parquet")
    assert not queries.feature_width_check(spark, str(tmp_path)).first()["within_limit"]
    tested = queries.train_test_split(spark, str(tmp_path)).where("split = 'test'").count()
    for query in (queries.lasso_test_predictions, queries.decision_tree_predictions, queries.join_tree_predictions):
        assert query(spark, str(tmp_path)).count() == tested
    with pytest.raises(ValueError, match="feature width"):
        queries.glm_test_predictions(spark, str(tmp_path))


def test_daily_table_keeps_every_flight_once(spark, clean, tmp_path):
    table, compacted = f"{tmp_path}/daily", f"{tmp_path}/compacted"
    upsert.merge_daily_batch(clean.limit(0), table, "empty")
    assert upsert.read_daily(spark, table).count() == 0
    # Half of the flights get a date that does not exist.
    odd = clean.withColumn("Month", F.when(F.col("src_line") % 2 == 0, 2).otherwise(F.col("Month"))).withColumn("DayOfMonth", F.when(F.col("src_line") % 2 == 0, 31).otherwise(F.col("DayOfMonth")))
    upsert.merge_daily_batch(odd, table, "first")
    assert upsert.read_daily(spark, table).agg(F.sum("flights")).first()[0] == clean.count()
    upsert.compact_daily(spark, table, compacted)
    upsert.merge_daily_batch(odd, compacted, "first")
    assert upsert.read_daily(spark, compacted).agg(F.sum("flights")).first()[0] == clean.count()


def test_file_table_after_a_delivery_without_clean_rows(spark, clean, tmp_path):
    rows = clean.withColumn("loaded_at", F.lit("2008-01-01").cast("timestamp"))
    for delivery in (rows.limit(0), rows, rows):
        upsert.merge_file_rows(delivery, f"{tmp_path}/files")
    assert upsert.read_file_keyed(spark, f"{tmp_path}/files").count() == clean.select("src_file", "src_line").distinct().count()
