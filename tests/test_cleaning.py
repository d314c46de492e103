import re

from pyspark.sql import functions as F

from flightlab.operators import cleaning, profiling
from flightlab.sources.schema import MODEL_COLUMNS, RAW_COLUMNS
from flightlab.sources.tables import bind_schema, read_csv_extract

# A made-up delivered extract: header line, exact duplicates, NA codes, padded
# numbers, zero/negative durations, a cancelled, a diverted and a short line.
DIRTY_CSV = """Year,Month,DayOfMonth,DayOfWeek,DepTime,CRSDepTime,ArrTime,CRSArrTime,UniqueCarrier,FlightNum,TailNum,ActualElapsedTime,CRSElapsedTime,AirTime,ArrDelay,DepDelay,Origin,Dest,Distance,TaxiIn,TaxiOut,Cancelled,CancellationCode,Diverted,CarrierDelay,WeatherDelay,NASDelay,SecurityDelay,LateAircraftDelay
2008,1,3,4,1003,955,1211,1225,C0,1,N1,128,150,116,-14,8,A0,A1,810,4,8,0,,0,NA,NA,NA,NA,NA
2008,1,3,4,1003,955,1211,1225,C0,1,N1,128,150,116,-14,8,A0,A1,810,4,8,0,,0,NA,NA,NA,NA,NA
2008,1,4,5,756,800,925,930,C1,2,,89,90,74,-5,-4,A1,A0,500,5,10,0,,0,NA,NA,NA,NA,NA
2008,1,4,5,800,800,930,930,C1,3,N2,90,90,75,0,0,NA,A0,500,5,10,0,,0,NA,NA,NA,NA,NA
2008,1,4,5,740,0730,912,900,C1,4,N2,92,90,77,12.7,10,A1,A0,500,5,10,0,,0,NA,NA,NA,NA,NA
2008,1,5,6,800,800,930,930,C1,5,N2,90,0,75,0,0,A1,A0,500,5,10,0,,0,NA,NA,NA,NA,NA
2008,1,5,6,800,800,930,930,C1,6,N2,90,-5,75,0,0,A1,A0,500,5,10,0,,0,NA,NA,NA,NA,NA
2008,1,5,6,800,800,930,930,C1,7,N2,90,90,75,0,0,A1,A0,500,5,10,1,A,0,NA,NA,NA,NA,NA
2008,1,5,6,800,800,NA,930,C1,8,N2,NA,90,NA,NA,0,A1,A0,500,NA,10,0,,1,NA,NA,NA,NA,NA
2008,1,5,6,800,800,930,930,C1,9,N2,90,90,75,0,0,A1,A0,500,5,NA,0,,0,NA,NA,NA,NA,NA
2008,1,5,6,800,800,930,930,C1,10,N2,90,90,75,0,0,,A0,500,5,10,0,,0,NA,NA,NA,NA,NA
2008,1,5,6,800,800,930,930,C1,11
"""


def _extract(spark, tmp_path):
    path = tmp_path / "ontime_2008_01_test.csv"
    path.write_text(DIRTY_CSV)
    return read_csv_extract(spark, str(path)).withColumn("src_line", F.monotonically_increasing_id())


def test_dirty_extract_counts(spark, tmp_path):
    raw = _extract(spark, tmp_path)
    assert raw.columns[:29] == RAW_COLUMNS
    assert raw.count() == 13
    cast = cleaning.cast_integers(cleaning.drop_leakage(raw))
    p3 = cleaning.filter_positive_duration(cast)
    p4 = cleaning.filter_not_cancelled(p3)
    clean = cleaning.drop_incomplete(cleaning.drop_unused(p4))
    assert (p3.count(), p4.count(), clean.count()) == (9, 8, 5)
    assert clean.columns[:15] == MODEL_COLUMNS
    flights = sorted(r["FlightNum"] for r in clean.collect())
    assert flights == [1, 1, 2, 3, 4]
    row4 = clean.where("FlightNum = 4").first()
    assert (row4["CRSDepTime"], row4["ArrDelay"]) == (730, 12)
    assert clean.where("FlightNum = 3").first()["Origin"] == "NA"


def test_one_pass_counts_and_reasons(spark, tmp_path):
    raw = _extract(spark, tmp_path)
    counts = profiling.row_counts(raw).first()
    assert (counts["allowed_rows"], counts["clean_rows"]) == (13, 5)
    reasons = {r["FlightNum"]: r["reason"] for r in profiling.rejected_rows(raw).collect()}
    assert reasons == {
        "FlightNum": "duration", "5": "duration", "6": "duration", "11": "duration",
        "7": "cancelled", "8": "incomplete", "9": "incomplete", "10": "incomplete",
    }
    assert cleaning.clean_flights(raw).count() + len(reasons) == 13


def test_bind_schema_renames_positions(spark):
    df = spark.createDataFrame([tuple(str(i) for i in range(29)) + ("f", 1)], [f"_c{i}" for i in range(29)] + ["src_file", "src_line"])
    bound = bind_schema(df)
    assert bound.columns == RAW_COLUMNS + ["src_file", "src_line"]
    assert bound.first()["Dest"] == "17"


def test_clean_plan_has_no_shuffle_and_prunes(spark, small_dir):
    from flightlab.plans.flights import clean_table

    import re

    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        df = clean_table(spark, small_dir).select("ArrDelay", "DepDelay")
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "Exchange" not in plan
    read_schema = plan.split("ReadSchema")[-1]
    assert re.search(r"[<,]ArrDelay:", read_schema)
    assert not re.search(r"[<,](ArrTime|TaxiIn|AirTime|CarrierDelay):", read_schema)


def test_reader_concatenates_files_and_names_them(spark, tmp_path):
    lines = DIRTY_CSV.splitlines()
    (tmp_path / "ontime_2008_01_a.csv").write_text("\n".join(lines[:5]) + "\n")
    (tmp_path / "ontime_2008_02_b.csv").write_text("\n".join(lines[5:]) + "\n")
    raw = read_csv_extract(spark, str(tmp_path / "ontime_*.csv"))
    counts = {r["src_file"]: r["count"] for r in raw.groupBy("src_file").count().collect()}
    assert counts == {"ontime_2008_01_a.csv": 5, "ontime_2008_02_b.csv": 8}
    short = raw.where("FlightNum = '11'").first()
    assert short["Cancelled"] is None and short["LateAircraftDelay"] is None


def test_reader_without_matching_files_fails(spark, tmp_path):
    import pytest

    with pytest.raises(Exception):
        read_csv_extract(spark, str(tmp_path / "nothing_*.csv")).count()


def test_fitting_on_no_rows_is_a_clear_error(spark):
    import pytest

    from flightlab.operators import models

    empty = spark.createDataFrame([], "normFeatures array<double>, ArrDelay double")
    with pytest.raises(ValueError, match="no training rows"):
        models.fit(models.gaussian_glm(), empty)


def test_generated_code_is_small_enough_to_be_compiled(spark):
    # The JVM only interprets methods of more than 8,000 bytes.
    columns = ", ".join(f"{c} string" for c in [*RAW_COLUMNS, "src_file", "src_line"])
    plan = cleaning.clean_flights(spark.createDataFrame([], columns))._jdf.queryExecution()
    code = plan.explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("codegen"))
    assert all(int(size) <= 8000 for size in re.findall(r"maxMethodCodeSize:(\d+)", code))
