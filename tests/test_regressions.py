"""Cases that once went wrong: odd headers and fields, strict dates, null keys, split tables."""
import datetime

from pyspark.sql import functions as F

from riskframe.functions.dates import parse_datetime
from riskframe.operators.dedupe import dedupe_max_score
from riskframe.streaming import jobs

from .conftest import data_dir


def test_iso_dates_need_two_digits(spark):
    rows = spark.createDataFrame([("2018-1-5",), ("2018-01-05",)], "t string").select(parse_datetime("t")).collect()
    assert [r[0] for r in rows] == [None, datetime.datetime(2018, 1, 5)]


def test_null_key_keeps_its_own_score(spark):
    df = spark.createDataFrame([(1, "a", 0.1), (2, "a", 0.9), (3, None, 0.2), (4, None, 0.8)], "n int, k string, s double")
    assert sorted(map(tuple, dedupe_max_score(df, "k", "s", ["n"]).collect())) == [(1, "a", 0.9), (3, None, 0.2)]


def test_streams_read_tables_of_several_files(spark, scratch):
    whole = spark.read.parquet(f"{data_dir('sf0.001')}/policy_history.parquet")
    whole.repartition(3).write.parquet(f"{scratch}/policy_history.parquet")
    split = jobs.stream_policy_cleaning(spark, scratch)
    assert split.count() == jobs.stream_policy_cleaning(spark, data_dir("sf0.001")).count() > 0
