"""Texts that are almost an address, a day or one JSON object."""

from pyspark.sql import functions as F

from tagscope.functions.days import is_exact_day_text, normalize_day
from tagscope.functions.documents import is_json_object
from tagscope.functions.ipv4 import ipv4_to_long, is_public


def _values(spark, texts, test):
    return [r[0] for r in spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i INT, t STRING").orderBy("i").select(test).collect()]


def test_a_final_newline_is_no_part_of_an_address_or_day(spark):
    assert _values(spark, ["8.8.8.8", "8.8.8.8\n"], is_public("t")) == [True, False]
    assert _values(spark, ["8.8.8.8\n"], is_public("t", "legacy")) == [False]
    assert _values(spark, ["8.8.8.8\n"], ipv4_to_long("t")) == [None]
    assert _values(spark, ["2020-06-01\n"], normalize_day("t")) == [None]
    assert _values(spark, ["2020-06-01", "2020-06-01\n"], is_exact_day_text("t")) == [True, False]


def test_exactly_one_json_object(spark):
    right = ['{"a":1}', ' {"a":1}\n', "{}", '{"a":"}{"}']
    wrong = ['{"a":1} {"b":2}', '{"a":1} x}', '{"a":1}}', '{"a":1},{"b":2}', '{"a":1}],[{"b":2}', '{"a":1', "[1]", "1", "", None]
    assert _values(spark, right + wrong, is_json_object(F.col("t"))) == [True] * len(right) + [False] * len(wrong)
