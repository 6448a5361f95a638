"""Test column expressions on hand-picked values. The malformed text is synthetic."""

import csv
import io
import random

import pytest
from pyspark.sql.functions import col, transform

from rostrum.functions import csv_fields
from rostrum.functions.parsing import lap_millis, month_field, whole_number
from rostrum.functions.splits import Split
from rostrum.operators.reshaping import create_small_dataframe
from tests import brute_force
from tests.support import settings

WHOLE_NUMBERS = {
    "7": 7,
    "-7": -7,
    "+7": 7,
    " 7 ": 7,
    "12.7": 12,
    "-3.9": -3,
    "-0.5": 0,
    "0000000000007": 7,
    "2147483647.9": 2147483647,
    "-2147483648": -2147483648,
    "2147483648": None,
    "1e3": None,
    "7 m": None,
    "\t7": None,
    "7\n": None,
    ".5": None,
    "\u0667": None,
    "": None,
    "\\N": None,
    None: None,
}
LAP_MILLIS = {
    "1:26.572": 86572,
    "0:59.999": 59999,
    "1:26.5": 86005,
    " 1:75.0010 ": 135010,
    "9999:9999.9999": 609948999,
    "1:26": None,
    "59.999": None,
    "1:26,572": None,
    "1:02:03.456": None,
    "-1:26.572": None,
    "1:26.57211": None,
    "\\N": None,
    None: None,
}
MONTHS = {
    "2020-07-05": 7,
    "2020-7-5": 7,
    "2020-13-01": 13,
    " 2020-11 ": 11,
    "-3-": 3,
    "2020--05": None,
    "2020-07 -05": None,
    "2020-1234567890": None,
    "2020/07/05": None,
    "\\N": None,
    None: None,
}
NARROWEST_TYPES = {
    "-2147483648": "int",
    "007": "int",
    "2147483648": "bigint",
    "9223372036854775808": "double",
    "-1.50": "double",
    "2020-02-29": "date",
    "2021-02-29": "string",
    "2020-2-9": "string",
    "+1": "string",
    "1.": "string",
    "1e3": "string",
    "\\N": "string",
}


def evaluate(spark, expression, texts) -> dict:
    df = create_small_dataframe(
        spark, [(text,) for text in texts], "text string"
    ).repartition(1)
    return dict(df.select("text", expression).collect())


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize(
    "parse, wanted",
    [(whole_number, WHOLE_NUMBERS), (lap_millis, LAP_MILLIS), (month_field, MONTHS)],
)
def test_parsers_return_null_for_malformed_text(spark, parse, wanted, ansi):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate(spark, parse("text"), wanted) == wanted


def test_infers_narrowest_type_for_single_value(spark):
    inferred_type = csv_fields.narrowest_type(
        csv_fields.compatible_type_mask(col("text"))
    )
    assert evaluate(spark, inferred_type, NARROWEST_TYPES) == NARROWEST_TYPES


def test_fields_round_trip_through_csv_writer(spark):
    rng, fields_by_line = random.Random(3), {}
    for _ in range(300):
        fields = [
            "".join(rng.choices('a,"\\ \n', k=rng.randrange(5))) for _ in range(4)
        ]
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
        fields_by_line[buffer.getvalue()] = fields
    fields = transform(csv_fields.split_raw_fields(col("text")), csv_fields.unquote)
    assert evaluate(spark, fields, fields_by_line) == fields_by_line


def test_field_count_is_null_for_unparseable_lines(spark):
    expected = {
        ",": 2,
        '""': 1,
        '"a,b",c': 2,
        '"",' * 100_000: 100_001,
        '"' * 200_000: 1,
        '"' * 200_001: None,
        'a"b': None,
        '"a"b': None,
        ' "a"': None,
        '"a': None,
        "": None,
        None: None,
    }
    assert evaluate(spark, csv_fields.field_count(col("text")), expected) == expected


def test_split_and_fold_are_determined_by_key_and_seed(spark):
    keys_df = spark.range(-50, 2000)
    assignments_df = keys_df.select("id", Split().is_training("id"), Split().fold("id"))
    for key, is_training, fold in assignments_df.collect():
        assert is_training == brute_force.is_training(key)
        assert fold == brute_force.hash_key("fold", key) % 5
    train_df = keys_df.filter(Split(train_share=0.2).is_training("id"))
    assert train_df.count() == pytest.approx(410, abs=60)
    assert (
        keys_df.filter(
            Split(seed=2).is_training("id") != Split().is_training("id")
        ).count()
        > 500
    )
