"""CSV records against Python's csv module. All texts are made up for the test."""

import csv
import io
import time

import pytest
from pyspark.sql import functions as F

from landledger.functions.records import csv_records

TEXTS = [
    "", "\n\n", "a,b\n1,2\n", "a,b\r\n1,2\r\n\r\n3,4", "x\ry", ",,\n,", '"a,b",c\n', '"two\nlines",1\n"more\r\nlines",2',
    '"say ""hi""",x', '""', '"",""\n""', '""""', '"a"""\n"""b"', '"""","",\'"\'', "no end", '"open, still\nopen', 'a ""b"",c "d, e"\n"f" g,"h"i', '"', '"a""', "\"" + "long, \"\" text\n" * 20_000 + "\",x", 'café,"中,文"',
]


@pytest.mark.parametrize("text", TEXTS, ids=range(len(TEXTS)))
def test_records_equal_the_csv_module(spark, text):
    csv.field_size_limit(1 << 30)
    expected = [record for record in csv.reader(io.StringIO(text, newline="")) if record]
    assert spark.range(1).select(csv_records(F.lit(text))).first()[0] == expected


def test_null_text_has_no_records(spark):
    assert spark.range(1).select(csv_records(F.lit(None).cast("string"))).first()[0] == []


def test_many_quoted_fields_take_time_in_proportion(spark):
    """The text is searched for quoted fields once, not once for each of them, which would take minutes here."""
    text = F.repeat(F.lit('"1,234",5\n'), F.col("id").cast("int") + 40_000)
    began = time.monotonic()
    records = spark.range(1).select(text.alias("text")).select(csv_records(F.col("text")).alias("records"))
    assert records.select(F.size("records"), F.array_distinct("records")).first()[:] == (40_000, [["1,234", "5"]])
    assert time.monotonic() - began < 20
