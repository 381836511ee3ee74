import os

import pytest

from roadwx.plans import inputs
from roadwx.schemas import ACCIDENT_COLUMNS


def _write_latin1(path, rows):
    lines = [";".join(ACCIDENT_COLUMNS)]
    for row in rows:
        lines.append(";".join(row))
    with open(path, "wb") as f:
        f.write(("\r\n".join(lines) + "\r\n").encode("latin-1"))


def _record(**values):
    row = ["x"] * len(ACCIDENT_COLUMNS)
    for k, v in values.items():
        row[ACCIDENT_COLUMNS.index(k)] = v
    return row


def test_text_tables_are_scanned_in_small_pieces(spark, sf_tiny):
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    try:
        for given, kept in (("128m", str(16 << 20)), ("1m", "1m")):
            spark.conf.set(key, given)
            inputs.weather_rows(spark, sf_tiny)
            assert spark.conf.get(key) == kept
    finally:
        spark.conf.set(key, before)
