"""Streams against what arrived, across restarts, on small invented files."""

import os

import pyarrow as pa
import pyarrow.parquet as pq

from roadwx.schemas import ACCIDENT_COLUMNS, WEATHER_COLUMNS
from roadwx.streaming import jobs


def weather_row(place, hour, temperature):
    known = {"latitude": place, "longitude": "-48.0", "timestamp": f"2026-01-01T{hour:02d}:00", "temperature_2m": temperature}
    return {c: known.get(c, "") for c in WEATHER_COLUMNS}


def test_first_arrived_weather_row_stays_across_restarts(spark, tmp_dir):
    deliveries = [
        [weather_row("-7.3", 1, "b"), weather_row("-7.3", 1, "a"), weather_row("-7.30", 1, "c")],
        [weather_row("-7.3", 1, "0"), weather_row("-8.0", 2, "z"), weather_row("-8.0", 2, "y")],
        [weather_row("-8.0", 2, "0"), weather_row("-7.30", 1, "0")],
        [weather_row("-9.0", 3, ""), weather_row("-7.3", 1, "1")]]
    folder, table, checkpoint = (os.path.join(tmp_dir, name) for name in ("in", "table", "checkpoint"))
    os.mkdir(folder)

    def run():
        jobs.deduplicate_weather_stream(jobs.weather_file_stream(spark, folder), table, checkpoint).awaitTermination()

    for first, last in ((0, 1), (1, 3), (3, 4)):
        for at in range(first, last):
            pq.write_table(pa.Table.from_pylist(deliveries[at]), os.path.join(folder, f"{9 - at}.parquet"))
            os.utime(os.path.join(folder, f"{9 - at}.parquet"), (1_700_000_000 + at, 1_700_000_000 + at))
        run()
    run()
    got = spark.read.parquet(table).select("latitude", "timestamp", "temperature_2m").collect()
    assert sorted(map(tuple, got)) == [
        ("-7.3", "2026-01-01T01:00", "b"), ("-7.30", "2026-01-01T01:00", "c"), ("-8.0", "2026-01-01T02:00", "z"), ("-9.0", "2026-01-01T03:00", "")]


def test_streamed_accident_fields_keep_their_line_breaks(spark, tmp_dir):
    values = {"id": "1", "municipio": "São\r\nPaulo", "causa_acidente": "a\nb", "uop": " last "}
    lines = [";".join(ACCIDENT_COLUMNS), ";".join(f'"{values.get(c, "")}"' for c in ACCIDENT_COLUMNS)]
    folder, table = os.path.join(tmp_dir, "in"), os.path.join(tmp_dir, "table")
    os.mkdir(folder)
    with open(os.path.join(folder, "a.csv"), "w", encoding="latin-1", newline="") as file:
        file.write("\r\n".join(lines) + "\r\n")
    jobs.load_accident_files(spark, folder, table, os.path.join(tmp_dir, "checkpoint")).awaitTermination()
    row, = spark.read.parquet(table).collect()
    assert {c: row[c] for c in values} == values | {"uop": "last"}
