"""Uploads whose headers and date orders differ, written by the test."""

import os
from datetime import datetime

import pytest

from cropwatch.sources.sensor import type_readings_by_file, upload_date_orders
from tests.samples import RAW_COLUMNS

FILES = {
    "a.csv": "Timestamp,Temp,Hum,Gas\n02-03-2026 10:00,20,50,100\n,,,\nNaT,x,NaN,7\n",
    "b ü.csv": '﻿Gas,"Site, room",Timestamp,Hum,Temp\n101,"bay ""7"",\nnorth",2026-03-04 11:00:05,51,21\n102,,03/04/2026 09:00,52,22\n',
    "none.csv": "Timestamp,Temp,gas\n02-03-2026 10:00,20,9\n",
    "empty.csv": "Hum,Gas,Temp,Timestamp\n",
}


def _upload(folder):
    os.makedirs(folder)
    for name, text in FILES.items():
        with open(f"{folder}/{name}", "w", encoding="utf-8") as f:
            f.write(text)


def test_a_file_is_read_in_the_date_order_of_its_lines(spark):
    def line(file, seq, text, month, day):
        return "st", file, seq, text, 20.0, 50.0, 100.0, file, datetime(2026, month, day, 9, 31)

    rows = [line("m", 0, "04-25-2026 09:30", 4, 25), line("m", 1, "07-04-2026 09:30", 7, 4), line("m", 1, "07-04-2026 09:30", 7, 4),
            line("d", 0, "07-04-2026 09:30", 4, 7), line("y", 0, "2026-04-07 09:30", 4, 7), line("u", 0, "unknown", 4, 7)]
    raw = spark.createDataFrame(rows, RAW_COLUMNS)
    orders = upload_date_orders(raw)
    assert {r.source_file: tuple(r)[1:] for r in orders.collect()} == {
        "m": (2, 0, 2, 0, 0, "month-first", 1), "d": (1, 1, 0, 0, 0, "day-first", 0),
        "y": (1, 0, 0, 1, 0, "year-first", 0), "u": (1, 0, 0, 0, 1, None, 0)}
    days = {(r.source_file, r.seq): r.ts and (r.ts.month, r.ts.day) for r in type_readings_by_file(raw, orders).collect()}
    assert days == {("m", 0): (4, 25), ("m", 1): (7, 4), ("d", 0): (4, 7), ("y", 0): (4, 7), ("u", 0): None}
