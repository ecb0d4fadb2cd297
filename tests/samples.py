"""Small inputs used across the tests."""

from __future__ import annotations

from datetime import datetime

# The 30-reading onion-store sample: six readings a day, 1 to 5 March 2026, all at 10:00.
# Columns: temp (deg C), hum (% RH), gas (ppm).
ONION_SAMPLE = [
    (1, 28.5, 65.2, 120), (1, 28.6, 65.0, 121), (1, 28.7, 64.8, 122), (1, 28.8, 64.5, 123),
    (1, 29.0, 64.2, 125), (1, 29.1, 64.0, 126),
    (2, 29.5, 63.5, 130), (2, 29.6, 63.2, 132), (2, 29.7, 63.0, 134), (2, 29.8, 62.8, 135),
    (2, 30.0, 62.5, 137), (2, 30.2, 62.2, 139),
    (3, 30.5, 61.8, 145), (3, 30.7, 61.5, 148), (3, 30.9, 61.2, 150), (3, 31.0, 61.0, 152),
    (3, 31.2, 60.8, 155), (3, 31.5, 60.5, 158),
    (4, 31.8, 60.2, 165), (4, 32.0, 60.0, 168), (4, 32.2, 59.8, 170), (4, 32.5, 59.5, 172),
    (4, 32.7, 59.2, 175), (4, 33.0, 59.0, 178),
    (5, 33.5, 58.5, 185), (5, 33.8, 58.2, 188), (5, 34.0, 58.0, 190), (5, 34.2, 57.8, 193),
    (5, 34.5, 57.5, 196), (5, 35.0, 57.0, 200),
]

# The five-design nozzle sample: angle, protrusion, small_dia, big_dia, hole_dia,
# max_vel, avg_vel, flow_uniformity, pressure_drop, volume_flow.
NOZZLE_SAMPLE = [
    (30, 100, 50, 70, 20, 0.857, 0.709, 0.609, 0.488, 0.0444),
    (15, 113, 43, 85, 25, 0.777, 0.728, 0.614, 0.206, 0.0398),
    (38, 95, 60, 80, 21, 0.772, 0.619, 0.622, 0.304, 0.0454),
    (24, 110, 48, 75, 23, 0.797, 0.712, 0.601, 0.358, 0.0414),
    (40, 80, 32, 55, 18, 1.08, 0.841, 0.659, 1.17, 0.0522),
]

RAW_COLUMNS = ("store string, session string, seq long, ts_raw string, temp double, hum double, gas double, "
               "source_file string, received_at timestamp_ntz")


def onion_raw_rows(store: str = "s1", session: str = "onion") -> list[tuple]:
    rows = []
    for i, (day, t, h, g) in enumerate(ONION_SAMPLE):
        rows.append((store, session, i, f"{day:02d}-03-2026 10:00", float(t), float(h), float(g),
                     f"/up/{session}.csv", datetime(2026, 3, day, 10, 5)))
    return rows


def typed_rows(spark, values: list[float | None], channel: str = "gas", session: str = "s",
               start: datetime = datetime(2026, 1, 1)):
    """Typed readings one minute apart with ``values`` in ``channel`` and plausible other channels."""
    from datetime import timedelta

    rows = []
    for i, v in enumerate(values):
        rec = {"temp": 20.0, "hum": 50.0, "gas": 100.0}
        rec[channel] = v
        rows.append(("st", session, f"/f/{session}.csv", i, start + timedelta(minutes=i),
                     rec["temp"], rec["hum"], rec["gas"], start))
    return spark.createDataFrame(rows, "store string, session string, source_file string, seq long, "
                                       "ts timestamp_ntz, temp double, hum double, gas double, "
                                       "received_at timestamp_ntz")
