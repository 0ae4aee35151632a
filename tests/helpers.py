"""Small made-up analyses for tests; none of the values are real observations."""

from __future__ import annotations

import datetime as dt

from obsload import spec

BASE = {
    "src_seq": 1,
    "file_id": 10,
    "landed_at": dt.datetime(2024, 1, 11, 6, 0),
    "time21_5": "2024-01-10T03:07Z",
    "type": "C",
    "catalog": "CAT_A",
    "note": "ok",
    "link": "https://example.invalid/a/1",
    "isMostAccurate": True,
    "associatedCMEID": "CME-1",
    "latitude": 12.0,
    "longitude": -45.0,
    "halfAngle": 35.0,
    "speed": 650.0,
}


def analysis(**changes) -> dict:
    row = dict(BASE)
    row.update(changes)
    return row


def analyses_df(spark, rows: list[dict]):
    names = spec.ANALYSES_SCHEMA.fieldNames()
    return spark.createDataFrame([tuple(r[n] for n in names) for r in rows], spec.ANALYSES_SCHEMA)
