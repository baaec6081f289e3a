"""Property checks against independent Python implementations, and session-zone independence."""

from __future__ import annotations

import random
import re
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from zoneflow.functions import times as tm
from zoneflow.plans import queries as q

ISO = re.compile(r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2})(?::(\d{2})(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})$")


def python_instant(text):
    """Independent reading of the request rule: spaces back to '+', whole ISO text with offset."""
    if text is None:
        return None
    m = ISO.match(text.replace(" ", "+"))
    if not m:
        return None
    y, mo, d, h, mi, s, frac, zone = m.groups()
    try:
        wall = datetime(int(y), int(mo), int(d), int(h), int(mi), int(s or 0), tzinfo=timezone.utc)
    except ValueError:
        return None
    micros = int((frac or ".0")[1:7].ljust(6, "0"))
    if zone == "Z":
        offset = 0
    else:
        hh, mm = int(zone[1:3]), int(zone[4:6])
        if mm >= 60 or hh * 60 + mm > 18 * 60:
            return None
        offset = (1 if zone[0] == "+" else -1) * (hh * 3600 + mm * 60)
    return int((wall - timedelta(seconds=offset)).timestamp() * 1_000_000) + micros


def random_texts(n=3000, seed=11):
    rng = random.Random(seed)
    out = []
    for _ in range(n):
        y = rng.choice([2023, 2024, 1999, 2000])
        mo, d, h, mi, s = rng.randint(0, 13), rng.randint(0, 32), rng.randint(0, 25), rng.randint(0, 61), rng.randint(0, 61)
        text = f"{y:04d}-{mo:02d}-{d:02d}T{h:02d}:{mi:02d}"
        if rng.random() < 0.8:
            text += f":{s:02d}"
            if rng.random() < 0.4:
                text += "." + "".join(rng.choice("0123456789") for _ in range(rng.randint(1, 10)))
        zone = rng.choice(["Z", "z", "+02:00", " 02:00", "-04:00", "-05:00", "+18:00", "+18:30", "+05:75", "", "+0200"])
        text += zone
        if rng.random() < 0.05:
            text = rng.choice(["", "now", "1690891200", None, text.replace("T", "t"), " " + text])
        out.append(text)
    return out


def test_request_instants_match_python(spark):
    texts = random_texts()
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, s string")
    got = {r.i: r.u for r in df.select("i", F.unix_micros(tm.repaired_request_instant("s")).alias("u")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == python_instant(t), t


def test_cleaning_independent_of_session_zone(spark, data_dir):
    root = f"{data_dir}/sf0.001"

    def epochs():
        df = q.clean_trip_table(spark, root)
        return sorted(
            tuple(r)
            for r in df.select(
                "ride_id", F.unix_seconds("started_at"), F.unix_seconds("ended_at"), F.unix_seconds("started_at_full"), "duration"
            ).collect()
        )

    utc = epochs()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        local = epochs()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == local and len(utc) > 0
