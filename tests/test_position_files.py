"""The raw CSV reader against a plain-Python reading of the same lines."""

from __future__ import annotations

import bz2
import gzip
import math
import os
import re
from decimal import Decimal, InvalidOperation

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from wakeline.sources import position_files as pf
from wakeline.sources.tables import read_table

NAMES = ["mmsi", "timestamp", "distance_from_shore", "distance_from_port", "speed",
         "course", "lat", "lon", "is_fishing"]


def split(line):
    out, cur, quoted = [], [], False
    for ch in line:
        if ch == '"':
            quoted = not quoted
        elif ch == "," and not quoted:
            out.append("".join(cur))
            cur = []
            continue
        cur.append(ch)
    out.append("".join(cur))
    return [f.replace('"', "").strip() for f in out]


def dec(v):
    if v is None or v == "" or v.lower() == "nan":
        return None
    try:
        d = Decimal(v)
    except InvalidOperation:
        return None
    return d if d.is_finite() else None


def num(v):
    d = dec(v)
    return None if d is None else float(v)


def gear(name):
    base = os.path.basename(name)
    base = re.sub(r"(?i)\.csv$", "", base)
    return re.sub(r"_[0-9]+$", "", base)


def brute_force(rows):
    files = {}
    for r in rows:
        files.setdefault(r["file_name"], []).append(r)
    ok, bad = [], []
    for name, lines in files.items():
        lines.sort(key=lambda r: r["line_no"])
        header = re.sub("\r$", "", lines[0]["text"])
        hf = split(header)
        for r in lines[1:]:
            body = re.sub("\r$", "", r["text"])
            if body.strip() == "" or body == header:
                continue
            f = split(body)
            if len(f) != len(hf):
                bad.append((name, r["line_no"], r["text"], len(f), len(hf)))
                continue
            v = dict(zip(hf, f))
            m = dec(v.get("mmsi"))
            t = dec(v.get("timestamp"))
            src = v.get("source")
            ok.append((name, r["line_no"],
                       int(m) if m is not None and m == m.to_integral_value() else None,
                       math.floor(t) if t is not None else None,
                       *[num(v.get(c)) for c in NAMES[2:]],
                       src if src else None, gear(name)))
    return ok, bad


@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.1"])
def test_reader_matches_brute_force(spark, scale):
    lines = read_table(spark, data_dir(scale), "position_lines")
    ok, bad = brute_force([r.asDict() for r in lines.collect()])
    got_ok = sorted(tuple(r) for r in pf.read_position_lines(lines).collect())
    got_bad = sorted(tuple(r) for r in pf.quarantine_position_lines(lines).collect())
    assert got_bad == sorted(bad)
    assert len(got_ok) == len(ok)
    for g, e in zip(got_ok, sorted(ok, key=lambda r: (r[0], r[1]))):
        assert g == e, (g, e)


def test_csv_folder_reader(spark, scratch):
    # made-up files for the test: reordered columns, quotes, CRLF, a repeated header, NaN
    os.makedirs(os.path.join(scratch, "up"))
    with open(os.path.join(scratch, "up", "trawlers_3.csv"), "w", newline="") as fh:
        fh.write('timestamp,mmsi,lat,lon,speed,course,distance_from_shore,distance_from_port,is_fishing,source\r\n')
        fh.write('1325376000.0,1252339803566.0,1,2,NaN,3,4,5,-1,"a, b"\r\n')
        fh.write('timestamp,mmsi,lat,lon,speed,course,distance_from_shore,distance_from_port,is_fishing,source\r\n')
        fh.write('1325376001,7,1,2,n/a\r\n')
        fh.write('\r\n')
    with open(os.path.join(scratch, "up", "fixed_gear.csv"), "w") as fh:
        fh.write("mmsi,timestamp,distance_from_shore,distance_from_port,speed,course,lat,lon,is_fishing\n")
        fh.write(" 9 , 86400.9 ,1,2,3,4,5,6,0.5\n")
    rows = sorted(tuple(r)[2:] for r in pf.read_position_csv(spark, scratch).collect())
    assert rows == [
        (9, 86400, 1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 0.5, None, "fixed_gear"),
        (1252339803566, 1325376000, 4.0, 5.0, None, 3.0, 1.0, 2.0, -1.0, "a, b", "trawlers"),
    ]
    bad = pf.rejected_lines(pf.classify_csv_files(spark, scratch)).collect()
    assert [(r["field_count"], r["expected_fields"]) for r in bad] == [(5, 10)]
    with pytest.raises(Exception):
        pf.read_position_csv(spark, os.path.join(scratch, "missing")).count()


def test_the_first_line_is_the_header_whatever_follows(spark, scratch):
    # made-up files: repeated headers with a field too many or too few, odd endings, compression, several splits
    names = "mmsi,timestamp,speed"
    text = f"{names}\n1,10,2.5\n{names},\nmmsi,timestamp\n2,20,3\n"
    files = {"a_1.csv": text.encode(), "b.txt": text.encode(), "c.csv.gz": gzip.compress(text.encode()), "d_2.csv.bz2": bz2.compress(text.encode())}
    files["e.csv"] = (names + "\n" + "".join(f"{i},{i},1\n" for i in range(3000)) + f"{names},source\n").encode()
    for name, content in files.items():
        with open(os.path.join(scratch, name), "wb") as fh:
            fh.write(content)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        found = pf.read_position_csv(spark, scratch).groupBy("gear").agg(F.count("speed"), F.sum("mmsi")).collect()
        one = pf.read_position_csv(spark, os.path.join(scratch, "b.txt")).count()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert {tuple(r) for r in found} == {(g, 2, 3) for g in ("a", "b.txt", "c", "d")} | {("e", 3000, 3000 * 2999 // 2)}
    assert one == 2


def test_numbers_are_read_as_written(spark):
    # made-up lines for the test: fractions near an integer, and texts that only look like numbers
    lines = ["mmsi,timestamp,speed", "7.0000001,10.9999999,1.5d", "7.0,10,Infinity", "7,1e1,2.", "8,11,nan"]
    table = spark.createDataFrame([("a.csv", i + 1, t) for i, t in enumerate(lines)], "file_name string, line_no int, text string")
    found = pf.read_position_lines(table).orderBy("line_no").collect()
    assert [(r.mmsi, r.timestamp, r.speed) for r in found] == [(None, 10, None), (7, 10, None), (7, 10, 2.0), (8, 11, None)]
