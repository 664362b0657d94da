"""CSV and positional JSON sources and the sharded JSON export."""

from __future__ import annotations

import csv
import glob
import json
import os
import tempfile

from estatefold.plans import io_jobs
from estatefold.schemas import CSV_HEADERS, FEED_TEXT_COLUMNS, NA_WORDS
from estatefold.sources.csv_feed import parse_csv_lines, read_csv_files
from estatefold.sources.positional_json import (
    parse_positional_json,
    read_positional_json_files,
    write_positional_json,
)
from estatefold.sources.tables import read_table

WS = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())


def _brute_force_csv(rows):
    """Parse (file_name, line_no, line) rows with Python's csv module."""
    by_file: dict[str, list] = {}
    for r in rows:
        by_file.setdefault(r["file_name"], []).append((r["line_no"], r["line"]))
    out = {}
    for name, lines in by_file.items():
        lines.sort()
        header = next(csv.reader([lines[0][1]]))
        for line_no, line in lines[1:]:
            if line == "":
                continue
            fields = next(csv.reader([line]))
            values = []
            for h in CSV_HEADERS:
                v = fields[header.index(h)] if h in header and header.index(h) < len(fields) else ""
                values.append("" if v in NA_WORDS else v.strip(WS))
            out[(name, line_no)] = tuple(values)
    return out


def test_csv_lines_match_python_csv(spark, odd_dir):
    lines = read_table(spark, odd_dir, "feed_csv_lines")
    expected = _brute_force_csv(lines.collect())
    got = {
        (r["file_name"], r["line_no"]): tuple(r[c] for c in FEED_TEXT_COLUMNS)
        for r in parse_csv_lines(lines).collect()
    }
    assert got == expected


def test_csv_edge_lines(spark):
    # Invented lines for the test: a renamed header, an extra column, a short line,
    # NA words, a quoted comma and a doubled quote.
    header_a = ",".join(CSV_HEADERS).replace("Area (sqft)", "Area (Sqft)") + ",Open House"
    header_b = ",".join(h for h in CSV_HEADERS if h != "Lot Size")
    rows = [
        ("a.csv", 1, header_a),
        ("a.csv", 2, '"$1,000"," 1 Ash St, Alton ",Alton,02134,MA,2 bds,1 ba,900 sqft,1 acres,1999,5,Condo,M1,"Al ""Q"" B",Sold,u,Sat'),
        ("a.csv", 3, ""),
        ("a.csv", 4, "N/A,NULL, nan ,x"),
        ("b.csv", 1, header_b),
        ("b.csv", 2, "5,Elm,Brook,10001,NY,1 bds,1 ba,,1970,3,Land,M2,Bo,Active,v"),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    got = {(r["file_name"], r["line_no"]): r.asDict() for r in parse_csv_lines(lines).collect()}
    assert set(got) == {("a.csv", 2), ("a.csv", 4), ("b.csv", 2)}
    a2 = got[("a.csv", 2)]
    assert a2["price"] == "$1,000" and a2["address"] == "1 Ash St, Alton"
    assert a2["area"] == "" and a2["lot_size"] == "1 acres"
    assert a2["listing_agent"] == 'Al "Q" B' and a2["listing_url"] == "u"
    a4 = got[("a.csv", 4)]
    assert (a4["price"], a4["address"], a4["city"], a4["zipcode"]) == ("", "", "nan", "x")
    assert all(a4[c] == "" for c in FEED_TEXT_COLUMNS[4:])
    b2 = got[("b.csv", 2)]
    assert b2["lot_size"] == "" and b2["year_built"] == "1970" and b2["listing_url"] == "v"


def test_csv_files_round_trip(spark, sf_small):
    lines = read_table(spark, sf_small, "feed_csv_lines")
    folder = tempfile.mkdtemp(prefix="estatefold-csv-")
    by_file: dict[str, list] = {}
    for r in lines.collect():
        by_file.setdefault(r["file_name"], []).append((r["line_no"], r["line"]))
    for name, items in by_file.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
            fh.write("".join(line + "\n" for _, line in sorted(items)))
    back = read_csv_files(spark, folder)
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in lines.collect())


def test_positional_json_matches_python_json(spark, odd_dir):
    docs = read_table(spark, odd_dir, "feed_json_docs")
    expected, bad = {}, set()
    for r in docs.collect():
        try:
            data = json.loads(r["body"])
        except ValueError:
            bad.add((r["file_name"], None))
            continue
        for i, rec in enumerate(data):
            if rec is None or len(rec) != 16:
                bad.add((r["file_name"], i))
            else:
                expected[(r["file_name"], i)] = tuple("" if v is None else str(v) for v in rec)
    records, quarantine = parse_positional_json(docs)
    got = {(r["file_name"], r["position"]): tuple(r[c] for c in FEED_TEXT_COLUMNS) for r in records.collect()}
    assert got == expected
    assert {(r["file_name"], r["position"]) for r in quarantine.collect()} == bad


def test_export_round_trip_keeps_order(spark, sf_small):
    out = tempfile.mkdtemp(prefix="estatefold-json-")
    rows = io_jobs.export_feed_json(spark, sf_small, out_dir=out + "/x").collect()
    counts = {r["export"]: r["records"] for r in rows}
    shards = sorted(glob.glob(out + "/x/full/shard=*/*.txt"))
    records = []
    for path in shards:
        with open(path, encoding="utf-8") as fh:
            records += json.loads(fh.read())
    expected = (
        io_jobs.normalize_text(io_jobs.distinct_records(read_table(spark, sf_small, "listing_feed")))
        .orderBy("row_ord")
        .select(*FEED_TEXT_COLUMNS)
        .collect()
    )
    assert records == [list(r) for r in expected]
    assert counts == {"full": len(expected), "subset": min(12, len(expected))}
    subset = glob.glob(out + "/x/subset/*.txt")
    with open(subset[0], encoding="utf-8") as fh:
        assert json.loads(fh.read()) == records[:12]


def test_export_small_shards_and_empty_input(spark):
    # Invented records, one with non-ASCII text that must stay unescaped.
    rows = [(i, f"r{i}", "Zoë" if i == 3 else "x") for i in range(7)]
    df = spark.createDataFrame(rows, "k long, a string, b string")
    out = tempfile.mkdtemp(prefix="estatefold-json-")
    assert write_positional_json(df, ["k"], out + "/s", ["a", "b"], shard_records=3, subset_records=12) == (7, 7)
    shards = sorted(glob.glob(out + "/s/full/shard=*/*.txt"))
    assert len(shards) == 3
    text = "".join(open(p, encoding="utf-8").read() for p in shards)
    assert "Zoë" in text
    merged = [rec for p in shards for rec in json.loads(open(p, encoding="utf-8").read())]
    assert merged == [[f"r{i}", "Zoë" if i == 3 else "x"] for i in range(7)]
    empty = df.where("k < 0")
    assert write_positional_json(empty, ["k"], out + "/e", ["a", "b"]) == (0, 0)
    for part in ("full/shard=*", "subset"):
        files = glob.glob(f"{out}/e/{part}/*.txt")
        assert [json.loads(open(p).read()) for p in files] == [[]]


def test_positional_json_files_read_like_the_table(spark, odd_dir):
    docs = read_table(spark, odd_dir, "feed_json_docs")
    folder = tempfile.mkdtemp(prefix="estatefold-jsonfiles-")
    for r in docs.collect():
        with open(os.path.join(folder, r["file_name"]), "w", encoding="utf-8") as fh:
            fh.write(r["body"])
    from_files = read_positional_json_files(spark, folder)
    assert sorted(tuple(r) for r in from_files.collect()) == sorted(tuple(r) for r in docs.collect())
    records, quarantine = parse_positional_json(from_files)
    expected, expected_bad = parse_positional_json(docs)
    assert sorted(tuple(r) for r in records.collect()) == sorted(tuple(r) for r in expected.collect())
    assert quarantine.count() == expected_bad.count()


def test_positional_json_is_strict_and_keeps_good_records(spark):
    record = [str(i) for i in range(16)]
    good = json.dumps([record])
    bodies = {
        "trailing": good + " x", "two": good + good, "single-quotes": good.replace('"', "'"), "object": '{"a": 1}',
        "stray": json.dumps([record, 7, record[:3], None, record]), "good": good,
    }
    docs = spark.createDataFrame(list(bodies.items()), "file_name string, body string")
    records, quarantine = parse_positional_json(docs)
    assert sorted((r.file_name, r.position) for r in records.collect()) == [("good", 0), ("stray", 0), ("stray", 4)]
    bad = {(r.file_name, r.position) for r in quarantine.collect()}
    assert bad == {("trailing", None), ("two", None), ("single-quotes", None), ("object", None), ("stray", 1), ("stray", 2), ("stray", 3)}


def test_bodies_that_are_not_one_json_array_give_no_records(spark):
    """Invented bodies, deliberately corrupted: each holds a whole record, but is not valid JSON."""
    record = json.dumps([["v"] * 16])
    broken = [record + "}", record + "} junk", record + ', "x": 1', record + ", []", record + "]", record[:-1], "[" + record, record + " x", "", "{}", "null"]
    docs = spark.createDataFrame([(f"{i}.json", body) for i, body in enumerate([*broken, record, f" {record}\n", "[]"])], "file_name string, body string")
    records, quarantine = parse_positional_json(docs)
    assert sorted(r.file_name for r in records.collect()) == [f"{len(broken)}.json", f"{len(broken) + 1}.json"]
    assert {r.file_name for r in quarantine.collect() if r.position is None} == {f"{i}.json" for i in range(len(broken))}
