"""Listing files to the universe: decoding, field shifting, quarantine, benchmark rows.

The listing files here are made up for the test.
"""
import datetime as dt

from nordscreen.operators.universe import (
    listing_membership,
    listing_source_diff,
    listing_tsv_scan,
    listing_universe_parts,
    symbol_to_ticker,
    universe_sources_merged,
)

TS = dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc)


def files(spark, rows):
    return spark.createDataFrame([(s, b, TS) for s, b in rows], "source string, body binary, landed_at timestamp")


def test_decode_shift_and_quarantine(spark):
    body_sto = ("﻿Name\tSymbol\tCurrency\tISIN\tSector\r\n"
                "Alfa AB\tAAA B\tSEK\tSE01\tTech\r\n"
                "\t\t\r\n"
                "\tBBB\tSEK\tSE02\tTech\n"
                "Short AB\tCCC\tSEK\n").encode("utf-8") + b"Caf\xe9 AB\tDDD\tEUR\tFI03\tFood\n"
    body_osl = "Norsk ASA\tOSE: NOR\t\t\tEnergy\nOnly\n".encode("utf-8")
    df = files(spark, [("l/stockholm_1.txt", body_sto), ("l/oslo_2.txt", body_osl), ("l/notes.csv", b"x;y\n")])
    tsv = {(r.source, r.row_no): r.fields for r in listing_tsv_scan(df).collect()}
    assert tsv[("l/stockholm_1.txt", 0)][0] == "﻿Name"
    assert tsv[("l/stockholm_1.txt", 2)] == ["BBB", "SEK", "SE02", "Tech"]
    assert tsv[("l/stockholm_1.txt", 4)][0] == "Caf AB"
    assert not any(s.endswith(".csv") for s, _ in tsv)
    universe, rejects = listing_universe_parts(df)
    u = {(r.source, r.row_no): r for r in universe.collect()}
    assert u[("l/stockholm_1.txt", 1)].symbol == "AAA-B.ST" and u[("l/stockholm_1.txt", 1)].ticker == "SE01"
    assert u[("l/stockholm_1.txt", 4)].symbol == "DDD.HE"
    assert u[("l/oslo_2.txt", 0)].ticker == "XOSL:NOR" and u[("l/oslo_2.txt", 0)].currency is None
    bench = [r for r in u.values() if r.is_benchmark]
    assert sorted((r.source, r.row_no, r.symbol) for r in bench) == [
        ("l/oslo_2.txt", 2, "^GDAXI"), ("l/stockholm_1.txt", 5, "^GDAXI")]
    quarantined = sorted((r.source, r.row_no) for r in rejects.collect())
    assert quarantined == [("l/oslo_2.txt", 1), ("l/stockholm_1.txt", 3)]


def test_pages_and_files_side_by_side(spark):
    schema = "row_no int, name string, ticker string, symbol string, currency string, is_benchmark boolean"
    bench = (9, None, None, "^GDAXI", None, True)
    page_rows = [("p", 0, "A", "T1", "S1", None, False), ("p", 1, "B", "T2", "S2", None, False),
                 ("p", 2, "B", "T2", "S0", None, False), ("p", *bench)]
    file_rows = [("f", 0, "A", "T1", "S1", None, False), ("f", 1, "B", "T2", "S2", None, False),
                 ("f", 2, "B", "T2", "S2", None, False), ("f", 3, "C", "T3", "S3", None, False), ("f", *bench)]
    pages = spark.createDataFrame(page_rows, "url string, " + schema)
    listed = spark.createDataFrame(file_rows, "source string, " + schema)
    assert sorted(map(tuple, listing_source_diff(pages, listed).collect())) == [
        ("T2", True, True, ["S0", "S2"], ["S2"]), ("T3", False, True, [], ["S3"])]
    assert sorted(map(tuple, symbol_to_ticker(listed).collect())) == [("S1", "T1"), ("S2", "T2"), ("S3", "T3")]
    merged = universe_sources_merged(pages, listed).collect()
    assert sorted(map(tuple, merged), key=repr) == sorted((("pages", *r) for r in page_rows), key=repr)
    # Pages that name no company leave the choice to the files.
    merged = universe_sources_merged(pages.filter("is_benchmark"), listed).collect()
    assert sorted(map(tuple, merged), key=repr) == sorted((("files", *r) for r in file_rows), key=repr)


def test_genuine_replacement_characters_stay(spark):
    body = "A\ufffdB AB\tAB\n".encode() + b"C\xff\xfeD\xe2\x82\tCD\n"
    got = listing_tsv_scan(files(spark, [("l/stockholm_1.txt", body)])).orderBy("row_no").collect()
    assert [r.fields for r in got] == [["A\ufffdB AB", "AB"], ["CD", "CD"]]


def page(*companies):
    rows = "".join(f"<tr><td>{t}</td><td>{t}</td><td>SEK</td><td>{t}</td><td>x</td></tr>" for t in companies)
    return f"<table id='listedCompanies'><tr><th>Name</th></tr>{rows}</table>"


def test_membership_over_successive_pages(spark):
    one, two = "https://x/stockholm", "https://x/oslo"
    fetches = {one: [page("A", "B", "B"), None, page("A&nbsp;", "C"), page("", ""), page("A ", "B", "C"), page("A ", "C")],
               two: [page("OSE: A"), page("OSE: A")]}
    rows = [(u, TS + dt.timedelta(days=i), html) for u, pages in fetches.items() for i, html in enumerate(pages)]
    df = spark.createDataFrame(rows + rows[:2], "url string, fetched_at timestamp, html string")
    got = {(r.url, r.ticker, (r.valid_from.day, r.valid_to and r.valid_to.day)) for r in listing_membership(df).collect()}
    # Fetches 2 and 4 (2 and 4 December) name no company and are skipped.
    assert got == {(one, "A", (1, 3)), (one, "B", (1, 3)), (one, "A ", (3, None)), (one, "C", (3, None)), (one, "B", (5, 6)),
                   (two, "XOSL:A", (1, None))}
    assert listing_membership(df.limit(0)).count() == 0
