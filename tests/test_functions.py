"""Literal cases for the column functions and record repair: each input row is built here, with its
expected value worked out by hand."""

import pytest

from refinery.functions.buckets import buckets_for_range, range_bucket
from refinery.functions.numbers import parse_int, parse_truncated_int
from refinery.functions.text import clean_title
from refinery.operators.locations import build_country_lookup, ConflictingLookupError, locate_readers
from refinery.operators.records import clean_books, is_shifted, is_suspect_title
from refinery import presets

# Titles made up for the test, deliberately mis-encoded and messy.
TITLES = [
    ("Plain Title", "Plain Title"),
    ("Salt &amp; Stone", "Salt & Stone"),
    ("Night/Day", "Night, Day"),
    ("Either / Or", "Either , Or"),
    ("  Two   Gaps\nHere ", "Two Gaps Here"),
    ('The \\"Quoted\\" One', "The Quoted One"),
    ("CafÃ© EspaÃ±a", "Café España"),
    ("CanciÃ³n mÃ¡s", "Canción más"),
    ("Ã?Â©tude", "étude"),
    ("PÃ?Â¨re", "Pà¨re"),
    ("PerÃ²", "Perí²"),
    ("Perí² caffí¨ cittí¡", "Però caffè città"),
    ("SÃO PAULO", "SíO PAULO"),
    ("A &amp;amp; B &lt;", "A &amp; B &lt;"),
    ("\t\x0b\x0cx\r\n", "x"),
    (None, None),
]


def test_clean_title(spark):
    df = spark.createDataFrame([(a,) for a, _ in TITLES], "t string")
    got = [r[0] for r in df.select(clean_title("t")).collect()]
    assert got == [b for _, b in TITLES]


# Age texts made up for the test, with the value, anomaly flag and age band each should give.
AGES = [
    ("34.0", 34, 0, 30), ("59.9", 59, 0, 50), ("4", 4, 1, 0), ("5", 5, 0, 0), ("100", 100, 0, -10),
    ("101.0", 101, 1, -10), ("-1", -1, 1, -10), ("NULL", None, 0, None), ("abc", None, 0, None),
    (None, None, 0, None), ("NaN", None, 0, None), ("1e20", None, 0, None), ("0", 0, 1, 0),
    (" 42 ", 42, 0, 40), ("34,5", None, 0, None), ("-0.5", 0, 1, 0), ("2147483647", None, 0, None),
    ("Infinity", None, 0, None), ("34f", None, 0, None),
]


def test_ages(spark):
    from refinery.functions.numbers import flag_out_of_range

    df = spark.createDataFrame([(a,) for a, *_ in AGES], "a string").select(parse_truncated_int("a").alias("age"))
    df = df.select(
        "age", flag_out_of_range("age", 5, 100).alias("anomaly"), range_bucket("age", presets.READER_AGE_BANDS).alias("b")
    )
    assert [tuple(r) for r in df.collect()] == [(b, c, d) for _, b, c, d in AGES]


def test_parse_int_is_strict(spark):
    vals = ["1999", "+5", "-12", "1999.0", "n.d.", "", " 1999", "1999\n", "19xx", "99999999999", None]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = [r[0] for r in df.select(parse_int("v")).collect()]
    assert got == [1999, 5, -12, None, None, None, None, None, None, None, None]


# Book records made up for the test, some deliberately slid one field left.
BOOKS = [
    # title, author, year, publisher, small, medium, large -> the same seven fields after repair
    ('Field Notes\\";Jo Park"', "2003", "Acme", "S", "M", "L", None,
     ("Field Notes", 'Jo Park"', 2003, "Acme", "M", "L", "L")),
    ('Yes";No', "Ann Lee", "2000", "Acme", "S", "M", "L", ("Yes;No", "Ann Lee", 2000, "Acme", "S", "M", "L")),
    ("Reader", "1984", "1800", "Acme", "S", "M", "L", ("Reader", "1984", 1800, "Acme", "S", "M", "L")),
    ("Undated", "Ann Lee", "0", None, "S", "M", "L", ("Undated", "Ann Lee", 0, None, "S", "M", "L")),
    ("No Date", "Ann Lee", "n.d.", "Acme", "S", "M", "L", ("No Date", "Ann Lee", None, "Acme", "S", "M", "L")),
    (None, "1999", "Pub", "S", "M", "L", None, (None, None, 1999, "Pub", "M", "L", "L")),
    ('A";B";C', "2010", "P", "S", "M", "L", None, ("A", "B", 2010, "P", "M", "L", "L")),
]


def test_shift_repair_and_cleaning(spark):
    rows = [("isbn",) + tuple(r[:7]) for r in BOOKS]
    df = spark.createDataFrame(rows, presets.BOOKS_SCHEMA)
    out = clean_books(df).select(
        "title", "author", "year", "publisher", "image_url_small", "image_url_medium", "image_url_large"
    )
    assert [tuple(r) for r in out.collect()] == [r[7] for r in BOOKS]
    flags = df.select(is_suspect_title(), is_shifted()).collect()
    assert [tuple(r) for r in flags] == [
        (True, True), (True, False), (False, False), (False, False), (False, False), (None, True), (True, True)
    ]


# Locations made up for the test, with the country, city and region each should give.
LOCATIONS = [
    ("austin, texas, usa", "USA", "Austin", "Texas"),
    ("nyc, ny, u.s.a.", "USA", "NYC", "NY"),
    ("leeds,yorkshire,england", "UK", "Leeds", "Yorkshire"),
    ("lyon, france", "France", "Lyon", "Lyon"),
    ("canada", "Canada", "Canada", "Unknown"),
    ("12 elm st, dayton, ohio, united states", "USA", "Dayton", "Ohio"),
    ("12 elm st, dayton, us", "USA", "Dayton", "Dayton"),
    ("75001, france", "France", "75001", "75001"),
    ("n/a, n/a, n/a", "Unknown", "Unknown", "Unknown"),
    ("porto, norte,", "Unknown", "Porto", "Norte"),
    ("atlanta, georgia", "Georgia", "Atlanta", "Atlanta"),
    ('WINSTON-SALEM , north carolina, USA"', "USA", "Winston-salem", "North Carolina"),
    ("soho, london, greater london, uk", "UK", "Soho", "Greater London"),
    ("köln, nrw, deutschland", "Unknown", "Köln", "Nrw"),
    (", , u.a.e", "UAE", "Unknown", "Unknown"),
    (None, "Unknown", "Unknown", "Unknown"),
    ("", "Unknown", "Unknown", "Unknown"),
]

# A small alias table made up for the test, with repeated rows and case and space variants.
ALIASES = [
    ("usa", "USA"), ("USA", "USA"), (" u.s.a. ", "USA"), ("us", "USA"), ("united states", "USA"),
    ("england", "UK"), ("uk", "UK"), ("France", "France"), ("canada", "Canada"), ("Georgia", "Georgia"),
    ("u.a.e", "UAE"), ("u.a.e", "UAE"),
]


def test_locations(spark):
    lookup = build_country_lookup(spark.createDataFrame(ALIASES, "alias string, country string"))
    keys = {r["raw_name"]: r["clean_country"] for r in lookup.collect()}
    assert keys["u.s.a."] == "USA" and len(keys) == len(set(keys))
    df = spark.createDataFrame([(i, loc) for i, (loc, *_) in enumerate(LOCATIONS)], "user_id long, location string")
    out = locate_readers(df, lookup).orderBy("user_id").select("country", "city", "region")
    assert [tuple(r) for r in out.collect()] == [tuple(x[1:]) for x in LOCATIONS]


def test_conflicting_aliases_fail(spark):
    aliases = spark.createDataFrame([("Georgia", "Georgia"), ("georgia ", "USA")], "alias string, country string")
    with pytest.raises(ConflictingLookupError):
        build_country_lookup(aliases)


def test_buckets(spark):
    years = [1799, 1800, 1809, 1999, 2029, 2030, 0, None]
    df = spark.createDataFrame([(y,) for y in years], "year int")
    got = [r[0] for r in df.select(range_bucket("year", presets.BOOKS_DECADES)).collect()]
    assert got == [1790, 1800, 1800, 1990, 2020, 1790, 1790, None]
    assert buckets_for_range(presets.BOOKS_DECADES, 1990, 1999) == ([1990], False)
    assert buckets_for_range(presets.BOOKS_DECADES, 2025, 2040) == ([2020], True)
    assert buckets_for_range(presets.READER_AGE_BANDS, 18, 29) == ([10, 20], False)


def test_builtin_country_dimension(spark):
    from refinery.operators.locations import builtin_country_aliases

    lookup = build_country_lookup(builtin_country_aliases(spark))
    rows = {r["raw_name"]: r["clean_country"] for r in lookup.collect()}
    assert len(rows) == 192 and len(set(rows.values())) == 177
    assert rows["u.s.a."] == "USA" and rows["england"] == "UK" and rows["bosnia and herzegovina"] == "Bosnia And Herzegovina"
    assert rows["burma"] == "Burma" and rows["myanmar"] == "Myanmar"
