"""Export files against Python's csv module, published table layouts, and the refresh report."""

import csv
import glob
import io
import os
import re

import pytest
from pyspark.sql import functions as F

from oracle import assert_same_rows, duck
from refinery import presets
from refinery.plans import exports, publishing, staging
from refinery.plans.publishing import refresh_from_exports
from refinery.sources.csv import _joiner, land_exports, land_joined_exports, read_csv_typed, read_landed_exports
from refinery.sources.tables import read_table
from refinery.workspace import new_run_dir


def _records(sf_dir, dataset):
    rows = duck(sf_dir).execute(
        f"SELECT export_id, content FROM csv_exports WHERE dataset = '{dataset}' ORDER BY export_id"
    ).fetchall()
    out = []
    for export_id, content in rows:
        recs = [r for r in csv.reader(io.StringIO(content, newline="")) if r != []]
        header, body = recs[0], recs[1:]
        out.extend((export_id, len(header), r) for r in body)
    return out


def _field(r, i):
    return r[i] if i < len(r) and r[i] != "" else None


def _as_int(v, bits):
    if v is None or not re.fullmatch(r"[+-]?[0-9]+", v):
        return None
    n = int(v)
    return n if -(2 ** (bits - 1)) <= n < 2 ** (bits - 1) else None


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_export_readers_match_python_csv(spark, data_root, folder):
    sf_dir = os.path.join(data_root, folder)
    books = [tuple(_field(r, i) for i in range(8)) for _, _, r in _records(sf_dir, "books")]
    assert_same_rows(map(tuple, exports.read_book_exports(spark, sf_dir).collect()), books)
    users = [(_as_int(_field(r, 0), 64), _field(r, 1), _field(r, 2)) for _, _, r in _records(sf_dir, "users")]
    assert_same_rows(map(tuple, exports.read_reader_exports(spark, sf_dir).collect()), users)
    ratings = [(_as_int(_field(r, 0), 64), _field(r, 1), _as_int(_field(r, 2), 32)) for _, _, r in _records(sf_dir, "ratings")]
    assert_same_rows(map(tuple, exports.read_rating_exports(spark, sf_dir).collect()), ratings)


def test_many_small_exports_are_read_from_few_files(spark, tmp_path):
    # Made-up ratings, one per export.
    content = F.concat(F.lit("User-ID,ISBN,Book-Rating\n"), "id", F.lit(',"é, ""x""",5'))
    rows = spark.range(300).select(F.col("id").alias("export_id"), F.lit("ratings").alias("dataset"), content.alias("content"))
    rows.write.parquet(f"{tmp_path}/csv_exports.parquet")
    records = exports.read_rating_exports(spark, str(tmp_path))
    assert len(records.inputFiles()) < 100
    assert sorted(map(tuple, records.collect())) == [(n, 'é, "x"', 5) for n in range(300)]


def test_joined_exports_keep_the_records_of_each(spark):
    # Made-up and partly broken on purpose: open and stray quotes, other headers and line breaks, no records.
    header = "User-ID,Location,Age\n"
    contents = [
        header + '1,"a\nb, ""c""",20',
        header + '2,"never closed,30\n3,x,4\n',
        header + '4,5" tall,"30"\n\n5,short\n6,"q" after,7\n',
        header + '7,x"y,"open\n8,z,1',
        header + '9,ends in a quote,""',
        header,
        header.strip(),
        "",
        "\n" + header + "10,after a blank line,1\n",
        'id,"two\nlines",age\n11,x,1\n',
        "id,place,age\n12,other header,1,long\n",
    ]
    contents += [text.replace("\n", line_break) for text in contents for line_break in ("\r\n", "\r")]
    contents += [header + "13,mixed\r,1\r\n14,x,2\r", header.replace("\n", "\r\n") + "15,mixed\n16,x,2\r"]
    rows = [(n, "users", text) for n, text in enumerate(contents * 2)]
    table = spark.createDataFrame(rows, "export_id long, dataset string, content string").coalesce(1)
    run = new_run_dir(spark, "joined_exports")
    apart = read_landed_exports(spark, land_exports(table, "users", f"{run}/apart"), presets.READERS_SCHEMA)
    joined = read_csv_typed(spark, land_joined_exports(table, "users", f"{run}/joined"), presets.READERS_SCHEMA)
    assert_same_rows(map(tuple, joined.collect()), map(tuple, apart.collect()))
    # The same within one task, where every text meets all others.
    texts = list(_joiner()([(text,) for text in contents * 2]))
    assert len(texts) < len(rows)
    spark.createDataFrame(texts, "content string").write.option("maxRecordsPerFile", 1).text(f"{run}/one_task")
    assert_same_rows(map(tuple, read_csv_typed(spark, f"{run}/one_task", presets.READERS_SCHEMA).collect()), map(tuple, apart.collect()))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_export_audit_matches_python_csv(spark, data_root, folder):
    sf_dir = os.path.join(data_root, folder)
    expected = {}
    for dataset, numeric in (("books", ()), ("users", (0,)), ("ratings", (0, 2))):
        for export_id, width, r in _records(sf_dir, dataset):
            e = expected.setdefault(export_id, [export_id, dataset, 0, 0, 0, 0])
            e[2] += 1
            e[3] += len(r) < width
            e[4] += len(r) > width
            e[5] += any(p < len(r) and r[p] != "" and not re.fullmatch(r"[+-]?[0-9]+", r[p]) for p in numeric)
    for export_id, dataset in duck(sf_dir).execute("SELECT export_id, dataset FROM csv_exports").fetchall():
        expected.setdefault(export_id, [export_id, dataset, 0, 0, 0, 0])
    assert_same_rows(map(tuple, exports.export_file_audit(spark, sf_dir).collect()), [tuple(v) for v in expected.values()])


def test_export_books_csv_round_trip(spark, sf_small):
    out = exports.export_books_csv(spark, sf_small)
    assert [f.name for f in out.schema.fields] == [f.name for f in presets.BOOKS_SCHEMA.fields]
    assert dict(out.dtypes)["year"] == "int"
    raw = [r for _, _, r in _records(sf_small, "books")]
    assert out.count() == len(raw)
    # ISBNs keep their text exactly, leading zeros and letters included.
    assert sorted(x for x in (r[0] for r in raw) if x) == sorted(r[0] for r in out.select("isbn").collect() if r[0])


def test_published_books_layout_and_pruning(spark, sf_small):
    table = publishing.publish_books(spark, sf_small)
    staged = staging.staged_books_from(spark, sf_small).drop("ingested_at")
    assert table.count() == staged.count()
    location = table.inputFiles()[0].split("/year_bucket=")[0].replace("file:", "")
    folders = sorted(os.path.basename(p) for p in glob.glob(os.path.join(location, "year_bucket=*")))
    assert "year_bucket=__HIVE_DEFAULT_PARTITION__" in folders and "year_bucket=1790" in folders
    for path in glob.glob(os.path.join(location, "year_bucket=*", "*.parquet")):
        authors = [a for a in spark.read.parquet(path).select("author").toPandas()["author"] if a is not None]
        assert authors == sorted(authors)
    ranged = publishing.books_in_year_range(spark, sf_small)
    plan = ranged._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "1990" in plan
    years = [r[0] for r in ranged.select("year").collect()]
    assert years and all(1990 <= y <= 1999 for y in years)
    wide = publishing.read_range(spark, publishing.BOOKS_TABLE, presets.BOOKS_DECADES, 2025, 2040)
    expected = spark.table(publishing.BOOKS_TABLE).where("year BETWEEN 2025 AND 2040").count()
    assert wide.count() == expected


def test_publish_replaces_layout(spark, sf_small):
    yearly = publishing.publish_books_yearly(spark, sf_small)
    assert dict(yearly.dtypes)["year"] == "int" and dict(yearly.dtypes)["year_bucket"] == "int"
    buckets = {r[0] for r in yearly.select("year_bucket").distinct().collect()}
    assert 1799 in buckets and all(b is None or b == 1799 or 1800 <= b < 2030 for b in buckets)
    readers = publishing.readers_in_age_range(spark, sf_small)
    assert all(18 <= r[0] <= 29 for r in readers.select("age").collect())


def test_refresh_isolates_a_failing_table(spark, sf_small):
    run = new_run_dir(spark, "refresh_test")
    report = {r["table_name"]: r for r in publishing.refresh_catalogue(spark, sf_small).collect()}
    assert all(report[t]["status"] == "ok" for t in ("books", "readers", "ratings"))
    assert report["books"]["rows_staged"] == report["books"]["rows_published"] == len(_records(sf_small, "books"))
    before = spark.table(publishing.READERS_TABLE).count()
    # Made-up alias rows for the test: one key naming two countries makes the readers stage fail.
    bad_aliases = spark.createDataFrame([("georgia", "Georgia"), ("Georgia ", "USA")], "alias string, country string")
    report = {r["table_name"]: r for r in refresh_from_exports(spark, sf_small, bad_aliases, run).collect()}
    assert report["readers"]["status"] == "failed" and report["readers"]["rows_published"] is None
    assert report["books"]["status"] == "ok" and report["ratings"]["status"] == "ok"
    assert spark.table(publishing.READERS_TABLE).count() == before


def test_refresh_from_csv_paths_into_a_named_database(spark, tmp_path):
    # Made-up catalogue files for the test.
    aliases = spark.createDataFrame([("usa", "USA")], "alias string, country string")

    def csv(name, *lines):
        (tmp_path / name).write_text("\n".join(lines) + "\n")
        return str(tmp_path / name)

    books = csv("books.csv", "ISBN,Title,Author,Year,Publisher,S,M,L", '1,"One, again",A,1999,P,s,m,l', "2,Two,B,2001,P,s,m,l")
    readers = csv("readers.csv", "User-ID,Location,Age", '1,"x, y, usa",30')
    ratings = csv("ratings.csv", "User-ID,ISBN,Book-Rating", "1,1,5", "1,2,7", "1,3,0")
    places = (aliases, str(tmp_path / "staging"), str(tmp_path / "warehouse"), "second_shop")
    first = publishing.refresh_from_csv(spark, books, readers, ratings, *places).collect()
    assert [(r.table_name, r.status, r.rows_published) for r in first] == [("books", "ok", 2), ("readers", "ok", 1), ("ratings", "ok", 3)]

    fewer = csv("fewer.csv", "ISBN,Title,Author,Year,Publisher,S,M,L", "9,Nine,C,2009,P,s,m,l")
    second = publishing.refresh_from_csv(spark, fewer, str(tmp_path / "missing.csv"), ratings, *places).collect()
    assert [(r.table_name, r.status) for r in second] == [("books", "ok"), ("readers", "failed"), ("ratings", "ok")]
    assert [r.isbn for r in spark.table(f"second_shop.{publishing.BOOKS_TABLE}").collect()] == ["9"]
    assert spark.table(f"second_shop.{publishing.READERS_TABLE}").count() == 1


_DECADE_SQL = (
    "CASE WHEN year IS NULL THEN NULL WHEN year >= 1800 AND year < 2030 "
    "THEN 1800 + 10 * floor((year - 1800) / 10) ELSE 1790 END::BIGINT"
)


def test_published_values_equal_staged_values(spark, sf_odd):
    from oracle import check_against_sql
    from refinery.plans.readers import STAGED_READERS_SQL

    books = publishing.publish_books(spark, sf_odd).drop("ingested_at")
    check_against_sql(books, sf_odd, f"SELECT *, {_DECADE_SQL} AS year_bucket FROM ({staging.STAGED_BOOKS_SQL})")
    in_range = publishing.read_range(spark, publishing.BOOKS_TABLE, presets.BOOKS_DECADES, 1990, 1999).drop("ingested_at")
    check_against_sql(
        in_range, sf_odd,
        f"SELECT *, {_DECADE_SQL} AS year_bucket FROM ({staging.STAGED_BOOKS_SQL}) WHERE year BETWEEN 1990 AND 1999",
    )
    readers = publishing.publish_readers(spark, sf_odd).drop("ingested_at")
    check_against_sql(
        readers, sf_odd,
        "SELECT user_id, location, age::BIGINT, age_anomaly::BIGINT, city, region, country, "
        "CASE WHEN age IS NULL THEN NULL WHEN age >= 0 AND age < 100 THEN 10 * floor(age / 10) ELSE -10 END::BIGINT "
        f"FROM ({STAGED_READERS_SQL})",
    )
    ratings = publishing.publish_ratings(spark, sf_odd).drop("ingested_at")
    check_against_sql(ratings, sf_odd, "SELECT user_id, isbn, book_rating::BIGINT FROM rating_records")


def test_exported_books_equal_cleaned_export_records(spark, sf_odd):
    from refinery.operators.records import clean_books

    got = exports.export_books_csv(spark, sf_odd)
    cleaned = clean_books(exports.read_book_exports(spark, sf_odd))
    # CSV cannot tell an empty string from NULL: both read back as NULL.
    expected = cleaned.select(
        *[F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) if t == "string" else F.col(c) for c, t in cleaned.dtypes]
    )
    assert_same_rows(map(tuple, got.collect()), map(tuple, expected.collect()))


def test_age_range_and_yearly_layout_values(spark, sf_odd):
    from oracle import check_against_sql
    from refinery.plans.readers import STAGED_READERS_SQL

    readers = publishing.readers_in_age_range(spark, sf_odd).drop("ingested_at")
    check_against_sql(
        readers, sf_odd,
        "SELECT user_id, location, age::BIGINT, age_anomaly::BIGINT, city, region, country, "
        "(10 * floor(age / 10))::BIGINT FROM (" + STAGED_READERS_SQL + ") WHERE age BETWEEN 18 AND 29",
    )
    yearly = publishing.publish_books_yearly(spark, sf_odd).drop("ingested_at")
    check_against_sql(
        yearly, sf_odd,
        "SELECT *, CASE WHEN year IS NULL THEN NULL WHEN year >= 1800 AND year < 2030 THEN year ELSE 1799 END "
        "FROM (" + staging.STAGED_BOOKS_SQL + ")",
    )


def test_csv_dialect_cases(spark, tmp_path):
    from refinery.sources.csv import read_csv_typed

    # A file made up for the test: quoted line break, empty quoted field, bad and short and long
    # records, doubled quotes, a non-integer rating and a shifted-title spelling.
    text = (
        "a,b,c\n"
        '1,"p\nq",3\n'
        '2,"",4\n'
        "bad,w,5\n"
        "3,s\n"
        "4,l,6,7\n"
        '5,"he said ""hi""",8.0\n'
        '7,"left\\"";right""",9\n'
    )
    (tmp_path / "cases.csv").write_text(text)
    df = read_csv_typed(spark, str(tmp_path), "a long, b string, c int")
    got = [tuple(r) for r in df.collect()]
    assert sorted(got, key=repr) == sorted(
        [
            (1, "p\nq", 3),
            (2, None, 4),
            (None, "w", 5),
            (3, "s", None),
            (4, "l", 6),
            (5, 'he said "hi"', None),
            (7, 'left\\";right"', 9),
        ],
        key=repr,
    )


def test_inferred_types_follow_the_values(spark, tmp_path):
    from refinery.sources.csv import read_csv_by_header

    (tmp_path / "books.csv").write_text('ISBN,Year,Price,Title\n0195153448,2002,1.5,"A ""quoted""\nname"\n0002005018,,2,7\n')
    inferred = dict(read_csv_by_header(spark, str(tmp_path), infer_types=True).dtypes)
    assert inferred == {"ISBN": "int", "Year": "int", "Price": "double", "Title": "string"}
    kept = read_csv_by_header(spark, str(tmp_path))
    assert set(dict(kept.dtypes).values()) == {"string"} and kept.first()["ISBN"] == "0195153448"
