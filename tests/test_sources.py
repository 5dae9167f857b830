"""Readers of the delivered text formats."""

from pyspark.sql import functions as F

from reelstats.operators import prepare
from reelstats.sources.delimited import scan_delimited, scan_lines, scan_zip_csv


def write(path, text, encoding="utf-8"):
    with open(path, "w", encoding=encoding) as f:
        f.write(text)
    return str(path)


def test_scan_delimited_types_and_bad_fields(spark, tmp_path):
    # Made-up catalogue lines, including a title that starts with a quote.
    path = write(tmp_path / "movies.dat",
                 '1::Harbor Lights (1995)::Comedy|Drama\n'
                 '2::"Quoted" Title (1980)::Action\n'
                 'x3::Bad Id (1990)::Drama\n')
    rows = scan_delimited(spark, path, "movies", corrupt_column="_bad").orderBy("raw_title").collect()
    by_title = {r.raw_title: r for r in rows}
    assert by_title['"Quoted" Title (1980)'].movie_id == 2
    assert by_title['"Quoted" Title (1980)'].raw_genres == "Action"
    assert by_title["Bad Id (1990)"].movie_id is None
    assert by_title["Bad Id (1990)"]._bad == "x3::Bad Id (1990)::Drama"
    assert by_title["Harbor Lights (1995)"]._bad is None


def test_scan_delimited_latin1(spark, tmp_path):
    path = write(tmp_path / "movies.dat", "3::Café Noir (1995)::Drama\n", encoding="latin-1")
    row = scan_delimited(spark, path, "movies", encoding="ISO-8859-1").first()
    assert row.raw_title == "Café Noir (1995)"


def test_scan_ratings_and_lines(spark, tmp_path):
    path = write(tmp_path / "ratings.dat", "1::1::5::978300760\n2::1::4::978302109\n")
    ratings = scan_delimited(spark, path, "ratings")
    assert [f.dataType.simpleString() for f in ratings.schema.fields] == ["bigint", "bigint", "int", "bigint"]
    assert ratings.agg(F.sum("rating")).first()[0] == 9
    lines = scan_lines(spark, path, n_fields=4).orderBy("f0").collect()
    assert [(r.f0, r.f3) for r in lines] == [("1", "978300760"), ("2", "978302109")]


def test_zip_csv_by_header_keeps_zeros_and_first_row(spark, tmp_path):
    # Made-up ZIP file: state is not the second column; 10001 is listed twice.
    path = write(tmp_path / "zips.csv", "zip,type,state\n01001,STANDARD,MA\n10001,STANDARD,NY\n"
                                        "10001,UNIQUE,NJ\n20001,STANDARD,DC\n")
    lookup = {r.zip: r.state for r in prepare.zip_state_lookup(scan_zip_csv(spark, path)).collect()}
    assert lookup == {"01001": "MA", "10001": "NY", "20001": "DC"}


def test_scan_lines_missing_field_is_null(spark, tmp_path):
    path = write(tmp_path / "users.dat", "1::F::1::10::01001\n2::M::25\n")
    got = {r.f0: (r.f2, r.f4) for r in scan_lines(spark, path, n_fields=5).collect()}
    assert got == {"1": ("1", "01001"), "2": ("25", None)}
