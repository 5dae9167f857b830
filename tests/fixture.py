"""A hand-sized delivery with known answers. All rows are made up for the
tests: a remake, a colon, an accent, inner parentheses, odd initials, an
unrated movie, a leading-zero ZIP, a ZIP+4, an unknown ZIP, an unknown user
and an unknown movie."""

from __future__ import annotations

import datetime as dt

from reelstats.sources import schemas as S

MOVIES = [
    (1, "Harbor Lights (1995)", "Comedy|Drama"),
    (2, "Orbit: Part II (1980)", "Action|Sci-Fi"),
    (3, "Café Noir (Nuit, La) (1995)", "Drama"),
    (4, "eleventh Kite, The (1919)", "Children's"),
    (5, "Harbor Lights (2000)", "Drama"),
    (6, "$5 Ticket (1971)", "Comedy"),
]
USERS = [
    (1, "F", 1, 10, "01001"),
    (2, "M", 25, 12, "10001"),
    (3, "M", 56, 0, "10001-1234"),
    (4, "F", 45, 1, "20001"),
    (5, "M", 50, 12, "99999"),
]
RATINGS = [
    (1, 1, 5, 1000000000), (2, 1, 4, 1000000060), (3, 1, 3, 1000000120), (4, 1, 5, 1000000180),
    (2, 2, 5, 1000000240), (3, 2, 4, 1000000300), (5, 2, 3, 1000000360), (1, 3, 4, 1000000420),
    (4, 3, 4, 1000000480), (1, 4, 5, 1000000540), (9, 5, 2, 1000000600), (2, 99, 1, 1000000660),
]
ZIPS = [
    ("01001", "STANDARD", "MA"),
    ("10001", "STANDARD", "NY"),
    ("10001", "UNIQUE", "NJ"),
    ("20001", "STANDARD", "DC"),
]
T0 = dt.datetime(2003, 3, 1, tzinfo=dt.timezone.utc)
FEED = [
    # drop 1: ratings, one bad score, a BOM and a CR, and a resent first line
    (1, "ratings.dat", 1, "﻿1::2::4::1000000999\r", T0),
    (1, "ratings.dat", 1, "﻿1::2::4::1000000999\r", T0),
    (1, "ratings.dat", 2, "2::1::4.5::1000000999", T0),
    (1, "ratings.dat", 3, "  3::1::2::1000000120  ", T0),
    (1, "ratings.dat", 4, "", T0),
    # drop 2: movies, a corrected title and a title holding '::'
    (2, "movies.dat", 1, "5::Harbor Lights Redux (2000)::Drama|", T0 + dt.timedelta(days=1)),
    (2, "movies.dat", 2, "7::Bad::Title (1999)::Drama", T0 + dt.timedelta(days=1)),
    (2, "movies.dat", 3, "8::New Film (2003)::", T0 + dt.timedelta(days=1)),
    # drop 3: users, one with a non-numeric age
    (3, "users.dat", 1, "6::F::25::4::01001", T0 + dt.timedelta(days=2)),
    (3, "users.dat", 2, "7::M::x::4::01001", T0 + dt.timedelta(days=2)),
]


def write_fixture(spark, folder: str, movies=MOVIES, users=USERS, ratings=RATINGS, zips=ZIPS,
                  feed=FEED) -> str:
    zip_rows = [(z, t, 0, None, s, "County", "America/New_York", 0.0, 0.0, None) for z, t, s in zips]
    tables = {"movies": (movies, S.MOVIES), "users": (users, S.USERS),
              "ratings": (ratings, S.RATINGS), "zip_codes": (zip_rows, S.ZIP_CODES),
              "feed_lines": (feed, S.FEED_LINES)}
    for name, (rows, schema) in tables.items():
        (spark.createDataFrame(rows, schema).coalesce(1)
         .write.mode("overwrite").parquet(f"{folder}/{name}.parquet"))
    return folder
