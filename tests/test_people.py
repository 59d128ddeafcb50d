"""The personnel list passes through unchanged."""

from likelens.plans.people import PEOPLE_COLUMNS, people_frame, people_from_rows

# Made up: an inner space, no first name, an unknown date, a slashed date and a repeated row.
ROWS = [("Ana Luz", "", "Okoro", "1988-02-29", "F", 2750),
        ("", "Q.", "Ñandú", "", "X", 0),
        ("Tomasz", "", "", "03/11/1969", "M", -1),
        ("Tomasz", "", "", "03/11/1969", "M", -1)]


def test_literal_rows_keep_every_value(spark):
    df = people_from_rows(spark, ROWS)
    assert df.columns == PEOPLE_COLUMNS
    assert [tuple(r) for r in df.collect()] == ROWS


def test_table_multiset_is_unchanged(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/people.parquet")
    got = people_frame(spark, sf001)
    assert [f.dataType.simpleString() for f in got.schema.fields] == ["string"] * 5 + ["bigint"]
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, raw.select(*PEOPLE_COLUMNS).collect()))
