from pyspark.sql import functions as F

from groundtime.operators import codes
from groundtime.sources.inputs import read_input
from tests.support import make_df, make_record, values


def test_matches_airports_by_distance_from_hub_unless_tied(spark):
    routes = [
        ("HUB", "A", 100),
        ("HUB", "B", 200),
        ("HUB", "C", 300),
        ("HUB", "D", 300),
        ("A", "B", 50),
    ]
    routes += [
        ("0", "1", 100),
        ("2", "0", 200),
        ("0", "3", 300),
        ("0", "4", 999),
        ("5", "B", 50),
        ("6", None, 50),
    ]
    records = [
        make_record(origin_airport=origin, destination_airport=dest, distance=miles)
        for origin, dest, miles in routes
    ]
    airports_df = make_df(
        spark, [(code,) for code in ("HUB", "A", "B", "C", "D")], "airport_code string"
    )
    matches = values(
        codes.match_airport_codes(make_df(spark, records), airports_df),
        "code",
        "airport_code",
    )
    assert matches == [
        ("0", "HUB"),
        ("1", "A"),
        ("2", "B"),
        ("3", None),
        ("4", None),
        ("5", "A"),
    ]


def test_recovers_airport_codes_renamed_for_two_weeks(spark, sample_dir):
    flights_df, airports_df = (
        read_input(spark, sample_dir, name) for name in ("flights", "airports")
    )
    airport_columns = ("origin_airport", "destination_airport")
    renamed_df = flights_df.withColumns(
        {
            column: F.expr(f"if(month = 1 and day <= 14, 'id ' || {column}, {column})")
            for column in airport_columns
        }
    )
    matches = values(
        codes.match_airport_codes(renamed_df, airports_df).filter("code like 'id %'"),
        "code",
        "airport_code",
    )
    is_correct = [code == f"id {airport}" for code, airport in matches if airport]
    assert sum(is_correct) >= 0.95 * len(is_correct)
    assert sum(is_correct) >= 0.8 * len(matches) > 0


def test_tail_number_variants_do_not_match_across_country_prefixes(spark):
    tails = (
        ["N12AB"] * 3
        + ["B12AB"] * 2
        + ["n12ab", "N12AB ", "12AB", "b-12ab", "G-ABCD", "ABCD", " ", "\t", None]
    )
    variants_df = codes.find_tail_number_variants(
        make_df(spark, [make_record(tail=tail) for tail in tails])
    )
    assert dict(values(variants_df, "tail_number", "usual_tail")) == {
        "n12ab": "N12AB",
        "N12AB ": "N12AB",
        "12AB": "N12AB",
        "b-12ab": "B12AB",
    }
