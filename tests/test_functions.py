"""Table-driven tests for column expressions."""

import json
import math
import random
from datetime import date, datetime

import pytest
from pyspark.sql.functions import array_contains, col, lit, sqrt
from pyspark.sql.types import StructType

from starledger.functions import dates, geo, json_text, ratings, text
from tests.support import NAN, create_dataframe, collect_rows


def assert_column_function_results(spark, column_fn, cases, input_type="string"):
    input_df = create_dataframe(
        spark, f"value {input_type}", [(value,) for value in cases]
    )
    assert (
        dict(
            zip(
                cases,
                [row[0] for row in input_df.select(column_fn(col("value"))).collect()],
            )
        )
        == cases
    )


def test_only_known_ratings_below_threshold_are_bad(spark):
    labels = {
        0.0: "bad",
        2.5: "bad",
        3.0: "good",
        10.0: "good",
        NAN: "good",
        None: "good",
    }
    assert_column_function_results(
        spark, lambda _: ratings.bad_or_good("value"), labels, "float"
    )
    assert_column_function_results(
        spark,
        lambda _: ratings.bad_or_good("value", 4),
        {3.5: "bad", 4.0: "good"},
        "float",
    )
    assert_column_function_results(
        spark,
        lambda _: ratings.valid_stars("value"),
        {0.5: None, 1.0: 1.0, 5.0: 5.0, NAN: None},
        "float",
    )


def test_list_entries_only_trims_spaces_and_drops_empty_entries(spark):
    assert_column_function_results(
        spark,
        text.list_entries,
        {" a ,b,, a,\tc": ["a", "b", "a", "\tc"], "": [], " , ": [], None: None},
    )


def test_words_tokenizes_into_lowercase_unicode_letter_runs(spark):
    cases = {
        "Didn't like 2CRÊPES😀much": ["didn", "t", "like", "crêpes", "much"],
        "ΟΔΟΣ 寿司 cafés": ["οδος", "寿司", "cafe", "s"],
        "": [],
        None: None,
    }
    assert_column_function_results(spark, text.words, cases)


def test_leading_day_requires_full_iso_date(spark):
    valid = [
        "2019-07-14",
        "2019-07-14 23:59:59",
        "2019-07-14T01:00:00+09:00",
        "2019-07-14 10:00:00, 2018-01-01",
    ]
    invalid = [
        "2019",
        "2019-7-14",
        "14/07/2019",
        "2019-02-29",
        " 2019-07-14",
        "0000-01-01",
        "18091",
        "",
        None,
    ]
    assert_column_function_results(
        spark,
        dates.leading_day,
        dict.fromkeys(valid, date(2019, 7, 14)) | dict.fromkeys(invalid),
    )


def test_written_day_allows_only_optional_time_suffix(spark):
    valid = [
        f"2019-07-14{time}"
        for time in ("", " 23:59:59", "T01:00:00.5+09:00", " 10:00", "T10:00Z")
    ]
    invalid = [
        "2019-07-145",
        "2019-07-14 or so",
        "2019-07-14 25:00:00",
        "2019-07-14\n",
        "2019-02-29",
        "",
        None,
    ]
    assert_column_function_results(
        spark,
        dates.written_day,
        dict.fromkeys(valid, date(2019, 7, 14)) | dict.fromkeys(invalid),
    )


def test_local_times_ignore_daylight_saving(spark):
    invalid = [
        "2023-03-12 24:00:00",
        "2023-03-12 10:00:60",
        "2023-03-12 10:00",
        "2023-03-12 10:00:00\n",
        None,
    ]
    assert_column_function_results(
        spark,
        dates.local_time,
        {"2023-03-12 02:30:00": datetime(2023, 3, 12, 2, 30)} | dict.fromkeys(invalid),
    )


def test_opening_hours_wrap_past_midnight(spark):
    invalid = [
        "24:0-1:0",
        "8:60-9:0",
        "008:0-9:0",
        "8-9",
        " 8:0-9:0",
        "99999999999:0-1:0",
        "",
        None,
    ]
    valid = {"8:0-17:30": 570, "22:00-02:05": 245, "0:0-0:0": 1440, "23:59-0:0": 1}
    assert_column_function_results(
        spark, dates.span_minutes, valid | dict.fromkeys(invalid)
    )


def test_json_parsing_requires_single_complete_object(spark):
    # Corrupt a synthetic record at every position by truncation, deletion, insertion and concatenation.
    line = '{"a":12,"u":[1,{"x":"y\\"}"}],"s":{"k":"v\\u00e9","n":{"m":true}},"d":"2020-01-02","t":null}'
    splits = [(line[:position], line[position:]) for position in range(len(line) + 1)]
    variants = [
        variant
        for head, tail in splits
        for variant in (head, tail, head + tail[1:], head + line)
    ]
    variants += [
        head + char + tail for head, tail in splits for char in "x\"'{}[],: \\\t"
    ]
    variants += ["null", "7", '"a"', "[]", f"[{line}]", f"{line},{line}"]
    suffixes = [
        '"a":5',
        '"record":{"a":1}',
        '"complete":true}',
        '"items":[{"a":1}',
        '{"__seal__":"0"}]}',
        "null",
    ]
    suffixes += ['"x":[1', '"items":[{},{"a":1}']
    variants += [
        f"{line}{bracket},{suffix}" for suffix in suffixes for bracket in ("", "]")
    ]
    duplicate_keys = [
        '"x":1,"x":2',
        '"u":{"k":1,"k":2}',
        '"s":{"k":1,"k":2}',
        '"a":1,"a":2',
        '"x":1,"x":}',
    ]
    variants += [
        f"{{{type_mismatch}{duplicate}}}"
        for duplicate in duplicate_keys
        for type_mismatch in ("", '"a":"7",')
    ]

    def is_object(candidate: str) -> bool:
        try:
            return isinstance(json.loads(candidate), dict)
        except ValueError:
            return False

    cases = {variant: is_object(variant) for variant in variants}
    schema = StructType.fromDDL("a int, s string, d date, t string")
    assert_column_function_results(
        spark, lambda value: json_text.parse_object(value, schema).isNotNull(), cases
    )
    assert_column_function_results(
        spark, lambda value: json_text.object_entries(value).isNotNull(), cases
    )


def test_infers_json_value_types(spark):
    types = {
        '"4"': "string",
        "4": "bigint",
        "4.0": "double",
        "4e0": "double",
        "true": "boolean",
        "null": None,
    }
    types |= {"{}": "struct", "[]": "array", str(2**63): "bigint"}
    types |= {
        "9" * 50: "bigint",
        "-1e999": "double",
        '"{}"': "string",
        '"true"': "string",
        '""': "string",
    }
    cases = {f'{{"key": {value} }}': dtype for value, dtype in types.items()}
    assert_column_function_results(
        spark, lambda value: json_text.object_entries(value)[0]["kind"], cases
    )


def test_duplicate_json_key_keeps_last_value_and_preserves_other_keys(spark):
    cases = {
        '{"WiFi":"free","Menu":{"k":1,"k":2}}': [
            ("WiFi", "string", "free"),
            ("Menu", "struct", None),
        ],
        '{"a":1,"":"\\"é\\\\","\\u0061":"x"}': [
            ("", "string", '"é\\'),
            ("a", "string", "x"),
        ],
        "{}": [],
    }
    assert_column_function_results(spark, json_text.object_entries, cases)


def test_chord_lengths_convert_to_great_circle_distances(spark):
    def distance_metres(start, end):
        return geo.chord_to_arc(
            sqrt(
                geo.squared_chord_distance(
                    geo.point(*map(lit, start)), geo.point(*map(lit, end))
                )
            )
        )

    degree_metres = math.radians(geo.EARTH_RADIUS_METRES)
    distances = [
        distance_metres((10, 20), (11, 20)),
        distance_metres((0, 179.5), (0, -179.5)),
        distance_metres((89.5, 0), (89.5, 180)),
    ]
    assert spark.range(1).select(
        *distances, distance_metres((1, 2), (1, 2))
    ).first() == pytest.approx((degree_metres, degree_metres, degree_metres, 0))
    assert spark.range(1).select(geo.chord_to_arc(lit(geo.arc_to_chord(5e6)))).first()[
        0
    ] == pytest.approx(5e6)


def test_neighbouring_grid_cells_cover_search_radius(spark):
    rng = random.Random(8)
    origins = [[rng.uniform(-900, 900) for _ in range(3)] for _ in range(2000)]
    rows = [
        (tuple(origin), tuple(coord + rng.choice([-100, 100]) for coord in origin))
        for origin in origins
    ]
    pairs_df = create_dataframe(
        spark,
        "a struct<x:double,y:double,z:double>, b struct<x:double,y:double,z:double>",
        rows,
    )
    is_covered = array_contains(
        geo.neighbouring_grid_cells(col("a"), 100), geo.grid_cell(col("b"), 100)
    )
    assert set(collect_rows(pairs_df.select(is_covered))) == {(True,)}
