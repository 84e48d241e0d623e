import math
import random
import re
import struct
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import col, lit

from wardset.functions import numbers, times, vectors
from wardset.functions.paths import image_path


def evaluate(df, expression) -> list:
    return [row[0] for row in df.select(expression).collect()]


def generate_edge_case_doubles() -> list[float]:
    rng = random.Random(0)
    from_bits = [struct.unpack("d", rng.randbytes(8))[0] for _ in range(1000)]
    typical = [rng.uniform(-1, 1) * 10 ** rng.randint(-6, 26) for _ in range(1000)]
    powers = [2.0**n for n in range(-1074, 1024, 7)] + [
        float(f"2e{n}") for n in range(-30, 30)
    ]
    subnormals = [n * math.ulp(0.0) for n in range(-3, 250)]
    bounds = [
        0.0,
        -0.0,
        1e-4,
        9.999e-5,
        1e16,
        9999999999999998.0,
        math.inf,
        -math.inf,
        math.nan,
    ]
    return (
        from_bits
        + typical
        + [round(x, 2) for x in typical]
        + powers
        + subnormals
        + bounds
    )


def test_matches_float_repr_agrees_with_python_repr(table):
    def format_variants(number: float) -> set[str]:
        text = repr(number)
        last_digit_variants = {
            re.sub(r"\d(?=e|$)", str(d), text, count=1) for d in range(10)
        }
        formats = {f"{number:.17g}", f"{number:.16g}", f"{number:e}", f"{number:.1e}"}
        return {
            text,
            f" {text}",
            f"{text}\n",
            f"{text}0",
            f"+{text}",
            f"-{text}",
            text.upper(),
        } | (last_digit_variants | formats)

    rows = [
        (text, x) for x in generate_edge_case_doubles() for text in format_variants(x)
    ]
    rows += [(None, 1.0), ("1.0", None), ("80", 80.0), ("080.0", 80.0), ("1e-5", 1e-5)]
    df = table("text string, number double", *rows)
    actual = evaluate(df, numbers.matches_float_repr(col("text"), col("number")))
    mismatches = [
        r
        for r, flag in zip(rows, actual)
        if bool(flag) != (r[0] == repr(r[1]) != "nan")
    ]
    assert mismatches == []


def test_parse_number_accepts_decimal_notation_only(table):
    valid = {
        " 98.6\t": 98.6,
        "+4.5": 4.5,
        ".5": 0.5,
        "5.": 5,
        "007": 7,
        "1.0E7": 1e7,
        "1e-999": 0,
    }
    invalid = [
        None,
        "",
        ".",
        "98,6",
        ">100",
        "98.6F",
        "1d",
        "0x1p3",
        "NaN",
        "Infinity",
        "８０",
        "1e999",
    ]
    invalid += ["-1e999", "1e", "1 2", "\x001", "\xa01", "9" * 8000, "9" * 8000 + "x"]
    df = table("text string", *((text,) for text in [*valid, *invalid]))
    assert evaluate(df, numbers.parse_number(col("text"))) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_compose_timestamp_handles_rounding_rollover_and_invalid_input(table):
    cases = {
        (21500102, 507.25): datetime(2150, 1, 2, 0, 5, 7),
        (21500102, 101530.5): datetime(2150, 1, 2, 10, 15, 31),
        (21500102, 235959.75): datetime(2150, 1, 3),
        (21500102, -0.4): datetime(2150, 1, 2),
        (20240310, 23000.0): datetime(2024, 3, 10, 2, 30),
    }
    for invalid_time in (
        -0.5,
        240000.0,
        106000.0,
        101561.0,
        1e300,
        math.inf,
        math.nan,
        None,
    ):
        cases[21500102, invalid_time] = None
    for invalid_date in (
        21500230,
        21501301,
        2150102,
        121500102,
        -21500102,
        2**62,
        None,
    ):
        cases[invalid_date, 0.0] = None
    df = table("date long, clock double", *cases)
    assert evaluate(df, times.compose_timestamp(col("date"), col("clock"))) == [
        *cases.values()
    ]


def test_parse_timestamp_returns_null_unless_valid_iso(table):
    cases = {
        "2150-01-01": datetime(2150, 1, 1),
        " 2024-03-10T02:30:00.25 ": datetime(2024, 3, 10, 2, 30, 0, 250_000),
        **dict.fromkeys(
            ["", "now", "2150", "2150-02-30", "2150-01-01 25:00:00", "10:00:00", None]
        ),
    }
    df = table("text string", *((text,) for text in cases))
    assert evaluate(df, times.parse_timestamp(col("text"))) == [*cases.values()]


def test_time_differences_ignore_dst_and_preserve_microseconds(table):
    start = datetime(2024, 3, 10, 1, 59, 59, 900_000)
    df = table(
        "a timestamp_ntz, b timestamp_ntz",
        (start, start + timedelta(seconds=1800.100001)),
    )
    a, b = col("a"), col("b")
    assert evaluate(df, times.to_seconds(b) - times.to_seconds(a)) == [1801]
    assert evaluate(df, times.to_micros(b) - times.to_micros(a)) == [1_800_100_001]


@pytest.mark.parametrize("hours", [5, 24, 168])
def test_time_buckets_have_equal_width_across_unix_epoch(table, hours):
    timestamps = [
        (datetime(1970, 1, 1) + timedelta(hours=n),) for n in range(-400, 400)
    ]
    df = table("time timestamp_ntz", *timestamps)
    buckets = evaluate(df, times.time_bucket(col("time"), lit(hours * 3600)))
    assert {later - earlier for earlier, later in zip(buckets, buckets[hours:])} == {1}


def test_is_nonzero_vector_never_returns_null(table):
    df = table(
        "v array<float>", ([0.0, -0.5],), ([0.0, -0.0],), ([None, 0.0],), ([],), (None,)
    )
    assert evaluate(df, vectors.is_nonzero_vector(col("v"))) == [
        True,
        False,
        False,
        False,
        False,
    ]


def test_image_path(table):
    df = table(
        "subject_id long, study_id long, dicom_id string",
        (10432, 5, "a%s"),
        (7, 8, "b"),
    )
    assert evaluate(df, image_path()) == [
        "files/p10/p10432/s5/a%s.jpg",
        "files/p7/p7/s8/b.jpg",
    ]
