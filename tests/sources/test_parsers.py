"""Fuzz tests comparing the station feed and report parsers with Python's json and csv modules. All inputs are synthetic."""

import csv
import json
import random
import re

from spokewise.sources.borough_csv import parse_report_lines
from spokewise.sources.station_feed import flatten_feed
from tests.tables import assert_same_rows, create_df


def parse_json_entries(body: str) -> list[tuple]:
    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    def to_float(value: object) -> float | None:
        return float(value) if type(value) in (int, float) else None

    try:
        stations = json.loads(body, parse_constant=reject_constant)["data"]["stations"]
    except (ValueError, KeyError):
        return []
    return [
        (entry_no, entry.get("name"), to_float(entry.get("lat")))
        for entry_no, entry in enumerate(stations, start=1)
    ]


def test_document_is_parsed_if_and_only_if_valid_json(spark):
    stations = [
        {
            "name": "añb \U0001f6b2",
            "lat": 1.5,
            "has_kiosk": True,
            "rental_uris": {"ios": "x"},
        },
        {"lat": 2},
    ]
    valid_json = json.dumps(
        {"ttl": 60, "data": {"stations": stations}}, ensure_ascii=False
    )
    rng = random.Random(0)
    bodies = []
    for _ in range(3_000):
        offset = rng.randrange(len(valid_json) + 1)
        token = rng.choice([*"{}[],:\"'\\ \n0-.e/", "NaN", ""])
        bodies.append(
            valid_json[:offset]
            + token
            + valid_json[offset + rng.choice([0, 0, 1, 500]) :]
        )
    fetches_df = create_df(
        spark, "fetch_id long, body string, fetched_at timestamp_ntz", enumerate(bodies)
    )
    result_df = (
        flatten_feed(fetches_df)
        .dropna(subset=["entry_no"])
        .select("fetch_id", "entry_no", "station_name", "lat")
    )
    assert_same_rows(
        result_df,
        [
            (fetch_id, *entry)
            for fetch_id, body in enumerate(bodies)
            for entry in parse_json_entries(body)
        ],
    )


def test_report_lines_are_parsed_as_csv(spark):
    rng = random.Random(0)

    def generate_field() -> str:
        text = "".join(
            rng.choices(
                ["a", "é", "1", "20", ",", '"', " ", "\\", "\t", "#"],
                k=rng.randrange(4),
            )
        )
        return (
            '"' + text.replace('"', '""') + '"'
            if {",", '"'} & set(text) or rng.random() < 0.3
            else text
        )

    lines = [
        "header",
        *(
            ",".join(generate_field() for _ in range(rng.choice([1, 2, 2, 2, 3])))
            for _ in range(3_000)
        ),
    ]
    expected = []
    for line_no, fields in enumerate(csv.reader(lines), start=1):
        if len(fields) == 2:
            digits = fields[1].replace(",", "").strip(" ")
            expected.append(
                (
                    line_no,
                    fields[0] or None,
                    int(digits) if re.fullmatch("[0-9]+", digits) else None,
                )
            )
    result_df = parse_report_lines(
        create_df(
            spark,
            "report_id long, report_year int, body string",
            [(1, 2023, "\n".join(lines))],
        )
    )
    assert_same_rows(
        result_df.filter("kind = 'borough'").select("line_no", "borough", "accidents"),
        expected,
    )
