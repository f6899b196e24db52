"""Tests for reports on small synthetic inputs, against hand-computed results."""

import json
import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta
from typing import NamedTuple

import pytest

from spokewise import catalog
from tests.awkward import DEGREES_PER_METRE
from tests.tables import assert_same_rows, write_tables


class Case(NamedTuple):
    """Input tables and the rows expected after filtering the result by the SQL predicate `among`."""

    tables: dict[str, list[dict]]
    expected: list[tuple]
    among: str = "true"


def rows(columns: str, *values: object) -> list[dict]:
    return [
        dict(zip(columns.split(), row if isinstance(row, tuple) else (row,)))
        for row in values
    ]


def accidents(columns: str, *values: object) -> dict[str, list[dict]]:
    return {
        "cyclist_accidents": [
            {"id": accident_id, **row}
            for accident_id, row in enumerate(rows(columns, *values), start=1)
        ]
    }


def survey_tables(columns: str, *values: object) -> dict[str, list[dict]]:
    return {
        "cyclist_survey": [{"f1": 1, **row} for row in rows(columns, *values)],
        "code_labels": LABELS,
    }


def trips(columns: str, *values: object) -> dict[str, list[dict]]:
    """Build a `bike_trips` table with every trip duplicated to simulate a repeated upload."""
    records = [
        {"trip_id": trip_id, "uploaded_at": EPOCH, **row}
        for trip_id, row in enumerate(rows(columns, *values))
    ]
    return {"bike_trips": records * 2}


def feed_tables(*documents: tuple[int, list[dict]]) -> dict[str, list[dict]]:
    bodies = [
        json.dumps({"last_updated": last_updated, "data": {"stations": entries}})
        for last_updated, entries in documents
    ]
    return {"station_feed": rows("fetch_id body", *enumerate(bodies, start=1))}


def offset_latitude(metres: float) -> float:
    return 19 + metres * DEGREES_PER_METRE


EPOCH = datetime(1970, 1, 1)
LABELS = rows(
    "field_name code label_text",
    ("p17", "1", "Sí"),
    ("p17", "8", "No sabe"),
    ("p17", "9", "No contesto"),
    ("p17_2", "1", "Auto"),
    ("p24", "1", "Propia"),
    ("p24", "2", "Propia"),
    ("dia", "S?BADO", "sábado"),
    ("alcaldia", "OESTE", "Oeste"),
)

# Stations on one meridian, at 0, 200, 400 and 5,000 m. The first two share a name, and the last has invalid coordinates.
STATIONS = {
    "stations": rows(
        "station_id short_name lat lon capacity",
        (1, "a", offset_latitude(0), -99.0, 10),
        (2, "a", offset_latitude(200), -99.0, None),
        (3, "b", offset_latitude(400), -99.0, 5),
        (4, "c", offset_latitude(5_000), -99.0, None),
        (5, "d", 19.0, 0.0, 7),
    )
}
OLD_STATIONS = {
    "stations_old": rows(
        "old_id latitud longitud",
        (1, offset_latitude(-304), -99.0),
        (2, offset_latitude(9_000), -99.0),
    )
}
REPORTS = {
    "borough_reports": rows(
        "report_id report_year body",
        (1, 2020, 'name,number\nA,"1,000"\nB,500\nTOTAL,"1,500"'),
        (2, 2020, "name,number\r\nA,2000\r\nB,ND\r\nTOTAL,2000"),
        (3, 2021, "name,number\nB,7\nTOTAL,8"),
        (4, 2021, None),
    )
}
BIKEWAYS = {
    "bikeways": rows(
        "id_tramo alcaldia a_habilita long_km",
        (1, "Oeste", 2022, 1.0),
        (2, "Oeste", 2020, 2.0),
        (3, "Oeste", 2020, 3.0),
        (4, "Oeste", 2018, 4.0),
        (5, "Oeste", None, 40.0),
    )
}
# Two trips in the last hour of the training split, and one in the first hour of the test split.
YEAR_BOUNDARY_TRIPS = trips(
    "started_at",
    datetime(2023, 12, 31, 23),
    datetime(2023, 12, 31, 23, 59),
    datetime(2024, 1, 2),
)

CASES = {
    "accidents_age_ranking": Case(
        accidents("edad_lesio", "027", "27", "26.5", "23 Y 41", None),
        [(27, 2, 1, True), (26, 1, 2, True)],
    ),
    "accidents_calendar_report": Case(
        accidents(
            "mes dia hora", (" MARZO", "S?BADO", "7:05"), ("x", "Miercoles", "24:00")
        )
        | {"code_labels": LABELS},
        [("month", 3, 1), ("weekday", 3, 1), ("weekday", 6, 1), ("hour", 7, 1)],
        among="accidents > 0",
    ),
    "accidents_category_report": Case(
        accidents("prioridad", "BAJA", "BAJA", "baja", None),
        [("prioridad", "BAJA", 2, 66.67, 1), ("prioridad", "baja", 1, 33.33, 2)],
    ),
    "accidents_column_info": Case(
        accidents("no_folio", 7, 7, None),
        [("no_folio", 2, "bigint", 3, 2, 1)],
        among="ordinal = 2",
    ),
    "accidents_describe": Case(
        accidents("coordenada", 0.0, 2.0, 4.0, math.nan),
        [("coordenada", 3, 2.0, 2.0, 0.0, 1.0, 2.0, 3.0, 4.0)],
        among="variable = 'coordenada'",
    ),
    "accidents_fatal_cases": Case(
        accidents("total_occi lesiones", (1, None), (2, "FX"), (0, "Decesos")),
        [
            (1, None, None, 1, None, True, False),
            (3, None, None, 0, "Decesos", False, True),
        ],
    ),
    "accidents_hotspot_centres": Case(
        accidents(
            "coordenada coordena_1",
            *((float(lon), 0.0) for lon in range(1, 134)),
            (1.0, 0.5),
            (0.0, 0.0),
        ),
        [(0, 0.25, 1.0, 2), (1, 0.0, 2.0, 1)],
        among="centre_no < 2",
    ),
    "accidents_injury_phrases": Case(
        accidents(
            "lesiones", "LUXACIÓN", "LX", "SIN DIAGNOSTICO", "fx", "DERECHA", None
        ),
        [
            ("LX", 2, False, 1),
            ("DERECHA", 1, False, 2),
            ("SD", 1, True, 3),
            ("fx", 1, True, 4),
        ],
    ),
    "bikeways_correlation": Case(
        BIKEWAYS,
        [("a_habilita", "long_km", 4, -6 / math.sqrt(8 * 5))],
        among="variable_a = 'a_habilita' AND variable_b = 'long_km'",
    ),
    "bikeways_growth_by_year": Case(
        BIKEWAYS,
        [
            ("Oeste", 2018, 1, 4.0, 4.0),
            ("Oeste", 2020, 2, 5.0, 9.0),
            ("Oeste", 2022, 1, 1.0, 10.0),
        ],
    ),
    "bikeways_length_box": Case(
        BIKEWAYS, [("alcaldia", "Oeste", 5, 2.0, 3.0, 4.0, 1.0, 4.0, 1)]
    ),
    "borough_reports_ranking": Case(
        REPORTS,
        [
            (2020, "A", 2, 1500.0, 75.0, 1),
            (2020, "B", 1, 500.0, 25.0, 2),
            (2021, "B", 1, 7.0, 100.0, 1),
        ],
    ),
    "borough_reports_total_check": Case(
        REPORTS,
        [
            (1, 2, 0, 1500, 1500, "match"),
            (2, 2, 1, 2000, 2000, "unreadable"),
            (3, 1, 0, 7, 8, "mismatch"),
            (4, 0, 0, 0, None, "no_total"),
        ],
    ),
    "borough_safety_profile": Case(
        accidents("alcaldia total_occi", ("OESTE", 1), ("OESTE", None), ("Oeste", 1))
        | survey_tables("munori", 1, 1, 1, 1, 9)
        | {"boroughs": rows("nomgeo cvegeo", ("Oeste", 1), ("Este", 2)), **BIKEWAYS},
        [
            ("Oeste", 2, 1, 5, 50.0, 4, 0.04, 50.0),
            ("Este", 0, 0, 0, 0.0, 0, None, None),
        ],
    ),
    "demand_baseline_worst_days": Case(
        trips("started_at", *[datetime(2023, 12, 26, 1)] * 3, datetime(2024, 1, 2, 2)),
        [(date(2024, 1, 2), 1, 2, (3 + 1) / 2, math.sqrt((9 + 1) / 2))],
    ),
    "demand_box_by_hour_and_month": Case(
        YEAR_BOUNDARY_TRIPS,
        [
            ("hour", 23, 2, 0.5, 1.0, 1.5, 0.0, 2.0, 0),
            ("month", 1, 25, 0.0, 0.0, 0.0, 0.0, 0.0, 1),
        ],
        among="group_no = 23 OR n > 2",
    ),
    "demand_series_summary": Case(
        YEAR_BOUNDARY_TRIPS,
        [
            ("train", 1, 2.0, None, *[2.0] * 5),
            ("gap", 24, *[0.0] * 7),
            ("test", 1, 1.0, None, *[1.0] * 5),
        ],
    ),
    "missing_case_table": Case(
        survey_tables("p17_1", 1.0, None, math.nan, None),
        [(39, 3, 75.0, 1), (38, 1, 25.0, 2)],
    ),
    "missing_totals": Case(BIKEWAYS, [("bikeways", 5, 13, 46, 19)], among="n_rows > 0"),
    "missing_variable_table": Case(
        accidents("hora", "", None),
        [(2, 39, 3900 / 41, 1), (0, 1, 100 / 41, 2), (1, 1, 100 / 41, 3)],
    ),
    "station_accident_exposure": Case(
        STATIONS
        | accidents(
            "coordenada coordena_1 total_occi",
            (-99.0, offset_latitude(-104), 1),
            (-99.0, offset_latitude(94), 0),
        )
        | trips("origin_id dest_id", (1, 1), (3, None)),
        [
            (1, 2, 1, 2, 1000.0),
            (2, 2, 1, 0, None),
            (3, 0, 0, 1, 0.0),
            (4, 0, 0, 0, None),
        ],
    ),
    "station_feed_longitude_check": Case(
        feed_tables((1, rows("lon", -90, -90, -90, 0))),
        [
            ("as_fetched", 4, -67.5, 45.0, -90.0, -90.0, -90.0, -67.5, 0.0),
            ("without_placeholders", 3, -90.0, 0.0, *[-90.0] * 5),
        ],
    ),
    "station_marker_grid": Case(
        STATIONS,
        [("new", 16, -99 * 16, 19 * 16, 4, offset_latitude(1_400), -99.0)],
        among="cells_per_degree = 16",
    ),
    "station_neighbour_histogram": Case(STATIONS, [(0, 2, 50.0), (1, 2, 50.0)]),
    "station_network_change": Case(
        STATIONS | OLD_STATIONS,
        [
            ("old", 1, 1, 0.3, "kept"),
            ("old", 2, 4, 4.0, "lost"),
            ("new", 1, 1, 0.3, "kept"),
            ("new", 2, 1, 0.5, "added"),
        ],
        among="site_id <= 2",
    ),
    "station_radius_neighbours": Case(
        STATIONS,
        [(1, "a", 0, 0.5), (2, "a", 1, 0.5), (3, "b", 1, 0.5), (4, "c", 0, 0.5)],
    ),
    "station_radius_pairs": Case(STATIONS, [(2, 3, 0.2, 1), (3, 2, 0.2, 1)]),
    "station_walk_groups": Case(
        STATIONS, [(1, 1, 3, 15), (2, 1, 3, 15), (3, 1, 3, 15), (4, 4, 1, 0)]
    ),
    "station_yearly_flows": Case(
        STATIONS
        | trips(
            "origin_id started_at",
            *((3, datetime(year, 1, 1)) for year in (2020, 2020, 2021, 2023)),
        ),
        [
            (3, "b", 2020, 2, 0, 2, 0),
            (3, "b", 2021, 1, 0, 1, 2),
            (3, "b", 2023, 1, 0, 1, 0),
        ],
    ),
    "survey_address_text": Case(
        survey_tables(
            "p2_col p2_ref1 p2_ref2 calle_1", (" Roma  nan", None, "NAN Hernan", "nan")
        ),
        [(1, "Roma NAN Hernan", "")],
    ),
    "survey_crash_crosstabs": Case(
        survey_tables(
            "p17_1 p17_2 p17_3",
            (2.0, 1.0, None),
            (2.0, 1.0, None),
            (1.0, 5.0, math.nan),
            (8.0, 1.0, 3.0),
        ),
        [
            ("kind", "2", "Auto", 2, 2, 1),
            ("kind", "2", "5", 0, 2, 1),
            ("kind", "1", "Auto", 0, 1, 2),
            ("kind", "1", "5", 1, 1, 2),
            ("blame", "3", "Auto", 1, 1, 1),
        ],
    ),
    "survey_crash_share": Case(
        survey_tables("p17", 1, 8, 9, 2, None),
        [("Sí", 1, 25.0), ("2", 1, 25.0), ("Otro", 2, 50.0)],
    ),
    "survey_motives_radar": Case(
        survey_tables("p14_1", 1, 8, 9, 5),
        [("p14_1", 33.33, 0.0, 0.0, 0.0, 66.66), ("p14_2", *[None] * 5)],
        among="question < 'p14_3'",
    ),
    "survey_profile_report": Case(
        survey_tables("p24", 1, 2, 2, 7, None),
        [("p24", "Propia", 3, 75.0, 1), ("p24", "7", 1, 25.0, 2)],
    ),
    "survey_purpose_sankey": Case(
        survey_tables("p3 p1", (2, 1), (2, 1), (1, 3), (1, None)),
        [("1", "3", 1, 0, 2, "red"), ("2", "1", 2, 1, 3, "blue")],
    ),
    "survey_ride_time_box": Case(
        survey_tables(
            "p6 p7_hr p7_min", (1, 0, 10), (1, 1, 30), (1, 99, 0), (1, 0, 99)
        ),
        [("1", 2, 30.0, 50.0, 70.0, 10.0, 90.0, 0)],
    ),
    "trips_station_history": Case(
        STATIONS
        | feed_tables(
            (60, rows("station_id capacity", ("1", 20))),
            (60, rows("station_id capacity", ("1", 30), ("01", 40))),
        )
        | trips(
            "origin_id dest_id started_at ended_at",
            (1, 1, EPOCH + timedelta(seconds=59.5), EPOCH + timedelta(seconds=60)),
            (9, 1, EPOCH, None),
        ),
        [(0, None, 19.0, -99.0, 10, 2, None, None, 40), (1, *[None] * 8)],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Return a future of each case's result rows. Cases run concurrently because each leaves most cores idle."""

    def run_case(name: str, folder) -> list:
        tables, _, predicate = CASES[name]
        return (
            catalog.get_jobs()[name](spark, write_tables(folder, **tables))
            .filter(predicate)
            .collect()
        )

    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(run_case, name, tmp_path_factory.mktemp(name))
            for name in CASES
        }


@pytest.mark.parametrize("name", CASES)
def test_result_matches_hand_computed_rows(results, name):
    assert_same_rows(results[name].result(), CASES[name].expected)
