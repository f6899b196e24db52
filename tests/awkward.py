"""Small raw tables of edge cases. All names, reports and mis-encoded strings are synthetic test data."""

import json
import math
import random
from datetime import date, datetime, timedelta

from spokewise.sources.schemas import column_types

NAN, INF = float("nan"), float("inf")
DEGREES_PER_METRE = math.degrees(0.001 / 6370)


def build_tables() -> dict[str, list[dict]]:
    builders = [
        stations,
        stations_old,
        bike_trips,
        bike_trips_old,
        station_feed,
        cyclist_accidents,
        road_incidents,
        borough_reports,
        cyclist_survey,
        bikeways,
        bikeway_lines,
        boroughs,
        code_labels,
    ]
    return {builder.__name__: builder() for builder in builders}


def stations() -> list[dict]:
    rows = [
        # Three co-located stations, two with the same name, then one each at 300, 304 and 306 m.
        (1, "064", 1, 19.5, -99.5, 10),
        (2, "064", 1, 19.5, -99.5, None),
        (3, "058-059", 2, 19.5, -99.5, 0),
        (4, "004", 1, 19.5 + 300 * DEGREES_PER_METRE, -99.5, 3),
        (5, "005", 1, 19.5 - 304 * DEGREES_PER_METRE, -99.5, 2),
        (6, "006", None, 19.5 + 306 * DEGREES_PER_METRE, -99.5, 20),
        # Stations with null names count as neighbours of each other.
        (7, None, 2, 19.25, -98.5, 5),
        (8, None, 2, 19.25, -98.5, 5),
        # Pairs across the antimeridian and the pole.
        (9, 'a "b", c', 3, -17.0, 179.9995, 7),
        (10, " 10 ", 3, -17.0, -179.9995, 7),
        (11, "", 4, 89.9995, 10.0, 1),
        (12, "two\nlines", 4, 89.9995, -170.0, 1),
        # Missing or invalid coordinates.
        (13, "013", 1, 19.5, 0.0, 4),
        (14, "\\N", 1, None, -99.5, 4),
        (15, "015", 1, NAN, NAN, 4),
        (16, "016", 1, -99.5, 19.5, 4),
        (17, "017", 1, 19.5, INF, 4),
        # One inside a borough polygon's hole, then a negative and a very large ID.
        (18, "064", 1, 19.75, -99.75, 9),
        (-19, "019", 2, 19.251, -98.501, 9),
        (2**62, "020", 2, 19.9, -98.1, 9),
    ]
    columns = ["station_id", "short_name", "region_id", "lat", "lon", "capacity"]
    methods = [["KEY"], [], None]
    return [
        dict(
            zip(columns, values),
            station_name=f"Station {values[0]}",
            rental_methods=methods[i % 3],
        )
        for i, values in enumerate(rows)
    ]


def stations_old() -> list[dict]:
    positions = [
        (19.5, -99.5),
        (19.5, -99.5),
        (19.25 - 306 * DEGREES_PER_METRE, -98.5),
        (None, -99.0),
        (19.0, 0.0),
        (-60.0, 80.0),
    ]
    return [
        {"old_id": 10 - i, "latitud": lat, "longitud": lon}
        for i, (lat, lon) in enumerate(positions)
    ]


def bike_trips() -> list[dict]:
    rng = random.Random(1)
    station_ids = [
        1,
        1,
        1,
        2,
        3,
        4,
        6,
        7,
        9,
        10,
        11,
        12,
        13,
        14,
        18,
        -19,
        2**62,
        999,
        None,
    ]
    # Cover both 2023 New York DST transitions, the sample week's bounds and the year boundary.
    days = [
        datetime(2023, 3, 12),
        datetime(2023, 11, 5),
        datetime(2023, 1, 1),
        datetime(2023, 1, 8),
    ]
    days += [
        datetime(2023, 12, 31, 22),
        datetime(2024, 1, 2),
        datetime(2024, 1, 14, 21),
    ]
    offsets = [timedelta(hours=hours) for hours in (0, 1.5, 2.5)] + [
        timedelta(hours=3, microseconds=-1)
    ]
    durations = [
        timedelta(0),
        timedelta(seconds=-0.5),
        timedelta(seconds=59.5),
        timedelta(hours=1),
        timedelta(days=40),
    ]
    delays = [
        timedelta(0),
        timedelta(hours=24),
        timedelta(hours=24, microseconds=1),
        timedelta(days=70),
    ]
    trips = []
    for trip_id in [-(2**63), -5, *range(0, 1800, 2), 2**40, 2**63 - 1]:
        start = rng.choice(days) + rng.choice(offsets)
        trip = {
            "trip_id": trip_id,
            "bike_id": rng.choice([None, 1, 2, 3, trip_id]),
            "origin_id": rng.choice(station_ids),
            "dest_id": rng.choice([*station_ids, 5]),
            "started_at": rng.choice([start] * 9 + [None]),
            "ended_at": rng.choice(
                [start + duration for duration in durations] + [None]
            ),
            "uploaded_at": start + rng.choice(delays),
            "rider_gender": rng.choice(["M", "F", "F ", "m", "?", "", None]),
            "rider_age": rng.choice([31.0, 31.0, 45.5, 0.0, -0.0, NAN, None]),
        }
        trips += [trip] * (700 if trip_id == 600 else rng.choice([1, 1, 1, 2, 3]))
    return sorted(trips, key=lambda trip: trip["uploaded_at"])


def bike_trips_old() -> list[dict]:
    return bike_trips()[::2]


def station_feed() -> list[dict]:
    def make_entry(station_id: str | None, **fields: object) -> dict:
        defaults = {
            "station_id": station_id,
            "name": "Station 1",
            "short_name": "064",
            "lat": 19.5,
            "lon": -99.5,
        }
        return {
            name: value
            for name, value in {**defaults, "capacity": 10, **fields}.items()
            if value is not None
        }

    def make_doc(last_updated: object, *entries: object) -> str:
        return json.dumps(
            {"last_updated": last_updated, "ttl": 60, "data": {"stations": entries}}
        )

    uris = {"android": "app:a/1", "ios": "app:i/1"}
    bodies = [
        make_doc(
            100,
            make_entry("1", rental_methods=["PHONE", "KEY"], rental_uris=uris),
            make_entry("2", capacity="n/d"),
        ),
        make_doc(
            200,
            make_entry("3", lon=0),
            make_entry("4", lon=None),
            make_entry("4", capacity=12),
            make_entry(None),
            make_entry("x7"),
        ),
        make_doc(
            150,
            make_entry("4", lat=19.6),
            make_entry("007", lat=19, rental_uris={"ios": "app:i/7"}),
            make_entry("50"),
        ),
        make_doc(
            200,
            make_entry("4", capacity=13),
            make_entry("50", lat="n/d", capacity="27"),
            make_entry("1" * 19),
        ),
        make_doc(
            300,
            make_entry("4", capacity=14),
            make_entry("50", lat=None, capacity=None),
            make_entry("3", lon=-0.0),
        ),
        make_doc("400", make_entry("4", capacity=15)),
        make_doc(None, make_entry("5")),
        make_doc(500),
        make_doc(600, make_entry("4", lat=19.7))[:-3],
        make_doc(600, make_entry("4", lat=19.7)) + " trailing text",
        make_doc(
            700,
            make_entry("4", lat=19.8, capacity=16),
            make_entry("4", lon=0),
            make_entry("2", rental_methods=[]),
        ),
        make_doc(
            700,
            make_entry("4", lat=19.9),
            None,
            5,
            make_entry("-19"),
            make_entry("6", name='Ñandú "2"\n'),
        ),
        make_doc(800, make_entry("4")).replace('"', "'"),
        "[" + make_doc(900, make_entry("4")) + "]",
        '{"error": "not available"}',
        '{"last_updated": 950, "data": {"stations": "none"}}',
        '{"last_updated": 950, "data": null}',
        "",
        None,
        " "
        + make_doc(1000, make_entry("x7", capacity=11), make_entry("8", lon="n/d"))
        + "\n",
    ]
    # IDs decrease as time increases, and each pair of fetches shares a timestamp.
    return [
        {
            "fetch_id": 100 - i,
            "region_id": 1,
            "fetched_at": datetime(2023, 1, 1 + i // 2),
            "body": body,
        }
        for i, body in enumerate(bodies)
    ]


def cyclist_accidents() -> list[dict]:
    rng = random.Random(2)
    invalid_coords = [
        (None, -99.5),
        (19.5, None),
        (NAN, -99.5),
        (0.0, 0.0),
        (-99.5, 19.5),
        (19.5, INF),
        (19.5, 180.5),
    ]
    valid_coords = [
        (19.5, -99.5),
        (19.5 + 304 * DEGREES_PER_METRE, -99.5),
        (19.75, -99.75),
    ]
    valid_coords += [(90.0, 5.0), (-17.0, 180.0), (-0.001, -0.001)]
    rows = _rows(
        rng,
        400,
        no_folio=[None, None, 1, 1, 1, 2**50, -3, *range(10, 90)],
        fecha_even=[
            date(2023, 3, 12),
            date(2023, 3, 13),
            date(2023, 12, 31),
            date(1969, 12, 28),
            None,
        ],
        ano_evento=[2023],
        mes=["Enero", " FEBRERO ", "márzo", "MÁYO", "Ene", "diciembre", "", None],
        # The mis-encoded weekday and hospital values are synthetic and intentionally corrupted.
        dia=[
            "Lunes",
            "miA(c)rcoles",
            "MIÉRCOLES",
            " sábado",
            "Sabado",
            "miA(c)rcoles ",
            "ñü",
            "domingo\t",
            None,
        ],
        hora=[
            "0:00",
            "2:30",
            "08:05",
            "23:59",
            "24:00",
            "8.30",
            "8:5",
            "8:60",
            " 8:30",
            "8:30\n",
            "٨:30",
            "",
            None,
        ],
        condicion=["LESIONADO", "Lesionado", "OCCISO", "", "SD", None],
        tipo_de_ev=["CHOQUE", "CAÍDA", "CAIDA", "Ａ", "\U0001f6b2", None],
        prioridad=["ALTA", "ALTA ", "BAJA", None],
        alcaldia=[
            "OESTE",
            "ESTE",
            "ESTE",
            "ORIENTE",
            "oeste",
            "OESTE ",
            "ATLANTIDA",
            None,
        ],
        hospital=["ESPAÃ‘OL", "PEÑÓN ÜBER ç", "", None],
        lesiones=[
            *(
                "POLICONTUDIDO",
                "POLICONTUNDIDO POLICONTUNDIDO",
                "SIN SIGNOS VITALES",
                "SIN DIAGNOSTICO",
                "LUXACIÓN",
            ),
            *(
                "FX TCE",
                "TCE",
                "DERECHO TCE",
                "HX CX",
                "posible deceso",
                "x" * 5000 + " MUERTE",
                "",
                "SD",
                None,
            ),
        ],
        edad_lesio=[
            *("27", "027", " 27 ", "26.5", "27.5", "26.51", "26.", "-3", "23 Y 41"),
            *("SD", "", "9" * 9, "9" * 10, None),
        ],
        total_occi=[0, 0, 1, 2, 99, -1, None],
        total_lesi=[2**31 - 1, 1],
        observacio=["99", "SD", "sd", None],
    )
    for i, row in enumerate(rows):
        random_coords = (rng.uniform(18.9, 20.1), rng.uniform(-100.1, -97.9))
        row["id"] = 3 * i - 30
        row["coordena_1"], row["coordenada"] = rng.choice(
            invalid_coords + valid_coords + [random_coords] * 13
        )
    rows[0]["occisos_fe"] = 7
    return rows


def road_incidents() -> list[dict]:
    rows = _rows(
        random.Random(3),
        400,
        incident_id=[1, 2, 3],
        id_entidad=["09", "9", "", None],
        anio=[2023, 2023, 2024, 1900, 2100, 1899, 2101, None],
        mes=[2, 2, 3, 12, 13, 0, None],
        id_dia=["12", "12", "01", "1", "29", "31", "32", "00", " 1", "001", None],
        id_hora=[0, 2, 2, 23, 24, 99, -1, None],
        id_minuto=[0, 30, 30, 59, 60, 99, None],
        id_edad=[0, 30, 99, None],
    )
    return rows + rows[:5]


def borough_reports() -> list[dict]:
    bodies = [
        '\ufeffBorough,Accidents\r\nOeste,"1,918"\r\n\r\nEste, 82 \r\nTOTAL,"2,000"\r\n',
        'Borough,Accidents\nOeste,1,918\n"Este, ""Alto""",7\nEste,7\n,3\n"",4\nSource: made up\nTOTAL,5\n"TOTAL",21',
        "Borough,Accidents\nOeste,ND\nEste,12.5\nSur,\n,\nNorte,-4\n Centro ,007\n#7,1\nTOTAL,8",
        "Borough,Accidents\nOeste,1\nTOTAL,1\nTOTAL,ND",
        'Borough,Accidents\nOeste,999999999999999999\nEste,1000000000000000000\nTotal,2\nC:\\,3\nA"B,4\nTOTAL,3',
        "\nOeste,1\n \nOeste,2,\nTOTAL ,1",
        "Borough,Accidents\nTOTAL,0",
        "Oeste,1",
        "",
        None,
    ]
    return [
        {"report_id": i, "report_year": [2023, 2024, None][i % 3], "body": body}
        for i, body in enumerate([*bodies, bodies[0]])
    ]


def cyclist_survey() -> list[dict]:
    values_by_type = {
        "bigint": [1, 2, 3, 4],
        "int": [1, 1, 2, 3, 4, 8, 9, 99, -1, None],
        "double": [1.0, 1.0, 2.0, 3.0, 8.0, 9.0, 12345678.0, NAN, None],
        "string": [
            "Calle  Uno",
            "nan",
            " nan Nanche NAN ",
            "a\tb",
            "",
            " ",
            "Ávila",
            None,
        ],
    }
    choices = {
        name: values_by_type[dtype]
        for name, dtype in column_types("cyclist_survey").items()
    }
    rows = _rows(
        random.Random(4),
        300,
        **{**choices, "p3": [*range(12), None], "p14_3": [1, 2], "p14_4": [7, None]},
    )
    complete_row = {name: values[0] for name, values in choices.items()}
    return [*rows, *rows[:9], complete_row, {"f1": 5}]


def bikeways() -> list[dict]:
    rows = _rows(
        random.Random(5),
        200,
        id_proy=[10**9 + 1, 10**9 + 2, 10**9 + 5, None],
        tipo_ic=["Ciclovía", "ciclovía", "Bus.`Bici`", "total", "", None],
        alcaldia=["Oeste", "Éste", "Oeste / Éste", "OESTE", None],
        estado=["En servicio", "Cerrado", None],
        vialidad=["Uno"],
        a_habilita=[2004, 2020, 2024, None],
        a_licita=[-10, 2019, None, None, None],
        a_corte=[2024],
        long_km=[
            0.0,
            -0.0,
            0.5,
            0.5,
            1 / 6,
            7 / 6,
            0.75,
            1.0,
            5.0,
            5.000001,
            80.0,
            -1.0,
            -30.0,
            NAN,
            INF,
            -INF,
            None,
        ],
    )
    rows += [
        {"tipo_ic": "Single", "alcaldia": "Lone", "long_km": 2.0},
        {"tipo_ic": "Unmeasured", "alcaldia": "Oeste"},
    ]
    return [{"vialidad": "Uno", **row, "id_tramo": 7 * i} for i, row in enumerate(rows)]


def bikeway_lines() -> list[dict]:
    lines = [
        [[-99.01, 19.5], [-98.99, 19.5]],
        [[-99.5, 19.5]] * 2,
        [[19.5, -99.5], [19.6, -99.5]],
        [],
    ]
    geojson = [
        *(json.dumps({"type": "LineString", "coordinates": line}) for line in lines),
        '{"type": "Li',
        None,
    ]
    return [
        {"id_tramo": 7 * i, "geometry_json": geometry}
        for i, geometry in enumerate(geojson)
    ]


def boroughs() -> list[dict]:
    def make_square(west: float, south: float, side: float) -> list[list[float]]:
        return [
            [west, south],
            [west + side, south],
            [west + side, south + side],
            [west, south + side],
            [west, south],
        ]

    hole = make_square(-99.8, 19.7, 0.1)
    overlap = [[-98.6, 19.1], [-98.1, 19.2], [-98.55, 19.6], [-98.6, 19.1]]
    shapes = {
        "Oeste": {"type": "Polygon", "coordinates": [make_square(-100, 19, 1), hole]},
        "Éste": {
            "coordinates": [[make_square(-99, 19, 1)[::-1]], [hole]],
            "type": "MultiPolygon",
        },
        "Zona doble": {"type": "Polygon", "coordinates": [overlap]},
        "Flat": {"type": "Polygon", "coordinates": [[[1, 1], [2, 2], [3, 3], [1, 1]]]},
        "Dot": {"type": "Point", "coordinates": [1, 1]},
    }
    geojson = {name: json.dumps(shape) for name, shape in shapes.items()} | {
        "Torn": '{"type": "Polygon", "coordi'
    }
    return [
        {"nomgeo": name, "cvegeo": code, "geometry_json": geojson[name]}
        for code, name in enumerate(geojson, 1)
    ]


def code_labels() -> list[dict]:
    codebooks = {
        "alcaldia": {
            "OESTE": "Oeste",
            "ESTE": "Éste",
            "ORIENTE": "Éste",
            "ATLANTIDA": "Atlántida",
        },
        "dia": {"miA(c)rcoles": "miércoles"},
        "hospital": {"ESPAÃ‘OL": "ESPAÑOL"},
        "id_entidad": {"09": "Capital"},
        "mes": {"2": "Febrero", "03": "Marzo"},
        "id_dia": {"01": "Day 1", "32": "No especificado"},
        "id_hora": {"99": "No especificado"},
        "munori": {"1": "Oeste", "2": "Éste", "8": "Outside", "9": "Outside"},
        "mundes": {"1": "Oeste", "2": "Éste", "8": "Outside", "9": "Outside"},
        "p1": {"1": "Work", "2": "Home ", "3": "4"},
        "p3": {"1": "Work", "2": "Home"},
        "p17": {"1": "Sí", "2": "No", "3": "Otro", "8": "No sabe", "9": "No contesto"},
        "p17_1": {"1": "Fall", "2": "Fall"},
        "p17_2": {"1": "Car", "2": 'It\'s a "bus" \\ ${x}', "8": "No sabe"},
        "p17_3": {"1": "Mine", "2.0": "Never matches"},
        "p24": {"1": "Own", "2": "Own", "99": ""},
    }
    return [
        {"field_name": field, "code": code, "label_text": label}
        for field, codebook in codebooks.items()
        for code, label in codebook.items()
    ]


def _rows(draw: random.Random, num_rows: int, **choices: list) -> list[dict]:
    return [
        {name: draw.choice(values) for name, values in choices.items()}
        for _ in range(num_rows)
    ]
