"""Declared schemas of the raw tables, as DDL strings of ``name type`` pairs in column order."""

SCHEMAS = {
    "bike_trips": """
        trip_id bigint, bike_id bigint, origin_id bigint, dest_id bigint,
        started_at timestamp_ntz, ended_at timestamp_ntz, uploaded_at timestamp_ntz,
        rider_gender string, rider_age double
    """,
    "bike_trips_old": """
        trip_id bigint, bike_id bigint, origin_id bigint, dest_id bigint,
        started_at timestamp_ntz, ended_at timestamp_ntz
    """,
    "stations": """
        station_id bigint, short_name string, station_name string, region_id bigint,
        lat double, lon double, capacity int, rental_methods array<string>
    """,
    "stations_old": "old_id bigint, nombre string, colonia string, latitud double, longitud double",
    "station_feed": "fetch_id bigint, region_id bigint, fetched_at timestamp_ntz, body string",
    "cyclist_accidents": """
        id bigint, no_folio bigint, fecha_even date, ano_evento bigint, mes string, hora string,
        condicion string, tipo_de_ev string, coordenada double, coordena_1 double,
        punto_1 string, punto_2 string, colonia string, alcaldia string,
        tipo_de_ve string, tipo_de__1 string, tipo_de__2 string, tipo_de__3 string,
        marca_de_v string, marca_de_1 string, marca_de_2 string, marca_de_3 string,
        lesiones string, edad_occis string, edad_lesio string,
        total_occi int, occisos_fe int, occisos_ma int,
        total_lesi int, lesionados int, lesionad_1 int, lesionado_ int,
        identidad string, unidad_med string, lugar_del_ string, trasladado int, hospital string,
        dia string, hora2 string, prioridad string, observacio string
    """,
    "road_incidents": """
        incident_id bigint, id_entidad string, anio int, mes int, id_dia string,
        id_hora int, id_minuto int, id_edad int
    """,
    "borough_reports": "report_id bigint, report_year int, body string",
    "cyclist_survey": """
        f1 bigint, munori int, p1 int, p2_col string, p2_ref1 string, p2_ref2 string,
        mundes int, p3 int, p5 int, p6 int, p7_hr int, p7_min int,
        p14_1 int, p14_2 int, p14_3 int, p14_4 int, p15 int,
        p16_1 int, p16_2 int, p16_3 int, p16_4 int, p16_5 int, p16_6 int, p16_7 int, p16_8 int,
        p17 int, p17_1 double, p17_2 double, p17_3 double,
        p20 int, p21_nivel int, p22 int, p23 int, p23_1 int, p24 int, p24_1 int, p27 int,
        calle_lev string, calle_1 string, calle_2 string
    """,
    "bikeways": """
        id_tramo bigint, id_proy bigint, nombre string, tipo_ic string, alcaldia string,
        vialidad string, tipo_via string, estado string, instancia string,
        a_habilita int, a_licita int, a_corte int, long_km double
    """,
    "bikeway_lines": "id_tramo bigint, geometry_json string",
    "boroughs": "nomgeo string, cvegeo int, geometry_json string",
    "code_labels": "field_name string, code string, label_text string",
}


def column_types(table: str) -> dict[str, str]:
    """Return the declared type of each column of a raw table, in column order."""
    return dict(column.split() for column in SCHEMAS[table].split(","))
