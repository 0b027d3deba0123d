"""Rows that sit on every boundary. All of them, the corrupt text included, are made up for the tests."""

import json
import random
from datetime import UTC, timedelta

from meterworks.functions.times import SECOND, epoch_micros
from tests.helpers import (
    ABSENT,
    at,
    make_document,
    serialize_documents,
    json_date,
    message,
    make_line_rows,
    payload,
    point,
    make_summary_row,
    trip,
)


def trips():
    rng = random.Random(1)
    base_ts = epoch_micros("2019-03-10 05:00:00")
    # Near-duplicates of one trip with shifted timestamps that span the start of daylight saving time.
    shifted_trips = [
        trip(
            base_ts + rng.randrange(9_000) * SECOND,
            base_ts + rng.randrange(9_000, 9_400) * SECOND,
            "2019-03",
        )
        for _ in range(400)
    ]
    extremes = [
        None,
        0,
        -1,
        -3_600_000_001,
        1_547_114_400_000,
        2**62,
        -(2**62),
        253402300800000000,
    ]
    boundaries = [
        "1999-12-31 23:59:59.999999",
        "2000-01-01",
        "2030-01-01 00:00:00.999999",
        "2030-01-01 00:00:01",
    ]
    return [
        *shifted_trips,
        *[trip()] * 200,
        *(trip(pickup=ts) for ts in extremes + boundaries),
        *(trip(dropoff=ts) for ts in extremes + boundaries),
        trip("2019-01-10 11:00:00.1", "2019-01-10 11:00:00.9"),
        trip(
            "2019-01-31 23:50:00",
            "2019-02-01 00:00:00",
            trip_distance=300.0,
            fare_amount=1000.0,
        ),
        trip(
            "2018-12-31 23:00:00",
            "2018-12-31 23:30:00",
            trip_distance=300.5,
            fare_amount=-1.0,
            vendorid=None,
        ),
        trip("2019-01-10 10:05:06.780999", fare_amount=7.004),
        trip("2019-01-11 10:05:06.780", None, passenger_count=0),
        trip("2019-01-11 10:05:06.780", "2019-01-11 11:00:00", passenger_count=None),
        trip("2019-01-11 10:05:06.780", "2019-01-11 11:00:00", passenger_count=4),
        *(
            trip(passenger_count=2, total_amount=total)
            for total in (1.005, -2.675, 0.125, None, 99999999.99)
        ),
        *(trip(passenger_count=3, total_amount=total) for total in (-0.01, *[0.0] * 7)),
        trip(
            passenger_count=5, total_amount=None, trip_distance=None, fare_amount=None
        ),
        trip(passenger_count=-1, pulocationid=None, dolocationid=132, fare_amount=0.0),
        trip(
            passenger_count=None, pulocationid=132, dolocationid=None, fare_amount=-0.0
        ),
        trip(pulocationid=2**53, fare_amount=100.0),
        trip(pulocationid=2**53 + 1, fare_amount=-0.001),
        trip(label="2018-12"),
        trip(label="2019-11", store_and_fwd_flag="n"),
        trip(label="2020-01"),
    ]


def resent_trips():
    return [
        *[trip()] * 150,
        trip(
            passenger_count=5, total_amount=None, trip_distance=None, fare_amount=None
        ),
        trip(passenger_count=8, fare_amount=-3.0),
        trip(label="2019-08"),
        trip(label="2019-11", store_and_fwd_flag="N"),
        trip(label="2018-12", total_amount=0.005),
    ]


def documents():
    rng = random.Random(2)
    dates = [
        "2019-01-01",
        "2019-01-01 23:59:59.999",
        "2019-01-02",
        "2019-02-01 03:00",
        "1969-12-31 23:59:59.999",
    ]
    ts_strings = [
        "2019-01-10T10:05:06.780999+05:30",
        "2019-03-10 02:30:00",
        "01/10/2019 12:05:06 AM",
        "2019-02-30 00:00:00",
    ]
    non_dates = [
        ABSENT,
        None,
        "",
        "soon",
        "2019",
        True,
        [1],
        {},
        {"$date": 5},
        {"$date": "today"},
        1e30,
        -1,
        -0.5,
    ]
    timestamps = [
        *map(json_date, [*dates, "2019-03-10 05:45", "2041-06-30 12:00"]),
        *ts_strings,
        *non_dates,
        1547114706780999,
        json_date("2019-01-01") | {"zone": "UTC"},
        json.dumps(json_date("2019-01-01")),
    ]
    locations = [
        None,
        "here",
        point(0, 0),
        point(180, 90),
        point(180.5, 0),
        point("1", 2),
        point(-179.9995, -0.000005),
    ]
    locations += [
        {"type": "Point", "coordinates": [1]},
        {"type": "Point", "coordinates": [1, 2, None]},
    ]
    meta_values = [
        ABSENT,
        None,
        5,
        {},
        {"year": 2019, "month": "02"},
        {"partition": None, "year": "2019", "month": 1},
    ]
    meta_values += [
        {"partition": {}, "year": 2019, "month": 1},
        {"year": 2019, "month": 13},
        {"year": "x", "month": 1},
    ]
    meta_values += [
        {"time_bucket": bucket}
        for bucket in (None, "noon", json_date("2019-01-01 05:00"))
    ]
    clustered_points = (
        point(round(rng.gauss(-73.98, 0.004), 5), round(rng.gauss(40.75, 0.004), 5))
        for _ in range(300)
    )
    return [
        *[make_document(loc=point(-73.9855, 40.758))] * 200,
        *(
            make_document(loc=location, fare_amount=index / 4)
            for index, location in enumerate(clustered_points)
        ),
        *(make_document(ts) for ts in timestamps),
        *(
            make_document(dropoff={"time": ts, "location_id": 132})
            for ts in timestamps
            if ts is not ABSENT
        ),
        *(
            make_document(json_date("2019-01-01 08:00"), location_id)
            for location_id in (132.0, "132", 132.5, None, ABSENT, 1, 2)
        ),
        *(make_document(loc=location) for location in locations * 2),
        *(make_document(meta=meta) for meta in meta_values),
        *(
            make_document(trip_id=trip_id)
            for trip_id in (None, 5, "5", "a", "a", "A", "", "")
        ),
        *(
            make_document(fare_amount=fare)
            for fare in (7, 7.5, 10, 100.0, 1.005, -0.001, "7", None, ABSENT)
        ),
        *(
            make_document(pickup=pickup)
            for pickup in (ABSENT, None, "x", [{"time": 1}])
        ),
        make_document(
            year=2019, month=None, note="ü" * 5_000, tags=[{"a": 1}], Pickup=1
        ),
        make_document(
            a={
                "b": {"c": {"d": {"e": {"f": {"g": json_date("2019-01-01"), "h": {}}}}}}
            },
            **{"a.b": {"c": 1}},
        ),
        {},
    ]


def zones():
    centroids = [
        (132, -73.78, 40.64),
        (7, -73.98, 40.75),
        (1, None, 40.0),
        (2, 200.0, 0.0),
        (3, 179.9, 0.0),
        (4, 0, -90),
    ]
    return [
        {
            "location_id": location_id,
            "zone_name": "Zone",
            "district": "North" if lon else None,
            "lon": lon,
            "lat": lat,
        }
        for location_id, lon, lat in centroids
    ]


def served_summary():
    return [
        make_summary_row(2019, 1, 1, 10, 5),
        make_summary_row(2019, 1, 5, 10, 5),
        make_summary_row(2019, 13, 1.5, 1000.0001, -1),
        make_summary_row(2019, 2, -1.5, 10, None),
        make_summary_row(2018, 0, -1, None, 0),
        make_summary_row(-5, 100, 0, 1000, 1),
    ]


def summary_loads():
    batches = {
        "2020-02-01": [(2019, 1, 1, 11, 5)] * 3
        + [(None, 1, 1, 1, 1), (2019, 2, None, None, 1)],
        "2020-03-01": [
            (2019, 1, 1, None, None),
            (2020, 1, 1, 2, 2),
            (2020, 1, 1, 3, 3),
            (2019, 2, None, None, 2),
        ],
        "2020-02-29 23:59:59.999999": [(2020, 1, 1, 9, 9), (2017, 1, -2, -1, 9)],
    }
    rows = [
        make_summary_row(*row, sent_at=at(sent_at).replace(tzinfo=UTC))
        for sent_at, batch in batches.items()
        for row in batch
    ]
    return [row | {"load_row_id": row_id} for row_id, row in enumerate(rows)]


def messages():
    rng = random.Random(3)
    corrupt = [
        None,
        b"",
        b"  ",
        b"null",
        b"[]",
        b"5",
        b"\xff\xfe",
        b'{"device_id":"\xff"}',
        b"{'device_id':'d1'}",
    ]
    corrupt += [
        payload()[:-1],
        payload() + b" x",
        payload() * 2,
        b"[" + payload() + b"]",
        b"/**/" + payload(),
    ]
    corrupt += [
        payload() + b"," + payload(),
        payload(temperature_c="60"),
        payload(vibration_g=True),
    ]
    corrupt += [
        payload(ts)
        for ts in (
            "",
            "2025",
            "2025-02-30T00:00:00",
            "2025-02-26T12:00:00Z\n",
            1740571200,
        )
    ]
    field_overrides = [
        *({"temperature_c": value} for value in (-50, 150, -50.1, 150.1, None, ABSENT)),
        *({"vibration_g": value} for value in (0, -0.1, None)),
        *(
            {"status": value}
            for value in (
                None,
                "",
                "ok",
                " Warn ",
                "fail",
                "ＯＫ",
                "faıl",
                "oK",
                "OK\t",
                1,
            )
        ),
        *(
            {"site": value}
            for value in (
                None,
                "",
                "a/b=c",
                "Ulmsåter",
                "..",
                "x" * 400,
                {"z": 1, "a": [True]},
            )
        ),
        {"site": "__HIVE_DEFAULT_PARTITION__"},
        {
            "temperature_c": 151,
            "vibration_g": -1,
            "status": "ok",
            "extra": {"status": "FAIL"},
        },
    ]
    first_day_payloads = [
        *corrupt,
        b"{}",
        *[payload()] * 200,
        *(
            payload(f"2025-02-26T11:{minute:02d}:00Z", "d2", **overrides)
            for minute, overrides in enumerate(field_overrides)
        ),
        *(
            payload(f"2025-02-26 16:{minute:02d}:00+05:00", "d2")
            for minute in range(0, len(field_overrides), 2)
        ),
        *(
            payload(device_id=device_id)
            for device_id in (None, ABSENT, "", "D1", "d1 ", 17)
        ),
        *(
            payload(ts, "d3")
            for ts in (None, ABSENT, "1970-01-01T00:00:00Z", "1969-12-31T23:59:59.5")
        ),
        *(
            payload(ts, "d3")
            for ts in ("2025-02-26T11:50:01.999999", "2025-02-26T11:50:00.999999")
        ),
    ]
    rows = [(value, "2025-02-26 12:00:01") for value in first_day_payloads]

    # A high-volume device spanning two midnights, with gaps of exactly five and ten minutes and late duplicates.
    for start in ("2025-02-28 22:00", "2025-03-02 22:00"):
        event_ts = at(start)
        for _ in range(120):
            event_ts += timedelta(seconds=rng.choice([1, 30, 30, 60, 300, 300, 301]))
            status = rng.choice(["OK", "OK", "WARN", "WARN", "FAIL", "warn"])
            temperature = round(
                rng.gauss(60, 2) + rng.choice([0] * 15 + [9, 14, 80]), 1
            )
            for delay in rng.choice(
                [[2], [2], [2, 3], [2, 90_000], [4_000], [180_000]]
            ):
                ingest_ts = (event_ts + timedelta(seconds=delay)).isoformat()
                rows.append(
                    (
                        payload(
                            event_ts.isoformat(),
                            "d4",
                            status=status,
                            temperature_c=temperature + delay % 2,
                        ),
                        ingest_ts,
                    )
                )
    rows.append((payload("2035-01-01T00:00:00Z", "d5"), "2025-03-03 00:00:00"))
    rng.shuffle(rows)
    return [
        message(msg_id, value, ingest_ts)
        for msg_id, (value, ingest_ts) in enumerate(rows)
    ]


def sensor_lines():
    lines = [
        "DEVICE_ID,ts,temperature_c,vibration_g,status,site,line",
        "",
        "   ",
        ",,,,,,",
        *["d9,2025-02-23T00:00:00Z,50,0.3,OK,north,L1"] * 2,
        "d9,2025-02-23 01:00:00+01:00,99,0.3,OK,north,L1",
        '"d9","2025-02-23 02:00:00.5","1e1","",ok,"north, annex", L1 ',
        "d1,2025-02-26T12:00:00Z,70,,,north,L1",
        "device_id,again",
        "d9,2025-02-23T00:00:00Z,50,0.3,OK,north",
        "d9,2025-02-23T00:00:00Z,50,0.3,OK,north,L1,",
        'd9,2025-02-23T00:00:00Z,50,0.3,OK,"north,L1',
        "d9,02/23/2025 01:00:00 AM,50,0.3,OK,north,L1",
        f'd9,2025-02-24T00:00:00Z,-.5,5.,OK,"{"x," * 20_000}",L1',
        *(
            f"d9,2025-02-23T00:00:00Z,{temperature},0.3,OK,north,L1"
            for temperature in ("NaN", "1d", "1.2.3", "0x1", "n/a")
        ),
    ]
    return make_line_rows({"sensors/a.csv": lines})


def trip_lines():
    def make_line(vendor="1", ts="2019-01-10 10:00:00"):
        return f"{vendor},{ts},,1,2.5,1, N,132,7,1,7,0,0.5,0,0,0.3,7.8,"

    timestamps = [
        "01/10/2019 12:00:00 AM",
        "01/10/2019 13:00:00 PM",
        "02/30/2019 01:00:00 AM",
    ]
    timestamps += ["1500-01-01T00:00:00.000001Z"]
    return make_line_rows(
        {
            "taxi/year=2019/month=01/a.csv": [
                "VendorID,x",
                make_line(),
                make_line(),
                *(make_line(ts=ts) for ts in timestamps),
            ],
            "taxi/year=2019/month=02/year=2020/month=03/b.csv": [
                make_line(v) for v in ('"2"', "1.0", "2147483648", "")
            ],
            "taxi/year=2019/c.csv": [make_line(), make_line() + ","],
        }
    )


def driver_log_rows():
    def make_record(epoch_id, ts="2025-01-08T10:00:00Z", **overrides):
        return json.dumps(
            {"epoch_id": epoch_id, "ts": ts, "rows": 10, "bad_json": 1, "bad_status": 2}
            | overrides
        )

    lines_by_file = {
        "date=2025-01-08/1.json": [
            make_record(0),
            make_record(1),
            make_record(1, None, rows=99),
            make_record(5, rows="7"),
        ],
        "date=2025-01-08/later/1.json": [make_record(200_000)],
        "date=2025-01-09/1.json": [
            make_record(5, "2025-01-09 01:00:00+02:00", rows=0),
            make_record(2.0, 17),
            make_record(0)[:-3],
        ],
        "elsewhere/2.json": [
            make_record(3, rows=0),
            make_record(3, rows=None),
            make_record(65_535),
            make_record(65_537, bad_json=1.5),
        ],
        "date=2025-01-08/3.json": [
            "",
            "[]",
            make_record(-1),
            make_record("1"),
            make_record(1.5),
            make_record(None),
            make_record(1) + " x",
        ],
    }
    return [
        row | {"run_id": int(row["file_path"][-6])}
        for row in make_line_rows(lines_by_file)
    ]


def build_table_rows():
    return {
        "trips_raw": trips(),
        "trips_resent": resent_trips(),
        "trip_docs": serialize_documents(documents()),
        "taxi_zones": zones(),
        "summary_served": served_summary(),
        "summary_loads": summary_loads(),
        "sensor_messages": messages(),
        "sensor_csv_lines": sensor_lines(),
        "trip_csv_lines": trip_lines(),
        "metrics_log_lines": driver_log_rows(),
    }
