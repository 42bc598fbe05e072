"""Small listing tables built by the tests.

The rows are made up for the tests; values are chosen so every expected
feature can be worked out by hand.
"""

from __future__ import annotations

import datetime as dt

from rentsignal.sources.tables import FRESH_RENTALS_SCHEMA, RENTAL_FILES_SCHEMA, RENTALS_SCHEMA

RECEIVED = dt.datetime(2016, 7, 1, 12, 0, 0)

# row_id, interest_level, bedrooms, bathrooms, price, manager, building,
# features, description, longitude, latitude, created
SIX = [
    ("1", "low", 0.0, 1.0, 2500.0, "m1", "b1", ["Pre-War", "Elevator"], "Sunny studio.", -73.99, 40.73, "2016-06-24 07:54:24"),
    ("2", "medium", 2.0, 1.5, 3000.0, "m1", "b1", ["prewar", "PREWAR", "Doorman"], "", -73.98, 40.74, "2016-04-01 00:00:00"),
    ("3", "high", 5.0, 3.0, 9000.0, "m1", "b2", ["Elevator", "Pre War"], "<br />Nice", -73.80, 40.90, "2016-12-31 23:59:59"),
    ("4", "high", 1.0, 0.0, 1800.0, "m2", "b2", [], "!!!", -73.81, 40.89, "2016-03-13 02:30:00"),
    ("5", "low", 4.0, 2.0, 6000.0, "m3", "0", ["Doorman"], "don't", -74.05, 40.70, "2016-05-15 12:00:00"),
    ("6", "low", 3.0, 1.0, 4500.0, "m3", "b3", ["elevator"], "$1,200/mo", 0.0, 0.0, "2016-02-29 18:05:00"),
]


def rental_row(row_id, level, bed, bath, price, manager, building, tags, description, lon, lat, created, photos=None, received=RECEIVED):
    photos = photos if photos is not None else (["a.jpg", "b.jpg"] if row_id == "1" else [])
    return (
        row_id,
        level,
        6800000 + int(row_id),
        manager,
        building,
        bed,
        bath,
        price,
        tags,
        photos,
        description,
        f"{row_id} Street",
        f"{row_id} {row_id} Street",
        lat,
        lon,
        created,
        received,
    )


def six_listings(spark):
    return spark.createDataFrame([rental_row(*r) for r in SIX], RENTALS_SCHEMA)


def fresh_rows(spark, rows):
    """Fresh listings from (row_id, manager, building, price, created, received, description) tuples."""
    out = []
    for row_id, manager, building, price, created, received, description in rows:
        out.append(
            (
                row_id,
                7000000 + int(row_id),
                manager,
                building,
                1.0,
                1.0,
                price,
                ["Elevator"],
                [],
                description,
                "A Street",
                "1 A Street",
                40.75,
                -73.95,
                created,
                received,
            )
        )
    return spark.createDataFrame(out, FRESH_RENTALS_SCHEMA)


# -- column files ----------------------------------------------------------------

LANDED = dt.datetime(2025, 3, 1, 12, 0, 0)

TRAIN_BODIES = {
    "interest_level": '{"1": "low", "2": "medium", "3": "high"}',
    "bathrooms": '{"1": 1, "2": 1.5, "3": 2}',
    "bedrooms": '{"1": 0, "2": 2, "3": 3}',
    "features": '{"1": ["Pre-War", "Elevator", "Elevator"], "2": [], "3": ["caf\\u00e9"]}',
    # "3" is missing from price, so that row is dropped; "2" repeats, the later value wins
    "price": '{"1": 2500, "2": 1000, "2": 3000}',
    "description": '{"1": "Sunny  studio.", "2": "", "3": null}',
    "photos": '{"1": ["a.jpg"], "2": [], "3": []}',
    # "2" is missing from an address, which is allowed
    "display_address": '{"1": "Elm Street", "3": "Oak Street"}',
    "street_address": '{"1": "12 Elm Street", "3": "1 Oak"}',
    "latitude": '{"1": 40.73, "2": 40.74, "3": 40.75}',
    "longitude": '{"1": -73.99, "2": -73.98, "3": -73.97}',
    "building_id": '{"1": "b1", "2": "0", "3": "b2"}',
    "listing_id": '{"1": 6800001, "2": 6800002, "3": 6800003}',
    "manager_id": '{"1": "m1", "2": "m1", "3": "m2"}',
    "created": '{"1": "2016-06-24 07:54:24", "2": "2016-04-01 00:00:00", "3": "2016-12-31 23:59:59"}',
}


def files_frame(spark, drops):
    rows = []
    for drop_id, split, bodies in drops:
        for attribute, body in bodies.items():
            rows.append((f"rent/drops/{drop_id}/{split}/{split}_{attribute}.json", drop_id, split, attribute, LANDED, body))
    return spark.createDataFrame(rows, RENTAL_FILES_SCHEMA)
