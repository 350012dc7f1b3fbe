"""Producer side: assembling orders, encoding events, validating sources, publishing."""

from __future__ import annotations

import datetime as dt
import json
from tidemark.sources.topics import KafkaSettings, source_options


def _shop(spark):
    # Made-up shop rows with a repeated line, an unknown product and a missing price.
    orders = spark.createDataFrame(
        [("O1", "C1", "north", dt.datetime(2024, 1, 1, 9), "web"), ("O1", "C1", "north", dt.datetime(2024, 1, 1, 9), "web"),
         ("O2", "C2", None, None, None), ("O3", "C1", "south", dt.datetime(2024, 1, 2), "app")],
        "order_id string, customer_id string, region string, placed_at timestamp, channel string",
    )
    lines = spark.createDataFrame(
        [("O1", 2, "P2", 3, 1.1), ("O1", 1, "P1", 2, 10.0), ("O1", 1, "P1", 2, 10.0), ("O2", 1, "PX", 0, None), ("O9", 1, "P1", 1, 5.0)],
        "order_id string, line_no int, product_id string, quantity int, unit_price double",
    )
    catalog = spark.createDataFrame([("P1", "Lamp", "home", 10.0), ("P2", 'Cup "x"', "home", 1.1)],
                                    "product_id string, product_name string, category string, list_price double")
    changes = spark.createDataFrame([("O1", " Shipped", dt.datetime(2024, 1, 1, 10)), ("O1", None, None)],
                                    "order_id string, new_status string, changed_at timestamp")
    pays = spark.createDataFrame([("PAY1", "O1", 23.3, "card", dt.datetime(2024, 1, 1, 11)), ("PAY2", "O7", 1.0, None, dt.datetime(2024, 1, 1, 12))],
                                 "payment_id string, order_id string, amount double, method string, authorized_at timestamp")
    return orders, lines, catalog, changes, pays


def test_kafka_options_escape_credentials():
    # Made-up credentials for the test.
    settings = KafkaSettings("broker:9092", username='u"ser', password='p\\w"d')
    opts = source_options(settings, ["a", "b"])
    assert opts["subscribe"] == "a,b" and opts["startingOffsets"] == "earliest" and opts["failOnDataLoss"] == "false"
    assert 'username="u\\"ser"' in opts["kafka.sasl.jaas.config"]
    assert 'password="p\\\\w\\"d"' in opts["kafka.sasl.jaas.config"]
    assert "p\\w" not in repr(settings)
