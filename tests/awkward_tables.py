"""Small versions of all input tables, covering edge cases and skewed keys.

All data is synthetic, and much of it is intentionally malformed.
"""

import json
import random
import warnings
from datetime import date, datetime, timedelta

from axleyard.vehicle_model import (
    BRANCH_BY_NAME,
    BRANCH_NAMES,
    BRANCHES,
    VEHICLE_COLUMNS,
)
from tests.helpers import write_tables, create_zip_bytes

BASE_TIMESTAMP = datetime(2026, 7, 14, 23, 30)
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "1",
    "01",
    "1 ",
    "2",
    "a",
    "A",
    "é",
    "🔧",
    "ｚ",
    "null",
    "a,b",
]
NON_OBJECT_JSON = [
    "5",
    "null",
    "true",
    "[]",
    '[{"ProductID":1}]',
    '"n/a"',
    '"{\\"ProductID\\":1}"',
]
INVALID_JSON = [
    None,
    "",
    " \t\n",
    "{'ProductID':1}",
    '{"ProductID":1',
    '{"ProductID":1},',
    '{"a":1,}',
]
JSON_KEYS = [
    "ProductID",
    "productid",
    "Placement",
    "AssignmentID",
    "REQUIRED",
    "Bar.code",
    "naïve key",
]


def _generate_json_record(rng):
    values = [
        1,
        "1",
        2,
        None,
        "null",
        True,
        " x ",
        "é🔧",
        12345678.25,
        [1, {"a": None}],
        "\n",
    ]
    pairs = [
        f"{json.dumps(key, ensure_ascii=rng.random() < 0.5)}:\n {json.dumps(rng.choice(values))}"
        for key in rng.choices(JSON_KEYS, k=rng.choice([0, 1, 1, 2, 3, 4]))
    ]
    return "{" + ", ".join(pairs) + "}"


def _generate_json_array(rng):
    elements = [
        rng.choice([_generate_json_record(rng)] * 4 + [rng.choice(NON_OBJECT_JSON)])
        for _ in range(12)
    ]
    return " [" + ",".join(elements[: rng.choice([0, 1, 3, 12, 12])]) + "]\n"


def _generate_landing_files(rng):
    valid_zip = create_zip_bytes(("Lost.json", '[{"A":"intact"}]'))
    bridge_rows = [
        {"VehicleID": rng.randrange(9), "engineConfigId": n % 3, "Id": n}
        for n in range(12)
    ]
    edge_case_members = [
        *[
            ("d/", ""),
            ("Read me.txt", "hello"),
            ("Empty.json", "[]"),
            ("Blank.json", "[{}]"),
        ],
        *[
            ("Latin.json", b'[{"A":"\xe9"}]'),
            ("Bom.json", '﻿[{"A":1}]'),
            ("Zero.json", ""),
        ],
        *[
            ("Tail.json", '[{"A":1}] x'),
            ("One.json", '{"A":1}'),
            (".hidden", '[{"A":1}]'),
        ],
        (
            "d/Lé gende.v1.JSON",
            '[5,{"a`b":1,"":2,"x y,z":3,"A`B":4,"select":5},{"X Y,Z":6}]',
        ),
        ("${X}.json", '[{"${X}":1,"it\'s":2}]'),
    ]
    with warnings.catch_warnings(action="ignore"):
        duplicate_member_zip = create_zip_bytes(
            ("Twice.json", '[{"Old":1}]'), ("Twice.json", '[{"New":2}]')
        )
    files = [
        ("PCDB", "concurrent.zip", create_zip_bytes(*edge_case_members)),
        ("PCDB", "current-twice.zip", duplicate_member_zip),
        (
            "PCDB",
            "current-resent-broken.zip",
            create_zip_bytes(("Twice.json", '[{"Newer":3}')),
        ),
        ("QDB", "current-null.zip", None),
        ("QDB", "current-no-bytes.zip", b""),
        ("QDB", "current-no-members.zip", create_zip_bytes()),
        ("PADB", "current-cut.zip", valid_zip[:-9]),
        ("PADB", "current-checksum.zip", valid_zip.replace(b"intact", b"broken")),
        *[
            ("PADB", name, valid_zip)
            for name in ("current.ZIP", "old.zip", "sub/current.zip")
        ],
        ("padb", "current.zip", valid_zip),
        (
            "VCDB",
            "Current.zip",
            create_zip_bytes(("vehicleToEngineConfig.json", json.dumps(bridge_rows))),
        ),
        (
            "VCDB",
            "Current.1.zip",
            create_zip_bytes(("VehicleToBedConfig.json", '[{"VehicleID":1}]')),
        ),
        ("VCDB", "Current.2.zip", create_zip_bytes(("VehicleToDriveType.json", "[]"))),
    ]
    for i in range(12):
        names = rng.sample(
            ["Products.1.json", "x/Products.2.json", "products.json", "B.json"], 2
        )
        members = [(name, _generate_json_array(rng)) for name in names]
        files.append(
            (
                rng.choice(["PCDB", "PADB"]),
                f"CURRENT.{i}.zip",
                create_zip_bytes(*members),
            )
        )
    return [
        (i, dataset, name, BASE_TIMESTAMP - timedelta(hours=i), content)
        for i, (dataset, name, content) in enumerate(files)
    ]


def _generate_json_files(rng):
    paths = [
        "a/Make.json",
        "make.json",
        "Make.v2.json",
        "Part",
        "Part ",
        "d/",
        ".hidden",
    ]
    bodies = [
        *INVALID_JSON,
        *NON_OBJECT_JSON,
        "[{}]",
        '[{},{"a":1}]',
        "[1,]",
        '[{"a":1}]]',
    ]
    bodies += [_generate_json_array(rng) for _ in range(60)]
    return [
        (
            i,
            rng.choice([1, 1, *range(12)]),
            rng.choice(["VCDB", "QDB"]),
            rng.choice(paths),
        )
        + (BASE_TIMESTAMP + timedelta(days=rng.randrange(6)), body)
        for i, body in enumerate(rng.sample(bodies, len(bodies)))
    ]


def _generate_staged_records(rng):
    row_numbers_by_file = {
        "PCDB/1/Products.1.json": [*range(64), *range(128, 1400), 70_000],
        "PCDB/2/products.json": range(-2, 128),
        "PCDB/1/ProductPosition.json": range(3, 40),
        "PCDB/2/ProductPosition.json": range(30),
        "PADB/1/AttributeAssignment.json": [*range(63), *range(64, 90)],
        "PADB/1/Lé gende%+=.json": range(100, 110),
        "PADB/1/.hidden": range(9),
    }
    records = [
        (
            name,
            row_number,
            rng.choice(
                [_generate_json_record(rng)] * 8
                + [rng.choice(INVALID_JSON + NON_OBJECT_JSON)]
            ),
        )
        for name, row_numbers in row_numbers_by_file.items()
        for row_number in row_numbers
    ]
    records += [
        ("Late.json", n, _generate_json_record(rng) if n > 20 else "oops")
        for n in range(30)
    ]
    records += [
        ("NoKeys.json", 0, "{}"),
        ("NoKeys.json", 1, '{"a":1}'),
        ("Bad.json", 0, None),
    ]
    rows = [
        (name, n, BASE_TIMESTAMP + timedelta(hours=rng.randrange(3)), text)
        for name, n, text in records
    ]
    rows += rng.choices(rows, k=100) + [rows[5]] * 500
    return rng.sample(rows, len(rows))


def _generate_warehouse_tables(rng):
    snapshot_dates = [date(2026, 3, 31), date(2026, 4, 30), date(2026, 6, 20), None]
    layer_dates = [("snapshot", day) for day in snapshot_dates] + [
        ("live", None),
        ("history", None),
    ]
    base_columns = ["PRODUCTID", "PLACEMENT", "OTHERID"]
    schemas = [
        base_columns,
        base_columns,
        base_columns,
        ["OTHERID", "PRODUCTID"],
        ["PRODUCTID"],
    ]
    catalog = [
        (dataset, layer, day, name, "TABLE", rng.choice(schemas))
        for dataset, name in [
            ("PCDB", "PRODUCTS"),
            ("PCDB", "PRODUCTPOSITION"),
            ("PADB", "B"),
        ]
        for layer, day in layer_dates
        if layer == "live" or rng.random() < 0.85
    ]
    catalog += [
        ("QDB", "live", None, "RENAMED", "TABLE", ["OLD NAME"]),
        ("QDB", "history", None, "RENAMED", "TABLE", ["NEW.NAME ${X}"]),
        ("QDB", "snapshot", snapshot_dates[0], "RENAMED", "TABLE", ["OLDER"]),
        ("PADB", "history", None, "B_TEMP", "TABLE", ["PRODUCTID"]),
        ("PADB", "live", None, "BXTEMP", "TABLE", ["PRODUCTID", "BID"]),
        ("PADB", "live", None, "VIEW_B", "VIEW", ["PRODUCTID"]),
        ("PADB", "history", None, "BXTEMP", "VIEW", ["PRODUCTID"]),
        ("EQUIPMENT", "live", None, "WAS A VIEW", "VIEW", ["PRODUCTID"]),
        ("EQUIPMENT", "history", None, "WAS A VIEW", "TABLE", ["PRODUCTID"]),
    ]
    rows = [
        (
            table_id,
            [
                rng.choice(
                    EDGE_CASE_STRINGS if name == "PRODUCTID" else EDGE_CASE_STRINGS[:4]
                )
                for name in entry[-1]
            ],
        )
        for table_id, entry in enumerate(catalog)
        for _ in range(rng.choice([0, 12, 12, 14, 14, 14, 40]))
    ]
    type_inference_cases = {
        "FLAG": ["true", " FALSE ", None],
        "WHOLE": ["0", "-12", "999999999999999999"],
        "FRACTION": ["1", "-0.50", " "],
        "DAY": ["2024-02-29", "0001-01-01", ""],
        "NO_DAY": ["2023-02-29", "2024-01-01", None],
        "YEAR_ZERO": ["0000-01-01", None, None],
        "NEARLY": ["007", "1\n", "1234567890123456789"],
        "NOTHING": [None, " ", ""],
    }
    catalog.append(("VCDB", "live", None, "TYPED", "TABLE", list(type_inference_cases)))
    rows += [
        (len(catalog) - 1, list(cells)) for cells in zip(*type_inference_cases.values())
    ]
    return [(table_id, *entry) for table_id, entry in enumerate(catalog)], [
        *rows,
        (999, ["lost"]),
    ]


def _generate_vehicles(rng):
    years = ["2001", "2002", " 2003 ", "2005", "2006", "2004*", None]
    rows = [
        {name: rng.choice(["1", "1", "2", "10", "é", None]) for name in VEHICLE_COLUMNS}
        | {"id": vehicle_id, "year": rng.choice(years)}
        for vehicle_id in [
            *map(str, range(40)),
            "1",
            "1",
            "2",
            "007",
            "000",
            None,
            None,
        ]
    ]
    return [
        *rows,
        rows[3],
        *({**rows[4], "model_id": "1", "year": year} for year in years),
    ]


def _generate_vehicle_links(rng):
    config_ids = ["1", "1", "1", "2", "3", "4", "01", " 2", "0", "99", " ", None]
    vehicle_ids = [*map(str, range(30)), "7", "07", "0 ", "404", None]
    links = [
        (
            str(rng.randrange(60)),
            branch,
            vehicle_id,
            rng.choice(config_ids),
            rng.choice(["x", None]),
        )
        for branch in [*BRANCH_NAMES, "paint"]
        for vehicle_id in vehicle_ids
        for _ in range(rng.choice([0, 1, 1, 2]))
    ]
    links += [(None, "engine", "5", str(config_id), None) for config_id in range(60)]
    links += [
        ("t", b, v, "1", None) for b in ("drive", "engine") for v in ("31", "32", "33")
    ]
    links += [("u", "transmission", "33", "1", None), ("v", "engine", "32", "1", None)]
    return list(dict.fromkeys(links))


def _configs(rng, branch):
    values = [
        None,
        "",
        "-",
        "N/A",
        "U/K",
        " 12 ",
        "2,0",
        "1.500",
        "1.2345",
        "-5",
        "1234567890",
    ]
    overrides = {
        "fuel_type": " DIESEL",
        "transmission_control_type": "Automatic",
        "drive_type": "awd",
    }
    rows = [
        {name: rng.choice(values) for name in branch.columns}
        | {"id": config_id, "branch": branch.name}
        for config_id in [
            "1",
            "2",
            "3",
            "04",
            None,
            *rng.choices(["3", "5", "5", "6"], k=2),
        ]
    ]
    return [
        rows[0] | {k: v for k, v in overrides.items() if k in branch.columns},
        *rows[1:],
        rows[-1],
    ]


def _generate_link_changes(rng):
    changes = []
    for change_id in range(150):
        changed_at = BASE_TIMESTAMP + timedelta(hours=12 * rng.randrange(4))
        delay = timedelta(hours=rng.choice([0, 24, 70]), microseconds=rng.randrange(2))
        changes.append(
            {
                "change_id": change_id,
                "changed_at": rng.choice([changed_at] * 9 + [None]),
                "received_at": changed_at + delay,
                "change_type": rng.choice(
                    ["upsert"] * 6 + ["delete"] * 3 + ["UPSERT", None]
                ),
                "branch": rng.choice(
                    ["engine", "engine", "bed", "drive", "paint", None]
                ),
                "link_id": rng.choice([*map(str, range(20)), *"tttttt", "new", None]),
                "vehicle_id": rng.choice([*map(str, range(12)), "404", None]),
                "config_id": rng.choice(["1", "2", "99", None]),
            }
        )
    return rng.sample(changes, len(changes)) + rng.choices(changes, k=40)


def write_edge_case_tables(folder, seed=1):
    """Write the edge-case tables to ``folder`` and return its path."""
    rng = random.Random(seed)
    catalog, rows = _generate_warehouse_tables(rng)
    product_ids = [*map(str, range(40)), None]
    supersessions = {
        (
            rng.choice(product_ids),
            rng.choice(product_ids),
            rng.choice(["2020-01-01", "2021-01-01", None]),
        )
        for _ in range(60)
    }
    return write_tables(
        folder,
        landing_files=_generate_landing_files(rng),
        json_files=_generate_json_files(rng),
        staged_records=_generate_staged_records(rng),
        warehouse_tables=catalog,
        warehouse_rows=rows,
        vehicles=_generate_vehicles(rng),
        vehicle_links=_generate_vehicle_links(rng),
        engine_configs=_configs(rng, BRANCH_BY_NAME["engine"]),
        transmissions=_configs(rng, BRANCH_BY_NAME["transmission"]),
        chassis_configs=[row for branch in BRANCHES for row in _configs(rng, branch)],
        link_changes=_generate_link_changes(rng),
        product_supersessions=[*sorted(supersessions, key=str), ("x", "x"), ("y", "x")],
    )
