"""Tests for JSON and CSV parsing. The malformed and random inputs are synthetic."""

from __future__ import annotations

from random import Random

import pytest

from batchgate.operators import landing
from batchgate.operators.job_ids import explode_job_ids
from batchgate.plans.ingest import read_order_files
from batchgate.schemas import JOB_ID_MAPS, LANDING_FILES
from batchgate.sources.files import read_data_file
from tests import plain_parsers
from tests.comparison import assert_same_rows
from tests.rows import create_dataframe, values

JSON_NAMES = [
    "order_id",
    "Order_id",
    "order\\u005fid",
    "amount",
    "note",
    "ship_to",
    "coupon",
]
JSON_VALUES = [
    *["1", "-0", "2.0", "0.1", "1e2", "9223372036854775807", "9223372036854775808"],
    *["null", "true", '"7"', '""', '"a\\"]\\\\\\n\\ud83d\\udce6"', "[1]", "{}"],
    *['{"region": "n", "region": "s", "postal_code": 1}', '"{\\"region\\": \\"n\\"}"'],
]
JSON_CORRUPTION_TOKENS = [
    "]",
    "}",
    ",",
    "'",
    "\t",
    "NaN",
    "0",
    "],[",
    "//",
    "\N{BYTE ORDER MARK}",
    " ",
]
CSV_TOKENS = [
    ",",
    ",",
    '"',
    '""',
    "\n",
    "\r\n",
    "a",
    " ",
    "\\",
    "007",
    "注",
    "\N{LINE SEPARATOR}",
]


def make_file_rows(suffix: str, bodies: list[str]) -> list[dict]:
    return [
        {"file_id": n, "file_name": f"f{suffix}", "body": body}
        for n, body in enumerate(bodies)
    ]


def generate_random_json(rng: Random) -> str:
    def generate_object() -> str:
        field_names = rng.choices(JSON_NAMES, k=rng.randint(0, 5))
        return (
            "{"
            + ", ".join(f'"{name}": {rng.choice(JSON_VALUES)}' for name in field_names)
            + "}"
        )

    elements = [
        generate_object() if rng.random() < 0.9 else rng.choice(JSON_VALUES)
        for _ in range(3)
    ]
    text = "[" + ",\n".join(elements[: rng.randint(0, 3)]) + "]"
    offset = rng.choice([0, len(text), rng.randint(0, len(text))])
    return rng.choice(
        [
            text,
            text,
            text[:offset],
            text[:offset] + rng.choice(JSON_CORRUPTION_TOKENS) + text[offset:],
        ]
    )


def generate_random_csv(rng: Random) -> str:
    column_names = rng.choices(
        ["order_id", '"note"', "amount", " amount", "coupon", ""], k=4
    )
    header = (
        rng.choice(["", "\n"]) + ",".join(column_names) + rng.choice(["\n", "\r\n"])
    )
    return header + "".join(rng.choices(CSV_TOKENS, k=rng.randint(0, 30)))


def test_json_parser_matches_python_reference_on_random_files(spark):
    rng = Random(1)
    files = make_file_rows(".json", [generate_random_json(rng) for _ in range(3_000)])
    parsed_df = landing.parse_files(create_dataframe(spark, LANDING_FILES, files))
    assert_same_rows(
        values(landing.json_orders(parsed_df)), plain_parsers.parse_json_orders(files)
    )
    malformed_file_ids = [
        (file["file_id"],)
        for file in files
        if plain_parsers.parse_json_objects(file["body"]) is None
    ]
    assert (
        values(parsed_df.filter("problem = 'bad_json'"), "file_id")
        == malformed_file_ids
    )


def test_csv_parser_matches_python_reference_on_random_files(spark):
    rng = Random(2)
    files = make_file_rows(".CSV", [generate_random_csv(rng) for _ in range(3_000)])
    result_rows = values(
        landing.csv_orders(
            landing.parse_files(create_dataframe(spark, LANDING_FILES, files))
        )
    )
    assert_same_rows(result_rows, plain_parsers.parse_csv_orders(files))


def test_csv_parser_preserves_bare_carriage_return_and_long_field(spark):
    note = 'line "one",\n' * 200_000
    body = 'order_id,note\na\rb,"' + note.replace('"', '""') + '"\n'
    orders = landing.csv_orders(
        landing.parse_files(
            create_dataframe(spark, LANDING_FILES, make_file_rows(".csv", [body]))
        )
    )
    assert values(orders, "order_id", "note") == [("a\rb", note)]


def test_id_map_decodes_keys_and_accepts_only_plain_integers(spark):
    json_strings = [
        '{"\\u0041 ": "-0", "a": 1}',
        '{"a": "+1"}',
        '{"a": "１"}',
        '{"a": "1\\n"}',
        '{"a": 1e2}',
    ]
    id_maps = [
        {"bundle": str(n), "silver_job_ids": text}
        for n, text in enumerate(json_strings)
    ]
    assert values(explode_job_ids(create_dataframe(spark, JOB_ID_MAPS, id_maps))) == [
        ("0", "A ", 0),
        ("0", "a", 1),
    ]


def test_read_order_files_returns_orders_and_logs_unreadable_files(
    ops, tmp_path, caplog
):
    (tmp_path / "nested").mkdir()
    (tmp_path / "nested" / "12~a.JSON").write_text('[{"order_id": 5}]')
    (tmp_path / "cut off.json").write_text('[{"order_id": 6}, {')
    (tmp_path / "binary.json").write_bytes(b"\xff")
    (tmp_path / "notes.txt").write_text("[]")
    assert values(
        read_order_files(ops, str(tmp_path), "json"), "file_id", "order_id"
    ) == [(12, 5)]
    assert (
        "binary.json: no_body; cut off.json: bad_json; notes.txt: unknown_suffix"
        in caplog.text
    )


def test_read_data_file_infers_format_from_extension(spark, tmp_path):
    (tmp_path / "a.JSON").write_text('[{"n": 1},\n {"n": 2, "text": "x"}]')
    (tmp_path / "b.csv").write_text('code,text\n01,\n02,"say ""a\nb"""\n')
    assert values(read_data_file(spark, f"{tmp_path}/a.JSON")) == [(1, None), (2, "x")]
    assert values(read_data_file(spark, f"{tmp_path}/b.csv")) == [
        ("01", ""),
        ("02", 'say "a\nb"'),
    ]
    with pytest.raises(ValueError, match="c.txt"):
        read_data_file(spark, f"{tmp_path}/c.txt")
