"""Standard-library reference parsers for landed files, used to validate the Spark expressions."""

from __future__ import annotations

import csv
import io
import json

CSV_FIELDS = ["order_id", "customer_id", "postal_code", "amount", "note", "coupon"]


def _reject_json_constant(constant: str) -> None:
    raise ValueError(constant)


def parse_json_objects(body: str) -> list[dict] | None:
    try:
        records = json.loads(body, parse_constant=_reject_json_constant)
    except ValueError:
        return None
    is_valid = isinstance(records, list) and all(
        isinstance(record, dict) for record in records
    )
    return records if is_valid else None


def _get_typed_field(record: dict, name: str, *types: type) -> object:
    return record.get(name) if type(record.get(name)) in types else None


def _parse_json_order(record: dict) -> tuple:
    ids = [_get_typed_field(record, name, int) for name in ("order_id", "customer_id")]
    amount = _get_typed_field(record, "amount", int, float)
    ship_to = _get_typed_field(record, "ship_to", dict) or {}
    return (
        *[
            value if value is not None and -(2**63) <= value < 2**63 else None
            for value in ids
        ],
        None if amount is None else float(amount),
        *[_get_typed_field(ship_to, name, str) for name in ("region", "postal_code")],
        *[_get_typed_field(record, name, str) for name in ("note", "coupon")],
    )


def _filter_by_suffix(files: list[dict], suffix: str) -> list[dict]:
    return [
        file
        for file in files
        if file["file_name"].lower().endswith(suffix) and file["body"] is not None
    ]


def parse_json_orders(files: list[dict]) -> list[tuple]:
    return [
        (file["file_id"], *_parse_json_order(record))
        for file in _filter_by_suffix(files, ".json")
        for record in parse_json_objects(file["body"]) or []
    ]


def parse_csv_orders(files: list[dict]) -> list[tuple]:
    return [
        (file["file_id"], *map(record.get, CSV_FIELDS))
        for file in _filter_by_suffix(files, ".csv")
        for record in csv.DictReader(
            io.StringIO(file["body"].lstrip("\r\n"), newline="")
        )
    ]
