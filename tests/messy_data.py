"""Copy a directory of extracts, injecting synthetic data quality issues for testing.

Only the source systems' guarantees are preserved: a few non-null columns and a few unique keys.
"""

from __future__ import annotations

from collections import Counter
from datetime import datetime
from pathlib import Path
from random import Random

from parcelyard.sources.schemas import EXTRACT_SCHEMAS
from tests.helpers import read_extract, write_extracts

_REQUIRED_COLUMNS = {
    "scan_events": {"id_movimiento", "aud_fecha_proc"},
    "shipments": {"id_informes_test", "linea"},
    "trip_headers": {"id_liquidacion"},
    "parcel_measurements": {"feed"},
    "personnel": {"id_legajo"},
    "fleet_entities": {"entidad", "numero"},
    "sheet_rows": {"file_path", "sheet", "modified_at", "row_no"},
    "master_lists": {"list_name"},
    "parcel_charges": {"id_cargo"},
}
_SERIAL_COLUMNS = {
    "scan_events": "id_movimiento",
    "shipments": "id_informes_test",
    "trip_headers": "id_liquidacion",
    "sheet_rows": "row_no",
    "parcel_charges": "id_cargo",
}
# In these extracts, rows that share a serial ID are exact duplicates.
_EXTRACTS_WITH_DUPLICATES = {"scan_events", "parcel_charges"}
_HOT_KEYS = {
    "scan_events": ["gui_numero"],
    "shipments": ["gui_numero"],
    "parcel_lines": ["legajo_nro", "prov_codigo", "fecha_caratula"],
    "parcel_measurements": ["codigo"],
    "route_reports": ["patente"],
    "dispatch_reports": ["patente"],
    "fleet_documents": ["entidad", "id_tabla"],
    "parcel_charges": ["id_pieza"],
}
_EDGE_CASE_CELLS = [
    "",
    "  ",
    "1e3",
    "+5",
    "007",
    "-0",
    "5\n",
    "1.",
    "1.2,5",
    "٣",
    "30/2/2026",
    "1/9/2026 24:00:00",
    "Column9",
]


def write_messy_copy(source_dir: str, target_dir: Path, seed: int) -> str:
    rng = Random(seed)
    return write_extracts(
        target_dir,
        **{
            name: _corrupt_rows(name, read_extract(source_dir, name), rng)
            for name in EXTRACT_SCHEMAS
        },
    )


def _corrupt_rows(extract_name: str, rows: list[dict], rng: Random) -> list[dict]:
    nullable_cols = [
        column
        for column in rows[0]
        if column not in _REQUIRED_COLUMNS.get(extract_name, ())
    ]
    serial_col = _SERIAL_COLUMNS.get(extract_name)
    key_cols = _HOT_KEYS.get(extract_name, [])
    key_counts = Counter(
        tuple(row[column] for column in key_cols)
        for row in rows
        if all(row[c] for c in key_cols)
    )
    hot_key = dict(zip(key_cols, key_counts.most_common(1)[0][0]))
    if extract_name in _EXTRACTS_WITH_DUPLICATES:
        rows = list({row[serial_col]: row for row in rows}.values())

    def corrupt_row(row: dict, rate: float) -> dict:
        changes = {
            c: _corrupt_value(row[c], rng.choice(rows)[c], rng)
            for c in nullable_cols
            if rng.random() < rate
        }
        return {**row, **changes}

    corruption_rate = 0.5 if extract_name == "sheet_rows" else 0.08
    corrupted = [
        corrupt_row({**row, **hot_key} if rng.random() < 0.3 else row, corruption_rate)
        for row in rows
    ]
    near_duplicates = [
        corrupt_row(row, 0.15) for row in rng.sample(corrupted, len(corrupted) // 4)
    ]
    if serial_col:
        near_duplicates = [
            {**row, serial_col: row[serial_col] + 500_000} for row in near_duplicates
        ]
    duplicates = (
        rng.sample(corrupted, len(corrupted) // 8)
        if extract_name in _EXTRACTS_WITH_DUPLICATES or not serial_col
        else []
    )
    return rng.sample(
        corrupted + near_duplicates + duplicates,
        len(corrupted) + len(near_duplicates) + len(duplicates),
    )


def _corrupt_value(value, sampled_value, rng: Random):
    if isinstance(value, list):
        cells = [
            (
                rng.choice([None, f" {cell}", *_EDGE_CASE_CELLS])
                if rng.random() < 0.08
                else cell
            )
            for cell in value
        ]
        return rng.choice([cells, cells, cells[:-1], [*cells, None, "x"]])
    if isinstance(value, str):
        return rng.choice(
            [
                None,
                None,
                sampled_value,
                sampled_value,
                "",
                value.lower(),
                f"{value} ",
                f"\t{value}",
            ]
        )
    if isinstance(value, datetime):
        return rng.choice(
            [
                None,
                sampled_value,
                value.replace(minute=0, second=0),
                value.replace(microsecond=999_999),
            ]
        )
    if isinstance(value, (int, float)) and not isinstance(value, bool):
        return rng.choice([None, None, sampled_value, sampled_value, 0 * value, -value])
    return rng.choice([None, sampled_value])
