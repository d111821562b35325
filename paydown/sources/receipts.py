"""Completion receipts that let a restarted job detect output that is complete and up to date."""

import hashlib
import json

from paydown.sources.filesystem import Location

RECEIPT_FILE = "_receipt.json"


def write_receipt(source: Location, target: Location, metrics: dict) -> None:
    """Write a receipt to `target` with `metrics` and a fingerprint of the source and output."""
    receipt = {"files": _compute_fingerprint(source, target), "figures": metrics}
    (target / RECEIPT_FILE).write_text(json.dumps(receipt))


def read_valid_receipt(source: Location, target: Location) -> dict | None:
    """Return the recorded metrics, or None if `target` is incomplete or either location changed."""
    if not (target / RECEIPT_FILE).exists():
        return None
    try:
        receipt = json.loads((target / RECEIPT_FILE).read_text())
    except json.JSONDecodeError:
        return None
    return (
        receipt["figures"]
        if receipt["files"] == _compute_fingerprint(source, target)
        else None
    )


def _compute_fingerprint(source: Location, target: Location) -> str:
    output_files = [(file.name, file.size) for file in target.listing()]
    payload = repr((source.listing(), source.total_size(), output_files))
    return hashlib.sha256(payload.encode()).hexdigest()
