"""Job metrics reports. They are always saved; the ``paydown`` logger is for display only."""

import json
import logging

from paydown.sources.filesystem import Location

log = logging.getLogger("paydown")


def save_report(folder: Location, name: str, metrics: dict) -> None:
    """Write metrics to ``NAME.json`` in `folder`, overwriting any existing file, and log them."""
    (folder / f"{name}.json").write_text(json.dumps(metrics, indent=2))
    log.info("%s: %s", name, metrics)


def load_report(folder: Location, name: str) -> dict:
    """Load the metrics from a saved report."""
    return json.loads((folder / f"{name}.json").read_text())
