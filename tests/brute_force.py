"""Brute-force reference implementations for logic that SQL cannot express."""

import json
import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

from ledgerline.schemas import TIMESTAMP_NTZ, BOOLEAN, LONG, STAGING_SCHEMA, STRING


def find_connected_components(edges, nodes=()):
    """Return the graph's connected components as sets of nodes."""
    components = {
        node: {node}
        for node in [*nodes, *(endpoint for edge in edges for endpoint in edge)]
    }
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[a], components[a]))
    return list(
        {id(component): component for component in components.values()}.values()
    )


def is_one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    shorter, longer = sorted((a, b), key=len)
    return len(longer) == len(shorter) + 1 and any(
        longer[:n] + longer[n + 1 :] == shorter for n in range(len(longer))
    )


def _cast_staging_value(column, text):
    """Cast a string to the staging column's type. Raise if it is invalid or out of range."""
    data_type = STAGING_SCHEMA[column].dataType
    trimmed = str.strip(text, " ")
    if data_type == STRING:
        return text
    if data_type == BOOLEAN:
        return "true t yes y on 1 false f no n off 0".split().index(trimmed.lower()) < 6
    if data_type == TIMESTAMP_NTZ:
        return datetime.strptime(trimmed, "%Y-%m-%d %H:%M:%S")
    if (
        data_type == LONG
        and re.fullmatch("[+-]?[0-9]+", trimmed)
        and -(2**63) <= int(trimmed) < 2**63
    ):
        return int(trimmed)
    if data_type != LONG and re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", trimmed):
        rounded = Decimal(trimmed).quantize(Decimal("0.01"), ROUND_HALF_UP)
        if abs(rounded) < 10**17:
            return rounded
    raise ValueError(text)


def _parse_assignments(raw_json):
    try:
        return {
            column: _cast_staging_value(column, text)
            for column, text in json.loads(raw_json).items()
        }
    except (ValueError, TypeError, KeyError, AttributeError):
        return {}


def apply_bulk_edits_sequentially(staged_rows, edits):
    """Return the staged rows with bulk edits applied one at a time in ``seq`` order."""
    rows = [row | {"edits_applied": 0} for row in staged_rows]
    for edit in sorted(edits, key=lambda edit: edit["seq"]):
        updates = _parse_assignments(edit["set_dict"])
        conditions = _parse_assignments(edit["condition_dict"])
        if updates and conditions and not updates.keys() & {"trn_id", "account_id"}:
            for row in rows:
                if (
                    row["account_id"] == edit["account_id"]
                    and conditions.items() <= row.items()
                ):
                    row.update(updates, edits_applied=row["edits_applied"] + 1)
    return rows
