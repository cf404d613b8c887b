"""Ambient temperature bands."""

from collections.abc import Sequence

from voltrail.functions.rows import double, text

# Band edges in degrees Celsius, and the labels used for the five bands in tables and charts.
TEMPERATURE_EDGES_C = (0.0, 10.0, 20.0, 30.0)
TABLE_LABELS = ("1. < 0C", "2. 0-10C", "3. 10-20C", "4. 20-30C", "5. 30C+")
CHART_LABELS = ("< 0", "0-10", "10-20", "20-30", "30+")

# The bands compared to compute the cold-weather penalty.
FREEZING_LABEL = TABLE_LABELS[0]
MILD_LABEL = TABLE_LABELS[3]


def assign_band(
    value: str,
    edges: Sequence[float],
    labels: Sequence[str],
    null_label: str | None = None,
) -> str:
    """Return the label of the band containing a value. Lower edges are inclusive.

    Nulls map to `null_label`, which defaults to the last label.
    """
    if len(labels) != len(edges) + 1:
        raise ValueError(
            f"{len(edges)} edges need {len(edges) + 1} labels, got {len(labels)}"
        )
    cases = [
        f"WHEN ({value}) IS NULL THEN {text(labels[-1] if null_label is None else null_label)}"
    ]
    cases += [
        f"WHEN ({value}) < {double(edge)} THEN {text(label)}"
        for edge, label in zip(edges, labels)
    ]
    return f"CASE {' '.join(cases)} ELSE {text(labels[-1])} END"


def temp_band(celsius: str, null_label: str | None = None) -> str:
    """Return the band label from `TABLE_LABELS` for a temperature."""
    return assign_band(celsius, TEMPERATURE_EDGES_C, TABLE_LABELS, null_label)
