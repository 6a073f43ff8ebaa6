"""Brute-force reference implementations of calculations that cannot be expressed in SQL."""

import csv
import io
import re
import statistics
from collections import Counter
from datetime import datetime
from decimal import Decimal

import numpy as np

from patronage.functions.fields import MISSING_TOKENS
from patronage.functions.status import ALLOWED_STATUSES
from patronage.sources.schemas import REQUIRED_COLUMNS


def assign_nearest_centres(points, centres):
    return np.linalg.norm(points[:, None] - centres[None], axis=2).argmin(axis=1)


def inertia(points, centres):
    return float(
        ((points - centres[assign_nearest_centres(points, centres)]) ** 2).sum()
    )


def run_lloyd_kmeans(points, centres):
    """Run Lloyd's algorithm until cluster assignments stop changing, for at most 300 iterations."""
    labels = None
    for _ in range(300):
        previous_labels, labels = labels, assign_nearest_centres(points, centres)
        if np.array_equal(previous_labels, labels):
            break
        clusters = [points[labels == index] for index in range(len(centres))]
        centres = np.array(
            [
                group.mean(axis=0) if len(group) else centre
                for group, centre in zip(clusters, centres)
            ]
        )
    return centres


def best_inertia(points, k):
    """Return the lowest inertia over ten k-means runs with k-means++ initialization."""
    rng, inertias = np.random.default_rng(0), []
    for _ in range(10):
        centres = points[[rng.integers(len(points))]]
        while len(centres) < k:
            sq_distances = (
                (points - centres[assign_nearest_centres(points, centres)]) ** 2
            ).sum(axis=1)
            centres = np.vstack(
                [
                    centres,
                    points[
                        rng.choice(len(points), p=sq_distances / sq_distances.sum())
                    ],
                ]
            )
        inertias.append(inertia(points, run_lloyd_kmeans(points, centres)))
    return min(inertias)


def z_scores(values):
    values = np.asarray(values, float)
    return (values - values.mean(axis=0)) / np.where(
        np.ptp(values, axis=0) > 0, values.std(axis=0), 1
    )


def silhouettes(points, labels):
    scores = []
    for point, label in zip(points, labels):
        distances = np.linalg.norm(points - point, axis=1)
        other_member_count = np.count_nonzero(labels == label) - 1
        a = distances[labels == label].sum() / max(other_member_count, 1)
        b = min(
            distances[labels == other].mean()
            for other in np.unique(labels)
            if other != label
        )
        scores.append((b - a) / max(a, b) if other_member_count else 0.0)
    return np.array(scores)


def principal_axes(points):
    """Return PCA loadings and variances via SVD, with each component's largest-magnitude loading made positive."""
    _, singular_values, axes = np.linalg.svd(
        points - points.mean(axis=0), full_matrices=False
    )
    loadings = [axis * np.sign(axis[np.abs(axis).argmax()]) for axis in axes]
    return np.array(loadings), singular_values**2 / len(points)


def area_under_roc(scores, labels):
    positives = scores[labels][:, None]
    negatives = scores[~labels][None]
    return ((positives > negatives) + (positives == negatives) / 2).mean()


def count_correct_tree_predictions(points, labels, depth):
    """Count the labels predicted correctly by a greedy decision tree that splits on Gini impurity."""
    counts = Counter(labels)
    splits = [
        feature <= threshold
        for feature in points.T
        for threshold in np.unique(feature)[:-1]
    ]
    if not depth or not splits or len(counts) == 1:
        return max(counts.values())

    def weighted_purity(mask):
        return sum(count**2 for count in Counter(labels[mask]).values()) / mask.sum()

    best = max(
        splits, key=lambda split: weighted_purity(split) + weighted_purity(~split)
    )
    return sum(
        count_correct_tree_predictions(points[mask], labels[mask], depth - 1)
        for mask in (best, ~best)
    )


def _try_parse(text, pattern, convert):
    try:
        return (
            convert(text.strip(" "))
            if text and re.fullmatch(pattern, text.strip(" "), re.ASCII)
            else None
        )
    except ValueError:
        return None


def _cast_record(record):
    return (
        _try_parse(record.get("customer_id"), r"\d{1,18}", int),
        _try_parse(record.get("order_id"), r"\d{1,18}", int),
        _try_parse(
            record.get("order_date"),
            r"\d{4}-\d\d-\d\d([ T](?!24)\d\d:\d\d:\d\d)?",
            datetime.fromisoformat,
        ),
        _try_parse(record.get("order_value"), r"[+-]?\d{1,16}(\.\d\d?)?", Decimal),
        record.get("order_status"),
    )


def _read_file(content):
    """Parse CSV content into a header and one dict per record, omitting missing fields."""
    lines = io.StringIO((content or "").removeprefix("\ufeff"), newline="")
    header, *records = [record for record in csv.reader(lines) if record] or [[]]
    column_indices = {name: header.index(name) for name in header}
    return header, [
        {
            name: record[i]
            for name, i in column_indices.items()
            if i < len(record) and record[i] not in MISSING_TOKENS
        }
        for record in records
    ]


def parse_file_orders(file_id, content):
    header, records = _read_file(content)
    has_required_columns = set(REQUIRED_COLUMNS) <= set(header)
    return [
        (file_id, i, *_cast_record(record))
        for i, record in enumerate(records, 1)
        if has_required_columns
    ]


def compute_file_checks(file_id, content):
    header, records = _read_file(content)
    missing_columns = sorted(set(REQUIRED_COLUMNS) - set(header))
    invalid_counts = {
        "order_date": sum(
            "order_date" in record and _cast_record(record)[2] is None
            for record in records
        ),
        "order_value": sum((_cast_record(record)[3] or 0) < 0 for record in records),
        "order_status": sum(
            record.get("order_status", "").lower() not in ALLOWED_STATUSES
            for record in records
        ),
    }
    counts = [
        None if name in missing_columns else count
        for name, count in invalid_counts.items()
    ]
    null_ok = (
        None
        if missing_columns
        else all(set(REQUIRED_COLUMNS) <= set(record) for record in records)
    )
    return (
        file_id,
        ",".join(missing_columns),
        len(records),
        null_ok,
        *counts,
        not any(counts),
    )


def compute_file_findings(file_id, content):
    header, records = _read_file(content)
    values = [
        value for record in records if (value := _cast_record(record)[3]) is not None
    ]
    q1, _, q3 = statistics.quantiles(values or [0], method="inclusive")
    counts = Counter()
    for record in records:
        _, _, order_date, value, status = _cast_record(record)
        counts.update(
            ("missing", name, None) for name in REQUIRED_COLUMNS if name not in record
        )
        counts["bad_date", "order_date", None] += (
            "order_date" in record and order_date is None
        )
        counts["negative_value", "order_value", None] += (value or 0) < 0
        counts["invalid_status", "order_status", status] += (
            status or ""
        ).lower() not in ALLOWED_STATUSES
        counts["outlier", "order_value", None] += (
            value is not None and not 4 * q1 - 3 * q3 <= value <= 4 * q3 - 3 * q1
        )
    schema_findings = [
        (file_id, "absent_column", c, None, None, None)
        for c in REQUIRED_COLUMNS
        if c not in header
    ]
    return schema_findings + [
        (
            file_id,
            *key,
            count,
            float(
                round(
                    Decimal(100 * count) / len(records), 2 if key[0] == "outlier" else 1
                )
            ),
        )
        for key, count in counts.items()
        if count and key[1] in header
    ]
