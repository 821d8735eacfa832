"""Brute-force reference implementations of the match report, review and scan line jobs."""

from __future__ import annotations

import hashlib
import math
from datetime import timedelta
from fractions import Fraction
from itertools import product

import numpy as np

from tests.brute_force.basics import (
    ANGLES,
    best,
    group_rows,
    is_accepted,
    to_millionths,
    score_at,
    make_variant,
    window,
)
from tests.brute_force.rasters import raster_to_cells

BOX_COLUMNS = ("x", "y", "template_width", "template_height")
NEIGHBOR_OFFSETS = list(product((-1, 0, 1), repeat=2))


def merge_match_reports(tables):
    reports_by_key = group_rows(
        tables.accepted,
        "image_id",
        "template_id",
        "rotation",
        *BOX_COLUMNS,
        "coefficient",
    )
    return [(*group_key, len(reports)) for group_key, reports in reports_by_key.items()]


def _score_reports(tables):
    for report, image, template in tables.known(
        tables.rows("match_reports", "report_id")
    ):
        if report["rotation"] in ANGLES and 0 < report["scale"] <= max(image.shape) + 1:
            variant = make_variant(template, report["rotation"], report["scale"])
            coef = score_at(image, variant, report["x"], report["y"])
            if coef is not None:
                yield report, image, variant, coef


def verify_match_reports(tables):
    scores = {
        report["report_id"]: coef for report, _, _, coef in _score_reports(tables)
    }
    for report in tables.rows("match_reports", "report_id"):
        coef = scores.get(report["report_id"])
        yield (
            report["report_id"],
            (
                "unscored"
                if coef is None
                else "confirmed" if to_millionths(coef) >= 700_000 else "rejected"
            ),
            coef,
        )


def climb_to_peak(tables):
    for report, image, variant, coef in _score_reports(tables):
        x, y, moves = report["x"], report["y"], 0
        while True:
            neighbors = [
                (x + dx, y + dy, score_at(image, variant, x + dx, y + dy))
                for dx, dy in NEIGHBOR_OFFSETS
            ]
            best_neighbor = best(
                [anchor for anchor in neighbors if anchor[2] is not None]
            )
            if to_millionths(best_neighbor[2]) <= to_millionths(coef):
                break
            (x, y, coef), moves = best_neighbor, moves + 1
        yield report["report_id"], x, y, coef, moves


def _exceeds_iou_threshold(first, second):
    intersection = 1
    for axis, side in (("x", "template_width"), ("y", "template_height")):
        intersection *= max(
            min(first[axis] + first[side], second[axis] + second[side])
            - max(first[axis], second[axis]),
            0,
        )
    return (
        2 * intersection
        > sum(box["template_width"] * box["template_height"] for box in (first, second))
        - intersection
    )


def suppress_overlaps(tables):
    for group_key, reports in group_rows(
        tables.accepted, "image_id", "template_id"
    ).items():
        selected_reports = []
        for report in sorted(
            reports, key=lambda report: (-report["coefficient"], report["report_id"])
        ):
            if not any(
                _exceeds_iou_threshold(report, selected)
                for selected in selected_reports
            ):
                selected_reports.append(report)
                yield report["report_id"], *group_key, *(
                    report[name] for name in BOX_COLUMNS
                ), report["coefficient"]


def group_adjacent_matches(tables):
    for group_key, reports in group_rows(
        tables.accepted, "image_id", "template_id"
    ).items():
        by_anchor = group_rows(reports, "x", "y")
        unvisited = set(by_anchor)
        while unvisited:
            component = [unvisited.pop()]
            for x, y in component:
                neighbors = {
                    (x + dx, y + dy) for dx, dy in NEIGHBOR_OFFSETS
                } & unvisited
                component += neighbors
                unvisited -= neighbors
            xs, ys = zip(*component)
            max_coef = max(
                report["coefficient"]
                for anchor in component
                for report in by_anchor[anchor]
            )
            yield *group_key, *min(component), max(xs), min(ys), max(ys), len(
                component
            ), max_coef


def suggest_search_regions(tables):
    for group_key, reports in group_rows(
        tables.accepted, "camera_id", "template_id"
    ).items():
        count, bounds = len(reports), []
        for axis in "xy":
            coords = sorted(report[axis] for report in reports)
            bounds += [
                coords[math.ceil(Fraction(count, 20)) - 1],
                coords[math.ceil(Fraction(19 * count, 20)) - 1] + 1,
            ]
        if group_key[0] is not None:
            yield *group_key, count, *bounds


def matched_images(tables):
    """Yield the exact daily and cumulative distinct image counts that the approximate count job estimates."""
    daily_matches = {
        (report["template_id"], report["received_at"].date(), report["image_id"])
        for report in tables.accepted
    }
    for (template_id, day), rows in group_rows(daily_matches, 0, 1).items():
        yield template_id, day, len(rows), len(
            {row[2] for row in daily_matches if row[0] == template_id and row[1] <= day}
        )


def stream_hourly_matches(tables):
    timestamped = [report for report in tables.accepted if report["seen_at"]]
    hourly = [
        {**report, "hour": report["seen_at"].replace(minute=0, second=0, microsecond=0)}
        for report in timestamped
    ]
    for group_key, reports in group_rows(hourly, "hour", "template_id").items():
        late_count = sum(
            report["received_at"] - report["seen_at"] > timedelta(minutes=10)
            for report in reports
        )
        yield *group_key, len(reports), late_count, max(
            report["coefficient"] for report in reports
        )


def stream_current_matches(tables):
    key_columns = ("image_id", "template_id", "rotation", "scale", "x", "y")
    for placement, reports in group_rows(
        tables.rows("match_reports"), *key_columns
    ).items():
        latest = max(
            reports, key=lambda report: (report["received_at"], report["report_id"])
        )
        if is_accepted(latest):
            yield *placement, latest["report_id"], latest["coefficient"], latest[
                "received_at"
            ]


def stream_sightings(tables):
    timestamped = [
        report
        for report in tables.accepted
        if report["seen_at"] and report["camera_id"] is not None
    ]
    timestamped.sort(key=lambda report: report["seen_at"])
    for group_key, reports in group_rows(
        timestamped, "camera_id", "template_id"
    ).items():
        sessions = [[reports[0]]]
        for report in reports[1:]:
            if report["seen_at"] - sessions[-1][-1]["seen_at"] > timedelta(seconds=60):
                sessions.append([])
            sessions[-1].append(report)
        for session in sessions:
            yield (
                *group_key,
                session[0]["seen_at"],
                session[-1]["seen_at"],
                len(session),
                max(report["coefficient"] for report in session),
            )


def stream_assemble_scans(tables):
    sorted_lines = sorted(
        tables.rows("scan_lines"), key=lambda line: (line["sent_at"], line["line_id"])
    )
    for (scan_id,), scan_lines in group_rows(sorted_lines, "scan_id").items():
        lines = {line["y"]: line for line in scan_lines}
        all_lines_valid = all(
            line["height"] == len(lines) and line["argb"] and None not in line["argb"]
            for line in lines.values()
        )
        lengths = {len(line["argb"] or []) for line in lines.values()}
        if (
            all_lines_valid
            and sorted(lines) == list(range(len(lines)))
            and len(lengths) == 1
        ):
            data = np.array([lines[y]["argb"] for y in sorted(lines)], "<i4").tobytes()
            yield scan_id, len(lines), True, len(lines[0]["argb"]), hashlib.sha256(
                data
            ).hexdigest()
        else:
            yield scan_id, len(lines), False, None, None


def _get_in_bounds_reviews(tables):
    for review, image, template in tables.known(tables.rows("reviews", "review_id")):
        patch = window(image, template.shape, review["x"], review["y"])
        if patch is not None:
            yield {
                **review,
                "window": patch,
                "coef": score_at(image, template, review["x"], review["y"]),
            }


def scored_reviews(tables):
    return [
        review
        for review in _get_in_bounds_reviews(tables)
        if review["coef"] is not None
    ]


def _group_labeled_reviews_by_template(tables):
    labeled_reviews = [
        review for review in scored_reviews(tables) if review["is_match"] is not None
    ]
    return [
        (template_id, reviews)
        for (template_id,), reviews in group_rows(
            labeled_reviews, "template_id"
        ).items()
    ]


def align_template(tables):
    for review in _get_in_bounds_reviews(tables):
        template = tables.templates[review["template_id"]]
        yield from (
            (review["review_id"], dx, dy, value, template[dy, dx])
            for dx, dy, value in raster_to_cells(review["window"])
        )


def _compute_confusion_counts(reviews, rate):
    outcomes = [
        (to_millionths(review["coef"]) >= rate * 10_000, review["is_match"])
        for review in reviews
    ]
    return [outcomes.count(outcome) for outcome in product((True, False), repeat=2)]


def success_rate_sweep(tables):
    for (template_id, reviews), rate in product(
        _group_labeled_reviews_by_template(tables), range(50, 100, 5)
    ):
        tp, fp, fn, _ = counts = _compute_confusion_counts(reviews, rate)
        yield (
            template_id,
            rate,
            *counts,
            *(tp / (tp + errors) if tp + errors else None for errors in (fp, fn)),
        )


def learn_success_rates(tables):
    for template_id, reviews in _group_labeled_reviews_by_template(tables):
        confusion_counts = (
            _compute_confusion_counts(reviews, rate) for rate in range(101)
        )
        f1 = [
            Fraction(2 * tp, 2 * tp + fp + fn or 1)
            for tp, fp, fn, _ in confusion_counts
        ]
        best_rate = max(
            (value, -abs(rate - 70), rate) for rate, value in enumerate(f1)
        )[2]
        yield template_id, len(reviews), best_rate, float(f1[best_rate]), float(f1[70])


def calibrate_scores(tables):
    for template_id, reviews in _group_labeled_reviews_by_template(tables):
        features = np.array([[1, review["coef"]] for review in reviews])
        labels = np.array([review["is_match"] for review in reviews])
        weights = np.zeros(2)
        for _ in range(300):
            probabilities = 1 / (1 + np.exp(-features @ weights))
            hessian = features.T @ (
                features * (probabilities * (1 - probabilities))[:, None]
            ) + 0.1 * np.eye(2)
            weights -= 0.2 * np.linalg.solve(
                hessian, features.T @ (probabilities - labels) + 0.1 * weights
            )
        for percent in range(0, 101, 10):
            yield template_id, percent, 1 / (
                1 + math.exp(-weights @ (1, percent / 100))
            ), len(reviews)


def learn_mean_templates(tables):
    placements = group_rows(
        _get_in_bounds_reviews(tables), "image_id", "template_id", "x", "y"
    ).values()
    confirmed = [
        reviews[0]
        for reviews in placements
        if sum({True: 1, False: -1, None: 0}[review["is_match"]] for review in reviews)
        > 0
    ]
    for (template_id,), reviews in group_rows(confirmed, "template_id").items():
        mean = np.mean([review["window"] for review in reviews], axis=0)
        yield from (
            (template_id, *cell, len(reviews)) for cell in raster_to_cells(mean)
        )


def learn_correlation_filters(tables):
    for template_id, reviews in _group_labeled_reviews_by_template(tables):
        centered_patches = [
            review["window"].ravel() - review["window"].mean() for review in reviews
        ]
        design_matrix = np.array(
            [[*(values / np.linalg.norm(values)), 1] for values in centered_patches]
        )
        targets = [1 if review["is_match"] else -1 for review in reviews] + [
            0
        ] * design_matrix.shape[1]
        weights = np.linalg.lstsq(
            np.vstack([design_matrix, np.eye(design_matrix.shape[1])]), targets
        )[0]
        for cell in raster_to_cells(
            weights[:-1].reshape(tables.templates[template_id].shape)
        ):
            yield template_id, *cell, weights[-1], len(reviews)
