"""PII detection and redaction for email addresses, IP addresses, card numbers and phone numbers.

Values in a standard format that pass validation are always redacted. Loose patterns generate additional, overlapping
candidates. Boosted trees score these on format and context, and those above a calibrated threshold are also redacted.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, when, xxhash64

from parcelyard.llm import boosting
from parcelyard.llm.batches import with_batch_columns, map_batches, sanitize_text
from parcelyard.llm.pii_candidates import (
    KINDS,
    Span,
    features,
    find_loose_spans,
    find_strict_spans,
)

# Every strict or loose span contains a match for this pattern, so texts without one can be skipped.
_PREFILTER_PATTERN = (
    r"(?i)[0-9@]|[\[({]at[\])}]|:[a-f]*:| at [^ .]+(\.[^\s]| ?[\[({]| dot )"
)
_CANDIDATES_PER_BATCH = 20_000


class Finding(NamedTuple):
    """A span to redact. A `strict` finding matches a standard format and has probability 1."""

    kind: str
    start: int
    end: int
    probability: float
    strict: bool


@dataclass(frozen=True)
class PiiModel:
    """Boosted trees with a linear calibration of their margins and a redaction threshold for each PII kind."""

    trees: list[boosting.Tree]
    calibration: tuple[float, float]
    thresholds: dict[str, float]

    def probabilities(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Return, for each feature row, the calibrated probability that its span exactly matches a PII value."""
        slope, intercept = self.calibration
        return boosting.sigmoid(
            slope * boosting.predict_margins(self.trees, feature_matrix) + intercept
        )


def fit_pii_model(
    labeled_docs: DataFrame, min_precision: float = 0.98, max_candidates: int = 50_000
) -> PiiModel:
    """Fit on `text` and ground-truth `spans` (kind, start, end), e.g. from `pii_examples.generate_synthetic_examples`.

    At most `max_candidates` candidate spans are sampled by hash and collected. Candidates from 75% of the texts train
    the trees. The rest are held out for calibration and to set each kind's threshold to the lowest probability, at
    least 0.5, that achieves `min_precision`. Both splits must contain positive and negative candidates.
    """
    texts = labeled_docs.select(
        sanitize_text("text").alias("text"),
        "spans",
        xxhash64("text").alias("text_hash"),
    )
    candidates = map_batches(
        texts, _label_candidates, "text_hash bigint, features binary, personal boolean"
    )
    sample = (
        candidates.orderBy(xxhash64(*candidates.columns), "features")
        .limit(max_candidates)
        .toArrow()
    )
    labels = sample["personal"].to_numpy()
    held_out = sample["text_hash"].to_numpy() % 4 == 0
    if len(set(zip(labels, held_out))) < 4:
        raise ValueError(
            "the examples must hold enough personal and harmless spans to set some of each aside"
        )
    feature_matrix = np.frombuffer(
        b"".join(sample["features"].to_pylist()), np.uint8
    ).reshape(len(labels), -1)

    trees = boosting.fit_trees(feature_matrix[~held_out], labels[~held_out])
    feature_matrix = feature_matrix[held_out]
    labels = labels[held_out]
    model = PiiModel(
        trees,
        boosting.fit_calibration(
            boosting.predict_margins(trees, feature_matrix), labels
        ),
        {},
    )
    for kind_index, kind in enumerate(KINDS):
        mask = feature_matrix[:, 0] == kind_index
        model.thresholds[kind] = _find_threshold(
            model.probabilities(feature_matrix[mask]), labels[mask], min_precision
        )
    return model


def redact_pii(docs: DataFrame, model: PiiModel, text_col: str = "text") -> DataFrame:
    """Add or replace `pii` (each `Finding`, by kind and start) and `redacted` (text with placeholders like `[EMAIL]`).

    Texts are scanned in full. Spans are end-exclusive code point offsets. Overlapping candidates are resolved by
    highest probability, then earliest start, then longest span. Overlapping findings share a single placeholder.

    Null and empty texts have no findings and are unchanged. Rows are processed independently, so duplicate rows and
    null keys are preserved, and empty input gives empty output.
    """
    schema = "pii array<struct<kind: string, start: int, end: int, probability: double, strict: boolean>>, redacted string"
    return with_batch_columns(
        docs,
        when(isnotnull(text_col), sanitize_text(text_col)),
        partial(_redact_batch, model),
        schema,
    )


def _redact_batch(model: PiiModel, texts: pa.Array) -> tuple:
    prefilter_mask = pc.match_substring_regex(texts, _PREFILTER_PATTERN).fill_null(
        False
    )
    texts_to_scan = dict(
        zip(
            np.flatnonzero(prefilter_mask).tolist(),
            texts.filter(prefilter_mask).to_pylist(),
        )
    )
    findings: list[list[Finding]] = [[] for _ in range(len(texts))]
    candidates = (
        (index, span)
        for index, text in texts_to_scan.items()
        for span in find_loose_spans(text)
    )
    while chunk := list(islice(candidates, _CANDIDATES_PER_BATCH)):
        probabilities = model.probabilities(
            np.array([features(texts_to_scan[index], span) for index, span in chunk])
        )
        for (index, span), probability in zip(chunk, probabilities.tolist()):
            if probability >= model.thresholds[span.kind]:
                findings[index].append(Finding(*span, probability, False))
    for index, text in texts_to_scan.items():
        findings[index] = _select_findings(text, findings[index])
    redacted = pa.array(
        [_redact(text, findings[index]) for index, text in texts_to_scan.items()],
        texts.type,
    )
    return findings, pc.replace_with_mask(texts, prefilter_mask, redacted)


def _select_findings(text: str, candidates: Sequence[Finding]) -> list[Finding]:
    """Return all strict matches, plus the top-scoring non-overlapping candidates that they do not fully cover."""
    selected = [Finding(*span, 1.0, True) for span in find_strict_spans(text)]
    strict_mask, candidate_mask = np.zeros((2, len(text)), bool)
    for finding in selected:
        strict_mask[finding.start : finding.end] = True
    for finding in sorted(
        candidates,
        key=lambda finding: (-finding.probability, finding.start, -finding.end),
    ):
        span_slice = slice(finding.start, finding.end)
        if not candidate_mask[span_slice].any():
            candidate_mask[span_slice] = True
            if not strict_mask[span_slice].all():
                selected.append(finding)
    return sorted(
        selected,
        key=lambda finding: (KINDS.index(finding.kind), finding.start, finding.end),
    )


def _redact(text: str, findings: Sequence[Finding]) -> str:
    parts, cursor = [], 0
    for finding in sorted(findings, key=lambda finding: (finding.start, -finding.end)):
        if finding.start >= cursor:
            parts += [text[cursor : finding.start], f"[{finding.kind.upper()}]"]
        cursor = max(cursor, finding.end)
    return "".join(parts) + text[cursor:]


def _label_candidates(batch: pa.RecordBatch) -> Iterator[list]:
    candidates = []
    for row in batch.to_pylist():
        true_spans = {
            Span(span["kind"], span["start"], span["end"])
            for span in row["spans"] or ()
            if span
        }
        spans = find_loose_spans(row["text"])
        candidates += [
            (row["text_hash"], bytes(features(row["text"], span)), span in true_spans)
            for span in spans
        ]
    yield list(zip(*candidates))


def _find_threshold(
    probabilities: np.ndarray, labels: np.ndarray, min_precision: float
) -> float:
    for threshold in np.union1d(probabilities[probabilities > 0.5], [0.5]):
        selected_labels = labels[probabilities >= threshold]
        if selected_labels.sum() >= min_precision * len(selected_labels):
            return float(threshold)
    return 1.0
