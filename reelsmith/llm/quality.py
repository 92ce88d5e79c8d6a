"""Score text quality by comparing compressed sizes under two Zstandard dictionaries.

One dictionary is trained on texts labelled good and the other on texts labelled bad. A text's *margin* is
(bad size - good size) / (bad size + good size). A logistic regression, fitted on labelled texts held out
from dictionary training, converts the margin into the probability of the good label.

Highly repetitive text compresses well without either dictionary, so its margin is uninformative. The regression
therefore also uses *redundancy*: the log of the better of the two compression ratios.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from reelsmith.functions.basics import named
from reelsmith.llm.arrays import parent_indices, concat_ranges, to_byte_buffer
from reelsmith.llm.batches import Columns, cast_to_string, with_arrow_columns
from reelsmith.llm.sampling import SampleLimits, sample_texts, text_fingerprint

GOOD, BAD = 1, 0

# Compress in small blocks: in a long frame, back-references to the text itself would displace dictionary matches.
_BLOCK_BYTES = 512
_DICTIONARY_BYTES = 64 << 10
_COMPRESSION_LEVEL = 3

# Every Nth sampled text is held out from dictionary training and used for calibration.
_CALIBRATION_STRIDE = 3
_L2_PENALTY = 1e-4
_NEWTON_STEPS = 50


def _split_into_blocks(texts: pa.Array) -> tuple[list[bytes], np.ndarray]:
    """Split each text into blocks of nearly equal size. Return the blocks and their source row indices."""
    data, offsets = to_byte_buffer(texts)
    sizes = np.diff(offsets)
    n_blocks = -(-sizes // _BLOCK_BYTES)
    row_idx = parent_indices(n_blocks)
    boundaries = [
        *(
            offsets[row_idx]
            + concat_ranges(0, n_blocks) * sizes[row_idx] // n_blocks[row_idx]
        ).tolist(),
        len(data),
    ]
    content = data.tobytes()
    return [
        content[start:end] for start, end in zip(boundaries, boundaries[1:])
    ], row_idx


def _build_dictionary(texts: list[str]) -> bytes:
    blocks, _ = _split_into_blocks(pa.array(texts, pa.string()))
    try:
        return zstandard.train_dictionary(
            _DICTIONARY_BYTES, blocks, k=256, d=8, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        # Too little data to train on, so fall back to using all of it as a raw content dictionary.
        return b"".join(blocks)


def _logistic(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _calibrate(features: np.ndarray, is_good: np.ndarray) -> np.ndarray:
    """Fit logistic regression weights. Platt's smoothed targets keep them finite on linearly separable data."""
    n_good, n_bad = is_good.sum(), (~is_good).sum()
    targets = np.where(is_good, (n_good + 1) / (n_good + 2), 1 / (n_bad + 2))
    weights = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        predicted = _logistic(features @ weights)
        hessian = (
            features.T * predicted * (1 - predicted)
        ) @ features + _L2_PENALTY * np.eye(len(weights))
        weights += (
            np.linalg.solve(
                hessian, features.T @ (targets - predicted) - _L2_PENALTY * weights
            )
            / 2
        )
    return weights


@dataclass(frozen=True)
class QualityModel:
    good_dictionary: bytes = b""
    bad_dictionary: bytes = b""
    margin_weight: float = 0.0
    redundancy_weight: float = 0.0
    intercept: float = 0.0

    def measure(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's margin and redundancy (the log of its best compression ratio, floored at 0)."""
        blocks, row_idx = _split_into_blocks(texts)

        def compressed_sizes(dictionary: bytes) -> np.ndarray:
            zstd_dict = zstandard.ZstdCompressionDict(dictionary)
            compress = zstandard.ZstdCompressor(
                _COMPRESSION_LEVEL,
                zstd_dict,
                write_content_size=False,
                write_dict_id=False,
            ).compress
            return np.bincount(
                row_idx, [len(compress(block)) for block in blocks], len(texts)
            ).clip(min=1)

        good_sizes = compressed_sizes(self.good_dictionary)
        bad_sizes = compressed_sizes(self.bad_dictionary)
        ratio = np.diff(to_byte_buffer(texts)[1]) / np.minimum(good_sizes, bad_sizes)
        return (bad_sizes - good_sizes) / (bad_sizes + good_sizes), np.log(
            ratio.clip(min=1)
        )

    def score(self, texts: pa.Array) -> Columns:
        margins, redundancy = self.measure(texts)
        scores = _logistic(
            self.margin_weight * margins
            + self.redundancy_weight * redundancy
            + self.intercept
        )
        return margins, np.where(np.diff(to_byte_buffer(texts)[1]) > 0, scores, 0)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(),
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> QualityModel:
    """Fit a quality model on a sample, capped by ``limits``, of the texts labelled 1 (good) or 0 (bad) in ``labels``.

    Rows with a null id, any other label or no text are ignored, and texts are deduplicated. If either label has
    fewer than two texts, the model predicts the smoothed fraction of good labels, or 0.5 if there are no labels.
    """
    texts = docs.select(
        named(id_col).alias("id"), cast_to_string(text_col).alias("text")
    )
    valid_labels = labels.select(
        named(id_col).alias("id"), named(label_col).cast("int").alias("label")
    )
    valid_labels = valid_labels.filter(
        col("label").isin(GOOD, BAD) & col("id").isNotNull()
    )
    counts = {GOOD: 0, BAD: 0} | dict(valid_labels.groupBy("label").count().collect())
    prior_log_odds = math.log((counts[GOOD] + 1) / (counts[BAD] + 1))

    sample = sample_texts(
        texts,
        texts.select("id", *text_fingerprint(texts.text))
        .join(valid_labels, "id")
        .drop("id"),
        limits,
    )
    good_texts = sample.get(GOOD, [])
    bad_texts = sample.get(BAD, [])
    if min(len(good_texts), len(bad_texts)) < 2:
        return QualityModel(intercept=prior_log_odds)
    good_holdout = good_texts[::_CALIBRATION_STRIDE]
    bad_holdout = bad_texts[::_CALIBRATION_STRIDE]
    del good_texts[::_CALIBRATION_STRIDE], bad_texts[::_CALIBRATION_STRIDE]
    dictionaries = _build_dictionary(good_texts), _build_dictionary(bad_texts)

    margins, redundancy = QualityModel(*dictionaries).measure(
        pa.array(good_holdout + bad_holdout)
    )
    features = np.column_stack([margins, redundancy, np.ones(len(margins))])
    *weights, intercept = _calibrate(
        features, np.arange(len(margins)) < len(good_holdout)
    ).tolist()
    # Correct the intercept for the class prior, since the sample is more balanced than the full label set.
    return QualityModel(
        *dictionaries,
        *weights,
        intercept + prior_log_odds - math.log(len(good_holdout) / len(bad_holdout)),
    )


def score_quality(
    docs: DataFrame, model: QualityModel, text_col: str = "text"
) -> DataFrame:
    """Add each full text's ``margin`` and ``score`` (the probability that it is good) to ``docs``, without a shuffle.

    Texts may be any length; null or empty texts get a margin and score of 0. Identical texts get identical scores,
    empty input returns no rows, and existing columns with the output names are overwritten.
    """
    return with_arrow_columns(
        docs, model.score, [cast_to_string(text_col)], "margin double, score double"
    )
