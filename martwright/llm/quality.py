"""Compression-based quality scoring: compare a text's compressed size under good-text and bad-text dictionaries.

The model consists of two fixed-size Zstandard dictionaries and a calibration curve. Scoring requires no shuffle.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import zstandard
from pyspark.sql import DataFrame

from martwright.llm.batches import per_text
from martwright.llm.calibration import Calibration, fit_calibration
from martwright.llm.examples import Example
from martwright.llm.tables import expand_struct_fields

# Compress in segments; otherwise a long text would mostly back-reference itself instead of the dictionary.
SEGMENT_BYTES = 1024
COMPRESSION_LEVEL = 3
# A few bytes can dominate a short text's gain, so each gain is smoothed with a prior of this many bytes of typical text.
SMOOTHING_BYTES = 100
# Every nth example is held out of dictionary training and used for calibration.
CALIBRATION_STRIDE = 3


class CompressionDictionaries(NamedTuple):
    good: bytes
    bad: bytes

    def savings(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's size in bytes and the bytes saved by the good dictionary relative to the bad one."""
        compress_good, compress_bad = (
            zstandard.ZstdCompressor(
                COMPRESSION_LEVEL,
                zstandard.ZstdCompressionDict(content),
                write_dict_id=False,
            ).compress
            for content in self
        )
        encoded = [text.encode() for text in texts]
        bytes_saved = [
            sum(
                len(compress_bad(seg)) - len(compress_good(seg))
                for seg in _split_into_segments(text)
            )
            for text in encoded
        ]
        return np.array([len(text) for text in encoded]), np.array(bytes_saved)


class QualityModel(NamedTuple):
    dictionaries: CompressionDictionaries
    typical_gain: float
    calibration: Calibration

    def judge(self, texts: list[str]) -> list[tuple]:
        sizes, bytes_saved = self.dictionaries.savings(texts)
        gain = _smoothed_gain(sizes, bytes_saved, self.typical_gain)
        return list(
            zip(
                (self.calibration(gain) * (sizes > 0)).tolist(),
                (gain * (sizes > 0)).tolist(),
            )
        )


def fit_quality(
    examples: Sequence[Example], dictionary_bytes: int = 1 << 16
) -> QualityModel:
    """Train and calibrate the dictionaries on ``examples`` (see ``sample_examples``). A true label means good text."""
    examples = [example for example in examples if example.text]
    dictionary_contents, holdout = [], []
    for label in (True, False):
        class_examples = [example for example in examples if example.label == label]
        holdout += class_examples[1::CALIBRATION_STRIDE]
        del class_examples[1::CALIBRATION_STRIDE]
        dictionary_contents.append(
            _train_dictionary(
                [example.text for example in class_examples], dictionary_bytes
            )
        )

    dictionaries = CompressionDictionaries(*dictionary_contents)
    sizes, bytes_saved = dictionaries.savings([example.text for example in holdout])
    typical_gain = float(np.median(bytes_saved / sizes)) if holdout else 0.0
    calibration = fit_calibration(
        _smoothed_gain(sizes, bytes_saved, typical_gain),
        [example.label for example in holdout],
    )
    return QualityModel(dictionaries, typical_gain, calibration)


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability that the full ``text`` is good, and the per-byte ``gain`` it is derived from.

    All rows, including duplicates, and all other columns are preserved; existing ``score`` and ``gain`` columns are
    overwritten. The score depends only on the text, so identical texts get the same score. Null and empty texts
    score 0. If the model was fitted without examples, all other texts score 0.5.
    """
    return expand_struct_fields(
        documents, per_text(model.judge, "score double, gain double", "text")
    )


def _smoothed_gain(
    sizes: np.ndarray, bytes_saved: np.ndarray, typical_gain: float
) -> np.ndarray:
    return (bytes_saved + typical_gain * SMOOTHING_BYTES) / (sizes + SMOOTHING_BYTES)


def _split_into_segments(text: bytes) -> list[bytes]:
    return [
        text[start : start + SEGMENT_BYTES]
        for start in range(0, len(text), SEGMENT_BYTES)
    ]


def _train_dictionary(texts: Sequence[str], dictionary_bytes: int) -> bytes:
    segments = [
        segment for text in texts for segment in _split_into_segments(text.encode())
    ]
    if sum(map(len, segments)) <= max(dictionary_bytes, 16 * SEGMENT_BYTES):
        # Too little data to train on. Zstandard also accepts raw content as a dictionary.
        return b"".join(segments)
    return zstandard.train_dictionary(
        dictionary_bytes, segments, k=200, d=6, level=COMPRESSION_LEVEL
    ).as_bytes()
