"""Text quality by compression.

Two zstandard dictionaries are built, one from good and one from bad texts.
A text that compresses better with the good dictionary reads like good text.
The difference of the two compressed sizes, relative to the text's length,
becomes a probability through a calibration fitted on labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groupsort.llm.linear import fit_logistic, label_weight, labelled_sample, sigmoid
from groupsort.sources.storage import stored

# Texts are compressed whole, in blocks of this many bytes, each with the fresh
# dictionary; otherwise a long text would soon be its own dictionary.
BLOCK = 2048
_LEVEL = 3
_FEATURES = ["difference", "mean", "square"]


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries of bad and good text, and the calibration of the sizes they give."""

    dictionaries: tuple[bytes, bytes]
    weights: np.ndarray

    def scorer(self) -> SizeScorer:
        return SizeScorer(self.dictionaries, self.weights)


class SizeScorer:
    """Compresses texts with both dictionaries; lives in one task."""

    def __init__(self, dictionaries: tuple[bytes, bytes], weights: np.ndarray | None = None):
        self.compressors = [
            zstandard.ZstdCompressor(
                level=_LEVEL, dict_data=zstandard.ZstdCompressionDict(d), write_content_size=False, write_dict_id=False)
            for d in dictionaries
        ]
        self.weights = weights

    def features(self, texts: list[str | None]) -> np.ndarray:
        """Per text: size difference and mean size, per byte, and the square of the mean."""
        sizes = np.empty((len(texts), 3))
        for i, text in enumerate(texts):
            data = (text or "").encode("utf-8", "replace")
            blocks = [data[j:j + BLOCK] for j in range(0, len(data), BLOCK)] or [b""]
            sizes[i] = *(sum(len(c.compress(b)) for b in blocks) for c in self.compressors), len(data) + 16
        bad, good, length = sizes.T
        mean = (bad + good) / (2 * length)
        return np.column_stack([10 * (bad - good) / length, 4 * mean, 4 * mean**2])

    def scores(self, texts: list[str | None]) -> np.ndarray:
        return sigmoid(self.features(texts) @ self.weights[:-1] + self.weights[-1])


def fit_quality(docs: DataFrame, labels: DataFrame, per_class: int = 3000, blocks_per_text: int = 8,
                dictionary_bytes: int = 65536, label: str = "quality") -> QualityModel:
    """Build the model from ``labels`` (``doc_id`` and a 0/1 column, 1 for good text).

    At most ``per_class`` texts of each label are used.  Half of them build the
    dictionaries, each with up to ``blocks_per_text`` blocks spread evenly over
    the whole text; that bounds what reaches the driver.  The other half
    calibrate, so the calibration sees texts the dictionaries don't know.
    Tasks compress these whole, as they do to score, and return three numbers a
    text.  With too few texts of a label for that, every text scores 0.5.
    """
    unsure = QualityModel((b"", b""), np.zeros(4))
    rows = stored(labelled_sample(docs, labels, label, per_class), "quality-sample")
    builds = F.xxhash64("text") % 2 == 0
    found = rows.where(builds).mapInPandas(lambda b: _spread_blocks(b, blocks_per_text), "label int, block binary").toPandas()
    dictionaries = []
    for c in (0, 1):
        blocks = sorted(map(bytes, found.block[found.label == c]))
        if len(blocks) < 8:
            return unsure
        try:
            dictionaries.append(zstandard.train_dictionary(dictionary_bytes, blocks, level=_LEVEL).as_bytes())
        except zstandard.ZstdError:  # too little text to train on: the text itself serves as dictionary
            dictionaries.append(b"".join(blocks)[-dictionary_bytes:])
    pair = (dictionaries[0], dictionaries[1])

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scorer = SizeScorer(pair)
        for batch in batches:
            yield pd.DataFrame(scorer.features(list(batch.text)), columns=_FEATURES).assign(label=batch.label.to_numpy())

    schema = ", ".join(f"{name} double" for name in _FEATURES) + ", label int"
    check = rows.where(~builds).mapInPandas(measure, schema).toPandas().sort_values(["label", *_FEATURES])
    if check.label.nunique() < 2:
        return unsure
    target = check.label.to_numpy(float)
    return QualityModel(pair, fit_logistic(check[_FEATURES].to_numpy(), target, label_weight(labels, label, target), ridge=0.01))


def _spread_blocks(batches: Iterator[pd.DataFrame], most: int) -> Iterator[pd.DataFrame]:
    """Up to ``most`` blocks of each text, the same distance apart."""
    for batch in batches:
        cut = []
        for label, text in zip(batch.label, batch.text):
            data = text.encode("utf-8", "replace")
            n = -(-len(data) // BLOCK)
            cut += [(label, data[i * BLOCK:(i + 1) * BLOCK]) for i in sorted({k * n // most for k in range(most)}) if i < n]
        yield pd.DataFrame(cut, columns=["label", "block"])


def quality_score(text: Column, model: QualityModel) -> Column:
    """Probability, 0 to 1, that ``text`` is good.  Null counts as empty text."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = model.scorer()
        for texts in batches:
            yield pd.Series(scorer.scores(list(texts)))
    return score(text)
