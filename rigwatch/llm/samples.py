"""Bounded training samples of labelled documents, and a gradient method to fit small models."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigwatch.llm.text import held_out

_PARTS = 1 << 30


def training_sample(docs: DataFrame, labelled: DataFrame, per_label: int, text_bytes: int) -> list:
    """Rows (doc_id, text, label) for each label, of any fold but the held-out one.

    ``labelled`` has doc_id, label and size (bytes of text) and need not hold the texts.
    About ``per_label`` documents of every label are taken, fewer if the sample would
    hold more than ``text_bytes`` of text, which the labels share equally; they are
    chosen by a hash of doc_id, so reruns agree. Only the counts per label and the
    sample itself reach the driver.
    """
    usable = labelled.where(F.col("label").isNotNull() & F.col("size").isNotNull() & ~held_out(F.col("doc_id")))
    counts = usable.groupBy("label").agg(F.count("*").alias("n"), F.sum("size").alias("bytes")).collect()
    if not counts:
        return []
    share = F.lit(0)
    for row in counts:
        part = min(1.0, per_label / row.n, text_bytes / len(counts) / max(row.bytes, 1))
        share = F.when(F.col("label") == row.label, int(part * _PARTS)).otherwise(share)
    chosen = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(_PARTS)) < share).select("doc_id", "label")
    # the sample's ids are bounded by per_label, so texts need not be shuffled to meet them
    found = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").collect()
    return sorted(found, key=lambda row: (str(row.label), row.doc_id))


class Ascent:
    """Adam: steps along the slope, scaled by its recent size."""

    def __init__(self, values: list[np.ndarray], rate: float):
        self.values, self.rate, self.steps = [np.array(v, np.float64) for v in values], rate, 0
        self.mean = [np.zeros_like(v) for v in self.values]
        self.power = [np.zeros_like(v) for v in self.values]

    def step(self, slopes: list[np.ndarray]) -> list[np.ndarray]:
        self.steps += 1
        for i, slope in enumerate(slopes):
            self.mean[i] = 0.9 * self.mean[i] + 0.1 * slope
            self.power[i] = 0.99 * self.power[i] + 0.01 * slope**2
            mean, power = self.mean[i] / (1 - 0.9**self.steps), self.power[i] / (1 - 0.99**self.steps)
            self.values[i] = self.values[i] + self.rate * mean / (np.sqrt(power) + 1e-8)
        return self.values
