"""Document fingerprints by consistent weighted sampling.

A text is a set of words weighted by their frequency. For each of 64 samples,
every word draws two gamma values and a uniform one, which depend only on the word
and the sample, and the word with the smallest resulting value is taken together
with its quantised weight. Two texts agree on a sample with a probability equal to
their generalised Jaccard similarity: the sum of smaller weights over that of
larger ones.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bizlytics.llm.near_dedup import NUMBERS
from bizlytics.llm.text import mix, slices, word_hashes

SAMPLES = 64
DRAWS = 1 << 16  # rows of the shared table of random draws
CHANCE = 1 / 256  # two different samples have equal bytes this often


class WeightedSampler:
    """Fingerprints texts; the draws depend on nothing but ``seed``."""

    def __init__(self, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.rate, scale = rng.gamma(2.0, size=(2, DRAWS)).astype(np.float32)
        self.log_scale, self.shift = np.log(scale), rng.random(DRAWS, np.float32)
        # The value of a word that occurs once, as most do: its level is 0.
        self.single = self.log_scale + self.rate * (self.shift - 1)

    def level(self, draw: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """The quantised logarithm of the weights under the given draws."""
        return np.floor(np.log(weights) / self.rate[draw] + self.shift[draw])

    def fingerprint(self, text: bytes) -> str:
        items, times = np.unique(word_hashes(text), return_counts=True)
        if not len(items):
            return "00" * SAMPLES
        times = times.astype(np.float32)
        best = np.full(SAMPLES, np.inf, np.float32)
        chosen, sample = np.zeros(SAMPLES, np.uint64), np.arange(SAMPLES)
        for start in range(0, len(items), 4096):
            part, weights = items[start:start + 4096], times[start:start + 4096]
            draw = (NUMBERS[64:64 + SAMPLES, None] * part) >> 48
            value = self.single[draw]
            many = np.flatnonzero(weights > 1)
            at = draw[:, many]
            value[:, many] = self.log_scale[at] - self.rate[at] * (self.level(at, weights[many]) - self.shift[at] + 1)
            first = value.argmin(axis=1)
            least, level = value[sample, first], self.level(draw[sample, first], weights[first])
            better = least < best
            best[better] = least[better]
            chosen[better] = (part[first] * NUMBERS[2] + level.astype(np.int64).view(np.uint64) * NUMBERS[3])[better]
        return (mix(chosen) >> 40).astype(np.uint8).tobytes().hex()


def add_fingerprints(table: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Replace text columns by their fingerprints: ``columns`` maps each text
    column to the name of its fingerprint; all other columns stay.

    A fingerprint is a hex string, two digits for each of 64 samples. Equal texts
    have equal ones. Null counts as empty; texts without words have only zeros.
    """
    kept = [c for c in table.columns if c not in columns]

    def run(batches):
        sampler = WeightedSampler()
        for batch, texts in slices(batches, next(iter(columns))):
            made = {name: [*map(sampler.fingerprint, texts if i == 0 else
                                [(v or "").encode() for v in batch.column(c).to_pylist()])]
                    for i, (c, name) in enumerate(columns.items())}
            yield pa.record_batch({c: batch.column(c) for c in kept} | {c: pa.array(v) for c, v in made.items()})

    schema = ", ".join([f"`{c}` {table.schema[c].dataType.simpleString()}" for c in kept]
                       + [f"`{c}` string" for c in columns.values()])
    return table.mapInArrow(run, schema)


def likeness(a: Column, b: Column) -> Column:
    """Estimated generalised Jaccard similarity of two fingerprints, 0 to 1."""
    pair = lambda c, i: F.substring(c, i * 2 + 1, 2)
    same = sum(((pair(a, i) == pair(b, i)).cast("int") for i in range(SAMPLES)), F.lit(0))
    return F.greatest(F.lit(0.0), (same / SAMPLES - CHANCE) / (1 - CHANCE))
