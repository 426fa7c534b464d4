"""Word n-gram hashing, MinHash LSH banding and exact Jaccard similarity."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from groveworks.llm import buffers

_MAX_CHUNK_CELLS = 1 << 21


@dataclass(frozen=True)
class LshBanding:
    """LSH parameters: two sets are candidates if all `rows` MinHash values match in any band."""

    bands: int
    rows: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, max_hashes: int) -> LshBanding:
        """Return the most selective banding that achieves `recall` for pairs at `threshold`."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError("the threshold must be in (0, 1] and the recall in (0, 1)")
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).recall(threshold) >= recall:
                    return cls(bands, rows)
        raise ValueError(f"{max_hashes} hashes are too few for a recall of {recall}")

    def recall(self, similarity: float) -> float:
        return 1 - math.pow(1 - similarity**self.rows, self.bands)

    def hashes(self, ngrams: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one hash per non-empty set and band, seeded to avoid cross-band collisions."""
        seeds = buffers.mix64(np.arange(1, self.bands * self.rows + 1))
        values = ngrams.astype(np.uint32) | np.uint32(1)
        permuted = np.empty(len(ngrams), np.uint32)
        hashes = np.empty((len(offsets) - 1, self.bands), np.uint64)
        for band, band_seeds in enumerate(seeds.reshape(self.bands, self.rows)):
            band_hashes = np.full(len(hashes), band_seeds[0])
            for multiplier in band_seeds.astype(np.uint32) | np.uint32(1):
                minhashes = np.minimum.reduceat(
                    np.multiply(values, multiplier, permuted), offsets[:-1]
                )
                band_hashes = buffers.extend_hashes(band_hashes, minhashes)
            hashes[:, band] = band_hashes
        return hashes


def hash_word_ngrams(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of lowercased word n-grams and each text's offsets into them.

    A text with fewer than `n` words is padded to one n-gram, and a text with no words yields none.
    """
    data, offsets = buffers.flatten(pc.utf8_lower(texts))
    starts, lengths, word_offsets = buffers.word_spans(data, offsets)
    word_counts = np.diff(word_offsets)
    pad_lengths = np.where(word_counts > 0, np.maximum(n - word_counts, 0), 0)
    word_hashes = buffers.span_hashes(data, starts, lengths)
    padded = np.insert(word_hashes, np.repeat(word_offsets[1:], pad_lengths), 0)
    padded_offsets = buffers.lengths_to_offsets(word_counts + pad_lengths)
    positions, ngrams = buffers.ngram_hashes(padded, padded_offsets, n)
    return ngrams, np.searchsorted(positions, padded_offsets)


def jaccard_matrix(
    ngrams: np.ndarray, offsets: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute exact pairwise Jaccard similarity between the non-empty sets `left` and `right`.

    Intersection sizes are products of incidence matrices, computed in chunks over shared n-grams.
    """
    n_sets = len(offsets) - 1
    codes = pc.dictionary_encode(pa.array(ngrams)).indices.to_numpy().astype(np.int64)
    cells = np.sort(codes * n_sets + buffers.segment_ids(offsets))
    ngram_ids, set_ids = np.divmod(cells[buffers.run_offsets(cells)[:-1]], n_sets)
    sizes = np.bincount(set_ids, minlength=n_sets)

    doc_freqs = np.bincount(ngram_ids)
    set_ids = set_ids[doc_freqs[ngram_ids] > 1]
    column_offsets = buffers.lengths_to_offsets(doc_freqs[doc_freqs > 1])
    intersections = np.zeros((len(left), len(right)))
    chunk_width = max(_MAX_CHUNK_CELLS // n_sets, 1)
    for start in range(0, len(column_offsets) - 1, chunk_width):
        chunk_offsets = column_offsets[start : start + chunk_width + 1]
        incidence = np.zeros((n_sets, len(chunk_offsets) - 1), np.float32)
        incidence[
            set_ids[chunk_offsets[0] : chunk_offsets[-1]],
            buffers.segment_ids(chunk_offsets),
        ] = 1
        intersections += incidence[left] @ incidence[right].T
    similarity = intersections / (sizes[left, None] + sizes[right] - intersections)
    return np.where(left[:, None] == right, 1.0, similarity)
