"""Find word sequences within an edit distance of given items, by embedding and hashing windows.

The CGK embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a sequence. Each
step emits the current word, and a random bit derived from the step and the word decides whether to
advance. Walks over similar sequences resynchronize after each edit, so their outputs are close in
Hamming distance, and sampling a few steps gives a locality-sensitive hash (LSH).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from groveworks.llm import buffers

# Each item is compared using the largest window size that does not exceed its length.
WINDOW_SIZES = (1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 14, 16, 20, 24, 28, 32, 40)
# The embedding has quadratic distortion, so longer items are hashed in equal parts. If a passage
# matches the whole item, at least one part matches with the same or a lower edit rate.
PART_WORDS = 48

_PREFILTER_NGRAM_SIZE = 3
_CALIBRATION_TRIALS = 500
_MAX_WALKS = 4096
_WALK_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class MatchTolerance:
    """Fuzzy match thresholds: a passage matches an n-word item within `edit_share` * n word edits.

    Walks are added until randomly edited windows at that distance are found with probability
    `recall`; exact matches are always found. Each hash samples `sampled_steps` steps of a walk.
    Items shorter than `min_words` must match exactly, as allowing edits would give false positives.
    """

    edit_share: float = 0.2
    recall: float = 0.99
    sampled_steps: int = 4
    min_words: int = 5

    def __post_init__(self) -> None:
        if not (
            0 <= self.edit_share < 0.5 and 0 < self.recall <= 1 and self.min_words > 0
        ):
            raise ValueError(
                "edit_share must be below 0.5, recall at most 1, min_words positive"
            )

    def edits(self, n_words: np.ndarray) -> np.ndarray:
        max_edits = np.floor(n_words * self.edit_share + 1e-9).astype(np.int64)
        return max_edits * (n_words >= self.min_words)


class CgkEmbeddings:
    """Independent CGK embeddings for one window size, each with its own sampled steps."""

    def __init__(self, size: int, walk_ids: range, sampled_steps: int) -> None:
        # A walk averages two steps per word; stopping early keeps most walks out of the padding.
        n_steps = size + size // 2
        self._seeds = buffers.mix64(size << 32 | np.array(walk_ids))[:, None]
        draws = buffers.extend_hashes(self._seeds, np.arange(n_steps + sampled_steps))
        self._coins = draws.T[:n_steps, :, None].astype(np.uint32) | np.uint32(1)
        strata = (
            np.arange(sampled_steps) + draws[:, n_steps:] / 2.0**64
        ) / sampled_steps
        sampled = (strata * n_steps).astype(np.int64)
        self._samplers = [
            np.flatnonzero((sampled == step).any(axis=1)) for step in range(n_steps)
        ]
        self.size, self.count = size, len(walk_ids)

    @classmethod
    def for_recall(
        cls, size: int, n_edits: int, tolerance: MatchTolerance
    ) -> CgkEmbeddings:
        """Add walks until they reach the target recall on windows with `n_edits` random edits."""
        rng = np.random.default_rng([size, n_edits])
        words = rng.integers(
            1 << 64, size=(_CALIBRATION_TRIALS, size + 2 * n_edits), dtype=np.uint64
        )
        edited = np.array(
            [_apply_random_edits(row, size, n_edits, rng) for row in words.tolist()],
            np.uint64,
        )
        missed = np.arange(_CALIBRATION_TRIALS)
        n_walks = 0
        while len(missed) > (1 - tolerance.recall) * _CALIBRATION_TRIALS:
            if n_walks > _MAX_WALKS:
                raise ValueError(
                    f"{n_edits} edits in {size} words are too many for that recall"
                )
            new_walks = cls(
                size,
                range(n_walks, n_walks + n_walks // 8 + 1),
                tolerance.sampled_steps,
            )
            mismatches = new_walks.hashes(words[missed, :size]) != new_walks.hashes(
                edited[missed]
            )
            missed = missed[mismatches.all(axis=0)]
            n_walks = n_walks + new_walks.count
        return cls(size, range(n_walks), tolerance.sampled_steps)

    def hashes(self, windows: np.ndarray) -> np.ndarray:
        """Return a hash matrix with one row per walk and one column per window of word hashes."""
        padded = np.zeros((len(windows), len(self._coins)), np.uint32)
        padded[:, : self.size] = windows.astype(np.uint32)
        positions = np.tile(np.arange(len(windows)) * padded.shape[1], (self.count, 1))
        hashes = np.tile(self._seeds, (1, len(windows)))
        for multipliers, walk_indices in zip(self._coins, self._samplers):
            emitted = padded.take(positions)
            hashes[walk_indices] = buffers.extend_hashes(
                hashes[walk_indices], emitted[walk_indices]
            )
            positions += (emitted * multipliers) >> np.uint32(31)
        return hashes

    def hash_at(
        self, words: np.ndarray, offsets: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the hashes and start positions of the windows at `starts`, in bounded batches.

        Windows that extend past the end of their text are zero-padded.
        """
        batch_size = max(_WALK_BATCH_SIZE // self.count, 1)
        for batch_offset in range(0, len(starts), batch_size):
            batch_starts = starts[batch_offset : batch_offset + batch_size]
            positions = batch_starts[:, None] + np.arange(self.size)
            in_bounds = (
                positions
                < offsets[buffers.segment_ids_at(offsets, batch_starts) + 1, None]
            )
            hashes = self.hashes(words.take(positions, mode="clip") * in_bounds)
            yield hashes.ravel(), np.tile(batch_starts, self.count)


class ItemIndex:
    """An index of window hashes for a bounded set of items, given as word hashes and offsets."""

    def __init__(
        self, words: np.ndarray, offsets: np.ndarray, tolerance: MatchTolerance
    ) -> None:
        self._words, self._offsets = words, offsets
        self._edits = tolerance.edits(np.diff(offsets))
        self._screen = _build_trigram_filter(words, offsets)

        lengths = np.diff(offsets)
        short_lengths = np.unique(
            lengths[(lengths > 0) & (lengths < tolerance.min_words)]
        )
        self._short = [
            _ExactMatchIndex(words, offsets, size) for size in short_lengths.tolist()
        ]

        n_parts = np.where(lengths >= tolerance.min_words, lengths // PART_WORDS + 1, 0)
        item_ids = np.repeat(np.arange(len(n_parts)), n_parts)
        part_lengths = lengths[item_ids] // n_parts[item_ids]
        part_edits = self._edits[item_ids] // n_parts[item_ids]
        starts = offsets[item_ids] + part_lengths * buffers.span_indices(
            np.zeros_like(n_parts), n_parts
        )
        sizes = np.take(
            WINDOW_SIZES, buffers.segment_ids_at(WINDOW_SIZES, part_lengths)
        )

        self._families = []
        entries = [(np.empty(0, np.uint64), np.empty(0, np.int64))]
        for size in np.unique(sizes).tolist():
            max_edits = int(part_edits[sizes == size].max())
            embeddings = CgkEmbeddings.for_recall(size, max_edits, tolerance)
            windows = words[starts[sizes == size, None] + np.arange(size)].ravel()
            prefilter = _build_trigram_filter(
                windows, np.arange(0, len(windows) + 1, size)
            )
            self._families.append((embeddings, max_edits, prefilter))
            entries += embeddings.hash_at(words, offsets, starts[sizes == size])
        hashes, part_starts = map(np.concatenate, zip(*entries))
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._origins = part_starts[order].astype(np.int32)
        self._known = _HashFilter(hashes)

    def search(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield (text index, item index, edit distance, passage end) for each matching pair."""
        for index in self._short:
            yield from index.search(words, offsets)
        for (text_id, item_id), candidate_starts in self._candidates(
            words, offsets
        ).items():
            pattern = self._words[
                self._offsets[item_id] : self._offsets[item_id + 1]
            ].tolist()
            text_words = words[offsets[text_id] : offsets[text_id + 1]]
            best_matches = []
            for start, stop in _merge_search_ranges(candidate_starts, len(pattern)):
                distance, end = find_closest_passage(
                    pattern, text_words[start:stop].tolist()
                )
                best_matches.append((distance, start + end))
            if min(best_matches)[0] <= self._edits[item_id]:
                yield text_id, item_id, *min(best_matches)

    def _candidates(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> dict[tuple[int, int], set]:
        """Map each (text, item) pair with a hash collision to its candidate starts in the text."""
        positions, ngrams = buffers.ngram_hashes(words, offsets, _PREFILTER_NGRAM_SIZE)
        passes_prefilter = self._screen.may_hold(ngrams)
        positions = positions[passes_prefilter]
        ngrams = ngrams[passes_prefilter]
        candidates = defaultdict(set)
        for embeddings, max_edits, prefilter in self._families:
            hit_positions = positions[prefilter.may_hold(ngrams)]
            starts = _find_candidate_starts(
                hit_positions, len(words), embeddings.size, max_edits
            )
            for hashes, window_starts in embeddings.hash_at(words, offsets, starts):
                maybe_indexed = self._known.may_hold(hashes)
                low = np.searchsorted(self._hashes, hashes[maybe_indexed])
                hit_counts = (
                    np.searchsorted(self._hashes, hashes[maybe_indexed], "right") - low
                )
                pairs = (
                    np.repeat(window_starts[maybe_indexed], hit_counts) << 32
                    | self._origins[buffers.span_indices(low, hit_counts)]
                )
                window_starts, part_starts = np.divmod(np.unique(pairs), 1 << 32)
                text_ids = buffers.segment_ids_at(offsets, window_starts)
                item_ids = buffers.segment_ids_at(self._offsets, part_starts)
                candidate_starts = (
                    window_starts
                    - offsets[text_ids]
                    - (part_starts - self._offsets[item_ids])
                )
                for pair, start in zip(
                    zip(text_ids.tolist(), item_ids.tolist()), candidate_starts.tolist()
                ):
                    candidates[pair].add(start)
        return candidates


def find_closest_passage(
    pattern: Sequence[int], text: Sequence[int]
) -> tuple[int, int]:
    """Return the edit distance and end offset of the first best match for `pattern` in `text`.

    Uses Myers' bit-vector algorithm (1999). `vp` and `vn` flag the positive and negative vertical
    deltas in the current column of the distance matrix; `hp` and `hn` flag the horizontal ones.
    """
    pattern_masks = defaultdict(int)
    for position, word in enumerate(pattern):
        pattern_masks[word] |= 1 << position
    row_mask = (1 << len(pattern)) - 1
    last_row = len(pattern) - 1
    vp, vn, distance = row_mask, 0, len(pattern)
    best = (distance, 0)
    for end, word in enumerate(text, 1):
        match_mask = pattern_masks.get(word, 0)
        diag_zero = (((match_mask & vp) + vp) ^ vp) | match_mask | vn
        hp = (vn | ~(diag_zero | vp)) & row_mask
        hn = vp & diag_zero
        distance += (hp >> last_row) - (hn >> last_row)
        vp = (hn << 1 | ~(diag_zero | hp << 1)) & row_mask
        vn = hp << 1 & diag_zero & row_mask
        if distance < best[0]:
            best = (distance, end)
    return best


class _ExactMatchIndex:
    """A hash index for exact matching of items with the same word count."""

    def __init__(self, words: np.ndarray, offsets: np.ndarray, size: int) -> None:
        item_ids = np.flatnonzero(np.diff(offsets) == size)
        item_words = words[offsets[item_ids, None] + np.arange(size)].ravel()
        hashes = buffers.ngram_hashes(
            item_words, np.arange(0, len(item_words) + 1, size), size
        )[1]
        order = np.argsort(hashes)
        self._size = size
        self._hashes = hashes[order]
        self._items = item_ids[order]
        self._known = _HashFilter(hashes)

    def search(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield the first occurrence of each item in each text, in `ItemIndex.search` format."""
        starts, ngrams = buffers.ngram_hashes(words, offsets, self._size)
        maybe_indexed = self._known.may_hold(ngrams)
        starts = starts[maybe_indexed]
        ngrams = ngrams[maybe_indexed]
        text_ids = buffers.segment_ids_at(offsets, starts)
        first_indices = np.unique(
            buffers.extend_hashes(ngrams, text_ids), return_index=True
        )[1]
        low = np.searchsorted(self._hashes, ngrams[first_indices])
        hit_counts = np.searchsorted(self._hashes, ngrams[first_indices], "right") - low
        matches = np.repeat(first_indices, hit_counts)
        item_ids = self._items[buffers.span_indices(low, hit_counts)]
        ends = starts - offsets[text_ids] + self._size
        for text_id, item_id, end in zip(
            text_ids[matches].tolist(), item_ids.tolist(), ends[matches].tolist()
        ):
            yield text_id, item_id, 0, end


class _HashFilter:
    """A single-hash Bloom filter: a few bytes per key, rare false positives, no false negatives."""

    def __init__(self, hashes: np.ndarray) -> None:
        index_bits = len(hashes).bit_length() + 5
        self._shift = np.uint64(64 - index_bits)
        self._bytes = np.zeros(1 << index_bits - 3, np.uint8)
        np.bitwise_or.at(self._bytes, *self._places(hashes))

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        byte_indices, bit_masks = self._places(hashes)
        return self._bytes[byte_indices] & bit_masks > 0

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        slots = (hashes >> self._shift).view(np.int64)
        return slots >> 3, np.uint8(1) << (slots.astype(np.uint8) & np.uint8(7))


def _build_trigram_filter(words: np.ndarray, offsets: np.ndarray) -> _HashFilter:
    return _HashFilter(buffers.ngram_hashes(words, offsets, _PREFILTER_NGRAM_SIZE)[1])


def _find_candidate_starts(
    hit_positions: np.ndarray, n_words: int, size: int, max_edits: int
) -> np.ndarray:
    """Return the starts of the windows to embed, given the trigram hits for items of this size.

    An edit affects at most three trigrams, so a window with too few hits cannot match.
    """
    min_hits = size - _PREFILTER_NGRAM_SIZE + 1 - _PREFILTER_NGRAM_SIZE * max_edits
    if min_hits < 1:
        return np.arange(n_words)
    earliest = np.maximum(
        hit_positions[min_hits - 1 :] + _PREFILTER_NGRAM_SIZE - size - max_edits, 0
    )
    latest = hit_positions[: len(earliest)]
    earliest[1:] = np.maximum(earliest[1:], latest[:-1] + 1)
    return buffers.span_indices(earliest, np.maximum(latest - earliest + 1, 0))


def _merge_search_ranges(
    candidate_starts: set[int], item_length: int
) -> list[list[int]]:
    """Pad each candidate passage by `item_length` on both sides and merge overlapping ranges."""
    merged = []
    for start in sorted(candidate_starts):
        if not merged or start - item_length > merged[-1][1]:
            merged.append([max(start - item_length, 0), 0])
        merged[-1][1] = max(start + 2 * item_length, 0)
    return merged


def _apply_random_edits(
    words: list[int], size: int, n_edits: int, rng: np.random.Generator
) -> list[int]:
    """Randomly edit and return the first `size` words, popping new words from the list's end."""
    positions = sorted(rng.choice(size, n_edits, replace=False), reverse=True)
    for position, edit_type in zip(positions, rng.integers(3, size=n_edits)):
        new_words = [words.pop()]
        n_removed, inserted = ((1, new_words), (0, new_words), (1, []))[edit_type]
        words[position : position + n_removed] = inserted
    return words[:size]
