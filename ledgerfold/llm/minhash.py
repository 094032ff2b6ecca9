"""Shingling, MinHash signatures, and posting list merging within a single tile of the similarity join."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from ledgerfold.llm.batches import lengths_to_offsets

_SHINGLE_BATCH_SIZE = 4096
_POSTING_LIST_BATCH_SIZE = 32


def _generate_hash_multipliers(namespace: str, count: int) -> np.ndarray:
    return np.array(
        [
            xxhash.xxh3_64_intdigest(namespace.encode(), seed) | 1
            for seed in range(count)
        ],
        np.uint64,
    )


@dataclass(frozen=True)
class MinHash:
    """Matches documents whose ``shingle_words``-word shingle sets have at least ``min_percent`` Jaccard similarity.

    ``coordinates`` is the signature length. A pair is a candidate if it collides on at least ``min_collisions``
    coordinates. That count is chosen so that the false negative rate is at most ``max_miss`` for a pair exactly at
    the similarity threshold, and far lower for more similar pairs.
    """

    min_percent: int = 80
    shingle_words: int = 5
    coordinates: int = 64
    max_miss: float = 1e-6

    def __post_init__(self):
        if not 0 < self.min_percent <= 100 or self.min_collisions < 1:
            raise ValueError(
                f"{self.coordinates} coordinates cannot find a similarity of {self.min_percent}%"
            )

    @property
    def min_collisions(self) -> int:
        size = self.coordinates
        collision_prob = self.min_percent / 100
        miss_prob = 0.0
        for collisions in range(size):
            miss_prob += (
                math.comb(size, collisions)
                * collision_prob**collisions
                * (1 - collision_prob) ** (size - collisions)
            )
            if miss_prob > self.max_miss:
                return collisions
        return size

    def linked(self, intersection_size, left_size, right_size):
        """Return whether two sets meet the Jaccard similarity threshold. Accepts numbers or columns."""
        return 100 * intersection_size >= self.min_percent * (
            left_size + right_size - intersection_size
        )

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's distinct shingles as sorted 64-bit hashes.

        A text with fewer than ``shingle_words`` words forms a single shingle, or none if it has no words.
        """
        tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        encoded = tokens.flatten().dictionary_encode()
        vocabulary = encoded.dictionary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        hashes = np.array(
            [xxhash.xxh3_64_intdigest(word) if word else 0 for word in vocabulary],
            np.uint64,
        )
        multipliers = _generate_hash_multipliers("shingle", self.shingle_words)
        for words in np.split(
            hashes[encoded.indices.to_numpy()],
            lengths_to_offsets(tokens.value_lengths().to_numpy())[1:-1],
        ):
            words = words[words != 0]
            count = max(len(words) - self.shingle_words + 1, min(len(words), 1))
            shingles = np.zeros(count, np.uint64)
            for offset, multiplier in enumerate(multipliers[: len(words)]):
                shingles += words[offset : offset + count] * multiplier
            shingles.sort()
            yield np.delete(
                shingles, np.flatnonzero(shingles[1:] == shingles[:-1])
            ).view(np.int64)

    def signatures(self, shingle_sets: list[np.ndarray]) -> Iterator[np.ndarray]:
        """Yield each set's signature: one key per coordinate, combining the coordinate and its min-hash shingle."""
        salts = _generate_hash_multipliers("coordinate", self.coordinates)
        multipliers = salts.astype(np.uint32)[:, None]

        def select_min_shingles(shingles: np.ndarray) -> np.ndarray:
            return shingles[
                (multipliers * (shingles >> 32).astype(np.uint32)).argmin(axis=1)
            ]

        for shingles in shingle_sets:
            if len(shingles) > _SHINGLE_BATCH_SIZE:
                batches = np.array_split(
                    shingles, len(shingles) // _SHINGLE_BATCH_SIZE + 1
                )
                shingles = np.sort(
                    np.concatenate([select_min_shingles(batch) for batch in batches])
                )
            yield (
                select_min_shingles(shingles) ^ salts.view(np.int64)
                if len(shingles)
                else shingles
            )

    def merge_tile(self, tile: pa.Table) -> Iterator[tuple[int, int]]:
        """Yield enough verified edges (doc_id, doc_id) to span the tile's connected components.

        ``probe`` documents are matched against ``indexed`` documents. Those that share a ``known`` label are already
        connected. Only the short posting lists in a document's prefix are merged. The long lists are not scanned:
        each candidate is looked up in them and pruned once it can no longer reach the threshold.
        """
        ids = tile["doc_id"].to_numpy()
        indexed = tile["indexed"].to_numpy()
        if not indexed.any():
            return
        component = np.unique(tile["known"].to_numpy(), return_inverse=True)[1]
        signatures = pc.list_flatten(tile["signature"]).to_numpy().reshape(len(ids), -1)
        prefixes = tile["prefix"].to_numpy()
        posting_lists = _PostingLists(prefixes, np.flatnonzero(indexed))
        shingle_sets = _ShingleSets(tile["shingles"].combine_chunks())
        max_mismatches = self.coordinates - self.min_collisions

        for row in np.flatnonzero(tile["probe"].to_numpy()):
            pending = posting_lists.merged(prefixes[row])
            batch_size = 4
            if indexed[row]:
                pending = pending[pending < row]
            # Verify in growing batches, since one confirmed edge lets us skip all other candidates in that component.
            while len(pending := pending[component[pending] != component[row]]):
                candidates = pending[:batch_size]
                pending = pending[batch_size:]
                batch_size = batch_size * 8
                candidates = _filter_by_collisions(
                    signatures, row, candidates, max_mismatches
                )
                for neighbour in candidates[
                    self.linked(
                        shingle_sets.shared(row, candidates),
                        shingle_sets.sizes[row],
                        shingle_sets.sizes[candidates],
                    )
                ]:
                    if component[neighbour] != component[row]:
                        component[component == component[row]] = component[neighbour]
                        yield ids[row], ids[neighbour]


def _filter_by_collisions(
    signatures: np.ndarray, row: int, candidates: np.ndarray, max_mismatches: int
) -> np.ndarray:
    """Return the candidates whose signatures differ from the row's in at most ``max_mismatches`` coordinates."""
    mismatches = np.zeros(len(candidates), np.int64)
    for start in range(0, signatures.shape[1], _POSTING_LIST_BATCH_SIZE):
        batch = slice(start, start + _POSTING_LIST_BATCH_SIZE)
        mismatches += (signatures[candidates, batch] != signatures[row, batch]).sum(
            axis=1
        )
        candidates = candidates[mismatches <= max_mismatches]
        mismatches = mismatches[mismatches <= max_mismatches]
    return candidates


class _PostingLists:
    """Inverted index of the given rows by their prefix keys."""

    def __init__(self, prefixes: np.ndarray, rows: np.ndarray):
        keys = np.concatenate(prefixes[rows])
        order = keys.argsort()
        self._keys = keys[order]
        self._rows = np.repeat(rows, [len(prefix) for prefix in prefixes[rows]])[order]

    def merged(self, keys: np.ndarray) -> np.ndarray:
        starts = self._keys.searchsorted(keys)
        ends = self._keys.searchsorted(keys, "right")
        return np.flatnonzero(
            np.bincount(
                np.concatenate(
                    [self._rows[start:end] for start, end in zip(starts, ends)]
                )
            )
        )


class _ShingleSets:
    """Full shingle sets, dictionary-encoded so that one set can be intersected with many at once."""

    def __init__(self, shingles: pa.ListArray):
        encoded = shingles.flatten().dictionary_encode()
        self.sizes = shingles.value_lengths().to_numpy().astype(np.int64)
        self._sets = pa.ListArray.from_arrays(
            lengths_to_offsets(self.sizes), encoded.indices
        )
        self._marks = np.zeros(len(encoded.dictionary), bool)

    def shared(self, row: int, candidates: np.ndarray) -> np.ndarray:
        row_shingles = self._sets[row].values.to_numpy()
        self._marks[row_shingles] = True
        is_shared = self._marks[self._sets.take(candidates).values.to_numpy()]
        self._marks[row_shingles] = False
        return np.add.reduceat(
            is_shared, lengths_to_offsets(self.sizes[candidates])[:-1], dtype=np.int64
        )
