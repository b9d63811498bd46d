"""A batch of texts as one contiguous byte buffer, which can be scanned without building a string per word."""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_HASH_BITS, _HASH_FACTOR = 16, 0x9E3779B1


@dataclass(frozen=True)
class TextBytes:
    """Concatenated, newline-terminated UTF-8 texts. Text ``i`` starts at ``offsets[i]`` in ``data``."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TextBytes:
        """Build the buffer from a string column, treating null as an empty string."""
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.string()), "", "\n", null_handling="replace"
        )
        offsets = np.append(0, np.cumsum(pc.binary_length(terminated).to_numpy()))
        return cls(
            (
                terminated.buffers()[2][: offsets[-1]].to_pybytes()
                if len(terminated)
                else b""
            ),
            offsets,
        )

    def translate(self, table: bytes) -> np.ndarray:
        """Map each byte through a 256-entry lookup table."""
        return np.frombuffer(self.data.translate(table), np.uint8)

    @property
    def codes(self) -> np.ndarray:
        """The buffer as a ``uint8`` array."""
        return np.frombuffer(self.data, np.uint8)

    def count(self, positions: np.ndarray) -> np.ndarray:
        """Count the positions that fall within each text. ``positions`` must be sorted."""
        return np.diff(np.searchsorted(positions, self.offsets))

    def matches(self, needle: bytes, candidates: np.ndarray) -> np.ndarray:
        """Return the candidate positions at which ``needle`` starts. It must not contain newlines."""
        for offset, byte in enumerate(needle):
            candidates = candidates[self.codes.take(candidates + offset) == byte]
        return candidates

    def find_all(self, needles: Collection[bytes]) -> Iterator[np.ndarray]:
        """Find each needle's start positions. A single scan for prefix hashes yields the candidates for all needles."""
        width = min([4, *map(len, needles)])
        hashes, prefixes = _window_hashes(self.data, width), [
            _window_hashes(needle, width)[0] for needle in needles
        ]
        is_prefix = np.zeros(1 << _HASH_BITS, bool)
        is_prefix[prefixes] = True
        candidates = np.flatnonzero(is_prefix[hashes])
        hashes = hashes[candidates]
        return (
            self.matches(needle, candidates[hashes == prefix])
            for needle, prefix in zip(needles, prefixes)
        )


def _window_hashes(data: bytes, width: int) -> np.ndarray:
    """Compute a multiplicative hash of the ``width`` bytes (one to four) starting at each position."""
    windows = np.ndarray(len(data), "<u4", data + bytes(4), strides=(1,))
    # Bytes beyond the window width overflow, so they do not affect the hash.
    hashes = windows * np.uint32((_HASH_FACTOR << 8 * (4 - width)) % (1 << 32))
    return np.right_shift(hashes, 32 - _HASH_BITS, out=hashes)


def find_run_boundaries(mask: np.ndarray) -> np.ndarray:
    """Return the interleaved start and exclusive end indices of each run of true values."""
    return np.flatnonzero(np.diff(mask, prepend=False, append=False))
