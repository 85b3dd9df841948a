"""Compress blocks of token ids with a static range asymmetric numeral system (rANS; Duda, 2013; Giesen, 2014).

The ids of a block are interleaved across many coder states (lanes), which share one stream of 32-bit words. The
block is split into a few segments. Each has a checkpoint with the state needed to start decoding there, so segments
can be decoded in parallel or individually. All numbers are little-endian:

    header       "rANS", then u32 each: frequency table CRC-32, id count, segment count, steps per segment, lane count
    checkpoints  per segment: u32 stream offset, u32 CRC-32 of its ids as u32, and u64 state per lane
    stream       u32 words
    trailer      u32 CRC-32 of all preceding bytes
"""

import math
import struct
import zlib

import numpy as np

_MAGIC = b"rANS"
_HEADER = struct.Struct("<4s5I")
_TRAILER = struct.Struct("<I")
_WORD_BITS = np.uint64(32)
# Between ids, every state is normalized to the range from this bound to 2 ** 63.
_STATE_LOWER_BOUND = np.uint64(1 << 31)
_MAX_SEGMENTS, _MAX_STEPS = 4, 256


class CorruptBlockError(ValueError):
    """Raised when a block fails a checksum or was encoded with a different frequency table."""


def quantise(counts: np.ndarray) -> np.ndarray:
    """Scale counts to integer frequencies that sum to a power of two. Each id that occurs gets at least 1."""
    counts = counts if counts.any() else np.ones(1, np.int64)
    n_used = int(np.count_nonzero(counts))
    total = 1 << max(16, n_used.bit_length() + 5)
    frequencies = (counts > 0) + (counts / counts.sum() * (total - n_used)).astype(
        np.int64
    )
    frequencies[counts.argmax()] += total - frequencies.sum()
    return frequencies


def _checkpoint_dtype(n_lanes: int) -> np.dtype:
    return np.dtype(
        [("place", "<u4"), ("checksum", "<u4"), ("states", "<u8", (n_lanes,))]
    )


class RansCodec:
    """Encodes and decodes blocks with one frequency table from :func:`quantise`."""

    def __init__(self, frequencies: np.ndarray) -> None:
        self._frequencies = frequencies.astype(np.uint64)
        self._first_slots = self._frequencies.cumsum() - self._frequencies
        self._id_in_slot = np.arange(len(frequencies), dtype="<u4").repeat(frequencies)
        self._slot_bits = np.uint64(len(self._id_in_slot).bit_length() - 1)
        self._checksum = zlib.crc32(frequencies.astype("<u4"))

    def encode(self, ids: np.ndarray) -> bytes:
        n_segments = min(_MAX_SEGMENTS, len(ids) // _MAX_STEPS + 1)
        n_lanes = max(1, math.ceil(len(ids) / (n_segments * _MAX_STEPS)))
        n_steps = max(1, math.ceil(len(ids) / (n_segments * n_lanes)))
        grid = np.full(
            (n_segments, n_steps, n_lanes), self._frequencies.argmax(), "<u4"
        )
        grid.reshape(-1)[: len(ids)] = ids

        checkpoints = np.zeros(n_segments, _checkpoint_dtype(n_lanes))
        states = np.full(n_lanes, _STATE_LOWER_BOUND)
        renorm_shift = np.uint64(63) - self._slot_bits
        words, cum_word_counts = [], []
        # rANS is last-in, first-out: encode in reverse so that the ids decode in their original order.
        for segment in reversed(range(n_segments)):
            frequencies = self._frequencies.take(grid[segment])
            if not frequencies.all():
                raise ValueError("an id has no frequency")
            for frequency, first_slot in zip(
                frequencies[::-1], self._first_slots.take(grid[segment])[::-1]
            ):
                renorm_lanes = (states >> renorm_shift >= frequency).nonzero()[0]
                words.append(states[renorm_lanes])
                states[renorm_lanes] = words[-1] >> _WORD_BITS
                quotient, remainder = np.divmod(states, frequency)
                states = (quotient << self._slot_bits) + remainder + first_slot
            checkpoints[segment] = 0, zlib.crc32(grid[segment]), states
            cum_word_counts.append(sum(map(len, words)))

        checkpoints["place"] = cum_word_counts[-1] - np.array(cum_word_counts[::-1])
        header = _HEADER.pack(
            _MAGIC, self._checksum, len(ids), n_segments, n_steps, n_lanes
        )
        body = (
            header
            + checkpoints.tobytes()
            + np.concatenate(words[::-1]).astype("<u4").tobytes()
        )
        return body + _TRAILER.pack(zlib.crc32(body))

    def decode(
        self, block: bytes, start: int = 0, end: int | None = None
    ) -> np.ndarray:
        """Return the block's ids from ``start`` to ``end`` (exclusive), decoding only the segments that hold them."""
        body = memoryview(block)[: -_TRAILER.size]
        if (
            len(body) < _HEADER.size
            or _TRAILER.pack(zlib.crc32(body)) != block[-_TRAILER.size :]
        ):
            raise CorruptBlockError("a block doesn't match its checksum")
        magic, table_checksum, n_ids, n_segments, n_steps, n_lanes = (
            _HEADER.unpack_from(body)
        )
        if (magic, table_checksum) != (_MAGIC, self._checksum):
            raise CorruptBlockError("a block wasn't coded with these frequencies")
        checkpoints = np.frombuffer(
            body, _checkpoint_dtype(n_lanes), n_segments, _HEADER.size
        )
        stream = np.frombuffer(body[_HEADER.size + checkpoints.nbytes :], "<u4")

        end = n_ids if end is None else min(end, n_ids)
        first_segment, offset = divmod(start, n_steps * n_lanes)
        selected = checkpoints[first_segment : math.ceil(end / (n_steps * n_lanes))]
        grid = self._decode_segments(selected, stream, n_steps)
        if [zlib.crc32(segment) for segment in grid] != selected["checksum"].tolist():
            raise CorruptBlockError("decoded ids don't match their checksum")
        return grid.reshape(-1)[offset : offset + max(0, end - start)]

    def _decode_segments(
        self, checkpoints: np.ndarray, stream: np.ndarray, n_steps: int
    ) -> np.ndarray:
        n_segments, n_lanes = checkpoints["states"].shape
        states = checkpoints["states"].flatten()
        offsets = checkpoints["place"].astype(np.int64)
        first_lanes = n_lanes * np.arange(n_segments + 1)
        slot_mask = np.uint64(len(self._id_in_slot) - 1)
        grid = np.empty((n_segments, n_steps, n_lanes), "<u4")
        for step in range(n_steps):
            slots = states & slot_mask
            ids = self._id_in_slot.take(slots.view(np.int64)).astype(np.intp)
            grid[:, step] = ids.reshape(n_segments, n_lanes)
            states = (
                self._frequencies.take(ids) * (states >> self._slot_bits)
                + slots
                - self._first_slots.take(ids)
            )
            # Renormalize: lanes below the lower bound read their segment's next words, in lane order.
            renorm_lanes = (states < _STATE_LOWER_BOUND).nonzero()[0]
            bounds = renorm_lanes.searchsorted(first_lanes)
            n_words = bounds[1:] - bounds[:-1]
            next_words = stream.take(
                (offsets - bounds[:-1]).repeat(n_words) + np.arange(len(renorm_lanes))
            )
            states[renorm_lanes] = states[renorm_lanes] << _WORD_BITS | next_words
            offsets += n_words
        return grid
