"""Shuffle billions of small records as compressed packets, one row per destination.

A Spark row takes several times the space of the few integers in such a record.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard

# Values in [0, _ESCAPE) take three bytes before compression. Others get this sentinel and are stored at full width.
_ESCAPE = (1 << 24) - 1


def group_by_destination(destinations: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Iterate over the distinct destinations, each with its record indices in ascending order."""
    order = np.argsort(
        destinations.astype(np.min_scalar_type(destinations.max(initial=0))),
        kind="stable",
    )
    group_starts = np.flatnonzero(np.diff(destinations[order], prepend=-1))
    return zip(
        destinations[order[group_starts]].tolist(), np.split(order, group_starts[1:])
    )


class Packer:
    """Compresses mostly small 64-bit integers, splitting their three low bytes into separate byte planes."""

    def __init__(self) -> None:
        self._zstd = zstandard.ZstdCompressor(level=1)

    def __call__(self, values: np.ndarray) -> bytes:
        clipped = np.minimum(values.view(np.uint64), _ESCAPE).astype("<u4")
        planes = [clipped.view(np.uint8)[byte::4].tobytes() for byte in range(3)]
        escaped_bytes = values[clipped == _ESCAPE].astype("<i8").tobytes()
        stream = self._zstd.compressobj(size=3 * len(values) + len(escaped_bytes))
        blocks = [
            stream.compress(plane) + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
            for plane in planes
        ]
        return b"".join(
            [
                len(values).to_bytes(4, "little"),
                *blocks,
                stream.compress(escaped_bytes),
                stream.flush(),
            ]
        )


def unpack(packets: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decompress one or more packets and concatenate their integers."""
    decompressor = zstandard.ZstdDecompressor()
    arrays = []
    for packet in packets.to_pylist():
        count = int.from_bytes(packet[:4], "little")
        payload = decompressor.decompress(packet[4:])
        low_bytes, mid_bytes, high_bytes = (
            np.frombuffer(payload, np.uint8, 3 * count)
            .reshape(3, count)
            .astype(np.int64)
        )
        values = low_bytes | mid_bytes << 8 | high_bytes << 16
        values[values == _ESCAPE] = np.frombuffer(payload[3 * count :], "<i8")
        arrays.append(values)
    return np.concatenate(arrays)
