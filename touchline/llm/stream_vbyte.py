"""Stream VByte (Lemire, Kurz and Rupp, 2018): encodes 32-bit integers in one to four bytes each.

Lengths are stored separately from the data, two bits per integer and four per control byte, starting
at the lowest bits. Encoding and decoding use lookup tables indexed by control byte instead of branching.
"""

import numpy as np

_SHIFTS = np.arange(0, 8, 2, dtype=np.uint8)

# Lookup tables by control byte: the lengths of its four integers, which of their 16 bytes are stored, and their masks.
_LENGTHS = (np.arange(256, dtype=np.uint8)[:, None] >> _SHIFTS & 3) + 1
_STORED_BYTE_FLAGS = (np.arange(4) < _LENGTHS[:, :, None]).reshape(256, 16)
_MASKS = (_STORED_BYTE_FLAGS * np.uint8(0xFF)).view("<u4")


def count_control_bytes(count: int) -> int:
    """Return the number of control bytes needed for ``count`` integers."""
    return (count + 3) // 4


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode ``values`` as control bytes and data bytes. The last group of four is zero-padded."""
    groups = np.zeros((count_control_bytes(len(values)), 4), "<u4")
    groups.reshape(-1)[: len(values)] = values
    length_codes = sum((groups >= 1 << bits).view(np.uint8) for bits in (8, 16, 24))
    control = sum(length_codes[:, i] << shift for i, shift in enumerate(_SHIFTS))
    return control, groups.view(np.uint8).reshape(-1).compress(
        _STORED_BYTE_FLAGS.take(control, axis=0).reshape(-1)
    )


def decode(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """Decode the first ``count`` integers by reading four bytes at each start offset and masking off the excess."""
    lengths = _LENGTHS.take(control, axis=0).reshape(-1)
    starts = np.cumsum(lengths, dtype=np.int64)
    if (starts[-1] if len(starts) else 0) != len(data):
        raise ValueError("The control bytes do not describe the data bytes")
    starts -= lengths
    uint32_windows = np.ndarray(len(data), "<u4", np.pad(data, (0, 4)), strides=1)
    return (uint32_windows.take(starts) & _MASKS.take(control, axis=0).reshape(-1))[
        :count
    ]
