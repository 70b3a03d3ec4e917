"""Serialization of named NumPy arrays in .npz format. Unlike pickle, deserialization does not execute code."""

import io
from collections.abc import Mapping

import numpy as np


def serialize_arrays(arrays: Mapping[str, np.ndarray]) -> bytes:
    buffer = io.BytesIO()
    np.savez_compressed(buffer, **arrays)
    return buffer.getvalue()


def deserialize_arrays(content: bytes) -> dict[str, np.ndarray]:
    return dict(np.load(io.BytesIO(content)))
