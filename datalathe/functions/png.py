"""Executor-side PNG decoding for binary columns. Spark's built-in image source only reads files on disk."""

import struct
import zlib

import numpy as np

_SIGNATURE = b"\x89PNG\r\n\x1a\n"
# Channel count per colour type: greyscale, RGB, palette, greyscale with alpha, RGBA.
_CHANNELS = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}
_PALETTE = 3
_NONE, _LEFT, _UP, _AVERAGE, _PAETH = range(5)
# (start row, start column, row step, column step) of each pass, for non-interlaced and Adam7 images.
_INTERLACE_PASSES = {
    0: [(0, 0, 1, 1)],
    1: [
        (0, 0, 8, 8),
        (0, 4, 8, 8),
        (4, 0, 8, 4),
        (0, 2, 4, 4),
        (2, 0, 4, 2),
        (0, 1, 2, 2),
        (1, 0, 2, 1),
    ],
}


def decode_png(content: bytes) -> np.ndarray | None:
    """Decode a PNG of any size and type to a (height, width, 3) uint8 RGB array; None if corrupt.

    Greyscale is replicated across all three channels, alpha is dropped, and 16-bit samples keep their high byte.
    Decoding needs a few times the image size in memory, and out-of-memory errors are propagated.
    """
    try:
        chunks = _read_chunks(content)
        width, height, bit_depth, colour_type, _, _, interlace_method = struct.unpack(
            ">IIBBBBB", chunks[b"IHDR"]
        )
        channels, inflater, compressed, passes = (
            _CHANNELS[colour_type],
            zlib.decompressobj(),
            chunks[b"IDAT"],
            [],
        )
        if (
            bit_depth not in (1, 2, 4, 8, 16)
            or not 0 < min(width, height) <= max(width, height) < 1 << 31
        ):
            return None
        for top, left, row_step, col_step in _INTERLACE_PASSES[interlace_method]:
            if (rows := len(range(top, height, row_step))) and (
                columns := len(range(left, width, col_step))
            ):
                stride = 1 + -(-columns * channels * bit_depth // 8)
                data, compressed = (
                    inflater.decompress(compressed, rows * stride),
                    inflater.unconsumed_tail,
                )
                scanlines = _unfilter_scanlines(
                    np.frombuffer(data, np.uint8).reshape(rows, stride),
                    -(-channels * bit_depth // 8),
                )
                samples = _samples(scanlines, bit_depth)[
                    :, : columns * channels
                ].reshape(rows, columns, channels)
                passes.append((np.s_[top::row_step, left::col_step], samples))
        pixels = np.empty((height, width, channels), np.uint8)
        for pass_slices, samples in passes:
            pixels[pass_slices] = samples
        if colour_type == _PALETTE:
            return np.frombuffer(chunks[b"PLTE"], np.uint8).reshape(-1, 3)[
                pixels[:, :, 0]
            ]
    except (LookupError, OverflowError, ValueError, struct.error, zlib.error):
        return None
    pixels *= 255 // ((1 << min(bit_depth, 8)) - 1)
    return (
        pixels[:, :, :3]
        if channels > 2
        else np.broadcast_to(pixels[:, :, :1], (height, width, 3))
    )


def _read_chunks(content: bytes) -> dict[bytes, bytearray]:
    chunks, offset = {}, len(_SIGNATURE)
    while content.startswith(_SIGNATURE) and b"IEND" not in chunks:
        length, chunk_type = struct.unpack_from(">I4s", content, offset)
        chunk_data = content[offset + 8 : offset + 8 + length]
        if struct.unpack_from(">I", content, offset + 8 + length)[0] != zlib.crc32(
            chunk_type + chunk_data
        ):
            raise ValueError("damaged chunk")
        chunks.setdefault(chunk_type, bytearray()).extend(chunk_data)
        offset += length + 12
    return chunks


def _samples(scanlines: np.ndarray, bit_depth: int) -> np.ndarray:
    if bit_depth >= 8:
        return scanlines[:, :: bit_depth // 8]
    shifts = np.arange(8 - bit_depth, -1, -bit_depth).astype(np.uint8)
    return (scanlines[:, :, None] >> shifts & (1 << bit_depth) - 1).reshape(
        len(scanlines), -1
    )


def _unfilter_scanlines(scanlines: np.ndarray, bytes_per_pixel: int) -> np.ndarray:
    """Reverse the PNG filter specified by the first byte of each scanline."""
    filter_types = scanlines[:, 0]
    height = len(scanlines)
    width = (scanlines.shape[1] - 1) // bytes_per_pixel
    padded = np.zeros((height + 1, width + 1, bytes_per_pixel), np.uint8)
    padded[1:, 1:] = scanlines[:, 1:].reshape(height, width, bytes_per_pixel)
    if filter_types.max() > _PAETH:
        raise ValueError("unknown filter")
    if filter_types.max() < _AVERAGE:
        for prev_row, row, filter_type in zip(
            padded, padded[1:], filter_types.tolist()
        ):
            row[:] = (
                row.cumsum(axis=0, dtype=np.uint8)
                if filter_type == _LEFT
                else row + prev_row * (filter_type == _UP)
            )
        return padded[1:, 1:].reshape(height, -1)
    # Each anti-diagonal depends only on earlier ones, and is a strided slice of the flattened array.
    flat = padded.reshape(-1, bytes_per_pixel)
    for diagonal in range(height + width - 1):
        start, end = max(0, diagonal - width + 1), min(height, diagonal + 1)
        current, left, up, up_left = (
            flat[diagonal + (start + 1) * width + 2 - offset :: width][: end - start]
            for offset in (0, 1, width + 1, width + 2)
        )
        delta_up = up.astype(np.int16) - up_left
        delta_left = left.astype(np.int16) - up_left
        dist_left = abs(delta_up)
        dist_up = abs(delta_left)
        dist_up_left = abs(delta_up + delta_left)
        paeth = np.where(
            dist_left <= np.minimum(dist_up, dist_up_left),
            left,
            np.where(dist_up <= dist_up_left, up, up_left),
        )
        current += filter_types[start:end, None].choose(
            [np.uint8(0), left, up, (left & up) + ((left ^ up) >> 1), paeth]
        )
    return padded[1:, 1:].reshape(height, -1)
