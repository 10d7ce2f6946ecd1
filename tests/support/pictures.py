"""Encode arrays as image files for round-trip decoding tests."""

import struct
import zlib
from fractions import Fraction

import numpy as np


def noise(width, height, channels=3, seed=0):
    return np.random.default_rng(seed).integers(
        0, 256, (height, width, channels), np.uint8
    )


def plain(width, height, color):
    return np.full((height, width, len(color)), color, np.uint8)


def encode_png(pixels, palette=None, size=None, interlaced=False):
    """Encode a PNG: indexed if a palette is given, otherwise grayscale, grayscale-alpha, RGB or RGBA by channel count."""
    height, width, channels = pixels.shape
    color_type = 3 if palette is not None else {1: 0, 2: 4, 3: 2, 4: 6}[channels]
    header_fields = (
        *(size or (width, height)),
        8 * pixels.itemsize,
        color_type,
        0,
        0,
        interlaced,
    )
    chunks = [(b"IHDR", struct.pack(">IIBBBBB", *header_fields))]
    passes = [
        pixels[::8, ::8],
        pixels[::8, 4::8],
        pixels[4::8, ::4],
        pixels[::4, 2::4],
        pixels[2::4, ::2],
    ]
    passes = [*passes, pixels[::2, 1::2], pixels[1::2]] if interlaced else [pixels]
    scanlines = [
        b"\0" + row.tobytes()
        for pass_pixels in passes
        for row in pass_pixels
        if row.size
    ]
    if palette is not None:
        chunks.append((b"PLTE", palette.tobytes()))
    chunks += [(b"IDAT", zlib.compress(b"".join(scanlines))), (b"IEND", b"")]
    return b"\x89PNG\r\n\x1a\n" + b"".join(
        struct.pack(">I", len(body))
        + chunk_type
        + body
        + struct.pack(">I", zlib.crc32(chunk_type + body))
        for chunk_type, body in chunks
    )


def convert(spark, data, image_format):
    """Re-encode an image using Java ImageIO."""
    jvm = spark.sparkContext._jvm
    output = jvm.java.io.ByteArrayOutputStream()
    image = jvm.javax.imageio.ImageIO.read(jvm.java.io.ByteArrayInputStream(data))
    assert jvm.javax.imageio.ImageIO.write(image, image_format, output)
    return bytes(output.toByteArray())


class EmbeddedDirectory(dict):
    """An image file directory (IFD) stored as a field value, like an EXIF MakerNote."""


def build_exif_block(ifd0, ifd1=None, byte_order="<"):
    """Build a TIFF structure from one or two IFDs, each a dict mapping tags to values or nested IFDs."""
    block = bytearray(
        (b"II*\0" if byte_order == "<" else b"MM\0*") + struct.pack(f"{byte_order}I", 8)
    )

    def encode_value(value):
        if isinstance(value, str):
            return 2, len(value.encode()) + 1, value.encode() + b"\0"
        if isinstance(value, bytes):
            return 7, len(value), value
        if isinstance(value, int):
            return (
                (3, 1, struct.pack(f"{byte_order}H", value))
                if value < 2**16
                else (4, 1, struct.pack(f"{byte_order}I", value))
            )
        ratios = [
            item.as_integer_ratio() if isinstance(item, Fraction) else item
            for item in value
        ]
        return (
            5,
            len(ratios),
            b"".join(struct.pack(f"{byte_order}II", *ratio) for ratio in ratios),
        )

    def write_ifd(ifd):
        start = len(block)
        block.extend(struct.pack(f"{byte_order}H", len(ifd)) + bytes(12 * len(ifd) + 4))
        for index, (tag, value) in enumerate(sorted(ifd.items())):
            value_or_offset = struct.pack(f"{byte_order}I", len(block))
            if isinstance(value, dict):
                offset = write_ifd(value)
                field_type, count = (
                    (7, len(block) - offset)
                    if isinstance(value, EmbeddedDirectory)
                    else (4, 1)
                )
            else:
                field_type, count, raw = encode_value(value)
                if len(raw) <= 4:
                    value_or_offset = raw
                else:
                    block.extend(raw)
            struct.pack_into(
                f"{byte_order}HHI4s",
                block,
                start + 2 + 12 * index,
                tag,
                field_type,
                count,
                value_or_offset,
            )
        return start

    write_ifd(ifd0)
    if ifd1:
        struct.pack_into(f"{byte_order}I", block, 10 + 12 * len(ifd0), write_ifd(ifd1))
    return bytes(block)


def with_segment(jpeg, marker, body):
    """Insert a JPEG segment after the JFIF header segment."""
    end = 4 + int.from_bytes(jpeg[4:6], "big")
    return (
        jpeg[:end]
        + bytes([0xFF, marker])
        + struct.pack(">H", len(body) + 2)
        + body
        + jpeg[end:]
    )


def with_exif_segment(jpeg, block):
    return with_segment(jpeg, 0xE1, b"Exif\0\0" + block)
