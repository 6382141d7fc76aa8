"""Image checks on scan bytes, as an Arrow-batched pandas UDF.

A scan is usable only if its bytes fully decode, whatever its file name
says (some ``.jpg`` files hold PNG bytes). PNG files are checked chunk by
chunk (signature, CRCs, IHDR, IEND) and their image data is inflated to
the exact size the header announces, so truncated files are caught. JPEG
files must have a frame header and end with the end-of-image marker.
"""

from __future__ import annotations

import struct
import sys
import zlib

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's code with the UDF, so workers need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
PNG_CHANNELS = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}
# Adam7 passes: (x start, y start, x step, y step).
ADAM7 = ((0, 0, 8, 8), (4, 0, 8, 8), (0, 4, 4, 8), (2, 0, 4, 4), (0, 2, 2, 4), (1, 0, 2, 2),
         (0, 1, 1, 2))
JPEG_FRAME_MARKERS = {0xC0, 0xC1, 0xC2, 0xC3, 0xC5, 0xC6, 0xC7, 0xC9, 0xCA, 0xCB, 0xCD, 0xCE, 0xCF}

IMAGE_INFO = T.StructType([
    T.StructField("format", T.StringType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("decoded", T.BooleanType()),
    T.StructField("reason", T.StringType()),
])


def _png_row_bytes(width: int, channels: int, depth: int) -> int:
    return (width * channels * depth + 7) // 8


def _png_info(data: bytes) -> tuple:
    pos, width, height, raw = 8, None, None, []
    header = None
    seen_end = False
    while pos + 8 <= len(data):
        length, kind = struct.unpack(">I4s", data[pos:pos + 8])
        body = data[pos + 8:pos + 8 + length]
        crc = data[pos + 8 + length:pos + 12 + length]
        if len(body) < length or len(crc) < 4:
            return ("png", width, height, False, "truncated")
        if zlib.crc32(kind + body) & 0xFFFFFFFF != struct.unpack(">I", crc)[0]:
            return ("png", width, height, False, "bad_checksum")
        if header is None:
            if kind != b"IHDR" or length != 13:
                return ("png", None, None, False, "no_header")
            width, height, depth, color, _, _, interlace = struct.unpack(">IIBBBBB", body)
            header = (depth, color, interlace)
        elif kind == b"IDAT":
            raw.append(body)
        elif kind == b"IEND":
            seen_end = True
            break
        pos += 12 + length
    if header is None:
        return ("png", None, None, False, "no_header")
    if not seen_end:
        return ("png", width, height, False, "truncated")
    depth, color, interlace = header
    channels = PNG_CHANNELS.get(color)
    if channels is None or width == 0 or height == 0:
        return ("png", width, height, False, "bad_header")
    if interlace:
        expected = 0
        for x0, y0, dx, dy in ADAM7:
            pw = (width - x0 + dx - 1) // dx if width > x0 else 0
            ph = (height - y0 + dy - 1) // dy if height > y0 else 0
            if pw and ph:
                expected += ph * (1 + _png_row_bytes(pw, channels, depth))
    else:
        expected = height * (1 + _png_row_bytes(width, channels, depth))
    try:
        inflater = zlib.decompressobj()
        pixels = inflater.decompress(b"".join(raw), expected + 1)
        if not inflater.eof and not inflater.unconsumed_tail:
            return ("png", width, height, False, "truncated")
    except zlib.error:
        return ("png", width, height, False, "bad_data")
    if len(pixels) != expected:
        return ("png", width, height, False, "bad_data")
    return ("png", width, height, True, None)


def _jpeg_info(data: bytes) -> tuple:
    pos, width, height = 2, None, None
    while pos + 4 <= len(data):
        if data[pos] != 0xFF:
            return ("jpeg", width, height, False, "bad_data")
        marker = data[pos + 1]
        if marker == 0xFF:
            pos += 1
            continue
        if marker in (0xD8, 0x01) or 0xD0 <= marker <= 0xD7:
            pos += 2
            continue
        length = struct.unpack(">H", data[pos + 2:pos + 4])[0]
        if marker in JPEG_FRAME_MARKERS and pos + 9 <= len(data):
            height, width = struct.unpack(">HH", data[pos + 5:pos + 9])
        if marker == 0xDA:
            break
        pos += 2 + length
    if width is None:
        return ("jpeg", None, None, False, "no_header")
    if not data.rstrip(b"\x00").endswith(b"\xff\xd9"):
        return ("jpeg", width, height, False, "truncated")
    if width == 0 or height == 0:
        return ("jpeg", width, height, False, "bad_header")
    return ("jpeg", width, height, True, None)


def describe_image(data: bytes | None) -> tuple:
    """(format, width, height, decoded, reason) of one file's bytes."""
    if data is None or len(data) == 0:
        return (None, None, None, False, "empty")
    data = bytes(data)
    if data.startswith(PNG_SIGNATURE):
        info = _png_info(data)
    elif data.startswith(b"\xff\xd8"):
        info = _jpeg_info(data)
    else:
        return (None, None, None, False, "not_an_image")
    fmt, width, height, ok, reason = info
    if not ok:
        return (fmt, None, None, False, reason)
    return info


@F.pandas_udf(IMAGE_INFO)
def _image_info_udf(content: pd.Series) -> pd.DataFrame:
    rows = [describe_image(v) for v in content]
    return pd.DataFrame(rows, columns=["format", "width", "height", "decoded", "reason"]).astype(
        {"width": "Int32", "height": "Int32"})


def image_info(content: Column | str) -> Column:
    """struct<format, width, height, decoded, reason> of scan bytes."""
    return _image_info_udf(F.col(content) if isinstance(content, str) else content)
