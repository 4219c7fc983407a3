"""The Zstandard seekable format: independent frames, then a seek table of sizes and checksums.

The seek table is a skippable frame, so any zstd decoder can also read the file sequentially.
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from voltrail.llm.batches import lengths_to_offsets

# Magic numbers, checksum flag and record layouts from the format specification.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80
_HEADER_FORMAT = "<II"
_ENTRY_DTYPE = [("compressed", "<u4"), ("size", "<u4"), ("checksum", "<u4")]
_FOOTER_FORMAT = "<IBI"


class FrameWriter:
    """Builds a seekable zstd file in memory."""

    def __init__(self, level: int):
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._frames = bytearray()
        self._entries: list[tuple[int, int, int]] = []

    def add(self, content: bytes) -> None:
        frame = self._compressor.compress(content)
        self._frames += frame
        self._entries.append((len(frame), len(content), _checksum(content)))

    def finish(self) -> bytes:
        footer = struct.pack(
            _FOOTER_FORMAT, len(self._entries), _CHECKSUM_FLAG, _SEEKABLE_MAGIC
        )
        seek_table = np.array(self._entries, _ENTRY_DTYPE).tobytes() + footer
        return b"".join(
            [
                self._frames,
                struct.pack(_HEADER_FORMAT, _SKIPPABLE_MAGIC, len(seek_table)),
                seek_table,
            ]
        )


class FrameReader:
    """Loads the seek table of an open file, then reads frames on demand."""

    def __init__(self, file: pa.NativeFile, name: str):
        self._file, self._name = file, name
        footer_size = struct.calcsize(_FOOTER_FORMAT)
        footer_offset = file.size() - footer_size
        footer = (
            file.read_at(footer_size, footer_offset)
            if footer_offset >= 0
            else bytes(footer_size)
        )
        num_frames, flags, magic = struct.unpack(_FOOTER_FORMAT, footer)
        table_size = num_frames * np.dtype(_ENTRY_DTYPE).itemsize
        if (flags, magic) != (
            _CHECKSUM_FLAG,
            _SEEKABLE_MAGIC,
        ) or table_size > footer_offset:
            raise ValueError(f"{name} doesn't end in a seek table with checksums")
        self._entries = np.frombuffer(
            file.read_at(table_size, footer_offset - table_size), _ENTRY_DTYPE
        )
        self._offsets = lengths_to_offsets(self._entries["compressed"]).tolist()

    def read(self, frame_indices: np.ndarray) -> list[bytes]:
        """Decompress and verify the given frames, fetching contiguous frames in a single read."""
        decompressor = zstandard.ZstdDecompressor()
        offsets = self._offsets
        contents = []
        for run in np.split(
            frame_indices, np.flatnonzero(np.diff(frame_indices) != 1) + 1
        ):
            start = offsets[run[0]]
            data = self._file.read_at(offsets[run[-1] + 1] - start, start)
            for index in run.tolist():
                compressed = data[offsets[index] - start : offsets[index + 1] - start]
                try:
                    content = decompressor.decompress(compressed)
                except zstandard.ZstdError as error:
                    raise ValueError(
                        f"Frame {index} of {self._name} is damaged"
                    ) from error
                if _checksum(content) != self._entries["checksum"][index]:
                    raise ValueError(f"Frame {index} of {self._name} is damaged")
                contents.append(content)
        return contents


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF
