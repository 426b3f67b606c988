"""Read and write shard files, which store the token ids of consecutive documents.

A shard consists of little-endian 64-bit words: the magic number, the section count, the length of
each section, and then the sections. The sections are the document ids, the documents' token
offsets, the level widths, and each level's chunks, bitmap and rank directory.
"""

from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem

from wardsift.llm.tokens.addressable import Level

_MAGIC = b"TOKDAC01"
_WORD_DTYPE = np.dtype("<u8")


class Shard(NamedTuple):
    """Encoded documents, where `doc_ids[i]` spans tokens `bounds[i]:bounds[i + 1]` of `levels`."""

    doc_ids: np.ndarray
    bounds: np.ndarray
    levels: list[Level]


def write_shard(folder_uri: str, name: str, shard: Shard) -> int:
    """Write a shard to a temporary file, rename it once complete, and return its size in bytes."""
    sections = [
        shard.doc_ids,
        shard.bounds,
        np.array([level.width for level in shard.levels]),
    ]
    for level in shard.levels:
        sections += [level.chunks, level.bitmap, level.directory]
    header = np.array([len(sections), *map(len, sections)])

    fs, folder = FileSystem.from_uri(folder_uri)
    fs.create_dir(folder)
    temp_path = f"{folder}/.{name}.{uuid4().hex}"
    with fs.open_output_stream(temp_path) as stream:
        stream.write(_MAGIC)
        for section in (header, *sections):
            stream.write(section.astype(_WORD_DTYPE))
        size = stream.tell()
    fs.move(temp_path, f"{folder}/{name}")
    return size


def open_shard(uri: str) -> Shard:
    """Memory-map a local shard or download a remote one, without decoding it."""
    fs, path = FileSystem.from_uri(uri)
    open_file = pa.memory_map if isinstance(fs, LocalFileSystem) else fs.open_input_file
    with open_file(path) as source:
        data = source.read_buffer()
    if data[: len(_MAGIC)].to_pybytes() != _MAGIC:
        raise ValueError(f"{uri} is not a token shard")

    words = np.frombuffer(data, _WORD_DTYPE, len(data) // _WORD_DTYPE.itemsize)[1:]
    lengths, body = np.split(words[1:], [int(words[0])])
    if lengths.sum() != len(body):
        raise ValueError(f"{uri} is truncated")
    doc_ids, bounds, widths, *sections = np.split(
        body, lengths.cumsum()[:-1].astype(int)
    )
    levels = list(
        map(Level, widths.tolist(), sections[0::3], sections[1::3], sections[2::3])
    )
    return Shard(doc_ids.view("<i8"), bounds.view("<i8"), levels)
