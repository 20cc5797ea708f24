"""Binary format of a token file block. All numbers are little-endian.

1. Header: ``RANS``, the corpus offset of the first token, the document, lane and word counts, and
   the CRC-32 of the decoded ids.
2. Per-document metadata: the id, a flag for whether the id is non-null, and the token count.
3. The initial 64-bit decoder state of each lane.
4. The encoded tokens as 32-bit words.
5. The CRC-32 of all the above.
"""

import struct
from collections.abc import Iterator
from zlib import crc32

import numpy as np

from clickledger.llm.rans import RansCoder

_MAGIC = b"RANS"
_HEADER_FORMAT = "<4sQIIII"
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])
_STATE = np.dtype("<u8")
_WORD = np.dtype("<u4")
_TOKEN = np.dtype("<u4")


def _checksum(content: bytes) -> bytes:
    return crc32(content).to_bytes(4, "little")


def pack_block(
    coder: RansCoder, start: int, documents: list[tuple[int | None, np.ndarray]]
) -> bytes:
    """Serialize whole documents, given as ``(doc_id, tokens)`` pairs, into a block."""
    metadata = [
        (doc_id or 0, doc_id is not None, len(ids)) for doc_id, ids in documents
    ]
    tokens = np.concatenate([ids for _, ids in documents], dtype=_TOKEN)
    states, words = coder.encode(tokens)
    sections = (
        np.array(metadata, _DOCUMENT_DTYPE),
        states.astype(_STATE),
        words.astype(_WORD),
    )
    header = struct.pack(
        _HEADER_FORMAT, _MAGIC, start, *map(len, sections), crc32(tokens)
    )
    content = header + b"".join(section.tobytes() for section in sections)
    return content + _checksum(content)


def unpack_block(
    coder: RansCoder, block: bytes
) -> Iterator[tuple[int | None, int, int, bytes]]:
    """Verify checksums and yield each document's id, start, token count and packed 32-bit ids."""
    content, checksum = block[:-4], block[-4:]
    if not content.startswith(_MAGIC) or _checksum(content) != checksum:
        raise ValueError("The block fails its checksum")
    _, start, *counts, ids_checksum = struct.unpack_from(_HEADER_FORMAT, content)
    sections = []
    offset = struct.calcsize(_HEADER_FORMAT)
    for dtype, count in zip((_DOCUMENT_DTYPE, _STATE, _WORD), counts):
        sections.append(np.frombuffer(content, dtype, count, offset))
        offset += sections[-1].nbytes
    metadata, states, words = sections
    tokens = coder.decode(states, words, int(metadata["n_tokens"].sum())).astype(_TOKEN)
    if crc32(tokens) != ids_checksum:
        raise ValueError("The decoded ids fail their checksum")
    token_offset = 0
    for doc_id, has_id, count in metadata.tolist():
        ids = tokens[token_offset : token_offset + count].tobytes()
        yield doc_id if has_id else None, start + token_offset, count, ids
        token_offset += count
