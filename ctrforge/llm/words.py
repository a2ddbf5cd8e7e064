"""Words of very long texts, in blocks."""

from __future__ import annotations

import re
from collections.abc import Iterator

SPACE = re.compile(rb"[\x20\x09-\x0D]")


def word_blocks(data: bytes, overlap: int = 0, size: int = 1 << 22) -> Iterator[list[bytes]]:
    """The words of ``data`` in lists of about ``size`` bytes.

    Words are runs of bytes other than ASCII white space.  Each list after the
    first begins with the last ``overlap`` words of the one before.
    """
    begin, tail = 0, []
    while len(data) - begin > size and (cut := SPACE.search(data, begin + size)):
        words = tail + data[begin : cut.start()].split()
        yield words
        tail, begin = words[-overlap:] if overlap else [], cut.start()
    yield tail + (data[begin:] if begin else data).split()
