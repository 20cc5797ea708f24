"""The LCP interval tree of a suffix array (Abouelhoda, Kurtz and Ohlebusch, 2004)."""

from collections.abc import Iterable, Iterator
from itertools import chain
from typing import NamedTuple

# Sentinel for the preceding byte when it differs between suffixes, or one suffix starts its text.
LEFT_DIVERSE = -1


class LcpInterval(NamedTuple):
    """The rank range ``[first, end)`` of all suffixes that share a prefix of ``length`` bytes."""

    length: int
    first: int
    end: int
    before: int

    @property
    def is_maximal(self) -> bool:
        """Whether the repeat cannot be extended to the left. It is always right-maximal."""
        return self.before == LEFT_DIVERSE


def byte_before(text: bytes, start: int) -> int:
    return text[start - 1] if start else LEFT_DIVERSE


def common_prefix_length(left: bytes, right: bytes) -> int:
    length = min(len(left), len(right))
    difference = int.from_bytes(left[:length]) ^ int.from_bytes(right[:length])
    return length - (difference.bit_length() + 7) // 8


def iter_lcp_intervals(suffixes: Iterable[tuple[bytes, int]]) -> Iterator[LcpInterval]:
    """Yield every LCP interval of two or more suffixes bottom-up, in one pass with a stack.

    The suffixes must be sorted, each paired with its preceding byte. An interval opens where the
    longest common prefix (LCP) of adjacent suffixes grows and closes where it shrinks. On closing,
    its preceding byte is propagated to the parent interval.
    """
    stack: list[tuple[int, int, int]] = []
    previous = None
    for rank, current in enumerate(chain(suffixes, [None])):
        if previous is not None:
            lcp = (
                -1 if current is None else common_prefix_length(previous[0], current[0])
            )
            first, left_byte = rank - 1, previous[1]
            while stack and stack[-1][0] >= lcp:
                length, first, interval_left_byte = stack.pop()
                left_byte = (
                    left_byte if left_byte == interval_left_byte else LEFT_DIVERSE
                )
                if length > lcp:
                    yield LcpInterval(length, first, rank, left_byte)
            stack.append((lcp, first, left_byte))
        previous = current
