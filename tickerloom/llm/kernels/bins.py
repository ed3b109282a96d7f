"""Best-two-fit bin packing (Friesen and Langston, 1991) for integer lengths."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence


class _UnpackedItemPool:
    """Unpacked items indexed by length.

    Bit n of `present` and bit `capacity - n` of `mirrored` are set when an item of length n is available.
    """

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.present = 0
        self.mirrored = 0
        self.items: dict[int, list[int]] = defaultdict(list)

    def _toggle(self, length: int) -> None:
        self.present ^= 1 << length
        self.mirrored ^= 1 << self.capacity - length

    def put(self, length: int, item: int) -> None:
        if not self.items[length]:
            self._toggle(length)
        self.items[length].append(item)

    def take(self, length: int) -> int:
        if len(self.items[length]) == 1:
            self._toggle(length)
        return self.items[length].pop()

    def longest(self, free_space: int) -> int:
        """Return the largest available length that fits in `free_space`, or -1 if none does."""
        return (self.present & (2 << free_space) - 1).bit_length() - 1

    def tightest_pair(
        self, lower_bound: int, free_space: int
    ) -> tuple[int, int] | None:
        """Return the lengths of the two items with the largest sum in (lower_bound, free_space], or None.

        Ties go to the most balanced pair, to save short items for later.
        """
        min_length = (self.present & -self.present).bit_length() - 1
        for total in range(
            min(free_space, 2 * self.longest(free_space)),
            max(lower_bound, 2 * min_length - 1),
            -1,
        ):
            candidate_mask = (
                self.present
                & self.mirrored >> self.capacity - total
                & (2 << total // 2) - 1
            )
            if total % 2 == 0 and len(self.items[total // 2]) == 1:
                candidate_mask ^= 1 << total // 2
            if candidate_mask:
                shorter_length = candidate_mask.bit_length() - 1
                return total - shorter_length, shorter_length
        return None


def best_two_fit(lengths: Sequence[int], capacity: int) -> Iterator[list[int]]:
    """Pack items into bins, yielding each bin as a list of indices into `lengths`.

    Each bin is filled greedily with the longest item that fits until none does. Its smallest item is then returned to
    the pool if replacing it with two unpacked items fills the bin more tightly.
    """
    pool = _UnpackedItemPool(capacity)
    for item, length in enumerate(lengths):
        if not 0 <= length <= capacity:
            raise ValueError(
                f"a piece of {length} tokens does not fit a sequence of {capacity}"
            )
        pool.put(length, item)
    while pool.present:
        bin_items, free_space = [], capacity
        while (length := pool.longest(free_space)) >= 0:
            bin_items.append(pool.take(length))
            free_space -= length
        min_length = lengths[bin_items[-1]]
        if len(bin_items) > 1 and (
            pair := pool.tightest_pair(min_length, min_length + free_space)
        ):
            replacements = [pool.take(length) for length in pair]
            pool.put(min_length, bin_items.pop())
            bin_items += replacements
        yield bin_items
