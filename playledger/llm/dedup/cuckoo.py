"""A cuckoo filter over digests (Fan et al., 2014): a compact probabilistic set with deletion."""

from array import array
from collections.abc import Sequence
from typing import Self

SLOTS_PER_BUCKET = 4

_MIN_BUCKETS = 8
_MAX_KICKS = 250
_EMPTY = 0


class CuckooFilter:
    """A cuckoo filter that stores each 16-bit fingerprint in one of two candidate buckets.

    There are no false negatives, and the false positive rate is about 1 in 10,000. Digests must
    have at least 12 uniformly distributed bytes.
    """

    def __init__(self, content: bytes):
        self.slots = array("H", content)
        self.buckets = len(self.slots) // SLOTS_PER_BUCKET

    @classmethod
    def holding(cls, digests: Sequence[bytes]) -> Self:
        """Build a filter from distinct digests, with a load factor of at most 0.5."""
        num_buckets = max(
            _MIN_BUCKETS, 1 << (2 * len(digests) // SLOTS_PER_BUCKET).bit_length()
        )
        while True:
            cuckoo_filter = cls(bytes(2 * SLOTS_PER_BUCKET * num_buckets))
            if all(map(cuckoo_filter.add, digests)):
                return cuckoo_filter
            num_buckets *= 2

    def __bytes__(self) -> bytes:
        return self.slots.tobytes()

    def __contains__(self, digest: bytes) -> bool:
        fingerprint, bucket = self._place(digest)
        return self._find(fingerprint, bucket, fingerprint) is not None

    def add(self, digest: bytes) -> bool:
        """Add a digest and return whether it succeeded.

        On overflow a fingerprint is lost, so the filter must be rebuilt from the original keys.
        """
        fingerprint, bucket = self._place(digest)
        for kick in range(_MAX_KICKS):
            if (slot := self._find(fingerprint, bucket, _EMPTY)) is not None:
                self.slots[slot] = fingerprint
                return True
            slot = bucket * SLOTS_PER_BUCKET + (fingerprint + kick) % SLOTS_PER_BUCKET
            fingerprint, self.slots[slot] = self.slots[slot], fingerprint
            bucket = self._other(bucket, fingerprint)
        return False

    def remove(self, digest: bytes) -> None:
        """Remove a previously added digest. Removing any other may delete a colliding fingerprint."""
        fingerprint, bucket = self._place(digest)
        if (slot := self._find(fingerprint, bucket, fingerprint)) is None:
            raise KeyError(digest.hex())
        self.slots[slot] = _EMPTY

    def _place(self, digest: bytes) -> tuple[int, int]:
        return (
            int.from_bytes(digest[:4]) % 0xFFFF + 1,
            int.from_bytes(digest[4:12]) % self.buckets,
        )

    def _other(self, bucket: int, fingerprint: int) -> int:
        """Compute a fingerprint's alternate bucket from either bucket, without the digest."""
        return (bucket ^ (fingerprint * 0x9E3779B1 >> 13 | 1)) % self.buckets

    def _find(self, fingerprint: int, bucket: int, value: int) -> int | None:
        """Return a slot that holds ``value`` in either of the fingerprint's buckets, or None."""
        for candidate in (bucket, self._other(bucket, fingerprint)):
            start = candidate * SLOTS_PER_BUCKET
            if value in (entries := self.slots[start : start + SLOTS_PER_BUCKET]):
                return start + entries.index(value)
        return None
