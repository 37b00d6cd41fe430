"""Erase people from a store for good.

Stored files are never changed in place, so an erasure copies everybody else into a new store, which then takes
the place of the old one.  The old root still holds the erased data: delete that folder as soon as nothing reads
it any more.
"""

from __future__ import annotations

from collections.abc import Iterable

from vitals.plans.store import Store


def erase_subjects(store: Store, people: Iterable[str], new_root: str) -> Store:
    """Copy the store without the rows and exports of ``people`` to ``new_root`` and return the new store.

    The people are first put on the store's durable list of erased ones, which every load respects and every
    copy takes along.  So a load after a stop can't bring them back, and the erasure is completed by running it
    again.  An id without data is no error.
    """
    rows = [(person,) for person in people]
    store.add_erased(store.spark.createDataFrame(rows, "subject_id string"))
    return store.compact_into(new_root)
