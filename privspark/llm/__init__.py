"""Preparation of text corpora for language-model training: cleaning, de-duplication, search,
fingerprints, mixing and packing, as Spark jobs over a table of documents."""

import ctypes


def _return_freed_arrays() -> None:
    """Give arrays of over 1 MB back to the system once they are freed.

    Python workers live as long as their executor. The GNU C library would otherwise keep such memory
    for the process, and executors count what their workers keep.
    """
    setting = getattr(ctypes.CDLL(None), "mallopt", None)
    if setting is not None:
        mmap_threshold = -3
        setting(mmap_threshold, 1 << 20)


_return_freed_arrays()
