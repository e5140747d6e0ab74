"""Reduce GC overhead and memory use in Python workers that are reused for thousands of short tasks."""

from __future__ import annotations

import gc
import os
import sys

import pyarrow as pa

_FROZEN_MODULES_ENV_VAR = "HOLDFAST_FROZEN_MODULES"


def freeze_imports() -> None:
    """Exempt the loaded libraries from garbage collection, unless already done since the last import.

    A worker runs garbage collection after every task. Traversing NumPy, pandas and Arrow objects
    each time takes longer than a short task itself.
    """
    if os.environ.get(_FROZEN_MODULES_ENV_VAR) != (
        fingerprint := f"{os.getpid()}:{len(sys.modules)}"
    ):
        gc.collect()
        gc.freeze()
        os.environ[_FROZEN_MODULES_ENV_VAR] = fingerprint


def release_memory() -> None:
    """Release memory freed by earlier tasks to the OS. A worker would otherwise stay at its peak memory use."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
