"""Tests for wardsight. Set ``TEST_DATA_DIR`` to the directory containing the sample tables."""

import os

# Test matrices are tiny, so extra BLAS threads would only busy-wait and compete with Spark for cores.
os.environ.setdefault("OPENBLAS_NUM_THREADS", "1")
