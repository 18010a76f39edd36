"""Run a job with ``python -m wardsight``, or by passing this file to ``spark-submit``."""

from wardsight.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
