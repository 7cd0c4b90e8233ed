"""Run a job with ``python -m musterkit``, or by passing this file to ``spark-submit``."""

from musterkit.cli import main

if __name__ == "__main__":
    main()
