"""Entry point for ``python -m batchgate`` and ``spark-submit``."""

from batchgate.cli.main import main

if __name__ == "__main__":
    raise SystemExit(main())
