"""CLI entry point for ``python -m motionmill`` and ``spark-submit``."""

from motionmill.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
