"""CLI entry point for ``python -m troygram`` and ``spark-submit``."""

from troygram.cli import main

if __name__ == "__main__":
    main()
