"""CLI entry point for ``python -m kiosque`` and ``spark-submit``."""

from kiosque.cli import main

if __name__ == "__main__":
    main()
