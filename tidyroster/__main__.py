"""CLI entry point for ``python -m tidyroster`` and ``spark-submit``."""

from tidyroster.cli import main

if __name__ == "__main__":
    main()
