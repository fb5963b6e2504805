"""CLI entry point for ``python -m hotleg`` and ``spark-submit``."""

from hotleg.cli import main

if __name__ == "__main__":
    main()
