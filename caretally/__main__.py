"""CLI entry point for ``python -m caretally`` and ``spark-submit``."""

from caretally.cli import main

if __name__ == "__main__":
    main()
