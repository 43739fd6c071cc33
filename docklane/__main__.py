"""CLI entry point for ``python -m docklane`` and ``spark-submit``."""

from docklane.cli import main

if __name__ == "__main__":
    main()
