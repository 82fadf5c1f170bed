"""CLI entry point for `python -m marketlake` and spark-submit."""

from marketlake.cli import main

if __name__ == "__main__":
    main()
