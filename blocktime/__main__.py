"""CLI entry point for ``python -m blocktime`` and spark-submit."""

from blocktime.cli import main

if __name__ == "__main__":
    main()
