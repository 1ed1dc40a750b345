"""CLI entry point for ``python -m windrow`` and spark-submit."""

from windrow.cli import main

if __name__ == "__main__":
    main()
