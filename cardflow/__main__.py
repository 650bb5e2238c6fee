"""CLI entry point for `python -m cardflow` and `spark-submit`."""

from cardflow.cli import main

if __name__ == "__main__":
    main()
