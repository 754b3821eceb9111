"""CLI entry point for `python -m showtide` and `spark-submit`."""

from showtide.cli import main

if __name__ == "__main__":
    main()
