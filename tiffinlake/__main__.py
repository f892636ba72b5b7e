"""CLI entry point for `python -m tiffinlake` and `spark-submit`."""

from tiffinlake.cli import main

if __name__ == "__main__":
    main()
