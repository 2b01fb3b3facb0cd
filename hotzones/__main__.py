"""CLI entry point for `python -m hotzones` and `spark-submit`."""

from hotzones.cli import main

if __name__ == "__main__":
    main()
