"""CLI entry point, also usable as a spark-submit script."""

from shelfwright.cli import main

if __name__ == "__main__":
    main()
