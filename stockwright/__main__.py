"""CLI entry point: ``python -m stockwright --help``."""

from stockwright.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
