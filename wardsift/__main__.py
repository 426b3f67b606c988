"""CLI entry point for `python -m wardsift` and `spark-submit`."""

from wardsift.cli.main import main

if __name__ == "__main__":
    raise SystemExit(main())
