"""Entry point for `python -m wardsift.llm`."""

from wardsift.llm.cli import main

if __name__ == "__main__":
    main()
