"""CLI entry point for `python -m groveworks`."""

import sys

from groveworks.cli import main

if __name__ == "__main__":
    sys.exit(main())
