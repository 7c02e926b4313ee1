"""Command-line entry point."""

import sys

from feedloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
