"""Command-line entry point."""

from quietdesk.cli import main

if __name__ == "__main__":
    main()
