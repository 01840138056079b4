"""Entry point for `python -m blotter`."""

from blotter.cli import main

if __name__ == "__main__":
    main()
