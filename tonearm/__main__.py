"""CLI entry point for `python -m tonearm` and `spark-submit`."""

from tonearm.cli.parser import main

if __name__ == "__main__":
    main()
