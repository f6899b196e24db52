"""CLI entry point: ``python -m spokewise JOB --data RAW_FOLDER [--out OUTPUT_FOLDER]``."""

from spokewise.cli import main

if __name__ == "__main__":
    main()
