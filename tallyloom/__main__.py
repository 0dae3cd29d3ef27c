"""Entry point for ``python -m tallyloom`` and ``spark-submit``."""

from tallyloom.cli import main

if __name__ == "__main__":
    main()
